"""Small synthetic corpora and shared test helpers."""

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from liftwise.session import scoped_settings
from tests.support import plans_run

LONG_TEXT = "\n".join(f"line {number} of a very long text" for number in range(40_000))

# Null, empty, blank and long texts, extreme IDs, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (-(2**63), None, "a"),
    (1, "", None),
    (2, " \t\n", "a"),
    (3, "one\ntwo", "b"),
    (3, "one\ntwo", "b"),
    (4, "zebra", None),
    (4, "Äpfel 🍏", None),
    (None, "no id", "b"),
    (5, "one\ntwo", ""),
    (2**63 - 1, LONG_TEXT, "b"),
]
EDGE_CASE_TEXTS = {
    -(2**63): "",
    1: "",
    2: " \t\n",
    3: "one\ntwo",
    4: "zebra",
    5: "one\ntwo",
    2**63 - 1: LONG_TEXT,
}

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    """band block chunks content count degree lane leader level name node place position
    rank row step survivors unique dotted.name""".split()
)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def make_edge_case_corpus(spark: SparkSession, *output_columns: str) -> DataFrame:
    """Return `EDGE_CASE_ROWS` with extra columns that collide with internal and output names."""
    docs = spark.createDataFrame(
        pa.table(list(zip(*EDGE_CASE_ROWS)), ["doc_id", "text", "source"])
    )
    return docs.withColumns(
        {name: lit("extra") for name in [*INTERNAL_COLUMN_NAMES, *output_columns]}
    )


def assert_extra_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"extra"}


def prose(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ne", "ru", "té", "so", "vi", "ba", "du"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def simulate_large_tables(spark: SparkSession):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    return scoped_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


@contextmanager
def no_python_or_cross_joins(spark: SparkSession) -> Iterator[None]:
    """Fail if a plan executed in the block uses a Python UDF, cross join or nested loop join."""
    with plans_run(spark) as plans:
        yield
    assert plans
    for plan in plans:
        assert not re.search(
            "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plan
        ), plan
