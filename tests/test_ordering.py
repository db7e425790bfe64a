import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from liftwise.operators import ordering
from liftwise.operators.experiment import with_q_values
from liftwise.session import scoped_settings
from tests.support import assert_rows_equal, rows

# Prevent AQE from coalescing the small test data into a single range partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def values():
    rng = random.Random(3)
    samplers = (
        lambda: 0.0,
        lambda: rng.gauss(0, 1e6),
        lambda: 1000 + rng.randint(0, 9) / 100,
    )
    return [(rng.choice(["a", "b", None]), rng.choice(samplers)()) for _ in range(400)]


def test_running_totals_span_range_buckets_and_include_ties(spark, values):
    result = ordering.with_running_aggregate(
        spark.createDataFrame(values, "label string, value double"),
        F.sum,
        {"up_to": lit(1)},
        by=["label"],
        band=ordering.value_band("value"),
        order=["value"],
    )
    groups = {
        label: np.array([v for k, v in values if k == label]) for label, _ in values
    }
    assert_rows_equal(
        result, [(k, v, int((groups[k] <= v).sum()), len(groups[k])) for k, v in values]
    )


def test_exact_quantiles_interpolate_and_skip_nulls(spark, values):
    values = [*values, ("single", 4.0)]
    df = spark.createDataFrame([*values, ("a", None)], "label string, value double")
    percentiles = {f"p{percentile}": percentile for percentile in (0, 7, 50, 90, 100)}
    groups = {label: [v for k, v in values if k == label] for label, _ in values}
    assert_rows_equal(
        ordering.exact_quantiles(df, "value", percentiles, ["label"]),
        [
            (k, len(v), *np.percentile(v, list(percentiles.values())))
            for k, v in groups.items()
        ],
    )


def test_q_values_match_benjamini_hochberg(spark):
    rng = random.Random(4)
    tests = [
        (i % 2, i, rng.choice([None, 1.0, 0.02, rng.random() ** 4])) for i in range(120)
    ]

    def compute_q_value(family: int, p_value: float | None) -> float | None:
        p_values = sorted(p for f, _, p in tests if f == family and p is not None)
        scaled = [(p, p * len(p_values) / rank) for rank, p in enumerate(p_values, 1)]
        return None if p_value is None else min(q for p, q in scaled if p >= p_value)

    df = spark.createDataFrame(tests, "family int, name int, p_value double")
    with scoped_settings(spark, NO_COALESCE_CONF):
        actual = rows(with_q_values(df, ["family"], ["name"]))
    assert_rows_equal(
        actual,
        [(family, name, p, compute_q_value(family, p)) for family, name, p in tests],
    )
