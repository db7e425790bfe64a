import random
import re
from collections import defaultdict

import pytest

from liftwise.llm import block_naming
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    corpus,
    no_python_or_cross_joins,
    make_edge_case_corpus,
)


def brute_force_dedup(texts: dict[int, str]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return {
        i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids
    }


def get_dedup_results(rows) -> dict[int, tuple]:
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in rows}


def test_dedup_is_exact_with_hash_collisions_and_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(block_naming, "_BUCKETS", 2)
    monkeypatch.setattr(block_naming, "BLOCKS_PER_SLICE", 50)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaé \n", k=rng.randint(0, 9))) for _ in range(600)]
    texts += ["a" * length for length in range(17)] + [
        "a b",
        "a b",
        "a\v\f\r\tb",
        "a\x1cb",
    ]
    texts += ["the hot text"] * 300
    with no_python_or_cross_joins(spark):
        rows = block_naming.mark_exact_duplicates(
            corpus(spark, texts), block_bytes=2
        ).collect()
    assert get_dedup_results(rows) == brute_force_dedup(dict(enumerate(texts)))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark, "keep_id", "KEPT")
    rows = block_naming.mark_exact_duplicates(docs, block_bytes=1 << 19).collect()
    assert get_dedup_results(rows) == brute_force_dedup(EDGE_CASE_TEXTS)
    assert_extra_columns_preserved(rows)


def test_empty_table(spark):
    assert block_naming.mark_exact_duplicates(corpus(spark, [])).collect() == []


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError):
        block_naming.mark_exact_duplicates(corpus(spark, []), block_bytes=0)
