import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from liftwise.llm import curriculum, recipe
from tests.llm.support import (
    assert_extra_columns_preserved,
    no_python_or_cross_joins,
    make_edge_case_corpus,
    simulate_large_tables,
)


def make_source_corpus(spark, doc_specs: list[tuple]):
    sources, word_counts = zip(*doc_specs)
    table = {
        "doc_id": range(len(doc_specs)),
        "source": sources,
        "text": ["w " * n for n in word_counts],
    }
    return spark.createDataFrame(pa.table(table))


def compute_redistributed_targets(sizes: Counter, weights: dict) -> dict:
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(w for source, w in weights.items() if source not in capped)
        targets = {
            source: remaining_budget * w / total_weight
            for source, w in weights.items()
            if source not in capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in targets if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_targets_match_iterative_redistribution_and_are_deterministic(spark):
    rng = random.Random(1)
    source_names = ["", "B", "a", "src10", "src2", "￮", "😀", None]
    sampled_sources = rng.choices(source_names, [1, 30, 4, 9, 2, 12, 20, 6], k=500)
    docs = make_source_corpus(
        spark, [(source, rng.randint(0, 40)) for source in sampled_sources]
    )
    with no_python_or_cross_joins(spark):
        rows = sorted(recipe.plan_mix(docs).usage().collect())

    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)
    targets = compute_redistributed_targets(
        sizes, dict(zip(source_names, [3, 1, 2] * 3))
    )
    assert (
        0
        < sum(targets[name] == 2 * sizes[name] for name in source_names)
        < len(source_names)
    )
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(abs(sampled_words[name] - targets[name]) <= 20 for name in source_names)
    steps = sorted(step for row in rows for step in row.steps)
    assert steps == list(range(len(steps)))
    with simulate_large_tables(spark):
        assert sorted(recipe.plan_mix(docs.repartition(5)).usage().collect()) == rows


def test_positions_follow_inverse_cdf_of_schedule(spark):
    weights = {"rising": [0, 2], "flat": [1], "paused": [3, 0, None, 3], "absent": [5]}
    schedules = spark.createDataFrame(
        list(weights.items()), "source string, schedule array<int>"
    )
    docs = make_source_corpus(
        spark, [(name, 1) for name in ["rising", "flat", "paused", "unlisted"] * 100]
    )
    mix = curriculum.plan_mix(docs, schedules, budget_share=0.75)
    rows = mix.order.join(docs, "doc_id").orderBy("step").collect()

    def get_positions(source: str) -> list[float]:
        return [row.position for row in rows if row.source == source]

    quantiles = [(i + 0.5) / 100 for i in range(100)]
    assert get_positions("flat") == pytest.approx(quantiles)
    assert get_positions("rising") == pytest.approx([math.sqrt(q) for q in quantiles])
    first_half = [(1 - math.sqrt(1 - 2 * q)) / 3 for q in quantiles[:50]]
    assert get_positions("paused") == pytest.approx(
        first_half + [1 - position for position in first_half[::-1]]
    )
    assert get_positions("unlisted") == []
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert [row.words_before for row in rows] == list(range(300))
    assert [row.doc_id for row in mix.arrange(docs).collect()] == [
        row.doc_id for row in rows
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark, "size", "target", "schedule")
    mix = recipe.plan_mix(docs)
    sampled_words = {row.doc_id: row.taken for row in mix.usage().collect()}
    assert sampled_words == {
        -(2**63): 0,
        1: 0,
        2: 0,
        3: sampled_words[3],
        4: 2,
        5: 4,
        2**63 - 1: 280_000,
    }
    ordered_docs = mix.arrange(docs)
    assert ordered_docs.columns == docs.columns
    assert_extra_columns_preserved(ordered_docs.collect())


def test_empty_table(spark):
    assert (
        recipe.plan_mix(make_edge_case_corpus(spark).limit(0)).usage().collect() == []
    )
