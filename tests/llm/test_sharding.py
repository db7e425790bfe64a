import random
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from liftwise.llm.sharding import (
    assign_shards,
    link_exact_duplicates,
    compute_move_quotas,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    corpus,
    no_python_or_cross_joins,
    make_edge_case_corpus,
)


def make_links_df(spark, edges):
    return spark.createDataFrame(pa.table(list(zip(*edges)), ["doc_id", "neighbour"]))


def validate_shard_assignments(rows, num_shards: int) -> dict[int, int]:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {row.doc_id: row.shard for row in rows}


def test_exact_duplicates_are_assigned_to_same_shard(spark):
    texts = [f"copy {group}" for group in range(40) for _ in range(2 + group % 5)]
    texts += [f"single {i}" for i in range(443)]
    docs_df = corpus(spark, texts)
    with no_python_or_cross_joins(spark):
        shard_by_doc = validate_shard_assignments(
            assign_shards(docs_df, link_exact_duplicates(docs_df), 8).collect(), 8
        )
    assert len(
        {(text, shard_by_doc[doc_id]) for doc_id, text in enumerate(texts)}
    ) == len(set(texts))


def test_oversized_group_fills_one_shard_and_overflows(spark):
    docs_df = corpus(spark, ["hot"] * 100 + [str(i) for i in range(220)])
    rows = assign_shards(
        docs_df, link_exact_duplicates(docs_df), 8, max_rounds=1
    ).collect()
    shard_by_doc = validate_shard_assignments(rows, 8)
    assert Counter(shard_by_doc[doc_id] for doc_id in range(100))[shard_by_doc[0]] == 40


def test_swaps_reduce_edge_cut_when_shards_are_full(spark):
    rng = random.Random(1)
    edges = [
        (i, i - i % 10 + (i + rng.randint(1, 9)) % 10) for i in list(range(400)) * 4
    ]
    assignments_df = assign_shards(
        corpus(spark, [""] * 400), make_links_df(spark, edges), 4, max_rounds=3
    )
    shard_by_doc = validate_shard_assignments(assignments_df.collect(), 4)
    # With random assignment, about 75% of the edges would cross shards.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.25 * len(edges)


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 3), st.integers(0, 3)), st.integers(1, 50)
    ),
    st.lists(st.integers(0, 20), min_size=4, max_size=4),
)
def test_move_quotas_respect_shard_capacity(requested_moves, spare_capacities):
    loads = [
        sum(n for (source, _), n in requested_moves.items() if source == shard)
        for shard in range(4)
    ]
    capacities = [load + spare for load, spare in zip(loads, spare_capacities)]
    for (source, target), quota in compute_move_quotas(
        requested_moves, capacities
    ).items():
        assert 0 <= quota <= requested_moves[source, target]
        loads[source] -= quota
        loads[target] += quota
    assert all(load <= capacity for load, capacity in zip(loads, capacities))


def test_handles_edge_case_rows_and_links(spark):
    links_df = make_links_df(
        spark, [(3, 5), (5, 3), (3, 5), (1, 1), (None, 2), (4, 99), (98, 99)]
    )
    rows = assign_shards(
        make_edge_case_corpus(spark, "shard", "slot"), links_df, 3
    ).collect()
    shard_by_doc = validate_shard_assignments(rows, 3)
    assert sorted(row.doc_id for row in rows) == sorted(EDGE_CASE_TEXTS)
    assert shard_by_doc[3] == shard_by_doc[5]
    assert_extra_columns_preserved(rows)


def test_handles_empty_input(spark):
    docs_df = corpus(spark, [])
    assert assign_shards(docs_df, link_exact_duplicates(docs_df), 16).collect() == []
