import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from liftwise.llm.neighbours import TreeIndex, nearest_neighbours


def make_vectors_df(spark, embeddings: np.ndarray):
    table = pa.table(
        {"vec_id": range(len(embeddings)), "embedding": embeddings.tolist()}
    )
    return spark.createDataFrame(table)


def brute_force_neighbours(
    embeddings: np.ndarray, query_id: int, k: int
) -> dict[int, float]:
    norms = np.linalg.norm(embeddings, axis=1)
    scores = (embeddings * embeddings[query_id]).sum(axis=1) / (norms * norms[query_id])
    ranked_ids = [i for i in np.argsort(-scores, kind="stable") if i != query_id]
    return {int(i): scores[i] for i in ranked_ids[:k]}


def collect_neighbours(result_df) -> dict[int, dict[int, float]]:
    neighbours = defaultdict(dict)
    for row in sorted(result_df.collect()):
        neighbours[row.query_id][row.vec_id] = row.score
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


@pytest.mark.parametrize("spread, most_leaves", [(0.0, 0.9), (4.0, 0.2)])
def test_recall_generalises_beyond_calibration_queries(spark, spread, most_leaves):
    rng = np.random.default_rng(1)
    centroids = spread * rng.normal(size=(40, 24))
    embeddings = centroids[rng.integers(40, size=6000)] + rng.normal(size=(6000, 24))
    vectors_df = make_vectors_df(spark, embeddings)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = TreeIndex.build(vectors_df, leaf_points=16, sample_values=2000 * 24)
    calibration = index.calibrate(queries_df, 5, recall=0.95, trials=100)
    actual = collect_neighbours(index.search(queries_df, 5, calibration.leaf_visits))

    assert sum(index.leaf_rows.values()) == len(embeddings)
    assert calibration.leaf_visits < most_leaves * len(index.leaf_rows)
    hits = [
        len(actual[i].keys() & brute_force_neighbours(embeddings, i, 5).keys())
        for i in range(0, 6000, 20)
    ]
    assert np.mean(hits) / 5 >= 0.92


def test_exhaustive_search_is_exact_with_small_tiles_and_skewed_data(spark):
    embeddings = np.random.default_rng(2).normal(size=(900, 8))
    embeddings[::3] = embeddings[0]
    vectors_df = make_vectors_df(spark, embeddings)
    index = TreeIndex.build(vectors_df)
    actual = collect_neighbours(
        index.search(
            vectors_df.filter("vec_id % 7 = 0"), 4, len(embeddings), tile_rows=60
        )
    )
    for query_id in range(0, 900, 7):
        expected = brute_force_neighbours(embeddings, query_id, 4)
        assert list(actual[query_id]) == list(expected)
        assert actual[query_id] == pytest.approx(expected, abs=1e-14)


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1e200, 1e200]),
        (2, [1e-200]),
        *[(3, [0.0, 2.0])] * 2,
        (None, [1.0, 1.0]),
    ]
    vectors_df = spark.createDataFrame(
        rows + list(enumerate(invalid_embeddings, 10)),
        "vec_id long, embedding array<double>",
    ).withColumns(
        {name: lit("extra") for name in ("leaf", "score", "query_id", "rank")}
    )
    actual = collect_neighbours(nearest_neighbours(vectors_df, vectors_df, k=5))
    assert {query_id: list(hits) for query_id, hits in actual.items()} == {
        1: [2, 3],
        2: [1, 3],
        3: [1, 2],
    }
    assert actual[2] == pytest.approx({1: math.sqrt(0.5), 3: 0.0})


@pytest.mark.parametrize("indexed, asking", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_neighbours_for_empty_or_single_vector_input(spark, indexed, asking):
    vectors_df = make_vectors_df(spark, np.ones((1, 3)))
    assert (
        nearest_neighbours(
            vectors_df.limit(indexed), vectors_df.limit(asking), k=5
        ).collect()
        == []
    )
