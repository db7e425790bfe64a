"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is stored with its leaf id. A sample of
queries is answered by brute force, and the number of probed leaves is increased until it reaches
the target recall. Queries are then scored against the rows of their leaves in bounded-size tiles.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from liftwise.llm.batches import (
    Batches,
    column_to_numpy,
    concat_ranges,
    find_run_starts,
)
from liftwise.llm.corpus import deduplicate_by_key, materialise, sample_training_rows
from liftwise.llm.kmeans_tree import KMeansTree

# Maximum vector components in the training sample: 32,768 vectors of 64 dimensions, or 16 MB.
SAMPLE_VALUES = 1 << 21
CALIBRATION_QUERIES = 256

# Approximate number of indexed rows, and of queries, per tile.
TILE_ROWS = 4096

_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8192
_MAX_PENDING_PAIRS = 1 << 19
_PROBE_GROWTH_FACTOR = 1.1

# Matrix products round differently from row to row, so pairs within this tolerance of the k-th
# best score are also rescored individually.
_ROUNDING_TOLERANCE = 1e-12

_MATCH_SCHEMA = "query_id long, vec_id long, leaf long, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    deduplicated = deduplicate_by_key(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    valid_vectors = deduplicated.filter(is_finite & exists(embedding, lambda x: x != 0))
    return valid_vectors.withColumn("vec_id", col("vec_id").cast("long"))


def _to_scaled_matrix(rows: pa.RecordBatch | pa.Table, dim: int) -> np.ndarray:
    """Return the vectors as zero-padded doubles, scaled by a power of two to preserve precision."""
    sizes = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), max(dim, sizes.max(initial=0))))
    value_mask = np.arange(matrix.shape[1]) < sizes[:, None]
    matrix[value_mask] = pc.list_flatten(rows["embedding"]).to_numpy()
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _to_unit_vectors(rows: pa.RecordBatch | pa.Table, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(rows, dim)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix[:, :dim]


def _first_indices_per_group(groups: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the first `count` rows of each run of equal values."""
    starts = find_run_starts(groups)
    return concat_ranges(starts, np.minimum(np.diff(starts, append=len(groups)), count))


def _cap_duplicate_vectors(rows: pa.Table, dim: int, k: int) -> pa.Table:
    """Sort rows by leaf and keep at most k + 1 copies of each vector.

    Ties go to the smaller id, so further copies can never be in the top k.
    """
    keys = np.column_stack(
        [column_to_numpy(rows, "leaf"), _to_scaled_matrix(rows, dim)]
    )
    group_ids = np.unique(keys.view(f"V{keys[0].nbytes}").ravel(), return_inverse=True)[
        1
    ]
    order = np.lexsort(
        [column_to_numpy(rows, "vec_id"), group_ids, column_to_numpy(rows, "leaf")]
    )
    return rows.take(order[_first_indices_per_group(group_ids[order], k + 1)])


def _find_top_k_matches(
    queries: pa.Table,
    rows: pa.Table,
    candidate_blocks: Iterable[tuple],
    dim: int,
    k: int,
) -> pa.Table:
    """Return the top k rows per query. Each candidate block is (query indices, row slice)."""
    query_matrix, row_matrix = _to_scaled_matrix(queries, dim), _to_scaled_matrix(
        rows, dim
    )
    query_norms = np.linalg.norm(query_matrix, axis=1)
    row_norms = np.linalg.norm(row_matrix, axis=1)
    query_matrix, query_ids, row_ids = (
        query_matrix[:, :dim],
        column_to_numpy(queries, "vec_id"),
        column_to_numpy(rows, "vec_id"),
    )

    def rescore_top_k(candidates: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Score each (query, row) pair individually and keep the top k per query."""
        query_idx, row_idx = pairs = np.hstack(candidates)
        chunks = np.array_split(pairs, len(query_idx) // _PAIR_BATCH_SIZE + 1, axis=1)
        dot_products = np.concatenate(
            [(query_matrix[q] * row_matrix[r]).sum(axis=1) for q, r in chunks]
        )
        scores = dot_products / (query_norms[query_idx] * row_norms[row_idx])
        order = np.lexsort([row_ids[row_idx], -scores, query_idx])
        top_idx = order[_first_indices_per_group(query_idx[order], k)]
        return pairs[:, top_idx], scores[top_idx]

    top_scores = np.full((len(queries), k), -2.0)
    candidates, num_pending = [np.empty((2, 0), np.int64)], 0
    for block_query_idx, row_slice in candidate_blocks:
        for start in range(0, len(block_query_idx), _QUERY_BATCH_SIZE):
            batch_idx = block_query_idx[start : start + _QUERY_BATCH_SIZE]
            approx_scores = (
                query_matrix[batch_idx]
                @ row_matrix[row_slice].T
                / query_norms[batch_idx, None]
                / row_norms[row_slice]
            )
            approx_scores[query_ids[batch_idx, None] == row_ids[row_slice]] = -np.inf
            top_scores[batch_idx] = np.partition(
                np.hstack([top_scores[batch_idx], approx_scores]), -k
            )[:, -k:]
            query_idx, row_idx = np.nonzero(
                approx_scores >= top_scores[batch_idx, :1] - _ROUNDING_TOLERANCE
            )
            candidates.append(
                np.stack([batch_idx[query_idx], row_slice.start + row_idx])
            )
            if (num_pending := num_pending + len(query_idx)) > _MAX_PENDING_PAIRS:
                candidates, num_pending = [rescore_top_k(candidates)[0]], 0

    (query_idx, row_idx), scores = rescore_top_k(candidates)
    columns = [
        query_ids[query_idx],
        *rows.select(["vec_id", "leaf"]).take(row_idx).columns,
        scores,
    ]
    return pa.table(columns, ["query_id", "vec_id", "leaf", "score"])


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query and the recall measured on the sampled queries."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree, its indexed `rows` (`vec_id`, `embedding`, `leaf`) and row counts by leaf."""

    tree: KMeansTree
    rows: DataFrame
    leaf_rows: Mapping[int, int]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching_factor: int = 16,
        leaf_points: int = 48,
        sample_values: int = SAMPLE_VALUES,
        seed: int = 0,
    ) -> "TreeIndex":
        """Index all valid vectors. Each leaf holds up to `leaf_points` sampled vectors."""
        vectors = _filter_valid_vectors(vectors)
        dim = vectors.agg(F.max(size("embedding"))).first()[0] or 1
        sample = sample_training_rows(
            vectors, "vec_id", max(sample_values // dim, 1), seed
        )
        tree = KMeansTree.fit(
            _to_unit_vectors(sample.toArrow(), dim), branching_factor, leaf_points, seed
        )

        @arrow_udf("long")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            points = _to_unit_vectors(pa.table({"embedding": embeddings}), dim)
            return pa.array(tree.leaves_of(points))

        rows = materialise(
            vectors.withColumn("leaf", assign_leaf("embedding")), "vectors"
        )
        return cls(tree, rows, dict(sorted(rows.groupBy("leaf").count().collect())))

    @property
    def _width(self) -> int:
        return self.tree.centres.shape[1]

    def _true_neighbours(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact top k neighbours of a bounded set of queries by brute force."""
        dim = self._width

        def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                rows = _cap_duplicate_vectors(pa.table(batch), dim, k)
                candidate_block = np.arange(len(queries)), slice(0, len(rows))
                yield from _find_top_k_matches(
                    queries, rows, [candidate_block], dim, k
                ).to_batches()

        return _rank_top_k(self.rows.mapInArrow(scan_partition, _MATCH_SCHEMA), k)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        trials: int = CALIBRATION_QUERIES,
    ) -> Calibration:
        """Raise the probe count until sample recall minus two standard errors reaches `recall`."""
        sample = sample_training_rows(
            _filter_valid_vectors(queries), "vec_id", trials, seed=1
        ).toArrow()
        ground_truth = (
            self._true_neighbours(sample, k)
            .groupBy("query_id")
            .agg(collect_list("leaf"))
        )
        true_leaves = dict(ground_truth.collect())
        required_probes = []
        for query_id, query in zip(
            sample["vec_id"].to_pylist(), _to_unit_vectors(sample, self._width)
        ):
            if query_id in true_leaves:
                probe_order = (
                    leaf
                    for leaf in self.tree.visit_order(query)
                    if leaf in self.leaf_rows
                )
                leaf_ranks = {leaf: rank for rank, leaf in enumerate(probe_order, 1)}
                required_probes.append(
                    np.array([leaf_ranks[leaf] for leaf in true_leaves[query_id]])
                )

        num_probes = 1
        while True:
            recalls = np.array(
                [np.mean(ranks <= num_probes) for ranks in required_probes] or [1.0]
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                recall, 1.0
            ):
                return Calibration(num_probes, float(recalls.mean()))
            num_probes = math.ceil(num_probes * _PROBE_GROWTH_FACTOR)

    def _routes(
        self,
        queries: DataFrame,
        k: int,
        num_probes: int,
        leaf_to_bin: Mapping[int, int],
    ) -> DataFrame:
        """Return one row per query and bin, with the `leaves` to probe in that bin."""
        tree = self.tree
        leaf_rows = self.leaf_rows
        dim = self._width

        def plan_probes(query: np.ndarray) -> list[dict]:
            probed_leaves, row_count = [], 0
            for leaf in filter(leaf_rows.get, tree.visit_order(query)):
                probed_leaves.append(leaf)
                row_count += leaf_rows[leaf]
                if len(probed_leaves) >= num_probes and row_count > k:
                    break
            leaves_by_bin = groupby(sorted(probed_leaves), leaf_to_bin.get)
            return [
                {"bin": bin_id, "leaves": list(leaves)}
                for bin_id, leaves in leaves_by_bin
            ]

        @arrow_udf("array<struct<bin long, leaves array<long>>>")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            route_type = pa.struct({"bin": pa.int64(), "leaves": pa.list_(pa.int64())})
            points = _to_unit_vectors(pa.table({"embedding": embeddings}), dim)
            return pa.array(
                [plan_probes(query) for query in points], pa.list_(route_type)
            )

        return _filter_valid_vectors(queries).select(
            "vec_id", "embedding", inline(route_queries("embedding"))
        )

    def search(
        self, queries: DataFrame, k: int, num_probes: int, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Return each query's k nearest rows from its best `num_probes` leaves, or more if needed.

        Adjacent small leaves are grouped into a bin, so a query is shuffled once for all of them.
        A bin with many rows or many queries is split into tiles along both dimensions.
        """
        row_offsets = accumulate(self.leaf_rows.values(), initial=0)
        leaf_to_bin = {
            leaf: offset // tile_rows
            for leaf, offset in zip(self.leaf_rows, row_offsets)
        }
        routes = materialise(
            self._routes(queries, k, num_probes, leaf_to_bin), "routes"
        )
        # Safe to collect: there are no more bins than leaves, and the sample bounds the leaf count.
        queries_per_bin = dict(routes.groupBy("bin").count().collect())
        rows_per_bin = Counter()
        for leaf, row_count in self.leaf_rows.items():
            rows_per_bin[leaf_to_bin[leaf]] += row_count
        bin_sizes = {
            bin_id: (bin_id, rows_per_bin[bin_id], n)
            for bin_id, n in queries_per_bin.items()
        }
        leaf_bin_sizes = [
            (leaf, *bin_sizes[bin_id])
            for leaf, bin_id in leaf_to_bin.items()
            if bin_id in bin_sizes
        ]
        spark = self.rows.sparkSession
        schema = "bin long, rows long, queries long"
        bin_lookup = spark.createDataFrame(list(bin_sizes.values()), schema)
        leaf_lookup = spark.createDataFrame(leaf_bin_sizes, f"leaf long, {schema}")

        def assign_salt(count_col: str) -> Column:
            return pmod(xxhash64("vec_id"), ceil(col(count_col) / tile_rows))

        def explode_salts(count_col: str) -> Column:
            return explode(sequence(lit(0), ceil(col(count_col) / tile_rows) - 1))

        salted_queries = routes.join(broadcast(bin_lookup), "bin").select(
            "*",
            explode_salts("rows").alias("row_part"),
            assign_salt("queries").alias("query_part"),
        )
        salted_rows = self.rows.join(broadcast(leaf_lookup), "leaf").select(
            "*",
            assign_salt("rows").alias("row_part"),
            explode_salts("queries").alias("query_part"),
        )
        dim = self._width

        def search_tile(tile_queries: pa.Table, rows: pa.Table) -> pa.Table:
            candidate_blocks = []
            if len(tile_queries) and len(rows):
                rows = _cap_duplicate_vectors(rows, dim, k)
                probed_leaves = pc.list_flatten(tile_queries["leaves"]).to_numpy()
                query_idx = pc.list_parent_indices(
                    tile_queries["leaves"].combine_chunks()
                ).to_numpy()
                leaves = column_to_numpy(rows, "leaf")
                bounds = [*find_run_starts(leaves), len(rows)]
                row_slices = map(slice, bounds, bounds[1:])
                candidate_blocks = (
                    (query_idx[probed_leaves == leaves[row_slice.start]], row_slice)
                    for row_slice in row_slices
                )
            return _find_top_k_matches(tile_queries, rows, candidate_blocks, dim, k)

        tile_keys = ["bin", "row_part", "query_part"]
        tiles = salted_queries.groupBy(*tile_keys).cogroup(
            salted_rows.groupBy(*tile_keys)
        )
        matches = _rank_top_k(tiles.applyInArrow(search_tile, _MATCH_SCHEMA), k)
        return matches.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Return each query's approximate top k as `query_id`, `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches the
    vector with its own id, and matches all others if there are fewer than k. Ties go to the
    smaller id. `leaf_visits` and `calibrated_recall` report the calibration result on every row.

    Vectors that are null, all zero or contain a null or non-finite component are excluded, and
    shorter ones are zero-padded. Rows are deduplicated by id, keeping the smallest vector, and rows
    with a null id are dropped. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index = TreeIndex.build(vectors)
    calibration = index.calibrate(queries, k, recall)
    return (
        index.search(queries, k, calibration.leaf_visits)
        .withColumn("leaf_visits", lit(calibration.leaf_visits))
        .withColumn("calibrated_recall", lit(calibration.recall))
    )
