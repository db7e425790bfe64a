"""Sharding by balanced label propagation, based on Ugander and Backstrom (2013).

Linked documents are first assigned round-robin. In each round, every document requests the shard
with most of its neighbours, and quotas limit the moves to what shard capacity allows. Unlinked
documents do not affect the edge cut, so they skip propagation and fill the remaining capacity.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from liftwise.llm.corpus import (
    deduplicate_by_key,
    materialise,
    text_or_empty,
    join_results,
)
from liftwise.llm.lanes import with_group_leader, with_shuffled_offset
from liftwise.operators.joins import salted_join
from liftwise.operators.ordering import with_running_aggregate
from liftwise.session import get_shuffle_partitions
from liftwise.sources.scratch import temporary_folder

# Quotas are computed from one count per pair of shards, so this bounds the size of that table.
MAX_SHARDS = 1024

# Stop propagation when two consecutive rounds together reduce the edge cut by less than this fraction.
_MIN_PROGRESS = 0.01

Moves = Mapping[tuple[int, int], int]


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each duplicate to the first document with the same text, avoiding all-pairs links."""
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    digests = materialise(deduplicate_by_key(docs).select("doc_id", digest), "digests")
    links = with_group_leader(digests, ["digest"]).filter(
        col("doc_id") != col("leader")
    )
    return links.select("doc_id", col("leader").alias("neighbour"))


def compute_move_quotas(requests: Moves, capacities: Sequence[int]) -> Moves:
    """Compute how many of the requested moves are allowed for each (source, target) shard pair.

    Documents that stay in place are listed as moves from their shard to itself. Opposite moves
    cancel out and are always allowed. The rest use capacity in the target and free it in the source.
    """
    free_capacity = list(capacities)
    for (source, _), num_docs in requests.items():
        free_capacity[source] -= num_docs
    moves = {
        move: requested
        for move, requested in sorted(requests.items())
        if move[0] != move[1]
    }
    quotas = {
        move: min(requested, moves.get(move[::-1], 0))
        for move, requested in moves.items()
    }
    for source, target in [*moves, *reversed(moves)]:
        extra = min(
            moves[source, target] - quotas[source, target], free_capacity[target]
        )
        quotas[source, target] += extra
        free_capacity[target] -= extra
        free_capacity[source] += extra
    return quotas


def _count_neighbour_votes(
    edges: DataFrame, assignments: DataFrame, vote: Column
) -> DataFrame:
    """Count each document's neighbour votes per shard, where `vote` is the shard voted for.

    `wish` is the shard with the most votes, with ties going to the current shard. `gain` is its
    margin over the current shard, and `cut` counts the votes for all shards but the current one.
    """
    neighbour_assignments = assignments.withColumnRenamed("doc_id", "neighbour")
    vote_counts = (
        salted_join(edges, neighbour_assignments, "neighbour", counted_in="degree")
        .groupBy("doc_id", vote.alias("choice"))
        .agg(count("*").alias("votes"))
    )
    is_current_shard = col("choice") == col("shard")
    current_shard_votes = F.sum(when(is_current_shard, col("votes")).otherwise(0))
    best_shard = max_by(
        "choice", struct("votes", is_current_shard, xxhash64("doc_id", "choice"))
    )
    return (
        assignments.join(vote_counts, "doc_id", "left")
        .fillna({"votes": 0})
        .groupBy("doc_id", "degree", "shard")
        .agg(
            coalesce(best_shard, "shard").alias("wish"),
            (F.max("votes") - current_shard_votes).alias("gain"),
            (F.sum("votes") - current_shard_votes).alias("cut"),
        )
    )


def _apply_moves(preferences: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Apply the requested moves up to their quotas, in descending order of gain."""
    spark = preferences.sparkSession
    counts = preferences.groupBy("shard", "wish").count().collect()
    requests = {(source, target): num_docs for source, target, num_docs in counts}
    quotas = compute_move_quotas(requests, capacities)
    capped_moves = [
        (*move, quota) for move, quota in quotas.items() if quota < requests[move]
    ]
    moved_columns = ["doc_id", "degree", col("wish").alias("shard")]
    if not capped_moves:
        return preferences.select(*moved_columns)

    limits = broadcast(
        spark.createDataFrame(capped_moves, "shard int, wish int, quota long")
    )
    preferences = preferences.join(limits, ["shard", "wish"], "left")
    num_partitions = get_shuffle_partitions(spark)
    band = pmod(xxhash64("doc_id"), lit(num_partitions)) - col("gain") * num_partitions
    ranked = with_running_aggregate(
        preferences.filter(col("quota").isNotNull()),
        F.sum,
        {"place": lit(1)},
        by=["shard", "wish"],
        band=band,
        order=["doc_id"],
    )
    new_shard = when(col("place") <= col("quota"), col("wish")).otherwise(col("shard"))
    uncapped = preferences.filter(col("quota").isNull()).select(*moved_columns)
    return uncapped.unionByName(
        ranked.select("doc_id", "degree", new_shard.alias("shard"))
    )


def _propagate_labels(
    edges: DataFrame,
    initial_assignments: DataFrame,
    capacities: Sequence[int],
    max_rounds: int,
    scratch_dir: str,
) -> DataFrame:
    """Refine the linked documents' shard assignments and return those with the smallest edge cut."""

    def evaluate(assignments: DataFrame) -> tuple[int, DataFrame]:
        preferences = _count_neighbour_votes(
            edges, materialise(assignments, "placement", scratch_dir), col("shard")
        )
        preferences = materialise(preferences, "poll", scratch_dir)
        return preferences.agg(F.sum("cut")).first()[0] or 0, preferences

    history = [evaluate(initial_assignments)]
    for round_index in range(max_rounds):
        edge_cut, preferences = history[-1]
        if edge_cut == 0 or (
            round_index >= 2 and edge_cut > history[-3][0] * (1 - _MIN_PROGRESS)
        ):
            break
        # Two neighbours that both acted on the first vote would swap shards and stay separated.
        # Recount with one of them voting for its target shard, alternating which one each round.
        neighbour_moves_first = (col("neighbour") < col("doc_id")) == (
            round_index % 2 == 0
        )
        vote = when(neighbour_moves_first, col("wish")).otherwise(col("shard"))
        revised_preferences = materialise(
            _count_neighbour_votes(edges, preferences, vote), "wishes", scratch_dir
        )
        history.append(evaluate(_apply_moves(revised_preferences, capacities)))
    return min(history, key=lambda result: result[0])[1].select("doc_id", "shard")


def _fill(unlinked: DataFrame, free_capacity: Sequence[int], seed: int) -> DataFrame:
    """Fill each shard's free capacity exactly with unlinked documents, in seeded random order."""
    cumulative_capacity = array(
        *(lit(end).cast("long") for end in accumulate(free_capacity))
    )
    shard = size(F.filter(cumulative_capacity, lambda end: end <= col("rank")))
    ranked = with_shuffled_offset(unlinked, "rank", lit(1), seed)
    return ranked.select("doc_id", shard.alias("shard"))


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    max_rounds: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Add a `shard`, co-locating linked documents where possible, and a consecutive `slot` in it.

    Shard sizes differ by at most one document, so a group larger than a shard is split. Slots are
    assigned in seeded random order. `links` has `doc_id` and `neighbour` columns and is treated as
    undirected. Duplicate links, self-links and links to null or unknown ids are ignored.

    Rows are deduplicated by id, and rows with a null id are dropped. Other columns are preserved
    unless an output column has the same name. Document text does not affect the assignment.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    docs = deduplicate_by_key(docs)
    ids = docs.select("doc_id")
    base_size, remainder = divmod(ids.count(), num_shards)
    capacities = [base_size + (shard < remainder) for shard in range(num_shards)]
    forward_edge = struct("doc_id", "neighbour")
    reverse_edge = struct(
        col("neighbour").alias("doc_id"), col("doc_id").alias("neighbour")
    )
    valid_links = links.filter(col("doc_id") != col("neighbour"))

    with temporary_folder(docs.sparkSession) as scratch_dir:
        edges = materialise(
            valid_links.select(inline(array(forward_edge, reverse_edge))).distinct(),
            "edges",
            scratch_dir,
        )
        degrees = edges.groupBy("doc_id").agg(count("*").alias("degree"))
        nodes = materialise(ids.join(degrees, "doc_id", "left"), "nodes", scratch_dir)
        initial_assignments = with_shuffled_offset(
            nodes.dropna(), "rank", lit(1), seed
        ).select(
            "doc_id", "degree", (col("rank") % num_shards).cast("int").alias("shard")
        )
        linked = _propagate_labels(
            edges, initial_assignments, capacities, max_rounds, scratch_dir
        )
        shard_sizes = Counter(dict(linked.groupBy("shard").count().collect()))
        free_capacity = [
            capacity - shard_sizes[shard] for shard, capacity in enumerate(capacities)
        ]
        unlinked = _fill(nodes.filter(col("degree").isNull()), free_capacity, seed)
        assignments = materialise(linked.unionByName(unlinked), "shards")
    return join_results(
        docs, with_shuffled_offset(assignments, "slot", lit(1), seed + 1, ["shard"])
    )
