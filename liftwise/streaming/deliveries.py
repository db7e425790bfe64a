"""Event deduplication across batches, regardless of how late the duplicates arrive."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    struct,
)

from liftwise.functions.bit_sets import BLOCK_SIZE, bit_mask, block_index, has_bit
from liftwise.operators.joins import prefilter_by_keys
from liftwise.operators.shaping import union_all
from liftwise.sources.versioned import Draft

_SEEN = "seen_ids"

# A batch that touches at most this many ranges of about a million ids reads only those ranges.
MAX_ID_RANGES = 64
_RANGE_BITS = 14


def _merge_bitmaps(id_sets: DataFrame) -> DataFrame:
    return id_sets.groupBy("block").agg(bit_or("ids").alias("ids"))


def _merge_and_sort_bitmaps(id_sets: DataFrame) -> DataFrame:
    return _merge_bitmaps(id_sets.repartitionByRange("block")).sortWithinPartitions(
        "block"
    )


def _build_block_filter(id_sets: DataFrame) -> Column:
    """Build a pushdown predicate that matches these blocks and lets Parquet skip most others."""
    ranges = id_sets.groupBy(shiftright("block", _RANGE_BITS)).agg(
        F.min("block"), F.max("block")
    )
    bounds = ranges.limit(MAX_ID_RANGES + 1).collect()
    predicates = (col("block").between(lower, upper) for _, lower, upper in bounds)
    return reduce(operator.or_, predicates, lit(len(bounds) > MAX_ID_RANGES))


def _find_duplicate_ids(batch_bitmaps: DataFrame, seen_bitmaps: DataFrame) -> DataFrame:
    """Return each `event_id` present in both the batch's bitmaps and the previously seen ones."""
    (seen_bitmaps,) = prefilter_by_keys(
        batch_bitmaps, "block", seen_bitmaps.filter(_build_block_filter(batch_bitmaps))
    )
    return (
        union_all([seen_bitmaps, batch_bitmaps.withColumnRenamed("ids", "arrived")])
        .groupBy("block")
        .agg(bit_or("ids").bitwiseAND(bit_or("arrived")).alias("ids"))
        .filter(col("ids") != 0)
        .withColumn("place", explode(sequence(lit(0), lit(BLOCK_SIZE - 1))))
        .filter(has_bit("ids", col("place")))
        .select((col("block") * BLOCK_SIZE + col("place")).alias("event_id"))
    )


def deduplicate_events(events: DataFrame, draft: Draft) -> DataFrame:
    """Return the earliest row for each `event_id` not seen in a previous batch.

    Duplicates are not bounded by a watermark, so every id must be retained. Ids are stored as
    bitmaps in the draft's `seen_ids` table, which is far smaller than the events or a state store
    entry per id. Compaction sorts that table, so a small batch scans little of it.
    """
    id_masks = events.select(
        block_index("event_id").alias("block"), bit_mask("event_id").alias("ids")
    )
    seen_bitmaps = draft.read(_SEEN) if _SEEN in draft.tables else None
    batch_bitmaps = draft.append(_SEEN, _merge_bitmaps(id_masks))
    draft.compact(_SEEN, _merge_and_sort_bitmaps)

    payload_columns = [
        name for name in events.columns if name not in ("event_id", "received_at")
    ]
    earliest = events.groupBy("event_id").agg(
        F.min(struct("received_at", *payload_columns)).alias("row")
    )
    if seen_bitmaps is not None:
        # The rows are already partitioned and sorted by id, so a sort-merge join won't reshuffle
        # them. Without the hint, the planner would estimate the size of the duplicates from their
        # far smaller bitmaps and might broadcast too many rows.
        duplicate_ids = _find_duplicate_ids(batch_bitmaps, seen_bitmaps).hint("merge")
        earliest = earliest.join(duplicate_ids, "event_id", "left_anti")
    return earliest.select("event_id", "row.*").select(*events.columns)
