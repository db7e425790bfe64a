"""Pack examples into training sequences using vector bin packing.

A sequence is a bin with three capacities. Following the dot-product heuristic of Panigrahy et al.
(2011), the open sequence always takes the piece whose demand vector best aligns with its remaining
capacity, so pieces with many loss tokens are packed alongside pieces with few.

`pack` never splits a piece, as required for instruction data. `pack_tightly` also splits some
pieces of plain documents if their lengths do not add up to full sequences.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    char,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from liftwise.llm.batches import column_to_numpy
from liftwise.llm.corpus import materialise
from liftwise.llm.lanes import with_sorted_offsets
from liftwise.llm.tokens import ID_TYPE, Vocabulary, tokenize
from liftwise.operators.ordering import value_band, with_running_aggregate

# Number of consecutive pieces packed together as one pool. This bounds the work per task and keeps
# the sequences close to the order of their pieces.
POOL_PIECES = 4096

# Documents are split to fill gaps only if a pool's padding ratio would exceed this threshold.
MAX_PADDING = 0.01

# A placement covers `length` tokens of a piece, starting after its first `skipped` tokens.
_PLACEMENT_COLUMNS = ("piece", "skipped", "length", "sequence_id", "offset")


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, pieces and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")

    @property
    def longest_piece(self) -> int:
        """The maximum length that fits an empty sequence even if every token is a loss token."""
        return min(self.tokens, self.loss_tokens)


def bin_pack_pieces(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each piece in a pool. Ties go to the earlier piece."""
    length_order = np.argsort(lengths, kind="stable")
    lengths = lengths[length_order]
    loss_tokens = loss_tokens[length_order]
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens])
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    demand_ratios = demands / capacity[:, None]
    if (demand_ratios > 1).any():
        raise ValueError("a piece exceeds the limits on its own")
    # Weight each dimension by the pool's mean demand, so the bottleneck has the most influence.
    weights = demand_ratios.mean(axis=1) / capacity

    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    is_unplaced = np.ones(len(lengths), bool)
    sequence_id = 0
    remaining = capacity
    num_placed = 0
    while num_placed < len(lengths):
        cutoff = lengths.searchsorted(remaining[0], side="right") if remaining[1] else 0
        fits = is_unplaced[:cutoff] & (loss_tokens[:cutoff] <= remaining[2])
        if not fits.any():
            sequence_id, remaining = sequence_id + 1, capacity
            continue
        best = ((weights * remaining) @ demand_ratios[:, :cutoff] * fits).argmax()
        sequence_ids[length_order[best]], offsets[length_order[best]] = (
            sequence_id,
            limits.tokens - remaining[0],
        )
        is_unplaced[best], remaining, num_placed = (
            False,
            remaining - demands[:, best],
            num_placed + 1,
        )
    return sequence_ids, offsets


def compact_sequences(
    lengths: np.ndarray,
    sequence_ids: np.ndarray,
    offsets: np.ndarray,
    limits: SequenceLimits,
    max_padding: float,
) -> np.ndarray:
    """Move pieces from a pool's emptiest sequences into the largest gaps, splitting as needed.

    Returns one row of `_PLACEMENT_COLUMNS` per part. Only as many sequences are emptied as
    `max_padding` requires. Any overflow goes back into them in its original order, so it fits.
    Every piece must be non-empty, and all its tokens are treated as loss tokens.
    """
    capacity = limits.longest_piece
    token_counts = np.bincount(sequence_ids, lengths).astype(np.int64)
    segment_counts = np.bincount(sequence_ids)
    ideal_count = token_counts.sum() / capacity
    min_count = math.ceil(max(ideal_count, len(lengths) / limits.segments))
    excess_count = len(token_counts) - max(
        min_count, math.floor(ideal_count / (1 - max_padding))
    )
    emptied_ids, retained_ids = np.split(
        np.argsort(token_counts, kind="stable"), [max(excess_count, 0)]
    )
    token_counts[emptied_ids] = segment_counts[emptied_ids] = 0

    pieces = np.lexsort([offsets, sequence_ids])
    should_move = np.isin(sequence_ids[pieces], emptied_ids)
    targets = iter([*retained_ids, *emptied_ids])
    target, placements = next(targets), []
    for piece in pieces[should_move]:
        skipped = 0
        while skipped < lengths[piece]:
            while (
                token_counts[target] == capacity
                or segment_counts[target] == limits.segments
            ):
                target = next(targets)
            length = min(lengths[piece] - skipped, capacity - token_counts[target])
            placements.append((piece, skipped, length, target, token_counts[target]))
            token_counts[target] += length
            segment_counts[target] += 1
            skipped += length
    return np.vstack(
        [
            _unsplit_placements(lengths, sequence_ids, offsets)[pieces[~should_move]],
            *placements,
        ]
    )


def _unsplit_placements(
    lengths: np.ndarray, sequence_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    pieces = np.arange(len(lengths))
    return np.column_stack(
        [pieces, np.zeros_like(pieces), lengths, sequence_ids, offsets]
    )


def _assign_piece_ids(pieces: DataFrame) -> DataFrame:
    """Wrap each piece in a `row` struct with a `piece` id, materialised to keep the ids stable."""
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    return materialise(
        rows.withColumn("piece", monotonically_increasing_id()), "pieces"
    )


def _compute_placements(
    pieces_with_ids: DataFrame,
    order: Sequence[str],
    limits: SequenceLimits,
    pool_pieces: int,
    max_padding: float | None = None,
) -> DataFrame:
    """Bin-pack each pool using only token counts. No piece is split if `max_padding` is None."""
    if pool_pieces < 1:
        raise ValueError("pool_pieces must be at least 1")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        lengths = column_to_numpy(pool, "length")
        sequence_ids, offsets = bin_pack_pieces(
            lengths, column_to_numpy(pool, "loss"), limits
        )
        if max_padding is None:
            placements = _unsplit_placements(lengths, sequence_ids, offsets)
        else:
            placements = compact_sequences(
                lengths, sequence_ids, offsets, limits, max_padding
            )
        piece_idx, skipped, length, local_sequence_id, offset = placements.T
        piece_id = column_to_numpy(pool, "piece")[piece_idx]
        sequence_id = pool["rank"][0].as_py() + local_sequence_id
        columns = [
            piece_id,
            skipped,
            length,
            sequence_id,
            offset,
            length < lengths[piece_idx],
        ]
        return pa.table(columns, [*_PLACEMENT_COLUMNS, "is_cut"])

    demands = pieces_with_ids.select(
        "piece",
        struct(*(col("row")[name].alias(name) for name in order)).alias("order"),
        greatest(col("row.length").cast("long"), lit(0)).alias("length"),
        greatest(col("row.loss_tokens").cast("long"), lit(0)).alias("loss"),
    )
    schema = ", ".join(
        [*(f"{name} long" for name in _PLACEMENT_COLUMNS), "is_cut boolean"]
    )
    return (
        with_sorted_offsets(demands, ["order", "piece"], rank=lit(1))
        .withColumn("pool", col("rank") - col("rank") % pool_pieces)
        .drop("order")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def pack(
    pieces: DataFrame,
    order: Sequence[str],
    limits: SequenceLimits,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Add a `sequence_id` and `offset` to pieces that have a `length` and `loss_tokens`.

    Pieces are sorted by `order` and grouped into pools. Sequence ids increase across pools but are
    not contiguous. Every row is placed, including duplicates. Null counts are treated as 0, and a
    piece that exceeds the limits on its own raises an error. Other columns pass through, unless
    they share a name with an output column, and are shuffled only once.
    """
    pieces_with_ids = _assign_piece_ids(pieces)
    placements = _compute_placements(pieces_with_ids, order, limits, pool_pieces)
    return pieces_with_ids.join(placements, "piece").select(
        "row.*", "sequence_id", "offset"
    )


def pack_tightly(
    pieces: DataFrame,
    order: Sequence[str],
    limits: SequenceLimits,
    max_padding: float = MAX_PADDING,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """`pack` the output of `split_documents`, splitting pieces in pools that exceed `max_padding`.

    Excess padding remains only due to the segment limit, or if it is under one sequence per pool.
    Each part of a split piece is a row with its own `start`, `length`, `loss_tokens` and
    `token_ids`. Every row also gets the CRC-32 of its token ids as `ids_crc32`.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be at least 0 and below 1")
    pieces_with_ids = _assign_piece_ids(
        pieces.withColumn("ids_crc32", crc32("token_ids"))
    )
    placements = materialise(
        _compute_placements(pieces_with_ids, order, limits, pool_pieces, max_padding),
        "places",
    )
    skipped = col("skipped")
    length = col("length")
    bytes_per_id = ID_TYPE.itemsize
    token_ids = substring(
        "row.token_ids", skipped * bytes_per_id + 1, length * bytes_per_id
    )
    split_row = (
        col("row")
        .withField("start", col("row.start") + skipped)
        .withField("length", length)
        .withField("loss_tokens", length)
        .withField("token_ids", token_ids)
        .withField("ids_crc32", crc32(token_ids))
    )
    # Join unsplit pieces separately so their token ids are shuffled only if the caller reads them.
    unsplit_pieces = pieces_with_ids.join(placements.filter(~col("is_cut")), "piece")
    split_pieces = pieces_with_ids.join(
        materialise(placements.filter("is_cut"), "cuts"), "piece"
    ).withColumn("row", split_row)
    output_cols = ["row.*", "sequence_id", "offset"]
    return unsplit_pieces.select(*output_cols).union(split_pieces.select(*output_cols))


def split_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Split documents into pieces as described in `tokenize`. Every token is a loss token.

    Each row is an example, so documents repeated by a data mix and documents with null ids are kept.
    """
    pieces = tokenize(docs, vocabulary, limits.longest_piece, passthrough_cols)
    return pieces.withColumn("loss_tokens", col("length"))


def _concat_binary(parts: Column) -> Column:
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))


def build_conversation_pieces(
    turns: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits,
    loss_role: str = "assistant",
) -> DataFrame:
    """Concatenate the turns of each `conv_id` into pieces, with loss only on `loss_role` turns.

    Each turn ends with the end token id. A conversation is split only if it is longer than
    `limits.longest_piece`. `loss_mask` has one byte per token, set to 1 for loss tokens.

    Rows are deduplicated. Turns are ordered by `turn` (nulls first), then by role and text hash.
    Null text is treated as empty, null roles are masked from the loss, and rows with a null
    `conv_id` are dropped.
    """
    max_length = limits.longest_piece
    distinct_turns = (
        turns.select("conv_id", "turn", "role", "text")
        .dropna(subset="conv_id")
        .distinct()
    )
    passthrough_cols = ["conv_id", "turn", "role", xxhash64("text").alias("variant")]
    tokenized_turns = materialise(
        tokenize(distinct_turns, vocabulary, max_length, passthrough_cols), "turns"
    )
    turns_with_offsets = with_running_aggregate(
        tokenized_turns,
        F.sum,
        {"end": col("length")},
        by=["conv_id"],
        band=value_band("turn"),
        order=["turn", "role", "variant", "start"],
    )
    begin = col("end") - col("length")
    end = col("end")
    slice_start = greatest(begin, "start")
    slice_end = least(end, col("start") + max_length)
    bytes_per_id = ID_TYPE.itemsize
    token_ids = substring(
        "token_ids",
        (slice_start - begin) * bytes_per_id + 1,
        (slice_end - slice_start) * bytes_per_id,
    )
    is_loss_role = col("role").eqNullSafe(loss_role).cast("int")
    mask = repeat(char(is_loss_role), (slice_end - slice_start).cast("int")).cast(
        "binary"
    )
    parts = sort_array(
        collect_list(struct(slice_start, token_ids.alias("ids"), mask.alias("mask")))
    )
    piece_starts = sequence(begin - begin % max_length, end - 1, lit(max_length))
    return (
        turns_with_offsets.withColumn("start", explode(piece_starts))
        .groupBy("conv_id", "start")
        .agg(
            F.sum(slice_end - slice_start).alias("length"),
            F.sum((slice_end - slice_start) * is_loss_role).alias("loss_tokens"),
            _concat_binary(parts["ids"]).alias("token_ids"),
            _concat_binary(parts["mask"]).alias("loss_mask"),
        )
    )


def sequences(
    packed: DataFrame, payload_cols: Sequence[str] = ("token_ids",)
) -> DataFrame:
    """Return one row per sequence with `segment_lengths` and binary payloads concatenated in order."""
    parts = sort_array(collect_list(struct("offset", "length", *payload_cols)))
    return packed.groupBy("sequence_id").agg(
        parts["length"].alias("segment_lengths"),
        *(_concat_binary(parts[name]).alias(name) for name in payload_cols),
    )
