"""Near-duplicate detection by SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within Hamming distance d differ in at most d // m bits in at least one of their m
segments. The index therefore has one hash table per segment. Each fingerprint probes a small
Hamming ball around each of its segments, and only the resulting candidates are compared in full.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_keys,
    xxhash64,
)

from liftwise.llm.batches import map_groups, column_to_numpy
from liftwise.llm.components import LINK_SCHEMA, connected_components, contract_to_stars
from liftwise.llm.corpus import (
    deduplicate_by_key,
    materialise,
    text_bytes,
    join_results,
)
from liftwise.llm.lanes import salted_lookup_join
from liftwise.operators.joins import salted_join
from liftwise.sources.scratch import temporary_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2

# A cell (hash bucket) that receives more fingerprints than this is re-indexed on its remaining bits.
MAX_CELL_SIZE = 1024

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_PROBE_BATCH_SIZE = 4096


def _to_signed(bits: int) -> int:
    return bits - (bits >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    hashes = np.fromiter(hashes, ">u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, including
    duplicates. ASCII letters are lowercased first. A text with fewer than `shingle_words` words is
    treated as one shingle, and a text with no words hashes to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_bytes())


def _split_bits(mask: int, num_parts: int) -> list[int]:
    """Split the set bits of `mask` into `num_parts` consecutive submasks of nearly equal size."""
    bits = [1 << bit for bit in range(_FINGERPRINT_BITS) if mask >> bit & 1]
    return [
        sum(bits[len(bits) * k // num_parts : len(bits) * (k + 1) // num_parts])
        for k in range(num_parts)
    ]


def _hamming_ball(mask: int, radius: int) -> list[int]:
    """Return every XOR mask that flips between 1 and `radius` of the bits set in `mask`."""
    bits = _split_bits(mask, mask.bit_count())
    return [
        sum(flips)
        for size in range(1, radius + 1)
        for flips in combinations(bits, size)
    ]


def _mask_literal(bits: int) -> Column:
    return lit(_to_signed(bits)).cast("long")


def _mask_map_literal(mask_map: Mapping[int, Sequence[int]]) -> Column:
    """Build a map literal from bitmasks to arrays of bitmasks."""
    values = (
        array(*map(_mask_literal, masks)).cast("array<long>")
        for masks in mask_map.values()
    )
    return map_from_arrays(array(*map(_mask_literal, mask_map)), array(*values))


def _build_table_probes(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    num_segments: int,
    scratch_dir: str,
) -> DataFrame:
    """Return one row per fingerprint and non-empty `cell` it is indexed in (`listed`) or probes.

    The Hamming ball is enumerated once per distinct segment value rather than per fingerprint. For
    each pair of values, only the larger probes the smaller. `free` masks the bits outside the segment.
    """
    masks = _split_bits(2**_FINGERPRINT_BITS - 1, num_segments)
    hamming_balls = _mask_map_literal(
        {mask: _hamming_ball(mask, max_distance // num_segments) for mask in masks}
    )
    entries = (
        distinct_fingerprints.withColumn("segment", explode(map_keys(hamming_balls)))
        .withColumn("value", col("fingerprint").bitwiseAND(col("segment")))
        .withColumns(
            {"cell": xxhash64("segment", "value"), "free": bitwise_not("segment")}
        )
    )
    occupied_cells = materialise(
        entries.groupBy("cell", "segment", "value").count(), "cells", scratch_dir
    )
    probe_value = col("value").bitwiseXOR(col("flips"))
    matches = (
        occupied_cells.withColumn("flips", explode(hamming_balls[col("segment")]))
        .filter(probe_value < col("value"))
        .select("cell", "count", xxhash64("segment", probe_value).alias("match"))
        .join(occupied_cells.select(col("cell").alias("match")), "match", "left_semi")
        .groupBy("cell")
        .agg(F.max("count").alias("count"), collect_list("match").alias("matches"))
    )
    probes = salted_join(
        entries,
        materialise(matches, "matches", scratch_dir),
        "cell",
        counted_in="count",
    )
    common_columns = ["free", "node", "fingerprint"]
    return entries.select(
        "cell", *common_columns, lit(True).alias("listed")
    ).unionByName(
        probes.select(
            explode("matches").alias("cell"),
            *common_columns,
            lit(False).alias("listed")
        )
    )


def _split_oversized_cells(
    visits: DataFrame, max_distance: int, max_cell_size: int, scratch_dir: str
) -> Iterator[DataFrame]:
    """Split oversized cells without losing matches, and yield the rows of all non-singleton cells.

    The free bits of an oversized cell are split into `max_distance` + 1 parts. Two near-duplicate
    fingerprints match exactly on at least one part, so they share the new cell for that part and
    value. A cell with too few free bits to split is necessarily small.
    """
    while True:
        visits = materialise(visits, "visits", scratch_dir)
        candidate_cells = visits.groupBy("cell").count().filter(col("count") > 1)
        candidates = salted_join(
            visits,
            materialise(candidate_cells, "cells", scratch_dir),
            "cell",
            counted_in="count",
        )
        candidates = materialise(candidates, "visits", scratch_dir)
        is_oversized = (col("count") > max_cell_size) & (
            bit_count("free") > max_distance
        )
        yield candidates.filter(~is_oversized)

        oversized = candidates.filter(is_oversized)
        # The masks depend only on the parameters and the split depth, so there are few to collect.
        masks = [
            row.free % 2**_FINGERPRINT_BITS
            for row in oversized.select("free").distinct().collect()
        ]
        if not masks:
            return
        submasks = _mask_map_literal(
            {mask: _split_bits(mask, max_distance + 1) for mask in masks}
        )
        submask = col("part")
        visits = oversized.withColumn("part", explode(submasks[col("free")])).select(
            xxhash64("cell", submask, submask.bitwiseAND(col("fingerprint"))).alias(
                "cell"
            ),
            submask.bitwiseXOR(col("free")).alias("free"),
            "node",
            "fingerprint",
            "listed",
        )


def _verify_candidates(visits: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each cell's entries with its other rows; return enough links to connect the matches."""
    visits = visits.sort_by([("cell", "ascending"), ("listed", "descending")])
    cells = column_to_numpy(visits, "cell")
    nodes = column_to_numpy(visits, "node")
    fingerprints = column_to_numpy(visits, "fingerprint").view(np.uint64)
    entries = np.flatnonzero(column_to_numpy(visits, "listed"))
    cell_ends = np.searchsorted(cells, cells, side="right")
    left, right, offset = [], [], 0
    while len(entries):
        offset += 1
        entries = entries[entries + offset < cell_ends[entries]]
        matches = entries[
            np.bitwise_count(fingerprints[entries] ^ fingerprints[entries + offset])
            <= max_distance
        ]
        left.append(nodes[matches])
        right.append(nodes[matches + offset])
    return contract_to_stars(
        np.concatenate([nodes[:0], *left]), np.concatenate([nodes[:0], *right])
    )


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = SEGMENTS,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Add `component_id` to a materialised table of `doc_id` and `fingerprint`.

    Fingerprints are deduplicated before the search. `num_segments` and `max_cell_size` affect only
    performance, not the result.
    """
    if not (
        0 <= max_distance < _FINGERPRINT_BITS and 1 <= num_segments <= _FINGERPRINT_BITS
    ):
        raise ValueError("max_distance must be 0 to 63, and segments 1 to 64")
    with temporary_folder(fingerprints.sparkSession) as scratch_dir:
        distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node")
        )
        distinct_fingerprints = materialise(
            distinct_fingerprints, "classes", scratch_dir
        )
        probes = _build_table_probes(
            distinct_fingerprints, max_distance, num_segments, scratch_dir
        )
        candidates = reduce(
            DataFrame.union,
            _split_oversized_cells(probes, max_distance, max_cell_size, scratch_dir),
        )
        links = map_groups(
            candidates.select("cell", "node", "fingerprint", "listed"),
            "cell",
            partial(_verify_candidates, max_distance=max_distance),
            LINK_SCHEMA,
            _PROBE_BATCH_SIZE,
        )
        labels = distinct_fingerprints.join(
            connected_components(links), "node", "left"
        ).select("fingerprint", coalesce("parent", "node").alias("component_id"))
        return salted_lookup_join(
            fingerprints, materialise(labels, "labels"), "fingerprint"
        )


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Rows are deduplicated by id, and rows with a null
    id are dropped. Other columns are preserved unless an output column has the same name.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    docs = deduplicate_by_key(docs)
    fingerprints = docs.select(
        col("doc_id").cast("long"), fingerprint(shingle_words).alias("fingerprint")
    )
    # Use enough segments to keep the radius of each Hamming ball at most 1.
    num_segments = max(SEGMENTS, max_distance // 2 + 1)
    return join_results(
        docs,
        hamming_components(
            materialise(fingerprints, "prints"), max_distance, num_segments
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, with its columns unchanged."""
    marked = mark_near_duplicates(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    representatives = marked.filter(col("doc_id") == col("component_id"))
    return deduplicate_by_key(docs).join(representatives, "doc_id", "left_semi")
