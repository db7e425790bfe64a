"""Exact substring deduplication: remove every long substring that is repeated in a corpus.

The suffix array of a whole corpus would not fit on one machine, so fixed-length windows are
partitioned by anchor. Identical windows always have the same anchor.

1. Count anchors without shuffling their text. A window with a unique anchor cannot repeat.
2. Shuffle the remaining runs of windows with their bytes, aggregating identical runs into one row
   with a count.
3. Suffix-sort blocks of complete anchor groups and count each window's occurrences using the
   Burrows-Wheeler transform. Groups too large for a block are repartitioned by longer anchors.

Only unique windows are joined back to the documents. Each has a single position, so common passages
cause no join fan-out. Hashes are used only for partitioning; equality is checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from liftwise.llm.anchors import compute_anchor_runs
from liftwise.llm.batches import (
    Batches,
    to_binary_array,
    rebatch_by_bytes,
    flatten_binary,
    map_groups,
    column_to_numpy,
    concat_ranges,
)
from liftwise.llm.burrows_wheeler import count_occurrences
from liftwise.llm.corpus import let, deduplicate_by_key, materialise, text_bytes
from liftwise.operators.joins import salted_join
from liftwise.sources.scratch import temporary_folder

MIN_BYTES = 200

# Upper bound on the text in a block and, separately, in the block's last anchor group.
BLOCK_BYTES = 1 << 18

_BATCH_BYTES = 1 << 20
_RUN_SCHEMA = "doc_id long, start long, end long"


def _split_into_anchor_runs(
    texts: DataFrame, length: int, anchor_bytes: int, with_content: bool
) -> DataFrame:
    """Split (`doc_id`, `start`, `copies`, `content`) rows into runs of windows sharing an `anchor`.

    `start` and `end` give the range of window start offsets in the document. `places` is the
    number of times the anchor occurs within the run.
    """
    # Runs overlap more as anchors get longer, so shrink the input batches to compensate.
    batch_bytes = max(_BATCH_BYTES * (length - anchor_bytes + 1) // (2 * length), 1)

    def split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "content", batch_bytes):
            data, offsets = flatten_binary(batch["content"])
            runs = compute_anchor_runs(data, offsets, length, anchor_bytes)
            starts = column_to_numpy(batch, "start")[runs.owners] + runs.starts
            columns = {
                "doc_id": column_to_numpy(batch, "doc_id")[runs.owners],
                "start": starts,
                "end": starts + runs.windows,
                "anchor": runs.anchors,
                "places": runs.places,
                "copies": column_to_numpy(batch, "copies")[runs.owners],
            }
            if with_content:
                sizes = runs.windows + length - 1
                run_data = data[
                    concat_ranges(offsets[runs.owners] + runs.starts, sizes)
                ]
                columns["content"] = to_binary_array(
                    run_data, sizes, like=batch["content"]
                )
            yield pa.record_batch(columns)

    schema = f"{_RUN_SCHEMA}, anchor long, places long, copies long"
    return texts.mapInArrow(
        split_batches, f"{schema}, content binary" if with_content else schema
    )


def _complement_spans(spans: Column, size: Column) -> Column:
    """Return the gaps in [0, `size`) left by `spans`, which must ascend in `start` and `end`."""
    return let(
        spans,
        lambda covered: F.filter(
            zip_with(
                array_prepend(covered["end"], lit(0).cast("long")),
                array_append(covered["start"], size.cast("long")),
                lambda start, end: struct(start.alias("start"), end.alias("end")),
            ),
            lambda gap: gap["start"] < gap["end"],
        ),
    )


def _merge_runs_per_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs, merging adjacent ones by taking the complement twice."""
    spans = sort_array(collect_list(struct("start", "end")))
    doc_spans = runs.groupBy("doc_id").agg(
        spans.alias("spans"), F.max("end").alias("end")
    )
    merged = _complement_spans(_complement_spans(col("spans"), col("end")), col("end"))
    return doc_spans.select("doc_id", merged.alias("unique"))


def _candidate_windows(length: int) -> Column:
    """Return the runs of windows in the document's `content` that are not listed in `unique`."""
    return _complement_spans(
        coalesce("unique", array()), F.length("content") - length + 1
    )


def _find_unique_anchor_windows(
    texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return, per document, the runs of windows whose anchor occurs only once in the corpus."""
    full_texts = texts.withColumns(
        {"start": lit(0).cast("long"), "copies": lit(1).cast("long")}
    )
    position_aggs = (F.min(name).alias(name) for name in ("doc_id", "start", "end"))
    by_anchor = _split_into_anchor_runs(
        full_texts, length, anchor_bytes, with_content=False
    ).groupBy("anchor")
    unique_anchor_runs = by_anchor.agg(
        F.sum("places").alias("places"), *position_aggs
    ).filter(col("places") == 1)
    return _merge_runs_per_document(unique_anchor_runs)


def _extract_candidate_spans(
    texts: DataFrame, unique_anchor_runs: DataFrame, length: int
) -> DataFrame:
    """Extract the text of all windows outside `unique_anchor_runs`, in chunks of bounded size."""

    def split_run(content: Column, run: Column) -> Column:
        def extract_chunk(start: Column) -> Column:
            size = least(run["end"] - start, lit(BLOCK_BYTES)) + length - 1
            text = substring(content, start + 1, size)
            return struct(start.alias("start"), text.alias("content"))

        return transform(
            sequence(run["start"], run["end"] - 1, lit(BLOCK_BYTES)), extract_chunk
        )

    chunks = let(
        col("content"),
        lambda content: transform(
            _candidate_windows(length), lambda run: split_run(content, run)
        ),
    )
    return texts.join(unique_anchor_runs, "doc_id", "left").select(
        "doc_id", lit(1).cast("long").alias("copies"), inline(flatten(chunks))
    )


def _split_anchor_groups(
    texts: DataFrame,
    length: int,
    anchor_sizes: list[int],
    max_group_runs: int,
    scratch_dir: str,
) -> Iterator[DataFrame]:
    """Yield distinct runs with their `copies` count, at most `max_group_runs` runs per anchor.

    The last anchor size equals the window length, which leaves one distinct run per anchor.
    """
    for anchor_bytes in anchor_sizes:
        position_aggs = (F.min(name).alias(name) for name in ("doc_id", "start"))
        anchor_runs = _split_into_anchor_runs(
            texts, length, anchor_bytes, with_content=True
        )
        distinct = anchor_runs.groupBy("anchor", "content").agg(
            F.sum("copies").alias("copies"), *position_aggs
        )
        runs = materialise(distinct, "runs", scratch_dir)
        oversized = runs.groupBy("anchor").count().filter(col("count") > max_group_runs)
        if (
            anchor_bytes == length
            or (oversized := materialise(oversized, "crowded", scratch_dir)).isEmpty()
        ):
            yield runs
            return
        marked = salted_join(runs, oversized, "anchor", "left", counted_in="count")
        yield marked.filter(col("count").isNull()).drop("count")
        texts = marked.filter(col("count").isNotNull()).drop("anchor", "count")


def _unique_windows_in_block(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of windows that occur exactly once in a block of complete anchor groups."""
    data, offsets = flatten_binary(block["content"])
    is_unique = (
        count_occurrences(data, offsets, column_to_numpy(block, "copies"), length) == 1
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_unique, prepend=False, append=False)).reshape(-1, 2).T
    )
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    shift = column_to_numpy(block, "start")[row_indices] - offsets[row_indices]
    return pa.record_batch(
        {
            "doc_id": column_to_numpy(block, "doc_id")[row_indices],
            "start": starts + shift,
            "end": ends + shift,
        }
    )


def _find_unique_windows(texts: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Return the sorted runs of windows unique in the corpus, for each document that has any."""
    anchor_sizes = sorted({max(length * eighths // 8, 1) for eighths in (2, 5, 7, 8)})
    runs_per_block = block_bytes // (2 * length)
    with temporary_folder(texts.sparkSession) as scratch_dir:
        unique_anchor_runs = materialise(
            _find_unique_anchor_windows(texts, length, anchor_sizes[0]),
            "lone",
            scratch_dir,
        )
        candidates = _extract_candidate_spans(texts, unique_anchor_runs, length)
        groups = _split_anchor_groups(
            candidates, length, anchor_sizes, runs_per_block, scratch_dir
        )
        verified_runs = map_groups(
            reduce(DataFrame.unionByName, groups),
            "anchor",
            partial(_unique_windows_in_block, length=length),
            _RUN_SCHEMA,
            runs_per_block,
        )
        by_doc = unique_anchor_runs.unionByName(
            _merge_runs_per_document(verified_runs)
        ).groupBy("doc_id")
        unique_runs = sort_array(flatten(collect_list("unique"))).alias("unique")
        return materialise(by_doc.agg(unique_runs), "unique")


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove all bytes covered by a repeated substring of `min_bytes` UTF-8 bytes.

    All occurrences count, including overlapping ones and those within the same document. Substrings
    never cross document boundaries. Adds `removed_spans` (maximal removed byte ranges, as `start`
    and `end`), `kept_bytes` (the remaining bytes) and `kept_text` (the remaining text, with
    truncated characters replaced by U+FFFD).

    Nothing is removed from texts that are null, empty or shorter than `min_bytes`. Rows are
    deduplicated by id, and rows with a null id are dropped. Other columns are preserved unless an
    output column has the same name.
    """
    if not 2 <= min_bytes <= block_bytes // 2:
        raise ValueError(
            "min_bytes must be at least 2, and at most half of block_bytes"
        )
    docs = deduplicate_by_key(docs)
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("content"))
    unique_runs = _find_unique_windows(texts, min_bytes, block_bytes)

    def to_byte_span(run: Column) -> Column:
        return run.withField("end", run["end"] + min_bytes - 1)

    def concat_kept_spans(content: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return substring(content, span["start"] + 1, span["end"] - span["start"])

        return array_join(transform("kept", extract_span).cast("array<string>"), "")

    output_row = (
        col("row")
        .withField("removed_spans", _complement_spans(col("kept"), F.length("content")))
        .withField("kept_bytes", col("remainder").cast("binary"))
        .withField("kept_text", make_valid_utf8("remainder"))
    )
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(unique_runs, "doc_id", "left")
        .withColumn("content", text_bytes("row.text"))
        .withColumn("covered", transform(_candidate_windows(min_bytes), to_byte_span))
        .withColumn("kept", _complement_spans(col("covered"), F.length("content")))
        .withColumn("remainder", let(col("content"), concat_kept_spans))
        .select(output_row.alias("row"))
        .select("row.*")
    )
