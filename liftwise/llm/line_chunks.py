"""Line deduplication using content-defined chunking.

Chunk boundaries come from a rolling hash over the last few line hashes. Because they depend only on
nearby lines, a long duplicate is split the same way wherever it occurs, and grouping reduces its
chunks to one copy each. Short duplicates, and the edges of long ones, share a chunk with other
lines. To detect these too, a sliding window splits the distinct chunks into overlapping passages
of `min_lines` lines. Every duplicate is a union of such passages, so none is missed.

Lengths and positions count only non-blank lines. A blank line is attached to the preceding
non-blank line, or to the first one if it is at the start of the text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from liftwise.llm.corpus import let, deduplicate_by_key, materialise, text_or_empty

# Base and prime modulus of the polynomial rolling hash. No intermediate value overflows 64 bits.
_HASH_BASE = 1_000_003
_HASH_MODULUS = 2**31 - 1

_WHITESPACE = " \t\v\f\r"


def _range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _map_spans(bounds: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func` to each pair of adjacent bounds."""
    return transform(
        _range(F.size(bounds) - 1), lambda i: func(bounds[i], bounds[i + 1])
    )


@dataclass(frozen=True)
class _Lines:
    """All lines of a text (`every`) and the indexes of its non-blank lines (`filled`)."""

    every: Column
    filled: Column

    @property
    def count(self) -> Column:
        """The number of non-blank lines, or 1 if the text is entirely blank."""
        return greatest(F.size(self.filled), lit(1))

    def content(self, start: Column, end: Column) -> Column:
        """Return the text in `[start, end)`, excluding leading and trailing blank lines."""
        first = self.filled[start]
        last = self.filled[least(end, self.count) - 1]
        return array_join(F.slice(self.every, first + 1, last - first + 1), "\n")

    def with_blanks(self, start: Column, end: Column) -> Column:
        """Return the lines in `[start, end)`, including their attached blank lines."""

        def to_index(position: Column) -> Column:
            line_index = coalesce(get(self.filled, position), F.size(self.every))
            return when(position == 0, 0).otherwise(line_index)

        return F.slice(self.every, to_index(start) + 1, to_index(end) - to_index(start))


def _with_lines(text: Column, func: Callable[[_Lines], Column]) -> Column:
    """Split `text` once and pass its lines to `func`."""

    def index_lines(all_lines: Column) -> Column:
        indexes = _range(F.size(all_lines))
        non_blank = F.filter(
            indexes, lambda i: btrim(all_lines[i], lit(_WHITESPACE)) != ""
        )
        return let(non_blank, lambda non_blank: func(_Lines(all_lines, non_blank)))

    return let(split(text, "\n"), index_lines)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk boundary settings. The defaults give an average chunk size of four lines.

    A line is a candidate boundary if the rolling hash of the `window` lines ending at it is a
    multiple of `divisor`. A candidate is skipped if it is so close to another candidate or either
    end of the text that a chunk could have fewer than `min_lines` lines. Only `min_lines` affects
    which text is removed.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2

    def __post_init__(self):
        if min(self.window, self.divisor, self.min_lines) < 1:
            raise ValueError("window, divisor and min_lines must be at least 1")

    def _candidates(self, hashes: Column) -> Column:
        def is_candidate(_: Column, position: Column) -> Column:
            lags = reversed(range(self.window))
            lagged = (coalesce(get(hashes, position - lag), lit(0)) for lag in lags)
            rolling_hash = reduce(
                lambda acc, x: (acc * _HASH_BASE + x) % _HASH_MODULUS, lagged
            )
            return rolling_hash % self.divisor == 0

        return transform(hashes, is_candidate)

    def _cuts(self, candidates: Column) -> Column:
        num_lines = F.size(candidates)

        def is_boundary(position: Column) -> Column:
            condition = position.between(self.min_lines, num_lines - self.min_lines)
            condition &= get(candidates, position - 1)
            for lag in range(2, self.min_lines + 1):
                condition &= ~get(candidates, position - lag)
            return condition

        return F.filter(_range(num_lines), is_boundary)

    def bounds(self, lines: _Lines) -> Column:
        """Return the start position of each chunk, followed by the end position of the text."""
        hashes = transform(
            lines.filled, lambda i: pmod(xxhash64(lines.every[i]), lit(_HASH_MODULUS))
        )
        boundaries = let(let(hashes, self._candidates), self._cuts)
        return concat(array(lit(0)), boundaries, array(lines.count))

    def chunks(self, text: Column) -> Column:
        """Split `text` into an array of chunks, each an array of lines."""

        def split_chunks(lines: _Lines) -> Column:
            return let(
                self.bounds(lines), lambda bounds: _map_spans(bounds, lines.with_blanks)
            )

        return _with_lines(text, split_chunks)

    def passage_starts(self, lines: _Lines) -> Column:
        """Return the positions with at least `min_lines` lines remaining."""
        return _range(F.size(lines.filled) - self.min_lines + 1)

    def passage(self, lines: _Lines, start: Column) -> Column:
        """Return the text of the `min_lines` lines beginning at `start`."""
        return lines.content(start, start + self.min_lines)

    def passages(self, text: Column) -> Column:
        """Return all passages of `text` in order."""

        def split_passages(lines: _Lines) -> Column:
            return transform(
                self.passage_starts(lines), lambda start: self.passage(lines, start)
            )

        return _with_lines(text, split_passages)


def _collect_passage_starts(occurrences_df: DataFrame, name: str) -> DataFrame:
    starts_df = occurrences_df.groupBy("doc_id").agg(collect_list("start").alias(name))
    # The arrays compress so well that their on-disk size could trigger an oversized broadcast.
    return materialise(starts_df, f"{name}-passages").hint("shuffle_hash")


def _array_or_empty(name: str) -> Column:
    return coalesce(name, array())


def _find_unique_passages(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Find each document's passages whose hash occurs only once. These cannot be duplicates."""
    counts_df = (
        docs.select(
            "doc_id",
            posexplode(chunking.passages(text_or_empty())).alias("start", "text"),
        )
        .groupBy(xxhash64("text"))
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "start")),
            F.count("*").alias("n"),
        )
    )
    return _collect_passage_starts(counts_df.filter(col("n") == 1), "unique")


def _candidate_chunks(
    lines: _Lines, chunking: ChunkingConfig, unique_starts: Column
) -> Column:
    """Return the start and text of each chunk in which a potentially duplicated passage begins.

    A chunk's text extends into the next chunk to the end of its last passage.
    """

    def build_chunk(start: Column, end: Column) -> Column:
        text = lines.content(start, end + chunking.min_lines - 1)
        return struct(start.alias("start"), text.alias("text"))

    def select_chunks(bounds: Column) -> Column:
        sizes = _map_spans(bounds, lambda start, end: end - start)
        chunk_ids = flatten(
            transform(sizes, lambda size, index: array_repeat(index, size))
        )
        starts = array_except(chunking.passage_starts(lines), unique_starts)
        ids = let(
            chunk_ids, lambda chunk_ids: transform(starts, lambda i: chunk_ids[i])
        )
        return transform(
            array_distinct(ids), lambda i: build_chunk(bounds[i], bounds[i + 1])
        )

    return let(chunking.bounds(lines), select_chunks)


def _deduplicate_texts(occurrences_df: DataFrame) -> DataFrame:
    """Deduplicate byte-identical texts, recording the `first` occurrence and total `copies`."""
    return occurrences_df.groupBy(xxhash64("text").alias("sort_key"), "text").agg(
        F.min(struct("doc_id", "start")).alias("first"), F.sum("copies").alias("copies")
    )


def _find_retained_passages(
    docs: DataFrame, unique_df: DataFrame, chunking: ChunkingConfig, keep_first: bool
) -> DataFrame:
    """Find the passages to retain from each document's candidate chunks.

    Tracking retained passages instead of duplicates takes one row per distinct passage, so even
    the most frequent passage is aggregated before the shuffle and never used as a join key.
    """
    candidates = _with_lines(
        text_or_empty(),
        lambda lines: _candidate_chunks(lines, chunking, _array_or_empty("unique")),
    )
    chunks_df = (
        docs.select("doc_id", "text")
        .join(unique_df, "doc_id", "left")
        .select("doc_id", inline(candidates), lit(1).alias("copies"))
    )
    passages = posexplode(chunking.passages(col("text"))).alias("offset", "text")
    distinct_df = _deduplicate_texts(
        _deduplicate_texts(chunks_df)
        .select("first.*", "copies", passages)
        .withColumn("start", col("start") + col("offset"))
    )
    retained_df = distinct_df if keep_first else distinct_df.filter(col("copies") == 1)
    return _collect_passage_starts(retained_df.select("first.*"), "survivors")


def _shift_positions(positions: Column, offset: int) -> Column:
    return transform(positions, lambda position: position + offset)


def _repeated_line_positions(
    lines: _Lines, chunking: ChunkingConfig, unique: Column, retained: Column
) -> Column:
    """Return the line positions covered by duplicate passages."""
    candidates = array_except(chunking.passage_starts(lines), concat(unique, retained))

    # Skip duplicates that overlap the first occurrence, as in a run of identical lines, because
    # removing them would also remove part of that occurrence.
    def find_overlaps(offset: int) -> Column:
        return F.filter(
            array_intersect(candidates, _shift_positions(retained, offset)),
            lambda i: chunking.passage(lines, i) == chunking.passage(lines, i - offset),
        )

    duplicates = reduce(
        array_except, map(find_overlaps, range(1, chunking.min_lines)), candidates
    )
    spans = transform(duplicates, lambda i: sequence(i, i + chunking.min_lines - 1))
    return array_distinct(flatten(spans))


def _remove_lines(lines: _Lines, chunking: ChunkingConfig, removed: Column) -> Column:
    """Drop the lines at the `removed` positions and return the text with line and chunk counts."""
    retained = array_except(_range(lines.count), removed)
    run_starts = (
        array_except(run, _shift_positions(run, 1)) for run in (retained, removed)
    )
    bounds = array_distinct(concat(chunking.bounds(lines), *run_starts))

    def build_result(output: Column, bounds: Column) -> Column:
        counts = {
            "n_lines": F.size(lines.every),
            "n_removed_lines": F.size(lines.every) - F.size(output),
            "n_chunks": F.size(bounds) - 1,
            "n_removed_chunks": F.size(array_intersect(bounds, removed)),
        }
        count_cols = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(array_join(output, "\n").alias("text"), *count_cols)

    output = flatten(transform(retained, lambda i: lines.with_blanks(i, i + 1)))
    return let(
        output, lambda output: let(bounds, lambda bounds: build_result(output, bounds))
    )


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove byte-identical duplicate runs of at least `min_lines` lines from `text`.

    With `keep_first`, a run is removed only if it also occurs earlier in the same document or in a
    document with a smaller id. Lines are delimited by `\\n`; single lines and blank lines are never
    removed on their own. Adds `n_lines`, `n_removed_lines`, `n_chunks` and `n_removed_chunks`. The
    line counts include blank lines, and the chunk counts treat the start and end of each removed
    run as additional boundaries.

    Every document is returned, with empty text if all its lines are removed. Null text is treated
    as one empty line. Rows are deduplicated by `doc_id` and rows with a null id are dropped. Other
    columns pass through unless an output column has the same name.
    """
    docs = deduplicate_by_key(docs)
    unique_df = _find_unique_passages(docs, chunking)

    def rebuild_text(lines: _Lines) -> Column:
        repeated = _repeated_line_positions(
            lines, chunking, _array_or_empty("unique"), _array_or_empty("survivors")
        )
        return let(repeated, lambda removed: _remove_lines(lines, chunking, removed))

    rebuilt_df = (
        docs.select("doc_id", struct("*").alias("row"))
        .join(unique_df, "doc_id", "left")
        .join(
            _find_retained_passages(docs, unique_df, chunking, keep_first),
            "doc_id",
            "left",
        )
        .select(
            "row", _with_lines(text_or_empty("row.text"), rebuild_text).alias("results")
        )
    )
    results = {
        name: col("results")[name] for name in rebuilt_df.select("results.*").columns
    }
    row = reduce(lambda acc, field: acc.withField(*field), results.items(), col("row"))
    return rebuilt_df.select(row.alias("row")).select("row.*")
