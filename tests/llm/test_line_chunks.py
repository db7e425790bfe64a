import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from liftwise.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    corpus,
    no_python_or_cross_joins,
    make_edge_case_corpus,
    prose,
)


def generate_lines(rng: random.Random, count: int) -> list[str]:
    return [prose(rng, 6) for _ in range(count)]


def collect_chunks(spark, texts, chunking=ChunkingConfig()) -> list[list[tuple]]:
    chunks_df = (
        corpus(spark, texts).orderBy("doc_id").select(chunking.chunks(col("text")))
    )
    return [list(map(tuple, row[0])) for row in chunks_df.collect()]


def run_chunk_dedup(spark, texts, *options) -> list:
    return sorted(remove_repeated_chunks(corpus(spark, texts), *options).collect())


def brute_force_dedup(
    texts, keep_first: bool, length: int = 2
) -> list[tuple[str, int]]:
    """Return each deduplicated text and its removed line count by comparing all line n-grams."""
    doc_lines = [text.split("\n") for text in texts]
    occurrences_by_ngram = defaultdict(list)
    removed = defaultdict(set)
    for doc_id, lines in enumerate(doc_lines):
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        boundaries = [0, *nonblank_indices[1:], len(lines)]
        for start in range(len(nonblank_indices) - length + 1):
            ngram = tuple(
                lines[
                    nonblank_indices[start] : nonblank_indices[start + length - 1] + 1
                ]
            )
            occurrences_by_ngram[ngram].append(
                (doc_id, boundaries[start], boundaries[start + length])
            )
    for occurrences in occurrences_by_ngram.values():
        first_doc_id, _, first_end = occurrences[0]
        for doc_id, start, end in occurrences:
            if (
                (doc_id, start) >= (first_doc_id, first_end)
                if keep_first
                else len(occurrences) > 1
            ):
                removed[doc_id].update(range(start, end))
    return [
        (
            "\n".join(x for i, x in enumerate(lines) if i not in removed[doc_id]),
            len(removed[doc_id]),
        )
        for doc_id, lines in enumerate(doc_lines)
    ]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, divisor=4, min_lines=3)]
)
def test_chunk_boundaries_are_shift_invariant(spark, chunking):
    rng = random.Random(1)
    passage = generate_lines(rng, 120)
    texts = ["\n".join(generate_lines(rng, shift) + passage) for shift in range(8)]
    doc_chunks = collect_chunks(spark, texts, chunking)
    assert len(doc_chunks[0]) > 8
    for text, chunks in zip(texts, doc_chunks):
        assert "\n".join(line for chunk in chunks for line in chunk) == text
        assert min(map(len, chunks)) >= chunking.min_lines
        assert set(doc_chunks[0][2:]) <= set(chunks)


@pytest.mark.parametrize("keep_first", [True, False])
def test_matches_brute_force_dedup(spark, keep_first):
    rng = random.Random(2)
    passages = [generate_lines(rng, rng.randint(1, 25)) for _ in range(12)] + [[""] * 5]
    texts = [
        "\n".join(sum(rng.choices(passages, k=3), generate_lines(rng, i % 4)))
        for i in range(60)
    ]
    expected = brute_force_dedup(texts, keep_first)

    with no_python_or_cross_joins(spark):
        rows = sorted(
            remove_repeated_chunks(
                corpus(spark, texts), keep_first=keep_first
            ).collect()
        )
    assert [(row.text, row.n_removed_lines) for row in rows] == expected
    assert (
        sum(row.n_removed_lines for row in rows) > sum(row.n_lines for row in rows) / 2
    )


def test_fully_removes_short_duplicate_passages_within_unique_text(spark):
    rng = random.Random(3)
    passages = [
        generate_lines(rng, length) for length in range(2, 11) for _ in range(20)
    ]
    parts = [
        (generate_lines(rng, rng.randint(1, 6)), passage, generate_lines(rng, 3))
        for passage in passages * 2
    ]
    texts = ["\n".join(prefix + passage + suffix) for prefix, passage, suffix in parts]
    without_passages = ["\n".join(prefix + suffix) for prefix, _, suffix in parts]
    rows = run_chunk_dedup(spark, texts)
    assert [row.text for row in rows] == texts[: len(passages)] + without_passages[
        len(passages) :
    ]
    for row in rows:
        assert bool(row.n_removed_chunks) == bool(row.n_removed_lines)
        assert row.n_removed_chunks < row.n_chunks <= row.n_lines


@pytest.mark.parametrize("keep_first, min_lines", [(True, 2), (True, 3), (False, 3)])
def test_overlapping_duplicates_match_brute_force_dedup(spark, keep_first, min_lines):
    rng = random.Random(4)
    line_pool = generate_lines(rng, 9) + ["", " \r"]
    texts = ["x\nx\nx", "y\n" * 7, "a\nb\n" * 5]
    texts += [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 20))) for _ in range(80)
    ]
    rows = run_chunk_dedup(
        spark, texts, ChunkingConfig(min_lines=min_lines), keep_first
    )
    assert [(row.text, row.n_removed_lines) for row in rows] == brute_force_dedup(
        texts, keep_first, min_lines
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda text: F.length(text).cast("long"))
    rows = run_chunk_dedup(spark, ["a\nb\nc", "d\ne\nf", "g\nb\nc"])
    assert [row.text for row in rows] == ["a\nb\nc", "d\ne\nf", "g"]


@pytest.mark.parametrize("gap", ["\n\n", "\n \t\n\n"])
def test_fully_removes_exact_duplicates_with_blank_lines(spark, gap):
    rng = random.Random(5)
    texts = [gap.join(generate_lines(rng, count)) for count in range(2, 30)]
    texts.append(gap + gap.join(generate_lines(rng, 5)) + gap)
    assert [row.text for row in run_chunk_dedup(spark, texts * 2)] == texts + [
        ""
    ] * len(texts)


def test_blank_lines_do_not_affect_chunk_boundaries(spark):
    paragraphs = generate_lines(random.Random(6), 60)
    single_spaced, double_spaced = collect_chunks(
        spark, ["\n".join(paragraphs), "\n\n".join(paragraphs)]
    )
    assert [chunk[::2] for chunk in double_spaced] == single_spaced


def test_handles_edge_case_rows(spark):
    rows = remove_repeated_chunks(make_edge_case_corpus(spark, "n_lines")).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(
        (EDGE_CASE_TEXTS | {5: ""}).items()
    )
    assert {row.doc_id: row.n_lines for row in rows}[1] == 1
    assert_extra_columns_preserved(rows)


def test_empty_table(spark):
    assert remove_repeated_chunks(corpus(spark, [])).collect() == []
