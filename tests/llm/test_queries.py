"""Check the built-in queries on the sample tables against reference results and invariants."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from liftwise.llm import queries, queries_sql, recipe
from tests.llm.test_neighbours import collect_neighbours, brute_force_neighbours
from tests.llm.test_packing import encoder, group_rows, validate_sequences
from tests.llm.test_sharding import validate_shard_assignments
from tests.llm.test_simhash import brute_force_components, reference_simhash
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def texts(small_folder) -> dict[int, str]:
    table = pq.read_table(f"{small_folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_nearest_neighbours(spark, small_folder):
    table = pq.read_table(f"{small_folder}/embeddings.parquet").sort_by("vec_id")
    embeddings = np.array(table["embedding"].to_pylist())
    actual = collect_neighbours(queries.nearest_neighbours(spark, small_folder))
    query_ids = range(0, len(embeddings), 50)
    assert sum(
        len(actual[i].keys() & brute_force_neighbours(embeddings, i, 5))
        for i in query_ids
    ) >= 4.5 * len(query_ids)


def test_html_main_text(spark, small_folder):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(map(" ".join, filter(None, words)))

    pages = pq.read_table(f"{small_folder}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_article_text(p["html"]), len(text))
        for p in pages
    ]
    assert_rows_equal(queries.html_main_text(spark, small_folder), expected)


def test_line_dedup(spark, small_folder, texts):
    rows = queries.line_dedup(spark, small_folder).collect()
    assert len(rows) == len(texts) and any(row.n_removed_lines for row in rows)
    retained_lines = {line for row in rows for line in row.text.split("\n")}
    assert retained_lines | {""} == {
        line for text in texts.values() for line in text.split("\n")
    } | {""}


def test_exact_dedup(spark, small_folder):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{small_folder}/documents.parquet'"
    )
    expected = connection.execute(queries_sql.EXACT_DEDUP).fetchall()
    assert_rows_equal(queries.exact_dedup(spark, small_folder), expected)


def test_toxicity_scores(spark, medium_folder):
    labels_df = spark.read.parquet(f"{medium_folder}/labels.parquet")
    holdout_df = (
        queries.toxicity_scores(spark, medium_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = Counter((row.toxic, row.predicted) for row in holdout_df.collect())
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )


def test_source_mix(spark, small_folder, texts):
    rows = queries.source_mix(spark, small_folder).collect()
    word_counts = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == word_counts
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(word_counts.values()))
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(targets.values()), rel=0.02
    )


def test_linked_shards(spark, small_folder, texts):
    rows = queries.linked_shards(spark, small_folder).collect()
    shard_by_doc = validate_shard_assignments(rows, 16)
    assert len({(text, shard_by_doc[i]) for i, text in texts.items()}) == len(
        set(texts.values())
    )
    for row in rows:
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))


def test_sequence_packing(spark, small_folder, texts):
    rows = queries.sequence_packing(spark, small_folder).collect()
    encode = encoder(recipe.load_vocabulary())
    pieces_by_doc = group_rows(rows, "doc_id", "start")
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(encode(text), "<u4")
        starts = sorted(
            {
                *range(0, len(token_ids), 2048),
                *(row.start for row in pieces_by_doc[doc_id]),
            }
        )
        for start, piece in zip(starts, np.split(token_ids, starts[1:])):
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            )
    assert_rows_equal([row[:5] for row in rows], expected)
    sequences = group_rows(rows, "sequence_id", "offset")
    for pieces in sequences.values():
        *offsets, total_tokens = np.cumsum([0] + [piece.length for piece in pieces])
        assert [piece.offset for piece in pieces] == offsets and total_tokens <= 2048
    assert min(row.length for row in rows) > 0
    assert sum(row.length for row in rows) >= 0.99 * 2048 * len(sequences)


def test_conversation_packing(spark, small_folder):
    rows = queries.conversation_packing(spark, small_folder).collect()
    validate_sequences(rows, recipe.CONVERSATION_LIMITS)
    encode = encoder(recipe.load_vocabulary())
    token_counts = Counter()
    for turn in pq.read_table(f"{small_folder}/conversations.parquet").to_pylist():
        token_counts[turn["role"]] += len(encode(turn["text"]))
    assert sum(row.length for row in rows) == token_counts.total()
    assert sum(row.loss_tokens for row in rows) == token_counts["assistant"]


def test_substring_dedup(spark, small_folder, texts):
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        c[i : i + 200] for c in encoded_texts.values() for i in range(len(c) - 199)
    )
    expected = []
    for doc_id, content in encoded_texts.items():
        duplicate_starts = [
            i
            for i in range(len(content) - 199)
            if window_counts[content[i : i + 200]] > 1
        ]
        removed_mask = np.zeros(len(content), bool)
        for start in duplicate_starts:
            removed_mask[start : start + 200] = True
        retained_sha256 = hashlib.sha256(
            np.frombuffer(content, np.uint8)[~removed_mask]
        ).hexdigest()
        num_spans = len(re.findall(b"\1+", removed_mask.tobytes()))
        expected.append(
            (doc_id, len(content), int(removed_mask.sum()), num_spans, retained_sha256)
        )
    assert_rows_equal(queries.substring_dedup(spark, small_folder), expected)


def test_simhash_dedup(spark, small_folder, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    ]
    assert_rows_equal(queries.simhash_dedup(spark, small_folder), expected)
