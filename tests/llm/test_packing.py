import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftwise.llm import packing, recipe
from liftwise.llm.packing import SequenceLimits
from liftwise.llm.tokens import ID_TYPE, Vocabulary, tokenize
from liftwise.session import scoped_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    make_edge_case_corpus,
    prose,
)


def encoder(vocabulary: Vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def decode_token_ids(*pieces) -> list[int]:
    return np.frombuffer(
        b"".join(piece.token_ids for piece in pieces), ID_TYPE
    ).tolist()


def group_rows(rows, group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def validate_sequences(rows, limits: SequenceLimits) -> dict:
    sequences = group_rows(rows, "sequence_id", "offset")
    for pieces in sequences.values():
        *offsets, total_tokens = np.cumsum([0] + [piece.length for piece in pieces])
        assert [piece.offset for piece in pieces] == offsets
        assert total_tokens <= limits.tokens and len(pieces) <= limits.segments
        assert sum(piece.loss_tokens for piece in pieces) <= limits.loss_tokens
    return sequences


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_token_ids_match_full_text_encoding(spark, file):
    rng = random.Random(1)
    fragments = [
        *" \t\n\v\x1c\x85\xa0 'sΣİé\x00😀7.,;?",
        "<|endoftext|>",
        "word",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    vocabulary = Vocabulary.load(file, end_id=1)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        rows = tokenize(corpus(spark, texts), vocabulary, 16, ["doc_id"]).collect()
    actual = {
        doc_id: decode_token_ids(*pieces)
        for doc_id, pieces in group_rows(rows, "doc_id", "start").items()
    }
    assert actual == dict(enumerate(map(encoder(vocabulary), texts)))
    assert all(
        row.doc_tokens == len(actual[row.doc_id]) and row.start % 16 == 0
        for row in rows
    )


def test_pack_preserves_documents_with_low_padding(spark):
    rng = random.Random(2)
    limits = SequenceLimits(256, 16, 256)
    texts = [prose(rng, int(rng.lognormvariate(3, 1))) for _ in range(900)]
    pieces_df = packing.split_documents(
        corpus(spark, texts), recipe.load_vocabulary(), limits
    )
    packed_df = packing.pack(pieces_df, ["doc_id", "start"], limits, pool_pieces=400)
    rows = packed_df.collect()
    actual = {
        doc_id: decode_token_ids(*pieces)
        for doc_id, pieces in group_rows(rows, "doc_id", "start").items()
    }
    assert actual == dict(enumerate(map(encoder(recipe.load_vocabulary()), texts)))
    sequences = validate_sequences(rows, limits)
    assert sum(row.length for row in rows) > 0.98 * limits.tokens * len(sequences)
    assembled = {
        row.sequence_id: decode_token_ids(row)
        for row in packing.sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: decode_token_ids(*pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_pack_tightly_splits_documents_just_over_half_the_sequence_length(spark):
    rng = random.Random(4)
    limits = SequenceLimits(256, 16, 256)
    texts = [" ".join(rng.choices(["one", "two", "three"], k=137)) for _ in range(400)]
    pieces_df = packing.split_documents(
        corpus(spark, texts), recipe.load_vocabulary(), limits
    )
    rows = packing.pack_tightly(
        pieces_df, ["doc_id", "start"], limits, pool_pieces=200
    ).collect()
    sequences = validate_sequences(rows, limits)
    assert sum(row.length for row in rows) >= 0.99 * limits.tokens * len(sequences)
    assert all(row.ids_crc32 == zlib.crc32(row.token_ids) for row in rows)
    assert all(
        row.length == row.loss_tokens == len(decode_token_ids(row)) for row in rows
    )
    pieces_by_doc = group_rows(rows, "doc_id", "start")
    encode = encoder(recipe.load_vocabulary())
    for doc_id, text in enumerate(texts):
        pieces = pieces_by_doc[doc_id]
        assert decode_token_ids(*pieces) == encode(text)
        assert all(
            piece.start == len(decode_token_ids(*pieces[:k]))
            for k, piece in enumerate(pieces)
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.integers(1, 25))
def test_compaction_assigns_each_token_once_within_limits(lengths, max_segments):
    lengths, limits = np.array(lengths), SequenceLimits(24, max_segments, 20)
    sequence_ids, offsets = packing.bin_pack_pieces(lengths, lengths, limits)
    placements = packing.compact_sequences(
        lengths, sequence_ids, offsets, limits, max_padding=0
    ).tolist()
    tokens_by_piece = defaultdict(list)
    slots_by_sequence = defaultdict(list)
    for piece_id, piece_offset, length, sequence_id, offset in placements:
        tokens_by_piece[piece_id] += range(piece_offset, piece_offset + length)
        slots_by_sequence[sequence_id] += range(offset, offset + length)
    assert all(
        sorted(tokens_by_piece[piece_id]) == list(range(size))
        for piece_id, size in enumerate(lengths)
    )
    assert all(
        sorted(slots) == list(range(min(len(slots), 20)))
        for slots in slots_by_sequence.values()
    )
    assert np.bincount([placement[3] for placement in placements]).max() <= max_segments
    assert len(slots_by_sequence) <= sequence_ids.max() + 1
    if max_segments >= 20:
        assert len(slots_by_sequence) == -(-lengths.sum() // 20)


def test_compaction_splits_pieces_only_above_max_padding():
    lengths = np.full(200, 95)
    limits = SequenceLimits(100, 8, 100)
    placement = packing.bin_pack_pieces(lengths, lengths, limits)
    assert (
        len(packing.compact_sequences(lengths, *placement, limits, max_padding=0.06))
        == 200
    )
    assert (
        len(packing.compact_sequences(lengths, *placement, limits, max_padding=0.04))
        > 200
    )


def test_bin_packing_balances_loss_tokens_across_sequences():
    loss_tokens = np.array([45] * 20 + [5] * 20)
    sequence_ids, _ = packing.bin_pack_pieces(
        np.full(40, 50), loss_tokens, SequenceLimits(100, 8, 50)
    )
    assert np.bincount(sequence_ids, loss_tokens).tolist() == [50] * 20


def test_bin_packing_enforces_segment_limit_and_rejects_oversized_pieces():
    sequence_ids, _ = packing.bin_pack_pieces(
        np.ones(10, int), np.zeros(10, int), SequenceLimits(100, 4, 50)
    )
    assert np.bincount(sequence_ids).tolist() == [4, 4, 2]
    with pytest.raises(ValueError):
        packing.bin_pack_pieces(
            np.array([60]), np.array([60]), SequenceLimits(100, 4, 50)
        )


def test_loss_mask_includes_only_assistant_tokens(spark):
    # The chat turns are synthetic. Conversation 0 far exceeds the maximum sequence length.
    rng = random.Random(3)
    limits = SequenceLimits(128, 4, 64)
    turns = [
        (conv_id, turn, ["user", "assistant"][turn % 2], prose(rng, rng.randint(0, 30)))
        for conv_id in range(30)
        for turn in range(3 if conv_id else 60)
    ]
    turns += [(30, None, None, "first"), (30, 0, "assistant", None)]
    rows = [*turns, turns[0], (None, 0, "user", "no conversation")]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    pieces_df = packing.build_conversation_pieces(
        turns_df, recipe.load_vocabulary(), limits
    )
    packed_rows = packing.pack(pieces_df, ["conv_id", "start"], limits).collect()

    validate_sequences(packed_rows, limits)
    encode = encoder(recipe.load_vocabulary())
    expected = defaultdict(list)
    for conv_id, _, role, text in turns:
        expected[conv_id] += [(token, role == "assistant") for token in encode(text)]
    assert expected == {
        conv_id: list(
            zip(
                decode_token_ids(*pieces),
                b"".join(p.loss_mask for p in pieces),
                strict=True,
            )
        )
        for conv_id, pieces in group_rows(packed_rows, "conv_id", "start").items()
    }
    assert all(piece.loss_tokens == sum(piece.loss_mask) for piece in packed_rows)


@pytest.mark.parametrize("pack", [packing.pack, packing.pack_tightly])
def test_packs_each_edge_case_row_as_separate_example(spark, pack):
    docs_df = make_edge_case_corpus(
        spark, "offset", "length", "piece", "skipped", "is_cut"
    )
    passthrough_cols = [f"`{name}`" for name in docs_df.columns if name != "text"]
    pieces_df = packing.split_documents(
        docs_df, recipe.load_vocabulary(), SequenceLimits(), passthrough_cols
    )
    rows = pack(pieces_df, ["doc_id", "start"], SequenceLimits()).collect()
    validate_sequences(rows, SequenceLimits())
    encode = encoder(recipe.load_vocabulary())
    assert sum(row.start == 0 for row in rows) == len(EDGE_CASE_ROWS)
    assert sum(row.length for row in rows) == sum(
        len(encode(text)) for _, text, _ in EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(rows)
    assert {(row.piece, row.skipped, row.is_cut) for row in rows} == {("extra",) * 3}


@pytest.mark.parametrize("pack", [packing.pack, packing.pack_tightly])
def test_handles_empty_input(spark, pack):
    pieces_df = packing.split_documents(
        corpus(spark, []), recipe.load_vocabulary(), SequenceLimits()
    )
    assert pack(pieces_df, ["doc_id", "start"], SequenceLimits()).collect() == []
