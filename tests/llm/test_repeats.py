import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from liftwise.llm import anchors
from liftwise.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from liftwise.llm.repeats import remove_repeated_strings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    corpus,
    make_edge_case_corpus,
    prose,
)


def assert_matches_brute_force(rows, texts: dict[int, str], length: int) -> None:
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        text[i : i + length]
        for text in encoded_texts.values()
        for i in range(len(text) - length + 1)
    )
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = encoded_texts[row.doc_id]
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = b"x" * length
        assert list(map(tuple, row.removed_spans)) == [
            m.span() for m in re.finditer(b"x+", removed_mask)
        ]
        assert row.kept_bytes == bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        assert row.kept_text == row.kept_bytes.decode(errors="replace")


@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 4), st.integers(1, 60))
def test_suffix_array_and_capped_lcp_match_brute_force(pattern, repeats, max_lcp):
    text = pattern * repeats + [0]
    symbols = np.array(text, np.uint16)
    suffix_array = build_suffix_array(symbols)
    assert list(suffix_array) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert list(build_lcp_array(symbols[suffix_array - 1], max_lcp)) == [
        0,
        *(min(n, max_lcp) for n in lcp_lengths),
    ]


def test_runs_cover_every_window_once_and_equal_windows_share_an_anchor(monkeypatch):
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 37)
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"aaab", k=rng.randint(0, 90))) for _ in range(80)]
    doc_offsets = np.cumsum([0, *map(len, texts)])
    runs = anchors.compute_anchor_runs(
        np.frombuffer(b"".join(texts), np.uint8), doc_offsets, 10, 3
    )
    covered_windows, anchor_by_window = [], {}
    for doc_index, run_start, num_windows, anchor, _ in zip(*runs):
        for start in range(run_start, run_start + num_windows):
            covered_windows.append((doc_index, start))
            assert (
                anchor_by_window.setdefault(
                    texts[doc_index][start : start + 10], anchor
                )
                == anchor
            )
    assert covered_windows == [
        (i, start) for i, text in enumerate(texts) for start in range(len(text) - 9)
    ]


def test_removes_duplicates_only_at_or_above_default_min_length(spark):
    rng = random.Random(2)
    passages = [
        "".join(rng.choices("abcdefgh ", k=size)) for size in (199, 200, 201, 900)
    ]
    texts = [
        f"{prose(rng, 50)}{n}{passage}{n}" for passage in passages for n in range(3)
    ]
    repeated_text = prose(rng, 80)
    split_text = prose(rng, 55)
    texts += [
        f"{repeated_text}|{repeated_text}",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    texts += ["z" * 200, "y" * 201, "ab" * 900]
    rows = remove_repeated_strings(corpus(spark, texts)).collect()
    assert_matches_brute_force(rows, dict(enumerate(texts)), 200)


def test_splitting_skewed_anchors_misses_no_duplicates(spark):
    rng = random.Random(3)
    texts = [f"{prose(rng, 4)} a common passage é {prose(rng, 4)}" for _ in range(300)]
    texts += ["".join(rng.choices("éè", k=30)) for _ in range(30)] + [texts[0]] * 150
    rows = remove_repeated_strings(
        corpus(spark, texts), min_bytes=24, block_bytes=480
    ).collect()
    assert_matches_brute_force(rows, dict(enumerate(texts)), 24)


def test_handles_edge_case_rows(spark):
    rows = remove_repeated_strings(
        make_edge_case_corpus(spark, "kept_bytes", "kept"), min_bytes=40
    ).collect()
    assert_matches_brute_force(rows, EDGE_CASE_TEXTS, 40)
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("texts", [[], ["", "short", "short"]])
def test_handles_empty_input_and_texts_below_min_length(spark, texts):
    rows = remove_repeated_strings(corpus(spark, texts)).collect()
    assert_matches_brute_force(rows, dict(enumerate(texts)), 200)
