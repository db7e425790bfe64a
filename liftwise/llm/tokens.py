"""Tokenize documents and conversations into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from liftwise.llm.batches import (
    Batches,
    to_binary_array,
    rebatch_by_bytes,
    flatten_binary,
    concat_ranges,
    decode_strings,
)
from liftwise.llm.corpus import text_bytes

# Token ids are stored as little-endian unsigned 32-bit integers in one binary value.
ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 8 << 20
_ENCODE_BATCH_BYTES = 1 << 12
_WORDS_PER_LINE = 128
_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_BYTES = 16 << 20

_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

# Synthetic text covering every ASCII whitespace character and each punctuation mark above.
_PROBE_TEXT = " It's  one;\ttwo,\nthree:\r\n4\v\f(five)? Six! Seven? Eight.nine... "

_PIECE_SCHEMA = "start long, length long, doc_tokens long, token_ids binary"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in the `tokenizers` JSON format, and its EOS token id."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load `filename` from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.read_text(encoding="utf-8"), end_id)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split binary texts on ASCII whitespace and before punctuation that follows a letter."""
    data, offsets = flatten_binary(texts)
    punct_positions = np.flatnonzero(_IS_PUNCTUATION[data])
    punct_positions = punct_positions[
        np.strings.isalpha(data[punct_positions - 1].view("S1"))
    ]
    lengths = np.diff(offsets + np.searchsorted(punct_positions, offsets))
    spaced = to_binary_array(
        np.insert(data, punct_positions, ord(" ")), lengths, like=texts
    )
    return pc.ascii_split_whitespace(
        spaced.cast(pa.large_binary()).view(pa.large_string())
    )


def _splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits wherever `_split_words` does and discards whitespace."""

    def pre_tokenize(text: str) -> list[str]:
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    words, *added_words = _split_words(
        pa.array([_PROBE_TEXT.encode(), *added_tokens])
    ).to_pylist()
    return (
        tokenizer.pre_tokenizer is not None
        and all(len(parts) == 1 for parts in added_words)
        and pre_tokenize(_PROBE_TEXT)
        == [part for word in words for part in pre_tokenize(word)]
    )


class _Encoder:
    """Batch text encoder with a word-level cache.

    If the tokenizer splits on word boundaries, a text's token ids are the concatenated ids of its
    words. Each distinct word is then encoded once and stored in a bounded cache, which is several
    times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_on_word_boundaries(self._tokenizer)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = self._tokenizer.get_vocab().items() if suffix else ()
        self._word_ends = [
            token_id for token, token_id in tokens if token.endswith(suffix)
        ]
        self._words = pa.array([], pa.large_string())
        self._word_ids = self._encode(self._words)

    def _encode(self, texts: pa.Array) -> pa.LargeListArray:
        ids, lengths = [np.empty(0, ID_TYPE)], [0]
        batch = pa.record_batch({"text": texts.cast(pa.large_binary())})
        for sub_batch in rebatch_by_bytes([batch], "text", _ENCODE_BATCH_BYTES):
            decoded = list(decode_strings(sub_batch["text"]))
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
            lengths += map(len, id_lists)
        return pa.LargeListArray.from_arrays(np.cumsum(lengths), np.concatenate(ids))

    def _encode_letters(self, words: pa.Array) -> pa.LargeListArray:
        """Encode alphabetic words by joining them into lines and splitting at end-of-word tokens."""
        if self._word_ends:
            offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
            space = pa.scalar(" ", words.type)
            ids = self._encode(
                pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), space)
            )
            ends = (
                np.flatnonzero(np.isin(ids.values, self._word_ends, kind="table")) + 1
            )
            if len(ends) == len(words):
                return pa.LargeListArray.from_arrays(np.append(0, ends), ids.values)
        return self._encode(words)

    def _encode_distinct(self, words: pa.Array) -> pa.LargeListArray:
        # Look up the cached words in the batch so the hash table is built on the smaller side.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = np.array(pc.match_substring_regex(words.take(misses), r"\A\pL+\z"))
        alpha_words = words.take(misses[is_alpha])
        other_words = words.take(misses[~is_alpha])
        cache_indices[np.append(misses[is_alpha], misses[~is_alpha])] = len(
            self._words
        ) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._word_ids,
                self._encode_letters(alpha_words),
                self._encode(other_words),
            ]
        )
        if (
            len(self._words) < _MAX_CACHED_WORDS
            and self._words.nbytes < _MAX_CACHED_BYTES
        ):
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, alpha_words, other_words]),
                ids,
            )
        return ids.take(cache_indices)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the end offset of each text."""
        if not self._by_word:
            ids = self._encode(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        words = _split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )


def _tokenize_batches(
    batches: Batches, encoder: _Encoder, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "content", _BATCH_BYTES):
        ids, ends = encoder(batch["content"])
        ids = np.insert(ids, ends, end_id).astype(ID_TYPE, copy=False)
        token_counts = np.diff(ends, prepend=0) + 1
        piece_counts = -(-token_counts // max_length)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
        lengths = np.minimum(token_counts[row_indices] - starts, max_length)
        binary_ids = to_binary_array(
            ids, lengths * ID_TYPE.itemsize, like=batch["content"]
        )
        passthrough = batch.drop_columns("content").take(row_indices)
        yield pa.record_batch(
            [
                *passthrough.columns,
                starts,
                lengths,
                token_counts[row_indices],
                binary_ids,
            ],
            names=[
                *passthrough.column_names,
                "start",
                "length",
                "doc_tokens",
                "token_ids",
            ],
        )


def tokenize(
    df: DataFrame,
    vocabulary: Vocabulary,
    max_length: int,
    passthrough_columns: Sequence[Column | str],
) -> DataFrame:
    """Tokenize each row's `text`, append EOS, and split it into pieces of up to `max_length` tokens.

    Each piece has its row's `passthrough_columns`, plus `start` (token offset), `length`,
    `doc_tokens` (token count of the whole text) and `token_ids`. A null or blank text yields only
    the EOS token. Passthrough columns may have any name, but are replaced by an output column with
    the same name.
    """
    piece_schema = StructType.fromDDL(_PIECE_SCHEMA)
    alias_to_name = {
        f"carried_{k}": name
        for k, name in enumerate(df.select(*passthrough_columns).columns)
    }
    input_df = df.select(*passthrough_columns, text_bytes()).toDF(
        *alias_to_name, "content"
    )
    schema = StructType([*input_df.drop("content").schema, *piece_schema])
    broadcast_state = df.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    end_id = vocabulary.end_id

    def tokenize_partition(batches: Batches) -> Batches:
        # Python workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"]
            )
        return _tokenize_batches(
            batches, broadcast_state.value["encoder"], end_id, max_length
        )

    restored_columns = (
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name not in piece_schema.names
    )
    return input_df.mapInArrow(tokenize_partition, schema).select(
        *restored_columns, *piece_schema.names
    )
