"""Toxicity scores from character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012).

Spark counts the n-grams of toxic and clean examples. N-grams that are significantly more frequent
in toxic text become features, valued at their log-scaled frequency times their log-count ratio. A
logistic regression on these features produces the score. Long texts get the maximum score of their
passages, so surrounding clean text does not dilute a toxic passage.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
)
from pyspark.sql.types import StructType

from liftwise.llm.batches import Batches, column_to_numpy, decode_strings
from liftwise.llm.corpus import (
    deduplicate_by_key,
    materialise,
    text_bytes,
    sample_training_rows,
)
from liftwise.sources.scratch import temporary_folder

# Documents scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.3

# Limits on the number of labelled training documents and selected n-gram features.
MAX_EXAMPLES = 50_000
MAX_FEATURES = 2048

NGRAM_SIZES = range(3, 8)
PASSAGE_CHARACTERS = 2000

_IS_ASCII_WORD = np.array([chr(code).isalnum() for code in range(128)])

_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_CHUNK_CHARACTERS = 1 << 18

# Short texts are hashed in batches small enough for their arrays to fit in the CPU cache.
_BATCH_CHARACTERS = 1 << 16

# A prefilter on the leading bucket bits rejects most n-grams before the full table lookup.
_PREFILTER_SHIFT = 4

# Feature selection thresholds: document frequency, log-count ratio and a G-test at p = 0.001.
_MIN_DOC_FREQUENCY = 3
_MIN_LOG_COUNT_RATIO = 1.0
_MIN_CHI_SQUARE = 10.83

# Rates are per `_RATE_CHARACTERS` characters. The length prior smooths the rates of short texts.
_RATE_CHARACTERS = 2000
_LENGTH_PRIOR = 300

_L2_PENALTY = 3.0
_SOLVER_STEPS = 50


def _normalise_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points with one space around words, and each text's end offset."""
    padded = [f" {text.lower()} " for text in texts]
    offsets = np.cumsum([0, *map(len, padded)])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_word = _IS_ASCII_WORD.take(code_points, mode="clip")
    non_ascii = np.flatnonzero(code_points >= len(_IS_ASCII_WORD))
    is_word[non_ascii] = np.strings.isalnum(code_points[non_ascii].view("<U1"))
    keep_mask = is_word | np.append(False, is_word[:-1])
    keep_mask[offsets[:-1]] = True
    keep_idx = np.flatnonzero(keep_mask)
    return np.maximum(code_points * is_word, ord(" ")).take(
        keep_idx
    ), keep_idx.searchsorted(offsets[1:])


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each chunk's offset and the hash buckets of n-grams starting in it, by n-gram size."""
    for start in range(0, len(code_points), _HASH_CHUNK_CHARACTERS):
        chunk = code_points[
            start : start + _HASH_CHUNK_CHARACTERS + NGRAM_SIZES[-1]
        ].astype(np.uint64)
        hashes = np.zeros(len(chunk) + 1, np.uint64)
        buckets = []
        for size in range(1, NGRAM_SIZES.stop):
            hashes = hashes[:-1]
            hashes += chunk[size - 1 :]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
            if size in NGRAM_SIZES:
                buckets.append(
                    (hashes[:_HASH_CHUNK_CHARACTERS] >> (64 - _BUCKET_BITS)).view(
                        np.int64
                    )
                )
        yield start, buckets


def _batch_texts(
    texts: Iterable[tuple[int, str]],
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield (indices, texts) batches, flushing each once it reaches `_BATCH_CHARACTERS`."""
    doc_indices, batch, size = [], [], 0
    for doc_idx, text in texts:
        doc_indices.append(doc_idx)
        batch.append(text)
        if (size := size + len(text) + 1) >= _BATCH_CHARACTERS:
            yield doc_indices, batch
            doc_indices, batch, size = [], [], 0
    if batch:
        yield doc_indices, batch


def _passages(text: str) -> Iterator[str]:
    """Split a text into equal-sized passages that overlap so that no n-gram is lost."""
    num_passages = max(round(len(text) / PASSAGE_CHARACTERS), 1)
    offsets = (len(text) * i // num_passages for i in range(num_passages + 1))
    return (text[start : end + NGRAM_SIZES[-1]] for start, end in pairwise(offsets))


def _count_ngrams(examples: Batches) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts in a fixed-size table before the shuffle."""
    counts = np.zeros((3, 1 << _BUCKET_BITS), np.int64)
    for batch in examples:
        for text, label in zip(
            decode_strings(batch["content"]), column_to_numpy(batch, "label")
        ):
            for _, buckets_by_size in _hash_ngrams(_normalise_texts([text])[0]):
                buckets = np.concatenate(buckets_by_size)
                np.add.at(counts[label], buckets, 1)
                counts[2, buckets] += 1
    for bucket_ids in np.array_split(np.flatnonzero(counts[2]), 16):
        yield pa.record_batch(
            [bucket_ids, *counts[:, bucket_ids]], ["bucket", "clean", "toxic", "texts"]
        )


class _Features:
    """The selected n-gram hash buckets and their log-count ratios."""

    def __init__(self, buckets: np.ndarray, ratios: np.ndarray):
        self.buckets, self.ratios = buckets, ratios

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The prefilter and the bucket-to-feature lookup (-1 if unselected), built per task."""
        prefilter = np.zeros(1 << (_BUCKET_BITS - _PREFILTER_SHIFT), bool)
        prefilter[self.buckets >> _PREFILTER_SHIFT] = True
        lookup = np.full(
            1 << _BUCKET_BITS, -1, np.min_scalar_type(-1 - len(self.buckets))
        )
        lookup[self.buckets] = np.arange(len(self.buckets))
        return prefilter, lookup

    def of(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extract sparse (text index, feature index, value) arrays, sorted by text and feature."""
        (prefilter, lookup), (code_points, ends) = self._tables, _normalise_texts(texts)
        keys, counts = [], []
        for start, buckets_by_size in _hash_ngrams(code_points):
            matches = []
            for size, buckets in zip(NGRAM_SIZES, buckets_by_size):
                offsets = np.flatnonzero(prefilter.take(buckets >> _PREFILTER_SHIFT))
                feature_idx = lookup[buckets[offsets]]
                text_idx = ends.searchsorted(start + offsets, "right")
                is_match = (feature_idx >= 0) & (
                    start + offsets + size <= ends[text_idx]
                )
                matches.append((text_idx << _BUCKET_BITS | feature_idx)[is_match])
            unique_keys, key_counts = np.unique(
                np.concatenate(matches), return_counts=True
            )
            keys.append(unique_keys)
            counts.append(key_counts)
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        text_idx, feature_idx = np.divmod(unique_keys, 1 << _BUCKET_BITS)
        lengths = np.array(list(map(len, texts))) + _LENGTH_PRIOR
        rates = (
            np.bincount(inverse, np.concatenate(counts))
            * _RATE_CHARACTERS
            / lengths[text_idx]
        )
        return text_idx, feature_idx, np.log1p(rates) * self.ratios[feature_idx]


def _select_features(
    examples: DataFrame, max_features: int, temp_dir: str
) -> _Features:
    partial_counts = examples.mapInArrow(
        _count_ngrams, "bucket long, clean long, toxic long, texts long"
    )
    sums = (F.sum(name).alias(name) for name in ("clean", "toxic", "texts"))
    counts = materialise(
        partial_counts.groupBy("bucket").agg(*sums), "ngrams", temp_dir
    )
    totals = counts.agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).first()
    if not all(totals):
        return _Features(np.empty(0, np.int64), np.empty(0))

    def log_rate(label: str) -> Column:
        """Return the log rate, smoothed by one pseudocount split in proportion to class totals."""
        return log(col(label) / totals[label] + 1 / sum(totals))

    def deviance(label: str) -> Column:
        expected = (col("clean") + col("toxic")) * (totals[label] / sum(totals))
        return coalesce(2 * col(label) * log(col(label) / expected), lit(0.0))

    log_ratio = log_rate("toxic") - log_rate("clean")
    g_statistic = deviance("toxic") + deviance("clean")
    selected = (
        counts.filter(col("texts") >= _MIN_DOC_FREQUENCY)
        .filter((log_ratio > _MIN_LOG_COUNT_RATIO) & (g_statistic > _MIN_CHI_SQUARE))
        .orderBy(g_statistic.desc(), "bucket")
        .limit(max_features)
        .select("bucket", log_ratio.alias("ratio"))
        .toArrow()
    )
    return _Features(
        column_to_numpy(selected, "bucket"), column_to_numpy(selected, "ratio")
    )


def _build_feature_vectors(
    features: _Features, examples: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield batches of labels and features in MLlib's sparse vector format."""
    for batch in filter(len, examples):
        indices, values = [], []
        for _, texts in _batch_texts(enumerate(decode_strings(batch["content"]))):
            text_idx, feature_idx, feature_values = features.of(texts)
            split_points = text_idx.searchsorted(range(1, len(texts)))
            indices += np.split(feature_idx, split_points)
            values += np.split(feature_values, split_points)
        vector_fields = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), len(features.buckets), np.int32),
            "indices": pa.array(indices).cast(pa.list_(pa.int32())),
            "values": pa.array(values),
        }
        vectors = pa.record_batch(vector_fields).to_struct_array()
        yield pa.record_batch({"label": batch["label"], "features": vectors})


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over scaled n-gram rates."""

    features: _Features
    weights: np.ndarray
    intercept: float

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum passage toxicity probability for each binary-encoded text."""
        passages = (
            (i, passage)
            for i, text in enumerate(decode_strings(texts))
            for passage in _passages(text)
        )
        max_margins = np.full(len(texts), -np.inf)
        for doc_indices, batch in _batch_texts(passages):
            passage_idx, feature_idx, feature_values = self.features.of(batch)
            margins = np.bincount(
                passage_idx, self.weights[feature_idx] * feature_values, len(batch)
            )
            np.maximum.at(max_margins, doc_indices, margins)
        return np.exp(-np.logaddexp(0, -(self.intercept + max_margins)))

    def score(self) -> Column:
        """Return an expression for the toxicity probability (0 to 1) of the `text` column."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.chances(texts))

        return toxicity(text_bytes())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model to the texts of at most `max_examples` documents whose `labels.toxic` is 0 or 1.

    Other labels, including null, are ignored, and conflicting labels resolve to the maximum.
    Documents are deduplicated by id. If no n-gram passes feature selection, for instance because a
    class is missing, the model predicts the smoothed toxic class prior (0.1 without examples).
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("toxic").cast("int").alias("label"))
    with temporary_folder(docs.sparkSession) as temp_dir:
        sample = materialise(
            sample_training_rows(valid_labels, "doc_id", max_examples),
            "labels",
            temp_dir,
        )
        labelled = deduplicate_by_key(
            docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        )
        examples = labelled.select("doc_id", "label", text_bytes().alias("content"))
        examples = materialise(
            examples.hint("rebalance", "doc_id"), "examples", temp_dir
        )
        num_examples, num_toxic = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        features = _select_features(examples, max_features, temp_dir)
        if not len(features.buckets):
            prior_odds = (num_toxic + 0.1) / (num_examples - num_toxic + 0.9)
            return ToxicityModel(features, np.empty(0), math.log(prior_odds))

        schema = StructType().add("label", "integer").add("features", VectorUDT())
        vectors = examples.mapInArrow(partial(_build_feature_vectors, features), schema)
        lr_model = LogisticRegression(
            regParam=_L2_PENALTY / num_examples,
            standardization=False,
            maxIter=_SOLVER_STEPS,
        ).fit(materialise(vectors, "vectors", temp_dir))
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` column, replacing any existing column of that name.

    Each row is scored independently from its text, so duplicate rows and nulls in other columns
    are preserved. Null and empty texts score the same as a text with no matching n-gram features.
    """
    return docs.withColumn("score", model.score())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, with the schema unchanged."""
    return docs.filter(model.score() < threshold)
