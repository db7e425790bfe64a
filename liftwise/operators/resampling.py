"""Bootstrap intervals and a randomization test for skewed, zero-inflated revenue.

Users with equal revenue are interchangeable, so each replicate draws one sample count per
distinct revenue value instead of one per user. Since Spark has no Poisson or binomial sampler,
each task uses NumPy to draw all replicates for its partition, and Spark sums the results. Each
revenue value has a fixed position in a seeded RNG stream, so results are deterministic regardless
of partitioning and task retries.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    percentile,
    pmod,
    stddev,
    when,
    xxhash64,
)

from liftwise.operators.experiment import (
    ARPU,
    CONVERSION,
    SIDES,
    arm_means,
    revenue_histogram,
)
from liftwise.operators.shaping import stack_records
from liftwise.session import get_shuffle_partitions
from liftwise.vocabulary import ARMS, Arms

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLICATES = 2_000

_TOTALS = [f"{side}_{name}" for name in ("users", "buyers", "cents") for side in SIDES]

# Revenue values are hashed into this many RNG streams, regardless of cluster size.
_NUM_RNG_STREAMS = 4096
_MAX_DRAWS_PER_CHUNK = 1 << 19

# A sampler takes a generator, user counts per (revenue, arm) and a replicate count, and returns
# counts per (revenue, arm, replicate). Drawing in that order keeps results independent of batch size.
Sampler = Callable[[np.random.Generator, np.ndarray, int], np.ndarray]


def _sample_bootstrap_counts(
    generator: np.random.Generator, users: np.ndarray, replicates: int
) -> np.ndarray:
    """Draw Poisson bootstrap counts, giving each user a Poisson(1) weight."""
    return generator.poisson(users[:, :, None], (*users.shape, replicates))


def _sample_arm_assignments(
    generator: np.random.Generator, users: np.ndarray, replicates: int
) -> np.ndarray:
    """Randomly reassign each user to either arm with equal probability."""
    pooled_counts = users.sum(axis=1, keepdims=True)
    control_counts = generator.binomial(pooled_counts, 0.5, (len(users), replicates))
    return np.stack([control_counts, pooled_counts - control_counts], axis=1)


def _compute_replicate_totals(
    sample: Sampler, replicates: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((3, len(SIDES), replicates + 1))
    current_stream = None
    for batch in batches:
        user_counts = np.column_stack([batch["control_users"], batch["test_users"]])
        streams = batch["stream"].to_numpy()
        cents = batch["cents"].to_numpy()
        metric_weights = np.stack([np.ones_like(cents), cents > 0, cents])
        chunk_offsets = np.arange(
            0, len(batch), max(_MAX_DRAWS_PER_CHUNK // replicates, 1)
        )
        split_points = np.union1d(
            np.unique(streams, return_index=True)[1], chunk_offsets
        )
        for start, end in pairwise([*split_points, len(batch)]):
            if streams[start] != current_stream:
                current_stream = streams[start]
                generator = np.random.default_rng([seed % 2**64, current_stream])
            sampled_counts = sample(generator, user_counts[start:end], replicates)
            totals[:, :, 0] += metric_weights[:, start:end] @ user_counts[start:end]
            totals[:, :, 1:] += np.tensordot(
                metric_weights[:, start:end], sampled_counts, axes=1
            )
    columns = dict(zip(_TOTALS, totals.reshape(len(_TOTALS), -1)))
    yield pa.record_batch({"replicate": np.arange(replicates + 1), **columns})


def _compute_replicate_differences(
    per_user: DataFrame, arms: Arms, sample: Sampler, replicates: int, seed: int
) -> DataFrame:
    """Compute test minus control for both metrics per replicate. Replicate 0 is the observed data."""
    # The histogram is small but expensive to process per row, so it must not be coalesced.
    num_partitions = min(
        get_shuffle_partitions(per_user.sparkSession), _NUM_RNG_STREAMS
    )
    # Whole cents sum exactly as doubles, regardless of summation order.
    histogram = revenue_histogram(per_user, arms).select(
        pmod(xxhash64("revenue"), lit(_NUM_RNG_STREAMS)).alias("stream"),
        (col("revenue") * 100).cast("double").alias("cents"),
        "control_users",
        "test_users",
    )
    schema = ", ".join(["replicate long", *(f"{name} double" for name in _TOTALS)])

    def compute_mean_difference(total_name: str) -> Column:
        control_mean, test_mean = arm_means(total_name)
        return test_mean - control_mean

    return (
        histogram.repartition(num_partitions, "stream")
        .sortWithinPartitions(*histogram.columns)
        .mapInArrow(
            partial(_compute_replicate_totals, sample, replicates, seed), schema
        )
        .groupBy("replicate")
        .agg(*(F.sum(name).alias(name) for name in _TOTALS))
        .select(
            "replicate",
            compute_mean_difference("buyers").alias(CONVERSION),
            (compute_mean_difference("cents") / 100).alias(ARPU),
        )
    )


def _get_observed_value(metric: str) -> Column:
    return F.max(when(col("replicate") == 0, col(metric)))


def bootstrap_intervals(
    per_user: DataFrame,
    arms: Arms = ARMS,
    confidence: float = 0.95,
    replicates: int = REPLICATES,
    seed: int = 42,
) -> DataFrame:
    """Return each metric's observed difference, bootstrap standard error and percentile interval."""
    tail_probability = (1 - confidence) / 2

    def build_interval_record(metric: str) -> dict[str, Column]:
        resampled = when(col("replicate") > 0, col(metric))
        return {
            "metric": lit(metric),
            "difference": _get_observed_value(metric),
            "std_error": stddev(resampled),
            "low": percentile(resampled, tail_probability),
            "high": percentile(resampled, 1 - tail_probability),
        }

    # One row per replicate, in a fixed order so floating-point results are exactly reproducible.
    differences = _compute_replicate_differences(
        per_user, arms, _sample_bootstrap_counts, replicates, seed
    )
    sorted_differences = differences.orderBy("replicate").limit(replicates + 1)
    return stack_records(
        sorted_differences, [], map(build_interval_record, (CONVERSION, ARPU))
    )


def randomization_test(
    per_user: DataFrame, arms: Arms = ARMS, replicates: int = REPLICATES, seed: int = 42
) -> DataFrame:
    """Return one row with the difference in mean revenue and its two-sided randomization p-value.

    The observed assignment counts as one of the replicates, so the p-value is never 0.
    Replicates with an empty arm are excluded.
    """
    differences = _compute_replicate_differences(
        per_user, arms, _sample_arm_assignments, replicates, seed
    ).withColumn("difference", _get_observed_value(ARPU).over(Window.partitionBy()))
    # Allow for floating-point error so replicates equal to the observed difference are counted.
    is_as_extreme = F.abs(ARPU) >= F.abs("difference") * (1 - 1e-9)
    return differences.agg(
        F.max("difference").alias("difference"),
        avg(is_as_extreme.cast("int")).alias("p_value"),
    )
