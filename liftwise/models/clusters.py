"""Behavioural segmentation: k-means on activity, funnel depth and spend.

MLlib's k-means initialises from a sample that depends on the partitioning, and may produce an
empty cluster. This implementation initialises from a grid aggregate, which is deterministic and
already close to the solution, so it needs only two or three passes over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    to_date,
    when,
    zeroifnull,
)

from liftwise.functions.labels import is_event
from liftwise.operators.funnel import stage_bit
from liftwise.sources.scratch import cached, materialize
from liftwise.vocabulary import ACTIVITY_EVENTS, STAGE_EVENTS

# The features are logarithms and a small count, so their range bounds the number of grid cells.
_GRID_STEP = 0.1

_RESTARTS = 8
_MAX_PASSES = 200

# Convergence tolerance: stop when another iteration would reassign at most this fraction of users.
_SETTLED_SHARE = 0.002

# Round for determinism, since the last digits of floating-point sums depend on summation order.
_STABLE_DECIMALS = 9


def behaviour(per_user: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each user's active days, number of funnel stages reached, and revenue."""
    active_day = when(is_event(*ACTIVITY_EVENTS), to_date("event_time"))
    user_activity = (
        events.filter(is_event(*ACTIVITY_EVENTS, *STAGE_EVENTS))
        .groupBy("user_id")
        .agg(
            count_distinct(active_day).alias("days"), bit_or(stage_bit()).alias("mask")
        )
    )
    return per_user.join(user_activity, "user_id", "left").select(
        "user_id",
        zeroifnull("days").alias("active_days"),
        bit_count(zeroifnull("mask")).cast("long").alias("stages"),
        col("revenue").cast("double"),
    )


def _local_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run weighted k-means in memory and return the best centres of several k-means++ restarts."""
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centres, sampling_weights = points[:0], weights
        while len(centres) < k and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_MAX_PASSES):
            nearest = squared_distances(centres).argmin(axis=1)
            membership = (nearest == np.unique(nearest)[:, None]) * weights
            centres, previous = (
                membership @ points / membership.sum(axis=1, keepdims=True),
                centres,
            )
            if np.array_equal(centres, previous):
                break
        return centres

    candidates = (fit_once() for _ in range(_RESTARTS))
    return min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )


@dataclass(frozen=True)
class _Centres:
    """Cluster centres in unscaled feature units, and the scale factors for standardisation."""

    places: np.ndarray
    scale: np.ndarray

    def distances(self, feature_cols: Sequence[str]) -> Column:
        return array(
            *(
                sum(
                    ((col(name) - value) * factor) ** 2
                    for name, value, factor in zip(
                        feature_cols, centre, self.scale.tolist()
                    )
                )
                for centre in self.places.tolist()
            )
        )

    def assign(
        self, df: DataFrame, feature_cols: Sequence[str], name: str
    ) -> DataFrame:
        nearest = array_position(col(name), array_min(name)) - 1
        return df.withColumn(name, self.distances(feature_cols)).withColumn(
            name, nearest
        )


def _compute_group_means(
    points: DataFrame, keys: Sequence[Column | str], values: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's user count and user-weighted means of `values`, sorted by key."""
    means = [F.sum(value * col("users")) / F.sum("users") for value in values]
    rows = sorted(points.groupBy(*keys).agg(F.sum("users"), *means).collect())
    table = np.array(rows, dtype=float).reshape(-1, len(keys) + 1 + len(values))
    return table[:, len(keys)], table[:, len(keys) + 1 :].round(_STABLE_DECIMALS)


def _standardising_scale(df: DataFrame, feature_cols: Sequence[str]) -> np.ndarray:
    stddevs = [
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in feature_cols
    ]
    return np.array(
        [1 / float(f"{s:.9g}") if s else 0.0 for s in df.agg(*stddevs).first()]
    )


def _refine_centres(
    points: DataFrame, feature_cols: Sequence[str], centres: _Centres, k: int
) -> _Centres:
    """Run Lloyd's algorithm on all points, reinitialising empty clusters at the farthest point."""
    previous = None
    for _ in range(_MAX_PASSES):
        assigned = centres.assign(points, feature_cols, "cluster")
        assigned = (previous or centres).assign(assigned, feature_cols, "before")
        reassigned = (col("cluster") != col("before")).cast("int")
        user_counts, means = _compute_group_means(
            assigned, ["cluster"], [*map(col, feature_cols), reassigned]
        )
        if (
            previous
            and user_counts @ means[:, -1] <= _SETTLED_SHARE * user_counts.sum()
        ):
            return previous
        previous = centres
        centres = _Centres(means[:, :-1], centres.scale)
        if len(user_counts) < k:
            distance_desc = array_min(centres.distances(feature_cols)).desc()
            outlier = (
                points.orderBy(distance_desc, *feature_cols)
                .select(*feature_cols)
                .first()
            )
            previous = None
            centres = _Centres(np.vstack([centres.places, outlier]), centres.scale)
    raise ArithmeticError(f"k-means did not settle in {_MAX_PASSES} passes")


def k_means(df: DataFrame, feature_cols: Sequence[str], k: int, seed: int) -> DataFrame:
    """Add `cluster` from standardised features: min(k, distinct points) non-empty clusters."""
    with cached(df.groupBy(*feature_cols).agg(count("*").alias("users"))) as points:
        k = min(k, points.count())
        if k < 2:
            return df.withColumn("cluster", lit(0).cast("long"))
        scale = _standardising_scale(df, feature_cols)
        grid_keys = [floor(col(name) / _GRID_STEP) for name in feature_cols]
        user_counts, cell_means = _compute_group_means(
            points, grid_keys, list(map(col, feature_cols))
        )
        initial_centres = _local_k_means(
            cell_means * scale, user_counts, k, seed
        ) / np.where(scale, scale, 1)
        centres = _refine_centres(
            points, feature_cols, _Centres(initial_centres, scale), k
        )
    return centres.assign(df, feature_cols, "cluster")


def cluster_users_by_behaviour(
    per_user: DataFrame, events: DataFrame, k: int = 5, seed: int = 42
) -> DataFrame:
    """Return each user's `behaviour` and `cluster`, log-scaling days and revenue for the fit."""
    features = {
        "activity": log1p("active_days"),
        "depth": col("stages").cast("double"),
        "spend": log1p(greatest("revenue", lit(0.0))),
    }
    df = materialize(behaviour(per_user, events), "behaviour").withColumns(features)
    return k_means(df, list(features), k, seed).drop(*features)
