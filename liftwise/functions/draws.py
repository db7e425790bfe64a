"""Deterministic pseudorandom columns.

`F.rand(seed)` depends on partitioning and row order, so a task retry or cluster resize could
change a user's values. These expressions hash the seed, a stream name and the row key instead.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    exp,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_FRACTION_BITS = 52


@dataclass(frozen=True)
class Draws:
    """Random value generator for rows identified by `keys`. Each name is an independent stream."""

    seed: int
    keys: Sequence[str] = ("user_id",)

    def per(self, key: str) -> "Draws":
        """Return a generator with an extra key column for a finer grain, such as user and week."""
        return Draws(self.seed, (*self.keys, key))

    def bits(self, name: str) -> Column:
        """Generate 64 random bits."""
        stream_seed = xxhash64(lit(f"{self.seed}/{name}"))
        return xxhash64(stream_seed, *self.keys)

    def uniform(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        mantissa = shiftrightunsigned(self.bits(name), 64 - _FRACTION_BITS)
        return (mantissa + 0.5) / float(2**_FRACTION_BITS)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return pmod(self.bits(name), lit(high - low + 1)) + low

    def bernoulli(self, name: str, probability: Column | float) -> Column:
        """Return true with the given probability."""
        return self.uniform(name) < probability

    def normal(self, name: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(log(self.uniform(f"{name}/radius")) * -2)
        return radius * cos(self.uniform(f"{name}/angle") * math.tau) * stddev + mean

    def log_normal(self, name: str, log_mean: float, log_stddev: float) -> Column:
        """Sample from a log-normal distribution."""
        return exp(self.normal(name, log_mean, log_stddev))

    def poisson(self, name: str, mean: float) -> Column:
        """Sample a Poisson count. Best for small means, as the expression grows with the mean."""
        if mean == 0:
            return lit(0).cast("long")
        # The tail probability beyond this count is below the resolution of a uniform sample.
        max_count = math.ceil(mean + 9 * math.sqrt(mean) + 9)
        pmf = {
            count: math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in range(max_count + 1)
        }
        return self.choice(name, pmf).cast("long")

    def choice(self, name: str, weights: Mapping) -> Column:
        """Sample a key of `weights` with probability proportional to its weight."""
        total = sum(weights.values())
        if total <= 0 or min(weights.values()) < 0:
            raise ValueError(
                f"weights of {name!r} must be non-negative with a positive sum"
            )
        labels = [label for label, weight in weights.items() if weight > 0]
        thresholds = accumulate(weights[label] / total for label in labels[:-1])
        # Unlike a `when` chain, a sum lets Spark evaluate the shared sample only once.
        sample = self.uniform(name)
        return lit(labels)[
            sum((sample >= threshold).cast("int") for threshold in thresholds)
        ]
