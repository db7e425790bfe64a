"""Random assignment of users to experiment arms, and randomization checks."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    getbit,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
)

from liftwise.functions.draws import Draws
from liftwise.functions.numbers import ratio, sum_or_zero
from liftwise.functions.significance import chi_square_p_value, yates_chi_square
from liftwise.operators.experiment import SIDES, arm_counts
from liftwise.operators.shaping import union_all
from liftwise.vocabulary import ARMS, ATTRIBUTE_COLUMNS, Arms

# Splits derived from each 64-bit draw; more sums would exceed the codegen method size limit.
_SPLITS_PER_DRAW = 50


def assign(
    users: DataFrame, weights: Mapping[str, Mapping[str, float]], seed: int
) -> DataFrame:
    """Assign each user one label per entry in `weights`, determined by the seed and user ID.

    The label columns are independent of each other and across seeds.
    """
    draws = Draws(seed)
    return users.select(
        "user_id",
        *(draws.choice(name, labels).alias(name) for name, labels in weights.items()),
    )


def sample_ratio_check(
    users: DataFrame, arms: Arms = ARMS, test_share: float = 0.5
) -> DataFrame:
    """Test for sample ratio mismatch (SRM), per signup date and overall."""
    daily = arms.enrolled(users).groupBy("signup_date").agg(*arm_counts(arms))
    overall = daily.agg(
        *(sum_or_zero(f"{side}_users").alias(f"{side}_users") for side in SIDES)
    )
    total = col("control_users") + col("test_users")
    chi2 = ratio(
        (col("test_users") - total * test_share) ** 2,
        total * (test_share * (1 - test_share)),
    )
    scopes = [
        daily.filter(isnotnull("signup_date")).select(lit("day").alias("scope"), "*"),
        overall.withColumn("scope", lit("all")),
    ]
    return union_all(scopes).withColumns(
        {"chi2": chi2, "p_value": chi_square_p_value(chi2)}
    )


def covariate_balance(
    users: DataFrame, arms: Arms = ARMS, attributes: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Compute label shares per arm and their standardised difference; 0.1 suggests imbalance."""
    counts = arms.enrolled(users).groupBy(*attributes).agg(*arm_counts(arms))
    sum_exprs = [F.sum(f"{side}_users").alias(side) for side in SIDES]
    arm_sizes = counts.agg(struct(*sum_exprs)).scalar()
    control = col("control_share")
    test = col("test_share")
    pooled_std = sqrt((test * (1 - test) + control * (1 - control)) / 2)
    return (
        counts.unpivot(
            ["control_users", "test_users"], list(attributes), "attribute", "label"
        )
        .groupBy("attribute", "label")
        .agg(*sum_exprs)
        .withColumns({f"{side}_share": ratio(side, arm_sizes[side]) for side in SIDES})
        .withColumn("std_difference", ratio(test - control, pooled_std))
        .drop(*SIDES)
    )


def aa_calibration(
    per_user: DataFrame, arms: Arms = ARMS, splits: int = 200, seed: int = 42
) -> DataFrame:
    """Run A/A tests of conversion on random splits of the control arm.

    There is no true effect, so about 5% of the p-values should be below 0.05. Each bit of a
    user's random draw assigns their group in one split, which avoids duplicating users per split.
    """
    draw_index = explode(
        sequence(lit(0), lit(math.ceil(splits / _SPLITS_PER_DRAW) - 1))
    )
    group_a_counts = [
        F.sum(getbit("sides", lit(bit))) for bit in range(_SPLITS_PER_DRAW)
    ]
    split_counts = (
        per_user.filter(arms.is_control)
        .withColumn("draw", draw_index)
        .withColumn("sides", Draws(seed).per("draw").bits("split"))
        .groupBy("draw", "is_buyer")
        .agg(count("*").alias("users"), array(*group_a_counts).alias("on_a"))
        .select("*", posexplode("on_a").alias("bit", "a"))
        .select(
            (col("draw") * _SPLITS_PER_DRAW + col("bit") + 1).alias("split_no"),
            "is_buyer",
            "a",
            (col("users") - col("a")).alias("b"),
        )
        .filter(col("split_no") <= splits)
    )
    all_splits = per_user.sparkSession.range(1, splits + 1, numPartitions=1).toDF(
        "split_no"
    )
    chi2 = yates_chi_square("a_buyers", "a_users", "b_buyers", "b_users")
    return (
        union_all([all_splits, split_counts])
        .groupBy("split_no")
        .agg(
            *(sum_or_zero(side).alias(f"{side}_users") for side in "ab"),
            *(
                sum_or_zero(when(col("is_buyer"), col(side))).alias(f"{side}_buyers")
                for side in "ab"
            ),
        )
        .withColumn("p_value", chi_square_p_value(chi2))
    )
