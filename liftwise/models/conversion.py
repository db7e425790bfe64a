"""Conversion models: odds ratios by arm, channel and platform, and per-user uplift."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from liftwise.models.regression import (
    Factor,
    fit,
    penalty_vector,
    fit_coefficients,
    aggregate_cells,
)
from liftwise.vocabulary import ARMS, CHANNELS, KNOWN_LABELS, PLATFORMS, Arms

# Unlisted values form the reference levels: the control arm, organic traffic and the web.
ODDS_TERMS = {"channel": CHANNELS[1:], "platform": PLATFORMS[1:]}


def estimate_odds_ratios(
    per_user: DataFrame,
    arms: Arms = ARMS,
    terms: Mapping[str, Sequence[str]] = ODDS_TERMS,
    penalty: float = 1.0,
) -> DataFrame:
    """Estimate purchase odds ratios for the test arm and each term, controlling for the others.

    Returns one row for the intercept and one per term, or no rows if all or no users are buyers.
    """
    terms = {arms.column: [arms.test], **terms}
    factors = [
        Factor.of_labels(column, labels, penalty) for column, labels in terms.items()
    ]
    cells = aggregate_cells(
        arms.enrolled(per_user), factors, col("is_buyer").cast("int")
    )
    coefficients = fit_coefficients(cells, penalty_vector(factors), logistic=True)
    table = pa.table(
        {
            "term": [
                "intercept",
                *(label for labels in terms.values() for label in labels),
            ],
            "users": (cells.users @ cells.design).astype(np.int64),
            "odds_ratio": np.exp(coefficients),
        }
    )
    has_both_outcomes = bool(0 < cells.outcome.sum() < cells.users.sum())
    return per_user.sparkSession.createDataFrame(table).filter(lit(has_both_outcomes))


def score_uplift(
    per_user: DataFrame,
    arms: Arms = ARMS,
    labels: Mapping[str, Sequence[str]] = KNOWN_LABELS,
) -> DataFrame:
    """Predict each user's purchase probability under both arms; `uplift` is the difference.

    A single logistic model is trained on both arms. Its arm-by-attribute interactions are penalised
    separately, so they shrink to a common effect unless cross-validation supports the differences.
    Scores are null unless both arms have users.
    """
    factors = [Factor.of_labels(arms.column, [arms.control, arms.test], penalty=0.1)]
    for column, levels in labels.items():
        factors.append(Factor.of_labels(column, levels, "attributes"))
        factors.append(
            Factor.of_labels(when(arms.is_test, col(column)), levels, "interactions")
        )
    model = fit(
        arms.enrolled(per_user), factors, col("is_buyer").cast("int"), logistic=True
    )
    probability = when(lit(bool(model.support[1:3].all())), model.prediction())
    scored = per_user.withColumn("assigned", col(arms.column))
    for arm, label in arms.labels.items():
        scored = scored.withColumn(arms.column, lit(label)).withColumn(
            f"{arm}_chance", probability
        )
    return scored.select(
        "user_id",
        col("assigned").alias(arms.column),
        "control_chance",
        "test_chance",
        (col("test_chance") - col("control_chance")).alias("uplift"),
    )
