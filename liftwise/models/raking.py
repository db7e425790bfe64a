"""Raking (iterative proportional fitting) to balance attribute distributions across arms."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    when,
)

from liftwise.operators.joins import null_safe_join
from liftwise.sources.scratch import cached, materialize, temporary_folder
from liftwise.vocabulary import ARMS, ATTRIBUTE_COLUMNS, Arms

# Cell tables up to this size are fitted on the driver and the resulting weights are broadcast.
MAX_LOCAL_BYTES = 32 * 2**20

_BYTES_PER_CELL = 100


def _rake_in_memory(
    cells: DataFrame, arms: Arms, attributes: Sequence[str], iterations: int
) -> DataFrame:
    table = cells.toArrow().sort_by(
        [(name, "ascending") for name in (arms.column, *attributes)]
    )

    def encode_column(name: str) -> np.ndarray:
        return (
            table[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        )

    user_counts = table["users"].to_numpy()
    arm_codes = encode_column(arms.column)
    weights = np.ones(len(table))
    arm_share = np.bincount(arm_codes, user_counts)[arm_codes] / user_counts.sum()
    margins = [
        (codes * 2 + arm_codes, np.bincount(codes, user_counts)[codes] * arm_share)
        for codes in map(encode_column, attributes)
    ]
    for margin, target in margins * iterations:
        weights *= target / np.bincount(margin, weights * user_counts)[margin]
    return cells.sparkSession.createDataFrame(
        table.append_column("weight", pa.array(weights))
    )


def _rake_on_cluster(
    cells: DataFrame, arms: Arms, attributes: Sequence[str], iterations: int
) -> DataFrame:
    """Run distributed raking, rescaling cell weights with one aggregation and one join per step."""
    user_count = col("users")
    weight = col("weight")
    arm_shares = cells.agg(
        *(
            F.sum(when(in_arm, user_count)) / F.sum(user_count)
            for _, in_arm in arms.sides()
        )
    ).first()
    factor_exprs = [
        (F.sum(user_count) * share / F.sum(when(in_arm, user_count * weight))).alias(
            arm
        )
        for (arm, in_arm), share in zip(arms.sides(), arm_shares)
    ]
    arm_factor = when(arms.is_control, col("control")).otherwise(col("test"))
    weighted = cells.withColumn("weight", lit(1.0))
    with temporary_folder(cells.sparkSession) as temp_dir:
        for attribute in list(attributes) * iterations:
            factors = weighted.groupBy(attribute).agg(*factor_exprs)
            scaled = null_safe_join(weighted, factors, [attribute]).select(
                *cells.columns, (weight * arm_factor).alias("weight")
            )
            weighted = materialize(scaled, "weights", within=temp_dir)
        return materialize(weighted, "raking-weights")


def raking_weights(
    users: DataFrame,
    arms: Arms = ARMS,
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
    iterations: int = 20,
    max_local_bytes: int = MAX_LOCAL_BYTES,
) -> DataFrame:
    """Compute a `weight` per user so that each arm matches the pooled marginal distributions.

    Each iteration rescales the weights to every attribute's targets in turn. Users with the same
    arm and attribute values share a weight, so the fit runs on aggregated cells: on the driver if
    they fit in `max_local_bytes`, otherwise as distributed joins.
    """
    enrolled = arms.enrolled(users)
    cell_keys = [arms.column, *attributes]
    with cached(enrolled.groupBy(*cell_keys).agg(count("*").alias("users"))) as cells:
        estimated_bytes = F.sum(
            octet_length(concat_ws("", *cell_keys)) + _BYTES_PER_CELL
        )
        if (cells.agg(estimated_bytes).first()[0] or 0) <= max_local_bytes:
            weights = broadcast(_rake_in_memory(cells, arms, attributes, iterations))
        else:
            weights = _rake_on_cluster(cells, arms, attributes, iterations)
    return null_safe_join(enrolled, weights, cell_keys).select(
        "user_id", arms.column, "weight"
    )
