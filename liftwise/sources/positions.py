"""Number rows by their position in source text files, even when files are split across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    input_file_name,
    monotonically_increasing_id,
)

from liftwise.sources.schemas import RAW_LINES
from liftwise.sources.scratch import materialize

# Offsets for this many blocks take tens of megabytes, including file names.
MAX_BROADCAST_BLOCKS = 100_000


def with_positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` from a text or CSV scan and add `file_name`, `line_no` and `position`.

    `line_no` is per file and `position` is global, with files ordered by name. Both are 1-based.
    Rows are numbered within each file block, so only block row counts need a cumulative sum.
    The numbered rows are materialized because another scan might split the files differently.
    """
    block_keys = ["file_name", "_block"]
    indexed_df = materialize(
        df.select(
            *columns,
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("_block"),
            monotonically_increasing_id().alias("_row"),
        ),
        "numbered-rows",
    )
    windows = {
        "line_no": Window.partitionBy("file_name").orderBy("_block"),
        "position": Window.orderBy(*block_keys),
    }
    offsets = indexed_df.groupBy(*block_keys).agg(
        *(
            (F.sum(count("*")).over(window) - F.max("_row")).alias(name)
            for name, window in windows.items()
        )
    )
    position_columns = [(col("_row") + col(name)).alias(name) for name in windows]
    offsets = materialize(offsets, "blocks")
    if offsets.count() <= MAX_BROADCAST_BLOCKS:
        offsets = broadcast(offsets)
    return indexed_df.join(offsets, block_keys).select(
        *columns, "file_name", *position_columns
    )


def with_file_positions(df: DataFrame) -> DataFrame:
    """Add `position`, as in `with_positions`, to a scan that does not split files across tasks.

    Nothing is materialized: a window numbers each file's rows, and file row counts give offsets.
    """
    indexed_df = df.withColumns(
        {"_file": input_file_name(), "_row": monotonically_increasing_id()}
    )
    file_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets = (
        indexed_df.groupBy("_file").count().select("_file", file_offset.alias("_start"))
    )
    row_number = F.row_number().over(Window.partitionBy("_file").orderBy("_row"))
    positioned_df = indexed_df.join(offsets, "_file").withColumn(
        "position", col("_start") + row_number
    )
    return positioned_df.select(*df.columns, "position")


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per text line for validation. Files whose names sort first count as older."""
    lines = with_positions(spark.read.text(path), ["value"])
    renamed_df = lines.withColumnsRenamed({"position": "line_id", "value": "line_text"})
    return renamed_df.select(*RAW_LINES.names)
