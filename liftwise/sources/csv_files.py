"""Read and write CSV files with headers and explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    format_string,
    from_csv,
    inline,
    lit,
    octet_length,
    raise_error,
    replace,
    rtrim,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from liftwise.operators.ordering import with_running_aggregate
from liftwise.operators.shaping import union_all
from liftwise.sources.positions import with_positions
from liftwise.sources.scratch import materialize

# RFC 4180 quoting, with whitespace preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Disable column pruning so that Spark validates each record's field count.
_STRICT = {"mode": "FAILFAST", "columnPruning": False}

# Limit file size because each output file is read back by a single task.
ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files with headers."""
    timestamp_casts = {
        field.name: col(field.name).cast("string")
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    }
    writer = df.withColumns(timestamp_casts).write
    writer.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read `write_csv` output without splitting files across tasks. Empty strings become null."""
    return _scan(spark, path, schema, multiLine=True, lineSep="\n")


def _scan(
    spark: SparkSession, path: str | list[str], schema: StructType, **options
) -> DataFrame:
    reader = spark.read.schema(schema).options(**_DIALECT, **_STRICT, **options)
    # This nondeterministic filter blocks predicate pushdown, which would skip malformed records.
    return reader.csv(path, enforceSchema=False).filter(spark_partition_id() >= 0)


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's `value` and starting `line_no`, allowing quoted values to span lines.

    Lines with an odd number of quotes alternately open and close a multiline record. Only these
    boundary lines are ranked, and only lines within multiline records are grouped.
    """
    join_keys = ["file_name", "line_no"]
    line_no = col("line_no")
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    # Storing the flag lets Parquet find boundaries without reading text and skip pages with none.
    raw_lines = spark.read.text(path, lineSep="\n").withColumn(
        "is_turn", quote_count % 2 == 1
    )
    lines = with_positions(raw_lines, ["value", "is_turn"])
    line_bucket = shiftright(line_no, 16)
    boundaries = with_running_aggregate(
        # Ranks and bucket totals reuse this shuffle instead of each scanning the input.
        lines.filter("is_turn")
        .select(*join_keys)
        .repartition("file_name", line_bucket),
        F.sum,
        {"turn": lit(1)},
        by=["file_name"],
        band=line_bucket,
        order=[line_no],
    )
    error_msg = format_string(
        "%s: line %d has an unclosed quote", "file_name", F.min(line_no)
    )
    end_line = when(count("*") == 2, F.max(line_no)).otherwise(raise_error(error_msg))
    multiline_index = (
        boundaries.groupBy("file_name", ceil(col("turn") / 2))
        .agg(F.min(line_no).alias("first"), end_line.alias("last"))
        .select(
            "file_name", "first", explode(sequence("first", "last")).alias("line_no")
        )
    )
    multiline_index = materialize(multiline_index, "spanned-lines")
    sorted_lines = sort_array(collect_list(struct(line_no, "value")))["value"]
    multiline_records = (
        lines.join(multiline_index, join_keys)
        .groupBy("file_name", "first")
        .agg(
            F.min(line_no).alias("line_no"),
            array_join(sorted_lines, "\n").alias("value"),
        )
    )
    records = union_all(
        [lines.join(multiline_index, join_keys, "left_anti"), multiline_records]
    )
    return records.select(line_no, rtrim("value", lit("\r")).alias("value"))


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    def parse_fields(record_schema: StructType) -> Column:
        # Without `multiLine`, the parser would rewrite the line breaks inside quotes.
        settings = _DIALECT | _STRICT | {"multiLine": True}
        options = {name: str(value) for name, value in settings.items()}
        return from_csv("value", record_schema.toDDL(), options)

    header = parse_fields(
        StructType([StructField(name, StringType()) for name in schema.names])
    )
    is_header = array(*(header[name] for name in schema.names)) == lit(schema.names)
    is_data = (
        when(col("line_no") > 1, trim("value") != "")
        .when(is_header, False)
        .otherwise(raise_error(concat(lit("unexpected header: "), "value")))
    )
    # Unlike a projection, a generator is evaluated even if none of its columns is used.
    return records.filter(is_data).select(inline(array(parse_fields(schema))))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or folder of CSV files."""
    return spark.read.options(**_DIALECT).csv(path).columns


def require_columns(
    path: str, actual_columns: Sequence[str], schema: StructType
) -> None:
    """Raise `ValueError` if the input is missing any column in `schema`."""
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def read_csv_by_header(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read the columns in `schema` by header name, allowing reordered or extra columns.

    Parsing rules do not depend on file size, and large files are always split across tasks. LF and
    CRLF line endings may be mixed. A record with the wrong field count fails the job regardless of
    filters or projections, as does an invalid value that the job uses. Empty strings become null.

    Line breaks in quoted values require `multiline`, at the cost of materializing a copy of the
    input lines.
    """
    header = read_header(spark, path)
    require_columns(path, header, schema)
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header
        ]
    )
    df = (
        _parse_records(_read_multiline_records(spark, path), file_schema)
        if multiline
        else _scan(spark, path, file_schema)
    )
    return df.select(*schema.names)
