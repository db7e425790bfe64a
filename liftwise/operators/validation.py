"""Strict validation of raw CSV lines against a declared schema.

Spark's CSV reader is too permissive for diagnosing an export that needs repair: it accepts stray
quotes, padded numbers and many date formats, and does not report why a line failed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from liftwise.operators.joins import salted_join
from liftwise.sources.scratch import materialize

# A field is either fully quoted, with inner quotes doubled, or has no commas or quotes. Possessive
# quantifiers keep matching linear and prevent stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The reject reason for an invalid value of each type, in order of precedence.
_REJECT_REASONS = {
    LongType: "bad_id",
    DateType: "bad_time",
    TimestampNTZType: "bad_time",
    DecimalType: "bad_amount",
}


def _get_type_pattern(data_type: DataType) -> str:
    """Return the regex for a type's only accepted format. The cast rejects nonexistent dates."""
    match data_type:
        case LongType():
            return "[0-9]{1,18}"
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType():
            return _DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
        case DecimalType(precision=precision, scale=scale):
            return rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
    raise TypeError(f"cannot validate values of type {data_type.simpleString()}")


def _split(line: Column, field_count: int) -> Column:
    """Split a CSV line into fields, preserving quotes.

    A malformed line yields null or an array whose size is not `field_count`.
    """
    is_well_formed = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",", field_count + 1)).when(
        is_well_formed, fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _try_cast_strict(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return value
    return when(
        value.rlike(rf"\A{_get_type_pattern(data_type)}\z"), value.try_cast(data_type)
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-header line independently, adding typed columns and a reject `reason`.

    `reason` is the first of `bad_shape`, `bad_id`, `bad_time` and `bad_amount` that applies, or
    null. Values are not trimmed. Empty fields become null, and only the first field is required.
    """
    fields = col("_fields")
    field_count = len(schema)
    raw_columns = {
        f"_{name}": _unquote(get(fields, i)) for i, name in enumerate(schema.names)
    }
    checks = [
        when(~array_size(fields).eqNullSafe(field_count), "bad_shape"),
        when(isnull(schema.names[0]), "bad_id"),
        *(
            when(isnotnull(f"_{column.name}") & isnull(column.name), reason)
            for data_type, reason in _REJECT_REASONS.items()
            for column in schema
            if isinstance(column.dataType, data_type)
        ),
    ]
    return (
        lines.filter(col("line_no") != 1)
        .withColumn("_fields", _split(col("line_text"), field_count))
        .withColumns(raw_columns)
        .withColumns(
            {c.name: _try_cast_strict(col(f"_{c.name}"), c.dataType) for c in schema}
        )
        .withColumn("reason", coalesce(*checks))
        .drop("_fields", *raw_columns)
    )


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines and flag valid ones that duplicate an earlier valid line's ID as `repeated_id`.

    Only IDs and line numbers are shuffled to find duplicates. When there are few duplicates, as is
    typical, the lines themselves are never shuffled.
    """
    parsed = parse_lines(lines, schema)
    id_column = schema.names[0]
    valid_id = when(isnull("reason"), col(id_column))
    keyed_lines = parsed.withColumn("_id", valid_id)
    duplicate_ids = materialize(
        keyed_lines.groupBy("_id")
        .agg(F.min("line_id").alias("_first_line"), count("_id").alias("_copies"))
        .filter(col("_copies") > 1),
        "repeated-ids",
    )
    duplicate_reason = when(col("line_id") > col("_first_line"), "repeated_id")
    return (
        salted_join(keyed_lines, duplicate_ids, "_id", "left", counted_in="_copies")
        .withColumn("reason", coalesce("reason", duplicate_reason))
        .select(*parsed.columns)
    )
