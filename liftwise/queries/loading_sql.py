"""DuckDB SQL versions of the loading queries."""

from liftwise.queries.cohorts_sql import COHORT_RETENTION
from liftwise.queries.experiments_sql import AB_TEST
from liftwise.queries.funnels_sql import FUNNEL_BY_GROUP
from liftwise.queries.money_sql import GROUP_METRICS, SEGMENT_METRICS
from liftwise.sources.schemas import ANALYSIS_INPUTS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'

# Maps each Spark type to (DuckDB type, validation predicate, rejection reason).
_VALIDATION_RULES = {
    "bigint": ("BIGINT", "regexp_full_match({0}, '[0-9]{{1,18}}')", "bad_id"),
    "date": (
        "DATE",
        "length({0}) = 10 AND try_cast({0} AS DATE)::TEXT = {0}",
        "bad_time",
    ),
    "timestamp_ntz": (
        "TIMESTAMP",
        "length({0}) = 19 AND try_cast({0} AS TIMESTAMP)::TEXT = {0}",
        "bad_time",
    ),
    "decimal(18,2)": (
        "DECIMAL(18, 2)",
        "regexp_full_match({0}, '-?[0-9]{{1,16}}([.][0-9][0-9]?)?')",
        "bad_amount",
    ),
}


def _validated_lines_sql(source: str) -> str:
    """Build SQL that parses non-header CSV lines into text fields and a rejection `reason`."""
    schema = ANALYSIS_INPUTS[source]
    line_pattern = ",".join([_CSV_FIELD_PATTERN] * len(schema))
    fields = ", ".join(
        f"""nullif(if(raw.{name} ^@ '"', replace(raw.{name}[2:-2], '""', '"'), raw.{name}), '')
            AS {name}"""
        for name in schema.names
    )
    rejection_cases = " ".join(
        f"WHEN {column.name} NOTNULL AND ({predicate.format(column.name)}) IS NOT TRUE THEN '{reason}'"
        for spark_type, (_, predicate, reason) in _VALIDATION_RULES.items()
        for column in schema
        if column.dataType.simpleString() == spark_type
    )
    return f"""(
    WITH cut AS (
        SELECT *, regexp_extract(line_text, '^{line_pattern}$', {schema.names}) AS raw
        FROM {source}_csv_lines
        WHERE line_no <> 1
    ), checked AS (
        SELECT *, CASE WHEN NOT regexp_full_match(line_text, '{line_pattern}') THEN 'bad_shape'
                       WHEN {schema.names[0]} ISNULL THEN 'bad_id' {rejection_cases} END AS fault
        FROM (SELECT *, {fields} FROM cut)
    )
    SELECT *, CASE WHEN fault NOTNULL THEN fault
                   WHEN line_id > min(line_id) OVER same_id THEN 'repeated_id' END AS reason
    FROM checked
    WINDOW same_id AS (PARTITION BY fault, try_cast({schema.names[0]} AS BIGINT))
    )"""


def _valid_rows_sql(source: str) -> str:
    columns = ", ".join(
        f"{column.name}::{_VALIDATION_RULES.get(column.dataType.simpleString(), ['TEXT'])[0]} AS {column.name}"
        for column in ANALYSIS_INPUTS[source]
    )
    return f"SELECT {columns}, line_id FROM {_validated_lines_sql(source)} WHERE reason ISNULL"


LOAD_USERS_CSV = _valid_rows_sql("users")
LOAD_EVENTS_CSV = _valid_rows_sql("events")
LOAD_PAYMENTS_CSV = _valid_rows_sql("payments")

CSV_REJECT_REPORT = " UNION ALL ".join(f"""
    SELECT '{source}' AS source, line_id, file_name, line_no, reason, line_text
    FROM {_validated_lines_sql(source)}
    WHERE reason NOTNULL
    """ for source in ANALYSIS_INPUTS)


def unpivot_measures_sql(query: str, key1: str, key2: str, measures: str) -> str:
    """Build SQL that unpivots the space-separated `measures` columns of `query` into rows."""
    return f"""(
    SELECT {key1}::TEXT AS key1, {key2}::TEXT AS key2, unnest({measures.split()}) AS measure,
           unnest([{", ".join(measures.split())}]::DOUBLE[]) AS value
    FROM ({query})
    )"""


SEGMENT_MEASURES = "users buyers revenue conversion_rate arpu"

RESULT_MEASURES = {
    "funnel": unpivot_measures_sql(
        FUNNEL_BY_GROUP,
        "ab_group",
        "NULL",
        "users visited signed_up onboarded added_payment buyers "
        "onboarding_rate payment_method_rate purchase_conversion",
    ),
    "ab_metrics": unpivot_measures_sql(
        GROUP_METRICS,
        "ab_group",
        "NULL",
        "users buyers revenue arpu conversion_rate arppu",
    ),
    "segments": unpivot_measures_sql(
        SEGMENT_METRICS, "channel", "platform", SEGMENT_MEASURES
    ),
    "ab_test": unpivot_measures_sql(
        AB_TEST, "metric", "NULL", "control test_value relative_uplift p_value"
    ),
    "retention": unpivot_measures_sql(
        COHORT_RETENTION,
        "cohort_week",
        "week_number",
        "active_users cohort_size retention_rate",
    ),
}

PUBLISHED_MEASURES = " UNION ALL ".join(
    f"SELECT '{name}' AS result, * FROM {subquery}"
    for name, subquery in RESULT_MEASURES.items()
)


def nullify_empty_labels(query: str) -> str:
    """Wrap `query` to treat empty user labels as null, since CSV does not distinguish the two."""
    return f"""
    WITH saved_users AS (
        SELECT * REPLACE (nullif(ab_group, '') AS ab_group, nullif(channel, '') AS channel,
                          nullif(platform, '') AS platform)
        FROM app_users
    )
    FROM (WITH app_users AS (FROM saved_users) FROM ({query}))
    """


RAW_EXPORT_ANALYSIS_RUN = f"""
WITH app_users AS MATERIALIZED ({LOAD_USERS_CSV}),
     app_events AS MATERIALIZED ({LOAD_EVENTS_CSV}),
     app_payments AS MATERIALIZED ({LOAD_PAYMENTS_CSV})
{PUBLISHED_MEASURES}
"""

SORTED_FACT_EXPORT = """
SELECT fact, row_number() OVER written AS position, fact_id, user_id, happened_at
FROM (
    SELECT 'events' AS fact, event_id AS fact_id, user_id, event_time AS happened_at FROM app_events
    UNION ALL
    SELECT 'payments', transaction_id, user_id, payment_date::TIMESTAMP FROM app_payments
)
WINDOW written AS (PARTITION BY fact ORDER BY user_id NULLS LAST, happened_at NULLS LAST, fact_id)
"""
