"""DuckDB SQL versions of the inspection queries."""

from liftwise.queries.fragments_sql import STAGE_NAMES
from liftwise.sources.schemas import DELIVERED_EVENTS, DELIVERED_PAYMENTS, USERS

TABLE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (DESCRIBE {table})) AS column_count
    FROM {table}
    """ for table in ("app_users", "app_events", "app_payments"))

USERS_PREVIEW = "SELECT * FROM app_users ORDER BY user_id LIMIT 5"


def _quality_checks_sql(table: str, columns: list[str], **conditions: str) -> list[str]:
    conditions |= {f"null_{name}": f"{name} ISNULL" for name in columns}
    checks = {
        name: f"count(*) FILTER ({condition})" for name, condition in conditions.items()
    }
    checks["repeated_id"] = f"count(*) - count(DISTINCT {columns[0]})"
    return [f"""
        SELECT '{table}' AS table_name, '{name}' AS check_name, {failure_count} AS failed_rows,
               count(*) AS total_rows
        FROM {table} t
        """ for name, failure_count in checks.items()]


_IS_UNKNOWN_USER = "user_id NOTNULL AND user_id NOT IN (SELECT user_id FROM app_users)"
_SIGNUP_DATE = "(SELECT signup_date FROM app_users WHERE user_id = t.user_id)"

DATA_QUALITY_REPORT = " UNION ALL ".join(
    _quality_checks_sql(
        "app_users", USERS.names, unknown_arm="ab_group NOT IN ('control', 'test')"
    )
    + _quality_checks_sql(
        "app_events",
        DELIVERED_EVENTS.names,
        unknown_user=_IS_UNKNOWN_USER,
        before_signup=f"event_time::DATE < {_SIGNUP_DATE}",
        future_time="event_time > received_at",
        late="received_at > event_time + INTERVAL 72 HOURS",
    )
    + _quality_checks_sql(
        "app_payments",
        DELIVERED_PAYMENTS.names,
        unknown_user=_IS_UNKNOWN_USER,
        before_signup=f"payment_date < {_SIGNUP_DATE}",
        negative_amount="amount < 0",
    )
)

EVENT_VOLUME_ANOMALIES = f"""
WITH arrivals AS (
    SELECT platform, event_name, min(received_at)::DATE AS received_date, 1 AS events
    FROM app_events JOIN app_users USING (user_id)
    WHERE event_name IN {STAGE_NAMES} OR event_name = 'app_open'
    GROUP BY platform, event_name, event_id
), calendar AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY))
               ::DATE AS day
    FROM app_events
), volumes AS (
    SELECT platform, event_name, received_date, sum(events)::BIGINT AS events
    FROM (FROM arrivals UNION ALL
          SELECT *, 0 FROM (SELECT DISTINCT platform, event_name FROM arrivals), calendar)
    GROUP BY ALL
), compared AS (
    SELECT *, if(count(*) OVER past = 14, median(events::DOUBLE) OVER past, NULL) AS expected,
           if(count(*) OVER past = 14, mad(events::DOUBLE) OVER past, NULL) AS spread
    FROM volumes
    WINDOW past AS (PARTITION BY platform, event_name ORDER BY received_date
                    ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, (events - expected) / greatest(1.4826 * spread, sqrt(expected), 1) AS score,
       CASE WHEN score > 3.5 THEN 'spike' WHEN score < -3.5 THEN 'drop'
            WHEN score NOTNULL THEN 'none' END AS alert
FROM compared
"""
