"""DuckDB SQL for the final state of each maintained table, computed over the full history."""

from liftwise.plans.dashboard import FILE_NAMES
from liftwise.queries.cohorts_sql import COHORT_RETENTION, COHORT_SIZES
from liftwise.queries.fragments_sql import (
    MEMBER_ACTIVITY,
    STAGE_NAMES,
    ON_TIME_EVENTS,
    sessions,
)
from liftwise.queries.funnels_sql import FUNNEL_BY_GROUP
from liftwise.queries.loading_sql import RESULT_MEASURES, nullify_empty_labels
from liftwise.queries.money_sql import GROUP_METRICS

USER_TABLE_UPSERT = """
SELECT *, NULL::TIMESTAMP AS updated_at FROM app_users ANTI JOIN user_updates USING (user_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, is_deleted)
FROM user_updates
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1
        AND NOT is_deleted
"""

INCREMENTAL_USER_STATE = """
SELECT user_id,
       min(event_time) FILTER (event_name = 'visit') AS first_visit,
       min(event_time) FILTER (event_name = 'signup') AS first_signup,
       min(event_time) FILTER (event_name = 'onboarding_complete') AS first_onboarding,
       min(event_time) FILTER (event_name = 'add_payment_method') AS first_payment_method,
       min(event_time) FILTER (event_name = 'purchase') AS first_purchase,
       max(event_time) FILTER (event_name IN ('app_open', 'purchase')) AS last_active,
       count(transaction_id) AS payments, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (FROM app_events UNION ALL BY NAME FROM app_payments)
WHERE user_id NOTNULL
GROUP BY user_id
"""

INCREMENTAL_COHORT_RETENTION = f"""
SELECT cohort_week, week_number,
       count(DISTINCT user_id) FILTER (received_at < '2026-04-01') AS previous_active_users,
       count(DISTINCT user_id) AS active_users, cohort_size,
       active_users / cohort_size AS retention_rate
FROM {MEMBER_ACTIVITY} JOIN ({COHORT_SIZES}) USING (cohort_week)
GROUP BY cohort_week, week_number, cohort_size
"""

STREAM_EVENT_INGEST = """
SELECT *, event_time::DATE AS event_date,
       (received_at > event_time + INTERVAL 72 HOURS) IS TRUE AS is_late
FROM app_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
"""

STREAM_FUNNEL = FUNNEL_BY_GROUP
STREAM_GROUP_METRICS = GROUP_METRICS
STREAM_COHORT_RETENTION = COHORT_RETENTION
STREAM_USER_SESSIONS = sessions(ON_TIME_EVENTS)

STREAM_HOURLY_STAGE_COUNTS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, ab_group, event_name,
       count(DISTINCT event_id) AS events
FROM {ON_TIME_EVENTS} LEFT JOIN app_users USING (user_id)
WHERE event_name IN {STAGE_NAMES}
GROUP BY ALL
"""

STREAM_PURCHASE_PAYMENT_MATCH = """
WITH purchases AS (
    FROM app_events
    WHERE event_name = 'purchase' AND user_id NOTNULL AND event_time NOTNULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT event_id, e.user_id, event_time, count(transaction_id) AS payments,
       coalesce(sum(p.amount), 0)::DOUBLE AS amount
FROM purchases e
LEFT JOIN app_payments p
    ON p.user_id = e.user_id AND p.amount > 0 AND payment_date = event_time::DATE
    AND p.received_at BETWEEN e.received_at - INTERVAL 72 HOURS
                          AND e.received_at + INTERVAL 72 HOURS
GROUP BY ALL
"""

STREAM_CHECKOUT_ABANDONMENT = """
WITH methods AS (
    SELECT user_id, min(received_at) AS added_at, added_at + INTERVAL 168 HOURS AS deadline
    FROM app_events
    WHERE event_name = 'add_payment_method' AND user_id NOTNULL
    GROUP BY user_id
)
FROM methods m
WHERE deadline < (SELECT max(received_at) FROM app_events)
      AND NOT EXISTS (
          FROM app_events
          WHERE user_id = m.user_id AND event_name = 'purchase' AND received_at <= m.deadline)
"""

_DASHBOARD_MEASURES = " UNION ALL ".join(
    f"SELECT '{FILE_NAMES[name]}' AS file_name, * FROM {measures_sql}"
    for name, measures_sql in RESULT_MEASURES.items()
)

DASHBOARD_REFRESH = nullify_empty_labels(f"""
WITH early_events AS (FROM app_events WHERE received_at < '2026-04-01'),
     early_payments AS (FROM app_payments WHERE received_at < '2026-04-01')
SELECT file_name, key1, key2, measure, max(previous_value) AS previous_value, max(value) AS value
FROM (
    SELECT * RENAME (value AS previous_value)
    FROM (WITH app_events AS (FROM early_events), app_payments AS (FROM early_payments) {_DASHBOARD_MEASURES})
    UNION ALL BY NAME
    FROM ({_DASHBOARD_MEASURES})
)
GROUP BY ALL
""")
