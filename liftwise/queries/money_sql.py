"""DuckDB SQL equivalents of the revenue and payment queries."""

from liftwise.queries.fragments_sql import (
    COHORT_MEMBERS,
    USERS_WITH_REVENUE,
    ratio,
    rounded_ratio,
)

_TOTALS = "count(*) AS users, count(*) FILTER (paid > 0) AS buyers, sum(paid)::DOUBLE AS revenue"
_RATES = "buyers / users AS conversion_rate, revenue / users AS arpu"

USER_REVENUE = f"""
SELECT * EXCLUDE (paid), paid::DOUBLE AS revenue, paid > 0 AS is_buyer FROM {USERS_WITH_REVENUE}
"""

GROUP_METRICS = f"""
SELECT ab_group, {_TOTALS}, revenue / users AS arpu, buyers / users AS conversion_rate,
       {ratio("revenue", "buyers")} AS arppu
FROM {USERS_WITH_REVENUE}
WHERE ab_group NOTNULL
GROUP BY ab_group
ORDER BY ab_group
"""

SEGMENT_METRICS = f"""
SELECT channel, platform, {_TOTALS}, {_RATES}
FROM {USERS_WITH_REVENUE}
WHERE channel NOTNULL AND platform NOTNULL
GROUP BY channel, platform
ORDER BY revenue DESC, channel, platform
"""

SEGMENT_METRICS_ROUNDED = f"""
SELECT channel, platform, {_TOTALS},
       {rounded_ratio("buyers", "users", 4)} AS conversion_rate,
       {rounded_ratio("sum(paid)", "users", 2)} AS arpu
FROM {USERS_WITH_REVENUE}
GROUP BY channel, platform
ORDER BY revenue DESC, channel NULLS FIRST, platform NULLS FIRST
"""

TOP_SEGMENTS = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, channel, platform) AS position,
       channel || ' / ' || platform AS segment, *
FROM ({SEGMENT_METRICS})
QUALIFY position <= 10
"""

_DIMENSIONS = ("ab_group", "channel", "platform", "region", "age_group")
_GROUPING_LABELS = ", ".join(
    f"CASE grouping({name}) WHEN 0 THEN '{name}' END" for name in _DIMENSIONS
)

SEGMENT_CUBE = f"""
SELECT coalesce(nullif(concat_ws(',', {_GROUPING_LABELS}), ''), 'all') AS grouped_by,
       {", ".join(_DIMENSIONS)}, {_TOTALS}, {_RATES}
FROM {USERS_WITH_REVENUE}
GROUP BY CUBE ({", ".join(_DIMENSIONS)})
HAVING users > 0
"""

PRODUCT_REVENUE_MIX = f"""
WITH products AS (
    SELECT ab_group, product_type,
           count(*) FILTER (amount > 0) AS charges,
           count(DISTINCT user_id) FILTER (amount > 0) AS payers,
           sum(greatest(amount, 0))::DOUBLE AS gross,
           sum(greatest(-amount, 0))::DOUBLE AS refunded,
           sum(amount)::DOUBLE AS net
    FROM app_payments JOIN app_users USING (user_id)
    WHERE amount NOTNULL
    GROUP BY ALL
)
SELECT *, {ratio("gross", "sum(gross) OVER (PARTITION BY ab_group)")} AS gross_share FROM products
"""

REPEAT_PAYMENT_METRICS = """
WITH charges AS (
    SELECT ab_group, amount, row_number() OVER history AS number,
           payment_date - lag(payment_date) OVER history AS waited
    FROM app_payments JOIN app_users USING (user_id)
    WHERE amount > 0 AND payment_date NOTNULL
    WINDOW history AS (PARTITION BY user_id ORDER BY payment_date, transaction_id)
)
SELECT ab_group, count(*) FILTER (number = 1) AS payers,
       count(*) FILTER (number = 2) AS repeat_payers, repeat_payers / payers AS repeat_rate,
       (sum(amount) FILTER (number = 1))::DOUBLE AS first_revenue,
       coalesce(sum(amount) FILTER (number > 1), 0)::DOUBLE AS repeat_revenue,
       avg(waited) FILTER (number = 2) AS mean_days_to_second
FROM charges
GROUP BY ab_group
"""

COHORT_REVENUE_CURVE = f"""
WITH sizes AS (
    SELECT cohort_week, ab_group, count(*) AS cohort_size
    FROM {COHORT_MEMBERS} WHERE ab_group NOTNULL GROUP BY ALL
), takings AS (
    SELECT cohort_week, ab_group,
           least(greatest(floor((payment_date - cohort_week) / 7), 0), 5)::BIGINT AS week_number,
           sum(amount) AS taken
    FROM {COHORT_MEMBERS} JOIN app_payments USING (user_id)
    WHERE payment_date NOTNULL
    GROUP BY ALL
)
SELECT cohort_week, ab_group, week_number, cohort_size, coalesce(taken, 0)::DOUBLE AS revenue,
       (sum(coalesce(taken, 0)) OVER weeks)::DOUBLE / cohort_size AS cumulative_arpu
FROM (SELECT *, unnest(range(6)) AS week_number FROM sizes)
LEFT JOIN takings USING (cohort_week, ab_group, week_number)
WINDOW weeks AS (PARTITION BY cohort_week, ab_group ORDER BY week_number)
"""

BUYER_RECONCILIATION = f"""
SELECT user_id, ab_group, count(DISTINCT event_id) AS purchase_events, paid::DOUBLE AS revenue,
       CASE WHEN paid > 0 THEN 'no_event'
            WHEN user_id IN (SELECT user_id FROM app_payments WHERE amount > 0) THEN 'refunded'
            ELSE 'no_payment' END AS issue
FROM {USERS_WITH_REVENUE} LEFT JOIN (FROM app_events WHERE event_name = 'purchase') USING (user_id)
GROUP BY user_id, ab_group, paid
HAVING (purchase_events > 0) <> (paid > 0)
"""

DOUBLE_CHARGES = """
SELECT user_id, payment_date, product_type, p.amount::DOUBLE AS amount, count(*) AS charges,
       min(transaction_id) AS first_transaction_id, (sum(p.amount) - p.amount)::DOUBLE AS excess
FROM app_payments p
WHERE p.amount > 0 AND user_id NOTNULL AND payment_date NOTNULL
GROUP BY user_id, payment_date, product_type, p.amount
HAVING charges > 1
"""

ARM_CROSSOVER_REVENUE = """
WITH dated AS (
    SELECT p.user_id, amount, u.ab_group AS assigned_group,
           CASE WHEN update_id ISNULL THEN u.ab_group WHEN NOT is_deleted THEN c.ab_group END
               AS current_group
    FROM app_payments p
    JOIN app_users u ON u.user_id = p.user_id
    LEFT JOIN user_updates c ON c.user_id = p.user_id AND updated_at::DATE <= payment_date
    WHERE payment_date NOTNULL AND amount NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT assigned_group, current_group, count(*) AS payments, count(DISTINCT user_id) AS payers,
       sum(amount)::DOUBLE AS revenue
FROM dated
GROUP BY ALL
"""
