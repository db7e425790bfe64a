"""DuckDB reference SQL for the cohort and activity queries."""

from liftwise.queries.fragments_sql import ACTIVITY, MEMBER_ACTIVITY, COHORT_MEMBERS

COHORT_SIZES = (
    f"SELECT cohort_week, count(*) AS cohort_size FROM {COHORT_MEMBERS} GROUP BY ALL"
)

COHORT_ACTIVITY = f"""
SELECT event_id, user_id, event_time, event_name, cohort_week, event_week, week_number
FROM {MEMBER_ACTIVITY}
"""

COHORT_RETENTION = f"""
SELECT cohort_week, week_number, count(DISTINCT user_id) AS active_users, cohort_size,
       active_users / cohort_size AS retention_rate
FROM {MEMBER_ACTIVITY} JOIN ({COHORT_SIZES}) USING (cohort_week)
GROUP BY cohort_week, week_number, cohort_size
ORDER BY cohort_week, week_number
"""

_WEEK_COLUMNS = ", ".join(
    f"max(if(week_number = {week}, retention_rate, 0)) AS week_{week}"
    for week in range(6)
)

RETENTION_MATRIX = (
    f"SELECT cohort_week, {_WEEK_COLUMNS} FROM ({COHORT_RETENTION}) GROUP BY ALL"
)

ROLLING_ACTIVE_USERS = f"""
SELECT activity_date,
       count(DISTINCT user_id) FILTER (day = activity_date) AS dau,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS wau,
       count(DISTINCT user_id) AS mau,
       dau / mau AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM {ACTIVITY})
JOIN {ACTIVITY} ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
"""

WEEKLY_GROWTH_ACCOUNTING = f"""
WITH now AS (
    SELECT DISTINCT user_id, event_week AS week_start,
           event_week = min(event_week) OVER (PARTITION BY user_id) AS is_first
    FROM {ACTIVITY}
), week_before AS (
    SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM now
)
SELECT week_start, count(is_first) AS active_users,
       count(*) FILTER (is_first) AS new_users,
       count(is_first) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT is_first AND was_active ISNULL) AS returning_users,
       count(*) FILTER (is_first ISNULL) AS lapsed_users
FROM now FULL JOIN week_before USING (user_id, week_start)
GROUP BY week_start
"""

PURCHASE_SURVIVAL_CURVE = """
WITH observed AS (
    SELECT *, (SELECT max(received_at)::DATE FROM app_events) AS cutoff,
           (SELECT min(event_time)::DATE FROM app_events
            WHERE user_id = u.user_id AND event_name = 'purchase') AS bought_on
    FROM app_users u
), spells AS (
    SELECT ab_group, coalesce(bought_on <= cutoff, false) AS converted,
           greatest(if(converted, bought_on, cutoff) - signup_date, 0) AS days
    FROM observed
    WHERE ab_group NOTNULL AND signup_date <= cutoff
), steps AS (
    SELECT ab_group, days AS day_number,
           (SELECT count(*) FROM spells WHERE ab_group = s.ab_group AND days >= s.days) AS at_risk,
           count(*) AS conversions
    FROM spells s
    WHERE converted
    GROUP BY ab_group, days
)
SELECT *, 1 - product(1 - conversions / at_risk) OVER (PARTITION BY ab_group ORDER BY day_number)
              AS converted_share
FROM steps
"""

RETENTION_DECAY_FIT = f"""
WITH people AS (
    SELECT *, EXISTS (FROM app_events WHERE user_id = m.user_id AND event_name = 'purchase')
                  AS purchased
    FROM {COHORT_MEMBERS} m
    WHERE ab_group NOTNULL
), opens AS (
    SELECT ab_group, purchased, floor((event_time::DATE - signup_date) / 7) AS week,
           count(DISTINCT user_id) AS active
    FROM people JOIN app_events USING (user_id)
    WHERE event_name = 'app_open' AND week BETWEEN 0 AND 5
    GROUP BY ALL
)
SELECT ab_group, purchased, users, count(week) AS weeks,
       CASE WHEN weeks > 1 THEN exp(regr_intercept(ln(active / users), week)) END AS base,
       CASE WHEN weeks > 1 THEN exp(regr_slope(ln(active / users), week)) END AS decay
FROM (SELECT ab_group, purchased, count(*) AS users FROM people GROUP BY ALL)
LEFT JOIN opens USING (ab_group, purchased)
GROUP BY ab_group, purchased, users
"""
