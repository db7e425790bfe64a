"""DuckDB SQL versions of the funnel queries."""

from liftwise.queries.fragments_sql import (
    STAGE_NAMES,
    STAGES,
    ratio,
    rounded_ratio,
    sessions,
)

FUNNEL_BY_GROUP = f"""
WITH seen AS (
    SELECT ab_group,
           (SELECT list(DISTINCT event_name) FROM app_events WHERE user_id = u.user_id) AS names
    FROM app_users u
)
SELECT ab_group, count(*) AS users,
       count(*) FILTER ('visit' IN names) AS visited,
       count(*) FILTER ('signup' IN names) AS signed_up,
       count(*) FILTER ('onboarding_complete' IN names) AS onboarded,
       count(*) FILTER ('add_payment_method' IN names) AS added_payment,
       count(*) FILTER ('purchase' IN names) AS buyers,
       {rounded_ratio("onboarded", "users", 4)} AS onboarding_rate,
       {rounded_ratio("added_payment", "users", 4)} AS payment_method_rate,
       {rounded_ratio("buyers", "users", 4)} AS purchase_conversion
FROM seen
GROUP BY ab_group
ORDER BY ab_group NULLS FIRST
"""

FUNNEL_SQL_REPORT = FUNNEL_BY_GROUP

FUNNEL_STAGES_LONG = f"""
SELECT ab_group,
       unnest(['visited', 'signed_up', 'onboarded', 'added_payment', 'buyers']) AS stage,
       unnest([visited, signed_up, onboarded, added_payment, buyers]) AS stage_users
FROM ({FUNNEL_BY_GROUP})
"""

FUNNEL_DROPOFF_BY_SEGMENT = f"""
WITH furthest AS (
    SELECT channel, platform, coalesce(arg_max(stage, step), 'none') AS last_stage
    FROM app_users LEFT JOIN app_events USING (user_id) LEFT JOIN {STAGES} ON stage = event_name
    GROUP BY user_id, channel, platform
)
SELECT channel, platform, last_stage, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY channel, platform) AS share
FROM furthest
GROUP BY channel, platform, last_stage
"""

ORDERED_FUNNEL = f"""
WITH RECURSIVE passed AS (
    SELECT user_id, ab_group, 0 AS step, '-infinity'::TIMESTAMP AS since FROM app_users
    UNION ALL
    SELECT user_id, ab_group, step + 1, min(event_time)
    FROM passed JOIN app_events USING (user_id)
    WHERE event_name = {STAGE_NAMES}[step + 1] AND event_time >= since
    GROUP BY user_id, ab_group, step
), counts AS (
    SELECT ab_group, list(step) AS steps FROM passed GROUP BY ab_group
), per_step AS (
    SELECT *, unnest(range(1, 6)) AS step FROM counts
)
SELECT ab_group, step, {STAGE_NAMES}[step] AS stage,
       len([s FOR s IN steps IF s = step]) AS users,
       {ratio("users", "len([s FOR s IN steps IF s = step - 1])")} AS step_rate,
       {ratio("users", "len([s FOR s IN steps IF s = 0])")} AS total_rate
FROM per_step
"""

_FIRST_TIMES = f"""(
    SELECT user_id, stage, step, min(event_time) AS first_time
    FROM app_events JOIN {STAGES} ON stage = event_name
    WHERE event_time NOTNULL
    GROUP BY ALL
)"""

FUNNEL_PATHS = f"""
WITH walked AS (
    SELECT ab_group, coalesce(string_agg(stage, '>' ORDER BY first_time, step), 'none') AS path
    FROM app_users LEFT JOIN {_FIRST_TIMES} USING (user_id)
    GROUP BY user_id, ab_group
)
SELECT ab_group, path, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY ab_group) AS share
FROM walked
GROUP BY ab_group, path
"""

FUNNEL_STEP_TIMES = f"""
WITH gaps AS (
    SELECT ab_group, later.stage,
           (epoch_us(later.first_time) - epoch_us(signup.first_time)) / 1e6 AS seconds
    FROM app_users
    JOIN {_FIRST_TIMES} signup USING (user_id)
    JOIN {_FIRST_TIMES} later USING (user_id)
    WHERE signup.step = 2 AND later.step > 2 AND seconds >= 0
)
SELECT ab_group, stage, count(*) AS users,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM gaps
GROUP BY ALL
"""

USER_SESSIONS = sessions("app_events")
