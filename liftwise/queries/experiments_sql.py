"""DuckDB SQL versions of the experiment queries."""

from itertools import permutations

from liftwise.queries.fragments_sql import (
    ACTIVITY,
    ENROLLED_USERS,
    IN_EXPERIMENT,
    MEMBER_ACTIVITY,
    COHORT_MEMBERS,
    USERS_WITH_REVENUE,
    STAGE_NAMES,
    normal_p_value,
    aggregate_per_arm,
    ratio,
    yates_chi_square,
    yates_p_value,
)
from liftwise.queries.money_sql import TOP_SEGMENTS

_SUCCESS_COUNT = "count(if(hit, 1, NULL))"
_BUYER_COUNT = "count(if(paid > 0, 1, NULL))"
_CONTINGENCY_COLUMNS = ("control_buyers", "control_users", "test_buyers", "test_users")


def _arm_statistics_sql(*keys: str) -> str:
    """Build SQL for per-arm users, buyers and revenue, and Mann-Whitney statistics, by `keys`."""
    key_columns = "".join(f"{key}, " for key in keys)
    return f"""(
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY {key_columns} paid) AS ties,
               rank() OVER (PARTITION BY {key_columns} 1 ORDER BY paid) + (ties - 1) / 2 AS place
        FROM {ENROLLED_USERS}
    ), sums AS (
        SELECT {key_columns} count(*) AS n, sum(ties * ties - 1) AS tied,
               min(paid) < max(paid) AS varies,
               {aggregate_per_arm(users="count(*)", buyers=_BUYER_COUNT, paid="sum(paid)", places="sum(place)")}
        FROM ranked
        GROUP BY ALL
    )
    SELECT *, coalesce(control_places, 0) - control_users * (control_users + 1) / 2 AS u_statistic,
           control_users::DOUBLE * test_users AS pairs,
           CASE WHEN varies AND pairs > 0 THEN (abs(u_statistic - pairs / 2) - 0.5)
               / sqrt(pairs / 12 * (n + 1 - tied / (n * (n - 1)))) END AS z
    FROM sums
    )"""


def _ab_tests_sql(*keys: str) -> str:
    key_columns = "".join(f"{key}, " for key in keys)
    metrics = (
        (
            "purchase_conversion",
            "buyers",
            yates_p_value(*_CONTINGENCY_COLUMNS),
            "chi_square",
        ),
        ("arpu", "paid", normal_p_value("z"), "mann_whitney_u"),
    )
    return " UNION ALL ".join(f"""
        SELECT {key_columns} '{metric}' AS metric, n AS users,
               {ratio(f"control_{numerator}", "control_users")} AS control,
               {ratio(f"test_{numerator}", "test_users")} AS test_value,
               {ratio("test_value", "control")} - 1 AS relative_uplift,
               {p_value} AS p_value, '{test_name}' AS statistical_test
        FROM {_arm_statistics_sql(*keys)}
        """ for metric, numerator, p_value, test_name in metrics)


AB_TEST = f"SELECT * EXCLUDE (users) FROM ({_ab_tests_sql()})"

RELATIVE_UPLIFT = (
    f"SELECT metric, control, test_value, relative_uplift FROM ({AB_TEST})"
)

CONTINGENCY_TABLE = f"""
SELECT ab_group, count(*) FILTER (paid > 0) AS buyers, count(*) FILTER (paid <= 0) AS others
FROM (SELECT unnest(['control', 'test']) AS ab_group) LEFT JOIN {ENROLLED_USERS} USING (ab_group)
GROUP BY ab_group
"""

CHI_SQUARE_TEST = f"""
SELECT control_buyers, control_users - control_buyers AS control_others,
       test_buyers, test_users - test_buyers AS test_others,
       {yates_chi_square(*_CONTINGENCY_COLUMNS)} AS chi2, {yates_p_value(*_CONTINGENCY_COLUMNS)} AS p_value
FROM {_arm_statistics_sql()}
"""

MANN_WHITNEY_TEST = f"""
SELECT control_users, test_users, u_statistic, z, {normal_p_value("z")} AS p_value
FROM {_arm_statistics_sql()}
"""

REVENUE_AVERAGE_RANK = f"""
SELECT user_id, ab_group, paid::DOUBLE AS revenue,
       rank() OVER (ORDER BY paid) + (count(*) OVER (PARTITION BY paid) - 1) / 2 AS average_rank
FROM {ENROLLED_USERS}
"""

SEGMENT_AB_TESTS = f"""
WITH tests AS (
    SELECT * EXCLUDE (statistical_test),
           p_value * count(p_value) OVER (PARTITION BY metric)
               / row_number() OVER (PARTITION BY metric ORDER BY p_value NULLS LAST) AS scaled
    FROM ({_ab_tests_sql("channel", "platform")})
    WHERE channel NOTNULL AND platform NOTNULL
)
SELECT * EXCLUDE (scaled),
       (SELECT min(scaled) FROM tests WHERE metric = t.metric AND p_value >= t.p_value) AS q_value
FROM tests t
"""


def _summary_columns_sql(metric: str, alias: str) -> str:
    return f"""
    max(control) FILTER (metric = '{metric}') AS control_{alias},
    max(test_value) FILTER (metric = '{metric}') AS test_{alias},
    max(relative_uplift) FILTER (metric = '{metric}') AS {alias}_uplift,
    max(p_value) FILTER (metric = '{metric}') AS {alias}_p_value
    """


EXPERIMENT_SUMMARY = f"""
WITH best AS (FROM ({TOP_SEGMENTS}) WHERE position = 1)
SELECT {_summary_columns_sql("purchase_conversion", "conversion")}, {_summary_columns_sql("arpu", "arpu")},
       (SELECT segment FROM best) AS best_segment,
       (SELECT revenue FROM best) AS best_segment_revenue,
       round((conversion_uplift * 100)::DECIMAL(38, 10), 2) || '%' AS conversion_uplift_text,
       round((arpu_uplift * 100)::DECIMAL(38, 10), 2) || '%' AS arpu_uplift_text
FROM ({AB_TEST})
"""

_METRICS = "(SELECT unnest(['purchase_conversion', 'arpu']) AS metric)"

_METRIC_VALUES = f"""(
    SELECT *, unnest(['purchase_conversion', 'arpu']) AS metric,
           unnest([(paid > 0)::INT, paid]) AS value
    FROM {ENROLLED_USERS}
)"""

_MOMENTS = aggregate_per_arm(
    n="count(*)", mean="avg(value)", variance="var_samp(value)"
)

UPLIFT_CONFIDENCE_INTERVALS = f"""
WITH moments AS (
    SELECT metric, {_MOMENTS}, nullif(control_mean, 0) AS c, test_mean AS t,
           control_variance / control_n AS vc, test_variance / test_n AS vt,
           1.959964 * sqrt(vt / pow(c, 2) + vc * pow(t, 2) / pow(c, 4)) AS uplift_margin
    FROM {_METRICS} LEFT JOIN {_METRIC_VALUES} USING (metric)
    GROUP BY metric
)
SELECT metric, t - control_mean AS difference, sqrt(vc + vt) AS std_error,
       difference - 1.959964 * std_error AS difference_low,
       difference + 1.959964 * std_error AS difference_high,
       t / c - 1 AS relative_uplift,
       relative_uplift - uplift_margin AS uplift_low, relative_uplift + uplift_margin AS uplift_high
FROM moments
"""

# 2.8016 is the sum of the standard normal quantiles at 97.5% and 80%.
EXPERIMENT_POWER = f"""
WITH moments AS (
    SELECT metric, {_MOMENTS}, nullif(abs(control_mean), 0) AS base, 2.801585218112969 AS errors
    FROM {_METRICS} LEFT JOIN {_METRIC_VALUES} USING (metric)
    GROUP BY metric
)
SELECT metric,
       errors * sqrt(control_variance / control_n + test_variance / test_n)
           AS detectable_difference,
       detectable_difference / base AS detectable_uplift,
       ceil((control_variance + test_variance) * pow(errors / (0.05 * base), 2))::BIGINT
           AS users_per_arm
FROM moments
"""

STRATIFIED_UPLIFT = f"""
WITH cells AS (
    SELECT metric, {_MOMENTS}, count(*) AS size,
           count(*) / sum(count(*)) OVER (PARTITION BY metric) AS weight
    FROM {_METRIC_VALUES}
    GROUP BY metric, channel, platform, date_trunc('week', signup_date)
    HAVING control_n >= 2 AND test_n >= 2
)
SELECT metric, count(size) AS strata, coalesce(sum(size), 0)::BIGINT AS users,
       sum(weight * (test_mean - control_mean)) AS difference,
       sqrt(sum(pow(weight, 2) * (test_variance / test_n + control_variance / control_n)))
           AS std_error
FROM {_METRICS} LEFT JOIN cells USING (metric)
GROUP BY metric
"""

WINSORIZED_ARPU = f"""
WITH limited AS (
    SELECT *, (SELECT list(paid ORDER BY paid)[(99 * count(*) + 99) // 100]
               FROM {ENROLLED_USERS} WHERE paid > 0) AS most
    FROM {ENROLLED_USERS}
)
SELECT ab_group, count(*) AS users, most::DOUBLE AS cap,
       count(*) FILTER (paid > most) AS capped_users,
       avg(paid) AS arpu, avg(least(paid, most)) AS capped_arpu
FROM limited
GROUP BY ab_group, most
"""

EFFECT_OVER_TIME = f"""
WITH people AS (
    FROM {COHORT_MEMBERS} WHERE {IN_EXPERIMENT}
), dates AS (
    SELECT signup_date AS as_of_date FROM people
    UNION
    SELECT payment_date FROM app_payments SEMI JOIN people USING (user_id)
    WHERE payment_date NOTNULL
), standing AS (
    SELECT as_of_date, ab_group,
           coalesce(sum(amount) FILTER (payment_date <= as_of_date), 0) AS paid
    FROM dates
    LEFT JOIN people ON signup_date <= as_of_date
    LEFT JOIN app_payments USING (user_id)
    GROUP BY as_of_date, ab_group, user_id
), days AS (
    SELECT as_of_date, {aggregate_per_arm(users="count(*)", buyers=_BUYER_COUNT, arpu="avg(paid)")}
    FROM standing
    GROUP BY as_of_date
)
SELECT *,
       {ratio(ratio("test_buyers", "test_users"), ratio("control_buyers", "control_users"))} - 1
           AS conversion_uplift,
       {ratio("test_arpu", "control_arpu")} - 1 AS arpu_uplift,
       {yates_p_value(*_CONTINGENCY_COLUMNS)} AS p_value
FROM days
"""

SEQUENTIAL_CONVERSION_TEST = f"""
WITH days AS (
    SELECT as_of_date, {ratio("control_buyers", "control_users")} AS c,
           {ratio("test_buyers", "test_users")} AS t,
           {ratio("control_buyers + test_buyers", "control_users + test_users")} AS p,
           least(control_buyers, control_users - control_buyers,
                 test_buyers, test_users - test_buyers) AS smallest_cell,
           if(smallest_cell >= 10, p * (1 - p) * (1 / control_users + 1 / test_users), NULL) AS v,
           ln(v / (v + 0.0004)) / 2 + pow(t - c, 2) / 2 * (1 / v - 1 / (v + 0.0004)) AS log_ratio
    FROM ({EFFECT_OVER_TIME})
)
SELECT as_of_date, t - c AS difference,
       exp(-greatest(max(log_ratio) OVER (ORDER BY as_of_date), 0)) AS anytime_p_value
FROM days
"""

SAMPLE_RATIO_CHECK = f"""
WITH splits AS (
    SELECT if(grouping(signup_date) = 0, 'day', 'all') AS scope, signup_date,
           {aggregate_per_arm(users="count(*)")},
           {ratio("pow(control_users - test_users, 2)", "control_users + test_users")} AS chi2
    FROM app_users
    WHERE {IN_EXPERIMENT}
    GROUP BY ROLLUP (signup_date)
)
SELECT *, {normal_p_value("sqrt(chi2)")} AS p_value
FROM splits
WHERE scope = 'all' OR signup_date NOTNULL
"""

COVARIATE_BALANCE = f"""
WITH labelled AS (
    SELECT ab_group, unnest(['channel', 'platform', 'region', 'age_group']) AS attribute,
           unnest([channel, platform, region, age_group]) AS label
    FROM app_users
    WHERE {IN_EXPERIMENT}
), shares AS (
    SELECT attribute, label,
           {ratio("control_n", "sum(control_n) OVER (PARTITION BY attribute)")} AS c,
           {ratio("test_n", "sum(test_n) OVER (PARTITION BY attribute)")} AS t
    FROM (SELECT attribute, label, {aggregate_per_arm(n="count(*)")} FROM labelled GROUP BY ALL)
)
SELECT attribute, label, c AS control_share, t AS test_share,
       {ratio("t - c", "sqrt((t * (1 - t) + c * (1 - c)) / 2)")} AS std_difference
FROM shares
"""


def _compare_proportions_sql(
    key: str, values: str, users: str, condition: str, alias: str
) -> str:
    """Build SQL comparing each arm's proportion of `users` matching `condition`, per `key`."""
    return f"""
    WITH cases AS (
        SELECT *, {condition} AS hit FROM (SELECT *, unnest({values}) AS {key} FROM {users}) c
    ), counts AS (
        SELECT {key}, {aggregate_per_arm(users="count(*)", **{alias: _SUCCESS_COUNT})}
        FROM (SELECT unnest({values}) AS {key}) LEFT JOIN cases USING ({key})
        GROUP BY {key}
    )
    SELECT {key}, control_{alias}, test_{alias},
           {ratio(f"control_{alias}", "control_users")} AS control_rate,
           {ratio(f"test_{alias}", "test_users")} AS test_rate,
           {ratio("test_rate", "control_rate")} - 1 AS relative_uplift,
           {yates_p_value(f"control_{alias}", "control_users", f"test_{alias}", "test_users")}
               AS p_value
    FROM counts
    """


FUNNEL_STAGE_UPLIFT = _compare_proportions_sql(
    "stage",
    STAGE_NAMES,
    "app_users",
    "EXISTS (FROM app_events WHERE user_id = c.user_id AND event_name = c.stage)",
    "reached",
)

RETENTION_GUARDRAIL = _compare_proportions_sql(
    "week_number",
    "range(6)",
    COHORT_MEMBERS,
    f"EXISTS (FROM {MEMBER_ACTIVITY} WHERE user_id = c.user_id AND week_number = c.week_number)",
    "active",
)

_SUPPORT_CONTACT_COUNT = """(
    SELECT count(DISTINCT event_id) FROM app_events
    WHERE user_id = u.user_id AND event_name = 'support_contact'
)"""

SUPPORT_LOAD_GUARDRAIL = f"""
WITH people AS (
    SELECT ab_group, {_SUPPORT_CONTACT_COUNT} AS calls FROM app_users u WHERE {IN_EXPERIMENT}
), cells AS (
    SELECT {aggregate_per_arm(n="count(*)", hits="count(nullif(calls, 0))")} FROM people
)
SELECT ab_group, count(*) AS users, count(nullif(calls, 0)) AS contacting_users,
       sum(calls)::BIGINT AS contacts, contacting_users / users AS contact_rate,
       1000 * contacts / users AS contacts_per_1000,
       (SELECT {yates_p_value("control_hits", "control_n", "test_hits", "test_n")} FROM cells)
           AS p_value
FROM people
GROUP BY ab_group
"""

_FLAGS = ("conversion", "retention", "support")
_FLAG_TESTS = ", ".join(f"""
    {ratio(f"test_{flag}", "test_n")} - {ratio(f"control_{flag}", "control_n")} AS {flag}_diff,
    {yates_p_value(f"control_{flag}", "control_n", f"test_{flag}", "test_n")} < 0.05 AS {flag}_sure
    """ for flag in _FLAGS)

ROLLOUT_PLAN = f"""
WITH people AS (
    SELECT *, paid > 0 AS conversion, {_SUPPORT_CONTACT_COUNT} > 0 AS support,
           EXISTS (FROM {ACTIVITY} WHERE user_id = u.user_id AND event_week > u.signup_date)
               AS retention
    FROM {ENROLLED_USERS} u
    WHERE channel NOTNULL AND platform NOTNULL
), counts AS (
    SELECT channel, platform, sum(paid)::DOUBLE AS revenue,
           {aggregate_per_arm(n="count(*)", **{flag: f"count(if({flag}, 1, NULL))" for flag in _FLAGS})}
    FROM people
    GROUP BY ALL
), decided AS (
    SELECT channel, platform, revenue, conversion_diff, retention_diff, support_diff,
           CASE WHEN conversion_sure AND conversion_diff < 0 THEN 'stop'
                WHEN retention_sure AND retention_diff < 0 THEN 'stop'
                WHEN support_sure AND support_diff > 0 THEN 'stop'
                WHEN conversion_sure AND conversion_diff > 0 THEN 'launch'
                ELSE 'wait' END AS decision
    FROM (SELECT *, {_FLAG_TESTS} FROM counts)
)
SELECT *, CASE decision WHEN 'launch' THEN row_number() OVER (
              PARTITION BY decision ORDER BY revenue DESC, channel, platform) END AS launch_order
FROM decided
"""

_DRIVERS = ["payer_rate", "charges_per_payer", "mean_charge", "kept_share"]

ARPU_UPLIFT_DRIVERS = f"""
WITH arms AS (
    SELECT ab_group, count(DISTINCT user_id) FILTER (amount > 0) AS payers,
           count(*) FILTER (amount > 0) AS charges, sum(amount) FILTER (amount > 0) AS charged,
           [{ratio("payers", "count(DISTINCT user_id)")}, {ratio("charges", "payers")},
            {ratio("charged", "charges")}, {ratio("sum(amount)", "charged")}] AS drivers
    FROM app_users LEFT JOIN app_payments USING (user_id)
    GROUP BY ab_group
), compared AS (
    SELECT {aggregate_per_arm(drivers="any_value(drivers)")} FROM arms
), switches AS (
    SELECT d, control_drivers[d] AS control, test_drivers[d] AS test_value,
           list_reduce([CASE WHEN k = d THEN test_drivers[k] - control_drivers[k]
                             WHEN turns[k] < turns[d] THEN test_drivers[k]
                             ELSE control_drivers[k] END FOR k IN range(1, 5)],
                       lambda a, b: a * b) AS change
    FROM compared, range(1, 5) AS r(d),
         unnest({[list(ordering) for ordering in permutations(range(4))]}) AS o(turns)
)
SELECT {_DRIVERS}[d] AS driver, control, test_value,
       {ratio("test_value", "control")} - 1 AS relative_uplift, avg(change) AS contribution
FROM switches
GROUP BY d, control, test_value
"""

CUPED_UPLIFT = f"""
WITH observed AS (
    SELECT ab_group, unnest(['arpu', 'purchase_conversion']) AS metric,
           unnest([paid::DOUBLE, (paid > 0)::DOUBLE]) AS y,
           coalesce((SELECT sum(amount) FROM (SELECT DISTINCT * FROM shop_orders) o
                     WHERE o.user_id = u.user_id AND order_date < signup_date), 0)::DOUBLE AS x
    FROM {ENROLLED_USERS} u
), slopes AS (
    SELECT metric, if(min(x) < max(x), regr_slope(y, x), 0) AS theta
    FROM unnest(['arpu', 'purchase_conversion']) AS m(metric) LEFT JOIN observed USING (metric)
    GROUP BY metric
), moments AS (
    SELECT metric, theta,
           {aggregate_per_arm(n="count(y)", mean="avg(y)", var="var_samp(y)")},
           {aggregate_per_arm(rest_mean="avg(y - theta * x)", rest_var="var_samp(y - theta * x)")}
    FROM slopes LEFT JOIN observed USING (metric)
    GROUP BY metric, theta
)
SELECT metric, theta, test_mean - control_mean AS difference,
       sqrt(control_var / control_n + test_var / test_n) AS std_error,
       test_rest_mean - control_rest_mean AS adjusted_difference,
       sqrt(control_rest_var / control_n + test_rest_var / test_n) AS adjusted_std_error,
       adjusted_difference - 1.959964 * adjusted_std_error AS low,
       adjusted_difference + 1.959964 * adjusted_std_error AS high,
       1 - pow({ratio("adjusted_std_error", "std_error")}, 2) AS variance_reduction
FROM moments
"""

ROLLOUT_BACKTEST = f"""
WITH members AS (
    SELECT *, if(signup_date >= '2026-03-01', paid, NULL) AS later_paid,
           (SELECT sum(amount) FROM app_payments p
            WHERE p.user_id = u.user_id AND greatest(payment_date, signup_date) < '2026-03-01'
              AND payment_date NOTNULL) AS early_paid
    FROM {USERS_WITH_REVENUE} u
    WHERE {IN_EXPERIMENT} AND signup_date NOTNULL AND channel NOTNULL AND platform NOTNULL
), segments AS (
    SELECT channel, platform, coalesce(sum(early_paid), 0) AS early,
           count(later_paid) AS later_users, {aggregate_per_arm(mean="avg(later_paid)")},
           later_users * (test_mean - control_mean) AS gain
    FROM members
    GROUP BY channel, platform
)
SELECT channel, platform, row_number() OVER ranking AS position, early::DOUBLE AS early_revenue,
       later_users, gain,
       {ratio("sum(later_users) OVER ranking", "sum(later_users) OVER ()")} AS user_share,
       sum(coalesce(gain, 0)) OVER ranking AS cumulative_gain,
       user_share * sum(coalesce(gain, 0)) OVER () AS untargeted_gain
FROM segments
WINDOW ranking AS (ORDER BY early DESC, channel, platform)
"""
