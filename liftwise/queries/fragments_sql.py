"""SQL fragments shared by the DuckDB queries."""

STAGE_NAMES = (
    "['visit', 'signup', 'onboarding_complete', 'add_payment_method', 'purchase']"
)

STAGES = f"(SELECT unnest({STAGE_NAMES}) AS stage, unnest(range(1, 6)) AS step)"

IN_EXPERIMENT = "ab_group IN ('control', 'test')"

# All users, with their exact total revenue in the `paid` column.
USERS_WITH_REVENUE = """(
    SELECT *,
           coalesce((SELECT sum(amount) FROM app_payments p WHERE p.user_id = u.user_id), 0) AS paid
    FROM app_users u
)"""

ENROLLED_USERS = f"(SELECT * FROM {USERS_WITH_REVENUE} WHERE {IN_EXPERIMENT})"

ACTIVITY = """(
    SELECT *, event_time::DATE AS day, date_trunc('week', event_time)::DATE AS event_week
    FROM app_events
    WHERE event_name IN ('app_open', 'purchase') AND event_time NOTNULL AND user_id NOTNULL
)"""

COHORT_MEMBERS = """(
    SELECT *, date_trunc('week', signup_date)::DATE AS cohort_week
    FROM app_users
    WHERE signup_date NOTNULL
)"""

MEMBER_ACTIVITY = f"""(
    SELECT *, least(greatest((event_week - cohort_week) // 7, 0), 5)::BIGINT AS week_number
    FROM {ACTIVITY} JOIN {COHORT_MEMBERS} USING (user_id)
)"""

ON_TIME_EVENTS = """(
    SELECT * FROM app_events
    WHERE received_at BETWEEN event_time AND event_time + INTERVAL 72 HOURS
)"""


def ratio(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0))"


def rounded_ratio(numerator: str, count: str, decimals: int) -> str:
    """Build SQL for an exact quotient, rounded half away from zero."""
    scale = 10**decimals
    scaled_quotient = (
        f"((abs({numerator}) * {2 * scale})::HUGEINT + {count}) // (2 * {count})"
    )
    return f"(sign({numerator}) * ({scaled_quotient}))::DOUBLE / {scale}"


def normal_p_value(z: str) -> str:
    """Build SQL for a two-sided normal p-value (twice the upper-tail probability).

    Uses a power series near zero and the trapezoidal rule in the tail.
    """
    half_z_sq = f"(pow({z}, 2) / 2)"
    return f"""CASE
        WHEN {z} <= 0 THEN 1.0
        WHEN {z} < 4 THEN 1 - list_sum(
            [exp((k + 0.5) * ln({half_z_sq}) - {half_z_sq} - lgamma(k + 1.5)) FOR k IN range(80)])
        WHEN {z} < 37.06579 THEN sqrt({half_z_sq}) * exp(-{half_z_sq}) / (4 * pi()) * list_sum(
            [exp(-k * k / 16) / (k * k / 16 + {half_z_sq}) FOR k IN range(-30, 31)])
        WHEN {z} NOTNULL THEN 0.0
    END::DOUBLE"""


def yates_chi_square(successes_1: str, n_1: str, successes_2: str, n_2: str) -> str:
    """Build SQL for the Yates-corrected chi-square statistic of a 2x2 contingency table."""
    a = f"({successes_1})::DOUBLE"
    c = f"({successes_2})::DOUBLE"
    b, d = f"({n_1} - {a})", f"({n_2} - {c})"
    total = f"({n_1} + {n_2})"
    return ratio(
        f"{total} * pow(greatest(abs({a} * {d} - {b} * {c}) - {total} / 2, 0), 2)",
        f"({a} + {c}) * ({b} + {d}) * ({n_1}) * ({n_2})",
    )


def yates_p_value(successes_1: str, n_1: str, successes_2: str, n_2: str) -> str:
    return normal_p_value(
        f"sqrt({yates_chi_square(successes_1, n_1, successes_2, n_2)})"
    )


def aggregate_per_arm(**aggregates: str) -> str:
    """Build SQL computing each aggregate per arm, as `control_<name>` and `test_<name>`."""
    return ", ".join(
        f"{aggregate} FILTER (ab_group = '{arm}') AS {arm}_{name}"
        for name, aggregate in aggregates.items()
        for arm in ("control", "test")
    )


def sessions(events: str) -> str:
    """Build SQL that sessionizes `events` using a 30-minute inactivity gap."""
    return f"""
    WITH paused AS (
        SELECT *, event_time > lag(event_time) OVER timeline + INTERVAL 30 MINUTES AS is_new
        FROM {events}
        WHERE user_id NOTNULL AND event_time NOTNULL
        WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time)
    ), numbered AS (
        SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY event_time) AS number
        FROM paused
    )
    SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
           count(DISTINCT event_id) AS events,
           count(*) FILTER (event_name = 'purchase') > 0 AS has_purchase
    FROM numbered
    GROUP BY user_id, number
    """
