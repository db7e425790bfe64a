"""Pre-rollout guardrail metrics: funnel conversion, retention and support load per arm."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, nullifzero, when

from liftwise.functions.calendar import week_start
from liftwise.functions.labels import is_event
from liftwise.functions.numbers import ratio, relative_uplift, sum_or_zero
from liftwise.operators.activity import activity
from liftwise.operators.experiment import (
    SIDES,
    arm_counts,
    arm_means,
    proportion_p_value,
)
from liftwise.operators.funnel import reached, with_stage_mask
from liftwise.operators.ledger import count_distinct_events
from liftwise.operators.ordering import BAND, with_range_bands, with_running_aggregate
from liftwise.operators.retention import (
    build_member_week_flags,
    week_columns,
    build_week_bitmaps,
)
from liftwise.operators.revenue import revenue_sort_order
from liftwise.operators.shaping import stack_records
from liftwise.vocabulary import (
    ACTIVITY_EVENTS,
    ARMS,
    LAST_RETENTION_WEEK,
    SEGMENT_COLUMNS,
    STAGE_EVENTS,
    SUPPORT_CONTACT,
    Arms,
)


def _compare_proportions(
    counts: DataFrame,
    label_column: str,
    flag_labels: Mapping[str, Column],
    count_suffix: str,
) -> DataFrame:
    """Compare the arms' rates, with one row per `arm_counts` flag, labelled by `flag_labels`."""
    flag_counts = stack_records(
        counts,
        ["control_users", "test_users"],
        (
            {
                label_column: label,
                **{f"{side}_{count_suffix}": col(f"{side}_{flag}") for side in SIDES},
            }
            for flag, label in flag_labels.items()
        ),
    )
    control_rate, test_rate = arm_means(count_suffix)
    return flag_counts.withColumns(
        {
            "control_rate": control_rate,
            "test_rate": test_rate,
            "relative_uplift": relative_uplift(control_rate, test_rate),
            "p_value": proportion_p_value(count_suffix),
        }
    ).drop("control_users", "test_users")


def stage_uplift(
    users: DataFrame,
    events: DataFrame,
    arms: Arms = ARMS,
    event_names: Sequence[str] = STAGE_EVENTS,
) -> DataFrame:
    """Return the share of each arm reaching each funnel stage, with the uplift and p-value."""
    flags = {
        f"stage_{position}": reached(position) for position in range(len(event_names))
    }
    counts = with_stage_mask(arms.enrolled(users), events, event_names).agg(
        *arm_counts(arms, **flags)
    )
    return _compare_proportions(
        counts, "stage", dict(zip(flags, map(lit, event_names))), "reached"
    )


def retention_guardrail(
    users: DataFrame,
    events: DataFrame,
    arms: Arms = ARMS,
    event_names: Sequence[str] = ACTIVITY_EVENTS,
    last_week: int = LAST_RETENTION_WEEK,
) -> DataFrame:
    """Return each arm's retention rate per week since signup, with the uplift and p-value."""
    week_bitmaps = build_week_bitmaps(activity(events, event_names))
    members = build_member_week_flags(
        arms.enrolled(users), week_bitmaps, [arms.column], last_week
    )
    week_labels = {
        name: lit(n).cast("long") for n, name in enumerate(week_columns(last_week))
    }
    counts = members.agg(*arm_counts(arms, **{name: col(name) for name in week_labels}))
    return _compare_proportions(counts, "week_number", week_labels, "active")


def support_load(
    users: DataFrame,
    events: DataFrame,
    arms: Arms = ARMS,
    event_name: str = SUPPORT_CONTACT,
) -> DataFrame:
    """Count support contacts and contacting users per arm, with a p-value for the contact rate."""
    contacts = col("contacts")
    counts = (
        arms.enrolled(users)
        .join(count_distinct_events(events, event_name, "contacts"), "user_id", "left")
        .agg(
            *arm_counts(arms, contacting=contacts > 0),
            *(
                sum_or_zero(when(in_arm, contacts)).alias(f"{side}_contacts")
                for side, in_arm in arms.sides()
            ),
        )
    )
    records = (
        {
            arms.column: lit(label),
            "users": col(f"{side}_users"),
            "contacting_users": col(f"{side}_contacting"),
            "contacts": col(f"{side}_contacts"),
            "contact_rate": ratio(f"{side}_contacting", f"{side}_users"),
            "contacts_per_1000": ratio(col(f"{side}_contacts") * 1000, f"{side}_users"),
            "p_value": col("p_value"),
        }
        for side, label in arms.labels.items()
    )
    counts_with_p_value = counts.withColumn("p_value", proportion_p_value("contacting"))
    return stack_records(counts_with_p_value, [], records).filter(col("users") > 0)


def rollout_plan(
    per_user: DataFrame,
    events: DataFrame,
    arms: Arms = ARMS,
    by: Sequence[str] = SEGMENT_COLUMNS,
    alpha: float = 0.05,
) -> DataFrame:
    """Decide for each segment whether to `launch`, `wait` or `stop`.

    The decision is `stop` if the test arm has significantly lower conversion or retention, or a
    significantly higher support contact rate. Otherwise it is `launch` if conversion is
    significantly higher. `launch_order` ranks the segments to launch by descending revenue.
    """
    user_behaviour = (
        events.filter(is_event(*ACTIVITY_EVENTS, SUPPORT_CONTACT))
        .groupBy("user_id")
        .agg(
            F.max(when(is_event(*ACTIVITY_EVENTS), col("event_time"))).alias(
                "last_active"
            ),
            bool_or(is_event(SUPPORT_CONTACT)).alias("contacted"),
        )
    )
    flags = {
        "conversion": col("is_buyer"),
        "retention": week_start("last_active") > week_start("signup_date"),
        "support": col("contacted"),
    }
    counts = (
        arms.enrolled(per_user)
        .dropna(subset=list(by))
        .join(user_behaviour, "user_id", "left")
        .groupBy(*by)
        .agg(
            sum_or_zero(nullifzero("revenue")).alias("revenue"),
            *arm_counts(arms, **flags),
        )
    )
    differences = {
        f"{name}_diff": arm_means(name)[1] - arm_means(name)[0] for name in flags
    }
    # Each flag's column holds its difference if significant, and null otherwise.
    significant_differences = {
        name: when(proportion_p_value(name) < alpha, differences[f"{name}_diff"])
        for name in flags
    }
    conversion, retention, support = map(col, flags)
    decision = (
        when((conversion < 0) | (retention < 0) | (support > 0), "stop")
        .when(conversion > 0, "launch")
        .otherwise("wait")
    )
    segment_decisions = counts.withColumns(
        differences | significant_differences
    ).select(*by, "revenue", *differences, decision.alias("decision"))
    should_launch = col("decision") == "launch"
    return with_running_aggregate(
        with_range_bands(segment_decisions, revenue_sort_order(by)),
        F.sum,
        {"launches": should_launch.cast("long")},
        by=(),
        band=col(BAND),
        order=revenue_sort_order(by),
    ).select(
        *by,
        col("revenue").cast("double"),
        *differences,
        "decision",
        when(should_launch, col("launches")).alias("launch_order"),
    )
