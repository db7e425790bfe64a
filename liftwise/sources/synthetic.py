"""Seeded synthetic users, events and payments at any scale, for demos, load tests and dry runs.

Every value is derived from a hash of the seed and the user id. The tables therefore need no
shuffle, are mutually consistent without being materialized, and are reproducible on any cluster.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    isnotnull,
    lit,
    make_dt_interval,
    posexplode,
    shiftleft,
    struct,
    to_date,
    when,
)

from liftwise.functions.draws import Draws
from liftwise.functions.labels import map_labels
from liftwise.functions.numbers import clamp
from liftwise.vocabulary import (
    ADD_PAYMENT_METHOD,
    APP_OPEN,
    ARMS,
    ONBOARDING,
    PURCHASE,
    SIGNUP,
    STAGE_EVENTS,
    VISIT,
)

# A fact id is the user id shifted left by this many bits, plus a per-user sequence number.
_SEQUENCE_BITS = 10

IntRange = tuple[int, int]


def _default_field(values: Mapping):
    return field(default_factory=lambda: values)


@dataclass(frozen=True)
class StageProbability:
    """Probability of a stage given the previous one: a base rate plus weighted effects, clamped."""

    base: float
    channel_weight: float
    arm_weight: float
    low: float
    high: float


@dataclass(frozen=True)
class Pricing:
    """A log-normal amount distribution floored at the list price, and the product mix."""

    log_mean: float
    log_deviation: float
    minimum: float
    products: Mapping[str, float]


@dataclass(frozen=True)
class Scenario:
    """Simulation parameters. Defaults model a quarter-long checkout test. Ranges are inclusive."""

    seed: int = 42
    first_user_id: int = 100_001
    first_signup: date = date(2026, 1, 1)
    last_signup: date = date(2026, 3, 31)

    # Distribution of values for each user attribute.
    mix: Mapping[str, Mapping[str, float]] = _default_field(
        {
            "ab_group": {"control": 0.5, "test": 0.5},
            "channel": {
                "organic": 0.34,
                "paid_search": 0.25,
                "social_ads": 0.18,
                "referral": 0.13,
                "email": 0.10,
            },
            "platform": {"web": 0.42, "ios": 0.28, "android": 0.30},
            "region": {"Moscow": 0.45, "Saint Petersburg": 0.18, "Other Russia": 0.37},
            "age_group": {"18-24": 0.27, "25-34": 0.42, "35-44": 0.22, "45+": 0.09},
        }
    )

    # Additive effects of user attributes, and the probabilities of the three optional stages.
    channel_effects: Mapping[str, float] = _default_field(
        {
            "organic": 0.0,
            "paid_search": -0.015,
            "social_ads": -0.025,
            "referral": 0.035,
            "email": 0.020,
        }
    )
    platform_effects: Mapping[str, float] = _default_field(
        {"web": 0.0, "ios": 0.018, "android": -0.006}
    )
    test_effect: float = 0.028
    onboarding: StageProbability = StageProbability(0.72, 1.0, 0.0, 0.40, 0.92)
    payment_method: StageProbability = StageProbability(0.47, 0.8, 0.4, 0.25, 0.75)
    purchase: StageProbability = StageProbability(0.31, 1.1, 1.0, 0.12, 0.62)

    # Signup hour, and the offsets of the other stages from the signup time.
    signup_hour: IntRange = (8, 22)
    visit_minutes: IntRange = (-239, -5)
    onboarding_minutes: IntRange = (10, 179)
    payment_method_days: IntRange = (1, 2)
    purchase_days: IntRange = (1, 9)

    # Payments. The test arm's first amount is scaled by a normal factor (mean, standard deviation).
    first_price: Pricing = Pricing(
        3.05, 0.55, 99.0, {"basic": 0.55, "plus": 0.32, "premium": 0.13}
    )
    repeat_price: Pricing = Pricing(
        2.85, 0.5, 79.0, {"basic": 0.58, "plus": 0.31, "premium": 0.11}
    )
    test_price_factor: tuple[float, float] = (1.06, 0.08)
    control_repeats: float = 0.45
    test_repeats: float = 0.58
    repeat_days: IntRange = (7, 44)

    # Probability of opening the app in the first week, its weekly decay and its lower bound.
    active_weeks: int = 6
    buyer_activity: float = 0.58
    other_activity: float = 0.31
    activity_decay: float = 0.72
    least_activity: float = 0.04

    @property
    def draws(self) -> Draws:
        return Draws(self.seed)

    @property
    def chances(self) -> dict[str, StageProbability]:
        return {
            "onboarding": self.onboarding,
            "payment_method": self.payment_method,
            "purchase": self.purchase,
        }


CHECKOUT_TEST = Scenario()
DEFAULT_USERS = 6_000


def users(user_ids: DataFrame, scenario: Scenario = CHECKOUT_TEST) -> DataFrame:
    """Generate a user per `user_id`, with a uniform signup date and `scenario.mix` attributes."""
    draws = scenario.draws
    offset = draws.integer(
        "signup", 0, (scenario.last_signup - scenario.first_signup).days
    )
    return user_ids.select(
        "user_id",
        date_add(lit(scenario.first_signup), offset.cast("int")).alias("signup_date"),
        *(
            draws.choice(name, weights).alias(name)
            for name, weights in scenario.mix.items()
        ),
    )


def with_propensities(
    users_df: DataFrame, scenario: Scenario = CHECKOUT_TEST
) -> DataFrame:
    """Add `p_<stage>` for the optional stages; null for an unknown channel or platform."""
    channel = map_labels("channel", scenario.channel_effects)
    platform = map_labels("platform", scenario.platform_effects)
    arm = when(ARMS.is_test, scenario.test_effect).otherwise(0.0)
    stage_probs = {f"p_{stage}": prob for stage, prob in scenario.chances.items()}
    unclamped = {
        name: prob.base
        + channel * prob.channel_weight
        + platform
        + arm * prob.arm_weight
        for name, prob in stage_probs.items()
    }
    clamped = {
        name: clamp(col(name), prob.low, prob.high)
        for name, prob in stage_probs.items()
    }
    return users_df.withColumns(unclamped).withColumns(clamped)


def with_stage_flags(
    users_df: DataFrame, scenario: Scenario = CHECKOUT_TEST
) -> DataFrame:
    """Add `has_<stage>` for the optional stages. Each stage requires the previous one."""
    flags, reached = {}, lit(True)
    for stage in scenario.chances:
        reached &= coalesce(
            scenario.draws.bernoulli(stage, col(f"p_{stage}")), lit(False)
        )
        flags[f"has_{stage}"] = reached
    return with_propensities(users_df, scenario).withColumns(flags)


def _signup_timestamp(scenario: Scenario) -> Column:
    hour = scenario.draws.integer("signup_hour", *scenario.signup_hour)
    return col("signup_date").cast("timestamp_ntz") + make_dt_interval(hours=hour)


def _stage_times(scenario: Scenario) -> dict[str, Column]:
    """Return the timestamp of each funnel stage, null for users who do not reach it."""

    def stage_time(name: str, unit: str, offset_range: IntRange) -> Column:
        offset = scenario.draws.integer(f"{name}/delay", *offset_range)
        return _signup_timestamp(scenario) + make_dt_interval(**{unit: offset})

    def time_if_reached(stage: str, unit: str, offset_range: IntRange) -> Column:
        return when(col(f"has_{stage}"), stage_time(stage, unit, offset_range))

    return {
        VISIT: stage_time(VISIT, "mins", scenario.visit_minutes),
        SIGNUP: _signup_timestamp(scenario),
        ONBOARDING: time_if_reached("onboarding", "mins", scenario.onboarding_minutes),
        ADD_PAYMENT_METHOD: time_if_reached(
            "payment_method", "days", scenario.payment_method_days
        ),
        PURCHASE: time_if_reached("purchase", "days", scenario.purchase_days),
    }


def _fact_id(sequence_number: Column) -> Column:
    return shiftleft("user_id", _SEQUENCE_BITS) + sequence_number


def generate_funnel_events(
    flagged_users: DataFrame, scenario: Scenario = CHECKOUT_TEST
) -> DataFrame:
    """Generate two to five stage events per user. A purchase may precede its payment method."""
    stage_times = _stage_times(scenario)
    return (
        flagged_users.select(
            "user_id", posexplode(array(*stage_times.values())).alias("stage", "time")
        )
        .filter(isnotnull("time"))
        .select(
            _fact_id(col("stage")).alias("event_id"),
            "user_id",
            col("time").alias("event_time"),
            lit(list(stage_times))[col("stage")].alias("event_name"),
        )
    )


def generate_activity_events(
    flagged_users: DataFrame, scenario: Scenario = CHECKOUT_TEST
) -> DataFrame:
    """Generate at most one `app_open` per user and week since signup, with decaying probability."""
    draws = scenario.draws.per("week")
    week = col("week")
    is_buyer = col("has_purchase")
    initial_prob = when(is_buyer, scenario.buyer_activity).otherwise(
        scenario.other_activity
    )
    decayed_prob = initial_prob * F.pow(scenario.activity_decay, week)
    days = week * 7 + draws.integer("weekday", 0, 6)
    return (
        flagged_users.withColumn(
            "week", explode(lit(list(range(scenario.active_weeks))))
        )
        .filter(
            draws.bernoulli(
                "opens", greatest(decayed_prob, lit(scenario.least_activity))
            )
        )
        .select(
            _fact_id(week + len(STAGE_EVENTS)).alias("event_id"),
            "user_id",
            (_signup_timestamp(scenario) + make_dt_interval(days)).alias("event_time"),
            lit(APP_OPEN).alias("event_name"),
        )
    )


def payments(flagged_users: DataFrame, scenario: Scenario = CHECKOUT_TEST) -> DataFrame:
    """Generate a payment on each purchase date, then a Poisson number of repeat payments."""
    draws = scenario.draws.per("number")

    def build_order(pricing: Pricing, factor: Column, delay_days: Column) -> Column:
        amount = F.round(
            draws.log_normal("amount", pricing.log_mean, pricing.log_deviation), 2
        )
        return struct(
            date_add("purchased_on", delay_days.cast("int")).alias("payment_date"),
            greatest(amount * factor, lit(pricing.minimum))
            .cast("decimal(18,2)")
            .alias("amount"),
            draws.choice("product", pricing.products).alias("product_type"),
        )

    markup = when(
        ARMS.is_test, draws.normal("markup", *scenario.test_price_factor)
    ).otherwise(1)
    first_order = build_order(scenario.first_price, markup, lit(0))
    repeat_order = build_order(
        scenario.repeat_price, lit(1), draws.integer("delay", *scenario.repeat_days)
    )
    user_columns = {
        "purchased_on": to_date(_stage_times(scenario)[PURCHASE]),
        "control_repeats": scenario.draws.poisson("repeats", scenario.control_repeats),
        "test_repeats": scenario.draws.poisson("repeats", scenario.test_repeats),
    }
    repeat_count = when(ARMS.is_control, col("control_repeats")).otherwise(
        col("test_repeats")
    )
    # Non-buyers get a null array, which explodes to no rows. A filter on buyers would be pushed
    # down with every sampling expression inlined into the predicate.
    slots = when(
        col("has_purchase"), array_repeat(lit(0), repeat_count.cast("int") + 1)
    )
    return (
        flagged_users.withColumns(user_columns)
        .select("*", posexplode(slots).alias("number", "slot"))
        .withColumn(
            "order", when(col("number") == 0, first_order).otherwise(repeat_order)
        )
        .select(_fact_id(col("number")).alias("transaction_id"), "user_id", "order.*")
    )


def generate_dataset(
    spark: SparkSession,
    user_count: int = DEFAULT_USERS,
    scenario: Scenario = CHECKOUT_TEST,
) -> dict[str, DataFrame]:
    """Generate the users, events and payments tables, keyed by name."""
    user_ids = spark.range(scenario.first_user_id, scenario.first_user_id + user_count)
    users_df = users(user_ids.toDF("user_id"), scenario)
    flagged_users = with_stage_flags(users_df, scenario)
    events = generate_funnel_events(flagged_users, scenario).unionByName(
        generate_activity_events(flagged_users, scenario)
    )
    return {
        "users": users_df,
        "events": events,
        "payments": payments(flagged_users, scenario),
    }
