"""Domain constants shared by the analyses: funnel stages, activity events, arms and segments.

These are defaults. Operators accept them as arguments, so other products can override them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Stage:
    """A funnel stage: its event name and the report columns for its user count and rate."""

    event: str
    column: str
    rate_column: str | None = None


@dataclass(frozen=True)
class Arms:
    """The column holding the experiment group and the two labels being compared."""

    column: str = "ab_group"
    control: str = "control"
    test: str = "test"

    @property
    def is_control(self) -> Column:
        return col(self.column) == self.control

    @property
    def is_test(self) -> Column:
        return col(self.column) == self.test

    @property
    def labels(self) -> dict[str, str]:
        """The label of each arm, keyed by its output column prefix."""
        return {"control": self.control, "test": self.test}

    def sides(self) -> list[tuple[str, Column]]:
        """Return the column prefix and filter condition for each arm, control first."""
        return [("control", self.is_control), ("test", self.is_test)]

    def enrolled(self, users: DataFrame) -> DataFrame:
        """Filter to users in either arm, excluding holdouts, misspelt labels and nulls."""
        return users.filter(col(self.column).isin(self.control, self.test))


VISIT = "visit"
SIGNUP = "signup"
ONBOARDING = "onboarding_complete"
ADD_PAYMENT_METHOD = "add_payment_method"
PURCHASE = "purchase"
APP_OPEN = "app_open"
SUPPORT_CONTACT = "support_contact"

FUNNEL = (
    Stage(VISIT, "visited"),
    Stage(SIGNUP, "signed_up"),
    Stage(ONBOARDING, "onboarded", "onboarding_rate"),
    Stage(ADD_PAYMENT_METHOD, "added_payment", "payment_method_rate"),
    Stage(PURCHASE, "buyers", "purchase_conversion"),
)
STAGE_EVENTS = tuple(stage.event for stage in FUNNEL)

# Signup does not count as activity, so retention in week 0 is well below 100%.
ACTIVITY_EVENTS = (APP_OPEN, PURCHASE)

# Cohort reports end at this week. All later weeks are bucketed into it.
LAST_RETENTION_WEEK = 5

ARMS = Arms()
GROUP = ("ab_group",)
SEGMENT_COLUMNS = ("channel", "platform")
ATTRIBUTE_COLUMNS = ("channel", "platform", "region", "age_group")

CHANNELS = ("organic", "paid_search", "social_ads", "referral", "email")
PLATFORMS = ("web", "ios", "android")
AGE_GROUPS = ("18-24", "25-34", "35-44", "45+")

# Categories that models encode separately. All other values, and null, share one extra category.
KNOWN_LABELS = {"channel": CHANNELS, "platform": PLATFORMS, "age_group": AGE_GROUPS}
