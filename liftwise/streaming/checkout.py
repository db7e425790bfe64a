"""Checkout monitoring: purchase-to-payment reconciliation and abandonment alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from liftwise.functions.calendar import time_literal
from liftwise.functions.labels import is_event
from liftwise.operators.matching import MATCH_WINDOW, match_payments
from liftwise.operators.shaping import union_all
from liftwise.sources.scratch import cached
from liftwise.sources.versioned import Draft
from liftwise.streaming.deliveries import deduplicate_events
from liftwise.streaming.job import StreamInput, StreamJob
from liftwise.vocabulary import ADD_PAYMENT_METHOD, PURCHASE

TIME_TO_PURCHASE = timedelta(days=7)


class PurchasePaymentMatch(StreamJob):
    """Counts and sums the payments of each purchase: a count of 0 is unpaid, 2 is double-charged.

    A purchase is rematched in every batch while it is `open`. It becomes `settled` once the
    payments watermark passes its match window, regardless of the lag between the two streams.
    Each stream must arrive in `received_at` order.
    """

    _PURCHASE = ("event_id", "user_id", "event_time", "received_at")
    _CHARGE = ("user_id", "payment_date", "amount", "received_at")

    @property
    def inputs(self) -> list[StreamInput]:
        is_valid = is_event(PURCHASE) & isnotnull("user_id") & isnotnull("event_time")
        return [
            StreamInput("events", condition=is_valid),
            StreamInput("payments", self._CHARGE),
        ]

    def transform(self, purchases: DataFrame, payments: DataFrame) -> DataFrame:
        return union_all([purchases.select(*self._PURCHASE), payments])

    def merge(self, batch: DataFrame, draft: Draft) -> None:
        payments = batch.filter(isnull("event_id")).select(*self._CHARGE)
        purchases = batch.filter(isnotnull("event_id")).select(*self._PURCHASE)
        # Purchases still to be matched are at most one window behind the slower stream's watermark.
        watermarks = [draft.watermark(source.name) for source in self.inputs]
        retention_cutoff = (
            min(watermarks) - 2 * MATCH_WINDOW if all(watermarks) else datetime.min
        )
        self.note_arrivals(draft, "events", purchases)
        latest_arrival = self.note_arrivals(draft, "payments", payments)
        draft.append(
            "charges", payments.filter(col("amount") > 0), until=latest_arrival
        )
        draft.expire("charges", retention_cutoff)

        received_at = col("received_at")
        charges = draft.read("charges").filter(
            received_at >= time_literal(retention_cutoff)
        )
        is_settled = received_at + MATCH_WINDOW < time_literal(
            draft.watermark("payments")
        )
        open_purchases = draft.read("open", like=purchases).select(*self._PURCHASE)
        with cached(
            open_purchases.union(deduplicate_events(purchases, draft))
        ) as pending:
            matched = match_payments(pending, charges)
            draft.split(
                matched,
                when(is_settled, "settled").otherwise("open"),
                {"settled": matched.columns, "open": matched.columns},
                append_to=["settled"],
            )

    def result(self) -> DataFrame:
        """Return all purchases, including open ones with their matches so far."""
        version = self.tables.current()
        return union_all(map(version.read, ("settled", "open"))).select(
            "event_id",
            "user_id",
            "event_time",
            "payments",
            col("amount").cast("double"),
        )


class CheckoutAbandonment(StreamJob):
    """Emits one alert per user who added a payment method and had not purchased a week later.

    All timing uses `received_at`, and events must arrive in that order. The state store holds each
    user's first payment method and purchase times; the `pending` table holds the open deadlines.
    """

    # Any out-of-order tolerance would delay the alerts by the same amount.
    default_disorder = timedelta(0)

    @property
    def inputs(self) -> list[StreamInput]:
        return [StreamInput("events", ["user_id", "event_name", "received_at"])]

    def transform(self, events: DataFrame) -> DataFrame:
        received_at = col("received_at")
        is_checkout = is_event(ADD_PAYMENT_METHOD, PURCHASE)
        # Non-checkout events are grouped under the null key and only advance the watermark.
        user_state = events.groupBy(
            when(is_checkout, col("user_id")).alias("user_id")
        ).agg(
            F.min(when(is_event(ADD_PAYMENT_METHOD), received_at)).alias("added_at"),
            F.min(when(is_event(PURCHASE), received_at)).alias("purchased_at"),
            F.max(received_at).alias("received_at"),
        )
        # Include the unaggregated arrival times so that out-of-order events can be detected.
        return union_all([user_state, events.filter(is_checkout).select(received_at)])

    def merge(self, batch: DataFrame, draft: Draft) -> None:
        deadline = col("deadline")
        already_expired = deadline < time_literal(draft.watermark("events"))
        is_closed = coalesce(
            already_expired | (col("purchased_at") <= deadline), lit(False)
        )
        with cached(batch):
            self.note_arrivals(draft, "events", batch)
            is_due = deadline < time_literal(draft.watermark("events"))
            updated = (
                batch.dropna(subset=["user_id", "added_at"])
                .withColumn("deadline", col("added_at") + TIME_TO_PURCHASE)
                .filter(~is_closed)
                .select("user_id", "added_at", "deadline")
            )
            unchanged = draft.read("pending", like=updated).join(
                batch, "user_id", "left_anti"
            )
            draft.split(
                unchanged.unionByName(updated),
                when(is_due, "alerts").otherwise("pending"),
                {"alerts": updated.columns, "pending": updated.columns},
                append_to=["alerts"],
            )

    def result(self) -> DataFrame:
        return self.tables.current().read("alerts")
