from liftwise.operators.guardrails import rollout_plan
from liftwise.operators.revenue import user_revenue
from tests.support import rows, table

ARM_SIZE = 40


def test_each_guardrail_can_block_launch(spark):
    # Per channel: the price, then (control, test) counts of buyers, retained users and support contacts.
    segments = {
        "cheap": (1, (2, 30), (20, 20), (2, 2)),
        "dear": (9, (2, 30), (20, 39), (30, 2)),
        "equal to cheap": (1, (2, 30), (20, 19), (2, 3)),
        "flat": (99, (10, 12), (20, 20), (2, 2)),
        "converts less": (1, (30, 2), (20, 20), (2, 2)),
        "loses users": (1, (2, 30), (30, 2), (2, 2)),
        "floods support": (1, (2, 30), (20, 20), (2, 30)),
    }
    users, payments, events = [], [], []
    for channel, (price, *counts) in segments.items():
        for arm, (num_buyers, num_retained, num_contacts) in zip(
            ("control", "test"), zip(*counts)
        ):
            user_ids = range(len(users), len(users) + ARM_SIZE)
            users += [
                (user_id, "2026-01-04", arm, channel, "web") for user_id in user_ids
            ]
            payments += [(user_id, price) for user_id in user_ids[:num_buyers]]
            events += [
                (user_id, "2026-01-05", "app_open")
                for user_id in user_ids[:num_retained]
            ]
            events += [
                (user_id, None, "support_contact")
                for user_id in user_ids[:num_contacts]
            ]
    revenue_df = user_revenue(
        table(
            spark, "app_users", "user_id signup_date ab_group channel platform", *users
        ),
        table(spark, "app_payments", "user_id amount", *payments),
    )
    events_df = table(spark, "app_events", "user_id event_time event_name", *events)
    plan = rollout_plan(revenue_df, events_df)
    assert sorted(rows(plan, "channel", "decision", "launch_order")) == [
        ("cheap", "launch", 2),
        ("converts less", "stop", None),
        ("dear", "launch", 1),
        ("equal to cheap", "launch", 3),
        ("flat", "wait", None),
        ("floods support", "stop", None),
        ("loses users", "stop", None),
    ]
