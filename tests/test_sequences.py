"""Check user timeline scans against a Python reference across partition and batch boundaries."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from liftwise.models.journey_chain import STATES, absorption_probabilities
from liftwise.operators.sequences import count_transitions, count_ordered_steps
from liftwise.session import scoped_settings
from liftwise.sources.warehouse import Warehouse
from liftwise.vocabulary import STAGE_EVENTS
from tests.support import assert_rows_equal, rows, table


@pytest.fixture(scope="module")
def events(spark, awkward_folder):
    """Add two skewed users: a non-buyer with many events at one timestamp and an eventual buyer."""
    timestamps = [f"2026-02-01 10:{minute:02}" for minute in range(60)]
    skewed_rows = [(500, time, name) for time in timestamps for name in STATES[:-1]]
    skewed_rows += [(500, timestamps[7], "signup")] * 900
    skewed_rows += [
        (501, time, STAGE_EVENTS[i // 12]) for i, time in enumerate(timestamps)
    ] * 9
    skewed_df = table(
        spark, "app_events", "user_id event_time event_name", *skewed_rows
    )
    return Warehouse(spark, awkward_folder).events.unionByName(skewed_df)


@pytest.fixture(
    params=[(1, 10_000), (3, 7), (40, 3)], ids=["whole", "batches", "pieces"]
)
def cutting(request, spark):
    num_partitions, batch_size = request.param
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


def build_user_timelines(events, event_names) -> dict[int, list[int]]:
    events_by_user = defaultdict(set)
    for user_id, time, name in rows(events, "user_id", "event_time", "event_name"):
        if user_id is not None and time and name in event_names:
            events_by_user[user_id].add((time, event_names.index(name)))
    return {
        user_id: [step for _, step in sorted(user_events)]
        for user_id, user_events in events_by_user.items()
    }


def moves_of(events) -> Counter:
    goal_state = len(STATES) - 1
    boundary_state = len(STATES)
    transitions = Counter()
    for steps in build_user_timelines(events, STATES).values():
        journey = steps[: steps.index(goal_state) + 1] if goal_state in steps else steps
        transitions.update(pairwise([boundary_state, *journey, boundary_state]))
    return transitions


def test_count_ordered_steps(events, cutting):
    expected = {}
    for user_id, steps in build_user_timelines(events, STAGE_EVENTS).items():
        expected[user_id] = 0
        for step in steps:
            expected[user_id] += step == expected[user_id]
    assert expected[500] == 4 and expected[501] == 5
    actual = dict(rows(count_ordered_steps(events, STAGE_EVENTS)))
    assert {
        user_id: actual.get(user_id, 0) for user_id in expected | actual
    } == expected


def test_count_transitions(events, cutting):
    expected = [(*transition, count) for transition, count in moves_of(events).items()]
    assert_rows_equal(count_transitions(events, STATES), expected)


def test_absorption_probabilities_match_fixed_point_iteration(events):
    transitions = moves_of(events)
    goal_state = len(STATES) - 1
    boundary_state = len(STATES)
    outgoing_counts = Counter(source for source, _ in transitions.elements())

    def solve_absorption(removed_state: int | None) -> dict[int, float]:
        probs = defaultdict(float)
        for _ in range(3000):
            target_probs = probs | {
                goal_state: 1.0,
                boundary_state: 0.0,
                removed_state: 0.0,
            }
            probs = defaultdict(float)
            for (source, target), count in transitions.items():
                probs[source] += count / outgoing_counts[source] * target_probs[target]
        return probs

    baseline_probs = solve_absorption(None)
    assert_rows_equal(
        absorption_probabilities(events),
        [
            (
                STATES[s],
                outgoing_counts[s],
                baseline_probs[s],
                solve_absorption(s)[boundary_state],
            )
            for s in range(goal_state)
        ],
    )
