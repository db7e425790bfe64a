"""User journeys modelled as an absorbing Markov chain that ends in a purchase or an exit."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftwise.operators.sequences import count_transitions
from liftwise.vocabulary import APP_OPEN, PURCHASE, STAGE_EVENTS, SUPPORT_CONTACT

# This order breaks ties between events with the same timestamp. The last state is the goal.
STATES = (*STAGE_EVENTS[:-1], APP_OPEN, SUPPORT_CONTACT, PURCHASE)


def absorption_probabilities(
    events: DataFrame, states: Sequence[str] = STATES
) -> DataFrame:
    """Compute each state's probability of reaching the goal, and the conversion rate without it.

    `conversion_without` uses the observed initial state distribution but redirects the state to
    the exit. The further it falls below the actual conversion rate, the larger the removal effect.
    """
    goal_idx = len(states) - 1
    start_exit_idx = len(states)
    transition_counts = np.zeros(
        (start_exit_idx + 1, start_exit_idx + 1), dtype=np.int64
    )
    for source, target, count in count_transitions(events, states).collect():
        transition_counts[source, target] = count
    outgoing_counts = transition_counts.sum(axis=1)
    transition_probs = transition_counts / np.maximum(outgoing_counts, 1)[:, None]

    def solve_absorption(removed_state: int | None = None) -> np.ndarray:
        probs = (
            transition_probs[:goal_idx]
            * (np.arange(goal_idx) != removed_state)[:, None]
        )
        return np.r_[
            np.linalg.solve(np.eye(goal_idx) - probs[:, :goal_idx], probs[:, goal_idx]),
            1.0,
            0.0,
        ]

    visited = np.flatnonzero(outgoing_counts[:goal_idx])
    table = {
        "state": pa.array(states).take(visited),
        "transitions": outgoing_counts[visited],
        "purchase_probability": solve_absorption()[visited].clip(0, 1),
        "conversion_without": np.clip(
            [
                transition_probs[start_exit_idx] @ solve_absorption(state)
                for state in visited
            ],
            0,
            1,
        ),
    }
    return events.sparkSession.createDataFrame(pa.table(table))
