"""Ridge-penalised linear and logistic regression on categorical factors.

Users with the same factor levels are interchangeable, so one aggregation yields the sufficient
statistics: the user count and outcome sum per combination of levels. This takes one pass over the
data instead of one per iteration and penalty. The sums are exact, so results are deterministic.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, exp, get, lit, when, zeroifnull

from liftwise.functions.draws import Draws
from liftwise.functions.labels import label_index

# Limit on the combinations of levels and folds, since all of them are collected to the driver.
MAX_CELLS = 500_000

FOLDS = 4
MAX_NEWTON_STEPS = 100

# Penalty grid for cross-validation. The first value effectively disables a factor.
PENALTIES = (1e15, 1e5, 1e4, 1e3, 1e2, 1e1)

# Keeps the intercept finite when all outcomes are the same.
_INTERCEPT_PENALTY = 1e-12


@dataclass(frozen=True)
class Factor:
    """A categorical feature with one coefficient per level.

    `level` is an index below `levels`, or null if no coefficient applies. `penalty` is a ridge
    weight or a group name. Factors in the same group share a weight tuned by cross-validation.
    """

    level: Column
    levels: int
    penalty: float | str = "tuned"

    @classmethod
    def of_labels(
        cls, label: Column | str, labels: Sequence[str], penalty: float | str = "tuned"
    ) -> "Factor":
        return cls(label_index(label, labels), len(labels), penalty)

    @classmethod
    def of_flag(cls, flag: Column, penalty: float | str = "tuned") -> "Factor":
        return cls(when(flag, 0), 1, penalty)


@dataclass(frozen=True)
class Cells:
    """The design matrix row, user count, outcome sum and fold for each combination of levels."""

    design: np.ndarray
    users: np.ndarray
    outcome: np.ndarray
    fold: np.ndarray

    def subset(self, mask: np.ndarray) -> "Cells":
        return Cells(
            *(
                array[mask]
                for array in (self.design, self.users, self.outcome, self.fold)
            )
        )


@dataclass(frozen=True)
class Model:
    """A fitted regression model.

    `coefficients` holds the intercept followed by each factor's levels in order. `support` holds
    the number of training users for each coefficient.
    """

    factors: Sequence[Factor]
    coefficients: np.ndarray
    support: np.ndarray
    logistic: bool

    def prediction(self) -> Column:
        """Return an expression for the predicted outcome, or null if the training set was empty."""
        if not self.support.any():
            return lit(None).cast("double")
        coefficient_iter = iter(self.coefficients.tolist())
        score = lit(next(coefficient_iter))
        for factor in self.factors:
            effects = lit(list(itertools.islice(coefficient_iter, factor.levels)))
            score += zeroifnull(get(effects, factor.level.cast("int")))
        return 1 / (1 + exp(-score)) if self.logistic else score


def aggregate_cells(
    df: DataFrame, factors: Sequence[Factor], outcome: Column, num_folds: int = 1
) -> Cells:
    """Aggregate one row per `user_id` into cells, whose count is bounded by the design alone."""
    possible_cells = num_folds * math.prod(factor.levels + 1 for factor in factors)
    if possible_cells > MAX_CELLS:
        raise ValueError(
            f"the factors allow {possible_cells} cells, more than {MAX_CELLS}"
        )
    keys = {
        f"level_{i}": coalesce(factor.level, lit(-1))
        for i, factor in enumerate(factors)
    }
    keys["fold"] = Draws(seed=0).integer("fold", 0, num_folds - 1)
    table = (
        df.groupBy(*(key.alias(name) for name, key in keys.items()))
        .agg(count("*").alias("users"), F.sum(outcome).cast("double").alias("outcome"))
        .toArrow()
        .sort_by([(name, "ascending") for name in keys])
    )
    *levels, fold, user_counts, outcome_sums = (
        column.to_numpy() for column in table.columns
    )
    indicators = [
        level[:, None] == np.arange(f.levels) for level, f in zip(levels, factors)
    ]
    return Cells(
        np.hstack([np.ones((len(user_counts), 1)), *indicators]),
        user_counts,
        outcome_sums,
        fold,
    )


def _loss(cells: Cells, coefficients: np.ndarray, logistic: bool) -> float:
    """Return the log loss, or half the squared error up to a constant, summed over users."""
    score = cells.design @ coefficients
    per_user = np.logaddexp(0, score) if logistic else score**2 / 2
    return cells.users @ per_user - cells.outcome @ score


def fit_coefficients(
    cells: Cells, penalties: np.ndarray, logistic: bool, start: np.ndarray | None = None
) -> np.ndarray:
    """Minimise the loss plus the L2 term `penalties @ coefficients**2 / 2` by Newton's method."""

    def objective(candidate: np.ndarray) -> float:
        return _loss(cells, candidate, logistic) + penalties @ candidate**2 / 2

    coefficients = np.zeros(len(penalties)) if start is None else start
    for _ in range(MAX_NEWTON_STEPS):
        score = cells.design @ coefficients
        mean = np.exp(-np.logaddexp(0, -score)) if logistic else score
        weights = cells.users * (mean * (1 - mean) if logistic else 1)
        gradient = (
            cells.design.T @ (cells.users * mean - cells.outcome)
            + penalties * coefficients
        )
        hessian = (cells.design.T * weights) @ cells.design + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        if not logistic or gradient @ step < 1e-12 * max(cells.users.sum(), 1):
            return coefficients - step
        current_objective = objective(coefficients)
        while objective(coefficients - step) > current_objective:
            step /= 2
        coefficients = coefficients - step
    raise ArithmeticError(
        f"the regression did not converge in {MAX_NEWTON_STEPS} steps"
    )


def penalty_vector(factors: Sequence[Factor], **group_penalties: float) -> np.ndarray:
    """Return the ridge weight of every coefficient, given a weight for each penalty group."""
    weights = [
        group_penalties.get(factor.penalty, factor.penalty) for factor in factors
    ]
    return np.r_[
        _INTERCEPT_PENALTY, np.repeat(weights, [factor.levels for factor in factors])
    ]


def fit(
    df: DataFrame, factors: Sequence[Factor], outcome: Column, logistic: bool
) -> Model:
    """Fit a model to one row per `user_id`, tuning penalty groups by cross-validation."""
    cells = aggregate_cells(df, factors, outcome, FOLDS)
    penalty_groups = sorted(
        {factor.penalty for factor in factors if isinstance(factor.penalty, str)}
    )
    candidates = [
        penalty_vector(factors, **dict(zip(penalty_groups, weights)))
        for weights in itertools.product(PENALTIES, repeat=len(penalty_groups))
    ]
    losses = np.zeros(len(candidates))
    for fold in range(FOLDS):
        train = cells.subset(cells.fold != fold)
        validation = cells.subset(cells.fold == fold)
        coefficients = None
        for i, penalties in enumerate(candidates):
            coefficients = fit_coefficients(
                train, penalties, logistic, start=coefficients
            )
            losses[i] += _loss(validation, coefficients, logistic)
    coefficients = fit_coefficients(cells, candidates[losses.argmin()], logistic)
    return Model(factors, coefficients, cells.users @ cells.design, logistic)
