"""L2-regularised logistic regression that fits multiple penalties and folds in shared passes over the data.

Each fit minimises the total log loss plus the sum of squared weights divided by 2C; the intercept is not
penalised. With few features, one aggregation computes the loss, gradient and Hessian of every fit.
Warm-started from the optimum on a fixed-size sample, Newton's method needs about five full passes. A
five-fold search over five penalties needs no extra passes, whereas separate MLlib fits would take hundreds.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from txrisk.errors import ValidationError
from txrisk.frames import aggregate, require_columns, with_columns
from txrisk.functions.numeric import number_or_zero, sigmoid
from txrisk.functions.sql import case_when, literal, quote
from txrisk.operators.sampling import FOLD
from txrisk.schema import LABEL_COL, PROBABILITY_COL
from txrisk.stages.base import Learner, Step

log = logging.getLogger(__name__)

MAX_PASSES = 1000

_NO_FOLD = -1
_TOLERANCE = 1e-14
_WARM_START_ROWS_PER_CLASS = 4096


def log_odds(features: Sequence[str], coefficients: Sequence[str]) -> str:
    """Return a SQL expression for the log odds. The first coefficient is the intercept; missing values count as 0."""
    intercept, *weights = coefficients
    return " + ".join(
        [
            intercept,
            *(
                f"{w} * {number_or_zero(f)}"
                for w, f in zip(weights, features, strict=True)
            ),
        ]
    )


@dataclass(eq=False)
class LogisticModel(Step):
    """Adds `risk_probability`. A fitted model also records its training row count and mean objective per row."""

    intercept: float
    weights: dict[str, float]
    n_rows: int | None = None
    objective: float | None = None

    @property
    def coefficients(self) -> list[float]:
        """The intercept followed by the weights."""
        return [self.intercept, *self.weights.values()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        z = log_odds(list(self.weights), list(map(literal, self.coefficients)))
        return with_columns(dataset, {PROBABILITY_COL: sigmoid(z)})


class FitSpec(NamedTuple):
    """Specification of one fit: its inverse regularisation strength and optional held-out fold."""

    c: float
    held_out: int = _NO_FOLD


@dataclass(eq=False)
class LogisticClassifier(Learner):
    """Fits a single logistic regression model. `row_count` optionally names a column of frequency weights."""

    features: Sequence[str]
    label: str = LABEL_COL
    c: float = 1.0
    row_count: str | None = None

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        require_both_classes(dataset, self.label)
        return fit_logistic(
            dataset, self.features, [FitSpec(self.c)], self.label, self.row_count
        )[0]


def require_both_classes(df: DataFrame, label: str = LABEL_COL) -> None:
    """Raise `ValidationError` unless the label has a minimum of 0 and a maximum of 1."""
    require_columns(df, [label])
    if tuple(df.selectExpr(f"min({quote(label)})", f"max({quote(label)})").first()) != (
        0,
        1,
    ):
        raise ValidationError(
            f"Training needs cases of both classes of {label}, 0 and 1"
        )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    fits: Sequence[FitSpec],
    label: str = LABEL_COL,
    row_count: str | None = None,
) -> list[LogisticModel]:
    """Fit one model per entry in `fits`. `df` is scanned once per Newton step, so it should be materialized."""
    if any(fit.c <= 0 for fit in fits):
        raise ValueError("C must be positive")
    train_df = df.filter(f"{quote(label)} IN (0, 1)").selectExpr(
        *(
            f"{number_or_zero(feature)} AS x{index}"
            for index, feature in enumerate(features, 1)
        ),
        f"double({quote(label)}) AS y",
        f"{f'double({quote(row_count)})' if row_count else '1D'} AS w",
        f"{FOLD if any(fit.held_out != _NO_FOLD for fit in fits) else 0} AS fold",
    )
    solvers = [
        _NewtonSolver(fit, start)
        for fit, start in zip(fits, _compute_warm_starts(train_df, fits))
    ]
    for _ in range(MAX_PASSES):
        active_solvers = [solver for solver in solvers if not solver.converged]
        if not active_solvers:
            break
        derivatives = _compute_derivatives(train_df, active_solvers)
        if len(derivatives) < len(active_solvers):
            raise ValidationError("There are too few labelled cases to fit on")
        for row in derivatives:
            active_solvers[row.fit].update(row)
    else:
        log.warning("Logistic regression did not converge in %d passes", MAX_PASSES)
    return [solver.model(features) for solver in solvers]


class _NewtonSolver:
    """Newton's method with step halving. `best` holds the best coefficients so far and `trial` the next to evaluate."""

    def __init__(self, fit: FitSpec, start: np.ndarray) -> None:
        self.held_out = fit.held_out
        self.penalty = np.r_[0.0, np.full(len(start) - 1, 1 / fit.c)]
        self.best = self.trial = start
        self.objective = np.inf
        self.n_rows = 0.0
        self.converged = False

    def update(self, stats: Row) -> None:
        """Advance the solver using the loss, gradient and Hessian evaluated at `trial`."""
        objective = float(stats.loss + self.penalty @ self.trial**2 / 2)
        if objective > self.objective * (1 + 1e-10):
            self.trial = (self.best + self.trial) / 2
            return
        self.best, self.objective, self.n_rows = self.trial, objective, stats.n
        hessian = np.zeros((len(self.best), len(self.best)))
        hessian[np.triu_indices_from(hessian)] = stats.hessian
        hessian += np.triu(hessian, 1).T + np.diag(self.penalty)
        gradient = stats.gradient + self.penalty * self.best
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        self.trial = self.best - step
        self.converged = gradient @ step <= _TOLERANCE * self.n_rows

    def model(self, features: Sequence[str]) -> LogisticModel:
        """Build a model from the best coefficients found."""
        intercept, *weights = self.best.tolist()
        return LogisticModel(
            intercept,
            dict(zip(features, weights)),
            round(self.n_rows),
            self.objective / self.n_rows,
        )


def _compute_warm_starts(
    train_df: DataFrame, fits: Sequence[FitSpec]
) -> Iterator[np.ndarray]:
    """Yield each fit's optimum on a bounded stratified sample, reweighted to match the class totals.

    Rows are sampled within their partitions by a hash threshold. The limit only guards against many duplicate rows.
    """
    class_stats = aggregate(
        train_df, ["y"], n_rows="count(*)", n_cases="sum(w)"
    ).collect()
    if not class_stats:
        raise ValidationError("There are no labelled cases to fit on")
    class_size = case_when("y", {row.y: row.n_rows for row in class_stats})
    hash_rank = f"shiftrightunsigned(xxhash64({', '.join(train_df.columns)}), 1) / {2**63}D * {class_size}"
    sampled_df = train_df.selectExpr("*", f"{hash_rank} AS place").filter(
        f"place <= {_WARM_START_ROWS_PER_CLASS}"
    )
    sample = sampled_df.orderBy("place").limit(2 * _WARM_START_ROWS_PER_CLASS).toArrow()
    *features, y, w, fold = (sample[column].to_numpy() for column in train_df.columns)
    x = np.column_stack([np.ones(len(y)), *features])
    for row in class_stats:
        w = np.where(y == row.y, w * row.n_cases / (w[y == row.y].sum() or 1.0), w)
    if len(set(y)) < len(class_stats):
        yield from np.zeros((len(fits), x.shape[1]))
        return

    for fit in fits:
        solver = _NewtonSolver(fit, np.zeros(x.shape[1]))
        weight = w * (fold != fit.held_out)
        for _ in range(MAX_PASSES):
            z = x @ solver.trial
            softplus = np.logaddexp(0, z)
            p = np.exp(z - softplus)
            loss = weight @ (softplus - y * z)
            gradient = x.T @ (weight * (p - y))
            hessian = (x.T * (weight * p * (1 - p))) @ x
            solver.update(
                Row(
                    n=weight.sum(),
                    loss=loss,
                    gradient=gradient,
                    hessian=hessian[np.triu_indices(len(x.T))],
                )
            )
            if solver.converged:
                break
        yield solver.best


def _compute_derivatives(
    train_df: DataFrame, solvers: Sequence[_NewtonSolver]
) -> list[Row]:
    """Compute each solver's row count, loss, gradient and upper-triangular Hessian at `trial` in one aggregation."""
    x = ["1D", *(f"x{index}" for index in range(1, len(solvers[0].trial)))]
    trials = [
        {"fit": index, "held_out": s.held_out, "b": s.trial}
        for index, s in enumerate(solvers)
    ]
    z = " + ".join(f"b[{index}] * {value}" for index, value in enumerate(x))
    # Using e = exp(-|z|) avoids overflow and cancellation in the loss and its second derivative for large |z|.
    terms_df = (
        train_df.selectExpr("*", f"inline({literal(trials)})")
        .filter("fold != held_out")
        .selectExpr("*", f"{z} AS z", f"exp(-abs({z})) AS e")
        .selectExpr(
            "*",
            "w * (greatest(z, 0D) - y * z + log1p(e)) AS loss",
            "w * (if(z > 0, 1D, e) / (1 + e) - y) AS slope",
            "w * e / ((1 + e) * (1 + e)) AS curvature",
        )
    )
    hessian_exprs = [
        f"sum(curvature * {a} * {b})" for index, a in enumerate(x) for b in x[index:]
    ]
    return aggregate(
        terms_df,
        ["fit"],
        n="sum(w)",
        loss="sum(loss)",
        gradient=f"array({', '.join(f'sum(slope * {value})' for value in x)})",
        hessian=f"array({', '.join(hessian_exprs)})",
    ).collect()
