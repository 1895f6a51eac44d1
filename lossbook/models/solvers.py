"""Iterative solvers that run one Spark pass over a table per step and keep only aggregates on the driver."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_STEPS = 500

_LBFGS_HISTORY_SIZE = 30


class NotConvergedError(RuntimeError):
    """Raised when a solver reaches ``MAX_STEPS`` without converging or proving the problem infeasible."""


def fit_marginal_totals(
    compute_expected: Callable[[np.ndarray], np.ndarray],
    actual: np.ndarray,
    start: np.ndarray,
    num_factors: int,
) -> np.ndarray:
    """Fit the log factors of a multiplicative Poisson model by maximum likelihood, using L-BFGS.

    The fit converges when every level's expected total matches its ``actual`` total to three decimal places
    or eight significant digits. Actual totals must be positive.

    Args:
        compute_expected: Returns the expected total of each level, given the log factors of all levels.
        num_factors: The number of levels that each cell contributes to.
    """

    def loss_and_gradient(log_factors: np.ndarray) -> tuple[float, np.ndarray]:
        expected = compute_expected(log_factors)
        return expected.sum() / num_factors - actual @ log_factors, expected - actual

    log_factors, history = start, deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(log_factors)
    step_size = 1.0
    for _ in range(MAX_STEPS):
        if (np.abs(gradient) <= np.maximum(1e-8 * actual, 5e-4)).all():
            return log_factors
        step = -_apply_inverse_hessian(gradient, history, 1 / actual)
        step *= step_size / max(1.0, np.abs(step).max() / 3)
        new_loss, new_gradient = loss_and_gradient(log_factors + step)
        if new_loss <= loss + 1e-4 * (gradient @ step) or new_gradient @ step <= 0:
            if (new_gradient - gradient) @ step > 0:
                history.append((step, new_gradient - gradient))
            log_factors, loss, gradient, step_size = (
                log_factors + step,
                new_loss,
                new_gradient,
                1.0,
            )
        else:
            step_size /= 3
    raise NotConvergedError(
        f"Expected totals are still off by {np.abs(gradient).max()} after {MAX_STEPS} passes"
    )


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, diagonal: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    result = diagonal * gradient
    for step, gradient_delta in history:
        result = (
            result
            + (alphas.pop() - gradient_delta @ result / (step @ gradient_delta)) * step
        )
    return result


class RowTotals(NamedTuple):
    """Aggregates from one pass that allocates each column's total proportionally across its rescaled rows.

    Attributes:
        overlaps: For each pair of rows, the sum over columns of the column total times both rows' shares.
        reach: For each row, the total of its columns in which no row with a larger factor has an entry.
    """

    overlaps: np.ndarray
    reach: np.ndarray


def fit_row_factors(
    measure: Callable[[np.ndarray], RowTotals],
    row_totals: np.ndarray,
    start: np.ndarray,
) -> np.ndarray | None:
    """Fit row factors that match ``row_totals`` while preserving column totals; return ``None`` if infeasible.

    Column factors follow directly from the row factors. The log row factors are fitted by Newton's method,
    which stays fast on nearly disconnected tables where iterative proportional fitting converges slowly.
    Infeasibility is detected when the targets of the rows with the largest factors exceed their columns' totals.
    """
    log_factors = np.log(start)
    for _ in range(MAX_STEPS):
        factors = np.exp(log_factors - log_factors.max())
        overlaps, reach = measure(factors)
        error = 1 - overlaps.sum(axis=1) / row_totals
        descending_order = np.argsort(-factors, kind="stable")
        if np.abs(error).max() <= 1e-9:
            return factors
        if (
            row_totals[descending_order].cumsum()
            > reach[descending_order].cumsum() * (1 + 1e-10)
        ).any():
            return factors if np.abs(error).max() <= 1e-7 else None
        jacobian = (np.diag(overlaps.sum(axis=1)) - overlaps) / row_totals[:, None]
        # The ridge term removes the row/column scale ambiguity; capping the step avoids overshooting.
        step = np.linalg.solve(jacobian + 1e-11 * np.eye(len(error)), error)
        log_factors += step / max(1.0, np.ptp(step))
    raise NotConvergedError(
        f"Row totals are still off by {np.abs(error).max()} after {MAX_STEPS} passes"
    )
