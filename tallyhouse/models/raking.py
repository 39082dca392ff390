"""Iterative proportional fitting (raking) of a small table, run per series by seasonal models."""

import sys

import numpy as np
from pyspark import cloudpickle

# Target and maximum accepted relative error; rounding may prevent the fit from reaching the target.
TOLERANCE = 1e-12
ACCEPTED_ERROR = 1e-9


def rake(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, max_steps: int = 500
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row level and column factor, whose products match the marginal totals.

    Cells are given as labels and positive values; any cell may be missing. Proportional scaling
    alone converges slowly when few cells connect the rows, so each iteration adds a damped Newton
    step. Raises ``ArithmeticError`` if the fit doesn't converge within ``max_steps``.
    """
    row_idx, col_idx = (
        np.unique(labels, return_inverse=True)[1] for labels in (rows, columns)
    )
    row_totals = np.bincount(row_idx, values)
    column_totals = np.bincount(col_idx, values)
    mask = np.zeros((len(row_totals), len(column_totals)))
    mask[row_idx, col_idx] = 1

    def fit_columns(levels: np.ndarray) -> np.ndarray:
        return mask * np.outer(levels, column_totals / (levels @ mask))

    levels = row_totals / mask.sum(axis=1)
    for _ in range(max_steps):
        levels *= row_totals / fit_columns(levels).sum(axis=1)
        fitted = fit_columns(levels)
        residuals = 1 - fitted.sum(axis=1) / row_totals
        if np.abs(residuals).max() < TOLERANCE:
            break
        overlap = (fitted / column_totals) @ fitted.T
        jacobian = (np.diag(overlap.sum(axis=1)) - overlap) / row_totals[:, None]
        step = np.linalg.lstsq(jacobian, residuals, rcond=TOLERANCE)[0]
        levels *= np.exp(step / max(1, 2 * np.abs(step).max()))
    if not np.allclose(
        fit_columns(levels).sum(axis=1), row_totals, rtol=ACCEPTED_ERROR, atol=0
    ):
        raise ArithmeticError(f"The seasonal fit did not converge in {max_steps} steps")
    return levels[row_idx], (column_totals / (levels @ mask))[col_idx]


# Pickle this module by value so it ships with the calling function and executors need only numpy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
