"""Fixed-point solver for interdependent per-supplier values."""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    get,
    lit,
    transform,
)

from dockscore.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

MAX_ITERATIONS = 2000
# Anderson acceleration settings: the number of iterates to mix, the growth in squared residual norm that triggers
# a restart, and the ridge penalty that keeps the weights of nearly collinear residuals small.
_HISTORY_SIZE = 20
_DIVERGENCE_FACTOR = 4.0
_RIDGE = 1e-5


class ConvergenceError(RuntimeError):
    """Raised when an iterative solver cannot bring its error bound within tolerance."""


def solve(
    suppliers: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: Callable[[float], float],
) -> DataFrame:
    """Find a fixed point of ``step``, starting from the ``value`` column of ``suppliers``.

    ``step`` takes the suppliers with a candidate ``value`` and adds the residual (``change``), an ``error`` whose
    maximum bounds the distance of all values from the solution, and the ``magnitude`` of the result.
    Iteration stops when that bound is at most ``tolerance`` evaluated at the smallest magnitude.

    Plain iteration converges slowly when suppliers are tightly coupled, so each candidate is the combination of
    recent iterates that minimizes the combined residual (Anderson acceleration). Values stay distributed; only
    a few inner products of the residuals are collected to the driver.
    """
    scratch = ScratchSpace(suppliers.sparkSession)
    empty_array = array().cast("array<double>")
    passthrough_columns = [name for name in suppliers.columns if name != "value"]
    candidate = suppliers.withColumns({"stepped": empty_array, "changes": empty_array})
    history_columns = {
        "stepped": F.slice(
            array_prepend("stepped", col("value") + col("change")), 1, _HISTORY_SIZE
        ),
        "changes": F.slice(array_prepend("changes", col("change")), 1, _HISTORY_SIZE),
    }
    inner_product_aggs = [
        F.sum(col("change") * get("changes", lag)) for lag in range(_HISTORY_SIZE)
    ]

    gram_matrix = np.zeros((_HISTORY_SIZE, _HISTORY_SIZE))
    depth = 0
    min_squared_norm = np.inf
    for iteration in range(1, MAX_ITERATIONS + 1):
        state = scratch.keep(step(candidate).withColumns(history_columns))
        scratch.release(keep_last=1)
        error, magnitude, *inner_products = state.agg(
            F.max("error"), F.min("magnitude"), *inner_product_aggs
        ).first()
        log.info("iteration %d: error at most %s", iteration, error)
        if error is None or error <= tolerance(magnitude):
            return state.select(*passthrough_columns, get("stepped", 0).alias("value"))

        gram_matrix = np.roll(gram_matrix, 1, axis=(0, 1))
        gram_matrix[0, :] = gram_matrix[:, 0] = [
            product or 0.0 for product in inner_products
        ]
        if depth > 1 and gram_matrix[0, 0] > _DIVERGENCE_FACTOR * min_squared_norm:
            # The accelerated step overshot: restart from the last unaccelerated step and reset the history.
            weights = [0.0, 1.0]
            depth = 0
            min_squared_norm = np.inf
        else:
            depth = min(depth + 1, _HISTORY_SIZE)
            min_squared_norm = min(min_squared_norm, gram_matrix[0, 0])
            weights = _solve_mixing_weights(gram_matrix[:depth, :depth])
        candidate = state.select(
            *passthrough_columns,
            _weighted_sum("stepped", weights).alias("value"),
            "stepped",
            "changes",
        )
    raise ConvergenceError(
        f"the error bound is still {error} after {MAX_ITERATIONS} iterations"
    )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Given the residuals' Gram matrix, return weights that sum to one and minimize the norm of the weighted sum."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + _RIDGE * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _weighted_sum(array_column: str, weights: list[float]) -> Column:
    terms = transform(
        lit(weights), lambda weight, index: weight * get(array_column, index)
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
