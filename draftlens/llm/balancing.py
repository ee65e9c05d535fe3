"""Entropy balancing (Hainmueller, 2012): find the sampling rates closest to 1 that meet the target totals.

The rates minimise the size-weighted KL divergence from the original corpus. By duality, a cell's rate is
the exponential of the sum of its constraints' Lagrange multipliers, capped at the maximum rate. The multipliers
are found with Newton's method. In each iteration, Spark aggregates the dual's value, gradient and Hessian over the
cells, and only those aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    size,
    when,
)

from draftlens.functions.columns import evaluate_once
from draftlens.llm.frames import array_literal

# Relative tolerance for each target total.
TOLERANCE = 1e-9
MAX_PASSES = 100

# Limit on the Hessian's non-zero entries, i.e. the pairs of constraints that share a cell.
MAX_HESSIAN_ENTRIES = 4_000_000

# A cell capped at the maximum rate has zero curvature. Use this fraction of its mass instead to keep steps finite.
_CAPPED_CURVATURE = 1e-3

# Multiplier for constraints with a zero target. Its exponential underflows to exactly 0.
_EXCLUDED_MULTIPLIER = -1e4


@dataclass(frozen=True)
class _DualState:
    """The dual evaluated at one point: its objective value, the achieved totals and its sparse (COO) Hessian."""

    value: float
    totals: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvatures: np.ndarray

    def newton_step(self, targets: np.ndarray) -> np.ndarray:
        """Solve the Newton system with preconditioned conjugate gradients.

        Redundant constraints make the Hessian singular, so a small ridge term is added.
        """
        diagonal = np.bincount(
            self.rows, self.curvatures * (self.rows == self.columns), len(targets)
        )
        diagonal[diagonal == 0] = 1
        step = np.zeros(len(targets))
        residual = targets - self.totals
        direction = residual / diagonal
        initial_sq_norm = sq_norm = residual @ direction
        for _ in range(2 * len(targets)):
            hessian_product = np.bincount(
                self.rows, self.curvatures * direction[self.columns], len(targets)
            )
            hessian_product += 1e-9 * diagonal * direction
            step_size = sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            prev_sq_norm = sq_norm
            sq_norm = residual @ (residual / diagonal)
            if sq_norm <= 1e-16 * initial_sq_norm:
                break
            direction = residual / diagonal + sq_norm / prev_sq_norm * direction
        return step


def solve_sampling_rate(
    cells: DataFrame, targets: np.ndarray, max_rate: float
) -> Column:
    """Return a sampling rate expression for ``cells``, which has a ``size`` and an array of ``constraints`` indices.

    The sum of rate times size over the cells of constraint ``i`` equals ``targets[i]``. Raises ``ValueError`` if the
    targets are infeasible with rates from 0 to ``max_rate``. ``cells`` is scanned once per iteration.
    """
    multipliers = np.where(targets > 0, 0.0, _EXCLUDED_MULTIPLIER)
    dual = _evaluate_dual(cells, multipliers, targets, max_rate)
    if (targets > max_rate * dual.totals * (1 + TOLERANCE)).any():
        raise ValueError(
            f"A target exceeds {max_rate} times the size of its documents."
        )

    # By weak duality, the dual can fall below this bound only if the targets are infeasible.
    lower_bound = -dual.value * max(max_rate * (math.log(max_rate) - 1), 0) - 1
    step_size = 1.0
    for _ in range(MAX_PASSES):
        if dual.value < lower_bound:
            break
        if (np.abs(dual.totals - targets) <= TOLERANCE * targets).all():
            return exp(least(_sum_multipliers(multipliers), lit(math.log(max_rate))))
        # Newton's method overshoots when an exponential must grow. log1p damps those steps and barely affects small ones.
        step = step_size * dual.newton_step(targets)
        trial_multipliers = multipliers + np.minimum(step, np.log1p(np.abs(step)))
        trial_dual = _evaluate_dual(cells, trial_multipliers, targets, max_rate)
        if trial_dual.value <= dual.value + 1e-12 * targets.sum():
            multipliers = trial_multipliers
            dual = trial_dual
            step_size = 1.0
        else:
            step_size /= 4
    raise ValueError("The targets contradict each other or the highest rate.")


def _sum_multipliers(multipliers: np.ndarray) -> Column:
    values = array_literal(multipliers.tolist() or [0], "double")
    return aggregate("constraints", lit(0.0), lambda acc, index: acc + values[index])


def _evaluate_dual(
    cells: DataFrame, multipliers: np.ndarray, targets: np.ndarray, max_rate: float
) -> _DualState:
    log_rate = col("tilt")
    max_log_rate = math.log(max_rate)
    mass = col("size") * exp(least(log_rate, lit(max_log_rate)))
    aggregates = (
        cells.select(
            "size",
            "constraints",
            evaluate_once(_sum_multipliers(multipliers)).alias("tilt"),
        )
        .withColumn("row", explode("constraints"))
        .withColumn("column", explode("constraints"))
        .groupBy("row", "column")
        .agg(
            F.sum(mass),
            F.sum(mass * when(log_rate > max_log_rate, _CAPPED_CURVATURE).otherwise(1)),
            F.sum(
                mass
                * (1 + greatest(log_rate - max_log_rate, lit(0)))
                / size("constraints") ** 2
            ),
        )
        .limit(MAX_HESSIAN_ENTRIES + 1)
        .toArrow()
    )
    if aggregates.num_rows > MAX_HESSIAN_ENTRIES:
        raise ValueError(
            f"More than {MAX_HESSIAN_ENTRIES} pairs of targets concern the same documents."
        )
    aggregates = aggregates.sort_by([("row", "ascending"), ("column", "ascending")])
    rows, columns, masses, curvatures, objective_terms = (
        column.to_numpy() for column in aggregates.columns
    )
    totals = np.bincount(rows, masses * (rows == columns), len(targets))
    return _DualState(
        objective_terms.sum() - multipliers @ targets, totals, rows, columns, curvatures
    )
