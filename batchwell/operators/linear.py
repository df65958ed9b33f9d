"""Conjugate gradient solver for sparse symmetric positive definite systems, built on joins and aggregations.

Each connected component is partitioned into blocks of bounded size. Every iteration first solves the blocks
independently, many per task, and then corrects for cross-block entries (block Jacobi preconditioning). Fewer
cross-block entries mean faster convergence.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from batchwell.errors import ConvergenceError
from batchwell.functions.numbers import ceil_div
from batchwell.operators.components import connected_components
from batchwell.operators.joins import left_join_lookup
from batchwell.operators.parallelism import bin_pack_groups
from batchwell.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release_materialized,
)

# A few hundred megabytes of Arrow data, assuming the unknowns have short names.
ENTRIES_PER_TASK = 4_000_000
_MAX_ITERATIONS = 10_000


def solve_symmetric(
    entries_df: DataFrame,
    tolerance: float = 1e-13,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Solve the linear system and return the ``value`` of each ``unknown``.

    ``entries_df`` has one row per non-zero ``coefficient``, which multiplies ``term`` in the equation for ``unknown``.
    Diagonal rows also hold the equation's right-hand side in ``constant``. Iteration stops when every residual,
    divided by its diagonal coefficient, is within ``tolerance``. Uses the Chronopoulos-Gear (1989) variant, whose
    inner products can all be computed while an iteration is materialized.
    """
    input_df, entry_count = materialize_with_count(
        entries_df.select("unknown", "term", "coefficient", "constant")
    )
    entries_df = materialize(_assign_blocks(input_df, entries_per_task))
    is_diagonal = col("unknown") == col("term")
    residual = col("constant")
    preconditioned = col("guess")
    intra_block_df = entries_df.filter(col("within") & ~is_diagonal)
    state_df = entries_df.filter(is_diagonal).withColumns(
        dict.fromkeys(["value", "direction", "direction_image"], lit(0.0))
    )
    previous_df = input_df
    previous_norm = math.inf
    alpha = 1.0
    for _ in range(_MAX_ITERATIONS):
        blocks_df = intra_block_df.unionByName(state_df.select(*entries_df.columns))
        preconditioned_df = materialize(
            _solve_blocks(blocks_df, entry_count, tolerance / 10, entries_per_task)
        )
        operands_df = left_join_lookup(
            entries_df, preconditioned_df.toDF("term", "guess"), ["term"]
        )
        matvec_df = operands_df.groupBy("unknown").agg(
            F.sum(col("coefficient") * preconditioned).alias("image")
        )
        joined_df, dots = materialize_with_metrics(
            state_df.join(preconditioned_df, "unknown").join(matvec_df, "unknown"),
            norm=F.sum(residual * preconditioned),
            curvature=F.sum(col("image") * preconditioned),
        )
        beta = (dots["norm"] or 0) / previous_norm
        alpha = (
            dots["norm"] / (dots["curvature"] - beta * dots["norm"] / alpha)
            if dots["norm"]
            else 0.0
        )
        updated_df = joined_df.withColumns(_build_iteration_update(beta, alpha)).drop(
            "guess", "image"
        )
        state_df, metrics = materialize_with_metrics(
            updated_df, error=F.max(F.abs(residual / col("coefficient")))
        )
        release_materialized(previous_df, preconditioned_df, joined_df)
        if (metrics["error"] or 0) <= tolerance:
            release_materialized(entries_df)
            return state_df.select("unknown", "value")
        previous_df = state_df
        previous_norm = dots["norm"]
    raise ConvergenceError(
        f"no solution within {tolerance} after {_MAX_ITERATIONS} iterations"
    )


def _assign_blocks(entries_df: DataFrame, entries_per_task: int) -> DataFrame:
    """Add the ``block`` of each entry's equation and a ``within`` flag for whether its term is in the same block."""
    components_df = connected_components(entries_df.select("unknown", "term")).toDF(
        "unknown", "component"
    )
    labelled_df = left_join_lookup(entries_df, components_df, ["unknown"]).withColumn(
        "component", coalesce("component", "unknown")
    )
    block_counts_df = labelled_df.groupBy("component").agg(
        ceil_div(count("*"), entries_per_task).alias("parts")
    )
    unknown_bucket, term_bucket = (
        pmod(xxhash64(name), col("parts")) for name in ("unknown", "term")
    )
    block_cols = {
        "block": xxhash64("component", unknown_bucket),
        "within": unknown_bucket == term_bucket,
    }
    return (
        left_join_lookup(labelled_df, block_counts_df, ["component"])
        .withColumns(block_cols)
        .drop("component", "parts")
    )


def _build_iteration_update(beta: float, alpha: float) -> dict[str, Column]:
    """Return the column updates for one conjugate gradient step. ``constant`` holds the residual."""
    direction = col("guess") + beta * col("direction")
    direction_matvec = col("image") + beta * col("direction_image")
    return {
        "direction": direction,
        "direction_image": direction_matvec,
        "value": col("value") + alpha * direction,
        "constant": col("constant") - alpha * direction_matvec,
    }


def _solve_blocks(
    entries_df: DataFrame, entry_count: int, tolerance: float, entries_per_task: int
) -> DataFrame:
    def solve(blocks: pa.Table) -> pa.Table:
        return _solve_in_memory(blocks, tolerance)

    schema = entries_df.select(
        "unknown", lit(None).cast("double").alias("guess")
    ).schema
    return bin_pack_groups(
        entries_df, ["block"], entry_count, math.ceil(entries_per_task / 4)
    ).applyInArrow(solve, schema)


def _solve_in_memory(entries: pa.Table, tolerance: float) -> pa.Table:
    diagonal_entries = entries.filter(pc.equal(entries["unknown"], entries["term"]))
    unknowns = diagonal_entries["unknown"]
    row_indices, col_indices = (
        pc.index_in(entries[name], unknowns).to_numpy() for name in ("unknown", "term")
    )
    coefficients = entries["coefficient"].to_numpy()
    diagonal = diagonal_entries["coefficient"].to_numpy()

    solution = np.zeros(len(unknowns))
    direction = np.zeros(len(unknowns))
    residual = diagonal_entries["constant"].to_numpy()
    previous_norm = math.inf
    for _ in range(_MAX_ITERATIONS):
        preconditioned = residual / diagonal
        if np.abs(preconditioned).max() <= tolerance:
            return pa.table({"unknown": unknowns, "guess": solution})
        norm = np.sum(residual * preconditioned)
        direction = preconditioned + norm / previous_norm * direction
        matvec = np.bincount(row_indices, coefficients * direction[col_indices])
        alpha = norm / np.sum(direction * matvec)
        solution = solution + alpha * direction
        residual = residual - alpha * matvec
        previous_norm = norm
    raise ConvergenceError(
        f"no solution within {tolerance} after {_MAX_ITERATIONS} iterations"
    )
