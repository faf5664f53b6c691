"""Solve ridge regression normal equations from sums pre-aggregated in Spark.

The system is ``(D + sum of weight * v * v') x = target``, given as two tables:

* ``terms``: ``platform``, ``term``, its ``diagonal`` entry of D, and its ``target``;
* ``vectors``: ``platform``, ``vector``, ``weight``, ``term``, ``value``, the non-zero entries of each v.

Platforms share no terms, so solving the combined system fits each platform independently.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, collect_list, explode, expr, struct

from reachledger.operators.keyed import attach
from reachledger.schemas import NUMBER, TEXT, layout
from reachledger.workspace import materialize, create_small_df

TERM_KEYS = ["platform", "term"]
MAX_DIRECT_TERMS = 250

_VECTOR_KEYS = ["platform", "vector"]
_TOLERANCE = 1e-11
_NOT_FINITE_MESSAGE = "The regression cannot be solved, because its sums are not finite"


def solve(
    terms: DataFrame,
    vectors: DataFrame,
    direct_limit: int = MAX_DIRECT_TERMS,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve for the ``coefficient`` of each term.

    Tiers and formats normally amount to a few dozen terms, so the system is solved on the driver. Above
    ``direct_limit`` terms, a matrix-free conjugate gradient solver runs on the DataFrames instead.
    Raises ``ArithmeticError`` if the sums are not finite or the solver does not converge within ``max_iterations``.
    """
    term_rows = terms.limit(direct_limit + 1).collect()
    if len(term_rows) <= direct_limit:
        return _solve_directly(term_rows, vectors)
    return _solve_iteratively(materialize(terms), materialize(vectors), max_iterations)


def _solve_directly(terms: list[Row], vectors: DataFrame) -> DataFrame:
    """Aggregate the matrix in Spark and solve on the driver. The term limit bounds both vector and matrix size."""
    products = (
        vectors.groupBy(*_VECTOR_KEYS, "weight")
        .agg(collect_list(struct("term", "value")).alias("entries"))
        .withColumn("a", explode("entries"))
        .withColumn("b", explode("entries"))
        .groupBy("platform", "a.term", "b.term")
        .agg(expr("sum(weight * a.value * b.value)"))
    )
    term_index = {
        (row.platform, row.term): position for position, row in enumerate(terms)
    }
    matrix = np.diag([float(row.diagonal) for row in terms])
    for platform, row_term, col_term, product in products.collect():
        matrix[
            term_index[platform, row_term], term_index[platform, col_term]
        ] += product
    solution = np.linalg.solve(
        matrix, np.array([row.target for row in terms], dtype=float)
    )
    if not np.isfinite(solution).all():
        raise ArithmeticError(_NOT_FINITE_MESSAGE)
    rows = [
        (*term_key, float(solution[position]))
        for term_key, position in term_index.items()
    ]
    return create_small_df(
        vectors.sparkSession, rows, layout(platform=TEXT, term=TEXT, coefficient=NUMBER)
    )


def _with_matrix_vector_product(state: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add a ``product`` column holding the system matrix multiplied by the ``direction`` column."""
    projections = (
        attach(vectors, state.select(*TERM_KEYS, "direction"), TERM_KEYS, "inner")
        .groupBy(*_VECTOR_KEYS)
        .agg(expr("sum(weight * value * direction) AS projection"))
    )
    term_contributions = (
        attach(vectors, projections, _VECTOR_KEYS, "inner")
        .groupBy(*TERM_KEYS)
        .agg(expr("sum(value * projection) AS spread"))
    )
    return (
        state.join(term_contributions, TERM_KEYS)
        .withColumn("product", expr("diagonal * direction + spread"))
        .drop("spread")
    )


def _solve_iteratively(
    terms: DataFrame, vectors: DataFrame, max_iterations: int
) -> DataFrame:
    """Solve using the conjugate gradient method with a Jacobi (diagonal) preconditioner."""

    def compute_error(state: DataFrame) -> float:
        squared_norm = state.agg(expr("sum(residual * residual / scale)")).first()[0]
        if not math.isfinite(squared_norm):
            raise ArithmeticError(_NOT_FINITE_MESSAGE)
        return squared_norm

    weighted_squares = vectors.groupBy(*TERM_KEYS).agg(
        expr("sum(weight * value * value) AS square")
    )
    state = terms.join(weighted_squares, TERM_KEYS).selectExpr(
        *TERM_KEYS,
        "diagonal",
        "diagonal + square AS scale",
        "0D AS coefficient",
        "target AS residual",
        "0D AS direction",
    )
    error = previous_error = initial_error = compute_error(state)
    iteration = 0
    while error > initial_error * _TOLERANCE**2:
        if (iteration := iteration + 1) > max_iterations:
            raise ArithmeticError(
                f"The regression did not converge within {max_iterations} passes"
            )
        direction = col("residual") / col("scale") + col("direction") * (
            error / previous_error
        )
        state = materialize(
            _with_matrix_vector_product(
                state.withColumn("direction", direction), vectors
            )
        )
        step_size = error / state.agg(expr("sum(direction * product)")).first()[0]
        state = state.withColumns(
            {
                "coefficient": col("coefficient") + col("direction") * step_size,
                "residual": col("residual") - col("product") * step_size,
            }
        )
        previous_error = error
        error = compute_error(state)
    return state.select(*TERM_KEYS, "coefficient")
