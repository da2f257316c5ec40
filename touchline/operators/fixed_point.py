"""Solve ``x = base + W x`` over a graph, with the graph and the vector both distributed.

Plain fixed-point iteration needs about a hundred joins to converge. This is restarted GMRES augmented
with the previous step as an extra search direction (Baker, Jessup and Manteuffel, 2005). Each cycle
propagates the residual along the edges several times in one Spark job, then updates the solution with the
best linear combination of those vectors. Only their Gram matrix, about 10 x 10, is collected to the driver.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from touchline.frames import union_all
from touchline.functions import exprs
from touchline.operators.lookup import look_up
from touchline.storage.scratch import materialize

PROPAGATIONS_PER_CYCLE = 8
MAX_CYCLES = 500


class NotConvergedError(RuntimeError):
    """The solver did not reach the tolerance, most likely because ``W`` is not a contraction."""


def solve(nodes: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    """Solve for the ``value`` of each ``node``, with no absolute residual above ``tolerance``.

    ``nodes`` has columns ``node`` and ``base``. ``edges`` has ``source``, ``target`` and ``weight``; each edge
    adds ``weight * x[source]`` to ``x[target]``. The spectral radius of the weight matrix must be below 1.
    """
    # A zero-weight self-loop on each node preserves its existing columns through the next aggregation.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS weight", "true AS is_loop"
    )
    edges = materialize(
        union_all(
            [
                edges.selectExpr("source", "target", "weight", "false AS is_loop"),
                self_loops,
            ]
        )
    )
    state = nodes.selectExpr(
        "node",
        "0D AS value",
        "DOUBLE(base) AS push_0",
        "0D AS step",
        "0D AS step_effect",
    )
    for _ in range(MAX_CYCLES):
        if state.where(f"abs(push_0) > {tolerance}D").isEmpty():
            return state.select("node", "value")
        for hop in range(PROPAGATIONS_PER_CYCLE):
            state = _propagate(state, edges, hop)
        state = _update_solution(materialize(state))
    raise NotConvergedError(
        f"The residual is still above {tolerance} after {MAX_CYCLES} cycles"
    )


def _propagate(state: DataFrame, edges: DataFrame, hop: int) -> DataFrame:
    """Add the column ``push_<hop + 1> = W push_<hop>``, where ``push_0`` is the residual."""
    passthrough_cols = [
        "value",
        "step",
        "step_effect",
        *(f"push_{i}" for i in range(hop + 1)),
    ]
    agg_exprs = [
        *(f"max(IF(is_loop, {name}, NULL)) AS {name}" for name in passthrough_cols),
        f"sum(weight * push_{hop}) AS push_{hop + 1}",
    ]
    messages = look_up(
        edges, state.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    return messages.groupBy(*exprs("target AS node")).agg(*exprs(*agg_exprs))


def _update_solution(state: DataFrame) -> DataFrame:
    """Update the solution with the linear combination of search directions that minimizes the residual."""
    directions = [*(f"push_{hop}" for hop in range(PROPAGATIONS_PER_CYCLE)), "step"]
    residual_deltas = [
        *(f"(push_{hop} - push_{hop + 1})" for hop in range(PROPAGATIONS_PER_CYCLE)),
        "step_effect",
    ]
    coeffs = _solve_least_squares(_dot_products(state, [*residual_deltas, "push_0"]))

    def combine(columns: list[str]) -> str:
        return " + ".join(
            f"{coeff:.17e}D * {column}" for coeff, column in zip(coeffs, columns)
        )

    steps = state.selectExpr(
        "node",
        "value",
        "push_0",
        f"{combine(directions)} AS step",
        f"{combine(residual_deltas)} AS step_effect",
    )
    return steps.selectExpr(
        "node",
        "value + step AS value",
        "push_0 - step_effect AS push_0",
        "step",
        "step_effect",
    )


def _dot_products(rows: DataFrame, vectors: list[str]) -> np.ndarray:
    pairs = list(combinations_with_replacement(range(len(vectors)), 2))
    (totals,) = rows.selectExpr(
        f"array({', '.join(f'sum({vectors[i]} * {vectors[j]})' for i, j in pairs)})"
    ).first()
    products = np.zeros((len(vectors), len(vectors)))
    for (i, j), total in zip(pairs, totals):
        products[i, j] = products[j, i] = total
    return products


def _solve_least_squares(products: np.ndarray) -> np.ndarray:
    """Return the least-squares coefficients that approximate the last vector from the others, given their dot products.

    If the residual barely improves, as can happen on a highly asymmetric graph, fall back to plain
    fixed-point iteration for this cycle, which always converges.
    """
    gram = products[:-1, :-1]
    rhs = products[:-1, -1]
    residual_norm_sq = products[-1, -1]
    norms = np.sqrt(np.diag(gram))
    norms[norms == 0] = 1
    coeffs = (
        np.linalg.lstsq(gram / np.outer(norms, norms), rhs / norms, rcond=1e-14)[0]
        / norms
    )
    if coeffs @ rhs < 0.01 * residual_norm_sq:
        return np.array([1.0] * PROPAGATIONS_PER_CYCLE + [0.0])
    return coeffs
