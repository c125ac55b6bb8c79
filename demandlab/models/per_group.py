"""Fit a separate least-squares model for each group of rows, such as each store.

The first scan computes each group's means, and the second sums the centred cross-products.
Tasks then solve one small linear system per group. A third scan sums the squared residuals,
because deriving them from the cross-products suffers catastrophic cancellation for a close fit.
All three scans use map-side aggregation before the shuffle, so group size doesn't matter.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from demandlab.functions.numbers import is_finite
from demandlab.functions.sql import to_select_exprs, array, to_named_columns, quote
from demandlab.models.linear import intercepts, least_squares_weights
from demandlab.operators.joins import lookup_join, checkpoint_and_measure
from demandlab.operators.moments import Moments


def fit_per_group(
    df: DataFrame, key: str, features: Sequence[str], target: str, min_rows: int
) -> DataFrame:
    """Fit one model per non-null ``key``, using only rows with finite features and target.

    Returns the key, n_rows, intercept, one coef_ column per feature, r2 and rmse. For groups
    with fewer than ``min_rows`` valid rows, all columns except the key and n_rows are null.
    """
    values_df = _select_finite_values(df.dropna(subset=[key]), key, [*features, target])
    solve_udf = arrow_udf(_solve_groups, "array<double>")
    eligible_row_count = expr(f"IF(n_rows >= {min_rows}, n_rows, 0)")
    terms = ["intercept", *(f"coef_{name}" for name in features)]
    solved_df = _group_moments(values_df, key).withColumn(
        "fit", solve_udf(eligible_row_count, "mean", "products")
    )
    term_exprs = {name: f"fit[{i}]" for i, name in enumerate(terms)}
    models = checkpoint_and_measure(
        solved_df.select(
            key,
            "n_rows",
            *to_named_columns(**term_exprs, total="element_at(products, -1)"),
        )
    )

    weighted_sum_expr = " + ".join(
        f"{quote(name)} * x{i}" for i, name in enumerate(terms[1:])
    )
    sse_expr = f"sum(pow(x{len(features)} - intercept - ({weighted_sum_expr}), 2))"
    metrics = to_named_columns(
        r2=f"IF({sse_expr} >= 0 AND max(total) = 0, 1D, 1 - try_divide({sse_expr}, max(total)))",
        rmse=f"sqrt(try_divide({sse_expr}, n_rows))",
    )
    return (
        lookup_join(values_df, models, [key])
        .groupBy(key, "n_rows", *map(quote, terms))
        .agg(*metrics)
    )


def _select_finite_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Select the key and ``columns`` as x0, x1, ...; null a row's values unless all are finite."""
    all_finite_expr = " AND ".join(is_finite(quote(name)) for name in columns)
    value_exprs = {
        f"x{i}": f"IF(_usable, double({quote(name)}), NULL)"
        for i, name in enumerate(columns)
    }
    return df.withColumn("_usable", expr(all_finite_expr)).select(
        key, *to_named_columns(**value_exprs)
    )


def _group_moments(df: DataFrame, key: str) -> DataFrame:
    """Compute each group's n_rows, column means and the upper triangle of its scatter matrix."""
    value_cols = df.columns[1:]
    # Use a constant column's value as its mean so that its deviations are exactly zero.
    mean_exprs = {
        f"mean_{x}": f"IF(min({x}) = max({x}), min({x}), avg({x}))" for x in value_cols
    }
    centred_df = lookup_join(
        df,
        checkpoint_and_measure(df.groupBy(key).agg(*to_named_columns(**mean_exprs))),
        [key],
    ).selectExpr(
        quote(key),
        *mean_exprs,
        *to_select_exprs({x: f"{x} - mean_{x}" for x in value_cols}),
    )
    return centred_df.groupBy(key).agg(
        *to_named_columns(
            n_rows="count(x0)",
            mean=array(f"max({mean_col})" for mean_col in mean_exprs),
            products=array(
                f"sum({x} * {y})"
                for x, y in combinations_with_replacement(value_cols, 2)
            ),
        )
    )


def _solve_groups(counts: pa.Array, means: pa.Array, products: pa.Array) -> pa.Array:
    columns = (column.to_pylist() for column in (counts, means, products))
    return pa.array(map(_solve, *columns), pa.list_(pa.float64()))


def _solve(n: int, mean: list[float], triangle: list[float]) -> list[float] | None:
    if not n:
        return None
    upper_indices = np.triu_indices(len(mean))
    scatter = np.empty((len(mean), len(mean)))
    scatter[upper_indices] = scatter.T[upper_indices] = triangle
    moments = Moments(n, np.array(mean), scatter, np.zeros(len(mean), bool))
    weights = least_squares_weights(moments)
    return [intercepts(moments, weights), *weights]
