"""Drift and data quality checks that compare incoming requests with the training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandlab.columns import REQUEST_ID
from demandlab.functions.dates import utc_day
from demandlab.functions.sql import (
    any_of,
    array,
    literal,
    to_named_columns,
    quote,
    struct,
)
from demandlab.operators.encoding import CategoricalEncoder
from demandlab.operators.missing import finite_double_exprs
from demandlab.operators.outliers import distributions, is_outlier
from demandlab.operators.profiling import build_summary_rows


def compute_input_drift(
    history: DataFrame, requests: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute per-column drift of ``requests`` against ``history``, scanning each once.

    shift is the change in the mean, in historical standard deviations. Outliers and
    out-of-range values are counted against the historical outlier fences and min/max.
    """
    baselines = {
        row.column_name: row for row in distributions(history, columns).collect()
    }

    def build_drift_exprs(name: str, value_expr: str) -> dict[str, str]:
        baseline = baselines[name]
        baseline_mean = f"double({literal(baseline.mean_value)})"
        is_out_of_range = f"{value_expr} NOT BETWEEN {literal(baseline.min_value)} AND {literal(baseline.max_value)}"
        return {
            "column_name": literal(name),
            "n_requests": f"count({value_expr})",
            "n_missing": f"count(*) - count({value_expr})",
            "history_mean": baseline_mean,
            "request_mean": f"avg({value_expr})",
            "shift": f"try_divide(avg({value_expr}) - {baseline_mean}, {literal(baseline.std_value)})",
            "n_outliers": count_if_has_baseline(
                is_outlier(value_expr, baseline), baseline.n_values
            ),
            "n_out_of_range": count_if_has_baseline(is_out_of_range, baseline.n_values),
        }

    def count_if_has_baseline(condition: str, n_history_values: int) -> str:
        return f"count_if({condition})" if n_history_values else "bigint(NULL)"

    numeric_exprs = finite_double_exprs(requests, columns)
    return build_summary_rows(
        requests,
        (build_drift_exprs(name, expr) for name, expr in numeric_exprs.items()),
    )


def find_unseen_levels(requests: DataFrame, encoder: CategoricalEncoder) -> DataFrame:
    """Report unseen categorical levels with request counts, store counts and first-seen times.

    The encoder maps these levels to all zeros. ``requests`` may contain redelivered
    duplicates. Only rows with an unseen level are shuffled.
    """
    level_structs = array(
        struct(
            {
                "column_name": literal(name),
                "level": f"string({quote(name)})",
                "is_unseen": encoder.is_unseen(name),
            }
        )
        for name in encoder.levels
    )
    aggregates = to_named_columns(
        n_requests=f"count(DISTINCT {REQUEST_ID})",
        n_stores="count(DISTINCT store_id)",
        first_requested_at="min(requested_at)",
    )
    return (
        requests.selectExpr(
            REQUEST_ID, "store_id", "requested_at", f"inline({level_structs})"
        )
        .where("is_unseen")
        .groupBy("column_name", "level")
        .agg(*aggregates)
    )


def compute_daily_quality(
    requests: DataFrame, numeric_cols: Sequence[str], encoder: CategoricalEncoder
) -> DataFrame:
    """Count requests per UTC day that need imputation, have unseen levels, or have neither issue."""
    flags = to_named_columns(
        request_day=utc_day("requested_at"),
        imputed=any_of(
            f"{expr} IS NULL"
            for expr in finite_double_exprs(requests, numeric_cols).values()
        ),
        unseen=any_of(map(encoder.is_unseen, encoder.levels)),
    )
    counts = to_named_columns(
        n_requests="count(*)",
        n_imputed="count_if(imputed)",
        n_unseen="count_if(unseen)",
        n_sound="count_if(NOT imputed AND NOT unseen)",
    )
    return requests.select(*flags).groupBy("request_day").agg(*counts)
