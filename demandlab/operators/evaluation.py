"""Evaluate forecasts against actual target values."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from demandlab.columns import REQUEST_ID, TARGET
from demandlab.functions.metrics import error_metrics, verdict
from demandlab.functions.numbers import (
    bin_number,
    finite_or_null,
    is_finite,
    round_half_even,
)
from demandlab.functions.sql import (
    to_select_exprs,
    array,
    literal,
    to_named_columns,
    literal_at,
    struct,
)
from demandlab.operators.histograms import histogram, value_ranges
from demandlab.operators.joins import lookup_join
from demandlab.operators.profiling import build_summary_rows
from demandlab.operators.sketches import estimate_quantiles

METRICS = ("r2", "rmse", "nrmse", "mae", "mape_pct")
REPORTED_DECIMALS = 4
CHART_BINS = 50
RESIDUAL_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_RESIDUAL_EXPR = "(actual - predicted)"
_MODEL_KEYS = ["model_name"]


def filter_labelled(features: DataFrame) -> DataFrame:
    """Keep rows with a finite target, the only ones usable for training or testing."""
    return features.where(is_finite(TARGET))


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows where both ``actual`` and ``predicted`` are finite."""
    return predictions.where(f"{is_finite('actual')} AND {is_finite('predicted')}")


def deduplicate_prediction_log(log_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop redelivered duplicates from the prediction log, shuffling only the required columns."""
    return log_df.select(
        "prediction_id", "model_name", "actual", "predicted", *extra_cols
    ).distinct()


def summarise_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the count, range and mean of finite actuals and predictions for each model."""
    aggregates = {"n_rows": "count(*)"}
    for column in ("actual", "predicted"):
        value_expr = finite_or_null(column)
        aggregates[f"n_{column}"] = f"count({value_expr})"
        aggregates[f"{column}_min"] = f"min({value_expr})"
        aggregates[f"{column}_max"] = f"max({value_expr})"
        aggregates[f"{column}_mean"] = f"avg({value_expr})"
    aggregates["n_negative"] = f"count_if({finite_or_null('predicted')} < 0)"
    return predictions.groupBy(*_MODEL_KEYS).agg(*to_named_columns(**aggregates))


def compute_grouped_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute error metrics and a verdict per group of valid predictions. Supports streaming."""
    metrics = predictions.groupBy(*keys).agg(
        *to_named_columns(**error_metrics("actual", "predicted"))
    )
    return metrics.selectExpr("*", f"{verdict()} AS verdict")


def compare_forecasts(
    df: DataFrame,
    forecasts: Mapping[str, str],
    actual: str = TARGET,
    r2_min_rows: int = 2,
) -> DataFrame:
    """Compute error metrics and verdicts for several forecasts on the same rows in one scan.

    ``forecasts`` maps each model_name to its expression. Rows without a finite ``actual``
    are excluded. Returns one row per model in the given order, even if no input rows remain.
    """
    model_by_alias = {f"forecast_{index}": name for index, name in enumerate(forecasts)}
    scored_df = df.where(is_finite(actual)).selectExpr(
        f"{actual} AS actual",
        *to_select_exprs(
            {alias: forecasts[name] for alias, name in model_by_alias.items()}
        ),
    )
    row_exprs = (
        {"model_name": literal(name), **error_metrics("actual", alias, r2_min_rows)}
        for alias, name in model_by_alias.items()
    )
    return build_summary_rows(scored_df, row_exprs).selectExpr(
        "*", f"{verdict()} AS verdict"
    )


def compute_split_metrics(
    splits: Mapping[str, DataFrame], forecast_expr: str
) -> DataFrame:
    """Compute a forecast's r2, rmse and mae for each split, keyed by split_name."""
    split_metrics = (
        compare_forecasts(df, {name: forecast_expr}) for name, df in splits.items()
    )
    return reduce(DataFrame.union, split_metrics).selectExpr(
        "model_name AS split_name", "n_rows", "r2", "rmse", "mae"
    )


def round_metrics(metrics: DataFrame) -> DataFrame:
    """Round metrics for reporting. Verdicts remain based on the unrounded values."""
    return metrics.withColumns(
        {name: expr(round_half_even(name, REPORTED_DECIMALS)) for name in METRICS}
    )


def unpivot_forecasts(
    df: DataFrame, forecasts: Mapping[str, str], keep_exprs: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and model, with ``keep_exprs``, model_name and predicted."""
    forecast_structs = array(
        struct({"model_name": literal(name), "predicted": forecast_expr})
        for name, forecast_expr in forecasts.items()
    )
    return df.selectExpr(*keep_exprs, f"inline({forecast_structs})")


def compare_model_pair(
    predictions: DataFrame, key: str, champion: str, challenger: str
) -> DataFrame:
    """Compare two models per group on r2, rmse and mae. The winner is chosen by r2.

    Each model is evaluated on its own rows, and groups need at least two rows per model.
    Ties go to ``champion``, whose r2 is reported as r2_holder.
    """

    def metrics_expr(model: str) -> str:
        model_actual = f"IF(model_name = {literal(model)}, actual, NULL)"
        return struct(error_metrics(model_actual, "predicted"))

    def best_model_expr(metric: str, operator: str) -> str:
        challenger_wins = f"challenger.{metric} {operator} holder.{metric}"
        return f"IF({challenger_wins}, {literal(challenger)}, {literal(champion)})"

    result_cols = to_named_columns(
        r2_holder="holder.r2",
        r2_challenger="challenger.r2",
        winner=best_model_expr("r2", ">"),
        best_rmse=best_model_expr("rmse", "<"),
        best_mae=best_model_expr("mae", "<"),
    )
    return (
        predictions.where(f"model_name IN ({literal(champion)}, {literal(challenger)})")
        .groupBy(key)
        .agg(
            *to_named_columns(
                holder=metrics_expr(champion), challenger=metrics_expr(challenger)
            )
        )
        .where("holder.n_rows >= 2 AND challenger.n_rows >= 2")
        .select(key, *result_cols)
    )


def compute_residual_histogram(
    predictions: DataFrame, bins: int = CHART_BINS, range_rows: DataFrame | None = None
) -> DataFrame:
    """Compute a histogram of residuals (actual minus predicted) for each model.

    ``range_rows`` optionally supplies the bin range from a cheaper DataFrame with the same
    minimum and maximum, such as the prediction log before deduplication.
    """
    ranges = value_ranges(
        predictions if range_rows is None else range_rows, _MODEL_KEYS, _RESIDUAL_EXPR
    )
    return histogram(predictions, _MODEL_KEYS, _RESIDUAL_EXPR, ranges, bins)


def compute_scatter_grid(
    predictions: DataFrame, bins: int = CHART_BINS, range_rows: DataFrame | None = None
) -> DataFrame:
    """Compute a 2D histogram of actual vs. predicted for each model, omitting empty cells.

    Both axes span the model's actuals, so perfect forecasts lie on the diagonal.
    See ``compute_residual_histogram`` for ``range_rows``.
    """
    ranges = value_ranges(
        predictions if range_rows is None else range_rows, _MODEL_KEYS, "actual"
    )
    bin_cols = to_named_columns(
        actual_bin=bin_number("actual", "range_lo", "range_hi", bins),
        predicted_bin=bin_number("predicted", "range_lo", "range_hi", bins),
    )
    return (
        lookup_join(predictions, ranges, _MODEL_KEYS)
        .groupBy(*_MODEL_KEYS, *bin_cols)
        .agg(
            *to_named_columns(
                n_rows="count(*)", range_lo="max(range_lo)", range_hi="max(range_hi)"
            )
        )
    )


def compute_residual_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = RESIDUAL_PERCENTILES
) -> DataFrame:
    """Estimate each model's residual percentiles using a quantile sketch."""
    residuals = predictions.selectExpr(*_MODEL_KEYS, f"{_RESIDUAL_EXPR} AS residual")
    quantiles = estimate_quantiles(
        residuals, ["residual"], [p / 100 for p in percentiles], _MODEL_KEYS
    )
    pct_expr = f"int({literal_at(percentiles, 'place')})"
    return quantiles.selectExpr(
        "*", "posexplode(residual.quantiles) AS (place, found)"
    ).select(
        *_MODEL_KEYS,
        *to_named_columns(pct=pct_expr, n_rows="residual.n_values", residual="found"),
    )


def get_latest_actuals(reports: DataFrame) -> DataFrame:
    """Return the latest finite actual for each request, breaking ties by the largest value."""
    return (
        reports.where(is_finite("actual"))
        .groupBy(REQUEST_ID)
        .agg(*to_named_columns(actual="max(struct(reported_at, actual)).actual"))
    )
