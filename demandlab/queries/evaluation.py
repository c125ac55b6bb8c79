"""Queries that evaluate models on the test set, the prediction log and production requests."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.columns import FOREST_LABEL, LINEAR_LABEL, REQUEST_ID, ROW_ID, TARGET
from demandlab.models.comparison import duel, name_winner
from demandlab.operators.evaluation import (
    compare_forecasts,
    compare_model_pair,
    get_latest_actuals,
    deduplicate_prediction_log,
    filter_valid_predictions,
    compute_grouped_metrics,
    compute_residual_histogram,
    compute_residual_quantiles,
    round_metrics,
    compute_scatter_grid,
    unpivot_forecasts,
    summarise_predictions,
)
from demandlab.plans.evaluation import (
    FORECAST_COLUMNS,
    evaluate_models,
    predict_test_rows,
)
from demandlab.plans.scoring import ProductionModels
from demandlab.runtime import new_scratch_path
from demandlab.sources.tables import load, table_paths


def _get_test_input_paths(data_dir: str) -> list[str]:
    return table_paths(data_dir, "features_test", "saved_linear", "saved_forest")


def evaluate_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both saved models and return their test metrics, best-model flags and verdicts."""
    return evaluate_models(
        spark, *_get_test_input_paths(data_dir), new_scratch_path(spark, "evaluation")
    )


def model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best saved model and report its test r2, rmse and reliability verdict."""
    predictions = predict_test_rows(spark, *_get_test_input_paths(data_dir))
    return name_winner(round_metrics(duel(predictions, FORECAST_COLUMNS)))


def saved_model_test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's prediction and residual for the saved linear and forest models."""
    predictions = predict_test_rows(spark, *_get_test_input_paths(data_dir))
    return unpivot_forecasts(
        predictions, FORECAST_COLUMNS, [ROW_ID, TARGET]
    ).selectExpr(
        ROW_ID,
        "model_name",
        TARGET,
        "predicted AS prediction",
        f"{TARGET} - predicted AS residual",
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the range and mean of predicted and actual values for each logged model."""
    return summarise_predictions(
        deduplicate_prediction_log(load(spark, data_dir, "prediction_log"))
    )


def _load_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_predictions(load(spark, data_dir, "prediction_log"))


def _load_store_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_prediction_log(
        _load_valid_predictions(spark, data_dir).where("store_id IS NOT NULL"),
        "store_id",
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five regression metrics for each logged model, rounded to four decimals."""
    metrics = compute_grouped_metrics(
        deduplicate_prediction_log(_load_valid_predictions(spark, data_dir)),
        "model_name",
    )
    return round_metrics(metrics).drop("verdict")


def residual_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each logged model's residuals."""
    predictions = _load_valid_predictions(spark, data_dir)
    return compute_residual_histogram(
        deduplicate_prediction_log(predictions), range_rows=predictions
    )


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each logged model's actual vs. predicted values on a 50 by 50 grid."""
    predictions = _load_valid_predictions(spark, data_dir)
    return compute_scatter_grid(
        deduplicate_prediction_log(predictions), range_rows=predictions
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles of each logged model's residuals."""
    return compute_residual_quantiles(
        deduplicate_prediction_log(_load_valid_predictions(spark, data_dir))
    )


def store_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's quality verdict per store, to show where it is reliable."""
    metrics = compute_grouped_metrics(
        _load_store_predictions(spark, data_dir), "store_id", "model_name"
    )
    return metrics.select("store_id", "model_name", "n_rows", "r2", "nrmse", "verdict")


def store_model_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the linear model or the random forest performs better for each store."""
    predictions = _load_store_predictions(spark, data_dir)
    return compare_model_pair(
        predictions, "store_id", LINEAR_LABEL, FOREST_LABEL
    ).withColumnsRenamed({"r2_holder": "r2_linear", "r2_challenger": "r2_forest"})


def production_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three saved models' error metrics on requests with reported actuals."""
    models = ProductionModels.load(
        spark, *table_paths(data_dir, "saved_transform", "saved_linear", "saved_forest")
    )
    requests = load(spark, data_dir, "scoring_requests").select(
        REQUEST_ID, *models.transform.inputs
    )
    actuals = get_latest_actuals(load(spark, data_dir, "demand_reports"))
    labelled_requests = requests.distinct().join(actuals, REQUEST_ID)
    scored = models.forecast(models.transform.apply(labelled_requests, ["actual"]))
    metrics = compare_forecasts(
        scored, {name: f"yhat_{name}" for name in models.models}, "actual"
    )
    return metrics.select("model_name", "n_rows", "r2", "rmse", "mae", "mape_pct")
