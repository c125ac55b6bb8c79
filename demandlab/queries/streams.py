"""Queries that run a streaming job over a whole table and return its final result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from demandlab.runtime import new_scratch_path
from demandlab.sources.tables import table_paths
from demandlab.streaming import ingest, learning, matching, monitoring, scoring

_ARTIFACT_TABLES = ("saved_transform", "saved_linear")


def _run_streaming_job(
    spark: SparkSession, job: Callable[..., StreamingQuery], data_dir: str, *tables: str
) -> str:
    """Run the job until all input is processed and return its output directory."""
    out_dir = new_scratch_path(spark, job.__name__)
    job(spark, *table_paths(data_dir, *tables), out_dir).awaitTermination()
    return out_dir


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines streamed in any order and return per-file totals."""
    out_dir = _run_streaming_job(
        spark, ingest.stream_csv_lines, data_dir, "inventory_lines"
    )
    return ingest.CsvIngestTables(spark, out_dir).file_totals()


def stream_clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export as a stream and return the cleaned records."""
    out_dir = _run_streaming_job(
        spark, ingest.stream_cleaning, data_dir, "inventory_raw"
    )
    return ingest.read_cleaned_records(spark, out_dir)


def stream_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last row IDs and size of each streamed history duplicate group."""
    out_dir = _run_streaming_job(
        spark, monitoring.stream_duplicates, data_dir, "demand_history"
    )
    duplicate_groups = monitoring.get_duplicates_log(spark, out_dir).read()
    return duplicate_groups.select("first_row_id", "last_row_id", "n_rows")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed request with the best linear model and the forest."""
    tables = ("scoring_requests", *_ARTIFACT_TABLES, "saved_forest")
    out_dir = _run_streaming_job(spark, scoring.stream_forecasts, data_dir, *tables)
    return scoring.get_forecast_log(spark, out_dir).read_all()


def stream_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast for the latest streamed request per store, product and day."""
    out_dir = _run_streaming_job(
        spark,
        scoring.stream_current_forecasts,
        data_dir,
        "scoring_requests",
        *_ARTIFACT_TABLES
    )
    return scoring.get_current_forecasts_log(spark, out_dir).read()


def stream_request_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed requests per day that needed imputation or contained unseen levels."""
    tables = ("scoring_requests", "saved_transform")
    out_dir = _run_streaming_job(
        spark, monitoring.stream_daily_quality, data_dir, *tables
    )
    return monitoring.get_daily_metrics_table(spark, out_dir).read_latest()


def stream_daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily error metrics and verdict from the streamed prediction log."""
    out_dir = _run_streaming_job(
        spark, monitoring.stream_daily_metrics, data_dir, "prediction_log"
    )
    metrics = monitoring.get_daily_metrics_table(spark, out_dir).read_latest()
    return metrics.select(
        "model_name", "logged_day", "n_rows", "r2", "rmse", "mae", "nrmse", "verdict"
    )


def stream_forecast_report_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed reports to requests from the preceding two weeks and compute residuals."""
    tables = ("scoring_requests", "demand_reports", *_ARTIFACT_TABLES)
    out_dir = _run_streaming_job(
        spark, matching.stream_report_matches, data_dir, *tables
    )
    return matching.ReportMatchTables(spark, out_dir).read()


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation and scaling statistics incrementally from the streamed history."""
    out_dir = _run_streaming_job(
        spark, learning.stream_statistics, data_dir, "demand_history"
    )
    return learning.get_statistics_table(spark, out_dir).read_latest()


def stream_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the linear model on streamed training rows and return its final coefficients."""
    out_dir = _run_streaming_job(
        spark, learning.stream_refit, data_dir, "features_train"
    )
    model = learning.get_model_table(spark, out_dir).read_latest()
    return model.selectExpr("feature", "weight AS coef", "n_rows")
