"""Streaming jobs that monitor incoming records, requests and predictions."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from demandlab.columns import REQUEST_ID
from demandlab.functions.dates import utc_day
from demandlab.models.store import load_transform
from demandlab.operators.duplicates import duplicate_sets
from demandlab.operators.evaluation import (
    filter_valid_predictions,
    compute_grouped_metrics,
)
from demandlab.operators.monitoring import compute_daily_quality
from demandlab.sources.schemas import (
    HISTORY_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    REQUESTS_SCHEMA,
)
from demandlab.sources.versioned import VersionedTable
from demandlab.streaming.batch_log import BatchLog, DeduplicationRule
from demandlab.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    read_stream,
    snapshot_sink,
    start,
)


def get_duplicates_log(spark: SparkSession, out_dir: str) -> BatchLog:
    """Return the batch log that ``stream_duplicates`` maintains."""
    table = VersionedTable(spark, f"{out_dir}/duplicates")
    return BatchLog(table, winners=DeduplicationRule(["record"], ["n_rows"]))


def stream_duplicates(
    spark: SparkSession,
    history_path: str,
    out_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Track duplicate records, regardless of how far apart they arrive.

    The state holds one entry per distinct record; a batch writes only the groups it updated.
    """
    duplicates = duplicate_sets(
        read_stream(spark, history_path, HISTORY_SCHEMA, options)
    )
    writer = duplicates.writeStream.foreachBatch(
        get_duplicates_log(spark, out_dir).append
    )
    return start(spark, writer.outputMode("update"), out_dir, options)


def get_daily_metrics_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the snapshot table written by ``stream_daily_quality`` or ``stream_daily_metrics``."""
    return VersionedTable(spark, f"{out_dir}/daily")


def stream_daily_quality(
    spark: SparkSession,
    requests_path: str,
    transform_path: str,
    out_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Count the requests per day that need imputation or have unseen categorical levels."""
    transform = load_transform(spark, transform_path)
    stream = read_stream(spark, requests_path, REQUESTS_SCHEMA, options)
    requests = deduplicate_stream(stream, [REQUEST_ID])
    counts = compute_daily_quality(
        requests, [item.name for item in transform.numeric], transform.encoder
    )
    return start(
        spark,
        snapshot_sink(counts, get_daily_metrics_table(spark, out_dir)),
        out_dir,
        options,
    )


def stream_daily_metrics(
    spark: SparkSession,
    log_path: str,
    out_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Track each model's daily error metrics and verdict; late rows count on their event date."""
    stream = filter_valid_predictions(
        read_stream(spark, log_path, PREDICTION_LOG_SCHEMA, options)
    )
    deduplicated = deduplicate_stream(
        stream.drop("store_id", "product_id"), ["prediction_id"]
    )
    predictions = deduplicated.withColumn("logged_day", expr(utc_day("logged_at")))
    metrics = compute_grouped_metrics(predictions, "model_name", "logged_day")
    return start(
        spark,
        snapshot_sink(metrics, get_daily_metrics_table(spark, out_dir)),
        out_dir,
        options,
    )
