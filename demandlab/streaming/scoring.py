"""Score forecast requests as they arrive. Models are loaded once, when a job starts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from demandlab.columns import RECORD_KEY, REQUEST_ID, WINNER
from demandlab.models.store import load_forest, load_linear, load_transform
from demandlab.operators.missing import get_null_key_rows
from demandlab.runtime import run_concurrently
from demandlab.sources.schemas import REQUESTS_SCHEMA
from demandlab.sources.versioned import VersionedTable
from demandlab.streaming.batch_log import BatchLog, DeduplicationRule
from demandlab.streaming.runner import (
    StreamOptions,
    commit_batch,
    deduplicate_stream,
    read_stream,
    start,
)

REQUEST_METADATA_COLUMNS = (REQUEST_ID, "requested_at")


def with_winner_forecast(
    requests: DataFrame,
    transform_path: str,
    winner_path: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return each request's ``passthrough_cols``, its features and the winning model's yhat."""
    spark = requests.sparkSession
    transform, model = run_concurrently(
        spark,
        lambda: load_transform(spark, transform_path),
        lambda: load_linear(spark, winner_path, WINNER),
    )
    return model.predict(transform.apply(requests, passthrough_cols))


def get_forecast_log(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table that ``stream_forecasts`` appends to."""
    return VersionedTable(spark, f"{out_dir}/forecasts", grows=True)


def stream_forecasts(
    spark: SparkSession,
    requests_path: str,
    transform_path: str,
    winner_path: str,
    forest_path: str,
    out_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append the winning model's yhat and the random forest's prediction, once per request."""
    stream = read_stream(spark, requests_path, REQUESTS_SCHEMA, options)
    requests = deduplicate_stream(stream, [REQUEST_ID])
    features = with_winner_forecast(
        requests, transform_path, winner_path, REQUEST_METADATA_COLUMNS
    )
    scored = load_forest(spark, forest_path).predict(features)
    forecasts = scored.select(*REQUEST_METADATA_COLUMNS, "yhat", "prediction")
    append_batch = partial(commit_batch, get_forecast_log(spark, out_dir))
    return start(
        spark, forecasts.writeStream.foreachBatch(append_batch), out_dir, options
    )


def get_current_forecasts_log(spark: SparkSession, out_dir: str) -> BatchLog:
    """Return the batch log that ``stream_current_forecasts`` maintains."""
    table = VersionedTable(spark, f"{out_dir}/forecasts")
    return BatchLog(
        table, winners=DeduplicationRule(RECORD_KEY, ["requested_at", REQUEST_ID])
    )


def read_quarantined_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the distinct requests quarantined by ``stream_current_forecasts``."""
    return _quarantine(spark, out_dir).read_all().distinct()


def _quarantine(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_dir}/quarantine", grows=True)


def stream_current_forecasts(
    spark: SparkSession,
    requests_path: str,
    transform_path: str,
    winner_path: str,
    out_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the forecast of the latest request for each store, product and day.

    The stored table is the only state, and each batch appends only its latest row per key. Rows
    are ranked by request time, not arrival order, so late and redelivered rows are safe.
    """
    requests = read_stream(spark, requests_path, REQUESTS_SCHEMA, options)
    scored = with_winner_forecast(
        requests, transform_path, winner_path, list(REQUESTS_SCHEMA)
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        null_key_rows = get_null_key_rows(batch_df, RECORD_KEY)
        forecasts = batch_df.select(*RECORD_KEY, *REQUEST_METADATA_COLUMNS, "yhat")
        run_concurrently(
            spark,
            lambda: commit_batch(_quarantine(spark, out_dir), null_key_rows, batch_id),
            lambda: get_current_forecasts_log(spark, out_dir).append(
                forecasts, batch_id
            ),
        )

    writer = scored.select(*REQUESTS_SCHEMA, "yhat").writeStream.foreachBatch(upsert)
    return start(spark, writer, out_dir, options)
