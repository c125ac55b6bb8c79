"""Match streaming forecasts with the actuals that are reported later.

Either side may arrive first and arbitrarily late. A stream-stream join would have to keep
both sides in state indefinitely, with all reports for a request skewed onto one task. Instead,
both sides are appended to tables, and each micro-batch joins only its new rows against the
days of the other side that fall within the match window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from demandlab.columns import REQUEST_ID
from demandlab.functions.dates import SECONDS_PER_DAY
from demandlab.functions.numbers import is_finite
from demandlab.functions.sql import literal, to_named_columns
from demandlab.operators.joins import join_stored_tables
from demandlab.runtime import run_concurrently
from demandlab.sources.schemas import REPORTS_SCHEMA, REQUESTS_SCHEMA
from demandlab.sources.versioned import VersionedTable
from demandlab.streaming.batch_log import BatchLog
from demandlab.streaming.runner import (
    StreamOptions,
    cached_batch_sink,
    commit_batch,
    deduplicate_stream,
    read_stream,
    start,
)
from demandlab.streaming.scoring import REQUEST_METADATA_COLUMNS, with_winner_forecast

WINDOW_DAYS = 14

_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


class ReportMatchTables:
    """The ``forecasts``, ``reports`` and ``matches`` tables behind the incremental join.

    The first two store their event times in ``asked`` and ``told``, as epoch microseconds.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, window_days: int = WINDOW_DAYS
    ):
        def create_daily_log(name: str, time_col: str) -> BatchLog:
            day_expr = f"({time_col} - pmod({time_col}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}"
            return BatchLog(VersionedTable(spark, f"{out_dir}/{name}"), day_expr)

        self._forecasts = create_daily_log("forecasts", "asked")
        self._reports = create_daily_log("reports", "told")
        self._matches = VersionedTable(spark, f"{out_dir}/matches", grows=True)
        self._window_days = window_days

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of forecasts and reports, and append the resulting new matches."""
        forecasts = self._forecasts
        reports = self._reports
        new_forecasts = batch_df.where("actual IS NULL").selectExpr(
            REQUEST_ID, "unix_micros(time) AS asked", "yhat"
        )
        new_reports = batch_df.where("actual IS NOT NULL").selectExpr(
            REQUEST_ID, "unix_micros(time) AS told", "actual"
        )
        delays = range(self._window_days + 1)
        forecast_days = {
            day - delay for day in reports.slots_of(new_reports) for delay in delays
        }
        run_concurrently(
            batch_df.sparkSession,
            lambda: forecasts.append(new_forecasts, batch_id),
            lambda: reports.append(new_reports, batch_id),
        )

        matches = self._join(new_reports, forecasts.within(forecast_days, batch_id))
        if batch_id:
            report_days = {
                day + delay
                for day in forecasts.slots_of(new_forecasts)
                for delay in delays
            }
            early_reports = reports.within(report_days, batch_id - 1)
            matches = matches.union(self._join(early_reports, new_forecasts))
        commit_batch(self._matches, matches, batch_id)

    def _join(self, reports: DataFrame, forecasts: DataFrame) -> DataFrame:
        columns = to_named_columns(
            reported_at="timestamp_micros(told)",
            actual="actual",
            requested_at="timestamp_micros(asked)",
            yhat="yhat",
            residual="actual - yhat",
        )
        return (
            join_stored_tables(reports, forecasts, [REQUEST_ID])
            .where(
                f"told BETWEEN asked AND asked + {literal(self._window_days * _MICROS_PER_DAY)}"
            )
            .select(REQUEST_ID, *columns)
        )

    def read(self) -> DataFrame:
        """Return all matches so far, with their residuals."""
        return self._matches.read_all()


def stream_report_matches(
    spark: SparkSession,
    requests_path: str,
    reports_path: str,
    transform_path: str,
    winner_path: str,
    out_dir: str,
    options: StreamOptions = StreamOptions(),
    window_days: int = WINDOW_DAYS,
) -> StreamingQuery:
    """Match each forecast with the finite actuals reported in the following ``window_days``."""
    requests = read_stream(spark, requests_path, REQUESTS_SCHEMA, options)
    reports = read_stream(spark, reports_path, REPORTS_SCHEMA, options).where(
        is_finite("actual")
    )
    forecasts = with_winner_forecast(
        requests, transform_path, winner_path, REQUEST_METADATA_COLUMNS
    )
    events = forecasts.selectExpr(
        REQUEST_ID, "requested_at AS time", "yhat"
    ).unionByName(
        reports.selectExpr(REQUEST_ID, "reported_at AS time", "actual + 0D AS actual"),
        allowMissingColumns=True,
    )
    deduplicated = deduplicate_stream(events, [REQUEST_ID, "time", "actual"])
    tables = ReportMatchTables(spark, out_dir, window_days)
    return start(spark, cached_batch_sink(deduplicated, tables.add), out_dir, options)
