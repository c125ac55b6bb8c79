"""Shared streaming utilities: sources, deduplication, micro-batch sinks and query startup."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from demandlab.runtime import preferred_settings
from demandlab.sources import files
from demandlab.sources.schemas import ColumnTypes, to_ddl
from demandlab.sources.versioned import VersionedTable


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size settings for a streaming job.

    If ``every`` is set, such as "1 minute", the job keeps running at that trigger interval.
    Otherwise it processes all available data and stops.
    """

    every: str | None = None
    max_files_per_batch: int = 1000


def read_stream(
    spark: SparkSession, path: str, schema: ColumnTypes, options: StreamOptions
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with an explicit schema."""
    files.require_path(spark, path)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so convert a single file to a glob.
        directory, separator, file_name = files.escape_glob(path).rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(to_ddl(schema))
    return reader.option("maxFilesPerTrigger", options.max_files_per_batch).parquet(
        path
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``. There is no watermark, so every key stays in state.

    Spark's streaming deduplication sends all duplicates of a row to one task. Deduplicating
    each Arrow batch first keeps heavily duplicated keys from skewing the shuffle.
    """
    locally_deduplicated = stream.mapInArrow(
        partial(_deduplicate_arrow_batches, list(keys)), stream.schema
    )
    return locally_deduplicated.dropDuplicates(list(keys))


def _deduplicate_arrow_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "_at", [np.arange(len(batch))]
        )
        first_indices = indexed.group_by(keys, use_threads=False).aggregate(
            [("_at", "min")]
        )
        yield batch.take(first_indices["_at_min"].combine_chunks())


def commit_batch(table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
    """Commit a micro-batch as version ``batch_id``, exactly once."""
    if table.is_committed(batch_id):
        write_noop(rows)
    else:
        table.commit(rows, batch_id)


def write_noop(rows: DataFrame) -> None:
    """Evaluate a replayed batch without storing it, so that the streaming state still advances."""
    rows.write.format("noop").mode("overwrite").save()


def cached_batch_sink(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a sink that caches each micro-batch for a handler that reads it more than once."""

    def handle_cached(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream.writeStream.foreachBatch(handle_cached)


def snapshot_sink(aggregate_df: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Build a sink that writes a full snapshot of a small running aggregate after each batch."""
    return aggregate_df.writeStream.outputMode("complete").foreachBatch(
        lambda rows, batch_id: commit_batch(table, rows.repartition(1), batch_id)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str, options: StreamOptions
) -> StreamingQuery:
    """Start a query, or resume it from the checkpoint under ``out_dir``."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )
    # A query copies the session configuration at startup.
    with preferred_settings(spark):
        return writer.start()


class QueryWithFinaliser(StreamingQuery):
    """A streaming query that runs a finaliser once, when it is stopped or found to have ended."""

    def __init__(self, query: StreamingQuery, finaliser: Callable[[], None]):
        super().__init__(query._jsq)
        self._ending = cache(finaliser)

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        """Wait for termination, then run the finaliser if the query is no longer active."""
        terminated = super().awaitTermination(timeout)
        if not self.isActive:
            self._ending()
        return terminated

    def stop(self) -> None:
        """Stop the query and run the finaliser."""
        super().stop()
        self._ending()
