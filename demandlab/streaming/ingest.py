"""Streaming ingestion of CSV lines and export rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from demandlab.columns import DEMAND
from demandlab.functions.sql import to_named_columns
from demandlab.operators.cleaning import clean_records
from demandlab.operators.csv_lines import (
    IS_QUARANTINED,
    LINE_KEY,
    accepted_rows,
    classify_lines,
    quarantined_lines,
    read_headers,
)
from demandlab.operators.joins import lookup_join, measure_size
from demandlab.runtime import run_concurrently
from demandlab.sources.schemas import (
    CSV_LINES_SCHEMA,
    EXPORT_SCHEMA,
    HISTORY_SCHEMA,
    to_ddl,
)
from demandlab.sources.tables import spread, write_table
from demandlab.sources.versioned import VersionedTable
from demandlab.streaming.batch_log import BatchLog
from demandlab.streaming.runner import (
    QueryWithFinaliser,
    StreamOptions,
    cached_batch_sink,
    commit_batch,
    deduplicate_stream,
    read_stream,
    start,
)


def stream_cleaning(
    spark: SparkSession,
    export_path: str,
    out_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stateless query that cleans export rows and appends them to the ``clean`` table."""
    export_df = read_stream(spark, export_path, EXPORT_SCHEMA, options)
    if not options.every:
        # The input size is known up front only for a bounded run.
        export_df = spread(export_df, export_path)
    writer = (
        clean_records(export_df)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/clean")
    )
    return start(spark, writer, out_dir, options)


def read_cleaned_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the rows committed by ``stream_cleaning``."""
    return spark.read.schema(to_ddl(HISTORY_SCHEMA)).parquet(f"{out_dir}/clean")


class CsvIngestTables:
    """The four tables used by streaming CSV ingestion; every micro-batch appends to each.

    A line can be validated only once its file's header is known, but may arrive before it.
    Such lines are buffered in the ``early`` table rather than in keyed state, where a huge file
    would overload one task. The batch that adds the header to ``headers`` reads the pending
    lines back and routes them to ``accepted`` or ``quarantine``. Lines still pending at the end
    of a run are quarantined provisionally, since their header may arrive in a later run.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._accepted = VersionedTable(spark, f"{out_dir}/accepted", grows=True)
        self._quarantine = VersionedTable(spark, f"{out_dir}/quarantine", grows=True)
        self._headers = BatchLog(
            VersionedTable(spark, f"{out_dir}/headers"), "hash(file_name)"
        )
        self._early = BatchLog(
            VersionedTable(spark, f"{out_dir}/early"), "hash(file_name)"
        )

    def add(self, lines_df: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch of lines, which must already be deduplicated across batches."""
        slots = self._headers.slots_of(lines_df)
        headers_df = read_headers(lines_df)
        self._headers.append(headers_df, batch_id)
        if batch_id:
            buffered_df = self._early.within(slots, batch_id - 1).select(
                *CSV_LINES_SCHEMA
            )
            files_with_header = measure_size(headers_df.select("file_name"))
            lines_df = lines_df.unionByName(
                lookup_join(buffered_df, files_with_header, ["file_name"], "semi")
            )
        parsed_df = classify_lines(
            lines_df, measure_size(self._headers.within(slots, batch_id))
        )
        matched_df = parsed_df.where("positions IS NOT NULL")
        pending_df = parsed_df.where("positions IS NULL").select(
            *CSV_LINES_SCHEMA, "status"
        )
        run_concurrently(
            lines_df.sparkSession,
            lambda: commit_batch(self._accepted, accepted_rows(matched_df), batch_id),
            lambda: commit_batch(
                self._quarantine, quarantined_lines(matched_df), batch_id
            ),
            lambda: self._early.append(pending_df, batch_id),
        )

    def quarantine_waiting(self) -> None:
        """Overwrite the provisional quarantine with the lines still missing a header."""
        if self._early.table.versions():
            write_table(
                quarantined_lines(self._still_waiting()), self._quarantine.provisional
            )

    def _still_waiting(self) -> DataFrame:
        files_with_header = measure_size(self._headers.read().select("file_name"))
        return lookup_join(
            self._early.read(), files_with_header, ["file_name"], "left_anti"
        )

    def accepted(self) -> DataFrame:
        """Return the typed rows accepted so far."""
        return self._accepted.read_all()

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines with their reasons, including those missing a header."""
        return self._quarantine.read_all().unionByName(
            quarantined_lines(self._still_waiting())
        )

    def file_totals(self) -> DataFrame:
        """Return each file's accepted and quarantined line counts, and its target count and sum."""

        def flag_rows(
            df: DataFrame, is_accepted: str, is_quarantined: str, target: str = "NULL"
        ) -> DataFrame:
            return df.select(
                "file_name",
                *to_named_columns(
                    accepted=is_accepted, bad=is_quarantined, target=target
                ),
            )

        lines_df = (
            flag_rows(self.accepted(), "true", "false", DEMAND)
            .union(flag_rows(self._quarantine.read_all(), "false", "true"))
            .union(flag_rows(self._still_waiting(), "false", IS_QUARANTINED))
            .union(flag_rows(self._headers.read(), "false", "false"))
        )
        aggregates = to_named_columns(
            n_accepted="count_if(accepted)",
            n_quarantined="count_if(bad)",
            n_with_target="count(target)",
            target_sum="sum(target)",
        )
        return lines_df.groupBy("file_name").agg(*aggregates)


def stream_csv_lines(
    spark: SparkSession,
    lines_path: str,
    out_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Parse CSV lines, which may arrive out of order, and write them to ``CsvIngestTables``."""
    lines_df = deduplicate_stream(
        read_stream(spark, lines_path, CSV_LINES_SCHEMA, options), LINE_KEY
    )
    tables = CsvIngestTables(spark, out_dir)
    query = start(spark, cached_batch_sink(lines_df, tables.add), out_dir, options)
    return QueryWithFinaliser(query, tables.quarantine_waiting)
