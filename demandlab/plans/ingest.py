"""Jobs that ingest CSV files into tables and export tables to CSV."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators.cleaning import clean_records
from demandlab.operators.csv_lines import LINE_KEY, parse_to_export, parse_files
from demandlab.operators.csv_records import join_quoted_lines
from demandlab.operators.extra_columns import profile_extra_columns
from demandlab.runtime import preferred_settings
from demandlab.sources.csv_files import read_csv, read_lines, write_csv
from demandlab.sources.schemas import CSV_LINES_SCHEMA, EXPORT_SCHEMA
from demandlab.sources.tables import JobOutputs, cast_to_schema, read_table, spread


def import_csv_files(
    spark: SparkSession, csv_path: str, out_dir: str, single_lines: bool = False
) -> DataFrame:
    """Import a CSV file or directory into the export table used as input for cleaning.

    Writes ``export`` (row_id increases by file name and line number), ``quarantine`` and
    ``extra_columns`` (each file's unrecognised columns, which the export also retains).
    Quoted fields may span lines unless ``single_lines`` is set, which reads one record per line.
    """
    records, quote_errors = read_records(spark, csv_path, single_lines)
    export, quarantined, extra_columns = parse_to_export(records)
    return _write_tables(
        JobOutputs(spark, out_dir),
        export=cast_to_schema(export, EXPORT_SCHEMA),
        quarantine=quarantined.union(quote_errors),
        extra_columns=extra_columns,
    )


def read_records(
    spark: SparkSession, csv_path: str, single_lines: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return CSV records as a table of lines, and the lines quarantined for unclosed quotes."""
    lines = read_lines(spark, csv_path)
    records, quote_errors = (
        (lines, lines.limit(0)) if single_lines else join_quoted_lines(lines)
    )
    return records, quote_errors.selectExpr("*", "'invalid_quoting' AS reason")


def ingest_lines(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Parse a table of CSV lines. Writes typed rows to ``accepted``, rejects to ``quarantine``."""
    accepted, quarantined = parse_files(read_table(spark, lines_path, CSV_LINES_SCHEMA))
    return _write_tables(
        JobOutputs(spark, out_dir), accepted=accepted, quarantine=quarantined
    )


def clean_lines(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Parse and clean a table of CSV lines. Writes ``clean`` and ``quarantine``."""
    accepted, quarantined = parse_files(read_table(spark, lines_path, CSV_LINES_SCHEMA))
    cleaned = clean_records(accepted, LINE_KEY)
    return _write_tables(
        JobOutputs(spark, out_dir), clean=cleaned, quarantine=quarantined
    )


def clean_lines_with_extras(
    spark: SparkSession, lines_path: str, out_dir: str
) -> DataFrame:
    """Parse and clean a table of CSV lines, keeping columns outside the expected schema.

    Writes ``clean`` (with each record's typed, cleaned extra values in the ``extras`` array),
    ``extra_profile`` and ``quarantine``. Returns one row per extra value.
    """
    accepted, quarantined = parse_files(
        read_table(spark, lines_path, CSV_LINES_SCHEMA), keep_extras=True
    )
    outputs = JobOutputs(spark, out_dir)
    cleaned = _write_tables(
        outputs, clean=clean_records(accepted, LINE_KEY), quarantine=quarantined
    )
    extra_values = cleaned.selectExpr(*LINE_KEY, "inline(extras)")
    outputs.table("extra_profile", profile_extra_columns(extra_values))
    return extra_values


def _write_tables(outputs: JobOutputs, **tables: DataFrame) -> DataFrame:
    """Write the tables and return the first one, read back from storage."""
    with preferred_settings(outputs.spark):
        return outputs.tables(tables)[0]


def export_csv(spark: SparkSession, table_path: str, out_dir: str) -> DataFrame:
    """Export a table to the ``csv`` directory for downstream tools, and read it back."""
    df = read_table(spark, table_path)
    csv_dir = JobOutputs(spark, out_dir).path("csv")
    write_csv(spread(df, table_path, df.columns[0]), csv_dir)
    return read_csv(spark, csv_dir, df.schema)
