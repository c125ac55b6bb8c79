"""Queries for incoming CSV files and the CSV export."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators.csv_lines import audit_numbers, validate_files
from demandlab.plans.csv_forecasts import forecast_csv
from demandlab.plans.ingest import (
    clean_lines,
    clean_lines_with_extras,
    export_csv,
    ingest_lines,
)
from demandlab.runtime import new_scratch_path
from demandlab.sources.tables import load_repartitioned, table_path, table_paths


def ingest_inventory_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all files into one typed table, quarantining malformed lines."""
    lines_path = table_path(data_dir, "inventory_lines")
    return ingest_lines(spark, lines_path, new_scratch_path(spark, "ingest"))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's malformed lines, missing columns and validity for training or scoring."""
    return validate_files(
        load_repartitioned(spark, data_dir, "inventory_lines", "line_no")
    )


def csv_number_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed, null, absent and unparseable fields in each numeric column."""
    return audit_numbers(
        load_repartitioned(spark, data_dir, "inventory_lines", "line_no")
    )


def csv_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean the well-formed lines of all files into records ready for training."""
    lines_path = table_path(data_dir, "inventory_lines")
    return clean_lines(spark, lines_path, new_scratch_path(spark, "clean-lines"))


def clean_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, cleaned values of columns outside the expected schema."""
    lines_path = table_path(data_dir, "inventory_lines")
    return clean_lines_with_extras(
        spark, lines_path, new_scratch_path(spark, "extra-columns")
    )


def csv_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming records with the three saved models, writing CSV between stages."""
    input_paths = table_paths(
        data_dir, "inventory_lines", "saved_transform", "saved_linear", "saved_forest"
    )
    return forecast_csv(spark, *input_paths, new_scratch_path(spark, "csv-forecasts"))


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the history through CSV, which is lossless except for missing values."""
    return export_csv(
        spark, table_path(data_dir, "demand_history"), new_scratch_path(spark, "export")
    )
