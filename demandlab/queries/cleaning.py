"""Queries that clean the raw export or audit the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators.cleaning import (
    audit_codes,
    audit_dates,
    audit_text,
    cleaning_summary,
)
from demandlab.plans.cleaning import clean_export
from demandlab.plans.history import load_history, merge_export
from demandlab.runtime import new_scratch_path
from demandlab.sources.tables import load, load_repartitioned, table_path

MIXED_DATE_FORMATS = ("d/M/yyyy", "yyyy-MM-dd", "d/M/yyyy HH:mm")


def clean_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return all cleaned rows with a production holdout flag."""
    return clean_export(
        spark, table_path(data_dir, "inventory_raw"), new_scratch_path(spark, "clean")
    )


def clean_mixed_date_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, also parsing ISO dates and times of day, and report the matched format."""
    paths = table_path(data_dir, "inventory_raw"), new_scratch_path(spark, "clean")
    return clean_export(spark, *paths, date_formats=MIXED_DATE_FORMATS).drop(
        "is_production"
    )


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct date string with its parsed value, to identify parse failures."""
    return audit_dates(load(spark, data_dir, "inventory_raw"))


def id_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw code variants that normalise to each store and product ID."""
    return audit_codes(load(spark, data_dir, "inventory_raw"))


def text_cleanup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw text value to its cleaned value, to find typos that no rule covers yet."""
    return audit_text(load(spark, data_dir, "inventory_raw"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row cleaning summary: row, column, duplicate and unparseable value counts."""
    return cleaning_summary(load_repartitioned(spark, data_dir, "inventory_raw"))


def merge_export_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the history and label each row as inserted, replaced or kept."""
    store_dir = new_scratch_path(spark, "history")
    load_history(spark, table_path(data_dir, "demand_history"), store_dir)
    return merge_export(spark, table_path(data_dir, "inventory_raw"), store_dir)
