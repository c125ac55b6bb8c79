"""Queries that profile the raw export and the typed history."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.columns import DIAGNOSED_COLUMNS, MEASURES, ROW_ID, TEXT_COLUMNS
from demandlab.operators.histograms import column_histograms
from demandlab.operators.missing import nullify_non_finite
from demandlab.operators.outliers import (
    box_plots,
    distributions,
    outlying_values,
    sketched_outliers,
)
from demandlab.operators.profiling import (
    classify_columns,
    profile_columns,
    compute_value_counts,
    get_first_rows,
    count_levels,
)
from demandlab.operators.sketches import estimate_distinct
from demandlab.plans.history import diagnose_numbers, find_duplicates
from demandlab.runtime import new_scratch_path
from demandlab.sources.tables import load, table_path


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ordinal position, kind and missing values of each export column."""
    return profile_columns(load(spark, data_dir, "inventory_raw"))


def raw_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the export as a preview."""
    return get_first_rows(nullify_non_finite(load(spark, data_dir, "inventory_raw")))


def raw_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each export column; first_row_id gives the order of appearance."""
    return compute_value_counts(load(spark, data_dir, "inventory_raw"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each export column without shuffling its values."""
    return estimate_distinct(load(spark, data_dir, "inventory_raw"))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outliers of the export's measures using quantile sketches."""
    return sketched_outliers(load(spark, data_dir, "inventory_raw"), MEASURES)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated history row with the first row ID and size of its group."""
    history_path = table_path(data_dir, "demand_history")
    duplicates = find_duplicates(
        spark, history_path, new_scratch_path(spark, "duplicates")
    )
    return duplicates.select(ROW_ID, "first_row_id", "group_size")


def numeric_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing rate, quartiles and outlier count of each numeric history column."""
    history_path = table_path(data_dir, "demand_history")
    return diagnose_numbers(spark, history_path, new_scratch_path(spark, "diagnostics"))


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers in the history's measures for review or correction."""
    return outlying_values(load(spark, data_dir, "demand_history"), MEASURES)


def store_outlier_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and outliers per store and measure, using per-store quartiles."""
    stats = distributions(
        load(spark, data_dir, "demand_history"), MEASURES, by=["store_id"]
    )
    output_columns = ("store_id", "column_name", "n_values", "n_missing", "q1", "q3")
    return stats.selectExpr(*output_columns, "n_low + n_high AS outliers_n")


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each numeric input and ID column of the history."""
    return column_histograms(load(spark, data_dir, "demand_history"), DIAGNOSED_COLUMNS)


def boxplot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column of the history."""
    history = load(spark, data_dir, "demand_history")
    numeric_columns, _ = classify_columns(history)
    return box_plots(distributions(history, numeric_columns))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows per level of each text column."""
    return count_levels(load(spark, data_dir, "demand_history"), TEXT_COLUMNS)
