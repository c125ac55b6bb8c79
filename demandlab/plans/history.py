"""Jobs that profile, split and maintain the history of typed records."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.columns import DEMAND, DIAGNOSED_COLUMNS, RECORD_KEY, ROW_ID
from demandlab.operators.cleaning import clean_records
from demandlab.operators.duplicates import duplicate_members
from demandlab.operators.missing import nullify_non_finite, get_null_key_rows
from demandlab.operators.outliers import diagnostics, distributions
from demandlab.operators.sampling import build_fraction_condition
from demandlab.runtime import checkpoint
from demandlab.sources.schemas import CLEAN_RECORD_SCHEMA, EXPORT_SCHEMA, HISTORY_SCHEMA
from demandlab.sources.tables import (
    JobOutputs,
    materialise_summary,
    cast_to_schema,
    read_table,
    require_columns,
    spread,
)
from demandlab.sources.versioned import HISTORY_FOLDER, KeyedTable, VersionedTable


def find_duplicates(spark: SparkSession, history_path: str, out_dir: str) -> DataFrame:
    """Write all rows of each duplicate group to ``duplicates``, and their counts to ``report``."""
    outputs = JobOutputs(spark, out_dir)
    duplicate_rows = duplicate_members(read_table(spark, history_path, [ROW_ID]))
    duplicates, counts = outputs.observed_table(
        "duplicates",
        duplicate_rows,
        duplicate_rows="count(*)",
        duplicate_groups=f"count_if({ROW_ID} = first_row_id)",
    )
    outputs.json("report", counts)
    return duplicates


def diagnose_numbers(spark: SparkSession, history_path: str, out_dir: str) -> DataFrame:
    """Write each numeric column's missing-value and outlier rates to ``diagnostics`` as CSV."""
    history = read_table(spark, history_path, DIAGNOSED_COLUMNS)
    summary = materialise_summary(
        diagnostics(distributions(history, DIAGNOSED_COLUMNS))
    )
    JobOutputs(spark, out_dir).csv("diagnostics", summary)
    return summary


def split_history(
    spark: SparkSession,
    history_path: str,
    out_dir: str,
    test_share: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Split the records into ``train`` and ``test`` tables, keeping the target column.

    Samples exactly ceil(test_share * n) test rows. Returns all rows with an is_test flag.
    """
    history = read_table(spark, history_path, [ROW_ID, DEMAND])
    is_test = build_fraction_condition(history, test_share, seed)
    splits = {"train": history.where(f"NOT {is_test}"), "test": history.where(is_test)}
    train, test = JobOutputs(spark, out_dir).tables(splits)
    return train.selectExpr("*", "false AS is_test").union(test.selectExpr("*", "true"))


def get_history_table(
    spark: SparkSession, store_dir: str, period_days: int = 30
) -> KeyedTable:
    """Return the history table, which holds the latest record per store, product and day."""
    versioned_table = VersionedTable(spark, f"{store_dir}/{HISTORY_FOLDER}")
    return KeyedTable(versioned_table, RECORD_KEY, period_days=period_days)


def load_history(
    spark: SparkSession, history_path: str, store_dir: str, period_days: int = 30
) -> DataFrame:
    """Initialise the history table from typed records if it has no versions yet.

    Rows with a null key column go to ``quarantine``. A merge rewrites every date partition it
    touches, so choose ``period_days`` such that a typical export touches a small fraction of them.
    """
    table = get_history_table(spark, store_dir, period_days)
    if not table.store.versions():
        records = spread(read_table(spark, history_path, HISTORY_SCHEMA), history_path)
        _upsert(table, nullify_non_finite(records), store_dir)
    return table.read()


def merge_export(spark: SparkSession, export_path: str, store_dir: str) -> DataFrame:
    """Clean an export and upsert it into the history table.

    The last export row for each key replaces the entire stored row. Readers see the previous
    version until both the merge and the quarantine write complete. Returns the table with each
    row's merge_action. Any job that reads a history also accepts ``store_dir`` as its path.
    """
    table = get_history_table(spark, store_dir)
    export = cast_to_schema(read_table(spark, export_path, [ROW_ID]), EXPORT_SCHEMA)
    cleaned = checkpoint(clean_records(spread(export, export_path)))
    version = _upsert(table, cleaned, store_dir)
    action_expr = (
        f"CASE WHEN updated_in < {version} THEN 'kept'"
        f" WHEN created_in = {version} THEN 'inserted' ELSE 'replaced' END"
    )
    return table.read().selectExpr(
        *CLEAN_RECORD_SCHEMA, f"{action_expr} AS merge_action"
    )


def _upsert(table: KeyedTable, records: DataFrame, store_dir: str) -> int:
    require_columns(records, HISTORY_SCHEMA)
    records = records.select(*HISTORY_SCHEMA)
    outputs = JobOutputs(records.sparkSession, store_dir)

    def write_quarantine(version: int) -> None:
        outputs.table(
            f"quarantine/version={version}", get_null_key_rows(records, RECORD_KEY)
        )

    return table.upsert(
        records, precedence=["updated_in", ROW_ID], alongside=write_quarantine
    )
