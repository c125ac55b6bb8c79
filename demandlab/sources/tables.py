"""Helpers for reading input tables and writing a job's output tables and reports."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandlab.columns import ROW_ID
from demandlab.errors import MissingColumnsError
from demandlab.functions.sql import to_select_exprs, quote
from demandlab.runtime import run_concurrently
from demandlab.sources import files
from demandlab.sources.csv_files import is_csv_path, read_text_columns, write_csv
from demandlab.sources.parquet_files import write_with_metrics
from demandlab.sources.schemas import ColumnTypes, infer_schema_from_names
from demandlab.sources.versioned import find_versioned_table

log = logging.getLogger(__name__)

ROW_GROUP_BYTES = 128 * 2**20
MIN_TASK_BYTES = 256 * 2**10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``; it may be a file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read Parquet, CSV, or the current rows of a versioned table such as the history.

    CSV headers must match the table's column names, from which the types are inferred. Raises
    if the table does not exist or lacks any of ``required_columns``.
    """
    files.require_path(spark, path)
    if versioned_table := find_versioned_table(spark, path):
        df = versioned_table.read_current()
    elif is_csv_path(spark, path):
        raw_df = read_text_columns(spark, path)
        df = cast_to_schema(raw_df, infer_schema_from_names(raw_df.columns))
    else:
        df = spark.read.parquet(path)
    require_columns(df, required_columns)
    return df


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name))


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the named tables under ``data_dir``."""
    return [table_path(data_dir, name) for name in names]


def spread(df: DataFrame, path: str, key: str = ROW_ID) -> DataFrame:
    """Repartition a small table read from ``path`` to parallelise expensive per-row work.

    Spark cannot split a row group, so a table with a few small files would use only a few
    cores. Only such tables are repartitioned by ``key``; large ones are returned unchanged.
    """
    spark = df.sparkSession
    n_files, n_bytes = files.get_file_count_and_size(spark, path)
    scan_tasks = max(n_files, n_bytes // ROW_GROUP_BYTES)
    target_tasks = min(spark.sparkContext.defaultParallelism, n_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(target_tasks, quote(key))
        if target_tasks > 2 * scan_tasks
        else df
    )


def load_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str = ROW_ID
) -> DataFrame:
    """Load a table and repartition it by ``key`` if needed (see ``spread``)."""
    return spread(load(spark, data_dir, name), table_path(data_dir, name), key)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    if missing_columns := set(required_columns) - set(df.columns):
        raise MissingColumnsError(missing_columns)


def cast_to_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Cast columns to their declared types, skipping missing and undeclared columns.

    Values that the target type cannot represent, such as fractions cast to integer, become null.
    """
    if all(schema.get(name, dtype) == dtype for name, dtype in df.dtypes):
        return df

    def build_cast_expr(name: str, dtype: str) -> str:
        expr = quote(name)
        target_type = schema.get(name, dtype)
        if target_type.endswith("int") and dtype.startswith(
            ("double", "float", "decimal")
        ):
            expr = f"IF({expr} % 1 = 0, {expr}, NULL)"
        elif target_type.endswith("int") and dtype == "string":
            expr = f"regexp_replace({expr}, '[.]0*$', '')"
        return expr if target_type == dtype else f"try_cast({expr} AS {target_type})"

    return df.selectExpr(
        *to_select_exprs(
            {name: build_cast_expr(name, dtype) for name, dtype in df.dtypes}
        )
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples or mappings keyed by column name.

    Uses Arrow, which produces a local relation and avoids starting a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)


def collect_as_dicts(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a fixed-size summary (e.g. one row per column) to the driver as dictionaries."""
    return [row.asDict() for row in summary_df.collect()]


def materialise_summary(summary_df: DataFrame) -> DataFrame:
    """Materialise a fixed-size summary on the driver so it can be reused without recomputation."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    write_with_metrics(df, path, {})
    return _read_back(df, path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class JobOutputs:
    """Writer for a job's output folder. Reruns overwrite only the job's own outputs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of output ``name``."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        return write_table(df, self.path(name))

    def tables(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several tables concurrently and read them back."""
        return run_concurrently(
            self.spark, *(partial(self.table, *item) for item in tables.items())
        )

    def observed_table(
        self, name: str, df: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write a table and return it with the aggregate metrics observed during the write."""
        metrics = write_with_metrics(df, self.path(name), metric_exprs)
        return _read_back(df, self.path(name)), metrics

    def csv(self, name: str, summary_df: DataFrame, *order_by: str) -> None:
        """Write a fixed-size summary as a single CSV file with a header.

        Pass ``order_by`` if the aggregation has not been materialised yet. This repartitions
        instead of coalescing, so the aggregation itself still runs in parallel.
        """
        output_df = (
            summary_df.repartition(1).sortWithinPartitions(*order_by)
            if order_by
            else summary_df.coalesce(1)
        )
        write_csv(output_df, self.path(name))
        log.info("wrote %s", self.path(name))

    def json(self, name: str, content: Mapping[str, Any]) -> None:
        """Write a report as ``name``.json."""
        path = self.path(f"{name}.json")
        files.write_json(self.spark, path, dict(content))
        log.info("wrote %s", path)
