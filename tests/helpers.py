"""Helpers for reading inputs and outputs without Spark, and for comparing results."""

import json
import math
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from demandlab.sources.tables import create_local_dataframe


def frame(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read an input table into pandas, sorted by its first column, with infinities as NaN."""
    pdf = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()
    for name in pdf.select_dtypes("float"):
        pdf[name] = pdf[name].where(np.isfinite(pdf[name]))
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def result(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Collect a DataFrame into pandas, sorted by ``sort_cols`` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def read_parquet_output(path: str) -> pd.DataFrame:
    """Read a job's Parquet output into pandas."""
    return pq.read_table(path).to_pandas()


def read_csv_output(path: str) -> pd.DataFrame:
    """Read a job's CSV report, which must be a single file."""
    (file,) = Path(path).glob("*.csv")
    return pd.read_csv(file)


def read_json_output(path: str):
    """Read a job's JSON output."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir``."""
    # By default DuckDB would spill into the working directory.
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names and rows, ignoring row order, with a 1e-9 float tolerance."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert actual_table.num_rows == expected.num_rows
    for left, right in zip(
        _sorted_rows(actual_table), _sorted_rows(expected), strict=True
    ):
        assert all(_values_match(left[name], right[name]) for name in left), (
            left,
            right,
        )


def _sorted_rows(table: pa.Table) -> list[dict]:
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    floats_last = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in floats_last]
    ).to_pylist()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan as text."""
    df.explain("formatted")
    return capsys.readouterr().out


def get_plan_operators(df: DataFrame, capsys) -> list[str]:
    """Return the operator names in the physical plan."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df, capsys), re.MULTILINE)


def evaluate_expression(
    spark: SparkSession, expression: str, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression for each value, exposed as column ``x``."""
    df = create_local_dataframe(spark, ([value] for value in values), f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def write_parquet(path: Path, pdf: pd.DataFrame) -> str:
    """Write a pandas DataFrame as one Parquet file and return its path."""
    pdf.to_parquet(path, index=False, coerce_timestamps="us")
    return str(path)
