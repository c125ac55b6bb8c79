"""Saving and loading models.

A model is stored as a Parquet table that any engine can read, plus a JSON metadata sidecar.
The metadata is written last and commits the model: the table's schema references it, and
loading fails if it is missing. Externally produced tables do not require metadata.
"""

from collections.abc import Mapping, Sequence
from json import JSONDecodeError
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from demandlab.columns import CATEGORICAL_INPUTS, INTERCEPT, NUMERIC_INPUTS
from demandlab.errors import DemandLabError, MissingInputError
from demandlab.models.forest.scoring import Forest, ForestSummary
from demandlab.models.linear import LinearModel
from demandlab.models.transform import FeatureTransform, NumericInput
from demandlab.operators.encoding import CategoricalEncoder
from demandlab.sources import files
from demandlab.sources.schemas import (
    SAVED_FOREST_SCHEMA,
    SAVED_LINEAR_SCHEMA,
    SAVED_TRANSFORM_SCHEMA,
    ColumnTypes,
    to_ddl,
)
from demandlab.sources.tables import read_table, create_local_dataframe, write_table

# Parameter tables are tiny, so exceeding this limit means the wrong table was passed.
MAX_PARAMETER_ROWS = 1_000_000

# Spark skips files that start with an underscore when it reads the directory as a table.
_METADATA_FILE = "_model.json"
_PACKED_TREES_DIR = "_trees"

# Column metadata set on a table's first column to indicate that it requires a metadata file.
_METADATA_MARKER = {"described_in": _METADATA_FILE}


def load_model_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the metadata saved with the model, or an empty dict if there is none."""
    files.require_path(spark, path)
    if files.is_file(spark, path):
        return {}
    try:
        return files.read_json(spark, f"{path}/{_METADATA_FILE}") or {}
    except JSONDecodeError as error:
        raise MissingInputError(
            f"the description of the model at {path} is cut short"
        ) from error


def expected_columns(
    spark: SparkSession, path: str, default: Sequence[str]
) -> list[str]:
    """Return the columns of the model's training table, or ``default`` if not recorded."""
    return load_model_metadata(spark, path).get("expected_columns", list(default))


def _write_model_table(df: DataFrame, path: str) -> DataFrame:
    return write_table(df.withMetadata(df.columns[0], _METADATA_MARKER), path)


def _commit_metadata(
    spark: SparkSession, path: str, expected: Sequence[str], **extra_metadata: Any
) -> None:
    metadata = {
        **extra_metadata,
        "expected_columns": list(expected),
        "saved_at": files.current_utc_time(),
    }
    files.write_json(spark, f"{path}/{_METADATA_FILE}", metadata)


def _read_model_table(spark: SparkSession, path: str, schema: ColumnTypes) -> DataFrame:
    df = read_table(spark, path, schema)
    if df.schema[0].metadata == _METADATA_MARKER and not load_model_metadata(
        spark, path
    ):
        raise MissingInputError(f"the model at {path} was not saved completely")
    return df


def _load_parameter_rows(
    spark: SparkSession, path: str, schema: ColumnTypes
) -> list[Row]:
    rows = (
        _read_model_table(spark, path, schema).limit(MAX_PARAMETER_ROWS + 1).collect()
    )
    if not rows:
        raise MissingInputError(f"the model table {path} is empty")
    if len(rows) > MAX_PARAMETER_ROWS:
        raise DemandLabError(
            f"{path} has too many rows to be a table of model parameters"
        )
    return rows


def save_transform(spark: SparkSession, path: str, transform: FeatureTransform) -> None:
    """Save the scaling parameters, loadings and levels, one row per input column."""
    rows = [(*item, []) for item in transform.numeric]
    rows += [
        (name, 0.0, 1.0, [], levels)
        for name, levels in transform.encoder.levels.items()
    ]
    _write_model_table(
        create_local_dataframe(spark, rows, to_ddl(SAVED_TRANSFORM_SCHEMA)).coalesce(1),
        path,
    )
    _commit_metadata(spark, path, transform.inputs)


def load_transform(spark: SparkSession, path: str) -> FeatureTransform:
    """Load a transform with its inputs in training order, regardless of stored row order."""
    rows_by_column = {
        row.column_name: row
        for row in _load_parameter_rows(spark, path, SAVED_TRANSFORM_SCHEMA)
    }
    input_columns = expected_columns(spark, path, NUMERIC_INPUTS + CATEGORICAL_INPUTS)
    ordered_rows = [
        rows_by_column[name]
        for name in dict.fromkeys(input_columns + sorted(rows_by_column))
        if name in rows_by_column
    ]
    numeric_inputs = [
        NumericInput(row.column_name, row.center, row.spread, row.loadings)
        for row in ordered_rows
        if row.loadings
    ]
    levels = {row.column_name: row.levels for row in ordered_rows if not row.loadings}
    return FeatureTransform(numeric_inputs, CategoricalEncoder(levels))


def linear_table(spark: SparkSession, models: Mapping[str, LinearModel]) -> DataFrame:
    """Convert linear models to their storage format: one row per model and term."""
    rows = [
        (name, *term)
        for name, model in models.items()
        for term in model.terms().items()
    ]
    return create_local_dataframe(spark, rows, to_ddl(SAVED_LINEAR_SCHEMA)).coalesce(1)


def save_linear(
    spark: SparkSession,
    path: str,
    model_name: str,
    model: LinearModel,
    expected: Sequence[str],
    **extra_metadata: Any,
) -> None:
    """Save a linear model with its expected columns, a timestamp and any extra metadata."""
    _write_model_table(linear_table(spark, {model_name: model}), path)
    _commit_metadata(spark, path, expected, **extra_metadata)


def load_linear_models(
    spark: SparkSession, path: str, required_names: Sequence[str] = ()
) -> dict[str, LinearModel]:
    """Load a table's linear models, keyed by name. Raise if any required model is missing."""
    terms_by_model: dict[str, dict[str, float]] = {}
    for row in sorted(
        _load_parameter_rows(spark, path, SAVED_LINEAR_SCHEMA),
        key=lambda row: row.feature,
    ):
        terms_by_model.setdefault(row.model_name, {})[row.feature] = row.weight
    if missing_names := [name for name in required_names if name not in terms_by_model]:
        raise MissingInputError(
            f"{path} holds no model named {', '.join(missing_names)}"
        )
    return {
        name: LinearModel(weights.pop(INTERCEPT), weights)
        for name, weights in terms_by_model.items()
    }


def load_linear(spark: SparkSession, path: str, model_name: str) -> LinearModel:
    """Load one linear model."""
    return load_linear_models(spark, path, [model_name])[model_name]


def save_forest(
    path: str, nodes_df: DataFrame, expected: Sequence[str], **extra_metadata: Any
) -> Forest:
    """Write a forest directly from the executors, pack it for scoring and return the saved copy."""
    forest = Forest(_write_model_table(nodes_df, path)).packed_into(
        f"{path}/{_PACKED_TREES_DIR}"
    )
    _commit_metadata(
        nodes_df.sparkSession,
        path,
        expected,
        **extra_metadata,
        summary=forest.summary._asdict(),
    )
    return forest


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load a saved forest. The node table is scanned only if no packed trees were saved."""
    nodes_df = _read_model_table(spark, path, SAVED_FOREST_SCHEMA)
    summary = load_model_metadata(spark, path).get("summary")
    if summary is None:
        return Forest(nodes_df)
    return Forest(nodes_df, ForestSummary(**summary), f"{path}/{_PACKED_TREES_DIR}")
