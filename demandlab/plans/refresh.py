"""Periodic refresh job: merge an export, refit on the full history, and forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandlab.columns import (
    CATEGORICAL_INPUTS,
    DEMAND,
    LINEAR,
    N_COMPONENTS,
    NUMERIC_INPUTS,
    RECORD_KEY,
    REQUEST_ID,
    TARGET,
)
from demandlab.functions.sql import literal
from demandlab.models.linear import fit_drop_first, validate_moments, training_moments
from demandlab.models.store import (
    load_model_metadata,
    load_linear,
    load_transform,
    save_linear,
    save_transform,
)
from demandlab.models.transform import FeatureTransform, fit_inputs
from demandlab.plans.history import load_history, merge_export
from demandlab.plans.scoring import read_requests
from demandlab.runtime import run_concurrently
from demandlab.sources import files
from demandlab.sources.schemas import SAVED_LINEAR_SCHEMA, to_ddl
from demandlab.sources.tables import JobOutputs, read_table
from demandlab.sources.versioned import VersionedTable


def refresh_and_forecast(
    spark: SparkSession,
    export_path: str,
    history_path: str,
    requests_path: str,
    store_dir: str,
) -> DataFrame:
    """Merge an export into the history table, refit on it, and score the requests.

    ``history_path`` initialises the history if ``store_dir`` has none yet. The store contains
    ``history``, ``quarantine``, ``models`` and ``forecasts``. A refresh is safe to rerun.
    """
    for path in (export_path, requests_path):
        files.require_path(spark, path)
    load_history(spark, history_path, store_dir)
    merge_export(spark, export_path, store_dir)
    refit_on_history(spark, store_dir, f"{store_dir}/models")
    return forecast_from_store(spark, requests_path, f"{store_dir}/models", store_dir)


def refit_on_history(
    spark: SparkSession,
    history_path: str,
    models_dir: str,
    n_components: int = N_COMPONENTS,
) -> int:
    """Fit the transform and linear model on the full history, and save both as one new version.

    Readers see the previous version until the new one is committed. Returns the new version number.
    """
    history = read_table(
        spark, history_path, [DEMAND, *NUMERIC_INPUTS, *CATEGORICAL_INPUTS]
    )
    input_stats = fit_inputs(history, NUMERIC_INPUTS, CATEGORICAL_INPUTS)
    transform = FeatureTransform.from_fit(*input_stats, n_components)
    features = transform.apply(history, [DEMAND]).withColumnRenamed(DEMAND, TARGET)
    moments = validate_moments(training_moments(features))
    model = fit_drop_first(moments, transform.features)

    store = VersionedTable(spark, models_dir)
    version = store.next_version()
    transform_path, model_path = _get_artifact_paths(store, version)
    run_concurrently(
        spark,
        lambda: save_transform(spark, transform_path, transform),
        lambda: save_linear(
            spark, model_path, LINEAR, model, transform.features, n_rows=moments.n
        ),
    )
    store.mark(
        version,
        StructType.fromDDL(to_ddl(SAVED_LINEAR_SCHEMA)),
        current=[(version, "model")],
    )
    return version


def forecast_from_store(
    spark: SparkSession, requests_path: str, models_dir: str, out_dir: str
) -> DataFrame:
    """Score deduplicated requests with the latest transform and model, and write ``forecasts``."""
    store = VersionedTable(spark, models_dir)
    transform_path, model_path = _get_artifact_paths(store, store.latest_version())
    transform = load_transform(spark, transform_path)
    model = load_linear(spark, model_path, LINEAR)
    id_columns = [REQUEST_ID, *RECORD_KEY]
    requests = read_requests(spark, requests_path, [*id_columns, *transform.inputs])
    n_trained_expr = (
        f"{literal(load_model_metadata(spark, model_path)['n_rows'])} AS n_trained"
    )
    forecasts = model.predict(transform.apply(requests, id_columns)).selectExpr(
        *id_columns, "yhat", n_trained_expr
    )
    return JobOutputs(spark, out_dir).table("forecasts", forecasts)


def _get_artifact_paths(store: VersionedTable, version: int) -> tuple[str, str]:
    return f"{store.folder(version)}/transform", f"{store.folder(version)}/model"
