"""Three-stage CSV forecasting pipeline that stores all intermediate results as CSV."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from demandlab.columns import DEMAND, REQUEST_ID, ROW_ID
from demandlab.functions.sql import quote
from demandlab.models.store import load_transform
from demandlab.models.transform import FeatureTransform
from demandlab.operators.cleaning import clean_records
from demandlab.operators.csv_lines import LINE_KEY, parse_files, validate_files
from demandlab.operators.joins import lookup_join, measure_size
from demandlab.plans.ingest import read_records
from demandlab.plans.scoring import ProductionModels
from demandlab.runtime import preferred_settings, run_concurrently
from demandlab.sources.csv_files import is_csv_path, write_csv
from demandlab.sources.schemas import CSV_LINES_SCHEMA
from demandlab.sources.tables import JobOutputs, read_table, require_columns

# Row identifiers that each stage passes through when they are present in its input.
_ID_COLUMNS = (*LINE_KEY, ROW_ID, REQUEST_ID)


def forecast_csv(
    spark: SparkSession,
    drops_path: str,
    transform_path: str,
    linear_path: str,
    forest_path: str,
    out_dir: str,
    winner_path: str | None = None,
) -> DataFrame:
    """Clean, transform and score incoming CSV files, writing each stage's output as CSV.

    ``drops_path`` points to the files or to a table of their lines. Returns each record's
    file_name, line_no and three forecasts, read back from the output files.
    """
    models = ProductionModels.load(
        spark, transform_path, linear_path, forest_path, winner_path
    )
    outputs = JobOutputs(spark, out_dir)
    clean_to_csv(spark, drops_path, out_dir)
    _write_features(outputs.path("cleaned"), models.transform, outputs)
    _write_forecasts(outputs.path("features"), models, outputs)

    def read_forecasts(name: str) -> DataFrame:
        # Empty strings read back from CSV as null. file_name is never null, so restore them.
        scored = read_table(spark, outputs.path(f"scored_{name}")).fillna(
            {"file_name": ""}
        )
        return scored.selectExpr(*LINE_KEY, f"yhat AS yhat_{name}")

    forecasts = run_concurrently(
        spark, *(partial(read_forecasts, name) for name in models.models)
    )
    return reduce(partial(DataFrame.join, on=list(LINE_KEY)), forecasts)


def clean_to_csv(spark: SparkSession, drops_path: str, out_dir: str) -> None:
    """Clean incoming CSV records, drop the target column and write them to ``cleaned``.

    Malformed lines go to ``quarantine``. Files missing required columns are skipped without
    failing the job, and are listed in ``set_aside`` with their missing columns.
    """
    if is_csv_path(spark, drops_path):
        lines, *quote_errors = read_records(spark, drops_path)
    else:
        lines = read_table(spark, drops_path, CSV_LINES_SCHEMA)
        quote_errors = []
    outputs = JobOutputs(spark, out_dir)
    with preferred_settings(spark):
        invalid_files = (
            validate_files(lines)
            .where("NOT can_score")
            .select("file_name", "missing_columns")
        )
        accepted, quarantined = parse_files(lines)
        quarantined = reduce(DataFrame.union, quote_errors, quarantined)
        skipped_files, _ = outputs.tables(
            {"set_aside": invalid_files, "quarantine": quarantined}
        )
        valid_records = lookup_join(
            accepted, measure_size(skipped_files), ["file_name"], "anti"
        )
        write_csv(
            clean_records(valid_records, LINE_KEY).drop(DEMAND), outputs.path("cleaned")
        )


def features_to_csv(
    spark: SparkSession, records_path: str, transform_path: str, out_dir: str
) -> None:
    """Transform cleaned records from CSV files or a table, and write ``features`` as CSV."""
    _write_features(
        records_path, load_transform(spark, transform_path), JobOutputs(spark, out_dir)
    )


def score_to_csv(
    spark: SparkSession,
    features_path: str,
    transform_path: str,
    linear_path: str,
    forest_path: str,
    out_dir: str,
    winner_path: str | None = None,
) -> None:
    """Score features from CSV files or a table, and write each ``scored_<model>`` as CSV.

    Fails before writing any output if one of the transform's feature columns is missing.
    """
    models = ProductionModels.load(
        spark, transform_path, linear_path, forest_path, winner_path
    )
    _write_forecasts(features_path, models, JobOutputs(spark, out_dir))


def _get_id_columns(df: DataFrame) -> list[str]:
    return [name for name in _ID_COLUMNS if name in df.columns]


def _write_features(
    records_path: str, transform: FeatureTransform, outputs: JobOutputs
) -> None:
    records = read_table(outputs.spark, records_path)
    write_csv(
        transform.apply(records, _get_id_columns(records)), outputs.path("features")
    )


def _write_forecasts(
    features_path: str, models: ProductionModels, outputs: JobOutputs
) -> None:
    df = read_table(outputs.spark, features_path, models.transform.features)
    features = df.select(
        *map(quote, [*_get_id_columns(df), *models.transform.features])
    )
    require_columns(
        features, (name for model in models.models.values() for name in model.features)
    )
    write_tasks = (
        partial(
            write_csv, model.predict(features, "yhat"), outputs.path(f"scored_{name}")
        )
        for name, model in models.models.items()
    )
    run_concurrently(outputs.spark, *write_tasks)
