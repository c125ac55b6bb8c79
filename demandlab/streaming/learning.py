"""Incremental updates to column statistics and the linear model, without rereading old rows.

Both jobs keep fixed-size state, regardless of the number of rows processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from demandlab.columns import LINEAR, NUMERIC_INPUTS
from demandlab.models.linear import (
    feature_columns,
    fit_drop_first,
    validate_moments,
    training_moments,
)
from demandlab.models.store import linear_table
from demandlab.operators.moments import MOMENTS_SCHEMA, Moments, merge_moments
from demandlab.operators.scaling import compute_column_statistics
from demandlab.runtime import run_concurrently
from demandlab.sources.schemas import HISTORY_SCHEMA, LABELLED_FEATURES_SCHEMA
from demandlab.sources.tables import create_local_dataframe
from demandlab.sources.versioned import VersionedTable
from demandlab.streaming.runner import (
    StreamOptions,
    commit_batch,
    read_stream,
    snapshot_sink,
    start,
)


def get_statistics_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table of snapshots written by ``stream_statistics``."""
    return VersionedTable(spark, f"{out_dir}/statistics")


def stream_statistics(
    spark: SparkSession,
    history_path: str,
    out_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Write a snapshot of the cumulative imputation and scaling statistics after each batch."""
    history_df = read_stream(spark, history_path, HISTORY_SCHEMA, options)
    stats_df = compute_column_statistics(history_df, NUMERIC_INPUTS)
    return start(
        spark,
        snapshot_sink(stats_df, get_statistics_table(spark, out_dir)),
        out_dir,
        options,
    )


def get_model_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table written by ``stream_refit``. Each version is a model with its n_rows."""
    return VersionedTable(spark, f"{out_dir}/model")


def stream_refit(
    spark: SparkSession,
    train_path: str,
    out_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Refit and save the least-squares model on all training rows so far after each batch.

    Each batch's moments are merged with the state committed by the previous batch, so a
    replayed batch starts from the same state and is not double-counted.
    """
    train_df = read_stream(spark, train_path, LABELLED_FEATURES_SCHEMA, options)
    features = feature_columns(train_df)
    state_table = VersionedTable(spark, f"{out_dir}/moments")

    def refit(batch_df: DataFrame, batch_id: int) -> None:
        previous_state = state_table.read([batch_id - 1]).collect() if batch_id else []
        partial_moments = [
            *map(Moments.from_record, previous_state),
            *filter(None, [training_moments(batch_df)]),
        ]
        if not partial_moments:
            commit_batch(
                state_table, create_local_dataframe(spark, [], MOMENTS_SCHEMA), batch_id
            )
            return
        moments = validate_moments(merge_moments(partial_moments))
        state_df = create_local_dataframe(spark, [moments.to_record()], MOMENTS_SCHEMA)
        model_df = linear_table(spark, {LINEAR: fit_drop_first(moments, features)})
        model_with_count_df = model_df.withColumn(
            "n_rows", lit(moments.n).cast("bigint")
        )
        run_concurrently(
            spark,
            lambda: commit_batch(state_table, state_df, batch_id),
            lambda: commit_batch(
                get_model_table(spark, out_dir), model_with_count_df, batch_id
            ),
        )

    return start(spark, train_df.writeStream.foreachBatch(refit), out_dir, options)
