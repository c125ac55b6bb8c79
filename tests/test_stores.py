"""Tests for atomic writes to the history table and the model store."""

from contextlib import contextmanager

import pytest

from demandlab.errors import MissingInputError
from demandlab.models.linear import LinearModel
from demandlab.models.store import load_model_metadata, load_linear_models, save_linear
from demandlab.plans.history import load_history, merge_export, get_history_table
from demandlab.plans.refresh import forecast_from_store, refit_on_history
from demandlab.queries import cleaning_sql
from demandlab.sources import files
from demandlab.sources.tables import (
    load,
    create_local_dataframe,
    table_path,
    table_paths,
    write_table,
)
from demandlab.sources.versioned import KeyedTable, VersionedTable
from tests.helpers import assert_same_rows, frame, run_sql, read_parquet_output

SECONDS_PER_DAY = 86_400


def crash(*_arguments, **_notes):
    raise OSError("made-up crash")


@pytest.fixture
def failing_at(monkeypatch):
    """Inject and expect an OSError when `write_text` gets a path containing the given substring."""

    @contextmanager
    def inject_write_failure(path_fragment: str):
        write_text = files.write_text

        def write_or_crash(spark, path: str, text: str) -> None:
            (crash if path_fragment in path else write_text)(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(files, "write_text", write_or_crash)
            yield

    return inject_write_failure


@pytest.mark.parametrize(
    "write", ["/quarantine/", "/.version-", "_version.json", "_COMMITTED"]
)
def test_retry_after_failed_write_matches_uninterrupted_merge(
    spark, awkward_dir, out_dir, failing_at, write
):
    for job, table_name in [
        (load_history, "demand_history"),
        (merge_export, "inventory_raw"),
    ]:
        with failing_at(write):
            job(spark, table_path(awkward_dir, table_name), out_dir)
        actual_df = job(spark, table_path(awkward_dir, table_name), out_dir)
    assert_same_rows(actual_df, run_sql(awkward_dir, cleaning_sql.MERGED_HISTORY))
    for version, source in enumerate(
        ["demand_history", f"({cleaning_sql.CLEAN_EXPORT})"]
    ):
        null_key_condition = (
            "store_id IS NULL OR product_id IS NULL OR date_timestamp IS NULL"
        )
        expected = run_sql(
            awkward_dir, f"SELECT row_id FROM {source} WHERE {null_key_condition}"
        )
        quarantine_df = spark.read.parquet(f"{out_dir}/quarantine/version={version}")
        assert_same_rows(quarantine_df.select("row_id"), expected)


def test_model_without_metadata_fails_to_load(spark, out_dir, failing_at):
    model = LinearModel(1.0, {"pc1": 2.0})
    with failing_at("_model.json"):
        save_linear(spark, out_dir, "linear", model, ["pc1", "pc2"])
    with pytest.raises(MissingInputError, match="not saved completely"):
        load_linear_models(spark, out_dir)
    save_linear(spark, out_dir, "linear", model, ["pc1", "pc2"])
    assert load_linear_models(spark, out_dir) == {"linear": model}
    assert load_model_metadata(spark, out_dir)["expected_columns"] == ["pc1", "pc2"]


def test_failed_refit_keeps_previous_transform_and_model(
    spark, tiny_dir, out_dir, failing_at
):
    history_path, requests_path = table_paths(
        tiny_dir, "demand_history", "scoring_requests"
    )
    models_dir = f"{out_dir}/models"
    refit_on_history(spark, history_path, models_dir)
    before = forecast_from_store(spark, requests_path, models_dir, out_dir).toArrow()
    with failing_at("/model/_model.json"):
        refit_on_history(spark, history_path, models_dir, n_components=2)
    assert_same_rows(
        forecast_from_store(spark, requests_path, models_dir, out_dir), before
    )
    assert refit_on_history(spark, history_path, models_dir, n_components=2) == 1
    assert "pc3" not in load_linear_models(spark, models_dir)["linear"].weights


def test_failed_merge_is_invisible_to_readers_and_retryable(
    spark, awkward_dir, out_dir, monkeypatch
):
    history_path, export_path = table_paths(
        awkward_dir, "demand_history", "inventory_raw"
    )
    before = load_history(spark, history_path, out_dir).toArrow()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "mark", crash)
        merge_export(spark, export_path, out_dir)
    assert_same_rows(get_history_table(spark, out_dir).read(), before)

    expected = run_sql(awkward_dir, cleaning_sql.MERGED_HISTORY)
    assert_same_rows(merge_export(spark, export_path, out_dir), expected)
    rerun_df = merge_export(spark, export_path, out_dir)
    assert_same_rows(
        rerun_df.drop("merge_action"), expected.drop_columns("merge_action")
    )

    keys = frame(awkward_dir, "demand_history")[
        ["store_id", "product_id", "date_timestamp"]
    ]
    assert (
        len(read_parquet_output(f"{out_dir}/quarantine/version=0"))
        == keys.isna().any(axis=1).sum()
    )
    assert (
        read_parquet_output(f"{out_dir}/quarantine/version=1")
        .reason.str.startswith("missing ")
        .all()
    )


def test_upsert_rewrites_only_affected_partitions(spark, out_dir):
    table = KeyedTable(
        VersionedTable(spark, out_dir), ["date_timestamp"], period_days=1
    )

    def upsert(*rows):
        updates_df = create_local_dataframe(
            spark, rows, "date_timestamp bigint, revision int"
        )
        table.upsert(updates_df, precedence=["revision"])
        return set(table.live_folders())

    assert upsert() == set() and table.read().isEmpty()
    first_dirs = upsert((-SECONDS_PER_DAY, 5), (0, 5), (SECONDS_PER_DAY, 5))
    second_dirs = upsert((0, 6), (SECONDS_PER_DAY, 4), (2 * SECONDS_PER_DAY, 1))
    assert len(first_dirs & second_dirs) == 1 and upsert() == second_dirs
    current_df = table.read().select("date_timestamp", "revision")
    assert dict(current_df.collect()) == {
        -SECONDS_PER_DAY: 5,
        0: 6,
        SECONDS_PER_DAY: 5,
        2 * SECONDS_PER_DAY: 1,
    }


def test_committed_version_cannot_be_overwritten(spark, out_dir):
    table = VersionedTable(spark, out_dir)
    with pytest.raises(MissingInputError):
        table.read_latest()
    table.commit(spark.range(3), 0)
    with pytest.raises(FileExistsError):
        table.commit(spark.range(5), 0)
    assert table.read_latest().count() == 3
