"""Scalability tests for large, skewed tables: query plans, join strategies and checkpoints."""

import re
import subprocess
import sys
from types import SimpleNamespace

import pytest

from demandlab import runtime
from demandlab.errors import DemandLabError
from demandlab.models.store import load_linear, load_transform
from demandlab.operators import joins
from demandlab.operators.cleaning import clean_records
from demandlab.queries import (
    cleaning,
    cleaning_sql,
    csv_files,
    csv_files_sql,
    evaluation,
    evaluation_sql,
    profiling,
    streams,
    streams_sql,
)
from demandlab.sources.tables import JobOutputs, load, table_path
from tests.helpers import assert_same_rows, get_physical_plan, result, run_sql


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch, setting):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(0, 900, 1, 9).selectExpr(
        "id", "nullif(IF(id < 600, id % 3, id), 2) AS key"
    )
    lookup_df = spark.range(0, 800, 2).selectExpr("id AS key", "-id AS found")
    salted_df = joins.lookup_join(
        skewed_df, joins.checkpoint_and_measure(lookup_df), ["key"], how
    )
    assert_same_rows(salted_df, skewed_df.join(lookup_df, "key", how).toArrow())


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 6400, 1, 64).selectExpr("0L AS id")
    joined_df = joins.lookup_join(
        duplicates_df, joins.checkpoint_and_measure(spark.range(5)), ["id"]
    )
    partition_ids = result(joined_df.selectExpr("spark_partition_id() AS task")).task
    assert len(partition_ids) == 6400 and partition_ids.value_counts().max() < 6400 / 3


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (csv_files.csv_file_validation, csv_files_sql.FILE_VALIDATION),
        (profiling.duplicate_rows, cleaning_sql.DUPLICATE_RECORDS),
        (evaluation.residual_histograms, evaluation_sql.RESIDUAL_HISTOGRAMS),
        (streams.stream_forecast_report_match, streams_sql.REPORT_MATCHES),
    ],
    ids=["headers", "duplicates", "ranges", "reports"],
)
def test_results_do_not_depend_on_broadcasts(spark, awkward_dir, query, sql):
    assert_same_rows(query(spark, awkward_dir), run_sql(awkward_dir, sql))


@pytest.mark.parametrize(("n_rows", "n_keys"), [(10, 1000), (1000, 10)])
def test_join_stored_tables_broadcasts_smaller_side(
    spark, setting, monkeypatch, capsys, n_rows, n_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = joins.join_stored_tables(
        spark.range(n_rows), spark.range(n_keys), ["id"]
    )
    build_side = "BuildLeft" if n_rows < n_keys else "BuildRight"
    assert (
        f"BroadcastHashJoin Inner {build_side}" in get_physical_plan(joined_df, capsys)
        and joined_df.count() == 10
    )


def test_lookup_byte_size_includes_nested_values(spark):
    nested_df = spark.range(2).selectExpr(
        "struct(array(repeat('x', 50000)) AS texts) AS record"
    )
    lookup = joins.checkpoint_and_measure(nested_df)
    assert lookup.n_rows == 2 and lookup.n_bytes > 100_000


def test_cleaning_and_linear_scoring_avoid_shuffles_and_python_udfs(
    spark, tiny_dir, capsys
):
    transform = load_transform(spark, table_path(tiny_dir, "saved_transform"))
    model = load_linear(spark, table_path(tiny_dir, "saved_linear"), "winner")
    features_df = transform.apply(
        clean_records(load(spark, tiny_dir, "inventory_raw")), ["row_id"]
    )
    plan = get_physical_plan(model.predict(features_df), capsys)
    assert not re.search("Exchange|Python|weather_condition|demand_forecast", plan)


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (profiling.category_frequencies, "price"),
        (profiling.numeric_histograms, "category"),
        (profiling.approx_outlier_fences, "date_text"),
        (evaluation.regression_metrics, "store_id"),
        (evaluation.approx_residual_quantiles, "logged_at"),
        (evaluation.store_model_winners, "product_id"),
    ],
)
def test_summaries_prune_columns_and_aggregate_before_shuffle(
    spark, tiny_dir, capsys, query, unread
):
    plan = get_physical_plan(query(spark, tiny_dir), capsys)
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert unread not in plan
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_filters_are_pushed_down_to_scan(spark, tiny_dir, capsys):
    plan = get_physical_plan(evaluation.store_model_winners(spark, tiny_dir), capsys)
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert "IsNotNull(store_id)" in pushed_filters and "In(model_name" in pushed_filters


def test_checkpoints_and_scratch_paths_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    runtime.checkpoint(session.range(3))
    assert list(tmp_path.glob("*/rdd-*"))
    assert str(tmp_path) in runtime.new_scratch_path(session, "job")
    assert len(list(tmp_path.iterdir())) == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(DemandLabError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_preferred_settings_respect_session_overrides_and_restore_conf(spark, setting):
    overridden_key, unset_key, *_ = runtime.DEFAULT_SPARK_CONF
    setting(overridden_key, "9000")
    with runtime.preferred_settings(spark):
        assert spark.conf.get(overridden_key) == "9000"
        assert spark.conf.get(unset_key) == runtime.DEFAULT_SPARK_CONF[unset_key]
    assert (spark.conf.get(overridden_key), spark.conf.get(unset_key, None)) == (
        "9000",
        None,
    )


def test_mixed_date_cleaning_caps_codegen_method_size_at_jit_limit(
    spark, tiny_dir, monkeypatch
):
    key = "spark.sql.codegen.hugeMethodLimit"
    limits = {}
    original_write = JobOutputs.table

    def record_limit_and_write(outputs, name, table):
        limits[name] = int(spark.conf.get(key))
        return original_write(outputs, name, table)

    monkeypatch.setattr(JobOutputs, "table", record_limit_and_write)
    original_conf = spark.conf.getAll
    cleaning.clean_mixed_date_export(spark, tiny_dir)
    assert limits["clean"] <= 8000 and spark.conf.getAll == original_conf
