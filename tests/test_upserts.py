"""Tests that upserts shuffle once into balanced partitions, regardless of key distribution."""

from pathlib import Path

import pytest

from demandlab.plans.history import load_history, merge_export, get_history_table
from demandlab.sources import placement, versioned
from demandlab.sources.tables import create_local_dataframe, table_path
from demandlab.sources.versioned import KeyedTable, VersionedTable
from tests.helpers import assert_same_rows, result, get_plan_operators

SECONDS_PER_DAY = 86_400
TASK_ROWS = 500


@pytest.fixture
def table(spark, out_dir) -> KeyedTable:
    return KeyedTable(
        VersionedTable(spark, out_dir), ["item", "date_timestamp"], period_days=1
    )


@pytest.fixture
def task_sizes(monkeypatch, setting) -> list[int]:
    """Force small tasks and record the row count of each task in the most recent upsert."""
    monkeypatch.setattr(placement, "MIN_TASK_ROWS", TASK_ROWS)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    sizes = []

    def repartition_and_record_sizes(*args):
        partitioned_df = placement.place(*args)
        sizes[:] = result(
            partitioned_df.selectExpr("spark_partition_id() AS task")
        ).task.value_counts()
        return partitioned_df

    monkeypatch.setattr(versioned, "place", repartition_and_record_sizes)
    return sizes


def test_merge_shuffles_and_sorts_once(spark, tiny_dir, out_dir, written, capsys):
    load_history(spark, table_path(tiny_dir, "demand_history"), out_dir)
    merge_export(spark, table_path(tiny_dir, "inventory_raw"), out_dir)
    for version in (0, 1):
        operators = get_plan_operators(
            written[get_history_table(spark, out_dir).store.folder(version)], capsys
        )
        assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)
        assert "BroadcastExchange" not in operators


@pytest.mark.parametrize(
    ("item", "day"),
    [
        ("id", "id % 5"),
        ("id", "IF(id % 3 = 0, id % 5, 2)"),
        ("IF(id % 3 = 0, 0, id)", "IF(id % 3 = 0, 2, id % 5)"),
        ("IF(id % 3 = 0, NULL, id)", "IF(id % 3 = 0, 2, id % 5)"),
        ("id % 200", "id % 5"),
    ],
    ids=["even", "hot day", "hot key", "hot null", "mostly repeats"],
)
def test_upsert_balances_tasks_and_limits_file_count(
    spark, table, task_sizes, item, day
):
    updates_df = spark.range(0, 6000, 1, 4).selectExpr(
        f"{item} AS item",
        f"({day}) * {SECONDS_PER_DAY} AS date_timestamp",
        "id AS revision",
    )
    version = table.upsert(updates_df, precedence=["revision"])
    expected = (
        updates_df.dropna()
        .groupBy(*table.keys)
        .max("revision")
        .toDF(*updates_df.columns)
        .toArrow()
    )
    assert_same_rows(table.read().select(*updates_df.columns), expected)
    assert sum(task_sizes) == expected.num_rows and max(task_sizes) < 1.3 * TASK_ROWS
    part_files = list(Path(table.store.folder(version)).glob("period=*/*.parquet"))
    assert len(part_files) < len(task_sizes) + len(table.live_folders())


def test_single_row_upsert_into_large_partition_keeps_tasks_small(
    spark, table, task_sizes
):
    for n_rows in (4000, 1):
        updates_df = spark.range(n_rows).selectExpr(
            "id AS item", "0L AS date_timestamp"
        )
        table.upsert(updates_df, precedence=["updated_in"])
    assert sum(task_sizes) == 4001 and max(task_sizes) < 1.3 * TASK_ROWS
    assert dict(table.read().groupBy("updated_in").count().collect()) == {0: 3999, 1: 1}


def test_upsert_handles_null_keys_duplicates_and_extreme_timestamps(spark, table):
    def upsert(*rows):
        schema = "item bigint, date_timestamp bigint, row_id bigint, note string"
        table.upsert(
            create_local_dataframe(spark, rows, schema),
            precedence=["updated_in", "row_id"],
        )
        return sorted(table.read().collect())

    max_ts = 2**63 - 1
    assert upsert((None, 0, 1, "a"), (1, None, 2, "b"), (None, None, 3, None)) == []
    initial_rows = [
        (1, 0, 9, "c"),
        (1, 0, 9, "c"),
        (2, -max_ts, 4, "d"),
        (2, -max_ts, None, "e"),
    ]
    assert upsert(*initial_rows) == [(1, 0, 9, "c", 1, 1), (2, -max_ts, 4, "d", 1, 1)]
    merged = upsert(
        (1, 0, 5, None), (1, 0, 4, "f"), (3, max_ts, 5, ""), (None, 0, 6, "g")
    )
    assert merged == [
        (1, 0, 5, None, 2, 1),
        (2, -max_ts, 4, "d", 1, 1),
        (3, max_ts, 5, "", 2, 2),
    ]
    assert upsert() == merged
