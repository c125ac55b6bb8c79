"""Tests for merges, tie-breaking and time bounds on small inputs with hand-computed results."""

from datetime import UTC, datetime, timedelta

import pytest

from demandlab.queries import cleaning, streams
from demandlab.sources import schemas
from demandlab.sources.tables import create_local_dataframe, table_path, write_table

NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)
SECONDS_PER_DAY = 86_400


@pytest.fixture
def folder(spark, tmp_path):
    """Return a factory that writes tables from partial rows, plus a model predicting 2 * price."""

    def write_tables(**tables: tuple) -> str:
        tables["saved_transform"] = (
            schemas.SAVED_TRANSFORM_SCHEMA,
            None,
            ("price", 0, 1, [1], []),
        )
        coefficients = ("winner", "Intercept", 0), ("winner", "pc1", 2)
        tables["saved_linear"] = (schemas.SAVED_LINEAR_SCHEMA, None, *coefficients)
        for name, (schema, columns, *rows) in tables.items():
            records = (
                dict(zip(columns.split() if columns else schema, row)) for row in rows
            )
            df = create_local_dataframe(spark, records, schemas.to_ddl(schema))
            write_table(df, table_path(tmp_path, name))
        return str(tmp_path)

    return write_tables


def test_latest_export_row_replaces_entire_stored_row(spark, folder):
    data_dir = folder(
        demand_history=(
            schemas.HISTORY_SCHEMA,
            "row_id store_id product_id date_timestamp price",
            (900, 1, 1, SECONDS_PER_DAY, 10),
            (1, 2, 1, SECONDS_PER_DAY, 20),
            (2, 2, 1, SECONDS_PER_DAY, 21),
            (3, None, 1, SECONDS_PER_DAY, 30),
        ),
        inventory_raw=(
            schemas.EXPORT_SCHEMA,
            "row_id store_code product_code date_text price",
            (6, "S001", "P1", "02/01/1970", None),
            (5, "S1", "P1", "2/1/1970", 11),
            (7, "S1", "P1", "1/2/1970", 12),
            (8, "S2", "P1", "1970-01-02", 22),
        ),
    )
    merged_df = cleaning.merge_export_into_history(spark, data_dir)
    actual_df = merged_df.select("store_id", "date_timestamp", "price", "merge_action")
    assert sorted(actual_df.collect()) == [
        (1, SECONDS_PER_DAY, None, "replaced"),
        (1, 31 * SECONDS_PER_DAY, 12, "inserted"),
        (2, SECONDS_PER_DAY, 21, "kept"),
    ]


def test_upsert_keeps_latest_request_and_breaks_ties_by_highest_id(spark, folder):
    data_dir = folder(
        scoring_requests=(
            schemas.REQUESTS_SCHEMA,
            "request_id requested_at store_id product_id date_timestamp price",
            (9, NOON, 1, 1, SECONDS_PER_DAY, 10),
            (1, NOON + ONE_MICROSECOND, 1, 1, SECONDS_PER_DAY, 11),
            (3, NOON, 2, 1, SECONDS_PER_DAY, 20),
            (2, NOON, 2, 1, SECONDS_PER_DAY, 21),
            (4, NOON, 2, None, SECONDS_PER_DAY, 30),
        )
    )
    forecasts_df = streams.stream_forecast_upsert(spark, data_dir)
    actual = sorted(forecasts_df.select("store_id", "request_id", "yhat").collect())
    assert actual == [(1, 1, 22), (2, 3, 40)]


def test_reports_match_within_inclusive_14_day_window_after_request(spark, folder):
    window_end = NOON + timedelta(days=14)
    timestamps = [
        NOON - ONE_MICROSECOND,
        NOON,
        window_end,
        window_end + ONE_MICROSECOND,
    ]
    reports = [(1, timestamp, 100 + i) for i, timestamp in enumerate(timestamps)]
    reports += [(1, NOON, 101), (1, NOON, None), (2, NOON, 7)]
    data_dir = folder(
        scoring_requests=(
            schemas.REQUESTS_SCHEMA,
            "request_id requested_at price",
            (1, NOON, 10),
        ),
        demand_reports=(schemas.REPORTS_SCHEMA, None, *reports),
    )
    matches_df = streams.stream_forecast_report_match(spark, data_dir)
    assert sorted(matches_df.select("actual", "residual").collect()) == [
        (101, 81),
        (102, 82),
    ]
