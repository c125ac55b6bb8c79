"""Tests for forecast refreshes and monthly backtests, using a brute-force refit as a reference."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from demandlab.plans.history import get_history_table
from demandlab.plans.refresh import refresh_and_forecast
from demandlab.queries import training
from demandlab.queries.shared_sql import REQUESTS
from demandlab.sources.tables import table_paths
from tests import brute_force
from tests.helpers import frame, result, get_plan_operators, write_parquet


def refit_and_forecast(history: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    def build_features(records: pd.DataFrame) -> np.ndarray:
        indicators = brute_force.indicators(history, records, skip=1)
        return np.hstack([brute_force.scores(history, records), indicators])

    labelled = history.dropna(subset="demand_forecast")
    coefficients = brute_force.fit_least_squares(
        build_features(labelled), labelled.demand_forecast.to_numpy()
    )
    return brute_force.predict(coefficients, build_features(rows))


def test_refresh_is_idempotent(spark, awkward_dir, out_dir):
    paths = table_paths(
        awkward_dir, "inventory_raw", "demand_history", "scoring_requests"
    )
    runs = (
        result(refresh_and_forecast(spark, *paths, out_dir), "request_id")
        for _ in range(2)
    )
    pd.testing.assert_frame_equal(*runs, rtol=1e-10)


def test_refresh_shuffles_once_per_output_table(
    spark, tiny_dir, out_dir, written, capsys
):
    paths = table_paths(tiny_dir, "inventory_raw", "demand_history", "scoring_requests")
    refresh_and_forecast(spark, *paths, out_dir)
    store = get_history_table(spark, out_dir).store
    for path in (store.folder(0), store.folder(1), f"{out_dir}/forecasts"):
        exchanges = [
            op
            for op in get_plan_operators(written[path], capsys)
            if op.endswith("Exchange")
        ]
        assert exchanges == ["Exchange"]


def test_backtest_trains_on_prior_months_only(spark, data_dir):
    history = frame(data_dir, "demand_history")
    history = history[history.date_timestamp.between(-9_214_560_000, 9_214_646_399)]
    months = (
        pd.to_datetime(history.date_timestamp, unit="s").dt.to_period("M").dt.start_time
    )
    actual = result(training.monthly_backtest_job(spark, data_dir), "test_month")
    assert list(actual.test_month) == sorted(
        set(months[history.demand_forecast.notna()].dt.date)
    )
    for row in actual.itertuples():
        train = history[months.dt.date < row.test_month]
        test = history[months.dt.date == row.test_month].dropna(
            subset="demand_forecast"
        )
        assert (row.n_train, row.n_test) == (train.demand_forecast.count(), len(test))
        if row.n_train < 20:
            assert np.isnan([row.r2, row.rmse, row.mae]).all()
            continue
        errors = test.demand_forecast - refit_and_forecast(train, test)
        r2 = 1 - (errors**2).sum() / ((len(test) - 1) * test.demand_forecast.var())
        expected = [r2, (errors**2).mean() ** 0.5, errors.abs().mean()]
        assert_allclose([row.r2, row.rmse, row.mae], expected, rtol=1e-8, atol=1e-7)


def test_future_outlier_does_not_leak_into_earlier_months(spark, tiny_dir, tmp_path):
    history = frame(tiny_dir, "demand_history")
    future_outlier = history.dropna()[:1].assign(
        date_timestamp=4e9, price=1e15, region="a first level"
    )
    write_parquet(
        tmp_path / "demand_history.parquet", pd.concat([history, future_outlier])
    )
    before, after = (
        training.monthly_backtest_job(spark, str(path)) for path in (tiny_dir, tmp_path)
    )
    pd.testing.assert_frame_equal(
        result(before, "test_month"), result(after, "test_month")[:-1], rtol=1e-9
    )
