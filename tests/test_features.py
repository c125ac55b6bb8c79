"""Tests for categorical encoding and PCA, checked against a brute-force decomposition."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from demandlab.columns import CATEGORICAL_INPUTS, NUMERIC_INPUTS, component_names
from demandlab.errors import InsufficientDataError, TooManyLevelsError
from demandlab.models.components import fit_components, suggest_component_counts
from demandlab.models.store import load_transform, save_transform
from demandlab.models.transform import FeatureTransform
from demandlab.operators import joins
from demandlab.operators.encoding import (
    CategoricalEncoder,
    describe_indicator_blocks,
    encode_vectors,
    fit_encoder,
    build_vocabulary,
)
from demandlab.queries import features
from demandlab.sources.tables import load, create_local_dataframe
from tests import brute_force
from tests.helpers import frame, result

PCA_COLUMNS = list(component_names(5))


def test_scree_and_loadings(spark, data_dir):
    ratios, loadings = brute_force.components(frame(data_dir, "demand_history"))
    scree = result(features.pca_scree(spark, data_dir), "component_no")
    assert_allclose(scree.explained_ratio, ratios, atol=1e-10)
    assert_allclose(scree.cumulative_ratio, ratios.cumsum(), atol=1e-10)
    assert scree.index[scree.is_k90].tolist() == [
        np.searchsorted(ratios.cumsum(), 0.90)
    ]
    assert scree.index[scree.is_k95].tolist() == [
        np.searchsorted(ratios.cumsum(), 0.95)
    ]
    assert scree.index[scree.is_elbow].tolist() == [np.diff(ratios, 2).argmin() + 1]

    actual = result(features.pca_loadings(spark, data_dir))
    matrix = actual.pivot(index="component_no", columns="column_name", values="loading")
    assert_allclose(matrix[list(NUMERIC_INPUTS)], loadings[:5], atol=1e-10)


def test_requests_are_projected_with_pca_fitted_on_history(spark, data_dir):
    history = frame(data_dir, "demand_history")
    requests = frame(data_dir, "scoring_requests").drop_duplicates("request_id")
    actual = result(
        features.pca_project_history_and_requests(spark, data_dir), "source_id"
    )
    train = actual[actual.series == "train"]
    new = actual[actual.series == "nuevos"]
    assert_allclose(train[PCA_COLUMNS], brute_force.scores(history, history), atol=1e-9)
    assert_allclose(train.objetivo, history.demand_forecast)
    assert_allclose(new[PCA_COLUMNS], brute_force.scores(history, requests), atol=1e-9)
    assert new.objetivo.isna().all()


def test_feature_job_fits_on_training_rows_only(spark, data_dir):
    history = frame(data_dir, "demand_history")
    actual = result(features.fit_features_job(spark, data_dir), "row_id")
    assert actual.row_id.equals(history.row_id)
    assert actual.is_test.sum() == -(-len(history) // 4)
    assert_allclose(
        actual[PCA_COLUMNS],
        brute_force.scores(history[~actual.is_test], history),
        atol=1e-9,
    )
    assert_allclose(actual.objetivo, history.demand_forecast)

    categoricals = history[list(CATEGORICAL_INPUTS)].astype(
        {"holiday_promotion": "Int64"}
    )
    levels_by_row = [
        [(name, None if pd.isna(value) else str(value)) for name, value in row.items()]
        for row in categoricals.to_dict("records")
    ]
    train_levels = {
        pair for i in np.flatnonzero(~actual.is_test) for pair in levels_by_row[i]
    }
    for labels, pairs in zip(actual.indicators, levels_by_row, strict=True):
        seen = (pair for pair in pairs if pair in train_levels)
        assert list(labels) == [
            f"{name}___{'nan' if x is None else x}" for name, x in seen
        ]


@pytest.mark.parametrize(
    ("ratios", "expected"),
    [
        ([0.5, 0.3, 0.1, 0.05, 0.05], {"k90": 3, "k95": 4, "elbow": 2}),
        ([0.3, 0.3, 0.3, 0.06, 0.04], {"k90": 3, "k95": 4, "elbow": 3}),
        ([0.25] * 4, {"k90": 4, "k95": 4, "elbow": 2}),
        ([0.92, 0.08], {"k90": 1, "k95": 2, "elbow": 1}),
    ],
)
def test_suggested_component_counts(ratios, expected):
    assert suggest_component_counts(ratios) == expected


def test_constant_and_all_nan_columns_explain_no_variance(spark):
    df = spark.range(10).selectExpr(
        "id AS moving", "0.1D AS fixed", "double('nan') AS absent"
    )
    components = fit_components(df, df.columns)
    assert components.explained_ratios().tolist() == [1, 0, 0]
    assert [correlation for *_, correlation in components.correlation_pairs()] == [
        None
    ] * 3

    transform = FeatureTransform.from_fit(components, CategoricalEncoder({}), 3)
    new_df = create_local_dataframe(
        spark, [(4.5, 0.1, 99.0)], "moving double, fixed double, absent double"
    )
    assert tuple(transform.apply(new_df, []).first()) == (0, 0, 0)
    with pytest.raises(InsufficientDataError):
        fit_components(df, ["fixed", "absent"]).explained_ratios()


def test_transform_round_trips_through_save_and_load(spark, awkward_dir, out_dir):
    history_df = load(spark, awkward_dir, "demand_history")
    encoder = fit_encoder(history_df, CATEGORICAL_INPUTS)
    transform = FeatureTransform.from_fit(
        fit_components(history_df, NUMERIC_INPUTS), encoder, 3
    )
    save_transform(spark, out_dir, transform)
    assert load_transform(spark, out_dir) == transform

    encoded = result(transform.apply(history_df, []))
    assert len({name.casefold() for name in encoded.columns}) == len(transform.features)
    assert (encoded[transform.indicators].sum(axis=1) == 4).all()


def test_encoder_raises_instead_of_truncating_levels(spark, monkeypatch):
    df = spark.range(3000)
    assert fit_encoder(df, ["id"]).levels == {"id": list(map(str, range(3000)))}
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    with pytest.raises(TooManyLevelsError):
        fit_encoder(df, ["id"])


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 2**26])
def test_high_cardinality_vectors_have_one_entry_per_level(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    vocabulary = build_vocabulary(
        spark.range(120_000).selectExpr("id AS a", "string(NULL) AS b"), ["a", "b"]
    )
    new_df = create_local_dataframe(
        spark, [(7, None), (-1, None), (119_999, "x")], "a bigint, b string"
    )
    actual = result(encode_vectors(new_df, vocabulary, ["a", "b"], ["a"]), "a")
    assert {len(vector) for vector in actual.indicators} == {120_001}
    active_indices = [np.flatnonzero(vector).tolist() for vector in actual.indicators]
    assert active_indices == [
        [120_000],
        [7, 120_000],
        [119_999],
    ] and actual.n_unseen.tolist() == [1, 0, 1]


def test_scatter_figures_aggregate_training_rows_by_cell(spark, data_dir):
    history = frame(data_dir, "demand_history")
    cell_columns = ["cell_1", "cell_2", "cell_3"]
    history[cell_columns] = np.floor(2 * brute_force.scores(history, history, 3))
    actual = result(features.fit_scatter_figures(spark, data_dir), *cell_columns)
    for figure, axes in [("2d", cell_columns[:2]), ("3d", cell_columns)]:
        expected = history.groupby(axes).demand_forecast.agg(["size", "count", "mean"])
        figure_rows = (
            actual[actual.figure == figure]
            .drop(columns="figure")
            .dropna(axis=1, how="all")
        )
        assert_allclose(figure_rows, expected.reset_index())


def test_binary_column_detection_ignores_missing_values(spark):
    rows = [(0.0, None, 0.5, 1.0, 1.0), (float("nan"), None, 1.0, 0.0, 0.0)]
    schema = "a___x double, a___y double, a___z double, b___x double, flag double"
    actual = result(
        describe_indicator_blocks(create_local_dataframe(spark, rows, schema))
    )
    assert actual.is_binary.tolist() == [True, True, False, True, True]
    assert actual.block_name.tolist() == ["a", "a", None, "b", None]
    assert actual.is_baseline.tolist() == [True, False, False, False, False]
