"""Tests for random forest training and scoring: tree structure, accuracy and large models."""

import os
import time
from dataclasses import replace
from functools import partial
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from demandlab.errors import MissingColumnsError
from demandlab.models.forest import scoring
from demandlab.models.forest.scoring import Forest
from demandlab.models.store import load_forest, save_forest
from demandlab.operators import evaluation
from demandlab.queries import training
from demandlab.runtime import checkpoint
from demandlab.sources.tables import load
from tests.brute_force import (
    NON_BASELINE_FEATURES,
    load_labelled_data,
    fit_least_squares,
    compute_metrics,
    predict,
)
from tests.helpers import frame, get_physical_plan, result


def compute_linear_r2(data_dir: str) -> float:
    x, y = load_labelled_data(data_dir, "features_test", NON_BASELINE_FEATURES)
    return compute_metrics(
        y,
        predict(
            fit_least_squares(
                *load_labelled_data(data_dir, "features_train", NON_BASELINE_FEATURES)
            ),
            x,
        ),
    )["r2"]


def compute_squared_error(rows: pd.DataFrame) -> float:
    mean = np.average(rows.objetivo, weights=rows.weight)
    return float(rows.weight @ (rows.objetivo - mean) ** 2)


def test_held_out_accuracy_is_close_to_least_squares(spark, data_dir):
    predictions = result(training.train_forest_job(spark, data_dir), "row_id")
    _, targets = load_labelled_data(data_dir, "features_train", NON_BASELINE_FEATURES)
    assert_allclose(predictions.objetivo, frame(data_dir, "features_test").objetivo)
    assert predictions.prediction.between(targets.min(), targets.max()).all()
    labelled = predictions.dropna()
    margin = 0.1 if len(targets) >= 2000 else 0.3
    assert (
        compute_metrics(labelled.objetivo, labelled.prediction)["r2"]
        >= compute_linear_r2(data_dir) - margin
    )


def test_feature_importances_match_mllib(spark, tiny_dir):
    actual = result(training.forest_feature_importance(spark, tiny_dir), "place")
    train_df = evaluation.filter_labelled(load(spark, tiny_dir, "features_train"))
    mllib_model = RandomForestRegressor(
        labelCol="objetivo",
        numTrees=100,
        maxDepth=20,
        minInstancesPerNode=5,
        featureSubsetStrategy="4",
        seed=1,
    ).fit(
        VectorAssembler(
            inputCols=NON_BASELINE_FEATURES, outputCol="features"
        ).transform(train_df)
    )
    importances = actual.set_index("feature").importance
    assert_allclose(
        importances[NON_BASELINE_FEATURES],
        mllib_model.featureImportances.toArray(),
        atol=0.05,
    )
    assert importances.sum() == pytest.approx(1) and importances.is_monotonic_decreasing
    assert actual.place.tolist() == list(range(1, 17))


def test_summary_reports_100_binary_trees_within_max_depth(spark, sample_dir):
    trees = result(training.forest_tree_summary(spark, sample_dir), "tree_id")
    assert trees.tree_id.tolist() == list(range(1, 101)) and trees.depth.max() == 20
    assert trees.n_nodes.equals(2 * trees.n_leaves - 1)
    assert set(trees.features.explode()) == set(NON_BASELINE_FEATURES)


def test_forest_too_large_to_broadcast_scores_in_one_pass(
    spark, tiny_dir, monkeypatch, capsys
):
    nodes_df = load(spark, tiny_dir, "saved_forest")
    features_df = load(spark, tiny_dir, "features_new")
    broadcast_predictions = result(Forest(nodes_df).predict(features_df), "row_id")
    monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", 10_000)
    monkeypatch.setattr(scoring, "NODES_PER_TASK", 10_000)
    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    forest = Forest(nodes_df)
    assert result(forest.predict(features_df), "row_id").equals(broadcast_predictions)

    monkeypatch.delattr(type(spark.sparkContext), "addFile")
    plan = get_physical_plan(forest.predict(features_df), capsys)
    assert "features_new" in plan and plan.count(") ArrowEvalPython") == 1


def test_scoring_loads_one_shard_at_a_time_without_copying_trees(monkeypatch):
    n_nodes, allocated_bytes = 50_000, []

    def load_shard(*tree_ids: int) -> pa.Table:
        allocated_bytes.append(pa.total_allocated_bytes())
        columns = {"tree_id": tree_ids, "feature": [bytes(2 * n_nodes)] * 2}
        columns["threshold"] = [
            np.full(n_nodes, 1 / tree_id).tobytes() for tree_id in tree_ids
        ]
        return pa.table(columns | {"left": [bytes(4 * n_nodes)] * 2})

    monkeypatch.setattr(scoring, "VALUES_PER_PASS", 4)
    shard_loaders = [
        partial(load_shard, tree_id + 20, tree_id) for tree_id in range(20, 0, -1)
    ]
    sums = scoring._sum_leaf_values(
        shard_loaders, iter([(pa.array([-np.inf, None]),)] * 3)
    )
    expected = np.cumsum(1 / np.arange(1, 41))[-1]
    assert [batch.to_pylist() for batch in sums] == [[expected, None]] * 3
    shard = load_shard(1, 2)
    assert max(allocated_bytes) - allocated_bytes[0] < 2 * shard.nbytes
    packed = np.frombuffer(shard["threshold"].chunk(0).buffers()[2])
    assert np.shares_memory(scoring._tree_at(shard, 1).threshold, packed)


def test_large_trees_are_saved_one_per_file(spark, tiny_dir, out_dir, monkeypatch):
    nodes_df = load(spark, tiny_dir, "saved_forest")
    features_df = load(spark, tiny_dir, "features_new")
    forest = Forest(nodes_df.where("tree_id <= 12"))
    expected = result(forest.predict(features_df), "row_id")
    monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(scoring, "NODES_PER_TASK", forest.n_nodes // forest.n_trees)
    saved_forest = save_forest(out_dir, forest.nodes, NON_BASELINE_FEATURES)
    trees_per_file = [
        len(pq.read_table(path)) for path in Path(out_dir).glob("_trees/*.parquet")
    ]
    assert max(trees_per_file) == 1 and sum(trees_per_file) == forest.n_trees > 1
    assert result(saved_forest.predict(features_df), "row_id").equals(expected)


def test_saved_forest_scores_without_reprocessing_nodes(
    spark, tiny_dir, out_dir, monkeypatch
):
    nodes_df = load(spark, tiny_dir, "saved_forest")
    features_df = load(spark, tiny_dir, "features_new")
    expected = result(Forest(nodes_df).predict(features_df), "row_id")
    save_forest(out_dir, nodes_df, NON_BASELINE_FEATURES)
    monkeypatch.delattr(Forest, "_pack")
    monkeypatch.delattr(scoring.ForestSummary, "of")
    assert result(load_forest(spark, out_dir).predict(features_df), "row_id").equals(
        expected
    )


def test_predict_propagates_nulls_and_raises_on_missing_columns(spark, tiny_dir):
    forest = Forest(load(spark, tiny_dir, "saved_forest"))
    features_df = load(spark, tiny_dir, "features_new")
    with_nulls_df = features_df.selectExpr(
        "* EXCEPT (pc1)", "IF(pc1 > 0, pc1, NULL) AS pc1"
    )
    actual = result(forest.predict(with_nulls_df))
    assert actual.prediction.isna().equals(actual.pc1.isna())
    with pytest.raises(MissingColumnsError, match="pc1, pc2"):
        forest.predict(features_df.drop("pc2", "pc1"))


def test_leaderboard_ranks_all_five_models(spark, sample_dir):
    leaderboard = result(
        training.model_leaderboard(spark, sample_dir), "place"
    ).set_index("model_name")
    tuned = result(training.train_regularized_job(spark, sample_dir)).set_index(
        "model_name"
    )[1:]
    assert (
        leaderboard.place.tolist() == [1, 2, 3, 4, 5]
        and leaderboard.r2.is_monotonic_decreasing
    )
    assert leaderboard.r2["Regresion Lineal"] == pytest.approx(
        compute_linear_r2(sample_dir)
    )
    assert leaderboard.r2["Random Forest"] >= compute_linear_r2(sample_dir) - 0.1
    assert_allclose(leaderboard.rmse[tuned.index], tuned.rmse, atol=1e-4)
