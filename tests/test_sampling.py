"""Tests for sampling, splits and row numbering: exact sizes, bias and partitioning independence."""

import math

import numpy as np
import pytest

from demandlab.operators.ranking import RankSelector, number_rows
from demandlab.operators.sampling import (
    build_fold_expr,
    build_sample_condition,
    build_fraction_condition,
)
from demandlab.queries import features
from demandlab.sources.tables import create_local_dataframe
from tests.helpers import frame, result


def create_ids_df(spark, ids):
    return create_local_dataframe(spark, ([row_id] for row_id in ids), "row_id bigint")


def test_split_has_exact_sizes_and_no_position_or_store_bias(spark, data_dir):
    history = frame(data_dir, "demand_history")
    split = result(features.train_test_split(spark, data_dir), "row_id")
    assert split.row_id.equals(history.row_id)
    assert split.is_test.sum() == math.ceil(len(history) / 4)
    for group_key in (history.store_id, history.index * 10 // len(history)):
        groups = (
            split.is_test.groupby(group_key).agg(["mean", "size"]).query("size >= 100")
        )
        assert ((groups["mean"] - 0.25).abs() <= 2.5 / np.sqrt(groups["size"])).all()


@pytest.mark.parametrize(
    ("n_rows", "share", "expected"),
    [
        (0, 0.25, 0),
        (1, 0.25, 1),
        (100, 0.07, 7),
        (9, 0.0, 0),
        (9, 1.0, 9),
        (300_001, 0.25, 75_001),
    ],
)
def test_fractional_sample_size_is_rounded_up(spark, n_rows, share, expected):
    df = spark.range(n_rows).toDF("row_id")
    assert df.where(build_fraction_condition(df, share, seed=3)).count() == expected


@pytest.mark.parametrize(("n_rows", "expected"), [(0, 0), (40, 40), (5000, 100)])
def test_sample_size_is_exact_and_capped_at_row_count(spark, n_rows, expected):
    df = spark.range(n_rows).toDF("row_id")
    assert df.where(build_sample_condition(df, 100, seed=42)).count() == expected


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    ids_df = spark.range(2000).toDF("row_id")

    def sample_ids(df, seed):
        condition = f"{build_fraction_condition(df, 0.1, seed)} OR {build_sample_condition(df, 50, seed + 1)}"
        return set(result(df.where(condition)).row_id)

    assert (
        sample_ids(ids_df, 0)
        == sample_ids(ids_df.repartition(13), 0)
        != sample_ids(ids_df, 7)
    )


def test_rank_selector_handles_clustered_duplicate_and_extreme_values(spark):
    clustered = [
        2**60 + step * 3**power for step in range(1, 40) for power in (0, 9, 20, 30)
    ]
    values = sorted([-(2**63), 2**63 - 1, *clustered, *[-7] * 100])
    selector = RankSelector(create_ids_df(spark, values), "row_id")
    ranks = [1, 2, 50, *range(101, len(values), 17), len(values)]
    assert selector.values_at(ranks) == [values[rank - 1] for rank in ranks]


@pytest.mark.parametrize("n_rows", [3, 10, 1234])
def test_folds_are_contiguous_with_larger_folds_first(spark, n_rows):
    df = create_ids_df(spark, (i**3 - 500 for i in range(n_rows)))
    folds = result(
        df.selectExpr("row_id", f"{build_fold_expr(df)} AS fold"), "row_id"
    ).fold
    sizes = [len(part) for part in np.array_split(range(n_rows), 5)]
    assert folds.tolist() == np.repeat(range(5), sizes).tolist()


def test_row_numbers_are_consecutive_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(
        spark.range(5000).selectExpr("xxhash64(id) AS key"), ["key"], "place"
    )
    assert numbered_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert result(numbered_df, "key").place.tolist() == list(range(1, 5001))


def test_scatter_sample_matches_source_distributions(spark, data_dir):
    sample = result(features.component_scatter_sample(spark, data_dir), "row_id")
    for series, table_name in [("train", "features_train"), ("nuevos", "features_new")]:
        sampled = sample[sample.series == series].reset_index(drop=True)
        source = frame(data_dir, table_name).reindex(columns=sampled.columns[2:])
        assert sampled.sample_no.tolist() == list(range(1, min(1000, len(source)) + 1))
        assert sampled[source.columns].equals(source.merge(sampled.row_id))
        for column in ("row_id", "pc1", "pc2", "pc3"):
            ranks = [
                np.sort(rows[column]).searchsorted(source[column])
                for rows in (sampled, source)
            ]
            assert np.abs(ranks[0] / len(sampled) - ranks[1] / len(source)).max() <= 0.1
