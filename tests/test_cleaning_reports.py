"""Tests that cleaning reports built from intermediate job results match a full recomputation."""

import math

import pandas as pd
import pytest
from demandlab.operators.profiling import get_first_rows
from demandlab.sources.tables import create_local_dataframe, write_table
from tests.helpers import get_physical_plan, result

# Synthetic exports; the misspelt and unparseable values are intentional.
EDGE_CASE_EXPORTS = {
    "empty": ("row_id bigint, date_text string, region string, price double", []),
    "nulls and repeated ids": (
        "row_id bigint, date_text string, category string, price double",
        [
            (1, None, None, None),
            *[(2, "2024-01-02", "Toysx", -0.0)] * 2,
            (2, "2/1/2024", "1", 0.0),
        ],
    ),
    "only text": (
        "row_id bigint, region string",
        [(1, " East"), (2, "east"), (3, " ")],
    ),
    "only numbers": (
        "row_id bigint, price double",
        [(1, 2.5), (2, math.inf), (3, 2.5)],
    ),
    "further columns": (
        "row_id bigint, product_id int, date_text string, store_code string, product_code string,"
        " store_id string, date_timestamp bigint, `it's.new` boolean, text_value string,"
        " n_rows float, _source string",
        [
            (1, 7, "2/1/2024 10:30", "S1", "P2", " Shop", 5, True, "A", 0.1, "Till"),
            (2, 8, "soon", "S2", "p002", "SHOP", 6, None, " a", math.nan, None),
        ],
    ),
}


@pytest.mark.parametrize(
    "sampled", ["row_id % 7 = 3", "row_id < 3", "row_id IS NULL", "true"]
)
def test_sample_does_not_change_first_rows(spark, sampled):
    df = create_local_dataframe(
        spark, ([row_id] for row_id in (None, 2, *range(60, 0, -1))), "row_id bigint"
    )
    first_rows_df = get_first_rows(df, sample=df.where(sampled))
    assert first_rows_df.collect() == get_first_rows(df).collect()


def test_first_rows_pushes_down_upper_bound_from_sample(spark, out_dir, capsys):
    df = write_table(spark.range(100).toDF("row_id"), out_dir)
    first_rows_df = get_first_rows(df, sample=df.where("row_id % 10 = 0"))
    assert "LessThanOrEqual(row_id,40)" in get_physical_plan(first_rows_df, capsys)
