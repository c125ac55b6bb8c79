"""Tests for row-level expressions, checked against examples and Python's standard parsers."""

import csv
import itertools
import math
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlab.functions.csv_fields import split_fields
from demandlab.functions.dates import (
    matched_format_index,
    date_seconds,
    day_first_seconds,
)
from demandlab.functions.metrics import verdict
from demandlab.functions.numbers import round_half_even
from demandlab.functions.sql import literal
from demandlab.operators.cleaning import clean_records
from demandlab.operators.evaluation import compute_grouped_metrics
from demandlab.sources.tables import create_local_dataframe
from tests.helpers import evaluate_expression


def test_day_first_parsing_matches_datetime(spark):
    def to_epoch_seconds(day, month, year):
        try:
            midnight = datetime(year, month, day, tzinfo=UTC)
        except ValueError:
            return None
        return midnight.timestamp() if 1678 <= year <= 2261 else None

    years = [0, 1677, 1678, 1900, 2000, 2023, 2024, 2261, 2262]
    dates = list(itertools.product(range(33), range(14), years))
    date_strings = [f"{day}/{month:02}/{year:04}" for day, month, year in dates]
    assert evaluate_expression(spark, day_first_seconds("x"), date_strings) == [
        to_epoch_seconds(*date) for date in dates
    ]


def test_split_fields_matches_csv_module_on_valid_lines(spark):
    lines = ["".join(chars) for chars in itertools.product('a ,"', repeat=6)]
    parsed = dict(
        zip(lines, evaluate_expression(spark, split_fields("x"), lines), strict=True)
    )
    valid = {line: fields for line, fields in parsed.items() if fields is not None}
    assert all('"' in line for line in parsed.keys() - valid.keys())
    assert list(valid.values()) == list(csv.reader(valid, strict=True))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1))
)
def test_values_round_trip_as_sql_literals(spark, values):
    values += ["'); DROP TABLE x; --", "${env:HOME}", "\\"]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_rounding_matches_numpy(spark):
    values = np.arange(-2000, 2000) / 800
    actual = evaluate_expression(
        spark, round_half_even("x", 2), values.tolist(), "double"
    )
    assert actual == values.round(2).tolist()


def test_verdict_thresholds(spark):
    expected_verdicts = {
        (0.7, 0.5): "VERDE",
        (0.4, 0.1): "AMARILLO",
        (0.69, 0.9): "AMARILLO",
        (0.2, 0.8): "AMARILLO",
        (0.5, None): "AMARILLO",
        (0.9, 0.81): "ROJO",
        (0.39, 0.5): "ROJO",
        (1.0, None): "ROJO",
    }
    actual = evaluate_expression(
        spark, verdict("x[0]", "x[1]"), list(expected_verdicts), "array<double>"
    )
    assert actual == list(expected_verdicts.values())


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(0, 1), (10, 10), (-10, -8)],
            (3, 0.975, math.sqrt(5 / 3), math.sqrt(5 / 3) / 20, 1, 40),
        ),
        ([(2, 2), (2, 2)], (2, 1, 0, None, 0, 0)),
        ([(2, 1), (2, 3)], (2, 0, 1, None, 1, 50)),
        ([(2, 1)], (1, None, 1, None, 1, 50)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    metrics_df = compute_grouped_metrics(
        create_local_dataframe(spark, pairs, "actual double, predicted double")
    )
    assert tuple(metrics_df.drop("verdict").first()) == pytest.approx(expected)


def test_cleaning_skips_missing_columns_and_normalizes_extra_string_columns(spark):
    schema = "batch string, store_code string, note string"
    cleaned_df = clean_records(
        create_local_dataframe(spark, [("A ", "S1", " New ")], schema), keys=["batch"]
    )
    assert cleaned_df.first().asDict() == {"batch": "A ", "store_id": 1, "note": "new"}


def test_date_parsing_uses_first_format_yielding_valid_date(spark):
    formats = ("d/M/yyyy", "M/d/yyyy", "yyyy-MM-dd", "d.M.yyyy H:mm:ss", "yyyyMMdd")
    examples = {
        "2/1/2024": (1, datetime(2024, 1, 2)),
        "1/13/2024": (2, datetime(2024, 1, 13)),
        "2024-01-02": (3, datetime(2024, 1, 2)),
        "29.9.2024 2:30:59": (4, datetime(2024, 9, 29, 2, 30, 59)),
        "16780101": (5, datetime(1678, 1, 1)),
    }
    invalid = [
        "2024-1-2",
        "2023-02-29",
        "2262-01-01",
        "2024-01-02\n",
        "1x1x2024 0:00:00",
        None,
    ]
    date_strings = [*examples, *invalid, "1.1.2024 24:00:00"]
    expression = (
        f"struct({matched_format_index('x', formats)}, {date_seconds('x', formats)})"
    )
    expected = [
        (index, dt.replace(tzinfo=UTC).timestamp()) for index, dt in examples.values()
    ]
    assert (
        evaluate_expression(spark, expression, date_strings)
        == expected + [(None, None)] * 7
    )


@pytest.mark.parametrize("date_format", ["d/M/yy", "yyyy-MM", "d MMM yyyy"])
def test_ambiguous_or_unsupported_date_format_raises(date_format):
    with pytest.raises(ValueError):
        date_seconds("x", [date_format])
