"""DuckDB reference SQL for the profiling queries."""

from demandlab.queries.shared_sql import (
    INPUTS,
    MEASURES,
    iqr_fences_sql,
    finite_or_null_sql,
    histogram_sql,
    levels,
    unpivot_numeric_sql,
    union,
)
from demandlab.sources.schemas import CSV_HEADERS

_DIAGNOSTIC_VALUES = unpivot_numeric_sql(
    "demand_history", ["store_id", "product_id", *INPUTS]
)
_ALL_NUMERIC = [
    "store_id",
    "product_id",
    "holiday_promotion",
    "date_timestamp",
    *MEASURES,
]


def _export_cell_sql(ordinal: int, name: str) -> str:
    is_numeric = name in _ALL_NUMERIC
    text_expr, number_expr = (
        ("NULL::VARCHAR", finite_or_null_sql(name))
        if is_numeric
        else (name, "NULL::DOUBLE")
    )
    return f"""
        SELECT '{name}' AS column_name, {ordinal} AS ordinal,
               '{"numeric" if is_numeric else "categorical"}' AS kind,
               row_id, {text_expr} AS text_value, {number_expr} AS number_value
        FROM inventory_raw
    """


_EXPORT_CELLS = union(
    _export_cell_sql(*column) for column in enumerate(CSV_HEADERS, start=1)
)

COLUMN_PROFILE = f"""
    SELECT *, round_even(10000 * n_missing / n_rows, 0) / 100 AS missing_pct
    FROM (
        SELECT column_name, ordinal, kind, count(*) AS n_rows,
               count(*) - count(text_value) - count(number_value) AS n_missing
        FROM {_EXPORT_CELLS} GROUP BY ALL
    )
"""

FIRST_ROWS = f"""
    SELECT * REPLACE ({", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in MEASURES)})
    FROM inventory_raw ORDER BY row_id LIMIT 5
"""

DISTINCT_VALUES = f"""
    SELECT column_name, min(row_id) AS first_row_id, text_value, number_value, count(*) AS n_rows
    FROM {_EXPORT_CELLS} GROUP BY ALL
"""

NUMERIC_DIAGNOSTICS = f"""
    SELECT column_name,
           round_even(10000 * (count(*) - count(x)) / count(*), 0) / 100 AS missing_pct,
           q1, q3, count(*) FILTER (x < low OR x > high) AS outliers_n,
           coalesce(round_even(10000 * outliers_n / nullif(count(x), 0), 0) / 100, 0)
           AS outliers_pct
    FROM {iqr_fences_sql(_DIAGNOSTIC_VALUES)} GROUP BY column_name, q1, q3
"""

OUTLIER_VALUES = f"""
    SELECT row_id, column_name, x AS number_value,
           CASE WHEN x < low THEN 'low' ELSE 'high' END AS side,
           CASE WHEN x < low THEN low ELSE high END AS fence
    FROM {iqr_fences_sql(unpivot_numeric_sql("demand_history", MEASURES, "row_id"))} WHERE x < low OR x > high
"""

STORE_OUTLIER_DIAGNOSTICS = f"""
    SELECT store_id, column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, q1, q3,
           count(*) FILTER (x < low OR x > high) AS outliers_n
    FROM {iqr_fences_sql(unpivot_numeric_sql("demand_history", MEASURES, "store_id"), "store_id, column_name")}
    GROUP BY ALL
"""

NUMERIC_HISTOGRAMS = histogram_sql(
    f"(FROM {_DIAGNOSTIC_VALUES} WHERE x IS NOT NULL)", "column_name", 30, "n_values"
)

BOX_PLOTS = f"""
    SELECT column_name, count(x) AS n_values, q1, median, q3, avg(x) AS mean_value,
           least(min(x) FILTER (x >= low), q1) AS whisker_low,
           greatest(max(x) FILTER (x <= high), q3) AS whisker_high,
           count(*) FILTER (x < low) AS n_low, count(*) FILTER (x > high) AS n_high
    FROM {iqr_fences_sql(unpivot_numeric_sql("demand_history", _ALL_NUMERIC))} GROUP BY column_name, q1, median, q3
"""

CATEGORY_FREQUENCIES = f"""
    SELECT column_name, level, count(*) AS n_rows
    FROM {levels("demand_history", ["category", "region", "seasonality"])}
    WHERE level IS NOT NULL GROUP BY ALL
"""
