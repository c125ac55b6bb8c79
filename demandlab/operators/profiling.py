"""Data profiling: column types, missing values, distinct values and level counts.

Each operator reads each column once, and aggregates before it shuffles.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from demandlab.columns import ROW_ID
from demandlab.functions.numbers import percent
from demandlab.functions.sql import (
    array,
    literal,
    to_named_columns,
    literal_at,
    quote,
    struct,
)
from demandlab.operators.missing import null_if_missing_exprs, unpivot_numeric_columns


def classify_columns(df: DataFrame, key: str = ROW_ID) -> tuple[list[str], list[str]]:
    """Split non-key columns into (numeric, categorical). Only strings are categorical."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name != key}
    categorical_cols = [name for name, dtype in dtypes.items() if dtype == "string"]
    return [name for name in dtypes if name not in categorical_cols], categorical_cols


def build_summary_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Return one row per mapping of column names to aggregates, even if ``df`` is empty."""
    return df.selectExpr(f"{array(map(struct, row_exprs))} AS rows").selectExpr(
        "inline(rows)"
    )


def get_first_rows(
    df: DataFrame, n_rows: int = 5, key: str = ROW_ID, sample: DataFrame | None = None
) -> DataFrame:
    """Return the rows with the smallest keys, finding the cutoff first to enable data skipping.

    If a ``sample`` of ``df`` is given, its smallest keys provide an upper bound on the cutoff,
    so the search can skip all larger keys.
    """
    if sample is not None:
        sample_keys = sample.select(key).dropna().orderBy(key).take(n_rows)
        if sample_keys and len(sample_keys) == n_rows:
            df = df.where(
                f"{quote(key)} IS NULL OR {quote(key)} <= {literal(sample_keys[-1][0])}"
            )
    (cutoff_key,) = (
        df.select(key)
        .orderBy(key)
        .limit(n_rows)
        .selectExpr(f"max({quote(key)})")
        .first()
    )
    return df.where(f"{quote(key)} <= {literal(cutoff_key)}").orderBy(key).limit(n_rows)


def profile_columns(df: DataFrame, key: str = ROW_ID) -> DataFrame:
    """Report the ordinal position, type, row count and missing count of each non-key column."""
    return df.selectExpr(f"{profile_aggregate_expr(df, key)} AS rows").selectExpr(
        "inline(rows)"
    )


def profile_aggregate_expr(df: DataFrame, key: str = ROW_ID) -> str:
    """Build the ``profile_columns`` rows as one aggregate that can share another query's scan."""
    _, categorical_cols = classify_columns(df, key)
    row_exprs = (
        {
            "column_name": literal(name),
            "ordinal": str(ordinal),
            "kind": literal("categorical" if name in categorical_cols else "numeric"),
            "n_rows": "count(*)",
            "n_missing": f"count(*) - count({expr})",
            "missing_pct": percent(f"count(*) - count({expr})", "count(*)"),
        }
        for ordinal, (name, expr) in enumerate(
            null_if_missing_exprs(df.drop(key)).items(), start=1
        )
    )
    return array(map(struct, row_exprs))


def compute_value_counts(df: DataFrame, key: str = ROW_ID) -> DataFrame:
    """Compute the row count and first row ID for each distinct value of each non-key column.

    Missing values are grouped together, with null text_value and number_value.
    """

    def count_values(
        unpivoted_df: DataFrame,
        columns: Sequence[str],
        text_expr: str,
        number_expr: str,
    ) -> DataFrame:
        return (
            unpivoted_df.groupBy(*unpivoted_df.drop(key).columns)
            .agg(
                *to_named_columns(first_row_id=f"min({quote(key)})", n_rows="count(*)")
            )
            .selectExpr(
                f"{literal_at(columns, 'column_no')} AS column_name",
                "first_row_id",
                f"string({text_expr}) AS text_value",
                f"double({number_expr}) AS number_value",
                "n_rows",
            )
        )

    numeric_cols, categorical_cols = classify_columns(df, key)
    level_counts = count_values(
        unpivot_levels(df, categorical_cols, [key]), categorical_cols, "level", "NULL"
    )
    return level_counts.union(
        count_values(
            unpivot_numeric_columns(df, numeric_cols, [key]),
            numeric_cols,
            "NULL",
            "value",
        )
    )


def unpivot_levels(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep_cols``, column_no and level (the value as a string)."""
    levels_expr = array(f"string({quote(name)})" for name in columns)
    return df.selectExpr(
        *map(quote, keep_cols), f"posexplode({levels_expr}) AS (column_no, level)"
    )


def unpivot_value_counts(value_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``compute_value_counts`` rows for ``columns`` as column_no, level, value and n_rows."""
    column_no = f"int(array_position({array(map(literal, columns))}, column_name)) - 1"
    return value_counts.where(value_counts.column_name.isin(*columns)).selectExpr(
        f"{column_no} AS column_no",
        "text_value AS level",
        "number_value AS value",
        "n_rows",
    )


def count_levels(
    df: DataFrame, columns: Sequence[str], value_counts: DataFrame | None = None
) -> DataFrame:
    """Count rows for each non-null level of each column, matching levels exactly.

    Pass precomputed ``value_counts``, as from ``compute_value_counts``, to avoid scanning ``df``.
    """
    if value_counts is None:
        unpivoted_df = unpivot_levels(df, columns)
        count_expr = "count(*)"
    else:
        unpivoted_df = unpivot_value_counts(value_counts, columns)
        count_expr = "coalesce(sum(n_rows), 0)"
    return (
        unpivoted_df.where("level IS NOT NULL")
        .groupBy("column_no", "level")
        .agg(*to_named_columns(n_rows=count_expr))
        .selectExpr(
            f"{literal_at(columns, 'column_no')} AS column_name", "level", "n_rows"
        )
    )
