"""Missing-value handling. Null, NaN and infinite values are all treated as missing."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from demandlab.functions.numbers import finite_or_null, parse_number
from demandlab.functions.sql import to_select_exprs, any_of, array, literal, quote


def null_if_missing_exprs(df: DataFrame) -> dict[str, str]:
    """Map each column to an expression that converts missing values to null."""
    return {
        name: (
            finite_or_null(quote(name)) if dtype in ("double", "float") else quote(name)
        )
        for name, dtype in df.dtypes
    }


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.selectExpr(*to_select_exprs(null_if_missing_exprs(df)))


def get_null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a null in any key column, with a reason naming the first such column."""
    when_clauses = (
        f"WHEN {quote(name)} IS NULL THEN {literal(f'missing {name}')}" for name in keys
    )
    has_null_key = any_of(f"{quote(name)} IS NULL" for name in keys)
    return df.where(has_null_key).selectExpr(
        "*", f"CASE {' '.join(when_clauses)} END AS reason"
    )


def finite_double_exprs(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Map each column to an expression yielding a finite double or null. Strings are parsed."""
    dtypes = dict(df.dtypes)
    return {
        name: (
            parse_number(quote(name))
            if dtypes.get(name) == "string"
            else finite_or_null(quote(name))
        )
        for name in columns
    }


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep_cols``, column_no and value (null if missing).

    column_no is the index into ``columns``, which is cheaper to group by than the name.
    """
    values_expr = array(finite_double_exprs(df, columns).values())
    return df.selectExpr(
        *map(quote, keep_cols), f"posexplode({values_expr}) AS (column_no, value)"
    )
