"""Mean imputation and scaling of numeric features."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from demandlab.functions.numbers import finite_or_null
from demandlab.functions.sql import to_select_exprs, literal, quote
from demandlab.operators.missing import finite_double_exprs
from demandlab.operators.profiling import build_summary_rows


def compute_column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute non-missing and missing counts, mean, range and standard deviation per column.

    std_value is the population standard deviation after mean imputation. Imputed values add
    to the row count but not the squared deviations, so one pass is enough. Supports streaming.
    """

    def build_stat_exprs(name: str) -> dict[str, str]:
        col = quote(name)
        is_constant = f"min({col}) = max({col})"
        variance = f"var_pop({col}) * try_divide(count({col}), count(*))"
        return {
            "column_name": literal(name),
            "n_values": f"count({col})",
            "n_missing": f"count(*) - count({col})",
            "mean_value": f"IF({is_constant}, min({col}), avg({col}))",
            "min_value": f"min({col})",
            "max_value": f"max({col})",
            "std_value": f"IF({is_constant}, 0D, sqrt({variance}))",
        }

    numeric_df = df.selectExpr(*to_select_exprs(finite_double_exprs(df, columns)))
    return build_summary_rows(numeric_df, map(build_stat_exprs, columns))


def scale_expr(column: str, fill_value: float, offset: float, scale: float) -> str:
    """Build ``(x - offset) / scale`` for a column, imputing missing values with ``fill_value``."""
    imputed_expr = f"coalesce({finite_or_null(quote(column))}, {literal(fill_value)})"
    return f"(({imputed_expr} - {literal(offset)}) / {literal(scale)})"


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling statistics for one feature. A feature with no observed values scales to 0."""

    column_name: str
    n_values: int
    n_missing: int
    mean_value: float | None
    min_value: float | None
    max_value: float | None
    std_value: float | None

    def standardised(self) -> str:
        """Build the z-score expression. Constant features are only centred."""
        if not self.n_values:
            return "0D"
        return scale_expr(
            self.column_name, self.mean_value, self.mean_value, self.std_value or 1.0
        )

    def range_scaled(self) -> str:
        """Build the min-max expression mapping the fitted range to [0, 1], without clipping."""
        if not self.n_values:
            return "0D"
        value_range = self.max_value - self.min_value
        return scale_expr(
            self.column_name, self.mean_value, self.min_value, value_range or 1.0
        )


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> list[Scaler]:
    """Fit a scaler for each column, in the order given."""
    return [
        Scaler(**row.asDict())
        for row in compute_column_statistics(df, columns).collect()
    ]


def scale_inputs(
    df: DataFrame,
    scalers: Sequence[Scaler],
    keep_cols: Sequence[str],
    by_range: Collection[str] = (),
) -> DataFrame:
    """Impute and scale features, passing ``keep_cols`` through unchanged.

    Features in ``by_range`` are min-max scaled; the rest are standardised.
    """
    scaled_exprs = {
        scaler.column_name: (
            scaler.range_scaled()
            if scaler.column_name in by_range
            else scaler.standardised()
        )
        for scaler in scalers
    }
    return df.selectExpr(*map(quote, keep_cols), *to_select_exprs(scaled_exprs))
