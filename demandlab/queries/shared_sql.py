"""DuckDB SQL fragments shared by the ``*_sql`` modules.

This module imports nothing from the rest of the package, so it cannot inherit bugs from it.
"""

from collections.abc import Iterable

MEASURES = (
    "inventory_level units_sold units_ordered demand_forecast price discount competitor_pricing"
).split()
INPUTS = (
    "discount units_sold units_ordered inventory_level price competitor_pricing date_timestamp"
).split()
LEVELS = {
    "category": ["clothing", "electronics", "furniture", "groceries", "toys"],
    "region": ["east", "north", "south", "west"],
    "holiday_promotion": ["0", "1"],
    "seasonality": ["autumn", "spring", "summer", "winter"],
}
FEATURES = [f"pc{k}" for k in range(1, 6)] + [
    f"{column}___{level}" for column, levels in LEVELS.items() for level in levels
]

REQUESTS = "(SELECT DISTINCT * FROM scoring_requests)"
VALID_PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log WHERE isfinite(actual) AND isfinite(predicted))"
VERDICT = """
    CASE WHEN r2 >= 0.7 AND nrmse <= 0.5 THEN 'VERDE'
         WHEN (r2 >= 0.4 AND r2 < 0.7) OR (nrmse > 0.5 AND nrmse <= 0.8) THEN 'AMARILLO'
         ELSE 'ROJO' END
"""


def finite_or_null_sql(column: str) -> str:
    """Cast the column to double, replacing non-finite values with null."""
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def round_columns_sql(*columns: str) -> str:
    """Round the columns half-to-even to four decimal places, keeping their names."""
    return ", ".join(
        f"round_even({name} * 10000, 0) / 10000 AS {name}" for name in columns
    )


def utc_date_sql(column: str) -> str:
    """Convert a timestamp column to its UTC date."""
    return f"make_timestamp(epoch_us({column}))::DATE"


def union(selects: Iterable[str]) -> str:
    """Combine SELECT statements into a UNION ALL subquery."""
    return "(" + " UNION ALL ".join(selects) + ")"


def unpivot_numeric_sql(
    table: str, columns: Iterable[str], id_columns: str = ""
) -> str:
    """Unpivot numeric columns into (column_name, x) rows, retaining ``id_columns``."""
    return union(
        f"SELECT '{name}' AS column_name, {finite_or_null_sql(name)} AS x, {id_columns} FROM {table}"
        for name in columns
    )


def levels(table: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Unpivot categorical columns into (column_name, level) rows, retaining ``id_columns``."""
    return union(
        f"SELECT '{name}' AS column_name, {name}::VARCHAR AS level, {id_columns} FROM {table}"
        for name in columns
    )


def iqr_fences_sql(table: str, keys: str = "column_name") -> str:
    """Add per-group quartiles and IQR fences to the output of ``unpivot_numeric_sql``."""
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM {table} JOIN (
            SELECT {keys}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
                   quantile_cont(x, 0.75) AS q3
            FROM {table} GROUP BY ALL
        ) USING ({keys})
    )"""


def bin_ranges_sql(table: str, key: str, value: str) -> str:
    """Compute each group's lo and hi bounds, padding both by 0.5 if they are equal."""
    margin = f"CASE WHEN min({value}) = max({value}) THEN 0.5 ELSE 0 END"
    return f"""(
        SELECT {key}, min({value}) - {margin} AS lo, max({value}) + {margin} AS hi
        FROM {table} GROUP BY ALL
    )"""


def bin_index_sql(value: str, n_bins: int) -> str:
    """Compute the zero-based bin index of a value between lo and hi."""
    return f"least(floor(({n_bins} * ({value} - lo)) / (hi - lo)), {n_bins - 1})::INT"


def histogram_sql(table: str, key: str, n_bins: int, count_column: str) -> str:
    """Compute a histogram of x for each group, including empty bins."""
    return f"""
        WITH limits AS {bin_ranges_sql(table, key, "x")},
        hits AS (
            SELECT {key}, {bin_index_sql("x", n_bins)} AS bin_no, count(*) AS n
            FROM {table} JOIN limits USING ({key}) GROUP BY ALL
        ),
        bins AS (SELECT *, unnest(range({n_bins}))::INT AS bin_no FROM limits)
        SELECT {key}, bin_no, lo + bin_no * (hi - lo) / {n_bins} AS bin_start,
               lo + (bin_no + 1) * (hi - lo) / {n_bins} AS bin_end, coalesce(n, 0) AS {count_column}
        FROM bins LEFT JOIN hits USING ({key}, bin_no)
    """


def metrics_sql(table: str, keys: str) -> str:
    """Compute per-group regression metrics from the actual and predicted columns."""
    return f"""(
        SELECT {keys}, count(*) AS n_rows,
               CASE WHEN count(*) < 2 THEN NULL
                    WHEN min(actual) = max(actual) THEN bool_and(e = 0)::INT
                    ELSE 1 - sum(e * e) / (var_pop(actual) * count(*)) END AS r2,
               sqrt(avg(e * e)) AS rmse,
               sqrt(avg(e * e)) / nullif(max(actual) - min(actual), 0) AS nrmse,
               avg(abs(e)) AS mae,
               100 * avg(abs(e / CASE WHEN actual = 0 THEN 1 ELSE actual END)) AS mape_pct
        FROM (SELECT *, actual - predicted AS e FROM {table}) GROUP BY ALL
    )"""


def features(table: str) -> str:
    """Append the 20 feature columns computed with saved_transform."""

    def transform_param_sql(field: str, column: str) -> str:
        return f"(SELECT {field} FROM saved_transform WHERE column_name = '{column}')"

    def component_term_sql(k: int, name: str) -> str:
        scaled = f"({finite_or_null_sql(name)} - {transform_param_sql('center', name)}) / {transform_param_sql('spread', name)}"
        return f"coalesce({transform_param_sql(f'loadings[{k}]', name)} * {scaled}, 0)"

    columns = [
        f"{' + '.join(component_term_sql(k, name) for name in INPUTS)} AS pc{k}"
        for k in range(1, 6)
    ]
    columns += [
        f"coalesce({column}::VARCHAR = '{level}', false)::DOUBLE AS {column}___{level}"
        for column, known_levels in LEVELS.items()
        for level in known_levels
    ]
    return f"(SELECT *, {', '.join(columns)} FROM {table})"


def _unpivot_features_sql(table: str, key: str) -> str:
    feature_columns = ", ".join(FEATURES)
    return f"(UNPIVOT (SELECT {key}, {feature_columns} FROM {table}) ON {feature_columns} INTO NAME feature VALUE x)"


def all_linear_forecasts_sql(table: str, key: str) -> str:
    """Compute yhat for each row and each model_name in saved_linear."""
    return f"""(
        SELECT {key}, model_name, sum(weight * x) AS yhat
        FROM (FROM {_unpivot_features_sql(table, key)} UNION ALL SELECT {key}, 'Intercept', 1 FROM {table})
        JOIN saved_linear USING (feature) GROUP BY ALL
    )"""


def linear_forecast_sql(
    table: str, key: str, model_name: str, output_column: str = "yhat"
) -> str:
    """Score each row with the named model from saved_linear."""
    return f"""(
        SELECT {key}, yhat AS {output_column} FROM {all_linear_forecasts_sql(table, key)}
        WHERE model_name = '{model_name}'
    )"""


def forest_forecast_sql(table: str, key: str, output_column: str = "prediction") -> str:
    """Score each row with saved_forest by traversing every tree and averaging the leaf values."""
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED (
            SELECT {key}, [{", ".join(FEATURES)}] AS x FROM {table}
        ),
        splits AS MATERIALIZED (
            SELECT *, list_position({FEATURES}, feature) AS i FROM saved_forest WHERE NOT is_leaf
        ),
        walk AS (
            SELECT {key}, unnest((SELECT list(node_id) FROM saved_forest WHERE node_depth = 0))
                   AS node_id
            FROM {table}
            UNION ALL
            SELECT {key}, CASE WHEN x[i] <= threshold THEN left_id ELSE right_id END
            FROM walk JOIN splits USING (node_id) JOIN inputs USING ({key})
        )
        SELECT {key}, avg(node_value) AS {output_column}
        FROM walk JOIN saved_forest USING (node_id) WHERE is_leaf GROUP BY ALL
    )"""


def all_model_forecasts_sql(table: str, key: str) -> str:
    """Append the features, yhat_linear, yhat_forest and yhat_winner to each row."""
    return f"""(
        WITH prepared AS MATERIALIZED {features(table)}
        FROM prepared
        JOIN {linear_forecast_sql("prepared", key, "linear", "yhat_linear")} USING ({key})
        JOIN {forest_forecast_sql("prepared", key, "yhat_forest")} USING ({key})
        JOIN {linear_forecast_sql("prepared", key, "winner", "yhat_winner")} USING ({key})
    )"""
