"""DuckDB reference SQL for the production queries."""

from demandlab.queries.cleaning_sql import CLEAN_EXPORT
from demandlab.queries.shared_sql import (
    FEATURES,
    INPUTS,
    LEVELS,
    REQUESTS,
    features,
    iqr_fences_sql,
    forest_forecast_sql,
    levels,
    linear_forecast_sql,
    all_linear_forecasts_sql,
    unpivot_numeric_sql,
    all_model_forecasts_sql,
)

LINEAR_SCORES = f"FROM features_new JOIN {linear_forecast_sql('features_new', 'row_id', 'linear')} USING (row_id)"
WINNER_SCORES = f"FROM features_new JOIN {linear_forecast_sql('features_new', 'row_id', 'winner')} USING (row_id)"
FOREST_SCORES = f"FROM features_new JOIN {forest_forecast_sql('features_new', 'row_id')} USING (row_id)"

REQUEST_FORECASTS = f"""
    SELECT request_id, store_id, product_id, date_timestamp, yhat_linear, yhat_forest, yhat_winner
    FROM {all_model_forecasts_sql(REQUESTS, "request_id")}
"""

EXPORT_FORECASTS = f"""
    WITH records AS MATERIALIZED {features(f"({CLEAN_EXPORT})")}
    SELECT row_id, store_id, product_id, date_timestamp, yhat
    FROM records JOIN {linear_forecast_sql("records", "row_id", "winner")} USING (row_id)
"""

EXPECTED_COLUMNS = f"""
    WITH models AS (
        SELECT model_name, (count(*) - 1)::INT AS n_features,
               coalesce(list(feature ORDER BY feature) FILTER (
                   NOT list_contains({["Intercept", "row_id", *FEATURES]}, feature)
               ), []) AS missing_features, len(missing_features) = 0 AS can_score
        FROM saved_linear GROUP BY model_name
    )
    SELECT models.*, count(yhat) AS n_scored, min(yhat) AS yhat_min, max(yhat) AS yhat_max,
           avg(yhat) AS yhat_mean
    FROM models LEFT JOIN {all_linear_forecasts_sql("features_new", "row_id")} AS scored
    ON can_score AND scored.model_name = models.model_name GROUP BY ALL
"""

REQUEST_DRIFT = f"""
    WITH history AS (
        SELECT column_name, avg(x) AS history_mean, stddev_pop(x) AS std, min(x) AS lowest,
               max(x) AS highest, low, high
        FROM {iqr_fences_sql(unpivot_numeric_sql("demand_history", INPUTS))} GROUP BY ALL
    )
    SELECT column_name, count(x) AS n_requests, count(*) - count(x) AS n_missing, history_mean,
           avg(x) AS request_mean, (avg(x) - history_mean) / nullif(std, 0) AS shift,
           CASE WHEN std IS NOT NULL THEN count(*) FILTER (x < low OR x > high) END AS n_outliers,
           CASE WHEN std IS NOT NULL THEN count(*) FILTER (x < lowest OR x > highest) END
           AS n_out_of_range
    FROM {unpivot_numeric_sql(REQUESTS, INPUTS)} JOIN history USING (column_name)
    GROUP BY column_name, history_mean, std
"""

UNSEEN_VALUES = f"""
    FROM {levels(REQUESTS, LEVELS, "request_id, store_id, requested_at")}
    JOIN saved_transform USING (column_name) WHERE level IS NULL OR NOT list_contains(levels, level)
"""

UNSEEN_LEVELS = f"""
    SELECT column_name, level, count(*) AS n_requests, count(DISTINCT store_id) AS n_stores,
           min(requested_at) AS first_requested_at
    FROM ({UNSEEN_VALUES}) GROUP BY ALL
"""
