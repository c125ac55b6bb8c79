"""DuckDB reference SQL for the final results of streaming queries with no batch equivalent."""

from demandlab.queries.cleaning_sql import DUPLICATE_RECORDS
from demandlab.queries.production_sql import REQUEST_FORECASTS, UNSEEN_VALUES
from demandlab.queries.shared_sql import (
    INPUTS,
    VALID_PREDICTIONS,
    REQUESTS,
    VERDICT,
    features,
    finite_or_null_sql,
    linear_forecast_sql,
    metrics_sql,
    utc_date_sql,
)

_WINNER_FORECASTS = f"""(
    WITH requests AS MATERIALIZED {features(REQUESTS)}
    FROM requests JOIN {linear_forecast_sql("requests", "request_id", "winner")} USING (request_id)
)"""

DUPLICATE_GROUPS = f"""
    SELECT first_row_id, max(row_id) AS last_row_id, count(*) AS n_rows
    FROM ({DUPLICATE_RECORDS}) GROUP BY ALL
"""

SCORED_REQUESTS = f"""
    SELECT request_id, requested_at, yhat_winner AS yhat, yhat_forest AS prediction
    FROM ({REQUEST_FORECASTS}) JOIN {REQUESTS} USING (request_id)
"""

CURRENT_FORECASTS = f"""
    SELECT store_id, product_id, date_timestamp, request_id, requested_at, yhat
    FROM {_WINNER_FORECASTS}
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id, date_timestamp
        ORDER BY requested_at DESC, request_id DESC
    ) = 1
"""

DAILY_QUALITY = f"""
    SELECT request_day, count(*) AS n_requests, count(*) FILTER (imputed) AS n_imputed,
           count(*) FILTER (unseen) AS n_unseen,
           count(*) FILTER (NOT imputed AND NOT unseen) AS n_sound
    FROM (
        SELECT {utc_date_sql("requested_at")} AS request_day,
               {" OR ".join(f"{finite_or_null_sql(name)} IS NULL" for name in INPUTS)} AS imputed,
               request_id IN (SELECT request_id {UNSEEN_VALUES}) AS unseen
        FROM {REQUESTS}
    ) GROUP BY ALL
"""

DAILY_METRICS = f"""
    WITH dated AS (SELECT *, {utc_date_sql("logged_at")} AS logged_day FROM {VALID_PREDICTIONS})
    SELECT model_name, logged_day, n_rows, r2, rmse, mae, nrmse, {VERDICT} AS verdict
    FROM {metrics_sql("dated", "model_name, logged_day")}
"""

REPORT_MATCHES = f"""
    SELECT request_id, reported_at, actual, requested_at, yhat, actual - yhat AS residual
    FROM (SELECT DISTINCT * FROM demand_reports WHERE isfinite(actual))
    JOIN {_WINNER_FORECASTS} USING (request_id)
    WHERE reported_at BETWEEN requested_at AND requested_at + INTERVAL 336 HOUR
"""
