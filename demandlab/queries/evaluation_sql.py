"""DuckDB reference SQL for the evaluation queries."""

from demandlab.queries.production_sql import REQUEST_FORECASTS
from demandlab.queries.shared_sql import (
    VALID_PREDICTIONS,
    VERDICT,
    bin_index_sql,
    finite_or_null_sql,
    forest_forecast_sql,
    histogram_sql,
    linear_forecast_sql,
    metrics_sql,
    bin_ranges_sql,
    round_columns_sql,
)

_ROUNDED_METRICS = round_columns_sql("r2", "rmse", "nrmse", "mae", "mape_pct")
_STORE_METRICS = metrics_sql(
    f"(FROM {VALID_PREDICTIONS} WHERE store_id NOTNULL)", "store_id, model_name"
)

TEST_RESIDUALS = f"""
    SELECT row_id, model_name, y AS objetivo, prediction, y - prediction AS residual
    FROM (SELECT row_id, {finite_or_null_sql("objetivo")} AS y FROM features_test) JOIN (
        SELECT *, 'Regresion Lineal' AS model_name
        FROM {linear_forecast_sql("features_test", "row_id", "linear", "prediction")}
        UNION ALL SELECT *, 'Random Forest' FROM {forest_forecast_sql("features_test", "row_id")}
    ) USING (row_id)
"""

MODEL_COMPARISON = f"""
    WITH scored AS (
        SELECT model_name, objetivo AS actual, prediction AS predicted
        FROM ({TEST_RESIDUALS}) WHERE objetivo IS NOT NULL
    )
    SELECT * REPLACE ({_ROUNDED_METRICS}) FROM (
        SELECT *, row_number() OVER (ORDER BY r2 DESC, model_name DESC) = 1 AS best_r2,
               row_number() OVER (ORDER BY rmse, model_name DESC) = 1 AS best_rmse,
               row_number() OVER (ORDER BY mae, model_name DESC) = 1 AS best_mae,
               {VERDICT} AS verdict
        FROM {metrics_sql("scored", "model_name")}
    )
"""

MODEL_CHOICE = f"""
    WITH comparison AS MATERIALIZED ({MODEL_COMPARISON})
    SELECT w.model_name AS winner, w.verdict,
           CASE w.verdict WHEN 'VERDE' THEN 'reliable for data like this'
                          WHEN 'ROJO' THEN 'not reliable for data like this'
                          ELSE 'usable with care, depending on the purpose' END AS meaning,
           w.r2, w.rmse, o.model_name AS runner_up, o.r2 AS runner_up_r2, o.rmse AS runner_up_rmse
    FROM comparison AS w JOIN comparison AS o ON w.best_r2 = NOT o.best_r2 WHERE w.best_r2
"""

PREDICTION_SUMMARY = f"""
    SELECT model_name, count(*) AS n_rows, count(y) AS n_actual, min(y) AS actual_min,
           max(y) AS actual_max, avg(y) AS actual_mean, count(p) AS n_predicted,
           min(p) AS predicted_min, max(p) AS predicted_max, avg(p) AS predicted_mean,
           count(*) FILTER (p < 0) AS n_negative
    FROM (
        SELECT DISTINCT *, {finite_or_null_sql("actual")} AS y, {finite_or_null_sql("predicted")} AS p FROM prediction_log
    ) GROUP BY ALL
"""

REGRESSION_METRICS = f"SELECT * REPLACE ({_ROUNDED_METRICS}) FROM {metrics_sql(VALID_PREDICTIONS, 'model_name')}"

_RESIDUALS = f"(SELECT model_name, actual - predicted AS x FROM {VALID_PREDICTIONS})"

RESIDUAL_HISTOGRAMS = histogram_sql(_RESIDUALS, "model_name", 50, "n_rows")

ACTUAL_VS_PREDICTED = f"""
    SELECT model_name, {bin_index_sql("actual", 50)} AS actual_bin,
           CASE WHEN predicted < lo THEN -1 WHEN predicted > hi THEN 50
                ELSE {bin_index_sql("predicted", 50)} END AS predicted_bin,
           count(*) AS n_rows, lo AS range_lo, hi AS range_hi
    FROM {VALID_PREDICTIONS} JOIN {bin_ranges_sql(VALID_PREDICTIONS, "model_name", "actual")} USING (model_name)
    GROUP BY ALL
"""

STORE_VERDICTS = f"SELECT store_id, model_name, n_rows, r2, nrmse, {VERDICT} AS verdict FROM {_STORE_METRICS}"

STORE_WINNERS = f"""
    WITH measured AS (FROM {_STORE_METRICS} WHERE n_rows >= 2)
    SELECT store_id, l.r2 AS r2_linear, f.r2 AS r2_forest,
           if(f.r2 > l.r2, f.model_name, l.model_name) AS winner,
           if(f.rmse < l.rmse, f.model_name, l.model_name) AS best_rmse,
           if(f.mae < l.mae, f.model_name, l.model_name) AS best_mae
    FROM measured AS l JOIN measured AS f USING (store_id)
    WHERE l.model_name = 'Regresion Lineal' AND f.model_name = 'Random Forest'
"""

PRODUCTION_ACCURACY = f"""
    WITH actuals AS (
        SELECT request_id, first(actual ORDER BY reported_at DESC, actual DESC) AS actual
        FROM demand_reports WHERE isfinite(actual) GROUP BY ALL
    ),
    scored AS (
        SELECT actual, unnest(['linear', 'forest', 'winner']) AS model_name,
               unnest([yhat_linear, yhat_forest, yhat_winner]) AS predicted
        FROM ({REQUEST_FORECASTS}) JOIN actuals USING (request_id)
    )
    SELECT * EXCLUDE (nrmse) FROM {metrics_sql("scored", "model_name")}
"""
