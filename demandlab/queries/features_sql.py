"""DuckDB reference SQL for the feature queries."""

from demandlab.queries.shared_sql import (
    FEATURES,
    INPUTS,
    LEVELS,
    REQUESTS,
    features,
    finite_or_null_sql,
    levels,
    unpivot_numeric_sql,
    union,
)

REQUEST_FEATURES = f"SELECT request_id, {', '.join(FEATURES)} FROM {features(REQUESTS)}"

FOLD_ASSIGNMENT = """
    SELECT row_id, row_number() OVER (ORDER BY row_id) AS row_no,
           (ntile(5) OVER (ORDER BY row_id) - 1)::INT AS fold_no
    FROM features_train WHERE isfinite(objetivo)
"""

VOCABULARY = f"""
    SELECT row_number() OVER (
               ORDER BY list_position({list(LEVELS)}, column_name),
                        CASE WHEN column_name = 'holiday_promotion' THEN level::INT END NULLS LAST,
                        level NULLS LAST
           )::INT AS feature_no,
           column_name, level, column_name || '___' || coalesce(level, 'nan') AS feature_name,
           count(*) AS n_rows
    FROM {levels("demand_history", LEVELS)} GROUP BY column_name, level
"""

ENCODED_REQUESTS = f"""
    SELECT request_id, list(hit::DOUBLE ORDER BY feature_no) AS indicators,
           (4 - count(*) FILTER (hit))::INT AS n_unseen
    FROM (
        SELECT request_id, feature_no, sent.level IS NOT DISTINCT FROM known.level AS hit
        FROM {levels(REQUESTS, LEVELS, "request_id")} AS sent
        JOIN ({VOCABULARY}) AS known USING (column_name)
    ) GROUP BY ALL
"""

_IMPUTED_VALUES = f"""(
    SELECT *, coalesce(x, avg(x) OVER (PARTITION BY column_name)) AS filled
    FROM {unpivot_numeric_sql("demand_history", INPUTS, "row_id")}
)"""

SCALER_STATISTICS = f"""
    SELECT column_name, count(x) AS n_values, count(*) - count(x) AS n_missing,
           avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value,
           CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(filled) END AS std_value
    FROM {_IMPUTED_VALUES} GROUP BY ALL
"""

_SCALED_COLUMNS = ", ".join(
    f"max(z) FILTER (column_name = '{name}') AS {name}" for name in INPUTS
)

SCALED_REQUESTS = f"""
    SELECT request_id, {_SCALED_COLUMNS}
    FROM (
        SELECT request_id, column_name, coalesce(x, mean_value) AS filled, coalesce(
            CASE WHEN column_name = 'discount'
                 THEN (filled - min_value) / coalesce(nullif(max_value - min_value, 0), 1)
                 ELSE (filled - mean_value) / coalesce(nullif(std_value, 0), 1) END, 0) AS z
        FROM {unpivot_numeric_sql(REQUESTS, INPUTS, "request_id")}
        JOIN ({SCALER_STATISTICS}) USING (column_name)
    ) GROUP BY ALL
"""

INPUT_CORRELATIONS = f"""
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.filled, b.filled) END
           AS correlation
    FROM {_IMPUTED_VALUES} AS a JOIN {_IMPUTED_VALUES} AS b USING (row_id)
    WHERE list_position({INPUTS}, a.column_name) < list_position({INPUTS}, b.column_name)
    GROUP BY ALL
"""

_TRAINING_COLUMNS = union(f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal,
           count(*) FILTER ({name} NOT IN (0, 1) AND NOT isnan({name})) = 0 AS is_binary,
           count(*) FILTER ({name} = 1) AS n_ones
    FROM features_train
    """ for ordinal, name in enumerate([*FEATURES, "objetivo"], start=1))

INDICATOR_BLOCKS = f"""
    SELECT column_name, ordinal, is_binary, block_name,
           block_name IS NOT NULL AND count(*) OVER block > 1 AND ordinal = min(ordinal) OVER block
           AS is_baseline, n_ones
    FROM (
        SELECT *, CASE WHEN is_binary AND contains(column_name, '___')
                       THEN split_part(column_name, '___', 1) END AS block_name
        FROM {_TRAINING_COLUMNS}
    ) WINDOW block AS (PARTITION BY block_name)
"""

COMPONENT_GRID = f"""
    SELECT floor(2 * pc1)::BIGINT AS cell_1, floor(2 * pc2)::BIGINT AS cell_2,
           floor(2 * pc3)::BIGINT AS cell_3, count(*) FILTER (is_train) AS n_train,
           count(*) FILTER (NOT is_train) AS n_new, avg({finite_or_null_sql("objetivo")}) AS mean_objetivo
    FROM (SELECT *, true AS is_train FROM features_train
          UNION ALL BY NAME SELECT *, false AS is_train FROM features_new)
    GROUP BY ALL
"""
