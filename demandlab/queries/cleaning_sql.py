"""DuckDB reference SQL for the cleaning queries."""

from demandlab.queries.shared_sql import finite_or_null_sql, levels

_RECORD_COLUMNS = """
    store_id, product_id, category, region, inventory_level, units_sold, units_ordered,
    demand_forecast, price, discount, holiday_promotion, competitor_pricing, seasonality,
    date_timestamp
"""
_IS_DAY_FIRST = "regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')"
_EPOCH_SECONDS = f"""
    CASE WHEN {_IS_DAY_FIRST} AND year(try_strptime(date_text, '%d/%m/%Y')) BETWEEN 1678 AND 2261
         THEN epoch(try_strptime(date_text, '%d/%m/%Y'))::BIGINT END
"""
_FINITE_NUMBERS = ", ".join(
    f"{finite_or_null_sql(name)} AS {name}"
    for name in (
        "inventory_level units_sold units_ordered demand_forecast price discount competitor_pricing"
    ).split()
)


def _extract_numeric_id(column: str) -> str:
    return f"try_cast(nullif(regexp_extract({column}, '[0-9]+'), '') AS BIGINT)"


def normalise_text(expr: str) -> str:
    """Build SQL that trims and lowercases text, converting empty results to null."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"nullif(lower(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')), '')"


def _clean_category(expr: str) -> str:
    letters_expr = f"regexp_replace({normalise_text(expr)}, '[^a-z]', '', 'g')"
    typo_pattern = "^(electronics|furniture|clothing|toys|groceries)x$"
    return rf"nullif(regexp_replace({letters_expr}, '{typo_pattern}', '\1'), '')"


def clean_records_sql(source: str, key_columns: str) -> str:
    """Build SQL that selects ``key_columns`` and the cleaned record columns from a raw export."""
    return f"""
        SELECT {key_columns}, {_RECORD_COLUMNS} FROM (
            SELECT * REPLACE ({_FINITE_NUMBERS}, {_clean_category("category")} AS category,
                              {normalise_text("region")} AS region, {normalise_text("seasonality")} AS seasonality),
                   {_extract_numeric_id("store_code")} AS store_id, {_extract_numeric_id("product_code")} AS product_id,
                   {_EPOCH_SECONDS} AS date_timestamp
            FROM {source}
        )
    """


CLEAN_EXPORT = clean_records_sql("inventory_raw", "row_id")
FINITE_HISTORY = f"SELECT * REPLACE ({_FINITE_NUMBERS}) FROM demand_history"

DATE_PARSE_AUDIT = f"""
    SELECT date_text,
           CASE WHEN NOT {_IS_DAY_FIRST} THEN 'bad_format'
                WHEN {_EPOCH_SECONDS} IS NULL THEN 'impossible' ELSE 'parsed' END AS outcome,
           {_EPOCH_SECONDS} AS date_timestamp, count(*) AS n_rows
    FROM inventory_raw WHERE date_text IS NOT NULL GROUP BY date_text
"""

ID_SPELLING_AUDIT = f"""
    SELECT column_name, {_extract_numeric_id("level")} AS numeric_id, sum(n)::BIGINT AS n_rows,
           count(*) AS n_spellings, first(level ORDER BY n DESC, level) AS top_spelling
    FROM (
        SELECT column_name, level, count(*) AS n
        FROM {levels("inventory_raw", ["store_code", "product_code"])}
        WHERE level IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
"""

TEXT_CLEANUP_MAP = f"""
    SELECT column_name, level AS raw_value,
           CASE WHEN column_name = 'category' THEN {_clean_category("level")} ELSE {normalise_text("level")} END
           AS clean_value, count(*) AS n_rows
    FROM {levels("inventory_raw", ["category", "region", "seasonality"])}
    WHERE level IS NOT NULL GROUP BY ALL
"""

CLEANING_REPORT = f"""
    WITH clean AS ({CLEAN_EXPORT}),
    sets AS (SELECT count(*) AS n FROM clean GROUP BY {_RECORD_COLUMNS} HAVING n > 1)
    SELECT count(*) AS raw_rows, 15 AS raw_columns, count(*) AS clean_rows, 14 AS clean_columns,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM sets) AS duplicate_rows,
           (SELECT count(*) FROM sets) AS duplicate_groups,
           count(date_text) - count(date_timestamp) AS lost_dates,
           count(store_code) - count(store_id) AS lost_store_ids,
           count(product_code) - count(product_id) AS lost_product_ids,
           count(inventory_raw.category) - count(clean.category) AS lost_categories
    FROM inventory_raw JOIN clean USING (row_id)
"""

MERGED_HISTORY = f"""
    SELECT {_RECORD_COLUMNS},
           CASE WHEN NOT is_new THEN 'kept'
                WHEN bool_and(is_new) OVER same_key THEN 'inserted' ELSE 'replaced' END
           AS merge_action
    FROM (SELECT *, true AS is_new FROM ({CLEAN_EXPORT})
          UNION ALL SELECT *, false FROM ({FINITE_HISTORY}))
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date_timestamp IS NOT NULL
    WINDOW same_key AS (PARTITION BY store_id, product_id, date_timestamp)
    QUALIFY row_number() OVER (same_key ORDER BY is_new DESC, row_id DESC) = 1
"""

DUPLICATE_RECORDS = f"""
    SELECT row_id, min(row_id) OVER equal AS first_row_id, count(*) OVER equal AS group_size
    FROM ({FINITE_HISTORY}) WINDOW equal AS (PARTITION BY {_RECORD_COLUMNS}) QUALIFY group_size > 1
"""

MIXED_DATE_EXPORT = f"""
    WITH formats (date_format_no, form) AS (VALUES
        (1, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}'),
        (2, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]'),
        (3, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}} [0-9][0-9]:[0-9][0-9]')
    ),
    dates AS (
        SELECT row_id, date_format_no,
               try_strptime(date_text, ['%d/%m/%Y', '%Y-%m-%d', '%d/%m/%Y %H:%M']) AS moment
        FROM inventory_raw JOIN formats ON regexp_full_match(date_text, form)
        WHERE year(moment) BETWEEN 1678 AND 2261
    )
    SELECT * EXCLUDE (moment) REPLACE (epoch(moment)::BIGINT AS date_timestamp)
    FROM ({CLEAN_EXPORT}) LEFT JOIN dates USING (row_id)
"""
