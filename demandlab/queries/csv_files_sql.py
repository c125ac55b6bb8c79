"""DuckDB reference SQL for the CSV queries."""

from demandlab.queries.cleaning_sql import (
    FINITE_HISTORY,
    clean_records_sql,
    normalise_text,
)
from demandlab.queries.shared_sql import (
    MEASURES,
    finite_or_null_sql,
    all_model_forecasts_sql,
    union,
)
from demandlab.sources.schemas import CSV_HEADERS

_NUMERIC_COLUMNS = [*MEASURES, "holiday_promotion"]

# Field values that are parsed as null.
_NULL_TOKENS = """
    ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
     '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
"""

_PARSED_LINES = r"""(
    WITH bare AS (
        SELECT DISTINCT file_name, line_no,
               regexp_replace(regexp_replace(line_text, '\r$', ''), '^\x{FEFF}', '') AS text
        FROM inventory_lines
    ),
    cut AS (
        SELECT *, CASE
            WHEN text <> '' AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*')
            THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                  FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            END AS fields
        FROM bare
    )
    SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'empty'
                   WHEN len(fields) <= len(header) THEN 'accepted' ELSE 'bad' END AS status
    FROM cut LEFT JOIN (SELECT file_name, fields AS header FROM cut WHERE line_no = 1)
    USING (file_name)
)"""


def _field_sql(column: str) -> str:
    return f"fields[list_position(header, '{CSV_HEADERS[column]}')]"


def _numeric_field_sql(column: str) -> str:
    return _parse_number_sql(_field_sql(column))


def _parse_number_sql(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    number_expr = finite_or_null_sql(f"try_cast(trim({expr}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {number_expr} END"


def _typed_column_sql(column: str) -> str:
    if column in _NUMERIC_COLUMNS:
        return f"{_numeric_field_sql(column)} AS {column}"
    return f"CASE WHEN {_field_sql(column)} NOT IN {_NULL_TOKENS} THEN {_field_sql(column)} END AS {column}"


ACCEPTED_LINES = f"""
    SELECT file_name, line_no, {", ".join(map(_typed_column_sql, CSV_HEADERS))}
    FROM {_PARSED_LINES} WHERE status = 'accepted'
"""

CLEAN_LINES = clean_records_sql(f"({ACCEPTED_LINES})", "file_name, line_no")

FILE_VALIDATION = f"""
    SELECT *, list_has_all(['Weather Condition'], missing_columns) AS can_train,
           list_has_all(['Weather Condition', 'Demand Forecast'], missing_columns) AS can_score
    FROM (
        SELECT file_name, count(*) FILTER (status = 'accepted') AS n_accepted,
               count(*) FILTER (status = 'accepted' AND len(fields) < len(header)) AS n_short,
               count(*) FILTER (status = 'bad') AS n_quarantined,
               count(*) FILTER (status = 'empty') AS n_empty,
               first([name FOR name IN {sorted(CSV_HEADERS.values())}
                      IF NOT coalesce(list_contains(header, name), false)]) AS missing_columns
        FROM {_PARSED_LINES} GROUP BY file_name
    )
"""

FILE_TOTALS = f"""
    SELECT file_name, n_accepted, n_quarantined, count(demand_forecast) AS n_with_target,
           sum(demand_forecast) AS target_sum
    FROM ({FILE_VALIDATION}) LEFT JOIN ({ACCEPTED_LINES}) USING (file_name) GROUP BY ALL
"""

_NUMERIC_FIELDS = union(
    f"SELECT '{name}' AS column_name, {_field_sql(name)} AS field, {_numeric_field_sql(name)} AS x FROM accepted"
    for name in _NUMERIC_COLUMNS
)

NUMBER_COERCION_AUDIT = f"""
    WITH accepted AS MATERIALIZED (FROM {_PARSED_LINES} WHERE status = 'accepted')
    SELECT column_name, count(x) AS n_numbers, count(*) FILTER (field IN {_NULL_TOKENS}) AS n_missing,
           count(*) FILTER (field IS NULL) AS n_absent,
           count(*) FILTER (x IS NULL AND field NOT IN {_NULL_TOKENS}) AS n_unreadable
    FROM {_NUMERIC_FIELDS} GROUP BY ALL
"""

EXPORTED_HISTORY = f"""
    SELECT * REPLACE (nullif(category, '') AS category, nullif(region, '') AS region,
                      nullif(seasonality, '') AS seasonality)
    FROM ({FINITE_HISTORY})
"""

EXTRA_VALUES = f"""
    WITH cells AS (
        SELECT file_name, line_no, column_no::INT AS column_no, header[column_no] AS column_name,
               CASE WHEN fields[column_no] NOT IN {_NULL_TOKENS} THEN fields[column_no] END AS field
        FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM {_PARSED_LINES})
        WHERE status = 'accepted' AND (list_position(header, column_name) < column_no
                                       OR column_name NOT IN {tuple(CSV_HEADERS.values())})
    )
    SELECT * EXCLUDE (field, number, is_numeric),
           CASE WHEN is_numeric THEN 'numeric' ELSE 'categorical' END AS kind,
           CASE WHEN NOT is_numeric THEN {normalise_text("field")} END AS text_value,
           CASE WHEN is_numeric THEN number END AS number_value
    FROM (
        SELECT *, {_parse_number_sql("field")} AS number, bool_and(field IS NULL OR number IS NOT NULL)
               OVER (PARTITION BY file_name, column_no) AS is_numeric
        FROM cells
    )
"""

LINE_FORECASTS = f"""
    WITH records AS MATERIALIZED (
        SELECT row_number() OVER () AS record_no, * REPLACE (
            CASE WHEN holiday_promotion IN (0, 1) THEN holiday_promotion::INT END
            AS holiday_promotion
        )
        FROM ({CLEAN_LINES}) SEMI JOIN (FROM ({FILE_VALIDATION}) WHERE can_score) USING (file_name)
    )
    SELECT file_name, line_no, yhat_linear, yhat_forest, yhat_winner
    FROM {all_model_forecasts_sql("records", "record_no")}
"""
