"""Clean export rows into typed records and audit how cleaning affects their values."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from demandlab.columns import ROW_ID, TEXT_COLUMNS
from demandlab.functions.dates import (
    DAY_FIRST_FORMAT,
    matched_format_index,
    date_seconds,
    day_first_seconds,
    is_day_first,
)
from demandlab.functions.sql import to_select_exprs, literal, to_named_columns, quote
from demandlab.functions.text import clean_category, clean_text, numeric_id
from demandlab.operators.missing import null_if_missing_exprs
from demandlab.operators.profiling import classify_columns, count_levels


class CleaningRule(NamedTuple):
    """The output column name and cleaning expression for one export column."""

    output: str
    expression: Callable[[str], str]


RULES = {
    "date_text": CleaningRule("date_timestamp", date_seconds),
    "store_code": CleaningRule("store_id", numeric_id),
    "product_code": CleaningRule("product_id", numeric_id),
    "category": CleaningRule("category", clean_category),
    "region": CleaningRule("region", clean_text),
    "seasonality": CleaningRule("seasonality", clean_text),
}
DROPPED_COLUMNS = ("weather_condition",)

_LOSS_COUNTERS = {
    "lost_dates": "date_text",
    "lost_store_ids": "store_code",
    "lost_product_ids": "product_code",
    "lost_categories": "category",
}


def clean_records(
    export_df: DataFrame,
    keys: Collection[str] = (ROW_ID,),
    date_formats: Sequence[str] = (DAY_FIRST_FORMAT,),
) -> DataFrame:
    """Clean batch or streaming export rows in a single projection, without dropping any.

    Unparseable values, non-finite values and values left empty by cleaning become null. Rules
    for missing columns are skipped. Other text columns, except ``keys``, are trimmed and
    lowercased. With multiple ``date_formats``, date_format_no identifies the first match.
    """
    column_exprs = _clean_columns(export_df, keys)
    if "date_text" in export_df.columns:
        column_exprs["date_timestamp"] = date_seconds("date_text", date_formats)
        if len(date_formats) > 1:
            column_exprs["date_format_no"] = matched_format_index(
                "date_text", date_formats
            )
    return export_df.selectExpr(*to_select_exprs(column_exprs))


def _clean_columns(export_df: DataFrame, keys: Collection[str] = ()) -> dict[str, str]:
    _, text_columns = classify_columns(export_df)
    column_exprs = {}
    for name, expr in null_if_missing_exprs(export_df).items():
        if name in RULES:
            column_exprs[RULES[name].output] = RULES[name].expression(expr)
        elif name not in DROPPED_COLUMNS:
            is_free_text = name in text_columns and name not in keys
            column_exprs[name] = clean_text(expr) if is_free_text else expr
    if "date_timestamp" in column_exprs:
        column_exprs["date_timestamp"] = column_exprs.pop("date_timestamp")
    return column_exprs


def clean_distinct_values(
    export_df: DataFrame,
    value_counts_df: DataFrame,
    date_formats: Sequence[str] = (DAY_FIRST_FORMAT,),
) -> DataFrame:
    """Derive the cleaned table's value counts from the export's ``compute_value_counts`` result.

    Each rule depends on a single value, so the export is not scanned. Returns column_name,
    text_value, number_value and n_rows. Raw values that clean to the same value stay in
    separate rows.
    """
    _, text_columns = classify_columns(export_df)
    column_exprs, source_columns = {}, {}
    for name in export_df.drop(ROW_ID).columns:
        value_column = "text_value" if name in text_columns else "number_value"
        column_exprs[name] = f"IF(column_name = {literal(name)}, {value_column}, NULL)"
        source_columns[RULES[name].output if name in RULES else name] = name
    if "date_text" in column_exprs:
        source_columns["date_timestamp"] = "date_text"
    # Store the column name and count in the row ID column, which cleaning leaves unchanged.
    wide_df = value_counts_df.selectExpr(
        f"struct(column_name, n_rows) AS {ROW_ID}", *to_select_exprs(column_exprs)
    )
    cleaned_df = clean_records(wide_df, date_formats=date_formats)

    def build_case_expr(names: Sequence[str], to_expr: Callable[[str], str]) -> str:
        cases = (
            f"WHEN {literal(source_columns[name])} THEN {to_expr(name)}"
            for name in names
        )
        return f"CASE {ROW_ID}.column_name {' '.join(cases)} END" if names else "NULL"

    numeric_columns, categorical_columns = (
        [n for n in names if n in source_columns]
        for names in classify_columns(cleaned_df)
    )
    return cleaned_df.selectExpr(
        f"string({build_case_expr(numeric_columns + categorical_columns, literal)}) AS column_name",
        f"string({build_case_expr(categorical_columns, quote)}) AS text_value",
        f"double({build_case_expr(numeric_columns, quote)}) AS number_value",
        f"{ROW_ID}.n_rows",
    ).where("column_name IS NOT NULL")


def cleaning_summary(export_df: DataFrame) -> DataFrame:
    """Return one row with the raw and cleaned shapes and counts of duplicates and nulled values."""
    clean_exprs = {
        name: expr for name, expr in _clean_columns(export_df).items() if name != ROW_ID
    }
    not_null_exprs = {
        counter: f"{quote(source)} IS NOT NULL"
        for counter, source in _LOSS_COUNTERS.items()
        if source in export_df.columns
    }
    loss_count_exprs = {
        counter: f"count_if({counter} AND {RULES[_LOSS_COUNTERS[counter]].output} IS NULL)"
        for counter in not_null_exprs
    }
    grouped_df = (
        export_df.selectExpr(*to_select_exprs(clean_exprs | not_null_exprs))
        .groupBy(*map(quote, clean_exprs))
        .agg(*to_named_columns(copies="count(*)", **loss_count_exprs))
    )
    return grouped_df.agg(
        *to_named_columns(
            raw_rows="coalesce(sum(copies), 0)",
            raw_columns=str(len(set(export_df.columns) - {ROW_ID})),
            clean_rows="coalesce(sum(copies), 0)",
            clean_columns=str(len(clean_exprs)),
            duplicate_rows="coalesce(sum(copies) FILTER (WHERE copies > 1), 0)",
            duplicate_groups="count_if(copies > 1)",
            **{
                counter: (
                    f"coalesce(sum({counter}), 0)"
                    if counter in loss_count_exprs
                    else "0L"
                )
                for counter in _LOSS_COUNTERS
            },
        )
    )


def audit_dates(export_df: DataFrame) -> DataFrame:
    """Return each date string with its row count and outcome: parsed, impossible or bad_format."""
    outcome_expr = (
        f"CASE WHEN NOT {is_day_first('date_text')} THEN 'bad_format'"
        " WHEN date_timestamp IS NULL THEN 'impossible' ELSE 'parsed' END"
    )
    return (
        export_df.where("date_text IS NOT NULL")
        .groupBy("date_text")
        .agg(
            *to_named_columns(
                n_rows="count(*)", date_timestamp=day_first_seconds("date_text")
            )
        )
        .selectExpr(
            "date_text", f"{outcome_expr} AS outcome", "date_timestamp", "n_rows"
        )
    )


def audit_codes(export_df: DataFrame) -> DataFrame:
    """Count the rows and distinct raw codes that map to each store and product ID."""
    return (
        count_levels(export_df, ["store_code", "product_code"])
        .groupBy("column_name", *to_named_columns(numeric_id=numeric_id("level")))
        .agg(
            *to_named_columns(
                n_rows="sum(n_rows)",
                n_spellings="count(*)",
                top_spelling="min(struct(-n_rows, level)).level",
            )
        )
    )


def audit_text(export_df: DataFrame) -> DataFrame:
    """Return each raw category, region and season value with its cleaned value and row count."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {RULES[name].expression('level')}"
        for name in TEXT_COLUMNS
    )
    return count_levels(export_df, TEXT_COLUMNS).selectExpr(
        "column_name",
        "level AS raw_value",
        f"CASE column_name {cases} END AS clean_value",
        "n_rows",
    )
