"""Type inference and profiling for incoming CSV columns outside the expected schema.

An extra column is numeric if all its non-missing values are numbers, and categorical otherwise.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from demandlab.errors import DemandLabError
from demandlab.functions.csv_fields import is_missing
from demandlab.functions.numbers import parse_number, percent
from demandlab.functions.sql import literal, to_named_columns, struct
from demandlab.functions.text import clean_text
from demandlab.operators.joins import lookup_join, checkpoint_and_measure

_COLUMN_KEYS = ["file_name", "column_no", "column_name", "kind"]


def _null_if_missing(field: str) -> str:
    return f"IF({is_missing(field)}, NULL, {field})"


def _has_text_expr(field: str) -> str:
    return f"bool_or({_null_if_missing(field)} IS NOT NULL AND {parse_number(field)} IS NULL)"


def with_extra_values(parsed_df: DataFrame) -> DataFrame:
    """Return accepted rows, adding cleaned values and per-file inferred types to ``extras``."""
    accepted_df = parsed_df.where("status = 'accepted'")
    type_expr = f"IF({_has_text_expr('field')}, 'categorical', 'numeric')"
    field = "get(fields, extra.column_no - 1)"
    field_structs = f"transform(extras, extra -> struct(extra.column_no AS column_no, {field} AS field))"
    types_df = (
        accepted_df.selectExpr("file_name", f"inline({field_structs})")
        .groupBy("file_name", "column_no")
        .agg(*to_named_columns(kind=type_expr))
        .groupBy("file_name")
        .agg(
            *to_named_columns(
                kinds="sort_array(collect_list(struct(column_no, kind))).kind"
            )
        )
    )
    struct_fields = {
        "column_no": "extra.column_no",
        "column_name": "extra.column_name",
        "kind": "kind",
        "text_value": f"IF(kind = 'numeric', NULL, {clean_text(_null_if_missing(field))})",
        "number_value": f"IF(kind = 'numeric', {parse_number(field)}, NULL)",
    }
    extras_expr = f"coalesce(zip_with(extras, kinds, (extra, kind) -> {struct(struct_fields)}), array())"
    typed_df = lookup_join(
        accepted_df, checkpoint_and_measure(types_df), ["file_name"], "left"
    )
    return typed_df.withColumn("extras", expr(extras_expr))


def profile_extra_columns(values_df: DataFrame) -> DataFrame:
    """Report the type, distinct count and missing count for each file and extra column."""
    has_value = "(text_value IS NOT NULL OR number_value IS NOT NULL)"
    aggregates = to_named_columns(
        n_rows="sum(count)",
        n_distinct=f"count_if({has_value})",
        n_missing=f"sum(IF({has_value}, 0, count))",
    )
    value_counts = values_df.groupBy(
        *_COLUMN_KEYS, "text_value", "number_value"
    ).count()
    profile = value_counts.groupBy(*_COLUMN_KEYS).agg(*aggregates)
    return profile.selectExpr("*", f"{percent('n_missing', 'n_rows')} AS missing_pct")


def build_extra_column_exprs(
    headers: DataFrame, parsed_df: DataFrame, reserved_names: Iterable[str]
) -> dict[str, str]:
    """Build an expression for each extra column, keyed by a unique name not in ``reserved_names``.

    Matching headers across files map to one column, whose type is inferred over all files.
    Files with no expected columns contribute no extras, since their first line is not a header.
    """
    header_counts = checkpoint_and_measure(
        headers.where("array_max(positions) > 0")
        .selectExpr("file_name", "inline(extras)")
        .groupBy("file_name", "column_name")
        .count()
        .groupBy("column_name")
        .agg(*to_named_columns(times="max(count)"))
    )
    if not header_counts.is_small:
        raise DemandLabError(
            f"the files' further headers take {header_counts.n_bytes} bytes"
        )
    if not header_counts.n_rows:
        return {}
    field_exprs = {}
    reserved_names = set(reserved_names)
    for header, n_occurrences in sorted(header_counts.frame.collect()):
        positions_expr = (
            f"filter(extras, extra -> extra.column_name = {literal(header)}).column_no"
        )
        for occurrence in range(n_occurrences):
            name = re.sub(r"[\W_]+", "_", header.casefold()).strip("_") or "unnamed"
            while name in reserved_names or name in field_exprs:
                name += "_extra"
            field_exprs[name] = f"get(fields, get({positions_expr}, {occurrence}) - 1)"
    accepted_df = parsed_df.where("status = 'accepted'")
    has_text = accepted_df.selectExpr(
        *map(_has_text_expr, field_exprs.values())
    ).first()
    return {
        name: _null_if_missing(field) if is_text else parse_number(field)
        for (name, field), is_text in zip(field_exprs.items(), has_text, strict=True)
    }
