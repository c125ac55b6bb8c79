"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Whether a line ends inside quotes depends on whether it started inside them, so each line
preserves, toggles or overwrites the quote state. Running aggregates over these transitions
recover the state of every line, even when a large file is read by many tasks. A line with
invalid quoting resets the state to unquoted, so it cannot corrupt the rest of the file.
"""

from pyspark.sql import DataFrame

from demandlab.functions.csv_fields import ends_in_quotes, strip_bom_and_cr
from demandlab.functions.sql import to_named_columns
from demandlab.operators.csv_lines import LINE_KEY
from demandlab.operators.joins import (
    SizedDataFrame,
    lookup_join,
    checkpoint_and_measure,
)
from demandlab.runtime import checkpoint
from demandlab.sources.schemas import CSV_LINES_SCHEMA

BLOCK_LINES = 1_000_000

# A larger record is assumed to be many records merged by a stray quote.
MAX_RECORD_BYTES = 64 * 2**20

_BLOCK_KEY = ["file_name", "block"]
_RECORD_KEY = ["file_name", "record_no"]
_MERGE_EXPRESSIONS = {"sum": "{} + {}", "max": "greatest({}, {})"}


def join_quoted_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records, numbered by their first line, and the lines in unclosed quotes.

    Only files with a line break inside quotes need more than one pass.
    """
    content_expr = strip_bom_and_cr("line_text")
    transitions_df = lines_df.select(
        *LINE_KEY,
        *to_named_columns(
            block=f"line_no div {BLOCK_LINES}",
            n_bytes="octet_length(line_text) + 1",
            opens=ends_in_quotes(content_expr, starts_in_quotes=False),
            stays=ends_in_quotes(content_expr, starts_in_quotes=True),
        ),
    )
    multiline_files = checkpoint_and_measure(
        transitions_df.where("opens").select("file_name").distinct()
    )
    if not multiline_files.n_rows:
        return lines_df, lines_df.limit(0)
    fragments = _get_record_fragments(
        checkpoint(lookup_join(transitions_df, multiline_files, ["file_name"], "semi"))
    )

    fragment_lines_df = lookup_join(lines_df, fragments, LINE_KEY)
    text_expr = "array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\\n')"
    multiline_df = (
        fragment_lines_df.where("is_whole")
        .groupBy("file_name", "first_line")
        .agg(*to_named_columns(text=text_expr))
    )
    single_line_df = lookup_join(lines_df, fragments, LINE_KEY, "anti").select(
        *CSV_LINES_SCHEMA
    )
    return single_line_df.union(checkpoint(multiline_df)), fragment_lines_df.where(
        "NOT is_whole"
    ).select(*CSV_LINES_SCHEMA)


def _get_record_fragments(transitions_df: DataFrame) -> SizedDataFrame:
    """Find lines that are not complete records, with their record's first_line and is_whole."""
    lines_df = _add_running_aggregate(
        transitions_df, "sum", "int(opens AND NOT stays)", "flips"
    )
    # Pack the line number with the state in the low bit, so max() finds the latest overwrite.
    last_set_expr = "IF(opens = stays, 2 * line_no + (int(opens) + flips) % 2, 0)"
    lines_df = _add_running_aggregate(lines_df, "max", last_set_expr, "last_set")
    lines_df = lines_df.selectExpr("*", "(last_set + flips) % 2 = 0 AS ends")
    lines_df = checkpoint(
        _add_running_aggregate(lines_df, "sum", "int(ends)", "n_ended").selectExpr(
            *LINE_KEY, "n_bytes", "ends", "n_ended - int(ends) AS record_no"
        )
    )
    aggregates = to_named_columns(
        first_line="min(line_no)",
        is_whole=f"bool_or(ends) AND sum(n_bytes) <= {MAX_RECORD_BYTES}",
        is_single="bool_and(ends)",
    )
    records = checkpoint_and_measure(
        lines_df.groupBy(*_RECORD_KEY).agg(*aggregates).where("NOT is_single")
    )
    return checkpoint_and_measure(
        lookup_join(lines_df, records, _RECORD_KEY).select(
            *LINE_KEY, "first_line", "is_whole"
        )
    )


def _add_running_aggregate(
    lines_df: DataFrame, agg_func: str, value_expr: str, output_column: str
) -> DataFrame:
    """Add a per-file running sum or maximum in line order. ``value_expr`` must be non-negative."""
    preceding_window = "ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prefix_expr = f"coalesce({agg_func}(own) OVER (PARTITION BY file_name {preceding_window}), 0) AS carried"
    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        *to_named_columns(own=f"{agg_func}({value_expr})")
    )
    in_block_expr = f"{agg_func}({value_expr}) OVER (PARTITION BY file_name, block ORDER BY line_no)"
    return lookup_join(
        lines_df,
        checkpoint_and_measure(blocks_df.selectExpr(*_BLOCK_KEY, prefix_expr)),
        _BLOCK_KEY,
    ).selectExpr(
        *lines_df.columns,
        f"{_MERGE_EXPRESSIONS[agg_func].format('carried', in_block_expr)} AS {output_column}",
    )
