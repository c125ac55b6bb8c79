"""From the numbered lines of dropped CSV files to typed rows and a quarantine.

Every file has its own header, on line 1, which places its columns by name. Headers are
reduced to column positions and joined to the lines, so a huge file is parsed by as many
tasks as its lines are spread over.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from demandlab.columns import DEMAND, ROW_ID
from demandlab.functions.csv_fields import is_missing, strip_bom_and_cr, split_fields
from demandlab.functions.numbers import parse_number
from demandlab.functions.sql import (
    to_select_exprs,
    array,
    literal,
    to_named_columns,
    quote,
)
from demandlab.operators.cleaning import DROPPED_COLUMNS
from demandlab.operators.extra_columns import (
    build_extra_column_exprs,
    with_extra_values,
)
from demandlab.operators.joins import (
    SizedDataFrame,
    lookup_join,
    measure_size,
    checkpoint_and_measure,
)
from demandlab.operators.profiling import build_summary_rows
from demandlab.operators.ranking import number_rows
from demandlab.sources.schemas import (
    CSV_HEADERS,
    CSV_LINES_SCHEMA,
    EXPORT_SCHEMA,
    HISTORY_SCHEMA,
)

LINE_KEY = ("file_name", "line_no")
ROW_IDS_PER_FILE = 10**11
NUMERIC_FIELDS = tuple(name for name in CSV_HEADERS if EXPORT_SCHEMA[name] != "string")

# The status of a line is "header", "empty", "accepted" or one of these reasons.
QUARANTINE_REASONS = ("invalid_quoting", "no_valid_header", "too_many_fields")
IS_QUARANTINED = f"status IN ({', '.join(map(literal, QUARANTINE_REASONS))})"

_STATUS = """
    CASE WHEN line_no = 1 THEN 'header'
         WHEN content = '' THEN 'empty'
         WHEN fields IS NULL THEN 'invalid_quoting'
         WHEN header_width IS NULL THEN 'no_valid_header'
         WHEN array_size(fields) > header_width THEN 'too_many_fields'
         ELSE 'accepted' END
"""


def _split(lines: DataFrame) -> DataFrame:
    # As the output of a generator, the fields are not computed again by each filter on them.
    return lines.selectExpr(
        "*", f"{strip_bom_and_cr('line_text')} AS content"
    ).selectExpr("*", f"explode(array({split_fields('content')})) AS fields")


def _column_position(name: str) -> str:
    """Where the line's file has the column, from 1; 0 or null if it doesn't."""
    return f"positions[{list(CSV_HEADERS).index(name)}]"


def read_headers(lines: DataFrame) -> DataFrame:
    """Per file with a line 1: header_width, null for an invalid header, positions and extras.

    ``positions`` places the known columns, and ``extras`` lists the header's other fields.
    """
    numbered = (
        "transform(names, (name, i) -> struct(i + 1 AS column_no, name AS column_name))"
    )
    extras = (
        f"filter({numbered}, extra -> NOT array_contains(positions, extra.column_no))"
    )
    positions = array(
        f"int(array_position(names, {literal(h)}))" for h in CSV_HEADERS.values()
    )
    return (
        _split(lines.where("line_no = 1").select("file_name", "line_text").distinct())
        .selectExpr("file_name", "IF(content = '', NULL, fields) AS names")
        .selectExpr(
            "*", "array_size(names) AS header_width", f"{positions} AS positions"
        )
        .selectExpr("* EXCEPT (names)", f"{extras} AS extras")
    )


def classify_lines(lines: DataFrame, headers: SizedDataFrame) -> DataFrame:
    """The lines with their fields, their file's header and their status."""
    placed = lookup_join(
        lines.select(*CSV_LINES_SCHEMA), headers, ["file_name"], "left"
    )
    return _split(placed).selectExpr("*", f"{_STATUS} AS status")


def _select_accepted_fields(
    parsed: DataFrame, columns: Sequence[str], *more: str
) -> DataFrame:
    """The fields of accepted lines; null where the header or the line lacks one."""
    fields = {name: f"get(fields, {_column_position(name)} - 1)" for name in columns}
    return parsed.where("status = 'accepted'").selectExpr(
        *LINE_KEY, *to_select_exprs(fields), *more
    )


def accepted_rows(
    parsed: DataFrame, further: Mapping[str, str] | None = None
) -> DataFrame:
    """The accepted lines as export rows, with any ``further`` expressions by name.

    Missing and unreadable values are null.
    """
    further = further or {}
    typed = {name: f"IF({is_missing(name)}, NULL, {name})" for name in CSV_HEADERS}
    typed |= {name: parse_number(name) for name in NUMERIC_FIELDS}
    text = _select_accepted_fields(parsed, list(CSV_HEADERS), *to_select_exprs(further))
    return text.selectExpr(*LINE_KEY, *to_select_exprs(typed), *map(quote, further))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The lines that cannot be read, as they were delivered, with the reason."""
    return parsed.where(IS_QUARANTINED).selectExpr(
        *CSV_LINES_SCHEMA, "status AS reason"
    )


def parse_files(
    lines: DataFrame, keep_extras: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The accepted rows and the quarantine of whole files. A redelivered line counts once.

    With ``keep_extras``, a row holds the values of its file's unknown columns as ``extras``.
    """
    headers = checkpoint_and_measure(read_headers(lines))
    parsed = classify_lines(lines.select(*CSV_LINES_SCHEMA).distinct(), headers)
    if keep_extras:
        accepted = accepted_rows(with_extra_values(parsed), {"extras": "extras"})
    else:
        accepted = accepted_rows(parsed)
    return accepted, quarantined_lines(classify_lines(lines, headers)).distinct()


def parse_to_export(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The export rows, the quarantine and the unknown columns of files whose lines come once.

    The export keeps the unknown columns after the known ones, under names in lower case.
    A row_id is made of the file's place and the line number, so no line is shuffled to get one.
    """
    headers = checkpoint_and_measure(read_headers(lines))
    places = measure_size(
        number_rows(headers.frame.select("file_name"), ["file_name"], "file_no")
    )
    parsed = classify_lines(lines, headers)
    extras = build_extra_column_exprs(
        headers.frame, parsed, [*EXPORT_SCHEMA, *HISTORY_SCHEMA, *LINE_KEY, "file_no"]
    )
    row_id = f"(file_no - 1) * {ROW_IDS_PER_FILE} + line_no AS {ROW_ID}"
    export = lookup_join(
        accepted_rows(parsed, extras), places, ["file_name"]
    ).selectExpr(row_id, *CSV_HEADERS, *map(quote, extras))
    unknown = headers.frame.selectExpr("file_name", "inline(extras)")
    return export, quarantined_lines(parsed), unknown


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: line counts by status, the columns it lacks, and what it can be used for.

    A redelivered line counts once. Only the lines' verdicts are shuffled, not their text.
    """
    headers = checkpoint_and_measure(read_headers(lines))
    counts = (
        classify_lines(lines, headers)
        .selectExpr(
            *LINE_KEY, "status", "array_size(fields) < header_width AS is_short"
        )
        .distinct()
        .groupBy("file_name")
        .agg(
            *to_named_columns(
                n_accepted="count_if(status = 'accepted')",
                n_short="count_if(status = 'accepted' AND is_short)",
                n_quarantined=f"count_if({IS_QUARANTINED})",
                n_empty="count_if(status = 'empty')",
            )
        )
    )
    absent = array(
        f"IF({_column_position(name)} > 0, NULL, {literal(header)})"
        for name, header in CSV_HEADERS.items()
    )

    def lacks_only(*optional: str) -> str:
        allowed = array(literal(CSV_HEADERS[name]) for name in optional)
        return f"array_size(array_except(missing_columns, {allowed})) = 0"

    return lookup_join(counts, headers, ["file_name"], "left").selectExpr(
        *counts.columns,
        f"sort_array(array_compact({absent})) AS missing_columns",
        f"{lacks_only(*DROPPED_COLUMNS)} AS can_train",
        f"{lacks_only(*DROPPED_COLUMNS, DEMAND)} AS can_score",
    )


def audit_numbers(lines: DataFrame) -> DataFrame:
    """Per numeric column, how many fields were numbers, missing, absent or unreadable.

    A redelivered line counts once. Only the fields' outcomes are shuffled, not their text.
    """
    counters = ("n_numbers", "n_missing", "n_absent", "n_unreadable")
    outcomes = {
        name: f"CASE WHEN {parse_number(name)} IS NOT NULL THEN 0 WHEN {is_missing(name)} THEN 1"
        f" WHEN {name} IS NULL THEN 2 ELSE 3 END"
        for name in NUMERIC_FIELDS
    }
    fields = _select_accepted_fields(
        classify_lines(lines, checkpoint_and_measure(read_headers(lines))),
        NUMERIC_FIELDS,
    )
    return build_summary_rows(
        fields.selectExpr(*LINE_KEY, *to_select_exprs(outcomes)).distinct(),
        (
            {"column_name": literal(name)}
            | {
                counter: f"count_if({name} = {code})"
                for code, counter in enumerate(counters)
            }
            for name in NUMERIC_FIELDS
        ),
    )
