"""SQL expressions for parsing a single CSV line with RFC 4180 quoting.

``from_csv`` silently repairs malformed quoting and requires one schema for all files, so lines
are validated and split with regexes instead. The quantifiers are possessive, so matching takes
linear time and constant stack space regardless of line length.
"""

from demandlab.functions.sql import literal

# Field values treated as missing, matching the pandas defaults.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FIELD = '"(?:[^"]++|"")*+"|[^",]*+'
_QUOTE = "'\"'"
_DOUBLED_QUOTE = "'\"\"'"
_BYTE_ORDER_MARK = literal("\ufeff")
_CARRIAGE_RETURN = literal("\r")


def strip_bom_and_cr(line: str) -> str:
    """Strip one leading byte-order mark and one trailing carriage return from a line."""
    needs_strip = f"startswith({line}, {_BYTE_ORDER_MARK}) OR endswith({line}, {_CARRIAGE_RETURN})"
    return (
        rf"IF({needs_strip}, regexp_replace({line}, r'\A\x{{FEFF}}|\r\z', ''), {line})"
    )


def split_fields(line: str) -> str:
    """Split a line into an array of unquoted fields, or return null if its quoting is invalid."""
    terminated_line = f"concat({line}, ',')"
    raw_fields = f"regexp_extract_all({terminated_line}, r'({_FIELD}),', 1)"
    return (
        f"CASE WHEN NOT contains({line}, {_QUOTE}) THEN split({line}, ',')"
        rf" WHEN {terminated_line} RLIKE r'\A(?:(?:{_FIELD}),)*+\z'"
        f" THEN transform({raw_fields}, field -> {_unquote('field')}) END"
    )


def ends_in_quotes(line: str, starts_in_quotes: bool) -> str:
    """Check whether a line is valid so far and ends inside a multiline quoted field."""
    full_line = f"concat({_QUOTE}, {line})" if starts_in_quotes else line
    pattern = rf"""\A(?:(?:{_FIELD}),)*+"(?:[^"]++|"")*+\z"""
    return f"IF(contains({line}, {_QUOTE}), {full_line} RLIKE r'{pattern}', {starts_in_quotes})"


def _unquote(field: str) -> str:
    """Strip the enclosing quotes from a valid field and unescape doubled quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"IF(startswith({field}, {_QUOTE}), replace({inner}, {_DOUBLED_QUOTE}, {_QUOTE}), {field})"


def is_missing(field: str) -> str:
    """Check whether a field exactly matches one of ``NA_VALUES``."""
    return f"({field} IN ({', '.join(map(literal, NA_VALUES))}))"
