"""Date parsing with explicit formats and UTC truncation, independent of the session time zone."""

import calendar
import re
from collections.abc import Sequence

from demandlab.functions.sql import literal

SECONDS_PER_DAY = 86_400

# The range of full years that fits in a nanosecond timestamp, so pandas can load every date.
FIRST_YEAR = 1678
LAST_YEAR = 2261

DAY_FIRST_FORMAT = "d/M/yyyy"

# Supported date format fields in ISO order, each mapped to the regex for its digits.
_FIELDS = {
    "yyyy": "[0-9]{4}",
    "M": "[0-9]{1,2}",
    "MM": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "H": "[01]?[0-9]|2[0-3]",
    "HH": "[01][0-9]|2[0-3]",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}

_DAY_FIRST = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def is_day_first(text: str) -> str:
    """Check whether the entire string matches the day/month/year format."""
    return f"({text} RLIKE r'{_DAY_FIRST}')"


def day_first_seconds(text: str) -> str:
    """Parse a day/month/year string to epoch seconds at UTC midnight, or null if it is invalid.

    The format is fixed rather than inferred, so one row never affects how another is parsed.
    """
    day = f"substring_index({text}, '/', 1)"
    month = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    year = f"substring_index({text}, '/', -1)"
    date = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS DATE)"
    is_parseable = (
        f"{is_day_first(text)} AND {year} BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"
    )
    return f"IF({is_parseable}, unix_date({date}) * {SECONDS_PER_DAY}L, NULL)"


def date_seconds(text: str, formats: Sequence[str] = (DAY_FIRST_FORMAT,)) -> str:
    """Parse a string as UTC to epoch seconds using the first matching format, or return null.

    A format such as "yyyy-MM-dd HH:mm" must match the entire string and produce a valid date.
    """
    return f"coalesce({', '.join(_parse_epoch_seconds(text, fmt) for fmt in formats)})"


def matched_format_index(text: str, formats: Sequence[str]) -> str:
    """Return the 1-based index of the format that ``date_seconds`` uses to parse a string."""
    cases = (
        f"WHEN {_parse_epoch_seconds(text, fmt)} IS NOT NULL THEN {i}"
        for i, fmt in enumerate(formats, 1)
    )
    return f"CASE {' '.join(cases)} END"


def _parse_epoch_seconds(text: str, date_format: str) -> str:
    if date_format == DAY_FIRST_FORMAT:
        return day_first_seconds(text)
    parts = re.split("(y+|M+|d+|H+|m+|s+)", date_format)
    group_refs = {field[0]: f"${i}" for i, field in enumerate(parts[1::2], start=1)}
    if not set(parts[1::2]) <= _FIELDS.keys() or not set("yMd") <= group_refs.keys():
        raise ValueError(
            f"{date_format} is no date format of the fields {', '.join(_FIELDS)}"
        )
    pattern = "".join(
        f"({_FIELDS[p]})" if p in _FIELDS else re.escape(p) for p in parts
    )
    regex = literal(rf"\A{pattern}\z")
    iso = "{}-{}-{} {}:{}:{}Z".format(
        *(group_refs.get(field, "00") for field in "yMdHms")
    )
    timestamp = (
        f"try_cast(regexp_replace({text}, {regex}, {literal(iso)}) AS TIMESTAMP_LTZ)"
    )
    seconds = f"unix_seconds({timestamp})"
    return f"IF({text} RLIKE {regex} AND {_is_in_year_range(seconds)}, {seconds}, NULL)"


def _is_in_year_range(seconds: str) -> str:
    start, end = (
        calendar.timegm((year, 1, 1, 0, 0, 0)) for year in (FIRST_YEAR, LAST_YEAR + 1)
    )
    return f"({seconds} BETWEEN {literal(start)} AND {literal(end - 1)})"


def utc_month(seconds: str) -> str:
    """Truncate epoch seconds to the first day of the UTC month, or null for unsupported years."""
    date = f"date_from_unix_date(int(floor({seconds} / {SECONDS_PER_DAY})))"
    return f"IF({_is_in_year_range(seconds)}, trunc({date}, 'MONTH'), NULL)"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
