"""SQL expressions for non-finite values, number parsing, rounding, binning and weighted sums."""

from collections.abc import Iterable

from demandlab.functions.sql import literal

# Stricter than a cast, which would also accept "7d", "0x1p3" and "Infinity".
_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(value: str) -> str:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast a value to double, replacing NaN and infinities with null."""
    return f"IF({is_finite(value)}, double({value}), NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal string to a double, or return null if it is invalid or not finite."""
    parsed = f"IF({text} RLIKE r'{_DECIMAL_NUMBER}', try_cast({text} AS DOUBLE), NULL)"
    # Unlike ``finite_or_null``, this handles overflow without parsing the string twice.
    return f"nullif(nullif({parsed}, double('inf')), double('-inf'))"


def round_half_even(value: str, decimals: int) -> str:
    """Round as NumPy does: scale, round to the nearest integer (ties to even) and scale back."""
    scale = literal(10.0**decimals)
    return f"(rint(({value}) * {scale}) / {scale} + 0D)"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    # A single division preserves exact ties, so they correctly round half to even.
    return f"(rint(try_divide(10000D * ({part}), {total})) / 100D)"


def bin_number(value: str, low: str, high: str, n_bins: int) -> str:
    """Return the value's index among ``n_bins`` equal-width bins from ``low`` to ``high``.

    The last bin includes ``high``. Values below the range get -1; values above it get ``n_bins``.
    """
    bin_index = f"floor(try_divide({n_bins} * ({value} - {low}), {high} - {low}))"
    return (
        f"int(CASE WHEN {value} < {low} THEN -1 WHEN {value} > {high} THEN {n_bins}"
        f" ELSE least({bin_index}, {n_bins - 1}) END)"
    )


def weighted_sum(terms: Iterable[tuple[str, float]]) -> str:
    """Build the weighted sum of (expression, weight) pairs."""
    return _balanced_sum(
        [f"{literal(float(weight))} * {value}" for value, weight in terms]
    )


def _balanced_sum(terms: list[str]) -> str:
    """Sum terms pairwise to keep the expression tree shallow for models with many terms."""
    if len(terms) <= 1:
        return f"({terms[0]})" if terms else "0D"
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
