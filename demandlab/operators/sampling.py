"""Deterministic samples, splits and folds of exact sizes.

A sample of size k is the k rows with the lowest seeded hashes of their unique integer keys.
The hash is one-to-one on 64-bit integers, so there are no ties. The expression builders find
the cutoff and return a row-level SQL expression, so testing membership needs no shuffle or
join and is stable across partitioning and task retries.
"""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from demandlab.columns import ROW_ID
from demandlab.functions.sql import literal, quote
from demandlab.operators.ranking import RankSelector, number_rows

N_FOLDS = 5


def sampling_hash_expr(seed: int, key: str = ROW_ID) -> str:
    """Build an expression for a seeded, uniformly distributed 64-bit hash of ``key``."""
    return f"xxhash64({literal(seed)}, bigint({quote(key)}))"


def sample_rows(df: DataFrame, size: int, seed: int, key: str = ROW_ID) -> DataFrame:
    """Take a small uniform sample without replacement: ``size`` rows, or all if there are fewer."""
    hashed_df = df.selectExpr("*", f"{sampling_hash_expr(seed, key)} AS _ticket")
    return hashed_df.orderBy("_ticket").limit(size).drop("_ticket")


def build_sample_condition(
    df: DataFrame, size: int, seed: int, key: str = ROW_ID
) -> str:
    """Build a predicate matching exactly the rows that ``sample_rows`` returns.

    The predicate lists the sampled keys explicitly to enable data skipping.
    """
    sampled_keys = [
        literal(row[0])
        for row in sample_rows(df.select(key), size, seed, key).collect()
    ]
    return f"({quote(key)} IN ({', '.join(sampled_keys)}))" if sampled_keys else "false"


def build_fraction_condition(
    df: DataFrame, fraction: float, seed: int, key: str = ROW_ID
) -> str:
    """Build a predicate matching a uniform sample of exactly ceil(fraction * n) of the n rows."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {fraction}")
    selector = RankSelector(df, sampling_hash_expr(seed, key))
    size = math.ceil(Fraction(str(fraction)) * selector.n_values)
    if size == 0:
        return "false"
    return (
        f"({sampling_hash_expr(seed, key)} <= {literal(selector.values_at([size])[0])})"
    )


def compute_fold_boundaries(n_rows: int, n_folds: int) -> list[int]:
    """Return the last row number of each fold, spreading the remainder over the first folds."""
    fold_size, remainder = divmod(n_rows, n_folds)
    return list(accumulate(fold_size + (fold < remainder) for fold in range(n_folds)))


def build_fold_expr(df: DataFrame, n_folds: int = N_FOLDS, key: str = ROW_ID) -> str:
    """Build an expression that assigns rows to contiguous folds by key range."""
    selector = RankSelector(df, quote(key))
    boundaries = [
        end
        for end in compute_fold_boundaries(selector.n_values, n_folds)
        if end < selector.n_values
    ]
    return _bucket_index_expr(quote(key), selector.values_at(boundaries))


def assign_folds(df: DataFrame, n_folds: int = N_FOLDS, key: str = ROW_ID) -> DataFrame:
    """Add row_no (the row number in key order) and fold_no (the contiguous fold index)."""
    numbered_df = number_rows(df, [quote(key)], "row_no")
    boundaries = compute_fold_boundaries(numbered_df.count(), n_folds)
    return numbered_df.selectExpr(
        "*", f"{_bucket_index_expr('row_no', boundaries)} AS fold_no"
    )


def _bucket_index_expr(value_expr: str, upper_bounds: list[int]) -> str:
    return (
        "("
        + " + ".join(
            ["0", *(f"int({value_expr} > {literal(bound)})" for bound in upper_bounds)]
        )
        + ")"
    )
