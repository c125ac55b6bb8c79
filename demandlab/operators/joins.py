"""Many-to-one lookup joins that broadcast small tables and salt skewed join keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, ceil, count, desc, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from demandlab.functions.sql import to_named_columns, quote
from demandlab.runtime import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 1_000_000

# Only the most frequent keys are salted; any key past this limit has at most 1/100,000 of the rows.
MAX_SALTED_KEYS = 100_000


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame that is cheap to re-read, with its size and optional observed metrics."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: Mapping[str, Any] | None = None

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is within the broadcast threshold."""
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def where(self, condition: str) -> Self:
        """Filter rows, keeping the original size as an upper bound."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *columns: str) -> Self:
        """Select and optionally rename columns, keeping the original size as an upper bound."""
        return replace(self, frame=self.frame.selectExpr(*columns))


def checkpoint_and_measure(frame: DataFrame, **aggregates: str) -> SizedDataFrame:
    """Checkpoint a DataFrame, computing its size and ``aggregates`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        frame.observe(
            observation, *_size_aggregates(frame), *to_named_columns(**aggregates)
        )
    )
    metrics = observation.get
    return SizedDataFrame(
        checkpointed_df, metrics["n_rows"], metrics["n_bytes"], metrics
    )


def measure_size(df: DataFrame) -> SizedDataFrame:
    """Compute the row count and estimated byte size of an already materialised DataFrame."""
    return SizedDataFrame(df, *df.agg(*_size_aggregates(df)).first())


def lookup_join(
    df: DataFrame, lookup: SizedDataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key (inner, left, semi or anti).

    A small lookup is broadcast to avoid shuffling ``df``. A larger one uses a salted
    shuffle join to spread hot keys across tasks.
    """
    if lookup.is_small:
        return df.join(broadcast(lookup.frame), list(keys), how)
    return salted_join(df, lookup.frame, keys, how)


def join_stored_tables(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner lookup join of two materialised tables, broadcasting either side if small."""
    if measure_size(df).is_small:
        return broadcast(df).join(lookup, list(keys))
    return lookup_join(df, measure_size(lookup), keys)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using one salt per ``ROWS_PER_SALT`` rows of a key, replicating lookup rows per salt.

    The salt is derived from the partition ID, so even identical rows are spread out and a
    retried task assigns the same salts.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    hot_keys = checkpoint(
        df.groupBy(key_hash)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = input_df.select("*", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.selectExpr(
            *map(quote, input_df.columns), f"{salt_expr} AS _salt"
        )

    salted_df = add_salt(df, "spark_partition_id() % coalesce(_salts, 1)")
    salted_lookup = add_salt(lookup, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _size_aggregates(frame: DataFrame) -> list[Column]:
    row_bytes_expr = " + ".join(
        _estimate_bytes_expr(quote(field.name), field.dataType)
        for field in frame.schema
    )
    return to_named_columns(
        n_rows="count(*)", n_bytes=f"coalesce(sum(16L + {row_bytes_expr}), 0)"
    )


def _estimate_bytes_expr(value_expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(kind, ArrayType):
        merge_expr = (
            f"(total, item) -> total + {_estimate_bytes_expr('item', kind.elementType)}"
        )
        return f"24 + coalesce(aggregate({value_expr}, 0L, {merge_expr}), 0)"
    if isinstance(kind, StructType):
        field_sizes = (
            _estimate_bytes_expr(f"{value_expr}.{quote(field.name)}", field.dataType)
            for field in kind
        )
        return " + ".join(("16", *field_sizes))
    return "8"
