"""Global row numbering and rank selection without a single-partition shuffle."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from demandlab.functions.sql import any_of, literal, to_named_columns, literal_at, quote
from demandlab.runtime import checkpoint

# Each rank selection pass splits a range into about 2^BUCKET_BITS buckets.
BUCKET_BITS = 11


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers, ordered by ``order_by``.

    Rows are range-partitioned and numbered within each partition, so only one offset per
    partition is collected. Checkpointing prevents a retry from resampling the range boundaries.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _at"
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part")
        .agg(*to_named_columns(n="count(*)", last="max(_at)"))
        .collect()
    )
    cumulative_counts = accumulate(stats.n for stats in partition_stats)
    offsets = {
        stats[0]: total - stats.last
        for stats, total in zip(partition_stats, cumulative_counts, strict=True)
    }
    offset_expr = literal_at(
        (
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ),
        "_part",
    )
    return sorted_df.selectExpr(
        *map(quote, df.columns), f"_at + {offset_expr} AS {quote(output_col)}"
    )


class _Bucket(NamedTuple):
    """A histogram bucket of ``n`` values, with observed minimum ``low`` and maximum ``high``."""

    low: int
    high: int
    n: int


class RankSelector:
    """Finds the k-th smallest value of a 64-bit integer expression without sorting.

    Each pass reads only that expression's columns and builds a histogram of a few thousand
    buckets; the next pass refines the buckets that contain a requested rank. A trillion
    uniformly distributed values take four or five passes, and no input takes more than seven.
    """

    def __init__(self, df: DataFrame, expression: str):
        self._values = df.selectExpr(f"bigint({expression}) AS value")
        self._buckets = self._split([_Bucket(-(2**63), 2**63 - 1, 0)])
        self.n_values = sum(bucket.n for bucket in self._buckets)

    def values_at(self, ranks: Sequence[int]) -> list[int]:
        """Return the values at the given ranks, which must be between 1 and ``n_values``."""
        while True:
            cumulative_counts = list(accumulate(bucket.n for bucket in self._buckets))
            values, buckets_to_split = [], set()
            for rank in ranks:
                index = bisect_left(cumulative_counts, rank)
                bucket = self._buckets[index]
                if rank == cumulative_counts[index] or bucket.low == bucket.high:
                    values.append(bucket.high)
                elif rank == cumulative_counts[index] - bucket.n + 1:
                    values.append(bucket.low)
                else:
                    buckets_to_split.add(bucket)
            if not buckets_to_split:
                return values
            sub_buckets = self._split(sorted(buckets_to_split))
            self._buckets = sorted(
                (set(self._buckets) - buckets_to_split).union(sub_buckets)
            )

    def _split(self, buckets: Sequence[_Bucket]) -> list[_Bucket]:
        range_conditions = [
            f"value BETWEEN {literal(low)} AND {literal(high)}"
            for low, high, _ in buckets
        ]
        shifts = [
            max((high - low).bit_length() - BUCKET_BITS, 0) for low, high, _ in buckets
        ]
        when_clauses = " ".join(
            f"WHEN {condition} THEN {index}"
            for index, condition in enumerate(range_conditions)
        )
        bucket_stats = (
            self._values.where(any_of(range_conditions))
            .selectExpr("value", f"CASE {when_clauses} END AS parent")
            .groupBy(
                "parent",
                *to_named_columns(
                    part=f"shiftright(value, int({literal_at(shifts, 'parent')}))"
                ),
            )
            .agg(*to_named_columns(low="min(value)", high="max(value)", n="count(*)"))
        )
        return sorted(_Bucket(*row[2:]) for row in bucket_stats.collect())
