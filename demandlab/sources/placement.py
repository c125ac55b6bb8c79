"""Partition keyed rows so that one shuffle serves both the merge and the write.

Merging requires all rows for a key to be in one task, and avoiding small files requires each
period to span few tasks. ``period`` is always a SQL expression over the key columns that
evaluates to a small zero-based index.
"""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from demandlab.functions.sql import to_named_columns, literal_at, quote

TASK_COLUMN = "_task"

# Fewer rows than this do not justify a separate task and output file.
MIN_TASK_ROWS = 20_000

# The number of hash slots per period used to detect hot keys.
N_HASH_SLOTS = 64


def count_rows_by_period(df: DataFrame, period: str) -> Counter[int]:
    """Return the number of rows in each period."""
    return Counter(dict(df.groupBy(*to_named_columns(period=period)).count().collect()))


def find_skewed_slots(
    df: DataFrame, keys: Sequence[str], period: str
) -> tuple[str, Counter[int]]:
    """Find the rows to pre-aggregate before calling ``place``.

    Returns a SQL predicate and the estimated row count per period after pre-aggregation. The
    predicate matches rows in hash slots large enough to skew a task, or all rows if most are
    duplicates by key. The estimates only affect task balance; no period is ever omitted.
    """
    slot_expr = (
        f"{period} * {N_HASH_SLOTS} + pmod({_key_hash_expr(keys)}, {N_HASH_SLOTS})"
    )
    aggregates = to_named_columns(
        n_rows="count(*)", n_keys=f"approx_count_distinct({_key_hash_expr(keys)}, 0.2)"
    )
    slot_stats = (
        df.groupBy(*to_named_columns(slot=slot_expr)).agg(*aggregates).collect()
    )
    input_counts = Counter()
    for slot_id, n_rows, _ in slot_stats:
        input_counts[slot_id // N_HASH_SLOTS] += n_rows

    mostly_duplicates = input_counts.total() > 2 * sum(row.n_keys for row in slot_stats)
    skew_tolerance = _target_rows_per_task(df, input_counts.total()) / 4
    skewed_slots, estimated_counts = [], Counter()
    for slot_id, n_rows, n_keys in slot_stats:
        if (
            mostly_duplicates
            or n_rows
            > input_counts[slot_id // N_HASH_SLOTS] / N_HASH_SLOTS + skew_tolerance
        ):
            skewed_slots.append(str(slot_id))
            estimated_counts[slot_id // N_HASH_SLOTS] += max(n_keys, 1)
        else:
            estimated_counts[slot_id // N_HASH_SLOTS] += n_rows
    if mostly_duplicates:
        return "true", estimated_counts
    return (
        f"({slot_expr} IN ({', '.join(skewed_slots)}))" if skewed_slots else "false"
    ), estimated_counts


def place(
    df: DataFrame, keys: Sequence[str], period: str, counts: Counter[int]
) -> DataFrame:
    """Repartition rows evenly across tasks, adding a ``period`` column and ``TASK_COLUMN``.

    Periods occupy consecutive ranges sized by ``counts``, and the combined range is split evenly
    among tasks. A key's hash gives its offset within its period, so a large period spans many tasks.
    """
    n_rows = max(counts.total(), 1)
    n_tasks = math.ceil(n_rows / _target_rows_per_task(df, n_rows))
    period_sizes = [
        counts[period_index] for period_index in range(max(counts, default=0) + 1)
    ]
    start_expr = literal_at(accumulate(period_sizes, initial=0), "period")
    position_expr = f"{start_expr} + pmod({_key_hash_expr(keys)}, {literal_at(period_sizes, 'period')})"
    task_expr = f"int(({position_expr}) div {math.ceil(n_rows / n_tasks)})"
    return (
        df.selectExpr("*", f"{period} AS period")
        .selectExpr("*", f"{task_expr} AS {TASK_COLUMN}")
        .repartitionById(n_tasks, TASK_COLUMN)
    )


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quote, keys))})"


def _target_rows_per_task(df: DataFrame, n_rows: int) -> int:
    """Return the rows per task as in AQE: one task per core, up to the advisory partition size."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    # Spark uses eight bytes for each field of a shuffled row.
    max_rows = java_utils.byteStringAsBytes(advisory_size) // (8 * len(df.columns))
    rows_per_core = math.ceil(n_rows / spark.sparkContext.defaultParallelism)
    return max(min(rows_per_core, max_rows), MIN_TASK_ROWS)
