"""DataFrame utilities shared by the corpus operators."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, count

from demandlab.functions.sql import literal, quote
from demandlab.operators.joins import (
    SizedDataFrame,
    checkpoint_and_measure,
    salted_join,
)

TEXT = "coalesce(text, '')"

# Identifies documents even when ids are null or duplicated. Rows with the same id and
# text share a key and get the same results.
DOC_KEY = f"struct(doc_id, xxhash64({TEXT}) AS text_hash)"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_COUNT = f"bigint(regexp_count({TEXT}, {literal(WORD_PATTERN)}))"

# Executors hold large batches of text, which leaves less memory than usual for broadcasts.
MAX_BROADCAST_BYTES = 16 * 2**20
MIN_TASK_BYTES = 256 * 2**10


def let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def explode_byte_blocks(data: str, size: int) -> str:
    """Build a SQL generator that splits binary ``data`` into blocks of up to ``size`` bytes.

    Each row has the block's ``position``, the ``last`` position and the block's ``value``.
    Empty data produces one empty block.
    """
    last_position = f"greatest(length(whole) - 1, 0) div {size}"
    value = f"substring(whole, int(i * {size} + 1), {size})"
    block = f"struct(i AS position, {last_position} AS last, {value} AS value)"
    # Bind the data first, or the full value is copied out of its row for every block.
    return f"inline({let('whole', data, f'transform(sequence(0, {last_position}), i -> {block})')})"


def store(frame: DataFrame, **aggregates: str) -> SizedDataFrame:
    """Checkpoint and measure a DataFrame, then coalesce it by size to avoid tiny tasks."""
    checkpointed = checkpoint_and_measure(frame, **aggregates)
    return replace(
        checkpointed,
        frame=checkpointed.frame.coalesce(1 + checkpointed.n_bytes // MIN_TASK_BYTES),
    )


def join_lookup(
    frame: DataFrame, lookup: SizedDataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``frame`` to a lookup table that is unique on the join key ``on``.

    Broadcast the lookup if its measured size is small enough; otherwise salt the skewed keys.
    """
    if lookup.n_bytes <= MAX_BROADCAST_BYTES:
        return frame.join(broadcast(lookup.frame), on, how)
    return salted_join(frame, lookup.frame, [on], how)


def choose_group_count(frame: DataFrame, total_size: int | None, most: int) -> int:
    """Return how many groups to split ``total_size`` into, at up to roughly ``most`` per group.

    Use more, smaller groups when that improves parallelism.
    """
    min_groups = (total_size or 1) / most
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(min_groups, min(parallelism, 16 * min_groups)))


def nest_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the input row in a ``row`` struct to avoid name collisions."""
    return docs.selectExpr(*columns, "struct(*) AS row")


def unnest_row(nested: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing same-named fields."""
    row_columns = [
        name
        for name in nested.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return nested.selectExpr(
        *(f"row.{quote(name)}" for name in row_columns), *extra_columns
    )


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents using one decision (``key``, ``kept``) per row, and deduplicate by key.

    Only rejected or duplicate keys are joined, so texts are not shuffled when those keys are few.
    """
    affected_keys = store(
        decisions.groupBy("key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("n"))
        .where("NOT kept OR n > 1")
        .drop("n"),
        n_repeated="count_if(kept)",
    )
    keyed_docs = nest_row(docs, f"{DOC_KEY} AS key")
    retained_docs = join_lookup(keyed_docs, affected_keys.select("key"), "key", "anti")
    if affected_keys.figures["n_repeated"]:
        duplicates = join_lookup(
            keyed_docs, affected_keys.where("kept").select("key"), "key", "semi"
        )
        retained_docs = retained_docs.unionByName(duplicates.dropDuplicates(["key"]))
    return unnest_row(retained_docs)
