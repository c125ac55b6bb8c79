"""Exact deduplication using block IDs, with no false matches from hash collisions.

Texts are split into fixed-size blocks, and each block gets a unique row ID (``place``). Sorting
groups equal blocks, and the smallest row ID in each group becomes its value ID (``name``).
Adjacent value IDs are then paired and assigned IDs in the same way, level by level, until each
text has a single ID. Two texts are equal if and only if they end at the same level with the same ID.
(Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns", 1972.)

The texts are shuffled once. All later levels shuffle integers, and halve in size each time.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id, xxhash64

from demandlab.functions.sql import to_named_columns, struct_of
from demandlab.llm.frames import (
    DOC_KEY,
    TEXT,
    join_lookup,
    explode_byte_blocks,
    filter_by_decisions,
    store,
    unnest_row,
)

BLOCK_BYTES = 1024

# Blocks that occur more often than this are hot keys, and are salted by input partition.
HOT_OCCURRENCES = 500

# The number of bits below the partition ID in monotonically_increasing_id().
_PARTITION_SHIFT = 33


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``carry``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per group of
    equal texts is kept: the one with the largest ``doc_id``, with ties broken arbitrarily.
    A null ``doc_id`` sorts lowest.
    """
    content_ids = assign_content_ids(docs, ["doc_id", *carry], block_bytes)
    duplicate_groups = store(
        content_ids.groupBy("identity")
        .agg(*to_named_columns(last="max(struct(row.doc_id, place))", n="count(*)"))
        .where("n > 1")
    )
    decisions = join_lookup(
        content_ids, duplicate_groups, "identity", "left"
    ).selectExpr(
        "row",
        "if(n IS NULL, row.doc_id, last.doc_id) AS keep_id",
        "coalesce(n, 1) AS group_size",
        "n IS NULL OR place = last.place AS kept",
    )
    return unnest_row(decisions, ["keep_id", "group_size", "kept"])


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    keyed_docs = docs.selectExpr("doc_id", "text", f"{DOC_KEY} AS key")
    return filter_by_decisions(
        docs, find_exact_duplicates(keyed_docs, ["key"], block_bytes)
    )


def assign_content_ids(
    docs: DataFrame, carry: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each document a content ID shared only by documents with the same text.

    Returns the content ID as ``identity``, a unique row ID as ``place``, and the ``carry``
    columns in the ``row`` struct.
    """
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    blocks = _split_into_blocks(docs, carry, block_bytes)
    finished_by_level = []
    while True:
        value_ids, n_pending = _assign_value_ids(blocks)
        content_id_expr = f"struct({len(finished_by_level)} AS level, name) AS identity"
        finished_by_level.append(
            value_ids.where("last = 0").selectExpr(content_id_expr, "place", "row")
        )
        if not n_pending:
            return store(reduce(DataFrame.unionByName, finished_by_level)).frame
        blocks = _pair_adjacent_ids(value_ids.where("last > 0"))


def _split_into_blocks(
    docs: DataFrame, carry: Sequence[str], block_bytes: int
) -> DataFrame:
    """Return each block's bytes as ``value``, its ``position`` and its text's ``last`` position."""
    texts = docs.selectExpr("doc_id", f"{TEXT} AS text", f"{struct_of(carry)} AS row")

    def explode_and_hash(df: DataFrame) -> DataFrame:
        blocks = df.selectExpr("row", explode_byte_blocks("binary(text)", block_bytes))
        return blocks.withColumn("hash", xxhash64("value"))

    hash_counts = explode_and_hash(texts).groupBy("hash").count()
    hot_hashes = store(
        hash_counts.where(f"count > {HOT_OCCURRENCES}").selectExpr(
            "hash", "true AS hot"
        )
    )
    # Sort first so that a retried task assigns the same row IDs to its blocks.
    indexed_blocks = explode_and_hash(
        texts.sortWithinPartitions("doc_id", "text")
    ).withColumn("place", monotonically_increasing_id())
    return join_lookup(indexed_blocks, hot_hashes, "hash", "left").selectExpr(
        "place - position AS start",
        "place",
        "position",
        "last",
        "if(position = 0, row, NULL) AS row",
        "hot IS NOT NULL AS hot",
        "value",
    )


def _assign_value_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Replace each ``value`` with its ID (``name``), and count the blocks that still need pairing.

    To limit skew, a hot value first gets one ID per input partition, then the smallest of those.
    """
    salt = f"if(hot, shiftright(place, {_PARTITION_SHIFT}), 0)"
    blocks = blocks.selectExpr(
        "*", f"min(place) OVER (PARTITION BY value, {salt}) AS name"
    )
    stored_blocks = store(
        blocks.withColumn("value", expr("if(hot AND place = name, value, NULL)")),
        n_open="count_if(last > 0)",
        n_hot="count(value)",
    )
    value_ids = stored_blocks.frame.drop("value")
    if stored_blocks.figures["n_hot"]:
        hot_values = stored_blocks.frame.where("value IS NOT NULL")
        global_ids = store(
            hot_values.selectExpr(
                "name", "min(name) OVER (PARTITION BY value) AS common"
            )
        )
        value_ids = join_lookup(value_ids, global_ids, "name", "left")
        value_ids = value_ids.withColumn("name", coalesce("common", "name"))
    return value_ids, stored_blocks.figures["n_open"]


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Pair adjacent value IDs for the next level. A pair can only be hot if both its halves are."""
    return (
        names.groupBy(
            "start", *to_named_columns(pair="position div 2", last_pair="last div 2")
        )
        .agg(
            *to_named_columns(
                place="min(place)",
                row="any_value(row, true)",
                hot="bool_and(hot)",
                head="min(if(position % 2 = 0, name, NULL))",
                tail="min(if(position % 2 = 1, name, NULL))",
            )
        )
        .selectExpr(
            "start",
            "place",
            "pair AS position",
            "last_pair AS last",
            "row",
            "hot",
            "struct(head, tail) AS value",
        )
    )
