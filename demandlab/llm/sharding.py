"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the row key
and the child's name, with its weight as the rate. The lowest score is selected. Scores are
independent of siblings, so rows only move into a subtree whose weight increased or out of one
whose weight decreased.
(Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement of Replicated Data", 2006.)
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from demandlab.functions.sql import literal, quote
from demandlab.llm.frames import join_lookup, store, unnest_row, nest_row

# Approximate maximum rows per slice when numbering the rows of a shard.
SLICE_ROWS = 100_000
MIN_SLICES = 64


class Shard(NamedTuple):
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of uniquely numbered shards. A shard of weight 0 is drained and gets no rows."""

    shards: tuple[Shard, ...]
    seed: int = 0

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError("weights must be finite, not negative, and not all 0")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be distinct")

    @classmethod
    def regular(
        cls, n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> Self:
        """Build a tree of equal-weight shards numbered from 0, filling racks and regions in order."""
        racks = [number // shards_per_rack for number in range(n_shards)]
        return cls(
            tuple(
                Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
                for number, rack in enumerate(racks)
            )
        )

    def grown(
        self, weight: float = 1.0, location: tuple[str, str] | None = None
    ) -> Self:
        """Return a copy with a shard added at ``location`` (region, rack) or in a new region.

        With a new region, rows move only to the new shard. Otherwise the weights of its rack and
        region also increase, and the rows they gain are distributed across all their shards.
        """
        number = 1 + max(shard.number for shard in self.shards)
        region, rack = location or (f"region-of-{number}", f"rack-of-{number}")
        return replace(self, shards=(*self.shards, Shard(region, rack, number, weight)))

    def shard_of(self, key: str) -> Column:
        """Return the shard number for column ``key``, cast to string. Null is a valid key."""
        active_shards = [shard for shard in self.shards if shard.weight]
        return expr(f"int({self._descend(f'string({quote(key)})', active_shards, 0)})")

    def _descend(self, key: str, shards: Sequence[Shard], depth: int) -> str:
        if len(shards) == 1:
            return literal(shards[0].number)
        children = defaultdict(list)
        for shard in sorted(shards):
            children[shard[: depth + 1]].append(shard)
        if len(children) == 1:
            return self._descend(key, shards, depth + 1)
        scores, branches = [], []
        for child_idx, (path, child_shards) in enumerate(children.items()):
            hash_expr = f"xxhash64({literal(self.seed)}, {key}, {', '.join(map(literal, path))})"
            uniform_expr = (
                f"(shiftrightunsigned({hash_expr}, 11) + 1) / {literal(2.0**53)}"
            )
            weight = literal(math.fsum(shard.weight for shard in child_shards))
            scores.append(
                f"struct(-ln({uniform_expr}) / {weight} AS wait, {child_idx} AS child)"
            )
            branches.append(f"string({self._descend(key, child_shards, depth + 1)})")
        # Unlike CASE, elt evaluates its selector once, and then only the selected branch.
        return f"elt(least({', '.join(scores)}).child + 1, {', '.join(branches)})"


def assign_shards(docs: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard``, derived from column ``key``, and its ``slot`` within that shard.

    Slots are consecutive from 0, in a pseudorandom order determined by the ids. Rows with the
    same key, including null, share a shard; if their ids are also equal, they get adjacent slots.
    Rows are numbered in slices hashed by id, so no single task handles a whole shard or hot key.
    """
    sharded = (
        nest_row(
            docs,
            f"{quote(key)} AS key",
            "doc_id",
            f"xxhash64({tree.seed}, doc_id) AS turn",
        )
        .withColumn("shard", tree.shard_of("key"))
        .drop("key")
    )
    (max_shard_rows,) = sharded.groupBy("shard").count().agg(F.max("count")).first()
    n_slices = max(MIN_SLICES, math.ceil((max_shard_rows or 0) / SLICE_ROWS))
    sliced = sharded.selectExpr(
        "*", f"struct(shard, pmod(turn, {n_slices}) AS part) AS slice"
    )
    offset_expr = "sum(count) OVER (PARTITION BY slice.shard ORDER BY slice.part) - count AS before"
    offsets = store(sliced.groupBy("slice").count().selectExpr("slice", offset_expr))
    slot_expr = "before + row_number() OVER (PARTITION BY slice ORDER BY turn, doc_id) - 1 AS slot"
    return unnest_row(
        join_lookup(sliced, offsets, "slice").selectExpr("*", slot_expr),
        ["shard", "slot"],
    )


def write_shards(
    docs: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write the documents and their slots to a new Parquet directory, partitioned by shard."""
    sharded = assign_shards(docs, tree, key).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)
