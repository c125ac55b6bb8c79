"""Cluster documents by token set similarity without enumerating all pairs in a cluster.

1. Documents with identical sets collapse into one node, so duplicates add no further cost.
2. Each node is indexed by the keys of a ``SetScheme``.
3. For each key, the node with the highest ``typicality`` is chosen as the anchor. Keys with the
   same anchor form one neighbourhood, so a text is shuffled per neighbourhood, not per key.
4. Neighbourhoods are split into tiles of bounded size. A task computes exact similarities
   within a tile and returns only enough edges to connect each component.
5. In a multi-tile neighbourhood, a linear-cost first pass connects most nodes. Only nodes
   outside the largest component are then compared with all the others.

No match is lost: two nodes that share a key are either compared in a tile or already connected.
To get the matching pairs themselves, ``find_similar_pairs`` enumerates them in place of step 5.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, monotonically_increasing_id

from demandlab.functions.sql import to_named_columns
from demandlab.llm.components import find_connected_components
from demandlab.llm.frames import DOC_KEY, join_lookup, filter_by_decisions, store
from demandlab.llm.set_index import SetScheme, index_texts, set_digest
from demandlab.llm.words import run_starts, batch_texts
from demandlab.operators.joins import SizedDataFrame

# Approximate limits on the texts and bytes per block. A tile holds two blocks.
BLOCK_TEXTS = 256
BLOCK_BYTES = 4 * 2**20

# Number of tokens processed at a time when summing overlaps.
_TOKEN_BATCH_SIZE = 4096


class SimilarityJoinResult(NamedTuple):
    """Similarity join output, with each group of identical sets represented by its ``first`` key.

    ``members`` has each document's ``key``, set ``size`` and ``first``. ``pairs`` has one row per
    matching pair of distinct sets: ``first``, ``second``, ``n_common`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame

    def counts(self) -> DataFrame:
        """Return each document's ``key`` and ``n_links``, the number of other rows it matches."""
        group_sizes = store(self.members.where("size > 0").groupBy("first").count())
        reversed_pairs = self.pairs.select("second", "first")
        edges = self.pairs.select("first", "second").union(reversed_pairs)
        neighbour_sizes = join_lookup(
            edges, group_sizes.select("first AS second", "count"), "second"
        )
        match_counts = neighbour_sizes.select("first", "count").union(
            group_sizes.select("first", "count - 1").frame
        )
        totals = store(
            match_counts.groupBy("first").agg(*to_named_columns(n_links="sum(count)"))
        )
        member_counts = join_lookup(self.members, totals, "first", "left")
        return member_counts.selectExpr("key", "coalesce(n_links, 0) AS n_links")


def cluster_similar_documents(docs: DataFrame, scheme: SetScheme) -> DataFrame:
    """Return one row per document with its ``key``, set ``size`` and cluster ``leader``.

    A cluster is a connected component of the similarity graph. Its leader is the key with the
    smallest id, nulls last. A document with an empty set matches nothing.
    """
    doc_sets, distinct_sets, nodes = _build_index(docs, scheme)
    representatives = _find_representatives(
        nodes, _find_components(nodes, scheme), distinct_sets
    )
    return join_lookup(doc_sets, representatives, "digest", "left").selectExpr(
        "key", "size", "coalesce(leader, first) AS leader"
    )


def find_similar_pairs(docs: DataFrame, scheme: SetScheme) -> SimilarityJoinResult:
    """Find all matching pairs of distinct sets, smaller key first. Duplicates add no pairs."""
    doc_sets, distinct_sets, nodes = _build_index(docs, scheme)
    members = _build_neighbourhoods(nodes.frame, scheme.threshold)
    # No comparisons can be skipped here, so treat every node as outside the main component.
    layout = join_lookup(
        members, _find_large_neighbourhoods(members), "anchor", "left"
    ).selectExpr(
        "anchor",
        "node",
        "false AS in_main",
        "0 AS n_main",
        "coalesce(n_blocks, 1) AS n_stray",
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        overlaps, union_sizes, is_match = _compare_tile_pairs(tile, scheme)
        ids, block, partner_block = (
            tile[name].to_numpy() for name in ("node", "block", "partner")
        )
        idx = np.nonzero(
            is_match & (ids[:, None] < ids) & (partner_block[:, None] == block)
        )
        arrays = [
            ids[idx[0]],
            ids[idx[1]],
            overlaps[idx],
            overlaps[idx] / union_sizes[idx],
        ]
        return pa.table(arrays, ["node", "other", "n_common", "similarity"])

    schema = "node bigint, other bigint, n_common bigint, similarity double"
    pairs = store(
        _apply_per_tile(
            _assign_block_pairs_to_tiles(layout), nodes, verify_tile, schema
        ).distinct()
    ).frame
    node_keys = store(
        nodes.frame.join(distinct_sets.frame, "digest").select("node", "first.key")
    )
    for side in ("node", "other"):
        pairs = join_lookup(
            pairs, node_keys.select(f"node AS {side}", f"key AS {side}_key"), side
        )
    key_exprs = (
        "least(node_key, other_key) AS first",
        "greatest(node_key, other_key) AS second",
    )
    return SimilarityJoinResult(
        doc_sets.drop("digest"), pairs.selectExpr(*key_exprs, "n_common", "similarity")
    )


def _build_index(
    docs: DataFrame, scheme: SetScheme
) -> tuple[DataFrame, SizedDataFrame, SizedDataFrame]:
    """Return documents with their set's ``first`` key, the distinct sets, and the indexed nodes."""
    texts = docs.select("doc_id", "text")
    with_summary = texts.withColumn("set", _set_summary_column(scheme))
    summaries = store(
        with_summary.select(
            *to_named_columns(key=DOC_KEY, n_bytes="octet_length(text)"), "set.*"
        )
    ).frame
    distinct_sets = store(
        summaries.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            *to_named_columns(
                first="min(struct(key.doc_id IS NULL AS unnamed, key))",
                text_bytes="max(n_bytes)",
                n="count(*)",
            )
        ),
        all_bytes="sum(text_bytes)",
        all_tokens="sum(size)",
    )
    duplicate_sets = store(distinct_sets.frame.where("n > 1").select("digest", "first"))
    doc_sets = join_lookup(summaries, duplicate_sets, "digest", "left").selectExpr(
        "key", "size", "digest", "coalesce(first.key, key) AS first"
    )
    # Partitioning by key spreads duplicate texts but not repeated rows, so deduplicate those first.
    deduped_texts = filter_by_decisions(
        texts, summaries.selectExpr("key", "true AS kept")
    )
    totals = distinct_sets.figures["all_bytes"], distinct_sets.figures["all_tokens"]
    indexed = index_texts(
        deduped_texts, distinct_sets.frame.select("first.key"), scheme, *totals
    )
    return (
        doc_sets,
        distinct_sets,
        store(indexed.withColumn("node", monotonically_increasing_id())),
    )


def _set_summary_column(scheme: SetScheme) -> Column:
    @arrow_udf("digest binary, size bigint")
    def summarise(texts: pa.Array) -> pa.Array:
        token_sets = (
            tokens
            for chunk in batch_texts(texts)
            for tokens in scheme.token_sets(chunk)
        )
        summary_type = pa.struct({"digest": pa.binary(), "size": pa.int64()})
        return pa.array(
            [(set_digest(tokens), len(tokens)) for tokens in token_sets], summary_type
        )

    return summarise("text")


def _find_representatives(
    nodes: SizedDataFrame, roots: SizedDataFrame, distinct_sets: SizedDataFrame
) -> SizedDataFrame:
    """Map each node's digest to the smallest key in its connected component."""
    with_root = join_lookup(nodes.frame.select("node", "digest"), roots, "node", "left")
    members = store(
        with_root.join(distinct_sets.frame, "digest").selectExpr(
            "digest", "first", "coalesce(root, node) AS root"
        )
    ).frame
    representatives = store(
        members.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    )
    return store(
        join_lookup(members, representatives, "root").select("digest", "leader")
    )


def _find_components(nodes: SizedDataFrame, scheme: SetScheme) -> SizedDataFrame:
    members = _build_neighbourhoods(nodes.frame, scheme.threshold)
    large_neighbourhoods = _find_large_neighbourhoods(members)
    # Hashing each node to two tiles connects dense clusters across tiles. Replicating the anchor
    # to every tile connects star-shaped clusters.
    tiles_expr = """CASE WHEN n_blocks IS NULL THEN array(0L)
        WHEN node = anchor THEN sequence(0L, n_blocks - 1)
        ELSE array_distinct(transform(array(1, 2), i -> pmod(xxhash64(node, i), n_blocks))) END"""
    assignments = join_lookup(
        members, large_neighbourhoods, "anchor", "left"
    ).selectExpr("anchor", "node", f"explode({tiles_expr}) AS tile")
    roots = find_connected_components(_find_tile_links(assignments, nodes, scheme))
    if not large_neighbourhoods.n_rows:
        return roots
    assignments = _assign_unmatched_to_tiles(
        join_lookup(members, large_neighbourhoods, "anchor", "semi"), roots
    )
    known_edges = roots.frame.selectExpr("node", "root AS other")
    return find_connected_components(
        _find_tile_links(assignments, nodes, scheme).unionByName(known_edges)
    )


def _build_neighbourhoods(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct (``anchor``, ``node``) pairs with the fraction of a block each node fills."""
    postings = nodes.selectExpr(
        "node",
        "size",
        "typicality",
        f"least(greatest(length(text) / {BLOCK_BYTES}, 1 / {BLOCK_TEXTS}), 1) AS load",
        "arrays_zip(index_keys, overlaps) AS postings",
    ).selectExpr("* EXCEPT (postings)", "inline(postings) AS (index_key, overlap)")
    aggregates = to_named_columns(
        anchor="max(struct(typicality, node)).node", smallest="min(size)", n="count(*)"
    )
    buckets = store(
        postings.groupBy("index_key").agg(*aggregates).where("n > 1").drop("n")
    )
    # Prune a node from a bucket if its overlap bound is too low even for the bucket's smallest set.
    union_expr = "(size + smallest - overlap)"
    is_candidate = (
        f"overlap * {threshold.denominator} >= {union_expr} * {threshold.numerator}"
    )
    candidates = join_lookup(postings, buckets, "index_key").where(is_candidate)
    return store(candidates.select("anchor", "node", "load").distinct()).frame


def _find_large_neighbourhoods(members: DataFrame) -> SizedDataFrame:
    """Return the ``anchor`` and ``n_blocks`` of each neighbourhood larger than one block."""
    block_counts = members.groupBy("anchor").agg(
        *to_named_columns(n_blocks="ceil(sum(load))")
    )
    return store(block_counts.where("n_blocks > 1"))


def _assign_unmatched_to_tiles(members: DataFrame, roots: SizedDataFrame) -> DataFrame:
    """Assign tiles that compare each node outside the main component with its neighbourhood."""
    with_root = join_lookup(members, roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_root = store(with_root).frame
    layouts = store(
        with_root.groupBy("anchor", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("anchor")
        .agg(
            *to_named_columns(
                main="max(struct(load, root))", total="sum(load)", n="count(*)"
            )
        )
        .where("n > 1")
        .selectExpr(
            "anchor",
            "main.root AS main",
            "ceil(main.load) AS n_main",
            "ceil(total - main.load) AS n_stray",
        )
    )
    return _assign_block_pairs_to_tiles(
        join_lookup(with_root, layouts, "anchor").selectExpr(
            "*", "root = main AS in_main"
        )
    )


def _assign_block_pairs_to_tiles(layout: DataFrame) -> DataFrame:
    """Assign nodes to tiles, with one tile per pair of blocks to compare.

    Each of the ``n_stray`` blocks outside the main component is paired with itself, the other
    such blocks, and the ``n_main`` blocks of the main component.
    """
    block_expr = "if(in_main, n_stray + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_stray))"
    partners_expr = "sequence(0L, n_stray + if(in_main, 0, n_main) - 1)"
    tile_expr = "greatest(block, partner) * n_stray + least(block, partner) AS tile"
    assignments = layout.selectExpr(
        "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
    )
    return assignments.selectExpr("anchor", "node", "block", "partner", tile_expr)


def _find_tile_links(
    assignments: DataFrame, nodes: SizedDataFrame, scheme: SetScheme
) -> DataFrame:
    """Compare texts within each tile and link each node to the first in its local component."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        labels = _label_components(_compare_tile_pairs(tile, scheme)[-1])
        ids = tile["node"].to_numpy()
        is_non_root = ids != ids[labels]
        return pa.table({"node": ids[is_non_root], "other": ids[labels][is_non_root]})

    return _apply_per_tile(assignments, nodes, verify_tile, "node bigint, other bigint")


def _apply_per_tile(
    assignments: DataFrame,
    nodes: SizedDataFrame,
    verify_tile: Callable[[pa.Table], pa.Table],
    columns: str,
) -> DataFrame:
    # Repartition first to avoid skew by spreading an anchor's many replicas across tasks.
    assignments = store(assignments.repartition("node", "tile")).frame
    tile_texts = join_lookup(assignments, nodes.select("node", "text"), "node")
    return tile_texts.groupBy("anchor", "tile").applyInArrow(verify_tile, columns)


def _compare_tile_pairs(
    tile: pa.Table, scheme: SetScheme
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return pairwise intersection sizes, union sizes and match flags for a tile's texts."""
    token_sets = [
        tokens
        for chunk in batch_texts(tile["text"])
        for tokens in scheme.token_sets(chunk)
    ]
    sizes = np.array([len(tokens) for tokens in token_sets])
    overlaps = _pairwise_overlaps(token_sets, sizes)
    union_sizes = sizes[:, None] + sizes - overlaps
    threshold = scheme.threshold
    return (
        overlaps,
        union_sizes,
        overlaps * threshold.denominator >= union_sizes * threshold.numerator,
    )


def _pairwise_overlaps(token_sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size of each set with every other set."""
    tokens = np.concatenate(token_sets)
    order = np.argsort(tokens)
    is_first = run_starts(tokens[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_idx = np.repeat(np.arange(len(token_sets)), sizes)[order][is_shared]
    token_idx = np.cumsum(is_first[is_shared]) - 1
    n_tokens = np.count_nonzero(is_first[is_shared])
    overlaps = np.zeros((len(token_sets), len(token_sets)), np.int64)
    for start in range(0, n_tokens, _TOKEN_BATCH_SIZE):
        batch = slice(*token_idx.searchsorted([start, start + _TOKEN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(token_sets), min(_TOKEN_BATCH_SIZE, n_tokens - start)), np.float32
        )
        incidence[set_idx[batch], token_idx[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
