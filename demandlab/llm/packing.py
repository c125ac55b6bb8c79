"""Pack documents into training sequences using best-fit bin packing with conflicts.

Duplicate texts in one sequence teach a model to copy, and a single-source sequence produces an
imbalanced batch. Each bin therefore tracks its duplicate clusters and sources in bitmaps, and each
piece is assigned to the fullest bin with enough capacity and no conflict.

Pieces are hash-partitioned into buckets of a few thousand (the ``lot`` column), which are packed
independently. This spreads skewed sources and large clusters evenly, and leaves about one
partially filled bin per bucket.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from demandlab.functions.sql import literal, to_named_columns
from demandlab.llm.frames import TEXT, WORD_PATTERN, WORD_COUNT, let, store
from demandlab.operators.joins import salted_join

LOT_PIECES = 2048

# Identical texts form one cluster. A hash collision only forces distinct texts into separate bins.
TEXT_HASH = f"xxhash64({TEXT})"


@dataclass(slots=True)
class _Bin:
    """A bin's conflict bitmaps.

    Bit s of ``sources[k]`` is set if the bin holds more than k pieces from source s.
    """

    sources: list[int]
    clusters: int = 0

    def admits(self, source_bit: int, cluster_bit: int) -> bool:
        return not (self.clusters & cluster_bit or self.sources[-1] & source_bit)

    def add(self, source_bit: int, cluster_bit: int) -> None:
        self.clusters |= cluster_bit
        layer = next(
            k for k, bitmap in enumerate(self.sources) if not bitmap & source_bit
        )
        self.sources[layer] |= source_bit


def pack_best_fit(
    pieces: Iterable[tuple[int, int | None, int | None]], capacity: int, per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset for each (length, source code, cluster code) piece."""
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length, *codes in pieces:
        bits = [0 if code is None else 1 << code for code in codes]
        for i in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            if bins[open_bins[i][1]].admits(*bits):
                free_space, bin_index = open_bins.pop(i)
                break
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append(_Bin([0] * per_source))
        bins[bin_index].add(*bits)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
        yield bin_index, capacity - free_space


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    per_source: int = 4,
    size: str = WORD_COUNT,
    cluster: str = TEXT_HASH,
) -> DataFrame:
    """Pack all documents into bins of ``capacity`` tokens and return one row per piece.

    A bin holds at most one piece per ``cluster`` and ``per_source`` pieces per source. ``size``
    and ``cluster`` are SQL expressions that default to the word count and the text hash.
    Only documents longer than ``capacity`` are split, into full-size pieces and a remainder.

    The output has ``doc_id``, ``source``, ``cluster`` and ``size``; ``copy_no``, a zero-based index
    among duplicate rows; ``piece_no``, ``start`` and ``length`` within the document; and ``bin_id``
    and ``bin_offset``. A null source or cluster never conflicts. A document with no tokens has one
    piece of length 0 and no bin. Ties between pieces are broken by id, so the result does not
    depend on row order or partitioning.
    """
    if min(capacity, per_source) < 1:
        raise ValueError("capacity and pieces per source must be at least 1")
    doc_counts = store(
        docs.selectExpr(
            "doc_id",
            "source",
            f"{cluster} AS cluster",
            f"greatest(bigint({size}), 0) AS size",
        )
        .groupBy("doc_id", "source", "cluster", "size")
        .count()
        .selectExpr(
            "*", f"greatest((size + {capacity - 1}) div {capacity}, 1) AS n_pieces"
        ),
        all_pieces="coalesce(sum(count * n_pieces), 1)",
    )
    n_buckets = math.ceil(doc_counts.figures["all_pieces"] / LOT_PIECES)
    pieces = _split_into_pieces(doc_counts.frame, capacity).selectExpr(
        "*",
        f"pmod(xxhash64(doc_id, source, cluster, size, copy_no, piece_no), {n_buckets}) AS lot",
    )
    tie_breakers = ("doc_id", "copy_no", "piece_no", "source", "cluster", "size")

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [("length", "descending"), *((name, "ascending") for name in tie_breakers)]
        )
        bucket = bucket.take(_get_packing_order(bucket, capacity))
        codes = _factorize(bucket["source"]), _factorize(bucket["cluster"])
        encoded_pieces = zip(bucket["length"].to_pylist(), *codes, strict=True)
        assignments = list(
            pack_best_fit(
                (piece for piece in encoded_pieces if piece[0]), capacity, per_source
            )
        )
        null_padding = [None] * (len(bucket) - len(assignments))
        bucket_id = bucket["lot"][0].as_py()
        bin_ids = pa.array(
            [bin_index * n_buckets + bucket_id for bin_index, _ in assignments]
            + null_padding,
            pa.int64(),
        )
        offsets = pa.array(
            [offset for _, offset in assignments] + null_padding, pa.int64()
        )
        return bucket.append_column("bin_id", bin_ids).append_column(
            "bin_offset", offsets
        )

    schema_fields = [
        *map(" ".join, pieces.dtypes),
        "bin_id bigint",
        "bin_offset bigint",
    ]
    return (
        pieces.groupBy("lot")
        .applyInArrow(pack_bucket, ", ".join(schema_fields))
        .drop("lot")
    )


def assemble_sequences(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the ordered ``words`` and the piece ``lengths`` for each ``bin_id``.

    ``pieces`` must come from packing ``docs`` with the default size and cluster.
    """
    join_key = "struct(doc_id, cluster, start) AS key"
    packed_pieces = store(
        pieces.where("length > 0").selectExpr(
            join_key, "bin_id", "bin_offset", "length"
        ),
        longest="coalesce(max(length), 1)",
    )
    capacity = packed_pieces.figures["longest"]
    starts_expr = f"sequence(0L, greatest(size(every) - 1, 0), {capacity}L)"
    slices_expr = f"transform({starts_expr}, start -> struct(start, slice(every, int(start + 1), {capacity})))"
    pieces_expr = let(
        "every", f"regexp_extract_all(text, {literal(WORD_PATTERN)}, 0)", slices_expr
    )
    piece_words = (
        docs.select("doc_id", "text")
        .distinct()
        .withColumn("cluster", expr(TEXT_HASH))
        .selectExpr("doc_id", "cluster", f"inline({pieces_expr}) AS (start, words)")
    )
    return (
        salted_join(
            packed_pieces.frame,
            piece_words.selectExpr(join_key, "words"),
            ["key"],
            "inner",
        )
        .groupBy("bin_id")
        .agg(
            *to_named_columns(
                parts="sort_array(collect_list(struct(bin_offset, length, words)))"
            )
        )
        .selectExpr(
            "bin_id", "flatten(parts.words) AS words", "parts.length AS lengths"
        )
    )


def _split_into_pieces(doc_counts: DataFrame, capacity: int) -> DataFrame:
    """Explode documents into pieces in two steps to spread heavily duplicated rows across tasks."""
    last_index = "count * n_pieces - 1"
    return (
        doc_counts.selectExpr(
            "*", f"explode(sequence(0L, {last_index}, {LOT_PIECES}L)) AS first"
        )
        .repartition("doc_id", "cluster", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {LOT_PIECES - 1}, {last_index}))) AS n",
        )
        .selectExpr(
            "doc_id",
            "source",
            "cluster",
            "size",
            "n div n_pieces AS copy_no",
            "n % n_pieces AS piece_no",
            f"piece_no * {capacity} AS start",
            f"least(size - start, {capacity}) AS length",
        )
    )


def _get_packing_order(bucket: pa.Table, capacity: int) -> list[int]:
    """Return row indices in packing order, given pieces sorted by descending length.

    Pieces over half the capacity come first, since each needs a separate bin. Pieces that can
    conflict come next, while many bins still have space, and the rest fill the remaining gaps.
    """
    lengths, sources, clusters = (
        bucket[name].to_pylist() for name in ("length", "source", "cluster")
    )
    n_bins = sum(lengths) / capacity
    source_counts = Counter(sources)
    cluster_counts = Counter(clusters)

    def sort_key(i: int) -> tuple[bool, ...]:
        may_conflict = (
            cluster_counts[clusters[i]] > 1 or source_counts[sources[i]] > n_bins
        )
        return not lengths[i], 2 * lengths[i] <= capacity, not may_conflict

    return sorted(range(len(bucket)), key=sort_key)


def _factorize(values: pa.ChunkedArray) -> list[int | None]:
    """Dictionary-encode values as small integers for use as bitmap positions, preserving nulls."""
    return values.combine_chunks().dictionary_encode().indices.to_pylist()
