"""Scoring and inspection of a regression forest stored as a DataFrame of nodes."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import feather
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, when

from demandlab.errors import MissingInputError
from demandlab.functions.sql import array, literal, to_named_columns, quote
from demandlab.models.forest.trees import Tree
from demandlab.runtime import SHUFFLE_CLEANUP_CONF, new_scratch_path, preferred_settings
from demandlab.sources import files
from demandlab.sources.tables import require_columns

# At 14 bytes per node this is 59 MB, and each Python worker holds its own copy.
MAX_BROADCAST_NODES = 2**22
NODES_PER_TASK = 200_000

# A task buffers about this many feature values (32 MB) and loads each tree once per buffer.
VALUES_PER_PASS = 2**22

_ARRAY_TYPES = (np.int16, np.float64, np.int32)
_PACKED_TREE_SCHEMA = "tree_id bigint, " + ", ".join(
    f"{name} binary" for name in Tree._fields
)


class ForestSummary(NamedTuple):
    """A forest's size, range of leaf values and split features."""

    n_trees: int
    n_nodes: int
    lowest_leaf: float
    highest_leaf: float
    features: list[str]

    @classmethod
    def of(cls, nodes: DataFrame) -> Self:
        """Summarise a DataFrame of nodes."""
        stats_df = nodes.selectExpr(
            "count_if(node_depth = 0)",
            "count(*)",
            "min(node_value) FILTER (WHERE is_leaf)",
            "max(node_value) FILTER (WHERE is_leaf)",
            "sort_array(collect_set(feature) FILTER (WHERE NOT is_leaf))",
        )
        return cls(*stats_df.first())


class Forest:
    """A regression forest that predicts the mean of the leaf values reached in its trees.

    Tasks pack each tree into flat arrays, which are sent to the executors once and reused across
    predictions. Forest size grows with the training data, so only small forests are broadcast.
    Large ones are copied to executor disks as files, which a worker memory-maps one at a time.

    For a saved forest, pass its ``summary`` and the directory of its packed trees, ``packed_dir``.
    """

    def __init__(
        self,
        nodes: DataFrame,
        summary: ForestSummary | None = None,
        packed_dir: str | None = None,
    ):
        self.nodes, self._packed = nodes, packed_dir
        self.summary = summary or ForestSummary.of(nodes)
        self.n_trees, self.n_nodes, *_, self.features = self.summary
        if not self.n_trees:
            raise MissingInputError("the forest has no trees")

    def predict(self, features: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add predictions to a batch or streaming DataFrame in one pass, without a shuffle."""
        require_columns(features, self.features)
        mean = self._leaf_sum() / self.n_trees
        # Floating-point error can push the mean slightly outside the range of the leaf values.
        lowest = lit(self.summary.lowest_leaf)
        highest = lit(self.summary.highest_leaf)
        clipped = (
            when(mean < lowest, lowest).when(mean > highest, highest).otherwise(mean)
        )
        return features.withColumn(output_col, clipped)

    def packed_into(self, output_dir: str) -> Self:
        """Write the packed trees to a new directory and return a forest backed by those files."""
        trees_per_file = max(NODES_PER_TASK * self.n_trees // self.n_nodes, 1)
        with preferred_settings(self.nodes.sparkSession, SHUFFLE_CLEANUP_CONF):
            self._pack().write.option("maxRecordsPerFile", trees_per_file).parquet(
                output_dir
            )
        return type(self)(self.nodes, self.summary, output_dir)

    def _pack(self) -> DataFrame:
        feature_names = array(map(literal, self.features))
        return (
            self.nodes.selectExpr(
                "bigint(tree_id)",
                "node_id",
                "IF(is_leaf, node_id, left_id) AS left_id",
                "right_id",
                f"smallint(IF(is_leaf, 0, array_position({feature_names}, feature))) AS feature",
                "IF(is_leaf, node_value, threshold) AS threshold",
                "node_depth = 0 AS is_root",
            )
            .repartition(math.ceil(self.n_nodes / NODES_PER_TASK), "tree_id")
            .groupBy("tree_id")
            .applyInArrow(_pack_tree, _PACKED_TREE_SCHEMA)
        )

    @cached_property
    def _shipped(self) -> list[Callable[[], pa.Table]]:
        """Distribute the packed trees to the executors and return a task-side loader per shard."""
        spark = self.nodes.sparkSession
        can_broadcast = self.n_nodes <= MAX_BROADCAST_NODES
        if not can_broadcast and self._packed is None:
            return self.packed_into(new_scratch_path(spark, "trees"))._shipped
        paths = (
            files.glob_paths(spark, self._packed, "*.parquet") if self._packed else []
        )
        if can_broadcast:
            trees = (
                spark.read.schema(_PACKED_TREE_SCHEMA).parquet(*paths)
                if paths
                else self._pack()
            )
            broadcast_trees = spark.sparkContext.broadcast(trees.toArrow())
            return [lambda: broadcast_trees.value]
        for path in paths:
            spark.sparkContext.addFile(path)
        return [partial(_memory_map_trees, path.rpartition("/")[2]) for path in paths]

    def _leaf_sum(self) -> Column:
        """Return the sum of the trees' predictions, or null if any feature is null or NaN."""
        loaders = self._shipped

        def leaf_sum(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            return _sum_leaf_values(loaders, batches)

        # Leaves test column 0, which routes every row left, so a leaf's threshold slot can
        # store its value.
        return arrow_udf(leaf_sum, "double")(lit(-math.inf), *map(quote, self.features))


def _sum_leaf_values(
    parts: Sequence[Callable[[], pa.Table]], batches: Iterator[tuple[pa.Array, ...]]
) -> Iterator[pa.Array]:
    """Sum leaf values in tree id order so that predictions are bitwise reproducible."""
    tree_locations = sorted(
        (tree_id, part_idx, row)
        for part_idx, load_part in enumerate(parts)
        for row, tree_id in enumerate(load_part()["tree_id"].to_pylist())
    )
    for matrices in _group_batches(batches):
        totals = [np.zeros(len(matrix)) for matrix in matrices]
        for _, part_idx, row in tree_locations:
            tree = _tree_at(parts[part_idx](), row)
            for total, matrix in zip(totals, matrices, strict=True):
                total += tree.threshold.take(tree.leaves(matrix))
        for total, matrix in zip(totals, matrices, strict=True):
            yield pa.array(total, mask=np.isnan(matrix).any(axis=1))


def _group_batches(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[list[np.ndarray]]:
    """Convert batches to matrices and yield them in groups of about ``VALUES_PER_PASS`` values."""
    matrices = []
    for batch in batches:
        # A single-column batch is not wrapped in a tuple.
        columns = batch if isinstance(batch, tuple) else [batch]
        matrices.append(
            np.column_stack([np.asarray(column, np.float64) for column in columns])
        )
        if sum(matrix.size for matrix in matrices) >= VALUES_PER_PASS:
            yield matrices
            matrices = []
    if matrices:
        yield matrices


def _memory_map_trees(name: str) -> pa.Table:
    """Memory-map a tree file from SparkFiles, converting it to uncompressed Arrow on first use."""
    parquet_path = Path(SparkFiles.get(name))
    arrow_path = parquet_path.with_suffix(".arrow")
    if not arrow_path.exists():
        temp_path = parquet_path.with_suffix(f".{uuid.uuid4().hex}")
        feather.write_feather(
            pq.ParquetFile(parquet_path).read(), temp_path, compression="uncompressed"
        )
        temp_path.replace(arrow_path)
    return feather.read_table(arrow_path, memory_map=True)


def _tree_at(trees: pa.Table, row: int) -> Tree:
    """Return a view of one packed tree. Reads the buffers directly, as Arrow lookups copy data."""
    arrays = []
    for name, dtype in zip(Tree._fields, _ARRAY_TYPES, strict=True):
        value = trees[name].slice(row, 1).chunk(0).cast(pa.large_binary())
        _, offsets, data = value.buffers()
        start, end = np.frombuffer(offsets, np.int64, value.offset + 2)[-2:].tolist()
        arrays.append(np.frombuffer(data[start:end], dtype))
    return Tree(*arrays)


def _pack_tree(nodes: pa.Table) -> pa.Table:
    """Serialise one tree's nodes into a single row with a binary column per array."""
    order = nodes["node_id"].to_numpy().argsort()
    tree = Tree.link(
        **{name: nodes[name].to_numpy()[order] for name in nodes.column_names[1:]}
    )
    arrays = {name: [values.tobytes()] for name, values in tree._asdict().items()}
    return pa.table({"tree_id": nodes["tree_id"][:1], **arrays})


def prune_to_depth(nodes: DataFrame, depth: int) -> DataFrame:
    """Prune the trees to ``depth``, giving the same nodes as training with that depth limit."""
    leaf_exprs = {"is_leaf": "true", "feature": "''", "threshold": "0D", "gain": "0D"}
    leaf_exprs |= {"left_id": "node_id", "right_id": "node_id"}
    updates = {
        name: F.expr(f"IF(node_depth = {depth}, {expr}, {name})")
        for name, expr in leaf_exprs.items()
    }
    return nodes.where(f"node_depth <= {depth}").withColumns(updates)


def describe_trees(nodes: DataFrame) -> DataFrame:
    """Return each tree's size, depth, range of leaf values and split features."""
    feature_aggs = to_named_columns(
        n="count(*)",
        depth="max(node_depth)",
        low="min(node_value)",
        high="max(node_value)",
    )
    tree_aggs = to_named_columns(
        n_nodes="sum(n)",
        n_leaves="sum(n) FILTER (WHERE is_leaf)",
        depth="max(depth)",
        lowest_leaf="min(low) FILTER (WHERE is_leaf)",
        highest_leaf="max(high) FILTER (WHERE is_leaf)",
        features="sort_array(collect_list(feature) FILTER (WHERE NOT is_leaf))",
    )
    feature_stats_df = nodes.groupBy("tree_id", "is_leaf", "feature").agg(*feature_aggs)
    return feature_stats_df.groupBy("tree_id").agg(*tree_aggs)


def feature_importances(nodes: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return each feature's share of a tree's error reduction, averaged over the trees.

    ``nodes`` must include the gain column written by training. Results are sorted by descending
    importance, then by name. Importances sum to 1 unless no tree has a split.
    """
    gain_shares = dict(
        nodes.where("NOT is_leaf")
        .groupBy("tree_id", "feature")
        .agg(*to_named_columns(gain="sum(gain)"))
        .withColumn(
            "share", col("gain") / F.sum("gain").over(Window.partitionBy("tree_id"))
        )
        .groupBy("feature")
        .sum("share")
        .collect()
    )
    n_trees = round(sum(gain_shares.values())) or 1
    importances = {name: gain_shares.get(name, 0.0) / n_trees for name in features}
    return dict(sorted(importances.items(), key=lambda item: (-item[1], item[0])))
