"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from demandlab.llm.frames import join_lookup, store
from demandlab.operators.joins import SizedDataFrame


def find_connected_components(edges_df: DataFrame) -> SizedDataFrame:
    """Given edges (``node``, ``other``), map each node to its component's minimum as ``root``.

    Root nodes get no output row. Each iteration hooks every node to its smallest neighbour and
    contracts the resulting trees, which halves the node count at least every two iterations.
    Neighbours are only ever aggregated, so a high-degree node costs no more than a path.
    """
    edges = _normalize_edges(edges_df)
    roots = _hook_and_compress(edges)
    while edges.n_rows:
        edges = _normalize_edges(
            _relabel_with_roots(
                _relabel_with_roots(edges.frame, "node", roots), "other", roots
            )
        )
        if edges.n_rows:
            merged = _hook_and_compress(edges)
            roots = store(
                _relabel_with_roots(roots.frame, "root", merged).unionByName(
                    merged.frame
                )
            )
    return roots


def _normalize_edges(edges_df: DataFrame) -> SizedDataFrame:
    oriented = edges_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return store(oriented.where("node != other").distinct())


def _hook_and_compress(edges: SizedDataFrame) -> SizedDataFrame:
    """Hook each node to its smallest neighbour, then apply pointer jumping until convergence."""
    roots = store(edges.frame.groupBy("node").agg(F.min("other").alias("root")))
    while True:
        grandparents = join_lookup(
            roots.frame, roots.select("node AS root", "root AS next"), "root", "left"
        )
        jumps = store(grandparents, n_moved="count(next)")
        if not jumps.figures["n_moved"]:
            return roots
        roots = jumps.select("node", "coalesce(next, root) AS root")


def _relabel_with_roots(df: DataFrame, column: str, roots: SizedDataFrame) -> DataFrame:
    joined = join_lookup(
        df, roots.select(f"node AS {column}", "root AS new"), column, "left"
    )
    return joined.withColumn(column, coalesce("new", column)).drop("new")
