"""Join-based tree and connected component algorithms. Steps are materialized to cut lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from standpipe.operators.skew import skew_join
from standpipe.sources.scratch import materialize, release


def add_root_column(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add the root of each row's node. A node missing from `roots` is its own root."""
    root_lookup = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    joined = skew_join(df, root_lookup, node_col, "left")
    return joined.withColumn(root_col, coalesce("_root", node_col)).drop("_root")


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Find the `root` of each `node` in a forest, given its `parent`.

    Uses pointer jumping, so each iteration halves all path lengths.
    """
    checkpoint = roots = materialize(
        parents.select("node", col("parent").alias("root"))
    )
    while True:
        next_roots = materialize(add_root_column(roots, roots, "root", "further"))
        release(checkpoint)
        checkpoint = next_roots
        roots = next_roots.select("node", col("further").alias("root"))
        if next_roots.filter(col("further") != col("root")).isEmpty():
            return roots


def components(edges: DataFrame, initial_roots: DataFrame | None = None) -> DataFrame:
    """Find the connected components of the graph with edges between `a` and `b`.

    Each `node` gets the smallest node in its component as `root`; roots themselves are omitted.
    `initial_roots` is a previous result to extend with the new edges. Each component merges with
    its smallest neighbour, so the number of components halves at least every two iterations.
    """
    roots = initial_roots
    while True:
        if roots is not None:
            edges = add_root_column(
                add_root_column(edges, roots, "a", "a"), roots, "b", "b"
            )
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(edges.filter(col("a") != col("b")).select(*endpoints))
        if roots is not None and edges.isEmpty():
            return roots
        parents = edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
        roots = find_tree_roots(parents if roots is None else parents.union(roots))
