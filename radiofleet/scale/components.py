"""Connected components of a graph too large for one task.

Large-star and small-star steps (Kiveris et al., "Connected components in MapReduce and beyond", 2014)
turn every component into a star centred on its smallest node. They never add edges, need only a logarithmic
number of iterations in practice, and use partial aggregation to find the minimum for high-degree nodes.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.scale.joins import null_safe_join
from radiofleet.sources.scratch import materialize


def _symmetrise_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    forward = F.struct(F.col("node"), F.col("other"))
    backward = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(*group_cols, F.inline(F.array(forward, backward)))


def _with_smallest_neighbour(
    edges: DataFrame, neighbours: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    min_neighbours = neighbours.groupBy(*group_cols, "node").agg(
        F.least(F.min("other"), "node").alias("smallest")
    )
    return null_safe_join(edges, min_neighbours, [*group_cols, "node"])


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    reversed_edges = edges.select(
        *group_cols, F.col("other").alias("node"), F.col("node").alias("other")
    )
    return (
        _with_smallest_neighbour(
            reversed_edges, _symmetrise_edges(edges, group_cols), group_cols
        )
        .select(
            *group_cols, F.col("other").alias("node"), F.col("smallest").alias("other")
        )
        .distinct()
    )


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_smallest_neighbour(edges, edges, group_cols)
        .select(*group_cols, child_node.alias("node"), F.col("smallest").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    edges_by_node = _symmetrise_edges(edges, group_cols).groupBy(*group_cols, "node")
    is_inner = F.bool_or(F.col("other") < F.col("node")) & (F.count("*") > 1)
    return edges_by_node.agg(is_inner.alias("is_inner")).filter("is_inner").isEmpty()


def _contract_batch(links: pa.RecordBatch) -> pa.RecordBatch:
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for *group_key, src, dst in zip(*(column.to_pylist() for column in links.columns)):
        smaller_root, larger_root = sorted(
            [find_root((*group_key, src)), find_root((*group_key, dst))]
        )
        parents[larger_root] = smaller_root
    star_edges = [
        dict(zip(links.schema.names, (*node, find_root(node)[-1]))) for node in parents
    ]
    return pa.RecordBatch.from_pylist(star_edges, links.schema)


def contract_locally(links: DataFrame) -> DataFrame:
    """Run union-find on each Arrow batch, preserving components. Those within one batch become stars and need no iteration.

    The last two columns are the edge endpoints, and any preceding columns are grouping keys. None may be null.
    """
    return links.orderBy(*links.columns).mapInArrow(
        lambda batches: map(_contract_batch, batches), links.schema
    )


def component_roots(
    links: DataFrame, group_cols: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted."""
    edges = materialize(
        links.filter(F.col(src_col) != F.col(dst_col))
        .select(
            *group_cols,
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("other"),
        )
        .distinct()
    )
    while not _is_star_forest(edges, group_cols):
        edges = materialize(_small_star(_large_star(edges, group_cols), group_cols))
    return edges.withColumnRenamed("other", "root")
