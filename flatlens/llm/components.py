"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from flatlens.sources.scratch import staged


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for each endpoint of the edges ``(a, b)``. Nodes share a root iff they are connected.

    Each iteration maps every node to the minimum of itself and its neighbours, then drops self-loops. Ordering by value
    collapses a star centred on its smallest node in one iteration. Every third iteration orders by a freshly salted hash
    instead, which is expected to remove a quarter of the nodes of any graph, so even a sorted chain takes O(log n)
    iterations. High-degree nodes are only aggregated or joined between materialized tables, where Spark splits skewed
    partitions.
    """
    edges_df, mappings = staged(edges_df), []
    while not mappings or not edges_df.isEmpty():
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        sort_key = (
            xxhash64("other", lit(len(mappings)))
            if len(mappings) % 3 == 2
            else col("other")
        )
        mapping_df = staged(
            neighbours_df.groupBy("node").agg(min_by("other", sort_key).alias("root"))
        )
        contracted_df = (
            edges_df.join(mapping_df.toDF("a", "new_a"), "a")
            .join(mapping_df.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
        )
        edges_df = staged(
            contracted_df.selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            ).distinct()
        )
        mappings.append(mapping_df)
    roots_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(roots_df.toDF("root", "last_root"), "root", "left")
        roots_df = joined_df.select("node", coalesce("last_root", "root").alias("root"))
    return roots_df
