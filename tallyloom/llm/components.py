"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from tallyloom.llm.scratch import ScratchSpace


def connected_components(pairs_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each vertex (``member``) of a two-column integer edge list to its lowest reachable vertex (``component``).

    The lowest vertex of each component has no output row, and edges with a null endpoint are ignored. Each iteration
    points every vertex at its grandparent and reconnects all other edges to the parents of their endpoints (based on
    Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Paths shrink
    geometrically, and the edge count never grows. The loop converges when each non-root vertex has only the edge to
    its parent. Both sides of each join are materialized, which lets Spark split skewed join keys.
    """
    edges_df = scratch.keep(
        _distinct_edges(pairs_df.toDF("a", "b"), col("a"), col("b")), "edges"
    )
    while True:
        endpoints_df = edges_df.union(edges_df.select("low", lit(None)))
        vertices_df = endpoints_df.groupBy("high").agg(
            F.min("low").alias("parent"), count("*").alias("links")
        )
        parents_df = scratch.keep(vertices_df.dropna(subset="parent"), "parents")
        if parents_df.where(col("links") > 1).isEmpty():
            return edges_df.toDF("member", "component")
        parents_df = parents_df.drop("links")
        joined_df = edges_df.join(parents_df, "high").join(
            parents_df.toDF("low", "grandparent"), "low", "left"
        )
        src = when(col("low") == col("parent"), col("high")).otherwise(col("parent"))
        edges_df = scratch.keep(
            _distinct_edges(joined_df, src, coalesce("grandparent", "low")), "edges"
        )


def _distinct_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return df.where(src != dst).select(*endpoints).distinct()
