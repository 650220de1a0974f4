"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, least

from topicsieve.llm.frames import prepare_join_side, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node ID.

    The minimum node itself is omitted. ``edges`` has two columns of node IDs. A step never adds
    edges, and even a long chain converges in a logarithmic number of steps. Neighbours are
    aggregated to their minimum and never collected, so a high-degree node costs no more than any
    other. Every step is materialized.
    """
    for step in cycle((_large_star, _small_star)):
        edges = store(_canonicalize_edges(edges))
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        nodes = prepare_join_side(
            endpoints.groupBy("node")
            .agg(F.min("low").alias("least"), count("*").alias("degree"))
            .where("least < node")
        )
        if nodes.where("degree > 1").isEmpty():
            return nodes.select("node", col("least").alias("component"))
        edges = step(edges, nodes)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    high = greatest(*edges.columns).alias("high")
    low = least(*edges.columns).alias("low")
    return edges.select(high, low).where("low < high").distinct()


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(nodes, col("low") == col("node"), "left")
    return joined.select("high", coalesce("least", "low").alias("least"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(nodes, col("high") == col("node"))
    return joined.selectExpr("if(low = least, high, low) AS moved", "least")
