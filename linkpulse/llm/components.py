"""Connected components of a link table, computed by Spark in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import store


def link_to_least(near: DataFrame) -> DataFrame:
    """``near`` (node, neighbour, moves) with every moving node linked to the smallest one around the node."""
    least = near.groupBy("node").agg(F.min(F.least("node", "neighbour")).alias("least"))
    return near.join(least, "node").select(F.col("moves").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def star_round(links: DataFrame) -> DataFrame:
    """Relink the larger neighbours of every node to its smallest one, then the node and its smaller ones.

    ``links`` has rows (a, b) with a > b. Repeated, this turns every component
    into a star around its smallest id. Both halves are stored, so each plan
    stays small.
    """
    up = links.select(F.col("b").alias("node"), F.col("a").alias("neighbour"), F.col("a").alias("moves"))
    down = links.select(F.col("a").alias("node"), F.col("b").alias("neighbour"), F.lit(None).cast(links.schema["a"].dataType).alias("moves"))
    links = store(link_to_least(up.unionByName(down)), "components")
    both = F.explode(F.array("a", "b")).alias("moves")
    return store(link_to_least(links.select(F.col("a").alias("node"), F.col("b").alias("neighbour"), both)), "components")


def ordered_links(links: DataFrame) -> DataFrame:
    """Links (a, b) with a > b, each once and without loops."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of a link (a, b); the component is its smallest id.

    The number of rounds grows with the logarithm of the longest path. Loops
    and repeated links do no harm.
    """
    edges, state = ordered_links(links), None
    while True:
        edges = star_round(edges)
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return star_members(edges)
        state = mark


def star_members(stars: DataFrame) -> DataFrame:
    """(id, component) of the nodes of stars (a, b) around b."""
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def rough_groups(links: DataFrame) -> DataFrame:
    """(id, component) after one round: nodes of a group are connected, but a component may still be split."""
    edges = star_round(ordered_links(links))
    return star_members(edges).groupBy("id").agg(F.min("component").alias("component"))
