"""Connected components of a graph given as a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.runtime import run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Each step points nodes at the smallest neighbour of a neighbour, first
    upwards, then downwards, until the links no longer change.  Minima are
    map-side aggregates and the joins may split a node with many links, so no
    task holds a whole neighbourhood.  Every step is written, which also lets a
    lost executor recompute that step alone.
    """
    out = run_dir(links.sparkSession, "components")
    table = write_table(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        f"{out}/0")
    seen, step = _fingerprint(table), 0
    while seen[0]:
        step += 1
        both = table.union(table.select("b", "a"))
        upward = _to_smallest(both).where("a > b")
        table = write_table(_to_smallest(upward.distinct()), f"{out}/{step}")
        now = _fingerprint(table)
        if now == seen:
            break
        seen = now
    return table.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        table.select("b", "b").distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node, and its neighbours, to the smallest of them."""
    low = links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("m")).select("hub", F.least("hub", "m").alias("m"))
    moved = links.join(low, links["a"] == low["hub"]).select(F.explode(F.array(
        F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
    return moved.select("l.a", "l.b").where("a != b").distinct()


def _fingerprint(table: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
