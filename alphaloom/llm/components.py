"""Connected components of a graph given by its edges.

Alternates two steps until nothing changes: every node hands its larger
neighbours the smallest node it knows, then its smaller ones.  Nodes never
gather their neighbours in one place, only the smallest of them, so a node
linked to most others costs no more than its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.sources.stages import materialize


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges (high, low): larger neighbours, or smaller ones, move to the smallest node known."""
    if larger:
        seen = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "near")
    else:
        seen = edges.toDF("node", "near")
    smallest = seen.groupBy("node").agg(F.min("near").alias("_near")).select(
        F.col("node").alias("_node"), F.least("_near", "node").alias("_smallest"))
    joined = seen.join(smallest, F.col("node") == F.col("_node"))
    if larger:
        moved = joined.where("near > node").select(F.col("near").alias("high"), F.col("_smallest").alias("low"))
    else:
        moved = joined.select(F.explode(F.array(
            F.struct(F.col("near").alias("high"), F.col("_smallest").alias("low")),
            F.struct(F.col("node").alias("high"), F.col("_smallest").alias("low")))).alias("e")).select("e.*")
    return moved.where("high != low").distinct()


def _state(edges: DataFrame) -> tuple:
    """A summary that two different edge sets of equal size are all but sure to differ in."""
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))"),
                           F.sum(F.col("low").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Columns node, component (the smallest node reachable) for the nodes of ``edges`` (two id columns).

    Loops, repeated and reversed edges are fine; component members equal to
    the component itself are included; no edges give no rows.
    """
    a, b = edges.columns
    edges = materialize(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = _state(edges)
    while state[0]:
        edges = materialize(_towards_smallest(_towards_smallest(edges, True), False))
        new = _state(edges)
        if new == state:
            break
        state = new
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(edges.select(F.col("low"), F.col("low")).distinct())
