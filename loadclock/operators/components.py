"""Connected components of links between ids, in a logarithm of rounds.

Each round's links are written to the shared checkpoint folder, so a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadclock.sources.staging import discard, materialize, temporary


def connected(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in ``edges`` (a, b).

    ``component`` is the smallest id that links reach.  Each round first ties
    every id's larger neighbours to its smallest one, then its smaller ones;
    the graph shrinks to stars in a number of rounds that grows with the
    logarithm of the longest chain.
    """
    spark = edges.sparkSession
    with temporary(spark):
        edges = materialize(
            edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi <> lo").distinct(),
            "links",
        )
        while not _stars(edges):
            before, edges = edges, materialize(_tie(edges), "links")
            discard(before)
        stars = edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        centres = edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
        return materialize(stars.union(centres), "groups", result=True)


def _stars(edges: DataFrame) -> bool:
    """Whether every id hangs on one smaller id that hangs on none."""
    ends = F.array(F.struct(F.col("hi").alias("id"), F.lit(1).alias("up")), F.struct(F.col("lo").alias("id"), F.lit(0).alias("up")))
    ids = edges.select(F.explode(ends).alias("e")).groupBy("e.id").agg(F.sum("e.up").alias("ups"), F.min("e.up").alias("least"))
    return not ids.where("ups > 1 or (ups = 1 and least = 0)").count()


def _tie(edges: DataFrame) -> DataFrame:
    """Tie larger, then smaller neighbours of every id to its smallest one."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
    lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
    ends = F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return large.join(lowest, "hi").select(F.explode(ends).alias("e")).select("e.*").where("hi <> lo").distinct()
