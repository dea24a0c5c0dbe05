"""Finding groups of linked sets without comparing every pair.

This runs as rounds of joins and aggregations whose results are written to the
shared checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadclock.llm.scan import mix
from loadclock.operators.components import connected
from loadclock.sources.staging import discard, materialize


#: Places in a bucket, as factors, whose members are compared in one round.
GROWTH = 32


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The members (key, id, place, first) of every bucket (key, id) that holds two ids or more.

    ``first`` is the member in the first place.  Further columns of ``buckets`` belong
    to the key and are kept.  Close copies share many buckets; of those with the same
    members one is kept, under a key made from them.
    """
    kinds = [c for c in buckets.columns if c not in ("key", "id")]
    whole, ordered = Window.partitionBy("key"), Window.partitionBy("key").orderBy("id")
    members = buckets.withColumns({
        "place": F.row_number().over(ordered), "first": F.first("id").over(ordered),
        "members": F.count("*").over(whole), "same": F.bit_xor(F.xxhash64("id")).over(whole),
    })
    members = members.where("members > 1").select(F.xxhash64("same", "members", *kinds).alias("key"), "id", "place", "first", *kinds)
    return materialize(members.distinct(), "buckets")


#: Fewest words of 64 bits in a parity sketch.
SKETCH_WORDS = 8


def parity_sketches(row: np.ndarray, codes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sketches of ``rows`` sets, in which every member flips one bit, and where each ends.

    ``row`` and ``codes`` name each set's distinct members once.  A sketch has at least
    as many bits as its set has members, and a power of two of them, so that folding
    its halves gives the sketch of half the length.
    """
    size = np.maximum(np.bincount(row, minlength=rows), SKETCH_WORDS * 64)
    bits = 1 << np.ceil(np.log2(size)).astype(np.int64)
    ends = np.append(0, np.cumsum(bits))
    bit = (mix(codes) >> np.uint64(32)).astype(np.int64) & (bits[row] - 1)
    odd = np.bincount(ends[row] + bit, minlength=ends[-1]) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64), ends // 64


def can_be_alike(threshold: float) -> Column:
    """False for members x and y whose sketches rule out the Jaccard similarity.

    Their sketches differ in no more bits than the sets (of ``size`` members)
    differ in members, so no pair that is similar enough is lost.
    """
    x, y = F.col("x.sketch"), F.col("y.sketch")
    small = reduce(Column.__add__, (F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(SKETCH_WORDS)))
    words = F.least(F.size(x), F.size(y))

    def folded(sketch: Column) -> Column:
        halves = F.zip_with(F.slice(sketch, 1, words), F.slice(sketch, words + 1, words), lambda a, b: a.bitwiseXOR(b))
        return F.when(F.size(sketch) > words, halves).otherwise(sketch)

    differ = F.zip_with(folded(x), folded(y), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    apart = F.when(F.greatest(F.size(x), F.size(y)) == SKETCH_WORDS, small).otherwise(
        F.aggregate(differ, F.lit(0), lambda total, bits: total + bits)
    )
    sizes = F.least("x.size", "y.size") >= threshold * F.greatest("x.size", "y.size") - 1e-6
    return sizes & (apart * (1 + threshold) <= (F.col("x.size") + F.col("y.size")) * (1 - threshold) + 1e-6)


def untested_pairs(members: DataFrame, start: int, end: int, possible: Column) -> DataFrame:
    """(a, b) of the members in places ``start`` to before ``end`` and the later ones of their
    buckets that are in other components and, by ``possible``, may link.

    ``keys`` of ``members`` lists each one's buckets.  Close copies share many of them, and
    the one with the smallest key lists the pair.
    """
    first = members.where((F.col("place") >= start) & (F.col("place") < end))
    pairs = first.alias("x").join(members.alias("y"), "key").where("x.place < y.place and x.component <> y.component")
    # Lists of buckets are compared last, since that takes longest.
    pairs = pairs.where(possible & (F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def linked_groups(
    members: DataFrame, details: DataFrame, verify: Callable[[DataFrame], DataFrame], possible: Column
) -> DataFrame:
    """(id, component) of the linked ids among those that share a bucket.

    ``members`` comes from :func:`shared_buckets`; ``details`` describes each id, and
    shares with it the further columns of ``members``.  ``possible`` tells by the
    details of two members, x and y, whether they can link at all, and ``verify``
    keeps the pairs (a, b) that truly link.  In the first round every member of a
    bucket is compared with its first member only, and once however many buckets
    they share.  Later rounds take the next members in turn, against those later
    members that are not yet in the same component, and buckets that have become
    one component are left out.  So every pair of a bucket is either tested or
    already connected, and a large bucket of alike members costs one comparison each.
    """
    kinds = [c for c in members.columns if c not in ("key", "id", "place", "first")]
    about = F.struct(*(c for c in details.columns if c not in ("id", *kinds)))
    pairs = members.where("place > 1").select(F.col("first").alias("a"), F.col("id").alias("b"), *kinds).distinct()
    for end, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(details.select(F.col("id").alias(end), *kinds, about.alias(name)), [end, *kinds])
    pairs = pairs.where(possible).select("a", "b").distinct()
    members, groups, start, end = members.drop("first"), None, 1, 2
    while True:
        if groups is not None:
            pairs = untested_pairs(members, start, end, possible).distinct()
        pairs = materialize(pairs, "pairs")
        found = materialize(verify(pairs), "found")
        if groups is None or not found.isEmpty():
            # Components so far stand for all links found before.
            groups = connected(found if groups is None else found.union(groups.toDF("a", "b")))
        placed = (
            members.drop("component")
            .join(groups, "id", "left")
            .withColumn("component", F.coalesce("component", "id"))
        )
        open_keys = (
            placed.groupBy("key")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("place").alias("last"))
            .where((F.col("low") != F.col("high")) & (F.col("last") > end))
        )
        left = placed.join(open_keys.select("key"), "key", "left_semi")
        if start == 1:
            shared = F.collect_list("key").over(Window.partitionBy("id", *kinds))
            left = left.withColumn("keys", shared).join(details, ["id", *kinds])
        before, members = members, materialize(left, "buckets")
        if start > 1:  # the first members are the caller's
            discard(before)
        start, end = end, end * GROWTH
        if members.isEmpty():
            return groups
