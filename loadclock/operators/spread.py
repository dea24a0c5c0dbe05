"""Left joins of many rows with a small side when few keys hold most rows.

A key with more than ``HEAVY_ROWS`` rows is spread over several tasks: its rows
are dealt over numbered slots, and only its rows of the small side are repeated,
once for each slot.  Rows without a key match nothing and are dealt over tasks
of their own.  All other keys stay in one slot.

The small side is stored first.  Its size is then known when the join is planned:
while it is small enough to be sent to every task, the many rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadclock.sources.staging import materialize

#: Rows of one key that one task joins.
HEAVY_ROWS = 1_000_000
#: Slots of the rows without a key.
FREE_SLOTS = 4096


def heavy_keys(keys: DataFrame) -> DataFrame:
    """(tenant, key, slots) of the keys that stand in more than ``HEAVY_ROWS`` rows
    of ``keys`` (tenant, key).

    There are at most as many as rows / ``HEAVY_ROWS``, so they are small enough to
    send to every task.
    """
    counts = keys.where("key is not null").groupBy("tenant", "key").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") > HEAVY_ROWS).select("tenant", "key", F.ceil(F.col("n") / HEAVY_ROWS).alias("slots"))


def spread_join(
    rows: DataFrame, key: Column, small: DataFrame, small_key: str, heavy: DataFrame, salt: tuple[str, ...],
    condition: Column | None = None, how: str = "left",
) -> DataFrame:
    """``rows`` joined with the rows of ``small`` that have their tenant and key.

    ``small_key`` names the key column of ``small``, which is left out of the
    result with its ``tenant``.  ``salt`` names columns that tell apart the rows of
    one key; ``condition`` may restrict matches further.
    """
    heavy = F.broadcast(
        materialize(heavy.select(F.col("tenant").alias("_h_tenant"), F.col("key").alias("_h_key"), "slots"), "heavy-keys")
    )
    dealt = F.xxhash64(*salt)
    keyed = rows.withColumn("_key", key)
    keyed = keyed.join(heavy, (F.col("tenant") == F.col("_h_tenant")) & (F.col("_key") == F.col("_h_key")), "left").withColumn(
        "_slot", F.when(F.col("_key").isNull(), F.pmod(dealt, F.lit(FREE_SLOTS))).otherwise(F.pmod(dealt, F.coalesce("slots", F.lit(1))))
    ).drop("_h_tenant", "_h_key", "slots")
    other = small.withColumnsRenamed({"tenant": "_s_tenant", small_key: "_s_key"})
    other = other.join(heavy, (F.col("_s_tenant") == F.col("_h_tenant")) & (F.col("_s_key") == F.col("_h_key")), "left").withColumn(
        "_s_slot", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("slots", F.lit(1)) - 1))
    ).drop("_h_tenant", "_h_key", "slots")
    other = materialize(other, "small-side")
    equal = (F.col("tenant") == F.col("_s_tenant")) & (F.col("_key") == F.col("_s_key")) & (F.col("_slot") == F.col("_s_slot"))
    joined = keyed.join(other, equal if condition is None else equal & condition, how)
    return joined.drop("_key", "_slot", "_s_tenant", "_s_key", "_s_slot")
