"""Joins in which few keys, or rows without one, would fill a single task."""

import datetime as dt

import pytest
from loadclock.operators import fact as FT
from loadclock.operators import spread
from loadclock.settings import DEFAULT_AS_OF, Settings
from made_logs import tables
from pyspark.sql import functions as F

KEYS = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")


@pytest.fixture()
def plain_joins(spark, monkeypatch):
    """Joins without broadcasts or later re-planning, and heavy keys from 100 rows on."""
    monkeypatch.setattr(spread, "HEAVY_ROWS", 100)
    before = {k: spark.conf.get(k) for k in KEYS}
    for key, value in zip(KEYS, ("false", "-1", "16")):
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def busy_map(spark):
    """Made-up logs: nine loads in ten go through one map, and no job is logged."""
    at = dt.datetime(2024, 12, 5, 8)
    names = ["busy", *(f"m{i}" for i in range(7))]
    return tables(
        spark,
        tenants=[{"tenant": "t", "active": True}],
        datasets=[{"tenant": "t", "dataset_id": n, "schedule": "Daily" if n else "Weekly"} for n in range(8)],
        dataset_details=[{"tenant": "t", "detail_id": n, "dataset_id": n, "file_pattern": "f*", "file_ext": "csv"} for n in range(8)],
        maps=[{"tenant": "t", "map_id": n, "detail_id": n, "map_name": name, "active": True} for n, name in enumerate(names)],
        load_log=[
            {"tenant": "t", "load_id": i, "file_name": f"x\\f{i}.csv", "file_size": 1, "map_name": "busy" if i % 10 else f"m{i % 7}",
             "load_start": at, "load_end": at} for i in range(4000)
        ],
    )


def largest_share(rows):
    counts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def test_busy_map_and_missing_jobs_are_spread(spark, plain_joins):
    staged, settings = FT.Staged.build(busy_map(spark), Settings(as_of=DEFAULT_AS_OF)), Settings(as_of=DEFAULT_AS_OF)
    for join in (FT.schedule_by_pattern, FT.schedule_by_job, FT.schedule_by_lineage):
        joined = join(staged, settings)
        assert joined.count() == 4000 and largest_share(joined) < 0.25, join.__name__
    found = {r.schedule: r["count"] for r in FT.schedule_by_pattern(staged, settings).groupBy("schedule").count().collect()}
    assert found == {"Weekly": 3600, "Daily": 400}


def test_spread_join_equals_a_plain_one(spark, plain_joins):
    rows = spark.range(3000).select(
        F.lit("t").alias("tenant"), F.when(F.col("id") % 5 > 0, F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id") % 50)).alias("k"), "id"
    )
    small = spark.createDataFrame([("t", 1, "a"), ("t", 1, "b"), ("t", 3, "c"), ("u", 1, "d"), ("t", None, "e")], "tenant string, n long, v string")
    heavy = spread.heavy_keys(rows.select("tenant", F.col("k").alias("key")))
    assert heavy.collect()[0].slots > 10
    found = spread.spread_join(rows, F.col("k"), small, "n", heavy, ("id",), F.col("id") != 7)
    plain = rows.alias("r").join(small.alias("s"), F.expr("r.tenant = s.tenant and r.k = s.n and r.id <> 7"), "left").select("r.*", "s.v")
    assert found.columns == plain.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_a_small_side_leaves_the_many_rows_in_place(spark):
    """What is left of a large table by a filter is known to be small only once it is stored."""
    rows = spark.range(1000).select(F.lit("t").alias("tenant"), (F.col("id") % 5).alias("k"), "id")
    small = spark.range(10_000_000).where("id < 3").select(F.lit("t").alias("tenant"), F.col("id").alias("n"), F.col("id").alias("v"))
    found = spread.spread_join(rows, F.col("k"), small, "n", spread.heavy_keys(rows.select("tenant", F.col("k").alias("key"))), ("id",))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert found.where("v is not null").count() == 600 and found.count() == 1000
