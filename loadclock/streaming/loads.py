"""Structured Streaming jobs over arriving log extracts.

Each job reads a folder of Parquet extract files as a stream, so new files
are picked up as they land.  State (deduplication keys, running counts)
lives in the checkpoint location, so a restarted query neither loses nor
double-counts rows; results are written with ``foreachBatch`` or the file
sink, both replay-safe with that checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadclock import schemas
from loadclock.functions import expressions as X
from loadclock.operators import fact as FT
from loadclock.operators import prepare as P
from loadclock.settings import Settings


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.SOURCES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def with_event_time(df: DataFrame, column: str) -> DataFrame:
    """Watermarks need a zoned timestamp; the logs carry local wall-clock
    times, which are read in the session zone for that purpose only."""
    return df.withColumn("_event_time", F.col(column).cast("timestamp"))


def load_turnaround_counts(loads: DataFrame, inventory: DataFrame, settings: Settings) -> DataFrame:
    """Streaming: per tenant and month of load start, loads with a path and
    loads whose path has an inventory landing.  Each ``load_id`` counts once,
    however late it or its repeats arrive; the state holds every id."""
    token = settings.excluded_load_token.lower()
    path = P.loaded_path(loads)
    keyed = (
        loads.dropDuplicates(["load_id"])
        .withColumn("_p", path)
        .where(F.col("_p").isNotNull() & ~F.lower(F.col("_p")).contains(token))
        .withColumn("_k", X.text_key(X.normalize_path("_p", settings.path_prefixes)))
    )
    landed = (
        inventory.select("tenant", X.text_key(X.normalize_path("path", settings.path_prefixes)).alias("_k"))
        .distinct()
        .withColumn("_landed", F.lit(1))
    )
    joined = keyed.join(landed, ["tenant", "_k"], "left")
    return joined.groupBy("tenant", F.trunc("load_start", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count("_landed").alias("n_with_landing"),
    )


def run_load_turnaround(spark: SparkSession, load_folder: str, inventory: DataFrame, settings: Settings,
                        out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the counting stream over everything that has arrived and keep the
    latest totals in ``out``; returns them."""
    loads = read_stream(spark, load_folder, "load_log", files_per_batch)
    counts = load_turnaround_counts(loads, inventory, settings)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


def inventory_dedup_stream(inventory: DataFrame, late_days: int = 30) -> DataFrame:
    """Streaming: each inventory row once, even when re-sent up to
    ``late_days`` later than its collection time."""
    return (
        with_event_time(inventory, "recorded_at")
        .withWatermark("_event_time", f"{late_days} days")
        .dropDuplicatesWithinWatermark(["auto_id"])
        .drop("_event_time")
    )


def run_inventory_dedup(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Append newly arrived, not yet seen inventory rows to ``out``."""
    query = (
        inventory_dedup_stream(read_stream(spark, folder, "inventory", files_per_batch))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schemas.INVENTORY).parquet(out)


def breach_alerts(loads: DataFrame, inventory: DataFrame, catalog: DataFrame, ola: DataFrame,
                  settings: Settings) -> DataFrame:
    """Streaming: one alert per loaded file, however late its load arrives, whose hours from its RAW landing
    to load end exceed its schedule's target (whole days over the target)."""
    token = settings.excluded_load_token.lower()
    path = P.loaded_path(loads)
    arriving = (
        loads.withColumn("_p", path)
        .where(F.col("_p").isNotNull() & ~F.lower(F.col("_p")).contains(token))
        .withColumn("file_path", X.normalize_path("_p", settings.path_prefixes))
        .withColumn("_fkey", X.text_key("file_path"))
    )
    raw = inventory.where(F.upper(F.col("stage")) == "RAW").select(
        "tenant",
        X.text_key(X.normalize_path("path", settings.path_prefixes)).alias("_fkey"),
        X.landed_at("created_at", "modified_at", settings.landing_tolerance_days).alias("raw_landed_at"),
    ).groupBy("tenant", "_fkey").agg(F.min("raw_landed_at").alias("raw_landed_at"))
    with_landing = arriving.join(raw, ["tenant", "_fkey"], "inner")
    matched = FT.pattern_matches(with_landing, catalog, settings, how="inner")
    targets = ola.select(X.text_key("frequency").alias("_ok"), F.col("days").alias("ola_days"))
    scored = matched.withColumn("_ok", X.text_key("c_schedule")).join(targets, "_ok", "left").withColumn(
        "ola_days", F.coalesce("ola_days", F.lit(settings.default_ola_days))
    ).withColumn("tat_hours", X.hours_between("raw_landed_at", "load_end"))
    breached = scored.where(X.int_div("tat_hours", F.lit(24)) > F.col("ola_days"))
    return breached.dropDuplicates(["tenant", "_fkey"]).select(
        "tenant", "file_path", "map_name", F.col("c_schedule").alias("schedule"), "raw_landed_at",
        "load_end", "tat_hours", "ola_days",
    )


def run_breach_alerts(spark: SparkSession, load_folder: str, inventory: DataFrame, catalog: DataFrame,
                      ola: DataFrame, settings: Settings, out: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Append new alerts to ``out`` as loads arrive."""
    alerts = breach_alerts(read_stream(spark, load_folder, "load_log", files_per_batch), inventory, catalog, ola, settings)
    query = (
        alerts.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)
