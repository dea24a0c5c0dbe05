"""Jobs that explain the month's turnaround figures, over a folder of
``<table>.parquet`` extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadclock.operators import fact as FT
from loadclock.operators import followup as U
from loadclock.operators import prepare as P
from loadclock.plans import monthly, queries
from loadclock.settings import Settings
from loadclock.sources import sinks
from loadclock.sources.staging import materialize, stage_folder
from loadclock.sources.tables import Tables


def _run(spark: SparkSession, root: str) -> tuple[Tables, Settings]:
    return Tables(spark, root), Settings.from_session(spark)


def rank_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Each measurable file's place in its tenant's frequency, fastest first."""
    return U.rank_turnaround(queries.turnaround_fact(spark, root))


def weekend_landing_share(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and frequency: the share of files that land on a weekend."""
    tables, settings = _run(spark, root)
    return U.weekend_landing_share(FT.Staged.build(tables, settings), settings)


def turnaround_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and frequency: hours of waiting, processing and loading."""
    tables, settings = _run(spark, root)
    return U.turnaround_breakdown(FT.Staged.build(tables, settings), tables["step_log"], settings)


def restated_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """The month's figures as first published and with late records."""
    return U.restated_turnaround(*_run(spark, root))


def load_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: what became of the month's load attempts."""
    return U.load_accounting(*_run(spark, root))


def frequency_unknown_causes(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and map: why loads have no frequency."""
    tables, settings = _run(spark, root)
    return U.unknown_frequency_causes(FT.Staged.build(tables, settings), tables["maps"], settings)


def lineage_depth_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: loads by the number of processing and relay steps behind
    them."""
    tables, settings = _run(spark, root)
    steps = P.prepare_steps(tables["step_log"].unionByName(tables["relay_log"]), settings)
    return U.lineage_depth_profile(steps, P.collapse_loads(tables["load_log"], settings), settings)


def unloaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed in the month but never reached a table."""
    tables, settings = _run(spark, root)
    return U.unloaded_files(tables["inventory"], tables["step_log"], tables["load_log"], settings)


def missed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between a dataset's files longer than its schedule allows."""
    return U.missed_deliveries(*_run(spark, root))


def upsert_matches_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: the stored fact with late loads merged in, against a full
    rebuild from all loads."""
    tables, settings = _run(spark, root)
    store = stage_folder(spark.range(0), "fact-store")
    deepest = FT.Staged.build(tables, settings).deepest()
    stored = sinks.write_fact(FT.turnaround(tables, settings, deepest=deepest), store, settings)
    logged = tables["load_log"]
    late = tables["late_loads"].drop("delivered_at").dropDuplicates(["load_id"]).join(logged, "load_id", "left_anti")
    late = materialize(late.select(*logged.columns), "late-loads")
    everything = tables.with_tables(load_log=logged.union(late))
    merged = sinks.write_fact(monthly.upsert_late_loads(stored, everything, settings, late, deepest), store, settings)
    return U.compare_facts(merged, materialize(FT.turnaround(everything, settings, deepest=deepest), "rebuilt-fact"))
