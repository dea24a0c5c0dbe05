"""Ready-to-run jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the
``<table>.parquet`` extracts and returns the job's result as a DataFrame.
The reporting month comes from the session (``loadclock.as_of``), so a
scheduled run is configured with ``--conf`` rather than code changes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadclock import schemas
from loadclock.operators import fact as FT
from loadclock.operators import lineage as LN
from loadclock.operators import metrics as M
from loadclock.operators import prepare as P
from loadclock.operators import quality as Q
from loadclock.operators import report as R
from loadclock.settings import Settings, add_months
from loadclock.sources import sinks
from loadclock.sources.staging import stage_folder
from loadclock.sources.tables import Tables


def _run(spark: SparkSession, root: str, as_of: dt.date | None = None) -> tuple[Tables, Settings]:
    return Tables(spark, root), Settings.from_session(spark, as_of)


def _fact(spark: SparkSession, root: str, weekend: bool = False) -> tuple[DataFrame, Settings, Tables]:
    tables, settings = _run(spark, root)
    return FT.turnaround(tables, settings, weekend), settings, tables


# ------------------------------------------------------------------ staging


def active_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Tenants whose active flag is set."""
    return P.active_tenants(Tables(spark, root)["tenants"])


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per active map with its pattern and schedule."""
    t = Tables(spark, root)
    return P.build_catalog(t["datasets"], t["dataset_details"], t["maps"])


def dataset_schedules(spark: SparkSession, root: str) -> DataFrame:
    """The schedule of each dataset that has an active map."""
    return P.dataset_schedules(build_catalog(spark, root))


def prepare_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The month's inventory with look-back, normalized paths, landing time."""
    tables, settings = _run(spark, root)
    return P.prepare_inventory(tables["inventory"], settings)


def collapse_loads(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded file, size and source name of the month."""
    tables, settings = _run(spark, root)
    return P.collapse_loads(tables["load_log"], settings)


def prepare_steps(spark: SparkSession, root: str) -> DataFrame:
    """The month's processing steps with input and output paths."""
    tables, settings = _run(spark, root)
    return P.prepare_steps(tables["step_log"], settings)


def prepare_jobs(spark: SparkSession, root: str) -> DataFrame:
    """The month's load jobs with the loaded path."""
    tables, settings = _run(spark, root)
    return P.prepare_jobs(tables["job_log"], settings)


def pair_by_name_size(spark: SparkSession, root: str) -> DataFrame:
    """Landing per stage of files seen at both RAW and SPLIT."""
    return P.pair_by_name_size(prepare_inventory(spark, root))


# ------------------------------------------------------------------ lineage


def trace_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every level and root each processing step is reached at."""
    tables, settings = _run(spark, root)
    return LN.trace_lineage(P.prepare_steps(tables["step_log"], settings))


def lineage_deepest(spark: SparkSession, root: str) -> DataFrame:
    """The deepest lineage row per step edge."""
    return LN.lineage_deepest(trace_lineage(spark, root))


def repair_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Deepest lineage with missing outputs filled from loaded paths."""
    tables, settings = _run(spark, root)
    steps = P.prepare_steps(tables["step_log"], settings)
    deepest = LN.deepest_steps(steps)
    return LN.repair_outputs(deepest, P.collapse_loads(tables["load_log"], settings), settings)


# ---------------------------------------------------------------- the fact


def _staged_all(spark: SparkSession, root: str) -> tuple[FT.Staged, Settings]:
    """Staged inputs of every tenant (the per-join views are not limited to
    active tenants)."""
    tables, settings = _run(spark, root)
    return FT.Staged.build_all(tables, settings), settings


def match_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Loads with the lineage rows whose output is the loaded file."""
    staged, settings = _staged_all(spark, root)
    return FT.match_lineage(staged, settings)


def arrival_by_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Landing of each load's last step input."""
    staged, settings = _staged_all(spark, root)
    return FT.arrival_by_lineage(staged, settings)


def arrival_by_path(spark: SparkSession, root: str) -> DataFrame:
    """Landing of loaded files under the loaded path at RAW and SPLIT."""
    staged, settings = _staged_all(spark, root)
    return FT.arrival_by_path(staged, settings)


def arrival_by_name_size(spark: SparkSession, root: str) -> DataFrame:
    """Landing of loaded files by source name and size."""
    staged, settings = _staged_all(spark, root)
    return FT.arrival_by_name_size(staged, settings)


def schedule_by_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Schedule of the dataset on each load's matching step."""
    staged, settings = _staged_all(spark, root)
    return FT.schedule_by_lineage(staged, settings)


def schedule_by_job(spark: SparkSession, root: str) -> DataFrame:
    """Schedule of the dataset whose load job handled the loaded path."""
    staged, settings = _staged_all(spark, root)
    return FT.schedule_by_job(staged, settings)


def schedule_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Schedule of catalog entries matching the load's map and file name."""
    staged, settings = _staged_all(spark, root)
    return FT.schedule_by_pattern(staged, settings)


def _stored(fact: DataFrame) -> DataFrame:
    """Store a fact in a new folder of the checkpoint location."""
    return sinks.write_fact(fact, stage_folder(fact, "fact-store"), Settings.from_session(fact.sparkSession))


def turnaround_fact(spark: SparkSession, root: str) -> DataFrame:
    """The month's turnaround fact in calendar hours, stored by tenant and
    period; returns the stored rows."""
    return _stored(_fact(spark, root)[0])


def turnaround_fact_weekend(spark: SparkSession, root: str) -> DataFrame:
    """The month's fact with weekend landings starting on Monday 00:00, stored
    by tenant and period; returns the stored rows."""
    return _stored(_fact(spark, root, weekend=True)[0])


def lineage_root_origin(spark: SparkSession, root: str) -> DataFrame:
    """The fact measured from the first file of each processing chain."""
    tables, settings = _run(spark, root)
    return FT.turnaround(tables, settings.replace(origin="root"))


def measurable_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a known, non-zero turnaround."""
    fact = turnaround_fact(spark, root)
    return M.measurable(fact).select(
        "tenant", "tat_hours", "frequency", "file_path", "map_name", "in_path", "load_end"
    )


# ------------------------------------------------------------------ metrics


def frequency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and frequency: files, mean and median days."""
    return M.frequency_summary(turnaround_fact(spark, root))


def raw_frequency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and stored frequency: mean and median days."""
    return M.raw_frequency_summary(turnaround_fact(spark, root))


def mean_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and label: files and truncated mean."""
    return M.mean_turnaround(turnaround_fact(spark, root))


def median_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and label: exact median."""
    return M.median_turnaround(turnaround_fact(spark, root))


def attach_ola(spark: SparkSession, root: str) -> DataFrame:
    """Measurable rows with their target and whether it was met."""
    fact, settings, tables = _fact(spark, root)
    rows = M.attach_ola(M.measurable(fact), tables["ola"], settings.default_ola_days)
    return rows.select("tenant", "file_path", "frequency", "tat_hours", "ola_days", "met")


def ola_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and frequency: files, mean, median, met and missed %."""
    fact, settings, tables = _fact(spark, root)
    return M.ola_report(fact, tables["ola"], settings.default_ola_days)


def ola_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and label: met and missed counts and percentages."""
    fact, settings, tables = _fact(spark, root)
    return M.ola_compliance(fact, tables["ola"], settings.default_ola_days)


def ola_breach_details(spark: SparkSession, root: str) -> DataFrame:
    """Measurable rows that missed their target."""
    fact, settings, tables = _fact(spark, root)
    return M.ola_breach_details(fact, tables["ola"], settings.default_ola_days)


def turnaround_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Measurable rows with group size, median positions and met count."""
    fact, settings, tables = _fact(spark, root)
    return M.turnaround_drilldown(fact, tables["ola"], settings.default_ola_days)


def turnaround_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact 90th and 95th percentile hours per tenant and label."""
    return M.turnaround_percentiles(turnaround_fact(spark, root))


def turnaround_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Files per whole-day turnaround bucket."""
    return M.turnaround_histogram(turnaround_fact(spark, root))


def slowest_files_topk(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, the ten slowest loaded files of the month."""
    return M.slowest_files(turnaround_fact(spark, root), 10)


def weekly_ola_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and week of load end: met share."""
    fact, settings, tables = _fact(spark, root)
    return M.weekly_ola_compliance(fact, tables["ola"], settings.default_ola_days)


def map_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and load map: files and mean days."""
    return M.map_turnaround(turnaround_fact(spark, root))


def dataset_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and supplying dataset: files, mean and median days."""
    tables, settings = _run(spark, root)
    rows = FT.fact_rows(FT.Staged.build(tables, settings), settings)
    fact = FT.fact_columns(rows, settings, extra=[FT.supplying_dataset().alias("dataset_id")])
    return M.dataset_turnaround(fact)


def weekend_effect(spark: SparkSession, root: str) -> DataFrame:
    """Calendar against weekend-start mean and median days."""
    tables, settings = _run(spark, root)
    staged = FT.Staged.build(tables, settings)
    rows = FT.fact_rows(staged, settings)
    cal = M.frequency_summary(FT.fact_columns(rows, settings, weekend=False))
    wk = M.frequency_summary(FT.fact_columns(rows, settings, weekend=True))
    a = cal.select(
        "tenant", F.lower("frequency").alias("_k"), F.col("frequency").alias("_fa"),
        F.col("mean_days").alias("calendar_mean_days"), F.col("median_days").alias("calendar_median_days"),
    )
    b = wk.select(
        "tenant", F.lower("frequency").alias("_k"), F.col("frequency").alias("_fb"),
        F.col("mean_days").alias("weekend_mean_days"), F.col("median_days").alias("weekend_median_days"),
    )
    j = a.join(b, ["tenant", "_k"], "full_outer")
    return j.select(
        "tenant", F.coalesce("_fa", "_fb").alias("frequency"),
        "calendar_mean_days", "calendar_median_days", "weekend_mean_days", "weekend_median_days",
    )


def approx_median_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median hours per tenant and label."""
    return M.approx_median(turnaround_fact(spark, root))


def approx_turnaround_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50/90/99th percentile hours per label."""
    return M.approx_quantiles(turnaround_fact(spark, root))


def turnaround_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Rows far above their map's usual turnaround."""
    return M.turnaround_anomalies(turnaround_fact(spark, root))


# ------------------------------------------------------------------- report


def weighted_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per label: file-weighted mean of tenant means."""
    return R.weighted_mean(frequency_summary(spark, root))


def weighted_median(spark: SparkSession, root: str) -> DataFrame:
    """Per label: file-weighted median of tenant medians."""
    return R.weighted_median(frequency_summary(spark, root))


def portfolio_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per label with a target: period, weighted mean and median, target."""
    fact, settings, tables = _fact(spark, root)
    return R.portfolio_rollup(M.frequency_summary(fact), tables["ola"], settings)


def pivot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tenant by frequency: mean and median side by side."""
    _, settings = _run(spark, root)
    return R.pivot_summary(frequency_summary(spark, root), settings.frequencies)


def pivot_mean(spark: SparkSession, root: str) -> DataFrame:
    """Tenant by frequency: mean days."""
    _, settings = _run(spark, root)
    return R.pivot_mean(frequency_summary(spark, root), settings.frequencies)


def pivot_median(spark: SparkSession, root: str) -> DataFrame:
    """Tenant by frequency: median days."""
    _, settings = _run(spark, root)
    return R.pivot_median(frequency_summary(spark, root), settings.frequencies)


# ------------------------------------------------------------------ quality


def steps_missing_output(spark: SparkSession, root: str) -> DataFrame:
    """Steps of any date that logged no output file."""
    return Q.steps_missing_output(Tables(spark, root)["step_log"])


def functions_missing_output(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, functions that sometimes log no output."""
    return Q.functions_missing_output(Tables(spark, root)["step_log"])


def coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant data-quality counts on the whole fact."""
    return Q.coverage(turnaround_fact(spark, root))


def tenant_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per active tenant: server, database and procedure count, written as a
    CSV file with a header."""
    tables, settings = _run(spark, root)
    readiness = Q.tenant_readiness(tables["tenants"], tables["routines"], settings.procedure_name)
    sinks.write_csv(readiness, stage_folder(readiness, "readiness"), single_file=True)
    return readiness


def dedup_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The inventory without exact repeats."""
    return Q.dedup_inventory(Tables(spark, root)["inventory"])


def quarantine(tables: Tables, store: str) -> tuple[DataFrame, Tables]:
    """Part the logs into usable and rejected rows, both written under ``store``.

    Returns the rejected rows with their reason, and the tables with usable rows only.
    """
    usable, rejected = {}, []
    for name in schemas.LOG_TABLES:
        good, bad = Q.split_valid(name, tables[name])
        good.write.parquet(f"{store}/usable/{name}")
        usable[name] = tables.spark.read.schema(good.schema).parquet(f"{store}/usable/{name}")
        rejected.append(bad)
    reduce(DataFrame.union, rejected).write.parquet(f"{store}/rejected")
    return tables.spark.read.parquet(f"{store}/rejected"), tables.with_tables(**usable)


def validate_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Rejected log rows with their reason; the others are passed on as they are."""
    return quarantine(Tables(spark, root), stage_folder(spark.range(0), "quarantine"))[0]


def catalog_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Datasets that cannot yield a known frequency."""
    tables, settings = _run(spark, root)
    return Q.catalog_gaps(tables["datasets"], tables["dataset_details"], tables["maps"], settings.frequencies)


def inventory_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Loaded files with no inventory record at all."""
    tables, settings = _run(spark, root)
    return Q.inventory_gaps(P.collapse_loads(tables["load_log"], settings), tables["inventory"], settings)


def late_inventory_records(spark: SparkSession, root: str) -> DataFrame:
    """Inventory rows collected more than a day after creation."""
    return Q.late_inventory_records(Tables(spark, root)["inventory"])


def path_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Locations logged under more than one spelling."""
    tables, settings = _run(spark, root)
    return Q.path_spelling_variants(tables["inventory"], tables["load_log"], tables["step_log"], settings)


def daily_load_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and day: attempts, distinct files, records."""
    return Q.daily_load_volume(Tables(spark, root)["load_log"])


def load_retries(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and map: files loaded more than once in the month."""
    tables, settings = _run(spark, root)
    return Q.load_retries(tables["load_log"], settings)


def stage_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: hours from RAW to SPLIT landing."""
    return Q.stage_latency(pair_by_name_size(spark, root))


def month_end_carryover(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: files landed at month end and loaded next month."""
    tables, settings = _run(spark, root)
    nxt = settings.with_as_of(add_months(settings.as_of, 1))
    return Q.month_end_carryover(
        P.collapse_loads(tables["load_log"], nxt), P.prepare_inventory(tables["inventory"], settings), settings
    )


def inactive_map_loads(spark: SparkSession, root: str) -> DataFrame:
    """Loads through maps that are only inactive in the catalog."""
    tables, settings = _run(spark, root)
    return Q.inactive_map_loads(P.collapse_loads(tables["load_log"], settings), tables["maps"], settings)


def fact_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Loaded files repeated in the fact."""
    return Q.fact_fanout(turnaround_fact(spark, root))


def approx_distinct_files(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct loaded files per tenant and month."""
    tables, settings = _run(spark, root)
    return Q.approx_distinct_files(tables["load_log"], settings)


# -------------------------------------------------------------------- graph
