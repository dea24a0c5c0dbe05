"""Staging: window the raw logs to a reporting period and derive the keys the
turnaround joins need.

Every function here is a narrow transformation or one aggregation; the date
windows are plain range predicates on the scanned columns, so they reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadclock.functions import expressions as X
from loadclock.settings import Settings


def ntz(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal, independent of the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def active_tenants(tenants: DataFrame) -> DataFrame:
    """Tenants whose active flag is true; NULL and false are not active."""
    return tenants.where(F.col("active")).select("tenant", "server_name", "database_name")


def only_active(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Rows of ``df`` that belong to an active tenant (a semi join)."""
    return df.join(active_tenants(tenants).select("tenant"), "tenant", "left_semi")


def build_catalog(datasets: DataFrame, details: DataFrame, maps: DataFrame) -> DataFrame:
    """One row per active map with its detail's file pattern and its
    dataset's schedule."""
    d = datasets.select("tenant", "dataset_id", "schedule", "dataset_name")
    dd = details.select(
        "tenant", "dataset_id", "detail_id", "detail_name", "file_pattern", "file_ext"
    )
    m = maps.where(F.col("active")).select(
        "tenant", "detail_id", "map_id", "map_name", "map_folder", "server_name",
        "database_name", "table_name", "adv_tracking",
    )
    joined = d.join(dd, ["tenant", "dataset_id"], "inner").join(m, ["tenant", "detail_id"], "inner")
    return joined.select(
        "tenant", "dataset_id", "schedule", "dataset_name", "detail_id", "detail_name",
        "file_pattern", "file_ext", "map_id", "map_name", "map_folder", "server_name",
        "database_name", "table_name", "adv_tracking",
    )


def dataset_schedules(catalog: DataFrame) -> DataFrame:
    """Distinct (tenant, dataset, schedule) among active maps, unchanged."""
    return catalog.select("tenant", "dataset_id", "schedule").distinct()


def prepare_inventory(inventory: DataFrame, settings: Settings) -> DataFrame:
    """Inventory rows created from the look-back start to the period end,
    with normalized paths and the time each file landed."""
    lo = ntz(settings.lookback_ts(settings.inventory_lookback_days))
    hi = ntz(settings.end_ts())
    p = settings.path_prefixes
    return inventory.where(F.col("created_at").between(lo, hi)).select(
        "tenant",
        "auto_id",
        "stage",
        X.normalize_path("path", p).alias("path"),
        X.normalize_path("folder", p).alias("folder"),
        "file_name",
        "file_size",
        "created_at",
        "modified_at",
        X.landed_at("created_at", "modified_at", settings.landing_tolerance_days).alias("landed_at"),
    )


def loaded_path(load_log: DataFrame) -> Column:
    """The path a load read: the longer of its source and file names."""
    return X.longer_name(load_log["source_name"], load_log["file_name"])


def period_loads(load_log: DataFrame, settings: Settings) -> DataFrame:
    """Loads started in the period whose path is known and not retired,
    with their normalized ``file_path``."""
    lo, hi = ntz(settings.start_ts()), ntz(settings.end_ts())
    path = loaded_path(load_log)
    token = settings.excluded_load_token.lower()
    return (
        load_log.where(F.col("load_start").between(lo, hi))
        .withColumn("_loaded", path)
        .where(F.col("_loaded").isNotNull() & ~F.lower(F.col("_loaded")).contains(token))
        .withColumn("file_path", X.normalize_path("_loaded", settings.path_prefixes))
        .drop("_loaded")
    )


def load_key_columns() -> list[Column]:
    """Grouping key of a loaded file: path and source name compared
    case-insensitively without trailing spaces, and the size."""
    return [
        F.col("tenant"),
        X.text_key("file_path").alias("_path_key"),
        F.col("file_size"),
        X.text_key("source_name").alias("_source_key"),
    ]


def collapse_loads(load_log: DataFrame, settings: Settings) -> DataFrame:
    """One row per loaded (path, size, source name) of the period.

    Each aggregate is taken on its own, so the map, record count, start and
    end may come from different attempts of the same file.
    """
    loads = period_loads(load_log, settings)
    return (
        loads.groupBy(*load_key_columns())
        .agg(
            F.min("file_path").alias("file_path"),
            F.min("source_name").alias("source_name"),
            F.min("map_name").alias("map_name"),
            F.max("records_written").alias("records_written"),
            F.min("load_start").alias("load_start"),
            F.min("load_end").alias("load_end"),
        )
        .select(
            "tenant", "file_path", "file_size", "source_name", "map_name",
            "records_written", "load_start", "load_end",
        )
    )


def period_steps(step_log: DataFrame, settings: Settings) -> DataFrame:
    """Processing steps started after the look-back start; the FTP inventory
    step is not a processing step."""
    lo = ntz(settings.lookback_ts(settings.step_lookback_days))
    fn = F.col("function_name")
    return step_log.where((F.col("started_at") > lo) & fn.isNotNull() & (fn != settings.excluded_step_function))


def prepare_steps(step_log: DataFrame, settings: Settings) -> DataFrame:
    """The period's processing steps with their input and output paths."""
    p = settings.path_prefixes
    return period_steps(step_log, settings).select(
        "tenant",
        "dataset_id",
        "function_name",
        "in_file_name",
        X.join_path(X.normalize_path("in_folder", p), "in_file_name").alias("in_path"),
        X.join_path(X.normalize_path("out_folder", p), "out_file_name").alias("out_path"),
        "in_created_at",
        "in_file_size",
    )


def prepare_jobs(job_log: DataFrame, settings: Settings) -> DataFrame:
    """Load-job rows started after the longer look-back, with the loaded
    path; package-level rows are not file loads.  Repeats are kept."""
    lo = ntz(settings.lookback_ts(settings.job_lookback_days))
    fn = F.col("function_name")
    return job_log.where(
        (F.col("started_at") > lo) & fn.isNotNull() & (fn != settings.excluded_job_function)
    ).select(
        "tenant",
        "dataset_id",
        X.join_path(X.normalize_path("folder", settings.path_prefixes), "file_name").alias("path"),
    )


def pair_by_name_size(prepared_inventory: DataFrame) -> DataFrame:
    """Earliest landing per stage of files with one name and size, for the
    files seen at both RAW and SPLIT."""
    stage = F.upper(F.rtrim(F.col("stage")))

    def first_at(name: str) -> Column:
        return F.min(F.when(stage == name, F.col("landed_at")))

    grouped = prepared_inventory.groupBy(
        "tenant", X.text_key("file_name").alias("_name_key"), "file_size"
    ).agg(
        F.min("file_name").alias("file_name"),
        first_at("RAW").alias("raw_landed_at"),
        first_at("SPLIT").alias("split_landed_at"),
        first_at("FTP").alias("ftp_landed_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.max((stage == "RAW").cast("int")).alias("_has_raw"),
        F.max((stage == "SPLIT").cast("int")).alias("_has_split"),
    )
    return grouped.where((F.col("_has_raw") == 1) & (F.col("_has_split") == 1)).select(
        "tenant", "file_name", "file_size", "raw_landed_at", "split_landed_at",
        "ftp_landed_at", "row_count",
    )
