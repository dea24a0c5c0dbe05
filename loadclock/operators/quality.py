"""Data-quality checks on the logs, the catalog and the fact.

These are the checks an analyst runs when turnaround is missing or odd:
steps that did not log their output, loads without inventory, files seen
under two spellings, catalog entries that can never give a frequency.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadclock.functions import expressions as X
from loadclock.operators import prepare as P
from loadclock.settings import Settings


def steps_missing_output(step_log: DataFrame, excluded_function: str = "Inventory-FTP") -> DataFrame:
    """Steps of any date that read a file but logged no output file."""
    fn = F.col("function_name")
    return step_log.where(
        F.col("in_file_name").isNotNull()
        & F.col("out_file_name").isNull()
        & fn.isNotNull()
        & (fn != excluded_function)
    ).select(
        "tenant", "dataset_id", "function_name", "in_folder", "in_file_name", "out_folder", "started_at"
    )


def functions_missing_output(step_log: DataFrame, excluded_function: str = "Inventory-FTP") -> DataFrame:
    """Per tenant, the functions that sometimes log no output file."""
    return steps_missing_output(step_log, excluded_function).select("tenant", "function_name").distinct()


def coverage(fact: DataFrame) -> DataFrame:
    """Per tenant, counts on the whole fact: distinct files, rows with an
    unknown frequency, rows whose create times give no turnaround, and rows
    with no step evidence.  Row counts include join repeats."""
    freq_unknown = F.col("frequency").isNull() | (F.col("frequency") == "")
    created = F.coalesce("origin_created_at", "raw_created_at", "split_created_at")
    tat_unknown = created.isNull() | F.col("load_end").isNull()
    return fact.groupBy("tenant").agg(
        F.count_distinct(X.text_key("file_path")).alias("distinct_files"),
        F.count_if(freq_unknown).alias("frequency_unknown"),
        F.count_if(tat_unknown).alias("tat_unknown"),
        F.count_if(F.col("in_path").isNull()).alias("manual_loads"),
    )


def tenant_readiness(tenants: DataFrame, routines: DataFrame, procedure_name: str) -> DataFrame:
    """Per active tenant: server, database, and how many procedures with
    the given name (case-insensitive, trailing spaces ignored) it holds."""
    procs = routines.where(
        (X.text_key("routine_name") == procedure_name.lower().rstrip(" "))
        & (X.text_key("routine_type") == "procedure")
    ).groupBy("tenant").agg(F.count(F.lit(1)).alias("proc_count"))
    return (
        P.active_tenants(tenants)
        .join(procs, "tenant", "left")
        .select(
            "tenant", "server_name", "database_name",
            F.coalesce(F.col("proc_count"), F.lit(0)).cast("long").alias("proc_count"),
        )
    )


def dedup_inventory(inventory: DataFrame) -> DataFrame:
    """Inventory with exact repeats removed (all columns equal)."""
    return inventory.distinct()


VALID_STAGES = ("FTP", "RAW", "SPLIT")


def reject_reason(table_name: str) -> Column:
    """Why a row of ``table_name`` cannot be used; NULL for a usable row."""
    if table_name == "load_log":
        return F.when(F.col("load_end") < F.col("load_start"), "end_before_start").when(
            F.col("file_name").isNull() & F.col("source_name").isNull(), "no_path"
        )
    if table_name == "inventory":
        stage = F.upper(F.col("stage"))
        return F.when(stage.isNull() | ~stage.isin(*VALID_STAGES), "bad_stage")
    return F.when(F.col("function_name").isNull(), "no_function")


# Row ids reported for rejected rows, where the table has one.
ROW_REFS = {"load_log": "load_id", "inventory": "auto_id"}


def split_valid(table_name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged, rejected rows) of one log.

    A rejected row has its table's name, the first reason that applies, and its id
    where the table has one.
    """
    ref = ROW_REFS.get(table_name)
    reason = reject_reason(table_name)
    rejected = df.select(
        F.lit(table_name).alias("table_name"), reason.alias("reason"),
        (F.col(ref) if ref else F.lit(None)).cast("long").alias("row_ref"),
    )
    return df.where(reason.isNull()), rejected.where("reason is not null")


def catalog_gaps(datasets: DataFrame, details: DataFrame, maps: DataFrame, known: tuple[str, ...]) -> DataFrame:
    """Datasets that cannot yield a known frequency, with the first problem:
    no detail, no active map, no schedule, or a schedule outside the list."""
    has_detail = details.select("tenant", "dataset_id").distinct().withColumn("_detail", F.lit(True))
    active_maps = (
        details.select("tenant", "dataset_id", "detail_id")
        .join(maps.where(F.col("active")).select("tenant", "detail_id"), ["tenant", "detail_id"], "inner")
        .select("tenant", "dataset_id")
        .distinct()
        .withColumn("_map", F.lit(True))
    )
    d = datasets.join(has_detail, ["tenant", "dataset_id"], "left").join(
        active_maps, ["tenant", "dataset_id"], "left"
    )
    sched = F.rtrim(F.col("schedule"))
    problem = (
        F.when(F.col("_detail").isNull(), "no_detail")
        .when(F.col("_map").isNull(), "no_active_map")
        .when(sched.isNull() | (sched == ""), "no_schedule")
        .when(~F.lower(sched).isin(*[k.lower() for k in known]), "unlisted_schedule")
    )
    return d.select("tenant", "dataset_id", "schedule", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def inventory_gaps(loads: DataFrame, inventory: DataFrame, settings: Settings) -> DataFrame:
    """Collapsed loads with no inventory row of any date or stage under the
    loaded path, nor with the source name as file name."""
    inv_paths = inventory.select(
        "tenant", X.text_key(X.normalize_path("path", settings.path_prefixes)).alias("_k")
    ).distinct()
    inv_names = inventory.select("tenant", X.text_key("file_name").alias("_k")).distinct()
    keyed = loads.withColumn("_pk", X.text_key("file_path")).withColumn("_sk", X.text_key("source_name"))
    no_path = keyed.join(
        inv_paths.withColumnRenamed("_k", "_pk"), ["tenant", "_pk"], "left_anti"
    )
    no_name = no_path.join(inv_names.withColumnRenamed("_k", "_sk"), ["tenant", "_sk"], "left_anti")
    return no_name.select("tenant", "file_path", "file_size", "source_name", "load_end")


def late_inventory_records(inventory: DataFrame, min_hours: int = 24) -> DataFrame:
    """Distinct inventory rows recorded more than ``min_hours`` after the
    file was created, with the lag in hour boundaries."""
    rows = inventory.distinct().where(
        F.col("recorded_at") > F.col("created_at") + F.expr(f"INTERVAL {min_hours} HOURS")
    )
    return rows.select(
        "tenant", "auto_id", "path", "created_at", "recorded_at",
        X.hours_between("created_at", "recorded_at").alias("lag_hours"),
    )


def path_spelling_variants(inventory: DataFrame, load_log: DataFrame, step_log: DataFrame,
                           settings: Settings) -> DataFrame:
    """Locations logged under more than one raw spelling."""
    has_folder = F.col("_p").contains(X.BACKSLASH)
    spellings = [
        inventory.select("tenant", F.col("path").alias("_p")),
        load_log.select("tenant", F.col("file_name").alias("_p")).where(has_folder),
        load_log.select("tenant", F.col("source_name").alias("_p")).where(has_folder),
        step_log.select("tenant", X.join_path("in_folder", "in_file_name").alias("_p")),
        step_log.select("tenant", X.join_path("out_folder", "out_file_name").alias("_p")),
    ]
    allp = spellings[0]
    for s in spellings[1:]:
        allp = allp.unionByName(s)
    allp = allp.where(F.col("_p").isNotNull()).distinct()
    canon = X.text_key(X.normalize_path("_p", settings.path_prefixes))
    g = allp.groupBy("tenant", canon.alias("canonical_path")).agg(
        F.count(F.lit(1)).alias("n_spellings")
    )
    return g.where(F.col("n_spellings") > 1)


def daily_load_volume(load_log: DataFrame) -> DataFrame:
    """Per tenant and day of load end: attempts, distinct files, records."""
    return load_log.groupBy("tenant", F.to_date("load_end").alias("load_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct(F.lower("file_name")).alias("files"),
        F.sum("records_written").alias("records"),
    )


def load_retries(load_log: DataFrame, settings: Settings) -> DataFrame:
    """Per tenant and map: files loaded more than once in the period, extra
    attempts, and the largest gap in hours from first to last load end."""
    loads = P.period_loads(load_log, settings)
    per_key = loads.groupBy(*P.load_key_columns()).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("map_name").alias("map_name"),
        F.min("load_end").alias("_first"),
        F.max("load_end").alias("_last"),
    ).where(F.col("_rows") >= 2)
    return per_key.groupBy("tenant", "map_name").agg(
        F.count(F.lit(1)).alias("retried_files"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("extra_attempts"),
        F.max(X.hours_between("_first", "_last")).alias("max_gap_hours"),
    )


def stage_latency(pairs: DataFrame) -> DataFrame:
    """Per tenant: hours from RAW to SPLIT landing of paired files."""
    h = X.hours_between("raw_landed_at", "split_landed_at")
    return pairs.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.min(h).alias("min_hours"),
        F.max(h).alias("max_hours"),
        X.int_div(F.sum(h), F.count(h)).alias("mean_hours"),
    )


def month_end_carryover(next_loads: DataFrame, prepared_inventory: DataFrame, settings: Settings,
                        days: int = 4) -> DataFrame:
    """Per tenant: distinct files loaded next month that landed within the
    last ``days`` days of this month (on or after the period end minus
    ``days``)."""
    cutoff = P.ntz(settings.end_ts() - dt.timedelta(days=days))
    landed = prepared_inventory.where(F.col("landed_at") >= cutoff).select(
        "tenant", X.text_key("path").alias("_k")
    ).distinct()
    carried = next_loads.withColumn("_k", X.text_key("file_path")).join(landed, ["tenant", "_k"], "left_semi")
    return carried.groupBy("tenant").agg(F.count_distinct("_k").alias("carried_files"))


def inactive_map_loads(loads: DataFrame, maps: DataFrame, settings: Settings) -> DataFrame:
    """Collapsed loads whose map key names only inactive catalog maps."""
    keyed_maps = maps.select("tenant", X.map_key("map_name").alias("_mkey"), F.col("active"))
    only_inactive = keyed_maps.groupBy("tenant", "_mkey").agg(
        F.max(F.coalesce(F.col("active"), F.lit(False)).cast("int")).alias("_any_active")
    ).where(F.col("_any_active") == 0)
    keyed = loads.withColumn(
        "_mkey", X.map_key("map_name", load_side=True, symmetric=settings.symmetric_map_keys)
    )
    return keyed.join(only_inactive, ["tenant", "_mkey"], "left_semi").select(
        "tenant", "file_path", "map_name", "load_end"
    )


def fact_fanout(fact: DataFrame) -> DataFrame:
    """Loaded files that appear more than once in the fact."""
    g = fact.groupBy("tenant", X.text_key("file_path").alias("_k")).agg(
        F.min("file_path").alias("file_path"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("tat_hours").alias("n_tat_values"),
        F.count_distinct("frequency").alias("n_frequencies"),
    )
    return g.where(F.col("n_rows") > 1).select("tenant", "file_path", "n_rows", "n_tat_values", "n_frequencies")


def approx_distinct_files(load_log: DataFrame, settings: Settings, rsd: float = 0.01) -> DataFrame:
    """Per tenant and month of load start: approximate distinct loaded paths
    (HyperLogLog++ sketch, relative error around ``rsd``)."""
    path = P.loaded_path(load_log)
    rows = load_log.where(path.isNotNull()).select(
        "tenant",
        F.trunc("load_start", "month").alias("month"),
        F.lower(X.normalize_path(path, settings.path_prefixes)).alias("_k"),
    )
    return rows.groupBy("tenant", "month").agg(F.approx_count_distinct("_k", rsd).alias("approx_files"))

