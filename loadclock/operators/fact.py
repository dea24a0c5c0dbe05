"""The turnaround fact: one row per collapsed load, with the hours from the
file's landing to the end of its load and the dataset's delivery schedule.

Landing evidence and schedules come from independent left joins, and every
match multiplies rows, exactly as the reporting database did; nothing is
deduplicated.  Joins that share a key are written next to each other so that
one shuffle of the loads serves all of them; the small catalog tables are
left to adaptive planning, which broadcasts them when their measured size is
below the threshold and falls back to a sort-merge join otherwise.  Schedules
are looked up by keys that few values or none can dominate, so those joins spread
such keys over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadclock.functions import expressions as X
from loadclock.operators import lineage as LN
from loadclock.operators import prepare as P
from loadclock.operators.spread import heavy_keys, spread_join
from loadclock.schemas import FACT_COLUMNS, LOG_TABLES
from loadclock.settings import Settings
from loadclock.sources.staging import materialize
from loadclock.sources.tables import Tables

# A prefix no real path key starts with; used to spread NULL join keys.
_NO_MATCH = "\u0000"


def spread_null_key(key: Column, *salt: Column | str) -> Column:
    """``key``, or for a NULL key a unique value that matches nothing.

    Outer-join rows without a key would otherwise all hash to one task.
    """
    return F.coalesce(
        key, F.concat(F.lit(_NO_MATCH), F.xxhash64(*[X.col(s) for s in salt]).cast("string"))
    )


@dataclass
class Staged:
    """The prepared inputs of one run, restricted to active tenants."""

    loads: DataFrame
    inventory: DataFrame
    steps: DataFrame
    jobs: DataFrame
    catalog: DataFrame
    schedules: DataFrame
    # The month's load attempts, by which map names are counted.
    attempts: DataFrame | None = None
    # The steps as repaired from all of the month's loads, when ``loads`` was
    # narrowed to a subset of files.
    repaired_steps: DataFrame | None = None
    _deepest: DataFrame | None = None

    @classmethod
    def build(cls, tables: Tables, settings: Settings) -> "Staged":
        """The inputs of all active tenants."""
        return cls.build_all(
            tables.with_tables(**{name: P.only_active(tables[name], tables["tenants"]) for name in LOG_TABLES}), settings
        )

    @classmethod
    def build_all(cls, tables: Tables, settings: Settings) -> "Staged":
        """The inputs of every tenant in ``tables``."""
        catalog = P.build_catalog(tables["datasets"], tables["dataset_details"], tables["maps"])
        return cls(
            loads=P.collapse_loads(tables["load_log"], settings),
            inventory=P.prepare_inventory(tables["inventory"], settings),
            steps=P.prepare_steps(tables["step_log"], settings),
            jobs=P.prepare_jobs(tables["job_log"], settings),
            catalog=catalog,
            schedules=P.dataset_schedules(catalog),
            attempts=P.period_loads(tables["load_log"], settings),
        )

    def pairs(self) -> DataFrame:
        return P.pair_by_name_size(self.inventory)

    def deepest(self) -> DataFrame:
        """The deepest lineage row per step edge; computed (and written) once per staged run."""
        if self._deepest is None:
            self._deepest = materialize(LN.deepest_steps(self.steps), "deepest-steps")
        return self._deepest

    def repaired(self, settings: Settings) -> DataFrame:
        if self.repaired_steps is not None:
            return self.repaired_steps
        return LN.repair_outputs(self.deepest(), self.loads, settings)


def _stage_is(stage: str) -> Column:
    return F.upper(F.rtrim(F.col("stage"))) == stage


def _keyed_loads(loads: DataFrame, settings: Settings) -> DataFrame:
    return loads.select(
        "*",
        X.text_key("file_path").alias("_fkey"),
        X.strip_token_key("file_path", settings.fixed_token).alias("_fixkey"),
    )


def _lineage_side(repaired: DataFrame) -> DataFrame:
    return repaired.where(F.col("out_path").isNotNull()).select(
        "tenant",
        X.text_key("out_path").alias("_fixkey"),
        F.col("dataset_id").alias("r_dataset_id"),
        F.col("in_path").alias("r_in_path"),
        F.col("root_path").alias("r_root_path"),
        F.col("function_name").alias("r_function_name"),
    )


def _inventory_at_path(inventory: DataFrame, key: str, prefix: str, stage: str | None = None) -> DataFrame:
    inv = inventory if stage is None else inventory.where(_stage_is(stage))
    return inv.select(
        "tenant",
        X.text_key("path").alias(key),
        F.col("stage").alias(f"{prefix}_stage"),
        F.col("landed_at").alias(f"{prefix}_landed"),
        F.col("created_at").alias(f"{prefix}_created"),
    )


def _pairs_side(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "tenant",
        X.text_key("file_name").alias("_skey"),
        "file_size",
        F.col("raw_landed_at").alias("f_raw"),
        F.col("split_landed_at").alias("f_split"),
        F.col("ftp_landed_at").alias("f_ftp"),
    )


def _jobs_side(jobs: DataFrame) -> DataFrame:
    return jobs.select("tenant", X.text_key("path").alias("_fkey"), F.col("dataset_id").alias("j_dataset_id"))


# Columns that tell a collapsed load from others of its tenant.
_LOAD = ("file_path", "file_size", "source_name")


def with_schedules(rows: DataFrame, schedules: DataFrame, dataset: str, name: str, used: DataFrame) -> DataFrame:
    """``rows`` with the schedule of the dataset in column ``dataset`` as ``name``,
    and ``<name>_hit`` where the dataset has one, be it NULL.

    ``used`` has the log rows that name the datasets.
    """
    side = schedules.select("tenant", "dataset_id", F.col("schedule").alias(name), F.lit(True).alias(f"{name}_hit"))
    heavy = heavy_keys(used.select("tenant", F.col("dataset_id").alias("key")))
    return spread_join(rows, F.col(dataset), side, "dataset_id", heavy, _LOAD)


def _pattern_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "tenant",
        X.map_key("map_name").alias("c_mkey"),
        F.col("file_ext").alias("c_file_ext"),
        X.like_regex(X.wildcard_to_like("file_pattern")).alias("c_pattern"),
        F.col("dataset_id").alias("c_dataset_id"),
        F.col("schedule").alias("c_schedule"),
    )


def pattern_matches(
    loads: DataFrame, catalog: DataFrame, settings: Settings, how: str = "left", attempts: DataFrame | None = None
) -> DataFrame:
    """Loads joined to catalog rows with an equal map key whose file pattern
    matches the load's file stem: a hash join on (tenant, map key) with the
    pattern test as its residual condition.

    Busy maps are found by counting ``attempts``; without them, as for a stream,
    each map stays in one task.
    """
    key = X.map_key("map_name", load_side=True, symmetric=settings.symmetric_map_keys)
    side = _pattern_side(catalog)
    matches = F.regexp_like(F.lower(X.file_stem(F.col("file_path"), F.col("c_file_ext"))), F.col("c_pattern"))
    if attempts is not None:
        return spread_join(loads, key, side, "c_mkey", heavy_keys(attempts.select("tenant", key.alias("key"))), _LOAD, matches, how)
    side = side.withColumnRenamed("tenant", "c_tenant")
    same = (F.col("tenant") == F.col("c_tenant")) & (F.col("_mkey") == F.col("c_mkey"))
    return loads.withColumn("_mkey", key).join(side, same & matches, how).drop("c_tenant", "c_mkey", "_mkey")


def fact_rows(staged: Staged, settings: Settings) -> DataFrame:
    """All evidence joined to the collapsed loads, before the fact columns
    are chosen.  Columns: the load's, ``ir_*``/``is_*`` inventory at the
    loaded path, ``j_*`` job, ``c_*`` pattern match, ``r_*`` lineage, ``d1``
    and ``d2`` schedules, ``i_*`` inventory at the lineage input, ``f_*`` the
    name-and-size pair."""
    loads = _keyed_loads(staged.loads, settings)
    inv = staged.inventory
    # Joins on the loaded path share the loads' partitioning.
    rows = (
        loads.join(_inventory_at_path(inv, "_fkey", "ir", "RAW"), ["tenant", "_fkey"], "left")
        .join(_inventory_at_path(inv, "_fkey", "is", "SPLIT"), ["tenant", "_fkey"], "left")
        .join(_jobs_side(staged.jobs), ["tenant", "_fkey"], "left")
    )
    rows = with_schedules(rows, staged.schedules, "j_dataset_id", "d2", staged.jobs)
    rows = pattern_matches(rows, staged.catalog, settings, attempts=staged.attempts)
    rows = rows.join(_lineage_side(staged.repaired(settings)), ["tenant", "_fixkey"], "left")
    rows = with_schedules(rows, staged.schedules, "r_dataset_id", "d1", staged.steps)
    origin = "r_root_path" if settings.origin == "root" else "r_in_path"
    rows = rows.withColumn("_ikey", spread_null_key(X.text_key(origin), *_LOAD)).join(
        _inventory_at_path(inv, "_ikey", "i"), ["tenant", "_ikey"], "left"
    )
    rows = rows.withColumn("_skey", spread_null_key(X.text_key("source_name"), *_LOAD)).join(
        _pairs_side(staged.pairs()), ["tenant", "_skey", "file_size"], "left"
    )
    return rows


def landing_time(rows: DataFrame | None = None) -> Column:
    """First known landing: lineage input, RAW at the path, the RAW pair,
    SPLIT at the path."""
    return F.coalesce(F.col("i_landed"), F.col("ir_landed"), F.col("f_raw"), F.col("is_landed"))


def fact_columns(rows: DataFrame, settings: Settings, weekend: bool = False,
                 extra: list[Column] | None = None) -> DataFrame:
    start = landing_time()
    if weekend:
        start = X.roll_weekend(start)
    origin = "r_root_path" if settings.origin == "root" else "r_in_path"
    return rows.select(
        "tenant",
        X.hours_between(start, F.col("load_end")).alias("tat_hours"),
        F.coalesce(F.col("d1"), F.col("d2"), F.col("c_schedule")).alias("frequency"),
        "file_path",
        "map_name",
        F.col(origin).alias("in_path"),
        F.col("i_created").alias("origin_created_at"),
        F.col("ir_created").alias("raw_created_at"),
        F.col("is_created").alias("split_created_at"),
        F.col("f_ftp").alias("ftp_landed_at"),
        "load_end",
        *(extra or []),
    )


def turnaround(tables: Tables, settings: Settings, weekend: bool = False, deepest: DataFrame | None = None) -> DataFrame:
    """The monthly turnaround fact for every active tenant.

    ``weekend`` starts the clock at 00:00 on Monday for files that land on a
    Saturday or Sunday; weekends inside the interval still count.  ``deepest`` is
    :meth:`Staged.deepest` of a run over the same steps, which needs no second tracing.
    """
    staged = Staged.build(tables, settings)
    staged._deepest = deepest
    # Read by the joins and by the repair of steps.
    staged.loads = materialize(staged.loads, "loads")
    return fact_columns(fact_rows(staged, settings), settings, weekend).select(*FACT_COLUMNS)


# ------------------------------------------------------- the joins one by one


def match_lineage(staged: Staged, settings: Settings) -> DataFrame:
    """Collapsed loads with the repaired lineage rows whose output is the
    loaded file, ignoring the fixed-file suffix."""
    loads = _keyed_loads(staged.loads, settings)
    joined = loads.join(_lineage_side(staged.repaired(settings)), ["tenant", "_fixkey"], "left")
    return joined.select(
        "tenant", "file_path", "file_size", "source_name", "load_end",
        F.col("r_dataset_id").alias("dataset_id"),
        F.col("r_in_path").alias("in_path"),
        F.col("r_function_name").alias("function_name"),
    )


def arrival_by_lineage(staged: Staged, settings: Settings) -> DataFrame:
    """When the input of each load's last processing step landed."""
    matched = match_lineage(staged, settings)
    keyed = matched.withColumn(
        "_ikey", spread_null_key(X.text_key("in_path"), "file_path", "file_size", "source_name")
    )
    joined = keyed.join(_inventory_at_path(staged.inventory, "_ikey", "i"), ["tenant", "_ikey"], "left")
    return joined.select(
        "tenant", "file_path", "in_path",
        F.col("i_stage").alias("stage"),
        F.col("i_landed").alias("landed_at"),
        F.col("i_created").alias("created_at"),
    )


def arrival_by_path(staged: Staged, settings: Settings) -> DataFrame:
    """Landing of loaded files found in the inventory under the loaded path,
    at RAW and at SPLIT (the product of both matches)."""
    loads = _keyed_loads(staged.loads, settings)
    inv = staged.inventory
    joined = loads.join(_inventory_at_path(inv, "_fkey", "ir", "RAW"), ["tenant", "_fkey"], "left").join(
        _inventory_at_path(inv, "_fkey", "is", "SPLIT"), ["tenant", "_fkey"], "left"
    )
    return joined.select(
        "tenant", "file_path", "file_size", "source_name",
        F.col("ir_landed").alias("raw_landed_at"),
        F.col("ir_created").alias("raw_created_at"),
        F.col("is_landed").alias("split_landed_at"),
        F.col("is_created").alias("split_created_at"),
    )


def arrival_by_name_size(staged: Staged, settings: Settings) -> DataFrame:
    """Landing of loaded files found by source name and size among files
    seen at both RAW and SPLIT."""
    keyed = staged.loads.withColumn(
        "_skey", spread_null_key(X.text_key("source_name"), "file_path", "file_size")
    )
    joined = keyed.join(_pairs_side(staged.pairs()), ["tenant", "_skey", "file_size"], "left")
    return joined.select(
        "tenant", "file_path", "file_size", "source_name",
        F.col("f_raw").alias("raw_landed_at"),
        F.col("f_split").alias("split_landed_at"),
        F.col("f_ftp").alias("ftp_landed_at"),
    )


def schedule_by_lineage(staged: Staged, settings: Settings) -> DataFrame:
    """Each load with the schedule of the dataset on its matching step."""
    joined = with_schedules(match_lineage(staged, settings), staged.schedules, "dataset_id", "schedule", staged.steps)
    return joined.select("tenant", "file_path", "in_path", "dataset_id", "schedule")


def schedule_by_job(staged: Staged, settings: Settings) -> DataFrame:
    """Each load with the schedule of the dataset whose load job handled the
    same path; repeated job rows repeat the load."""
    loads = _keyed_loads(staged.loads, settings)
    joined = with_schedules(
        loads.join(_jobs_side(staged.jobs), ["tenant", "_fkey"], "left"), staged.schedules, "j_dataset_id", "schedule", staged.jobs
    )
    return joined.select(
        "tenant", "file_path", "file_size", "source_name",
        F.col("j_dataset_id").alias("dataset_id"), "schedule",
    )


def schedule_by_pattern(staged: Staged, settings: Settings) -> DataFrame:
    """Each load with the catalog entries whose map and file pattern match."""
    joined = pattern_matches(staged.loads, staged.catalog, settings, attempts=staged.attempts)
    return joined.select(
        "tenant", "file_path", "file_size", "source_name",
        F.col("c_dataset_id").alias("dataset_id"),
        F.col("c_schedule").alias("schedule"),
    )


def supplying_dataset() -> Column:
    """The dataset behind a fact row's frequency.

    The first of the lineage, job and pattern datasets whose schedule is
    known; when no schedule is known, the first of them found in the catalog.
    """
    return F.coalesce(
        F.when(F.col("d1").isNotNull(), F.col("r_dataset_id")),
        F.when(F.col("d2").isNotNull(), F.col("j_dataset_id")),
        F.when(F.col("c_schedule").isNotNull(), F.col("c_dataset_id")),
        F.when(F.col("d1_hit"), F.col("r_dataset_id")),
        F.when(F.col("d2_hit"), F.col("j_dataset_id")),
        F.col("c_dataset_id"),
    )
