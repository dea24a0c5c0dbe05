"""Multi-step runs: the monthly report, restartable and incremental runs,
back-fills, per-tenant staging, target publishing and export conversion.

These jobs write to storage as part of their work.  Every output location is
an argument; when it is omitted, a fresh folder under the session's
checkpoint location is used, so a run never writes into a folder it did not
make.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from loadclock import schemas
from loadclock.functions import expressions as X
from loadclock.operators import fact as FT
from loadclock.operators import lineage as LN
from loadclock.operators import metrics as M
from loadclock.operators import prepare as P
from loadclock.operators import quality as Q
from loadclock.operators import report as R
from loadclock.settings import Settings, add_months
from loadclock.sources import sinks, text
from loadclock.sources.staging import materialize, remove, stage_folder
from loadclock.sources.tables import Tables, conform


def _run(spark: SparkSession, root: str) -> tuple[Tables, Settings]:
    return Tables(spark, root), Settings.from_session(spark)


def _fresh(spark: SparkSession, label: str) -> str:
    return stage_folder(spark.range(0), label)


def slug(tenant: str) -> str:
    """A folder name for a tenant that no other tenant has."""
    return quote(tenant, safe="")


# ------------------------------------------------------------- the report


def build_report(tables: Tables, settings: Settings) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The month's fact (written once to shared storage) and the six report
    tables computed from it."""
    fact = materialize(FT.turnaround(tables, settings), "fact")
    return fact, R.report_tables(fact, tables["ola"], settings)


def run_monthly_report(tables: Tables, settings: Settings, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Write the six report tables and the readiness list for the month;
    returns (table_name, n_rows) read back from what was written."""
    _, report = build_report(tables, settings)
    readiness = Q.tenant_readiness(tables["tenants"], tables["routines"], settings.procedure_name)
    paths = sinks.write_report(report, out_root, settings, fmt) | sinks.write_report(
        {"TenantReadiness": readiness}, out_root, settings, "csv"
    )
    read = tables.spark.read.option("header", True)
    counts = [
        (read.csv(path) if path.endswith(".csv") else read.parquet(path)).agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(path).alias("path")
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.union, counts)


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole monthly run for all active tenants, as Parquet tables."""
    tables, settings = _run(spark, root)
    return run_monthly_report(tables, settings, _fresh(spark, "report"))


def export_report(spark: SparkSession, root: str) -> DataFrame:
    """The month's report tables as CSV files with headers, named by period."""
    tables, settings = _run(spark, root)
    return run_monthly_report(tables, settings, _fresh(spark, "export"), fmt="csv")


# ------------------------------------------------------------- targets


TARGETS_SCHEMA = StructType([
    StructField("frequency", StringType()), StructField("days", IntegerType()), StructField("tenant", StringType()),
])


def publish_targets(tables: Tables, store: str) -> DataFrame:
    """Replace each active tenant's target table (one folder per tenant).

    Targets are checked for duplicates before anything is written.  With no
    targets left, tenants end up with none."""
    targets = M.checked_targets(tables["ola"]).select("frequency", "days")
    for row in P.active_tenants(tables["tenants"]).select("tenant").collect():
        targets.write.mode("overwrite").parquet(sinks.partition_folder(tables.spark, store, tenant=row["tenant"]))
    return tables.spark.read.schema(TARGETS_SCHEMA).parquet(store).select("tenant", "frequency", "days")


def publish_ola_targets(spark: SparkSession, root: str) -> DataFrame:
    """Copy the central targets into every active tenant's store."""
    return publish_targets(Tables(spark, root), _fresh(spark, "targets"))


# ------------------------------------------------------ stored month facts


def fact_for(tables: Tables, settings: Settings, tenants: list[str] | None = None) -> DataFrame:
    """The month's fact, optionally for some tenants only (their logs are
    filtered at the scan)."""
    if tenants is not None:
        keep = F.col("tenant").isin(tenants)
        tables = tables.with_tables(
            **{name: tables[name].where(keep) for name in schemas.LOG_TABLES},
            tenants=tables["tenants"].where(keep),
        )
    return FT.turnaround(tables, settings)


def refresh_slice(tables: Tables, settings: Settings, tenant: str, store: str) -> DataFrame:
    """Rebuild one tenant's fact for one month and replace only that
    (tenant, period) partition of the stored fact."""
    sinks.write_slice(fact_for(tables, settings, [tenant]), store, tenant, settings)
    period = settings.period_start
    stored = sinks.read_fact(tables.spark, store)
    return stored.where((F.col("tenant") == tenant) & (F.col("period") == F.lit(period))).select(
        *schemas.FACT_COLUMNS
    )


def refresh_tenant_month(spark: SparkSession, root: str) -> DataFrame:
    """Store the month's fact, then refresh the first active tenant's slice."""
    tables, settings = _run(spark, root)
    store = _fresh(spark, "fact-store")
    sinks.write_fact(FT.turnaround(tables, settings), store, settings)
    first = P.active_tenants(tables["tenants"]).agg(F.min("tenant")).first()[0]
    return refresh_slice(tables, settings, first, store)


def backfill(tables: Tables, settings: Settings, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """The fact of every month from ``first_month`` to ``last_month``, each
    with its own window and look-back, tagged with its period."""
    out = None
    month = first_month.replace(day=1)
    while month <= last_month:
        s = settings.with_as_of(add_months(month, 1))
        part = sinks.with_period(FT.turnaround(tables, s), s)
        out = part if out is None else out.unionByName(part)
        month = add_months(month, 1)
    return out.select("period", *schemas.FACT_COLUMNS)


def recent_months(settings: Settings, months: int = 3) -> tuple[dt.date, dt.date]:
    """First and last of the months up to the reported one."""
    return add_months(settings.period_start, 1 - months), settings.period_start


def turnaround_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The reported month and the two before it, written one partition per
    tenant and month."""
    tables, settings = _run(spark, root)
    store = _fresh(spark, "backfill")
    backfill(tables, settings, *recent_months(settings)).write.partitionBy("tenant", "period").parquet(store)
    return sinks.read_fact(spark, store).select("period", *schemas.FACT_COLUMNS)


def trend(backfilled: DataFrame) -> DataFrame:
    """frequency_summary per period of back-filled facts."""
    rows = M.with_label(M.measurable(backfilled))
    g = rows.groupBy("period", "tenant", "_label_key").agg(
        F.min("_label").alias("frequency"),
        F.count(F.lit(1)).alias("n_files"),
        M.X.int_div(F.sum("tat_hours"), F.count("tat_hours")).alias("mean_hours"),
        M.median_hours().alias("median_hours"),
    )
    return g.select(
        "period", "tenant", "frequency", "n_files",
        M.X.hours_to_days("mean_hours").alias("mean_days"),
        M.X.hours_to_days("median_hours").alias("median_days"),
    )


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per period, tenant and frequency: files, mean and median days."""
    return trend(turnaround_backfill(spark, root))


# ------------------------------------------------- restartable monthly run

_DONE_SCHEMA = StructType([StructField(c, StringType()) for c in ("tenant", "batch", "as_of")])


def completed_tenants(spark: SparkSession, run_root: str, settings: Settings) -> DataFrame:
    """Tenants recorded as complete for the month in a run folder, with their
    batch."""
    try:
        marks = spark.read.schema(_DONE_SCHEMA).json(f"{run_root}/_completed")
        return marks.where(F.col("as_of") == str(settings.period_start))
    except Exception:
        return spark.createDataFrame([], _DONE_SCHEMA)


def resume_report(tables: Tables, settings: Settings, run_root: str, batch_size: int | None = None,
                  max_batches: int | None = None) -> DataFrame | None:
    """Run (or continue) the month's OLA report in tenant batches.

    Each batch writes its tenants' report rows in one job and then records
    those tenants as complete; a restart skips recorded tenants.  The report
    is published (and returned) only when every active tenant is complete;
    ``max_batches`` stops early, as an interrupted run would.
    """
    spark = tables.spark
    active = [r["tenant"] for r in P.active_tenants(tables["tenants"]).select("tenant").collect()]
    done = {r["tenant"] for r in completed_tenants(spark, run_root, settings).select("tenant").collect()}
    pending = sorted(t for t in active if t not in done)
    size = batch_size or max(len(pending), 1)
    batches = [pending[i:i + size] for i in range(0, len(pending), size)]
    for n, batch in enumerate(batches):
        if max_batches is not None and n >= max_batches:
            return None
        folder = f"{run_root}/batches/{dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}-{n}"
        rows = M.ola_report(fact_for(tables, settings, batch), tables["ola"], settings.default_ola_days)
        rows.write.parquet(folder)
        marks = spark.createDataFrame([(t, folder, str(settings.period_start)) for t in batch], _DONE_SCHEMA)
        marks.coalesce(1).write.mode("append").json(f"{run_root}/_completed")
    marks = completed_tenants(spark, run_root, settings).dropDuplicates(["tenant"]).collect()
    if {r["tenant"] for r in marks} < set(active):
        return None
    by_batch: dict[str, list[str]] = {}
    for r in marks:
        by_batch.setdefault(r["batch"], []).append(r["tenant"])
    parts = [
        spark.read.parquet(folder).where(F.col("tenant").isin(tenants))
        for folder, tenants in sorted(by_batch.items())
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.where(F.col("tenant").isin(active))
    report.write.mode("overwrite").parquet(f"{run_root}/report")
    return spark.read.parquet(f"{run_root}/report")


def resume_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """A restartable run in batches of eight tenants; returns the report."""
    tables, settings = _run(spark, root)
    return resume_report(tables, settings, _fresh(spark, "resumable-run"), batch_size=8)


# ---------------------------------------------------- per-tenant staging

STATUS_SCHEMA = StructType([
    StructField("tenant", StringType()),
    StructField("table_name", StringType()),
    StructField("rows_read", LongType()),
    StructField("status", StringType()),
])


def stage_tenants(spark: SparkSession, tenants: DataFrame, reader, staging_root: str,
                  tables: tuple[str, ...] = schemas.LOG_TABLES, parallelism: int = 8
                  ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Stage every active tenant's logs to files, one tenant at a time per
    worker thread, and union the tenants that finished.

    ``reader(tenant_row, table_name)`` returns that tenant's rows of one log
    (from its own database, say).  A tenant whose read or write of any table
    fails is reported as failed for all its tables and none of its rows are
    used.  Returns the status table and the staged union per table.
    """
    active = P.active_tenants(tenants).collect()

    def stage(row) -> list[tuple]:
        base = f"{staging_root}/{slug(row['tenant'])}"
        try:
            counts = []
            for name in tables:
                df = conform(reader(row, name), schemas.SOURCES[name]).withColumn(
                    "tenant", F.lit(row["tenant"])
                )
                df.write.mode("overwrite").parquet(f"{base}/{name}")
                counts.append(spark.read.parquet(f"{base}/{name}").count())
            return [(row["tenant"], n, c, "ok") for n, c in zip(tables, counts)]
        except Exception:
            remove(spark, base)
            return [(row["tenant"], n, 0, "failed") for n in tables]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = [r for rows in pool.map(stage, active) for r in rows]
    status = spark.createDataFrame(results, STATUS_SCHEMA)
    ok = sorted({r[0] for r in results if r[3] == "ok"} - {r[0] for r in results if r[3] != "ok"})
    staged = {}
    for name in tables:
        paths = [f"{staging_root}/{slug(t)}/{name}" for t in ok]
        staged[name] = (
            spark.read.schema(schemas.SOURCES[name]).parquet(*paths)
            if paths else spark.createDataFrame([], schemas.SOURCES[name])
        )
    return status, staged


def ingest_tenant_logs(spark: SparkSession, root: str) -> DataFrame:
    """Stage the active tenants' logs, which share one extract, in one pass
    per log; one status row per tenant and table.  A log that can't be read
    fails all tenants, and nothing stays staged."""
    tables = Tables(spark, root)
    active = P.active_tenants(tables["tenants"]).select("tenant").distinct()
    staging, counts, status = _fresh(spark, "tenant-staging"), [], "ok"
    try:
        for name in schemas.LOG_TABLES:
            rows = conform(tables[name], schemas.SOURCES[name]).join(active, "tenant", "left_semi")
            rows.write.partitionBy("tenant").parquet(f"{staging}/{name}")
            stored = spark.read.schema(schemas.SOURCES[name]).parquet(f"{staging}/{name}")
            counts.append(stored.groupBy("tenant").agg(F.count("*").alias("n")).select("tenant", F.lit(name).alias("table_name"), "n"))
    except Exception:
        remove(spark, staging)
        counts, status = [], "failed"
    names = active.select("tenant", F.explode(F.array(*map(F.lit, schemas.LOG_TABLES))).alias("table_name"))
    found = reduce(DataFrame.union, counts, spark.createDataFrame([], "tenant string, table_name string, n long"))
    return names.join(found, ["tenant", "table_name"], "left").select(
        "tenant", "table_name", F.coalesce("n", F.lit(0)).cast("long").alias("rows_read"), F.lit(status).alias("status")
    )


# ------------------------------------------------------- export files


def convert_line_endings(spark: SparkSession, root: str) -> DataFrame:
    """Convert the exported CSV files into a new folder; returns the rows."""
    converted = materialize(text.crlf_exports(Tables(spark, root)["export_files"]), "crlf")
    text.write_exports(converted, _fresh(spark, "converted-exports"))
    return converted


# ------------------------------------------------------ late-load upserts


def upsert_late_loads(
    stored: DataFrame, tables: Tables, settings: Settings, new_loads: DataFrame, deepest: DataFrame | None = None
) -> DataFrame:
    """Merge newly logged loads into a stored month fact.

    ``tables`` already holds every load (old and new).  New loads can also
    change which file a step without a logged output is taken to have written.
    So the files named by new loads, and those whose repaired step appears,
    goes or changes, are rebuilt from all of their load rows; every other
    stored row is kept as it is.  The result equals a full rebuild.  ``deepest`` is
    as for :func:`loadclock.operators.fact.turnaround`.
    """
    key = X.strip_token_key("file_path", settings.fixed_token)
    staged = FT.Staged.build(tables, settings)
    earlier = tables["load_log"].join(new_loads.select("load_id").distinct(), "load_id", "left_anti")
    # Both are read several times to find the files of steps without a logged output.
    before = materialize(P.collapse_loads(P.only_active(earlier, tables["tenants"]), settings), "loads-before")
    staged.loads = materialize(staged.loads, "loads")
    staged._deepest = deepest
    # Loads change nothing but the outputs of broken steps.
    broken = F.coalesce(LN.is_broken(settings), F.lit(False))
    after = materialize(LN.repair_outputs(staged.deepest().where(broken), staged.loads, settings), "repaired")
    old = materialize(LN.repair_outputs(staged.deepest().where(broken), before, settings), "repaired-before")
    changed = after.exceptAll(old).union(old.exceptAll(after)).select("tenant", X.text_key("out_path").alias("_k"))
    touched = materialize(
        P.period_loads(new_loads, settings).select("tenant", key.alias("_k")).union(changed).distinct(), "touched"
    )
    staged.repaired_steps = staged.deepest().where(~broken).union(after)
    staged.loads = staged.loads.withColumn("_k", key).join(touched, ["tenant", "_k"], "left_semi").drop("_k")
    fresh = FT.fact_columns(FT.fact_rows(staged, settings), settings).select(*schemas.FACT_COLUMNS)
    kept = stored.withColumn("_k", key).join(touched, ["tenant", "_k"], "left_anti").drop("_k")
    return kept.select(*schemas.FACT_COLUMNS).unionByName(fresh)
