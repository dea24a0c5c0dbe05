"""Runs that write: restart, slice refresh, late-load merge, exports, streams."""

import datetime as dt
import os

from pyspark.sql import functions as F

import compare
from conftest import data_dir
from loadclock import schemas
from loadclock.operators import fact as FT
from loadclock.operators import metrics as M
from loadclock.operators import prepare as P
from loadclock.plans import monthly
from loadclock.settings import DEFAULT_AS_OF, Settings
from loadclock.sources import sinks, text
from loadclock.sources.tables import Tables
from loadclock.streaming import loads as S

SETTINGS = Settings(as_of=DEFAULT_AS_OF)


def rows(df):
    return compare.normalize([tuple(r) for r in df.collect()])


def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


def test_resume_after_interruption_equals_clean_run(spark, tmp_folder):
    t = tables(spark)
    run = os.path.join(tmp_folder, "run")
    assert monthly.resume_report(t, SETTINGS, run, batch_size=5, max_batches=2) is None
    done = monthly.completed_tenants(spark, run, SETTINGS).count()
    assert done == 10
    final = monthly.resume_report(t, SETTINGS, run, batch_size=5)
    clean = M.ola_report(FT.turnaround(t, SETTINGS), t["ola"])
    assert rows(final) == rows(clean)


def test_refresh_replaces_only_its_slice(spark, tmp_folder):
    t = tables(spark)
    store = os.path.join(tmp_folder, "fact")
    sinks.write_fact(FT.turnaround(t, SETTINGS), store, SETTINGS)
    other = SETTINGS.with_as_of(dt.date(2024, 12, 1))
    sinks.write_fact(FT.turnaround(t, other), store, other)

    def snapshot():
        out = {}
        for base, _, files in os.walk(store):
            for f in files:
                if f.endswith(".parquet"):
                    with open(os.path.join(base, f), "rb") as fh:
                        out[os.path.join(base, f)] = fh.read()
        return out

    before = snapshot()
    tenant = P.active_tenants(t["tenants"]).agg(F.min("tenant")).first()[0]
    fresh = monthly.refresh_slice(t, SETTINGS, tenant, store)
    after = snapshot()
    slug = f"tenant={tenant}"
    untouched = {k: v for k, v in before.items() if f"period={SETTINGS.period_start}" not in k or slug not in k}
    assert all(after.get(k) == v for k, v in untouched.items())
    want = FT.turnaround(t, SETTINGS).where(F.col("tenant") == tenant)
    assert rows(fresh) == rows(want)


def test_late_load_merge_equals_rebuild(spark):
    t = tables(spark)
    cutoff = P.ntz(SETTINGS.end_ts() - dt.timedelta(days=3))
    loads = t["load_log"]
    stored = FT.turnaround(t.with_tables(load_log=loads.where(F.col("load_start") < cutoff)), SETTINGS)
    merged = monthly.upsert_late_loads(stored, t, SETTINGS, loads.where(F.col("load_start") >= cutoff))
    assert rows(merged) == rows(FT.turnaround(t, SETTINGS))


def test_crlf_is_idempotent_and_written_by_name(spark, tmp_folder):
    # made-up export bodies for the test
    bodies = [(1, "d\\2024-12-01", "a.csv", "x\ny\r\nz"), (2, "d\\2024-12-01", "b.CSV", "\r\rq"),
              (3, "d\\2024-12-02", "c.txt", "t\n"), (4, "d\\2024-12-02", "e.csv", ""),
              (5, "d\\2024-12-02", "f.csv", "café \"naïve\"\r\n")]
    df = spark.createDataFrame(bodies, schemas.EXPORT_FILES)
    once = text.crlf_exports(df)
    got = {r.export_id: (r.body_out, r.n_lines) for r in once.collect()}
    assert got == {1: ("x\r\ny\r\nz\r\n", 3), 2: ("\r\n\r\nq\r\n", 3), 4: ("", 0),
                   5: ("café \"naïve\"\r\n", 1)}
    twice = text.crlf_exports(once.select("export_id", "folder", "file_name", F.col("body_out").alias("body")))
    assert {r.export_id: r.body_out for r in twice.collect()} == {k: v[0] for k, v in got.items()}
    out = os.path.join(tmp_folder, "out")
    text.write_exports(once, out)
    with open(os.path.join(out, "d", "2024-12-01", "a.csv"), "rb") as fh:
        assert fh.read() == b"x\r\ny\r\nz\r\n"
    assert os.path.exists(os.path.join(out, "d", "2024-12-02", "e.csv"))


def test_inventory_stream_drops_resent_rows_across_restarts(spark, tmp_folder):
    inv = tables(spark)["inventory"]
    src, out, ckpt = (os.path.join(tmp_folder, n) for n in ("in", "out", "ckpt"))
    month = F.trunc("recorded_at", "month")
    months = sorted(r[0] for r in inv.select(month).distinct().collect())
    inv.where(month == F.lit(months[0])).coalesce(1).write.mode("append").parquet(src)
    S.run_inventory_dedup(spark, src, out, ckpt)
    # the same rows sent again, then the rest
    inv.where(month == F.lit(months[0])).coalesce(1).write.mode("append").parquet(src)
    for m in months[1:]:
        inv.where(month == F.lit(m)).coalesce(1).write.mode("append").parquet(src)
    result = S.run_inventory_dedup(spark, src, out, ckpt)
    assert result.count() == inv.select("auto_id").distinct().count()
    assert result.groupBy("auto_id").count().where("count > 1").count() == 0


def test_staged_tables_go_when_their_block_ends(spark):
    from loadclock.sources.staging import materialize, temporary

    with temporary(spark):
        with temporary(spark):
            step = materialize(spark.range(3), "step")
            kept = materialize(step.where("id > 0"), "kept", result=True)
            step_files, kept_files = step.inputFiles(), kept.inputFiles()
        assert kept.count() == 2
        assert not any(os.path.exists(f.removeprefix("file://")) for f in step_files)
    assert not any(os.path.exists(f.removeprefix("file://")) for f in kept_files)
