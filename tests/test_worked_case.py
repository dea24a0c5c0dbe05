"""A month of one made-up tenant, with every expected figure worked by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadclock import schemas
from loadclock.operators import fact as FT
from loadclock.operators import lineage as LN
from loadclock.operators import metrics as M
from loadclock.operators import prepare as P
from loadclock.operators import quality as Q
from loadclock.operators import report as R
from loadclock.plans import monthly
from loadclock.settings import Settings
from loadclock.sources import sinks
from loadclock.sources.tables import Tables
from loadclock.streaming import loads as S

TENANT = "001"
SETTINGS = Settings(as_of=dt.date(2025, 2, 10), path_prefixes=(("Z:\\", "\\\\share\\"),), repair_functions="Copy")


def at(text):
    return dt.datetime.strptime(f"2025-{text}", "%Y-%m-%d %H:%M")


def frame(spark, name, records):
    schema = schemas.SOURCES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records], schema)


def stored_file(path):
    folder, name = path.rsplit("\\", 1)
    return {"path": path, "folder": folder, "file_name": name}


def load(number, path, map_name, end, start=None):
    end = at(end)
    return {"load_id": number, "tenant": TENANT, "file_name": path, "source_name": path.rsplit("\\", 1)[1], "file_size": 10,
            "map_name": map_name, "records_written": 5, "load_start": start or end - dt.timedelta(minutes=1), "load_end": end}


def step(function, source, folder, name):
    return {"tenant": TENANT, "dataset_id": 1, "function_name": function, "in_folder": source.rsplit("\\", 1)[0],
            "in_file_name": source.rsplit("\\", 1)[1], "out_folder": folder, "out_file_name": name,
            "in_created_at": at("01-05 00:00"), "in_file_size": 10, "started_at": at("01-05 00:00")}


@pytest.fixture(scope="module")
def case(spark):
    catalog = [(1, "Daily", "a*", "m1.dtsx", True), (2, "Weekly", "b*", "m2.dtsx", True),
               (3, "Monthly", "inv*", "pkg\\m3.Map.xml", True), (4, "Daily", "old*", "m4.dtsx", False)]
    files = [("RAW", "Z:\\raw\\a1.csv", "01-06 10:59"), ("RAW", "Z:\\raw\\a2.zip", "01-07 00:00"),
             ("SPLIT", "Z:\\stage\\a2.dat", "01-07 06:00"), ("RAW", "Z:\\raw\\a3.csv", "01-13 09:00"),
             ("RAW", "Z:\\raw\\b1.csv", "01-04 15:00"), ("RAW", "Z:\\raw\\inv1.csv", "01-08 08:00"),
             ("SPLIT", "Z:\\split\\inv1.csv", "01-08 20:00"), ("SPLIT", "Z:\\split\\inv2.csv", "01-10 12:00", "01-09 12:00")]
    loads = [load(1, "Z:\\split\\a1.csv_fixed.txt", "m1.dtsx", "01-06 11:01"), load(2, "Z:\\split\\a2.csv", "m1.dtsx", "01-08 06:00"),
             load(3, "Z:\\split\\a2.csv", "m1.dtsx", "01-09 06:00"), load(4, "Z:\\split\\a3.csv", "m1.dtsx", "01-13 09:30"),
             load(5, "Z:\\raw\\b1.csv", "m2.dtsx", "01-06 09:00"), load(6, "Z:\\split\\inv1.csv", "m3.dtsx", "01-14 08:00"),
             load(7, "Z:\\split\\inv2.csv", "m3.dtsx", "01-15 11:00"), load(8, "Z:\\split\\old1.csv", "m4.dtsx", "01-16 12:00"),
             load(9, "Z:\\sunset\\s1.csv", "m1.dtsx", "01-16 12:00"), load(10, "Z:\\split\\late.csv", "m1.dtsx", "01-31 08:00")]
    t = {"tenant": TENANT}
    return Tables.from_frames(
        spark,
        tenants=frame(spark, "tenants", [t | {"server_name": "s", "database_name": "d", "active": True}]),
        ola=frame(spark, "ola", [{"frequency": "Daily", "days": 1}, {"frequency": "Weekly", "days": 2}]),
        datasets=frame(spark, "datasets", [t | {"dataset_id": i, "schedule": s, "dataset_name": f"d{i}"} for i, s, *_ in catalog]),
        dataset_details=frame(spark, "dataset_details", [
            t | {"detail_id": i, "dataset_id": i, "detail_name": f"d{i}", "file_pattern": p, "file_ext": "csv"} for i, _, p, _, _ in catalog]),
        maps=frame(spark, "maps", [t | {"map_id": i, "detail_id": i, "map_name": m, "active": a} for i, _, _, m, a in catalog]),
        inventory=frame(spark, "inventory", [
            t | stored_file(path) | {"auto_id": i, "stage": stage, "created_at": at(made), "modified_at": at((changed or [made])[0]),
                                     "file_size": 10, "recorded_at": at(made)} for i, (stage, path, made, *changed) in enumerate(files)]),
        step_log=frame(spark, "step_log", [
            step("Copy", "Z:\\raw\\a1.csv", "Z:\\split", "a1.csv"), step("Unzip", "Z:\\raw\\a2.zip", "Z:\\stage", "a2.dat"),
            step("Convert", "Z:\\stage\\a2.dat", "Z:\\split", "a2.csv"), step("Copy", "Z:\\raw\\a3.csv", "Z:\\split", None)]),
        job_log=frame(spark, "job_log", [t | {"dataset_id": 2, "function_name": "Load", "folder": "Z:\\raw", "file_name": "b1.csv", "started_at": at("01-05 00:00")}]),
        load_log=frame(spark, "load_log", loads),
    )


def hours(fact):
    return {r.file_path.rsplit("\\", 1)[1]: (r.tat_hours, r.frequency) for r in fact.collect()}


EXPECTED = {"a1.csv_fixed.txt": (1, "Daily"), "a2.csv": (24, "Daily"), "a3.csv": (0, "Daily"), "b1.csv": (42, "Weekly"),
            "inv1.csv": (144, "Monthly"), "inv2.csv": (143, "Monthly"), "old1.csv": (None, None)}


def test_fact_and_its_variants(case):
    assert hours(FT.turnaround(case, SETTINGS)) == EXPECTED
    assert hours(FT.turnaround(case, SETTINGS.replace(origin="root")))["a2.csv"] == (30, "Daily")
    assert hours(FT.turnaround(case, SETTINGS, weekend=True))["b1.csv"] == (9, "Weekly")


def test_reports(case):
    fact = FT.turnaround(case, SETTINGS)
    report = {r.frequency: tuple(map(float, r[2:])) for r in M.ola_report(fact, case["ola"], SETTINGS.default_ola_days).collect()}
    assert report == {"Daily": (2, 0.5, 0.5, 100, 0), "Weekly": (1, 1.75, 1.75, 100, 0), "Monthly": (2, 5.9583, 5.9583, 50, 50)}
    assert list(Q.coverage(fact).first())[1:5] == [7, 1, 1, 4]
    assert [r.function_name for r in Q.functions_missing_output(case["step_log"]).collect()] == ["Copy"]
    assert len(R.report_tables(fact, case["ola"], SETTINGS)) == 6


def test_stored_fact_keeps_text_and_clears_empty_slices(spark, case, tmp_folder):
    store = os.path.join(tmp_folder, "fact")
    stored = sinks.write_fact(FT.turnaround(case, SETTINGS), store, SETTINGS)
    assert hours(stored) == EXPECTED and {r.tenant for r in stored.collect()} == {TENANT}
    none = case.with_tables(load_log=case["load_log"].limit(0))
    assert monthly.refresh_slice(none, SETTINGS, TENANT, store).count() == 0
    sinks.write_fact(FT.turnaround(case, SETTINGS), store, SETTINGS)
    assert sinks.write_fact(FT.turnaround(none, SETTINGS), store, SETTINGS).count() == 0


def test_targets_are_replaced_wholly(case, tmp_folder):
    store = os.path.join(tmp_folder, "targets")
    assert {tuple(r) for r in monthly.publish_targets(case, store).collect()} == {(TENANT, "Daily", 1), (TENANT, "Weekly", 2)}
    assert monthly.publish_targets(case.with_tables(ola=case["ola"].limit(0)), store).count() == 0


def test_new_load_can_take_over_a_repaired_output(spark, case):
    # "Z:\\aa\\a3.csv" sorts before the path that the repair chose so far.
    new = frame(spark, "load_log", [load(20, "Z:\\aa\\a3.csv", "m1.dtsx", "01-20 10:00")])
    everything = case.with_tables(load_log=case["load_log"].union(new))
    merged = monthly.upsert_late_loads(FT.turnaround(case, SETTINGS), everything, SETTINGS, new)
    rebuilt = FT.turnaround(everything, SETTINGS)
    assert sorted(map(str, merged.collect())) == sorted(map(str, rebuilt.collect()))
    assert hours(merged)["a3.csv"] is not None and merged.count() == 8


def test_long_chains_and_steps_in_place(spark):
    chain = [step("Relay", f"Z:\\r{i}\\f.csv", f"Z:\\r{i + 1}", "f.csv") for i in range(105)]
    steps = P.prepare_steps(frame(spark, "step_log", chain), SETTINGS)
    assert LN.trace_lineage(steps).agg(F.max("level")).first()[0] == 105
    twice = [step("Fix", "Z:\\r\\f.csv", "Z:\\r", "f.csv") | {"in_file_size": n} for n in (1, 2)]
    assert LN.trace_lineage(P.prepare_steps(frame(spark, "step_log", twice), SETTINGS)).count() == 2


def test_loads_count_however_late_they_arrive(spark, case, tmp_folder):
    folder, out, state = (os.path.join(tmp_folder, n) for n in ("in", "out", "state"))
    late = load(31, "Z:\\raw\\x.csv", "m1.dtsx", "01-02 10:00", dt.datetime(2024, 9, 2))
    for batch in ([load(30, "Z:\\raw\\b1.csv", "m2.dtsx", "01-06 09:00")], [late], [late]):
        frame(spark, "load_log", batch).write.mode("append").parquet(folder)
        found = S.run_load_turnaround(spark, folder, case["inventory"], SETTINGS, out, state).collect()
    assert {(str(r.month), r.n_loads, r.n_with_landing) for r in found} == {("2025-01-01", 1, 1), ("2024-09-01", 1, 0)}
