"""Checks and rollups over small made-up logs, with every expected row worked by hand."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from loadclock.operators import metrics as M
from loadclock.operators import prepare as P
from loadclock.operators import quality as Q
from loadclock.operators import report as R
from loadclock.settings import Settings
from made_logs import tables

DECEMBER = Settings(as_of=dt.date(2025, 1, 1))
JANUARY = Settings(as_of=dt.date(2025, 2, 1))
SHARE = "\\\\fs01.retail.invalid\\dfs\\"


def at(text):
    return dt.datetime.strptime(f"2024-{text}", "%Y-%m-%d %H:%M") if text[0] != "+" else at(text[1:]).replace(year=2025)


def load(path, map_name, start, end, source=None, size=1, tenant="t"):
    return {"tenant": tenant, "file_name": path, "source_name": source, "file_size": size, "map_name": map_name,
            "load_start": at(start), "load_end": at(end)}


def seen(path, stage, created, size=1, tenant="t"):
    folder, name = path.rsplit("\\", 1)
    return {"tenant": tenant, "stage": stage, "path": path, "folder": folder, "file_name": name, "file_size": size, "created_at": at(created)}


@pytest.fixture(scope="module")
def logs(spark):
    return tables(
        spark,
        load_log=[
            load("Y:\\in\\a.csv", "m2", "12-03 08:00", "12-03 08:59"), load(f"{SHARE}in\\A.csv ", "m1", "12-04 08:00", "12-04 09:01"),
            load("Y:\\in\\a.csv", "m1", "12-05 08:00", "12-05 10:00"), load("Y:\\in\\b.csv", "Old.dtsx", "12-05 08:00", "12-05 09:00", "b.csv"),
            load("Y:\\in\\c.csv", "pkg\\both", "12-06 08:00", "12-06 09:00", "c.csv"), load("Y:\\sunset\\b.csv", "old", "12-07 08:00", "12-07 09:00"),
            load("Y:\\in\\late.csv", "m1", "+01-02 08:00", "+01-02 09:00"), load("Y:\\in\\LATE.csv", "m1", "+01-03 08:00", "+01-03 09:00", size=2),
            load("Y:\\in\\early.csv", "m1", "+01-02 08:00", "+01-02 09:00"),
        ],
        maps=[
            {"tenant": "t", "map_name": "old", "active": False}, {"tenant": "t", "map_name": "x\\OLD.tf.xml"},
            {"tenant": "t", "map_name": "both", "active": False}, {"tenant": "t", "map_name": "Both", "active": True},
            {"tenant": "u", "map_name": "m1", "active": False},
        ],
        inventory=[
            seen("Y:\\in\\a.csv", "RAW", "10-01 08:00"), seen("Y:\\else\\c.csv", "FTP", "12-06 07:00"),
            seen(f"{SHARE}in\\late.csv", "RAW", "12-27 00:00"), seen("Y:\\in\\early.csv", "RAW", "12-26 23:59"),
            seen("Y:\\r\\p.csv", "RAW", "12-02 10:59", 5), seen("Y:\\s\\P.csv", "SPLIT", "12-02 12:01", 5),
            seen("Y:\\r\\q.csv", "raw", "12-02 10:00", 6), seen("Y:\\s\\q.csv", "SPLIT", "12-02 15:00", 6),
            seen("Y:\\s\\q.csv", "SPLIT", "12-02 15:00", 7),
        ],
        step_log=[{"tenant": "t", "in_folder": "Y:\\r", "in_file_name": "P.csv", "out_folder": f"{SHARE}s", "out_file_name": "n.csv"}],
    )


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_retried_files_count_under_their_smallest_map(logs):
    assert rows(Q.load_retries(logs["load_log"], DECEMBER)) == Counter([("t", "m1", 1, 2, 50)])


def test_loads_without_inventory_or_active_map(logs):
    loads = P.collapse_loads(logs["load_log"], DECEMBER)
    gaps = Q.inventory_gaps(loads, logs["inventory"], DECEMBER).collect()
    assert [(r.tenant, r.file_path, r.source_name) for r in gaps] == [("t", f"{SHARE}in\\b.csv", "b.csv")]
    idle = Q.inactive_map_loads(loads, logs["maps"], DECEMBER)
    assert rows(idle) == Counter([("t", f"{SHARE}in\\b.csv", "Old.dtsx", at("12-05 09:00"))])


def test_files_that_land_at_month_end_and_load_in_the_next(logs):
    following, inventory = P.collapse_loads(logs["load_log"], JANUARY), P.prepare_inventory(logs["inventory"], DECEMBER)
    assert rows(Q.month_end_carryover(following, inventory, DECEMBER)) == Counter([("t", 1)])


def test_hours_from_raw_to_split(logs):
    pairs = P.pair_by_name_size(P.prepare_inventory(logs["inventory"], DECEMBER))
    assert rows(Q.stage_latency(pairs)) == Counter([("t", 2, 2, 5, 3)])


def test_locations_with_several_spellings(logs):
    found = Q.path_spelling_variants(logs["inventory"], logs["load_log"], logs["step_log"], DECEMBER)
    share = SHARE.lower()
    assert rows(found) == Counter([("t", f"{share}in\\a.csv", 2), ("t", f"{share}in\\late.csv", 3), ("t", f"{share}r\\p.csv", 2)])


def test_rollup_weighs_tenants_by_their_files(spark):
    schema = "tenant string, frequency string, n_files long, mean_days decimal(18,4), median_days decimal(18,4)"
    summary = spark.createDataFrame([
        ("a", "Daily", 3, Decimal("1.0000"), Decimal("1.0000")), ("b", "daily", 1, Decimal("2.5000"), Decimal("4.0000")),
        ("b", "Weekly", 2, Decimal("0.1250"), Decimal("0.1250")), ("a", "Adhoc", 9, Decimal("9.0000"), Decimal("9.0000")),
    ], schema)
    ola = spark.createDataFrame([("DAILY", 2), ("Weekly", 7), ("Monthly", 9)], "frequency string, days int")
    month = (dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    # 5.5 / 4 is 1.375, which rounds to the even 1.38; 0.125 rounds to the even 0.12.
    assert rows(R.portfolio_rollup(summary, ola, DECEMBER)) == Counter([(*month, "Daily", 1.38, 1.0, 2), (*month, "Weekly", 0.12, 0.12, 7)])
    medians = R.pivot_median(summary, DECEMBER.frequencies)
    assert medians.columns == ["tenant", "Adhoc", "BiWeekly", "Daily", "Monthly", "Quarterly", "Weekly"]
    assert [tuple(r) for r in medians.collect()] == [
        ("a", Decimal("9.0000"), None, Decimal("1.0000"), None, None, None), ("b", None, None, Decimal("4.0000"), None, None, Decimal("0.1250")),
    ]


def test_slowest_files_and_weekly_compliance(spark):
    ends = ["12-01 23:59", "12-02 00:00", "12-08 12:00", "12-03 09:00"]
    made = [("t", hours, "Daily", f"f{i}", at(ends[i % 4])) for i, hours in enumerate([24, 48, 73, 500] + [10] * 9)]
    made += [made[3], ("t", None, "Daily", "unknown", at("12-02 00:00")), ("t", 0, "Daily", "none", at("12-02 00:00"))]
    fact = spark.createDataFrame(made, "tenant string, tat_hours long, frequency string, file_path string, load_end timestamp_ntz")
    slow = sorted((r["rank"], r.file_path, r.tat_hours) for r in M.slowest_files(fact).collect())
    assert slow == [(n + 1, f, h) for n, (f, h) in enumerate(
        [("f3", 500), ("f2", 73), ("f1", 48), ("f0", 24), ("f10", 10), ("f11", 10), ("f12", 10), ("f4", 10), ("f5", 10), ("f6", 10)])]
    ola = spark.createDataFrame([("Daily", 2)], "frequency string, days int")
    # The first of December 2024 is a Sunday; 73 hours are three whole days.
    assert rows(M.weekly_ola_compliance(fact, ola)) == Counter([("t", dt.date(2024, 11, 25), 4, 4, 100.0), ("t", dt.date(2024, 12, 2), 10, 7, 70.0)])
