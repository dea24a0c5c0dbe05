"""What jobs write reads back as it should; all rows are made up."""

import datetime as dt
import os
from collections import Counter

from loadclock.operators import metrics as M
from loadclock.plans import monthly, queries
from loadclock.settings import Settings
from loadclock.sources import sinks
from made_logs import tables

AT = dt.datetime(2024, 12, 5, 8)


def test_targets_keep_tenant_names(spark, tmp_folder):
    names = ["Café Zoë", "a/b=c %25", "001", "Ж"]
    made = tables(
        spark, tenants=[{"tenant": n, "active": True} for n in names] + [{"tenant": "gone", "active": False}],
        ola=[{"frequency": "Daily", "days": 2}],
    )
    found = monthly.publish_targets(made, os.path.join(tmp_folder, "targets"))
    assert Counter(map(tuple, found.collect())) == Counter((n, "Daily", 2) for n in names)


def test_rejected_rows_are_set_aside_and_the_rest_passes_on(spark, tmp_folder):
    loads = [
        {"tenant": "t", "load_id": 1, "file_name": "a", "load_start": AT, "load_end": AT},
        {"tenant": "t", "load_id": 2, "file_name": "a", "load_start": AT, "load_end": AT - dt.timedelta(hours=1)},
        {"tenant": "t", "load_id": 3, "load_start": AT, "load_end": AT},
        {"tenant": "t", "load_id": 4, "source_name": "b", "load_start": AT},
    ]
    made = tables(
        spark, load_log=loads,
        inventory=[{"auto_id": n, "stage": s} for n, s in enumerate(["raw", "Split", "TMP", None])],
        step_log=[{"tenant": "t", "function_name": f} for f in ("Copy-File", None, None)],
        job_log=[{"tenant": "t", "function_name": "Load-Table"}] * 2,
    )
    rejected, usable = queries.quarantine(made, os.path.join(tmp_folder, "checked"))
    assert Counter(map(tuple, rejected.collect())) == Counter([
        ("load_log", "end_before_start", 2), ("load_log", "no_path", 3), ("inventory", "bad_stage", 2), ("inventory", "bad_stage", 3),
        ("step_log", "no_function", None), ("step_log", "no_function", None),
    ])
    assert sorted(r.load_id for r in usable["load_log"].collect()) == [1, 4]
    assert [usable[n].count() for n in ("inventory", "step_log", "job_log")] == [2, 1, 2]
    assert usable["load_log"].schema == made["load_log"].schema


def test_report_files_are_named_by_period_and_replaced(spark, tmp_folder):
    settings = Settings(as_of=dt.date(2025, 1, 1))
    for days in (1, 2):
        table = spark.createDataFrame([("Daily", days)], "frequency string, days int")
        paths = sinks.write_report({"Targets": table}, tmp_folder, settings, "csv")
    assert paths == {"Targets": f"{tmp_folder}/Tat_2024-12-01_2024-12-31/Targets_Tat_2024-12-01_2024-12-31.csv"}
    with open(paths["Targets"]) as file:
        assert file.read() == "frequency,days\nDaily,2\n"
    assert [n for n in os.listdir(os.path.dirname(paths["Targets"])) if not n.startswith(".")] == [os.path.basename(paths["Targets"])]


def test_drilldown_shows_one_spelling_per_group(spark):
    rows = [("t", h, f, f"f{h}", "m") for h, f in ((30, "daily"), (50, "Daily"), (200, "Daily "), (0, "Daily"))]
    fact = spark.createDataFrame(rows, "tenant string, tat_hours long, frequency string, file_path string, map_name string")
    ola = spark.createDataFrame([("Daily", 2)], "frequency string, days int")
    found = M.turnaround_drilldown(fact, ola).collect()
    assert sorted((r.frequency, r.tat_hours, r.met, r.n, r.median_first, r.median_second, r.group_met) for r in found) == [
        ("Daily", 30, True, 3, 2, 0, 2), ("Daily", 50, True, 3, 2, 0, 2), ("Daily", 200, False, 3, 2, 0, 2)
    ]
