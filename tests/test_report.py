"""Rollup arithmetic, pivots and medians against brute force."""

import statistics
from decimal import ROUND_HALF_EVEN, Decimal


from loadclock.operators import metrics as M
from loadclock.operators import report as R
from loadclock.settings import Settings, DEFAULT_AS_OF

SUMMARY = "tenant string, frequency string, n_files long, mean_days decimal(18,4), median_days decimal(18,4)"


def summary(spark, values, weights):
    rows = [(f"t{i}", "Daily", w, Decimal(str(v)), Decimal(str(v))) for i, (v, w) in enumerate(zip(values, weights))]
    return spark.createDataFrame(rows, SUMMARY)


def test_weighted_cases(spark):
    s = summary(spark, [1, 2, 10], [1, 1, 8])
    assert R.weighted_mean(s).first()["weighted_mean_days"] == 8.3
    assert R.weighted_median(s).first()["weighted_median_days"] == 10.0
    s = summary(spark, [1, 2, 10], [1, 1, 2])
    assert R.weighted_median(s).first()["weighted_median_days"] == 6.0


def test_weighted_median_is_median_of_expanded_rows(spark):
    import random

    rnd = random.Random(7)
    values = [round(rnd.uniform(-1, 9), 4) for _ in range(25)]
    weights = [rnd.randint(1, 30) for _ in range(25)]
    expanded = [Decimal(str(v)) for v, w in zip(values, weights) for _ in range(w)]
    want = float(Decimal(statistics.median(expanded)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
    got = R.weighted_median(summary(spark, values, weights)).first()["weighted_median_days"]
    assert got == want
    num = sum(Decimal(str(v)) * w for v, w in zip(values, weights))
    want_mean = float((num / sum(weights)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
    assert R.weighted_mean(summary(spark, values, weights)).first()["weighted_mean_days"] == want_mean


FACT = "tenant string, tat_hours long, frequency string, file_path string, map_name string, load_end timestamp_ntz"


def test_labels_and_stats(spark):
    rows = [("t", 24, None, "a", "m", None), ("t", 48, "", "b", "m", None), ("t", 96, "Adhoc", "c", "m", None),
            ("t", 0, "Daily", "d", "m", None), ("t", None, "Daily", "e", "m", None),
            ("t", -2, "Weekly", "f", "m", None), ("t", -1, "weekly ", "g", "m", None)]
    fact = spark.createDataFrame(rows, FACT)
    got = {r.frequency: (r.n_files, float(r.mean_days), float(r.median_days)) for r in M.frequency_summary(fact).collect()}
    assert got == {"Adhoc": (3, 2.3333, 2.0), "Weekly": (2, -0.0417, -0.0417)}


def test_exact_quantiles_against_sorting(spark):
    import random

    rnd = random.Random(3)
    hours = [rnd.randint(-20, 400) for _ in range(537)]
    fact = spark.createDataFrame([("t", h, "Daily", str(i), "m", None) for i, h in enumerate(hours)], FACT)
    got = M.turnaround_percentiles(fact).first()
    s = sorted(hours)
    n = len(s)
    assert got.p90_hours == s[-(-90 * n // 100) - 1]
    assert got.p95_hours == s[-(-95 * n // 100) - 1]


def test_pivot_columns(spark):
    s = spark.createDataFrame(
        [("a", "Daily", 1, Decimal("1.5"), Decimal("1.0")), ("a", "weekly", 1, Decimal("2"), Decimal("2")),
         ("b", "Other", 1, Decimal("3"), Decimal("3"))], SUMMARY)
    freqs = Settings(as_of=DEFAULT_AS_OF).frequencies
    p = {r.tenant: r.asDict() for r in R.pivot_mean(s, freqs).collect()}
    assert float(p["a"]["Daily"]) == 1.5 and float(p["a"]["Weekly"]) == 2.0 and p["b"]["Daily"] is None
    cols = R.pivot_summary(s, freqs).columns
    assert cols[:3] == ["tenant", "Adhoc (Mean)", "Adhoc (Median)"]


def test_duplicate_targets_rejected(spark):
    import pytest

    ola = spark.createDataFrame([("Daily", 1), ("daily ", 2)], "frequency string, days int")
    with pytest.raises(M.DuplicateTargetError):
        M.checked_targets(ola)


def test_histogram_floor_and_cap(spark):
    fact = spark.createDataFrame([("t", h, "Daily", str(h), "m", None) for h in (-1, 23, 24, 800)], FACT)
    got = sorted((r.day_bucket, r.n_files) for r in M.turnaround_histogram(fact).collect())
    assert got == [(-1, 1), (0, 1), (1, 1), (30, 1)]


def test_no_window_over_whole_groups_in_drilldown(spark):
    fact = spark.createDataFrame([("t", 50, "Daily", "a", "m", None), ("t", 10, "Daily", "b", "m", None)], FACT)
    ola = spark.createDataFrame([("Daily", 1)], "frequency string, days int")
    rows = M.turnaround_drilldown(fact, ola).collect()
    assert {(r.n, r.median_first, r.median_second, r.group_met) for r in rows} == {(2, 1, 2, 1)}
    plan = M.turnaround_drilldown(fact, ola)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan

