"""Turnaround statistics per tenant and frequency.

Means are integer means truncated toward zero and medians are exact; both are
reported in days rounded half up to four places.  Every statistic is one
``groupBy`` with partial aggregation, so a hot tenant or frequency is combined
map-side before its shuffle.  Row-level views that need group totals join the
(small) per-group aggregate back instead of using unbounded windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadclock.functions import expressions as X


class DuplicateTargetError(ValueError):
    """Raised when a frequency has more than one agreed turnaround."""


def measurable(fact: DataFrame) -> DataFrame:
    """Fact rows with a known, non-zero turnaround; negatives stay."""
    return fact.where(F.col("tat_hours").isNotNull() & (F.col("tat_hours") != 0))


def with_label(df: DataFrame) -> DataFrame:
    """Add the report label and its case-folded grouping key."""
    label = X.frequency_label("frequency")
    return df.withColumn("_label", label).withColumn("_label_key", F.lower(label))


def median_hours(h: Column | str = "tat_hours") -> Column:
    """Exact median; for an even count the mean of the two middle values,
    truncated toward zero."""
    return F.percentile(X.col(h), F.lit(0.5)).cast("long")


def _stats(df: DataFrame, keys: list[Column | str], display: list[Column] | None = None) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("n_files"),
        X.int_div(F.sum("tat_hours"), F.count("tat_hours")).alias("mean_hours"),
        median_hours().alias("median_hours"),
    ]
    return df.groupBy(*keys).agg(*(display or []), *aggs)


def frequency_summary(fact: DataFrame) -> DataFrame:
    """Per tenant and frequency label: files, mean and median days."""
    rows = with_label(measurable(fact))
    g = _stats(rows, ["tenant", "_label_key"], [F.min("_label").alias("frequency")])
    return g.select(
        "tenant",
        "frequency",
        "n_files",
        X.hours_to_days("mean_hours").alias("mean_days"),
        X.hours_to_days("median_hours").alias("median_days"),
    )


def mean_turnaround(fact: DataFrame) -> DataFrame:
    """Per tenant and label: files, mean hours (truncated) and mean days."""
    rows = with_label(measurable(fact))
    g = rows.groupBy("tenant", "_label_key").agg(
        F.min("_label").alias("frequency"),
        F.count(F.lit(1)).alias("n_files"),
        X.int_div(F.sum("tat_hours"), F.count("tat_hours")).alias("mean_hours"),
    )
    return g.select(
        "tenant", "frequency", "n_files", "mean_hours",
        X.hours_to_days("mean_hours").alias("mean_days"),
    )


def median_turnaround(fact: DataFrame) -> DataFrame:
    """Per tenant and label: exact median hours and days."""
    rows = with_label(measurable(fact))
    g = rows.groupBy("tenant", "_label_key").agg(
        F.min("_label").alias("frequency"), median_hours().alias("median_hours")
    )
    return g.select(
        "tenant", "frequency", "median_hours", X.hours_to_days("median_hours").alias("median_days")
    )


def raw_frequency_summary(fact: DataFrame) -> DataFrame:
    """Mean and median days per tenant and stored frequency; NULL and empty
    frequencies stay separate groups and are not relabelled."""
    rows = measurable(fact).withColumn("_key", X.text_key("frequency"))
    g = _stats(rows, ["tenant", "_key"], [F.min("frequency").alias("frequency")])
    return g.orderBy(
        "tenant", X.frequency_rank("_key"), F.col("frequency").asc_nulls_last()
    ).select(
        "tenant",
        "frequency",
        X.hours_to_days("mean_hours").alias("mean_days"),
        X.hours_to_days("median_hours").alias("median_days"),
    )


def checked_targets(ola: DataFrame) -> DataFrame:
    """The agreed targets, after checking that no frequency has two.

    The check is one small aggregation over the target table.
    """
    dupes = (
        ola.groupBy(X.text_key("frequency").alias("k"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("frequency").alias("frequency"))
        .where(F.col("n") > 1)
        .limit(5)
        .collect()
    )
    if dupes:
        raise DuplicateTargetError(
            "duplicate turnaround targets for: " + ", ".join(repr(r["frequency"]) for r in dupes)
        )
    return ola


def attach_ola(measurable_fact: DataFrame, ola: DataFrame, default_days: int = 5) -> DataFrame:
    """Each row with its target (by its unlabelled frequency, else the
    default) and whether it was met: whole days taken within the target."""
    targets = checked_targets(ola).select(
        X.text_key("frequency").alias("_ola_key"), F.col("days").alias("_ola_days")
    )
    joined = measurable_fact.withColumn("_ola_key", X.text_key("frequency")).join(
        targets, "_ola_key", "left"
    )
    days = F.coalesce(F.col("_ola_days"), F.lit(default_days)).cast("int")
    return (
        joined.withColumn("ola_days", days)
        .drop("_ola_key", "_ola_days")
        .withColumn("met", X.int_div("tat_hours", F.lit(24)) <= F.col("ola_days"))
    )


def ola_report(fact: DataFrame, ola: DataFrame, default_days: int = 5) -> DataFrame:
    """Per tenant and label: files, mean and median days, and the share of
    files that met and missed their target."""
    rows = with_label(attach_ola(measurable(fact), ola, default_days))
    g = _stats(
        rows,
        ["tenant", "_label_key"],
        [F.min("_label").alias("frequency"), F.count_if("met").alias("_met")],
    )
    return g.select(
        "tenant",
        "frequency",
        "n_files",
        X.hours_to_days("mean_hours").alias("mean_days"),
        X.hours_to_days("median_hours").alias("median_days"),
        X.percent("_met", "n_files").alias("met_pct"),
        X.percent(F.col("n_files") - F.col("_met"), "n_files").alias("missed_pct"),
    )


def ola_compliance(fact: DataFrame, ola: DataFrame, default_days: int = 5) -> DataFrame:
    """Per tenant and label: met and missed counts and percentages."""
    rows = with_label(attach_ola(measurable(fact), ola, default_days))
    g = rows.groupBy("tenant", "_label_key").agg(
        F.min("_label").alias("frequency"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if("met").alias("met_count"),
    )
    return g.select(
        "tenant",
        "frequency",
        "met_count",
        (F.col("_n") - F.col("met_count")).alias("missed_count"),
        X.percent("met_count", "_n").alias("met_pct"),
        X.percent(F.col("_n") - F.col("met_count"), "_n").alias("missed_pct"),
    )


def ola_breach_details(fact: DataFrame, ola: DataFrame, default_days: int = 5) -> DataFrame:
    """Measurable rows that missed their target, with the days over it."""
    rows = attach_ola(measurable(fact), ola, default_days).where(~F.col("met"))
    return rows.select(
        "tenant", "frequency", "file_path", "map_name", "tat_hours", "ola_days",
        (X.int_div("tat_hours", F.lit(24)) - F.col("ola_days")).alias("days_over"),
        "load_end",
    )


def turnaround_drilldown(fact: DataFrame, ola: DataFrame, default_days: int = 5) -> DataFrame:
    """Row-level view: each measurable row with its group's size, median
    positions and met count.  Group totals come from an aggregation joined
    back on (tenant, label), not from a window over the whole group."""
    rows = with_label(attach_ola(measurable(fact), ola, default_days))
    groups = rows.groupBy("tenant", "_label_key").agg(
        F.min("_label").alias("frequency"), F.count(F.lit(1)).alias("n"), F.count_if("met").alias("group_met")
    )
    n = F.col("n")
    odd = F.pmod(n, F.lit(2)) == 1
    groups = groups.select(
        "tenant", "_label_key", "frequency", "n", "group_met",
        F.when(odd, X.int_div(n + 1, F.lit(2))).otherwise(X.int_div(n, F.lit(2))).alias("median_first"),
        F.when(odd, F.lit(0).cast("long")).otherwise(X.int_div(n, F.lit(2)) + 1).alias("median_second"),
    )
    joined = rows.drop("frequency").join(groups, ["tenant", "_label_key"], "inner")
    return joined.select(
        "tenant", "frequency", "file_path", "tat_hours", "met",
        "n", "median_first", "median_second", "group_met",
    )


def _value_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per distinct hour value of each group: the compact form every
    exact rank statistic is computed from."""
    return rows.groupBy(*keys, "tat_hours").agg(F.count(F.lit(1)).alias("_c"))


def exact_quantiles(rows: DataFrame, keys: list[str], fractions: dict[str, int]) -> DataFrame:
    """Per group, for each ``name: percent``, the smallest hour value v such
    that at least ``percent``% of the group's rows are <= v.

    Works on the distinct values of each group (a few thousand at most for
    whole hours), so the running sum never holds a whole group of rows.
    """
    counts = _value_counts(rows, keys)
    w = Window.partitionBy(*keys).orderBy("tat_hours").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*keys)
    ranked = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(total))
    aggs = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * pct, F.col("tat_hours"))).alias(name)
        for name, pct in fractions.items()
    ]
    return ranked.groupBy(*keys).agg(*aggs)


def turnaround_percentiles(fact: DataFrame) -> DataFrame:
    """Per tenant and label: exact 90th and 95th percentile hours."""
    rows = with_label(measurable(fact))
    q = exact_quantiles(rows, ["tenant", "_label_key"], {"p90_hours": 90, "p95_hours": 95})
    names = rows.groupBy("tenant", "_label_key").agg(F.min("_label").alias("frequency"))
    return q.join(names, ["tenant", "_label_key"]).select("tenant", "frequency", "p90_hours", "p95_hours")


def turnaround_histogram(fact: DataFrame, cap: int = 30) -> DataFrame:
    """Files per whole-day bucket (floor of hours / 24, capped at ``cap``)."""
    rows = with_label(measurable(fact))
    h = F.col("tat_hours")
    floor_days = X.int_div(h - F.pmod(h, F.lit(24)), F.lit(24))
    bucket = F.least(floor_days, F.lit(cap)).cast("int")
    g = rows.groupBy("tenant", "_label_key", bucket.alias("day_bucket")).agg(
        F.min("_label").alias("_freq"), F.count(F.lit(1)).alias("n_files")
    )
    names = rows.groupBy("tenant", "_label_key").agg(F.min("_label").alias("frequency"))
    return g.join(names, ["tenant", "_label_key"]).select("tenant", "frequency", "day_bucket", "n_files")


def slowest_files(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per tenant, the ``k`` slowest distinct (file, hours, frequency) rows.

    The rank filter lets Spark keep only each partition's top ``k`` per
    tenant before the shuffle, so a hot tenant sends ``k`` rows per task.
    """
    rows = measurable(fact).select("tenant", "file_path", "tat_hours", "frequency").distinct()
    w = Window.partitionBy("tenant").orderBy(
        F.col("tat_hours").desc(), F.col("file_path").asc(), F.col("frequency").asc_nulls_last()
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("tenant", F.col("rank").cast("int").alias("rank"), "file_path", "tat_hours", "frequency")
    )


def weekly_ola_compliance(fact: DataFrame, ola: DataFrame, default_days: int = 5) -> DataFrame:
    """Per tenant and week of load end (weeks start on Monday): files, met
    files and the met percentage."""
    rows = attach_ola(measurable(fact), ola, default_days)
    g = rows.groupBy("tenant", X.week_start("load_end").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if("met").alias("met_files")
    )
    return g.select(
        "tenant", "week_start", "n_files", "met_files", X.percent("met_files", "n_files").alias("met_pct")
    )


def map_turnaround(fact: DataFrame) -> DataFrame:
    """Per tenant and load map (case-insensitive): files and mean days."""
    rows = measurable(fact)
    g = rows.groupBy("tenant", X.text_key("map_name").alias("_mkey")).agg(
        F.min("map_name").alias("map_name"),
        F.count(F.lit(1)).alias("n_files"),
        X.int_div(F.sum("tat_hours"), F.count("tat_hours")).alias("_mean"),
    )
    return g.select("tenant", "map_name", "n_files", X.hours_to_days("_mean").alias("mean_days"))


def dataset_turnaround(rows_with_dataset: DataFrame) -> DataFrame:
    """Per tenant and supplying dataset: files, mean and median days."""
    rows = measurable(rows_with_dataset).where(F.col("dataset_id").isNotNull())
    g = _stats(rows, ["tenant", "dataset_id"])
    return g.select(
        "tenant", "dataset_id", "n_files",
        X.hours_to_days("mean_hours").alias("mean_days"),
        X.hours_to_days("median_hours").alias("median_days"),
    )


def approx_median(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per tenant and label: exact file count and an approximate median
    hour value (a sketch with rank error well under 1% of the count)."""
    rows = with_label(measurable(fact))
    g = rows.groupBy("tenant", "_label_key").agg(
        F.min("_label").alias("frequency"),
        F.count(F.lit(1)).alias("n_files"),
        F.percentile_approx("tat_hours", 0.5, accuracy).alias("approx_median_hours"),
    )
    return g.select("tenant", "frequency", "n_files", F.col("approx_median_hours").cast("long"))


def approx_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per label across tenants: approximate 50th, 90th and 99th percentile
    hours, each a value present in the group."""
    rows = with_label(measurable(fact))
    g = rows.groupBy("_label_key").agg(
        F.min("_label").alias("frequency"),
        F.percentile_approx("tat_hours", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "frequency",
        F.col("_q")[0].cast("long").alias("q50_hours"),
        F.col("_q")[1].cast("long").alias("q90_hours"),
        F.col("_q")[2].cast("long").alias("q99_hours"),
    )


def turnaround_anomalies(fact: DataFrame, min_rows: int = 20, threshold: int = 10) -> DataFrame:
    """Measurable rows far above their map's usual turnaround: more than
    ``threshold`` median absolute deviations over the map's median, for maps
    with at least ``min_rows`` rows."""
    rows = measurable(fact).withColumn("_mkey", X.text_key("map_name"))
    keys = ["tenant", "_mkey"]
    med = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile("tat_hours", F.lit(0.5)).alias("med_hours")
    ).where(F.col("_n") >= min_rows)
    dev = rows.join(med, keys, "inner").withColumn(
        "_dev", F.abs(F.col("tat_hours") - F.col("med_hours"))
    )
    mad = dev.groupBy(*keys).agg(F.percentile("_dev", F.lit(0.5)).alias("mad_hours"))
    flagged = dev.join(mad, keys, "inner").where(
        (F.col("mad_hours") > 0)
        & ((F.col("tat_hours") - F.col("med_hours")) > F.col("mad_hours") * threshold)
    )
    return flagged.select(
        "tenant", "map_name", "file_path", "tat_hours",
        F.col("med_hours").cast("double"), F.col("mad_hours").cast("double"),
    )
