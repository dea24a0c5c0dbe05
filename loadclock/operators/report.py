"""Cross-tenant rollup, pivots and the monthly report tables.

The rollup weights each tenant's (already rounded) mean and median by its
file count.  The weighted median uses Spark's exact ``percentile`` with a
frequency argument, so no row is ever repeated per file.  Pivots name their
value list up front, which fixes the schema and saves a pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadclock.functions import expressions as X
from loadclock.operators import metrics as M
from loadclock.settings import Settings

# Scale of the four-place day values, as integers.
_SCALE = 10000


def weighted_mean(summary: DataFrame) -> DataFrame:
    """Per label: tenant mean days weighted by file count, computed exactly
    on the four-place values and rounded half to even to two places."""
    scaled = (F.col("mean_days") * _SCALE).cast("long") * F.col("n_files")
    g = summary.groupBy(F.lower("frequency").alias("_k")).agg(
        F.min("frequency").alias("frequency"),
        F.sum(scaled).alias("_num"),
        F.sum("n_files").alias("_den"),
    )
    return g.select(
        "frequency",
        X.round_half_even_ratio("_num", F.col("_den") * _SCALE, 2).alias("weighted_mean_days"),
    )


def weighted_median(summary: DataFrame) -> DataFrame:
    """Per label: median of tenant median days, each counted once per file
    (even totals take the mean of the two middle values), rounded half to
    even to two places."""
    scaled = (F.col("median_days") * _SCALE).cast("long")
    g = summary.groupBy(F.lower("frequency").alias("_k")).agg(
        F.min("frequency").alias("frequency"),
        F.percentile(scaled, F.lit(0.5), F.col("n_files")).alias("_m"),
    )
    # _m is a whole number or ends in .5; twice it is exact.
    twice = (F.col("_m") * 2).cast("long")
    return g.select(
        "frequency",
        X.round_half_even_ratio(twice, F.lit(2 * _SCALE), 2).alias("weighted_median_days"),
    )


def portfolio_rollup(summary: DataFrame, ola: DataFrame, settings: Settings) -> DataFrame:
    """Per label with a target: the period, weighted mean and median days and
    the target.  Labels without a target are left out."""
    wm = weighted_mean(summary).withColumn("_k", F.lower("frequency"))
    wd = weighted_median(summary).withColumn("_k", F.lower("frequency")).drop("frequency")
    targets = M.checked_targets(ola).select(
        X.text_key("frequency").alias("_k"), F.col("days").cast("int").alias("ola_days")
    )
    joined = wm.join(wd, "_k").join(targets, "_k", "inner")
    return joined.select(
        F.lit(settings.period_start).cast("date").alias("from_date"),
        F.lit(settings.period_end).cast("date").alias("to_date"),
        "frequency",
        "weighted_mean_days",
        "weighted_median_days",
        "ola_days",
    ).orderBy("frequency")


def _pivot(summary: DataFrame, value: str, frequencies: tuple[str, ...]) -> DataFrame:
    keys = [f.lower() for f in frequencies]
    p = (
        summary.withColumn("_k", F.lower("frequency"))
        .groupBy("tenant")
        .pivot("_k", keys)
        .agg(F.first(value))
    )
    return p.select("tenant", *[F.col(k).alias(name) for k, name in zip(keys, frequencies)])


def pivot_mean(summary: DataFrame, frequencies: tuple[str, ...]) -> DataFrame:
    """One row per tenant; mean days for each frequency as its own column."""
    return _pivot(summary, "mean_days", frequencies).orderBy("tenant")


def pivot_median(summary: DataFrame, frequencies: tuple[str, ...]) -> DataFrame:
    """One row per tenant; median days for each frequency as its own column."""
    return _pivot(summary, "median_days", frequencies).orderBy("tenant")


def pivot_summary(summary: DataFrame, frequencies: tuple[str, ...]) -> DataFrame:
    """One row per tenant with ``<frequency> (Mean)`` and ``<frequency>
    (Median)`` side by side, frequencies in alphabetical order."""
    names = sorted(frequencies)
    keys = [f.lower() for f in names]
    p = (
        summary.withColumn("_k", F.lower("frequency"))
        .groupBy("tenant")
        .pivot("_k", keys)
        .agg(F.first("mean_days").alias("mean"), F.first("median_days").alias("median"))
    )
    cols = ["tenant"]
    for k, name in zip(keys, names):
        cols.append(F.col(f"{k}_mean").alias(f"{name} (Mean)"))
        cols.append(F.col(f"{k}_median").alias(f"{name} (Median)"))
    return p.select(*cols).orderBy("tenant")


REPORT_TABLES = ("AggReport", "TatDetails", "PivotedDetails", "MeanDetails", "MedianDetails", "OLA")


def report_tables(fact: DataFrame, ola: DataFrame, settings: Settings) -> dict[str, DataFrame]:
    """The six tables of the monthly report, from one (materialized) fact."""
    summary = M.frequency_summary(fact)
    details = M.ola_report(fact, ola, settings.default_ola_days)
    return {
        "AggReport": portfolio_rollup(summary, ola, settings),
        "TatDetails": details.orderBy("tenant", "frequency"),
        "PivotedDetails": pivot_summary(summary, settings.frequencies),
        "MeanDetails": pivot_mean(summary, settings.frequencies),
        "MedianDetails": pivot_median(summary, settings.frequencies),
        "OLA": ola.select("frequency", "days"),
    }
