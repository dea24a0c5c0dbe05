"""Looking ahead: a trend forecast of mean turnaround and a model that
scores this month's files for the risk of missing their target.

Both learn only from earlier months' facts built by the back-fill, so the
month being scored never leaks into its own training data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadclock.operators import metrics as M
from loadclock.plans import monthly
from loadclock.settings import Settings, add_months
from loadclock.sources.staging import materialize
from loadclock.sources.tables import Tables


def month_index(period: F.Column) -> F.Column:
    return (F.year(period) * 12 + F.month(period) - 1).cast("double")


def forecast_mean(trend: DataFrame, month: dt.date) -> DataFrame:
    """Per tenant and frequency: least-squares line through monthly mean days,
    evaluated at ``month``.  One month of history forecasts its own value."""
    x, y = month_index(F.col("period")), F.col("mean_days").cast("double")
    g = trend.groupBy("tenant", F.lower("frequency").alias("_k")).agg(
        F.min("frequency").alias("frequency"),
        F.count(F.lit(1)).alias("months_used"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
    )
    n = F.col("months_used").cast("double")
    var = F.col("sxx") - F.col("sx") * F.col("sx") / n
    slope = F.when(var > 0, (F.col("sxy") - F.col("sx") * F.col("sy") / n) / var).otherwise(F.lit(0.0))
    intercept = F.col("sy") / n - slope * F.col("sx") / n
    nxt = F.lit(month)
    return g.select(
        "tenant", "frequency", "months_used",
        nxt.alias("forecast_period"),
        F.round(intercept + slope * month_index(nxt), 4).alias("forecast_mean_days"),
    )


def load_delay_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Mean days per tenant and frequency of the month after the reported one,
    from that month and the two before it."""
    month = add_months(Settings.from_session(spark).period_start, 1)
    return forecast_mean(monthly.monthly_trend(spark, root), month)


def risk_features(fact: DataFrame, ola: DataFrame, default_days: int) -> DataFrame:
    """Measurable rows with what is known when a file lands, and whether it
    missed its target."""
    rows = M.with_label(M.attach_ola(M.measurable(fact), ola, default_days))
    arrived = F.coalesce("origin_created_at", "raw_created_at", "split_created_at", "ftp_landed_at")
    return rows.select(
        "tenant", "file_path", F.col("_label").alias("frequency"), "ola_days",
        F.coalesce(F.weekday(arrived), F.lit(-1)).cast("double").alias("arrival_weekday"),
        F.coalesce(F.hour(arrived), F.lit(-1)).cast("double").alias("arrival_hour"),
        F.col("ola_days").cast("double").alias("target_days"),
        (~F.col("met")).cast("double").alias("label"),
        *[c for c in ["period"] if c in fact.columns],
    )


def risk_pipeline() -> Pipeline:
    index = StringIndexer(inputCols=["tenant", "frequency"], outputCols=["tenant_ix", "frequency_ix"],
                          handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["tenant_ix", "frequency_ix"], outputCols=["tenant_v", "frequency_v"],
                           handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["tenant_v", "frequency_v", "arrival_weekday", "arrival_hour", "target_days"],
        outputCol="features",
    )
    model = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label")
    return Pipeline(stages=[index, onehot, assemble, model])


def score_month(tables: Tables, settings: Settings, history_months: int = 2) -> DataFrame:
    """Train on the ``history_months`` before the reported month and score
    the reported month's files with their probability of a miss."""
    first = add_months(settings.period_start, -history_months)
    last = add_months(settings.period_start, -1)
    history = materialize(monthly.backfill(tables, settings, first, last), "risk-history")
    ola = tables["ola"]
    train = risk_features(history, ola, settings.default_ola_days)
    model = risk_pipeline().fit(train)
    current = risk_features(monthly.fact_for(tables, settings), ola, settings.default_ola_days)
    scored = model.transform(current)
    return scored.select(
        "tenant", "file_path", "frequency", "ola_days",
        F.round(vector_to_array("probability")[1], 4).alias("miss_probability"),
        F.col("label").cast("boolean").alias("missed"),
    )


def breach_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Scores the reported month's files, trained on the two months before."""
    return score_month(Tables(spark, root), Settings.from_session(spark))

