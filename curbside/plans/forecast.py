"""Forecasts of daily request counts per service category from the daily mart.

Model, per category: y(t) = a + b*t + s(weekday) + noise, fitted on the whole
series (days without requests count as 0) with weights that halve every
``half_life`` days, so recent days count more and no day is left out.  The
trend (a, b) is weighted least squares from five per-category sums; the
weekday effect s is the mean residual per weekday; the spread is the
residual standard deviation, which gives a normal-approximation interval.
Everything is grouped aggregation over one row per (category, day), so the
fit is distributed and never gathers a series in one place.

Forecasts are clipped at zero.  ``holdout_error`` scores a forecast against
days held out of training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import calendar as cal
from curbside.session import checkpoint_root

DEFAULT_HORIZON = 28
HALF_LIFE = 90
Z_90 = 1.6449


def daily_series(mart_total: DataFrame, through=None) -> DataFrame:
    """One row per (category, date) from the category's first to the last date, zeros filled."""
    totals = mart_total.where(F.col("requested_date").isNotNull()).groupBy(
        "service_categories", "requested_date"
    ).agg(F.sum("daily_requests").cast("double").alias("y"))
    if through is not None:
        totals = totals.where(F.col("requested_date") <= F.lit(through))
    last = totals.agg(F.max("requested_date").alias("last")).first()["last"]
    spans = totals.groupBy("service_categories").agg(F.min("requested_date").alias("first"))
    days = spans.select(
        "service_categories", F.explode(F.sequence(F.col("first"), F.lit(last))).alias("requested_date")
    )
    filled = days.join(totals, ["service_categories", "requested_date"], "left").select(
        "service_categories", "requested_date", F.coalesce("y", F.lit(0.0)).alias("y")
    )
    checkpoint_root(mart_total.sparkSession)
    return filled.checkpoint()  # a row a day and category: the mart behind it is computed once


def fit(series: DataFrame, half_life: float = HALF_LIFE) -> tuple[DataFrame, DataFrame]:
    """Per category: intercept, slope, origin date, last date and residual spread; weekday effects."""
    last = series.agg(F.max("requested_date").alias("last")).first()["last"]
    t = F.datediff("requested_date", F.lit(last)).cast("double")
    dated = series.withColumn("t", t).withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life))
    sums = dated.groupBy("service_categories").agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * F.col("t")).alias("st"),
        F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(F.col("w") * F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("w") * F.col("t") * F.col("y")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    trend = sums.select(
        "service_categories", slope.alias("b"), "n", "st", "sy"
    ).select("service_categories", "b", ((F.col("sy") - F.col("b") * F.col("st")) / F.col("n")).alias("a"))
    resid = dated.join(F.broadcast(trend), "service_categories").withColumn(
        "r", F.col("y") - (F.col("a") + F.col("b") * F.col("t"))
    ).withColumn("dow", cal.weekday_index(cal.day_name(F.col("requested_date"))))
    weekday = resid.groupBy("service_categories", "dow").agg((F.sum(F.col("w") * F.col("r")) / F.sum("w")).alias("s"))
    spread = resid.join(F.broadcast(weekday), ["service_categories", "dow"]).groupBy("service_categories").agg(
        F.sqrt(F.sum(F.col("w") * F.pow(F.col("r") - F.col("s"), 2)) / F.sum("w")).alias("sigma")
    )
    model = trend.join(spread, "service_categories").withColumn("trained_through", F.lit(last))
    return model, weekday


def forecast(mart_total: DataFrame, horizon: int = DEFAULT_HORIZON, half_life: float = HALF_LIFE,
             through=None) -> DataFrame:
    """Daily forecasts for the ``horizon`` days after the last mart date (or ``through``)."""
    series = daily_series(mart_total, through)
    model, weekday = fit(series, half_life)
    future = model.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    ).withColumn("forecast_date", F.date_add(F.col("trained_through"), F.col("h")))
    future = future.withColumn("day_of_week", cal.day_name(F.col("forecast_date"))).withColumn(
        "dow", cal.weekday_index(F.col("day_of_week"))
    )
    joined = future.join(F.broadcast(weekday), ["service_categories", "dow"], "left")
    point = F.col("a") + F.col("b") * F.col("h").cast("double") + F.coalesce(F.col("s"), F.lit(0.0))
    return joined.select(
        "service_categories",
        "forecast_date",
        "day_of_week",
        F.greatest(point, F.lit(0.0)).alias("forecast_requests"),
        F.greatest(point - F.lit(Z_90) * F.col("sigma"), F.lit(0.0)).alias("lower_90"),
        F.greatest(point + F.lit(Z_90) * F.col("sigma"), F.lit(0.0)).alias("upper_90"),
        "trained_through",
    )


def holdout_error(mart_total: DataFrame, holdout_days: int = DEFAULT_HORIZON, half_life: float = HALF_LIFE) -> DataFrame:
    """Per category, mean absolute errors on the last days of the forecast and of the mean training count.

    The model is fitted on earlier days alone; without any, both errors are NULL.
    """
    series = daily_series(mart_total)
    span = series.agg(F.min("requested_date").alias("first"), F.max("requested_date").alias("last")).first()
    if span["last"] is None:
        span = {"first": dt.date.max, "last": dt.date(1970, 1, 1)}
    cutoff = span["last"] - dt.timedelta(days=holdout_days)
    held = F.col("requested_date") > F.lit(cutoff)
    names = series.select("service_categories").distinct()
    dates = names.select("service_categories", F.explode(F.sequence(F.lit(1), F.lit(holdout_days))).alias("h")).select(
        "service_categories", F.date_add(F.lit(cutoff), F.col("h")).alias("requested_date")
    )
    actual = dates.join(series, ["service_categories", "requested_date"], "left").withColumn("y", F.coalesce("y", F.lit(0.0)))
    known = span["first"] <= cutoff
    n_days = (cutoff - span["first"]).days + 1 if known else None
    flat = series.groupBy("service_categories").agg((F.sum(F.when(~held, F.col("y")).otherwise(0.0)) / F.lit(n_days)).alias("flat"))
    keys = ["service_categories", "requested_date"]
    if known:
        predicted = forecast(mart_total, holdout_days, half_life, through=cutoff).withColumnRenamed("forecast_date", "requested_date")
        actual = actual.join(predicted.select(*keys, "forecast_requests"), keys, "left")
        guess = F.coalesce("forecast_requests", F.lit(0.0))  # a category without training days
    else:
        guess = F.lit(None).cast("double")
    return actual.join(flat, "service_categories").groupBy("service_categories").agg(
        F.lit(cutoff + dt.timedelta(days=1)).alias("holdout_start"),
        F.avg("y").alias("mean_requests"),
        F.avg(F.abs(F.col("y") - guess)).alias("forecast_mae"),
        F.avg(F.abs(F.col("y") - F.col("flat"))).alias("baseline_mae"),
    )
