"""Forecast the daily number of new articles per feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    explode,
    explode_outer,
    expm1,
    lit,
    log1p,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from feedloom.functions.dates import utc_day
from feedloom.operators.entries import filter_non_null_ids
from feedloom.sources.dataset import Dataset
from feedloom.workspace import materialize

# Pseudocount added to the observed and expected totals to smooth each weekday factor towards 1.
_PRIOR_ARTICLES = 10
# Sums of decimals, unlike those of doubles, do not depend on the order in which tasks finish.
_DECIMAL_TYPE = "decimal(28, 6)"


def daily_arrivals(entries: DataFrame) -> DataFrame:
    """Return ``n_new``, the number of ids first seen in each ``feed`` on each ``day``."""
    return (
        filter_non_null_ids(entries)
        .groupBy("feed", "id")
        .agg(utc_day(F.min("polled_at")).alias("day"))
        .groupBy("feed", "day")
        .agg(count("*").alias("n_new"))
    )


def forecast_arrivals(entries: DataFrame, first_day: date, n_days: int) -> DataFrame:
    """Return ``n_forecast`` and the ``n_actual`` observed so far, per feed and ``forecast_day``.

    The forecast is the feed's daily mean times a weekday factor shared by all feeds, using only
    polls before ``first_day``. A feed's first day is excluded from its mean because the initial
    poll includes its whole backlog. Feeds with no other history fall back to a cross-feed average.
    """
    arrivals = materialize(daily_arrivals(entries))
    first_polls = entries.groupBy("feed").agg(
        utc_day(F.min("polled_at")).alias("since")
    )
    feeds = first_polls.filter(col("since") < first_day)
    history = materialize(
        _observed_days(feeds, arrivals, last_day=first_day - timedelta(days=1))
    )

    means = history.select("feed", "mean").distinct()
    fallback_mean = means.agg(expm1(avg(log1p("mean").cast(_DECIMAL_TYPE)))).scalar()
    level = coalesce("mean", fallback_mean, lit(0.0)).alias("level")
    horizon = lit([first_day + timedelta(days=offset) for offset in range(n_days)])
    weekday_factors = broadcast(_weekday_factors(history))
    return (
        means.select("feed", level, explode(horizon).alias("day"))
        .join(weekday_factors, weekday("day") == col("weekday"), "left")
        .join(arrivals, ["feed", "day"], "left")
        .select(
            "feed",
            col("day").alias("forecast_day"),
            zeroifnull("n_new").alias("n_actual"),
            (col("level") * coalesce("factor", lit(1.0))).alias("n_forecast"),
        )
    )


def _observed_days(feeds: DataFrame, arrivals: DataFrame, last_day: date) -> DataFrame:
    """Return each feed's zero-filled daily ``n_new`` and its ``mean``, excluding the first day.

    A feed with no days after its first gets one row of nulls.
    """
    days = when(col("since") < last_day, sequence(date_add("since", 1), lit(last_day)))
    return (
        feeds.select("feed", explode_outer(days).alias("day"))
        .join(arrivals, ["feed", "day"], "left")
        .withColumn("n_new", when(col("day").isNotNull(), zeroifnull("n_new")))
        .withColumn("mean", avg("n_new").over(Window.partitionBy("feed")))
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Return each weekday's smoothed ratio of observed volume to that expected from feed means."""
    observed = F.sum("n_new")
    expected = F.sum(col("mean").cast(_DECIMAL_TYPE)).cast("double")
    factor = (observed + _PRIOR_ARTICLES) / (expected + _PRIOR_ARTICLES)
    return history.groupBy(weekday("day").alias("weekday")).agg(factor.alias("factor"))


def feed_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 1),
    n_days: int = 3,
) -> DataFrame:
    """Forecast new articles per feed for ``n_days`` from ``first_day``, using earlier polls."""
    return forecast_arrivals(
        Dataset(spark, data_dir)["feed_entries"], first_day, n_days
    )
