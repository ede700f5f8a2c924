"""Prediction-interval anomaly detection for many time series at once.

Each series gets a least-squares trend over time plus a mean residual per (weekday,
hour) slot, fitted on the training period with grouped aggregates (``regr_slope``,
``regr_intercept``, ``avg``). The interval is the prediction plus the 2.5% and 97.5%
quantiles of the series' training residuals (``percentile_approx``), so it holds 95%
of training points whatever the shape of the residuals; counts are skewed, and a
symmetric normal band would flag too many busy hours. Values are counts, so the
bounds are widened to whole numbers (floor and ceiling); a test point is anomalous
when it falls outside its interval.
The hourly spine (hours without events count 0) is generated per series with
``sequence`` over the calendar range, so its size grows with series x hours, not with
the raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

def hourly_counts(events: DataFrame, series: str, ts: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Events per series and hour in [start, end), with every hour of the range present (0 if none)."""
    in_range = events.filter((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))
    counts = (in_range.groupBy(series, F.date_trunc("hour", ts).cast("timestamp_ntz").alias("hour"))
              .agg(F.count(F.lit(1)).alias("value")))
    hours = F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(end - dt.timedelta(hours=1)).cast("timestamp_ntz"),
                       F.expr("INTERVAL 1 HOUR"))
    spine = in_range.select(series).distinct().select(series, F.explode(hours).alias("hour"))
    return (spine.join(counts, [series, "hour"], "left")
            .select(series, "hour", F.coalesce("value", F.lit(0)).cast("bigint").alias("value")))


def detect(values: DataFrame, series: str, train_end: dt.datetime, coverage: float = 0.95) -> DataFrame:
    """Interval and anomaly flag for every point at or after ``train_end``."""
    tail = (1 - coverage) / 2
    t = (F.unix_seconds(F.col("hour").cast("timestamp")) / 3600.0).alias("_t")
    slot = (F.dayofweek("hour") * 24 + F.hour("hour")).alias("_slot")
    points = values.select("*", t, slot)
    train = points.filter(F.col("hour") < F.lit(train_end))
    line = train.groupBy(series).agg(F.regr_slope("value", "_t").alias("_b"), F.regr_intercept("value", "_t").alias("_a"))
    trend = F.coalesce("_a", F.lit(0.0)) + F.coalesce("_b", F.lit(0.0)) * F.col("_t")
    with_res = train.join(line, series).withColumn("_res", F.col("value") - trend)
    effects = with_res.groupBy(series, "_slot").agg(F.avg("_res").alias("_eff"))
    spread = (with_res.join(effects, [series, "_slot"])
              .groupBy(series).agg(F.percentile_approx(F.col("_res") - F.col("_eff"), [tail, 1 - tail], 10_000)
                                   .alias("_q")))
    test = points.filter(F.col("hour") >= F.lit(train_end))
    pred = trend + F.coalesce("_eff", F.lit(0.0))
    low, high = F.coalesce(F.col("_q")[0], F.lit(0.0)), F.coalesce(F.col("_q")[1], F.lit(0.0))
    return (test.join(line, series, "left").join(effects, [series, "_slot"], "left").join(spread, series, "left")
            .select(series, "hour", "value", F.floor(pred + low).cast("double").alias("lower"),
                    F.ceil(pred + high).cast("double").alias("upper"))
            .withColumn("is_anomaly", (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))))


def rank_series(flags: DataFrame, series: str) -> DataFrame:
    """Anomaly count and share per series, most anomalous first (rank 1)."""
    per = flags.groupBy(series).agg(F.count_if("is_anomaly").alias("anomalies"), F.count(F.lit(1)).alias("points"))
    # One row per series: a single ordered partition over the series list.
    w = Window.orderBy(F.desc("anomalies"), F.asc(series))
    return per.withColumn("share", F.col("anomalies") / F.col("points")).withColumn("rank", F.row_number().over(w))


TRAIN_START = dt.datetime(2024, 1, 1)
TEST_START = dt.datetime(2025, 1, 1)
TEST_END = dt.datetime(2026, 1, 1)


def latency_anomaly_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly query volume per warehouse in 2025 against intervals fitted on 2024."""
    values = hourly_counts(read_table(spark, tables_dir, "query_history"), "warehouse_id", "start_time",
                           TRAIN_START, TEST_END)
    return detect(values, "warehouse_id", TEST_START)


def warehouse_anomaly_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouses ranked by their number of anomalous hours in 2025."""
    return rank_series(latency_anomaly_detection_job(spark, tables_dir), "warehouse_id")
