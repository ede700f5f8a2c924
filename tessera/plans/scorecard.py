"""Marketing figures per week, month and quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.sources.tables import read_table

FIGURES = {"spend": "decimal(22,2)", "impressions": "bigint", "leads": "bigint", "contacts": "bigint"}
# The time from one period's end to the next.
TIME_FRAMES = {"week": "7 days", "month": "1 month", "quarter": "3 months"}


def period_end(day: Column, time_frame: str) -> Column:
    """The last day of the period around ``day``: a Monday, or the end of a calendar month or quarter."""
    if time_frame == "week":
        return F.next_day(F.date_sub(day, 1), "Mon")
    if time_frame == "month":
        return F.last_day(day)
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def marketing_scorecard(campaigns: DataFrame) -> DataFrame:
    """Spend, impressions, leads and contacts of every period, with the change from the one before.

    Periods without activities are there with 0. A time frame's first period has no change.
    """
    sums = campaigns.groupBy("day").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in FIGURES)).filter("day is not null")
    frames = None
    for frame, step in TIME_FRAMES.items():
        found = sums.groupBy(period_end(F.col("day"), frame).alias("period_end")).agg(*(F.sum(name).alias(name) for name in FIGURES))
        # Steps from the first of a month; each then moves to the end of its period.
        first, last = (F.min("period_end"), F.max("period_end")) if frame == "week" else (
            F.trunc(F.min("period_end"), "month"), F.max("period_end"))
        ends = found.agg(F.explode(F.sequence(first, last, F.expr(f"interval {step}"))).alias("start")).select(
            period_end(F.col("start"), frame).alias("period_end"))
        rows = ends.join(found, "period_end", "left").select(
            F.lit(frame).alias("time_frame"), "period_end", *(F.coalesce(name, F.lit(0)).cast(kind).alias(name) for name, kind in FIGURES.items()))
        frames = rows if frames is None else frames.union(rows)
    before = Window.partitionBy("time_frame").orderBy("period_end")
    return frames.select("*", *(F.coalesce(F.col(name) - F.lag(name).over(before), F.lit(0)).cast(
        "decimal(23,2)" if kind.startswith("decimal") else kind).alias(f"{name}_change") for name, kind in FIGURES.items()))


def marketing_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard of all campaigns."""
    return marketing_scorecard(read_table(spark, tables_dir, "campaigns"))


MARKETING_SCORECARD_SQL = """
WITH f AS (SELECT unnest(['week', 'month', 'quarter']) AS time_frame),
e AS (SELECT time_frame, day, spend, impressions, leads, contacts,
             CASE time_frame WHEN 'week' THEN day + ((7 - (day - DATE '2024-01-01') % 7) % 7)::INT WHEN 'month' THEN last_day(day)
             ELSE last_day((date_trunc('quarter', day) + INTERVAL 2 MONTH)::DATE) END::DATE AS period_end FROM campaigns, f),
d AS (SELECT unnest(generate_series((SELECT min(period_end) FROM e), (SELECT max(period_end) FROM e), INTERVAL 1 DAY))::DATE AS period_end),
g AS (SELECT f.time_frame, d.period_end FROM f, d JOIN (SELECT time_frame, min(period_end) AS a, max(period_end) AS b FROM e GROUP BY 1) r
      ON period_end BETWEEN a AND b WHERE r.time_frame = f.time_frame AND CASE f.time_frame WHEN 'week' THEN isodow(period_end) = 1
      WHEN 'month' THEN period_end = last_day(period_end) ELSE period_end = last_day(period_end) AND month(period_end) % 3 = 0 END),
s AS (SELECT time_frame, period_end, coalesce(sum(spend), 0) AS spend, coalesce(sum(impressions), 0) AS impressions,
             coalesce(sum(leads), 0) AS leads, coalesce(sum(contacts), 0) AS contacts FROM g LEFT JOIN e USING (time_frame, period_end) GROUP BY ALL)
SELECT *, spend - lag(spend, 1, spend) OVER w AS spend_change, impressions - lag(impressions, 1, impressions) OVER w AS impressions_change,
       leads - lag(leads, 1, leads) OVER w AS leads_change, contacts - lag(contacts, 1, contacts) OVER w AS contacts_change
FROM s WINDOW w AS (PARTITION BY time_frame ORDER BY period_end)
"""
