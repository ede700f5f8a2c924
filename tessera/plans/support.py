"""Service levels of customer support."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def service_levels(tickets: DataFrame) -> DataFrame:
    """Per month and category: tickets opened, resolved and left open, response and solution times, and satisfaction.

    There is a row for every month between the first and last ticket and for every category. Response
    times belong to the month a ticket was opened, the rest to the month it was resolved.
    """
    minutes = F.timestamp_diff("MINUTE", F.col("created_at"), F.col("responded_at"))
    hours = F.timestamp_diff("MINUTE", F.col("created_at"), F.col("resolved_at")) / 60
    month = F.trunc("created_at", "month")
    opened = tickets.filter("created_at is not null").groupBy(month.alias("month"), "category").agg(
        F.count("*").alias("opened"), F.avg(minutes).alias("first_response_minutes"))
    done = tickets.filter("created_at is not null and resolved_at is not null")
    resolved = done.groupBy(F.trunc("resolved_at", "month").alias("month"), "category").agg(
        F.count("*").alias("resolved"), F.median(hours).alias("hours_to_resolve"), F.avg("satisfaction").alias("satisfaction"))
    # A ticket stops being open when it is resolved, but not before it exists.
    closed = done.groupBy(F.greatest(month, F.trunc("resolved_at", "month")).alias("month"), "category").agg(F.count("*").alias("closed"))
    months = opened.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    rows = opened.select("category").distinct().crossJoin(months)
    for part in (opened, resolved, closed):
        rows = rows.withColumnRenamed("category", "_category").join(
            part.withColumnRenamed("month", "_month"), F.col("_category").eqNullSafe(F.col("category")) & (F.col("month") == F.col("_month")),
            "left").drop("category", "_month").withColumnRenamed("_category", "category")
    so_far = Window.partitionBy("category").orderBy("month")
    count = {name: F.coalesce(name, F.lit(0)) for name in ("opened", "resolved", "closed")}
    return rows.select("month", "category", count["opened"].alias("opened"), count["resolved"].alias("resolved"),
                       F.sum(count["opened"] - count["closed"]).over(so_far).alias("open_at_end"),
                       "first_response_minutes", "hours_to_resolve", "satisfaction")
