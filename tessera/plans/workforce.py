"""Headcount, departures and salaries from personnel records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

LEVELS = ("department", "job_title", "location")


def workforce_metrics(records: DataFrame) -> DataFrame:
    """Employees, departures and salaries per department, job and location, with subtotals and a grand total.

    Only an employee's latest record counts, ties going to the largest record_id. ``level`` is the number
    of columns that a row is grouped by, from 3 down to 0. It tells a group without, say, a location from the
    subtotal over all locations, as both have a null there.
    """
    latest = F.max(F.struct("record_date", "record_id", *LEVELS, "salary", "attrition")).alias("latest")
    current = records.groupBy("employee_id").agg(latest).select("latest.*").withColumn("left", F.coalesce(F.col("attrition") == 1, F.lit(False)))
    salary = F.when(~F.col("left"), F.col("salary"))
    levels = F.lit(len(LEVELS)) - F.bit_count(F.grouping_id())
    return current.rollup(*LEVELS).agg(
        levels.cast("int").alias("level"), F.count_if(~F.col("left")).alias("employees"), F.count_if("left").alias("attrition_count"),
        F.coalesce(F.sum(salary), F.lit(0.0)).alias("total_salary"), F.avg(salary).alias("avg_salary")).select(
        "level", *LEVELS, "employees", "attrition_count", "total_salary", "avg_salary")
