"""Costs of stored and moved data, and an overview of the compute warehouses.

``storage_usage`` has one reading per table and day, with the list of that day's transfers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.sources.tables import read_table

GIB = 1024 ** 3
TIB = 1024 ** 4


def stored(name: str) -> Column:
    """A column of bytes, where null means none."""
    return F.coalesce(name, F.lit(0))


def inactive_storage(usage: DataFrame, least_bytes: float = 0.1 * GIB) -> DataFrame:
    """Live tables above ``least_bytes``, with the storage of their old versions and copies, and their churn.

    Only the latest reading of each table counts.
    """
    latest = F.max(F.struct("usage_date", "is_deleted", "database_name", "table_name", stored("active_bytes").alias("active"),
                            (stored("history_bytes") + stored("recovery_bytes")).alias("old"),
                            stored("clone_bytes").alias("copies")))
    return (usage.groupBy("table_id").agg(latest.alias("latest")).select("table_id", "latest.*")
            .filter((F.col("is_deleted") == 0) & (F.col("active") > least_bytes))
            .select("table_id", "database_name", "table_name", ((F.col("old") + F.col("copies")) / TIB).alias("inactive_tib"),
                    ((F.col("old") + F.col("copies")) / TIB + F.col("active") / TIB).alias("total_tib"),
                    (100 * F.col("old") / F.col("active")).alias("churn_pct")))


def storage_cost(usage: DataFrame, usd_per_tib: float = 23, days: int = 30, usd_per_credit: float = 3) -> DataFrame:
    """Size of each database at its tables' last readings of a month, and its price.

    ``usd_per_tib`` is the price of one TiB for ``days`` days.
    """
    size = stored("active_bytes") + stored("history_bytes") + stored("recovery_bytes") + stored("clone_bytes")
    month = F.trunc("usage_date", "month").alias("month")
    last = usage.groupBy("database_name", month, "table_id").agg(F.max(F.struct("usage_date", size.alias("bytes"))).alias("last"))
    cost = F.col("bytes") / TIB * usd_per_tib * F.day(F.last_day("month")) / days
    return (last.groupBy("database_name", "month").agg(F.sum("last.bytes").alias("bytes"))
            .select("*", cost.alias("cost_usd"), (cost / usd_per_credit).alias("credits")))


def transfer_cost(usage: DataFrame, usd_per_gib: float = 0.09) -> DataFrame:
    """Data moved per type and pair of regions; only transfers out of the platform have a price."""
    moved = usage.select(F.explode("transfers").alias("moved")).filter("moved is not null").select("moved.*")
    gib = F.coalesce(F.sum("bytes_transferred"), F.lit(0)) / GIB
    return (moved.groupBy(F.upper(F.trim("transfer_type")).alias("transfer_type"), "source_region", "target_region")
            .agg(F.count("*").alias("transfers"), gib.alias("gib"))
            .withColumn("cost_usd", F.when(F.col("transfer_type") == "EGRESS", F.col("gib") * usd_per_gib).otherwise(F.lit(0.0))))


def warehouse_overview(metering: DataFrame, start: str | None = None, end: str | None = None,
                       usd_per_credit: float = 3) -> DataFrame:
    """Credits, share, price and daily average of each warehouse from ``start`` to before ``end``.

    Without bounds, the period runs over the calendar days from the earliest to the latest row.
    """
    if start:
        metering = metering.filter(F.col("start_time") >= F.lit(start).cast("timestamp_ntz"))
    if end:
        metering = metering.filter(F.col("start_time") < F.lit(end).cast("timestamp_ntz"))
    first = F.lit(start).cast("date") if start else F.min(F.to_date("start_time"))
    after = F.lit(end).cast("date") if end else F.date_add(F.max(F.to_date("start_time")), 1)
    whole = metering.agg(F.struct(F.sum("credits_used").alias("credits"), F.date_diff(after, first).alias("days"))).scalar()
    return (metering.groupBy("warehouse_name")
            .agg(F.sum("credits_used").alias("credits"), F.sum("credits_used_compute").alias("compute_credits"),
                 F.sum("credits_used_cloud_services").alias("cloud_credits"), F.count("*").alias("hours"))
            .select("*", F.try_divide(100 * F.col("credits"), whole["credits"]).alias("share_pct"),
                    (usd_per_credit * F.col("credits")).cast("double").alias("cost_usd"),
                    F.try_divide("credits", whole["days"]).alias("daily_average")))


def inactive_storage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live tables whose old versions and copies take up storage."""
    return inactive_storage(read_table(spark, tables_dir, "storage_usage"))


def storage_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly size and price of each database."""
    return storage_cost(read_table(spark, tables_dir, "storage_usage"))


def transfer_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data moved between regions and its price."""
    return transfer_cost(read_table(spark, tables_dir, "storage_usage"))


def warehouse_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All warehouses over the whole metered period."""
    return warehouse_overview(read_table(spark, tables_dir, "warehouse_metering"))


INACTIVE_STORAGE_SQL = """
WITH r AS (SELECT *, coalesce(history_bytes, 0) + coalesce(recovery_bytes, 0) AS old, coalesce(clone_bytes, 0) AS copies
           FROM storage_usage QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY usage_date DESC) = 1)
SELECT table_id, database_name, table_name, (old + copies) / 1024 ** 4 AS inactive_tib,
       (old + copies + active_bytes) / 1024 ** 4 AS total_tib, 100 * old / active_bytes AS churn_pct
FROM r WHERE is_deleted = 0 AND active_bytes > 0.1 * 1024 ** 3
"""

STORAGE_COST_SQL = """
WITH r AS (SELECT *, date_trunc('month', usage_date)::date AS month FROM storage_usage
           QUALIFY row_number() OVER (PARTITION BY database_name, table_id, month ORDER BY usage_date DESC) = 1),
     b AS (SELECT database_name, month, sum(coalesce(active_bytes, 0) + coalesce(history_bytes, 0)
                  + coalesce(recovery_bytes, 0) + coalesce(clone_bytes, 0))::bigint AS bytes FROM r GROUP BY 1, 2)
SELECT *, bytes / 1024 ** 4 * 23 * day(last_day(month)) / 30 AS cost_usd,
       bytes / 1024 ** 4 * 23 * day(last_day(month)) / 90 AS credits FROM b
"""

TRANSFER_COST_SQL = """
WITH t AS (SELECT unnest(transfers) AS t FROM storage_usage),
     g AS (SELECT upper(trim(t.transfer_type)) AS transfer_type, t.source_region, t.target_region, count(*) AS transfers,
                  coalesce(sum(t.bytes_transferred), 0) / 1024 ** 3 AS gib FROM t WHERE t IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN transfer_type = 'EGRESS' THEN 0.09 * gib ELSE 0.0::double END AS cost_usd FROM g
"""

WAREHOUSE_OVERVIEW_SQL = """
WITH d AS (SELECT sum(credits_used) AS c, max(start_time)::date - min(start_time)::date + 1 AS days FROM warehouse_metering)
SELECT warehouse_name, sum(credits_used) AS credits, sum(credits_used_compute) AS compute_credits,
       sum(credits_used_cloud_services) AS cloud_credits, count(*) AS hours, 100 * sum(credits_used) / any_value(c) AS share_pct,
       3 * sum(credits_used) AS cost_usd, sum(credits_used) / any_value(days) AS daily_average
FROM warehouse_metering, d GROUP BY 1
"""


def daily_bill(metering: DataFrame, usage: DataFrame, usd_per_credit: float = 3, usd_per_tib: float = 23, days: int = 30,
               usd_per_gib: float = 0.09) -> DataFrame:
    """What compute, storage and transfers cost on each day, days without cost included.

    A table keeps the size of its last reading until the next one, deleted tables too. ``usd_per_tib``
    is the price of one TiB for ``days`` days. ``services`` is how many of the three cost anything.
    """
    size = (stored("active_bytes") + stored("history_bytes") + stored("recovery_bytes") + stored("clone_bytes")).cast("decimal(38,0)")
    compute = metering.groupBy(F.to_date("start_time").alias("day")).agg(F.sum("credits_used").alias("credits"))
    # Changes of size add up to the stored bytes, so readings needn't be repeated for every day.
    previous = F.coalesce(F.lag("size").over(Window.partitionBy("table_id").orderBy("usage_date")), F.lit(0))
    changes = (usage.select("table_id", "usage_date", size.alias("size")).withColumn("change", F.col("size") - previous)
               .groupBy(F.col("usage_date").alias("day")).agg(F.sum("change").alias("change")))
    moved = (usage.select(F.col("usage_date").alias("day"), F.explode("transfers").alias("moved"))
             .filter(F.upper(F.trim("moved.transfer_type")) == "EGRESS")
             .groupBy("day").agg(F.sum("moved.bytes_transferred").alias("bytes")))
    both = compute.select("day").union(changes.select("day"))
    calendar = both.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    daily = calendar.join(compute, "day", "left").join(changes, "day", "left").join(moved, "day", "left")
    held = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day")).cast("double")
    costs = {"compute_usd": F.coalesce("credits", F.lit(0.0)) * usd_per_credit, "storage_usd": held / TIB * usd_per_tib / days,
             "transfer_usd": F.coalesce("bytes", F.lit(0)) / GIB * usd_per_gib}
    return daily.select("day", *(cost.alias(name) for name, cost in costs.items())).select(
        "*", sum(F.col(name) for name in costs).alias("total_usd"), sum((F.col(name) > 0).cast("int") for name in costs).alias("services"))


def daily_bill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bill of every day in the metering and storage tables."""
    return daily_bill(read_table(spark, tables_dir, "warehouse_metering"), read_table(spark, tables_dir, "storage_usage"))


DAILY_BILL_SQL = """
WITH c AS (SELECT start_time::DATE AS day, 3 * sum(credits_used) AS usd FROM warehouse_metering GROUP BY 1),
d AS (SELECT unnest(generate_series(least((SELECT min(day) FROM c), (SELECT min(usage_date) FROM storage_usage)),
                                    greatest((SELECT max(day) FROM c), (SELECT max(usage_date) FROM storage_usage)), INTERVAL 1 DAY))::DATE AS day),
r AS (SELECT table_id, usage_date, active_bytes + coalesce(history_bytes, 0) + recovery_bytes + coalesce(clone_bytes, 0) AS size,
             lead(usage_date) OVER (PARTITION BY table_id ORDER BY usage_date) AS until FROM storage_usage),
s AS (SELECT day, sum(size) / 1024.0 ** 4 * 23 / 30 AS usd FROM d JOIN r ON usage_date <= day AND (until > day OR until IS NULL) GROUP BY 1),
t AS (SELECT usage_date AS day, sum(moved.bytes_transferred) / 1024.0 ** 3 * 0.09 AS usd
      FROM (SELECT usage_date, unnest(transfers) AS moved FROM storage_usage) WHERE upper(trim(moved.transfer_type)) = 'EGRESS' GROUP BY 1),
u AS (SELECT day, coalesce(c.usd, 0) AS c, coalesce(s.usd, 0) AS s, coalesce(t.usd, 0) AS t
      FROM d LEFT JOIN c USING (day) LEFT JOIN s USING (day) LEFT JOIN t USING (day))
SELECT day, c AS compute_usd, s AS storage_usd, t AS transfer_usd, c + s + t AS total_usd, (c > 0)::INT + (s > 0)::INT + (t > 0)::INT AS services FROM u
"""
