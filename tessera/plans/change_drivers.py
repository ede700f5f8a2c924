"""Monthly changes in sales, explained by the regions, brands and customer segments behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.session import run_dir
from tessera.sources.tables import read_table

DIMENSIONS = {"region": "r_name", "brand": "p_brand", "segment": "c_mktsegment"}


def monthly_sales(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame,
                  part: DataFrame) -> DataFrame:
    """Discounted revenue per month and combination of region, brand and segment; null where one is unknown."""
    price = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    places = (customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left")
              .join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select("c_custkey", "c_mktsegment", "r_name"))
    return (lineitem.select("l_orderkey", "l_partkey", price.alias("revenue")).filter("revenue is not null")
            .join(orders.filter("o_orderdate is not null"), F.col("l_orderkey") == F.col("o_orderkey"))
            .join(places, F.col("o_custkey") == F.col("c_custkey"), "left")
            .join(part, F.col("l_partkey") == F.col("p_partkey"), "left")
            .groupBy(F.trunc("o_orderdate", "month").alias("month"), *DIMENSIONS.values()).agg(F.sum("revenue").alias("revenue")))


def change_drivers(monthly: DataFrame) -> DataFrame:
    """Revenue of each member of a dimension beside its previous month, and its share in the total change."""
    members = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(c).alias("member")) for name, c in DIMENSIONS.items()))
    zero = F.lit(0.0)
    # Every revenue counts in its own month and, as the previous one, in the month after.
    uses = F.array(F.struct("month", "revenue", zero.alias("previous_revenue")),
                   F.struct(F.add_months("month", 1).alias("month"), zero.alias("revenue"), F.col("revenue").alias("previous_revenue")))
    span = monthly.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    changes = (monthly.select(uses.alias("uses"), F.inline(members)).select("dimension", "member", F.inline("uses"))
               .groupBy("month", "dimension", "member")
               .agg(F.sum("revenue").alias("revenue"), F.sum("previous_revenue").alias("previous_revenue"))
               .filter((F.col("month") > span["first"]) & (F.col("month") <= span["last"]))
               .withColumn("delta", F.col("revenue") - F.col("previous_revenue")))
    totals = changes.filter("dimension = 'region'").groupBy("month").agg(F.sum("delta").alias("total"))
    return changes.join(totals, "month").select("month", "dimension", "member", "revenue", "previous_revenue", "delta",
                                                F.try_divide("delta", "total").alias("share"))


def change_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What drove each month's change in sales; the monthly sums are stored first and read twice."""
    path = run_dir(spark, "monthly-sales")
    tables = ("lineitem", "orders", "customer", "nation", "region", "part")
    monthly_sales(*(read_table(spark, tables_dir, name) for name in tables)).write.parquet(path)
    return change_drivers(spark.read.parquet(path))


CHANGE_DRIVERS_SQL = """
WITH l AS (SELECT date_trunc('month', o_orderdate)::date AS month, l_extendedprice * (1 - l_discount) AS r,
                  r_name, p_brand, c_mktsegment
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
           LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
           LEFT JOIN part ON l_partkey = p_partkey
           WHERE o_orderdate IS NOT NULL AND l_extendedprice * (1 - l_discount) IS NOT NULL),
     m AS (SELECT month, 'region' AS dimension, r_name AS member, sum(r) AS r FROM l GROUP BY ALL
           UNION ALL SELECT month, 'brand', p_brand, sum(r) FROM l GROUP BY ALL
           UNION ALL SELECT month, 'segment', c_mktsegment, sum(r) FROM l GROUP BY ALL),
     p AS (SELECT (month + INTERVAL 1 MONTH)::date AS month, dimension, member, r FROM m),
     c AS (SELECT coalesce(m.month, p.month) AS month, coalesce(m.dimension, p.dimension) AS dimension,
                  coalesce(m.member, p.member) AS member, coalesce(m.r, 0) AS revenue, coalesce(p.r, 0) AS previous_revenue
           FROM m FULL JOIN p ON m.month = p.month AND m.dimension = p.dimension AND m.member IS NOT DISTINCT FROM p.member)
SELECT *, revenue - previous_revenue AS delta,
       (revenue - previous_revenue) / sum(revenue - previous_revenue) OVER (PARTITION BY month, dimension) AS share
FROM c WHERE month > (SELECT min(month) FROM l) AND month <= (SELECT max(month) FROM l)
"""
