"""Star-schema sales metrics: a fixed set of joins plus named aggregates.

The fact is the order line; orders give the sale date and customer, customers lead to
nation and region, parts give the product and its type (the category), suppliers the
vendor. Metric functions take the joined fact and the dimension columns to group by,
so a caller picks dimensions and filters without writing joins. Dimension tables are
small next to the fact and are left to the planner: adaptive execution broadcasts them
when their measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.keys import top_k_per_group
from tessera.session import run_dir
from tessera.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def sales_fact(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame,
               region: DataFrame, part: DataFrame, supplier: DataFrame) -> DataFrame:
    """One row per order line with its amount, units, date and named dimensions.

    Amount is the line's extended price; lines whose order is missing are left out, and
    dimension names are null where a key has no dimension row.
    """
    geo = (customer.select("c_custkey", "c_name", "c_mktsegment", "c_nationkey")
           .join(nation.select("n_nationkey", "n_name", "n_regionkey"),
                 F.col("c_nationkey") == F.col("n_nationkey"), "left")
           .join(region.select("r_regionkey", "r_name"), F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    return (lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice")
            .join(orders.select("o_orderkey", "o_custkey", "o_orderdate"),
                  F.col("l_orderkey") == F.col("o_orderkey"))
            .join(geo, F.col("o_custkey") == F.col("c_custkey"), "left")
            .join(part.select("p_partkey", "p_name", "p_type"), F.col("l_partkey") == F.col("p_partkey"), "left")
            .join(supplier.select("s_suppkey", "s_name"), F.col("l_suppkey") == F.col("s_suppkey"), "left")
            .select(F.col("l_orderkey").alias("order_key"), F.col("l_linenumber").alias("line_number"),
                    F.to_date("o_orderdate").alias("sale_date"),
                    F.year("o_orderdate").alias("sale_year"), F.month("o_orderdate").alias("sale_month"),
                    F.col("o_custkey").alias("customer_key"), F.col("c_name").alias("customer_name"),
                    F.col("c_mktsegment").alias("industry"), F.col("n_name").alias("nation_name"),
                    F.col("r_name").alias("region_name"), F.col("l_partkey").alias("product_key"),
                    F.col("p_name").alias("product_name"), F.col("p_type").alias("category_name"),
                    F.col("l_suppkey").alias("vendor_key"), F.col("s_name").alias("vendor_name"),
                    F.col("l_extendedprice").alias("amount"), F.col("l_quantity").alias("units")))


def sales_metrics(fact: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Revenue, units, deals, mean deal size and mean units per sale by ``dims``."""
    return (fact.groupBy(*dims)
            .agg(F.sum("amount").alias("total_revenue"), F.sum("units").alias("total_units"),
                 F.count(F.lit(1)).alias("total_deals"), F.avg("amount").alias("average_deal_size"),
                 F.avg("units").alias("average_units_per_sale")))


def finance_metrics(fact: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Total, mean and count of transaction amounts by ``dims``."""
    return (fact.groupBy(*dims)
            .agg(F.sum("amount").alias("total_amount"), F.avg("amount").alias("average_amount"),
                 F.count(F.lit(1)).alias("total_transactions")))


def top_products_by_region(fact: DataFrame, year: int | None = None, k: int = 5) -> DataFrame:
    """The ``k`` products with the most revenue in ``year`` and their revenue per region.

    Without a year, the latest year in the fact is used (found in the plan, not on the
    driver). Product totals are one row per product, so the top-k step and the join
    back hold at most ``k`` products. The fact is read once: its revenue per year, product
    and region is stored, and all steps start from there.
    """
    spark = fact.sparkSession
    if year is not None:
        fact = fact.filter(F.col("sale_year") == year)
    path = run_dir(spark, "product_revenue")
    (fact.groupBy("sale_year", "product_key", "product_name", "region_name").agg(F.sum("amount").alias("amount"))
     .write.parquet(path))
    in_year = spark.read.parquet(path)
    if year is None:
        latest = in_year.agg(F.max("sale_year").alias("_year"))
        in_year = in_year.join(F.broadcast(latest), F.col("sale_year") == F.col("_year")).drop("_year")
    totals = in_year.groupBy("product_key", "product_name").agg(F.sum("amount").alias("product_revenue"))
    top = top_k_per_group(totals.withColumn("_all", F.lit(1)), ["_all"],
                          [F.desc("product_revenue"), F.asc("product_key")], k, "product_rank").drop("_all")
    per_region = (in_year.join(F.broadcast(top.select("product_key")), "product_key")
                  .groupBy("product_key", "region_name").agg(F.sum("amount").alias("region_revenue")))
    return (top.join(per_region, "product_key")
            .select("product_rank", "product_key", "product_name", "product_revenue", "region_name",
                    "region_revenue"))


def peak_demand_days(orders: DataFrame, k: int = 3, ts: str = "o_orderdate") -> DataFrame:
    """Orders per month and each month's ``k`` busiest days (ties by the earlier day)."""
    daily = (orders.select(F.to_date(ts).alias("day")).filter(F.col("day").isNotNull())
             .groupBy("day").agg(F.count(F.lit(1)).alias("day_orders"))
             .withColumn("month", F.trunc("day", "month")))
    monthly = daily.withColumn("month_orders", F.sum("day_orders").over(Window.partitionBy("month")))
    return (top_k_per_group(monthly, ["month"], [F.desc("day_orders"), F.asc("day")], k, "day_rank")
            .select("month", "month_orders", "day_rank", "day", "day_orders"))


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_fact(*_tables(spark, tables_dir, "lineitem", "orders", "customer", "nation", "region",
                               "part", "supplier"))


def metrics_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales metrics per region, year and month."""
    return sales_metrics(_fact(spark, tables_dir), ["region_name", "sale_year", "sale_month"])


def metrics_finance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction totals per vendor and year."""
    return finance_metrics(_fact(spark, tables_dir), ["vendor_name", "sale_year"])


def top_products_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five top products of the latest year, broken down by region."""
    return top_products_by_region(_fact(spark, tables_dir))


def peak_demand_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per month with each month's three busiest days."""
    return peak_demand_days(read_table(spark, tables_dir, "orders"))


SALES_FACT_SQL = """
fact AS (
  SELECT l.l_orderkey AS order_key, CAST(o.o_orderdate AS DATE) AS sale_date,
         year(o.o_orderdate) AS sale_year, month(o.o_orderdate) AS sale_month,
         r.r_name AS region_name, l.l_partkey AS product_key, p.p_name AS product_name,
         s.s_name AS vendor_name, l.l_extendedprice AS amount, l.l_quantity AS units
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
  LEFT JOIN customer c ON o.o_custkey = c.c_custkey
  LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
  LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
  LEFT JOIN part p ON l.l_partkey = p.p_partkey
  LEFT JOIN supplier s ON l.l_suppkey = s.s_suppkey)"""

METRICS_SALES_SQL = "WITH" + SALES_FACT_SQL + """
SELECT region_name, sale_year, sale_month, sum(amount) AS total_revenue, sum(units) AS total_units,
       count(*) AS total_deals, avg(amount) AS average_deal_size, avg(units) AS average_units_per_sale
FROM fact GROUP BY region_name, sale_year, sale_month"""

METRICS_FINANCE_SQL = "WITH" + SALES_FACT_SQL + """
SELECT vendor_name, sale_year, sum(amount) AS total_amount, avg(amount) AS average_amount,
       count(*) AS total_transactions
FROM fact GROUP BY vendor_name, sale_year"""

TOP_PRODUCTS_BY_REGION_SQL = "WITH" + SALES_FACT_SQL + """,
yr AS (SELECT * FROM fact WHERE sale_year = (SELECT max(sale_year) FROM fact)),
totals AS (SELECT product_key, product_name, sum(amount) AS product_revenue FROM yr GROUP BY 1, 2),
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY product_revenue DESC, product_key) AS INTEGER) AS product_rank
  FROM totals QUALIFY product_rank <= 5)
SELECT t.product_rank, t.product_key, t.product_name, t.product_revenue, y.region_name,
       sum(y.amount) AS region_revenue
FROM top t JOIN yr y ON y.product_key = t.product_key
GROUP BY t.product_rank, t.product_key, t.product_name, t.product_revenue, y.region_name"""

PEAK_DEMAND_DAYS_SQL = """
WITH daily AS (
  SELECT CAST(o_orderdate AS DATE) AS day, count(*) AS day_orders FROM orders
  WHERE o_orderdate IS NOT NULL GROUP BY 1),
m AS (SELECT *, date_trunc('month', day)::DATE AS month,
             sum(day_orders) OVER (PARTITION BY date_trunc('month', day)) AS month_orders FROM daily)
SELECT month, month_orders, CAST(row_number() OVER (PARTITION BY month ORDER BY day_orders DESC, day) AS INTEGER)
         AS day_rank, day, day_orders
FROM m QUALIFY day_rank <= 3"""
