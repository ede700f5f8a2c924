"""Online-shop revenue reports over the clean purchase feed.

Every report first reduces purchases to one row per day (or per day and category,
product and customer), which is small and bounded by the calendar, before windows or
calendar spines are applied. Windows over those daily rows use a single ordered
partition only where the input is one row per period (a few thousand rows at most),
never over raw purchases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.keys import top_k
from tessera.sources.feed import VALID_PURCHASES_SQL, valid_purchases
from tessera.sources.tables import read_table


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue and purchase count per purchase date (days with purchases only)."""
    return (purchases.groupBy(F.col("purchase_date").alias("day"))
            .agg(F.sum("purchase_amount").cast("decimal(20,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("purchases")))


def week_ending_monday(day: F.Column) -> F.Column:
    """The first Monday on or after ``day``: weeks run Tuesday to Monday."""
    return F.next_day(F.date_sub(day, 1), "Mon")


def weekly_resample(purchases: DataFrame) -> DataFrame:
    """Revenue per week ending Monday from the first to the last week, empty weeks as 0.

    The spine of weeks is generated from the two bounds with ``sequence`` (one row per
    week, a few hundred rows per decade) and left-joined to the weekly totals.
    """
    weekly = (daily_revenue(purchases).groupBy(week_ending_monday(F.col("day")).alias("week_end"))
              .agg(F.sum("revenue").alias("revenue"), F.sum("purchases").alias("purchases")))
    bounds = weekly.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    return (spine.join(weekly, "week_end", "left")
            .select("week_end",
                    F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                    F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases")))


def monthly_delta(purchases: DataFrame) -> DataFrame:
    """Monthly revenue, change from the previous month with purchases, and running total."""
    monthly = (daily_revenue(purchases).groupBy(F.trunc("day", "month").alias("month"))
               .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue")))
    # One row per month: a single ordered partition of at most a few hundred rows.
    w = Window.orderBy("month")
    prev = F.lag("revenue").over(w)
    return monthly.select(
        "month", "revenue",
        (F.col("revenue") - prev).cast("decimal(21,2)").alias("delta"),
        F.try_divide(100.0 * (F.col("revenue") - prev).cast("double"), prev.cast("double")).alias("growth_pct"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("decimal(30,2)").alias("running_revenue"))


def lowest_days(purchases: DataFrame) -> DataFrame:
    """Every day whose revenue equals the lowest daily revenue of its month (ties kept)."""
    daily = daily_revenue(purchases).withColumn("month", F.trunc("day", "month"))
    w = Window.partitionBy("month")
    return (daily.withColumn("_min", F.min("revenue").over(w))
            .filter(F.col("revenue") == F.col("_min"))
            .select("month", "day", "revenue"))


def top_products_by_country(purchases: DataFrame, customers: DataFrame, products: DataFrame,
                            year: int, k: int = 5) -> DataFrame:
    """The ``k`` top products by revenue in ``year`` and their revenue per customer country.

    Purchases are reduced to (product, customer) totals first; the top-k products come
    from a take-ordered over per-product totals, and only their rows meet the
    customer table.
    """
    in_year = purchases.filter((F.col("purchase_date") >= F.lit(dt.date(year, 1, 1)))
                               & (F.col("purchase_date") < F.lit(dt.date(year + 1, 1, 1))))
    known = (in_year.join(customers.select(F.col("customer_id").alias("custid"),
                                           F.upper(F.trim("country")).alias("country")), "custid")
             .join(products.select(F.col("pid").alias("prodid"), "pname"), "prodid"))
    per_product_country = (known.groupBy("prodid", "pname", "country")
                           .agg(F.sum("purchase_amount").alias("revenue")))
    totals = per_product_country.groupBy("prodid").agg(F.sum("revenue").alias("_total"))
    top = top_k(totals, [F.desc("_total"), F.asc("prodid")], k, "product_rank").select("prodid", "product_rank")
    return (per_product_country.join(F.broadcast(top), "prodid")
            .select("product_rank", F.col("prodid").alias("pid"), "pname", "country",
                    F.col("revenue").cast("decimal(20,2)").alias("revenue")))


def category_daily(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Daily revenue per product category over the full date range, missing days as 0."""
    cats = products.select(F.col("pid").alias("prodid"),
                           F.coalesce("category", F.lit("unknown")).alias("category"))
    per_day = (purchases.join(cats, "prodid")
               .groupBy("category", F.col("purchase_date").alias("day"))
               .agg(F.sum("purchase_amount").cast("double").alias("revenue")))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    spine = per_day.select("category").distinct().crossJoin(days)
    return (spine.join(per_day, ["category", "day"], "left")
            .select("category", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def forecast_daily(series: DataFrame, horizon: int = 30) -> DataFrame:
    """Trend plus weekday-effect forecast per category, checked on the last ``horizon`` days.

    Per category, on days before the held-out tail: a least-squares line over the day
    number (``regr_slope``/``regr_intercept``) and the mean residual per weekday. The
    forecast is line + weekday effect, clipped at 0, for the ``horizon`` held-out days
    (with their actual revenue) and the ``horizon`` days after the last date (actual null).
    """
    last = series.agg(F.max("day").alias("_last"))
    s = (series.crossJoin(F.broadcast(last))
         .withColumn("_t", F.datediff("day", F.lit(dt.date(2000, 1, 1))).cast("double"))
         .withColumn("_dow", F.dayofweek("day")))
    train = s.filter(F.col("day") <= F.date_sub("_last", horizon))
    line = train.groupBy("category").agg(F.regr_slope("revenue", "_t").alias("_b"),
                                         F.regr_intercept("revenue", "_t").alias("_a"))
    effects = (train.join(line, "category")
               .withColumn("_res", F.col("revenue") - (F.coalesce("_a", F.lit(0.0))
                                                       + F.coalesce("_b", F.lit(0.0)) * F.col("_t")))
               .groupBy("category", "_dow").agg(F.avg("_res").alias("_eff")))
    held = s.filter(F.col("day") > F.date_sub("_last", horizon)).select("category", "day", "_t", "_dow",
                                                                         F.col("revenue").alias("actual"))
    future = (s.select("category", "_last").distinct()
              .select("category", F.explode(F.sequence(F.date_add("_last", 1),
                                                       F.date_add("_last", horizon))).alias("day"))
              .withColumn("_t", F.datediff("day", F.lit(dt.date(2000, 1, 1))).cast("double"))
              .withColumn("_dow", F.dayofweek("day"))
              .withColumn("actual", F.lit(None).cast("double")))
    target = held.unionByName(future)
    pred = (F.coalesce("_a", F.lit(0.0)) + F.coalesce("_b", F.lit(0.0)) * F.col("_t")
            + F.coalesce("_eff", F.lit(0.0)))
    return (target.join(line, "category", "left").join(effects, ["category", "_dow"], "left")
            .select("category", "day", F.greatest(pred, F.lit(0.0)).alias("forecast"), "actual"))


def regression_metrics(df: DataFrame, actual: str, predicted: str, groups: list[str]) -> DataFrame:
    """RMSE, MAE and MAPE (a fraction, skipping zero actuals) per group and overall.

    Rows without an actual value are left out. One aggregation computes all three per
    group and overall. ``level`` is the number of columns that a row is grouped by, which
    tells a null group from the overall row. Values are rounded to 4 decimals.
    """
    err = F.col(predicted) - F.col(actual)
    scored = df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    ape = F.when(F.col(actual) != 0, F.abs(err / F.col(actual)))
    return (scored.rollup(*groups)
            .agg(F.count(F.lit(1)).alias("n"), F.round(F.sqrt(F.avg(err * err)), 4).alias("rmse"),
                 F.round(F.avg(F.abs(err)), 4).alias("mae"), F.round(F.avg(ape), 4).alias("mape"),
                 (F.lit(len(groups)) - F.bit_count(F.grouping_id())).cast("int").alias("level")))


def ml_regression_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the daily category forecast on its held-out days, per category and overall."""
    return regression_metrics(daily_sales_forecast_job(spark, tables_dir), "actual", "forecast", ["category"])


def weekly_sales_resample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per week ending Monday, empty weeks shown as zero."""
    return weekly_resample(valid_purchases(spark, tables_dir))


def monthly_revenue_delta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue with change from the previous month and running total."""
    return monthly_delta(valid_purchases(spark, tables_dir))


def lowest_day_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-revenue day of each month, ties kept."""
    return lowest_days(valid_purchases(spark, tables_dir))


# Year of the registered top-products report.
TOP_PRODUCTS_YEAR = 2025


def top_products_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five products of 2025 and their revenue per customer country."""
    return top_products_by_country(valid_purchases(spark, tables_dir),
                                   read_table(spark, tables_dir, "bank_customers"),
                                   read_table(spark, tables_dir, "products"), TOP_PRODUCTS_YEAR)


def daily_sales_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-day daily revenue forecast per product category."""
    series = category_daily(valid_purchases(spark, tables_dir), read_table(spark, tables_dir, "products"))
    return forecast_daily(series)


WEEKLY_SALES_RESAMPLE_SQL = "WITH" + VALID_PURCHASES_SQL + """,
weekly AS (
  SELECT CAST(purchase_date + ((1 - isodow(purchase_date) + 7) % 7) * INTERVAL 1 DAY AS DATE) AS week_end,
         sum(purchase_amount) AS revenue, count(*) AS purchases
  FROM purchases GROUP BY 1),
spine AS (
  SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM weekly)
SELECT s.week_end, CAST(coalesce(w.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(w.purchases, 0) AS BIGINT) AS purchases
FROM spine s LEFT JOIN weekly w USING (week_end)"""

MONTHLY_REVENUE_DELTA_SQL = "WITH" + VALID_PURCHASES_SQL + """,
monthly AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(sum(purchase_amount) AS DECIMAL(20,2)) AS revenue
  FROM purchases GROUP BY 1)
SELECT month, revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DECIMAL(21,2)) AS delta,
       100.0 * CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DOUBLE)
         / CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE) AS growth_pct,
       CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(30,2)) AS running_revenue
FROM monthly"""

LOWEST_DAY_PER_MONTH_SQL = "WITH" + VALID_PURCHASES_SQL + """,
daily AS (
  SELECT purchase_date AS day, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(sum(purchase_amount) AS DECIMAL(20,2)) AS revenue
  FROM purchases GROUP BY 1, 2)
SELECT month, day, revenue FROM daily
WHERE revenue = (SELECT min(revenue) FROM daily d2 WHERE d2.month = daily.month)"""

TOP_PRODUCTS_BY_COUNTRY_SQL = "WITH" + VALID_PURCHASES_SQL + """,
known AS (
  SELECT p.prodid, pr.pname, upper(trim(c.country)) AS country, p.purchase_amount
  FROM purchases p JOIN bank_customers c ON p.custid = c.customer_id
  JOIN products pr ON p.prodid = pr.pid
  WHERE p.purchase_date >= DATE '2025-01-01' AND p.purchase_date < DATE '2026-01-01'),
top AS (
  SELECT prodid, CAST(row_number() OVER (ORDER BY sum(purchase_amount) DESC, prodid) AS INTEGER) AS product_rank
  FROM known GROUP BY prodid QUALIFY product_rank <= 5)
SELECT t.product_rank, k.prodid AS pid, k.pname, k.country,
       CAST(sum(k.purchase_amount) AS DECIMAL(20,2)) AS revenue
FROM known k JOIN top t USING (prodid)
GROUP BY t.product_rank, k.prodid, k.pname, k.country"""
