"""Reports over business postings and marketing activities.

Each marketing activity holds the list of its sales opportunities. Figures of the activity
itself are summed from its own row and those of the list inside that row, so an activity with
many opportunities never counts twice and no list has to be exploded for a total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.sources.tables import read_table

MONEY = "decimal(24,2)"


def label(name: str) -> Column:
    """A column of names without outer spaces and in lower case."""
    return F.lower(F.trim(name))


def total(column: Column, kind: str = MONEY) -> Column:
    """The sum of a column as ``kind``, where nulls add 0."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


def is_won(stage: Column) -> Column:
    return F.coalesce(F.lower(F.trim(stage)) == "closed won", F.lit(False))


def list_amount(won_only: bool) -> Column:
    """The summed amount of a row's opportunities, of all or of the won ones."""
    add = lambda sum_, deal: (sum_ + F.when(is_won(deal["stage"]) | F.lit(not won_only), F.coalesce(deal["amount"], F.lit(0)))
                              .otherwise(F.lit(0))).cast(MONEY)
    return F.aggregate(F.coalesce("opportunities", F.array()), F.lit(0).cast(MONEY), add)


def deals(campaigns: DataFrame) -> DataFrame:
    """One row per opportunity of any activity."""
    return campaigns.select(F.inline("opportunities"))


def revenue_metrics(revenue: DataFrame) -> DataFrame:
    """Revenue, cost, profit and forecast error per day, product line and region."""
    error = F.abs(F.col("forecast") - F.col("revenue"))
    return (revenue.groupBy("day", label("product_line").alias("product_line"), label("region").alias("region"))
            .agg(total(F.col("revenue")).alias("revenue"), total(F.col("cost")).alias("cost"),
                 total(F.col("forecast")).alias("forecast"),
                 F.try_divide(F.sum(error).cast("double"), F.count(error)).alias("mean_abs_error"))
            .select("day", "product_line", "region", "revenue", "cost", "forecast",
                    (F.col("revenue") - F.col("cost")).cast("decimal(25,2)").alias("profit"), "mean_abs_error"))


def yearly_revenue_lines(revenue: DataFrame) -> DataFrame:
    """Per year and product line: the revenues of its months with postings in order, the last one, and their sum."""
    monthly = (revenue.groupBy(F.trunc("day", "month").alias("month"), label("product_line").alias("product_line"))
               .agg(total(F.col("revenue")).alias("revenue")))
    in_order = F.sort_array(F.collect_list(F.struct("month", "revenue")))
    return (monthly.groupBy(F.year("month").alias("year"), "product_line")
            .agg(in_order["revenue"].alias("monthly_revenue"), total(F.col("revenue")).alias("revenue"))
            .select("year", "product_line", "monthly_revenue",
                    F.element_at("monthly_revenue", -1).alias("last_revenue"), "revenue"))


def lowest_per_period(revenue: DataFrame, days: int = 91) -> DataFrame:
    """The lowest daily revenue of each product line in periods of ``days`` days.

    The first day with postings starts a product line's first period. A period without
    postings keeps its row, with null.
    """
    daily = (revenue.groupBy(label("product_line").alias("product_line"), "day")
             .agg(total(F.col("revenue")).alias("revenue")))
    spans = daily.groupBy("product_line").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    period = lambda day: F.floor(F.date_diff(day, "first") / days).cast("int")
    lowest = (daily.join(spans, "product_line").groupBy("product_line", period("day").alias("period"))
              .agg(F.min("revenue").alias("lowest_revenue")))
    periods = spans.select("product_line", "first", F.explode(F.sequence(F.lit(0), period("last"))).alias("period"))
    return periods.join(lowest, ["product_line", "period"], "left").select(
        "product_line", F.date_add("first", F.col("period") * days).alias("period_start"), "lowest_revenue")


def campaign_roi(campaigns: DataFrame) -> DataFrame:
    """Spend, leads, won revenue, return on spend and cost per lead of each channel."""
    sums = campaigns.groupBy(label("channel").alias("channel")).agg(
        total(F.col("spend"), "decimal(22,2)").alias("spend"), total(F.col("leads"), "bigint").alias("leads"),
        total(list_amount(won_only=True)).alias("won_revenue"))
    spend = F.col("spend").cast("double")
    return sums.select("*", F.try_divide((F.col("won_revenue") - F.col("spend")).cast("double"), spend).alias("roi"),
                       F.try_divide(spend, F.col("leads")).alias("cost_per_lead"))


def marketing_metrics(campaigns: DataFrame) -> DataFrame:
    """Spend, reach, leads, contacts, deals and revenue per month, channel and region."""
    entries = F.size(F.array_compact(F.coalesce("opportunities", F.array())))
    counts = [total(F.col(name), "bigint").alias(name) for name in ("impressions", "leads", "contacts")]
    return campaigns.groupBy(F.trunc("day", "month").alias("month"), label("channel").alias("channel"), "region").agg(
        F.count("*").alias("activities"), total(F.col("spend"), "decimal(22,2)").alias("spend"), *counts,
        F.sum(entries).alias("opportunities"), total(list_amount(won_only=False)).alias("revenue"),
        total(list_amount(won_only=True)).alias("won_revenue"))


def open_pipeline(campaigns: DataFrame, as_of: str = "2026-01-01", quiet_days: int = 14) -> DataFrame:
    """Open deals that should close in the quarter of ``as_of``, with totals of their stage.

    A deal is at risk when it is due within 30 days and had no activity in the last ``quiet_days``.
    """
    today = F.lit(as_of).cast("date")
    left = F.date_diff("close_on", today)
    quiet = F.col("last_activity_on").isNull() | (F.date_diff(today, "last_activity_on") > quiet_days)
    due = (deals(campaigns).withColumn("stage", label("stage"))
           .filter(F.coalesce(~F.col("stage").isin("closed won", "closed lost"), F.lit(True)))
           .filter(F.trunc("close_on", "quarter") == F.trunc(today, "quarter"))
           .select("opportunity_id", "stage", "amount", left.alias("days_to_close"), ((left < 30) & quiet).alias("at_risk")))
    stages = due.groupBy(F.col("stage").alias("of_stage")).agg(
        F.count("*").alias("stage_deals"), total(F.col("amount")).alias("stage_amount"))
    return due.join(stages, F.col("stage").eqNullSafe(F.col("of_stage"))).drop("of_stage")


def sales_by_tenure(campaigns: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Sellers and their won revenue by completed years of service, with the correlation over all sellers."""
    today = F.lit(as_of).cast("date")
    won = F.when(is_won(F.col("stage")), F.col("amount"))
    sellers = (deals(campaigns).filter("owner_id is not null").groupBy("owner_id")
               .agg(F.min("owner_hired_on").alias("hired"), total(won).alias("won")).filter(F.col("hired") <= today))
    days, revenue = F.date_diff(today, "hired").cast("double"), F.col("won").cast("double")
    correlation = sellers.agg(
        F.try_divide(F.covar_pop(days, revenue), F.stddev_pop(days) * F.stddev_pop(revenue))).scalar()
    in_year = lambda day: F.month(day) * 100 + F.day(day)
    tenure = F.year(today) - F.year("hired") - (in_year(today) < in_year("hired")).cast("int")
    return (sellers.groupBy(tenure.alias("tenure_years"))
            .agg(F.count("*").alias("sellers"), total(F.col("won")).alias("won_revenue"))
            .select("*", (F.col("won_revenue").cast("double") / F.col("sellers")).alias("revenue_per_seller"),
                    correlation.alias("correlation")))


def revenue_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily business metrics by product line and region."""
    return revenue_metrics(read_table(spark, tables_dir, "revenue"))


def yearly_revenue_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard lines with the monthly revenues of each year and product line."""
    return yearly_revenue_lines(read_table(spark, tables_dir, "revenue"))


def lowest_per_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weakest day of each product line in every 91-day period."""
    return lowest_per_period(read_table(spark, tables_dir, "revenue"))


def campaign_roi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return on marketing spend by channel."""
    return campaign_roi(read_table(spark, tables_dir, "campaigns"))


def marketing_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing totals by month, channel and region."""
    return marketing_metrics(read_table(spark, tables_dir, "campaigns"))


def open_pipeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open deals of the current quarter and those at risk of slipping."""
    return open_pipeline(read_table(spark, tables_dir, "campaigns"))


def sales_by_tenure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won revenue by the sellers' years of service."""
    return sales_by_tenure(read_table(spark, tables_dir, "campaigns"))


METRICS_REVENUE_SQL = """
SELECT day, lower(trim(product_line)) AS product_line, lower(trim(region)) AS region,
       sum(coalesce(revenue, 0)) AS revenue, sum(coalesce(cost, 0)) AS cost, sum(coalesce(forecast, 0)) AS forecast,
       sum(coalesce(revenue, 0)) - sum(coalesce(cost, 0)) AS profit,
       avg(abs(forecast - revenue)::double) AS mean_abs_error
FROM revenue GROUP BY 1, 2, 3
"""

YEARLY_REVENUE_LINES_SQL = """
WITH m AS (SELECT date_trunc('month', day) AS month, lower(trim(product_line)) AS product_line, sum(revenue) AS r
           FROM revenue GROUP BY 1, 2)
SELECT year(month)::int AS year, product_line, list(r ORDER BY month) AS monthly_revenue,
       arg_max(r, month) AS last_revenue, sum(r) AS revenue
FROM m GROUP BY 1, 2
"""

LOWEST_PER_PERIOD_SQL = """
WITH d AS (SELECT lower(trim(product_line)) AS product_line, day, sum(revenue) AS r FROM revenue GROUP BY 1, 2),
     s AS (SELECT product_line, min(day) AS first, max(day) AS last FROM d GROUP BY 1),
     p AS (SELECT product_line, unnest(generate_series(first, last, INTERVAL 91 DAY))::date AS period_start FROM s)
SELECT p.product_line, period_start, min(r) AS lowest_revenue
FROM p LEFT JOIN d ON d.product_line = p.product_line AND d.day >= period_start AND d.day < period_start + 91
GROUP BY 1, 2
"""

CAMPAIGN_ROI_SQL = """
WITH d AS (SELECT lower(trim(channel)) AS channel, unnest(opportunities) AS o FROM campaigns),
     w AS (SELECT channel, sum(o.amount) AS won FROM d WHERE lower(trim(o.stage)) = 'closed won' GROUP BY 1),
     c AS (SELECT lower(trim(channel)) AS channel, sum(coalesce(spend, 0)) AS spend,
                  sum(coalesce(leads, 0))::bigint AS leads FROM campaigns GROUP BY 1)
SELECT channel, spend, leads, coalesce(won, 0) AS won_revenue,
       (coalesce(won, 0) - spend)::double / nullif(spend, 0)::double AS roi, spend::double / nullif(leads, 0) AS cost_per_lead
FROM c LEFT JOIN w USING (channel)
"""

METRICS_MARKETING_SQL = """
WITH k AS (SELECT *, date_trunc('month', day)::date AS month, lower(trim(channel)) AS c FROM campaigns),
     d AS (SELECT month, c, region, unnest(opportunities) AS o FROM k),
     t AS (SELECT month, c, region, count(o) AS n, sum(o.amount) AS revenue,
                  sum(o.amount) FILTER (lower(trim(o.stage)) = 'closed won') AS won FROM d GROUP BY ALL),
     a AS (SELECT month, c, region, count(*) AS activities, coalesce(sum(spend), 0) AS spend,
                  coalesce(sum(impressions), 0)::bigint AS impressions, coalesce(sum(leads), 0)::bigint AS leads,
                  coalesce(sum(contacts), 0)::bigint AS contacts FROM k GROUP BY ALL)
SELECT a.month, a.c AS channel, a.region, activities, spend, impressions, leads, contacts,
       coalesce(n, 0) AS opportunities, coalesce(revenue, 0) AS revenue, coalesce(won, 0) AS won_revenue
FROM a LEFT JOIN t ON a.month = t.month AND a.c = t.c AND a.region IS NOT DISTINCT FROM t.region
"""

OPEN_PIPELINE_SQL = """
WITH d AS (SELECT unnest(opportunities, recursive := true) FROM campaigns),
     o AS (SELECT opportunity_id, lower(trim(stage)) AS stage, amount, (close_on - DATE '2026-01-01')::int AS days_to_close,
                  close_on - DATE '2026-01-01' < 30
                    AND (last_activity_on IS NULL OR DATE '2026-01-01' - last_activity_on > 14) AS at_risk
           FROM d WHERE close_on BETWEEN DATE '2026-01-01' AND DATE '2026-03-31')
SELECT *, count(*) OVER (PARTITION BY stage) AS stage_deals,
       coalesce(sum(amount) OVER (PARTITION BY stage), 0) AS stage_amount
FROM o WHERE stage IS NULL OR stage NOT IN ('closed won', 'closed lost')
"""

SALES_BY_TENURE_SQL = """
WITH d AS (SELECT unnest(opportunities, recursive := true) FROM campaigns),
     s AS (SELECT owner_id, min(owner_hired_on) AS hired,
                  coalesce(sum(amount) FILTER (lower(trim(stage)) = 'closed won'), 0) AS won
           FROM d WHERE owner_id IS NOT NULL GROUP BY 1),
     k AS (SELECT * FROM s WHERE hired <= DATE '2025-12-31')
SELECT datesub('year', hired, DATE '2025-12-31')::int AS tenure_years, count(*) AS sellers, sum(won) AS won_revenue,
       sum(won)::double / count(*) AS revenue_per_seller,
       (SELECT corr((DATE '2025-12-31' - hired)::double, won::double) FROM k) AS correlation
FROM k GROUP BY 1
"""
