"""Card activity reports: spend tiers, tier promotions and activity breakdowns.

All jobs start from the clean swipe table (one row per transaction). One user can hold
a large share of all swipes, so per-user work is phrased as aggregations, whose partial
(map-side) step collapses a hot user before any shuffle, rather than as joins of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import top_k_per_group
from tessera.sources.ingest import CLEAN_SWIPES_SQL, clean_swipes

# Spend tier bounds: below 4000 is low, below 6000 medium, the rest high.
TIER_LOW_BELOW = 4000.0
TIER_MEDIUM_BELOW = 6000.0

# Promotion per tier: (credit granted, spend required to earn it).
TIER_OFFERS = {"low": (800, 1500), "medium": (600, 2000), "high": (400, 2500)}


def tier_of(total: F.Column, low_below: float = TIER_LOW_BELOW,
            medium_below: float = TIER_MEDIUM_BELOW) -> F.Column:
    return (F.when(total < low_below, F.lit("low"))
             .when(total < medium_below, F.lit("medium"))
             .otherwise(F.lit("high")))


def spend_tiers(swipes: DataFrame, low_below: float = TIER_LOW_BELOW,
                medium_below: float = TIER_MEDIUM_BELOW) -> DataFrame:
    """One row per user with purchases: total purchase amount, purchase count and tier.

    Refunds (negative amounts) are left out; users with only refunds are absent.
    """
    return (swipes.filter(F.col("amount") > 0)
            .groupBy("user_id")
            .agg(F.sum("amount").alias("total_spend"), F.count(F.lit(1)).alias("purchases"))
            .withColumn("tier", tier_of(F.col("total_spend"), low_below, medium_below)))


def tier_promotions(swipes: DataFrame, low_below: float = TIER_LOW_BELOW,
                    medium_below: float = TIER_MEDIUM_BELOW,
                    offers: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Per tier, the merchant with the largest summed amount among that tier's users.

    Refunds count toward the merchant amount. The swipes are first reduced to one row per
    (user, merchant); the tier of each user comes from the same reduced rows, so raw
    swipes are scanned once and never joined.
    """
    offers = offers or TIER_OFFERS
    per_user_merchant = (
        swipes.withColumn("merchant", F.upper(F.trim("merchant")))
        .groupBy("user_id", "merchant")
        .agg(F.sum("amount").alias("amount"),
             F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("purchase_amount")))
    user_tiers = (per_user_merchant.groupBy("user_id")
                  .agg(F.sum("purchase_amount").alias("total_spend"))
                  .filter(F.col("total_spend").isNotNull())
                  .select("user_id", tier_of(F.col("total_spend"), low_below, medium_below).alias("tier")))
    per_tier = (per_user_merchant.join(user_tiers, "user_id")
                .groupBy("tier", "merchant").agg(F.sum("amount").alias("merchant_amount")))
    best = top_k_per_group(per_tier, ["tier"], [F.desc("merchant_amount"), F.asc("merchant")], 1)
    offer_rows = [(tier, credit, required) for tier, (credit, required) in offers.items()]
    offer_df = swipes.sparkSession.createDataFrame(
        offer_rows, "tier string, offer_credit bigint, required_spend bigint")
    return (best.join(F.broadcast(offer_df), "tier", "left")
            .select("tier", "merchant", "merchant_amount", "offer_credit", "required_spend"))


def purchase_breakdowns(swipes: DataFrame) -> DataFrame:
    """Swipe counts and amounts by (dimension, member, kind) in one aggregation.

    Each swipe is expanded into its four (dimension, member) pairs before a single
    grouped aggregation, so the table is read and shuffled once for all breakdowns.
    """
    dims = F.array(
        F.struct(F.lit("day").alias("dimension"), F.date_format("event_ts", "yyyy-MM-dd").alias("member")),
        F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("member")),
        F.struct(F.lit("category").alias("dimension"),
                 F.coalesce(F.col("merchant_category"), F.lit("unknown")).alias("member")),
        F.struct(F.lit("merchant").alias("dimension"), F.upper(F.trim("merchant")).alias("member")),
    )
    kind = F.when(F.col("amount") > 0, F.lit("purchase")).otherwise(F.lit("refund"))
    return (swipes.filter(F.col("amount") != 0)
            .select(F.explode(dims).alias("d"), kind.alias("kind"), "amount")
            .groupBy(F.col("d.dimension").alias("dimension"), F.col("d.member").alias("member"), "kind")
            .agg(F.count(F.lit(1)).alias("swipes"), F.sum("amount").alias("amount")))


def spend_tiers_by_sql_function(swipes: DataFrame) -> DataFrame:
    """``spend_tiers`` with the tier taken from the registered SQL function ``spend_tier``."""
    from tessera.functions.sql_functions import register_spend_tier
    fn = register_spend_tier(swipes.sparkSession)
    return (swipes.filter(F.col("amount") > 0)
            .groupBy("user_id")
            .agg(F.sum("amount").alias("total_spend"), F.count(F.lit(1)).alias("purchases"))
            .withColumn("tier", F.expr(f"{fn}(total_spend)")))


def udf_sql_scalar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend tier of every card user, computed by a SQL-bodied function."""
    return spend_tiers_by_sql_function(clean_swipes(spark, tables_dir))


def customer_spend_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend tier of every card user, from the raw swipe table in ``tables_dir``."""
    return spend_tiers(clean_swipes(spark, tables_dir))


def tier_promotions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promoted merchant and offer per spend tier."""
    return tier_promotions(clean_swipes(spark, tables_dir))


def purchase_breakdowns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card activity by day, channel, category and merchant, split into purchases and refunds."""
    return purchase_breakdowns(clean_swipes(spark, tables_dir))


CUSTOMER_SPEND_TIERS_SQL = "WITH" + CLEAN_SWIPES_SQL + """
SELECT user_id, CAST(sum(amount) AS DOUBLE) AS total_spend, count(*) AS purchases,
       CASE WHEN sum(amount) < 4000 THEN 'low' WHEN sum(amount) < 6000 THEN 'medium'
            ELSE 'high' END AS tier
FROM clean_swipes WHERE amount > 0 GROUP BY user_id"""

TIER_PROMOTIONS_SQL = "WITH" + CLEAN_SWIPES_SQL + """,
tiers AS (
  SELECT user_id, CASE WHEN sum(amount) < 4000 THEN 'low' WHEN sum(amount) < 6000 THEN 'medium'
                       ELSE 'high' END AS tier
  FROM clean_swipes WHERE amount > 0 GROUP BY user_id),
per_tier AS (
  SELECT t.tier, upper(trim(s.merchant)) AS merchant, sum(s.amount) AS merchant_amount
  FROM clean_swipes s JOIN tiers t USING (user_id) GROUP BY 1, 2),
best AS (
  SELECT *, row_number() OVER (PARTITION BY tier ORDER BY merchant_amount DESC, merchant) AS rn
  FROM per_tier)
SELECT tier, merchant, CAST(merchant_amount AS DOUBLE) AS merchant_amount,
       CAST(CASE tier WHEN 'low' THEN 800 WHEN 'medium' THEN 600 ELSE 400 END AS BIGINT) AS offer_credit,
       CAST(CASE tier WHEN 'low' THEN 1500 WHEN 'medium' THEN 2000 ELSE 2500 END AS BIGINT) AS required_spend
FROM best WHERE rn = 1"""

PURCHASE_BREAKDOWNS_SQL = "WITH" + CLEAN_SWIPES_SQL + """,
kinds AS (
  SELECT *, CASE WHEN amount > 0 THEN 'purchase' ELSE 'refund' END AS kind
  FROM clean_swipes WHERE amount <> 0)
SELECT 'day' AS dimension, strftime(event_ts, '%Y-%m-%d') AS member, kind,
       count(*) AS swipes, sum(amount) AS amount FROM kinds GROUP BY 2, 3
UNION ALL
SELECT 'channel', channel, kind, count(*), sum(amount) FROM kinds GROUP BY 2, 3
UNION ALL
SELECT 'category', coalesce(merchant_category, 'unknown'), kind, count(*), sum(amount)
FROM kinds GROUP BY 2, 3
UNION ALL
SELECT 'merchant', upper(trim(merchant)), kind, count(*), sum(amount) FROM kinds GROUP BY 2, 3"""

UDF_SQL_SCALAR_SQL = CUSTOMER_SPEND_TIERS_SQL
