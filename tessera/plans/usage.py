"""Warehouse usage and cost analytics over query logs and hourly metering.

Periods are half-open, ``[start, end)`` on ``start_time``; ``None`` leaves a side open.
Every report is a grouped aggregation with partial aggregation before its shuffle. Totals
that every row needs (a share of the whole) come from a one-row aggregate joined back,
and ranks over the whole log are computed for the few reported rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.keys import top_k
from tessera.sources.tables import read_table

TIB = 1024.0 ** 4


def in_period(df: DataFrame, start=None, end=None, ts: str = "start_time") -> DataFrame:
    """Rows with ``start <= ts < end``; a ``None`` bound is open."""
    if start is not None:
        df = df.filter(F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(F.col(ts) < F.lit(end).cast("timestamp_ntz"))
    return df


def team_of(name: F.Column) -> F.Column:
    """Text before the first underscore of a warehouse name, else 'others'."""
    return F.when(F.instr(name, "_") > 0, F.substring_index(name, "_", 1)).otherwise(F.lit("others"))


def cost_by_name_prefix(metering: DataFrame, start=None, end=None) -> DataFrame:
    return (in_period(metering, start, end)
            .groupBy(team_of(F.col("warehouse_name")).alias("team"))
            .agg(F.sum("credits_used").alias("credits"), F.sum("credits_used_compute").alias("compute_credits")))


def cost_by_tag(queries: DataFrame, start=None, end=None) -> DataFrame:
    tag = F.when(F.col("query_tag").isNull() | (F.col("query_tag") == ""), F.lit("untagged")) \
           .otherwise(F.col("query_tag"))
    return (in_period(queries, start, end).groupBy(tag.alias("tag"))
            .agg(F.coalesce(F.sum("credits_attributed_compute"), F.lit(0.0)).alias("credits"),
                 F.count(F.lit(1)).alias("queries")))


def cost_proportional(queries: DataFrame, metering: DataFrame, start=None, end=None) -> DataFrame:
    """Each warehouse's metered bill spread over its users by attributed-credit share."""
    bill = in_period(metering, start, end).groupBy("warehouse_id").agg(F.sum("credits_used").alias("bill"))
    users = (in_period(queries, start, end).groupBy("warehouse_id", "user_name")
             .agg(F.sum("credits_attributed_compute").alias("attributed"))
             .filter(F.col("attributed") > 0))
    totals = users.groupBy("warehouse_id").agg(F.sum("attributed").alias("wh_attributed"))
    return (users.join(totals, "warehouse_id").join(bill, "warehouse_id", "left")
            .select("warehouse_id", "user_name", "attributed",
                    (F.coalesce("bill", F.lit(0.0)) * F.col("attributed") / F.col("wh_attributed"))
                    .alias("allocated")))


def cost_recurring_queries(queries: DataFrame, start=None, end=None, n: int = 100) -> DataFrame:
    per_hash = (in_period(queries, start, end).groupBy("query_hash")
                .agg(F.count(F.lit(1)).alias("runs"),
                     F.sum("credits_attributed_compute").alias("credits"),
                     (F.sum("total_elapsed_ms") / 1000.0).alias("total_elapsed_s"),
                     (F.avg("total_elapsed_ms") / 1000.0).alias("avg_elapsed_s")))
    ranked = top_k(per_hash, [F.desc_nulls_last("credits"), F.asc("query_hash")], n)
    return ranked.select("rank", "query_hash", "runs", "credits", "total_elapsed_s", "avg_elapsed_s")


def cost_root_query(queries: DataFrame) -> DataFrame:
    return (queries.groupBy(F.coalesce("root_query_id", "query_id").alias("root"))
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.coalesce(F.sum("credits_attributed_compute"), F.lit(0.0)).alias("credits")))


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)


def cost_unit_economics(queries: DataFrame, metering: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("start_time"), "month").alias("month")
    q = queries.groupBy(month, "warehouse_id").agg(
        (F.sum("bytes_scanned") / TIB).alias("tb_scanned"),
        (F.sum("total_elapsed_ms") / 3.6e6).alias("query_hours"),
        F.countDistinct("user_name").alias("active_users"),
        F.count(F.lit(1)).alias("queries"))
    m = metering.groupBy(month, "warehouse_id").agg(
        F.sum("credits_used").alias("credits"),
        F.sum("credits_attributed_compute_queries").alias("attributed"))
    both = q.join(m, ["month", "warehouse_id"], "full")
    return both.select(
        "month", "warehouse_id", "tb_scanned", "query_hours", "active_users", "queries", "credits",
        _ratio(F.col("credits"), F.col("tb_scanned")).alias("credits_per_tb"),
        _ratio(1000.0 * F.col("credits"), F.col("queries")).alias("credits_per_1k_queries"),
        F.when(F.col("credits").isNull() | (F.col("credits") == 0) | F.col("attributed").isNull(),
               F.lit(None).cast("double"))
         .otherwise(100.0 - 100.0 * F.col("attributed") / F.col("credits")).alias("idle_pct"))


def cost_consolidation(metering: DataFrame, start=None, end=None) -> DataFrame:
    """Exact interpolated p80 / p95 of hourly load per warehouse and a merge recommendation.

    Exact percentiles hold one group's values in memory; a group is one warehouse's
    hours, which is bounded by the calendar, not by the data volume.
    """
    load = F.col("avg_running") + F.col("avg_queued_load")
    per = (in_period(metering, start, end).groupBy("warehouse_id")
           .agg(F.max("warehouse_name").alias("warehouse_name"),
                F.percentile(load, 0.8).alias("p80_load"),
                F.percentile(load, 0.95).alias("p95_load"),
                F.sum("credits_used").alias("credits")))
    rec = (F.when(F.col("p95_load") < 1, F.lit("consolidate_high_confidence"))
            .when(F.col("p80_load") < 1, F.lit("consolidate_low_confidence"))
            .otherwise(F.lit("keep")))
    return per.select("warehouse_id", "warehouse_name", "p80_load", "p95_load", "credits",
                      rec.alias("recommendation"))


def cost_underutilized(metering: DataFrame, as_of=None, limit_pct: float = 30.0) -> DataFrame:
    """Warehouses whose median positive utilisation over the 7 days before ``as_of`` is low."""
    if as_of is None:
        bounds = metering.agg((F.max("start_time") + F.expr("INTERVAL 1 HOUR")).alias("_as_of"))
    else:
        bounds = metering.sparkSession.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("_as_of"))
    windowed = (metering.crossJoin(F.broadcast(bounds))
                .filter((F.col("start_time") >= F.col("_as_of") - F.expr("INTERVAL 7 DAYS"))
                        & (F.col("start_time") < F.col("_as_of"))))
    util = F.when(F.col("credits_used_compute") > 0,
                  100.0 * F.col("credits_attributed_compute_queries") / F.col("credits_used_compute"))
    positive = F.when(util > 0, util)
    return (windowed.groupBy("warehouse_id")
            .agg(F.percentile(positive, 0.5).alias("median_utilization"),
                 F.sum("credits_used").alias("credits"))
            .filter(F.col("median_utilization") < limit_pct))


def cost_by_principal(queries: DataFrame, start=None, end=None) -> DataFrame:
    ok = in_period(queries, start, end).filter(F.col("execution_status") == "SUCCESS")
    null = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("user").alias("level"), F.col("user_name").alias("u"), null.alias("r")),
        F.struct(F.lit("role").alias("level"), null.alias("u"), F.col("role_name").alias("r")),
        F.struct(F.lit("user_role").alias("level"), F.col("user_name").alias("u"), F.col("role_name").alias("r")))
    grouped = (ok.select(F.explode(levels).alias("g"), "credits_attributed_compute", "total_elapsed_ms")
               .groupBy(F.col("g.level").alias("level"), F.col("g.u").alias("user_name"),
                        F.col("g.r").alias("role_name"))
               .agg(F.sum("credits_attributed_compute").alias("credits"),
                    F.count(F.lit(1)).alias("queries"),
                    (F.avg("total_elapsed_ms") / 1000.0).alias("mean_seconds")))
    total = ok.agg(F.sum("credits_attributed_compute").alias("_total"))
    return (grouped.crossJoin(F.broadcast(total))
            .select("level", "user_name", "role_name", "credits", "queries",
                    _ratio(100.0 * F.col("credits"), F.col("_total")).alias("share_pct"), "mean_seconds"))


def cost_budget_burn(metering: DataFrame, budget: float, price: float, contract_start) -> DataFrame:
    """Credits left of a contract per month, with 'overrun' and 'low' (under 10% left) flags.

    The running sum runs over one row per month, so its single window partition is
    bounded by the contract length.
    """
    contracted = budget / price
    monthly = (metering.filter(F.col("start_time") >= F.lit(contract_start).cast("timestamp_ntz"))
               .groupBy(F.trunc(F.to_date("start_time"), "month").alias("month"))
               .agg(F.sum("credits_used").alias("consumed")))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_cum = monthly.withColumn("cumulative", F.sum("consumed").over(w))
    remaining = F.lit(contracted) - F.col("cumulative")
    return with_cum.select(
        "month", "consumed", "cumulative", remaining.alias("remaining"),
        F.when(remaining < 0, F.lit("overrun")).when(remaining < 0.1 * contracted, F.lit("low"))
         .otherwise(F.lit("ok")).alias("status"))


def log_slowest_runs(queries: DataFrame, start=None, end=None, n: int = 50) -> DataFrame:
    """The n longest successful queries; scan rank = 1 + successful queries scanning more.

    The scan rank is counted for the n reported rows only: the n-row side is broadcast
    against the log, so no window orders the whole log in one task.
    """
    ok = in_period(queries, start, end).filter(F.col("execution_status") == "SUCCESS")
    longest = top_k(ok, [F.desc("total_elapsed_ms"), F.asc("query_id")], n)
    probe = longest.select("query_id", F.col("bytes_scanned").alias("_b"))
    larger = (ok.select(F.col("bytes_scanned").alias("_other"))
              .join(F.broadcast(probe), F.col("_other") > F.col("_b"))
              .groupBy("query_id").agg(F.count(F.lit(1)).alias("_above")))
    return (longest.join(larger, "query_id", "left")
            .select("rank", "query_id", "warehouse_name", "user_name", "total_elapsed_ms", "bytes_scanned",
                    (F.coalesce("_above", F.lit(0)) + 1).cast("int").alias("scan_rank"), "bytes_spilled"))


def log_latency_buckets(queries: DataFrame, start=None, end=None) -> DataFrame:
    ms = F.col("total_elapsed_ms")
    band = (F.when(ms <= 1000, F.lit("<=1s")).when(ms <= 60000, F.lit("<=1m"))
             .when(ms <= 300000, F.lit("<=5m")).otherwise(F.lit(">5m")))
    return (in_period(queries, start, end).groupBy("warehouse_id", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("queries")))


def log_queue_load(metering: DataFrame) -> DataFrame:
    return (metering.groupBy("warehouse_id", F.to_date("start_time").alias("day"))
            .agg(F.sum("avg_running").alias("running"),
                 (F.sum("avg_queued_load") + F.sum("avg_queued_provisioning") + F.sum("avg_blocked"))
                 .alias("queued"))
            .filter(F.col("queued") > 0))


def latency_percentiles_approx(queries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p80 / p95 latency per warehouse and day (mergeable sketches)."""
    pct = F.percentile_approx("total_elapsed_ms", [0.5, 0.8, 0.95], accuracy)
    return (queries.groupBy("warehouse_id", F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("queries"), pct.alias("_p"))
            .select("warehouse_id", "day", "queries",
                    F.col("_p")[0].cast("bigint").alias("p50_ms"),
                    F.col("_p")[1].cast("bigint").alias("p80_ms"),
                    F.col("_p")[2].cast("bigint").alias("p95_ms")))


def usage_daily_trend(metering: DataFrame) -> DataFrame:
    """Daily credits per warehouse, share of the day, and trailing 7-day mean (gaps as 0)."""
    daily = (metering.groupBy("warehouse_id", F.to_date("start_time").alias("day"))
             .agg(F.sum("credits_used").alias("credits")))
    per_day = daily.groupBy("day").agg(F.sum("credits").alias("_day_total"))
    w = (Window.partitionBy("warehouse_id").orderBy(F.unix_date("day"))
         .rangeBetween(-6, Window.currentRow))
    return (daily.join(per_day, "day")
            .select("warehouse_id", "day", "credits",
                    _ratio(100.0 * F.col("credits"), F.col("_day_total")).alias("share_pct"),
                    (F.sum("credits").over(w) / 7.0).alias("avg7")))


def model_usage(calls: DataFrame, assistant: DataFrame, usd_per_credit: float = 3) -> DataFrame:
    """Credits, tokens, calls and price per language-model function and model, over two logs.

    ``calls`` has one row per model call (function_name, model_name, credits, tokens). ``assistant`` has
    one row per user and hour (request_count, credits); its requests count as tokens. A null model is a
    group of its own.
    """
    rows = calls.select(F.lit("functions").alias("service"), F.lower(F.trim("function_name")).alias("function_name"), "model_name",
                        "credits", "tokens").unionAll(
        assistant.select(F.lit("assistant"), F.lit("assistant"), F.lit(None).cast("string"), "credits", "request_count"))
    return (rows.groupBy("service", "function_name", "model_name")
            .agg(F.coalesce(F.sum("credits"), F.lit(0.0)).alias("credits"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
                 F.count("*").alias("calls")).withColumn("cost_usd", F.col("credits") * usd_per_credit))


def _q(spark, d):
    return read_table(spark, d, "query_history")


def _m(spark, d):
    return read_table(spark, d, "warehouse_metering")


def cost_by_name_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_by_name_prefix(_m(spark, tables_dir))


def cost_by_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_by_tag(_q(spark, tables_dir))


def cost_proportional_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_proportional(_q(spark, tables_dir), _m(spark, tables_dir))


def cost_recurring_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_recurring_queries(_q(spark, tables_dir))


def cost_root_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_root_query(_q(spark, tables_dir))


def cost_unit_economics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_unit_economics(_q(spark, tables_dir), _m(spark, tables_dir))


def cost_consolidation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_consolidation(_m(spark, tables_dir))


def cost_underutilized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_underutilized(_m(spark, tables_dir))


def cost_by_principal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_by_principal(_q(spark, tables_dir))


# Contract used by the registered budget report: 200,000 money units at 2.5 per credit
# from the first day of the logs.
BUDGET = 200000.0
PRICE_PER_CREDIT = 2.5
CONTRACT_START = "2024-01-01"


def cost_budget_burn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_budget_burn(_m(spark, tables_dir), BUDGET, PRICE_PER_CREDIT, CONTRACT_START)


def log_slowest_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_slowest_runs(_q(spark, tables_dir))


def log_latency_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_latency_buckets(_q(spark, tables_dir))


def log_queue_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_queue_load(_m(spark, tables_dir))


def latency_percentiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_percentiles_approx(_q(spark, tables_dir))


def usage_daily_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_daily_trend(_m(spark, tables_dir))


COST_BY_NAME_PREFIX_SQL = """
SELECT CASE WHEN strpos(warehouse_name, '_') > 0 THEN split_part(warehouse_name, '_', 1)
            ELSE 'others' END AS team,
       sum(credits_used) AS credits, sum(credits_used_compute) AS compute_credits
FROM warehouse_metering GROUP BY 1"""

COST_BY_TAG_SQL = """
SELECT CASE WHEN query_tag IS NULL OR query_tag = '' THEN 'untagged' ELSE query_tag END AS tag,
       coalesce(sum(credits_attributed_compute), 0.0) AS credits, count(*) AS queries
FROM query_history GROUP BY 1"""

COST_PROPORTIONAL_SQL = """
WITH bill AS (SELECT warehouse_id, sum(credits_used) AS bill FROM warehouse_metering GROUP BY 1),
users AS (
  SELECT warehouse_id, user_name, sum(credits_attributed_compute) AS attributed
  FROM query_history GROUP BY 1, 2 HAVING sum(credits_attributed_compute) > 0),
totals AS (SELECT warehouse_id, sum(attributed) AS t FROM users GROUP BY 1)
SELECT u.warehouse_id, u.user_name, u.attributed,
       coalesce(b.bill, 0.0) * u.attributed / t.t AS allocated
FROM users u JOIN totals t USING (warehouse_id) LEFT JOIN bill b USING (warehouse_id)"""

COST_RECURRING_QUERIES_SQL = """
WITH h AS (
  SELECT query_hash, count(*) AS runs, sum(credits_attributed_compute) AS credits,
         sum(total_elapsed_ms) / 1000.0 AS total_elapsed_s, avg(total_elapsed_ms) / 1000.0 AS avg_elapsed_s
  FROM query_history GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY credits DESC NULLS LAST, query_hash) AS INTEGER) AS rank FROM h)
SELECT rank, query_hash, runs, credits, CAST(total_elapsed_s AS DOUBLE) AS total_elapsed_s,
       CAST(avg_elapsed_s AS DOUBLE) AS avg_elapsed_s
FROM r WHERE rank <= 100"""

COST_ROOT_QUERY_SQL = """
SELECT coalesce(root_query_id, query_id) AS root, count(*) AS queries,
       coalesce(sum(credits_attributed_compute), 0.0) AS credits
FROM query_history GROUP BY 1"""

COST_UNIT_ECONOMICS_SQL = """
WITH q AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, warehouse_id,
         sum(bytes_scanned) / 1099511627776.0 AS tb_scanned, sum(total_elapsed_ms) / 3.6e6 AS query_hours,
         count(DISTINCT user_name) AS active_users, count(*) AS queries
  FROM query_history GROUP BY 1, 2),
m AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, warehouse_id,
         sum(credits_used) AS credits, sum(credits_attributed_compute_queries) AS attributed
  FROM warehouse_metering GROUP BY 1, 2)
SELECT coalesce(q.month, m.month) AS month, coalesce(q.warehouse_id, m.warehouse_id) AS warehouse_id,
       CAST(q.tb_scanned AS DOUBLE) AS tb_scanned, CAST(q.query_hours AS DOUBLE) AS query_hours,
       q.active_users, q.queries, m.credits,
       CASE WHEN q.tb_scanned IS NULL OR q.tb_scanned = 0 THEN NULL ELSE m.credits / q.tb_scanned END AS credits_per_tb,
       CASE WHEN q.queries IS NULL OR q.queries = 0 THEN NULL ELSE 1000.0 * m.credits / q.queries END AS credits_per_1k_queries,
       CASE WHEN m.credits IS NULL OR m.credits = 0 OR m.attributed IS NULL THEN NULL
            ELSE 100.0 - 100.0 * m.attributed / m.credits END AS idle_pct
FROM q FULL JOIN m ON q.month = m.month AND q.warehouse_id = m.warehouse_id"""

COST_CONSOLIDATION_SQL = """
SELECT warehouse_id, max(warehouse_name) AS warehouse_name,
       quantile_cont(avg_running + avg_queued_load, 0.8) AS p80_load,
       quantile_cont(avg_running + avg_queued_load, 0.95) AS p95_load,
       sum(credits_used) AS credits,
       CASE WHEN quantile_cont(avg_running + avg_queued_load, 0.95) < 1 THEN 'consolidate_high_confidence'
            WHEN quantile_cont(avg_running + avg_queued_load, 0.8) < 1 THEN 'consolidate_low_confidence'
            ELSE 'keep' END AS recommendation
FROM warehouse_metering GROUP BY warehouse_id"""

COST_UNDERUTILIZED_SQL = """
WITH b AS (SELECT max(start_time) + INTERVAL 1 HOUR AS as_of FROM warehouse_metering),
w AS (SELECT m.* FROM warehouse_metering m, b
      WHERE m.start_time >= b.as_of - INTERVAL 7 DAY AND m.start_time < b.as_of),
g AS (
  SELECT warehouse_id,
         quantile_cont(CASE WHEN credits_used_compute > 0
                             AND 100.0 * credits_attributed_compute_queries / credits_used_compute > 0
                            THEN 100.0 * credits_attributed_compute_queries / credits_used_compute END, 0.5)
           AS median_utilization,
         sum(credits_used) AS credits
  FROM w GROUP BY 1)
SELECT * FROM g WHERE median_utilization < 30"""

COST_BY_PRINCIPAL_SQL = """
WITH ok AS (SELECT * FROM query_history WHERE execution_status = 'SUCCESS'),
t AS (SELECT sum(credits_attributed_compute) AS total FROM ok),
g AS (
  SELECT 'user' AS level, user_name, CAST(NULL AS VARCHAR) AS role_name, sum(credits_attributed_compute) AS credits,
         count(*) AS queries, avg(total_elapsed_ms) / 1000.0 AS mean_seconds FROM ok GROUP BY user_name
  UNION ALL
  SELECT 'role', NULL, role_name, sum(credits_attributed_compute), count(*), avg(total_elapsed_ms) / 1000.0
  FROM ok GROUP BY role_name
  UNION ALL
  SELECT 'user_role', user_name, role_name, sum(credits_attributed_compute), count(*),
         avg(total_elapsed_ms) / 1000.0 FROM ok GROUP BY user_name, role_name)
SELECT level, user_name, role_name, credits, queries,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL ELSE 100.0 * credits / t.total END AS share_pct,
       CAST(mean_seconds AS DOUBLE) AS mean_seconds
FROM g, t"""

COST_BUDGET_BURN_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, sum(credits_used) AS consumed
  FROM warehouse_metering WHERE start_time >= TIMESTAMP '2024-01-01' GROUP BY 1),
c AS (SELECT *, sum(consumed) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative FROM m)
SELECT month, consumed, cumulative, 80000.0 - cumulative AS remaining,
       CASE WHEN 80000.0 - cumulative < 0 THEN 'overrun' WHEN 80000.0 - cumulative < 8000.0 THEN 'low'
            ELSE 'ok' END AS status
FROM c"""

LOG_SLOWEST_RUNS_SQL = """
WITH ok AS (SELECT * FROM query_history WHERE execution_status = 'SUCCESS'),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_elapsed_ms DESC, query_id) AS INTEGER) AS rank,
             CAST(rank() OVER (ORDER BY bytes_scanned DESC) AS INTEGER) AS scan_rank FROM ok)
SELECT rank, query_id, warehouse_name, user_name, total_elapsed_ms, bytes_scanned, scan_rank, bytes_spilled
FROM r WHERE rank <= 50"""

LOG_LATENCY_BUCKETS_SQL = """
SELECT warehouse_id,
       CASE WHEN total_elapsed_ms <= 1000 THEN '<=1s' WHEN total_elapsed_ms <= 60000 THEN '<=1m'
            WHEN total_elapsed_ms <= 300000 THEN '<=5m' ELSE '>5m' END AS band,
       count(*) AS queries
FROM query_history GROUP BY 1, 2"""

LOG_QUEUE_LOAD_SQL = """
SELECT warehouse_id, CAST(start_time AS DATE) AS day, sum(avg_running) AS running,
       sum(avg_queued_load) + sum(avg_queued_provisioning) + sum(avg_blocked) AS queued
FROM warehouse_metering GROUP BY 1, 2
HAVING sum(avg_queued_load) + sum(avg_queued_provisioning) + sum(avg_blocked) > 0"""

USAGE_DAILY_TREND_SQL = """
WITH d AS (SELECT warehouse_id, CAST(start_time AS DATE) AS day, sum(credits_used) AS credits
           FROM warehouse_metering GROUP BY 1, 2)
SELECT warehouse_id, day, credits,
       100.0 * credits / sum(credits) OVER (PARTITION BY day) AS share_pct,
       sum(credits) OVER (PARTITION BY warehouse_id ORDER BY day
                          RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS avg7
FROM d"""
