"""Credit-risk provisioning and macro stress tests over the loan book.

Stress testing evaluates every loan under every scenario. The scenario table is a small
reference table; it is broadcast only after its row count is checked against
``MAX_BROADCAST_SCENARIOS``. Beyond that bound, scenarios and loans are both spread
over hash buckets and joined on the bucket, so no single task holds every pair.
Per-scenario totals are aggregated with partial aggregation, so the loan x scenario
rows are never shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import top_k_per_group
from tessera.sources.tables import read_table

# Macro factors: (column, excess as a function of the value, slope, weight). Each factor
# contributes weight x (1 + max(0, excess x slope)); their sum is the stress factor F.
FACTORS = [
    ("unemployment", lambda x: x - 10, 0.06, 0.25),
    ("inflation", lambda x: x - 6, 0.04, 0.20),
    ("gdp_growth", lambda x: 2 - x, 0.05, 0.20),
    ("policy_rate", lambda x: x - 8, 0.03, 0.15),
    ("devaluation", lambda x: x - 10, 0.02, 0.10),
    ("oil_price", lambda x: 60 - x, 0.01, 0.10),
]

# PD sensitivity to the stress factor per loan segment; other segments use 1.0.
SEGMENT_SENSITIVITY = {"housing": 0.8, "consumer": 1.3, "commercial": 1.0, "payroll": 0.7}

MAX_BROADCAST_SCENARIOS = 100_000
SCENARIO_BUCKETS = 64
# Parts of the loan book whose largest provisions bound the top exposures from below, at least.
LOAN_PARTS = 256


def distinct_loans(loans: DataFrame) -> DataFrame:
    """Loans with whole-row repeats removed and segment trimmed and lower-cased."""
    return loans.dropDuplicates(["loan_id"]).withColumn("segment", F.lower(F.trim("segment")))


def stress_factor(scenarios: DataFrame) -> DataFrame:
    """Add column ``f`` (the weighted stress factor) to the scenario table."""
    total = F.lit(0.0)
    for name, excess, slope, weight in FACTORS:
        total = total + F.lit(weight) * (1 + F.greatest(F.lit(0.0), excess(F.col(name)) * slope))
    return scenarios.withColumn("f", total)


def sensitivity(segment: F.Column) -> F.Column:
    expr = F.lit(1.0)
    for seg, s in reversed(list(SEGMENT_SENSITIVITY.items())):
        expr = F.when(segment == seg, F.lit(s)).otherwise(expr)
    return expr


def expected_loss(loans: DataFrame) -> DataFrame:
    """Provision (balance x PD x LGD) and coverage by segment and stage; null PD left out."""
    book = distinct_loans(loans).filter(F.col("pd").isNotNull())
    return (book.groupBy("segment", "stage")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("balance").alias("balance"),
                 F.sum(F.col("balance") * F.col("pd") * F.col("lgd")).alias("provision"))
            .withColumn("coverage", F.when(F.col("balance") == 0, F.lit(None).cast("double"))
                        .otherwise(F.col("provision") / F.col("balance"))))


def loans_under_scenarios(loans: DataFrame, scenarios: DataFrame, least: DataFrame | None = None) -> DataFrame:
    """Every (loan, scenario) pair with stressed PD, LGD and provision.

    With ``least`` (scenario_id, least), pairs with a smaller provision are left out, as are
    scenarios that it doesn't name.

    The scenario side is broadcast when its size is within the bound; otherwise both sides
    are assigned to hash buckets of the scenario id: each loan is replicated once per
    bucket and each scenario lives in one bucket, so the join is an equi-join on the
    bucket and its work is spread over buckets.
    """
    spark = loans.sparkSession
    sc = stress_factor(scenarios).select("scenario_id", "f")
    few = sc.count() <= MAX_BROADCAST_SCENARIOS
    if least is not None:
        sc = sc.join(least, "scenario_id")
    if few:
        pairs = loans.crossJoin(F.broadcast(sc))
    else:
        buckets = spark.range(SCENARIO_BUCKETS).withColumnRenamed("id", "_bucket")
        sc_b = sc.withColumn("_bucket", F.pmod(F.xxhash64("scenario_id"), F.lit(SCENARIO_BUCKETS)))
        pairs = loans.crossJoin(F.broadcast(buckets)).join(sc_b, "_bucket").drop("_bucket")
    s = sensitivity(F.col("segment"))
    pd_s = F.least(F.lit(1.0), F.col("pd") * (1 + (F.col("f") - 1) * s))
    lgd_s = F.least(F.lit(1.0), F.col("lgd") * (1 + 0.1 * F.greatest(F.lit(0.0), F.col("f") - 1.3)))
    stressed = (pairs.withColumn("pd_s", pd_s).withColumn("lgd_s", lgd_s)
                .withColumn("stressed_provision", F.col("balance") * F.col("pd_s") * F.col("lgd_s")))
    if least is None:
        return stressed
    return stressed.filter(F.col("least").isNull() | (F.col("stressed_provision") >= F.col("least"))).drop("least")


def severity(f: F.Column) -> F.Column:
    return (F.when(f < 1.05, F.lit("low")).when(f < 1.20, F.lit("moderate"))
             .when(f < 1.40, F.lit("high")).otherwise(F.lit("severe")))


def stress_scenarios(loans: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per scenario: factor, base and stressed provision and a severity band."""
    book = distinct_loans(loans).filter(F.col("pd").isNotNull())
    pairs = loans_under_scenarios(book, scenarios)
    return (pairs.groupBy("scenario_id", "f")
            .agg(F.sum(F.col("balance") * F.col("pd") * F.col("lgd")).alias("base_provision"),
                 F.sum("stressed_provision").alias("stressed_provision"))
            .select("scenario_id", "f", "base_provision", "stressed_provision", severity(F.col("f")).alias("severity")))


def solvency(stressed: DataFrame, tier1: float, tier2: float, rwa: float) -> DataFrame:
    """Capital ratios and compliance per scenario from base and stressed provisions."""
    extra = F.greatest(F.lit(0.0), F.col("stressed_provision") - F.col("base_provision"))
    total_ratio = 100.0 * (F.lit(tier1) + F.lit(tier2) - 0.5 * F.col("extra_provision")) / F.lit(rwa)
    tier1_ratio = 100.0 * (F.lit(tier1) - 0.3 * F.col("extra_provision")) / F.lit(rwa)
    out = (stressed.select("scenario_id", extra.alias("extra_provision"))
           .withColumn("total_ratio", total_ratio).withColumn("tier1_ratio", tier1_ratio)
           .withColumn("buffer", F.col("total_ratio") - 9.0))
    return out.withColumn("status", F.when(F.col("buffer") < 0, F.lit("breach"))
                          .when(F.col("buffer") < 2, F.lit("warning")).otherwise(F.lit("compliant")))


def stage_migration(loans: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Current stage counts and counts after stress-driven migration, per scenario.

    The counts are one row for the whole book, so pairing them with scenarios is a
    join against a single row.
    """
    book = distinct_loans(loans)
    counts = book.agg(*[F.count(F.when(F.col("stage") == k, 1)).alias(f"current{k}") for k in (1, 2, 3)])
    sc = stress_factor(scenarios).select("scenario_id", "f")
    p12 = F.least(0.5 * (F.col("f") - 1), F.lit(0.15))
    p23 = F.least(0.8 * (F.col("f") - 1), F.lit(0.25))
    moved = (sc.crossJoin(F.broadcast(counts))
             .withColumn("m12", F.floor(F.col("current1") * p12).cast("bigint"))
             .withColumn("m23", F.floor(F.col("current2") * p23).cast("bigint")))
    return moved.select("scenario_id", "current1", "current2", "current3",
                        (F.col("current1") - F.col("m12")).alias("stage1"),
                        (F.col("current2") + F.col("m12") - F.col("m23")).alias("stage2"),
                        (F.col("current3") + F.col("m23")).alias("stage3"))


def top_exposures(loans: DataFrame, scenarios: DataFrame, k: int = 15) -> DataFrame:
    """The k largest stressed provisions per scenario, with risk score and share of total.

    The pairs of loans and scenarios are never sorted or moved. The loan book is dealt into
    parts, and each part gives its total and its largest provision per scenario. The k-th of
    these largest ones is a lower bound for the top k, and only the few pairs that reach it
    are ranked.
    """
    parts = max(LOAN_PARTS, 8 * k)
    book = (distinct_loans(loans).filter(F.col("pd").isNotNull())
            .withColumn("_part", F.pmod(F.xxhash64("loan_id"), F.lit(parts)))
            .repartition(loans.sparkSession.sparkContext.defaultParallelism * 2, "_part"))
    by_part = (loans_under_scenarios(book, scenarios).groupBy("scenario_id", "_part")
               .agg(F.sum("stressed_provision").alias("_sum"), F.max("stressed_provision").alias("_most")))
    totals = by_part.groupBy("scenario_id").agg(F.sum("_sum").alias("_total"), F.collect_list("_most").alias("_most"))
    least = totals.select("scenario_id", F.get(F.sort_array("_most", asc=False), k - 1).alias("least"))
    best = top_k_per_group(loans_under_scenarios(book, scenarios, least), ["scenario_id"],
                           [F.desc("stressed_provision"), F.asc("loan_id")], k)
    risk = 100.0 * (40 * F.col("pd_s") + 30 * F.col("lgd_s") + 20 * (1 - F.col("credit_score") / 850.0)
                    + 10 * F.col("days_late") / 365.0)
    return (best.join(totals, "scenario_id")
            .select("scenario_id", "rank", "loan_id", "stressed_provision", risk.alias("risk_score"),
                    (F.col("stressed_provision") / F.col("_total")).alias("share")))


# Capital base used by the registered solvency report (money units): tier-1 and tier-2
# capital and risk-weighted assets.
TIER1_CAPITAL = 1.2e9
TIER2_CAPITAL = 3.0e8
RISK_WEIGHTED_ASSETS = 1.0e10


def _loans(spark, d):
    return read_table(spark, d, "loan_book")


def _scen(spark, d):
    return read_table(spark, d, "stress_scenarios")


def credit_expected_loss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expected_loss(_loans(spark, tables_dir))


def credit_stress_scenarios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stress_scenarios(_loans(spark, tables_dir), _scen(spark, tables_dir))


def credit_solvency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stressed = stress_scenarios(_loans(spark, tables_dir), _scen(spark, tables_dir))
    return solvency(stressed, TIER1_CAPITAL, TIER2_CAPITAL, RISK_WEIGHTED_ASSETS)


def credit_stage_migration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_migration(_loans(spark, tables_dir), _scen(spark, tables_dir))


def credit_top_exposures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_exposures(_loans(spark, tables_dir), _scen(spark, tables_dir))


_BOOK_SQL = """
book AS (SELECT DISTINCT loan_id, customer_id, lower(trim(segment)) AS segment, region, balance, stage,
                pd, lgd, credit_score, days_late, as_of_date FROM loan_book)"""

_FACTOR_SQL = """
sc AS (SELECT scenario_id,
         0.25 * (1 + greatest(0.0, (unemployment - 10) * 0.06))
       + 0.20 * (1 + greatest(0.0, (inflation - 6) * 0.04))
       + 0.20 * (1 + greatest(0.0, (2 - gdp_growth) * 0.05))
       + 0.15 * (1 + greatest(0.0, (policy_rate - 8) * 0.03))
       + 0.10 * (1 + greatest(0.0, (devaluation - 10) * 0.02))
       + 0.10 * (1 + greatest(0.0, (60 - oil_price) * 0.01)) AS f
  FROM stress_scenarios)"""

_PAIRS_SQL = """
pairs AS (
  SELECT b.*, sc.scenario_id, sc.f,
         least(1.0, b.pd * (1 + (sc.f - 1) * CASE b.segment WHEN 'housing' THEN 0.8 WHEN 'consumer' THEN 1.3
                 WHEN 'commercial' THEN 1.0 WHEN 'payroll' THEN 0.7 ELSE 1.0 END)) AS pd_s,
         least(1.0, b.lgd * (1 + 0.1 * greatest(0.0, sc.f - 1.3))) AS lgd_s
  FROM book b CROSS JOIN sc WHERE b.pd IS NOT NULL)"""

CREDIT_EXPECTED_LOSS_SQL = "WITH" + _BOOK_SQL + """
SELECT segment, stage, count(*) AS loans, sum(balance) AS balance, sum(balance * pd * lgd) AS provision,
       CASE WHEN sum(balance) = 0 THEN NULL ELSE sum(balance * pd * lgd) / sum(balance) END AS coverage
FROM book WHERE pd IS NOT NULL GROUP BY 1, 2"""

CREDIT_STRESS_SCENARIOS_SQL = "WITH" + _BOOK_SQL + "," + _FACTOR_SQL + "," + _PAIRS_SQL + """
SELECT scenario_id, f, sum(balance * pd * lgd) AS base_provision,
       sum(balance * pd_s * lgd_s) AS stressed_provision,
       CASE WHEN f < 1.05 THEN 'low' WHEN f < 1.20 THEN 'moderate' WHEN f < 1.40 THEN 'high'
            ELSE 'severe' END AS severity
FROM pairs GROUP BY scenario_id, f"""

CREDIT_SOLVENCY_SQL = "WITH" + _BOOK_SQL + "," + _FACTOR_SQL + "," + _PAIRS_SQL + """,
s AS (SELECT scenario_id, greatest(0.0, sum(balance * pd_s * lgd_s) - sum(balance * pd * lgd)) AS extra_provision
      FROM pairs GROUP BY scenario_id),
r AS (SELECT scenario_id, extra_provision,
             100.0 * (1.2e9 + 3.0e8 - 0.5 * extra_provision) / 1.0e10 AS total_ratio,
             100.0 * (1.2e9 - 0.3 * extra_provision) / 1.0e10 AS tier1_ratio FROM s)
SELECT *, total_ratio - 9.0 AS buffer,
       CASE WHEN total_ratio - 9.0 < 0 THEN 'breach' WHEN total_ratio - 9.0 < 2 THEN 'warning'
            ELSE 'compliant' END AS status
FROM r"""

CREDIT_STAGE_MIGRATION_SQL = "WITH" + _BOOK_SQL + "," + _FACTOR_SQL + """,
c AS (SELECT count(*) FILTER (WHERE stage = 1) AS current1, count(*) FILTER (WHERE stage = 2) AS current2,
             count(*) FILTER (WHERE stage = 3) AS current3 FROM book),
m AS (SELECT sc.scenario_id, c.*, CAST(floor(c.current1 * least(0.5 * (sc.f - 1), 0.15)) AS BIGINT) AS m12,
             CAST(floor(c.current2 * least(0.8 * (sc.f - 1), 0.25)) AS BIGINT) AS m23 FROM sc, c)
SELECT scenario_id, current1, current2, current3, current1 - m12 AS stage1,
       current2 + m12 - m23 AS stage2, current3 + m23 AS stage3
FROM m"""

CREDIT_TOP_EXPOSURES_SQL = "WITH" + _BOOK_SQL + "," + _FACTOR_SQL + "," + _PAIRS_SQL + """,
p AS (SELECT *, balance * pd_s * lgd_s AS stressed_provision FROM pairs),
t AS (SELECT scenario_id, sum(stressed_provision) AS total FROM p GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY scenario_id ORDER BY stressed_provision DESC, loan_id) AS INTEGER)
               AS rank FROM p)
SELECT r.scenario_id, r.rank, r.loan_id, r.stressed_provision,
       100.0 * (40 * pd_s + 30 * lgd_s + 20 * (1 - credit_score / 850.0) + 10 * days_late / 365.0) AS risk_score,
       r.stressed_provision / t.total AS share
FROM r JOIN t USING (scenario_id) WHERE r.rank <= 15"""
