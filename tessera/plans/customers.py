"""What the bank knows of its customers: one row each, and training data for the churn model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.training_sets import History, as_known
from tessera.plans.churn import latest_scores
from tessera.session import run_dir
from tessera.sources.feed import VALID_PURCHASES_SQL, valid_purchases
from tessera.sources.ingest import CLEAN_LEDGER_SQL, CLEAN_SWIPES_SQL, clean_ledger, clean_swipes
from tessera.sources.stored import StoredTable
from tessera.sources.tables import read_table

AGE_BANDS = ((18, 25), (26, 41), (42, 57), (58, 76), (77, 90))


def customer_overview(customers: DataFrame, accounts: DataFrame, swipes: DataFrame, purchases: DataFrame, loans: DataFrame,
                      scores: DataFrame, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """One row per customer: accounts, card spending, purchases, loans and churn risk.

    Each table is summed up per customer before it is joined, so none multiplies another's rows.
    Sums are 0 where there is nothing. Customers that ``customers`` lacks are left out.
    """
    spans = [(accounts, "customer_id", {"accounts": F.count("*"), "balance": F.sum("balance")}),
             (swipes.filter("amount > 0"), "user_id", {"card_spend": F.sum("amount")}),
             (purchases, "custid", {"purchases": F.count("*"), "purchase_revenue": F.sum("purchase_amount")}),
             (loans.groupBy("loan_id").agg(F.min_by(F.struct("customer_id", "balance"), F.struct("customer_id", "balance")).alias("loan"))
              .select("loan.*"), "customer_id", {"loan_balance": F.sum("balance")})]
    age = F.floor(F.months_between(F.lit(as_of), "birth_date") / 12)
    band = F.coalesce(*(F.when(age.between(low, high), f"{low}-{high}") for low, high in AGE_BANDS))
    found = customers.select("customer_id", band.alias("age_band"))
    for rows, key, sums in spans:
        per_customer = rows.groupBy(F.col(key).alias("customer_id")).agg(*(value.alias(name) for name, value in sums.items()))
        found = found.join(per_customer, "customer_id", "left")
    types = {"balance": "decimal(22,2)", "purchase_revenue": "decimal(20,2)"}
    names = [name for *_, sums in spans for name in sums]
    found = found.select("customer_id", "age_band", *(
        F.coalesce(name, F.lit(0)).cast(types.get(name, "bigint" if name in ("accounts", "purchases") else "double")).alias(name)
        for name in names))
    return found.join(latest_scores(scores).select("customer_id", "churn_prob"), "customer_id", "left")


def churn_training_set(scores: DataFrame, swipes: DataFrame, entries: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every labelled score with the customer's features as they were known when it was made."""
    labelled = scores.filter("exited is not null").select("score_id", "customer_id", "scored_at", "exited")
    found = as_known(labelled, "customer_id", "scored_at", [
        History(swipes, "user_id", "ingest_ts", {"swipes": F.lit(1).cast("bigint"), "card_spend": F.col("amount")},
                {"last_swipe": F.struct("event_ts", "transaction_id", "amount")}),
        History(entries, "customer_id", "recorded_at", {"net_flow": F.col("amount")}),
        History(purchases, "custid", "loaded_at", {"purchases": F.lit(1).cast("bigint")}, {"last_purchase_date": F.col("purchase_date")})])
    return found.select("score_id", "customer_id", "scored_at", "exited", "swipes", "card_spend", F.col("last_swipe.amount").alias("last_amount"),
                        F.col("net_flow").cast("double").alias("net_flow"), "purchases", "last_purchase_date")


def customer_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overview of all customers at the end of 2025."""
    customers, accounts, loans, scores = (read_table(spark, tables_dir, name)
                                          for name in ("bank_customers", "bank_accounts", "loan_book", "churn_scores"))
    return customer_overview(customers, accounts, clean_swipes(spark, tables_dir), valid_purchases(spark, tables_dir), loans, scores)


def churn_training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make the training set, store it as ``churn_training_set`` and return it."""
    found = churn_training_set(read_table(spark, tables_dir, "churn_scores"), clean_swipes(spark, tables_dir),
                               clean_ledger(spark, tables_dir), valid_purchases(spark, tables_dir))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    table = StoredTable(spark, f"{run_dir(spark, 'training-sets')}/churn_training_set", schema)
    table.replace(found)
    return table.read()


CUSTOMER_OVERVIEW_SQL = "WITH" + CLEAN_SWIPES_SQL + "," + VALID_PURCHASES_SQL + """,
a AS (SELECT customer_id, count(*) AS accounts, sum(balance) AS balance FROM bank_accounts GROUP BY 1),
s AS (SELECT user_id AS customer_id, sum(amount) AS card_spend FROM clean_swipes WHERE amount > 0 GROUP BY 1),
p AS (SELECT custid AS customer_id, count(*) AS purchases, sum(purchase_amount) AS revenue FROM purchases GROUP BY 1),
l AS (SELECT customer_id, sum(balance) AS loans FROM (SELECT DISTINCT loan_id, customer_id, balance FROM loan_book) GROUP BY 1),
c AS (SELECT customer_id, churn_prob FROM churn_scores
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1),
b AS (SELECT customer_id, date_sub('year', birth_date, DATE '2025-12-31') AS age FROM bank_customers)
SELECT customer_id, CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 41 THEN '26-41' WHEN age BETWEEN 42 AND 57
       THEN '42-57' WHEN age BETWEEN 58 AND 76 THEN '58-76' WHEN age BETWEEN 77 AND 90 THEN '77-90' END AS age_band,
       coalesce(accounts, 0) AS accounts, coalesce(balance, 0) AS balance, coalesce(card_spend, 0) AS card_spend,
       coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS purchase_revenue, coalesce(loans, 0) AS loan_balance, churn_prob
FROM b LEFT JOIN a USING (customer_id) LEFT JOIN s USING (customer_id) LEFT JOIN p USING (customer_id)
LEFT JOIN l USING (customer_id) LEFT JOIN c USING (customer_id)"""

CHURN_TRAINING_SET_SQL = "WITH" + CLEAN_SWIPES_SQL + "," + CLEAN_LEDGER_SQL + "," + VALID_PURCHASES_SQL + """,
spine AS (SELECT score_id, customer_id, scored_at, exited FROM churn_scores WHERE exited IS NOT NULL),
s AS (SELECT score_id, count(*) AS swipes, sum(amount) AS card_spend,
             arg_max(amount, (event_ts, transaction_id)) AS last_amount
      FROM spine JOIN clean_swipes ON user_id = customer_id AND ingest_ts <= scored_at GROUP BY 1),
e AS (SELECT score_id, sum(amount) AS net_flow
      FROM spine JOIN clean_ledger l ON l.customer_id = spine.customer_id AND recorded_at <= scored_at GROUP BY 1),
p AS (SELECT score_id, count(*) AS purchases, max(purchase_date) AS last_purchase_date
      FROM spine JOIN purchases ON custid = customer_id AND loaded_at <= scored_at GROUP BY 1)
SELECT spine.*, coalesce(swipes, 0) AS swipes, coalesce(card_spend, 0) AS card_spend, last_amount,
       coalesce(net_flow, 0)::DOUBLE AS net_flow, coalesce(purchases, 0) AS purchases, last_purchase_date
FROM spine LEFT JOIN s USING (score_id) LEFT JOIN e USING (score_id) LEFT JOIN p USING (score_id)"""
