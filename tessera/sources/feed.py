"""Parsing of the JSON purchase feed into typed purchases.

Each feed row holds one JSON document. It is parsed once into a variant, and typed
fields are cast out of it with ``try_variant_get``, so unreadable or incomplete
documents become nulls that route the row to quarantine instead of failing the load.
A purchase resent under a new ``feed_seq`` has the same values, so purchases are keyed
by their values and the smallest ``feed_seq`` is kept. That reduction is an aggregate
(``min`` of a struct), whose map-side partial step collapses resends before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

PURCHASE_KEY = ["custid", "prodid", "purchase_amount", "purchase_date", "quantity"]
PURCHASE_COLUMNS = ["feed_seq", "custid", "prodid", "purchase_amount", "purchase_date",
                    "quantity", "loaded_at"]


def whole_number(doc: Column, path: str) -> Column:
    """The integer at ``path``, as a number or a numeric string; null for anything else, fractions included."""
    value = F.try_variant_get(doc, path, "decimal(38,10)")
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def parse_purchases(raw: DataFrame) -> DataFrame:
    """Every feed row with its typed fields and a ``reason`` (null when the row is valid)."""
    doc = F.try_parse_json(F.col("purchase"))
    # A number or a numeric string; the cast to two decimals rounds half up.
    amount = F.try_variant_get(doc, "$.purchase_amount", "decimal(10,2)")
    typed = raw.select(
        "feed_seq", "custid", "loaded_at", "purchase",
        doc.isNull().alias("_unreadable"),
        whole_number(doc, "$.prodid").alias("prodid"),
        amount.alias("purchase_amount"),
        F.try_to_date(F.try_variant_get(doc, "$.purchase_date", "string"), "yyyy-MM-dd")
        .alias("purchase_date"),
        whole_number(doc, "$.quantity").alias("quantity"))
    reason = (F.when(F.col("_unreadable"), F.lit("unreadable document"))
               .when(F.col("prodid").isNull(), F.lit("missing prodid"))
               .when(F.col("purchase_amount").isNull(), F.lit("missing purchase_amount"))
               .when(F.col("purchase_date").isNull(), F.lit("missing purchase_date"))
               .when(F.col("quantity").isNull() | (F.col("quantity") <= 0),
                     F.lit("missing or non-positive quantity")))
    return typed.withColumn("reason", reason).drop("_unreadable")


def split_purchases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid purchases with resends dropped, quarantined rows with their reason)."""
    parsed = parse_purchases(raw)
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("feed_seq", "custid", "purchase",
                                                                  "loaded_at", "reason")
    valid = parsed.filter(F.col("reason").isNull())
    return dedupe_purchases(valid), quarantine


def dedupe_purchases(valid: DataFrame) -> DataFrame:
    """One row per purchase value tuple: the copy with the smallest ``feed_seq``."""
    first = F.min(F.struct("feed_seq", "loaded_at")).alias("_first")
    return (valid.groupBy(*PURCHASE_KEY).agg(first)
            .select(F.col("_first.feed_seq").alias("feed_seq"), "custid", "prodid", "purchase_amount",
                    "purchase_date", "quantity", F.col("_first.loaded_at").alias("loaded_at")))


def valid_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean purchases from the raw feed in ``tables_dir``, as a lazy plan."""
    return split_purchases(read_table(spark, tables_dir, "purchase_feed"))[0]


# Valid, deduplicated purchases in SQL, as a common table expression named purchases.
VALID_PURCHASES_SQL = """
parsed AS (
  SELECT feed_seq, custid, loaded_at,
         TRY_CAST(json_extract_string(purchase, '$.prodid') AS DECIMAL(38,10)) AS prodid,
         TRY_CAST(json_extract_string(purchase, '$.purchase_amount') AS DECIMAL(10,2)) AS purchase_amount,
         TRY_CAST(json_extract_string(purchase, '$.purchase_date') AS DATE) AS purchase_date,
         TRY_CAST(json_extract_string(purchase, '$.quantity') AS DECIMAL(38,10)) AS quantity
  FROM purchase_feed
  WHERE json_valid(purchase)),
purchases AS (
  SELECT min(feed_seq) AS feed_seq, custid, CAST(prodid AS BIGINT) AS prodid, purchase_amount, purchase_date,
         CAST(quantity AS BIGINT) AS quantity, arg_min(loaded_at, feed_seq) AS loaded_at
  FROM parsed
  WHERE prodid = floor(prodid) AND quantity = floor(quantity) AND purchase_amount IS NOT NULL AND purchase_date IS NOT NULL
    AND quantity > 0
  GROUP BY custid, parsed.prodid, purchase_amount, purchase_date, parsed.quantity)"""
