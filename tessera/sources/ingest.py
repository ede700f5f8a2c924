"""Batch ingestion of the raw feeds into clean tables with a quarantine side output.

Each ``clean_*`` function is a pure DataFrame transform returning ``(clean, quarantine)``;
the ``ingest_*`` functions write both to a target folder. Writes use overwrite mode on
a target derived from the input, so re-running a load over the same input produces the
same table (idempotent).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import first_per_key
from tessera.sources.tables import read_table

SWIPE_COLUMNS = [
    "transaction_id", "user_id", "session_id", "event_ts", "ingest_ts", "amount", "merchant",
    "merchant_category", "channel", "clicks", "logins_per_hour", "time_elapsed", "city",
    "latitude", "longitude", "is_fraud",
]

# The ledger's known transaction types, after trimming and lower-casing.
LEDGER_TX_TYPES = ["deposit", "withdrawal", "card payment", "transfer", "fee"]


def clean_card_swipes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, one row per transaction; resends collapse to the earliest ingest.

    A row is valid with transaction_id, user_id, event_ts and amount present. Among valid
    rows of one transaction the earliest ``ingest_ts`` wins (resends differ only there;
    the remaining columns make the order total). Merchant is trimmed, channel trimmed
    and lower-cased. Invalid rows whose transaction has no valid row are quarantined.

    Few transactions are sent twice, so rows are dealt out by transaction before they are
    sorted; looking for resends in each input split first would sort whole splits for nothing.
    """
    valid_cond = (F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull()
                  & F.col("event_ts").isNotNull() & F.col("amount").isNotNull())
    valid = raw.filter(valid_cond)
    clean = (first_per_key(valid.repartition("transaction_id"), ["transaction_id"],
                           ["ingest_ts", "event_ts", "user_id", "amount", "session_id", "merchant"])
             .withColumn("merchant", F.trim("merchant"))
             .withColumn("channel", F.lower(F.trim("channel")))
             .select(*SWIPE_COLUMNS))
    reason = (F.when(F.col("transaction_id").isNull(), F.lit("missing transaction_id"))
               .when(F.col("user_id").isNull(), F.lit("missing user_id"))
               .when(F.col("event_ts").isNull(), F.lit("missing event_ts"))
               .otherwise(F.lit("missing amount")))
    invalid = raw.filter(~valid_cond)
    rescued_ids = valid.select("transaction_id").distinct()
    quarantine = (invalid.join(rescued_ids, "transaction_id", "left_anti")
                  .withColumn("reason", reason))
    return clean, quarantine


def clean_ledger_entries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per tx_id with a known, normalised type; unknown or null types quarantined.

    Replayed batches repeat whole rows, so any copy of a tx_id stands for the entry; the
    smallest by the remaining columns is kept so the choice is deterministic.
    """
    normalised = raw.withColumn("tx_type", F.lower(F.trim("tx_type")))
    known = F.col("tx_type").isin(*LEDGER_TX_TYPES)
    valid = normalised.filter(known)
    clean = first_per_key(valid, ["tx_id"],
                          ["recorded_at", "tx_date", "amount", "customer_id", "account_id", "channel"])
    quarantine = (normalised.filter(~known | F.col("tx_type").isNull())
                  .withColumn("reason", F.when(F.col("tx_type").isNull(), F.lit("missing tx_type"))
                              .otherwise(F.lit("unknown tx_type"))))
    return clean.select(*raw.columns), quarantine


# The same cleaning stated in SQL, as a common table expression named clean_swipes.
CLEAN_SWIPES_SQL = """
clean_swipes AS (
  SELECT transaction_id, user_id, session_id, event_ts, ingest_ts, amount,
         trim(merchant) AS merchant, merchant_category, lower(trim(channel)) AS channel,
         clicks, logins_per_hour, time_elapsed, city, latitude, longitude, is_fraud
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingest_ts NULLS FIRST, event_ts NULLS FIRST, user_id NULLS FIRST,
                 amount NULLS FIRST, session_id NULLS FIRST, merchant NULLS FIRST) AS rn
    FROM card_swipes
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL
      AND event_ts IS NOT NULL AND amount IS NOT NULL)
  WHERE rn = 1)"""

# Clean ledger entries in SQL, as a common table expression named clean_ledger.
CLEAN_LEDGER_SQL = """
clean_ledger AS (
  SELECT tx_id, customer_id, account_id, tx_date, amount, tx_type, channel, recorded_at
  FROM (
    SELECT tx_id, customer_id, account_id, tx_date, amount, lower(trim(tx_type)) AS tx_type,
           channel, recorded_at,
           row_number() OVER (
             PARTITION BY tx_id
             ORDER BY recorded_at NULLS FIRST, tx_date NULLS FIRST, amount NULLS FIRST,
                      customer_id NULLS FIRST, account_id NULLS FIRST, channel NULLS FIRST) AS rn
    FROM ledger_entries
    WHERE lower(trim(tx_type)) IN ('deposit', 'withdrawal', 'card payment', 'transfer', 'fee'))
  WHERE rn = 1)"""

INGEST_CARD_SWIPES_SQL = "WITH" + CLEAN_SWIPES_SQL + "\nSELECT * FROM clean_swipes"

INGEST_LEDGER_ENTRIES_SQL = "WITH" + CLEAN_LEDGER_SQL + "\nSELECT * FROM clean_ledger"


def _write_pair(clean: DataFrame, quarantine: DataFrame, target: str) -> None:
    clean.write.mode("overwrite").parquet(os.path.join(target, "clean"))
    quarantine.write.mode("overwrite").parquet(os.path.join(target, "quarantine"))


def ingest_card_swipes(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Load raw swipes from ``tables_dir`` and write clean and quarantine tables to ``target``."""
    clean, quarantine = clean_card_swipes(read_table(spark, tables_dir, "card_swipes"))
    _write_pair(clean, quarantine, target)
    return spark.read.parquet(os.path.join(target, "clean"))


def ingest_ledger_entries(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Load the raw ledger and write clean and quarantine tables to ``target``."""
    clean, quarantine = clean_ledger_entries(read_table(spark, tables_dir, "ledger_entries"))
    _write_pair(clean, quarantine, target)
    return spark.read.parquet(os.path.join(target, "clean"))


def clean_swipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean swipes as a lazy plan over the raw table (no write), for downstream jobs."""
    return clean_card_swipes(read_table(spark, tables_dir, "card_swipes"))[0]


def clean_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ledger entries as a lazy plan over the raw table."""
    return clean_ledger_entries(read_table(spark, tables_dir, "ledger_entries"))[0]


def ingest_card_swipes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the swipe load into a fresh folder under the shared folder; return the clean table."""
    from tessera.session import run_dir
    return ingest_card_swipes(spark, tables_dir, run_dir(spark, "ingest_card_swipes"))


def ingest_ledger_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ledger load into a fresh folder under the shared folder; return the clean table."""
    from tessera.session import run_dir
    return ingest_ledger_entries(spark, tables_dir, run_dir(spark, "ingest_ledger_entries"))
