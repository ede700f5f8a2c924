"""Bookkeeping over the clean ledger: missing accounts filled in, and the numbered journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.corrections import update_from
from tessera.operators.numbering import number_rows, with_uuid
from tessera.session import run_dir
from tessera.sources.ingest import CLEAN_LEDGER_SQL, clean_ledger
from tessera.sources.stored import StoredTable
from tessera.sources.tables import SCHEMAS, read_table


def only_accounts(accounts: DataFrame) -> DataFrame:
    """(customer_id, account_id) of the customers with exactly one account."""
    return (accounts.groupBy("customer_id").agg(F.count("*").alias("accounts"), F.min("account_id").alias("account_id"))
            .filter("accounts = 1").drop("accounts"))


def repair_accounts(table: StoredTable, accounts: DataFrame) -> DataFrame:
    """Give entries without an account their customer's only one, in the stored table.

    Returns the table's entries with ``repaired``, true where an account was filled in. Nothing else changes.
    """
    repaired = update_from(table.read(), only_accounts(accounts), ["customer_id"], ["account_id"],
                           where=F.col("account_id").isNull(), changed="repaired")
    path = run_dir(table.spark, "repaired-entries")
    repaired.write.parquet(path)
    found = table.spark.read.parquet(path)
    table.replace(found)
    return found


def journal(entries: DataFrame, no_account: int = 0) -> DataFrame:
    """All entries in booking order, numbered from 1 without gaps, with the total carried forward.

    Entries without an account get ``no_account``. The result is stored, so the random ``entry_uuid``
    of an entry stays the same.
    """
    entries = entries.select("tx_id", F.coalesce("account_id", F.lit(no_account)).alias("account_id"), "recorded_at", "amount")
    numbered = with_uuid(number_rows(entries, ["recorded_at", "tx_id"], name="entry_no", totals={"running_total": "amount"}), "entry_uuid")
    path = run_dir(entries.sparkSession, "journal")
    numbered.select("entry_no", "entry_uuid", "tx_id", "account_id", "recorded_at", "amount",
                    F.col("running_total").cast("decimal(22,2)").alias("running_total")).write.parquet(path)
    return entries.sparkSession.read.parquet(path)


def account_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean entries, then fill in missing accounts there."""
    table = StoredTable(spark, run_dir(spark, "entries"), SCHEMAS["ledger_entries"])
    table.replace(clean_ledger(spark, tables_dir))
    return repair_accounts(table, read_table(spark, tables_dir, "bank_accounts"))


def journal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The journal of all clean entries."""
    return journal(clean_ledger(spark, tables_dir))


ACCOUNT_REPAIR_SQL = "WITH" + CLEAN_LEDGER_SQL + """,
single AS (SELECT customer_id, min(account_id) AS only_account FROM bank_accounts GROUP BY customer_id HAVING count(*) = 1)
SELECT tx_id, customer_id, coalesce(account_id, only_account) AS account_id, tx_date, amount, tx_type, channel, recorded_at,
       account_id IS NULL AND only_account IS NOT NULL AS repaired
FROM clean_ledger LEFT JOIN single USING (customer_id)"""

# Everything but the random UUIDs.
JOURNAL_SQL = "WITH" + CLEAN_LEDGER_SQL + """
SELECT row_number() OVER entries AS entry_no, tx_id, coalesce(account_id, 0) AS account_id, recorded_at, amount,
       sum(amount) OVER (entries ROWS UNBOUNDED PRECEDING) AS running_total
FROM clean_ledger WINDOW entries AS (ORDER BY recorded_at, tx_id)"""
