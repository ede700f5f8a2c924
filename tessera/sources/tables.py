"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (instead of trusting each file footer) keeps types
stable across loads and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "bank_customers": (
        "customer_id bigint, full_name string, birth_date date, gender string, "
        "country string, segment string, created_at timestamp_ntz"),
    "bank_accounts": (
        "account_id bigint, customer_id bigint, account_type string, "
        "balance decimal(12,2), opened_on date"),
    "ledger_entries": (
        "tx_id bigint, customer_id bigint, account_id bigint, tx_date date, "
        "amount decimal(12,2), tx_type string, channel string, recorded_at timestamp_ntz"),
    "card_swipes": (
        "transaction_id string, user_id bigint, session_id string, event_ts timestamp_ntz, "
        "ingest_ts timestamp_ntz, amount double, merchant string, merchant_category string, "
        "channel string, clicks bigint, logins_per_hour bigint, time_elapsed double, "
        "city string, latitude double, longitude double, is_fraud bigint"),
    "purchase_feed": (
        "feed_seq bigint, custid bigint, purchase string, loaded_at timestamp_ntz"),
    "products": (
        "pid bigint, pname string, category string, list_price double, "
        "stock decimal(10,2), stockdate date"),
    "query_history": (
        "query_id string, root_query_id string, query_hash string, warehouse_id bigint, "
        "warehouse_name string, user_name string, role_name string, query_tag string, "
        "start_time timestamp_ntz, end_time timestamp_ntz, total_elapsed_ms bigint, "
        "bytes_scanned bigint, partitions_scanned bigint, bytes_spilled bigint, "
        "execution_status string, credits_attributed_compute double"),
    "warehouse_metering": (
        "warehouse_id bigint, warehouse_name string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, credits_used double, credits_used_compute double, "
        "credits_used_cloud_services double, credits_attributed_compute_queries double, "
        "avg_running double, avg_queued_load double, avg_queued_provisioning double, "
        "avg_blocked double"),
    "loan_book": (
        "loan_id string, customer_id bigint, segment string, region string, balance double, "
        "stage bigint, pd double, lgd double, credit_score bigint, days_late bigint, "
        "as_of_date date"),
    "stress_scenarios": (
        "scenario_id string, unemployment double, inflation double, gdp_growth double, "
        "policy_rate double, devaluation double, oil_price double"),
    "churn_scores": (
        "score_id bigint, customer_id bigint, scored_at timestamp_ntz, model_version string, "
        "credit_score bigint, geography string, gender string, age bigint, tenure bigint, "
        "balance double, num_products bigint, has_card bigint, is_active bigint, "
        "est_salary double, debt_to_income double, churn_prob double, "
        "predicted_churn bigint, exited bigint"),
    "food_reviews": (
        "review_id bigint, customer_name string, truck_name string, menu_item string, "
        "review_text string, review_date date, rating bigint, language string"),
    "revenue": (
        "revenue_id bigint, day date, product_line string, region string, revenue decimal(14,2), "
        "cost decimal(14,2), forecast decimal(14,2)"),
    "campaigns": (
        "activity_id bigint, campaign_name string, channel string, region string, day date, "
        "spend decimal(12,2), impressions bigint, leads bigint, contacts bigint, "
        "opportunities array<struct<opportunity_id: bigint, owner_id: bigint, owner_hired_on: date, "
        "stage: string, amount: decimal(14,2), created_on: date, close_on: date, last_activity_on: date>>"),
    "storage_usage": (
        "table_id bigint, usage_date date, database_name string, table_name string, "
        "active_bytes bigint, history_bytes bigint, recovery_bytes bigint, clone_bytes bigint, "
        "is_deleted bigint, transfers array<struct<transfer_type: string, source_region: string, "
        "target_region: string, bytes_transferred: bigint>>"),
    "forms": (
        "document_id bigint, kind string, received_at timestamp_ntz, "
        "fields array<struct<name: string, value: string, score: double>>, verified_on date"),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root`` (one Parquet file or folder each)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-partitioned by ``key`` when its scan yields fewer partitions than cores.

    CPU-heavy row work (tokenising long texts) runs one task per input split. A table
    stored as few large row groups arrives in few splits and would keep most cores idle;
    an input that is already well split (the usual case on a cluster) is left as it is,
    so no shuffle is added there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
