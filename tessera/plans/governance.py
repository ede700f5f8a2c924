"""Data governance: constraint and load audits, column profiles, sensitive-column
classification, partitioned table writes and synthetic look-alike tables.

Audits run one aggregation per table (all checks of a table share a scan) and
anti-joins for references. Column classification reads each table once, computing
the share of values matching every pattern for every column in a single aggregate.
The synthesizer keeps each column's distribution, drawing values by a hash of the row
and column through inverse CDFs held as small literal arrays (quantiles for numbers,
frequency tables for categorical text), so generation is a projection with no
join, shuffle or driver-side row loop.
"""

from __future__ import annotations

import os
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.keys import top_k_per_group
from tessera.session import run_dir
from tessera.sources.ingest import clean_swipes
from tessera.sources.tables import read_table

# Declared keys: table -> primary key column.
PRIMARY_KEYS = {"bank_customers": "customer_id", "bank_accounts": "account_id", "ledger_entries": "tx_id",
                "card_swipes": "transaction_id", "loan_book": "loan_id"}
# Tables whose customer column must not be null: table -> column.
NOT_NULL = {"bank_customers": "customer_id", "bank_accounts": "customer_id", "ledger_entries": "customer_id",
            "loan_book": "customer_id"}
# References: (table, column, parent table, parent column).
REFERENCES = [
    ("bank_accounts", "customer_id", "bank_customers", "customer_id"),
    ("ledger_entries", "customer_id", "bank_customers", "customer_id"),
    ("card_swipes", "user_id", "bank_customers", "customer_id"),
    ("purchase_feed", "custid", "bank_customers", "customer_id"),
    ("loan_book", "customer_id", "bank_customers", "customer_id"),
    ("ledger_entries", "account_id", "bank_accounts", "account_id"),
]


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of primary keys, not-null columns and references, one row per check."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name in sorted(set(PRIMARY_KEYS) | set(NOT_NULL)):
        df = tables[name]
        aggs = []
        if name in PRIMARY_KEYS:
            key = PRIMARY_KEYS[name]
            aggs.append((F.count(F.lit(1)) - F.count_distinct(key)).alias("pk"))
        if name in NOT_NULL:
            aggs.append(F.count_if(F.col(NOT_NULL[name]).isNull()).alias("nn"))
        r = df.agg(*aggs).first()
        if name in PRIMARY_KEYS:
            rows.append((name, PRIMARY_KEYS[name], "primary_key", int(r["pk"])))
        if name in NOT_NULL:
            rows.append((name, NOT_NULL[name], "not_null", int(r["nn"])))
    checks = spark.createDataFrame(rows, "table_name string, column_name string, check string, violations bigint")
    refs = []
    for table, col, parent, pcol in REFERENCES:
        orphans = (tables[table].select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull())
                   .join(tables[parent].select(F.col(pcol).alias("_k")).distinct(), "_k", "left_anti")
                   .agg(F.count(F.lit(1)).alias("violations"))
                   .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                           F.lit(f"references {parent}.{pcol}").alias("check"), "violations"))
        refs.append(orphans)
    out = checks
    for r in refs:
        out = out.unionByName(r)
    return out


AUDITED_TABLES = ["bank_customers", "bank_accounts", "ledger_entries", "card_swipes", "purchase_feed", "products",
                  "query_history", "warehouse_metering", "loan_book", "stress_scenarios", "churn_scores",
                  "food_reviews"]


def load_audit(spark: SparkSession, tables_dir: str, names=None) -> DataFrame:
    """Row counts of the named tables as stored, as one union of counts."""
    parts = [read_table(spark, tables_dir, n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n in (names or AUDITED_TABLES)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DESCRIBED_LOAN_COLUMNS = ["balance", "stage", "pd", "lgd", "credit_score", "days_late"]


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min, max and null count per numeric column, in one pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.count_if(x.isNull()).alias(f"{c}__nulls")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("count"),
                              F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                              F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                              F.col(f"{c}__nulls").alias("nulls")) for c in columns])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


# Privacy categories: (category, value pattern, column-name hint, tag, evidence). Evidence is
# "values" (the pattern alone decides, text columns only), "both" (pattern and name hint)
# or "name" (the name hint alone).
SENSITIVE_CATEGORIES = [
    ("email", r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+$", r"mail", "pii:contact", "values"),
    ("phone", r"^\+?[0-9][0-9 ()-]{7,17}[0-9]$", r"phone|tel|movil", "pii:contact", "values"),
    ("date_of_birth", r"^(19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]$", r"birth|nacim|dob", "pii:sensitive", "both"),
    ("name", r"^\s*[A-Za-zÀ-ÿ'.-]+(\s+[A-Za-zÀ-ÿ'.-]+){1,3}\s*$", r"name|nombre", "pii:identity", "both"),
    ("id", r"^[0-9A-Za-z-]{4,}$", r"(^|_)id$|_id_|key", "identifier", "name"),
]
# Share of non-null values a pattern must match to count as evidence.
MATCH_SHARE = 0.8


def classify_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """A privacy category and tag per column of each table ('none' / 'public' otherwise).

    Per column: the share of non-null values (as text) matching each category's
    pattern, all from one aggregate per table. Categories are tried in the listed order
    and need their kind of evidence: e-mail and phone patterns decide on their own, but
    only for text columns (numbers and dates also look like phone numbers); birth dates
    and names need both the pattern and a hint in the column name; identifiers need the
    name hint.
    """
    spark = next(iter(tables.values())).sparkSession
    results = []
    for table, df in sorted(tables.items()):
        aggs = []
        for c in df.columns:
            txt = F.col(c).cast("string")
            for cat, pattern, _, _, _ in SENSITIVE_CATEGORIES:
                aggs.append(F.avg(F.when(txt.isNotNull(), txt.rlike(pattern).cast("double"))).alias(f"{c}__{cat}"))
        r = df.agg(*aggs).first()
        types = dict(df.dtypes)
        for c in df.columns:
            chosen, share, tag = "none", None, "public"
            for cat, _, hint, cat_tag, evidence in SENSITIVE_CATEGORIES:
                v = r[f"{c}__{cat}"]
                by_values = v is not None and v >= MATCH_SHARE
                by_name = re.search(hint, c.lower()) is not None
                if evidence == "values":
                    ok = by_values and types[c] == "string"
                elif evidence == "both":
                    ok = by_values and by_name
                else:
                    ok = by_name
                if ok:
                    chosen, share, tag = cat, (float(v) if v is not None else None), cat_tag
                    break
            results.append((table, c, chosen, tag, share))
    return spark.createDataFrame(results, "table_name string, column_name string, category string, tag string, "
                                          "match_share double")


def write_partitioned_swipes(swipes: DataFrame, target: str, months: list | None = None) -> DataFrame:
    """Write swipes partitioned by event month and clustered by user; return the read-back rows.

    Within each month the rows are range-partitioned and sorted by user_id, so files
    hold narrow user ranges and Parquet min/max statistics prune user lookups. Dynamic
    partition overwrite replaces only the months present in the written rows; passing
    ``months`` restricts the write to those months.
    """
    rows = swipes.withColumn("event_month", F.trunc(F.to_date("event_ts"), "month"))
    if months is not None:
        rows = rows.filter(F.col("event_month").isin(*months))
    spark = swipes.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (rows.repartitionByRange("event_month", "user_id").sortWithinPartitions("event_month", "user_id")
         .write.mode("overwrite").partitionBy("event_month").parquet(target))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.parquet(target).select("transaction_id", "user_id", "event_ts", "amount", "event_month")


QUANTILES = 100
# Text columns that synthetic tables draw from the original values.
CUSTOMER_CATEGORIES = ["gender", "country", "segment"]
LEDGER_CATEGORIES = ["tx_type", "channel"]


def _uniform(row_key: F.Column, column: str, seed: int) -> F.Column:
    return F.pmod(F.xxhash64(row_key, F.lit(column), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def synthesize(df: DataFrame, key: str, key_map: DataFrame | None = None, key_refs: dict[str, DataFrame] | None = None,
               seed: int = 7, categories: Collection[str] = ()) -> DataFrame:
    """A look-alike of ``df`` with the same row count and per-column distributions.

    * ``key`` is replaced by a new id from a keyed hash (a stable mapping), so tables
      synthesised together keep their join keys consistent; ``key_refs`` maps other
      key columns to (original, synthetic) id mapping tables from their parent table.
    * Numeric, date and timestamp columns are drawn through 101 approximate quantiles
      with linear interpolation; null shares are kept.
    * Text columns named in ``categories`` are drawn from their frequency table; all other
      text columns are redacted (a hash label), however many values they have.
    This keeps distributions, not correlations between columns, and gives no privacy
    guarantee.
    """
    key_refs = key_refs or {}
    row_key = F.xxhash64(*[F.col(c).cast("string") for c in df.columns])
    cols = []
    numeric_types = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)
    num_cols = [f for f in df.schema.fields if isinstance(f.dataType, numeric_types)
                and f.name != key and f.name not in key_refs]
    as_num = {f.name: (F.unix_micros(F.col(f.name).cast("timestamp")) if isinstance(f.dataType, (T.TimestampType,
                                                                                             T.TimestampNTZType))
                       else F.unix_date(F.col(f.name)) if isinstance(f.dataType, T.DateType)
                       else F.col(f.name)).cast("double") for f in num_cols}
    stats = df.agg(*[F.percentile_approx(as_num[c], [i / QUANTILES for i in range(QUANTILES + 1)], 10_000).alias(c)
                     for c in as_num], *[F.avg(F.col(c).isNull().cast("double")).alias(f"{c}__null") for c in as_num],
                   F.count(F.lit(1)).alias("__rows")).first()
    for f in df.schema.fields:
        c = f.name
        u = _uniform(row_key, c, seed)
        if c == key:
            cols.append(F.xxhash64(F.col(c), F.lit(seed)).alias(c))
        elif c in key_refs:
            cols.append(F.col(c))
        elif c in as_num:
            qs = stats[c] or []
            if not qs:
                cols.append(F.lit(None).cast(f.dataType).alias(c))
                continue
            arr = F.array(*[F.lit(float(q)) for q in qs])
            pos = u * QUANTILES
            lo = F.floor(pos).cast("int")
            hi = F.least(lo + 1, F.lit(QUANTILES))
            val = F.element_at(arr, lo + 1) + (pos - lo) * (F.element_at(arr, hi + 1) - F.element_at(arr, lo + 1))
            null_share = stats[f"{c}__null"] or 0.0
            drawn = _cast_back(val, f.dataType)
            cols.append(F.when(_uniform(row_key, c + "#null", seed) < null_share, F.lit(None)).otherwise(drawn)
                        .cast(f.dataType).alias(c))
        elif isinstance(f.dataType, T.StringType):
            if c not in categories:
                cols.append(F.concat(F.lit(f"{c}-"), F.substring(F.sha2(F.col(c), 256), 1, 10)).alias(c))
                continue
            freq = df.groupBy(c).count().orderBy(F.col(c).asc_nulls_first()).collect()
            total = sum(r["count"] for r in freq)
            cum, acc = [], 0
            for r in freq:
                acc += r["count"]
                cum.append(acc / total)
            values = F.array(*[F.lit(r[c]).cast("string") for r in freq])
            cums = F.array(*[F.lit(x) for x in cum])
            idx = F.size(F.filter(cums, lambda x: x <= u)) + 1
            cols.append(F.element_at(values, F.least(idx, F.lit(len(freq)))).alias(c))
        else:
            cols.append(F.col(c))
    out = df.select(*cols)
    for c, mapping in key_refs.items():
        out = (out.join(mapping.select(F.col("original").alias(c), F.col("synthetic").alias("_syn")), c, "left")
               .withColumn(c, F.col("_syn")).drop("_syn"))
    return out.select(*df.columns)


def _cast_back(val: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_micros(F.round(val).cast("bigint")).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(F.round(val).cast("int"))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.round(val).cast(dtype)
    return val.cast(dtype)


def key_mapping(df: DataFrame, key: str, seed: int = 7) -> DataFrame:
    """(original, synthetic) ids of ``key`` as produced by ``synthesize``."""
    return df.select(F.col(key).alias("original"), F.xxhash64(F.col(key), F.lit(seed)).alias("synthetic")).distinct()


def fidelity_report(parent: DataFrame, child: DataFrame, syn_parent: DataFrame, syn_child: DataFrame,
                    parent_key: str, child_fk: str, child_amount: str, other_keys: Collection[str] = ()) -> DataFrame:
    """Original against synthetic: row counts, distinct keys, mean and sum of the child
    measure, and key consistency (child rows whose key has no parent).

    For each of ``other_keys`` of the child come its distinct values, its nulls and its distinct
    pairs with ``child_fk``, which stay the same if both keys are mapped consistently."""
    def metrics(p: DataFrame, c: DataFrame, which: str) -> DataFrame:
        pm = p.agg(F.count(F.lit(1)).alias("parent_rows"), F.count_distinct(parent_key).alias("parent_keys"))
        cm = c.agg(F.count(F.lit(1)).alias("child_rows"), F.count_distinct(child_fk).alias("child_keys"),
                   F.avg(F.col(child_amount).cast("double")).alias("child_mean"),
                   F.sum(F.col(child_amount).cast("double")).alias("child_sum"),
                   *[m for k in other_keys for m in (
                       F.count_distinct(k).alias(f"{k}_keys"), F.count_if(F.col(k).isNull()).alias(f"{k}_nulls"),
                       F.count_distinct(child_fk, k).alias(f"{k}_pairs"))])
        orphans = (c.select(child_fk).filter(F.col(child_fk).isNotNull())
                   .join(p.select(F.col(parent_key).alias(child_fk)).distinct(), child_fk, "left_anti")
                   .agg(F.count(F.lit(1)).alias("orphan_child_rows")))
        wide = pm.crossJoin(cm).crossJoin(orphans)
        names = ["parent_rows", "parent_keys", "child_rows", "child_keys", "child_mean", "child_sum",
                 "orphan_child_rows", *[f"{k}_{m}" for k in other_keys for m in ("keys", "nulls", "pairs")]]
        return wide.select(F.explode(F.array(*[F.struct(F.lit(n).alias("metric"),
                                                        F.col(n).cast("double").alias(which)) for n in names]))
                           .alias("m")).select("m.*")
    orig = metrics(parent, child, "original")
    syn = metrics(syn_parent, syn_child, "synthetic")
    return (orig.join(syn, "metric", "full")
            .withColumn("relative_diff", F.try_divide(F.col("synthetic") - F.col("original"), F.abs("original"))))


# Tables described by the catalog job, and how many distinct values it samples per column.
CATALOG_TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem"]
CATALOG_SAMPLES = 200


def catalog_descriptions(tables: dict[str, DataFrame], samples: int = CATALOG_SAMPLES) -> DataFrame:
    """Column and table entries of a data catalog, each with a written description.

    Every table is unpivoted to (column, value as text) and reduced to one row per
    distinct value with its count; the map-side step of that aggregation collapses a
    value that fills much of a column before any shuffle. Per column come the row,
    null and distinct counts and up to ``samples`` distinct values (the smallest in text
    order, kept by a per-column top-k). Table entries roll the column entries up.
    Output: level ('column' or 'table'), table_name, column_name, data_type, rows,
    nulls, distinct_values, sample_values and description.
    """
    longs = []
    for name, df in tables.items():
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                   F.lit(f.dataType.simpleString()).alias("data_type"),
                                   F.col(f"`{f.name}`").cast("string").alias("value"))
                          for f in df.schema.fields])
        longs.append(df.select(F.lit(name).alias("table_name"), F.explode(cells).alias("c"))
                     .select("table_name", "c.*"))
    long = longs[0]
    for part in longs[1:]:
        long = long.unionByName(part)
    keys = ["table_name", "column_name", "data_type"]
    values = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    stats = values.groupBy(*keys).agg(F.sum("n").alias("rows"),
                                      F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
                                      .alias("nulls"),
                                      F.count("value").alias("distinct_values"))
    picked = top_k_per_group(values.filter(F.col("value").isNotNull()), ["table_name", "column_name"],
                             [F.asc("value")], samples, "_r")
    sampled = (picked.groupBy("table_name", "column_name")
               .agg(F.sort_array(F.collect_list("value")).alias("sample_values")))
    columns = (stats.join(sampled, ["table_name", "column_name"], "left")
               .withColumn("sample_values", F.coalesce("sample_values", F.array().cast("array<string>"))))
    examples = F.array_join(F.slice("sample_values", 1, 5), ", ")
    column_rows = columns.select(
        F.lit("column").alias("level"), "table_name", "column_name", "data_type", "rows", "nulls",
        "distinct_values", "sample_values",
        F.format_string("Column %s of %s holds %s values: %d rows, %d nulls, %d distinct; for example %s.",
                        "column_name", "table_name", "data_type", "rows", "nulls", "distinct_values",
                        examples).alias("description"))
    table_rows = (columns.groupBy("table_name")
                  .agg(F.max("rows").alias("rows"), F.count(F.lit(1)).alias("_cols"),
                       F.sort_array(F.collect_list("column_name")).alias("_names"))
                  .select(F.lit("table").alias("level"), "table_name",
                          F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("data_type"),
                          "rows", F.lit(None).cast("bigint").alias("nulls"),
                          F.lit(None).cast("bigint").alias("distinct_values"),
                          F.lit(None).cast("array<string>").alias("sample_values"),
                          F.format_string("Table %s has %d rows and %d columns: %s.", "table_name", "rows", "_cols",
                                          F.array_join("_names", ", ")).alias("description")))
    return column_rows.unionByName(table_rows)


def catalog_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries for the columns and tables of the order-line star schema."""
    return catalog_descriptions({n: read_table(spark, tables_dir, n) for n in CATALOG_TABLES})


def constraint_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of declared keys, not-null columns and references."""
    names = {*PRIMARY_KEYS, *NOT_NULL, *(r[0] for r in REFERENCES), *(r[2] for r in REFERENCES)}
    return constraint_audit({n: read_table(spark, tables_dir, n) for n in names})


def load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of all loaded tables."""
    return load_audit(spark, tables_dir)


def describe_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the numeric loan-book columns."""
    return describe_columns(read_table(spark, tables_dir, "loan_book"), DESCRIBED_LOAN_COLUMNS)


def classify_sensitive_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Privacy category and tag of every column of the bank and review tables."""
    names = ["bank_customers", "bank_accounts", "ledger_entries", "food_reviews"]
    return classify_columns({n: read_table(spark, tables_dir, n) for n in names})


def write_partitioned_swipes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean swipes written by event month and clustered by user, read back."""
    return write_partitioned_swipes(clean_swipes(spark, tables_dir), os.path.join(run_dir(spark, "swipes"), "by_month"))


def synth_fidelity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthesise customers and ledger entries together and compare them with the originals."""
    customers = read_table(spark, tables_dir, "bank_customers")
    ledger = read_table(spark, tables_dir, "ledger_entries")
    syn_customers = synthesize(customers, "customer_id", categories=CUSTOMER_CATEGORIES)
    mappings = {"customer_id": key_mapping(customers, "customer_id"), "account_id": key_mapping(ledger, "account_id")}
    syn_ledger = synthesize(ledger, "tx_id", key_refs=mappings, categories=LEDGER_CATEGORIES)
    return fidelity_report(customers, ledger, syn_customers, syn_ledger, "customer_id", "customer_id", "amount",
                           other_keys=["account_id"])


CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'primary_key' AS \"check\", "
     f"count(*) - count(DISTINCT {c}) AS violations FROM {t}" for t, c in sorted(PRIMARY_KEYS.items())]
    + [f"SELECT '{t}', '{c}', 'not_null', count_if({c} IS NULL) FROM {t}" for t, c in sorted(NOT_NULL.items())]
    + [f"SELECT '{t}', '{c}', 'references {p}.{pc}', count(*) FROM {t} WHERE {c} IS NOT NULL "
       f"AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)" for t, c, p, pc in REFERENCES])

LOAD_AUDIT_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in AUDITED_TABLES)

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
    f"count_if({c} IS NULL) AS nulls FROM loan_book" for c in DESCRIBED_LOAN_COLUMNS)
