"""Typed records from fields that were read off forms, and the queue of forms that a person must check.

``fields`` lists every reading as (name, value, score). The first entry with a name counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.session import run_dir
from tessera.sources.tables import read_table

MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
               "November", "December"]
ID_TYPES = ["CC", "CE", "NIT", "PA", "TI"]
NOT_DETECTED = ["", "none", "null", "n/a"]
CUSTOMER_FIELDS = ["id_type", "id_number", "full_name", "issue_date", "monthly_income", "assets", "is_exposed_person"]


def reading(name: str) -> Column:
    """The value of a field, or null without one."""
    return F.get(F.filter("fields", lambda entry: entry["name"] == name), F.lit(0))["value"]


def plain_amount(text: Column) -> Column:
    """An amount in dollars and cents; null for anything but a plain decimal number."""
    digits = F.regexp_replace(text, "[$ ]", "")
    return F.when(digits.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), digits.try_cast("decimal(24,2)"))


def local_amount(text: Column) -> Column:
    """An amount with dots between thousands and a decimal comma, in any surroundings; 0 if there is none."""
    digits = F.replace(F.regexp_replace(text, "[^0-9,]", ""), F.lit(","), F.lit("."))
    return F.coalesce(digits.try_cast("double"), F.lit(0.0))


def written_date(text: Column) -> Column:
    """A date written year-month-day, day/month/year or with an English month; null if impossible.

    A day/month/year may also stand inside other text, where the first one counts.
    """
    def date(pattern: str, year: int, month: int, day: int, number=lambda month: month) -> Column:
        part = lambda group: F.regexp_extract(text, pattern, group)
        two = lambda digits: F.lpad(digits, 2, "0")
        return F.concat_ws("-", part(year), two(number(part(month))), two(part(day))).try_cast("date")

    def named_month(name: Column) -> Column:
        short = F.lower(F.substring(name, 1, 3))
        return F.array_position(F.array(*(F.lit(n[:3].lower()) for n in MONTH_NAMES)), short).cast("string")

    names = "|".join(f"{n}|{n[:3]}" for n in MONTH_NAMES)
    return F.coalesce(
        date(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", 1, 2, 3),
        date(rf"(?i)^([0-9]{{1,2}})\s+({names})\s+([0-9]{{4}})\z", 3, 2, 1, named_month),
        date(r"(?<![0-9])([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4})(?![0-9])", 4, 3, 1))


def invoices(forms: DataFrame) -> DataFrame:
    """One typed row per invoice: document_id, invoice_date, total_amount and tax_amount."""
    day = reading("invoice_date")
    return forms.filter("kind = 'invoice'").select(
        "document_id", F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date")).alias("invoice_date"),
        plain_amount(reading("total_amount")).alias("total_amount"), plain_amount(reading("tax_amount")).alias("tax_amount"))


def invoice_spend(typed: DataFrame) -> DataFrame:
    """Spending and tax per month of the invoices; those without a date share a row with a null month."""
    return typed.groupBy(F.trunc("invoice_date", "month").alias("month")).agg(
        F.count("*").alias("invoices"), F.sum("total_amount").cast("decimal(24,2)").alias("total_spent"),
        F.try_divide(F.sum("total_amount").cast("double"), F.count("total_amount")).alias("mean_invoice"),
        F.sum("tax_amount").cast("decimal(24,2)").alias("total_tax"))


def customer_records(forms: DataFrame) -> DataFrame:
    """One checked record per onboarding form.

    ``detected`` counts the fields with a reading; ``errors`` names the required fields without a usable one.
    """
    found = forms.filter("kind = 'kyc'").select("document_id", *(F.trim(reading(n)).alias(n) for n in CUSTOMER_FIELDS))
    found = found.withColumns({n: F.when(~F.lower(n).isin(NOT_DETECTED), F.col(n)) for n in CUSTOMER_FIELDS})
    known = sum((F.col(n).isNotNull().cast("int") for n in CUSTOMER_FIELDS), F.lit(0))
    typed = found.select(
        "document_id",
        F.nullif(F.regexp_extract(F.upper("id_type"), f"^({'|'.join(ID_TYPES)})", 1), F.lit("")).alias("id_type"),
        F.regexp_replace("id_number", "[. -]", "").alias("id_number"), "full_name",
        written_date(F.col("issue_date")).alias("issue_date"), local_amount(F.col("monthly_income")).alias("monthly_income"),
        local_amount(F.col("assets")).alias("assets"),
        F.coalesce(F.upper("is_exposed_person").isin("SI", "SÍ", "YES", "TRUE", "1"), F.lit(False)).alias("is_exposed_person"),
        known.alias("detected"))
    missing = [F.when(F.coalesce(F.col(n), F.lit("")) == "", F.lit(n)) for n in ("id_number", "full_name", "id_type")]
    return typed.withColumn("errors", F.array_compact(F.array(*missing)))


def review_queue(forms: DataFrame, lowest_score: float = 0.5) -> DataFrame:
    """Fields of unverified forms without a value or with a score up to ``lowest_score``.

    ``field_documents`` tells in how many forms the same field failed.
    """
    names = F.transform("fields", lambda entry: entry["name"])
    firsts = F.filter("fields", lambda entry, at: F.array_position(names, entry["name"]) == at + 1)
    failed = (forms.filter("verified_on is null").select("document_id", F.inline(firsts))
              .filter(F.col("value").isNull() | (F.col("score") <= lowest_score))
              .select("document_id", F.col("name").alias("field"), "value", "score"))
    return failed.join(failed.groupBy("field").agg(F.count("*").alias("field_documents")), "field").select(
        "document_id", "field", "value", "score", "field_documents")


def invoice_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spending from supplier invoices; the typed invoices are stored as a table first."""
    path = run_dir(spark, "invoices")
    invoices(read_table(spark, tables_dir, "forms")).write.parquet(path)
    return invoice_spend(spark.read.parquet(path))


def customer_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked customer records from onboarding forms."""
    return customer_records(read_table(spark, tables_dir, "forms"))


def review_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Badly read fields of all forms that nobody has verified."""
    return review_queue(read_table(spark, tables_dir, "forms"))


INVOICE_SPEND_SQL = """
WITH f AS (SELECT list_filter(fields, lambda x: x.name = 'invoice_date')[1].value AS d,
                  replace(replace(list_filter(fields, lambda x: x.name = 'total_amount')[1].value, '$', ''), ' ', '') AS a,
                  replace(replace(list_filter(fields, lambda x: x.name = 'tax_amount')[1].value, '$', ''), ' ', '') AS t
           FROM forms WHERE kind = 'invoice'),
     v AS (SELECT CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d AS date) END AS day,
                  CASE WHEN regexp_full_match(a, '-?[0-9]+([.][0-9]+)?') THEN try_cast(a AS decimal(24,2)) END AS a,
                  CASE WHEN regexp_full_match(t, '-?[0-9]+([.][0-9]+)?') THEN try_cast(t AS decimal(24,2)) END AS t FROM f)
SELECT date_trunc('month', day)::date AS month, count(*) AS invoices, sum(a) AS total_spent, avg(a::double) AS mean_invoice,
       sum(t) AS total_tax
FROM v GROUP BY 1
"""

REVIEW_QUEUE_SQL = """
WITH e AS (SELECT document_id, unnest(fields) AS f, generate_subscripts(fields, 1) AS place FROM forms WHERE verified_on IS NULL),
     r AS (SELECT * FROM e WHERE f.name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY document_id, f.name ORDER BY place) = 1)
SELECT document_id, f.name AS field, f.value AS value, f.score AS score, count(*) OVER (PARTITION BY f.name) AS field_documents
FROM r WHERE f.value IS NULL OR f.score <= 0.5
"""
