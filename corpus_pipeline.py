"""From raw documents to packed training batches, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns of
the ``documents`` table; the last one adds each document's place in the batches. ``run`` stores the
result of every stage as Parquet in the shared folder and reads it back for the next, so a failure
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm import decontaminate, line_dedup, ngram_join, packing, toxicity
from tessera.llm.token_counts import vocabulary_path
from tessera.session import run_dir
from tessera.sources.tables import read_table


def aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` of ``docs``, with all others in one struct where no operator's column can clash with them."""
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in used)).alias("_others"))


def back(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from what an operator returned for ``aside``, some of them ``changed``."""
    others = found.schema["_others"].dataType.names
    return found.select(*(changed[c].alias(c) if c in changed else F.col(f"_others.`{c}`") if c in others else F.col(c)
                          for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that reach the toxicity threshold of their language.

    Documents with null, empty or repeated texts are scored like any other; an empty table stays empty.
    """
    labels = read_table(spark, tables_dir, "labels").filter(~toxicity.held_out())
    model = toxicity.train(docs, labels)
    return back(toxicity.toxicity_scores(aside(docs, "text", "lang"), model).filter(~toxicity.is_toxic(model)), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that many documents repeat; a document that loses all its text goes.

    Texts that were null or empty before stay, as empty texts. Rows without an id keep all their lines.
    """
    found = line_dedup.drop_repeated_lines(aside(docs, "doc_id", "text"))
    left = (F.col("n_dropped") == 0) | (F.btrim("clean_text", F.lit(line_dedup.SPACES)) != "")
    return back(found.filter(left), docs, text=F.col("clean_text"), n_chars=F.length("clean_text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80% of its runs of five words, the one with the smallest id.

    Rows are told apart by id and text, so an id may be there twice or missing; rows without an id
    come last. Of equal rows one stays. Texts without words belong to no group.
    """
    named = aside(docs, "doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    groups = (ngram_join.similar_documents(named, doc_id="row", size=5, percent=80).filter("n_shingles > 0")
              .groupBy("row").agg(F.min("component_id").alias("component")))
    rows = named.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")).join(groups, "row")
    firsts = rows.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row", "copies")).alias("first"))
    path = run_dir(spark, "near-duplicates")
    (rows.select("row").join(firsts.select("first.row", "first.copies"), "row", "left")
     .filter("copies is null or copies > 1").write.parquet(path))
    found = spark.read.parquet(path)
    kept = back(named.join(found, "row", "left_anti"), docs)
    repeated = found.filter("copies > 1")
    if repeated.isEmpty():
        return kept
    first = F.min(F.struct("doc_id", "text", "_others")).alias("first")
    return kept.union(back(named.join(repeated, "row", "left_semi").groupBy("row").agg(first).select("first.*"), docs))


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items; a document that consists mostly of them goes.

    Null and empty texts stay as they are, and repeated rows are cut alike.
    """
    others = aside(docs, "text", "n_chars")
    return back(decontaminate.decontaminate(others, read_table(spark, tables_dir, "benchmark")), docs)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``sequences``: the token ranges of each document with their length bucket and batch.

    Every row is packed for itself, whether its id is missing or there twice. Rows without tokens have no sequences.
    """
    path = run_dir(spark, "numbered-documents")
    docs.drop("sequences").withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    counts = packing.counted_once(stored, vocabulary_path(), doc_id="_row")
    places = packing.pack(counts, doc_id="_row").filter("batch is not null").groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("first_token", "n_tokens", "padded_to", "batch"))).alias("sequences"))
    return stored.join(places, "_row", "left").drop("_row")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmarks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"stage-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
