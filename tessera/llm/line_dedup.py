"""Removal of lines that many documents repeat, decided on hashes and stored as bitmaps.

Text never takes part in the search for repeats. Each long line becomes a hash with its document
and position. Hashes are counted with partial sums before the shuffle, so that a line of millions
of documents is a few rows per task. What comes back is one sparse bitmap of dropped positions
per document, 64 lines to a word, which is then applied to the text.

Everything here is built-in functions, without Python in the tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.sources.tables import read_table

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
SPACES = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What must agree for two lines to be the same: outer white space and the case of A-Z don't count."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def dropped_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH,
                  min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines to drop: (doc, text_hash, dropped), one row per document that loses any.

    A line whose key has ``min_length`` characters and stands in ``min_documents`` documents is
    dropped wherever it occurs, except in the document with the largest id. ``dropped`` maps a
    position div 64 to a 64-bit word with a bit per dropped line. Documents that share an id
    count as one; ``text_hash`` tells their bitmaps apart. Documents without an id are left out.
    """
    lines = (docs.filter(F.col(doc_id).isNotNull())
             .select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_hash"),
                     F.posexplode(text_lines(F.col(text))).alias("at", "line"))
             .filter(F.length(F.btrim("line", F.lit(SPACES))) >= min_length)
             .select("doc", "text_hash", "at", F.xxhash64(line_key(F.col("line"))).alias("key")))
    repeated = (lines.groupBy("key").agg(F.count_distinct("doc").alias("holders"), F.max("doc").alias("keeper"))
                .filter(F.col("holders") >= min_documents).select("key", "keeper"))
    losers = (lines.join(repeated, "key").filter("doc < keeper")
              .select("doc", "text_hash", F.expr("at div 64").alias("word"), F.expr("1L << (at % 64)").alias("bit")))
    words = losers.groupBy("doc", "text_hash", "word").agg(F.bit_or("bit").alias("bits"))
    return words.groupBy("doc", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``clean_text``, the text without repeated lines.

    Columns of ``docs`` with these names are replaced. Null texts give an empty ``clean_text``.
    """
    docs = docs.drop("n_lines", "n_dropped", "clean_text")
    found = dropped_lines(docs, doc_id, text, **limits).select(
        F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped"))
    joined = docs.join(found, (docs[doc_id] == found["_doc"]) & (F.xxhash64(docs[text]) == found["_hash"]), "left")
    lines = text_lines(F.col(text))
    kept = F.filter(lines, lambda line, at: F.coalesce(
        F.getbit(F.try_element_at("_dropped", F.floor(at / 64).cast("int")), at % 64), F.lit(0)) == 0)
    removed = F.aggregate(F.map_values("_dropped"), F.lit(0), lambda total, bits: total + F.bit_count(bits))
    return joined.select(
        *(docs[c] for c in docs.columns), F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_dropped").isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(kept, "\n"))
        .alias("clean_text"))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat in other documents, and a digest of the rest."""
    found = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256"))
