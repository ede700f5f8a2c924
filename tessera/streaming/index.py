"""Keeping the keyword index and the chunk table current as documents arrive.

Each micro-batch tokenises and chunks only its own documents and writes the postings
(term, doc_id, tf) and chunks to its ``batch_id=N`` partition, so a replayed batch
rewrites its own rows. Corpus statistics are not stored per batch: document frequency
and document length are re-aggregated when the index is read, over the newest version
of each document (the one from its largest batch id). A document sent again with new
text therefore replaces its earlier postings, and the index always equals a batch
build over the current documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import terms
from tessera.plans.search import SEARCH_BUILD_INDEX_SQL, chunk_corpus
from tessera.streaming.feeds import BATCH_COL, file_stream, read_log, run_available, write_batch

POSTINGS_SCHEMA = "term string, doc_id bigint, tf int"
CHUNKS_SCHEMA = "doc_id bigint, chunk_index int, chunk string"
VERSIONS_SCHEMA = "doc_id bigint"


def batch_postings(docs: DataFrame) -> DataFrame:
    """Term counts (term, doc_id, tf) of a batch of documents."""
    return (docs.select("doc_id", F.explode(terms("text")).alias("term"))
            .groupBy("term", "doc_id").agg(F.count(F.lit(1)).cast("int").alias("tf")))


def stream_index_refresh(spark: SparkSession, folder: str, target: str, pattern: str | None = None,
                         max_files: int | None = None, chunk_size: int = 1800, overlap: int = 250) -> DataFrame:
    """Index the new document files under ``folder`` into ``target``; return the current index."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
        docs.persist()
        try:
            write_batch(docs.select("doc_id").distinct(), os.path.join(target, "versions"), batch_id)
            write_batch(batch_postings(docs), os.path.join(target, "postings"), batch_id)
            write_batch(chunk_corpus(docs, chunk_size, overlap), os.path.join(target, "chunks"), batch_id)
        finally:
            docs.unpersist()

    run_available(file_stream(spark, folder, "documents", pattern, max_files), sink,
                  os.path.join(target, "_checkpoint"))
    return current_index(spark, target)


def _newest(spark: SparkSession, target: str, log: DataFrame) -> DataFrame:
    """Rows of ``log`` from the newest batch of their document."""
    versions = read_log(spark, os.path.join(target, "versions"), VERSIONS_SCHEMA)
    newest = versions.groupBy("doc_id").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return log.join(newest, ["doc_id", BATCH_COL], "left_semi").drop(BATCH_COL)


def current_index(spark: SparkSession, target: str) -> DataFrame:
    """Postings (term, doc_id, tf, df, doc_len) of the newest version of every document."""
    postings = _newest(spark, target, read_log(spark, os.path.join(target, "postings"), POSTINGS_SCHEMA))
    freqs = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    lengths = postings.groupBy("doc_id").agg(F.sum("tf").cast("int").alias("doc_len"))
    return postings.join(freqs, "term").join(lengths, "doc_id").select("term", "doc_id", "tf", "df", "doc_len")


def current_chunks(spark: SparkSession, target: str) -> DataFrame:
    """Chunks (doc_id, chunk_index, chunk) of the newest version of every document."""
    return _newest(spark, target, read_log(spark, os.path.join(target, "chunks"), CHUNKS_SCHEMA))


def stream_index_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the documents of ``tables_dir`` into a fresh index; return the current postings."""
    from tessera.session import run_dir
    return stream_index_refresh(spark, tables_dir, run_dir(spark, "index_stream"), "documents.parquet")


# The streamed index equals the batch index over the same documents.
STREAM_INDEX_REFRESH_SQL = SEARCH_BUILD_INDEX_SQL
