"""Packing documents into training batches with little padding.

Sequences of similar length share a bucket and are padded to the bucket's bound. The bounds come
from dynamic programming over the histogram of all sequence lengths, which has one entry per
length at most, however many documents there are. Inside each bucket, sequences form batches
of a fixed token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.token_counts import token_counts, vocabulary_path
from tessera.session import run_dir
from tessera.sources.tables import read_table

MAX_TOKENS = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
# Rows of a bucket are numbered in this many independent parts.
SHARDS = 1024


def bucket_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """Up to ``buckets`` upper bounds of length, with the least total padding.

    ``histogram`` counts sequences by length (1 or more). The last bound is the longest length.
    """
    sizes = np.array(sorted(histogram), dtype=np.int64)
    if not len(sizes):
        return []
    counts = np.concatenate(([0], np.cumsum([histogram[s] for s in sizes.tolist()]))).astype(np.float64)
    # padded[i, j]: tokens after padding when the lengths i to j share a bucket.
    padded = np.where(np.arange(len(sizes))[:, None] <= np.arange(len(sizes)),
                      sizes * (counts[1:] - counts[:-1, None]), np.inf)
    best = padded[0]
    choices = []
    for _ in range(min(buckets, len(sizes)) - 1):
        total = np.concatenate(([np.inf], best[:-1]))[:, None] + padded
        choices.append(total.argmin(axis=0))
        best = np.minimum(total.min(axis=0), best)
        choices[-1][best < total.min(axis=0)] = 0
    bounds = []
    end = len(sizes) - 1
    for choice in reversed([np.zeros(len(sizes), dtype=int), *choices]):
        bounds.append(int(sizes[end]))
        end = choice[end] - 1
        if end < 0:
            break
    return bounds[::-1]


def pack(lengths: DataFrame, doc_id: str = "doc_id", n_tokens: str = "n_tokens", max_tokens: int = MAX_TOKENS,
         buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """The place of every document in the training batches.

    Returns one row per sequence: the id, ``first_token`` and ``n_tokens`` (a document longer than
    ``max_tokens`` is several sequences), ``padded_to`` (the bucket's bound) and ``batch`` (a number
    within the bucket). Each batch but the last of a bucket is full: as many padded sequences as
    ``batch_tokens`` holds, one at least. Documents without tokens give one row without a batch.
    Repeated rows are packed each for itself.
    """
    size = F.coalesce(F.col(n_tokens), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(size / max_tokens) - 1, F.lit(0))
    pieces = (lengths.select(F.col(doc_id).alias("doc"), size.alias("size"), F.explode(F.sequence(F.lit(0), last)).alias("piece"))
              .withColumn("first_token", F.col("piece") * max_tokens)
              .withColumn("tokens", F.least(F.col("size") - F.col("first_token"), F.lit(max_tokens))))
    histogram = {r["tokens"]: r["count"] for r in pieces.filter("tokens > 0").groupBy("tokens").count().collect()}
    bounds = F.array(*(F.lit(b) for b in bucket_bounds(histogram, buckets))).cast("array<bigint>")

    placed = (pieces.withColumn("bound", F.array_min(F.filter(bounds, lambda b: b >= F.col("tokens"))))
              .withColumn("bound", F.when(F.col("tokens") > 0, F.col("bound")))
              .withColumn("shard", F.pmod(F.xxhash64("doc", "first_token"), F.lit(SHARDS))))
    counts = placed.groupBy("bound", "shard").count()
    before = Window.partitionBy("bound").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("bound").alias("b"), F.col("shard").alias("s"),
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("bound", "shard").orderBy("doc", "first_token")
    numbered = (placed.withColumn("number", F.row_number().over(within) - 1)
                .join(F.broadcast(starts), F.col("bound").eqNullSafe(F.col("b")) & (F.col("shard") == F.col("s"))))
    rows = F.when(F.col("bound") > batch_tokens, 1).otherwise(F.floor(F.lit(batch_tokens) / F.col("bound")))
    return numbered.select(
        F.col("doc").alias(doc_id), "first_token", F.col("tokens").alias("n_tokens"), F.col("bound").alias("padded_to"),
        F.floor((F.col("start") + F.col("number")) / rows).alias("batch"))


def counted_once(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id") -> DataFrame:
    """(``doc_id``, n_tokens) of all documents, stored so that texts are encoded only once."""
    path = run_dir(docs.sparkSession, "token-counts")
    token_counts(docs.select(doc_id, "text"), tokenizer_path).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def packing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into batches of 65,536 tokens, in sequences of up to 2,048 tokens."""
    return pack(counted_once(read_table(spark, tables_dir, "documents"), vocabulary_path()))
