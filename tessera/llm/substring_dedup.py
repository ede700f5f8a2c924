"""Removal of long passages that an earlier document already has.

Every window of a fixed number of words gets a Rabin-Karp hash, and Spark finds the smallest
document id per hash. A document loses the words of all windows that start in a document with
a smaller id; neighbouring windows merge into maximal ranges.

Most windows occur once, and shuffling a hash for each would move more bytes than the text has.
So each window is first filed under its anchor, the smallest hash among the shorter runs of
words inside it. Equal windows have equal anchors, and neighbouring windows mostly share one, so
there are far fewer anchors. Only windows whose anchor occurs in several documents are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tessera.llm.words import Words, byte_codes, lists_of, rolling, space_separated, text_slices, window_starts
from tessera.session import run_dir
from tessera.sources.tables import read_table

WINDOW = 50
CODES = byte_codes(space_separated(), lower=False)
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def window_anchors(found: Words, window: int) -> np.ndarray:
    """For every run of ``window`` words, the smallest hash of the runs of 2/5 its length inside."""
    hashes = rolling(found.hashes, max(1, window * 2 // 5))
    width = window - max(1, window * 2 // 5) + 1
    done = 1
    while done < width:
        step = min(done, width - done)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        done += step
    return hashes


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the passages found that a document with a smaller id has too.

    Added columns (a column of ``docs`` with the same name is replaced): ``n_words``; ``spans``,
    the word ranges covered by repeated windows; ``clean_text``, the other words joined by
    single spaces. Windows are compared on the input, not on what is left.

    Null and empty texts have no words. Documents without an id lose nothing and take nothing
    from others. Rows that repeat an id count as one document, and each gets its own result.
    Equal windows are recognised by a 64-bit hash.
    """
    spark = docs.sparkSession
    added = StructType.fromDDL("n_words bigint, spans array<struct<first:bigint,end:bigint>>, clean_text string")
    docs = docs.drop(*added.names)
    work = run_dir(spark, "repeated-spans")

    ids = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).filter("doc is not null")
    ids.mapInArrow(_anchor_rows(window), "anchor bigint, doc bigint").write.parquet(f"{work}/anchors")
    anchors = spark.read.parquet(f"{work}/anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low < high")
    wanted = (anchors.join(shared, "anchor").groupBy(F.col("doc").alias("_doc"))
              .agg(F.collect_set(F.when(F.col("doc") == F.col("low"), F.col("anchor"))).alias("_first"),
                   F.collect_set(F.when(F.col("doc") > F.col("low"), F.col("anchor"))).alias("_later")))

    # Only windows of later holders of an anchor can be repeats; the others are there to compare with.
    filed = docs.join(wanted, docs[doc_id] == wanted["_doc"], "left").drop("_doc")
    filed.mapInArrow(_window_rows(window, text, filed.columns), filed.schema).write.parquet(f"{work}/windows")
    filed = spark.read.schema(filed.schema).parquet(f"{work}/windows")

    holders = filed.select(F.col(doc_id).alias("doc"), F.explode(F.concat("_first", "_later")).alias("hash"))
    first = holders.groupBy("hash").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low < high")
    later = filed.select(F.col(doc_id).alias("_doc"), F.explode("_later").alias("hash"))
    repeated = (later.join(first, "hash").filter("_doc > low")
                .groupBy("_doc").agg(F.collect_set("hash").alias("_repeated")))
    suspects = filed.filter("size(_later) > 0").drop("_first", "_later")
    joined = suspects.join(repeated, suspects[doc_id] == repeated["_doc"], "left").drop("_doc")
    others = (filed.filter("_later is null or size(_later) = 0").drop("_first", "_later")
              .withColumn("_repeated", F.lit(None).cast("array<bigint>")))
    result = StructType([*docs.schema, *added])
    return joined.unionByName(others).mapInArrow(_span_rows(window, text, result.names), result)


def _anchor_rows(window: int):
    """Rows of an anchor and its document, one for each stretch of windows with that anchor."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for first, after, data, ends in text_slices(batch.column("text")):
                found = Words(data, ends, CODES)
                at = window_starts(found.offsets, window)
                anchors, texts = window_anchors(found, window)[at], found.text_of_word()[at]
                new = np.ones(len(at), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (texts[1:] != texts[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[new].view(np.int64)), pa.array(ids[first:after][texts[new]])],
                    names=["anchor", "doc"])

    return rows


def _window_rows(window: int, text: str, columns: list[str]):
    """Replaces the anchors in ``_first`` and ``_later`` by the hashes of the windows filed under them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own: dict[str, list] = {"_first": [None] * len(batch), "_later": [None] * len(batch)}
            marked = batch.column("_first").is_valid().to_numpy(zero_copy_only=False)
            for first, after, data, ends in text_slices(batch.column(text)):
                if not marked[first:after].any():
                    continue
                found = Words(data, ends, CODES)
                anchors, rolled = window_anchors(found, window), rolling(found.hashes, window)
                for row in np.flatnonzero(marked[first:after]).tolist():
                    begin = found.offsets[row]
                    end = max(found.offsets[row + 1] - window + 1, begin)
                    for name, hashes in own.items():
                        known = batch.column(name)[first + row].values.to_numpy().view(np.uint64)
                        picked = np.isin(anchors[begin:end], known)
                        hashes[first + row] = np.unique(rolled[begin:end][picked]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[c], pa.list_(pa.int64())) if c in own else batch.column(c) for c in columns],
                names=columns)

    return rows


def _span_rows(window: int, text: str, columns: list[str]):
    """Adds word counts, the ranges covered by repeated windows, and the text without them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = batch.column("_repeated")
            parts: dict[str, list[pa.Array]] = {"n_words": [], "spans": [], "clean_text": []}
            for first, after, data, ends in text_slices(batch.column(text)):
                found = Words(data, ends, CODES)
                covered = np.zeros(len(found.starts) + 1, dtype=np.int64)
                if repeated.slice(first, after - first).null_count < after - first:
                    rolled = rolling(found.hashes, window)
                    for row in range(after - first):
                        begin, end = found.offsets[row], found.offsets[row + 1] - window + 1
                        if end > begin and repeated[first + row].is_valid:
                            known = repeated[first + row].values.to_numpy().view(np.uint64)
                            at = begin + np.flatnonzero(np.isin(rolled[begin:end], known))
                            covered[at] += 1
                            covered[at + window] -= 1
                gone = np.cumsum(covered[:-1]) > 0
                texts = found.text_of_word()
                edge = np.ones(len(gone) + 1, dtype=bool)
                edge[1:-1] = (gone[1:] != gone[:-1]) | (texts[1:] != texts[:-1])
                begins = np.flatnonzero(edge[:-1] & gone)
                stops = np.flatnonzero(edge[1:] & gone) + 1
                base = found.offsets[texts[begins]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(begins - base), pa.array(stops - base)], fields=list(SPANS.value_type))
                parts["n_words"].append(pa.array(np.diff(found.offsets)))
                parts["spans"].append(lists_of(spans, np.bincount(texts[begins], minlength=after - first)))
                parts["clean_text"].append(found.joined(~gone))
            own = {name: pa.concat_arrays(arrays) for name, arrays in parts.items()}
            yield pa.RecordBatch.from_arrays(
                [own[c] if c in own else batch.column(c) for c in columns], names=columns)

    return rows


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of earlier documents, and a digest of the rest."""
    found = repeated_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("clean_text", 256).alias("kept_sha256"))
