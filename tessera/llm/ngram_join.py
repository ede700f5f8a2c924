"""Exact Jaccard self-join of documents on their sets of word n-grams, by vertical partitioning.

All n-grams get one global order, rare ones first. The order is cut into fragments, and a
document's set falls into one segment per fragment. Overlaps of a pair are counted segment by
segment and summed.

Pairs to count come from prefixes: two sets can only reach the threshold if they share one of
their first, rarest n-grams. Documents with equal sets are one node throughout. Among the nodes
that share a prefix n-gram, each is first compared with the one that has the fewest rarer
n-grams, the least edited copy. Only nodes that this leaves in different components are then
compared with each other, and only if small bitmaps of their sets don't rule out a link. So large
groups of copies need few comparisons and no link is lost.
Prefixes are the first part to be counted: a pair that shares too little there is done.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import (Words, byte_codes, lists_of, rolling, space_separated, text_slices,
                               window_starts)
from tessera.session import run_dir
from tessera.sources.tables import read_table

CODES = byte_codes(space_separated(), lower=True)
# N-grams are counted in this many cells by their leading hash bits: 4 MB whatever the input.
CELL_BITS = 20
SLICES = 16
FRAGMENTS = 4
# Bits of the table that rules out documents without a possible partner: 8 MB whatever the input.
ID_BITS = 1 << 26
# Numbers of 64 bits in the bitmap of a set.
BITMAP = 8
# The sides of pairs that a node is on.
ONE, OTHER = 1, 2


def gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram as a whole."""
    for first, after, data, ends in text_slices(texts):
        found = Words(data, ends, CODES)
        counts = np.diff(found.offsets)
        grams = rolling(found.hashes, size)
        for row in range(after - first):
            begin = found.offsets[row]
            if counts[row] >= size:
                yield np.unique(grams[begin:begin + counts[row] - size + 1])
            else:
                yield rolling(found.hashes[begin:begin + counts[row]], max(counts[row], 1))


class GramOrder:
    """A global order of n-grams: cells by rising count, then the hash inside a cell.

    ``keys`` turns hashes one to one into numbers in that order. ``cuts`` are the first keys of
    the fragments but the first; each fragment holds about as many n-gram occurrences.
    """

    def __init__(self, counts: np.ndarray):
        cells = np.argsort(counts, kind="stable")
        self.rank = np.empty(len(counts), dtype=np.uint64)
        self.rank[cells] = np.arange(len(counts), dtype=np.uint64)
        total = np.cumsum(counts[cells])
        places = np.searchsorted(total, total[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS)
        self.cuts = places.astype(np.uint64) << np.uint64(64 - CELL_BITS)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        cell = hashes >> np.uint64(64 - CELL_BITS)
        inside = hashes & np.uint64((1 << (64 - CELL_BITS)) - 1)
        return np.sort((self.rank[cell] << np.uint64(64 - CELL_BITS)) | inside)


def gram_order(docs: DataFrame, size: int) -> GramOrder:
    """Count all n-grams of the column ``text`` by cell, and order the cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for grams in gram_sets(batch.column("text"), size):
                np.add.at(counts, grams >> np.uint64(64 - CELL_BITS), 1)
        for number, part in enumerate(np.split(counts, SLICES)):
            yield slice_row(number, part)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                totals[number] = totals.get(number, 0) + np.frombuffer(part, dtype=np.int64)
        for number, part in totals.items():
            yield slice_row(number, part)

    schema = "slice int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema)
    counts = np.zeros((SLICES, (1 << CELL_BITS) // SLICES), dtype=np.int64)
    for row in parts.collect():
        counts[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return GramOrder(counts.ravel())


def slice_row(number: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int32()), pa.array([counts.tobytes()], pa.binary())], names=["slice", "counts"])


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                      percent: int = 80) -> DataFrame:
    """The group of each document under links of Jaccard similarity >= ``percent`` / 100.

    Words are runs without ASCII white space, with A-Z in lower case. Sets hold the distinct runs
    of ``size`` words, or all words as one run if a text has fewer. Returns one row per row of
    ``docs``: its id, ``n_shingles`` (the size of its set) and ``component_id`` (the smallest
    id reachable by links, its own included).

    Null, empty and blank texts have an empty set, link with nothing and keep their own id.
    A row without an id links only with equal sets, and gets the group of these if there is one.
    Rows that repeat an id are compared one by one.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "similar-documents")
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    order = spark.sparkContext.broadcast(gram_order(docs, size))

    docs.mapInArrow(_profiles(order, size, percent), "doc bigint, node bigint, n bigint, prefix array<bigint>, bits array<bigint>"
                    ).write.parquet(f"{work}/profiles")
    profiles = spark.read.parquet(f"{work}/profiles")
    nodes = profiles.filter("node is not null").groupBy("node").agg(F.min("doc").alias("first"))
    (profiles.filter("node is not null").select("node", "n", "prefix", "bits").dropDuplicates(["node"])
     .write.parquet(f"{work}/sets"))
    prefixes = spark.read.parquet(f"{work}/sets").select("node", "n", F.posexplode("prefix").alias("at", "gram"))
    shared = prefixes.groupBy("gram").count().filter("count > 1").select("gram")
    prefixes.join(shared, "gram").write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")
    members.groupBy("node").agg(F.collect_list("gram").alias("rare")).write.parquet(f"{work}/rare")
    rare = spark.read.parquet(f"{work}/rare")

    centres = members.groupBy("gram").agg(F.min(F.struct("at", "node", "n")).alias("c"))
    to_centre = members.join(centres, "gram").filter("node != c.node").filter(
        _may_link(F.col("n"), F.col("at"), F.col("c.n"), F.col("c.at"), percent)
    ).select(F.col("node").alias("one"), F.col("c.node").alias("other"), "n", F.col("c.n").alias("m"))
    links = _linked(_still_open(to_centre, rare, percent), docs, profiles, order, size, percent, f"{work}/centre")
    roots = connected_components(links)

    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    apart = placed.join(split.select("gram"), "gram").join(spark.read.parquet(f"{work}/sets").select("node", "bits"), "node")
    a, b = apart.alias("a"), apart.alias("b")
    across = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.root") < F.col("b.root"))
                    & _may_link(F.col("a.n"), F.col("a.at"), F.col("b.n"), F.col("b.at"), percent)
                    & _bitmaps_allow(F.col("a.n"), F.col("a.bits"), F.col("b.n"), F.col("b.bits"), percent)
                    ).select(F.col("a.node").alias("one"), F.col("b.node").alias("other"), "a.n", F.col("b.n").alias("m"))
    others = _linked(_still_open(across, rare, percent), docs, profiles, order, size, percent, f"{work}/across")
    if not others.isEmpty():
        roots = connected_components(links.union(others))

    grouped = nodes.join(roots, "node").select("node", "root", "first")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("group_first"))
    grouped = grouped.join(smallest, "root").select("node", "group_first")
    return (profiles.select("doc", "node", "n").join(nodes, "node", "left").join(grouped, "node", "left")
            .select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.coalesce("group_first", "first", "doc").alias("component_id")))


def _may_link(n: Column, at: Column, m: Column, other_at: Column, percent: int) -> Column:
    """Whether two sets of n and m n-grams can reach the threshold, given their first shared one.

    They share at least percent / (100 + percent) of n + m, and nothing before the given places.
    """
    most = F.least(n - at, m - other_at)
    return most * (100 + percent) >= (n + m) * percent


def set_bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bit per cell of hashes that says whether the set has an odd number of n-grams there."""
    cells = np.bincount((hashes % np.uint64(64 * BITMAP)).astype(np.int64), minlength=64 * BITMAP)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def _bitmaps_allow(n: Column, bits: Column, m: Column, other_bits: Column, percent: int) -> Column:
    """Whether two sets can reach the threshold, given their bitmaps.

    A cell in which they differ holds an n-gram that only one of them has, so they share at most half
    of what n + m leaves beyond these cells.
    """
    differing = sum((F.bit_count(bits[i].bitwiseXOR(other_bits[i])) for i in range(BITMAP)), F.lit(0))
    return (n + m - differing) * (100 + percent) >= (n + m) * 2 * percent


def _still_open(pairs: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs that can reach the threshold, given all they share of their prefixes.

    The prefix that ends first holds all they share up to its end. Beyond it, they share at most
    the rest of its set, which is no more than the rest of the larger set.
    """
    rest = F.ceil(F.greatest("n", "m") * percent / 100) - 1
    most = F.size(F.array_intersect("left", "right")) + rest
    return (pairs.distinct().join(rare.select(F.col("node").alias("one"), F.col("rare").alias("left")), "one")
            .join(rare.select(F.col("node").alias("other"), F.col("rare").alias("right")), "other")
            .filter(most * (100 + percent) >= (F.col("n") + F.col("m")) * percent).select("one", "other", "n", "m"))


def _linked(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, order: Broadcast, size: int, percent: int,
            work: str) -> DataFrame:
    """The pairs whose overlaps, counted per fragment and summed, reach the threshold."""
    spark = docs.sparkSession
    pairs.write.parquet(f"{work}-pairs")
    pairs = spark.read.parquet(f"{work}-pairs")
    _segments(docs, profiles, pairs, order, size).write.parquet(f"{work}-segments")
    segments = spark.read.parquet(f"{work}-segments")
    one = segments.filter(F.col("sides").bitwiseAND(ONE) != 0).select(
        F.col("node").alias("one"), "fragment", F.col("grams").alias("left"))
    other = segments.filter(F.col("sides").bitwiseAND(OTHER) != 0).select(
        F.col("node").alias("other"), "fragment", F.col("grams").alias("right"))
    # A document that is there twice gives the same partial count twice; it counts once.
    partial = (pairs.join(one, "one").join(other, ["other", "fragment"])
               .select("one", "other", "n", "m", "fragment", F.size(F.array_intersect("left", "right")).alias("shared"))
               .groupBy("one", "other", "n", "m", "fragment").agg(F.max("shared").alias("shared")))
    (partial.groupBy("one", "other", "n", "m").agg(F.sum("shared").alias("shared"))
     .filter(f"shared * 100 >= (n + m - shared) * {percent}").select("one", "other").write.parquet(f"{work}-links"))
    return spark.read.parquet(f"{work}-links")


def _segments(docs: DataFrame, profiles: DataFrame, pairs: DataFrame, order: Broadcast, size: int) -> DataFrame:
    """The sets of all nodes in ``pairs``, one row per node and fragment that it has n-grams in."""
    nodes = (pairs.select(F.col("one").alias("node"), F.lit(ONE).alias("side"))
             .union(pairs.select("other", F.lit(OTHER))).groupBy("node").agg(F.bit_or("side").alias("sides")))
    wanted = profiles.join(nodes, "node").groupBy("node", "sides").agg(F.min("doc").alias("doc"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = order.value
        for batch in batches:
            names, sides, fragments, counts, grams = [], [], [], [], []
            for node, side, hashes in zip(batch.column("node").to_pylist(), batch.column("sides").to_pylist(),
                                          gram_sets(batch.column("text"), size)):
                if node_name(hashes) != node:  # another text with the same id
                    continue
                keys = ranked.keys(hashes)
                for number, part in enumerate(np.split(keys, np.searchsorted(keys, ranked.cuts))):
                    if len(part):
                        names.append(node)
                        sides.append(side)
                        fragments.append(number)
                        counts.append(len(part))
                        grams.append(part)
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(sides, pa.int32()), pa.array(fragments, pa.int32()),
                     lists_of(pa.array(np.concatenate(grams).view(np.int64)), np.array(counts))],
                    names=["node", "sides", "fragment", "grams"])

    candidates = with_marked_ids(docs, wanted)
    return candidates.join(wanted, "doc").select("node", "sides", "text").mapInArrow(
        rows, "node bigint, sides int, fragment int, grams array<bigint>")


def with_marked_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of those that aren't in ``wanted``, so that a join shuffles few texts."""
    slot = F.pmod("doc", F.lit(ID_BITS))
    parts = wanted.groupBy(F.expr(f"pmod(doc, {ID_BITS}) div 32768").alias("part")).agg(
        F.bitmap_construct_agg(slot % 32768).alias("bits")).collect()
    marks = np.zeros((ID_BITS // 32768, 4096), dtype=np.uint8)
    for row in parts:
        marks[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(marks.ravel())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("doc").to_numpy() % ID_BITS
            yield batch.filter(pa.array((shared.value[slots >> 3] >> (slots & 7)) & 1 == 1))

    return docs.filter("doc is not null").mapInArrow(rows, docs.schema)


def node_name(hashes: np.ndarray) -> int:
    """A 64-bit digest of a set, equal for equal sets."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def _profiles(order: Broadcast, size: int, percent: int):
    """Per document: the digest and size of its set, and the prefix that any partner must meet."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = order.value
        for batch in batches:
            names, sizes, counts, prefixes, bitmaps = [], [], [], [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
            for hashes in gram_sets(batch.column("text"), size):
                count = len(hashes)
                # A partner shares at least percent / 100 of the set.
                prefix = count - -(-count * percent // 100) + 1 if count else 0
                names.append(node_name(hashes) if count else None)
                sizes.append(count)
                counts.append(prefix)
                prefixes.append(ranked.keys(hashes)[:prefix])
                bitmaps.append(set_bitmap(hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(names, pa.int64()), pa.array(sizes, pa.int64()),
                 lists_of(pa.array(np.concatenate(prefixes).view(np.int64)), np.array(counts)),
                 lists_of(pa.array(np.concatenate(bitmaps)), np.full(len(names), BITMAP))],
                names=["doc", "node", "n", "prefix", "bits"])

    return rows


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their distinct runs of four words."""
    return similar_documents(read_table(spark, tables_dir, "documents"), size=4, percent=85)
