"""Near-duplicate embeddings by cosine, with binary codes that spare most exact comparisons.

Each distinct vector gets a code once: after a random rotation, the signs of its coordinates, a
factor that corrects the length lost by keeping signs only, and its coordinates rounded at random
to 16 levels. The signs of one vector and the levels of another give an unbiased estimate of their
inner product, with an error bound.

Vectors that may be close meet in buckets. Each of several tables cuts space with its own random
hyperplanes, and the number of tables follows from the recall wanted at the threshold. Only codes
travel to the buckets. The vectors follow for those members that have a pair whose bound reaches the
threshold, and are then compared exactly.

Buckets return sums per vector and one edge per vector, never lists of pairs.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import lists_of
from tessera.session import run_dir
from tessera.sources.tables import read_table

RECALL = 0.999999
# Buckets hold about this many vectors; fuller ones are split into blocks of this size.
BUCKET_ROWS = 512
BLOCK_ROWS = 2048
# Standard errors between an estimate and its confidence bound.
ERRORS = 5.0
PAIR_ROWS = 100_000
# Codes have at least this many signs.
CODE_BITS = 128


def table_shape(count: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """Hyperplanes per table and number of tables for ``count`` vectors.

    A hyperplane parts two vectors at the threshold with probability angle / pi.
    """
    planes = max(1, round(math.log2(max(count, 2) / BUCKET_ROWS)))
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def bucket_numbers(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """The bucket of each vector in each table: one bit per hyperplane."""
    normals = np.random.default_rng(7).standard_normal((vectors.shape[1], tables * planes))
    bits = (vectors @ normals >= 0).reshape(len(vectors), tables, planes)
    return bits @ (1 << np.arange(planes, dtype=np.int64))


def binary_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of unit vectors of one dimension as bytes, and their (factor, lowest level, step).

    A code holds a bit per sign, then half a byte per level. The factor is the inner product of a
    vector with its signs, taken as a unit vector. Short vectors are rotated into a larger space,
    which narrows the error.
    """
    size = units.shape[1]
    length = max(CODE_BITS, -(-size // 8) * 8)
    rotation, _ = np.linalg.qr(np.random.default_rng(11).standard_normal((length, size)))
    rotated = units @ rotation.T
    low = rotated.min(axis=1, keepdims=True)
    step = (rotated.max(axis=1, keepdims=True) - low) / 15
    levels = np.floor((rotated - low) / step + np.random.default_rng(13).random(length)).clip(0, 15).astype(np.uint8)
    codes = np.concatenate([np.packbits(rotated >= 0, axis=1), levels[:, ::2] << 4 | levels[:, 1::2]], axis=1)
    factor = np.abs(rotated).sum(axis=1, keepdims=True) / math.sqrt(length)
    return codes, np.concatenate([factor, low, step], axis=1)


def estimated_products(codes: np.ndarray, scales: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased estimates of the inner products of rows ``left`` with rows ``right``.

    Also returns a standard error for each row of ``left``, from its signs and the widest step.
    """
    length = codes.shape[1] * 8 // 5
    signs = np.unpackbits(codes[left, :length // 8], axis=1).astype(np.float32) * 2 - 1
    halves = codes[right, length // 8:]
    levels = np.stack([halves >> 4, halves & 15], axis=2).reshape(len(right), length)
    factor = scales[left, :1]
    rounded = (scales[right, 1:2] + scales[right, 2:] * levels).astype(np.float32)
    products = (signs / (factor * math.sqrt(length)).astype(np.float32)) @ rounded.T
    widest = scales[right, 2].max(initial=0)
    return products, np.sqrt(np.maximum(1 - factor ** 2, 0) / (length - 1) + widest ** 2 / 4) / factor


def open_members(block: pa.Table, threshold: float) -> pa.Table:
    """Members of a bucket, or of two blocks of a full one, with a pair that may reach the threshold."""
    codes = np.stack([np.frombuffer(v, dtype=np.uint8) for v in block.column("code").to_pylist()])
    scales = np.stack([block.column(name).to_numpy() for name in ("factor", "lowest", "step")], axis=1)
    part = block.column("part").to_numpy()
    low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
    products, errors = estimated_products(codes, scales, left, right)
    near = products >= threshold - ERRORS * errors
    if low == high:
        np.fill_diagonal(near, False)
    found = np.zeros(len(part), dtype=bool)
    found[left] = near.any(axis=1)
    found[right] |= near.any(axis=0)
    return block.filter(pa.array(found)).select(["node", "size", "table", "bucket", "low", "high", "part"])


def unit_vectors(vectors) -> np.ndarray:
    """Stored vectors of one dimension as rows of length one."""
    data = np.stack([np.frombuffer(v, dtype=np.float32) for v in vectors.to_pylist()]).astype(np.float64)
    return data / np.linalg.norm(data, axis=1)[:, None]


def compare_block(block: pa.Table, threshold: float, planes: int, tables: int) -> pa.Table:
    """Links inside one bucket, or between two blocks of a full one.

    Returns a row per linked vector: the copies of all vectors it links with, and the first vector
    of its group. A pair that already met in an earlier table isn't counted again.
    """
    units = unit_vectors(block.column("vector"))
    part = block.column("part").to_numpy()
    low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
    one, other = np.nonzero(units[left] @ units[right].T >= threshold - 1e-9)
    one, other = left[one], right[other]
    if low == high:
        one, other = one[one < other], other[one < other]
    earlier = bucket_numbers(units, planes, tables)[:, :block.column("table")[0].as_py()]
    linked = []
    for at in range(0, len(one), PAIR_ROWS):
        i, j = one[at:at + PAIR_ROWS], other[at:at + PAIR_ROWS]
        new = ~(earlier[i] == earlier[j]).any(axis=1)
        i, j = i[new], j[new]
        near = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
        linked.append(np.stack([i[near], j[near]]))
    one, other = np.concatenate([np.zeros((2, 0), dtype=np.int64), *linked], axis=1)

    copies = block.column("copies").to_numpy()
    links = np.bincount(one, copies[other], len(units)) + np.bincount(other, copies[one], len(units))
    root = np.arange(len(units))
    before = None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, one, before[other])
        np.minimum.at(root, other, before[one])
        root = root[root]
    found = np.flatnonzero(links)
    nodes = block.column("node").combine_chunks()
    return pa.table({"node": nodes.take(pa.array(found)), "links": pa.array(links[found].astype(np.int64)),
                     "root": nodes.take(pa.array(root[found]))})


def vector_rows(batches):
    """Id, digest, dimension and bytes of each vector; no digest for one that can't link."""
    for batch in batches:
        vectors = [None if v is None or None in v else np.array(v, dtype=np.float32)
                   for v in batch.column("embedding").to_pylist()]
        usable = [v is not None and np.isfinite(v).all() and v.any() for v in vectors]
        data = [v.tobytes() if ok else None for v, ok in zip(vectors, usable)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([d and hashlib.blake2b(d, digest_size=16).digest() for d in data], pa.binary()),
             pa.array([len(d) // 4 if d else 0 for d in data], pa.int32()), pa.array(data, pa.binary())],
            names=["id", "node", "size", "vector"])


def coded_vectors(batches):
    """Each distinct vector with its code."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        codes, scales = [None] * len(sizes), np.zeros((len(sizes), 3))
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            found, scales[own] = binary_codes(unit_vectors(batch.column("vector").take(pa.array(own))))
            for at, row in zip(own.tolist(), found):
                codes[at] = row.tobytes()
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), *map(pa.array, scales.T.copy())],
                                         names=[*batch.schema.names, "code", "factor", "lowest", "step"])


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """Links and groups of vectors with a cosine of at least ``threshold``, in double precision.

    Returns one row per row of ``vectors``: its id, ``n_links`` (rows it links with directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is its own).
    Every reported link is exact; ``RECALL`` of the links right at the threshold are found, and
    nearly all of the closer ones.

    Vectors that are null, empty, zero, or hold a null or non-finite number link with nothing.
    Equal vectors always link, rows that repeat an id too. Vectors of different dimensions don't.
    """
    spark = vectors.sparkSession
    work = run_dir(spark, "similar-vectors")
    (vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("embedding"))
     .mapInArrow(vector_rows, "id bigint, node binary, size int, vector binary").write.parquet(f"{work}/vectors"))
    rows = spark.read.parquet(f"{work}/vectors")
    (rows.filter("node is not null").groupBy("node", "size", "vector")
     .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
     .mapInArrow(coded_vectors, "node binary, size int, vector binary, first bigint, copies bigint, "
                                "code binary, factor double, lowest double, step double")
     .write.parquet(f"{work}/nodes"))
    nodes = spark.read.parquet(f"{work}/nodes")
    planes, tables = table_shape(nodes.count(), threshold)

    def buckets(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            found = np.zeros((len(sizes), tables), dtype=np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                found[own] = bucket_numbers(unit_vectors(batch.column("vector").take(pa.array(own))), planes, tables)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), *batch.columns[2:], lists_of(pa.array(found.ravel()), np.full(len(sizes), tables))],
                names=["node", *batch.schema.names[2:], "buckets"])

    code = ["size", "code", "factor", "lowest", "step"]
    placed = (nodes.select("node", "vector", *code)
              .mapInArrow(buckets, "node binary, size int, code binary, factor double, lowest double, step double, "
                                   "buckets array<bigint>")
              .select("node", *code, F.posexplode("buckets").alias("table", "bucket")))
    bucket = ["size", "table", "bucket"]
    blocks = placed.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    pairs = (placed.join(blocks, bucket).withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    (pairs.groupBy(*bucket, "low", "high")
     .applyInArrow(lambda block: open_members(block, threshold),
                   "node binary, size int, table int, bucket bigint, low bigint, high bigint, part bigint")
     .write.parquet(f"{work}/open"))
    (spark.read.parquet(f"{work}/open").join(nodes.select("node", "vector", "copies"), "node")
     .groupBy(*bucket, "low", "high")
     .applyInArrow(lambda block: compare_block(block, threshold, planes, tables), "node binary, links bigint, root binary")
     .write.parquet(f"{work}/links"))
    links = spark.read.parquet(f"{work}/links")

    roots = connected_components(links.select("node", "root"))
    grouped = nodes.select("node", "first", "copies").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = grouped.join(firsts, "root").join(totals, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, whatever their labels."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
