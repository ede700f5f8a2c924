"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Each row's digest is a leaf. The leaves of one group (such as a source) form a tree in which up to
three neighbours share a parent, and the groups' roots form a tree of their own in the same way.
Anyone who holds the root can check a single row by its proof, the digests next to its path.

Proofs are made for blocks of neighbouring leaves. A block first lists the coordinates of the few
nodes that its own leaves cannot give, fetches those in one join, derives the nodes inside the
block once, and puts each leaf's proof together from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tessera.operators.numbering import number_rows, same
from tessera.session import run_dir
from tessera.sources.tables import read_table

WIDTH = 3
LEVELS = 6
BLOCK = WIDTH ** LEVELS
# The tree over the groups' roots; groups have the numbers 1, 2, 3 and so on.
TOP = 0
NODE = "tree bigint, level int, at bigint, size bigint, digest string"
PROOF = "array<struct<before: string, after: string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 in hex over all values, each with its length in bytes; null differs from every value."""
    parts = []
    for value in values:
        written = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(written).cast("string"), F.lit(":"), written), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def parent(digests: Sequence[str]) -> str:
    """The digest of a node over its children's digests."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def above(digests: list[str]) -> list[str]:
    """The next level over some neighbours that start at a run's first node."""
    return [parent(digests[at:at + WIDTH]) for at in range(0, len(digests), WIDTH)]


def missing_nodes(first: int, end: int, size: int) -> list[tuple[int, int]]:
    """The fewest (level, position) that lead from the leaves ``first`` to ``end`` - 1 of ``size`` to the root."""
    found, level = [], 0
    while size > 1:
        last = min(-(-end // WIDTH) * WIDTH, size)
        found += [(level, at) for at in (*range(first // WIDTH * WIDTH, first), *range(end, last))]
        first, end, size, level = first // WIDTH, -(-end // WIDTH), -(-size // WIDTH), level + 1
    return found


def grow(nodes: DataFrame, inner: bool) -> DataFrame:
    """Up to six levels over ``nodes``, which share a level of each tree; only the highest unless ``inner``."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        tree, level, at, size = (table.column(c)[0].as_py() for c in ("tree", "level", "at", "size"))
        digests, rows = table.column("digest").to_pylist(), []
        width = -(-size // WIDTH ** level)
        for _ in range(LEVELS):
            if width == 1:
                break
            digests, width, at, level = above(digests), -(-width // WIDTH), at // WIDTH, level + 1
            if inner:
                rows += [(level, at + n, digest) for n, digest in enumerate(digests)]
        levels, places, found = zip(*(rows or [(level, at, digests[0])]))
        return pa.table({
            "tree": pa.array([tree] * len(levels), pa.int64()), "level": pa.array(levels, pa.int32()),
            "at": pa.array(places, pa.int64()), "size": pa.array([size] * len(levels), pa.int64()),
            "digest": pa.array(found, pa.string())})

    return nodes.groupBy("tree", F.floor(F.col("at") / BLOCK)).applyInArrow(build, NODE)


def store_nodes(leaves: DataFrame, longest: int, inner: bool = False) -> tuple[DataFrame, DataFrame]:
    """The highest node of each block of leaves, and all nodes from there to the roots, both stored.

    ``longest`` is the number of leaves of the largest tree. With ``inner``, the nodes inside the
    blocks are among them.
    """
    spark, path = leaves.sparkSession, run_dir(leaves.sparkSession, "merkle-nodes")
    paths, height = [f"{path}/{LEVELS}"], LEVELS
    grow(leaves, inner).write.parquet(paths[0])
    while WIDTH ** height < longest:
        lower = spark.read.schema(NODE).parquet(paths[-1]).filter((F.col("level") == height) & (F.col("size") > WIDTH ** height))
        height += LEVELS
        paths.append(f"{path}/{height}")
        grow(lower, inner=True).write.parquet(paths[-1])
    return spark.read.schema(NODE).parquet(paths[0]), spark.read.schema(NODE).parquet(*paths)


def wanted_nodes(blocks: DataFrame, trees: int) -> DataFrame:
    """The nodes that each block has to fetch: in its own tree, and beside its root in the tree above."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, block, size in zip(*(batch.column(c).to_pylist() for c in ("tree", "at", "size"))):
                own = missing_nodes(block * BLOCK, min((block + 1) * BLOCK, size), size)
                rows += [(tree, block, tree, level, at) for level, at in own]
                rows += [(tree, block, TOP, level, at) for level, at in missing_nodes(tree - 1, tree, trees)]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["_tree", "_block", "tree", "level", "at"])

    return blocks.select("tree", "at", "size").mapInArrow(ask, "_tree bigint, _block bigint, tree bigint, level int, at bigint")


def paths_to_root(first: int, end: int, size: int, nodes: dict[tuple[int, int], str]) -> list[list[tuple[str, str]]]:
    """For each leaf from ``first`` to ``end`` - 1, the digests before and after its path on each level.

    ``nodes`` holds these leaves and their missing nodes by (level, position); the nodes that
    follow from them are added, each computed once.
    """
    paths: list[list[tuple[str, str]]] = [[] for _ in range(first, end)]
    level, low, high, under = 0, first, end, 1
    while size > 1:
        beside = {}
        for begin in range(low // WIDTH * WIDTH, high, WIDTH):
            run = [nodes[level, at] for at in range(begin, min(begin + WIDTH, size))]
            nodes[level + 1, begin // WIDTH] = parent(run)
            for at in range(max(begin, low), min(begin + len(run), high)):
                beside[at] = "".join(run[:at - begin]), "".join(run[at - begin + 1:])
        for number, path in enumerate(paths, first):
            path.append(beside[number // under])
        low, high, size, level, under = low // WIDTH, -(-high // WIDTH), -(-size // WIDTH), level + 1, under * WIDTH
    return paths


def prove(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``: the digests before and after the path, per level.

    ``leaf`` holds each row's digest. The leaves of a ``group`` stand in ``order``, nulls first and
    ties by digest. The groups stand in byte order, null first; null is a group. Repeated rows are
    leaves of their own. An empty table gives no rows. Columns of ``rows`` with the new names are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("subroot", "root", "proof")
    placed = number_rows(rows, [*order, leaf], [group], "_no")
    groups = number_rows(placed.select(F.col(group).alias("_group")).distinct(), ["_group"], name="_tree")
    path = run_dir(spark, "merkle-leaves")
    (placed.join(groups, same(F.col(group), F.col("_group")))
     .withColumn("_block", F.floor((F.col("_no") - 1) / BLOCK)).drop("_group").write.parquet(path))
    leaves = spark.read.parquet(path)
    longest, trees = leaves.agg(F.max("_no_last"), F.max("_tree_last")).first()

    blocks, nodes = store_nodes(leaves.select(
        F.col("_tree").alias("tree"), F.lit(0).alias("level"), (F.col("_no") - 1).alias("at"),
        F.col("_no_last").alias("size"), F.col(leaf).alias("digest")), longest or 0)
    is_root = (F.col("at") == 0) & (F.pow(F.lit(float(WIDTH)), F.col("level")) >= F.col("size"))
    subroots = nodes.filter(is_root).select(
        F.lit(TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"), (F.col("tree") - 1).alias("at"),
        F.lit(trees).cast("bigint").alias("size"), "digest")
    _, over_groups = store_nodes(subroots, trees or 0, inner=True)
    known = nodes.union(subroots).union(over_groups.filter("level > 0")).select("tree", "level", "at", "digest")
    fetched = wanted_nodes(blocks, trees).join(known, ["tree", "level", "at"])

    kept = rows.columns
    schema = StructType([*rows.schema, *StructType.fromDDL(f"subroot string, root string, proof {PROOF}")])

    def expand(table: pa.Table, found: pa.Table) -> pa.Table:
        table = table.sort_by("_no")
        first, size, tree = (table.column(c)[0].as_py() for c in ("_no", "_no_last", "_tree"))
        below = {(0, first - 1 + n): digest for n, digest in enumerate(table.column(leaf).to_pylist())}
        top: dict[tuple[int, int], str] = {}
        for of, level, at, digest in zip(*(found.column(c).to_pylist() for c in ("tree", "level", "at", "digest"))):
            (top if of == TOP else below)[level, at] = digest
        paths = paths_to_root(first - 1, first - 1 + table.num_rows, size, below)
        subroot = below[max(below)[0], 0]
        top[0, tree - 1] = subroot
        [rest] = paths_to_root(tree - 1, tree, trees, top)
        before, after = zip(*(step for path in paths for step in (*path, *rest))) if paths[0] or rest else ((), ())
        flat = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        ends = pa.array(range(0, len(flat) + 1, len(flat) // len(paths)) if len(flat) else [0] * (len(paths) + 1), pa.int32())
        return pa.table([*(table.column(c) for c in kept), pa.array([subroot] * len(paths)),
                         pa.array([top[max(top)[0], 0]] * len(paths)), pa.ListArray.from_arrays(ends, flat)], names=schema.names)

    return leaves.groupBy("_tree", "_block").cogroup(fetched.groupBy("_tree", "_block")).applyInArrow(expand, schema)


def folded_root(leaf: str = "leaf", proof: str = "proof") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, with a trial of its proofs on altered texts.

    Documents whose id has an even CRC-32 are checked as if their line breaks had been lost.
    ``verified`` says whether a document, so altered or not, still leads to the root.
    """
    docs = read_table(spark, tables_dir, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    others = [F.col(c) for c in FIELDS if c != "text"]
    digests = docs.select("doc_id", "source", row_digest([*others, F.col("text")]).alias("leaf"),
                          row_digest([*others, altered]).alias("given"))
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return (prove(digests).withColumn("folded_root", folded_root("given"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
