"""Exact k-nearest neighbours on a grid, and SMOTE oversampling built on it.

Neighbour search never compares every pair of rows. Feature vectors are standardised
and placed on a family of grids whose cell width doubles from one level to the next.
Each distinct vector starts at the finest level at which its own cell already holds
``k`` other vectors, and compares itself only with vectors in the 3^d block of cells
around its cell. Any vector outside that block lies at least one cell width away, so
when the k-th candidate is no farther than the width the answer is exact; vectors
that fail the check move up one level (twice the width) and try again. At the
coarsest level one block covers the whole data range, so every vector ends exact.

Repeated vectors are collapsed before the search: neighbours are distinct feature
vectors, which also keeps a burst of identical rows from piling into one cell.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the finest grid, in standard deviations of each feature.
FINEST_WIDTH = 1.0 / 64


def _distinct_vectors(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """One row per distinct feature vector with a hash id and standardised coordinates."""
    zs = [f"_z{i}" for i in range(len(features))]
    stats = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)],
                   *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(features)])
    sites = df.select(*features).distinct()
    # Two independent 64-bit hashes: ids stay unique for any realistic number of vectors.
    sites = sites.withColumn("_site", F.struct(F.xxhash64(*features).alias("a"),
                                               F.xxhash64(F.lit(7), *features).alias("b")))
    scaled = sites.crossJoin(F.broadcast(stats)).select(
        "_site", *features,
        *[((F.col(c) - F.col(f"_m{i}")) / F.when(F.col(f"_s{i}") > 0, F.col(f"_s{i}")).otherwise(F.lit(1.0)))
          .alias(zs[i]) for i, c in enumerate(features)])
    return scaled, zs


def nearest_neighbours(df: DataFrame, features: Sequence[str], work_dir: str, k: int = 5,
                       finest_width: float = FINEST_WIDTH) -> DataFrame:
    """The ``k`` nearest other distinct vectors of every distinct vector of ``features``.

    Distance is Euclidean on features standardised by their mean and population spread.
    Rows with a null feature take no part. Each search round is written under
    ``work_dir`` (a fresh folder on shared storage), which cuts the lineage between rounds
    and lets a lost executor recompute only the current round.

    Returns one row per (vector, neighbour): the vector's features, the neighbour's
    features (prefixed ``nb_``), ``distance``, ``nb_rank`` (1 = nearest; ties broken by the
    neighbour's id), ``site_id`` and ``nb_site_id`` (hash ids of the two vectors).
    Fewer than ``k`` rows come back for a vector only when fewer than ``k`` others exist.
    """
    spark = df.sparkSession
    d = len(features)
    has_all = F.lit(True)
    for c in features:
        has_all = has_all & F.col(c).isNotNull()
    sites, zs = _distinct_vectors(df.filter(has_all), features)
    sites.write.mode("overwrite").parquet(f"{work_dir}/vectors")
    sites = spark.read.parquet(f"{work_dir}/vectors")

    spans = sites.agg(*[(F.max(z) - F.min(z)).alias(z) for z in zs]).first()
    if spans is None or spans[0] is None:
        return _empty_pairs(df, features)
    span = max(max(float(v) for v in spans), finest_width)
    # At the top level a cell is at least twice the data range, so one 3^d block holds all.
    top_level = max(0, math.ceil(math.log2(span / finest_width)) + 1)

    def cells(level_col: Column) -> list[Column]:
        width = F.lit(finest_width) * F.pow(F.lit(2.0), level_col)
        return [F.floor(F.col(z) / width).alias(f"_c{i}") for i, z in enumerate(zs)]

    cell_keys = ["_level"] + [f"_c{i}" for i in range(d)]
    # Cell of every vector at every level: the build side of each neighbour lookup.
    (sites.withColumn("_level", F.explode(F.array(*[F.lit(lv) for lv in range(top_level + 1)])))
     .select("_site", "_level", *zs, *features, *cells(F.col("_level")))
     .write.mode("overwrite").parquet(f"{work_dir}/cells"))
    by_level = spark.read.parquet(f"{work_dir}/cells")
    counts = by_level.groupBy(*cell_keys).agg(F.count(F.lit(1)).alias("_n"))
    start = (by_level.join(counts, cell_keys).filter(F.col("_n") > k)
             .groupBy("_site").agg(F.min("_level").alias("_start")))
    pending = (sites.join(start, "_site", "left")
               .select("_site", *zs, *features,
                       F.coalesce(F.col("_start"), F.lit(top_level)).alias("_level")))

    offsets = F.array(*[F.struct(*[F.lit(o).alias(f"_o{i}") for i, o in enumerate(off)])
                        for off in itertools.product((-1, 0, 1), repeat=d)])
    candidates = by_level.select(
        F.col("_site").alias("_nb"), *cell_keys,
        *[F.col(z).alias(f"_nb{z}") for z in zs], *[F.col(c).alias(f"nb_{c}") for c in features])
    nearest_first = Window.partitionBy("_site").orderBy("distance", "_nb")
    per_site = Window.partitionBy("_site")

    round_no = 0
    while True:
        probe = (pending.select("_site", "_level", *zs, *features, *cells(F.col("_level")))
                 .withColumn("_off", F.explode(offsets))
                 .select("_site", "_level", *zs, *features,
                         *[(F.col(f"_c{i}") + F.col(f"_off._o{i}")).alias(f"_c{i}") for i in range(d)]))
        pairs = (probe.join(candidates, cell_keys)
                 .filter(F.col("_nb") != F.col("_site"))
                 .withColumn("distance", F.sqrt(sum((F.col(z) - F.col(f"_nb{z}")) ** 2 for z in zs))))
        width = F.lit(finest_width) * F.pow(F.lit(2.0), F.col("_level"))
        best = (pairs.withColumn("nb_rank", F.row_number().over(nearest_first).cast("int"))
                .filter(F.col("nb_rank") <= k)
                .withColumn("_exact", ((F.count(F.lit(1)).over(per_site) >= k)
                                       & (F.max("distance").over(per_site) <= width))
                            | (F.col("_level") >= top_level))
                .select("_site", "_nb", *features, *[f"nb_{c}" for c in features],
                        "distance", "nb_rank", "_exact"))
        step_dir = f"{work_dir}/round={round_no}"
        best.write.mode("overwrite").parquet(step_dir)
        settled = spark.read.parquet(step_dir).filter("_exact").select("_site").distinct()
        pending = (pending.join(settled, "_site", "left_anti")
                   .withColumn("_level", F.col("_level") + 1)
                   .filter(F.col("_level") <= top_level))
        pending.write.mode("overwrite").parquet(f"{work_dir}/pending={round_no}")
        pending = spark.read.parquet(f"{work_dir}/pending={round_no}")
        round_no += 1
        if pending.isEmpty():
            break
    rounds = [spark.read.parquet(f"{work_dir}/round={r}").filter("_exact") for r in range(round_no)]
    result = rounds[0]
    for part in rounds[1:]:
        result = result.unionByName(part)
    return result.select(*features, *[f"nb_{c}" for c in features], "distance", "nb_rank",
                         F.col("_site.a").alias("site_id"), F.col("_nb.a").alias("nb_site_id"))


def _empty_pairs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    fields = ([f"`{c}` double" for c in features] + [f"`nb_{c}` double" for c in features]
              + ["distance double", "nb_rank int", "site_id bigint", "nb_site_id bigint"])
    return df.sparkSession.createDataFrame([], ", ".join(fields))


# Buckets used to number rows 0..n-1 without sending them all through one task.
RANK_BUCKETS = 1024


def _unit_hash(*cols: Column) -> Column:
    """A repeatable number in [0, 1) from a hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 40)) / float(1 << 40)


def dense_index(df: DataFrame, key: str, seed: int = 42, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``_index``: a repeatable numbering 0..n-1 of the rows in a hashed order of ``key``.

    Rows are spread over ``buckets`` by hash and numbered inside their bucket; bucket
    sizes (one small row each) give the offsets. No step holds more than one bucket.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    marked = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    sizes = marked.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_b", (F.sum("_size").over(Window.orderBy("_b")) - F.col("_size")).alias("_offset"))
    inside = Window.partitionBy("_b").orderBy("_h", key)
    return (marked.join(F.broadcast(offsets), "_b")
            .withColumn("_index", F.col("_offset") + F.row_number().over(inside) - 1)
            .drop("_h", "_b", "_offset"))


def smote(df: DataFrame, id_col: str, label: str, features: Sequence[str], work_dir: str,
          minority: int = 1, k: int = 5, seed: int = 42) -> DataFrame:
    """Balance two classes by adding synthetic ``minority`` rows (SMOTE).

    Every minority row with complete features is a parent. It receives its share of the
    missing rows (the difference between the class counts, split as evenly as possible
    in a hashed order), and each synthetic row lies on the segment from the parent to one
    of its ``k`` nearest minority neighbours: ``x + gap * (neighbour - x)`` with a gap in
    [0, 1). Neighbour choice and gap come from seeded hashes, so reruns agree.

    Returns all input rows (``is_synthetic`` false, ``sample`` null) followed by the
    synthetic ones (``is_synthetic`` true, ``sample`` 0, 1, ... per parent, ``id_col`` the
    parent's id), with columns ``id_col``, ``sample``, ``is_synthetic``, ``label`` and the
    features as doubles.
    """
    feats = list(features)
    # Read by every step below: stored, so that the plan behind ``df`` runs once.
    (df.select(F.col(id_col), F.col(label), *[F.col(c).cast("double").alias(c) for c in feats])
     .write.mode("overwrite").parquet(f"{work_dir}/rows"))
    base = df.sparkSession.read.parquet(f"{work_dir}/rows")
    counts = base.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    class_sizes = {row[label]: row["n"] for row in counts.collect()}
    need = sum(n for cls, n in class_sizes.items() if cls != minority) - class_sizes.get(minority, 0)
    originals = base.select(id_col, F.lit(None).cast("int").alias("sample"),
                            F.lit(False).alias("is_synthetic"), label, *feats)
    minority_rows = base.filter(F.col(label) == minority)
    if need <= 0 or class_sizes.get(minority, 0) == 0:
        return originals

    pairs = nearest_neighbours(minority_rows, feats, work_dir, k)
    neighbour_lists = (pairs.groupBy(*feats)
                       .agg(F.sort_array(F.collect_list(
                           F.struct("nb_rank", *[F.col(f"nb_{c}").alias(c) for c in feats]))).alias("_nbs")))
    parents = minority_rows.join(neighbour_lists, feats)
    parents.write.mode("overwrite").parquet(f"{work_dir}/parents")
    parents = df.sparkSession.read.parquet(f"{work_dir}/parents")
    n_parents = parents.count()
    if n_parents == 0:
        return originals
    each, extra = divmod(need, n_parents)
    numbered = dense_index(parents, id_col, seed)
    copies = F.lit(each) + F.when(F.col("_index") < extra, 1).otherwise(0)
    pick = (F.pmod(F.xxhash64(F.col(id_col), F.col("sample"), F.lit(seed)), F.size("_nbs")) + 1).cast("int")
    gap = _unit_hash(F.col(id_col), F.col("sample"), F.lit(seed + 1))
    synthetic = (numbered.filter(copies > 0)
                 .withColumn("sample", F.explode(F.sequence(F.lit(0), copies - 1)))
                 .withColumn("_nb", F.element_at("_nbs", pick))
                 .withColumn("_gap", gap)
                 .select(id_col, F.col("sample").cast("int").alias("sample"), F.lit(True).alias("is_synthetic"),
                         label, *[(F.col(c) + F.col("_gap") * (F.col(f"_nb.{c}") - F.col(c))).alias(c)
                                  for c in feats]))
    return originals.unionByName(synthetic)
