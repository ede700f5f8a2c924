"""Distributed statistics that stay exact without gathering a column in one task.

* ``exact_rank_value``: the value at a given 1-based rank of a column, by repeated
  histogram narrowing. Each pass is one partially aggregated count of at most
  ``bins`` buckets; once the candidate range holds few rows, only those are gathered.
* ``roc_auc``: area under the ROC curve per group from per-score class counts and a
  two-level prefix sum (score buckets, then scores inside a bucket), so no window ever
  spans all rows of a group.
* ``threshold_counts``: class counts at or above each threshold of a fixed grid, from a
  histogram over the grid and a suffix sum over its (few) cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_rank_value(df: DataFrame, col: str, rank: int, bins: int = 1024, gather_limit: int = 20_000):
    """The value of non-null ``col`` at 1-based ascending ``rank`` (ties repeat values).

    Each pass counts the candidate range in ``bins`` equal-width buckets, with each
    bucket's min and max; the bucket holding ``rank`` becomes the next range. Bucketing is
    monotonic in the value, so a bucket's [min, max] holds only that bucket's values.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    below = 0
    while lo != hi:
        cand = values.filter((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        width = (hi - lo) / bins
        bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        cells = sorted(cand.groupBy(bucket.alias("b"))
                       .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                       .collect())
        if sum(c["n"] for c in cells) <= gather_limit:
            ordered = sorted(r[0] for r in cand.collect())
            return ordered[rank - below - 1]
        for cell in cells:
            if below + cell["n"] >= rank:
                lo, hi = cell["lo"], cell["hi"]
                break
            below += cell["n"]
    return lo


def lower_median(df: DataFrame, col: str):
    """The lower middle non-null value of ``col`` (the middle one for odd counts)."""
    n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    return exact_rank_value(df, col, (n + 1) // 2)


def roc_auc(df: DataFrame, label: str, score: str, groups: Sequence[str] = (),
            buckets: int = 4096) -> DataFrame:
    """Per group: positives, negatives and AUC (ties count one half; null if a class is absent).

    Scores are expected in [0, 1] for the bucket split; any other value falls in the
    first or last bucket, which keeps the result exact but less parallel.
    """
    g = list(groups)
    per_score = (df.filter(F.col(label).isNotNull())
                 .groupBy(*g, F.col(score).alias("_s"))
                 .agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
                 .withColumn("_b", F.least(F.greatest(F.floor(F.col("_s") * buckets), F.lit(0)),
                                           F.lit(buckets)).cast("int")))
    per_bucket = per_score.groupBy(*g, "_b").agg(F.sum("_neg").alias("_bneg"))
    w_bucket = (Window.partitionBy(*g).orderBy("_b") if g else Window.orderBy("_b")).rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*g, "_b", F.coalesce(F.sum("_bneg").over(w_bucket), F.lit(0)).alias("_neg_before_b"))
    w_in = Window.partitionBy(*g, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    contrib = (per_score.join(prefix, g + ["_b"])
               .withColumn("_below", F.col("_neg_before_b") + F.coalesce(F.sum("_neg").over(w_in), F.lit(0)))
               .withColumn("_c", F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))))
    out = contrib.groupBy(*g).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                                  F.sum("_c").alias("_sum"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_sum") / (F.col("positives").cast("double") * F.col("negatives")))
    return out.select(*g, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def threshold_counts(df: DataFrame, label: str, score: str, steps: int = 100) -> DataFrame:
    """tp, fp, tpr and fpr at each threshold k / steps for k = 0..steps (score >= threshold).

    Each row is placed at the highest grid threshold it reaches (the floor of
    score x steps, corrected by one step where floating point disagrees with ``>=``),
    so a suffix sum over the ``steps + 1`` cells gives the counts.
    """
    k0 = F.floor(F.col(score) * steps)
    k = (F.when((k0 + 1) / F.lit(float(steps)) <= F.col(score), k0 + 1)
          .when(k0 / F.lit(float(steps)) > F.col(score), k0 - 1).otherwise(k0))
    k = F.least(k, F.lit(steps))
    cells = (df.filter(F.col(label).isNotNull() & F.col(score).isNotNull() & (F.col(score) >= 0))
             .groupBy(k.cast("int").alias("k"))
             .agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) != 1).alias("_n")))
    spark = df.sparkSession
    grid = spark.range(0, steps + 1).select(F.col("id").cast("int").alias("k"))
    # The grid has steps + 1 rows: one ordered partition is the right plan.
    w = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = cells.agg(F.sum("_p").alias("_pos_total"), F.sum("_n").alias("_neg_total"))
    return (grid.join(cells, "k", "left").crossJoin(F.broadcast(totals))
            .select((F.col("k") / F.lit(float(steps))).alias("threshold"),
                    F.coalesce(F.sum("_p").over(w), F.lit(0)).cast("bigint").alias("tp"),
                    F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint").alias("fp"), "_pos_total", "_neg_total")
            .select("threshold", "tp", "fp",
                    F.try_divide(F.col("tp").cast("double"), F.col("_pos_total")).alias("tpr"),
                    F.try_divide(F.col("fp").cast("double"), F.col("_neg_total")).alias("fpr")))
