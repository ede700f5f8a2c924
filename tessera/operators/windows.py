"""Window compositions that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. The running
total below splits each key's timeline into day buckets: rows are summed within their
(key, day) bucket, bucket totals (one row per key and day) get a prefix sum over earlier
days, and the two parts are added. Ties on the order column share a value (a RANGE
frame), because equal timestamps always fall in the same bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, key: str, ts: str, values: dict[str, str],
                  bucket: str = "day") -> DataFrame:
    """Add ``out = sum(value) over rows of the same key with ts <= this ts`` for each item.

    ``values`` maps output column to input column; nulls count as 0.
    """
    bucket_col = "_bucket"
    if bucket == "day":
        bucket_expr = F.to_date(F.col(ts))
    elif bucket == "month":
        bucket_expr = F.trunc(F.to_date(F.col(ts)), "month")
    else:
        raise ValueError(f"unknown bucket {bucket!r}")
    base = df.withColumn(bucket_col, bucket_expr)
    for out, src in values.items():
        base = base.withColumn(f"_v_{out}", F.coalesce(F.col(src), F.lit(0)))
    within = Window.partitionBy(key, bucket_col).orderBy(ts).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    for out in values:
        base = base.withColumn(f"_in_{out}", F.sum(f"_v_{out}").over(within))
    totals = base.groupBy(key, bucket_col).agg(*[F.sum(f"_v_{o}").alias(f"_t_{o}") for o in values])
    earlier = Window.partitionBy(key).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(key, bucket_col, *[
        F.coalesce(F.sum(f"_t_{o}").over(earlier), F.lit(0)).alias(f"_p_{o}") for o in values])
    joined = base.join(prefix, [key, bucket_col])
    for out in values:
        joined = joined.withColumn(out, F.col(f"_p_{out}") + F.col(f"_in_{out}"))
    drop: Sequence[str] = [bucket_col] + [f"_{p}_{o}" for o in values for p in ("v", "in", "p")]
    return joined.drop(*drop)



def asof_join(spine: DataFrame, features: DataFrame, keys: Sequence[str], ts: str,
              feature_ts: str | None = None) -> DataFrame:
    """Each spine row with the latest feature row of its keys at or before its ``ts``.

    Feature columns (all but the keys and the time) are added; they are null when no
    feature row precedes the spine row, or when a key is null. Among feature rows with
    the same time, the greatest by their values wins (a fixed rule, so reruns agree).

    The match is found per day bucket, so a key with a large share of rows is not sorted
    in one task: a spine row first looks for features of the same key and day at or
    before its time (both sides meet in the (key, day) window), and otherwise takes the
    last feature row of the latest earlier day, from a table of one row per (key, day).
    Spine rows travel through the plan whole, so nothing is joined back on a row id.
    """
    fts = feature_ts or ts
    values = [c for c in features.columns if c not in keys and c != fts]
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    packed = F.struct(F.col(fts).alias("_t"), *[F.col(c) for c in values])
    feat = features.filter(has_keys).select(*keys, F.to_date(fts).alias("_day"), F.col(fts).alias("_ts"),
                                            packed.alias("_f"), F.lit(1).alias("_side"))
    row = F.struct(*[F.col(c) for c in spine.columns])
    probe = spine.select(*keys, F.to_date(ts).alias("_day"), F.col(ts).alias("_ts"),
                         F.lit(None).cast(feat.schema["_f"].dataType).alias("_f"), F.lit(0).alias("_side"),
                         row.alias("_row"))
    both = feat.withColumn("_row", F.lit(None).cast(probe.schema["_row"].dataType)).unionByName(probe)
    # Features sort before spine rows of the same instant, so "at or before" includes ties.
    same_day = (Window.partitionBy(*keys, "_day").orderBy("_ts", F.desc("_side"), "_f")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (both.withColumn("_hit", F.last("_f", ignorenulls=True).over(same_day))
              .filter(F.col("_side") == 0).select(*keys, "_day", "_row", "_hit"))
    daily_last = feat.groupBy(*keys, "_day").agg(F.max("_f").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    all_days = within.select(*keys, "_day").unionByName(daily_last.select(*keys, "_day")).distinct()
    lookup = (all_days.join(daily_last, [*keys, "_day"], "left")
              .select(*keys, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_prev")))
    matched = within.join(lookup, [*keys, "_day"], "left").withColumn("_m", F.coalesce("_hit", "_prev"))
    return matched.select(*[F.col(f"_row.`{c}`").alias(c) for c in spine.columns],
                          *[F.col(f"_m.`{c}`").alias(c) for c in values])
