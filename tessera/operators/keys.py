"""Keyed row selection: first row per key, top-k per group and ranks.

These lean on ``row_number``/``rank`` windows followed by a filter on the rank. Spark
plans that shape as a window group limit: each map task keeps only its best ``k`` rows
per group before the shuffle, so a hot group costs a sort of its local rows, not a
transfer of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _cols(items: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (a list of sort columns).

    Callers pass a total order (ending in a unique column) when ties could differ.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[ColumnLike], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with the rank as an int column."""
    w = Window.partitionBy(*groups).orderBy(*_cols(order)) if groups else Window.orderBy(*_cols(order))
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .filter(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a rank column.

    ``orderBy().limit()`` is planned as a take-ordered: every task keeps its k best rows
    and one task merges them, so only k rows per partition move.
    """
    best = df.orderBy(*_cols(order)).limit(k)
    w = Window.orderBy(*_cols(order))
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is NOT IN ``other.other_col``, with SQL's null rules.

    One null in ``other`` empties the result; a null ``col`` is kept only when ``other``
    is empty. Non-null keys use an anti join; the two counts that decide the null cases
    are one broadcast row, so nothing is collected.
    """
    counts = other.agg(F.count(F.lit(1)).alias("_n"),
                       F.count_if(F.col(other_col).isNull()).alias("_nulls"))
    present = other.select(F.col(other_col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    kept = df.join(present, df[col] == present["_k"], "left_anti")
    return (kept.crossJoin(F.broadcast(counts))
            .filter((F.col("_n") == 0) | ((F.col("_nulls") == 0) & F.col(col).isNotNull()))
            .drop("_n", "_nulls"))
