"""Numbering rows in a given order without sorting everything in one task.

Rows are dealt to tasks by ranges of the order and sorted there. A table with one row per task
then says how many rows come before each range, so the numbers have no gaps, and carries sums
from one range to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import run_dir


def same(left: Column, right: Column) -> Column:
    """Equality in which null equals null."""
    return left.eqNullSafe(right)


def number_rows(rows: DataFrame, order: Sequence[str], within: Sequence[str] = (), name: str = "row_no",
                totals: dict[str, str] | None = None) -> DataFrame:
    """``rows`` with ``name`` = 1, 2, 3 and so on in ``order``, and ``<name>_last``, the largest number.

    With ``within``, each combination of those columns is numbered on its own; nulls are a value.
    Nulls come first in the order. Rows that are equal in it get different numbers in any order, so
    end it with a unique column. ``totals`` maps new columns to columns whose sum up to and with the
    row they hold; nulls add 0. The ordered rows are stored in the shared folder. Columns of ``rows``
    with the new names are replaced.
    """
    spark, totals = rows.sparkSession, totals or {}
    rows = rows.drop(name, f"{name}_last", *(t for t in totals if t not in totals.values()))
    path = run_dir(spark, "numbered")
    keys = [*within, *order]
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_id", F.monotonically_increasing_id()).write.parquet(path))
    # The id holds the task's number above its 33 lowest bits, and the row's place in the task below.
    stored = spark.read.parquet(path).withColumn("_task", F.shiftright("_id", 33))
    ranges = stored.groupBy(*within, "_task").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"), *(F.sum(c).alias(f"_sum_{t}") for t, c in totals.items()))
    group = Window.partitionBy(*within)
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        *(F.col(c).alias(f"_key_{c}") for c in within), F.col("_task").alias("_of"), "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(group).alias(f"{name}_last"),
        *(F.coalesce(F.sum(f"_sum_{t}").over(before), F.lit(0)).alias(f"_carried_{t}") for t in totals))
    matches = F.col("_task") == F.col("_of")
    for column in within:
        matches &= same(F.col(column), F.col(f"_key_{column}"))
    joined = stored.join(starts, matches)
    so_far = Window.partitionBy(*within, "_task").orderBy("_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {t: F.col(f"_carried_{t}") + F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far) for t, c in totals.items()}
    return joined.select(
        *(F.col(c) for c in rows.columns if c not in totals), (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias(name),
        f"{name}_last", *(value.alias(t) for t, value in sums.items()))


def with_uuid(rows: DataFrame, name: str = "uuid") -> DataFrame:
    """``rows`` with a random UUID each. Store the result: another read gives other values."""
    return rows.withColumn(name, F.uuid())
