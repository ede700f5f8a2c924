"""Updating columns from another table, rewriting values from a list, and undoing a mistaken update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tessera.session import run_dir


def update_from(rows: DataFrame, source: DataFrame, on: Sequence[str], columns: Sequence[str],
                where: Column | None = None, changed: str | None = None) -> DataFrame:
    """``rows`` with ``columns`` taken from the row of ``source`` with the same ``on`` columns.

    Rows without a match keep their values, as do all other columns; a null in ``source`` overwrites.
    ``where`` limits the update to some rows. ``changed`` names a column that says which rows were
    updated. Null keys never match. A key that ``source`` has twice is an error.
    """
    source = source.select(*on, *columns).filter(" and ".join(f"`{c}` is not null" for c in on))
    twice = source.groupBy(*on).count().filter("count > 1").take(1)
    if twice:
        raise ValueError(f"the source has {twice[0]['count']} rows for {twice[0].asDict()}")
    # A struct tells a match with null values from no match.
    new = source.select(*on, F.struct(*columns).alias("_new"))
    updated = F.col("_new").isNotNull() & (F.lit(True) if where is None else F.coalesce(where, F.lit(False)))
    joined = rows.join(new, [*on], "left").withColumn("_updated", updated)
    kept = [F.when(F.col("_updated"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in rows.columns if c != changed]
    return joined.select(*kept, *([F.col("_updated").alias(changed)] if changed else []))


def remap_values(rows: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the values of ``columns`` replaced as ``changes`` (column_name, old_value, new_value) says.

    Values must match exactly and change once at most, so two names can be swapped. Null never
    matches. Two different new values for one old value are an error.
    """
    changes = changes.filter("old_value is not null").distinct()
    clashes = changes.groupBy("column_name", "old_value").count().filter("count > 1").take(1)
    if clashes:
        raise ValueError(f"{clashes[0]['column_name']} {clashes[0]['old_value']!r} has more than one new value")
    order = rows.columns
    for name in columns:
        own = changes.filter(F.col("column_name") == name).select(
            F.col("old_value").alias(name), F.struct("new_value").alias("_change"))
        new = F.when(F.col("_change").isNull(), F.col(name)).otherwise(F.col("_change.new_value"))
        rows = rows.join(own, name, "left").withColumn(name, new).drop("_change")
    return rows.select(*order)


def store_remapped(rows: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Write the remapped table with all its columns to the shared folder and return it."""
    path = run_dir(rows.sparkSession, "remapped")
    remap_values(rows, changes, columns).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def compensating_rows(damaged: DataFrame, right: DataFrame, key: str, column: str) -> DataFrame:
    """One row per key whose ``column`` differs between the two versions: (key, wrong_<column>, column)."""
    old = right.select(key, F.col(column).alias("_right"))
    return (damaged.select(key, F.col(column).alias(f"wrong_{column}")).join(old, key)
            .filter(~F.col(f"wrong_{column}").eqNullSafe(F.col("_right"))).withColumnRenamed("_right", column))


def apply_compensation(damaged: DataFrame, compensation: DataFrame, key: str, column: str) -> DataFrame:
    """``damaged`` with the right values back. Values that were changed again since then stay."""
    back = compensation.select(key, F.struct(F.col(f"wrong_{column}").alias("wrong"), F.col(column).alias("right")).alias("_back"))
    undo = F.col("_back").isNotNull() & F.col(column).eqNullSafe(F.col("_back.wrong"))
    return (damaged.join(back, key, "left")
            .withColumn(column, F.when(undo, F.col("_back.right")).otherwise(F.col(column))).select(*damaged.columns))


def restore_column(damaged: DataFrame, right: DataFrame, key: str, column: str) -> DataFrame:
    """Store the compensating rows and the restored table in the shared folder; return the former."""
    spark = damaged.sparkSession
    path = run_dir(spark, "restored")
    compensating_rows(damaged, right, key, column).write.parquet(f"{path}/compensation")
    compensation = spark.read.parquet(f"{path}/compensation")
    apply_compensation(damaged, compensation, key, column).write.parquet(f"{path}/table")
    return compensation
