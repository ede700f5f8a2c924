"""Training sets from many tables, with every feature as it was known at a row's own time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F


@dataclass
class History:
    """Rows of one table that become features, with the time at which each was known.

    ``sums`` and ``greatest`` map features to expressions over the rows. The greatest of structs that
    begin with a time is the latest row.
    """

    rows: DataFrame
    key: str
    known_at: str
    sums: dict[str, Column] = field(default_factory=dict)
    greatest: dict[str, Column] = field(default_factory=dict)


def as_known(spine: DataFrame, key: str, at: str, histories: Sequence[History]) -> DataFrame:
    """``spine``, row for row, with the features over all history rows of its key known at or before ``at``.

    Without such rows, sums are 0 and greatest values null; null keys and times match nothing.

    All tables are stacked and aggregated in one pass, whatever their number. Rows of a key are
    ordered within one day at a time and the days' totals carried forward, so a key with a large
    share of all rows isn't sorted by one task.
    """
    sums = {name: value for history in histories for name, value in history.sums.items()}
    greatest = {name: value for history in histories for name, value in history.greatest.items()}
    both = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(greatest, F.max)}
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (
        history.rows.filter(F.col(history.key).isNotNull() & F.col(history.known_at).isNotNull()).select(
            F.col(history.key).alias("_key"), F.col(history.known_at).alias("_at"),
            *(value.alias(name) for name, value in {**history.sums, **history.greatest}.items()))
        for history in histories)).withColumn("_day", F.to_date("_at"))
    rows = spine.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.to_date(at).alias("_day"), F.struct(*spine.columns).alias("_row"))

    same_day = Window.partitionBy("_key", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = (events.unionByName(rows, allowMissingColumns=True)
              .select("_key", "_day", "_row", *(how(name).over(same_day).alias(name) for name, how in both.items()))
              .filter("_row is not null"))
    days = (events.drop("_at").unionByName(rows.select("_key", "_day").distinct(), allowMissingColumns=True)
            .groupBy("_key", "_day").agg(*(how(name).alias(name) for name, how in both.items())))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("_key", "_day", *(how(name).over(earlier).alias(f"_{name}") for name, how in both.items()))
    joined = within.join(before, ["_key", "_day"], "left")
    return joined.select(
        "_row.*", *((F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in sums),
        *(F.greatest(name, f"_{name}").alias(name) for name in greatest))
