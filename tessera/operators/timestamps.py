"""Moving a table's timestamps to another date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F


def shift_to(rows: DataFrame, column: str, as_of: dt.datetime, name: str) -> DataFrame:
    """``rows`` with ``name``: every time moved by the same number of whole days.

    The latest then lies at least one and less than two days before ``as_of``, and all distances
    stay as they are. Nulls stay null.
    """
    newest = rows.agg(F.max(column)).first()[0]
    days = (as_of - newest).days - 1 if newest else 0
    return rows.withColumn(name, F.col(column) + F.make_dt_interval(F.lit(days)))


def day_before(column: str, as_of: dt.datetime) -> Column:
    """The day before ``as_of`` with the column's own time of day."""
    since_midnight = F.col(column) - F.date_trunc("day", column).cast("timestamp_ntz")
    return F.lit(dt.datetime.combine(as_of.date() - dt.timedelta(days=1), dt.time())).cast("timestamp_ntz") + since_midnight
