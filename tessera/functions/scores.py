"""Scalar scores written as Spark expressions, with a vectorised pandas twin.

The checksum score of an id: write it in decimal without sign or leading zeros; the
score is 300 + (sum over 1-based positions i of (character code at i) x i) mod 550.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SCORE_BASE = 300
SCORE_MODULUS = 550


def checksum_score(col: Column | str) -> Column:
    """The checksum score as a JVM-side expression (higher-order ``aggregate``)."""
    text = F.abs(F.col(col) if isinstance(col, str) else col).cast("string")
    positions = F.sequence(F.lit(1), F.length(text))
    weighted = F.aggregate(positions, F.lit(0).cast("bigint"),
                           lambda acc, i: acc + F.ascii(F.substring(text, i, 1)).cast("bigint") * i)
    return (F.lit(SCORE_BASE) + F.pmod(weighted, F.lit(SCORE_MODULUS))).cast("bigint")


def _checksum_values(ids: pd.Series) -> pd.Series:
    def one(value):
        if pd.isna(value):
            return None
        digits = str(abs(int(value)))
        return SCORE_BASE + sum(ord(ch) * i for i, ch in enumerate(digits, start=1)) % SCORE_MODULUS
    return ids.map(one).astype("Int64")


checksum_score_udf = F.pandas_udf(_checksum_values, LongType())
checksum_score_udf.__doc__ = "The checksum score as an Arrow-batched pandas UDF."
