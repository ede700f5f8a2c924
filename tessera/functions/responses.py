"""Typed fields and label scores from JSON text, such as a model's structured answers.

Both are single projections over built-in JSON functions, so they run inside the scan
stage. Text that is not valid JSON gives null fields instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Scores of sentiment labels (compared lower-cased and trimmed); other labels score null.
LABEL_SCORES = {"very positive": 5, "positive": 4, "neutral": 3, "mixed": 3, "negative": 2, "very negative": 1}


def structured_fields(df: DataFrame, json_col: str, schema: str | StructType,
                      required: Sequence[str] = ()) -> DataFrame:
    """``df`` with one typed column per field of ``schema`` parsed from ``json_col``.

    ``missing_fields`` lists the ``required`` fields that are absent, null or of the wrong
    type in each row (all of them when the text is not valid JSON).
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    parsed = F.from_json(F.col(json_col), struct, {"mode": "PERMISSIVE"})
    out = df.withColumn("_parsed", parsed)
    missing = F.array_compact(F.array(*[F.when(F.col(f"_parsed.`{name}`").isNull(), F.lit(name))
                                        for name in required])) if required else F.array().cast("array<string>")
    return (out.select("*", *[F.col(f"_parsed.`{f.name}`").alias(f.name) for f in struct.fields])
            .withColumn("missing_fields", missing).drop("_parsed"))


def label_scores(df: DataFrame, json_col: str, fields: Sequence[str], scores: dict[str, int] | None = None,
                 suffix: str = "_score") -> DataFrame:
    """``df`` with ``<field>_score`` for each label field of the JSON in ``json_col``.

    The JSON text is lower-cased before parsing, so field names and labels match in any
    case; each label is trimmed and looked up in ``scores``.
    """
    table = scores or LABEL_SCORES
    lookup = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])
    doc = F.lower(F.col(json_col))
    cols = [F.element_at(lookup, F.trim(F.get_json_object(doc, f"$.{name.lower()}"))).cast("int")
            .alias(f"{name}{suffix}") for name in fields]
    return df.select("*", *cols)
