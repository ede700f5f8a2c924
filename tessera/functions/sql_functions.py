"""Named functions with SQL bodies, registered in a session for SQL and DataFrame use.

A SQL-bodied function is inlined into the plan where it is called, so it runs inside
whole-stage code generation like any built-in expression; a SQL table function becomes
a generator in the same stage. Neither sends rows to Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.plans.cards import TIER_LOW_BELOW, TIER_MEDIUM_BELOW


def register_spend_tier(spark: SparkSession, name: str = "spend_tier") -> str:
    """Register ``name(total DOUBLE) -> STRING``: the low / medium / high spend tier."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(total DOUBLE) RETURNS STRING
        RETURN CASE WHEN total < {TIER_LOW_BELOW} THEN 'low'
                    WHEN total < {TIER_MEDIUM_BELOW} THEN 'medium' ELSE 'high' END""")
    return name


def register_name_parts(spark: SparkSession, name: str = "name_parts") -> str:
    """Register the table function ``name(full_name STRING)``: one row per word of a name.

    Rows are (part_no INT, part STRING), numbered from 1 after trimming; runs of spaces
    separate words. Used with ``LATERAL`` to join each row's parts back to it.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(full_name STRING)
        RETURNS TABLE (part_no INT, part STRING)
        RETURN SELECT CAST(pos + 1 AS INT), col
               FROM (SELECT posexplode(filter(split(trim(full_name), ' +'), x -> x != '')))""")
    return name
