"""tessera: analytics jobs for a bank, its card and shop feeds, a warehouse's usage logs
and a review site, written as Spark DataFrame and Structured Streaming plans.

Every job is a function from DataFrames (or a folder of Parquet tables) to a DataFrame.
Planning, partitioning and execution are left to Spark; the code only declares the plan.
"""

__version__ = "0.1.0"
