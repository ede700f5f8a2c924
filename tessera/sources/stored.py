"""Stored tables that readers always find whole: append, replace and load by file.

Every write goes to a folder of its own. A small version file then lists the folders that make up
the table, and putting it in place is the one step that readers notice. A run that fails before
that step changes nothing for them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.session import list_names
from tessera.sources.files import list_files


def published(spark: SparkSession, path: str) -> list[str]:
    """The lines of the newest version file under ``path``; none before the first."""
    versions = [name for name in list_names(spark, f"{path}/versions") if name.isdigit()]
    if not versions:
        return []
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(f"{path}/versions/{max(versions)}")
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, lines: Sequence[str]) -> None:
    """Put the next version file in place. It is written beside it first and then renamed.

    Two writers can't publish the same version: the later one gets an error.
    """
    jvm = spark.sparkContext._jvm
    versions = [int(name) for name in list_names(spark, f"{path}/versions") if name.isdigit()]
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}/drafts/{uuid.uuid4().hex}")
    final = jvm.org.apache.hadoop.fs.Path(f"{path}/versions/{max(versions, default=0) + 1:012d}")
    files = draft.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = files.create(draft, False)
    stream.write("\n".join(lines).encode())
    stream.close()
    files.mkdirs(final.getParent())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context.rename(files.makeQualified(draft), files.makeQualified(final), no_options)


class StoredTable:
    """A table under ``path`` with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def read(self) -> DataFrame:
        """The published rows; none before the first write."""
        parts = published(self.spark, self.path)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/parts/{part}/rows" for part in parts))

    def _store(self, rows: DataFrame, files: Sequence[str]) -> tuple[str, int]:
        """Write rows, and the names of the files they came from, into a new folder."""
        part = uuid.uuid4().hex
        target = f"{self.path}/parts/{part}"
        columns = self.spark.createDataFrame([], self.schema).columns
        rows.select(*columns).write.parquet(f"{target}/rows")
        if files:
            self.spark.createDataFrame([(name,) for name in files], "file string").coalesce(1).write.parquet(f"{target}/files")
        return part, self.spark.read.schema(self.schema).parquet(f"{target}/rows").count()

    def append(self, rows: DataFrame, files: Sequence[str] = ()) -> int:
        """Add rows to the table and return their number."""
        before = published(self.spark, self.path)
        part, count = self._store(rows, files)
        publish(self.spark, self.path, [*before, part])
        return count

    def replace(self, rows: DataFrame, files: Sequence[str] = ()) -> int:
        """Put rows in place of the table's contents and return their number. ``rows`` may read the table itself."""
        part, count = self._store(rows, files)
        publish(self.spark, self.path, [part])
        return count

    def loaded(self) -> DataFrame:
        """The names of the files that the published rows came from."""
        parts = [f"{self.path}/parts/{part}" for part in published(self.spark, self.path)]
        logs = [f"{part}/files" for part in parts if "files" in list_names(self.spark, part)]
        if not logs:
            return self.spark.createDataFrame([], "file string")
        return self.spark.read.schema("file string").parquet(*logs)

    def load(self, folder: str, read: Callable[[list[str]], DataFrame], matching: str = "", force: bool = False) -> int:
        """Add the files under ``folder`` that no load has read yet, and return the number of new rows.

        ``read`` turns a list of paths into rows. ``matching`` is a pattern for the paths. With ``force``,
        all files are read again and take the place of the table's contents.
        """
        found = list_files(self.spark, folder).filter(F.col("path").rlike(matching)).select(F.col("path").alias("file"))
        if not force:
            found = found.join(self.loaded(), "file", "left_anti")
        files = sorted(row["file"] for row in found.collect())
        if force:
            return self.replace(read(files) if files else self.spark.createDataFrame([], self.schema), files)
        return self.append(read(files), files) if files else 0
