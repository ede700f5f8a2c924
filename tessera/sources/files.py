"""Loading files into typed tables, listing folders and exporting results.

Delimited files are read as text columns first and typed in one projection. Spark's
CSV reader accepts a single null marker, while exports from other systems mix several
(empty, ``NULL``, ``\\N``, ``NA``). Typing after the read also lets a load set aside
the rows that fail to parse instead of silently nulling them. Every step is a
column expression, so the whole load stays in one scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Tokens read as null when no list is given.
DEFAULT_NULL_TOKENS = ("", "NULL", "null", "\\N", "NA")

REJECT_REASON = "_reject_reason"


def _as_struct(schema: str | StructType) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _text_reader(spark: SparkSession, names: Sequence[str], sep: str, header: bool, quote: str,
                 escape: str, extra_column: str | None = None):
    fields = [StructField(n, StringType()) for n in names]
    if extra_column:
        fields.append(StructField(extra_column, StringType()))
    return (spark.read.schema(StructType(fields))
            .option("sep", sep).option("header", header).option("quote", quote).option("escape", escape)
            .option("mode", "PERMISSIVE").option("enforceSchema", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def _typed(raw: Column, field: StructField, null_tokens: Sequence[str], trim: bool,
           date_format: str | None, timestamp_format: str | None) -> tuple[Column, Column]:
    """(typed value, whether the text was present but failed to parse)."""
    text = F.trim(raw) if trim else raw
    text = F.when(text.isin(*null_tokens), F.lit(None)).otherwise(text) if null_tokens else text
    type_name = field.dataType.simpleString()
    if type_name == "string":
        value = text
    elif type_name == "date" and date_format:
        value = F.try_to_timestamp(text, F.lit(date_format)).cast("date")
    elif type_name.startswith("timestamp") and timestamp_format:
        value = F.try_to_timestamp(text, F.lit(timestamp_format)).cast(field.dataType)
    else:
        value = text.try_cast(field.dataType)
    return value.alias(field.name), (text.isNotNull() & value.isNull())


def load_csv(spark: SparkSession, path: str, schema: str | StructType, *, sep: str = ",",
             header: bool = True, quote: str = '"', escape: str = "\\",
             null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS, trim: bool = True,
             date_format: str | None = None, timestamp_format: str | None = None) -> DataFrame:
    """Delimited files under ``path`` as a table with ``schema``.

    Values equal to any of ``null_tokens`` (after trimming) become null; text that does
    not parse as its column's type becomes null too (see ``load_tolerant`` to keep those
    rows apart). Compressed files (gzip, bzip2, ...) are read by their extension.
    """
    good, _ = load_tolerant(spark, path, schema, sep=sep, header=header, quote=quote, escape=escape,
                            null_tokens=null_tokens, trim=trim, date_format=date_format,
                            timestamp_format=timestamp_format, keep_unparsed=True)
    return good


def load_tolerant(spark: SparkSession, path: str, schema: str | StructType, *, on_error: str = "continue",
                  sep: str = ",", header: bool = True, quote: str = '"', escape: str = "\\",
                  null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS, trim: bool = True,
                  date_format: str | None = None, timestamp_format: str | None = None,
                  keep_unparsed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load delimited files and split the rows into (loaded, rejected).

    A row is rejected when its number of fields differs from the schema or a present
    value fails to parse as its column's type. Rejected rows keep their raw line and a
    reason. ``on_error='abort'`` raises ``ValueError`` when any row is rejected, which
    needs one pass over the rejects; ``'continue'`` never looks at them.
    With ``keep_unparsed`` the loaded side keeps rows whose values failed to parse, with
    those values null (rows of the wrong width are still rejected).
    """
    if on_error not in ("continue", "abort"):
        raise ValueError(f"on_error must be 'continue' or 'abort', not {on_error!r}")
    struct = _as_struct(schema)
    names = [f.name for f in struct.fields]
    corrupt = "_corrupt_record"
    raw = (_text_reader(spark, names, sep, header, quote, escape, corrupt)
           .option("columnNameOfCorruptRecord", corrupt).csv(path))
    typed = [_typed(F.col(f.name), f, null_tokens, trim, date_format, timestamp_format) for f in struct.fields]
    failed = [F.when(bad, F.lit(f.name)) for f, (_, bad) in zip(struct.fields, typed)]
    marked = raw.select(*[value for value, _ in typed], F.col(corrupt),
                        F.array_compact(F.array(*failed)).alias("_failed"))
    # Spark refuses CSV queries that read only the corrupt-record column (as a count
    # after this filter would), so the width test also reads the parsed values through
    # ``_failed``, whose size is never negative.
    wrong_width = F.col(corrupt).isNotNull() | (F.size("_failed") < 0)
    unparsed = F.size("_failed") > 0
    reason = (F.when(wrong_width, F.lit("wrong number of fields"))
               .when(unparsed, F.concat(F.lit("cannot parse: "), F.array_join("_failed", ", "))))
    bad_row = wrong_width if keep_unparsed else (wrong_width | unparsed)
    loaded = marked.filter(~bad_row).select(*names)
    rejected = marked.filter(bad_row).select(F.col(corrupt).alias("raw_line"), reason.alias(REJECT_REASON),
                                             *names)
    if on_error == "abort" and not rejected.isEmpty():
        raise ValueError(f"load of {path} rejected rows; first: {rejected.first()}")
    return loaded, rejected


def load_inferred(spark: SparkSession, path: str, fmt: str = "csv", sep: str = ",") -> DataFrame:
    """Files under ``path`` with names and types taken from a CSV header or Parquet footer.

    CSV type inference reads the data once more; prefer a declared schema for big loads.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).option("sep", sep).csv(path)
    raise ValueError(f"unknown format {fmt!r}")


def load_by_name(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Parquet files aligned to ``schema`` by column name, ignoring case.

    Columns of the files that the schema lacks are dropped; schema columns missing from
    the files come back as typed nulls; present columns are cast to the schema's types.
    """
    struct = _as_struct(schema)
    df = spark.read.parquet(path)
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in struct.fields:
        source = present.get(field.name.lower())
        value = F.col(f"`{source}`").cast(field.dataType) if source else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def load_positional(spark: SparkSession, path: str, columns: dict[str, tuple[int, str]], *,
                    sep: str = ",", header: bool = False) -> DataFrame:
    """Pick columns of delimited files by 1-based position and cast them while loading.

    ``columns`` maps output name to (position, SQL type). Text that does not parse is null.
    """
    raw = spark.read.option("sep", sep).option("header", header).csv(path)
    width = len(raw.columns)
    out = []
    for name, (position, sql_type) in columns.items():
        if not 1 <= position <= width:
            raise ValueError(f"{name}: position {position} outside 1..{width}")
        out.append(F.col(raw.columns[position - 1]).try_cast(sql_type).alias(name))
    return raw.select(*out)


def load_json_documents(spark: SparkSession, path: str, tolerant: bool = True) -> DataFrame:
    """One row per line of JSON-lines files: the raw text and its parsed variant value.

    With ``tolerant`` a line that is not valid JSON gets a null ``doc``; otherwise the
    load fails on it. Fields are read later with ``variant_get`` or the ``:`` path syntax.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "raw")
    parse = F.try_parse_json if tolerant else F.parse_json
    return lines.select("raw", parse(F.col("raw")).alias("doc"))


def list_files(spark: SparkSession, path: str, pattern: str | None = None, recursive: bool = True,
               names: Sequence[str] | None = None) -> DataFrame:
    """Path, relative path, size and modification time of the files under ``path``.

    ``pattern`` is a glob on file names; ``names`` keeps only the listed relative paths.
    Only file metadata is read: the content column is never selected, so Spark does not
    open the files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    root = path.rstrip("/") + "/"
    files = reader.load(path).select(
        F.col("path"),
        F.regexp_replace(F.col("path"), r"^.*?" + _escape_regex(_strip_scheme(root)), "").alias("relative_path"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("last_modified"))
    if names is not None:
        files = files.filter(F.col("relative_path").isin(list(names)))
    return files


# Tasks per core over which a folder of many small files is parsed.
TASKS_PER_CORE = 16

# File kinds the parser reads by extension; other extensions are reported as errors.
DOCUMENT_KINDS = {"html": "html", "htm": "html", "txt": "text", "md": "text", "text": "text"}


def parse_documents(spark: SparkSession, path: str, pattern: str | None = None, recursive: bool = True,
                    kinds: dict[str, str] | None = None) -> DataFrame:
    """One row per file under ``path``: (path, title, content, error).

    Text files (``text``) are read as UTF-8; their title is the first non-empty line.
    HTML files (``html``) keep their visible text, titled by the ``<title>`` element.
    ``kinds`` maps lower-case extensions to a kind and replaces the default mapping.
    Empty files and other extensions get an error and no content. Decoding runs in the
    JVM, one file per row, so files are spread over tasks like any other rows. Spark gives a
    task few small files, which cost less than starting it, so many tasks are merged into
    ``TASKS_PER_CORE`` for each core.
    """
    from tessera.functions.text import visible_text
    kinds = kinds or DOCUMENT_KINDS
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = (reader.load(path).select("path", "length", "content")
             .coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    ext = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair]), ext)
    raw = F.decode(F.col("content"), "UTF-8")
    html_title = F.nullif(F.trim(F.regexp_extract(raw, r"(?is)<title[^>]*>(.*?)</title\s*>", 1)), F.lit(""))
    text_title = F.nullif(F.trim(F.regexp_extract(raw, r"^\s*([^\r\n]*)", 1)), F.lit(""))
    usable = (F.col("length") > 0) & kind.isNotNull()
    return (files.withColumn("_kind", kind)
            .select("path",
                    F.when(usable, F.when(F.col("_kind") == "html", html_title).otherwise(text_title)).alias("title"),
                    F.when(usable, F.when(F.col("_kind") == "html", visible_text(raw)).otherwise(raw)).alias("content"),
                    F.when(F.col("length") == 0, F.lit("empty file"))
                    .when(kind.isNull(), F.concat(F.lit("unsupported file type: "), ext)).alias("error")))


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1].lstrip("/") if "://" in path or path.startswith("file:") else path.lstrip("/")


def _escape_regex(text: str) -> str:
    special = set(r".^$*+?{}[]\|()")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def export(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite",
           null_token: str = "") -> None:
    """Write ``df`` as CSV with a header or as JSON lines, one file per task.

    Timestamps are written with microseconds and text keeps its surrounding spaces, so
    a reload gives back the same values.
    """
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    writer = (df.write.mode(mode).option("timestampNTZFormat", micros)
              .option("timestampFormat", micros + "XXX"))
    if fmt == "csv":
        (writer.option("header", True).option("nullValue", null_token).option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "json":
        writer.option("ignoreNullFields", False).json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
