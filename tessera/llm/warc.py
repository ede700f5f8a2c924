"""Web archives: writing captures as WARC records, reading them back, and joining transactions.

A capture is several records: the response (or a revisit of an equal, earlier payload), the request
that led to it, and metadata. They may lie in any order and in different files, tied together
only by WARC-Concurrent-To. ``assemble`` joins them into one nested row per capture.

Spark's own readers and writers do all file access, so archives can lie in any store it reaches.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.session import run_dir
from tessera.sources.tables import read_table

# A record ends with this, which also ends the header inside the record.
BREAK = "\r\n\r\n"
FILE_BYTES = 16 << 20
HEADERS = ["WARC-Type", "WARC-Record-ID", "WARC-Concurrent-To", "WARC-Refers-To", "WARC-Target-URI",
           "WARC-Payload-Digest"]
RECORD = pa.schema([*((h.removeprefix("WARC-").replace("-", "_").lower(), pa.string()) for h in HEADERS),
                    ("http_header", pa.string()), ("payload", pa.binary())])
RECORD_DDL = ("type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
              "payload_digest string, http_header string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers have it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A WARC record without its final break. Headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit(BREAK), block)


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write each page as a capture of three records under ``path``, in compressed files of about 16 MB of records.

    Of pages with equal payloads, that with the smallest id is a response and the others are
    revisits of it, without a payload of their own. Metadata records carry the page's id. A null
    payload counts as empty, and line breaks in addresses become spaces. Rows that repeat an id
    repeat its records; rows without an id have no identity to refer to and are left out.
    """
    uri = lambda kind, ident: F.concat(F.lit(f"<urn:capture:{kind}:"), ident.cast("string"), F.lit(">"))
    pages = pages.filter(F.col(page_id).isNotNull()).select(
        F.col(page_id).alias("id"), F.regexp_replace(url, r"[\r\n]+", " ").alias("url"),
        F.coalesce(html, F.lit("")).alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    size = pages.agg(F.sum(F.octet_length("payload") + 1500)).first()[0] or 0
    files = size // FILE_BYTES + 1
    firsts = pages.groupBy("digest").agg(F.min("id").alias("first"))
    known = pages.select("id", "digest").distinct().join(firsts, "digest")
    # Dealt out by id, each payload moves once, straight to its file, and copies spread over all files.
    captures = pages.repartition(files, "id", "digest").join(known.repartition(files, "id", "digest"), ["id", "digest"])
    revisit = F.col("id") != F.col("first")
    own, when = uri("response", F.col("id")), F.lit("2024-01-01T00:00:00Z")
    common = lambda kind, ident: [("WARC-Type", kind), ("WARC-Record-ID", ident), ("WARC-Date", when),
                                  ("WARC-Target-URI", F.col("url"))]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK),
                    F.when(revisit, "").otherwise(F.col("payload")))
    response = record([
        *common(F.when(revisit, "revisit").otherwise("response"), own),
        ("WARC-Refers-To", F.when(revisit, uri("response", F.col("first")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("Content-Type", F.lit("application/http; msgtype=response"))], http)
    address = F.coalesce("url", F.lit(""))
    request = record([
        *common(F.lit("request"), uri("request", F.col("id"))), ("WARC-Concurrent-To", own),
        ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.regexp_replace(address, "^[a-z]+://[^/]*", ""), F.lit(" HTTP/1.1\r\nHost: "),
                 F.regexp_extract(address, "^[a-z]+://([^/]*)", 1), F.lit(BREAK)))
    metadata = record([
        *common(F.lit("metadata"), uri("metadata", F.col("id"))), ("WARC-Concurrent-To", own),
        ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit("\r\n")))
    records = captures.select(F.explode(F.array(response, request, metadata)).alias("value"))
    records.write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive file, plain or compressed, by their Content-Length."""
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    at = 0
    while (begin := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(BREAK.encode(), begin)
        headers: dict[str, str] = {}
        for line in archive[begin:end].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            headers.setdefault(name.strip().lower(), value.strip())
        at = end + len(BREAK) + int(headers["content-length"])
        found = {column: headers.get(header.lower()) for column, header in zip(RECORD.names, HEADERS)}
        found["payload"] = archive[end + len(BREAK):at]
        if headers.get("content-type", "").startswith("application/http"):
            http, _, found["payload"] = found["payload"].partition(BREAK.encode())
            found["http_header"] = http.decode("utf-8", "replace")
        yield found


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``: main headers, and the payload without HTTP headers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                part: list[dict] = []
                size = 0
                for found in parse_records(archive.as_py()):
                    part.append(found)
                    size += len(found["payload"])
                    if size > FILE_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(part, RECORD)
                        part, size = [], 0
                yield pa.RecordBatch.from_pylist(part, RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(rows, RECORD_DDL)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: its ``response`` (or revisit), ``request`` and ``metadata`` records.

    Requests and metadata name the response in WARC-Concurrent-To; a response may also name its
    request. ``request`` is null and ``metadata`` empty where there is none; of several requests
    that with the smallest record id counts. Requests and metadata of no response are left out.
    Each response record gives one row, repeated ones too.
    """
    nested = F.struct(*records.columns)
    responses = records.filter("type in ('response', 'revisit')").select(
        F.col("record_id").alias("id"), nested.alias("response"))
    requests = records.filter("type = 'request'").select("record_id", "concurrent_to", nested.alias("request"))
    named = records.filter("type in ('response', 'revisit')").select(
        F.col("record_id").alias("id"), F.col("concurrent_to").alias("record_id"))
    links = (requests.select(F.col("concurrent_to").alias("id"), "request")
             .union(named.join(requests, "record_id").select("id", "request"))
             .groupBy("id").agg(F.min_by("request", "request.record_id").alias("request")))
    metadata = (records.filter("type = 'metadata'").groupBy(F.col("concurrent_to").alias("id"))
                .agg(F.sort_array(F.collect_list(nested)).alias("metadata")))
    joined = responses.join(links, "id", "left").join(metadata, "id", "left")
    return joined.select("response", "request", F.coalesce("metadata", F.array()).alias("metadata"))


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, read the archives back and report each capture."""
    path = run_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    about = F.col("metadata")[0]["payload"].cast("string")
    # With its length beside it, no join has to move a payload.
    records = read_archive(spark, path).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    captures = assemble(records).select(
        F.regexp_extract(about, r"page-id: (-?\d+)", 1).cast("long").alias("page_id"),
        F.col("response.record_id").alias("record_id"), F.col("response.refers_to").alias("refers"),
        F.col("response.payload_bytes").alias("own_bytes"),
        F.substring_index("response.payload_digest", ":", -1).alias("payload_digest"),
        F.col("response.type").alias("record_type"))
    originals = captures.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers"), F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("bytes"))
    return captures.join(originals, "refers", "left").select(
        "page_id", F.coalesce("bytes", "own_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
