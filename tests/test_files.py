"""File loads, listings and exports: exact round trips and made-up damaged files."""

import datetime as dt
import os
import tempfile

import pytest

from tessera.sources.files import (export, list_files, load_by_name, load_csv, load_inferred,
                                   load_json_documents, load_positional, load_tolerant)

ORDERS_SCHEMA = ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
                 "o_orderdate timestamp_ntz, o_orderpriority string")


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture(scope="module")
def orders(spark, small_dir):
    return spark.read.schema(ORDERS_SCHEMA).parquet(os.path.join(small_dir, "orders.parquet"))


def test_csv_round_trip_equals_parquet(spark, orders):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "orders")
    export(orders, out, "csv", null_token="NULL")
    back = load_csv(spark, out, ORDERS_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, orders.collect()))


def test_json_round_trip_equals_parquet(spark, orders):
    out = os.path.join(tempfile.mkdtemp(prefix="json-"), "orders")
    export(orders, out, "json")
    back = spark.read.schema(ORDERS_SCHEMA).json(out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, orders.collect()))


def test_null_tokens_trim_and_rejects(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up rows: a short row, an unparsable number, several null spellings, padding
    _write(folder, "part-1.csv", "id,amount,day\n"
           "1, 10.5 ,2024-01-02\n"
           "2,NULL,\\N\n"
           "3,NA,\n"
           "4,abc,2024-01-05\n"
           "5,7\n"
           "6,  3 ,2024-13-40\n")
    schema = "id int, amount double, day date"
    good, bad = load_tolerant(spark, folder, schema)
    assert sorted(map(tuple, good.collect())) == [(1, 10.5, dt.date(2024, 1, 2)),
                                                  (2, None, None), (3, None, None)]
    reasons = {r["id"]: r["_reject_reason"] for r in bad.collect()}
    assert reasons[4] == "cannot parse: amount"
    assert reasons[5] == "wrong number of fields"
    assert reasons[6] == "cannot parse: day"
    with pytest.raises(ValueError):
        load_tolerant(spark, folder, schema, on_error="abort")
    kept = load_csv(spark, folder, schema)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 3, 4, 6]


def test_infer_and_positional(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "a.csv", "k,name,score\n1,x,2.5\n2,y,3.0\n")
    inferred = load_inferred(spark, folder)
    assert dict(inferred.dtypes) == {"k": "int", "name": "string", "score": "double"}
    picked = load_positional(spark, folder, {"score": (3, "double"), "k": (1, "bigint")}, header=True)
    assert sorted(map(tuple, picked.collect())) == [(2.5, 1), (3.0, 2)]
    with pytest.raises(ValueError):
        load_positional(spark, folder, {"x": (9, "int")})


def test_load_by_name_ignores_case_and_pads(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="pq-"), "t")
    spark.createDataFrame([(1, "a", 9.0)], "ID int, Name string, extra double").write.parquet(folder)
    df = load_by_name(spark, folder, "id bigint, name string, missing date")
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("missing", "date")]
    assert [tuple(r) for r in df.collect()] == [(1, "a", None)]


def test_json_documents_tolerate_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    _write(folder, "events.json", '{"a": {"b": [1, 2]}}\n{"a": \n{"a": {"b": [5]}}\n')
    docs = load_json_documents(spark, folder)
    vals = sorted((r["v"] for r in docs.selectExpr("variant_get(doc, '$.a.b[0]', 'int') AS v").collect()),
                  key=lambda v: -1 if v is None else v)
    assert vals == [None, 1, 5]


def test_list_files_filters(spark):
    folder = tempfile.mkdtemp(prefix="ls-")
    os.makedirs(os.path.join(folder, "sub"))
    _write(folder, "a.txt", "abc")
    _write(folder, "b.csv", "x")
    _write(os.path.join(folder, "sub"), "c.txt", "hello")
    rows = {r["relative_path"]: r["size"] for r in list_files(spark, folder, pattern="*.txt").collect()}
    assert rows == {"a.txt": 3, "sub/c.txt": 5}
    only = list_files(spark, folder, names=["b.csv"]).collect()
    assert [r["relative_path"] for r in only] == ["b.csv"]


def test_parse_documents_by_kind(spark):
    from tessera.sources.files import parse_documents
    folder = tempfile.mkdtemp(prefix="docs-")
    # made-up files: a page, a text note, an unsupported type and an empty page
    _write(folder, "page.html", "<html><head><title> Rates </title><style>p{}</style></head>"
           "<body><p>Loan &amp; credit</p><script>x()</script></body></html>")
    _write(folder, "note.txt", "\n\nFirst line\nsecond line\n")
    _write(folder, "scan.pdf", "%PDF-1.4")
    _write(folder, "blank.html", "")
    rows = {os.path.basename(r["path"]): (r["title"], r["content"], r["error"])
            for r in parse_documents(spark, folder).collect()}
    assert rows["page.html"] == ("Rates", "Loan & credit", None)
    assert rows["note.txt"] == ("First line", "\n\nFirst line\nsecond line\n", None)
    assert rows["scan.pdf"] == (None, None, "unsupported file type: pdf")
    # Spark's file listing may leave zero-length files out; if listed, they are flagged.
    assert rows.get("blank.html", (None, None, "empty file")) == (None, None, "empty file")


def test_many_small_documents_share_tasks(spark, monkeypatch):
    from tessera.sources import files
    monkeypatch.setattr(files, "TASKS_PER_CORE", 1)
    folder, cores = tempfile.mkdtemp(prefix="docs-"), spark.sparkContext.defaultParallelism
    for n in range(33 * cores):
        _write(folder, f"{n}.txt", f"note {n}")
    parsed = files.parse_documents(spark, folder)
    assert parsed.rdd.getNumPartitions() <= cores
    assert {r.content for r in parsed.collect()} == {f"note {n}" for n in range(33 * cores)}
