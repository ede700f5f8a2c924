"""Operators on pages, vectors and labels, and the pipeline. All texts and vectors are made up for the tests."""

import base64
import gzip
import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import components, embedding_dedup, html_extract, toxicity, warc
from tessera.session import run_dir


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<p>", ""), ("plain &amp; simple", "plain & simple"),
    ("<title>No</title><nav><a href=/>Home</a></nav><article><h1>Title</h1><p><b>One,\n two.<br><p>Short</article>"
     "<footer>&copy; x</footer>", "Title\nOne, two.\nShort"),
    ('<div id="main"><p>A <i>b</i>c, d.</p><script>var p = "</p>";</script><ul><li>x<li>y</ul></div>'
     '<div class="user-comments"><p>I like this, very much. So long a comment, really!</p></div>', "A bc, d.\nx\ny"),
    ("<article><form><p>Name?</p></form><p>Text, text.</p><aside>More</aside></article>", "Text, text."),
])
def test_main_text(html, text):
    assert html_extract.main_text(html) == text


@pytest.mark.parametrize("page", [
    "<body><article>{}</article><p>Elsewhere</p></body>", "<body><main><section>{}</section></main><p>Elsewhere</p></body>",
    '<body><div class="post">{}</div><p>Elsewhere</p></body>'])
def test_title_and_byline_beside_the_paragraphs_stay(page):
    title, paragraph = "A title of some forty characters in all", "Some words, then more; " * 3 + "word " * 66
    inside = f"<h1>{title}</h1><p>By A. Writer</p><div>{f'<p>{paragraph}</p>' * 3}</div><nav>Next</nav><p>The end</p>"
    want = [title, "By A. Writer", *[paragraph.strip()] * 3, "The end"]
    assert html_extract.main_text(page.format(inside)) == "\n".join(want)


def test_archives_return_what_was_written(spark):
    payloads = [(5, "a\r\n\r\nWARC/1.1\r\nb"), (3, "é"), (9, "é"), (1, None), (2, ""), (4, "x" * 100_000), (None, "lost")]
    pages = spark.createDataFrame([(n, f"https://a.test/{n}\r\nX: y", h) for n, h in payloads], "page_id bigint, url string, html string")
    path = run_dir(spark, "test-archive")
    warc.write_archive(pages, path)
    found = {r.response.record_id: r for r in warc.assemble(warc.read_archive(spark, path)).collect()}
    assert len(found) == 6
    for page, html in payloads[:-1]:
        capture = found[f"<urn:capture:response:{page}>"]
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        assert capture.response.payload_digest == f"sha1:{digest}"
        assert capture.response.type == ("revisit" if page in (2, 9) else "response")
        assert bytes(capture.response.payload) == (b"" if page in (2, 9) else (html or "").encode())
        assert capture.request.http_header.startswith(f"GET /{page}")
        assert bytes(capture.metadata[0].payload) == f"page-id: {page}\r\n".encode()
    assert found["<urn:capture:response:9>"].response.refers_to == "<urn:capture:response:3>"


def test_captures_join_in_either_direction(spark):
    columns = "type string, record_id string, concurrent_to string"
    records = spark.createDataFrame(
        [("response", "r1", "q1"), ("request", "q1", None), ("response", "r2", None), ("request", "q2", "r2"),
         ("metadata", "m2", "r2"), ("metadata", "m1", "r2"), ("response", "r3", None), ("metadata", "m4", "gone")], columns)
    got = {r.response.record_id: (r.request and r.request.record_id, [m.record_id for m in r.metadata])
           for r in warc.assemble(records).collect()}
    assert got == {"r1": ("q1", []), "r2": ("q2", ["m1", "m2"]), "r3": (None, [])}


def test_compressed_archives_are_read():
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
    assert [r["payload"] for r in warc.parse_records(gzip.compress(record) + gzip.compress(record))] == [b"abc", b"abc"]


def test_components(spark):
    edges = [(n, n + 1) for n in range(1, 20)] + [(40, 30), (40, 50), (60, 60), (None, 7), (40, 30)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {n: 1 for n in range(1, 21)} | {30: 30, 40: 30, 50: 30}


def test_similar_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 32)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 40)
    random = np.random.default_rng(1)
    centres = random.standard_normal((8, 24))
    data = np.concatenate([centres.repeat(30, axis=0) + random.normal(0, 0.12, (240, 24)), random.standard_normal((60, 24))])
    data = np.concatenate([data, data[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows = [(n, v) for n, v in enumerate([*data.tolist(), *odd])]
    got = {r.vec_id: r for r in embedding_dedup.similar_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    units = data.astype(np.float64) / np.linalg.norm(data.astype(np.float64), axis=1)[:, None]
    near = units @ units.T >= 0.9
    groups = np.arange(len(data))
    for _ in groups:
        groups = np.where(near, groups, len(data)).min(axis=1)
    assert [got[n].n_links for n in range(len(data))] == (near.sum(axis=1) - 1).tolist()
    assert [got[n].component_id for n in range(len(data))] == groups.tolist()
    assert all(got[n].component_id == n and got[n].n_links == 0 and got[n].kept for n in range(len(data), len(rows)))
    assert all(got[300 + n].component_id == got[n].component_id and not got[300 + n].kept for n in range(5))


def test_links_at_the_threshold_are_found(spark):
    random = np.random.default_rng(4)
    one = random.standard_normal((3000, 48))
    one /= np.linalg.norm(one, axis=1)[:, None]
    side = random.standard_normal((3000, 48))
    side -= (one * side).sum(axis=1)[:, None] * one
    other = 0.9005 * one + math.sqrt(1 - 0.9005 ** 2) * side / np.linalg.norm(side, axis=1)[:, None]
    rows = [(n, v) for n, v in enumerate(np.concatenate([one, other]).tolist())]
    got = embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    assert {(r.vec_id, r.component_id, r.n_links) for r in got} == {(n, n % 3000, 1) for n in range(6000)}


def test_estimates_of_codes_are_unbiased_within_their_errors():
    units = np.random.default_rng(5).standard_normal((600, 40))
    units[300:] = units[:300] + 0.4 * units[300:]
    units /= np.linalg.norm(units, axis=1)[:, None]
    products, errors = embedding_dedup.estimated_products(*embedding_dedup.binary_codes(units), np.arange(300), np.arange(300, 600))
    off = (products - units[:300] @ units[300:].T) / errors
    assert abs(off.mean()) < 0.02 and abs(np.diag(off).mean()) < 0.15 and off.std() < 1.05 and abs(off).max() < 6


def labelled(spark, count=900):
    """Random made-up words; a third of the texts holds one of two invented insults in some form."""
    random = np.random.default_rng(2)
    rows = []
    for n in range(count):
        text = [f"b{w}" for w in random.integers(0, 3000, random.integers(5, 60))]
        if n % 3 == 0:
            text.insert(int(random.integers(0, len(text))), f"zorgul{random.integers(0, 500)}" if n % 2 else "Blarg")
        rows.append((n, " ".join(text), "en" if n % 2 else None, int(n % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")


def test_toxicity_on_held_out_documents(spark):
    rows = labelled(spark)
    model = toxicity.train(rows, rows.select("doc_id", "toxic").filter(~toxicity.held_out()))
    scored = toxicity.toxicity_scores(rows, model).filter(toxicity.held_out()).collect()
    right = np.mean([(r.score >= toxicity.THRESHOLD) == (r.toxic == 1) for r in scored])
    assert len(scored) > 150 and right >= 0.95


def test_toxicity_learns_from_all_labelled_documents(spark, monkeypatch):
    counts, count = [], toxicity.entry_counts
    monkeypatch.setattr(toxicity, "entry_counts", lambda rows: counts.append(count(rows)) or counts[0])
    monkeypatch.setattr(toxicity, "EPOCHS", 1)
    docs = spark.range(0, 9000, 1, 3).selectExpr("id as doc_id", "concat('b', id % 7) as text", "'en' as lang", "int(id % 3 = 0) as toxic")
    toxicity.train(docs, docs.select("doc_id", "toxic"))
    fitting = docs.filter("pmod(xxhash64(doc_id), 5) != 4")
    assert counts[0][2].tolist() == [fitting.filter("toxic = 1").count(), fitting.filter("toxic = 0").count()]
    assert counts[0][2].sum() > 7000


def test_toxicity_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "a " * 200_000, "en")], "doc_id bigint, text string, lang string")
    model = toxicity.train(docs, spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id bigint, toxic int"))
    scores = [r.score for r in toxicity.toxicity_scores(docs, model).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_pipeline_keeps_clean_documents(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    result = corpus_pipeline.run(spark, sf_dir)
    assert result.columns == [*docs.columns, "sequences"]
    kept = result.join(docs.select("doc_id"), "doc_id").count()
    assert result.count() == kept == result.select("doc_id").distinct().count()
    assert kept >= 0.8 * docs.count()
    assert result.filter(F.regexp_like("text", F.lit(r"[^\s]"))).filter("sequences is null").count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark, small_dir):
    text = lambda first, last="end": " ".join(f"w{n}" for n in range(first, first + 60)) + f" {last}"
    rows = [(1, text(0), "b"), (1, text(0), "a"), (1, text(0), "a"), (2, text(0, "other"), "a"),  # repeated rows
            (3, text(100), "a"), (4, text(100, "other"), "a"), (4, text(200), "a"),  # an id with two texts
            (None, text(300), "a"), (None, text(300), "a"), (None, text(300, "other"), "a"),  # no id at all
            (None, text(400), "a"), (5, text(400, "other"), "a"), (6, "", "a"), (7, None, "a"), (None, " ", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).collect()]
    unnamed = [r for r in got if r[0] is None and r[1] != " "]
    assert len(unnamed) == 1 and unnamed[0] in rows[7:10]
    assert sorted(map(str, set(got) - set(unnamed))) == sorted(map(str, [rows[n] for n in (1, 4, 6, 11, 12, 13, 14)]))
    assert len(got) == 8


def test_stages_accept_an_empty_table(spark, small_dir):
    empty = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).filter("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_dir).count() == 0


def test_odd_markup_and_content_names():
    page = ("<body><div class='sidebar-ads'>Buy, now.</div><article><h1>Title</h1><p class='share-price'>Price, 1.</p>"
            "<section id='related-work'><p>Work, 2.</p></section><![foo[x]]><![if IE]><p>Text, more.</p>"
            "<div class='share'>Share it</div></article></body>")
    assert html_extract.main_text(page) == "Title\nPrice, 1.\nWork, 2.\nText, more."
    assert html_extract.main_text("<div>x " * 3000).split() == ["x"] * 3000
    deep = "<div>" * 600 + "<p>In, deep.</p>" + "</div>" * 600
    assert html_extract.main_text(deep) == "In, deep."
