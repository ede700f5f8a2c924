"""Operators on documents against brute-force versions. All texts here are made up for the tests."""

import hashlib
import os
import re
from itertools import combinations

import pytest

import corpus_pipeline
from tessera.llm import decontaminate, line_dedup, ngram_join, packing, substring_dedup, token_counts

SPACE = re.compile("[ \t\n\x0b\x0c\r]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def numbered(first, count):
    return " ".join(f"w{n}" for n in range(first, first + count))


def documents(spark):
    """Copies, shared passages, ties, nulls, empty and blank texts, and one very long text."""
    common = numbered(1000, 60)
    texts = [
        (1, numbered(0, 80)), (2, numbered(0, 80).upper()), (3, numbered(0, 79) + " other"),
        (4, "start " + common + " end"), (5, "x\n" + common + " y"), (6, common + " " + common),
        (7, None), (8, ""), (9, " \n\t "), (10, "one two"), (11, "One  two"), (12, numbered(0, 20_000)),
        (None, common), (13, numbered(0, 80)), (13, numbered(0, 80)), (14, "Ñandú, año über " + numbered(500, 12)),
    ]
    return spark.createDataFrame([(i, t, None, "s", 0) for i, t in texts], DOCS)


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_passages_of_earlier_documents_are_found(spark):
    rows = [(r.doc_id, r.text) for r in documents(spark).collect()]
    first = {}
    for doc, text in rows:
        if doc is not None:
            for at in range(len(words(text)) - 49):
                key = tuple(words(text)[at:at + 50])
                first[key] = min(first.get(key, doc), doc)
    want = []
    for doc, text in rows:
        kept, gone = words(text), set()
        for at in range(len(kept) - 49):
            if doc is not None and first[tuple(kept[at:at + 50])] < doc:
                gone |= set(range(at, at + 50))
        want.append((doc, len(kept), len(gone), " ".join(w for at, w in enumerate(kept) if at not in gone)))
    found = substring_dedup.repeated_spans(documents(spark).withColumnRenamed("source", "spans")).collect()
    got = [(r.doc_id, r.n_words, sum(s.end - s.first for s in r.spans), r.clean_text) for r in found]
    assert sorted(map(str, got)) == sorted(map(str, want))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_documents_match_all_pairs(spark, size, percent):
    rows = [(r.doc_id, words(lower(r.text))) for r in documents(spark).collect()]
    sets = [{tuple(w[at:at + size]) for at in range(max(len(w) - size + 1, 1))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        least = 100 if rows[a][0] is None or rows[b][0] is None else percent
        if sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    want = []
    for at, (doc, _) in enumerate(rows):
        ids = [d for (d, _), g in zip(rows, group) if g == group[at] and d is not None]
        want.append((doc, len(sets[at]), min(ids) if ids else None))
    got = [tuple(r) for r in ngram_join.similar_documents(documents(spark), size=size, percent=percent).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_benchmark_passages_are_found_and_cut(spark):
    items = spark.createDataFrame(
        [(1, numbered(5, 15)), (2, "ONE two"), (3, None), (None, "start"), (4, "!?"), (10, numbered(8, 10)), (1, numbered(5, 15))],
        "item_id bigint, text string")
    found = {r.doc_id: r for r in decontaminate.benchmark_matches(documents(spark), items).collect()}
    assert [(s.first, s.end) for s in found[1].spans] == [(5, 20)]
    assert found[1]["items"] == [1, 10]
    assert found[1].clean_text.split() == (numbered(0, 5) + " " + numbered(20, 60)).split()
    assert found[11]["items"] == [2] and found[11].clean_text == ""
    assert found[7].n_words == 0 and found[7].clean_text is None and found[4].spans == []
    kept = {r.doc_id: r.text for r in decontaminate.decontaminate(documents(spark), items).collect()}
    assert 11 not in kept and kept[4] == "start " + numbered(1000, 60) + " end" and 7 in kept


def test_benchmark_blocks_give_the_same_matches(spark, monkeypatch):
    items = spark.createDataFrame([(n, numbered(7 * n, 12)) for n in range(9)], "item_id bigint, text string")
    whole = decontaminate.benchmark_matches(documents(spark), items).collect()
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 30)
    assert sorted(map(str, decontaminate.benchmark_matches(documents(spark), items).collect())) == sorted(map(str, whole))


def test_repeated_lines_stay_in_the_last_document_only(spark):
    line = "This line is long enough to count as boilerplate."
    rows = [(n, f"own {n}\n  {line.upper() if n % 2 else line}\t\n{line}") for n in range(6)]
    rows += [(7, None), (8, ""), (None, line), (2, "again\n" + line), (9, "\n".join(f"l{n}" for n in range(130)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumnRenamed("doc_id", "n_id")
    got = sorted(((r.n_id, r.n_lines, r.n_dropped, r.clean_text)
                  for r in line_dedup.drop_repeated_lines(docs, doc_id="n_id").collect()), key=str)
    want = [(n, 3, 2, f"own {n}") for n in range(5)] + [(5, 3, 0, rows[5][1])]
    want += [(7, 1, 0, ""), (8, 1, 0, ""), (None, 1, 0, line), (2, 2, 1, "again"), (9, 130, 0, rows[-1][1])]
    assert got == sorted(want, key=str)


def test_lines_in_too_few_documents_stay(spark):
    line = "This line is long enough to count as boilerplate."
    docs = spark.createDataFrame([(n, line) for n in range(4)] + [(3, line)], "doc_id bigint, text string")
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(docs).collect()} == {0}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_direct_encoding(spark, name):
    from tokenizers import Tokenizer

    path = token_counts.vocabulary_path(name)
    direct = Tokenizer.from_file(path)
    docs = documents(spark).union(spark.createDataFrame(
        [(20, "It's <|endoftext|>fine<|endoftext|>\n\n 3.14 é \U0001f600", None, None, 0)], DOCS))
    want = [(r.doc_id, len(direct.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    got = [(r.doc_id, r.n_tokens) for r in token_counts.token_counts(docs, path).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_bucket_bounds_have_the_least_padding():
    histogram = {1: 9, 2: 1, 5: 4, 6: 7, 9: 2, 20: 1}
    padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in histogram.items())
    for buckets in range(1, 8):
        best = min(padded([*some, 20]) for k in range(buckets) for some in combinations(histogram, k))
        bounds = packing.bucket_bounds(histogram, buckets)
        assert padded(bounds) == best and len(bounds) <= buckets


def test_every_token_is_packed_once_and_batches_are_full(spark):
    sizes = [(n, n % 50) for n in range(300)] + [(301, 1000), (302, None), (None, 7), (5, 5)]
    lengths = spark.createDataFrame(sizes, "doc_id bigint, n_tokens bigint")
    rows = packing.pack(lengths, max_tokens=64, buckets=4, batch_tokens=200).collect()
    assert sum(r.n_tokens for r in rows) == sum(n or 0 for _, n in sizes)
    assert {r.first_token for r in rows if r.doc_id == 301} == set(range(0, 1000, 64))
    assert all(r.batch is None for r in rows if not r.n_tokens)
    batches = {}
    for r in rows:
        if r.n_tokens:
            assert r.n_tokens <= r.padded_to
            batches.setdefault(r.padded_to, {}).setdefault(r.batch, []).append(r)
    for bound, own in batches.items():
        assert sorted(own) == list(range(len(own)))
        assert all(len(own[b]) == 200 // bound for b in range(len(own) - 1)) and len(own[len(own) - 1]) <= 200 // bound


def test_documents_are_packed_by_tokens(spark, tmp_path):
    texts = ["x9" * 3000, "unbelievably, " * 900, "one two", None]
    docs = spark.createDataFrame([(n, t, None, "s", 0) for n, t in enumerate(texts)], DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, token_counts.vocabulary_path()).collect()}
    assert want[0] >= 6000
    sizes = {}
    for r in packing.packing_plan(spark, str(tmp_path)).collect():
        assert r.n_tokens <= packing.MAX_TOKENS
        sizes[r.doc_id] = sizes.get(r.doc_id, 0) + r.n_tokens
    assert sizes == want
    packed = corpus_pipeline.pack_batches(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: sum(s.n_tokens for s in r.sequences or []) for r in packed} == want


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert substring_dedup.repeated_spans(docs).count() == 0
    assert ngram_join.similar_documents(docs).count() == 0
    assert decontaminate.benchmark_matches(docs, items).count() == 0
    assert decontaminate.benchmark_matches(documents(spark), items).filter("size(items) > 0").count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert packing.pack(packing.counted_once(docs, token_counts.vocabulary_path())).count() == 0


def test_reports_run_on_odd_tables(spark, odd_dir):
    count = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()
    for report in (substring_dedup.repeated_passage_report, ngram_join.shingle_groups, decontaminate.contamination_report,
                   line_dedup.repeated_line_report, token_counts.token_report):
        assert report(spark, odd_dir).count() == count


def test_digest_of_kept_words(spark, small_dir):
    rows = {r.doc_id: r for r in substring_dedup.repeated_passage_report(spark, small_dir).collect()}
    for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect():
        if not rows[r.doc_id].n_removed:
            assert rows[r.doc_id].kept_sha256 == hashlib.sha256(" ".join(words(r.text)).encode()).hexdigest()
