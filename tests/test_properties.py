"""Jobs without a SQL statement, checked against brute force, laws and round trips.

Rows are built by the tests and include odd ones (nulls, ties, empty texts, long words).
"""

import datetime as dt
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.text import chunk_spans, chunk_text
from tessera.operators.stats import exact_rank_value, roc_auc, threshold_counts
from tessera.plans import governance, reviews
from tessera.operators.windows import running_total


def test_chunks_are_bounded_substrings_that_cover_the_text():
    rng = random.Random(3)
    words = ["alpha", "be", "gamma", "x" * 40, "delta\n", "\n\n", "épsilon", "z"]
    for _ in range(200):
        text = "".join(rng.choice(words) + rng.choice(["", " ", "  "]) for _ in range(rng.randint(0, 120)))
        size, overlap = rng.choice([(30, 5), (50, 10), (80, 0), (12, 11)])
        spans = chunk_spans(text, size, overlap)
        if not text:
            assert spans == []
            continue
        assert spans[0][0] == 0 and spans[-1][1] == len(text)
        for (a, b), (c, d) in zip(spans, spans[1:]):
            assert c <= b, "chunks leave a gap"
            assert b - c <= overlap, "overlap too long"
            assert c > a, "no progress"
        assert all(b - a <= size for a, b in spans)
    assert chunk_text(None, 10, 2) == []


def test_exact_rank_value_matches_sorting(spark):
    rng = random.Random(5)
    values = [rng.choice([None, rng.randint(0, 30), rng.random() * 1e6]) for _ in range(30_000)]
    df = spark.createDataFrame([(v if v is None else float(v),) for v in values], "x double")
    ordered = sorted(v for v in values if v is not None)
    for rank in (1, 7, len(ordered) // 2, len(ordered)):
        assert exact_rank_value(df, "x", rank, bins=16, gather_limit=500) == pytest.approx(ordered[rank - 1])


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_roc_auc_counts_ties_as_half(spark):
    rng = random.Random(8)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(2000)] + [(1, 0.5), (0, 0.5), (None, 0.9)]
    df = spark.createDataFrame([("g", y, s) for y, s in rows], "g string, y int, s double")
    got = roc_auc(df, "y", "s", ["g"], buckets=16).first()
    known = [(y, s) for y, s in rows if y is not None]
    assert got.auc == pytest.approx(_brute_auc(known))
    assert got.positives == sum(1 for y, _ in known if y == 1)
    one_class = spark.createDataFrame([("g", 1, 0.3)], "g string, y int, s double")
    assert roc_auc(one_class, "y", "s", ["g"]).first().auc is None


def test_threshold_counts_match_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 1), rng.choice([round(rng.random(), 2), rng.random(), 0.29, 0.57, 1.0, 0.0]))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "y int, s double")
    got = {round(r.threshold, 2): r for r in threshold_counts(df, "y", "s", 100).collect()}
    assert len(got) == 101
    for k in range(101):
        t = k / 100.0
        assert got[round(t, 2)].tp == sum(1 for y, s in rows if y == 1 and s >= t)
        assert got[round(t, 2)].fp == sum(1 for y, s in rows if y == 0 and s >= t)


def test_running_total_is_a_range_frame(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t), (1, t), (1, t + dt.timedelta(days=1)), (2, t), (1, t + dt.timedelta(days=1, hours=5))]
    df = spark.createDataFrame([(u, ts, 2, None if i == 4 else 1) for i, (u, ts) in enumerate(rows)],
                               "user_id bigint, ts timestamp_ntz, a bigint, b bigint")
    got = sorted((r.user_id, r.ts, r.ca, r.cb) for r in running_total(df, "user_id", "ts", {"ca": "a", "cb": "b"})
                 .collect())
    assert got == [(1, t, 4, 2), (1, t, 4, 2), (1, t + dt.timedelta(days=1), 6, 3),
                   (1, t + dt.timedelta(days=1, hours=5), 8, 3), (2, t, 2, 1)]


def test_redaction_leaves_no_contact_data(spark):
    # Contact details below are made up for the test.
    texts = ["Write to ana.prueba@correo.test or call +57 300 123 4567.", "Card 4111-1111-1111-1111 ok",
             "num 12345678901234567890123 end", None, "plain text 12345678"]
    df = spark.createDataFrame(list(enumerate(texts)), "review_id bigint, review_text string")
    out = {r.review_id: r for r in reviews.redact_pii(df).collect()}
    assert out[0].redacted_text == "Write to [EMAIL] or call [PHONE]." and out[0].redactions == 2
    assert out[1].redacted_text == "Card [CARD] ok"
    assert out[3].redacted_text is None and out[3].redactions == 0
    assert out[4].redacted_text == "plain text 12345678"
    for r in out.values():
        if r.redacted_text:
            assert "@" not in r.redacted_text
            assert re.search(r"\d{9}", r.redacted_text) is None


def test_synthesized_table_keeps_shape_and_keys(spark, sf_dir):
    from tessera.sources.tables import read_table
    customers = read_table(spark, sf_dir, "bank_customers")
    ledger = read_table(spark, sf_dir, "ledger_entries")
    syn_c = governance.synthesize(customers, "customer_id", categories=governance.CUSTOMER_CATEGORIES)
    syn_l = governance.synthesize(ledger.drop("account_id"), "tx_id",
                                  key_refs={"customer_id": governance.key_mapping(customers, "customer_id")})
    assert syn_c.count() == customers.count() and syn_c.dtypes == customers.dtypes
    report = {r.metric: r for r in governance.fidelity_report(customers, ledger, syn_c, syn_l, "customer_id",
                                                              "customer_id", "amount").collect()}
    assert report["parent_keys"].synthetic == report["parent_keys"].original
    assert report["orphan_child_rows"].synthetic == report["orphan_child_rows"].original
    segments = {r.segment for r in syn_c.select("segment").distinct().collect()}
    assert segments <= {r.segment for r in customers.select("segment").distinct().collect()}


def test_text_columns_are_synthesized_alike_at_every_size(spark):
    for rows in (20, 3000):
        df = spark.range(rows).select("id", F.concat(F.lit("n"), "id").alias("name"), F.concat(F.lit("c"), "id").alias("city"))
        made = governance.synthesize(df, "id", categories=["city"]).collect()
        cities = {f"c{n}" for n in range(rows)}
        assert all(r.name.startswith("name-") and r.city in cities for r in made)


def test_fidelity_report_covers_account_keys(spark, sf_dir):
    report = {r.metric: r for r in governance.synth_fidelity_report_job(spark, sf_dir).collect()}
    for metric in ("account_id_keys", "account_id_nulls", "account_id_pairs"):
        assert report[metric].original == report[metric].synthetic
    assert report["account_id_keys"].original > 0 and report["child_rows"].original == report["child_rows"].synthetic


def test_asof_join_matches_brute_force(spark):
    import random
    from tessera.operators.windows import asof_join
    rnd = random.Random(4)
    t0 = dt.datetime(2024, 3, 1)
    # made-up feature changes and lookups: a hot key, ties in time, null keys, days without features
    feats = [(rnd.choice([1, 1, 1, 2, 3, None]), t0 + dt.timedelta(hours=rnd.randrange(0, 24 * 6)), float(i))
             for i in range(300)]
    feats.append((1, feats[0][1], 999.0))
    spine = [(i, rnd.choice([1, 2, 3, 4, None]), t0 + dt.timedelta(hours=rnd.randrange(-5, 24 * 8)))
             for i in range(400)]
    fdf = spark.createDataFrame(feats, "k int, ts timestamp, v double")
    sdf = spark.createDataFrame(spine, "id int, k int, ts timestamp")
    got = {r.id: r.v for r in asof_join(sdf, fdf, ["k"], "ts").collect()}
    assert len(got) == len(spine)
    for i, k, t in spine:
        cands = [(ft, v) for fk, ft, v in feats if k is not None and fk == k and ft <= t]
        want = max(cands)[1] if cands else None
        assert got[i] == want, (i, k, t)


def test_not_in_follows_sql_null_rules(spark):
    import duckdb
    from tessera.operators.keys import not_in
    left = [(1,), (2,), (None,), (4,)]
    cases = {"plain": [(2,), (3,)], "with_null": [(2,), (None,)], "empty": []}
    con = duckdb.connect()
    con.execute("CREATE TABLE l AS SELECT * FROM (VALUES (1), (2), (NULL), (4)) t(a)")
    for name, right in cases.items():
        con.execute("CREATE OR REPLACE TABLE r (b INTEGER)")
        if right:
            con.executemany("INSERT INTO r VALUES (?)", right)
        want = [r[0] for r in con.sql("SELECT a FROM l WHERE a NOT IN (SELECT b FROM r)").fetchall()]
        ldf = spark.createDataFrame(left, "a int")
        rdf = spark.createDataFrame(right, "b int")
        got = sorted((r.a for r in not_in(ldf, "a", rdf, "b").collect()), key=lambda v: (v is None, v))
        assert got == sorted(want, key=lambda v: (v is None, v)), name
