"""Remaps, restored updates, form fields, review answers and the shift model on small rows made up for the tests."""

import collections
import datetime as dt
import math
import re

import numpy as np
import pytest

from tessera.operators.corrections import apply_compensation, compensating_rows, remap_values
from tessera.plans import forms, review_answers
from tessera.sources.tables import read_table


def test_remap_swaps_names_and_keeps_the_rest(spark):
    rows = spark.createDataFrame([(1, "A", "x"), (1, "A", "x"), (2, "B", None), (3, "a", "A"), (4, None, "y")],
                                 "id int, merchant string, city string")
    changes = spark.createDataFrame([("merchant", "A", "B"), ("merchant", "B", "A"), ("merchant", "B", "A"), ("city", "y", None)],
                                    "column_name string, old_value string, new_value string")
    got = sorted(map(tuple, remap_values(rows, changes, ["merchant", "city"]).collect()), key=str)
    assert got == [(1, "B", "x"), (1, "B", "x"), (2, "A", None), (3, "a", "A"), (4, None, None)]
    unclear = changes.union(spark.createDataFrame([("merchant", "A", "C")], changes.schema))
    with pytest.raises(ValueError):
        remap_values(rows, unclear, ["merchant", "city"])
    assert remap_values(rows, changes.limit(0), ["merchant"]).exceptAll(rows).count() == 0


def test_compensation_restores_the_table(spark):
    right = spark.createDataFrame([(1, "Peru", 5), (2, None, 6), (3, "WRONG", 7)], "id int, country string, other int")
    damaged = right.selectExpr("id", "'WRONG' as country", "other")
    rows = compensating_rows(damaged, right, "id", "country")
    assert sorted(map(tuple, rows.collect())) == [(1, "WRONG", "Peru"), (2, "WRONG", None)]
    once = apply_compensation(damaged, rows, "id", "country")
    assert sorted(once.collect()) == sorted(right.collect())
    assert sorted(apply_compensation(once, rows, "id", "country").collect()) == sorted(right.collect())


@pytest.mark.parametrize("text, date", [
    ("3/9/2014", dt.date(2014, 9, 3)), ("2014-7-9", dt.date(2014, 7, 9)), ("05-04-2013", dt.date(2013, 4, 5)),
    ("7 july 2014", dt.date(2014, 7, 7)), ("13 SEP 2014", dt.date(2014, 9, 13)), ("31/02/2014", None), ("2014-13-01", None),
    ("issued 1/5/2014 or 2/5/2014", dt.date(2014, 5, 1)), ("13 Foo 2014", None), ("", None)])
def test_written_dates(spark, text, date):
    row = spark.createDataFrame([(text,)], "text string")
    assert row.select(forms.written_date(row["text"])).first()[0] == date


def test_customer_record(spark):
    fields = [("id_type", " nit - x ", 0.9), ("id_type", "CC", 0.9), ("id_number", "9.8-7 6", 0.9), ("full_name", "N/A", 0.9),
              ("monthly_income", "$ 2.202.254,50 pesos", 0.9), ("assets", "none", 0.9), ("is_exposed_person", "sí", None)]
    rows = spark.createDataFrame([(1, "kyc", fields), (2, "kyc", None), (3, "invoice", fields)],
                                 "document_id bigint, kind string, fields array<struct<name: string, value: string, score: double>>")
    got = sorted(map(tuple, forms.customer_records(rows).collect()))
    assert got == [(1, "NIT", "9876", None, None, 2202254.5, 0.0, True, 4, ["full_name"]),
                   (2, None, None, None, None, 0.0, 0.0, False, 0, ["id_number", "full_name", "id_type"])]


def test_answers_are_first_sentences_with_whole_terms(spark):
    reviews = spark.createDataFrame([(1, "Hotdogs! The  HOT-DOG was cold.\nHot dog again"), (2, None), (3, "dog hot")],
                                    "review_id bigint, review_text string")
    fields = spark.createDataFrame([("dish", "Hot dog"), ("dish", "Hot dog"), ("dish", "cold"), ("none", None)],
                                   "field string, term string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in review_answers.extract_fields(reviews, fields).collect()}
    assert got == {(1, "dish"): ("The  HOT-DOG was cold", ["cold", "hot dog"]), (1, "none"): (None, []),
                   (2, "dish"): (None, []), (2, "none"): (None, []), (3, "dish"): (None, []), (3, "none"): (None, [])}


def test_similar_reviews_equal_brute_force(spark, sf_dir):
    reviews = read_table(spark, sf_dir, "food_reviews")
    stored = {r["review_id"]: r["review_text"] for r in reviews.collect()}
    texts = {1: "The flavor surprised me. Fair price!", 2: next(t for t in stored.values() if t), 3: "...", 4: "zzz"}
    count = lambda text: collections.Counter(re.findall(r"[^\W_]+", (text or "").lower()))
    want = {}
    for query, text in texts.items():
        own = count(text)
        if own:
            found = []
            for review, other in stored.items():
                words = count(other)
                if words and other != text:
                    product = sum(own[w] * n for w, n in words.items())
                    found.append((-round(product / math.sqrt(sum(n * n for n in own.values()) * sum(n * n for n in words.values())), 6), review))
            want |= {(query, rank): (review, -close) for rank, (close, review) in enumerate(sorted(found)[:10], 1)}
    queries = spark.createDataFrame(list(texts.items()), "query_id bigint, text string")
    got = {(r["query_id"], r["rank"]): (r["review_id"], r["similarity"]) for r in review_answers.similar_reviews(reviews, queries).collect()}
    assert got == want
