"""Results that must hold every value. The messages, pages and reviews are made up for the tests."""

import json
import os
from types import SimpleNamespace

import pytest

from tessera.functions.text import visible_text
from tessera.plans import governance, reviews
from tessera.session import run_dir, shared_dir
from tessera.sources.feed import parse_purchases
from tessera.sources.tables import read_table


def test_all_character_references_are_decoded(spark):
    pages = spark.createDataFrame([("<p>&copy; 1 &#233;&#x41; &amp;lt;&nbsp;</p>",), (None,)], "html string")
    assert [r[0] for r in pages.select(visible_text(pages.html)).collect()] == ["© 1 éA &lt;", None]


def test_partitioned_swipes_keep_every_column(spark, small_dir):
    swipes = read_table(spark, small_dir, "card_swipes")
    target = run_dir(spark, "test-swipes")
    governance.write_partitioned_swipes(swipes, target)
    stored = spark.read.parquet(target)
    assert set(stored.columns) == {*swipes.columns, "event_month"}
    assert stored.select(swipes.columns).exceptAll(swipes).isEmpty() and stored.count() == swipes.count()


def test_addresses_with_accents_are_masked(spark):
    rows = spark.createDataFrame([(1, "write to josé@correo.test now")], "review_id bigint, review_text string")
    assert "@" not in str(reviews.redact_pii(rows).first())


def test_only_whole_numbers_are_products_and_quantities(spark):
    # Made-up purchases: (product, quantity) as they stand in the document.
    values = [(1, 2), ("3", "4"), (1.0, 2.0), (1.7, 2), (1, 2.7), ("1", "0.5"), ("x", 1), (1, None)]
    rows = [(at, 1, None, json.dumps({"prodid": product, "quantity": quantity, "purchase_amount": 5,
                                      "purchase_date": "2024-01-02"})) for at, (product, quantity) in enumerate(values)]
    raw = spark.createDataFrame(rows, "feed_seq bigint, custid bigint, loaded_at timestamp, purchase string")
    found = {r.feed_seq: (r.prodid, r.quantity, r.reason) for r in parse_purchases(raw).collect()}
    assert [found[at][:2] for at in range(3)] == [(1, 2), (3, 4), (1, 2)]
    assert [found[at][2] is None for at in range(8)] == [True] * 3 + [False] * 5


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    session = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master=master))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
