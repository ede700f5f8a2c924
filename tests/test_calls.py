"""Call analytics against SQL and the group summary; chunk categories against the classifier."""

import os

from compare import assert_same_rows, normalised_rows
from conftest import data_root
from tessera.plans import calls
from tessera.plans.reviews import labels_table, lexicon_table, summarize_groups
from tessera.sources.tables import read_table


def test_call_text_and_sentiment_match_sql(spark, sf_dir, duck):
    out = calls.transcript_analytics_job(spark, sf_dir).drop("summary")
    expected = duck.sql(calls.TRANSCRIPT_CALLS_SQL)
    assert_same_rows(out, expected.fetchall(), expected.columns)


def test_call_summary_is_the_turn_summary(spark, sf_dir):
    turns = read_table(spark, sf_dir, "conversations")
    out = calls.transcript_analytics(turns, lexicon_table(spark)).select("conv_id", "summary")
    units = turns.selectExpr("conv_id", "turn AS review_id", "text AS review_text")
    want = summarize_groups(units, "conv_id", "review_text", 3).select("conv_id", "summary")
    conv = turns.select("conv_id").distinct()
    want = conv.join(want, "conv_id", "left")
    assert normalised_rows([tuple(r) for r in out.collect()]) == normalised_rows([tuple(r) for r in want.collect()])


def test_chunk_categories_on_odd_documents_keep_one_label_per_document(spark):
    docs = read_table(spark, os.path.join(data_root(), "odd"), "documents")
    out = calls.chunk_categories(docs, labels_table(spark, calls.DOCUMENT_LABELS))
    assert out.select("doc_id", "label").distinct().groupBy("doc_id").count().filter("count > 1").count() == 0


def test_semantic_filter_asks_the_model_only_after_keywords(spark):
    import pandas as pd
    from tessera.plans.reviews import semantic_filter
    # made-up reviews and a stand-in model that says yes when the text has an exclamation mark
    df = spark.createDataFrame([(1, "We waited an hour in the queue!"), (2, "Slow line, but fine."),
                                (3, "Great tacos!"), (4, None)], "review_id long, review_text string")
    def model(texts: pd.Series) -> pd.Series:
        return texts.str.contains("!")

    kept = semantic_filter(df, "review_text", "wait waited queue line slow", min_hits=1)
    assert sorted(r.review_id for r in kept.collect()) == [1, 2]
    asked = semantic_filter(df, "review_text", "wait waited queue line slow", min_hits=2, model_fn=model)
    assert [r.review_id for r in asked.collect()] == [1]


def test_sentence_texts_do_not_travel_with_their_words(spark):
    turns = spark.createDataFrame([(1, 1, "A lamp. A red lamp."), (1, 2, "A desk.")], "conv_id bigint, review_id bigint, review_text string")
    summary = summarize_groups(turns, "conv_id", "review_text", 1)
    assert summary.first().summary == "A lamp."
    scores = [line for line in summary._jdf.queryExecution().optimizedPlan().toString().splitlines() if "avg(f#" in line]
    assert scores and not any("_norm" in line or "sentence" in line for line in scores)
