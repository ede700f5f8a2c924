"""The pipeline's stages on rows with missing and shared ids and clashing columns. All texts here are made up for the tests."""

import pytest

import corpus_pipeline
from tessera.llm import token_counts

COLUMNS = ["row", "n_words", "score", "component", "spans", "sequences", "n_dropped"]


def numbered(first, count):
    return " ".join(f"w{n}" for n in range(first, first + count))


@pytest.fixture
def docs(spark):
    rows = [(1, numbered(0, 40)), (1, numbered(100, 50)), (None, numbered(200, 60)), (None, numbered(300, 70)), (5, None), (6, ""),
            (7, numbered(400, 30)), (7, numbered(400, 30)), (8, numbered(400, 30))]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in COLUMNS)
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), *(f"{c} of {n}" for c in COLUMNS)) for n, (i, t) in enumerate(rows)], schema)


def test_other_columns_stay_as_they_are(spark, docs, small_dir):
    before = {r.row: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small_dir)
        assert found.columns == docs.columns, name
        kept = {r.row: r for r in found.collect()}
        assert all(r == before[row] or (before[row].text is None and r.text == "") for row, r in kept.items()), name
        # Of the three equal texts one stays; nothing else is lost.
        gone = {"near_duplicates": 2}.get(name, 0)
        assert len(kept) == len(before) - gone, name


def test_every_row_is_packed_for_itself(spark, docs, small_dir):
    counts = {r.row: r.n_tokens for r in token_counts.token_counts(docs, token_counts.vocabulary_path()).collect()}
    packed = corpus_pipeline.pack_batches(spark, docs, small_dir)
    assert packed.columns == [c for c in docs.columns if c != "sequences"] + ["sequences"]
    rows = packed.collect()
    assert len(rows) == len(counts)
    for row in rows:
        assert sum(s.n_tokens for s in row.sequences or []) == counts[row.row]
