"""Searches and comparisons that work block by block equal plain loops and move no pairs. All texts are made up for the test."""

import math
import random
import re

import pyarrow as pa

from tessera.functions import text


def _texts(count, seed):
    words, draw = ["the", "of", *(f"w{n}" for n in range(40))], random.Random(seed)
    return [" ".join(draw.choices(words, [30, 20] + [1] * 40, k=draw.randint(1, 25))) for _ in range(count)]


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_chunks_leave_in_small_batches(monkeypatch):
    monkeypatch.setattr(text, "CHARS_AT_ONCE", 100)
    batch = pa.RecordBatch.from_arrays([pa.array(range(30)), pa.array(["some words " * 9, None, ""] * 10)], names=["doc_id", "text"])
    found = list(text.chunker(40, 10)([batch]))
    assert max(len(b) for b in found) < 10
    want = [(d, n, c) for d, t in enumerate(batch.column(1).to_pylist()) for n, c in enumerate(text.chunk_text(t, 40, 10))]
    assert [tuple(r.values()) for b in found for r in b.to_pylist()] == want
