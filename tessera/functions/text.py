"""Text helpers shared by the search, review and document jobs.

``terms`` is the one tokenizer of the library: lower-case, split at every character that
is not a Unicode letter or digit, drop empty pieces. It is a JVM expression, so
tokenizing stays inside whole-stage code generation.

``chunk_spans`` is a recursive splitter: it cuts at paragraph breaks, then line breaks,
then spaces, then single characters, and merges the pieces greedily into chunks of at
most ``size`` characters, each new chunk starting on an earlier piece so consecutive
chunks share up to ``overlap`` characters. Chunks are spans of the original text, so
each is a substring and together they cover the text in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NOT_WORD = r"[^\p{L}\p{N}]+"

SEPARATORS = ("\n\n", "\n", " ", "")

CHARS_AT_ONCE = 1 << 22


def terms(text: Column | str) -> Column:
    """Array of lower-cased word terms of ``text`` (empty for null text)."""
    col = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(F.coalesce(col, F.lit(""))), NOT_WORD)
    return F.filter(parts, lambda t: t != "")


def _pieces(text: str, start: int, end: int, size: int, level: int) -> Iterator[tuple[int, int]]:
    if end - start <= size:
        yield start, end
        return
    for li in range(level, len(SEPARATORS)):
        sep = SEPARATORS[li]
        if sep == "":
            yield from ((i, i + 1) for i in range(start, end))
            return
        if text.find(sep, start, end) != -1:
            cur = start
            while cur < end:
                idx = text.find(sep, cur, end)
                stop = end if idx == -1 else idx + len(sep)
                if stop - cur <= size:
                    yield cur, stop
                else:
                    yield from _pieces(text, cur, stop, size, li + 1)
                cur = stop
            return
    yield start, end


def chunk_spans(text: str, size: int, overlap: int) -> list[tuple[int, int]]:
    """(start, end) spans of the chunks of ``text``; empty for empty text."""
    if not text:
        return []
    chunks: list[tuple[int, int]] = []
    cur: list[tuple[int, int]] = []
    for piece in _pieces(text, 0, len(text), size, 0):
        if cur and piece[1] - cur[0][0] > size:
            chunks.append((cur[0][0], cur[-1][1]))
            keep: list[tuple[int, int]] = []
            for prev in reversed(cur):
                if cur[-1][1] - prev[0] > overlap or piece[1] - prev[0] > size:
                    break
                keep.insert(0, prev)
            cur = keep
        cur.append(piece)
    if cur:
        chunks.append((cur[0][0], cur[-1][1]))
    return chunks


def chunk_text(text: str | None, size: int, overlap: int) -> list[str]:
    if text is None:
        return []
    return [text[a:b] for a, b in chunk_spans(text, size, overlap)]


def chunker(size: int = 1800, overlap: int = 250):
    """A function for ``mapInArrow``: from rows of id and text to rows of doc_id, chunk_index and chunk.

    One text at a time is taken out of its batch, and chunks leave in batches of about
    ``CHARS_AT_ONCE`` characters, so the memory in use doesn't grow with the number of texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, chunks, held = [], [], [], 0
            for row, text in enumerate(batch.column(1)):
                found = chunk_text(text.as_py(), size, overlap)
                rows += [row] * len(found)
                numbers += range(len(found))
                chunks += found
                held += sum(map(len, found))
                if held >= CHARS_AT_ONCE or row == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                                                      pa.array(chunks, pa.string())], names=["doc_id", "chunk_index", "chunk"])
                    rows, numbers, chunks, held = [], [], [], 0
    return run


def token_overlap(a: Column, b: Column) -> Column:
    """Share of the distinct terms of ``a`` that also occur in ``b`` (null when ``a`` has none)."""
    ta, tb = F.array_distinct(terms(a)), F.array_distinct(terms(b))
    return F.when(F.size(ta) > 0, F.size(F.array_intersect(ta, tb)) / F.size(ta))


def visible_text(html: Column) -> Column:
    """Visible text of HTML: scripts, styles, comments, head and tags removed, entities decoded."""
    h = html
    for pattern in (r"(?is)<script\b.*?</script\s*>", r"(?is)<style\b.*?</style\s*>", r"(?s)<!--.*?-->",
                    r"(?is)<head\b.*?</head\s*>"):
        h = F.regexp_replace(h, pattern, " ")
    h = F.regexp_replace(h, r"(?s)<[^>]*>", " ")
    decode = F.pandas_udf(lambda texts: texts.map(unescape, na_action="ignore"), StringType())
    return F.trim(F.regexp_replace(decode(h), r"[\s\u00a0]+", " "))
