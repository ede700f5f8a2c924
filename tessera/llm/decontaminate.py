"""Finding and cutting benchmark passages in training documents.

A generalised suffix automaton over the words of all benchmark items is sent to every task.
Each document's words stream through it while the length of the longest match is tracked.
Wherever that length reaches the window size, the window's words count as hit. Most text never
gets that far: vectorised hashes of the items' words and word pairs rule it out first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tessera.llm.words import Words, byte_codes, letters_and_digits, text_slices
from tessera.session import run_dir
from tessera.sources.tables import read_table

WINDOW = 10
# One automaton holds at most this many item words (about 1 GB in each Python worker). Larger
# benchmark sets are matched block after block.
BLOCK_WORDS = 1_000_000
# A document with more than this share of its words hit goes as a whole.
MAX_COVERAGE = 0.5

CODES = byte_codes(letters_and_digits(), lower=True)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and non-ASCII characters."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    found = Words(data, np.array([len(data)]), CODES)
    return found.words(0, len(found.starts))


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items behind each window.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window.
    ``next``, ``link`` and ``length`` are the usual transitions, suffix links and longest lengths.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends = []
        for item, words in items:
            state = 0
            path = []
            for word in words:
                state = self._extend(state, word)
                path.append(state)
            ends.append((item, path))
        self.items_of: dict[int, set[int]] = {}
        self.whole: dict[int, list[tuple[int, int]]] = {}
        for item, path in ends:
            if 0 < len(path) < window:
                self.whole.setdefault(path[-1], []).append((len(path), item))
            for state in path[window - 1:]:
                self.items_of.setdefault(self.window_state(state), set()).add(item)
        self.shortest = min([window, *(n for found in self.whole.values() for n, _ in found)])

        hashes = [np.zeros(0, dtype=np.uint64)]
        pairs = [np.zeros(0, dtype=np.uint64)]
        for _, words in items:
            data = np.frombuffer(b" ".join(words), dtype=np.uint8)
            found = Words(data, np.array([len(data)]), CODES).hashes
            hashes.append(found)
            pairs.append(pair_hashes(found))
        self.known_words = member_table(np.concatenate(hashes))
        self.known_pairs = member_table(np.concatenate(pairs))

    def _extend(self, last: int, word: bytes) -> int:
        """Append ``word`` after the state ``last`` and return the state of the longer sequence."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at != -1:
            target = self.next[at][word]
            fits = self.length[target] == self.length[at] + 1
            self.link[new] = target if fits else self._split(at, target, word)
        return new

    def _split(self, at: int, target: int, word: bytes) -> int:
        """Give the sequences of ``target`` that end an extension of ``at`` their own state."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[at] + 1)
        self.link[target] = copy
        while at != -1 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def window_state(self, state: int) -> int:
        """The state that stands for the last ``window`` words of a longer match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word ranges inside windows, merged and in order, and the items they come from."""
        state = longest = 0
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                longest = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            longest += 1
            covered = 0
            if longest >= self.window:
                covered = self.window
                items |= self.items_of.get(self.window_state(state), set())
            above = state
            while self.whole and above > 0:
                for size, item in self.whole.get(above, ()):
                    if size <= longest:
                        covered = max(covered, size)
                        items.add(item)
                above = self.link[above]
            if covered:
                first = at + 1 - covered
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at + 1))
        return spans, items

    def candidates(self, found: Words) -> Iterator[tuple[int, int, int]]:
        """Text, first word and end of each run in which every word and word pair is an item's."""
        word_known = is_member(found.hashes, self.known_words)
        joined = np.zeros(len(word_known), dtype=bool)
        joined[1:] = word_known[1:] & word_known[:-1]
        at = np.flatnonzero(joined)
        joined[at] = is_member(pair_hashes(found.hashes)[at - 1], self.known_pairs)
        joined[found.offsets[:-1][found.offsets[:-1] < len(joined)]] = False
        begins = np.flatnonzero(word_known & ~joined)
        stops = np.flatnonzero(word_known & ~np.append(joined[1:], False)) + 1
        long = stops - begins >= self.shortest
        texts = np.searchsorted(found.offsets, begins[long], side="right") - 1
        yield from zip(texts.tolist(), begins[long].tolist(), stops[long].tolist())


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """One hash per two neighbouring words."""
    return hashes[:-1] * np.uint64(3) + hashes[1:]


def member_table(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and a bit table that rules out most others at once."""
    quick = np.zeros(1 << 22, dtype=bool)
    quick[values >> np.uint64(42)] = True
    return np.unique(values), quick


def is_member(values: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    known, quick = table
    out = quick[values >> np.uint64(42)]
    at = np.flatnonzero(out)
    if len(at):
        places = np.minimum(np.searchsorted(known, values[at]), len(known) - 1)
        out[at] = known[places] == values[at]
    return out


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items' words in blocks of bounded size, read one partition at a time."""
    block: list[tuple[int, list[bytes]]] = []
    size = 0
    for item, text in items.toLocalIterator():
        words = split_words(text)
        if item is None or not words:
            continue
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield block


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and out[-1][1] >= first:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


ADDED = "n_words bigint, spans array<struct<first:bigint,end:bigint>>, items array<bigint>, clean_text string"
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def benchmark_matches(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the benchmark passages found in each row's text.

    Added columns (a column of ``docs`` with the same name is replaced): ``n_words``; ``spans``,
    the word ranges inside any window of an item; ``items``, the sorted ids of items with such
    windows; ``clean_text``, the text without those ranges.

    Null and empty texts have no words and match nothing. Items without an id or without words
    are left out. Repeated documents are judged alike, and so are repeated items.
    """
    spark = docs.sparkSession
    added = StructType.fromDDL(ADDED)
    out = docs.drop(*added.names)
    schema = StructType([*out.schema, *added])
    blocks = item_blocks(items.select(F.col(item_id).cast("long"), F.col(item_text)))
    for number, block in enumerate(blocks):
        if number:
            # One block's matches are stored, so that only one automaton is in memory at a time.
            path = run_dir(spark, "benchmark-matches")
            out.write.parquet(path)
            out = spark.read.parquet(path)
        automaton = spark.sparkContext.broadcast(ItemAutomaton(block, window))
        out = out.mapInArrow(_matcher(automaton, text, schema.names), schema)
    return out


def _matcher(automaton: Broadcast, text: str, columns: list[str]):
    """Adds one block's matches to those that earlier blocks left in the batch."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = automaton.value
        for batch in batches:
            texts = batch.column(text)
            counts = np.zeros(len(texts), dtype=np.int64)
            spans, items = [[] for _ in texts], [[] for _ in texts]
            if "spans" in batch.schema.names:
                spans = [[(s["first"], s["end"]) for s in row] for row in batch.column("spans").to_pylist()]
                items = batch.column("items").to_pylist()
            cleaned: list[str | None] = [None] * len(texts)
            for first, after, data, ends in text_slices(texts):
                found = Words(data, ends, CODES)
                counts[first:after] = np.diff(found.offsets)
                for at, begin, stop in search.candidates(found):
                    hits, sources = search.match(found.words(begin, stop))
                    base = begin - int(found.offsets[at])
                    spans[first + at] += [(base + a, base + b) for a, b in hits]
                    items[first + at] = sorted({*items[first + at], *sources})
                for row in range(first, after):
                    if spans[row]:
                        spans[row] = merge_spans(spans[row])
                        cleaned[row] = found.text_without(row - first, spans[row])
            hit = np.array([bool(row) for row in spans], dtype=bool)
            own = {
                "n_words": pa.array(counts),
                "spans": pa.array([[{"first": a, "end": b} for a, b in row] for row in spans], SPANS),
                "items": pa.array(items, pa.list_(pa.int64())),
                "clean_text": pc.replace_with_mask(
                    texts, pa.array(hit), pa.array([c for c in cleaned if c is not None], texts.type)),
            }
            yield pa.RecordBatch.from_arrays(
                [own[c] if c in own else batch.column(c) for c in columns], names=columns)

    return match


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and which items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = span_words("spans")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def span_words(spans: str) -> Column:
    """The number of words that a column of word ranges covers."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])


def decontaminate(docs: DataFrame, items: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages: each is cut from its text, and ``n_chars`` follows.

    Documents with more than ``max_coverage`` of their words in such passages go as a whole.
    Untouched documents stay as they are, those with null texts too.
    """
    found = benchmark_matches(docs, items)
    cleaned = found.filter(span_words("spans") <= max_coverage * F.col("n_words"))
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    touched = F.size("spans") > 0
    return cleaned.select(*(F.when(touched, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else c
                            for c in docs.columns))
