"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the sum of hashed entries for the word and for its first letters, so that
unseen forms of a known word are recognised. Filters over one, two and three words are maximised
over the whole text, which makes the score independent of its length, and a logistic layer joins
them. All labelled documents take part: each task fits a copy of the network to its share of them, and
after every pass the copies are averaged. A fifth of the documents sets a decision threshold per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType, StructType

from tessera.llm.ngram_join import with_marked_ids
from tessera.llm.words import Words, byte_codes, letters_and_digits, mix, text_slices
from tessera.session import run_dir
from tessera.sources.tables import read_table

ENTRIES = 1 << 16
PREFIXES = (4, 5)
# Parameters travel as rows of this many numbers, so there are as many filters of each width.
SIZE = FILTERS = 16
WIDTHS = (1, 2, 3)
EPOCHS = 3
BATCH = 32
# Words that pass through the filters together.
WORDS_AT_ONCE = 1 << 14
RATE = 0.05
THRESHOLD = 0.3
# Scores are counted in bins of this width to find the thresholds.
BINS = 10_000
CODES = byte_codes(letters_and_digits(), lower=True)


def word_entries(found: Words, first: int = 0, end: int | None = None) -> np.ndarray:
    """The embedding entries of the words ``first`` to ``end`` - 1: each one's own and one per prefix length in bytes."""
    starts = found.starts[first:end]
    hashes = np.zeros(len(starts), dtype=np.uint64)
    entries = [found.hashes[first:end]]
    sizes = found.ends[first:end] - starts
    for at in range(max(PREFIXES)):
        codes = CODES[found.data[np.minimum(starts + at, len(found.data) - 1)]]
        hashes = hashes * np.uint64(31) + np.where(at < sizes, codes, np.uint64(0))
        if at + 1 in PREFIXES:
            entries.append(mix(hashes + np.uint64(at)))
    return np.stack(entries, axis=1) % np.uint64(ENTRIES)


@dataclass
class TextClassifier:
    """Embeddings, convolution filters and the logistic layer, with a threshold per language."""

    embeddings: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def outputs(self, entries: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Filter outputs at every word; a filter that reaches over a text's end sees nothing there."""
        vectors = self.embeddings[entries].sum(axis=1)
        last = np.repeat(offsets[1:], np.diff(offsets))
        out = np.zeros((len(vectors), len(WIDTHS), FILTERS), dtype=np.float32)
        for number, width in enumerate(WIDTHS):
            for at in range(width):
                inside = (np.arange(len(vectors)) + at < last)[:len(vectors) - at, None]
                out[:len(vectors) - at, number] += inside * (vectors[at:] @ self.filters[number, at])
        return out.reshape(len(vectors), len(WIDTHS) * FILTERS)

    def probability(self, best: np.ndarray) -> np.ndarray:
        """The probability to be toxic, from the maxima of all filters."""
        return 1 / (1 + np.exp(-(best @ self.weights + self.bias).astype(np.float64)))

    def scores(self, found: Words) -> np.ndarray:
        """The probability of each text to be toxic.

        Texts pass through the filters some words at a time, each run with the words that the widest
        filter needs beyond it, so the memory in use doesn't depend on a text's length.
        """
        best = np.zeros((len(found.offsets) - 1, len(WIDTHS) * FILTERS), dtype=np.float32)
        for first in range(0, len(found.starts), WORDS_AT_ONCE):
            after = min(first + WORDS_AT_ONCE, len(found.starts))
            beyond = min(after + max(WIDTHS) - 1, len(found.starts))
            entries = word_entries(found, first, beyond).astype(np.int64)
            out = self.outputs(entries, np.clip(found.offsets, first, beyond) - first)
            highest(out[:after - first], np.clip(found.offsets, first, after) - first, best)
        return self.probability(best)


def highest(out: np.ndarray, offsets: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Raise ``best`` to the filters' maxima over the words of each text."""
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        best[full] = np.maximum(best[full], np.maximum.reduceat(out, offsets[full], axis=0))
    return best


def parameters(model: TextClassifier) -> np.ndarray:
    """All parameters as rows: the embeddings first, then filters, weights and bias."""
    return np.concatenate([model.embeddings, model.filters.reshape(-1, FILTERS), model.weights.reshape(-1, FILTERS),
                           np.full((1, FILTERS), model.bias, np.float32)])


def with_parameters(rows: np.ndarray) -> TextClassifier:
    """The network with these ``parameters``."""
    filters, weights = np.split(rows[ENTRIES:-1].astype(np.float32), [len(WIDTHS) * max(WIDTHS) * SIZE])
    return TextClassifier(rows[:ENTRIES].astype(np.float32), filters.reshape(len(WIDTHS), max(WIDTHS), SIZE, FILTERS),
                          weights.ravel(), float(rows[-1, 0]))


def starting_point(toxic: np.ndarray, clean: np.ndarray, share: float) -> TextClassifier:
    """Small random parameters, with one coordinate and filter set to each entry's log-odds.

    ``toxic`` and ``clean`` are the numbers of documents with each entry, ``share`` the share of toxic ones.
    """
    random = np.random.default_rng(3)
    odds = np.log((toxic + 5 * share) / (clean + 5 * (1 - share)) * (1 - share) / share)
    embeddings = random.normal(0, 0.05, (ENTRIES, SIZE)).astype(np.float32)
    embeddings[:, 0] = odds / 3
    filters = random.normal(0, 0.1, (len(WIDTHS), max(WIDTHS), SIZE, FILTERS)).astype(np.float32)
    filters[:, 0, 0, 0] = 1
    weights = random.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
    weights[::FILTERS] = 1
    return TextClassifier(embeddings, filters, weights, float(np.log(share / (1 - share)) - 1))


def peaks(model: TextClassifier, entries: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filters' maxima over each text, 0 at least, and the words where they are."""
    best = np.zeros((len(offsets) - 1, len(WIDTHS) * FILTERS), dtype=np.float32)
    places = np.zeros(best.shape, dtype=np.int64)
    for first in range(0, len(entries), WORDS_AT_ONCE):
        after = min(first + WORDS_AT_ONCE, len(entries))
        beyond = min(after + max(WIDTHS) - 1, len(entries))
        out = model.outputs(entries[first:beyond], np.clip(offsets, first, beyond) - first)
        own = np.clip(offsets, first, after) - first
        for text in np.flatnonzero(np.diff(own)):
            at = out[own[text]:own[text + 1]].argmax(axis=0)
            top = out[own[text] + at, np.arange(out.shape[1])]
            higher = top > best[text]
            best[text, higher] = top[higher]
            places[text, higher] = first + own[text] + at[higher]
    return best, places


class Descent:
    """Stochastic gradient descent with a step per parameter that shrinks as it is used."""

    def __init__(self, model: TextClassifier, rate: float = RATE):
        self.model, self.rate = model, rate
        self.used = {"embeddings": np.full((ENTRIES, SIZE), 1e-2, np.float32), "filters": np.full(model.filters.shape, 1e-2),
                     "weights": np.full(model.weights.shape, 1e-2), "bias": 1e-2}
        self.touched = np.zeros(ENTRIES, dtype=bool)

    def step(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Fit the model a little better to these texts, given as the entries of their words."""
        model, used = self.model, self.used
        entries = np.concatenate(texts)
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        best, places = peaks(model, entries, offsets)
        error = 1 / (1 + np.exp(-(best @ model.weights + model.bias))) - labels
        slopes = {"weights": best.T @ error / len(texts), "bias": float(error.mean()), "filters": np.zeros_like(model.filters)}
        # Only the words at a filter's maximum take part in its gradient.
        texts_at, filters_at = np.nonzero(best > 0)
        words_at = places[texts_at, filters_at]
        pull = (error[texts_at] * model.weights[filters_at] / len(texts)).astype(np.float32)
        number, own = np.divmod(filters_at, FILTERS)
        touched, changes = [], []
        for at in range(max(WIDTHS)):
            inside = (at < np.array(WIDTHS)[number]) & (words_at + at < offsets[texts_at + 1])
            words, n, f, p = words_at[inside] + at, number[inside], own[inside], pull[inside, None]
            np.add.at(slopes["filters"], (n, at, slice(None), f), p * model.embeddings[entries[words]].sum(axis=1))
            change = p * model.filters[n, at, :, f]
            for column in range(entries.shape[1]):
                touched.append(entries[words, column])
                changes.append(change)
        rows, back = np.unique(np.concatenate(touched), return_inverse=True)
        change = np.zeros((len(rows), SIZE), dtype=np.float32)
        np.add.at(change, back, np.concatenate(changes))
        self.touched[rows] = True
        used["embeddings"][rows] += change ** 2
        model.embeddings[rows] -= self.rate * change / np.sqrt(used["embeddings"][rows])
        for name, slope in slopes.items():
            used[name] = used[name] + np.square(slope)
            step = self.rate * slope / np.sqrt(used[name])
            setattr(model, name, getattr(model, name) - (step if name == "bias" else step.astype(np.float32)))


def labelled_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The word entries of each text and the labels, some texts at a time."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.float64)
        for first, after, data, ends in text_slices(batch.column("text")):
            found = Words(data, ends, CODES)
            yield np.split(word_entries(found).astype(np.int32), found.offsets[1:-1]), toxic[first:after]


def entry_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of toxic and of clean documents with each entry, and of all toxic and clean documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the documents themselves.
        counts = np.zeros((2, ENTRIES + 1), dtype=np.int64)
        for texts, toxic in labelled_entries(batches):
            for entries, label in zip(texts, toxic.astype(int)):
                counts[label, np.unique(entries)] += 1
                counts[label, ENTRIES] += 1
        places = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(places), *(pa.array(c[places]) for c in counts)], names=["place", "clean", "toxic"])

    sums = (rows.select("text", "toxic").mapInArrow(count, "place long, clean long, toxic long")
            .groupBy("place").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, ENTRIES + 1))
    counts[:, sums.column("place").to_numpy()] = sums.column("toxic").to_numpy(), sums.column("clean").to_numpy()
    return counts[0, :-1], counts[1, :-1], counts[:, -1]


def one_pass(rows: DataFrame, model: TextClassifier, number: int) -> TextClassifier:
    """The model after pass ``number`` over all rows: the mean of the tasks' models, weighted by their documents.

    An entry's embedding is averaged over the tasks that changed it.
    """
    shared = rows.sparkSession.sparkContext.broadcast(parameters(model))
    names = [f"v{i}" for i in range(SIZE)]

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        descent, seen = Descent(with_parameters(shared.value), RATE / (number + 1)), 0
        random = np.random.default_rng(5 + number)
        for texts, toxic in labelled_entries(batches):
            order = random.permutation(len(texts))
            for some in np.split(order, range(BATCH, len(order), BATCH)):
                descent.step([texts[t] for t in some], toxic[some])
            seen += len(texts)
        if seen:
            found = parameters(descent.model)
            places = np.append(np.flatnonzero(descent.touched), np.arange(ENTRIES, len(found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(places), pa.array(np.full(len(places), float(seen))), *(pa.array(c) for c in found[places].T.astype(np.float64))],
                names=["place", "seen", *names])

    means = (rows.select("text", "toxic").mapInArrow(descend, ", ".join(["place long, seen double", *(f"{n} double" for n in names)]))
             .groupBy("place").agg(*[(F.sum(F.col(n) * F.col("seen")) / F.sum("seen")).alias(n) for n in names]).toArrow())
    found = parameters(model)
    found[means.column("place").to_numpy()] = np.stack([means.column(n).to_numpy() for n in names], axis=1)
    return with_parameters(found)


def best_threshold(highest_scores: np.ndarray, lowest_scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the gap between bins of scores that separates the labels with the best F1.

    Bins come with their highest and lowest score and their numbers of toxic and clean documents.
    """
    order = np.argsort(-lowest_scores, kind="stable")
    hits = np.cumsum(toxic[order])
    at = int(np.argmax(2 * hits / (np.cumsum((toxic + clean)[order]) + toxic.sum())))
    following = highest_scores[order][at + 1] if at + 1 < len(order) else 0.0
    return float((lowest_scores[order][at] + following) / 2)


def thresholds(rows: DataFrame, model: TextClassifier) -> dict[str, float]:
    """The best threshold of each language with at least 10 documents of either label in ``rows``."""
    enough = Window.partitionBy("lang")
    bins = (toxicity_scores(rows.filter(F.col("lang").isNotNull()), model)
            .groupBy("lang", F.floor(F.col("score") * BINS).alias("bin"))
            .agg(F.max("score").alias("high"), F.min("score").alias("low"), F.sum("toxic").alias("toxic"),
                 F.sum(1 - F.col("toxic")).alias("clean"))
            .filter("lang is not null").withColumn("least", F.least(F.sum("toxic").over(enough), F.sum("clean").over(enough)))
            .filter("least >= 10").toPandas())
    return {lang: best_threshold(*(own[c].to_numpy() for c in ("high", "low", "toxic", "clean"))) for lang, own in bins.groupby("lang")}


def train(docs: DataFrame, labels: DataFrame) -> TextClassifier:
    """Fit on all labelled documents.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and toxic. Labels other than 0 and 1, and
    ids without a document, are left out. A fifth of the documents, chosen by a hash of their id, only
    sets the thresholds; a language with fewer than 10 documents of either label there keeps the
    general one. Without any usable label every score is low.
    """
    spark = docs.sparkSession
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    path = run_dir(spark, "toxicity_labels")
    # Texts without a label mostly stay where they are.
    near = with_marked_ids(docs.select(F.xxhash64("doc_id").alias("doc"), "doc_id", "text", "lang"),
                           known.select(F.xxhash64("doc_id").alias("doc")))
    (near.join(known, "doc_id")
     .select("text", "lang", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4).alias("held")).write.parquet(path))
    # One copy of the network per core, so what the copies send doesn't grow with the documents.
    rows = spark.read.parquet(path).coalesce(spark.sparkContext.defaultParallelism)
    fitting = rows.filter(~F.col("held"))
    toxic, clean, (toxic_docs, clean_docs) = entry_counts(fitting)
    model = starting_point(toxic, clean, (toxic_docs + 1) / (toxic_docs + clean_docs + 2))
    if toxic_docs + clean_docs:
        for number in range(EPOCHS):
            model = one_pass(fitting, model, number)
    model.thresholds = thresholds(rows.filter("held"), model)
    return model


def toxicity_scores(docs: DataFrame, model: TextClassifier, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for the whole text; null and empty texts have one too.

    A column ``score`` of ``docs`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, _, data, ends in text_slices(batch.column(text)):
                parts.append(shared.value.scores(Words(data, ends, CODES)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(parts))], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(rows, StructType([*docs.schema]).add("score", DoubleType()))


def is_toxic(model: TextClassifier, lang: str = "lang") -> Column:
    """Whether ``score`` reaches the threshold of the document's language."""
    threshold = F.lit(THRESHOLD)
    for name, value in model.thresholds.items():
        threshold = F.when(F.col(lang) == name, value).otherwise(threshold)
    return F.col("score") >= threshold


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, whose labels are never used for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of every document, by a model fitted on labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    return toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
