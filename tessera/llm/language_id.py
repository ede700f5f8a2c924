"""Language identification with string kernels.

Two texts are as similar as the runs of one to four bytes that both contain, whatever their number:
a blended-spectrum kernel over the presence of n-grams. Its values against some landmark texts, made
orthogonal (the Nystroem method), are the inputs of one ridge regression per language. The kernel
is linear in the n-grams, so landmarks and regressions fold into one weight per n-gram and language,
and texts are scored by products of a presence matrix with those weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tessera.llm.words import byte_codes, letters_and_digits, mix, text_slices
from tessera.operators.keys import top_k_per_group
from tessera.sources.tables import read_table

# Texts per language that a model is fitted on, at most, and those of them that serve as landmarks.
SAMPLE_ROWS = 600
LANDMARKS = 80
LONGEST = 4
# N-grams are told apart by a hash of this many values.
GRAMS = 1 << 15
RIDGE = 1e-2
# Texts are read in pieces of this many bytes, and scored this many at a time.
PIECE = 1 << 20
TEXTS = 64
UNKNOWN = "und"


def gram_codes() -> np.ndarray:
    """A code per byte of a letter; all other characters share one."""
    table = letters_and_digits()
    table[ord("0"):ord("9") + 1] = False
    codes = byte_codes(table, lower=True)
    return np.where(codes == 0, np.uint64(1), codes)


CODES = gram_codes()


def mark_grams(found: np.ndarray, data: np.ndarray, ends: np.ndarray) -> None:
    """Set ``found[text, n-gram]`` for all n-grams of some texts, given as bytes and each text's end.

    Long data is read in overlapping pieces, so the work arrays stay small.
    """
    flat = found.reshape(-1)
    for begin in range(0, len(data), PIECE):
        codes = CODES[data[begin:begin + PIECE + LONGEST - 1]]
        places = np.arange(begin, begin + len(codes))
        text = np.searchsorted(ends, places, side="right")
        left = ends[text] - places
        hashes = np.zeros(len(codes), dtype=np.uint64)
        for size in range(LONGEST):
            hashes = hashes[:len(codes) - size] * np.uint64(0x100000001B3) + codes[size:]
            inside = left[:len(hashes)] > size
            flat[text[:len(hashes)][inside] * GRAMS + (mix(hashes[inside]) % np.uint64(GRAMS)).astype(np.int64)] = 1


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """The n-grams of the texts as 0 and 1, a few texts at a time."""
    for first in range(0, len(texts), TEXTS):
        some = pc.utf8_lower(pc.fill_null(texts.slice(first, TEXTS), ""))
        found = np.zeros((len(some), GRAMS), dtype=np.uint8)
        for begin, after, data, ends in text_slices(some, PIECE):
            mark_grams(found[begin:after], data, ends)
        yield found


def unit_rows(found: np.ndarray) -> np.ndarray:
    """Rows of length 1, so that a text's kernel value with itself is 1."""
    rows = found.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """One weight per n-gram and language, and the regressions' constants."""

    languages: list[str]
    weights: np.ndarray
    constants: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        """How well each text fits each language: about 1 for its own and 0 for the others."""
        return unit_rows(found) @ self.weights + self.constants


def fit(found: np.ndarray, lang: np.ndarray) -> LanguageModel:
    """Fit on packed n-gram presence (a bit each) and the languages of some texts."""
    languages = sorted(set(lang.tolist()))
    order = np.concatenate([np.flatnonzero(lang == name)[:LANDMARKS] for name in languages])
    landmarks = unit_rows(np.unpackbits(found[order], axis=1))
    # Directions that the landmarks hardly span would only add noise.
    size, directions = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    spanned = size > 1e-6 * size[-1]
    basis = (directions[:, spanned] / np.sqrt(size[spanned])).astype(np.float32)
    project = landmarks.T @ basis
    inputs = np.concatenate([unit_rows(np.unpackbits(found[at:at + TEXTS], axis=1)) @ project
                             for at in range(0, len(found), TEXTS)]).astype(np.float64)
    wanted = (lang[:, None] == np.array(languages, dtype=object)).astype(np.float64)
    # Each language weighs the same, however many texts it has.
    share = (wanted / wanted.sum(axis=0)).sum(axis=1)[:, None] / len(languages)
    middle, level = (share * inputs).sum(axis=0), (share * wanted).sum(axis=0)
    centred = inputs - middle
    slopes = np.linalg.solve(centred.T @ (share * centred) + RIDGE / len(languages) * np.eye(len(middle)) * (share * centred ** 2).sum(),
                             centred.T @ (share * (wanted - level)))
    return LanguageModel(languages, (project @ slopes).astype(np.float32), level - middle @ slopes)


def train(docs: DataFrame, lang: str = "lang", text: str = "text", order: str = "doc_id") -> LanguageModel | None:
    """Fit on up to 600 texts of each language, chosen by a hash of ``order`` and text.

    Rows without a language or text are left out. Without any, there is no model. What reaches the
    driver is one bit per hashed n-gram and text, however long the texts are.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(order, text).alias("pick")).filter(
        "lang is not null and text is not null")
    # Only hashes take part in the choice; texts are read again for the chosen ones.
    picks = top_k_per_group(rows.select("lang", "pick").distinct(), ["lang"], ["pick"], SAMPLE_ROWS)
    chosen = rows.join(F.broadcast(picks), ["lang", "pick"]).dropDuplicates(["lang", "pick"])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(found, axis=1) for found in presence(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([row.tobytes() for part in bits for row in part], pa.binary())], names=["lang", "grams"])

    sample = chosen.select("lang", "text").mapInArrow(grams, "lang string, grams binary").toArrow().sort_by([("lang", "ascending"), ("grams", "ascending")])
    if not sample.num_rows:
        return None
    found = np.frombuffer(b"".join(sample.column("grams").to_pylist()), dtype=np.uint8).reshape(sample.num_rows, -1)
    return fit(found, np.array(sample.column("lang").to_pylist(), dtype=object))


def languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from 0 to 1, for the whole text.

    Texts that are null or have no letter are ``und`` with score 0, and so are all without a model.
    Ties go to the first language by name. Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.array(shared.value.languages)
            scores = np.concatenate([shared.value.scores(found) for found in presence(batch.column(text))])
            best = scores.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(best)), pa.array(np.clip(scores.max(axis=1), 0, 1).astype(np.float64))],
                names=[*batch.schema.names, "lang_pred", "score"])

    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.mapInArrow(rows, StructType([*docs.schema]).add("lang_pred", "string").add("score", "double"))
    return found.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(known, F.col("score")).otherwise(0.0)})


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, whose languages are never used for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on documents outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    found = languages(docs.select("doc_id", "text"), train(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
