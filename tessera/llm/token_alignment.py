"""Alignment of two tokenizers' tokens over a corpus, with counts of the token pairs that meet.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, the tokens since the
last such place form a group, and the two that end there are linked. How often a pair of tokens is
linked in the whole corpus says which token of one vocabulary stands for one of the other.

Pairs are counted in runs. Each batch of documents becomes one sorted run of its distinct pairs per
part of the second vocabulary, compressed with zstd. One task per part merges all its runs with a
heap, in the order of the second tokenizer's ids: after an id's last pair its counts and their
maximum are known, and go back to the runs they came from and so to the documents.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tessera.llm.token_counts import vocabulary_path
from tessera.llm.words import lists_of, text_slices
from tessera.session import run_dir
from tessera.sources.tables import read_table

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A pair is one number: the second tokenizer's id times this, plus the first one's.
IDS = 1 << 24
# Documents per batch, and parts of the second vocabulary.
BATCH_ROWS = 2048
PARTS = 256
SLICE_BYTES = 2 << 20
# How byte-level vocabularies cut texts into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ALIGNED = "n_a bigint, n_b bigint, groups string, links array<bigint>"
RUN = "part int, batch bigint, pairs binary, counts binary, best binary"


class Pieces:
    """What each token id of a vocabulary stands for in bytes."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        written = [str(number) for number in range(len(tokens))]
        self.written = {end: pa.array([w + end for w in written]) for end in ",|;"}

    def same(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether the joined tokens of each text, ``counts`` at a time, are the bytes of that text."""
        sizes = self.sizes[ids]
        token_ends = np.concatenate(([0], np.cumsum(sizes)))
        bounds = token_ends[np.concatenate(([0], np.cumsum(counts)))]
        lengths = np.diff(ends, prepend=0)
        fits = np.diff(bounds) == lengths
        # Where the lengths agree, compare byte by byte; the others are cut from both sides.
        chosen = np.repeat(np.repeat(fits, counts), sizes)
        joined = self.data[np.repeat(self.starts[ids] - token_ends[:-1], sizes) + np.arange(token_ends[-1])][chosen]
        wrong = np.concatenate(([0], np.cumsum(joined != data[np.repeat(fits, lengths)])))
        at = np.concatenate(([0], np.cumsum(lengths * fits)))
        return fits & (wrong[at[1:]] == wrong[at[:-1]])


@functools.lru_cache(maxsize=1)
def load_first(path: str):
    """An encoder for a byte-level vocabulary of the ``tokenizers`` library, and its pieces.

    Strings of special tokens inside texts are plain text. The ids must follow the order of the
    merges; then ids are ranks, and a faster library gives the same tokens.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}
    merged = [merge.replace(" ", "") if isinstance(merge, str) else "".join(merge) for merge in model["merges"]]
    if [model["vocab"][token] for token in merged] != list(range(256, 256 + len(merged))):
        raise ValueError("the ids of the vocabulary don't follow the order of its merges")
    ranks = {bytes(byte_of[c] for c in token): model["vocab"][token] for token in [*byte_of, *merged]}
    encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return encoding, Pieces(sorted(ranks, key=ranks.get))


@functools.lru_cache(maxsize=1)
def load_second(path: str):
    """A sentencepiece tokenizer with byte pieces, and its pieces."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_file=path)
    tokens = [tokenizer.id_to_piece(number) for number in range(tokenizer.get_piece_size())]
    if any("▁" in token.lstrip("▁") for token in tokens):
        raise ValueError("texts can only be cut before spaces if no piece has one inside")
    return tokenizer, Pieces([bytes([int(token[3:5], 16)]) if tokenizer.is_byte(number) else token.replace("▁", " ").encode()
                              for number, token in enumerate(tokens)])


def cut_before_spaces(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ends of parts that no token of either vocabulary crosses: before a space after a visible ASCII character."""
    cuts = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)) + 1
    return np.union1d(cuts, ends)


def align_parts(parts: pa.Array, first: str, second: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.ListArray]:
    """Per part: whether the second tokenizer keeps its bytes, tokens of each, groups as text, and links.

    Every part begins with a space.
    """
    (one, one_pieces), (two, two_pieces) = load_first(first), load_second(second)
    [(_, _, data, ends)] = text_slices(parts, 1 << 62)
    a = np.array(one.encode_ordinary(data.tobytes().decode()), dtype=np.int64)
    a_counts = np.diff(np.searchsorted(np.cumsum(one_pieces.sizes[a]), ends, side="right"), prepend=0)
    # The second tokenizer adds the space itself, except to an empty text.
    space = [two.piece_to_id("▁")]
    encoded = [ids or space for ids in two.encode([part[1:] for part in parts.to_pylist()], num_threads=1)]
    b_counts = np.array([len(ids) for ids in encoded], dtype=np.int64)
    b = np.array(list(itertools.chain.from_iterable(encoded)), dtype=np.int64)
    del encoded
    good = two_pieces.same(b, b_counts, data, ends)
    a, b = a[np.repeat(good, a_counts)], b[np.repeat(good, b_counts)]
    a_counts, b_counts = a_counts * good, b_counts * good

    a_ends, b_ends = np.cumsum(one_pieces.sizes[a]), np.cumsum(two_pieces.sizes[b])
    a_last, b_last = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
    links = b[b_last] * IDS + a[a_last]
    per_part = np.diff(np.concatenate(([0], np.cumsum(a_last)))[np.concatenate(([0], np.cumsum(a_counts)))])

    # Written in order: a group's first ids, then its second ids.
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    a_after = np.concatenate(([0], np.flatnonzero(a_last) + 1))[b_group + 1] if len(b) else b
    b_before = np.concatenate(([0], np.flatnonzero(b_last) + 1))[a_group] if len(a) else a
    order = np.empty(len(a) + len(b), dtype=np.int64)
    order[np.arange(len(a)) + b_before] = a * 2 + a_last
    order[np.arange(len(b)) + a_after] = (b * 2 + b_last) + 2 * len(one_pieces.sizes)
    written = pa.concat_arrays([one_pieces.written[","], one_pieces.written["|"], two_pieces.written[","], two_pieces.written[";"]])
    half, rest = len(one_pieces.sizes), len(two_pieces.sizes)
    second_half = order >= 2 * half
    number, last = np.divmod(order - second_half * 2 * half, 2)
    place = np.where(second_half, 2 * half + last * rest, last * half) + number
    groups = pc.binary_join(lists_of(written.take(pa.array(place)), a_counts + b_counts), "")
    return good, a_counts, b_counts, groups, lists_of(pa.array(links), per_part)


def align(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of two tokenizers in place of its text.

    Adds ``n_a`` and ``n_b`` (tokens of each), ``groups`` (each group's ids, as in ``1,2|3;4|5``) and
    ``links`` (per group, the second id times 2^24 plus the first). A space is put before each text, as
    the second tokenizer does. Texts that are null or empty, or that a tokenizer changes, have no tokens,
    an empty ``groups`` and no links. Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("n_a", "n_b", "groups", "links")
    kept = [c for c in docs.columns if c != text]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(text), "")
            spaced = pc.binary_join_element_wise(pa.scalar(""), texts, " ")
            full = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
            for begin, after, data, ends in text_slices(spaced, SLICE_BYTES):
                cuts = cut_before_spaces(data, ends)
                bounds = pa.py_buffer(np.concatenate(([0], cuts)).astype(np.int32))
                parts = pa.StringArray.from_buffers(len(cuts), bounds, pa.py_buffer(data)).dictionary_encode()
                good, n_a, n_b, groups, links = align_parts(parts.dictionary, first, second)
                which = parts.indices.to_numpy()
                per_text = np.diff(np.searchsorted(cuts, ends, side="right"), prepend=0)
                own = np.repeat(np.arange(len(ends)), per_text)
                whole = full[begin:after] & (np.bincount(own, ~good[which], len(ends)) == 0)
                which, own, per_text = which[whole[own]], own[whole[own]], per_text * whole
                found = links.take(pa.array(which))
                joined = pc.binary_join(lists_of(groups.take(pa.array(which)), per_text), "")
                n_links = np.bincount(own, found.value_lengths().to_numpy(), len(ends)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(begin, after - begin) for c in kept),
                     *(pa.array(np.bincount(own, n[which], len(ends)).astype(np.int64)) for n in (n_a, n_b)),
                     pc.utf8_rtrim(joined, ";"), lists_of(found.flatten(), n_links)],
                    names=[*kept, "n_a", "n_b", "groups", "links"])

    return docs.mapInArrow(rows, StructType([*docs.select(*kept).schema, *StructType.fromDDL(ALIGNED)]))


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def unpacked(run: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers of ``packed``."""
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(run), dtype=kind)


def sorted_runs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of each batch in ascending order with their number, one run per part of the vocabulary.

    A batch that is read in pieces gives several runs per part.
    """
    for rows in batches:
        batch = rows.column("_batch").to_numpy()
        borders = np.append(np.flatnonzero(np.diff(batch, prepend=-1)), len(batch)).tolist()
        runs = []
        for begin, end in zip(borders, borders[1:]):
            links = rows.column("links").slice(begin, end - begin).flatten().to_numpy()
            pairs, counts = np.unique(links, return_counts=True)
            part = pairs // IDS % parts
            for number in np.unique(part).tolist():
                own = part == number
                runs.append((number, int(batch[begin]), packed(np.diff(pairs[own], prepend=0)), packed(counts[own].astype(np.int64)), None))
        types = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*runs)) or [()] * 5, types)],
                                         names=["part", "batch", "pairs", "counts", "best"])


def merge_runs(table: pa.Table) -> pa.Table:
    """The runs of one part with every pair's count in all runs, and whether it is the highest of its second id.

    The heap holds the next second id of each run, so all pairs of an id come up together.
    """
    pairs = [np.cumsum(unpacked(run)) for run in table.column("pairs").to_pylist()]
    counts = [unpacked(run) for run in table.column("counts").to_pylist()]
    totals, best = [np.empty_like(c) for c in counts], [np.empty(len(c), dtype=np.int8) for c in counts]
    borders = [np.append(np.flatnonzero(np.diff(run // IDS, prepend=-1)), len(run)).tolist() for run in pairs]
    heap = [(int(run[0] // IDS), number, 0) for number, run in enumerate(pairs)]
    heapq.heapify(heap)
    while heap:
        token, members = heap[0][0], []
        while heap and heap[0][0] == token:
            _, run, at = heap[0]
            begin, end = borders[run][at:at + 2]
            members.append((run, begin, end))
            if end < len(pairs[run]):
                heapq.heapreplace(heap, (int(pairs[run][end] // IDS), run, at + 1))
            else:
                heapq.heappop(heap)
        distinct, back = np.unique(np.concatenate([pairs[r][b:e] for r, b, e in members]), return_inverse=True)
        total = np.bincount(back, np.concatenate([counts[r][b:e] for r, b, e in members])).astype(np.int64)
        highest, at = (total == total.max()).astype(np.int8), 0
        for run, begin, end in members:
            own = back[at:at + end - begin]
            totals[run][begin:end], best[run][begin:end], at = total[own], highest[own], at + end - begin
    return pa.table([table.column("part"), table.column("batch"), table.column("pairs"),
                     pa.array([packed(t) for t in totals], pa.binary()), pa.array([packed(b) for b in best], pa.binary())],
                    names=["part", "batch", "pairs", "counts", "best"])


def count_links(aligned: DataFrame, batch_rows: int = BATCH_ROWS, parts: int = PARTS) -> DataFrame:
    """``aligned``, as ``align`` returns it, with ``n_best`` and ``count_sum`` in place of ``links``.

    A pair's count is how many links of the whole table hold it. ``count_sum`` adds the counts of a
    row's links; ``n_best`` is the number of links whose count is the highest of all pairs with the same
    second id, ties included. Repeated rows count each for themselves. The table is stored in the shared folder.

    One task holds all runs of a part, about 2% of the texts' size divided by ``parts``. Very large
    tables need more parts, and larger batches so that the runs stay long.
    """
    spark, path = aligned.sparkSession, run_dir(aligned.sparkSession, "token-links")
    aligned = aligned.drop("n_best", "count_sum")
    (aligned.withColumn("_batch", F.floor(F.monotonically_increasing_id() / batch_rows)).write.parquet(f"{path}/aligned"))
    stored = spark.read.parquet(f"{path}/aligned")
    runs = stored.select("_batch", "links").mapInArrow(lambda batches: sorted_runs(batches, parts), RUN)
    runs.groupBy("part").applyInArrow(merge_runs, RUN).write.parquet(f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted").withColumnRenamed("batch", "_batch")
    kept = [c for c in aligned.columns if c != "links"]

    def contributions(table: pa.Table, runs: pa.Table) -> pa.Table:
        links = table.column("links").combine_chunks()
        sizes = links.value_lengths().to_numpy()
        sums = [np.zeros(len(sizes), dtype=np.int64)] * 2
        if runs.num_rows:
            pairs = np.concatenate([np.cumsum(unpacked(run)) for run in runs.column("pairs").to_pylist()])
            order = np.argsort(pairs)
            at = order[np.searchsorted(pairs, links.flatten().to_numpy(), sorter=order)]
            ends = np.cumsum(sizes)
            for number, (column, kind) in enumerate((("best", np.int8), ("counts", np.int64))):
                values = np.concatenate([unpacked(run, kind) for run in runs.column(column).to_pylist()])
                so_far = np.concatenate(([0], np.cumsum(values[at], dtype=np.int64)))
                sums[number] = so_far[ends] - so_far[ends - sizes]
        return pa.table([*(table.column(c) for c in kept), *map(pa.array, sums)], names=[*kept, "n_best", "count_sum"])

    schema = StructType([*aligned.select(*kept).schema]).add("n_best", "long").add("count_sum", "long")
    return stored.groupBy("_batch").cogroup(counted.groupBy("_batch")).applyInArrow(contributions, schema)


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align(docs, vocabulary_path(FIRST), vocabulary_path(SECOND)).withColumns({
        "n_groups": F.size("links").cast("bigint"), "n_links": F.size("links").cast("bigint"),
        "groups_sha256": F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))}).drop("groups")
    return count_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
