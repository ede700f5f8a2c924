"""Vectorised word splitting and rolling hashes over Arrow batches of text.

Texts are handled as UTF-8 bytes. A word is a maximal run of bytes that a 256-entry table
marks as word bytes; words never cross from one text into the next. Hashes are polynomials
modulo 2^64 over random byte codes, so they need one pass of numpy per batch and agree
between workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows are hashed in slices of about this many bytes, so the work arrays stay small. One
# text is never cut: a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20
# Words are hashed in runs of about this many bytes.
HASH_BYTES = 1 << 18

BASE = np.uint64(0x9E3779B97F4A7C13)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def byte_codes(word_bytes: np.ndarray, lower: bool) -> np.ndarray:
    """A random odd 64-bit code per word byte and 0 for the others; A-Z as a-z if ``lower``."""
    codes = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return np.where(word_bytes, codes, np.uint64(0))


def space_separated() -> np.ndarray:
    """Word bytes when only ASCII white space separates words."""
    table = np.ones(256, dtype=bool)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Word bytes when every ASCII character but letters and digits separates words."""
    table = np.zeros(256, dtype=bool)
    table[0x80:] = True
    for first, last in ("09", "AZ", "az"):
        table[ord(first):ord(last) + 1] = True
    return table


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to count - 1, modulo 2^64."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, HASH_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if count <= 4 * SLICE_BYTES:
            _POWERS[int(base)] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of some texts: byte positions, the words of text i as a range, and hashes."""

    def __init__(self, data: np.ndarray, text_ends: np.ndarray, codes: np.ndarray):
        self.data = data
        self.text_ends = text_ends
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = (codes != 0)[data]
        edge = inside.copy()
        edge[1:] ^= inside[:-1]
        # Two texts may touch inside a run of word bytes: a word ends there and another begins.
        cuts = text_ends[(text_ends > 0) & (text_ends < len(data))]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]])
        borders = np.flatnonzero(edge)
        if len(cuts):
            borders = np.sort(np.concatenate((borders, cuts, cuts)))
        self.starts, self.ends = borders[::2].copy(), borders[1::2].copy()
        self.offsets = np.concatenate(([0], np.searchsorted(self.starts, text_ends)))
        self.hashes = self._hashes(codes)

    def _hashes(self, codes: np.ndarray) -> np.ndarray:
        """A hash per word. About a slice of bytes is worked on at a time, however long the texts are."""
        hashes = np.empty(len(self.starts), dtype=np.uint64)
        first = 0
        while first < len(self.starts):
            begin = self.starts[first]
            after = max(int(np.searchsorted(self.ends, begin + HASH_BYTES, side="right")), first + 1)
            coded = codes[self.data[begin:self.ends[after - 1]]]
            places = self.starts[first:after] - begin
            coded *= powers(BASE, len(coded))
            hashes[first:after] = mix(np.add.reduceat(coded, places) * powers(INVERSE, len(coded))[places])
            first = after
        return hashes

    def text_of_word(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def words(self, first: int, end: int) -> list[bytes]:
        """The words ``first`` to ``end`` - 1 of all texts, with A-Z in lower case."""
        return [self.data[a:b].tobytes().lower()
                for a, b in zip(self.starts[first:end].tolist(), self.ends[first:end].tolist())]

    def text_without(self, text: int, spans: list[tuple[int, int]]) -> str:
        """Text number ``text`` without the given ranges of its words."""
        first = self.offsets[text]
        kept = []
        at = self.text_ends[text - 1] if text else 0
        for begin, end in spans:
            kept.append(self.data[at:self.starts[first + begin]].tobytes())
            at = self.ends[first + end - 1]
        kept.append(self.data[at:self.text_ends[text]].tobytes())
        return b"".join(kept).decode("utf-8", "replace")

    def joined(self, keep: np.ndarray) -> pa.StringArray:
        """One string per text: the words marked in ``keep``, joined by single spaces."""
        starts, ends = self.starts[keep], self.ends[keep]
        kept_before = np.concatenate(([0], np.cumsum(keep)))[self.offsets]
        last = np.zeros(len(starts) + 1, dtype=bool)
        last[kept_before[1:][np.diff(kept_before) > 0] - 1] = True
        sizes = ends - starts + ~last[:-1]
        begins = np.concatenate(([0], np.cumsum(sizes)))
        source = np.arange(begins[-1]) + np.repeat(starts - begins[:-1], sizes)
        out = self.data[np.minimum(source, len(self.data) - 1)] if len(source) else np.zeros(0, np.uint8)
        out[begins[1:][~last[:-1]] - 1] = ord(" ")
        bounds = begins[kept_before].astype(np.int32)
        return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(out))


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``size`` neighbouring values, across texts too."""
    count = len(values)
    if count < size:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(count + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, count), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(INVERSE, count)[: count - size + 1])


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a run of ``size`` words fits into the text it starts in."""
    last = np.repeat(offsets[1:], np.diff(offsets)) - size
    return np.flatnonzero(np.arange(len(last)) <= last)


def text_slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a text column: first row, row after the last, their bytes, each text's end.

    A slice has ``size`` bytes at most, or one text. Nulls count as empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        after = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        after = min(max(after, first + 1), len(texts))
        yield first, after, data[bounds[first]:bounds[after]], bounds[first + 1:after + 1] - bounds[first]
        first = after


def lists_of(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column whose i-th row holds the next ``counts[i]`` of ``values``."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)
