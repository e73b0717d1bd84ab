"""Words of whole texts as numpy arrays, for operators that hash or compare word sequences.

Words are maximal runs without ASCII white space.  A batch of texts is packed into one buffer
in which single spaces separate words and line feeds separate texts, so that equal word
sequences are equal bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20  # of text handled at a time; one longer text is a chunk of its own

BUCKET_BYTES = 8 << 20  # of text behind each group that a task loads whole

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))  # A-Z to a-z, in UTF-8
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)  # and other ASCII signs to spaces

_SPACE = re.compile(rb"[ \t-\r]")

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


class Packed(NamedTuple):
    """Texts as one buffer of words; ``text`` is each word's text, as an index into the batch."""

    buffer: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    counts: np.ndarray


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 texts of an Arrow string column; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def chunks(batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each piece stay within ``size`` bytes, or are one text."""
    for batch in batches:
        texts = batch.column(column)
        first, held = 0, 0
        for i, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
            if held and held + length > size:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += length + 1
        if first < len(texts):
            yield batch.slice(first)


def word_lists(text: bytes, size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Words of a text in order, about ``size`` bytes of text at a time."""
    begin = 0
    while begin < len(text):
        gap = _SPACE.search(text, begin + size)
        end = gap.start() if gap else len(text)
        yield text[begin:end].split()
        begin = end


def bucket_count(docs: DataFrame, least: int) -> int:
    """Buckets to deal the words of all texts to: ``least``, or more to keep each near ``BUCKET_BYTES`` of text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(least, -(-total // BUCKET_BYTES))


def character_spans(text: bytes, table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a UTF-8 text once ``table`` has made all other bytes spaces.

    Gives the first character of each word, the one after its last, and the byte after its last.
    """
    inside = np.concatenate(([False], np.frombuffer(text.translate(table), np.uint8) != 32, [False]))
    character = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return character[edges[::2]], character[edges[1::2]], edges[1::2]


def pack(texts: list[bytes]) -> Packed:
    """Split every text into words and lay them out in one buffer."""
    split = [text.split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    return packed_lines(b"\n".join(b" ".join(words) for words in split if words), counts)


def packed_lines(buffer: bytes, counts: np.ndarray | None = None) -> Packed:
    """Words of lines that single spaces divide; ``counts`` has the words of each text, 0 too."""
    data = np.frombuffer(buffer, np.uint8)
    breaks = np.flatnonzero((data == 32) | (data == 10))
    if not len(data):
        none = np.zeros(0, np.int64)
        return Packed(buffer, none, none, none, none if counts is None else counts)
    start = np.concatenate(([0], breaks + 1))
    end = np.concatenate((breaks, [len(data)]))
    if counts is None:
        lines = np.concatenate(([0], np.cumsum(data[breaks] == 10)))
        return Packed(buffer, start, end, lines, np.bincount(lines))
    return Packed(buffer, start, end, np.repeat(np.arange(len(counts)), counts), counts)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, kept for later calls."""
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(max(n, min(2 * n, CHUNK_BYTES + 1024)), base, np.uint64)  # with room, so that it seldom grows
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, out=steps)
    return _POWERS[base]


def _span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of every span of ``values``, from one running sum."""
    powers, inverse = _powers(_BASE, len(values) + 1), _powers(pow(_BASE, -1, 1 << 64), len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start])


def word_hashes(words: Packed) -> np.ndarray:
    """A 64-bit hash of each word."""
    return stem_hashes(words, (None,))[0]


def stem_hashes(words: Packed, lengths: tuple[int | None, ...]) -> list[np.ndarray]:
    """For each length, a 64-bit hash of the first bytes of each word; None takes the whole word."""
    data = np.frombuffer(words.buffer, np.uint8).astype(np.uint64) + np.uint64(1)
    ends = (words.end if n is None else np.minimum(words.end, words.start + n) for n in lengths)
    return [_span_hashes(data, words.start, end) for end in ends]


def window_starts(words: Packed, n: int) -> np.ndarray:
    """Indices of the words that begin ``n`` words of one text."""
    if len(words.text) < n:
        return np.zeros(0, np.int64)
    return np.flatnonzero(words.text[: len(words.text) - n + 1] == words.text[n - 1 :])


def window_hashes(hashes: np.ndarray, starts: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``n`` words from each of ``starts``."""
    return _span_hashes(hashes, starts, starts + n)
