"""Probabilities of texts under a two-word language model kept in a log-frequency Bloom filter.

Words are counted exactly.  Counts of word pairs are rounded down to powers of two, and a pair
is put into the filter once for every level up to its own; probing the levels one after the
other gives the count back.  A pair that is not there falls back on the frequency of its word.

The counts are spread over buckets of the hash range and broadcast in parts of about
``PART_BYTES``, so that neither the driver nor a worker holds more at a time.  Workers look up a
stretch of texts in one part after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import LOWER, as_bytes, bucket_count, chunks, mixed, pack, word_hashes
from marquee.sources.storage import materialised

PART_BYTES = 32 << 20  # of counts that the driver or a worker holds at a time
ENTRY_BITS = 8  # of the filter for each pair and level
PROBES = 4  # bits set for each pair and level; about one in forty absent pairs seems present
PAIR_WEIGHT = 0.2  # of the pair's own frequency against that of its word alone

HELD_BYTES = 8 << 20  # of texts looked up in each part before the next is opened
PIECE_BYTES = 256 << 10  # of texts handled at a time
MANY = 255  # counts from here on are stored apart from the others, which take one byte

_END = np.uint64(0x5DEECE66D1234567)  # stands after the last word of a text, and before the first
_SENT = "bucket long, words binary, word_counts binary, pairs binary, pair_counts binary"
_PARTS = ("words", "few", "many", "filter")
_MERGED = f"bucket long, n_tokens long, n_words long, {', '.join(f'{c} binary' for c in _PARTS)}"
ADDED = ("n_tokens", "n_known", "base_score", "score")
_RESULT = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"


class LanguageModel(NamedTuple):
    """Counts by bucket, the number of buckets as a power of two, all tokens, distinct tokens."""

    buckets: DataFrame
    bits: int
    n_tokens: int
    n_words: int


class Part(NamedTuple):
    """Counts of some buckets, with the words in order.

    ``many`` has the counts of the words at ``many_at``, where ``few`` is ``MANY``.  ``slots`` has each
    bucket's place in the part, or -1, and ``begin`` where the filter of each place begins.
    """

    slots: np.ndarray
    words: np.ndarray
    few: np.ndarray
    many_at: np.ndarray
    many: np.ndarray
    begin: np.ndarray
    filter: np.ndarray


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts and of each with the one before it, and where texts begin."""
    words = pack([text.translate(LOWER) for text in texts])
    ends = np.cumsum(words.counts)
    tokens = np.insert(word_hashes(words), ends, _END)
    before = np.roll(tokens, 1)  # the first token follows the end of the text before it
    return tokens, mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens), ends - words.counts + np.arange(len(texts))


def _bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _count(bits: int):
    """Counts of the tokens and pairs of a piece of the input, one row for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, "text"):
            if not piece.num_rows:
                continue
            columns = [pa.array(np.arange(1 << bits))]
            tokens = [_tokens(as_bytes(p.column("text")))[:2] for p in chunks([piece], "text", PIECE_BYTES) if p.num_rows]
            for hashes in zip(*tokens):
                distinct, counts = np.unique(np.concatenate(hashes), return_counts=True)
                cuts = np.searchsorted(_bucket(distinct, bits), np.arange(1, 1 << bits))
                for values in (distinct, counts.astype("<u4")):
                    columns.append(pa.array([part.tobytes() for part in np.split(values, cuts)], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "words", "word_counts", "pairs", "pair_counts"])

    return run


def _summed(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.frombuffer(b"".join(table.column(f"{name}s").to_pylist()), "<u8")
    counts = np.frombuffer(b"".join(table.column(f"{name}_counts").to_pylist()), "<u4")
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order].astype(np.int64)
    head = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.zeros(0, np.int64)
    return hashes[head], np.add.reduceat(counts, head) if len(head) else counts


def _places(pairs: np.ndarray, level: int, probe: int, size: np.ndarray | int) -> np.ndarray:
    """Bits that stand for the pairs at a level, in a filter of ``size`` bits."""
    salt = np.uint64((level * PROBES + probe + 1) * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF)
    return (mixed(pairs + salt) % np.asarray(size, np.uint64)).astype(np.int64)


def build_filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of a log-frequency Bloom filter, as bytes."""
    levels = np.log2(np.maximum(counts, 1)).astype(np.int64) + 1
    bits = np.zeros(-(-max(8, int(levels.sum()) * ENTRY_BITS) // 8) * 8, bool)
    for level in range(1, levels.max(initial=0) + 1):
        for probe in range(PROBES):
            bits[_places(pairs[levels >= level], level, probe, len(bits))] = True
    return np.packbits(bits)


def find_levels(part: Part, bits: int, pairs: np.ndarray) -> np.ndarray:
    """The level of each pair, 0 for those that are not in the part's filters."""
    at = part.slots[_bucket(pairs, bits)]
    left = np.flatnonzero(at >= 0)
    begin = part.begin[at[left]]
    size = (part.begin[at[left] + 1] - begin) * 8
    levels = np.zeros(len(pairs), np.uint8)
    while len(left):
        level = int(levels[left[0]]) + 1
        for probe in range(PROBES):
            place = _places(pairs[left], level, probe, size)
            there = part.filter[begin + (place >> 3)] & (128 >> (place & 7)).astype(np.uint8) > 0
            left, begin, size = left[there], begin[there], size[there]
        levels[left] = level
    return levels


def find_counts(part: Part, tokens: np.ndarray) -> np.ndarray:
    """The exact count of each token, 0 for those that the part lacks."""
    if not len(part.words):
        return np.zeros(len(tokens), "<u8")
    distinct, at = np.unique(tokens, return_inverse=True)
    place = np.minimum(np.searchsorted(part.words, distinct), len(part.words) - 1)
    counts = np.where(part.words[place] == distinct, part.few[place], 0).astype("<u8")
    often = counts == MANY
    counts[often] = part.many[np.searchsorted(part.many_at, place[often])]
    return counts[at]


def _merge(table: pa.Table) -> pa.Table:
    words, counts = _summed(table, "word")
    filled = build_filter(*_summed(table, "pair"))
    return pa.table({
        "bucket": [table.column("bucket")[0].as_py()],
        "n_tokens": [int(counts.sum())],
        "n_words": [len(words)],
    } | {
        name: pa.array([x.tobytes()], pa.binary())
        for name, x in zip(_PARTS, (words, np.minimum(counts, MANY).astype("u1"), counts[counts >= MANY].astype("<u8"), filled))
    })


def train(docs: DataFrame) -> LanguageModel:
    """Count the tokens of every whole text of ``docs`` (text).

    ASCII letters count as lower case.  Null counts as empty; an empty text is its end alone.
    """
    bits = (bucket_count(docs, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) - 1).bit_length()
    buckets = materialised(docs.select("text").mapInArrow(_count(bits), _SENT).groupBy("bucket").applyInArrow(_merge, _MERGED))
    n_tokens, n_words = buckets.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    return LanguageModel(buckets, bits, n_tokens or 0, n_words or 0)


def _parts(model: LanguageModel) -> Iterator[list[tuple]]:
    """The model's buckets, as many at a time as ``PART_BYTES`` allows; the driver fetches them one task after the other."""
    part, size = [], 0
    for row in model.buckets.select("bucket", *_PARTS).toLocalIterator():
        n = sum(map(len, row[1:]))
        if part and size + n > PART_BYTES:
            yield part
            part, size = [], 0
        part.append(tuple(row))
        size += n
    yield part


def open_part(buckets: list[tuple], bits: int) -> Part:
    """Arrays over the buckets that are broadcast together."""
    buckets = sorted(buckets)
    slots = np.full(1 << bits, -1)
    slots[[b[0] for b in buckets]] = np.arange(len(buckets))
    words, few, many, filled = (np.frombuffer(b"".join(b[i] for b in buckets), kind) for i, kind in enumerate(("<u8", "u1", "<u8", "u1"), 1))
    return Part(slots, words, few, np.flatnonzero(few == MANY), many, np.cumsum([0, *(len(b[4]) for b in buckets)]), filled)


def _probabilities(model: tuple[int, int], counts: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of each token's probability, by itself and after the one before it."""
    n_tokens, n_words = model
    alone = (counts + 1.0) / (n_tokens + n_words + 1)
    before = np.roll(counts, 1).astype(float)
    together = np.where(levels > 0, np.minimum(np.exp2(levels.astype(float) - 1), before), 0) / np.maximum(before, 1)
    joint = np.where(before > 0, (1 - PAIR_WEIGHT) * alone + PAIR_WEIGHT * together, alone)
    return np.log10(alone), np.log10(joint)


def _scorer(parts: list[Broadcast], bits: int, totals: tuple[int, int]):
    """Arrow function over texts; a worker opens one part at a time."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        opened, part = -1, None
        for texts in columns:
            rows = [np.zeros((4, 0))]
            for held in chunks([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", HELD_BYTES):
                pieces = [_tokens(as_bytes(piece.column("text"))) for piece in chunks([held], "text", PIECE_BYTES) if piece.num_rows]
                found = [(np.zeros(len(tokens), "<u8"), np.zeros(len(tokens), "u1")) for tokens, *_ in pieces]
                for i, shared in enumerate(parts):
                    if i != opened:
                        part = None  # before the next takes its place
                        opened, part = i, open_part(shared.value, bits)
                        vars(shared).pop("_value", None)  # which the broadcast would keep beside it
                    for (tokens, pairs, _), (counts, levels) in zip(pieces, found):
                        np.maximum(counts, find_counts(part, tokens), out=counts)
                        np.maximum(levels, find_levels(part, bits, pairs), out=levels)
                for (tokens, _, begin), (counts, levels) in zip(pieces, found):
                    sums = [np.add.reduceat(x, begin) for x in ((counts > 0).astype(np.int64), *_probabilities(totals, counts, levels))]
                    rows.append(np.array([np.diff(np.append(begin, len(tokens))), *sums]))
            columns_out = np.concatenate(rows, axis=1)
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.StructArray.from_arrays([pa.array(c).cast(kind) for c, kind in zip(columns_out, kinds)], list(ADDED))

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, _RESULT).asNondeterministic()


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the probability of each whole text: n_tokens, n_known, base_score and score.

    ``n_known`` counts the tokens that the model has seen.  ``base_score`` is the logarithm
    (base 10) of the text's probability from exact word counts, each with one added, and
    ``score`` that of the two-word model.  Columns of these names are replaced.  Repeated rows are
    scored alike; in learning, each counts.
    """
    parts = [docs.sparkSession.sparkContext.broadcast(part) for part in _parts(model)]
    found = _scorer(parts, model.bits, (model.n_tokens, model.n_words))("text")
    out = docs.drop(*ADDED).withColumn("_found", found)
    return out.withColumns({name: F.col(f"_found.{name}") for name in ADDED}).drop("_found")
