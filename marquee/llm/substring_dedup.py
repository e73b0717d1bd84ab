"""Remove passages that an earlier document already has.

A window is a fixed number of consecutive words.  Consecutive windows whose smallest inner
shingle is the same travel as one string of words to the bucket of that shingle, so a text is
sent about three times instead of once per window, and equal windows always meet.  In the
bucket the windows are sorted by hash, the document with the smallest id has the first claim,
and equal hashes are confirmed on the words themselves.

Within a piece of the input, windows that a smaller document of the same piece has are settled
on the spot.  A passage in a third of all documents is therefore sent once per piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import (
    CHUNK_BYTES,
    Packed,
    as_bytes,
    bucket_count,
    chunks,
    pack,
    packed_lines,
    window_hashes,
    window_starts,
    word_hashes,
)

WINDOW = 13
SHINGLE = 4  # words of the shingles among which a window's minimiser is chosen
BUCKETS_PER_PARTITION = 8
_SENT = "bucket long, doc_ids binary, row_keys binary, first binary, lengths binary, words binary"
_SPANS = "doc_id long, row_key long, first int, n int"


_ZSTD = pa.Codec("zstd", compression_level=3)


def _pressed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + _ZSTD.compress(data, asbytes=True)


def _opened(data: bytes) -> bytes:
    return _ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def _later(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of windows that a smaller owner has too, each with that owner's window."""
    order = np.lexsort((owner, hashes))
    ordered = hashes[order]
    head = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(order) else np.zeros(0, bool)
    first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    later = owner[order] > owner[first]
    index = order[later]
    back = np.argsort(index)
    return index[back], first[later][back]


def _confirmed(words: Packed, starts: np.ndarray, later: np.ndarray, first: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Those of ``later`` whose words equal those of ``first``, compared run by run.

    Should two different windows share a hash, the windows of the piece are matched anew by
    their words.
    """
    if not len(later):
        return later
    a, b = starts[later], starts[first]
    breaks = np.flatnonzero((np.diff(a) != 1) | (np.diff(b) != 1) | (np.diff(words.text[a]) != 0) | (np.diff(words.text[b]) != 0)) + 1
    heads, tails = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(a)])) - 1
    text, reach = words.buffer, window - 1
    spans = zip(
        words.start[a[heads]].tolist(), words.end[a[tails] + reach].tolist(),
        words.start[b[heads]].tolist(), words.end[b[tails] + reach].tolist(),
    )
    if all(text[i:j] == text[k:m] for i, j, k, m in spans):
        return later
    least: dict[bytes, int] = {}
    passages = [text[i:j] for i, j in zip(words.start[starts].tolist(), words.end[starts + reach].tolist())]
    for passage, document in zip(passages, owner.tolist()):
        least[passage] = min(document, least.get(passage, document))
    return np.array([i for i, p in enumerate(passages) if owner[i] > least[p]], np.int64)


def _minimisers(hashes: np.ndarray, starts: np.ndarray, window: int, shingle: int) -> np.ndarray:
    """The smallest hash among the shingles inside each window."""
    inner = window_hashes(hashes, np.arange(len(hashes) - shingle + 1), shingle)
    least = inner[starts]
    for step in range(1, window - shingle + 1):
        least = np.minimum(least, inner[starts + step])
    return least


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each maximal run in which all keys stay equal."""
    change = np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1
    return np.concatenate(([0], change)), np.concatenate((change, [len(keys[0])])) - 1


def _blob(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def _send(buckets: int, window: int, shingle: int):
    """Strings of windows for the buckets, and the spans already settled within the piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in ("doc_ids", "row_keys", "first", "lengths", "words"))])
        for piece in chunks(batches, "text"):
            words = pack(as_bytes(piece.column("text")))
            starts = window_starts(words, window)
            if not len(starts):
                continue
            ids, keys = piece.column("doc_id").to_numpy(), piece.column("row_key").to_numpy()
            hashes = word_hashes(words)
            opening = np.concatenate(([0], np.cumsum(words.counts)))  # first word of each text
            text = words.text[starts]
            later, first = _later(window_hashes(hashes, starts, window), ids[text])
            settled = np.zeros(len(starts), bool)
            settled[_confirmed(words, starts, later, first, ids[text], window)] = True
            rows = []
            if settled.any():
                at = starts[settled]
                heads, tails = _runs(at - np.arange(len(at)), words.text[at])
                t = words.text[at[heads]]
                rows.append((int(keys[t[0]]) % buckets, ids[t], keys[t], at[heads] - opening[t], tails - heads + 1, None))
            at = starts[~settled]
            if len(at):
                least = _minimisers(hashes, at, window, shingle)
                heads, tails = _runs(at - np.arange(len(at)), words.text[at], least.view(np.int64))
                to = (least[heads] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                heads, tails, to = heads[order], tails[order], to[order]
                t = words.text[at[heads]]
                offset = at[heads] - opening[t]
                buffer = words.buffer
                strings = [buffer[i:j] for i, j in zip(words.start[at[heads]].tolist(), words.end[at[tails] + window - 1].tolist())]
                cuts, ends = _runs(to)
                for i, j in zip(cuts.tolist(), (ends + 1).tolist()):
                    rows.append((int(to[i]), ids[t[i:j]], keys[t[i:j]], offset[i:j], None, _pressed(b"\n".join(strings[i:j]))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*(
                    (b, _blob(d, "<i8"), _blob(k, "<i8"), _blob(o, "<i4"), None if n is None else _blob(n, "<i4"), w) for b, d, k, o, n, w in rows
                )), schema)], schema=schema,
            )

    return run


def _match(window: int):
    """Spans of the windows of one bucket that a smaller document has too."""

    def run(table: pa.Table) -> pa.Table:
        def joined(part: pa.Table, name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(part.column(name).to_pylist()), kind)

        known = table.filter(table.column("words").is_null())
        spans = [tuple(joined(known, c, k) for c, k in (("doc_ids", "<i8"), ("row_keys", "<i8"), ("first", "<i4"), ("lengths", "<i4")))]
        sent = table.filter(table.column("words").is_valid())
        if sent.num_rows:
            ids, keys, offset = joined(sent, "doc_ids", "<i8"), joined(sent, "row_keys", "<i8"), joined(sent, "first", "<i4")
            words = packed_lines(b"\n".join(map(_opened, sent.column("words").to_pylist())))
            starts = window_starts(words, window)
            owner = ids[words.text[starts]]
            later, first = _later(window_hashes(word_hashes(words), starts, window), owner)
            at = starts[_confirmed(words, starts, later, first, owner, window)]
            if len(at):
                opening = np.concatenate(([0], np.cumsum(words.counts)))
                heads, tails = _runs(at - np.arange(len(at)), words.text[at])
                t = words.text[at[heads]]
                spans.append((ids[t], keys[t], offset[t] + at[heads] - opening[t], tails - heads + 1))
        columns = [np.concatenate(c) for c in zip(*spans)]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "row_key", "first", "n"])

    return run


def _press(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts, which take a third less room in a shuffle than Spark's own blocks."""
    for piece in chunks(batches, "text"):
        pressed = pa.array(map(_pressed, as_bytes(piece.column("text"))), pa.binary())
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("row_key"), pressed], names=["doc_id", "row_key", "pressed"])


def _cut(window: int):
    """Texts without the words that the spans' windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, "pressed", CHUNK_BYTES // 2):
            kept, counts, removed = [], [], []
            for pressed, spans in zip(piece.column("pressed").to_pylist(), piece.column("spans").to_pylist()):
                words = _opened(pressed).split()
                counts.append(len(words))
                if spans:
                    covered = np.zeros(len(words) + 1, np.int64)
                    first, n = np.array([(s["first"], s["n"]) for s in spans]).T
                    np.add.at(covered, first, 1)
                    np.add.at(covered, first + n + window - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0).tolist()]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of windows that a document with a smaller id has too: doc_id, row_key, first, n.

    ``first`` is the word with which the run's first window begins and ``n`` its windows.
    Rows without an id take no part.  ``row_key`` tells rows that share an id apart by text.
    """
    buckets = bucket_count(docs, BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sent = _keyed(docs).filter("doc_id is not null and text is not null").mapInArrow(_send(buckets, window, min(SHINGLE, window)), _SENT)
    return sent.groupBy("bucket").applyInArrow(_match(window), _SPANS)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row_key"), "text")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) without the passages that smaller documents have.

    Returns doc_id, n_words, n_removed and kept_text, whose words one space divides.  Every
    word covered by a window of ``window`` words that also starts in a document with a smaller
    doc_id is removed; windows are judged on the input.  A null text has no words.  Rows
    without an id keep all words, and rows that share an id do not count as each other's
    repeats.
    """
    spans = (
        repeated_passages(docs, window)
        .groupBy(F.col("doc_id").alias("id"), F.col("row_key").alias("key"))
        .agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    )
    rows = _keyed(docs).mapInArrow(_press, "doc_id long, row_key long, pressed binary")
    matched = rows.join(spans, (F.col("doc_id") == F.col("id")) & (F.col("row_key") == F.col("key")), "left")
    return matched.select("doc_id", "pressed", "spans").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_text string"
    )
