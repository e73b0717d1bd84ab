"""Draw the documents whose words are distributed most like those of a target.

Words, or runs of a few words, fall into hash buckets.  A bucket's gain says how much more often
the target uses it than the corpus does.  A document's weight is the sum of its gains, and random
noise that depends on its id alone turns the highest scores into a weighted draw without
replacement.

The cut between drawn and other documents is found by a distributed quickselect: every pass
counts the keys on each side of a few random pivots and goes on between two of them.  Only the
drawn documents are sorted.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import PLAIN, as_bytes, chunks, word_lists
from marquee.operators.numbering import numbered
from marquee.sources.storage import materialised

BUCKETS = 10_000
PERCENT = 10  # of the documents that are long enough
MIN_WORDS = 20
SEED = 2024
PIVOTS = 32  # tried in each pass of the selection, on average

ADDED = ("n_words", "n_features", "weight", "score", "rank")

_SCORES = "struct<n_words: bigint, n_features: bigint, weight: bigint, score: bigint>"
_KEY = "struct<down: bigint, no_id: boolean, id: bigint, row: bigint>"


def feature_buckets(text: bytes, buckets: int = BUCKETS, longest: int = 1) -> Iterator[list[np.ndarray]]:
    """Buckets of all runs of 1 to ``longest`` words, by length, for one piece of the text after the other."""
    held: list[bytes] = []
    for words in word_lists(text.translate(PLAIN)):
        line = held + words
        found = []
        for n in range(1, longest + 1):
            first = max(0, len(held) - n + 1)
            runs = map(b" ".join, zip(*(line[first + i :] for i in range(n)))) if n > 1 else words
            found.append(np.fromiter(map(crc32, runs), np.int64) % buckets)
        yield found
        held = line[max(0, len(line) - longest + 1) :]


def _count(buckets: int, longest: int):
    """Features in each bucket over all texts of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for piece in chunks(batches, "text"):
            for text in as_bytes(piece.column("text")):
                for found in feature_buckets(text, buckets, longest):
                    counts += np.bincount(np.concatenate(found), minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": counts[filled]})

    return run


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> list[int]:
    """Features of all whole texts by bucket; the driver gets one row for each bucket."""
    counted = texts.select("text").mapInArrow(_count(buckets, longest), "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = [0] * buckets
    for bucket, n in counted.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target uses each bucket, each with one added."""
    every, wanted = sum(corpus) + len(corpus), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1.0) * every / ((s + 1.0) * wanted))) for s, t in zip(corpus, target)], np.int64)


def draw_noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the id alone."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def _scorer(gains: np.ndarray, longest: int, seed: int):
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ids in columns:
            rows = []
            for piece in chunks([pa.RecordBatch.from_arrays([texts, ids], names=["text", "id"])], "text"):
                for text, doc_id in zip(as_bytes(piece.column("text")), piece.column("id").to_pylist()):
                    n_words = n_features = weight = 0
                    for found in feature_buckets(text, len(gains), longest):
                        n_words += len(found[0])
                        n_features += sum(map(len, found))
                        weight += sum(int(gains[x].sum()) for x in found)
                    rows.append((n_words, n_features, weight, weight + draw_noise(seed, doc_id)))
            columns_out = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns_out], ["n_words", "n_features", "weight", "score"])

    run.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, _SCORES).asNondeterministic()


def _at_most(pivot: tuple) -> Column:
    return F.col("key") <= F.struct(*map(F.lit, pivot)).cast(_KEY)


def kth_key(rows: DataFrame, n: int, k: int) -> tuple:
    """The ``k``-th smallest of the ``n`` different keys of ``rows``, counted from 1.

    A pivot's own key is the only one equal to it, so the number of keys up to it tells exactly
    how many lie below and above.  Once no more keys are left than pivots, all are tried.
    """
    turn = 0
    while True:
        turn += 1
        picked = F.pmod(F.xxhash64("key.row", F.lit(turn)), F.lit(n)) < PIVOTS
        pivots = sorted(tuple(r["key"]) for r in rows.filter(picked).select("key").collect())
        if not pivots:
            continue
        counts = list(rows.agg(*(F.count_if(_at_most(p)).alias(f"upto_{i}") for i, p in enumerate(pivots))).first())
        i = bisect_left(counts, k)
        if i < len(counts):
            if counts[i] == k:
                return pivots[i]
            rows, n = rows.filter(_at_most(pivots[i])), counts[i]
        if i:
            rows, n, k = rows.filter(~_at_most(pivots[i - 1])), n - counts[i - 1], k - counts[i - 1]


def resample(
    docs: DataFrame,
    target: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    *,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    longest: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) with its score, and its rank if it is drawn.

    Returns the columns named in ``keep`` and n_words, n_features, weight, score and rank, which
    replace columns of these names.  ``percent`` of the documents with at least ``min_words`` words
    are drawn, rounded down, and ranked from 1 by score; ties go to the smaller id.

    Null and empty texts have no features and weight 0.  With an empty target, rare words weigh
    most.  Repeated rows count each time and share a score; where the cut falls between them, any
    of them are drawn.  Rows without an id share one noise and come last among ties.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    doc_id = F.col("doc_id").cast("long")
    kept = [c for c in keep if c not in ADDED]
    parts = docs.select(F.struct(*kept).alias("document"), doc_id.alias("id"), _scorer(gains, longest, seed)("text", doc_id).alias("found"))
    key = F.struct(
        (-F.col("found.score")).alias("down"),
        F.col("id").isNull().alias("no_id"),
        F.coalesce("id", F.lit(0)).alias("id"),
        F.monotonically_increasing_id().alias("row"),
    )
    scored = materialised(parts.select("document", "found", key.alias("key")))
    able = scored.filter(F.col("found.n_words") >= min_words)
    n = able.count()
    k = percent * n // 100
    none = F.lit(None).cast("long")
    if k:
        drawn = (F.col("found.n_words") >= min_words) & _at_most(kth_key(able, n, k))
        scored = scored.filter(~drawn).withColumn("rank", none).unionByName(numbered(scored.filter(drawn), "rank", "key"))
    else:
        scored = scored.withColumn("rank", none)
    return scored.select("document.*", "found.*", "rank")
