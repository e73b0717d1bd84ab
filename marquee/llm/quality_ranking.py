"""Quality scores of documents, learned from preference pairs.

In a Bradley-Terry model every document has a score, and the probability that it is preferred
to another is the logistic function of the difference of their scores.  The score is a sum over
traits of the text, so pairs of a good and a bad document teach it through the logistic loss on
the differences of their traits.  The bound between good and bad is a quantile of the scores: as large
a share of the labelled documents lies below it as is labelled bad.

One of the traits is a score of the words themselves, without signs and capitals, which is learned
from pairs in the same way.  Each half of the documents is judged by what the other half taught, so
that words seen by chance in one document do not count for more than they are worth.

All labelled documents are dealt to lessons, and what the lessons teach is averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.labelled import labelled_texts, mean_of_lessons
from marquee.llm.words import PLAIN, as_bytes, chunks, pack, word_hashes

LESSON_ROWS = 20_000  # labelled documents in a lesson, about
PAIRS = 40_000  # of each lesson
QUANTILES = (0.01, 0.03, 0.06, 0.12, 0.25, 0.5, 0.7, 0.8, 0.85, 0.9, 0.93, 0.95, 0.97, 0.99)  # where each trait is cut into steps
WORD_BUCKETS = 1 << 13  # that all words are hashed to
WORD_STEPS = 60  # of the gradient, in learning from words
ACCEPTED = 0.3  # the score at the bound between good and bad

_KINDS = 8
_KIND = np.array(
    [
        0 if chr(c).isspace() else 1 if 65 <= c <= 90 else 2 if 97 <= c <= 122 else 3 if 48 <= c <= 57
        else 4 if chr(c) in ".,;:'\"-()?" else 5 if chr(c) in "!|" else 6 if c < 128 else 7
        for c in range(256)
    ],
    np.uint8,
)


class Ranking(NamedTuple):
    """Steps of each trait, the weight of each step, the score at the bound, and the weights of words."""

    steps: np.ndarray
    weights: np.ndarray
    bound: float
    words: np.ndarray = np.zeros(WORD_BUCKETS)


def traits(text: bytes) -> list[float]:
    """What the score looks at, as shares that do not depend on the length of the text."""
    words = text.split()
    n = max(1, len(words))
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=_KINDS)
    letters = max(1, int(kinds[1] + kinds[2] + kinds[7]))
    return [
        kinds[1] / letters,
        *(kinds[3:7] / n),
        text.count(b"|") / n,
        text.count(b"\n") / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
        letters / n,
        float(np.log1p(len(words))),
    ]


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of the words of all texts, in order of text, and where each text's begin."""
    words = pack([text.translate(PLAIN) for text in texts])
    found = np.unique(words.text.astype(np.int64) * WORD_BUCKETS + (word_hashes(words) % np.uint64(WORD_BUCKETS)).astype(np.int64))
    return (found % WORD_BUCKETS).astype(np.uint16), np.searchsorted(found, np.arange(len(texts) + 1) * WORD_BUCKETS)


def word_scores(buckets: np.ndarray, begin: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's buckets, over the root of their number; 0 without words."""
    sums = np.concatenate(([0.0], np.cumsum(weights[buckets])))
    return (sums[begin[1:]] - sums[begin[:-1]]) / np.sqrt(np.maximum(np.diff(begin), 1))


def learn_words(buckets: np.ndarray, begin: np.ndarray, good: np.ndarray, bad: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights of buckets that rank ``good`` texts above ``bad`` ones (indices), from random pairs."""
    weights, seen = np.zeros(WORD_BUCKETS), np.full(WORD_BUCKETS, 1e-12)
    if not len(good) or not len(bad):
        return weights
    rng = np.random.default_rng(seed)
    counts = np.diff(begin)
    for _ in range(WORD_STEPS):
        better, worse = rng.choice(good, PAIRS), rng.choice(bad, PAIRS)
        scores = word_scores(buckets, begin, weights)
        wrong = 1 / (1 + np.exp(scores[better] - scores[worse]))
        pull = np.bincount(better, wrong, len(counts)) - np.bincount(worse, wrong, len(counts))
        slope = np.bincount(buckets, np.repeat(pull / np.sqrt(np.maximum(counts, 1)), counts), WORD_BUCKETS) / PAIRS - 1e-5 * weights
        seen += slope**2
        weights += 0.3 * slope / np.sqrt(seen)
    return weights


def _judge_words(buckets: np.ndarray, begin: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of words, and the score of each text by the half of the texts that it is not in."""
    half = np.random.default_rng(1).permutation(len(good)) % 2 == 0
    scores, weights = np.zeros(len(good)), np.zeros(WORD_BUCKETS)
    for own in (half, ~half):
        taught = learn_words(buckets, begin, np.flatnonzero(good & ~own), np.flatnonzero(~good & ~own))
        scores[own] = word_scores(buckets, begin, taught)[own]
        weights += taught / 2
    return weights, scores


def _steps(ranking: Ranking, rows: np.ndarray) -> np.ndarray:
    """The step on which each trait of each row stands, numbered through all traits."""
    on = [np.searchsorted(steps, column, "right") for steps, column in zip(ranking.steps, rows.T)]
    return np.stack(on, 1) + np.arange(rows.shape[1]) * (len(QUANTILES) + 1)


def _one_hot(steps: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(steps), width))
    out[np.arange(len(steps))[:, None], steps] = 1
    return out


def quality_bound(scores: np.ndarray, good: np.ndarray) -> float:
    """The quantile of the scores below which as large a share lies as is not ``good``."""
    return float(np.quantile(scores, 1 - good.mean(), method="midpoint"))


def learn(rows: np.ndarray, good: np.ndarray, seed: int = 0) -> Ranking:
    """Weights that rank good documents above bad ones, by Newton steps on random pairs.

    Without documents of both kinds there are no pairs, and every text is as good as another.
    """
    width = rows.shape[1] * (len(QUANTILES) + 1)
    if good.all() or not good.any():
        return Ranking(np.zeros((rows.shape[1], len(QUANTILES))), np.zeros(width), -1.0)
    ranking = Ranking(np.quantile(rows, QUANTILES, axis=0).T, np.zeros(width), 0.0)
    steps = _one_hot(_steps(ranking, rows), width)
    rng = np.random.default_rng(seed)
    differences = steps[rng.choice(np.flatnonzero(good), PAIRS)] - steps[rng.choice(np.flatnonzero(~good), PAIRS)]
    weights = np.zeros(width)
    for _ in range(12):
        wrong = 1 / (1 + np.exp(differences @ weights))
        slope = differences.T @ wrong / PAIRS - 1e-3 * weights
        bend = (differences * (wrong * (1 - wrong))[:, None]).T @ differences / PAIRS + 1e-3 * np.eye(width)
        weights += np.linalg.solve(bend, slope)
    return Ranking(ranking.steps, weights, quality_bound(steps @ weights, good))


def fit_quality(docs: DataFrame, labels: DataFrame, lesson_rows: int = LESSON_ROWS) -> Ranking:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    Every labelled document is used, in lessons of about ``lesson_rows``, to which only the traits of the
    texts and the buckets of their words are sent.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, "text"):
            texts = as_bytes(piece.column("text"))
            buckets, begin = word_buckets(texts)
            words = pa.array([buckets[a:b].tobytes() for a, b in zip(begin, begin[1:])], pa.binary())
            found = pa.array([traits(text) for text in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("label"), piece.column("lesson"), found, words],
                names=["doc_id", "label", "lesson", "traits", "words"],
            )

    def teach(lesson: pa.Table) -> np.ndarray:
        lesson = lesson.sort_by([(c, "ascending") for c in ("doc_id", "label", "words")])
        good, words = lesson["label"].to_numpy() > 0, lesson["words"].to_pylist()
        begin = np.concatenate(([0], np.cumsum([len(w) // 2 for w in words]))).astype(np.int64)
        weights, scores = _judge_words(np.frombuffer(b"".join(words), np.uint16), begin, good)
        found = lesson["traits"].combine_chunks().flatten().to_numpy().reshape(len(good), -1)
        ranking = learn(np.column_stack((found, scores)), good)
        return np.concatenate((ranking.steps.ravel(), ranking.weights, [ranking.bound], weights))

    examples = labelled_texts(docs, labels, "quality", lesson_rows)
    described = examples.mapInArrow(describe, "doc_id long, label int, lesson long, traits array<double>, words binary")
    learned = mean_of_lessons(described, teach, np.float64)
    n_traits = len(traits(b"")) + 1
    if not len(learned):
        return learn(np.zeros((0, n_traits)), np.zeros(0, bool))
    steps, weights, bound, words = np.split(learned, np.cumsum([n_traits * len(QUANTILES), n_traits * (len(QUANTILES) + 1), 1]))
    return Ranking(steps.reshape(n_traits, -1), weights, float(bound[0]), words)


def quality_score(text: Column | str, ranking: Ranking) -> Column:
    """Score of a text from 0 to 1; good ones have ``ACCEPTED`` or more.

    Null and empty texts get the score of a text without words.
    """

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            above = [np.zeros(0)]
            for piece in chunks([pa.RecordBatch.from_arrays([column], names=["text"])], "text"):
                texts = as_bytes(piece.column("text"))
                rows = np.column_stack(([traits(t) for t in texts], word_scores(*word_buckets(texts), ranking.words)))
                above.append(ranking.weights[_steps(ranking, rows)].sum(1) - ranking.bound)
            yield pa.array(1 / (1 + np.exp(-np.concatenate(above)) * (1 - ACCEPTED) / ACCEPTED))

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")(text)
