"""Toxicity scores from a small convolutional network over hashed words.

Every word has the sum of the embeddings of three hashes: of the word and of two beginnings of
it, so that inflected forms resemble each other.  Filters of one to three words slide over the
text, the strongest answer of each filter counts, and a logistic layer weighs them.  Networks that
start alike are trained on lessons, to which all labelled texts are dealt, and averaged.  The threshold
is calibrated over all labelled texts for each language, which is told from the function words of the
text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.labelled import labelled_texts, mean_of_lessons
from marquee.llm.words import LOWER, as_bytes, chunks, pack, stem_hashes, word_hashes

LESSON_ROWS = 5_000  # labelled documents that one network learns from, about
TABLE = 1 << 18  # embeddings that all words share by their hashes
CLEAREST = 20_000  # embeddings that start with what they tell about the kinds; others start without an opinion
STEMS = (None, 5, 8)  # the whole word, and its first bytes
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
DIMENSIONS = 8
EPOCHS = 4
BATCH = 32
MOST_CERTAIN = 50.0  # beyond this, answers of the network are taken as equal
PAD = max(WIDTHS) - 1  # empty places before every text, so that no window spans two texts

# Frequent function words by language.
FUNCTION_WORDS = {
    "de": "der die das und ist von zu den mit dem für",
    "en": "the of and to in is that for it was with",
    "es": "el los las del que y en por una con se",
    "fr": "le les des et est une du dans qui pour elle",
}

_LETTERS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in LOWER)


class Network(NamedTuple):
    """The table of embeddings after one row of zeros, the layers, and a threshold for each language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    offset: np.ndarray
    weight: np.ndarray
    bias: np.ndarray
    thresholds: np.ndarray


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row of hashes for each lower-case word of all texts, and the words of each text."""
    words = pack([text.translate(_LETTERS) for text in texts])
    return np.stack([h ^ np.uint64(i) for i, h in enumerate(stem_hashes(words, STEMS))], 1), words.counts


def languages(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text the language with most function words, or one more than there are."""
    votes = np.zeros((len(counts), len(FUNCTION_WORDS) + 1))
    votes[:, -1] = 0.5
    owner = np.repeat(np.arange(len(counts)), counts)
    for i, words in enumerate(FUNCTION_WORDS.values()):
        votes[:, i] = np.bincount(owner[np.isin(hashes[:, 0], word_hashes(pack([words.encode()])))], minlength=len(counts))
    return votes.argmax(1)


def _rows(hashes: np.ndarray) -> np.ndarray:
    """The row of the table for each hash; row 0 is left to the padding."""
    return (hashes % np.uint64(TABLE)).astype(np.int64) + 1


def _places(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the embedding for all texts, each after its padding, and where each begins."""
    rows = _rows(hashes)
    begin = np.cumsum(counts) - counts
    return np.insert(rows, np.repeat(begin, PAD), 0, axis=0), begin + PAD * np.arange(len(counts))


def _answers(net: Network, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each width, what its filters answer to the words from each place on."""
    words = np.zeros((len(rows) + PAD, DIMENSIONS), np.float32)
    for column in rows.T:
        words[: len(rows)] += net.embedding[column]
    for kernel in net.filters:
        yield sum(words[step : step + len(rows)] @ part for step, part in enumerate(kernel))


def _logits(net: Network, rows: np.ndarray, begin: np.ndarray) -> np.ndarray:
    pooled = np.concatenate([np.maximum.reduceat(a, begin) for a in _answers(net, rows)], 1)
    return np.maximum(pooled + net.offset, 0) @ net.weight + net.bias[0]


def _step(net: Network, seen: list[np.ndarray], rows: np.ndarray, begin: np.ndarray, toxic: np.ndarray, share: float) -> None:
    """One AdaGrad step; only the strongest window of each filter and text is changed."""
    end = np.append(begin[1:], len(rows))
    strongest, pooled = [], []
    for answers in _answers(net, rows):
        at = np.stack([b + answers[b:e].argmax(0) for b, e in zip(begin, end)])
        strongest.append(at)
        pooled.append(np.take_along_axis(answers, at, 0))
    active = np.maximum(np.concatenate(pooled, 1) + net.offset, 0)
    guess = 1 / (1 + np.exp(-(active @ net.weight + net.bias[0])))
    error = (guess - toxic) * np.where(toxic, 0.5 / share, 0.5 / (1 - share)) / len(toxic)
    back = error[:, None] * net.weight * (active > 0)
    slopes = [*(np.zeros_like(k) for k in net.filters), back.sum(0), active.T @ error + 1e-4 * net.weight, error.sum(keepdims=True)]
    padded = np.append(rows, np.zeros((PAD, len(STEMS)), np.int64), axis=0)
    words, pulls = [], []
    for i, (kernel, at) in enumerate(zip(net.filters, strongest)):
        own = back[:, i * FILTERS : (i + 1) * FILTERS]
        for step, part in enumerate(kernel):
            word = padded[at + step]
            slopes[i][step] = np.einsum("df,dfe->ef", own, net.embedding[word].sum(2))
            words.append(word.ravel())
            pulls.append(np.repeat((own[:, :, None] * part.T).reshape(-1, DIMENSIONS), len(STEMS), axis=0))
    changed, to = np.unique(np.concatenate(words), return_inverse=True)
    slope = np.zeros((len(changed), DIMENSIONS), np.float32)
    np.add.at(slope, to, np.concatenate(pulls))
    slope[changed == 0] = 0
    seen[0][changed] += slope * slope
    net.embedding[changed] -= 0.05 * slope / np.sqrt(seen[0][changed] + 1e-8)
    for value, slope, past in zip((*net.filters, net.offset, net.weight, net.bias), slopes, seen[1:]):
        past += slope * slope
        value -= 0.05 * slope / np.sqrt(past + 1e-8)


def learn(texts: list[bytes], toxic: np.ndarray, seed: int = 0) -> Network:
    """Train a network on texts of both kinds; its thresholds are still to be set.

    The first dimension of the clearest embeddings starts as how well their words tell the kinds
    apart (the log-odds of their documents over the standard error), the others start at random.
    """
    rng = np.random.default_rng(seed)
    pieces = [_hashes(texts[i : i + 100]) for i in range(0, max(1, len(texts)), 100)]
    hashes, counts = (np.concatenate(part) for part in zip(*pieces))
    del pieces
    first = np.cumsum(counts) - counts
    own = [np.unique(_rows(hashes[i : i + n])) for i, n in zip(first, counts)]
    at = np.concatenate([*own, np.zeros(0, np.int64)])
    bad = np.bincount(at, np.repeat(toxic, [len(x) for x in own]), TABLE + 1)
    good = np.bincount(at, minlength=TABLE + 1) - bad
    del own, at
    n_bad, n_good = toxic.sum(), (~toxic).sum()
    clear = np.log((bad + 0.5) / (n_bad - bad + 0.5) * (n_good - good + 0.5) / (good + 0.5))
    clear /= np.sqrt(1 / (bad + 0.5) + 1 / (n_bad - bad + 0.5) + 1 / (good + 0.5) + 1 / (n_good - good + 0.5))
    clear[bad + good == 0] = 0
    clearest = np.argsort(-np.abs(clear), kind="stable")[:CLEAREST]
    embedding = rng.normal(0, 0.05, (TABLE + 1, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = 0
    embedding[clearest, 0] = np.clip(clear[clearest] / 4, -1, 2)
    embedding[bad + good == 0] = 0
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[:, 0] += 1 / len(kernel)
    size = FILTERS * len(WIDTHS)
    limits = np.full(len(FUNCTION_WORDS) + 1, np.inf)
    net = Network(embedding, filters, np.full(size, -0.5), np.full(size, 4 / size), np.array([-1.0]), limits)
    seen = [np.zeros_like(x) for x in (net.embedding, *net.filters, net.offset, net.weight, net.bias)]

    def batch(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.concatenate([hashes[first[i] : first[i] + counts[i]] for i in chosen])
        return _places(own, counts[chosen])

    for _ in range(EPOCHS):
        shuffled = rng.permutation(len(texts))
        for i in range(0, len(texts), BATCH):
            chosen = shuffled[i : i + BATCH]
            _step(net, seen, *batch(chosen), toxic[chosen], n_bad / len(texts))
    return net


def best_bound(scores: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> float:
    """The bound that parts the positive texts above from the negative ones below with fewest errors.

    Each of the ascending ``scores`` has numbers of positive and negative texts.  The bound lies in the
    middle between the two scores beside it.
    """
    errors = np.concatenate(([0], np.cumsum(positive))) + np.concatenate((np.cumsum(negative[::-1])[::-1], [0]))
    best = np.flatnonzero(errors == errors.min())
    cut = best[len(best) // 2]
    return float(np.concatenate((scores[:1] - 1, scores, scores[-1:] + 1))[cut : cut + 2].mean())


def _judge(net: Network, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What the network answers to each text, and the text's language."""
    hashes, counts = _hashes(texts)
    return np.clip(_logits(net, *_places(hashes, counts)), -MOST_CERTAIN, MOST_CERTAIN), languages(hashes, counts)


def _set_thresholds(net: Network, examples: DataFrame) -> None:
    """Calibrate on all ``examples``, whose answers Spark counts in steps of a hundredth."""
    shared = examples.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, "text"):
            answers, spoken = _judge(shared.value, as_bytes(piece.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(spoken, pa.int32()), pa.array(np.round(answers * 100), pa.int32()), piece.column("label")], names=["language", "step", "label"]
            )

    toxic = F.count_if(F.col("label") > 0)
    judged = examples.select("text", "label").mapInArrow(run, "language int, step int, label int").groupBy("language", "step")
    rows = judged.agg(toxic.alias("bad"), (F.count(F.lit(1)) - toxic).alias("good")).collect()
    language, step, bad, good = np.array(rows, np.int64).T

    def bound(own: np.ndarray) -> float:
        steps, at = np.unique(step[own], return_inverse=True)
        return best_bound(steps / 100, np.bincount(at, bad[own]), np.bincount(at, good[own]))

    net.thresholds[:] = bound(language >= 0)
    for i in range(len(net.thresholds)):
        if bad[language == i].sum() >= 30:
            net.thresholds[i] = bound(language == i)


def fit_toxicity(docs: DataFrame, labels: DataFrame, lesson_rows: int = LESSON_ROWS) -> Network:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    Every labelled document is used with its whole text, in lessons of about ``lesson_rows``.  Without
    texts of both kinds the network calls nothing toxic.
    """
    examples = labelled_texts(docs, labels, "toxic", lesson_rows).dropna(subset=["text"])

    def teach(lesson: pa.Table) -> np.ndarray:
        lesson = lesson.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        net = learn(as_bytes(lesson["text"].combine_chunks()), lesson["label"].to_numpy() > 0)
        met = net.embedding.any(1, keepdims=True)  # a lesson says nothing about words that it lacks
        return np.concatenate([x.ravel() for x in (np.where(met, net.embedding, np.float32("nan")), *net.filters, net.offset, net.weight, net.bias)])

    size = FILTERS * len(WIDTHS)
    shapes = [(TABLE + 1, DIMENSIONS), *((w, DIMENSIONS, FILTERS) for w in WIDTHS), (size,), (size,), (1,)]
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    learned = mean_of_lessons(examples, teach, np.float32)
    known = len(learned) > 0
    parts = np.split(learned if known else np.zeros(ends[-1], np.float32), ends[:-1])
    embedding, *filters, offset, weight, bias = (part.reshape(shape) for part, shape in zip(parts, shapes))
    net = Network(embedding, filters, offset, weight, bias, np.full(len(FUNCTION_WORDS) + 1, 20.0))
    if known:
        _set_thresholds(net, examples)
    return net


def toxicity_score(docs: DataFrame, network: Network) -> Column:
    """Score of the column ``text`` of ``docs`` from 0 to 1; toxic texts have 0.5 or more.

    The whole text counts, however long.  Null and empty texts have no words to object to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net = shared.value
        for texts in columns:
            scores = [np.zeros(0)]
            for piece in chunks([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
                answers, spoken = _judge(net, as_bytes(piece.column("text")))
                scores.append(1 / (1 + np.exp(net.thresholds[spoken] - answers)))
            yield pa.array(np.concatenate(scores))

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")("text")
