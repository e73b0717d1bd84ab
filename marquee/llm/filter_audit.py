"""How text filters overlap: what each removes in every order in which they can be applied.

Four filters look at a text by itself.  The fifth finds repeats of texts with a smaller id.  For
it, whole texts go into compressed radix tries that keep the smallest id at the end of each text.
A task first puts its own texts into a trie, so that copies leave it once.  The rest are dealt by
text prefix: a prefix that holds too much text is lengthened until its parts are small enough.

Each document thus gets a set of failed filters.  The audit needs only how often every set
occurs, a few rows for each part of the corpus.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import permutations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import as_bytes, word_lists
from marquee.sources.storage import materialised

FILTERS = "ABCDE"  # short, repetitive, shouting, signs, repeated elsewhere

RANGE_BYTES = 32 << 20  # of text that may share a prefix before it is lengthened, or a task's share if that is less
HELD_BYTES = 32 << 20  # of text in the trie of a task that collects its own copies
PREFIX = 8  # bytes at first; each step takes four times as many

_UPPER = bytes(range(65, 91))
_INNER = bytes(range(0x80, 0xC0))  # bytes within a UTF-8 character
_OUT_BYTES = 8 << 20  # of texts in a batch


class Limits(NamedTuple):
    """What a text needs to pass the filters that look at it alone."""

    min_words: int = 100
    distinct_percent: int = 80
    capital_percent: int = 10
    signs: str = "#$%&*|"


def failed_alone(text: bytes, limits: Limits = Limits()) -> int:
    """The first four filters that a text fails, as bits."""
    n_words, distinct = 0, set()
    for words in word_lists(text):
        n_words += len(words)
        distinct.update(words)
    capitals = len(text) - len(text.translate(None, _UPPER))
    characters = len(text.translate(None, _INNER))
    failed = (
        n_words < limits.min_words,
        100 * len(distinct) < limits.distinct_percent * n_words,
        100 * capitals > limits.capital_percent * characters,
        len(text.translate(None, limits.signs.encode())) < len(text),
    )
    return sum(bit << i for i, bit in enumerate(failed))


class Node:
    """Part of a text: its bytes, what follows by first byte, and the least entry that ends here."""

    __slots__ = ("label", "next", "least")

    def __init__(self, label: bytes, following: dict[int, Node], least: tuple | None):
        self.label, self.next, self.least = label, following, least


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Texts in a compressed trie, each with the least entry put in for it; ``size`` in bytes."""

    def __init__(self):
        self.root, self.size = Node(b"", {}, None), 0

    def insert(self, text: bytes, entry: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.next.get(text[at])
            if child is None:
                node.next[text[at]] = Node(text[at:], {}, entry)
                self.size += len(text) - at
                return
            if not text.startswith(child.label, at):
                n = _shared(child.label, text[at : at + len(child.label)])
                upper = Node(child.label[:n], {child.label[n]: child}, None)
                child.label = child.label[n:]
                node.next[text[at]] = child = upper
            node, at = child, at + len(child.label)
        node.least = entry if node.least is None else min(node.least, entry)

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        """Every text with its least entry."""
        left = [(self.root, b"")]
        while left:
            node, before = left.pop()
            text = before + node.label
            if node.least is not None:
                yield text, node.least
            left.extend((child, text) for child in node.next.values())


def _first_rows(trie: RadixTrie, with_text: bool) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    size = 0
    for text, (no_id, doc_id, digest) in trie.items():
        rows.append((text if with_text else b"", None if no_id else doc_id, digest))
        size += len(rows[-1][0]) + 16
        if size > _OUT_BYTES:
            yield _batch(rows, with_text)
            rows, size = [], 0
    yield _batch(rows, with_text)


def _batch(rows: list[tuple], with_text: bool) -> pa.RecordBatch:
    columns = {"text": pa.array([r[0] for r in rows], pa.binary())} if with_text else {}
    ids = {"doc_id": pa.array([r[1] for r in rows], pa.int64()), "digest": pa.array([r[2] for r in rows], pa.int64())}
    return pa.RecordBatch.from_pydict(columns | ids)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of a task with their smallest ids; a text can recur once the trie was full."""
    yield from _tries(batches, HELD_BYTES, True)


def _first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest id of every text, from all texts with the same prefix."""
    yield from _tries(batches, math.inf, False)


def _tries(batches: Iterator[pa.RecordBatch], held: float, with_text: bool) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie()
    for batch in batches:
        ids, digests = (batch.column(c).to_pylist() for c in ("doc_id", "digest"))
        for text, doc_id, digest in zip(as_bytes(batch.column("text")), ids, digests):
            trie.insert(text, (doc_id is None, doc_id or 0, digest))
            if trie.size > held:
                yield from _first_rows(trie, with_text)
                trie = RadixTrie()
    yield from _first_rows(trie, with_text)


def _prefix(length: int) -> Column:
    return F.xxhash64(F.substring("text", 1, length))


def _full_prefixes(texts: DataFrame, tasks: int) -> tuple[int, list[DataFrame]]:
    """Bytes of all texts, and for each prefix length the prefixes with too much different text for one task."""
    total, full, length = 0, [], PREFIX
    while True:
        size = F.sum(F.octet_length("text"))
        differ = F.min("digest") != F.max("digest")
        sizes = materialised(texts.groupBy(_prefix(length).alias("prefix")).agg(size.alias("size"), differ.alias("differ")))
        total = total or sizes.agg(F.sum("size")).first()[0] or 0
        more = sizes.filter((F.col("size") > min(RANGE_BYTES, total // tasks)) & F.col("differ")).select("prefix")
        if more.isEmpty():
            return total, full
        full.append(more)
        texts = texts.join(F.broadcast(more), _prefix(length) == F.col("prefix"), "left_semi")
        length *= 4


def first_of_text(docs: DataFrame) -> DataFrame:
    """The smallest doc_id of every different text, with a digest of the text: doc_id, digest.

    Rows without an id come after all others.  The prefixes that are broadcast each hold more than a
    task's share of the text or ``RANGE_BYTES``, which bounds their number.
    """
    raw = F.coalesce("text", F.lit(""))
    texts = docs.select(raw.cast("binary").alias("text"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(raw).alias("digest"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total, full = _full_prefixes(texts, tasks)
    dealt = texts.mapInArrow(_collapse, "text binary, doc_id long, digest long").withColumn("range", _prefix(PREFIX))
    for i, prefixes in enumerate(full, 1):
        longer = F.when(F.col("prefix").isNotNull(), _prefix(PREFIX * 4**i)).otherwise(F.col("range"))
        dealt = dealt.join(F.broadcast(prefixes), F.col("range") == F.col("prefix"), "left").withColumn("range", longer).drop("prefix")
    return dealt.repartition(max(tasks, total // RANGE_BYTES), "range").select("text", "doc_id", "digest").mapInArrow(_first, "doc_id long, digest long")


def _alone(limits: Limits):
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([failed_alone(text, limits) for text in as_bytes(texts)], pa.int32())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "int")


def failed_filters(docs: DataFrame, part: str = "lang", limits: Limits = Limits()) -> DataFrame:
    """Per document the filters that it fails, as bits in the order of ``FILTERS``: doc_id, part, failed.

    Null texts count as empty, and null parts too.  Of equal texts, all but those with the smallest
    id fail the last filter; rows that repeat both id and text are therefore no repeats of each
    other.
    """
    alone = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"),
        _alone(limits)("text").alias("alone"),
    )
    first = first_of_text(docs).select(F.col("doc_id").alias("first_id"), F.col("digest").alias("first_digest"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    repeated = F.when(F.col("first_digest").isNull(), 1 << (len(FILTERS) - 1)).otherwise(0)
    return alone.join(first, same, "left").select("doc_id", "part", F.col("alone").bitwiseOR(repeated).alias("failed"))


def _steps() -> Column:
    """Every step of every order, with its filter and those before it as bits."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "bit": bit, "before": before})
            before |= bit
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, before: int>>")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", limits: Limits = Limits()) -> DataFrame:
    """What each filter removes at each place of every order, for each ``part`` of ``docs``.

    ``labels`` (doc_id, quality, toxic) says which documents are good and which are toxic; of
    repeated ids the highest label counts.  Returns part, filter_order, step and the numbers of
    documents that are kept after the step, removed by it, redundant (they fail its filter but went
    earlier), unique_fails (they fail no other filter), good_lost and toxic_lost (good and toxic
    ones removed), and shapley: what the filter removes, summed over all orders.  Without
    documents there are no rows.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("label_id"), "quality", "toxic").groupBy("label_id")
    known = known.agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("bad"))
    failed = failed_filters(docs, part, limits).join(known, F.col("doc_id") == F.col("label_id"), "left")
    counts = failed.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good"), F.count_if("bad").alias("n_bad")
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "n_good", "n_bad")).alias("sets"))
    rows = parts.select("part", "sets", F.explode(_steps()).alias("at")).select("part", "sets", "at.*")
    bit, before, zero = F.col("bit"), F.col("before"), F.lit(0).cast("long")

    def fails(s: Column) -> Column:
        return s["failed"].bitwiseAND(bit) != 0

    def went(s: Column) -> Column:
        return s["failed"].bitwiseAND(before) != 0

    def total(chosen, value) -> Column:
        return F.aggregate(F.filter("sets", chosen), zero, lambda done, s: done + value(s))

    def removed(s: Column) -> Column:
        return fails(s) & ~went(s)

    # Of a document's failed filters, each comes first in the same number of orders.
    orders = F.lit(math.factorial(len(FILTERS))).cast("long")
    return rows.select(
        "part",
        "filter_order",
        "step",
        total(lambda s: ~fails(s) & ~went(s), lambda s: s["n"]).alias("kept"),
        total(removed, lambda s: s["n"]).alias("removed"),
        total(lambda s: fails(s) & went(s), lambda s: s["n"]).alias("redundant"),
        total(lambda s: s["failed"] == bit, lambda s: s["n"]).alias("unique_fails"),
        total(removed, lambda s: s["n_good"]).alias("good_lost"),
        total(removed, lambda s: s["n_bad"]).alias("toxic_lost"),
        total(fails, lambda s: s["n"] * (orders / F.bit_count(s["failed"])).cast("long")).alias("shapley"),
    )
