"""Find test questions and answers inside documents with one Aho-Corasick automaton.

Both sides are normalised alike: ASCII letters in lower case, and words of letters, digits and
all characters beyond ASCII.  The automaton reads numbers of words and holds every item once, cut
into blocks of about half a window, so that each window contains a whole block.  One pass over a
document finds the blocks, and each grows both ways as far as document and item agree.  Matches are
mapped back to words and to characters of the original text.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import PLAIN, as_bytes, character_spans

WINDOW = 13
PART_BYTES = 16 << 20  # of item texts per automaton; a larger benchmark is scanned for in parts

_HITS = "struct<n_words: bigint, hits: array<struct<item_id: string, first: int, upto: int, begin_char: int, end_char: int>>>"
_BUILT: dict[str, Finder] = {}


class Finder(NamedTuple):
    """Numbers of the items' words, the items as such numbers, their ids, and the automaton over their blocks."""

    numbers: dict[bytes, int]
    items: list[array]
    ids: list[str]
    blocks: ahocorasick.Automaton
    window: int


def normalised(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text."""
    return text.translate(PLAIN).split()


def build_finder(items: list[tuple[str, bytes]], window: int) -> Finder:
    """Automaton over the blocks of the items; an item shorter than a window is one block."""
    numbers: dict[bytes, int] = {}
    held, places = [], {}
    length = (window + 1) // 2
    for item, (_, text) in enumerate(items):
        own = array("I", [numbers.setdefault(w, len(numbers) + 1) for w in normalised(text)])
        held.append(own)
        if len(own) >= window:
            for at in range(0, len(own) - length + 1, window - length + 1):
                places.setdefault(tuple(own[at : at + length]), []).append((item, at))
        elif own:
            places.setdefault(tuple(own), []).append((item, 0))
    blocks = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for block, found in places.items():
        blocks.add_word(block, (len(block), found))
    if places:
        blocks.make_automaton()
    return Finder(numbers, held, [item_id for item_id, _ in items], blocks, window)


def _grown(words: tuple[int, ...], first: int, own: array, at: int, n: int) -> tuple[int, int]:
    """The stretch of ``words`` around ``first`` that agrees with the item around ``at``."""
    before = 0
    while before < min(first, at) and words[first - before - 1] == own[at - before - 1]:
        before += 1
    after = n
    while first + after < len(words) and at + after < len(own) and words[first + after] == own[at + after]:
        after += 1
    return first - before, first + after


def find_items(text: bytes, finder: Finder) -> dict:
    """Words of a text, and its stretches that windows of an item cover, per item."""
    words = normalised(text)
    stretches: dict[str, list[list[int]]] = {}
    if words and len(finder.blocks):
        numbers = tuple(finder.numbers.get(w, 0) for w in words)
        reached: dict[tuple[int, int], int] = {}
        found = set()
        for last, (n, places) in finder.blocks.iter(numbers):
            for item, at in places:
                own, line = finder.items[item], (item, last - at - n)
                if reached.get(line, -1) > last:
                    continue  # within the stretch of an earlier block
                first, upto = _grown(numbers, last - n + 1, own, at, n)
                reached[line] = upto
                if upto - first >= min(finder.window, len(own)):
                    found.add((first, upto, finder.ids[item]))
        for first, upto, item_id in sorted(found):
            runs = stretches.setdefault(item_id, [])
            if runs and first <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], upto)
            else:
                runs.append([first, upto])
    hits = [(item_id, first, upto) for item_id, runs in stretches.items() for first, upto in runs]
    if hits:
        begin, end, _ = character_spans(text, PLAIN)
        hits = [(i, first, upto, int(begin[first]), int(end[upto - 1])) for i, first, upto in hits]
    return {"n_words": len(words), "hits": [dict(zip(("item_id", "first", "upto", "begin_char", "end_char"), h)) for h in hits]}


def _finder(shared: Broadcast, key: str, window: int):
    """Arrow function over texts; a worker builds each finder once."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _BUILT:
            _BUILT.clear()
            _BUILT[key] = build_finder(shared.value, window)
        hit = pa.struct([("item_id", pa.string()), *((c, pa.int32()) for c in ("first", "upto", "begin_char", "end_char"))])
        kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(hit))])
        for texts in columns:
            yield pa.array([find_items(t, _BUILT[key]) for t in as_bytes(texts)], kind)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, _HITS).asNondeterministic()


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the benchmark items (item_id, text) that occur in their texts.

    Adds n_words, hits (item_id, first and upto as word numbers, begin_char and end_char in the
    original text), n_hit (words inside any hit) and contaminated: at least a twentieth of the
    words are hit.  Columns of these names are replaced.  Null and empty texts and items have no
    words and match nothing, and items without an id are left out; with an empty benchmark no
    document is hit.  Items that share an id count as one.  The items are sent
    to the workers in parts of bounded size, each scanned for with an automaton of its own.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // PART_BYTES) or 1
    out = docs.drop("n_words", "hits", "n_hit", "contaminated")
    found = []
    for part in range(parts):
        mine = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r[0], r[1].encode()) for r in mine])
        found.append(f"_found_{part}")
        out = out.withColumn(found[-1], _finder(shared, uuid.uuid4().hex, window)("text"))
    out = out.withColumn("n_words", F.col(f"{found[0]}.n_words")).withColumn("hits", F.concat(*(F.col(f"{c}.hits") for c in found)))
    stretches = F.array_sort(F.transform("hits", lambda h: F.struct(h["first"].cast("long").alias("first"), h["upto"].cast("long").alias("upto"))))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    covered = F.aggregate(
        stretches,
        none,
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["upto"] - F.greatest(s["first"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], s["upto"]).alias("upto"),
        ),
        lambda done: done["n"],
    )
    return (
        out.drop(*found)
        .withColumn("n_hit", covered)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )
