"""Exact repeats of texts, found through a minimal perfect hash of the digests seen earlier.

The digests of an earlier delivery are spread over shards of bounded size.  A shard's minimal
perfect hash gives each of its distinct digests a slot of its own; the slot holds the whole
digest and the document that stays for it.  A later document is a repeat only if the digest in
its slot equals its own byte for byte.  Digests that the history lacks are grouped separately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import mixed
from marquee.sources.storage import materialised

SHARD_DIGESTS = 50_000
_SLOT = np.dtype([("digest", "V32"), ("winner", "<i8"), ("known", "?"), ("rows", "<i8")])
_INDEX = "shard long, levels array<binary>, slots binary"
_GROUPS = "digest binary, keep_id long, group_size long"


def _words(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests).view("<u8").reshape(-1, 4)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest falls in a level's table; levels take turns at the digest's words."""
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    return (mixed(keys[:, level % 4] ^ salt) % np.uint64(size)).astype(np.int64)


def build_levels(digests: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Minimal perfect hash of distinct digests: a table of flags per level, and their slots.

    A digest alone in its place of a level is settled there; the others go on to the next
    level.  The slot is the number of settled places before it, so slots have no gaps.
    """
    keys, left = _words(digests), np.arange(len(digests))
    levels, order = [], []
    while len(left):
        place = _places(keys[left], len(levels), 2 * len(left) + 1)
        alone = np.bincount(place, minlength=2 * len(left) + 1) == 1
        settled = alone[place]
        levels.append(alone)
        order.append(left[settled][np.argsort(place[settled])])
        left = left[~settled]
    slots = np.empty(len(digests), np.int64)
    slots[np.concatenate([*order, np.zeros(0, np.int64)])] = np.arange(len(digests))
    return levels, slots


def find_slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1; an unknown digest may get some other digest's slot."""
    keys, slots, left, before = _words(digests), np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, flags in enumerate(levels):
        place = _places(keys[left], level, len(flags))
        hit = flags[place]
        slots[left[hit]] = before + (np.cumsum(flags) - 1)[place[hit]]
        before, left = before + int(flags.sum()), left[~hit]
    return slots


def _records(table: pa.Table) -> np.ndarray:
    """Rows (digest, winner, rows) as one numpy array; winner may be null."""
    out = np.zeros(table.num_rows, _SLOT)
    out["digest"] = np.frombuffer(b"".join(table.column("digest").to_pylist()), "V32")
    out["known"] = table.column("winner").is_valid().to_numpy()
    out["winner"] = table.column("winner").fill_null(0).to_numpy()
    out["rows"] = table.column("rows").to_numpy()
    return out


def _index_shard(table: pa.Table) -> pa.Table:
    entries = _records(table)
    levels, slots = build_levels(entries["digest"])
    placed = np.empty_like(entries)
    placed[slots] = entries
    return pa.table({
        "shard": pa.array([table.column("shard")[0].as_py()], pa.int64()),
        "levels": pa.array([[np.packbits(x).tobytes() + len(x).to_bytes(8, "little") for x in levels]], pa.list_(pa.binary())),
        "slots": pa.array([placed.tobytes()], pa.binary()),
    })


def _merge_shard(index: pa.Table, fresh: pa.Table) -> pa.Table:
    """Final groups of a shard: history with the repeats added, then the digests it lacks."""
    slots, levels = np.zeros(0, _SLOT), []
    if index.num_rows:
        slots = np.frombuffer(index.column("slots")[0].as_py(), _SLOT).copy()
        for flags in index.column("levels")[0].as_py():
            size = int.from_bytes(flags[-8:], "little")
            levels.append(np.unpackbits(np.frombuffer(flags[:-8], np.uint8), count=size).astype(bool))
    new = _records(fresh)
    at = find_slots(levels, new["digest"]) if len(new) else np.zeros(0, np.int64)
    repeat = at >= 0
    repeat[repeat] = slots["digest"][at[repeat]] == new["digest"][repeat]
    old, more = slots[at[repeat]], new[repeat]
    newer = more["known"] & (~old["known"] | (more["winner"] > old["winner"]))
    old["winner"] = np.where(newer, more["winner"], old["winner"])
    old["known"] |= more["known"]
    old["rows"] += more["rows"]
    slots[at[repeat]] = old
    groups = np.concatenate((slots, new[~repeat]))
    return pa.table({
        "digest": pa.array([x.tobytes() for x in groups["digest"]], pa.binary()),
        "keep_id": pa.array(groups["winner"], pa.int64(), mask=~groups["known"]),
        "group_size": pa.array(groups["rows"], pa.int64()),
    })


def _winners(digests: DataFrame, shards: int) -> DataFrame:
    """One row per distinct digest; repeats are combined before the shuffle."""
    return (
        digests.groupBy("digest")
        .agg(F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("rows"))
        .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    )


def digest_index(history: DataFrame, shards: int) -> DataFrame:
    """Index of ``history`` (doc_id, digest): one row per shard with its perfect hash and slots."""
    return _winners(history, shards).groupBy("shard").applyInArrow(_index_shard, _INDEX)


def merged_groups(index: DataFrame, fresh: DataFrame, shards: int) -> DataFrame:
    """Groups of equal texts (digest, keep_id, group_size) of the history and ``fresh`` rows."""
    later = _winners(fresh, shards).groupBy("shard")
    return index.groupBy("shard").cogroup(later).applyInArrow(_merge_shard, _GROUPS)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the document that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Texts are equal when identical;
    null counts as empty.  Of equal texts the largest doc_id stays.  Rows that repeat both id
    and text are one document and share its decision, and so do rows without an id, which stay
    only if no row of their text has one.  The lower half of the id range is taken as the
    earlier delivery.  An empty table gives an empty result.
    """
    rows = materialised(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        )
    )
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    middle = 0 if low is None else (low + high) // 2
    shards = max(1, -(-n // SHARD_DIGESTS))
    earlier = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    groups = merged_groups(digest_index(rows.filter(earlier), shards), rows.filter(~earlier), shards)
    return rows.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
