"""Mix sources to target weights by the cube method.

Each source gets a target number of words.  A document is taken as many whole times as the
source's rate allows, and once more with the rate's fraction as its probability.  Those
fractions are not drawn independently: within blocks of documents they move along directions
that leave the expected words and documents unchanged until each is 0 or 1.  The few left over
from each block meet again in later rounds, and the last dozen of a source are settled
together by the choice that comes nearest to its target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import materialised

WORD = r"[^\x20\x09-\x0D]+"
LANDING = 12  # undecided documents that a block hands on, at most
BLOCK = 10_000  # at least twice that, so that every round has fewer
_NEAR = 1e-9
_MOVED = "place long, doc_id long, size long, chance double, order long, draw double"


def fly(size: list[float], chance: list[float], draw: list[float]) -> None:
    """Settle ``chance`` in place, keeping the totals of chances and of sizes, down to a dozen.

    Three undecided documents have one direction that changes neither total.  A step along
    it, up or down at random without bias, takes at least one of them to 0 or 1.
    """
    free = [i for i, p in enumerate(chance) if _NEAR < p < 1 - _NEAR]
    held, waiting = free[:3], free[3:]
    while len(held) == 3 and len(held) + len(waiting) > LANDING:
        a, b, c = held
        way = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min((1 - chance[i]) / w if w > 0 else -chance[i] / w for i, w in zip(held, way) if w)
        down = min(chance[i] / w if w > 0 else (chance[i] - 1) / w for i, w in zip(held, way) if w)
        step = up if draw[a] * (up + down) < down else -down
        draw[a] = (draw[a] * 7919 + draw[b]) % 1.0
        for i, w in zip(held, way):
            chance[i] += step * w
        held = [i for i in held if _NEAR < chance[i] < 1 - _NEAR]
        while len(held) < 3 and waiting:
            held.append(waiting.pop())
    for i in free:
        if not _NEAR < chance[i] < 1 - _NEAR:
            chance[i] = float(round(chance[i]))


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Settle at most a dozen chances: the choice nearest in words, then in documents."""
    picks = (np.arange(1 << len(size))[:, None] >> np.arange(len(size))) & 1
    words = np.abs(picks @ size - size @ chance)
    documents = np.abs(picks.sum(1) - chance.sum())
    return picks[np.lexsort((documents, words))[0]].astype(float)


def _settle(last: bool):
    def run(table: pa.Table) -> pa.Table:
        table = table.select(["place", "doc_id", "size", "chance", "order", "draw"]).sort_by([("order", "ascending"), ("size", "ascending")])
        size = table.column("size").to_numpy().astype(float)
        chance = table.column("chance").to_pylist()
        fly(size.tolist(), chance, table.column("draw").to_pylist())
        settled = np.array(chance)
        if last:
            open_ = np.flatnonzero((settled > _NEAR) & (settled < 1 - _NEAR))
            if len(open_):
                settled[open_] = land(size[open_], settled[open_])
        return table.set_column(3, "chance", pa.array(settled))

    return run


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source (source, size): place, source_size, n_docs and target.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share all words; none
    gets more than three times its own, and what it cannot take is shared by the others.  The
    windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    weighed = sources.withColumn(
        "place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))).cast("long")
    ).withColumn("weight", (F.col("place") - 1) % 3 + 1)
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    everyone = Window.partitionBy(F.lit(1))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum(3 * F.col("source_size")).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= 3 * F.col("source_size"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(everyone)).select(
        "source",
        "place",
        "source_size",
        "n_docs",
        F.least(F.col("level") * F.col("weight"), 3.0 * F.col("source_size")).alias("target"),
    )


def mixing_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size, source_size, target and copies.  The size is the number of
    words; null has none.  Rows that share id and source are taken together, as one document
    of their joint size.  The choice depends only on ids, sizes and ``seed``, so reruns agree.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = materialised(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"))
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
    )
    targets = materialised(source_targets(sizes))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("rate", rate)
        .withColumn("whole", F.floor(F.col("rate") + _NEAR))
    )
    open_ = units.select(
        "place",
        "doc_id",
        "size",
        F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)).alias("chance"),
        F.xxhash64("doc_id", F.lit(seed)).alias("order"),
        (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)).alias("draw"),
    )
    n = targets.agg(F.max("n_docs")).first()[0] or 0
    settled = []
    while n > BLOCK:
        blocks = F.lit(-(-n // BLOCK))
        moved = materialised(
            open_.withColumn("block", F.pmod("order", blocks)).groupBy("place", "block").applyInArrow(_settle(False), _MOVED)
        )
        undecided = (F.col("chance") > _NEAR) & (F.col("chance") < 1 - _NEAR)
        settled.append(moved.filter(~undecided))
        open_ = moved.filter(undecided)
        n = LANDING * -(-n // BLOCK)
    settled.append(open_.groupBy("place").applyInArrow(_settle(True), _MOVED))
    extra = settled[0]
    for part in settled[1:]:
        extra = extra.unionByName(part)
    extra = extra.select(F.col("place").alias("at"), F.col("doc_id").alias("id"), F.col("chance").cast("long").alias("extra"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("place") == F.col("at"))
    return units.join(extra, same).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies")
    )


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the plan takes it, numbered by ``copy``.

    Only a column named ``copy`` is replaced.
    """
    plan = mixing_plan(docs, seed).filter("copies > 0")
    rows = docs.drop("copy").select(F.struct("*").alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & F.col("document.source").eqNullSafe(F.col("source"))
    return rows.join(plan, same).select("document.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
