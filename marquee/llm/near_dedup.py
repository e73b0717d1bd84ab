"""Groups of near copies, found with SetSketch registers and confirmed on whole shingle sets.

Each text becomes the set of its distinct shingles, and each set a row of registers
that hold exponentially spaced, truncated minima.  Equal registers are as frequent as the sets
are similar, so sets that agree in a whole band of registers are candidates.  Candidates that
hang together form a cluster.  Inside a cluster the likelihood of the registers, given both set
sizes, estimates each similarity; pairs that may reach the bound are confirmed on the sets.

Texts with equal sets are one class and compared once.  A large cluster is divided into blocks
that meet in tasks of bounded size, each of which returns a few links, not all pairs.  First every
block meets one and the same block, which joins most of the copies of one text.  Only texts left
apart from the largest group then meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import (
    LOWER,
    as_bytes,
    chunks,
    mixed,
    pack,
    window_hashes,
    window_starts,
    word_hashes,
)
from marquee.sources.storage import materialised

REGISTERS = 256  # a power of two
BAND = 6  # at similarity 0.8 a pair shares none of the 42 bands about three times in a million
SPACING = 1.001
MARGIN = 0.125  # five standard deviations of an estimate near 0.8
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 500_000
BROADCAST_MEETINGS = 1_000_000  # of later meetings; with more, all texts are shuffled to meet them


def shingle_sets(texts: list[bytes], length: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``length`` words of all texts, in order of text, and where each text's begin.

    ASCII letters count as lower case.  A text of fewer words is its own shingle.
    """
    words = pack([text.translate(LOWER) for text in texts])
    hashes = word_hashes(words)
    starts = window_starts(words, length)
    alone = np.flatnonzero((words.counts > 0) & (words.counts < length))
    opening = np.concatenate(([0], np.cumsum(words.counts)))
    values = np.concatenate((window_hashes(hashes, starts, length), window_hashes(hashes, opening[alone], words.counts[alone])))
    owner = np.concatenate((words.text[starts], alone)).astype(np.int64)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _places(seed: np.ndarray, turn: int) -> np.ndarray:
    """The register that each element visits at a turn; over all turns it visits each of them once."""
    place = np.full(len(seed), turn, np.uint64)
    for bits in (8, 24, 40):
        place = place * (seed >> np.uint64(bits) | np.uint64(1)) + (seed >> np.uint64(bits + 8)) & np.uint64(REGISTERS - 1)
        place ^= place >> np.uint64(4)
    return place.astype(np.int64)


def sketches(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One row of registers per set.

    Every element has an ascending series of exponential points, one for each register in an
    order of its own.  A set needs only the points below its largest register so far.
    """
    n = len(begin) - 1
    least = np.full((n, REGISTERS), np.inf)
    owner = np.repeat(np.arange(n), np.diff(begin))
    seed = mixed(values)
    point = np.zeros(len(values))
    for taken in range(REGISTERS):
        draw = mixed(seed + np.uint64((taken + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        point = point - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / (REGISTERS - taken)
        low = point < least.max(1)[owner]
        owner, seed, point = owner[low], seed[low], point[low]
        if not len(owner):
            break
        np.minimum.at(least.reshape(-1), owner * REGISTERS + _places(seed, taken), point)
    with np.errstate(divide="ignore"):
        levels = 8000 - np.log(least) / np.log(SPACING)
    return np.clip(np.floor(np.nan_to_num(levels, neginf=0)), 0, 65535).astype(np.uint16)


def similarity(a: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Most likely similarity of a set and others, from their registers and sizes together."""
    more, same = (a > others).sum(1), (a == others).sum(1)
    less = REGISTERS - more - same
    u = size / (size + sizes)
    v = 1 - u
    middle = same * (u * u + v * v) + more * v * v + less * u * u
    return (middle - np.sqrt(np.maximum(middle**2 - 4 * REGISTERS * same * (u * v) ** 2, 0))) / (2 * REGISTERS * u * v)


def _describe(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Set size, digest of the set and band hashes of every text."""
    for piece in chunks(batches, "text"):
        values, begin = shingle_sets(as_bytes(piece.column("text")), length)
        sizes = np.diff(begin)
        digests = []
        for salt in (1, 2):
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(values ^ np.uint64(salt * 0x5851F42D4C957F2D & 0xFFFFFFFFFFFFFFFF)))))
            digests.append(pa.array((sums[begin[1:]] - sums[begin[:-1]]).view(np.int64)))
        bands = REGISTERS // BAND
        parts = sketches(values, begin)[:, : bands * BAND].reshape(len(sizes), bands, BAND).astype(np.uint64)
        keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sizes), 1))
        for i in range(BAND):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
        offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(sizes), *digests, pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64)))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _linked(bound: float, length: int):
    """Links between the sets of each cluster in one task: enough of them to connect all.

    Sets of one ``known`` group are connected already.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.select(["cluster", "known", "doc_id", "text"]).sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        cluster, ids = table.column("cluster").to_numpy(), table.column("doc_id").to_numpy()
        values, begin = shingle_sets(as_bytes(table.column("text").combine_chunks()), length)
        registers, sizes = sketches(values, begin), np.diff(begin)
        _, local = np.unique(values, return_inverse=True)
        marked = np.zeros(local.max(initial=-1) + 1, bool)
        group, ends = table.column("known").to_numpy().copy(), np.searchsorted(cluster, cluster, "right")
        left, right = [], []
        for a in range(len(ids)):
            rest = np.arange(a + 1, ends[a])
            rest = rest[group[rest] != group[a]]
            if len(rest):
                rest = rest[similarity(registers[a], registers[rest], sizes[a], sizes[rest]) >= bound - MARGIN]
            if not len(rest):
                continue
            own = local[begin[a] : begin[a + 1]]
            marked[own] = True
            lengths = sizes[rest]
            heads = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            at = np.repeat(begin[rest] - heads, lengths) + np.arange(lengths.sum())
            common = np.add.reduceat(marked[local[at]].astype(np.int64), heads)
            marked[own] = False
            for b in rest[100 * common >= round(100 * bound) * (sizes[a] + lengths - common)].tolist():
                if group[b] != group[a]:
                    left.append(ids[a])
                    right.append(ids[b])
                    group[group == group[b]] = group[a]
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return run


def _unchanged(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (a, b): node, component.

    Neighbours are linked to the smallest among them, first the larger ones and then the
    smaller ones, until nothing changes.  That takes about as many rounds as the logarithm of
    the longest chain, and never gathers the neighbours of a node.
    """
    edges = materialised(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _unchanged(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("node")).select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = materialised(smaller.select("e.a", F.col("e.m").alias("b")).filter("a <> b").distinct())
    top = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(top)


def _candidate_clusters(classes: DataFrame) -> DataFrame:
    """Clusters of classes that share bands, each band through its smallest class."""
    bands = classes.select("doc_id", F.explode("bands").alias("band"))
    hubs = bands.groupBy(F.col("band").alias("of")).agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("top")).filter("hub < top")
    return connected_components(bands.join(hubs, F.col("band") == F.col("of")).select(F.col("hub").alias("a"), F.col("doc_id").alias("b")))


def _blocks(chosen: Column) -> Column:
    """Blocks that the chosen members of a cluster fill."""
    return F.greatest(F.ceil(F.sum(F.when(chosen, F.col("n"))) / BLOCK_SHINGLES), F.ceil(F.count_if(chosen) / BLOCK_DOCUMENTS))


def _first_meetings(placed: DataFrame) -> DataFrame:
    """Tasks in which each member of a cluster first meets others: node, cluster, known, n, blocks, tasks.

    Small clusters share tasks.  In a large one each block meets the first, so that the work
    grows no faster than the cluster.
    """
    shared = F.lit((placed.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES + 1)
    sizes = placed.groupBy("cluster").agg(_blocks(F.lit(True)).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.sequence(F.lit(1).cast("long"), F.greatest(F.col("blocks") - 1, F.lit(1)))
    tasks = (
        F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("cluster"), shared)))
        .when(block == 0, F.transform(others, lambda o: F.xxhash64("cluster", o)))
        .otherwise(F.array(F.xxhash64("cluster", block)))
    )
    return placed.join(sizes, "cluster").select("node", "cluster", F.col("node").alias("known"), "n", "blocks", tasks.alias("tasks"))


def _later_meetings(members: DataFrame, links: DataFrame) -> DataFrame:
    """Tasks in which members of large clusters that are not yet in its largest group meet all others."""
    groups = connected_components(links).select("node", "component")
    found = materialised(members.join(groups, "node", "left").select("node", "cluster", F.coalesce("component", "node").alias("known"), "n"))
    counts = found.groupBy("cluster", "known").agg(F.count(F.lit(1)).alias("members"))
    largest = counts.groupBy("cluster").agg(F.max_by("known", F.struct("members", "known")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    split = found.join(largest.filter("groups > 1"), "cluster")
    apart = F.col("known") != F.col("largest")
    sizes = split.groupBy("cluster").agg(_blocks(apart).alias("few"), _blocks(~apart).alias("many"))
    number = F.xxhash64("node")
    block = F.when(apart, F.pmod(number, F.col("few"))).otherwise(F.col("few") + F.pmod(number, F.col("many")))
    others = F.filter(
        F.sequence(F.lit(0).cast("long"), F.col("few") + F.col("many") - 1), lambda o: (o != F.col("block")) & (F.least(o, "block") < F.col("few"))
    )
    tasks = F.transform(others, lambda o: F.xxhash64("cluster", F.least(o, "block"), F.greatest(o, "block")))
    meetings = materialised(split.join(sizes, "cluster").withColumn("block", block).select("node", "cluster", "known", tasks.alias("tasks")))
    held = meetings.agg(F.sum(F.size("tasks") + 3)).first()[0] or 0
    return F.broadcast(meetings) if held <= BROADCAST_MEETINGS else meetings


def near_duplicates(docs: DataFrame, bound: float = 0.8, length: int = 2) -> DataFrame:
    """Groups of near copies in ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest id reachable over links) and kept
    (it is the row's own id).  Two texts are linked if their sets of ``length``-word shingles have a
    similarity of at least ``bound``.  Null and blank texts have no shingles and are linked
    with nothing.  Rows that share an id are one document for linking; rows without an id
    count only for their own text and are kept if no row with an id has the same set.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = materialised(
        narrow.mapInArrow(lambda batches: _describe(batches, length), "doc_id long, n_shingles long, set_a long, set_b long, bands array<bigint>")
    )
    key = ["n_shingles", "set_a", "set_b"]
    filled = rows.filter("n_shingles > 0")
    classes = filled.groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    members = filled.join(classes, key)
    representatives = materialised(members.filter("doc_id = class_id").select("doc_id", "n_shingles", "bands"))
    clusters = _candidate_clusters(representatives)

    sizes = representatives.groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
    placed = materialised(clusters.join(sizes, F.col("node") == F.col("doc_id")).select("node", F.col("component").alias("cluster"), "n"))

    def links_among(members: DataFrame) -> DataFrame:
        texts = narrow.join(members, F.col("doc_id") == F.col("node"))
        dealt = texts.select(F.explode("tasks").alias("task"), "cluster", "known", "doc_id", "text")
        return materialised(dealt.groupBy("task").applyInArrow(_linked(bound, length), "a long, b long"))

    members = _first_meetings(placed)
    links = links_among(members)
    large = materialised(members.filter("blocks > 1").select("node", "cluster", "n"))
    if not large.isEmpty():
        links = links.union(links_among(_later_meetings(large, links)))
    components = connected_components(links)

    named = classes.join(components, F.col("class_id") == F.col("node"), "left").select(*key, F.coalesce("component", "class_id").alias("component_id"))
    linked = rows.drop("bands").join(named, key, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return linked.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
