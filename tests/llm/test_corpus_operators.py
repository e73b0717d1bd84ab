"""Corpus operators against plain statements of their results, on small odd rows and whole tables."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from marquee.llm import decontamination, exact_dedup, mixing, near_dedup, queries, substring_dedup, words
from tests.llm import brute

COLUMNS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def rows():
    return brute.small_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


def table(spark, data_root, name, folder="sf0.01"):
    return spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet"))


def by_id(df, *columns):
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}
    assert len(found) == df.count()
    return found


def whole(spark, data_root):
    return [tuple(r) for r in table(spark, data_root, "documents").select("doc_id", "text", "source").collect()]


def test_exact_duplicates(docs, rows):
    got = by_id(exact_dedup.exact_duplicates(docs), "keep_id", "group_size", "kept", "text_sha256")
    assert got == brute.exact_groups(rows)


def test_exact_duplicates_over_a_table(spark, data_root):
    got = by_id(queries.find_exact_duplicates(spark, os.path.join(data_root, "sf0.01")), "keep_id", "group_size", "kept", "text_sha256")
    assert got == brute.exact_groups(whole(spark, data_root))


def test_exact_duplicates_without_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()), key=str)
    assert got == [(4, 4, 3, True), (4, 4, 3, True), (None, 4, 3, False), (None, None, 1, True)]


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_perfect_hash_has_a_slot_for_each_digest(n):
    digests = np.frombuffer(np.random.default_rng(n).bytes(32 * (n + 50)), "V32")
    levels, slots = exact_dedup.build_levels(digests[:n])
    assert sorted(slots.tolist()) == list(range(n))
    assert exact_dedup.find_slots(levels, digests[:n]).tolist() == slots.tolist()
    assert exact_dedup.find_slots(levels, digests[n:]).max(initial=-1) < max(n, 1)


def test_shared_passages(docs, rows):
    cut = by_id(substring_dedup.remove_repeated_passages(docs), "n_words", "n_removed", "kept_text")
    assert {i: (n, gone, brute.sha(text)) for i, (n, gone, text) in cut.items()} == brute.shared_passages(rows)


def test_shared_passages_over_a_table(spark, data_root):
    got = by_id(queries.remove_shared_passages(spark, os.path.join(data_root, "sf0.01")), "n_words", "n_removed", "kept_sha256")
    want = brute.shared_passages(whole(spark, data_root))
    assert got == want and sum(n for _, n, _ in want.values()) > 1000


def test_windows_with_one_hash_are_told_apart_by_their_words():
    from marquee.llm.words import pack, window_starts

    words = pack([b"a b c", b"a b c", b"x y z"])
    starts = window_starts(words, 3)
    owner = np.array([5, 7, 9])
    later, first = substring_dedup._later(np.zeros(3, np.uint64), owner)
    assert substring_dedup._confirmed(words, starts, later, first, owner, 3).tolist() == [1]


def test_near_duplicates(docs, rows):
    got = by_id(near_dedup.near_duplicates(docs), "n_shingles", "component_id", "kept")
    assert got == brute.near_components(rows)


def test_near_duplicates_by_five_words(docs, rows):
    got = by_id(near_dedup.near_duplicates(docs, length=5), "n_shingles", "component_id", "kept")
    assert got == brute.near_components(rows, 5)


def test_pipeline_keeps_texts_that_are_similar_by_two_words_only(spark):
    words = [f"w{i}" for i in range(60)]
    edited = [f"x{i}" if i in (15, 30, 45) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words[1:]))], "doc_id long, text string")
    assert near_dedup.near_duplicates(docs).filter("kept").count() == 1
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()} == {1, 2}


def test_near_duplicates_over_a_table(spark, data_root):
    got = by_id(queries.find_near_duplicates(spark, os.path.join(data_root, "sf0.01")), "n_shingles", "component_id", "kept")
    assert got == brute.near_components(whole(spark, data_root))


@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_a_large_group_of_edited_copies_in_several_blocks(spark, monkeypatch, sent):
    """Made-up copies whose pairwise similarity lies on both sides of the bound."""
    monkeypatch.setattr(near_dedup, "BROADCAST_MEETINGS", sent)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 20)
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(150):
        at = set(rng.choice(150, i % 22, replace=False).tolist())
        rows.append((i, " ".join(f"x{rng.integers(10**6)}" if k in at else w for k, w in enumerate(base))))
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")), "n_shingles", "component_id", "kept")
    want = brute.near_components(rows)
    assert got == want and 1 < sum(kept for *_, kept in want.values()) < 150


def test_work_grows_with_the_copies_of_a_text(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 20)

    def sent(n):
        members = near_dedup._first_meetings(spark.range(n).selectExpr("id as node", "0L as cluster", "100L as n")).cache()
        star = spark.range(1, n).selectExpr("id as a", "0L as b")
        assert near_dedup._later_meetings(members.select("node", "cluster", "n"), star).count() == 0
        return members.selectExpr("sum(size(tasks))").first()[0]

    assert sent(4000) < 12 * sent(400)


def test_only_texts_apart_from_the_largest_group_meet_the_others(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 20)
    members = spark.range(300).selectExpr("id as node", "0L as cluster", "100L as n")
    meetings = near_dedup._later_meetings(members, spark.range(1, 270).selectExpr("id as a", "0L as b")).collect()
    tasks = {r.node: set(r.tasks) for r in meetings}
    assert all(tasks[a] & tasks[b] for a in range(270, 300) for b in range(300))
    assert sum(map(len, tasks.values())) < 300 * 6


def test_short_texts_meet_as_often_as_long_ones():
    rng = np.random.default_rng(1)
    sets = rng.integers(0, 1 << 63, (20_000, 5)).astype(np.uint64)
    begin = np.arange(len(sets) + 1)
    five, four = near_dedup.sketches(sets.reshape(-1), begin * 5), near_dedup.sketches(sets[:, :4].reshape(-1), begin * 4)
    bands = near_dedup.REGISTERS // near_dedup.BAND
    same = (five == four)[:, : bands * near_dedup.BAND].reshape(len(sets), bands, near_dedup.BAND)
    assert (~same.all(2).any(1)).sum() <= 1


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in near_dedup.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_benchmark_overlap(spark, docs, rows):
    long_text = max((t or "" for _, t, _ in rows), key=len).split()
    items = [(1, None), (2, ""), (3, "One"), (10, " ".join(long_text[50:90])), (11, "W1, " * 3), (12, " ".join(long_text[60:73])), (12, "日本")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark(docs, benchmark)
    got = {}
    for r in found.collect():
        ids = sorted({h.item_id for h in r.hits})
        got[r.doc_id] = (r.n_words, r.n_hit, len(ids), brute.sha(",".join(ids)), r.contaminated)
        for h in r.hits:
            lower = r.text.translate(brute.TO_LOWER)
            assert brute.PLAIN.findall(lower[h.begin_char : h.end_char]) == brute.PLAIN.findall(lower)[h.first : h.upto]
    assert got == brute.contamination(rows, items)


def test_benchmark_in_parts_gives_the_same(spark, docs, monkeypatch):
    items = [(i, f"w{i} w{i + 1}") for i in range(60)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one = by_id(decontamination.find_benchmark(docs, benchmark), "n_words", "n_hit", "contaminated")
    monkeypatch.setattr(decontamination, "PART_BYTES", 150)
    assert by_id(decontamination.find_benchmark(docs, benchmark), "n_words", "n_hit", "contaminated") == one


def test_benchmark_overlap_over_a_table(spark, data_root):
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    got = by_id(queries.find_contamination(spark, os.path.join(data_root, "sf0.01")), *columns)
    items = [tuple(r) for r in table(spark, data_root, "benchmark").select("item_id", "text").collect()]
    assert got == brute.contamination(whole(spark, data_root), items)


def check_mix(plan, rows):
    sizes = {(i, s): len(brute.SPACED.findall(t or "")) for i, t, s in rows}
    total = defaultdict(int)
    for (_, s), n in sizes.items():
        total[s] += n
    names = sorted((s for s in total if s is not None), key=lambda s: s.encode()) + [None] * (None in total)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left, open_ = {}, float(sum(total.values())), set(names)
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * total[s]}
        if not full:
            target |= share
            break
        target |= {s: 3.0 * total[s] for s in full}
        left, open_ = left - sum(3 * total[s] for s in full), open_ - full
    taken, largest = defaultdict(int), defaultdict(int)
    for r in plan.collect():
        assert (r["size"], r.source_size) == (sizes.pop((r.doc_id, r.source)), total[r.source])
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
        largest[r.source] = max(largest[r.source], r["size"])
    assert not sizes
    return {s: (taken[s], target[s], largest[s]) for s in names}


def test_mix_comes_near_its_targets(docs, rows):
    for taken, target, largest in check_mix(mixing.mixing_plan(docs), rows).values():
        assert abs(taken - target) <= largest / 2 + 1


def test_mix_of_a_table_in_several_rounds(spark, data_root, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 24)
    docs = table(spark, data_root, "documents")
    for taken, target, _ in check_mix(mixing.mixing_plan(docs), whole(spark, data_root)).values():
        assert taken == pytest.approx(target, rel=0.02)


def test_mix_repeats_rows_and_reruns_agree(docs):
    plan = {(r.doc_id, r.source): r.copies for r in mixing.mixing_plan(docs.repartition(2)).collect()}
    mixed = mixing.mix(docs)
    counts = defaultdict(int)
    for r in mixed.collect():
        counts[r.doc_id, r.source] += 1
    assert mixed.columns == [*docs.columns, "copy"]
    assert counts == {k: n for k, n in plan.items() if n}


def test_flight_keeps_expected_totals():
    rng = np.random.default_rng(1)
    size = rng.integers(1, 500, 300).astype(float)
    runs = []
    for _ in range(400):
        chance = [0.3] * 300
        mixing.fly(size.tolist(), chance, rng.random(300).tolist())
        assert np.isclose(size @ chance, 0.3 * size.sum()) and np.isclose(sum(chance), 90)
        assert sum(0 < p < 1 for p in chance) <= mixing.LANDING
        runs.append(chance)
    assert np.abs(np.mean(runs, 0) - 0.3).max() < 0.12


def test_empty_tables(spark):
    docs = spark.createDataFrame([], COLUMNS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert substring_dedup.remove_repeated_passages(docs).count() == 0
    assert decontamination.find_benchmark(docs, benchmark).count() == 0
    assert near_dedup.near_duplicates(docs).count() == 0
    assert mixing.mixing_plan(docs).count() == 0 and mixing.mix(docs).count() == 0


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_items_are_found_as_by_comparing_every_window(window):
    """Made-up texts of few different words, so that windows overlap in many ways."""
    rng = random.Random(window)
    for _ in range(60):
        items = [(str(i % 5), " ".join(rng.choices("abc", k=rng.randrange(40))).encode()) for i in range(7)]
        finder = decontamination.build_finder(items, window)
        words = rng.choices("abcd", k=80) if rng.random() < 0.5 else (rng.choices("ab", k=9) + items[0][1].decode().split() + ["d"] + items[1][1].decode().split())
        found = decontamination.find_items(" ".join(words).encode(), finder)
        got = {(h["item_id"], i) for h in found["hits"] for i in range(h["first"], h["upto"])}
        want = set()
        for item_id, text in items:
            own = text.decode().split()
            n = min(window, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
            want |= {(item_id, j) for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows for j in range(i, i + n)}
        assert got == want and found["n_words"] == len(words)


def test_a_large_benchmark_needs_bounded_memory():
    """Sixteen million bytes of made-up items, the most that one automaton gets, in a process of its own."""
    code = """
import random, resource
from marquee.llm import decontamination
rng = random.Random(1)
words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 10))) for _ in range(50_000)]
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
items = [(str(i), " ".join(rng.choices(words, k=100)).encode()) for i in range(decontamination.PART_BYTES // 650)]
finder = decontamination.build_finder(items, 13)
assert decontamination.find_items(items[7][1], finder)["hits"][0]["upto"] == 100
print(sum(len(t) for _, t in items) >> 20, (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) >> 10)
"""
    run = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=os.path.dirname(os.path.dirname(os.path.dirname(__file__))), check=True)
    size, used = map(int, run.stdout.split())
    assert size >= 14 and used < 1000


def test_benchmark_items_without_an_id_are_left_out(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "one two"), ("x", "three")], "item_id string, text string")
    row = decontamination.find_benchmark(docs, benchmark).first()
    assert [h.item_id for h in row.hits] == ["x"] and row.n_hit == 1


def test_buckets_grow_with_the_text(spark, rows, docs, monkeypatch):
    monkeypatch.setattr(words, "BUCKET_BYTES", 50)
    total = sum(len((text or "").encode()) for _, text, _ in rows)
    assert words.bucket_count(docs, 1) == -(-total // 50)
    cut = by_id(substring_dedup.remove_repeated_passages(docs), "n_words", "n_removed", "kept_text")
    assert {i: (n, gone, brute.sha(text)) for i, (n, gone, text) in cut.items()} == brute.shared_passages(rows)
