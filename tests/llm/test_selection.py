"""Resampling, licence scans and the filter audit against plain statements of their results."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from marquee.llm import filter_audit, license_scan, queries, target_resampling
from tests.llm import brute

COLUMNS = "doc_id long, text string, source string"
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def rows():
    return [*brute.small_documents(), (None, "no id here", None), (None, "no id here", None), (None, None, None)]


def texts(spark, folder, name, key):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]


def plain_words(text):
    return PLAIN_WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


# Resampling ------------------------------------------------------------------


def features(text, longest):
    words = plain_words(text)
    return [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def resampled(docs, target, longest=1, min_words=20, percent=10):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text, longest))
    for _, text in target:
        t.update(features(text, longest))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000))))
    out = {}
    for doc_id, text in docs:
        found = features(text, longest)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-out[i][2], i) for i, text in docs if len(plain_words(text)) >= min_words)
    for rank, (_, doc_id) in enumerate(able[: percent * len(able) // 100], 1):
        out[doc_id][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def scores(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in df.collect()}


def test_resampling_over_a_table(spark, folder):
    want = resampled(texts(spark, folder, "documents", "doc_id"), texts(spark, folder, "benchmark", "item_id"))
    got = queries.draw_like_benchmark(spark, folder)
    assert scores(got) == want and sum(v[3] is not None for v in want.values()) > 50


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_by_runs_of_words(spark, monkeypatch, longest):
    monkeypatch.setattr(target_resampling, "PIVOTS", 3)
    rng = random.Random(longest)
    made = [(i, " ".join(rng.choices(["a", "B", "c-d", "é", "7"], k=rng.randrange(9)))) for i in range(300)]
    target = [(0, "a b a b c"), (1, None)]
    docs, wanted = (spark.createDataFrame(x, "doc_id long, text string") for x in (made, target))
    got = target_resampling.resample(docs, wanted, longest=longest, min_words=2, percent=50)
    assert scores(got) == resampled(made, target, longest, 2, 50)


def test_runs_of_words_do_not_depend_on_the_pieces_of_a_text(monkeypatch):
    text = b"one two three four five six seven"
    whole = [x.tolist() for x in next(target_resampling.feature_buckets(text, longest=3))]
    lists = target_resampling.word_lists
    monkeypatch.setattr(target_resampling, "word_lists", lambda t: lists(t, 1))
    pieces = [sum((p[n].tolist() for p in target_resampling.feature_buckets(text, longest=3)), []) for n in range(3)]
    assert pieces == whole


def test_resampling_of_repeated_rows_draws_the_exact_number(spark):
    docs = spark.createDataFrame([(1, "a b", 5)] * 40 + [(None, "a b", 6)] * 9 + [(2, None, 7)], "doc_id long, text string, rank int")
    got = target_resampling.resample(docs, docs.limit(0), keep=("text", "rank"), min_words=1).collect()
    assert len(got) == 50 and sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4]
    assert {len(r) for r in got} == {6}


def test_resampling_without_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_resampling.resample(none, none).collect() == []


# Licences --------------------------------------------------------------------

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def common_notices(text):
    words = plain_words(text)
    places = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_licenses_over_a_table(spark, folder):
    got = {r.doc_id: r for r in queries.scan_licenses(spark, folder).collect()}
    want = {i: common_notices(text) for i, text in texts(spark, folder, "documents", "doc_id")}
    assert {i: tuple(r[1:6]) for i, r in got.items()} == want and sum(n > 0 for _, n, *_ in want.values()) > 5
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got.values())


def test_notices_keep_their_places_in_the_original(spark):
    # Made-up notices.
    text = "Ünder the\tMIT -- License.\n// SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0+) */\nCC BY CC BY-NC"
    docs = spark.createDataFrame([(1, text, 3), (2, None, 4), (3, " \n", 5)], "doc_id long, text string, notices int")
    found = {r.doc_id: r for r in license_scan.find_licenses(docs).collect()}
    parts = [(n.label, text[n.begin_char : n.end_char]) for n in found[1].notices]
    assert parts == [
        ("mit", "MIT -- License"),
        ("apache", "SPDX-License-Identifier"),
        ("gpl", "SPDX-License-Identifier"),
        ("cc-by", "CC BY"),
        ("cc-by", "CC BY"),
        ("cc-by-nc", "CC BY-NC"),
    ]
    assert found[1].restriction == 0.9
    assert [(found[i].n_words, found[i].notices, found[i].restriction) for i in (2, 3)] == [(0, [], 0.0)] * 2


@pytest.mark.parametrize(
    ("expression", "names", "level"),
    [
        ("MIT", ["mit"], 0.3),
        ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", ["mit", "gpl", "cc-by-nc"], 0.3),
        ("(MIT or GPL-3.0-only) and CC-BY-NC-4.0 and then some", ["mit", "gpl", "cc-by-nc", "other"], 1.0),
        ("GPL-2.0-only WITH Classpath-exception-2.0", ["gpl"], 0.6),
        ("AGPL-3.0 AND (GPL-2.0 WITH x OR MIT", ["agpl", "gpl", "mit"], 0.8),
        ("LicenseRef-Own OR", ["other"], 1.0),
        ("MIT */", ["mit"], 0.3),
        ("MIT ) OR GPL-2.0", ["mit"], 0.3),
        ("Apache-2.0 AND (", ["apache"], 0.3),
        ("MIT AND (( OR", ["mit"], 0.3),
    ],
)
def test_licence_expressions(expression, names, level):
    found = license_scan.evaluate(expression)
    assert found[0] == names and found[1] == pytest.approx(level)


@pytest.mark.parametrize("expression", ["", "OR MIT", ")", "()", "(", "*/"])
def test_lines_without_a_licence_expression(expression):
    assert license_scan.evaluate(expression) is None


def test_random_expressions_agree_with_their_own_structure():
    rng = random.Random(3)

    def made(depth):
        """An expression, its restriction, and how tightly it binds."""
        if not depth or rng.random() < 0.3:
            name = rng.choice(["MIT", "GPL-3.0", "CC0-1.0", "MPL-2.0"])
            return name, license_scan.RESTRICTION[license_scan.family(name)], 3
        rank, word, joined = rng.choice([(1, "OR", min), (2, "AND", max)])
        sides = [made(depth - 1) for _ in range(2)]
        texts = [f"({t})" if r < rank or rng.random() < 0.2 else t for t, _, r in sides]
        return f" {word} ".join(texts), joined(level for _, level, _ in sides), rank

    for _ in range(300):
        text, level, _ = made(4)
        assert license_scan.evaluate(text)[1] == level, text


# Filter audit ----------------------------------------------------------------


def failed(docs):
    """Filters that each (doc_id, text) fails, by position."""
    least = {}
    for doc_id, text in docs:
        if doc_id is not None:
            least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append(
            {
                name
                for name, fails in {
                    "A": len(words) < 100,
                    "B": 100 * len(set(words)) < 80 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                    "D": re.search(r"[#$%&*|]", text) is not None,
                    "E": text in least and (doc_id is None or least[text] < doc_id),
                }.items()
                if fails
            }
        )
    return out


def audited(docs, labels):
    """docs: (doc_id, text, part)."""
    groups = defaultdict(list)
    for (doc_id, _, part), fails in zip(docs, failed([d[:2] for d in docs])):
        groups[part or ""].append((fails, *labels.get(doc_id, (None, None))))
    out = {}
    for part, members in groups.items():
        removed = Counter()
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                before = set(order[: step - 1])
                now = [m for m in members if name in m[0] and not m[0] & before]
                removed[name] += len(now)
                out[part, "".join(order), step] = [
                    sum(not m[0] & {*before, name} for m in members),
                    len(now),
                    sum(name in m[0] and bool(m[0] & before) for m in members),
                    sum(m[0] == {name} for m in members),
                    sum(m[1] == 1 for m in now),
                    sum(m[2] == 1 for m in now),
                ]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(removed[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def audit_rows(df):
    return {tuple(r[:3]): tuple(r[3:]) for r in df.collect()}


def test_audit_over_a_table(spark, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r[0]: (r[1], r[2]) for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()}
    assert audit_rows(queries.audit_filters(spark, folder)) == audited(docs, labels)


def test_failed_filters_with_long_shared_beginnings(spark, rows, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", 500)
    opening = "The same opening, and quite a long one at that. " * 5
    made = [(i, text) for i, text, _ in rows] + [(1000 + i, opening + "x" * (i % 7)) for i in range(60)]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(4).withColumn("lang", F.lit("en")).withColumn("digest", F.lit(0))
    got = Counter((r.doc_id, r.failed) for r in filter_audit.failed_filters(docs).collect())
    assert got == Counter((i, sum(1 << "ABCDE".index(x) for x in f)) for (i, _), f in zip(made, failed(made)))


def test_audit_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).collect() == []


def test_radix_trie_keeps_the_least_entry_of_each_text():
    rng = random.Random(5)
    trie, want = filter_audit.RadixTrie(), {}
    for i in rng.sample(range(3000), 2000):
        text = bytes(rng.choices(b"ab", k=rng.randrange(9)))
        trie.insert(text, (i,))
        want[text] = min(want.get(text, (i,)), (i,))
    assert dict(trie.items()) == want and trie.size <= sum(map(len, want))
