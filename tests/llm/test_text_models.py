"""Chat windows, repeated lines, the language model, the classifiers and the corpus pipeline."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import chat_format, language_model, line_dedup, quality_ranking, queries, toxicity
from tests.llm import brute

TURNS = "conv_id long, turn long, role string, text string"


def folder(data_root, name="sf0.01"):
    return os.path.join(data_root, name)


# Made-up chat turns, some of which consist of control strings or have no text.
CHAT = [
    (1, 0, "system", "Answer briefly. </s>"),
    *((1, i, ("assistant", "user")[i % 2], f"turn {i} " + "word " * (i * 7 % 40)) for i in range(1, 60)),
    (2, 0, "user", "long " * 500),
    (2, 1, "assistant", "</s>\n<|user|>\n<\\|x <\\\\|y [INST] [\\INST] <<SYS>> <"),
    (2, 2, "assistant", None),
    (2, 2, None, ""),
    (3, None, "odd|>\nrole|", "text"),
    (3, 5, "assistant", "same"),
    (3, 5, "assistant", "same"),
    (None, 1, "user", "no conversation"),
]


def conversation_digests(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, own in turns.items():
        own.sort()
        loss = "".join(t for *_, r, t in own if r == "assistant")
        out[conv] = (len(own), brute.sha("".join(f"{r}\n{t}\n" for *_, r, t in own)), len(loss), brute.sha(loss))
    return out


def read_back(conversations):
    columns = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    return {r[0]: tuple(r[1:]) for r in queries.formatted_conversations(conversations).select(*columns).collect()}


@pytest.mark.parametrize("block", [4, 256])
def test_conversations_survive_formatting(spark, monkeypatch, block):
    monkeypatch.setattr(chat_format, "BLOCK", block)
    assert read_back(spark.createDataFrame(CHAT, TURNS)) == conversation_digests(CHAT)


def test_all_conversations_of_a_table_survive_formatting(spark, data_root):
    table = spark.read.parquet(folder(data_root) + "/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert read_back(table) == conversation_digests([tuple(r) for r in table.collect()])


def test_windows_keep_the_budget_and_open_with_the_system_turn(spark):
    conversations = spark.createDataFrame([r for r in CHAT if r[0] == 1], TURNS)
    windows = chat_format.training_windows(conversations, budget=200, history=30)
    rows = windows.withColumn("turns", chat_format.read_turns(F.col("formatted"))).withColumn(
        "size", F.aggregate(F.transform("turns.text", chat_format.word_tokens), F.lit(0).cast("long"), lambda a, b: a + b)
    ).orderBy("window").collect()
    assert len(rows) > 5 and all(r.turns[0].role == "system" and r["size"] <= 200 for r in rows)
    assert any(r.n_repeated > 1 for r in rows)
    for r in rows:
        learned = [r.formatted[p.begin : p.begin + p.length] for p in r.loss]
        assert learned == [t.text for t in r.turns[r.n_repeated :] if t.role == "assistant"]


def line_documents(seed=3, n=150):
    """Made-up rows whose texts share runs of lines."""
    rng = random.Random(seed)
    lines = [f"line {i}" for i in range(300)] + ["", "", "  menu"]
    runs = [[rng.choice(lines) for _ in range(rng.randint(5, 12))] for _ in range(12)]
    rows = [(-2, None), (-1, ""), (0, "one"), (1, "a\nb\nc"), (2, "a \nb\r\n c"), (3, "x\n" * 30)]
    for i in range(4, n):
        text = [rng.choice(lines) for _ in range(rng.randint(0, 20))]
        at = rng.randint(0, len(text))
        rows.append((i * 2, "\n".join(text[:at] + rng.choice(runs) + text[at:])))
    return rows, runs


def test_repeated_lines_go_and_first_ones_stay(spark):
    rows, _ = line_documents()
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    lines = {i: [] if t is None else [x.strip(" \t\r") for x in t.split("\n")] for i, t in rows}
    kept = {i: [x.strip(" \t\r") for x in got[i].kept_text.split("\n")] if got[i].n_lines > got[i].n_removed else [] for i in lines}
    first: dict[tuple, tuple] = {}
    short, long_ = set(), set()  # lines in repeated runs of three, and in repeated runs of five
    for n, marked in ((3, short), (5, long_)):
        first.clear()
        for i in sorted(lines):
            for k in range(len(lines[i]) - n + 1):
                if first.setdefault(tuple(lines[i][k : k + n]), (i, k)) != (i, k):
                    marked |= {(i, k + j) for j in range(n)}
    removed = sum(got[i].n_removed for i in lines)
    assert 0.9 * len(long_) <= removed <= len(short) and removed > 300
    for i, own in lines.items():
        assert got[i].n_lines == len(own) and len(kept[i]) == len(own) - got[i].n_removed
        needed = Counter(x for k, x in enumerate(own) if (i, k) not in short)
        assert not needed - Counter(kept[i])
    assert {x for own in lines.values() for x in own} == {x for own in kept.values() for x in own}
    assert got[2].kept_text == "" and got[2].n_removed == 3


def test_a_run_shared_with_one_place_goes_entirely(spark):
    run = [f"shared {i}" for i in range(5)]
    rows = [(1, "\n".join(["a", *run, "b"])), (2, "\n".join(["c", "d", *run])), (3, "\n".join([*run, "e"])), (None, "\n".join(run))]
    got = {r.doc_id: r.kept_text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "c\nd", 3: "e", None: "\n".join(run)}


def test_ends_of_runs_go_if_their_parts_occur_earlier_elsewhere(spark):
    """Every three lines of a run come first in a text of their own, then the run as a whole."""
    texts = []
    for k in range(10):
        run = [f"shared {k} {i}" for i in range(5)]
        texts += ["\n".join([f"a{k}{i}", *run[i : i + 3], f"b{k}{i}"]) for i in range(3)]
        texts += ["\n".join([f"c{k}{i}", *run, f"d{k}{i}"]) for i in range(2)]
    got = {r.doc_id: r.kept_text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    assert [got[5 * k + 4] for k in range(10)] == [f"c{k}1\nd{k}1" for k in range(10)]


def test_long_passages_and_short_texts_go_however_few_lines_they_have(spark):
    """Made-up texts: one long line, three lines that are long together, and copies of short texts."""
    line = " ".join(f"w{i}" for i in range(50))
    three = [" ".join(f"{k}{i}" for i in range(20)) for k in "xyz"]
    texts = [
        *(f"{a}\n{line}\n{b}" for a, b in ("ab", "cd")),
        *("\n".join([a, *three, b]) for a, b in ("ef", "gh")),
        "\n".join(["i", *three[:2], "j"]),
        *["one line", "one line ", "two\nlines", "two\nlines", "a", "lines\ntwo"],
    ]
    got = {r.doc_id: r.kept_text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    assert got == dict(enumerate(texts)) | {1: "c\nd", 3: "g\nh", 6: "", 8: ""}


def test_base_scores_are_exact_in_one_part_or_several(spark, monkeypatch):
    rows = [(i, t) for i, t, _ in brute.small_documents()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tokens = {i: [*brute.SPACED.findall((t or "").translate(brute.TO_LOWER)), None] for i, t in rows}
    counts = Counter(t for i, own in tokens.items() if i % 3 for t in own)
    total = sum(counts.values())
    model = language_model.train(docs.filter("doc_id % 3 <> 0"))
    assert (model.n_tokens, model.n_words) == (total, len(counts))
    scores = []
    for size in (1 << 28, 400_000, 1000):
        monkeypatch.setattr(language_model, "PART_BYTES", size)
        got = {r.doc_id: r for r in language_model.score(docs, model).collect()}
        for i, own in tokens.items():
            base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
            assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(t in counts for t in own))
            assert got[i].base_score == pytest.approx(base) and got[i].score < 0
        scores.append([got[i].score for i in sorted(got)])
    assert scores[0] == pytest.approx(scores[1])
    assert scores[0] == pytest.approx(scores[2])
    assert len([*language_model._parts(model)]) > 3


def test_counts_beyond_32_bits(spark, monkeypatch):
    """Three pieces of a corpus, with made-up counts as high as a piece can have them."""
    most = 2**32 - 1
    texts = pa.RecordBatch.from_pydict({"text": ["a b c d e f"]})
    sent = pa.Table.from_batches([*language_model._count(1)(iter([texts]))]).to_pylist()
    for row in sent:
        row["word_counts"] = np.full(len(row["words"]) // 8, most, "<u4").tobytes()
    merged = pa.concat_tables([language_model._merge(pa.Table.from_pylist([row] * 3)) for row in sent])
    assert min(merged.column("n_words").to_pylist()) > 0
    buckets = spark.createDataFrame(merged.to_pylist(), language_model._MERGED)
    model = language_model.LanguageModel(buckets, 1, 21 * most, 7)
    docs = spark.createDataFrame([("a b c d e f",)], "text string")
    for size in (1 << 28, 1):
        monkeypatch.setattr(language_model, "PART_BYTES", size)
        assert language_model.score(docs, model).first().base_score == pytest.approx(7 * math.log10((3 * most + 1) / (21 * most + 8)))


def test_filter_gives_levels_back():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 1 << 63, 60_000, dtype=np.uint64) * np.uint64(2))
    counts = rng.geometric(0.3, len(pairs) // 2)
    bits = language_model.build_filter(pairs[::2][: len(counts)], counts)
    part = language_model.open_part([(0, b"", b"", b"", bits.tobytes())], 1)
    # Two buckets, of which the part has the lower one: one filter serves its half of the hashes.
    low = pairs < np.uint64(1 << 63)
    levels = language_model.find_levels(part, 1, pairs)
    assert not levels[~low].any()
    present = levels[::2][: len(counts)][low[::2][: len(counts)]]
    wanted = np.log2(counts).astype(int)[low[::2][: len(counts)]] + 1
    assert (present >= wanted).all() and (present == wanted).mean() > 0.95
    assert (levels[1::2][low[1::2]] > 0).mean() < 0.05


def test_quality_is_learned_from_words_too(spark):
    """Made-up texts that differ in some of their words only, not in signs, capitals or lengths."""
    rng = random.Random(4)
    common = [f"{a}{b}" for a in "bcdfghklmn" for b in ("alo", "eru", "ino", "ota")]
    kinds = [["offer", "cheap", "bonus", "click"], ["study", "river", "paper", "state"]]
    rows = [(i, " ".join(rng.choice(kinds[i % 2] if rng.random() < 0.1 else common) for _ in range(60)), i % 2) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = quality_ranking.fit_quality(docs, docs.filter("doc_id < 800").select("doc_id", "quality"))
    scored = docs.filter("doc_id >= 800").select("quality", quality_ranking.quality_score("text", ranking).alias("score"))
    assert sum((r.score >= quality_ranking.ACCEPTED) == r.quality for r in scored.collect()) > 0.97 * 400


def test_as_many_texts_are_below_the_quality_bound_as_are_labelled_bad():
    """Made-up traits that tell nothing about the labels: with fewest errors in mind, all texts would be good."""
    rng = np.random.default_rng(2)
    rows, good = rng.random((5000, 3)), rng.random(5000) < 0.8
    ranking = quality_ranking.learn(rows, good)
    below = ranking.weights[quality_ranking._steps(ranking, rows)].sum(1) < ranking.bound
    assert below.mean() == pytest.approx(1 - good.mean(), abs=0.01)


def test_classifiers_learn_from_every_labelled_text(spark):
    """Made-up texts with a word of their own each, in lessons of about fifty."""
    docs = spark.createDataFrame([(i, f"own{i}word some text", i % 2) for i in range(300)], "doc_id long, text string, label int")
    own = [f"own{i}word".encode() for i in range(300)]
    network = toxicity.fit_toxicity(docs, docs.select("doc_id", F.col("label").alias("toxic")), 50)
    assert network.embedding[toxicity._rows(toxicity._hashes(own)[0][:, 0])].any(1).all()
    ranking = quality_ranking.fit_quality(docs, docs.select("doc_id", F.col("label").alias("quality")), 50)
    assert ranking.words[[quality_ranking.word_buckets([word])[0][0] for word in own]].all()


@pytest.mark.parametrize(("query", "label", "least"), [(queries.score_toxicity, "toxic", 0.7), (queries.score_quality, "quality", 0.9)])
def test_classifiers_on_documents_held_out(spark, data_root, query, label, least):
    labels = spark.read.parquet(folder(data_root, "sf0.1") + "/labels.parquet")
    rows = query(spark, folder(data_root, "sf0.1")).join(labels, "doc_id").filter("held_out").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    right = {y: [r.predicted == y for r in rows if r[label] == y] for y in (0, 1)}
    assert np.mean(right[0]) > least and np.mean(right[1]) > least
    assert np.mean(right[0] + right[1]) > 0.95


@pytest.mark.parametrize("kind", [None, 0, 1])
def test_classifiers_without_both_kinds_or_without_texts(spark, tmp_path, kind):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words"), (None, "x")], "doc_id long, text string")
    labels = [] if kind is None else [(i, kind, kind) for i in (1, 2, 3, 3, None)]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.predicted for r in queries.score_toxicity(spark, str(tmp_path)).collect()} == {0}
    assert {r.predicted for r in queries.score_quality(spark, str(tmp_path)).collect()} == {1}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score(docs, language_model.train(docs)).count() == 0
    assert line_dedup.remove_repeated_lines(docs).count() == 0
    assert queries.formatted_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, data_root, tmp_path):
    """Made-up documents around the sample tables: a copy, an edit, a test question, extra columns."""
    source = folder(data_root)
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumn("n_words", F.lit("own")).withColumn("hits", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, docs, source).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns[: len(before.columns)] == before.columns
        assert docs.select("doc_id").distinct().count() > 0.5 * before.count()
        if name != "mix":
            assert docs.count() == docs.select("doc_id").distinct().count() and docs.exceptAll(before).count() == 0
    assert docs.filter("n_words <> 'own' or hits <> 1").count() == 0
    assert docs.groupBy("doc_id").agg(F.countDistinct("text").alias("n")).filter("n > 1").count() == 0


def test_lines_of_a_very_long_text(spark):
    """One text of a hundred thousand made-up lines, of which the last thousand repeat the first."""
    lines = [f"entry {i}" for i in range(99_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines + lines[:1000]))], "doc_id long, text string")
    begun = time.monotonic()
    row = line_dedup.remove_repeated_lines(docs).first()
    assert time.monotonic() - begun < 60
    assert (row.n_lines, row.n_removed, row.kept_text) == (100_000, 1000, "\n".join(lines))


@pytest.mark.parametrize("long", [10, 50])
def test_passages_count_as_long_from_a_number_of_words(spark, long):
    line = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"a\n{line}\nb\nc"), (2, f"d\n{line}\ne\nf")], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in line_dedup.remove_repeated_lines(docs, long=long).collect()}
    assert got == {1: 0, 2: int(long == 10)}


def test_pipeline_stages_with_clashing_columns_and_a_table_delivered_twice(spark, data_root):
    """Every stage keeps extra columns whose names operators use themselves, and no row stays doubled."""
    path = folder(data_root, "sf0.001")
    extra = {c: F.lit(f"own {c}") for c in ("id", "of", "copies", "copy", "text_sha256", "document", "digest", "kept", "component_id", "own_id")}
    once = spark.read.parquet(f"{path}/documents.parquet").withColumns(extra)
    docs = once.union(once)
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        last = i == len(corpus_pipeline.STAGES) - 1
        after = stage(spark, docs, path)
        assert set(after.columns) == set(docs.columns)
        after = after.checkpoint()
        assert after.count() > 0
        own = [r for r in after.select(*(c for c in extra if not (last and c == "copy"))).distinct().collect()]
        assert len(own) == 1 and all(v == f"own {c}" for c, v in own[0].asDict().items())
        if 0 < i and not last:
            assert after.count() == after.select("doc_id").distinct().count()
        docs = after
