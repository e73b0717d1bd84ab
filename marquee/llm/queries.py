"""Ready-to-run corpus jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    filter_audit,
    language_model,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    quality_ranking,
    substring_dedup,
    target_resampling,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """One of ``parts`` folds for each document, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def plan_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix of all sources takes from each document."""
    plan = mixing.mixing_plan(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def remove_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as passages of earlier documents, digest of the rest."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it benchmark items cover, and which items."""
    found = decontamination.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("hits.item_id")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), length=2)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    network = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(docs, network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels to learn quality from, without those of the held-out fold."""
    return _table(spark, folder, "labels").filter(~F.coalesce(_fold(5) == 0, F.lit(False)))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    ranking = quality_ranking.fit_quality(docs, quality_labels(spark, folder))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_ranking.quality_score("text", ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_ranking.ACCEPTED).cast("int"))


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of the documents outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    model = language_model.train(docs.filter(~held_out))
    scored = language_model.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines removed as runs that occur earlier, digest of the rest."""
    cut = line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by their likeness to the benchmark, and the ranks of the tenth drawn."""
    drawn = target_resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


#: The notices that every scan of licences reports, whatever else is looked for.
COMMON_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places of common licence notices, the licences found, and how far they restrict reuse."""
    found = license_scan.find_licenses(_table(spark, folder, "documents"))
    common = F.filter("notices", lambda n: n["phrase"].isin(*COMMON_NOTICES))

    def labels(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{notices}.label"))), ",")

    return found.withColumn("common", common).select(
        "doc_id",
        "n_words",
        F.size("common").cast("long").alias("n_base"),
        F.array_min("common.first_word").alias("first_word"),
        F.array_max("common.first_word").alias("last_word"),
        labels("common").alias("base_labels"),
        labels("notices").alias("labels"),
        F.col("restriction").alias("score"),
    )


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, what each of five filters removes at each place of every order."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and learned texts, read back from the training windows.

    A digest covers a whole conversation, so one conversation must fit into a task here.
    """
    windows = chat_format.training_windows(conversations)
    turns = F.slice(chat_format.read_turns(F.col("formatted")), F.col("n_repeated") + 1, F.length("formatted"))
    learned = F.transform("loss", lambda part: chat_format.unescaped(F.substr("formatted", part["begin"] + 1, part["length"])))
    pieces = windows.select("conv_id", "window", turns.alias("turns"), F.array_join(learned, "").alias("loss"), F.length("formatted").alias("chars"))
    piece = F.struct(
        "window", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"), "loss"
    )
    whole = pieces.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), F.array_sort(F.collect_list(piece)).alias("pieces"), F.sum("chars").alias("formatted_chars")
    )
    loss = F.array_join("pieces.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("pieces.turns", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
