"""Prepare a training corpus: good documents, once each, free of test questions, mixed by source.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last adds the number of the copy.  ``run`` stores every stage as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, exact_dedup, mixing, near_dedup, quality_ranking
from marquee.llm.queries import quality_labels
from marquee.sources.storage import materialised, new_run_folder


SHINGLE = 5  # words; shorter ones also link texts that merely share their phrases


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  Empty ones are judged as texts without words."""
    ranking = quality_ranking.fit_quality(docs, quality_labels(spark, sf_dir))
    return docs.filter(quality_ranking.quality_score("text", ranking) >= quality_ranking.ACCEPTED)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id; of rows that repeat both, one."""
    texts = exact_dedup.exact_duplicates(docs).groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    crowded = materialised(texts.filter("not kept or n > 1"))
    rows = docs.select(F.struct("*").alias("document"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    once = rows.join(crowded, same, "left_anti")
    repeated = crowded.filter("kept")
    if not repeated.isEmpty():
        copies = rows.join(repeated, same, "left_semi").withColumn("own_id", F.col("document.doc_id"))
        once = once.unionByName(copies.dropDuplicates(["own_id", "digest"]).drop("own_id"))
    return once.select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; rows without an id stay.

    Texts under one id go only if all of them do.
    """
    groups = near_dedup.near_duplicates(docs, length=SHINGLE).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    rows = docs.select(F.struct("*").alias("document"))
    return rows.join(groups.filter("not kept"), F.col("document.doc_id") == F.col("doc_id"), "left_anti").select("document.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark items cover less than a twentieth."""
    packed = docs.select("text", F.struct("*").alias("document"))
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_benchmark(packed, benchmark).filter("not contaminated").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mix(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("benchmark", keep_uncontaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
