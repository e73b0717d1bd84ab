"""Erasing users leaves every stored table as if they had never rated, also after a stop."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators import cleaning, tags
from marquee.plans import erasure, queries
from marquee.plans.layered_job import LayeredPaths, store_gold
from marquee.sources.tables import RAW_RATINGS, read_raw_movies, read_raw_ratings, read_raw_tags, write_partitioned, write_table

USERS = (1, 2, 3, 3, 10**15)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    """Raw tables in which one year has ratings of a forgotten user only, and some rows have no user."""
    folder = os.path.join(data_root, "sf0.001")
    alone = spark.createDataFrame([(2, 5, 4.0, -(10**9)), (None, 5, 4.0, 5), (1, 5, 4.0, None)], RAW_RATINGS)
    return read_raw_ratings(spark, folder).unionByName(alone), read_raw_movies(spark, folder), read_raw_tags(spark, folder)


def stored(spark, ratings, movies, raw_tags, root):
    paths = LayeredPaths(root)
    write_partitioned(cleaning.clean_ratings(ratings), paths.silver_ratings)
    write_table(cleaning.clean_movies(movies), paths.silver_movies)
    write_table(tags.clean_tags(raw_tags), paths.silver_tags)
    write_table(cleaning.rejected_ratings(ratings), paths.rejected_ratings)
    store_gold(spark, paths)
    return root


def contents(spark, root):
    names = ("silver/ratings", "silver/tags", "quarantine/ratings", "gold/top_movies", "gold/genre_stats", "gold/top_by_genre")
    text = {n: spark.read.parquet(f"{root}/{n}").select(F.to_json(F.struct("*"))).collect() for n in names}
    return {n: Counter(r[0] for r in rows) for n, rows in text.items()}


def files(root):
    return {os.path.join(d, n) for d, _, names in os.walk(f"{root}/silver/ratings") for n in names if n.endswith(".parquet")}


@pytest.fixture(scope="module")
def wanted(spark, tables, scratch):
    ratings, movies, raw_tags = tables
    others = ~F.coalesce(F.col("user_id").isin(1, 2, 3), F.lit(False))
    return contents(spark, stored(spark, ratings.where(others), movies, raw_tags.where(others), f"{scratch}/{uuid.uuid4().hex}"))


def test_tables_forget_users(spark, tables, wanted, scratch):
    root = stored(spark, *tables, f"{scratch}/{uuid.uuid4().hex}")
    before, old = {n: sum(c.values()) for n, c in contents(spark, root).items()}, files(root)
    counts = {r.table_name: (r.n_before, r.n_after) for r in erasure.erase_users(spark, root, USERS).collect()}
    assert contents(spark, root) == wanted
    assert counts["silver_ratings"] == (before["silver/ratings"], sum(wanted["silver/ratings"].values()))
    assert counts["top_movies"] == (before["gold/top_movies"], sum(wanted["gold/top_movies"].values()))
    held = [r for r in spark.read.parquet(f"{root}/erasure/*/rows").collect()]
    assert held == [] and not any(spark.read.parquet(f).where("user_id IN (1, 2, 3)").count() for f in files(root))
    kept = files(root)
    erasure.erase_users(spark, root, [1])
    assert files(root) == kept != old


def test_untouched_years_keep_their_files(spark, scratch):
    root = f"{scratch}/{uuid.uuid4().hex}"
    year = 366 * 86_400
    raw = spark.createDataFrame([(1, 1, 4.0, 5), (2, 1, 4.0, 6), (2, 1, 4.0, year)], RAW_RATINGS)
    write_partitioned(cleaning.clean_ratings(raw), f"{root}/silver/ratings")
    old = {f for f in files(root) if "1971" in f}
    erasure.erase_rows(spark, f"{root}/silver/ratings", [1], f"{root}/erasure/ratings", "rating_year")
    assert old and old <= files(root) and spark.read.parquet(f"{root}/silver/ratings").count() == 2


@pytest.mark.parametrize("after", [1, 2, 4, 7])
def test_a_stopped_erasure_is_completed(spark, tables, wanted, scratch, monkeypatch, after):
    root = stored(spark, *tables, f"{scratch}/{uuid.uuid4().hex}")
    written = []

    def stopping(df, path, write=write_table):
        if len(written) == after:
            df.sparkSession._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                spark._jvm.org.apache.hadoop.fs.Path(path), True
            )  # as an overwrite does first
            raise RuntimeError("stopped for this test")
        written.append(path)
        write(df, path)

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "write_table", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_users(spark, root, USERS)
    erasure.erase_users(spark, root, USERS)
    assert contents(spark, root) == wanted


def test_the_query_reports_every_table(spark, data_root):
    rows = queries.forget_users(spark, os.path.join(data_root, "sf0.001")).collect()
    counts = {r.table_name: r.n_before - r.n_after for r in rows}
    assert len(counts) == 6 and counts["silver_ratings"] > 0


def test_years_that_keep_rows_are_replaced_together(spark, scratch, monkeypatch):
    """The user has rated alone in the last year, and no time is known of two ratings."""
    root, year = f"{scratch}/{uuid.uuid4().hex}", 366 * 86_400
    raw = [(u, 1, 4.0, at) for u in (1, 2) for at in (5, year, 2 * year, None)] + [(1, 1, 4.0, 9 * year)]
    write_partitioned(cleaning.clean_ratings(spark.createDataFrame(raw, RAW_RATINGS)), f"{root}/silver/ratings")
    written = []
    monkeypatch.setattr(erasure, "write_table", lambda df, path: written.append(path) or write_table(df, path))
    erasure.erase_rows(spark, f"{root}/silver/ratings", [1], f"{root}/erasure/ratings", "rating_year")
    assert [p for p in written if "/silver/" in p] == [f"{root}/silver/ratings/rating_year=1979"]
    assert sorted(map(repr, spark.read.parquet(f"{root}/silver/ratings").select("user_id", "rating_year").toLocalIterator())) == sorted(
        f"Row(user_id=2, rating_year={y})" for y in (1970, 1971, 1972, None)
    )
