"""Hot keys and heavily repeated rows give exact results; a requested broadcast checks its size."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from marquee.operators import cleaning, genres, movie_stats
from marquee.operators.joins import join_catalogue, salted_join
from marquee.sources.tables import RAW_MOVIES, RAW_RATINGS


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hot_movie_and_hot_copy_give_exact_totals(spark):
    n = 30_000
    # Movie 1 holds a third of the rows; one exact row is repeated 10,000 times.
    base = spark.range(n).select(
        F.col("id").alias("user_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2).alias("movie_id"),
        (F.col("id") % 10 / 2 + 0.5).cast("float").alias("rating"),
        (F.col("id") * 7).alias("ts"),
    )
    copies = spark.range(10_000).select(
        F.lit(5).cast("bigint").alias("user_id"),
        F.lit(1).cast("bigint").alias("movie_id"),
        F.lit(4.0).cast("float").alias("rating"),
        F.lit(123).cast("bigint").alias("ts"),
    )
    raw = base.unionByName(copies).repartition(8)
    clean = cleaning.clean_ratings(raw)
    stats = {r.movie_id: r.n_ratings for r in movie_stats.movie_rating_stats(clean, 1).collect()}
    assert stats[1] == n // 3 + 1
    assert sum(stats.values()) == n + 1
    movies = cleaning.clean_movies(
        spark.createDataFrame([(m, f"M{m}", "A|B") for m in range(1, 100)], RAW_MOVIES)
    )
    pop = {r.genre: r.n_ratings for r in genres.genre_popularity(clean, movies).collect()}
    assert pop == {"A": n + 1, "B": n + 1}


def test_requested_broadcast_falls_back_beyond_its_bound(spark):
    fact = spark.createDataFrame([(1, 1, 4.0, 0), (2, 2, 3.0, 0)], RAW_RATINGS)
    dim = spark.createDataFrame([(1, "A", "G"), (2, "B", "G"), (3, "C", "G")], RAW_MOVIES)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        small = join_catalogue(fact, dim, strategy="broadcast", max_broadcast_rows=10)
        large = join_catalogue(fact, dim, strategy="broadcast", max_broadcast_rows=2)
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert sorted(small.collect()) == sorted(large.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_salted_join_gives_the_rows_of_the_plain_join(spark):
    n = 6_000
    # Movie 1 holds a third of the rows; movie 0 has no catalogue entry; some spread values are null.
    fact = spark.range(n).select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.col("id")).alias("user_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 11).alias("movie_id"),
        (F.col("id") % 10 / 2 + 0.5).cast("float").alias("rating"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") * 13).alias("ts"),
    )
    dim = spark.createDataFrame(
        [(m, f"M{m}", "A|B") for m in range(1, 11)] + [(5, "again", "C")],
        "movie_id bigint, title string, genres string",
    )
    for how in ("inner", "left"):
        salted = salted_join(fact, dim, ("user_id", "ts"), "movie_id", how, salts=4)
        plain = fact.join(dim, "movie_id", how)
        assert salted.columns == plain.columns
        assert sorted(salted.collect(), key=repr) == sorted(plain.collect(), key=repr)
    hot = salted_join(fact, dim, ("user_id", "ts"), "movie_id", "inner", salts=4).where("movie_id = 1")
    salts_used = hot.select(F.pmod(F.xxhash64("user_id", "ts"), F.lit(4)).alias("s")).distinct()
    assert salts_used.count() == 4
