"""Deliveries added one by one leave the tables that all rows together give."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from marquee.operators import cleaning, genres, movie_stats
from marquee.plans import deliveries, erasure, queries
from marquee.plans.layered_job import LayeredPaths
from marquee.sources import csv_lines as csv
from marquee.sources import tables as t
from tests.compare import spark_rows


def rows(df):
    return Counter(spark_rows(df)[1])


def stored(spark, root):
    paths = LayeredPaths(root)
    return [
        rows(t.read_partitioned(spark, paths.silver_ratings, t.SILVER_RATINGS)),
        rows(t.read_table(spark, paths.silver_movies, t.SILVER_MOVIES)),
        rows(t.read_table(spark, paths.top_movies, t.TOP_MOVIES)),
        rows(t.read_table(spark, paths.genre_stats, t.GENRE_STATS)),
        rows(t.read_table(spark, paths.top_by_genre, t.TOP_BY_GENRE)),
    ]


def test_deliveries_in_any_order_repeated_or_resumed(spark, data_root, tmp_path, monkeypatch):
    folder = os.path.join(data_root, "odd")
    lines = t.read_csv_lines(spark, folder)
    old = t.read_raw_ratings(spark, folder), t.read_raw_movies(spark, folder)
    new = csv.parse_ratings_csv(lines).drop("line_id"), csv.parse_movies_csv(lines).drop("line_id")
    ratings, movies = old[0].union(new[0]), old[1].union(new[1])
    clean, catalogue = cleaning.clean_ratings(ratings), cleaning.clean_movies(movies)
    want = [
        rows(clean),
        rows(catalogue),
        rows(movie_stats.top_movies(clean, catalogue)),
        rows(genres.genre_popularity(clean, catalogue)),
        rows(genres.top_movies_by_genre(clean, catalogue)),
    ]
    one, two = f"{tmp_path}/one", f"{tmp_path}/two"
    assert rows(queries.apply_delivery(spark, folder, one)) == rows(movie_stats.ratings_with_movies(clean, catalogue))
    assert stored(spark, one) == want
    deliveries.add_delivery(spark, new[0].limit(0), new[1].limit(0), one)
    assert stored(spark, one) == want

    deliveries.add_delivery(spark, *new, two)
    with monkeypatch.context() as stop:
        stop.setattr(deliveries, "_add_movies", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.add_delivery(spark, old[0].where("user_id % 2 = 0"), old[1], two)
    deliveries.add_delivery(spark, *old, two)
    assert stored(spark, two) == want


def test_a_delivery_leaves_the_ratings_of_other_years_unread(spark, tmp_path):
    """The first year's ratings are moved away before the second delivery, which still counts them."""
    root, year = f"{tmp_path}/tables", 366 * 86_400
    movies = spark.createDataFrame([(1, "One (1970)", "Drama")], t.RAW_MOVIES)
    first, second = (spark.createDataFrame([(u, 1, 4.0, at) for u in users], t.RAW_RATINGS) for users, at in ((range(30), 5), (range(40), year)))
    deliveries.add_delivery(spark, first, movies, root)
    away = f"{root}/silver/ratings/rating_year=1970"
    os.rename(away, f"{tmp_path}/away")
    deliveries.add_delivery(spark, second, movies, root)
    assert [r.n_ratings for r in t.read_table(spark, LayeredPaths(root).top_movies, t.TOP_MOVIES).collect()] == [70]
    os.rename(f"{tmp_path}/away", away)
    erasure.erase_users(spark, _with_other_tables(spark, root), [0, 35])
    deliveries.add_delivery(spark, second.limit(0), movies, root)
    assert [r.n_ratings for r in t.read_table(spark, LayeredPaths(root).top_movies, t.TOP_MOVIES).collect()] == [67]


def _with_other_tables(spark, root):
    t.write_table(spark.createDataFrame([], t.SILVER_TAGS), LayeredPaths(root).silver_tags)
    t.write_table(spark.createDataFrame([], t.RAW_RATINGS), LayeredPaths(root).rejected_ratings)
    return root


def test_a_small_delivery_is_compared_without_a_shuffle_of_the_stored_ratings(spark):
    old, new = (spark.createDataFrame(r, t.RAW_RATINGS) for r in ([(1, 1, 4.0, 5), (1, 2, 4.0, None)], [(1, 1, 4.0, 5), (1, 2, 4.0, None), (1, 1, 4.0, None)]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = t.without_stored(new, old, t.RAW_RATINGS.fieldNames(), few=True)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert "LeftSemi, BuildRight" in plan and [tuple(r) for r in left.collect()] == [(1, 1, 4.0, None)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
