"""Similar movies, tastes, yearly sketches and ratings in the order of time, against plain statements."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import history, spans
from marquee.plans import queries
from marquee.sources.tables import RAW_RATINGS

CLEAN = "user_id long, movie_id long, rating float"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def best_similarities(clean, able, k):
    """For every movie the fans it shares with the others, and its ``k`` highest similarities."""
    fans = defaultdict(set)
    for user, movie, rating in clean:
        if movie in able and rating >= 4:
            fans[movie].add(user)
    shared = {a: {b: len(fans[a] & fans[b]) for b in fans if b != a and fans[a] & fans[b]} for a in fans}
    near = {a: sorted((n / len(fans[a] | fans[b]) for b, n in found.items()), reverse=True)[:k] for a, found in shared.items()}
    return shared, near


def check_similar(clean, movies, got, k, least):
    n = defaultdict(int)
    for _, movie, _ in clean:
        n[movie] += 1
    shared, near = best_similarities(clean, {m for m in movies if n[m] >= 20}, k)
    found = defaultdict(list)
    for r in got:
        assert r.n_shared == shared[r.movie_id][r.similar_movie_id] and r.similar_title == movies[r.similar_movie_id]
        found[r.movie_id].append((r.rank, -r.similarity, r.similar_movie_id))
    for movie, best in near.items():
        rows = sorted(found[movie])
        assert [i for i, *_ in rows] == list(range(1, len(best) + 1))
        assert [x[1:] for x in rows] == sorted(x[1:] for x in rows)
    assert sum(-s for rows in found.values() for _, s, _ in rows) >= least * sum(map(sum, near.values())) > 0


def test_merged_years_agree_with_their_ratings(spark, folder):
    clean = queries.clean_ratings(spark, folder).where(F.col("rating_year").between(2010, 2019))
    want = defaultdict(list)
    for r in clean.select("movie_id", "user_id", "rating").collect():
        want[r.movie_id].append((r.user_id, r.rating))
    got = {r.movie_id: r for r in queries.ratings_over_years(spark, folder).collect()}
    assert got.keys() == want.keys()
    for movie, rows in want.items():
        n_users, ratings = len({u for u, _ in rows}), sorted(x for _, x in rows)
        assert got[movie].n_ratings == len(rows) and abs(got[movie].n_users - n_users) <= 1 + 0.08 * n_users
        for share, found in ((0.1, got[movie].low_rating), (0.5, got[movie].median_rating), (0.9, got[movie].high_rating)):
            ranks = [np.searchsorted(ratings, found, side) / len(ratings) for side in ("left", "right")]
            assert ranks[0] - 0.04 <= share <= ranks[1] + 0.04 and found in ratings


def test_sessions_last_while_each_rating_is_close_to_the_one_before(spark):
    times = [0, 1799, 3598, 5398, 100_000, 100_000]
    raw = spark.createDataFrame([(1, i, 3.0, t) for i, t in enumerate(times)] + [(1, 9, 3.0, None), (2, 1, 9.9, 5)], RAW_RATINGS)
    got = sorted(tuple(r) for r in history.rating_sessions(raw).collect())
    assert got == [(1, 0, 3598, 3, 3), (1, 5398, 5398, 1, 1), (1, 100_000, 100_000, 2, 2)]


def test_more_ratings_are_put_in_order_by_more_tasks(spark, monkeypatch):
    raw = spark.createDataFrame([(i % 40, i, 3.0, i * 1000) for i in range(400)], RAW_RATINGS)
    whole = sorted(history.rating_sessions(raw).collect())
    monkeypatch.setattr(history, "TASK_ROWS", 10)
    spread = history.rating_sessions(raw)
    assert spread.rdd.getNumPartitions() == 40
    assert sorted(spread.collect()) == whole
