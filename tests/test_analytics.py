"""Per-movie and per-genre analyses on small hand-built tables."""

from __future__ import annotations

from marquee.operators import cleaning, genres, history, movie_stats
from marquee.sources.tables import RAW_MOVIES, RAW_RATINGS, RAW_TAGS


def _clean(spark, ratings, movies):
    raw_r = spark.createDataFrame(ratings, RAW_RATINGS)
    raw_m = spark.createDataFrame(movies, RAW_MOVIES)
    return cleaning.clean_ratings(raw_r), cleaning.clean_movies(raw_m)


def _votes(movie_id, values, user0=0):
    return [(user0 + i, movie_id, float(v), 1_000_000_000 + i) for i, v in enumerate(values)]


def test_vote_thresholds(spark):
    ratings = _votes(1, [4.0] * 19) + _votes(2, [4.0] * 20) + _votes(3, [4.0] * 49)
    ratings += _votes(4, [4.0] * 50)
    movies = [(i, f"M{i} (2000)", "Drama") for i in range(1, 5)]
    clean, items = _clean(spark, ratings, movies)
    assert {r.movie_id for r in movie_stats.movie_rating_stats(clean, 20).collect()} == {2, 3, 4}
    top = movie_stats.top_movies(clean, items, 50).collect()
    assert [r.title_clean for r in top] == ["M4"]


def test_half_up_rounding_of_exact_mean(spark):
    # 100 ratings totalling 497.5: mean 4.975, which must round to 4.98.
    values = [5.0] * 95 + [4.5] * 5
    clean, _ = _clean(spark, _votes(1, values), [(1, "M (2000)", "Drama")])
    assert sum(values) == 497.5
    assert movie_stats.movie_rating_stats(clean, 1).first().avg_rating == 4.98


def test_ranks_share_ties_and_leave_gaps(spark):
    means = {1: 4.5, 2: 4.4, 3: 4.3, 4: 4.3, 5: 4.2}
    ratings = []
    for movie, mean in means.items():
        ratings += _votes(movie, [mean] * 20, user0=movie * 100)
    movies = [(m, f"M{m}", "G") for m in means]
    clean, items = _clean(spark, ratings, movies)
    rows = genres.top_movies_by_genre(clean, items, 20, 3).collect()
    assert [(r.rank_in_genre, r.title_clean) for r in rows] == [
        (1, "M1"),
        (2, "M2"),
        (3, "M3"),
        (3, "M4"),
    ]
    full = genres.movie_rank_in_genre(clean, items, 20).collect()
    assert sorted(r.rank_in_genre for r in full) == [1, 2, 3, 3, 5]


def test_three_way_tie_at_the_top(spark):
    means = {1: 4.5, 2: 4.5, 3: 4.5, 4: 4.4}
    ratings = []
    for movie, mean in means.items():
        ratings += _votes(movie, [mean] * 20, user0=movie * 100)
    clean, items = _clean(spark, ratings, [(m, f"M{m}", "G") for m in means])
    rows = genres.top_movies_by_genre(clean, items, 20, 3).collect()
    assert [r.rank_in_genre for r in rows] == [1, 1, 1]


def test_rounded_ties_rank_together_but_votes_order_top_movies(spark):
    # Means 4.004 and 3.996 both round to 4.0.
    a = [4.0] * 246 + [5.0]  # 4.004...
    b = [4.0] * 249 + [3.0]  # 3.996
    ratings = _votes(1, a) + _votes(2, b, user0=1000)
    clean, items = _clean(spark, ratings, [(1, "A", "G"), (2, "B", "G")])
    stats = {r.movie_id: r.avg_rating for r in movie_stats.movie_rating_stats(clean, 1).collect()}
    assert stats == {1: 4.0, 2: 4.0}
    by_genre = genres.top_movies_by_genre(clean, items, 20, 3).collect()
    assert [r.rank_in_genre for r in by_genre] == [1, 1]
    assert [r.title_clean for r in movie_stats.top_movies(clean, items, 50).collect()] == ["B", "A"]


def test_unknown_movie_stays_in_top_movies_only(spark):
    ratings = _votes(1, [3.0] * 50) + _votes(99, [5.0] * 50, user0=500)
    clean, items = _clean(spark, ratings, [(1, "Known (2000)", "Drama")])
    top = movie_stats.top_movies(clean, items, 50).collect()
    assert [(r.title_clean, r.genres) for r in top] == [(None, None), ("Known", "Drama")]
    assert {r.movie_id for r in genres.ratings_by_genre(clean, items).collect()} == {1}
    assert [r.genres for r in genres.genre_combination_counts(clean, items).collect()] == ["Drama"]


def test_genre_counts_distinct_movies_and_mean_over_ratings(spark):
    ratings = _votes(1, [5.0]) + _votes(2, [1.0] * 3, user0=10)
    movies = [(1, "A", "G"), (2, "B", "G"), (3, "C", "G")]
    clean, items = _clean(spark, ratings, movies)
    row = genres.genre_popularity(clean, items).first()
    assert (row.genre, row.n_ratings, row.n_movies, row.avg_rating) == ("G", 4, 2, 2.0)


def test_placeholder_and_null_genres(spark):
    ratings = _votes(1, [4.0]) + _votes(2, [4.0], user0=10) + _votes(3, [4.0], user0=20)
    movies = [(1, "A", "(no genres listed)"), (2, "B", None), (3, "C", "A||A")]
    clean, items = _clean(spark, ratings, movies)
    pop = {r.genre: (r.n_ratings, r.n_movies) for r in genres.genre_popularity(clean, items).collect()}
    assert pop == {"A": (2, 1), "": (1, 1)}
    combos = {r.genres: r.n_ratings for r in genres.genre_combination_counts(clean, items).collect()}
    assert combos == {"(no genres listed)": 1, None: 1, "A||A": 1}


def test_join_strategy_never_changes_rows(spark, data_root):
    from marquee.sources.tables import read_raw_movies, read_raw_ratings

    folder = f"{data_root}/sf0.001"
    clean = cleaning.clean_ratings(read_raw_ratings(spark, folder))
    items = cleaning.clean_movies(read_raw_movies(spark, folder))
    results = [
        sorted(genres.genre_combination_counts(clean, items, s).collect(), key=str)
        for s in ("auto", "broadcast", "merge")
    ]
    assert results[0] == results[1] == results[2]


def test_genre_popularity_sums_to_expansion_rows(spark, data_root):
    from marquee.sources.tables import read_raw_movies, read_raw_ratings

    folder = f"{data_root}/sf0.01"
    clean = cleaning.clean_ratings(read_raw_ratings(spark, folder))
    items = cleaning.clean_movies(read_raw_movies(spark, folder))
    total = genres.genre_popularity(clean, items).agg({"n_ratings": "sum"}).first()[0]
    assert total == genres.ratings_by_genre(clean, items).count()


def test_approximate_distinct_movies_within_five_percent(spark, data_root):
    from marquee.sources.tables import read_raw_movies, read_raw_ratings

    folder = f"{data_root}/sf0.1"
    clean = cleaning.clean_ratings(read_raw_ratings(spark, folder))
    items = cleaning.clean_movies(read_raw_movies(spark, folder))
    exact = {r.genre: r for r in genres.genre_popularity(clean, items).collect()}
    approx = {r.genre: r for r in genres.approx_genre_popularity(clean, items).collect()}
    assert exact.keys() == approx.keys()
    for genre, row in exact.items():
        est = approx[genre]
        assert (est.n_ratings, est.avg_rating) == (row.n_ratings, row.avg_rating)
        assert est.n_movies >= 1
        assert abs(est.n_movies - row.n_movies) <= 0.05 * row.n_movies, genre


def test_results_do_not_depend_on_partition_count(spark, data_root):
    from marquee.sources.tables import read_raw_movies, read_raw_ratings

    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            clean = cleaning.clean_ratings(read_raw_ratings(spark, folder).repartition(int(n)))
            items = cleaning.clean_movies(read_raw_movies(spark, folder))
            results.append(
                (
                    genres.genre_popularity(clean, items).collect(),
                    sorted(genres.movie_rank_in_genre(clean, items).collect()),
                    movie_stats.top_movies_first_n(clean, items).collect(),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_pairs_put_in_order_together_keep_their_tags_apart(spark, monkeypatch):
    monkeypatch.setattr(history, "PAIR_GROUPS", 1)
    ratings = [(1, 1, 4.0, 4), (1, 1, 4.0, 10), (1, 1, 3.0, None), (1, 2, 4.0, 11), (2, 1, 4.0, 12), (2, 2, 1.0, 20)]
    tags = [(1, 1, "a", 5), (1, 1, "b", 5), (2, 1, "late", 13), (2, 2, "c", 20), (None, 2, "nobody", 1), (1, None, "nothing", 1)]
    found = history.latest_tags(spark.createDataFrame(ratings, RAW_RATINGS), spark.createDataFrame(tags, RAW_TAGS))
    given = {(1, 1, 10): ("b", 5), (2, 2, 20): ("c", 20)}
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((*r, *given.get((r[0], r[1], r[3]), (None, None)))) for r in ratings)
