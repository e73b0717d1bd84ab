"""Physical plans: pushdown, pruning, partition filters, join hints and no Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from marquee.operators import cleaning, genres, movie_stats
from marquee.sources.tables import read_raw_movies, read_raw_ratings


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def silver(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw_r = read_raw_ratings(spark, folder)
    raw_m = read_raw_movies(spark, folder)
    return raw_r, raw_m, cleaning.clean_ratings(raw_r), cleaning.clean_movies(raw_m)


def test_validity_filters_reach_the_ratings_scan(silver):
    _, _, clean, _ = silver
    text = plan_text(clean)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(rating)" in text


def test_title_parts_read_only_the_columns_they_need(silver):
    _, raw_m, _, _ = silver
    text = plan_text(cleaning.movie_title_parts(raw_m))
    assert "ReadSchema: struct<movie_id:bigint,title:string>" in text


@pytest.mark.parametrize(
    ("strategy", "operator"), [("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin")]
)
def test_join_strategy_hint_takes_effect(silver, strategy, operator):
    _, _, clean, movies = silver
    text = plan_text(genres.ratings_by_genre(clean, movies, strategy))
    assert operator in text


def test_per_movie_reduction_happens_before_the_catalogue_join(silver):
    _, _, clean, movies = silver
    text = plan_text(genres.genre_combination_counts(clean, movies))
    join_at = text.index("Join")
    # The partial per-movie aggregate sits below (after, in the printed tree) the join.
    assert "HashAggregate" in text[join_at:]


def test_no_plan_evaluates_python(silver):
    raw_r, raw_m, clean, movies = silver
    frames = [
        clean,
        cleaning.clean_movies(raw_m),
        movie_stats.top_movies(clean, movies),
        genres.genre_popularity(clean, movies),
        genres.ratings_by_genre(clean, movies),
        movie_stats.ratings_per_year(clean),
        cleaning.rejected_ratings(raw_r),
    ]
    for df in frames:
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_best_of_each_group_are_cut_before_the_shuffle(silver):
    for top in (genres.top_movies_by_genre, movie_stats.top_movies_by_year):
        plan = plan_text(top(*silver[2:]))
        assert plan.count("WindowGroupLimit (") == 2
