"""Per-movie vote counts and rounded means, and the rankings and enrichments built on them.

Design: the fact table is reduced once to one row per movie (``n_ratings``,
``rating_sum``) with a map-side partial aggregation, so a movie that holds a
large share of all ratings is summed inside every task before the shuffle.
Joins, genre expansions and rankings then handle one row per movie, never one
row per rating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import rounded_mean, rounded_mean_units
from marquee.operators.joins import join_catalogue
from marquee.sources.storage import materialised

MEAN_DIGITS = 2


def rating_totals(clean: DataFrame, keys: Sequence[str] = ("movie_id",)) -> DataFrame:
    """``n_ratings`` and exact ``rating_sum`` per group of clean ratings."""
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
    )


def with_rounded_mean(totals: DataFrame, digits: int = MEAN_DIGITS) -> DataFrame:
    """Add ``avg_rating`` (half up to ``digits``) and its integer form ``score``."""
    return totals.withColumns(
        {
            "score": rounded_mean_units("rating_sum", "n_ratings", digits),
            "avg_rating": rounded_mean("rating_sum", "n_ratings", digits),
        }
    )


def eligible_from_totals(totals: DataFrame, min_votes: int) -> DataFrame:
    """Per-movie totals with at least ``min_votes`` ratings, with their rounded mean."""
    return with_rounded_mean(totals.where(F.col("n_ratings") >= min_votes))


def eligible_movies(clean: DataFrame, min_votes: int) -> DataFrame:
    """Movies with at least ``min_votes`` clean ratings, with totals and rounded mean."""
    return eligible_from_totals(rating_totals(clean), min_votes)


def movie_rating_stats(clean: DataFrame, min_votes: int = 20) -> DataFrame:
    """Votes and two-decimal mean per movie with at least ``min_votes`` clean ratings."""
    return eligible_movies(clean, min_votes).select("movie_id", "n_ratings", "avg_rating")


def movie_stats_enriched(
    clean: DataFrame, movies: DataFrame, min_votes: int = 1, strategy: str = "auto"
) -> DataFrame:
    """Per-movie stats with catalogue attributes; movies the catalogue lacks keep nulls."""
    stats = movie_rating_stats(clean, min_votes)
    attrs = movies.select("movie_id", "title_clean", "genres", "release_year")
    return join_catalogue(stats, attrs, how="left", strategy=strategy).select(
        "movie_id", "n_ratings", "avg_rating", "title_clean", "genres", "release_year"
    )


def top_movies_ranked(
    clean: DataFrame, movies: DataFrame, min_votes: int = 50, strategy: str = "auto"
) -> DataFrame:
    """Eligible movies left-joined to their clean title and genres, with ``movie_id``."""
    return top_movies_ranked_from_totals(rating_totals(clean), movies, min_votes, strategy)


def top_movies_ranked_from_totals(
    totals: DataFrame, movies: DataFrame, min_votes: int = 50, strategy: str = "auto"
) -> DataFrame:
    stats = eligible_from_totals(totals, min_votes)
    attrs = movies.select("movie_id", "title_clean", "genres")
    return join_catalogue(stats, attrs, how="left", strategy=strategy)


def top_movies(
    clean: DataFrame,
    movies: DataFrame,
    min_votes: int = 50,
    strategy: str = "auto",
    ordered: bool = True,
) -> DataFrame:
    """Best-rated movies: rounded mean descending, then votes descending.

    Ties are finally broken by movie id so that the order is reproducible; the
    id itself is not output.  ``ordered=False`` skips the global sort, for
    writers whose readers sort anyway.
    """
    return top_movies_from_totals(rating_totals(clean), movies, min_votes, strategy, ordered)


def top_movies_from_totals(
    totals: DataFrame,
    movies: DataFrame,
    min_votes: int = 50,
    strategy: str = "auto",
    ordered: bool = True,
) -> DataFrame:
    """``top_movies`` from per-movie totals already computed."""
    ranked = top_movies_ranked_from_totals(totals, movies, min_votes, strategy)
    if ordered:
        ranked = ranked.orderBy(F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id"))
    return ranked.select("title_clean", "genres", "n_ratings", "avg_rating")


def first_rows(df: DataFrame, order: Sequence, n: int) -> DataFrame:
    """First ``n`` rows of ``df`` in ``order`` (which must be unique), with ``position``.

    The cut is a take-ordered (each task keeps its own first ``n``); numbering
    then runs over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_movies_first_n(
    clean: DataFrame, movies: DataFrame, n: int = 10, min_votes: int = 50
) -> DataFrame:
    """First ``n`` best-rated movies with a unique order (mean, votes, then id)."""
    order = [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")]
    return first_rows(top_movies_ranked(clean, movies, min_votes), order, n).select(
        "position", "movie_id", "title_clean", "genres", "n_ratings", "avg_rating"
    )


def rank_by_score(rows: DataFrame, group: str, score: str = "score") -> DataFrame:
    """Add ``rank`` = 1 + number of rows in the same ``group`` with a strictly higher ``score``.

    Ties share a rank and leave gaps.  Rather than sorting every row of a group
    in one task, the rows are first counted per ``(group, score)``: a rounded
    mean takes only a few hundred values, so the ranking window runs over a
    small table and the ranks are joined back on ``(group, score)``.  The rows
    are materialised first so that both sides of that join read one copy.
    """
    rows = materialised(rows)
    levels = rows.groupBy(group, score).agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(group).orderBy(F.desc(score)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    levels = levels.select(
        group,
        score,
        (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank"),
    )
    return rows.join(levels, on=[group, score], how="inner")


def top_by_score(rows: DataFrame, group: str, k: int, score: str = "score") -> DataFrame:
    """The rows of each ``group`` whose ``rank``, as in ``rank_by_score``, is at most ``k``.

    Spark trims every group inside each task before the shuffle.
    """
    order = Window.partitionBy(group).orderBy(F.desc(score))
    return rows.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= k)


def ratings_per_year(clean: DataFrame, digits: int = MEAN_DIGITS) -> DataFrame:
    """Clean ratings and their rounded mean per rating year, null year last."""
    totals = rating_totals(clean, ["rating_year"])
    return (
        with_rounded_mean(totals, digits)
        .select("rating_year", "n_ratings", "avg_rating")
        .orderBy(F.asc_nulls_last("rating_year"))
    )


def movie_stats_for_years(silver_years: DataFrame, min_votes: int = 20) -> DataFrame:
    """Per-movie stats over silver ratings already restricted to chosen years."""
    return movie_rating_stats(silver_years.where(F.col("rating_year").isNotNull()), min_votes)


def top_movies_by_year(
    clean: DataFrame,
    movies: DataFrame,
    min_votes: int = 20,
    k: int = 3,
    strategy: str = "auto",
) -> DataFrame:
    """Best-rated movies within each rating year among movies with ``min_votes`` that year."""
    totals = rating_totals(clean.where(F.col("rating_year").isNotNull()), ["rating_year", "movie_id"])
    eligible = with_rounded_mean(totals.where(F.col("n_ratings") >= min_votes))
    ranked = top_by_score(eligible, "rating_year", k)
    titles = movies.select("movie_id", "title_clean")
    return (
        join_catalogue(ranked, titles, how="left", strategy=strategy)
        .select(
            "rating_year",
            F.col("rank").alias("rank_in_year"),
            "movie_id",
            "title_clean",
            "avg_rating",
            "n_ratings",
        )
        .orderBy("rating_year", "rank_in_year", "movie_id")
    )


def ratings_with_movies(clean: DataFrame, movies: DataFrame, strategy: str = "auto") -> DataFrame:
    """Each clean rating with its clean catalogue entry; unknown movies are left out."""
    attrs = movies.select("movie_id", "title_clean", "genres", "release_year")
    return join_catalogue(clean, attrs, how="inner", strategy=strategy).select(
        "movie_id",
        "user_id",
        "rating",
        "rating_date",
        "rating_year",
        "title_clean",
        "genres",
        "release_year",
    )
