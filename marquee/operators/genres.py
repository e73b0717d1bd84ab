"""Genre expansion and the per-genre aggregates and rankings.

A rating counts fully in each genre token of its movie (twice if the token
repeats).  Genre values are exact: no trimming or case folding, ``''`` is a
genre, and only the placeholder ``(no genres listed)`` and null genres give no
rows.  Aggregates are built from per-movie totals expanded by genre, so the
expansion and its shuffle carry one row per movie and token, not one per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import NO_GENRES, genre_tokens, rounded_mean
from marquee.operators.joins import join_catalogue
from marquee.operators.movie_stats import (
    MEAN_DIGITS,
    eligible_from_totals,
    first_rows,
    rank_by_score,
    top_by_score,
    rating_totals,
)

SUMMARY_DIGITS = 3


def explode_genres(df: DataFrame) -> DataFrame:
    """One row per genre token of ``genres``, placeholder tokens removed."""
    return df.withColumn("genre", F.explode(genre_tokens("genres"))).where(
        F.col("genre") != NO_GENRES
    )


def ratings_by_genre(clean: DataFrame, movies: DataFrame, strategy: str = "auto") -> DataFrame:
    """One row per clean rating of a catalogued movie and genre token of that movie."""
    genres = movies.select("movie_id", "genres")
    joined = join_catalogue(clean, genres, how="inner", strategy=strategy)
    return explode_genres(joined).select(
        "movie_id", "user_id", "rating", "rating_date", "rating_year", "genres", "genre"
    )


def movie_genre_totals(
    clean: DataFrame,
    movies: DataFrame,
    keys: tuple[str, ...] = (),
    strategy: str = "auto",
) -> DataFrame:
    """Per-movie (and per ``keys``) totals expanded by genre token.

    Equivalent to aggregating ``ratings_by_genre`` by ``(genre, movie_id, *keys)``
    but shuffles one row per movie instead of one per rating.
    """
    return genre_rows_of_totals(rating_totals(clean, ["movie_id", *keys]), movies, keys, strategy)


def genre_rows_of_totals(
    totals: DataFrame, movies: DataFrame, keys: tuple[str, ...] = (), strategy: str = "auto"
) -> DataFrame:
    """Per-movie totals of catalogued movies, one row per genre token."""
    joined = join_catalogue(totals, movies.select("movie_id", "genres"), strategy=strategy)
    return explode_genres(joined).select("genre", "movie_id", *keys, "n_ratings", "rating_sum")


def genre_aggregate(per_movie: DataFrame, keys: list[str]) -> DataFrame:
    """Sum per-movie genre rows, one row per movie first so that ``n_movies`` is distinct."""
    by_movie = per_movie.groupBy(*keys, "movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum")
    )
    return by_movie.groupBy(*keys).agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def genre_popularity(
    clean: DataFrame, movies: DataFrame, strategy: str = "auto", ordered: bool = True
) -> DataFrame:
    """Ratings, distinct rated movies and two-decimal mean per genre, most rated first."""
    return genre_popularity_from_totals(rating_totals(clean), movies, strategy, ordered)


def genre_popularity_from_totals(
    totals: DataFrame, movies: DataFrame, strategy: str = "auto", ordered: bool = True
) -> DataFrame:
    """``genre_popularity`` from per-movie totals already computed."""
    agg = genre_aggregate(genre_rows_of_totals(totals, movies, strategy=strategy), ["genre"])
    out = agg.select(
        "genre",
        "n_ratings",
        "n_movies",
        rounded_mean("rating_sum", "n_ratings", MEAN_DIGITS).alias("avg_rating"),
    )
    return out.orderBy(F.desc("n_ratings"), F.asc("genre")) if ordered else out


def genre_popularity_first_n(clean: DataFrame, movies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most rated genres, numbered by ``position``."""
    order = [F.desc("n_ratings"), F.asc("genre")]
    return first_rows(genre_popularity(clean, movies), order, n).select(
        "position", "genre", "n_ratings", "n_movies", "avg_rating"
    )


def approx_genre_popularity(
    clean: DataFrame, movies: DataFrame, rsd: float = 0.01, strategy: str = "auto"
) -> DataFrame:
    """Genre popularity with ``n_movies`` from a HyperLogLog++ sketch.

    Counts and means stay exact; the sketch keeps the distinct count small in
    memory, and with ``rsd=0.01`` stays well within 5% of the exact count.
    """
    per_movie = movie_genre_totals(clean, movies, strategy=strategy)
    agg = per_movie.groupBy("genre").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies"),
    )
    return agg.select(
        "genre",
        "n_ratings",
        F.greatest(F.col("n_movies"), F.lit(1)).cast("bigint").alias("n_movies"),
        rounded_mean("rating_sum", "n_ratings", MEAN_DIGITS).alias("avg_rating"),
    ).orderBy(F.desc("n_ratings"), F.asc("genre"))


def genre_popularity_by_year(
    clean: DataFrame, movies: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Genre popularity split by rating year; the null year is its own group."""
    per_movie = movie_genre_totals(clean, movies, keys=("rating_year",), strategy=strategy)
    agg = genre_aggregate(per_movie, ["genre", "rating_year"])
    return agg.select(
        "genre",
        "rating_year",
        "n_ratings",
        "n_movies",
        rounded_mean("rating_sum", "n_ratings", MEAN_DIGITS).alias("avg_rating"),
    )


def genre_totals(clean: DataFrame, movies: DataFrame, strategy: str = "auto") -> DataFrame:
    """Rows and rating sum per genre of the genre expansion."""
    per_movie = movie_genre_totals(clean, movies, strategy=strategy)
    return per_movie.groupBy("genre").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum")
    )


def genre_summary_of(
    expanded: DataFrame, digits: int = SUMMARY_DIGITS, ordered: bool = True
) -> DataFrame:
    """Three-decimal mean and row count per genre of an expanded-ratings table, by genre."""
    agg = expanded.groupBy("genre").agg(
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
        F.count(F.lit(1)).alias("n_ratings"),
    )
    out = agg.select(
        "genre",
        rounded_mean("rating_sum", "n_ratings", digits).alias("avg_rating"),
        "n_ratings",
    )
    return out.orderBy("genre") if ordered else out


def genre_summary(clean: DataFrame, movies: DataFrame, digits: int = SUMMARY_DIGITS) -> DataFrame:
    """Three-decimal mean and row count per genre, sorted by genre."""
    return genre_totals(clean, movies).select(
        "genre",
        rounded_mean("rating_sum", "n_ratings", digits).alias("avg_rating"),
        "n_ratings",
    ).orderBy("genre")


def genre_combination_counts(
    clean: DataFrame, movies: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Clean ratings per unsplit genres string of catalogued movies (null is one group)."""
    totals = rating_totals(clean)
    joined = join_catalogue(totals, movies.select("movie_id", "genres"), strategy=strategy)
    return joined.groupBy("genres").agg(F.sum("n_ratings").alias("n_ratings"))


def eligible_by_genre(
    clean: DataFrame, movies: DataFrame, min_votes: int = 20, strategy: str = "auto"
) -> DataFrame:
    """Movies with ``min_votes`` that the catalogue holds, once per genre token."""
    return eligible_by_genre_from_totals(rating_totals(clean), movies, min_votes, strategy)


def eligible_by_genre_from_totals(
    totals: DataFrame, movies: DataFrame, min_votes: int = 20, strategy: str = "auto"
) -> DataFrame:
    stats = eligible_from_totals(totals, min_votes)
    attrs = movies.select("movie_id", "genres", "title_clean")
    return explode_genres(join_catalogue(stats, attrs, strategy=strategy))


def movie_rank_in_genre(
    clean: DataFrame, movies: DataFrame, min_votes: int = 20, strategy: str = "auto"
) -> DataFrame:
    """Rank of every eligible movie in each of its genres by rounded mean; no cut."""
    ranked = rank_by_score(eligible_by_genre(clean, movies, min_votes, strategy), "genre")
    return ranked.select(
        "genre",
        "movie_id",
        F.col("rank").alias("rank_in_genre"),
        "avg_rating",
        "n_ratings",
    )


def _top_by_genre_ranked(
    clean: DataFrame, movies: DataFrame, min_votes: int, k: int, strategy: str
) -> DataFrame:
    return _top_by_genre_ranked_from_totals(rating_totals(clean), movies, min_votes, k, strategy)


def _top_by_genre_ranked_from_totals(
    totals: DataFrame, movies: DataFrame, min_votes: int, k: int, strategy: str
) -> DataFrame:
    eligible = eligible_by_genre_from_totals(totals, movies, min_votes, strategy)
    return top_by_score(eligible, "genre", k).withColumnRenamed("rank", "rank_in_genre")


def top_movies_by_genre(
    clean: DataFrame,
    movies: DataFrame,
    min_votes: int = 20,
    k: int = 3,
    strategy: str = "auto",
    ordered: bool = True,
) -> DataFrame:
    """The ``k`` best-rated movies of each genre; ties share a rank, so a genre may have more."""
    return top_movies_by_genre_from_totals(
        rating_totals(clean), movies, min_votes, k, strategy, ordered
    )


def top_movies_by_genre_from_totals(
    totals: DataFrame,
    movies: DataFrame,
    min_votes: int = 20,
    k: int = 3,
    strategy: str = "auto",
    ordered: bool = True,
) -> DataFrame:
    """``top_movies_by_genre`` from per-movie totals already computed."""
    ranked = _top_by_genre_ranked_from_totals(totals, movies, min_votes, k, strategy)
    if ordered:
        ranked = ranked.orderBy("genre", "rank_in_genre", "movie_id")
    return ranked.select("genre", "rank_in_genre", "title_clean", "avg_rating", "n_ratings")


def top_by_genre_first_n(
    clean: DataFrame, movies: DataFrame, n: int = 30, min_votes: int = 20, k: int = 3
) -> DataFrame:
    """First ``n`` rows of the per-genre best movies in genre, rank, then id order.

    A movie whose token repeats gives identical rows; ``row_number`` over the
    ordered head numbers each of them.
    """
    ranked = _top_by_genre_ranked(clean, movies, min_votes, k, "auto")
    order = [F.asc("genre"), F.asc("rank_in_genre"), F.asc("movie_id")]
    return first_rows(ranked, order, n).select(
        "position", "genre", "rank_in_genre", "movie_id", "title_clean", "avg_rating", "n_ratings"
    )


def genre_trends(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """Genre popularity by release decade and rating year, with the subtotals over either and both.

    ``all_decades`` and ``all_years`` mark the subtotals, since both columns can be null: movies may lack
    a year, and ratings a time.  Each movie counts once per row.
    """
    per_year = join_catalogue(rating_totals(clean, ["movie_id", "rating_year"]), movies.select("movie_id", "genres", "release_year"))
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int")
    rows = explode_genres(per_year).withColumn("release_decade", decade)
    sets = [["genre", "release_decade", "rating_year"], ["genre", "release_decade"], ["genre", "rating_year"], ["genre"]]
    totals = rows.groupingSets(sets, *sets[0]).agg(
        (F.grouping("release_decade") == 1).alias("all_decades"),
        (F.grouping("rating_year") == 1).alias("all_years"),
        F.sum("n_ratings").alias("n"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return totals.select(
        *sets[0], "all_decades", "all_years", F.col("n").alias("n_ratings"), "n_movies", rounded_mean("rating_sum", "n", MEAN_DIGITS).alias("avg_rating")
    )
