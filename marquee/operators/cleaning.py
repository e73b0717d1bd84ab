"""Silver tables: validity rules, exact-repeat removal and one deterministic row per movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import clean_title, genre_tokens, release_year, utc_date_of_epoch

RATING_LO = 0.5
RATING_HI = 5.0
MIN_RELEASE_YEAR = 1888
MAX_RELEASE_YEAR = 2024

RAW_RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")


def distinct_ratings(raw: DataFrame) -> DataFrame:
    """Raw ratings with rows equal in all four columns removed (nulls and NaN compare equal).

    Rows are shuffled by a hash of all four columns, so a movie holding a large
    share of the rows is still spread over every task.  The map-side partial
    aggregation collapses copies inside each task before the shuffle, so even a
    single row repeated across a large share of the input reaches its reducer
    as one row per task.
    """
    cols = list(RAW_RATING_COLUMNS)
    return raw.select(*cols).dropDuplicates(cols)


def missing_rating_field() -> Column:
    return F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("rating").isNull()


def rating_in_range(lo: float = RATING_LO, hi: float = RATING_HI) -> Column:
    """Rating is a number within ``lo..hi`` inclusive; quarter steps pass, NaN fails."""
    r = F.col("rating")
    return ~F.isnan(r) & (r >= F.lit(lo)) & (r <= F.lit(hi))


def valid_rating(lo: float = RATING_LO, hi: float = RATING_HI) -> Column:
    return ~missing_rating_field() & rating_in_range(lo, hi)


def with_rating_day(df: DataFrame) -> DataFrame:
    """Add the UTC ``rating_date`` and its ``rating_year`` computed from ``ts``."""
    day = utc_date_of_epoch("ts")
    return df.withColumns({"rating_date": day, "rating_year": F.year(day)})


def rating_days(raw: DataFrame) -> DataFrame:
    """Every raw rating time with its UTC day and year; nothing filtered."""
    return with_rating_day(raw.select("user_id", "movie_id", "ts")).select(
        "user_id", "movie_id", "ts", "rating_date", "rating_year"
    )


def clean_ratings(raw: DataFrame, lo: float = RATING_LO, hi: float = RATING_HI) -> DataFrame:
    """Silver ratings: exact repeats removed, invalid rows dropped, UTC day and year added.

    The validity test is a per-row predicate, so it is applied before the
    repeat removal: fewer rows reach the shuffle and the result is the same.
    Rows that differed only in ``ts`` stay as separate identical rows.
    """
    kept = distinct_ratings(raw.where(valid_rating(lo, hi)))
    return with_rating_day(kept).select(
        "user_id", "movie_id", "rating", "rating_date", "rating_year"
    )


def rejected_ratings(raw: DataFrame, lo: float = RATING_LO, hi: float = RATING_HI) -> DataFrame:
    """Distinct raw ratings that cleaning drops, with ``missing_field`` or ``out_of_range``."""
    reason = F.when(missing_rating_field(), "missing_field").when(
        ~rating_in_range(lo, hi), "out_of_range"
    )
    return (
        distinct_ratings(raw)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def movie_title_parts(raw: DataFrame) -> DataFrame:
    """Release year and cleaned title of every raw catalogue row."""
    return raw.select(
        "movie_id",
        "title",
        release_year("title").alias("release_year"),
        clean_title("title").alias("title_clean"),
    )


def valid_movie(min_year: int, max_year: int) -> Column:
    year = F.col("release_year")
    return F.col("title").isNotNull() & (year.isNull() | year.between(min_year, max_year))


def chosen_movie_rows(
    raw: DataFrame, min_year: int = MIN_RELEASE_YEAR, max_year: int = MAX_RELEASE_YEAR
) -> DataFrame:
    """The one row kept for each non-null ``movie_id``, with an ``is_valid`` flag.

    Choice order: valid rows first, then title ascending, then genres ascending
    (code point order, nulls last).  Expressed as a ``min`` over a struct, so
    repeated ids are resolved by a partial aggregation before the shuffle.
    """
    parts = raw.where(F.col("movie_id").isNotNull()).select(
        "movie_id",
        "title",
        "genres",
        release_year("title").alias("release_year"),
        clean_title("title").alias("title_clean"),
    )
    parts = parts.withColumn("is_valid", valid_movie(min_year, max_year))
    key = F.struct(
        (~F.col("is_valid")).alias("k_invalid"),
        F.col("title").isNull().alias("k_title_null"),
        F.col("title").alias("title"),
        F.col("genres").isNull().alias("k_genres_null"),
        F.col("genres").alias("genres"),
        F.col("release_year").alias("release_year"),
        F.col("title_clean").alias("title_clean"),
        F.col("is_valid").alias("is_valid"),
    )
    chosen = parts.groupBy("movie_id").agg(F.min(key).alias("row"))
    return chosen.select(
        "movie_id",
        "row.title",
        "row.genres",
        "row.release_year",
        "row.title_clean",
        "row.is_valid",
    )


def clean_movies(
    raw: DataFrame, min_year: int = MIN_RELEASE_YEAR, max_year: int = MAX_RELEASE_YEAR
) -> DataFrame:
    """Silver movies: one row per id, release year and clean title, implausible years removed."""
    return (
        chosen_movie_rows(raw, min_year, max_year)
        .where(F.col("is_valid"))
        .select("movie_id", "title", "genres", "release_year", "title_clean")
    )


def rejected_movie_ids(
    raw: DataFrame, min_year: int = MIN_RELEASE_YEAR, max_year: int = MAX_RELEASE_YEAR
) -> DataFrame:
    """Ids that cleaning drops entirely, with the reason taken from the id's chosen row."""
    reason = F.when(F.col("title").isNull(), "missing_title").otherwise("year_out_of_range")
    return (
        chosen_movie_rows(raw, min_year, max_year)
        .where(~F.col("is_valid"))
        .select("movie_id", reason.alias("reason"), "title", "release_year")
    )


def movie_genre_tokens(raw: DataFrame) -> DataFrame:
    """One row per catalogue row and genre token, without any normalisation."""
    return raw.select("movie_id", F.explode(genre_tokens("genres")).alias("genre"))
