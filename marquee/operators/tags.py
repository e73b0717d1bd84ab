"""Silver tags, with one key for all spellings of a tag, and the analyses built on them."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import rounded_mean, utc_date_of_epoch
from marquee.operators.cleaning import chosen_movie_rows
from marquee.operators.movie_stats import MEAN_DIGITS, rating_totals, top_by_score

# Unicode white space, as the inside of a character class.
WHITE_SPACE = r"\t-\r\x{85}\p{Z}"


def _composed(texts: pa.Array) -> pa.Array:
    # Arrow's own utf8_normalize leaves combining accents apart.
    return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def tag_key(tag: Column | str) -> Column:
    """Lower case, composed Unicode form, and single spaces between words only.

    Spark has no function for the composed form, so Arrow batches go through Python for it.
    """
    spaced = F.trim(F.regexp_replace(F.lower(tag), f"[{WHITE_SPACE}]+", " "))
    return F.arrow_udf(_composed, "string")(spaced)


def clean_tags(raw: DataFrame) -> DataFrame:
    """Silver tags: exact repeats and rows without user, movie or visible tag removed.

    Rows that differed only in ``ts`` stay as separate identical rows.
    """
    filled = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("tag").rlike(f"[^{WHITE_SPACE}]")
    columns = ["user_id", "movie_id", "tag", "ts"]
    kept = raw.select(*columns).where(filled).dropDuplicates(columns)
    return kept.select("user_id", "movie_id", "tag", tag_key("tag").alias("tag_key"), utc_date_of_epoch("ts").alias("tag_date"))


def tag_popularity(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Users, movies and ratings of those movies per tag key, most used first.

    Each movie counts once per tag.  Ratings are reduced to one row per movie before the join,
    and repeats are removed before counting, so that a frequent tag is combined in every task.
    """
    users = tags.select("tag_key", "user_id").distinct().groupBy("tag_key").agg(F.count(F.lit(1)).alias("n_users"))
    tagged = tags.select("tag_key", "movie_id").distinct().join(rating_totals(ratings), "movie_id", "left")
    rated = tagged.groupBy("tag_key").agg(
        F.count(F.lit(1)).alias("n_movies"), F.sum("n_ratings").alias("n"), F.sum("rating_sum").alias("rating_sum")
    )
    return (
        users.join(rated, "tag_key")
        .select("tag_key", "n_users", "n_movies", F.coalesce("n", F.lit(0)).alias("n_ratings"), rounded_mean("rating_sum", "n", MEAN_DIGITS).alias("avg_rating"))
        .orderBy(F.desc("n_users"), "tag_key")
    )


def top_tags_by_movie(tags: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` tags that most users gave each catalogued movie; ties share a rank."""
    counts = tags.select("movie_id", "tag_key", "user_id").distinct().groupBy("movie_id", "tag_key").agg(F.count(F.lit(1)).alias("n_users"))
    return (
        top_by_score(counts, "movie_id", k, "n_users")
        .join(movies.select("movie_id", "title_clean"), "movie_id")
        .select("movie_id", "title_clean", F.col("rank").alias("rank_in_movie"), "tag_key", "n_users")
    )


def missing_movies(ratings: DataFrame, tags: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Movies with clean ratings or tags that the clean catalogue lacks.

    The reason is ``unknown`` if the raw catalogue lacks the id too, else ``dropped``.
    """
    rated = rating_totals(ratings).select("movie_id", "n_ratings")
    tagged = tags.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_tags"))
    catalogue = chosen_movie_rows(raw_movies).select("movie_id", "is_valid")
    return (
        rated.join(tagged, "movie_id", "full")
        .join(catalogue, "movie_id", "left")
        .where(~F.coalesce("is_valid", F.lit(False)))
        .select(
            "movie_id",
            F.when(F.col("is_valid").isNull(), "unknown").otherwise("dropped").alias("reason"),
            F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
            F.coalesce("n_tags", F.lit(0)).alias("n_tags"),
        )
    )
