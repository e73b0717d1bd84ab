"""Ready-to-run analyses over a folder of input tables.

Each function takes a session and the folder holding ``ratings``, ``movies``,
``tags`` and ``csv_lines`` and returns a DataFrame.  Functions whose job stores
a table (silver, gold, quarantine or an export) return the stored rows.  They
write under ``output``, replacing what an earlier run stored there, or to a fresh
run folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, genres, history, movie_stats, profiling, spans, tags
from marquee.plans.deliveries import add_delivery
from marquee.plans.erasure import erase_users
from marquee.plans.layered_job import LayeredPaths, run_layered_job, run_layered_job_from_csv_lines, store_gold
from marquee.sources.storage import new_run_folder
from marquee.sources import csv_lines as csv
from marquee.streaming import ratings_stream as rs
from marquee.sources.tables import (
    CSV_LINES,
    RATINGS_BY_GENRE,
    GENRE_STATS,
    SILVER_MOVIES,
    SILVER_RATINGS,
    SILVER_TAGS,
    TOP_BY_GENRE,
    TOP_MOVIES,
    read_csv_lines,
    read_partitioned,
    read_raw_movies,
    read_raw_ratings,
    read_raw_tags,
    read_table,
    table_path,
    write_partitioned,
    write_table,
)

# Years whose stored partitions the per-year movie statistics read by default.
DEFAULT_STATS_YEARS = tuple(range(2010, 2020))


def _silver(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    raw_r = read_raw_ratings(spark, folder)
    raw_m = read_raw_movies(spark, folder)
    return cleaning.clean_ratings(raw_r), cleaning.clean_movies(raw_m)


def _stored_silver_ratings(spark: SparkSession, folder: str, output: str | None = None) -> str:
    path = LayeredPaths(output or new_run_folder(spark, "silver")).silver_ratings
    write_partitioned(cleaning.clean_ratings(read_raw_ratings(spark, folder)), path)
    return path


# Silver tables -------------------------------------------------------------


def clean_ratings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Silver ratings, stored partitioned by rating year and read back."""
    path = _stored_silver_ratings(spark, folder, output)
    return read_partitioned(spark, path, SILVER_RATINGS)


def clean_movies(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Silver movies, stored and read back."""
    path = LayeredPaths(output or new_run_folder(spark, "silver")).silver_movies
    write_table(cleaning.clean_movies(read_raw_movies(spark, folder)), path)
    return read_table(spark, path, SILVER_MOVIES)


def read_silver_ratings_years(
    spark: SparkSession, folder: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Stored silver ratings read back, only the partitions of ``years`` when given."""
    path = _stored_silver_ratings(spark, folder)
    return read_partitioned(spark, path, SILVER_RATINGS, years)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw_r = read_raw_ratings(spark, folder)
    raw_m = read_raw_movies(spark, folder)
    return profiling.cleaning_audit(
        {
            "ratings": (raw_r, cleaning.clean_ratings(raw_r)),
            "movies": (raw_m, cleaning.clean_movies(raw_m)),
        }
    )


def rejected_ratings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Dropped distinct raw ratings with their reason, stored as a quarantine table."""
    path = f"{output or new_run_folder(spark, 'quarantine')}/ratings"
    write_table(cleaning.rejected_ratings(read_raw_ratings(spark, folder)), path)
    return spark.read.parquet(path)


def rejected_movie_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.rejected_movie_ids(read_raw_movies(spark, folder))


def distinct_raw_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.distinct_ratings(read_raw_ratings(spark, folder))


def movie_title_parts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.movie_title_parts(read_raw_movies(spark, folder))


def rating_days(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.rating_days(read_raw_ratings(spark, folder))


def movie_genre_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.movie_genre_tokens(read_raw_movies(spark, folder))


# Profiles ------------------------------------------------------------------


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.row_counts(
        {
            "ratings": read_raw_ratings(spark, folder),
            "movies": read_raw_movies(spark, folder),
            "tags": read_raw_tags(spark, folder),
        }
    )


def describe_raw_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_column(read_raw_ratings(spark, folder), "rating")


def preview_raw_ratings(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return profiling.preview(read_raw_ratings(spark, folder), n)


# Per-movie analyses --------------------------------------------------------


def movie_rating_stats(spark: SparkSession, folder: str, min_votes: int = 20) -> DataFrame:
    return movie_stats.movie_rating_stats(_silver(spark, folder)[0], min_votes)


def top_movies(
    spark: SparkSession, folder: str, min_votes: int = 50, output: str | None = None
) -> DataFrame:
    """Gold best-rated movies, stored and read back in rank order."""
    ratings, movies = _silver(spark, folder)
    path = LayeredPaths(output or new_run_folder(spark, "gold")).top_movies
    write_table(movie_stats.top_movies(ratings, movies, min_votes, ordered=False), path)
    return read_table(spark, path, TOP_MOVIES).orderBy(F.desc("avg_rating"), F.desc("n_ratings"))


def top_movies_first_n(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return movie_stats.top_movies_first_n(ratings, movies, n)


def movie_stats_enriched(spark: SparkSession, folder: str, min_votes: int = 1) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return movie_stats.movie_stats_enriched(ratings, movies, min_votes)


def ratings_with_movies(spark: SparkSession, folder: str, strategy: str = "auto") -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return movie_stats.ratings_with_movies(ratings, movies, strategy)


def ratings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return movie_stats.ratings_per_year(_silver(spark, folder)[0])


def movie_stats_for_years(
    spark: SparkSession,
    folder: str,
    years: Iterable[int] = DEFAULT_STATS_YEARS,
    min_votes: int = 20,
) -> DataFrame:
    """Per-movie stats from the stored silver partitions of ``years`` only."""
    path = _stored_silver_ratings(spark, folder)
    return movie_stats.movie_stats_for_years(
        read_partitioned(spark, path, SILVER_RATINGS, years), min_votes
    )


def top_movies_by_year(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return movie_stats.top_movies_by_year(ratings, movies)


# Per-genre analyses --------------------------------------------------------


def ratings_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return genres.ratings_by_genre(ratings, movies)


def genre_popularity(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Gold genre statistics, stored and read back most rated first."""
    ratings, movies = _silver(spark, folder)
    path = LayeredPaths(output or new_run_folder(spark, "gold")).genre_stats
    write_table(genres.genre_popularity(ratings, movies, ordered=False), path)
    return read_table(spark, path, GENRE_STATS).orderBy(F.desc("n_ratings"), F.asc("genre"))


def genre_popularity_first_n(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return genres.genre_popularity_first_n(ratings, movies, n)


def approx_genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return genres.approx_genre_popularity(ratings, movies)


def genre_popularity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return genres.genre_popularity_by_year(ratings, movies)


def top_movies_by_genre(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Gold best movies per genre, stored and read back in genre then rank order."""
    ratings, movies = _silver(spark, folder)
    path = LayeredPaths(output or new_run_folder(spark, "gold")).top_by_genre
    write_table(genres.top_movies_by_genre(ratings, movies, ordered=False), path)
    return read_table(spark, path, TOP_BY_GENRE).orderBy("genre", "rank_in_genre")


def top_by_genre_first_n(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return genres.top_by_genre_first_n(ratings, movies, n)


def movie_rank_in_genre(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return genres.movie_rank_in_genre(ratings, movies)


def genre_combination_counts(
    spark: SparkSession, folder: str, strategy: str = "auto"
) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return genres.genre_combination_counts(ratings, movies, strategy)


def genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return genres.genre_summary(ratings, movies)


def genre_expansion_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the ratings expanded by genre, counted from the per-movie totals."""
    ratings, movies = _silver(spark, folder)
    n_rows = F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint")
    return genres.movie_genre_totals(ratings, movies).agg(n_rows.alias("n_rows"))


def apply_delivery(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store the ratings and movies, add the delivered CSV lines, and return all ratings with their movies."""
    paths = LayeredPaths(output or new_run_folder(spark, "deliveries"))
    add_delivery(spark, read_raw_ratings(spark, folder), read_raw_movies(spark, folder), paths.root)
    lines = read_csv_lines(spark, folder)
    add_delivery(spark, csv.parse_ratings_csv(lines), csv.parse_movies_csv(lines), paths.root)
    stored = read_partitioned(spark, paths.silver_ratings, SILVER_RATINGS)
    return movie_stats.ratings_with_movies(stored, read_table(spark, paths.silver_movies, SILVER_MOVIES))


def forget_users(spark: SparkSession, folder: str, users: Iterable[int] = (1, 2, 3), output: str | None = None) -> DataFrame:
    """Store silver, quarantine and gold tables, erase ``users`` from them, and return the row counts."""
    root = output or new_run_folder(spark, "erasure")
    paths = LayeredPaths(root)
    _stored_silver_ratings(spark, folder, root)
    clean_movies(spark, folder, root)
    clean_tags(spark, folder, root)
    write_table(cleaning.rejected_ratings(read_raw_ratings(spark, folder)), paths.rejected_ratings)
    store_gold(spark, paths)
    return erase_users(spark, root, users)


# Ratings in the order of time ----------------------------------------------


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.rating_history(read_raw_ratings(spark, folder))


def rating_sessions(spark: SparkSession, folder: str, gap: int = history.GAP_SECONDS) -> DataFrame:
    return history.rating_sessions(read_raw_ratings(spark, folder), gap)


def rating_shifts(spark: SparkSession, folder: str, min_votes: int = 50) -> DataFrame:
    return history.rating_shifts(_silver(spark, folder)[0], min_votes)


def ratings_with_latest_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with the tag that its user had last given the movie by then."""
    return history.latest_tags(read_raw_ratings(spark, folder), read_raw_tags(spark, folder))


def ratings_over_years(
    spark: SparkSession, folder: str, years: Iterable[int] = DEFAULT_STATS_YEARS, output: str | None = None
) -> DataFrame:
    """Users and rating quantiles of every movie over ``years``, from stored yearly sketches."""
    path = f"{output or new_run_folder(spark, 'sketches')}/yearly"
    write_partitioned(spans.yearly_sketches(_silver(spark, folder)[0]), path)
    return spans.span_statistics(read_partitioned(spark, path, spans.YEARLY_SKETCHES, years))


# Movies that belong together -----------------------------------------------


def genre_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Genre popularity by release decade and rating year, with subtotals."""
    return genres.genre_trends(*_silver(spark, folder))


# Tags and users ------------------------------------------------------------


def _silver_tags(spark: SparkSession, folder: str) -> DataFrame:
    return tags.clean_tags(read_raw_tags(spark, folder))


def clean_tags(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Silver tags, stored and read back."""
    path = LayeredPaths(output or new_run_folder(spark, "silver")).silver_tags
    write_table(_silver_tags(spark, folder), path)
    return read_table(spark, path, SILVER_TAGS)


def tag_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Users, movies and ratings per tag, from the stored silver tags."""
    return tags.tag_popularity(clean_tags(spark, folder), _silver(spark, folder)[0])


def top_tags_by_movie(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return tags.top_tags_by_movie(_silver_tags(spark, folder), _silver(spark, folder)[1], k)


def missing_movies(spark: SparkSession, folder: str) -> DataFrame:
    return tags.missing_movies(_silver(spark, folder)[0], _silver_tags(spark, folder), read_raw_movies(spark, folder))


# Exports -------------------------------------------------------------------


def _expansion(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = _silver(spark, folder)
    return genres.ratings_by_genre(ratings, movies)


# Delivered CSV lines -------------------------------------------------------


def parse_ratings_csv(spark: SparkSession, folder: str) -> DataFrame:
    return csv.parse_ratings_csv(read_csv_lines(spark, folder))


def parse_movies_csv(spark: SparkSession, folder: str) -> DataFrame:
    return csv.parse_movies_csv(read_csv_lines(spark, folder))


def parse_tags_csv(spark: SparkSession, folder: str) -> DataFrame:
    return csv.parse_tags_csv(read_csv_lines(spark, folder))


def csv_rejects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rejected delivered lines, stored as a quarantine table beside the bronze data."""
    path = f"{output or new_run_folder(spark, 'quarantine')}/csv_lines"
    write_table(csv.csv_rejects(read_csv_lines(spark, folder)), path)
    return spark.read.parquet(path)


# Layered jobs --------------------------------------------------------------


def layered_ratings_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or new_run_folder(spark, "layered")
    return run_layered_job_from_csv_lines(spark, read_csv_lines(spark, folder), out)


def layered_job_from_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or new_run_folder(spark, "layered")
    return run_layered_job(
        spark,
        read_raw_ratings(spark, folder),
        read_raw_movies(spark, folder),
        read_raw_tags(spark, folder),
        out,
    )



# Streams -------------------------------------------------------------------
#
# Each runs its stream over everything delivered so far (an available-now
# trigger), then returns the published result.  Called again with the same
# output, it resumes from the saved progress.


def _stream_folders(spark: SparkSession, job: str, output: str | None) -> tuple[str, str]:
    root = output or new_run_folder(spark, job)
    return f"{root}/output", f"{root}/checkpoint"


def stream_clean_ratings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output, checkpoint = _stream_folders(spark, "stream_clean_ratings", output)
    rs.stream_clean_ratings(spark, table_path(folder, "ratings"), output, checkpoint)
    return read_partitioned(spark, output, SILVER_RATINGS)


def stream_parse_ratings_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output, checkpoint = _stream_folders(spark, "stream_parse_ratings_csv", output)
    rs.stream_parse_ratings_csv(
        spark,
        table_path(folder, "csv_lines"),
        f"{output}/bronze",
        f"{output}/quarantine",
        checkpoint,
        CSV_LINES,
    )
    return spark.read.schema(csv.RATINGS_CSV.schema).parquet(f"{output}/bronze")


def _stream_totals(spark: SparkSession, folder: str, job: str, output: str | None) -> DataFrame:
    published, checkpoint = _stream_folders(spark, job, output)
    rs.stream_movie_totals(spark, table_path(folder, "ratings"), published, checkpoint)
    return rs.latest_movie_totals(spark, published)


def stream_movie_rating_stats(
    spark: SparkSession, folder: str, min_votes: int = 20, output: str | None = None
) -> DataFrame:
    totals = _stream_totals(spark, folder, "stream_movie_rating_stats", output)
    return rs.movie_stats_from_totals(totals, min_votes)


def stream_genre_popularity(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output, checkpoint = _stream_folders(spark, "stream_genre_popularity", output)
    movies = cleaning.clean_movies(read_raw_movies(spark, folder))
    rs.stream_genre_totals(spark, table_path(folder, "ratings"), movies, output, checkpoint)
    return rs.genre_popularity_from_genre_totals(rs.latest_genre_totals(spark, output))


def stream_top_movies(
    spark: SparkSession, folder: str, min_votes: int = 50, output: str | None = None
) -> DataFrame:
    totals = _stream_totals(spark, folder, "stream_top_movies", output)
    movies = cleaning.clean_movies(read_raw_movies(spark, folder))
    return rs.top_movies_from_totals(totals, movies, min_votes)


def stream_ratings_by_genre(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output, checkpoint = _stream_folders(spark, "stream_ratings_by_genre", output)
    movies = cleaning.clean_movies(read_raw_movies(spark, folder))
    rs.stream_ratings_by_genre(spark, table_path(folder, "ratings"), movies, output, checkpoint)
    return read_table(spark, output, RATINGS_BY_GENRE)


def stream_trending_movies(spark: SparkSession, folder: str, days: int = 7, k: int = 10, output: str | None = None) -> DataFrame:
    output, checkpoint = _stream_folders(spark, "stream_trending_movies", output)
    movies = cleaning.clean_movies(read_raw_movies(spark, folder))
    rs.stream_trending_movies(spark, table_path(folder, "ratings"), movies, output, checkpoint, days, k)
    return rs.latest_trending_movies(spark, output)
