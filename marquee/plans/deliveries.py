"""Add new deliveries of ratings and movies to stored tables, and bring silver and gold up to date.

Two tables only grow: the silver ratings, stored with their ``ts``, and the delivered versions of
the movies.  A delivery appends the rows that they lack.  A run stopped half-way leaves whole
files of valid rows, so running it again adds just the rest.  All other tables follow from these
two and are written anew.

Votes and sums are kept per movie and year.  A delivery sums the years that it touches again and
leaves the other years' ratings unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.cleaning import clean_movies, distinct_ratings, valid_rating, with_rating_day
from marquee.operators.joins import MAX_BROADCAST_ROWS
from marquee.operators.movie_stats import rating_totals
from marquee.plans.layered_job import LayeredPaths, store_gold
from marquee.sources.storage import path_exists, stored
from marquee.sources.tables import (
    RAW_MOVIES,
    RAW_RATINGS,
    SILVER_RATINGS,
    YEAR_PARTITION,
    of_years,
    read_partitioned,
    read_table,
    without_stored,
    write_table,
)

YEARLY_TOTALS = "movie_id long, n_ratings long, rating_sum double, rating_year int"
STORED_RATINGS = StructType([*SILVER_RATINGS.fields, RAW_RATINGS["ts"]])


def _add_ratings(spark: SparkSession, ratings: DataFrame, path: str) -> list[int | None]:
    """Append new clean ratings and return the years of the delivery; only they are read and get files."""
    spark.createDataFrame([], STORED_RATINGS).write.mode("ignore").partitionBy(YEAR_PARTITION).parquet(path)
    new = rows = stored(with_rating_day(distinct_ratings(ratings.where(valid_rating()))), "delivered")
    years = [r[0] for r in rows.select(YEAR_PARTITION).distinct().collect()]
    known = of_years(spark, path, STORED_RATINGS, years)
    if not known.isEmpty():
        new = without_stored(rows, known, RAW_RATINGS.fieldNames(), few=rows.count() <= MAX_BROADCAST_ROWS)
    new.hint("rebalance", YEAR_PARTITION).write.mode("append").partitionBy(YEAR_PARTITION).parquet(path)
    return years


def sum_years(spark: SparkSession, paths: LayeredPaths, years: list[int | None] | None = None) -> DataFrame:
    """Totals per movie over all years, after summing the ratings of ``years`` again, or of all if None.

    The first run sums all years.
    """
    known = path_exists(spark, f"{paths.rating_totals}/_SUCCESS")
    every = years is None or not known
    ratings = read_partitioned(spark, paths.silver_ratings, SILVER_RATINGS) if every else of_years(spark, paths.silver_ratings, STORED_RATINGS, years)
    yearly = rating_totals(ratings, ["movie_id", YEAR_PARTITION]).hint("rebalance", YEAR_PARTITION)
    mode = "static" if every else "dynamic"
    yearly.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(YEAR_PARTITION).parquet(paths.rating_totals)
    summed = spark.read.schema(YEARLY_TOTALS).parquet(paths.rating_totals)
    return summed.groupBy("movie_id").agg(F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"))


def _add_movies(spark: SparkSession, movies: DataFrame, path: str) -> None:
    spark.createDataFrame([], RAW_MOVIES).write.mode("ignore").parquet(path)
    columns = RAW_MOVIES.fieldNames()
    new = without_stored(movies.select(*columns).distinct(), read_table(spark, path, RAW_MOVIES), columns)
    new.write.mode("append").parquet(path)


def add_delivery(spark: SparkSession, ratings: DataFrame, movies: DataFrame, root: str) -> None:
    """Add raw ``ratings`` and ``movies`` to the tables under ``root``, which the first delivery creates.

    Afterwards all tables are as if every delivery had come at once: a repeated delivery changes
    nothing, and their order does not matter.  The tables of the layered job lack ``ts`` and can't
    be continued.
    """
    paths = LayeredPaths(root)
    years = _add_ratings(spark, ratings, paths.silver_ratings)
    _add_movies(spark, movies, paths.movie_versions)
    write_table(clean_movies(read_table(spark, paths.movie_versions, RAW_MOVIES)), paths.silver_movies)
    store_gold(spark, paths, sum_years(spark, paths, years))
