"""The layered batch job: bronze inputs to silver tables to three gold tables.

Silver ratings are stored partitioned by rating year and silver movies as one
table; the gold analyses read the stored silver tables back, which also cuts
the lineage of the cleaning stage.  Every run replaces all outputs entirely
(static overwrite), so a rerun after a stop leaves no stale partition, and an
input without data rows writes empty tables with their full schemas.

Run from the command line::

    spark-submit -m marquee.plans.layered_job --input IN --output OUT [--from tables|lines|files]

``tables`` reads Parquet ``ratings``, ``movies`` and ``tags`` tables, ``lines`` a
``csv_lines`` table of delivered lines, and ``files`` the delivered
``ratings.csv``, ``movies.csv`` and ``tags.csv`` files themselves.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.cleaning import clean_movies, clean_ratings
from marquee.operators.genres import (
    genre_popularity_from_totals,
    top_movies_by_genre_from_totals,
)
from marquee.operators.movie_stats import rating_totals, top_movies_from_totals
from marquee.operators.profiling import row_count, row_counts
from marquee.sources.csv_lines import (
    bronze_without_line_id,
    parse_movies_csv,
    parse_ratings_csv,
    parse_tags_csv,
)
from marquee.sources.csv_files import read_movies_csv, read_ratings_csv, read_tags_csv
from marquee.sources.storage import materialised
from marquee.sources.tables import (
    GENRE_STATS,
    SILVER_MOVIES,
    SILVER_RATINGS,
    TOP_BY_GENRE,
    TOP_MOVIES,
    read_csv_lines,
    read_partitioned,
    read_raw_movies,
    read_raw_ratings,
    read_raw_tags,
    read_table,
    write_partitioned,
    write_table,
)


@dataclass(frozen=True)
class LayeredPaths:
    """Locations of the stored tables of one output root."""

    root: str

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def movie_versions(self) -> str:
        return self._at("bronze", "movies")

    @property
    def silver_ratings(self) -> str:
        return self._at("silver", "ratings")

    @property
    def rating_totals(self) -> str:
        return self._at("silver", "rating_totals")

    @property
    def silver_movies(self) -> str:
        return self._at("silver", "movies")

    @property
    def silver_tags(self) -> str:
        return self._at("silver", "tags")

    @property
    def rejected_ratings(self) -> str:
        return self._at("quarantine", "ratings")

    @property
    def top_movies(self) -> str:
        return self._at("gold", "top_movies")

    @property
    def genre_stats(self) -> str:
        return self._at("gold", "genre_stats")

    @property
    def top_by_genre(self) -> str:
        return self._at("gold", "top_by_genre")


def store_gold(spark: SparkSession, paths: LayeredPaths, totals: DataFrame | None = None) -> None:
    """Replace the three gold tables by what the stored silver tables give.

    ``totals`` per movie are taken from the silver ratings unless they are known already.
    """
    silver_movies = read_table(spark, paths.silver_movies, SILVER_MOVIES)
    if totals is None:
        totals = rating_totals(read_partitioned(spark, paths.silver_ratings, SILVER_RATINGS))

    # The fact table is reduced once; the three gold tables share the per-movie totals.
    totals = materialised(totals)
    write_table(top_movies_from_totals(totals, silver_movies, ordered=False), paths.top_movies)
    write_table(
        genre_popularity_from_totals(totals, silver_movies, ordered=False), paths.genre_stats
    )
    write_table(
        top_movies_by_genre_from_totals(totals, silver_movies, ordered=False), paths.top_by_genre
    )


def run_layered_job(
    spark: SparkSession,
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    output_root: str,
) -> DataFrame:
    """Clean, store silver, analyse the stored silver, store gold; return row counts.

    The result has one row per stored table (``silver_ratings``,
    ``silver_movies``, ``top_movies``, ``genre_stats``, ``top_by_genre``), each
    counted from storage, plus ``bronze_tags``, the number of tag rows given.
    """
    paths = LayeredPaths(output_root)
    write_partitioned(clean_ratings(ratings), paths.silver_ratings)
    write_table(clean_movies(movies), paths.silver_movies)
    store_gold(spark, paths)

    stored = row_counts(
        {
            "silver_ratings": read_partitioned(spark, paths.silver_ratings, SILVER_RATINGS),
            "silver_movies": read_table(spark, paths.silver_movies, SILVER_MOVIES),
            "top_movies": read_table(spark, paths.top_movies, TOP_MOVIES),
            "genre_stats": read_table(spark, paths.genre_stats, GENRE_STATS),
            "top_by_genre": read_table(spark, paths.top_by_genre, TOP_BY_GENRE),
        }
    )
    return stored.unionByName(row_count(tags, "bronze_tags"))


def run_layered_job_from_csv_lines(
    spark: SparkSession, lines: DataFrame, output_root: str
) -> DataFrame:
    """The layered job over delivered CSV lines, parsed into bronze tables first."""
    return run_layered_job(
        spark,
        bronze_without_line_id(parse_ratings_csv(lines)),
        bronze_without_line_id(parse_movies_csv(lines)),
        bronze_without_line_id(parse_tags_csv(lines)),
        output_root,
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="output root for silver and gold")
    parser.add_argument(
        "--from", dest="source", choices=("tables", "lines", "files"), default="tables"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("marquee-layered-job").getOrCreate()
    if args.source == "lines":
        counts = run_layered_job_from_csv_lines(
            spark, read_csv_lines(spark, args.input), args.output
        )
    elif args.source == "files":
        counts = run_layered_job(
            spark,
            read_ratings_csv(spark, f"{args.input}/ratings.csv"),
            read_movies_csv(spark, f"{args.input}/movies.csv"),
            read_tags_csv(spark, f"{args.input}/tags.csv"),
            args.output,
        )
    else:
        counts = run_layered_job(
            spark,
            read_raw_ratings(spark, args.input),
            read_raw_movies(spark, args.input),
            read_raw_tags(spark, args.input),
            args.output,
        )
    counts.show(truncate=False)


if __name__ == "__main__":
    main()
