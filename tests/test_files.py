"""Delivered CSV lines, exports in four formats, partitioned silver and the layered job."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from marquee.plans import queries
from marquee.plans.layered_job import LayeredPaths, run_layered_job, run_layered_job_from_csv_lines
from marquee.sources import csv_lines as csv
from marquee.sources.tables import (
    CSV_LINES,
    RAW_MOVIES,
    RAW_RATINGS,
    RAW_TAGS,
    SILVER_RATINGS,
    read_partitioned,
    write_partitioned,
)


def _lines(spark, file, texts):
    rows = [(i + 1, file, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, CSV_LINES)


def _fresh(scratch):
    return os.path.join(scratch, uuid.uuid4().hex)


def test_quoted_title_with_commas_and_doubled_quotes(spark):
    lines = _lines(
        spark,
        "movies.csv",
        [
            "movieId,title,genres",
            '7,"The ""Big"" One, Pt 2 (2001)",Drama',
            "8,Harbor, The (1994),Drama",
            '9,"",',
            '10,"unclosed, title',
            "abc,Plain,Comedy\r",
            ',"Lead, The (1999)",Drama',
            "",
            "\r",
        ],
    )
    rows = {r.line_id: r for r in csv.parse_movies_csv(lines).collect()}
    assert (rows[2].movie_id, rows[2].title, rows[2].genres) == (7, 'The "Big" One, Pt 2 (2001)', "Drama")
    assert (rows[3].title, rows[3].genres) == ("Harbor", " The (1994)")
    assert (rows[4].title, rows[4].genres) == ("", None)
    assert (rows[5].title, rows[5].genres) == ("unclosed, title", None)
    assert (rows[6].movie_id, rows[6].title, rows[6].genres) == (None, "Plain", "Comedy")
    assert (rows[7].movie_id, rows[7].title, rows[7].genres) == (None, "Lead, The (1999)", "Drama")
    assert sorted(rows) == [2, 3, 4, 5, 6, 7]


def test_numeric_fields_convert_strictly(spark):
    lines = _lines(
        spark,
        "ratings.csv",
        [
            "userId,movieId,rating,timestamp",
            "1,2,3.5,100",
            " 12,1e3,five,n/a",
            '3,4,"4,5",5',
            "5,6,NaN,7",
            "8,9, 4.0 ,-10,extra",
            "10,11",
            "12,99999999999999999999,1E1,13",
        ],
    )
    got = {r.line_id: tuple(r)[1:] for r in csv.parse_ratings_csv(lines).collect()}
    assert got[2] == (1, 2, 3.5, 100)
    assert got[3] == (None, None, None, None)
    assert got[4] == (3, 4, None, 5)
    assert got[5][2] != got[5][2]  # NaN
    assert got[6] == (8, 9, 4.0, -10)
    assert got[7] == (10, 11, None, None)
    assert got[8] == (12, None, 10.0, 13)
    reasons = {r.line_no: r.reason for r in csv.csv_rejects(lines).collect()}
    assert reasons == {3: "bad_value", 4: "bad_value", 5: "bad_value", 6: "field_count",
                       7: "field_count", 8: "bad_value"}


def test_partitioned_silver_null_year_and_rerun_replaces(spark, scratch):
    path = _fresh(scratch)
    first = spark.createDataFrame(
        [(1, 1, 3.0, 0, 1970), (2, 2, 4.0, None, None), (3, 3, 4.0, 20000, 2024)],
        "user_id bigint, movie_id bigint, rating float, d int, rating_year int",
    ).select("user_id", "movie_id", "rating", F.date_from_unix_date("d").alias("rating_date"), "rating_year")
    write_partitioned(first, path)
    back = read_partitioned(spark, path, SILVER_RATINGS)
    assert back.schema == SILVER_RATINGS
    assert sorted((r.user_id, r.rating_year) for r in back.collect()) == [(1, 1970), (2, None), (3, 2024)]
    only = read_partitioned(spark, path, SILVER_RATINGS, years=[2024, 1999])
    assert [r.user_id for r in only.collect()] == [3]
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "rating_year" in plan
    write_partitioned(first.where("user_id = 1"), path)
    assert [n for n in os.listdir(path) if n.startswith("rating_year=")] == ["rating_year=1970"]
    assert read_partitioned(spark, path, SILVER_RATINGS).count() == 1


def test_header_only_delivery_writes_empty_tables(spark, scratch):
    lines = spark.createDataFrame(
        [
            (1, "ratings.csv", 1, "userId,movieId,rating,timestamp"),
            (2, "movies.csv", 1, "movieId,title,genres"),
            (3, "tags.csv", 1, "userId,movieId,tag,timestamp"),
        ],
        CSV_LINES,
    )
    out = _fresh(scratch)
    counts = {r.table_name: r.n_rows for r in run_layered_job_from_csv_lines(spark, lines, out).collect()}
    assert counts == {
        "silver_ratings": 0, "silver_movies": 0, "top_movies": 0,
        "genre_stats": 0, "top_by_genre": 0, "bronze_tags": 0,
    }
    paths = LayeredPaths(out)
    assert spark.read.parquet(paths.top_movies).columns == [
        "title_clean", "genres", "n_ratings", "avg_rating"
    ]


def test_layered_job_rerun_gives_identical_tables(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    ratings = spark.read.schema(RAW_RATINGS).parquet(f"{folder}/ratings.parquet")
    movies = spark.read.schema(RAW_MOVIES).parquet(f"{folder}/movies.parquet")
    tags = spark.read.schema(RAW_TAGS).parquet(f"{folder}/tags.parquet")
    out = _fresh(scratch)
    first = sorted(run_layered_job(spark, ratings, movies, tags, out).collect())
    snapshot = sorted(map(tuple, spark.read.parquet(LayeredPaths(out).top_by_genre).collect()), key=str)
    second = sorted(run_layered_job(spark, ratings, movies, tags, out).collect())
    assert first == second
    again = sorted(map(tuple, spark.read.parquet(LayeredPaths(out).top_by_genre).collect()), key=str)
    assert snapshot == again
