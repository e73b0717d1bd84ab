"""Delivered CSV files read with declared schemas, and the layered job over them."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter

from marquee.plans.layered_job import run_layered_job
from marquee.sources import csv_lines
from marquee.sources.csv_files import read_movies_csv, read_ratings_csv, read_tags_csv


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_quoted_titles_permissive_numbers_and_padding(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    movies = _write(
        folder,
        "movies.csv",
        'movieId,title,genres\n7,"The ""Big"" One, Pt 2 (2001)",Drama\nabc,Short\n9, Padded ,Comedy,extra\n',
    )
    rows = read_movies_csv(spark, movies).collect()
    assert [tuple(r) for r in rows] == [
        (7, 'The "Big" One, Pt 2 (2001)', "Drama"),
        (None, "Short", None),
        (9, " Padded ", "Comedy"),
    ]
    ratings = _write(folder, "ratings.csv", "userId,movieId,rating,timestamp\n1,7,4.5,100\n2,7,five,n/a\n")
    assert [tuple(r) for r in read_ratings_csv(spark, ratings).collect()] == [
        (1, 7, 4.5, 100),
        (2, 7, None, None),
    ]


def test_layered_job_over_csv_files(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    lines = ["userId,movieId,rating,timestamp"] + [f"{u},1,4.0,{946684800 + u}" for u in range(60)]
    _write(folder, "ratings.csv", "\n".join(lines) + "\n")
    _write(folder, "movies.csv", "movieId,title,genres\n1,Harbour (1995),Drama|Comedy\n")
    _write(folder, "tags.csv", "userId,movieId,tag,timestamp\n1,1,\"dark, comedy\",5\n")
    counts = run_layered_job(
        spark,
        read_ratings_csv(spark, f"{folder}/ratings.csv"),
        read_movies_csv(spark, f"{folder}/movies.csv"),
        read_tags_csv(spark, f"{folder}/tags.csv"),
        os.path.join(scratch, uuid.uuid4().hex),
    )
    assert {r.table_name: r.n_rows for r in counts.collect()} == {
        "silver_ratings": 60,
        "silver_movies": 1,
        "top_movies": 1,
        "genre_stats": 2,
        "top_by_genre": 2,
        "bronze_tags": 1,
    }


def test_command_line_runs_each_input_kind(spark, scratch, data_root, capsys):
    from marquee.plans.layered_job import LayeredPaths, main

    folder = os.path.join(scratch, uuid.uuid4().hex)
    _write(folder, "ratings.csv", "userId,movieId,rating,timestamp\n1,1,4.0,946684800\n")
    _write(folder, "movies.csv", "movieId,title,genres\n1,Harbour (1995),Drama\n")
    _write(folder, "tags.csv", "userId,movieId,tag,timestamp\n1,1,calm,5\n")
    runs = {
        "files": folder,
        "tables": f"{data_root}/sf0.001",
        "lines": f"{data_root}/sf0.001",
    }
    for kind, source in runs.items():
        out = os.path.join(scratch, uuid.uuid4().hex)
        main(["--input", source, "--output", out, "--from", kind])
        assert "silver_ratings" in capsys.readouterr().out
        assert spark.read.parquet(LayeredPaths(out).silver_movies).count() > 0


def test_files_and_lines_give_the_same_rows(spark, scratch):
    """Made-up lines with empty, quoted empty and very long quoted fields."""
    quotes = '""' * 20_000
    lines = ['1,"",Drama', "2,,Drama", f'3,"{quotes}",""', '4,"a ""b"", c",', "5,plain (1999),x|y"]
    path = tempfile.mkdtemp(dir=scratch)
    with open(f"{path}/movies.csv", "w") as file:
        file.write("\n".join(["movieId,title,genres", *lines]) + "\n")
    rows = [(i, "movies.csv", i + 1, text) for i, text in enumerate(["movieId,title,genres", *lines])]
    table = spark.createDataFrame(rows, "line_id bigint, file string, line_no bigint, text string")
    parsed = csv_lines.parse_movies_csv(table).drop("line_id")
    assert csv_lines.csv_rejects(table).count() == 0
    got = sorted(map(tuple, read_movies_csv(spark, f"{path}/movies.csv").collect()))
    assert [(i, t) for i, t, _ in got][2] == (3, '"' * 20_000)
    assert got == sorted(map(tuple, parsed.collect()))


def test_files_and_lines_convert_values_alike(spark, tmp_path):
    """Made-up values that Spark's own conversion would take for numbers."""
    values = ["+5", "4.0f", "Infinity", " 4.5", "1e3", "NaN", "7", "-1", "4.5", ""]
    texts = ["userId,movieId,rating,timestamp", *(f"{a},{b},{a},{b}" for a in values for b in values)]
    path = tmp_path / "ratings.csv"
    path.write_text("\n".join(texts) + "\n")
    lines = spark.createDataFrame([(i, "ratings.csv", i, text) for i, text in enumerate(texts, 1)], "line_id long, file string, line_no long, text string")
    found = [Counter(map(str, df.select("user_id", "movie_id", "rating", "ts").collect())) for df in (read_ratings_csv(spark, str(path)), csv_lines.parse_ratings_csv(lines))]
    assert found[0] == found[1] and sum(found[0].values()) == len(values) ** 2
