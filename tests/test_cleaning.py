"""Cleaning rules on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt

from marquee.operators import cleaning
from marquee.sources.tables import RAW_MOVIES, RAW_RATINGS


def _ratings(spark, rows):
    return spark.createDataFrame(rows, RAW_RATINGS)


def _days(df):
    return [r["d"] for r in df.selectExpr("unix_date(rating_date) AS d").collect()]


def test_exact_repeats_removed_but_ts_only_differences_kept(spark):
    raw = _ratings(
        spark,
        [
            (1, 1, 4.0, 946684800),
            (1, 1, 4.0, 946684800),
            (2, 1, 4.0, 946684800),
            (2, 1, 4.0, 946684801),
        ],
    )
    rows = cleaning.clean_ratings(raw).collect()
    assert sorted((r.user_id, r.rating_date) for r in rows) == [
        (1, dt.date(2000, 1, 1)),
        (2, dt.date(2000, 1, 1)),
        (2, dt.date(2000, 1, 1)),
    ]


def test_rating_range_and_missing_fields(spark):
    rows = [
        (1, 1, 0.5, 0),
        (1, 2, 5.0, 0),
        (1, 3, 3.25, 0),
        (1, 4, 0.0, 0),
        (1, 5, 5.5, 0),
        (1, 6, float("nan"), 0),
        (1, 7, None, 0),
        (None, 8, 3.0, 0),
        (1, None, 3.0, 0),
        (1, 9, 3.0, None),
    ]
    clean = cleaning.clean_ratings(_ratings(spark, rows))
    kept = sorted(r.movie_id for r in clean.collect())
    assert kept == [1, 2, 3, 9]
    null_ts = clean.where("movie_id = 9").first()
    assert null_ts.rating_date is None and null_ts.rating_year is None
    rejected = {
        r.movie_id: r.reason for r in cleaning.rejected_ratings(_ratings(spark, rows)).collect()
    }
    assert rejected == {
        4: "out_of_range",
        5: "out_of_range",
        6: "out_of_range",
        7: "missing_field",
        8: "missing_field",
        None: "missing_field",
    }


def test_days_are_utc_whatever_the_session_zone(spark):
    raw = _ratings(spark, [(1, 1, 3.0, 946684799), (1, 2, 3.0, -1), (1, 3, 3.0, 1500000000000)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        days = _days(cleaning.clean_ratings(raw).orderBy("movie_id"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 1999-12-31, 1969-12-31 and a far-future day for a time given in milliseconds.
    assert days == [10956, -1, 1500000000000 // 86400]




def _movies(spark, rows):
    return spark.createDataFrame(rows, RAW_MOVIES)


TITLES = [
    ("Harbour (1995)", 1995, "Harbour", True),
    ("Harbour (1995) ", 1995, "Harbour", True),
    ("Untitled", None, "Untitled", True),
    ("Echo (1984) (2010)", 1984, "Echo (1984)", True),
    ("Echo (1984) Redux", 1984, "Echo (1984) Redux", True),
    ("Serial (2006-2007)", None, "Serial (2006-2007)", True),
    ("First (1888)", 1888, "First", True),
    ("Last (2024)", 2024, "Last", True),
    ("Early (1887)", 1887, "Early", False),
    ("Late (2025)", 2025, "Late", False),
    ("Room (1408) (2007)", 1408, "Room (1408)", False),
    ("  Lead\t(1990)\t", 1990, "  Lead", True),
    ("", None, "", True),
]


def test_release_year_clean_title_and_year_range(spark):
    raw = _movies(spark, [(i, t, "Drama") for i, (t, *_rest) in enumerate(TITLES)])
    parts = {r.movie_id: r for r in cleaning.movie_title_parts(raw).collect()}
    for i, (_title, year, clean, _keep) in enumerate(TITLES):
        assert (parts[i].release_year, parts[i].title_clean) == (year, clean), TITLES[i]
    kept = {r.movie_id for r in cleaning.clean_movies(raw).collect()}
    assert kept == {i for i, (*_x, keep) in enumerate(TITLES) if keep}


def test_one_row_per_id_valid_first_then_title(spark):
    raw = _movies(
        spark,
        [
            (7, None, "Drama"),
            (7, "A (1887)", "Drama"),
            (7, "C (2000)", "Drama"),
            (7, "B (2000)", "Drama"),
            (8, None, "Drama"),
            (8, "Z (1700)", "Drama"),
            (None, "Nobody (2000)", "Drama"),
        ],
    )
    kept = cleaning.clean_movies(raw).collect()
    assert [(r.movie_id, r.title) for r in kept] == [(7, "B (2000)")]
    dropped = {r.movie_id: r.reason for r in cleaning.rejected_movie_ids(raw).collect()}
    assert dropped == {8: "year_out_of_range"}


def test_genre_tokens_keep_empty_and_repeated_tokens(spark):
    raw = _movies(
        spark,
        [(1, "x", "Drama||Comedy"), (2, "x", "A|"), (3, "x", ""), (4, "x", None), (5, "x", "A|A")],
    )
    tokens = sorted((r.movie_id, r.genre) for r in cleaning.movie_genre_tokens(raw).collect())
    assert tokens == [
        (1, ""),
        (1, "Comedy"),
        (1, "Drama"),
        (2, ""),
        (2, "A"),
        (3, ""),
        (5, "A"),
        (5, "A"),
    ]
