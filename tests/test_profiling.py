"""Profiles: preview rows are whole input rows, the rating summary follows its NaN and count rules."""

from __future__ import annotations

import math
from collections import Counter

from marquee.operators import profiling
from marquee.plans import queries
from marquee.sources.tables import RAW_RATINGS, read_raw_ratings


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_preview_returns_distinct_whole_input_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = Counter(map(_key, queries.preview_raw_ratings(spark, folder).collect()))
    table = Counter(map(_key, read_raw_ratings(spark, folder).collect()))
    assert sum(rows.values()) == 5
    for row, n in rows.items():
        assert table[row] >= n


def test_preview_of_a_short_table(spark):
    df = spark.createDataFrame([(1, 1, 3.0, 0), (1, 1, 3.0, 0)], RAW_RATINGS)
    assert profiling.preview(df, 5).count() == 2


def test_summary_with_nan_null_and_one_value(spark):
    with_nan = spark.createDataFrame([(1, 1, 1.0, 0), (1, 2, float("nan"), 0), (1, 3, None, 0)], RAW_RATINGS)
    row = profiling.describe_column(with_nan).first()
    assert row.n == 2 and math.isnan(row.mean) and math.isnan(row.stddev)
    assert row.min == 1.0 and math.isnan(row.max)
    one = profiling.describe_column(spark.createDataFrame([(1, 1, 4.5, 0)], RAW_RATINGS)).first()
    assert (one.n, one.mean, one.stddev, one.min, one.max) == (1, 4.5, None, 4.5, 4.5)
    none = profiling.describe_column(spark.createDataFrame([(1, 1, None, 0)], RAW_RATINGS)).first()
    assert (none.n, none.mean, none.stddev, none.min, none.max) == (0, None, None, None, None)
