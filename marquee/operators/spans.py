"""Ratings over any span of years, from small summaries stored per movie and year.

The number of distinct users and the quantiles of two years can't be added up, but sketches of
them can be merged.  A span of years therefore reads one row per movie and year, and no ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from marquee.sources.tables import YEAR_PARTITION

YEARLY_SKETCHES = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("n_ratings", LongType()),
        StructField("rating_sketch", BinaryType()),
        StructField("user_sketch", BinaryType()),
        StructField(YEAR_PARTITION, IntegerType()),
    ]
)


def yearly_sketches(clean: DataFrame) -> DataFrame:
    """Count, sketch of the ratings and sketch of the users of every movie and year."""
    return clean.groupBy("movie_id", YEAR_PARTITION).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.kll_sketch_agg_float("rating").alias("rating_sketch"),
        F.hll_sketch_agg("user_id").alias("user_sketch"),
    ).select(*YEARLY_SKETCHES.fieldNames())


def span_statistics(sketches: DataFrame) -> DataFrame:
    """Per movie over all given years: ratings, about how many users, and the ratings' quantiles.

    Up to two hundred ratings the quantiles are exact; beyond, their ranks are off by about 1%.
    The number of users is off by about 2%.
    """
    merged = sketches.groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("n_users"),
        F.kll_merge_agg_float("rating_sketch").alias("all"),
    )
    quantiles = {"low_rating": 0.1, "median_rating": 0.5, "high_rating": 0.9}
    return merged.select(
        "movie_id", "n_ratings", "n_users", *(F.kll_sketch_get_quantile_float("all", F.lit(q)).alias(c) for c, q in quantiles.items())
    )
