"""Table schemas and the readers and writers of raw, silver and gold tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RAW_RATINGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", FloatType()),
        StructField("ts", LongType()),
    ]
)

RAW_MOVIES = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

RAW_TAGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("tag", StringType()),
        StructField("ts", LongType()),
    ]
)

CSV_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("text", StringType()),
    ]
)

SILVER_RATINGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", FloatType()),
        StructField("rating_date", DateType()),
        StructField("rating_year", IntegerType()),
    ]
)

SILVER_MOVIES = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
        StructField("release_year", IntegerType()),
        StructField("title_clean", StringType()),
    ]
)

SILVER_TAGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("tag", StringType()),
        StructField("tag_key", StringType()),
        StructField("tag_date", DateType()),
    ]
)

RATINGS_BY_GENRE = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("user_id", LongType()),
        StructField("rating", FloatType()),
        StructField("rating_date", DateType()),
        StructField("rating_year", IntegerType()),
        StructField("genres", StringType()),
        StructField("genre", StringType()),
    ]
)

TOP_MOVIES = StructType(
    [
        StructField("title_clean", StringType()),
        StructField("genres", StringType()),
        StructField("n_ratings", LongType()),
        StructField("avg_rating", DoubleType()),
    ]
)

GENRE_STATS = StructType(
    [
        StructField("genre", StringType()),
        StructField("n_ratings", LongType()),
        StructField("n_movies", LongType()),
        StructField("avg_rating", DoubleType()),
    ]
)

TOP_BY_GENRE = StructType(
    [
        StructField("genre", StringType()),
        StructField("rank_in_genre", IntegerType()),
        StructField("title_clean", StringType()),
        StructField("avg_rating", DoubleType()),
        StructField("n_ratings", LongType()),
    ]
)

YEAR_PARTITION = "rating_year"


def table_path(folder: str, name: str) -> str:
    """Location of the single-file Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema; columns are selected by name."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_raw_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "ratings"), RAW_RATINGS)


def read_raw_movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "movies"), RAW_MOVIES)


def read_raw_tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "tags"), RAW_TAGS)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "csv_lines"), CSV_LINES)


def write_table(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Replace the Parquet table at ``path`` with the rows of ``df``."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str = YEAR_PARTITION) -> None:
    """Replace the whole table at ``path``, one folder per value of ``by``.

    Static overwrite is set for this write only, so a rerun with fewer years
    leaves no stale partition behind.  A rebalance on ``by`` lets adaptive
    execution size the files of each year instead of writing one small file
    per task and year; large years are split, not sent to one task.
    """
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(by)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    years: Iterable[int] | None = None,
    by: str = YEAR_PARTITION,
) -> DataFrame:
    """Read a year-partitioned table with its known schema.

    With ``years`` only those partitions are listed and scanned (the filter is on
    the partition column, so it becomes a partition filter).  Null-year rows are
    stored in the default partition and read back as null; they are excluded
    whenever ``years`` is given.  An empty table reads as zero rows.
    """
    df = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if years is not None:
        df = df.where(F.col(by).isin([int(y) for y in years]))
    return df


def is_any_of(column: str, values: list[int | None]) -> Column:
    """Whether a column has one of some values, of which None stands for null."""
    wanted = F.col(column).isin([v for v in values if v is not None])
    return wanted | F.col(column).isNull() if None in values else wanted


def of_years(spark: SparkSession, path: str, schema: StructType, years: list[int | None]) -> DataFrame:
    """Stored rows of some years, of which None stands for rows without a time."""
    return read_table(spark, path, schema).where(is_any_of(YEAR_PARTITION, years))


def without_stored(rows: DataFrame, stored: DataFrame, keys: list[str], few: bool = False) -> DataFrame:
    """The rows whose keys ``stored`` lacks; nulls are equal.

    If the rows are ``few``, they are sent to every task that reads ``stored``, which then needs no shuffle.
    """
    known = stored.select(*(F.col(c).alias(f"_{c}") for c in keys))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys))
    if few:
        known = known.join(F.broadcast(rows.select(*keys)), same, "left_semi")
    return rows.join(known, same, "left_anti")
