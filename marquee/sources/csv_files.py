"""Bronze tables from delivered CSV files, read by Spark's CSV reader with declared schemas.

Columns bind by position and the schema is never inferred.  All fields are read as text and
converted as those of CSV lines are: a field that does not convert becomes null, missing
trailing fields are null and extra fields are ignored.  Quotes inside quoted fields are doubled
(``escape='"'``), so ``"The ""Big"" One, Pt 2 (2001)"`` is one title.  Leading
and trailing spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FloatType, LongType, StringType, StructField, StructType

from marquee.sources.csv_lines import to_id, to_rating
from marquee.sources.tables import RAW_MOVIES, RAW_RATINGS, RAW_TAGS

CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
    # An empty field is null unless it is quoted.
    "nullValue": "\u0000",
    "emptyValue": "",
}


def read_csv_files(
    spark: SparkSession, path: str, schema: StructType, header: bool = True, **options: str
) -> DataFrame:
    """Typed rows of the CSV file or folder at ``path``; ``options`` override the defaults."""
    opts = {**CSV_READ_OPTIONS, "header": str(header).lower(), **options}
    texts = spark.read.schema(StructType([StructField(f.name, StringType()) for f in schema])).options(**opts).csv(path)
    convert = {LongType(): to_id, FloatType(): to_rating}
    return texts.select(*(convert.get(f.dataType, lambda c: c)(texts[f.name]).alias(f.name) for f in schema))


def read_ratings_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Bronze ratings ``user_id, movie_id, rating, ts`` from ``userId,movieId,rating,timestamp``."""
    return read_csv_files(spark, path, RAW_RATINGS, header)


def read_movies_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Bronze movies ``movie_id, title, genres`` from ``movieId,title,genres``."""
    return read_csv_files(spark, path, RAW_MOVIES, header)


def read_tags_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Bronze tags ``user_id, movie_id, tag, ts`` from ``userId,movieId,tag,timestamp``."""
    return read_csv_files(spark, path, RAW_TAGS, header)
