"""Erase users from stored tables, and bring the gold tables to what they would be without them.

Files can't be changed, so the folders that hold rows of these users are written anew.  The
rows that stay are first stored under ``root/erasure``, with the list of folders to replace.  Only
then are the folders overwritten.  A run that stops half-way therefore loses nothing: the next one
finishes the listed folders before it looks for users.  At the end both are empty again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.movie_stats import rating_totals
from marquee.plans.deliveries import sum_years
from marquee.plans.layered_job import LayeredPaths, store_gold
from marquee.sources.storage import path_exists
from marquee.sources.tables import SILVER_RATINGS, YEAR_PARTITION, read_partitioned, write_table

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # folder of the rows without a value
_FOLDERS = "folder string"


def _finish(spark: SparkSession, path: str, held: str, schema: StructType | None = None) -> bool:
    """Replace the folders of the table at ``path`` that an erasure has listed; whether there were any.

    All folders that keep rows are replaced by one job, so large ones don't wait for each other.
    """
    if not path_exists(spark, f"{held}/folders/_SUCCESS"):
        return False
    folders = [r.folder for r in spark.read.schema(_FOLDERS).parquet(f"{held}/folders").collect()]
    if not folders:
        return False
    schema = schema or spark.read.parquet(path).schema
    if folders == [""]:
        write_table(spark.read.schema(schema).parquet(f"{held}/rows"), path)
    else:
        by = folders[0].partition("=")[0]
        filled = [f for f in folders if path_exists(spark, f"{held}/rows/{f}")]
        if filled:
            rows = spark.read.schema(schema).parquet(f"{held}/rows")
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
        for folder in set(folders) - set(filled):
            write_table(spark.createDataFrame([], StructType([f for f in schema if f.name != by])), f"{path}/{folder}")
    write_table(spark.createDataFrame([], _FOLDERS), f"{held}/folders")
    write_table(spark.createDataFrame([], schema), f"{held}/rows")
    return True


def erase_rows(
    spark: SparkSession, path: str, users: Iterable[int], held: str, by: str | None = None, stored: DataFrame | None = None
) -> None:
    """Remove the rows of ``users`` from the table at ``path``, partitioned by ``by`` or not at all.

    Partitions without such rows keep their files.  ``held`` is a folder for this table's unfinished work.
    ``stored`` is the table if it has been opened already, since listing many partitions takes long.
    """
    if _finish(spark, path, held) or stored is None:
        stored = spark.read.parquet(path)
    theirs = F.coalesce(F.col("user_id").isin(list(users)), F.lit(False))
    touched = stored.where(theirs)
    if by is None:
        folders, rest = [] if touched.isEmpty() else [""], stored
    else:
        values = [r[0] for r in touched.select(by).distinct().collect()]
        folders = [f"{by}={NO_VALUE if v is None else v}" for v in values]
        rest = stored.where(F.col(by).isin([v for v in values if v is not None]) | (F.col(by).isNull() & F.lit(None in values)))
    if not folders:
        return
    rest = rest.where(~theirs)
    if by is None:
        write_table(rest, f"{held}/rows")
    else:
        # The files hold one partition each, so their rows need no shuffle.
        rest.write.mode("overwrite").partitionBy(by).parquet(f"{held}/rows")
    write_table(spark.createDataFrame([(f,) for f in folders], _FOLDERS), f"{held}/folders")
    _finish(spark, path, held, stored.schema)


def erase_users(spark: SparkSession, root: str, users: Iterable[int]) -> DataFrame:
    """Erase ``users`` from all tables under ``root``; returns each table's rows before and after.

    Rows without a user stay.  Unknown and repeated ids make no difference, nor does a repeated run.
    """
    paths = LayeredPaths(root)
    tables = {
        "silver_ratings": paths.silver_ratings,
        "silver_tags": paths.silver_tags,
        "rejected_ratings": paths.rejected_ratings,
        "top_movies": paths.top_movies,
        "genre_stats": paths.genre_stats,
        "top_by_genre": paths.top_by_genre,
    }
    chosen = sorted(set(users))
    opened = {name: spark.read.parquet(path) for name, path in tables.items()}
    before = {name: table.count() for name, table in opened.items()}
    for name in ("silver_ratings", "silver_tags", "rejected_ratings"):
        by = YEAR_PARTITION if name == "silver_ratings" else None
        erase_rows(spark, tables[name], chosen, f"{root.rstrip('/')}/erasure/{name}", by, opened[name])
    known = path_exists(spark, paths.rating_totals)  # where deliveries are added
    ratings = read_partitioned(spark, paths.silver_ratings, SILVER_RATINGS)
    store_gold(spark, paths, sum_years(spark, paths) if known else rating_totals(ratings))
    after = {name: (ratings if name == "silver_ratings" else spark.read.parquet(path)).count() for name, path in tables.items()}
    rows = [(name, before[name], after[name]) for name in tables]
    return spark.createDataFrame(rows, "table_name string, n_before long, n_after long")
