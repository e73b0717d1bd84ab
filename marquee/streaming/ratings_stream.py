"""Continuous cleaning, parsing and aggregation of arriving ratings.

Sources are file streams: every new file in the source folder is a delivery.
Progress is saved in a checkpoint folder, and all sinks are exactly-once (file
sinks commit through their own log; per-batch writes overwrite the folder of
their batch id), so a restart after a stop resumes without losing or repeating
rows.

Exact repeats are removed across the whole stream however far apart they
arrive; no row is dropped for arriving late, so no watermark is used.  The
distinct ratings are kept as a table on storage, partitioned by year, and each
batch adds what its years lack.  Memory therefore does not grow with the
stream.  Where that table is not the result itself, its years share a bounded
number of folders, since faulty times can give thousands of years.
``clean_rating_stream`` keeps the ratings in the streaming state instead, for
queries that need a streaming DataFrame.

Aggregates keep totals per movie, or per genre and movie for genre
popularity: each batch publishes its updated ``(key, n_ratings, rating_sum)``
rows, and the published tables are read from the latest row of each key.
A compaction call writes the latest rows as a snapshot, so reads of a
long-running stream scan the newest snapshot and the batches after it only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from marquee.operators.cleaning import RATING_HI, RATING_LO, distinct_ratings, valid_rating, with_rating_day
from marquee.operators import genres
from marquee.operators.genres import explode_genres
from marquee.operators.joins import MAX_BROADCAST_ROWS, join_catalogue, salted_join
from marquee.operators.movie_stats import eligible_from_totals, rating_totals, top_movies_ranked_from_totals
from marquee.functions import rounded_mean
from marquee.sources.storage import materialised
from marquee.sources.csv_lines import RATINGS_CSV, parse_ratings_csv, rejects_of_file
from marquee.sources.tables import RATINGS_BY_GENRE, RAW_RATINGS, SILVER_RATINGS, YEAR_PARTITION, is_any_of, read_table, without_stored

# Rows published by the per-movie totals stream, one folder per micro-batch id.
CHANGELOG = "movie_id bigint, n_ratings bigint, rating_sum double, batch_id bigint"
GENRE_CHANGELOG = (
    "genre string, movie_id bigint, n_ratings bigint, rating_sum double, batch_id bigint"
)
# Distinct clean ratings of a stream, with the time that tells repeats apart and the batch that brought them.
STREAMED_RATINGS = StructType([*SILVER_RATINGS.fields, RAW_RATINGS["ts"], StructField("batch_id", LongType())])
# Where the ratings are kept beside a result, all years share so many folders.
YEAR_GROUP, YEAR_GROUPS = "year_group", 32
GROUPED_RATINGS = StructType([*STREAMED_RATINGS.fields, StructField(YEAR_GROUP, IntegerType())])
DAY_CHANGELOG = "rating_date date, movie_id bigint, n_ratings bigint, rating_sum double, batch_id bigint"
TRENDING = "span_end date, rank int, movie_id bigint, title_clean string, n_ratings bigint, batch_id bigint"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """File stream of Parquet rows at ``path`` with a declared schema.

    ``path`` is a folder receiving delivery files, or a single file, which is
    then watched as the only matching name in its folder.  A batch takes all new
    files, or ``max_files`` of them.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def distinct_within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct rows of each Arrow batch; nulls equal nulls and NaN equals NaN, as in Spark."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        names = table.column_names
        yield from table.group_by(names, use_threads=False).aggregate([]).select(names).to_batches()


def clean_rating_stream(raw: DataFrame, lo: float = RATING_LO, hi: float = RATING_HI) -> DataFrame:
    """Streaming silver ratings: invalid rows dropped, repeats removed across the stream."""
    valid = raw.where(valid_rating(lo, hi)).select(*RAW_RATINGS.fieldNames())
    collapsed = valid.mapInArrow(distinct_within_batches, RAW_RATINGS)
    kept = collapsed.dropDuplicates(list(RAW_RATINGS.fieldNames()))
    return with_rating_day(kept).select(*SILVER_RATINGS.fieldNames())


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the stream to a Parquet folder; with ``available_now`` process what is there and stop."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path)
    if available_now:
        _run(query)
    return query


def grouped_for_year_files(stream: DataFrame, spread: int | None = None, by: str = YEAR_PARTITION) -> DataFrame:
    """Rows of a batch grouped by year, or the column ``by``, and one of ``spread`` hash buckets.

    A partitioned write makes one file per task and year.  Straight after
    repeat removal every partition holds rows of every year, so a batch
    would write a file per partition and year; grouped, it writes about
    ``spread`` files per year, and a year holding a large share of the rows is
    still written by ``spread`` tasks.  By default that is an eighth of the session's
    shuffle partitions, which are sized for the batches, and at least 4.
    """
    partitions = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if spread is None:
        spread = max(4, partitions // 8)
    bucket = F.pmod(F.xxhash64("user_id", "movie_id", "rating", "rating_date"), F.lit(spread))
    return stream.repartition(partitions, by, bucket)


def year_group() -> Column:
    """The folder that a rating's year shares with others; null without a year."""
    return F.pmod(YEAR_PARTITION, F.lit(YEAR_GROUPS))


def add_new_ratings(
    batch: DataFrame, batch_id: int, path: str, year_writers: int | None = None, by: str = YEAR_PARTITION
) -> DataFrame:
    """Store the clean ratings of a raw batch that the table at ``path`` lacks, and return them.

    The table is partitioned ``by`` year or by group of years, and only those of the batch are read.
    A batch run again after a stop finds what it had stored, adds the rest and returns the same rows.
    """
    spark, schema = batch.sparkSession, GROUPED_RATINGS if by == YEAR_GROUP else STREAMED_RATINGS
    valid = batch.where(valid_rating())
    new = with_rating_day(distinct_ratings(valid)).withColumns({"batch_id": F.lit(batch_id).cast("bigint"), YEAR_GROUP: year_group()})
    own = F.lit(True)
    if not read_table(spark, path, schema).isEmpty():
        own = is_any_of(by, [r[0] for r in with_rating_day(valid.select("ts")).withColumn(YEAR_GROUP, year_group()).select(by).distinct().collect()])
        new = without_stored(new, read_table(spark, path, schema).where(own), RAW_RATINGS.fieldNames())
    grouped_for_year_files(new.select(*schema.fieldNames()), year_writers, by).write.mode("append").partitionBy(by).parquet(path)
    return read_table(spark, path, schema).where(own & (F.col("batch_id") == batch_id))


def for_new_ratings(
    raw: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    then: Callable[[DataFrame, int], None] | None = None,
    year_writers: int | None = None,
    by: str = YEAR_PARTITION,
) -> StreamingQuery:
    """Add arriving ratings to the table at ``path`` and call ``then`` with each batch's new ones.

    The table is partitioned ``by`` year or by group of years.  ``then`` also gets the number of the
    batch, and must replace what it wrote for that number before.
    """
    schema = GROUPED_RATINGS if by == YEAR_GROUP else STREAMED_RATINGS
    raw.sparkSession.createDataFrame([], schema).write.mode("ignore").partitionBy(by).parquet(path)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = add_new_ratings(batch, batch_id, path, year_writers, by)
        if then is not None:
            then(new, batch_id)

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        _run(query)
    return query


def _beside(checkpoint: str) -> str:
    """Where a stream keeps its distinct ratings if they are not its result."""
    return f"{checkpoint.rstrip('/')}_ratings"


def stream_clean_ratings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
    year_writers: int | None = None,
) -> StreamingQuery:
    """Clean arriving raw ratings into a year-partitioned silver folder."""
    raw = read_stream(spark, source, RAW_RATINGS, max_files)
    return for_new_ratings(raw, output, checkpoint, available_now, year_writers=year_writers)


def stream_parse_ratings_csv(
    spark: SparkSession,
    source: str,
    bronze: str,
    quarantine: str,
    checkpoint: str,
    schema: StructType,
    available_now: bool = True,
    max_files: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse arriving CSV lines into bronze ratings and send rejected lines to quarantine."""
    lines = read_stream(spark, source, schema, max_files)
    parsed = append_to_files(
        parse_ratings_csv(lines), bronze, f"{checkpoint}/bronze", available_now=available_now
    )
    rejected = append_to_files(
        rejects_of_file(lines, RATINGS_CSV),
        quarantine,
        f"{checkpoint}/quarantine",
        available_now=available_now,
    )
    return parsed, rejected


def publish_updates(
    raw: DataFrame,
    totals_of: Callable[[DataFrame], DataFrame],
    keys: list[str],
    schema: str,
    changelog: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 0,
    then: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """Keep totals of arriving ratings, writing each batch's updated rows to ``changelog/batch_id=N``.

    ``totals_of`` gives ``n_ratings`` and ``rating_sum`` by ``keys``, here of a batch's new ratings,
    which are added to the latest totals.  A batch replayed after a failure replaces its own folder,
    so it leaves one copy.  With a positive ``compact_every``, every ``compact_every``-th
    batch also writes a snapshot after publishing, so reads of a long-running
    stream stay bounded by the keys and the batches since the last snapshot.
    ``then`` runs after each published batch, to derive tables from it.
    """

    def publish(new: DataFrame, batch_id: int) -> None:
        session, totals = new.sparkSession, totals_of(new)
        if has_earlier(session, changelog, batch_id):
            before = _latest(session, changelog, schema, keys, batch_id).drop("batch_id").withColumnsRenamed({"n_ratings": "_n", "rating_sum": "_sum"})
            n, total = (F.col(c) + F.coalesce(old, F.lit(0)) for c, old in (("n_ratings", "_n"), ("rating_sum", "_sum")))
            totals = totals.join(before, keys, "left").select(*keys, n.alias("n_ratings"), total.alias("rating_sum"))
        totals.write.mode("overwrite").parquet(f"{changelog}/batch_id={batch_id}")
        if then is not None:
            then(session, batch_id)
        if compact_every > 0 and (batch_id + 1) % compact_every == 0:
            compact_changelog(session, changelog, schema, keys)

    return for_new_ratings(raw, _beside(checkpoint), checkpoint, available_now, publish, by=YEAR_GROUP)


def stream_movie_totals(
    spark: SparkSession,
    source: str,
    changelog: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 0,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep per-movie totals of clean ratings, publishing each batch's updated rows."""
    raw = read_stream(spark, source, RAW_RATINGS, max_files)
    return publish_updates(raw, rating_totals, ["movie_id"], CHANGELOG, changelog, checkpoint, available_now, compact_every)


def _join_to_catalogue(
    cleaned: DataFrame, catalogue: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Stream-to-catalogue join, broadcast when the stored catalogue is within the row bound.

    Adaptive execution does not re-plan micro-batches, so a plain shuffle join
    would send every rating of a heavily rated movie to one task in each batch.
    The row-checked broadcast avoids the shuffle; a larger catalogue is joined
    by a salted shuffle join, which spreads each movie's ratings over several tasks.
    """
    if catalogue.count() <= max_broadcast_rows:
        return cleaned.join(F.broadcast(catalogue), "movie_id", "inner")
    spread = ("user_id", "rating_date", "rating")
    return salted_join(cleaned, catalogue, spread, "movie_id", "inner")


def stream_genre_totals(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    changelog: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 0,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep totals per genre and movie against a fixed clean catalogue, publishing updates.

    The catalogue is materialised once, so micro-batches join to a stored copy
    instead of recomputing it.  A batch is summed by movie before it meets the genres.
    """
    catalogue = materialised(movies.select("movie_id", "genres"))
    raw = read_stream(spark, source, RAW_RATINGS, max_files)

    def totals_of(new: DataFrame) -> DataFrame:
        known = join_catalogue(rating_totals(new), catalogue, strategy="broadcast", max_broadcast_rows=max_broadcast_rows)
        sums = (F.sum(c).alias(c) for c in ("n_ratings", "rating_sum"))
        return explode_genres(known).groupBy("genre", "movie_id").agg(*sums)

    return publish_updates(
        raw, totals_of, ["genre", "movie_id"], GENRE_CHANGELOG, changelog, checkpoint, available_now, compact_every
    )


def latest_genre_totals(spark: SparkSession, changelog: str) -> DataFrame:
    """The most recently published totals of every genre and movie."""
    return _latest(spark, changelog, GENRE_CHANGELOG, ["genre", "movie_id"]).drop("batch_id")


def compact_genre_totals(spark: SparkSession, changelog: str) -> int:
    return compact_changelog(spark, changelog, GENRE_CHANGELOG, ["genre", "movie_id"])


def genre_popularity_from_genre_totals(latest: DataFrame) -> DataFrame:
    """Genre popularity from the latest per-genre-and-movie totals."""
    agg = latest.groupBy("genre").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return agg.select(
        "genre",
        "n_ratings",
        "n_movies",
        rounded_mean("rating_sum", "n_ratings", 2).alias("avg_rating"),
    )


def _subfolder_values(
    spark: SparkSession, path: str, prefix: str, committed_only: bool = False
) -> list[int]:
    """Sorted ``N`` of the ``<prefix>N`` subfolders.

    With ``committed_only``, only folders holding the ``_SUCCESS`` commit marker count.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    folders = [status.getPath() for status in fs.listStatus(jpath) if status.isDirectory()]
    if committed_only:
        Path = spark._jvm.org.apache.hadoop.fs.Path
        folders = [f for f in folders if fs.exists(Path(f, "_SUCCESS"))]
    names = [f.getName() for f in folders]
    return sorted(int(n[len(prefix) :]) for n in names if n.startswith(prefix))


def _snapshots(changelog: str) -> str:
    return f"{changelog.rstrip('/')}_snapshots"


def has_earlier(spark: SparkSession, changelog: str, batch_id: int) -> bool:
    """Whether a batch before ``batch_id`` has published anything."""
    return any(n < batch_id for n in _subfolder_values(spark, changelog, "batch_id="))


def _latest(spark: SparkSession, changelog: str, schema: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Latest published row per key: newest snapshot plus the batches published after it.

    With ``before``, only what was published before that batch.
    """
    log = spark.read.schema(schema).parquet(changelog)
    # A snapshot whose write did not commit is passed over for an older one or the full log.
    done = _subfolder_values(spark, _snapshots(changelog), "upto=", committed_only=True)
    if before is not None:
        log, done = log.where(F.col("batch_id") < before), [n for n in done if n < before]
    if done:
        upto = done[-1]
        snapshot = spark.read.schema(schema).parquet(f"{_snapshots(changelog)}/upto={upto}")
        log = snapshot.unionByName(log.where(F.col("batch_id") > upto))
    elif len(_subfolder_values(spark, changelog, "batch_id=")) == 1:
        return log.select(*keys, "n_ratings", "rating_sum", "batch_id")  # a batch has each key once
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct("n_ratings", "rating_sum", "batch_id"), F.col("batch_id")).alias("t")
    )
    return latest.select(*keys, "t.n_ratings", "t.rating_sum", "t.batch_id")


def compact_changelog(spark: SparkSession, changelog: str, schema: str, keys: list[str]) -> int:
    """Write the latest row of every key as a snapshot ``<changelog>_snapshots/upto=B``.

    ``B`` is the newest published batch.  Later reads start from the newest
    snapshot and only scan the batches published after it.  Nothing is
    deleted; published batch folders stay readable.  Returns ``B``, or -1 when
    nothing has been published yet.
    """
    batches = _subfolder_values(spark, changelog, "batch_id=")
    if not batches:
        return -1
    upto = batches[-1]
    latest = _latest(spark, changelog, schema, keys).where(F.col("batch_id") <= upto)
    latest.write.mode("overwrite").parquet(f"{_snapshots(changelog)}/upto={upto}")
    return upto


def latest_movie_totals(spark: SparkSession, changelog: str) -> DataFrame:
    """The most recently published totals of every movie."""
    return _latest(spark, changelog, CHANGELOG, ["movie_id"]).drop("batch_id")


def compact_movie_totals(spark: SparkSession, changelog: str) -> int:
    return compact_changelog(spark, changelog, CHANGELOG, ["movie_id"])


def movie_stats_from_totals(totals: DataFrame, min_votes: int = 20) -> DataFrame:
    return eligible_from_totals(totals, min_votes).select("movie_id", "n_ratings", "avg_rating")


def top_movies_from_totals(totals: DataFrame, movies: DataFrame, min_votes: int = 50) -> DataFrame:
    return top_movies_ranked_from_totals(totals, movies, min_votes).select(
        "movie_id", "title_clean", "genres", "n_ratings", "avg_rating"
    )


def genre_popularity_from_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    return genres.genre_popularity_from_totals(totals, movies, ordered=False)


def stream_ratings_by_genre(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    max_files: int | None = None,
) -> StreamingQuery:
    """Expand arriving clean ratings by the genres of a fixed clean catalogue, into ``output/batch_id=N``.

    The catalogue is materialised once, so micro-batches join to a stored copy.
    """
    catalogue = materialised(movies.select("movie_id", "genres"))

    def expand(new: DataFrame, batch_id: int) -> None:
        joined = _join_to_catalogue(new, catalogue, max_broadcast_rows)
        expanded = explode_genres(joined).select(*RATINGS_BY_GENRE.fieldNames())
        expanded.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    raw = read_stream(spark, source, RAW_RATINGS, max_files)
    return for_new_ratings(raw, _beside(checkpoint), checkpoint, available_now, expand, by=YEAR_GROUP)


def _span_ends(days: int):
    """One row for each span of ``days`` days that holds ``rating_date``, by its last day."""
    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add("rating_date", i)))


def _contenders(daily: DataFrame, days: int, k: int) -> DataFrame:
    """``daily`` without the days on which a movie can't be among the ``k`` most rated of any span.

    The k-th most ratings of a movie on a day are reached by k movies in every span that holds the day.  A
    movie with fewer in all days that share a span with it is behind them.  Few movies are left to be
    counted in several spans, and those with all their days that matter.
    """
    order = Window.partitionBy("rating_date").orderBy(F.desc("n_ratings"))
    least = daily.select("rating_date", "n_ratings").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    least = least.where(F.col("place") == k).select("rating_date", F.col("n_ratings").alias("least"))
    near = Window.partitionBy("movie_id").orderBy(F.unix_date("rating_date")).rangeBetween(1 - days, days - 1)
    around = daily.select("rating_date", "movie_id", "n_ratings", F.sum("n_ratings").over(near).alias("around"))
    # One row for each day of the calendar at most.
    return around.join(F.broadcast(least), "rating_date", "left").where(F.col("around") >= F.coalesce("least", F.lit(0)))


def trending_movies(daily: DataFrame, movies: DataFrame, days: int = 7, k: int = 10, spans: DataFrame | None = None) -> DataFrame:
    """The ``k`` most rated movies of every span of ``days`` days, or only of ``spans`` (span_end).

    ``daily`` has one row per day and movie.  Ties go to the smaller id.
    """
    counted = _contenders(daily, days, k).select(_span_ends(days).alias("span_end"), "movie_id", "n_ratings")
    if spans is not None:
        counted = counted.join(spans, "span_end", "left_semi")
    totals = counted.groupBy("span_end", "movie_id").agg(F.sum("n_ratings").alias("n_ratings"))
    order = Window.partitionBy("span_end").orderBy(F.desc("n_ratings"), "movie_id")
    top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(movies.select("movie_id", "title_clean"), "movie_id", "left").select(
        "span_end", "rank", "movie_id", "title_clean", "n_ratings"
    )


def stream_trending_movies(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    output: str,
    checkpoint: str,
    days: int = 7,
    k: int = 10,
    available_now: bool = True,
    compact_every: int = 0,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the most rated movies of every span of ``days`` days current while ratings arrive.

    Ratings are counted by day and movie.  Each batch then publishes the lists of the spans that it
    changed, however old they are, under ``output/spans``.
    """
    catalogue = materialised(movies.select("movie_id", "title_clean"))
    keys, changelog = ["rating_date", "movie_id"], f"{output}/days"

    def publish_spans(session: SparkSession, batch_id: int) -> None:
        changed = None  # the first batch changes every span that there is
        if has_earlier(session, changelog, batch_id):
            dates = session.read.parquet(f"{changelog}/batch_id={batch_id}").select("rating_date").distinct()
            changed = dates.select(_span_ends(days).alias("span_end")).distinct()
        daily = _latest(session, changelog, DAY_CHANGELOG, keys)
        top = trending_movies(daily, catalogue, days, k, changed)
        top.write.mode("overwrite").parquet(f"{output}/spans/batch_id={batch_id}")

    return publish_updates(
        read_stream(spark, source, RAW_RATINGS, max_files),
        lambda new: rating_totals(new.where(F.col("rating_date").isNotNull()), keys),
        keys,
        DAY_CHANGELOG,
        changelog,
        checkpoint,
        available_now,
        compact_every,
        publish_spans,
    )


def latest_trending_movies(spark: SparkSession, output: str) -> DataFrame:
    """The most recently published list of every span."""
    lists = spark.read.schema(TRENDING).parquet(f"{output}/spans")
    newest = F.max("batch_id").over(Window.partitionBy("span_end"))
    return lists.withColumn("newest", newest).where(F.col("batch_id") == F.col("newest")).drop("batch_id", "newest")
