"""What ratings tell in the order of time: which one holds, sittings, shifts, and tags given before.

The functions that need times take raw ratings, since silver ratings only keep the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.cleaning import distinct_ratings, valid_rating
from marquee.operators.tags import WHITE_SPACE

GAP_SECONDS = 1800
TASK_ROWS = 500_000  # ratings that one task puts in order of time, about; a user's stay together
TIED = 1e-9  # shifts that differ by less are equal
PAIR_GROUPS = 1_000_000  # groups over which pairs of user and movie are dealt


def timed_ratings(raw: DataFrame) -> DataFrame:
    """The distinct raw ratings that cleaning keeps, with their times."""
    return distinct_ratings(raw.where(valid_rating()))


def rating_history(raw: DataFrame) -> DataFrame:
    """Every rating with the time from which it held, until when, and the one before it.

    A user's ratings of a movie follow each other by time, an unknown time first.  Of several at
    one time the highest counts.  The current rating has no ``valid_to``.
    """
    rated = timed_ratings(raw).groupBy("user_id", "movie_id", "ts").agg(F.max("rating").alias("rating"))
    order = Window.partitionBy("user_id", "movie_id").orderBy("ts")
    return rated.select(
        "user_id",
        "movie_id",
        "rating",
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(order).alias("valid_to"),
        F.lag("rating").over(order).alias("previous_rating"),
    )


def rating_sessions(raw: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Sittings of every user: ratings of which each comes less than ``gap`` seconds after the one before.

    A session is named by its start, which each of its ratings finds by looking back.  The users are
    dealt to more tasks the more ratings there are, so that the memory of a task doesn't grow with them.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // TASK_ROWS))
    timed = timed_ratings(raw).where(F.col("ts").isNotNull()).repartition(tasks, "user_id")
    order = Window.partitionBy("user_id").orderBy("ts")
    before = F.lag("ts").over(order)
    started = timed.withColumn("start", F.when(before.isNull() | (F.col("ts") - before >= gap), F.col("ts")))
    placed = started.withColumn("session_start", F.last("start", ignorenulls=True).over(order))
    return placed.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies")
    )


def rating_shifts(clean: DataFrame, min_votes: int = 50) -> DataFrame:
    """For every movie the day from which its ratings differ most from those before.

    The difference of the two means is weighed by the numbers of ratings on both sides.  Ratings are
    first summed by movie and day, so a popular movie is no more work than its number of days.
    """
    days = clean.where(F.col("rating_date").isNotNull()).groupBy("movie_id", "rating_date")
    days = days.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    movie = Window.partitionBy("movie_id")
    earlier = movie.orderBy("rating_date").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select(
        "movie_id",
        F.col("rating_date").alias("change_date"),
        F.sum("n").over(earlier).alias("n_before"),
        F.sum("total").over(earlier).alias("before"),
        F.sum("n").over(movie).alias("n_all"),
        F.sum("total").over(movie).alias("all"),
    ).where((F.col("n_all") >= min_votes) & F.col("n_before").isNotNull())
    split = sums.select(
        "movie_id",
        "change_date",
        "n_before",
        (F.col("before") / F.col("n_before")).alias("avg_before"),
        (F.col("n_all") - F.col("n_before")).alias("n_after"),
        ((F.col("all") - F.col("before")) / (F.col("n_all") - F.col("n_before"))).alias("avg_after"),
    )
    weight = F.sqrt(F.col("n_before").cast("double") * F.col("n_after") / (F.col("n_before") + F.col("n_after")))
    shifts = split.withColumn("shift", F.abs(F.col("avg_after") - F.col("avg_before")) * weight)
    greatest = shifts.withColumn("most", F.max("shift").over(movie)).where(F.col("shift") > F.col("most") - TIED).drop("most")
    first = greatest.groupBy("movie_id").agg(F.min(F.struct(*greatest.columns[1:])).alias("at"))
    return first.select("movie_id", "at.*")


def latest_tags(raw_ratings: DataFrame, raw_tags: DataFrame) -> DataFrame:
    """Every rating with the tag that its user had last given the movie by then, if any.

    Tags and ratings are put in one order by time and each rating looks back, so no rating is
    joined with all tags of its movie.  A tag of the same second counts as earlier; of several at one
    time, the last in code point order is taken.  Ratings without a time get no tag, and blank tags
    or those without a time are ignored.

    Most pairs of user and movie have a single rating, so many pairs share a group that is put in
    order, pair after pair.  A rating that finds the tag of another pair has none.
    """
    seen = F.col("ts").isNotNull() & F.col("tag").rlike(f"[^{WHITE_SPACE}]")
    tags = raw_tags.where(seen).select(
        "user_id", "movie_id", "ts", F.lit(None).cast("float").alias("rating"), F.struct(F.col("ts").alias("tagged_at"), "tag").alias("given")
    )
    ratings = timed_ratings(raw_ratings).withColumn("given", F.lit(None).cast("struct<tagged_at: bigint, tag: string>"))
    group = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(PAIR_GROUPS))
    order = Window.partitionBy(group).orderBy("user_id", "movie_id", "ts", F.col("rating").isNotNull(), "given")
    tag = F.when(F.col("given").isNotNull(), F.struct("user_id", "movie_id", "given"))
    events = ratings.unionByName(tags).withColumn("last", F.last(tag, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    own = (F.col("last.user_id") == F.col("user_id")) & (F.col("last.movie_id") == F.col("movie_id"))
    found = events.where(F.col("rating").isNotNull()).withColumn("given", F.when(own, F.col("last.given")))
    return found.select("user_id", "movie_id", "rating", "ts", "given.tag", "given.tagged_at")
