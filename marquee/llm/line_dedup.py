"""Remove runs of lines that occur earlier, found by winnowing.

Short runs of lines are hashed, and of every few neighbouring hashes the smallest is a
fingerprint, so that every longer run in common has a fingerprint in common.  Each fingerprint
is also hashed together with the lines next to it, which covers the ends of a run.  Passages of
many words in fewer lines, and whole texts of fewer lines than a run, are fingerprints as well.  The
first position of each hash is joined with all later ones, and the later lines go.  All steps are
Spark's own expressions.

A run is kept as one number, its first line and its length, until it is hashed: repeats among
numbers are found in linear time, so texts may have any number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 3  # lines in a hashed run
WINDOW = 3  # neighbouring runs of which one is a fingerprint; at most RUN, so that matches leave no gap
LONG = 50  # words that make a passage long, however few lines it has


_LENGTHS = 1 << 16  # more than the lines in any hashed run


def _place(at: Column, n: Column | int) -> Column:
    """A run as one number; an earlier run is a smaller one."""
    return at.cast("long") * _LENGTHS + n


def _first_line(place: Column) -> Column:
    return F.floor(place / _LENGTHS).cast("int")


def _length(place: Column) -> Column:
    return (place % _LENGTHS).cast("int")


def _hash(lines: Column, at: Column, n: Column) -> Column:
    return F.xxhash64(F.slice(lines, at + 1, n))


def _fingerprints(lines: Column, run: int, window: int) -> Column:
    """Places of the runs with the smallest hash of their window.

    ``lines`` are hashes of lines.  Texts with fewer runs than a window have one fingerprint,
    and a text with fewer lines than a run is one itself.
    """
    n = F.least(F.size(lines), F.lit(run))
    starts = F.when(n > 0, F.sequence(F.lit(0), F.size(lines) - n))
    runs = F.transform(starts, lambda i: F.struct(_hash(lines, i, n).alias("hash"), _place(i, n).alias("place")))
    # The runs are bound to a variable, else each window would hash the whole text again.
    smallest = F.transform(
        F.array(runs),
        lambda r: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(r) - window, F.lit(0))), lambda i: F.array_min(F.slice(r, i + 1, window))["place"]
        ),
    )[0]
    return F.array_distinct(smallest)


def _long_passages(lines: Column, words: Column, most: int, long: int) -> Column:
    """Places of the runs of up to ``most`` lines that have ``long`` words.

    Only those that would be too short without their first or without their last line.  They
    cover every longer run of up to ``most`` lines.
    """

    def enough(at: Column, n: int) -> Column:
        return sum((F.get(words, at + k) for k in range(n)), F.lit(0)) >= long

    def of_length(n: int) -> Column:
        starts = F.when(F.size(lines) >= n, F.sequence(F.lit(0), F.size(lines) - n))
        least = F.filter(starts, lambda i: enough(i, n) & ~(enough(i, n - 1) & enough(i + 1, n - 1)))
        return F.coalesce(F.transform(least, lambda i: _place(i, n)), F.array().cast("array<bigint>"))

    return F.concat(*map(of_length, range(1, most + 1)))


def _with_neighbours(lines: Column, places: Column, reach: int) -> Column:
    """The runs, and each with up to ``reach`` lines more before it or after it."""
    more = [(0, 0), *((k, 0) for k in range(1, reach + 1)), *((0, k) for k in range(1, reach + 1))]

    def grown(place: Column) -> Column:
        wider = F.array(*(place - before * _LENGTHS + before + after for before, after in more))
        return F.filter(wider, lambda w: (w >= 0) & (_first_line(w) + _length(w) <= F.size(lines)))

    return F.flatten(F.transform(places, grown))


def repeated_runs(lines: DataFrame, run: int = RUN, window: int = WINDOW, long: int = LONG) -> DataFrame:
    """Runs of lines that occur earlier: doc_id, text_key, first and upto as line numbers.

    ``lines`` has doc_id, text_key and the arrays ``hashes`` and ``words`` (their number in each
    line).  Earlier means in a smaller doc_id, or further up in the same text.
    """
    hashes = F.col("hashes")
    fingerprints = _with_neighbours(hashes, _fingerprints(hashes, run, window), window - 1)
    places = F.array_union(fingerprints, _long_passages(hashes, F.col("words"), run + window - 2, long))
    runs = F.transform(places, lambda p: F.struct(_hash(hashes, _first_line(p), _length(p)).alias("hash"), _first_line(p).alias("at"), _length(p).alias("n")))
    found = lines.select("doc_id", "text_key", F.explode(runs).alias("f"))
    places = found.select(F.col("f.hash").alias("hash"), F.struct("doc_id", F.col("f.at").alias("at"), "text_key").alias("place"), F.col("f.n").alias("n_lines"))
    firsts = places.groupBy(F.col("hash").alias("of")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = places.join(firsts, F.col("hash") == F.col("of")).filter(
        (F.col("place.doc_id") > F.col("first.doc_id"))
        | ((F.col("place.text_key") == F.col("first.text_key")) & (F.col("place.at") > F.col("first.at")))
    )
    return later.select("place.doc_id", "place.text_key", F.col("place.at").alias("first"), (F.col("place.at") + F.col("n_lines")).alias("upto")).distinct()


def remove_repeated_lines(docs: DataFrame, run: int = RUN, window: int = WINDOW, long: int = LONG) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) without the runs of lines that occur earlier.

    Returns doc_id, n_lines, n_removed and kept_text.  Lines are equal if they are so without
    outer spaces, tabs and carriage returns.  Every repeated run of ``run + window - 1`` lines
    or ``long`` words is found, others of at least ``run`` lines where they have a fingerprint.
    A text of fewer than ``run`` lines also goes if it equals an earlier text.  Runs are judged on
    the input, and the first of equal lines always stays.  A null text has no lines, an empty one a
    single empty line.  Rows without an id keep all lines, and rows that share an id do not count
    as each other's repeats.
    """
    if not 1 <= window <= run:
        raise ValueError("window must be between 1 and run")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.split("text", "\n", -1).alias("lines"))
    hashes = F.transform("lines", lambda line: F.xxhash64(F.btrim(line, F.lit(" \t\r"))))
    words = F.transform("lines", lambda line: F.regexp_count(line, F.lit(r"\S+")))
    spans = (
        repeated_runs(rows.filter("doc_id is not null").select("doc_id", "text_key", hashes.alias("hashes"), words.alias("words")), run, window, long)
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", F.col("upto") - 1)))).alias("gone"))
    )
    joined = rows.join(spans, (F.col("doc_id") == F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(numbers, lambda i: F.get("lines", i)))
    none = F.lit(0).cast("long")
    n_lines = F.when(F.col("lines").isNull(), none).otherwise(F.size("lines").cast("long"))
    return joined.select(
        "doc_id",
        n_lines.alias("n_lines"),
        F.when(F.col("gone").isNull(), none).otherwise(F.size("gone").cast("long")).alias("n_removed"),
        F.coalesce(F.array_join(kept, "\n"), F.lit("")).alias("kept_text"),
    )
