"""Typed bronze tables from delivered CSV lines.

A delivery arrives as a table of raw lines (``line_id, file, line_no, text``).
The lines are split into fields by a regular expression evaluated in the JVM,
so parsing is a narrow per-row projection: no shuffle, no Python, and it scales
with the number of lines.

Field rules: fields split at commas outside double quotes; a field starting
with a quote runs to its closing quote (or to the end of the line when
unclosed), doubled quotes inside give one quote and the enclosing quotes are
removed.  An unquoted empty field is null, a quoted empty field is ``''``.
Fields bind by position; missing fields are null and extra fields ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, StringType, StructField, StructType

# One field with the comma that opens it: quoted (closing quote optional) or plain.
# Lines are matched with a comma put in front, so every match is at least one
# character long and an empty first field is not lost.  Possessive
# repeats keep no positions to go back to, so long fields need no deep regex recursion.
FIELD = r',("(?:[^"]++|"")*+"?+|[^,]*+)'

# Content of a quoted field without its enclosing quotes.
QUOTED = r'^"((?:[^"]++|"")*+)"?+\z'

# An integer field: optional minus and ASCII digits only.
INTEGER = r"^-?[0-9]+\z"

# A decimal number with optional sign, fraction and exponent, padded by spaces or tabs.
DECIMAL = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"


@dataclass(frozen=True)
class CsvLayout:
    """Header, field names and field kinds of one delivered file."""

    file: str
    fields: tuple[tuple[str, str], ...]

    @property
    def n_fields(self) -> int:
        return len(self.fields)

    @property
    def schema(self) -> StructType:
        kinds = {"id": LongType(), "rating": FloatType(), "text": StringType()}
        return StructType(
            [StructField("line_id", LongType())]
            + [StructField(name, kinds[kind]) for name, kind in self.fields]
        )


# Delivered files, their columns in header order and how each field converts.
RATINGS_CSV = CsvLayout(
    "ratings.csv",
    (("user_id", "id"), ("movie_id", "id"), ("rating", "rating"), ("ts", "id")),
)
MOVIES_CSV = CsvLayout("movies.csv", (("movie_id", "id"), ("title", "text"), ("genres", "text")))
TAGS_CSV = CsvLayout(
    "tags.csv",
    (("user_id", "id"), ("movie_id", "id"), ("tag", "text"), ("ts", "id")),
)
LAYOUTS = (RATINGS_CSV, MOVIES_CSV, TAGS_CSV)


def data_lines(lines: DataFrame, file: str | None = None) -> DataFrame:
    """Data lines of ``file`` (all three files when None): headers and empty lines removed.

    One trailing carriage return is removed first.  Line 1 of every delivery is
    its header; the same file and line number may recur across deliveries.
    """
    body = F.regexp_replace(F.col("text"), r"\r\z", "")
    out = lines.where(F.col("line_no") > 1)
    if file is not None:
        out = out.where(F.col("file") == file)
    else:
        out = out.where(F.col("file").isin([layout.file for layout in LAYOUTS]))
    return out.withColumn("text", body).where(F.col("text") != "")


def split_fields(text: Column) -> Column:
    """Array of raw field texts, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1)


def field_value(raw: Column) -> Column:
    """Value of one raw field: quotes removed, doubled quotes undone, empty unquoted as null."""
    unquoted = F.regexp_replace(F.regexp_extract(raw, QUOTED, 1), '""', '"')
    return (
        F.when(raw.startswith('"'), unquoted)
        .when(raw == "", F.lit(None).cast("string"))
        .otherwise(raw)
    )


def to_id(value: Column) -> Column:
    """64-bit integer from ``-?digits``; anything else, or an overflow, gives null."""
    return F.when(value.rlike(INTEGER), value.try_cast("bigint"))


def to_rating(value: Column) -> Column:
    """Float from a padded decimal number or exactly ``NaN``; anything else gives null."""
    number = F.regexp_replace(value, r"[ \t]", "")
    return (
        F.when(value == "NaN", F.lit(float("nan")).cast("float"))
        .when(value.rlike(DECIMAL), number.try_cast("float"))
    )


_CONVERT = {"id": to_id, "rating": to_rating, "text": lambda v: v}


def _with_fields(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    fields = split_fields(F.col("text"))
    values = [
        field_value(F.get(F.col("_fields"), i)).alias(f"_v{i}") for i in range(layout.n_fields)
    ]
    return lines.select(
        "line_id", "file", "line_no", F.size(fields).alias("_n"), fields.alias("_fields")
    ).select("line_id", "file", "line_no", "_n", *values)


def parse_file(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Typed bronze rows of one delivered file, keyed by ``line_id``."""
    parsed = _with_fields(data_lines(lines, layout.file), layout)
    cols = [
        _CONVERT[kind](F.col(f"_v{i}")).cast(layout.schema[name].dataType).alias(name)
        for i, (name, kind) in enumerate(layout.fields)
    ]
    return parsed.select(F.col("line_id"), *cols)


def parse_ratings_csv(lines: DataFrame) -> DataFrame:
    """Bronze ratings ``line_id, user_id, movie_id, rating, ts`` from delivered lines."""
    return parse_file(lines, RATINGS_CSV)


def parse_movies_csv(lines: DataFrame) -> DataFrame:
    """Bronze movies ``line_id, movie_id, title, genres``; quoted text kept exactly."""
    return parse_file(lines, MOVIES_CSV)


def parse_tags_csv(lines: DataFrame) -> DataFrame:
    """Bronze tags ``line_id, user_id, movie_id, tag, ts``; tag text kept exactly."""
    return parse_file(lines, TAGS_CSV)


def _field_is_bad(value: Column, kind: Column) -> Column:
    """A non-empty numeric field that does not convert, or a rating that is NaN."""
    filled = value.isNotNull() & (value != "")
    # Only the exact text NaN converts to NaN; any other number is finite or infinite.
    return (
        F.when(kind == "id", filled & to_id(value).isNull())
        .when(kind == "rating", filled & (to_rating(value).isNull() | (value == "NaN")))
        .otherwise(F.lit(False))
    )


def rejects_of_file(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Rejected data lines of one delivered file, with their reason.

    The test is written over arrays (``transform``, ``zip_with``, ``exists``) so
    that the filter, which the optimizer pushes below the projection, splits
    each line a fixed number of times whatever the number of fields.
    """
    values = F.transform(split_fields(F.col("text")), field_value)
    kinds = F.array(*[F.lit(kind) for _, kind in layout.fields])
    checks = F.zip_with(F.slice(values, 1, layout.n_fields), kinds, _field_is_bad)
    reason = F.when(F.size(values) != layout.n_fields, "field_count").when(
        F.exists(checks, lambda bad: bad), "bad_value"
    )
    return (
        data_lines(lines, layout.file)
        .select("line_id", "file", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Data lines of the three files that do not give a well-formed typed row, with a reason.

    ``field_count`` when the number of fields differs from the header's, else
    ``bad_value`` when a non-empty numeric field fails to convert or a rating is NaN.
    """
    out = None
    for layout in LAYOUTS:
        part = rejects_of_file(lines, layout)
        out = part if out is None else out.unionByName(part)
    return out


def bronze_without_line_id(parsed: DataFrame) -> DataFrame:
    """Drop the delivery key, leaving the raw-table columns."""
    return parsed.drop("line_id")
