"""Column helpers for days, titles, genre tokens and rounded means.

All helpers return ``Column`` expressions evaluated inside the JVM, so they stay
within whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Placeholder the catalogue uses for a movie without genres.
NO_GENRES = "(no genres listed)"

# Genres are stored as one string with this separator between names.
GENRE_SEPARATOR = "|"

# First four ASCII digits enclosed directly in parentheses, anywhere in a title.
YEAR_IN_TITLE = r"\(([0-9]{4})\)"

# One trailing "(dddd)" with the spaces and tabs around it, at the very end.
TRAILING_YEAR = r"[ \t]*\([0-9]{4}\)[ \t]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_of_epoch(ts: Column | str) -> Column:
    """UTC calendar day containing ``ts`` epoch seconds, independent of the session zone.

    Uses floor division by 86400, so -1 gives 1969-12-31.  A null time, or a day
    number beyond the date range, gives null.
    """
    days = F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def release_year(title: Column | str) -> Column:
    """Integer year of the first ``(dddd)`` in ``title``, else null."""
    digits = F.regexp_extract(_col(title), YEAR_IN_TITLE, 1)
    return F.when(digits != "", digits.cast("int"))


def clean_title(title: Column | str) -> Column:
    """``title`` without one trailing ``(dddd)`` and the spaces and tabs around it."""
    return F.regexp_replace(_col(title), TRAILING_YEAR, "")


def genre_tokens(genres: Column | str) -> Column:
    """Split a genres string on the literal separator, keeping empty tokens."""
    return F.split(_col(genres), r"\|", -1)


def rounded_mean_units(total: Column | str, n: Column | str, digits: int) -> Column:
    """Mean ``total / n`` rounded half up, as an integer count of ``10**-digits`` units.

    Evaluated as ``floor((2 * K * total + n) / (2 * n))`` with ``K = 10**digits``, so a
    mean of exactly 4.975 becomes 498 hundredths whatever its binary form.
    Usable as an exact grouping or join key.
    """
    k = 10**digits
    total, n = _col(total), _col(n)
    return F.floor((total * F.lit(2 * k) + n) / (n * F.lit(2)))


def rounded_mean(total: Column | str, n: Column | str, digits: int) -> Column:
    """Mean ``total / n`` rounded half up to ``digits`` decimals, as a double."""
    return rounded_mean_units(total, n, digits) / F.lit(10**digits)
