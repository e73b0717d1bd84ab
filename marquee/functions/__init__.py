"""Column expressions shared by the operators."""

from marquee.functions.expressions import (
    GENRE_SEPARATOR,
    NO_GENRES,
    clean_title,
    genre_tokens,
    release_year,
    rounded_mean,
    rounded_mean_units,
    utc_date_of_epoch,
)

__all__ = [
    "GENRE_SEPARATOR",
    "NO_GENRES",
    "clean_title",
    "genre_tokens",
    "release_year",
    "rounded_mean",
    "rounded_mean_units",
    "utc_date_of_epoch",
]
