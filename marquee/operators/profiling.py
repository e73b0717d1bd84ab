"""Profiles of a delivery as DataFrames: row counts, a rating summary, previews, the audit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str, label: str = "table_name") -> DataFrame:
    """One row ``(label=name, n_rows)``; the count is a distributed aggregate."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias(label), F.col("n_rows")
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, every row counted with repeats and nulls."""
    out = None
    for name, df in tables.items():
        part = row_count(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def describe_column(df: DataFrame, col: str = "rating") -> DataFrame:
    """Typed count, mean, sample standard deviation, minimum and maximum of ``col``.

    NaN counts as a value and is larger than every number, so one NaN makes the
    mean, deviation and maximum NaN.  The deviation is null below two values.
    """
    c = F.col(col)
    return df.agg(
        F.count(c).alias("n"),
        F.avg(c.cast("double")).alias("mean"),
        F.stddev_samp(c.cast("double")).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` whole input rows, as a quick look."""
    return df.limit(n)


def cleaning_audit(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows before and after cleaning and rows discarded, one row per table.

    Each count is a tagged single-row aggregate; the tags are combined with
    conditional sums, so no join is needed.
    """
    parts = []
    for name, (raw, clean) in pairs.items():
        for kind, df in (("raw", raw), ("clean", clean)):
            parts.append(
                df.agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n"
                )
            )
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionByName(part)
    n_raw = F.sum(F.when(F.col("kind") == "raw", F.col("n"))).alias("n_raw")
    n_clean = F.sum(F.when(F.col("kind") == "clean", F.col("n"))).alias("n_clean")
    return (
        tagged.groupBy("table_name")
        .agg(n_raw, n_clean)
        .withColumn("n_dropped", F.col("n_raw") - F.col("n_clean"))
    )
