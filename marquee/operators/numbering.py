"""Row numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import materialised

_ROW_BITS = 33  # of monotonically_increasing_id that number the rows of a partition


def numbered(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``rows`` with numbers from 1 in column ``name``, in the given order or any.

    Each partition numbers its own rows and adds the rows before it.  The driver gets one count
    for each partition.
    """
    rows = rows.drop(name)
    ordered = materialised((rows.orderBy(*order) if order else rows).withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, _ROW_BITS)
    sizes = sorted(tuple(r) for r in ordered.groupBy(part.alias("part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "_part long, _before long")
    number = F.col("_before") + F.col(name).bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return ordered.join(F.broadcast(starts), part == F.col("_part")).withColumn(name, number).drop("_part", "_before")
