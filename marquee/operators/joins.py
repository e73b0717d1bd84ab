"""Joins of facts to the catalogue, with the physical strategy as a parameter.

``auto`` leaves the choice to Spark: the optimizer broadcasts a side whose
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution re-plans from the real sizes of finished shuffle stages, splitting
skewed partitions of a sort-merge join.  ``broadcast`` asks for a broadcast but
only after checking that the catalogue side has at most ``max_broadcast_rows``
rows; beyond that it falls back to ``auto``.  ``merge`` forces a sort-merge join.
The strategy never changes the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRATEGIES = ("auto", "broadcast", "merge")

# Largest catalogue side, in rows, that a requested broadcast may ship to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def hinted_side(dim: DataFrame, strategy: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
    """The catalogue side of a join with the hint that ``strategy`` calls for."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, got {strategy!r}")
    if strategy == "merge":
        return dim.hint("merge")
    if strategy == "broadcast":
        # The count bounds what is shipped; a larger side keeps a shuffle join.
        if dim.count() <= max_broadcast_rows:
            return F.broadcast(dim)
    return dim


def join_catalogue(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] = "movie_id",
    how: str = "inner",
    strategy: str = "auto",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``on``, emitting the key once."""
    return fact.join(hinted_side(dim, strategy, max_broadcast_rows), on=on, how=how)


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    spread: Sequence[str],
    on: str = "movie_id",
    how: str = "inner",
    salts: int = 16,
) -> DataFrame:
    """Shuffle join that spreads every key of ``fact`` over ``salts`` tasks.

    Each fact row takes a salt from a hash of its ``spread`` columns, so a
    replayed row gets the same salt, and each ``dim`` row is copied once per
    salt.  A key holding a large share of the fact rows then lands in
    ``salts`` partitions instead of one, at the cost of ``salts`` copies of
    ``dim`` in the shuffle.  The rows are those of the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, got {how!r}")
    salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salts)))
    copies = F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")
    salted_dim = dim.withColumn("_salt", F.explode(copies))
    return salted_fact.join(salted_dim, on=[on, "_salt"], how=how).drop("_salt")
