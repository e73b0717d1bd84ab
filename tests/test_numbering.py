"""Row numbers are complete, without gaps, and follow the order asked for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.numbering import numbered


@pytest.mark.parametrize("n", [0, 1, 1000])
def test_rows_are_numbered_in_order(spark, n):
    rows = spark.range(n).repartition(7).withColumn("number", F.lit("replaced"))
    got = sorted((r.number, r.id) for r in numbered(rows, "number", F.desc("id")).collect())
    assert got == [(i + 1, n - 1 - i) for i in range(n)]


def test_rows_without_an_order_get_each_number_once(spark):
    assert sorted(r.at for r in numbered(spark.range(500).repartition(5), "at").collect()) == list(range(1, 501))
