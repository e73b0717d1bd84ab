"""Learning from labelled texts, however many there are.

All examples are dealt to lessons of bounded size.  Spark teaches the lessons side by side, and the
numbers that they give are averaged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LABELS = 2_000_000  # so many labels are sent to the texts; with more, both are shuffled
BLOCK = 4096  # numbers of all lessons that are averaged together

_LEARNED = "lesson long, block int, numbers binary"


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, lesson_rows: int) -> DataFrame:
    """All texts with a label, in lessons of about ``lesson_rows``: doc_id, text, label, lesson.

    The lesson depends only on the id.  Null ids and labels are passed over, and of repeated ids the
    highest label counts.
    """
    ids = (
        labels.select(F.col("doc_id").cast("long").alias("id"), F.col(label).cast("int").alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    if ids.count() <= BROADCAST_LABELS:
        ids = F.broadcast(ids)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.join(ids, F.col("doc_id") == F.col("id")).select("doc_id", "text", "label")
    lessons = max(1, -(-found.count() // lesson_rows))
    return found.withColumn("lesson", F.pmod(F.xxhash64("doc_id"), F.lit(lessons)))


def mean_of_lessons(examples: DataFrame, teach: Callable[[pa.Table], np.ndarray], dtype: type) -> np.ndarray:
    """Means of the numbers that ``teach`` learns from each lesson of ``examples`` (label, lesson, ...).

    Every lesson gives equally many, with NaN for those it says nothing about; what no lesson knows is 0.
    Lessons without labels of both kinds teach nothing, and without any other the result is empty.
    """

    def learn(lesson: pa.Table) -> pa.Table:
        positive = lesson["label"].to_numpy() > 0
        numbers = np.zeros(0) if positive.all() or not positive.any() else teach(lesson)
        blocks = [numbers[i : i + BLOCK].astype(dtype).tobytes() for i in range(0, len(numbers), BLOCK)]
        own = pa.array([lesson["lesson"][0].as_py()] * len(blocks), pa.int64())
        return pa.table([own, pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], names=["lesson", "block", "numbers"])

    def average(block: pa.Table) -> pa.Table:
        block = block.sort_by("lesson")
        total, known = 0.0, 0
        for numbers in block["numbers"]:
            values = np.frombuffer(numbers.as_py(), dtype).astype(float)
            total, known = total + np.nan_to_num(values), known + ~np.isnan(values)
        mean = (total / np.maximum(known, 1)).astype(dtype).tobytes()
        return block.slice(0, 1).set_column(2, "numbers", pa.array([mean], pa.binary()))

    learned = examples.groupBy("lesson").applyInArrow(learn, _LEARNED).groupBy("block").applyInArrow(average, _LEARNED)
    return np.frombuffer(b"".join(r.numbers for r in sorted(learned.collect(), key=lambda r: r.block)), dtype)
