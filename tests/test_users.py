"""Predictions, recommendations and exports read by format name, against plain statements."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from marquee.operators import tags
from marquee.plans import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_spellings_share_a_key(spark):
    """Made-up spellings of two tags, with all kinds of white space."""
    rows = [(" Dark  \tComedy",), ("dark comedy\n",), ("CAFÉ",), ("café　",)]
    keys = [r[0] for r in spark.createDataFrame(rows, "tag string").select(tags.tag_key("tag")).collect()]
    assert keys == ["dark comedy", "dark comedy", "café", "café"]
