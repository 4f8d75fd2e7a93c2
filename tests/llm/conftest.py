"""Helpers that the corpus tests share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


@pytest.fixture
def documents(spark):
    """A function from ``(doc_id, text)`` pairs to a table with further columns, as real ones have.

    ``clash`` names more columns, such as an operator uses itself.
    """

    def make(rows, partitions: int = 3, clash: str = ""):
        full = [(i, t, "en", "web") for i, t in rows]
        docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string")
        return docs.repartition(partitions).withColumns({c: F.lit("own") for c in clash.split()})

    return make
