"""Applying decisions about documents to the documents themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``chosen`` names by doc_id and text_key
    (xxhash64 of the text), once each, with all their columns as they are."""
    # One key without nulls serves both steps, so that texts move once.
    key = F.concat_ws(":", "text_key", "doc_id").alias("key")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"), "doc_id").select("row", key)
    return rows.join(chosen.select(key), "key", "left_semi").dropDuplicates(["key"]).select("row.*")
