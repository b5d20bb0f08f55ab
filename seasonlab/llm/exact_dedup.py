"""Exact duplicates: documents whose whole texts are equal but for the case of A-Z."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def fold_case(text: Column) -> Column:
    """The text with A-Z as a-z and all else as it is; null gives an empty text.

    ``lower`` also changes other letters, so it serves only texts without any.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(
        F.lower(text))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the copy of its text that stays.

    ``docs`` has columns doc_id and text; others are not read. Copies are first
    combined within each input partition, then within salted parts of a group,
    then over the whole group. Each of these steps groups by the text itself
    beside its digest, so that only equal texts are ever combined, and a group
    with a large share of all rows reaches the last step as a few rows. Should
    two different texts share a SHA-256 digest, the query fails.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size,
    kept (the document is that one), text_sha256 (of the folded text) and
    text_key (xxhash64 of the text as it is). A null text counts as empty. Rows that repeat the largest doc_id of a group
    are all kept; a null doc_id is smaller than any other and stays only in a
    group of nulls.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), fold_case(F.col("text")).alias("folded"))
    digest = F.sha2("folded", 256)
    salted = rows.groupBy(F.unhex(digest).alias("digest"), "folded",
                          F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    texts = salted.groupBy("digest", "folded").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    groups = texts.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("texts"))
    one_text = F.when(F.col("texts") > 1, F.raise_error(F.lit("two texts share a SHA-256 digest"))).otherwise(
        F.col("group_size"))
    return rows.select("doc_id", "text_key", F.unhex(digest).alias("digest")).join(
        groups.select("digest", "keep_id", one_text.cast("long").alias("group_size")), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "text_key")
