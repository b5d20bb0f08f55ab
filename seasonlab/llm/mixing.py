"""Mixing sources: how often each document is shown, and in which order.

A source of n tokens gets a weight in proportion to n**exponent. An exponent of
1 keeps the shares of the corpus, 0 gives all sources the same weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonlab.llm.ranks import total_before
from seasonlab.session import cut_lineage

TOLERANCE = 1e-6
# Weights of up to so many sources go to every task, so that the documents of a
# large source don't gather in one.
_FEW_SOURCES = 10_000


def fit_exponent(sources: DataFrame, max_epochs: float | None = None, entropy: float | None = None) -> float:
    """The smallest exponent from 0 to 1 that meets the limit, by bisection.

    ``sources`` has one row per source with its ``tokens``. ``max_epochs``
    limits how often the smallest source is repeated while the largest is shown
    once; ``entropy`` (in nats) limits the entropy of the weights. Each step
    is one aggregate over the sources. If no exponent meets the limit, it is 1.
    """
    if (max_epochs is None) == (entropy is None):
        raise ValueError("give either max_epochs or entropy")
    sized = sources.where("tokens > 0").select(F.col("tokens").cast("double").alias("n"))
    largest = sized.agg(F.max("n")).first()[0]
    if largest is None:
        return 1.0

    def within(exponent: float) -> bool:
        share = F.pow(F.col("n") / largest, F.lit(exponent))
        repeats = F.pow(F.col("n") / largest, F.lit(exponent - 1))
        total, logs, most = sized.agg(F.sum(share), F.sum(share * F.log(share)), F.max(repeats)).first()
        if max_epochs is not None:
            return most <= max_epochs
        return math.log(total) - logs / total <= entropy

    return _bisect(within)


def _bisect(within: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    if within(low):
        return low
    while high - low > TOLERANCE:
        middle = (low + high) / 2
        low, high = (low, middle) if within(middle) else (middle, high)
    return high


def mix_sources(docs: DataFrame, max_epochs: float | None = 2.0, entropy: float | None = None,
                block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """The order in which to show the documents, and how often.

    ``docs`` has columns doc_id, text and source; others are not read. Tokens
    are words between white space. The source that the weights favour least is
    shown once in full, so that no document is lost; the others are repeated
    as their weight asks, the last time in part.

    The order consists of blocks of about ``block_tokens`` tokens, and each
    source gives every block its weight's share of them. A source is shuffled
    anew for each of its rounds, and so is each block.

    Returns doc_id, source, text_key (xxhash64 of the text), n_rows (equal rows
    that the entry stands for, usually 1), tokens, weight (of the source),
    epoch (from 0), block and position (from 0; order by both). A null source
    is a source of its own; null and empty texts have no tokens and appear
    once.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = cut_lineage(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), words.cast("long").alias("tokens"))
        .groupBy("doc_id", "source", "text_key").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n_rows"))
        .withColumn("name", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))))
    sources = cut_lineage(rows.groupBy("name").agg(F.sum("tokens").alias("tokens")))
    exponent = fit_exponent(sources, max_epochs, entropy)
    largest, total = sources.where("tokens > 0").agg(
        F.max("tokens").cast("double"), F.sum(F.pow(F.col("tokens").cast("double"), F.lit(exponent)))).first()
    largest, total = largest or 1.0, total or 1.0
    blocks = max(1, math.ceil(largest ** (1 - exponent) * total / block_tokens))

    size = F.greatest(F.col("tokens"), F.lit(1)).cast("double")
    shares = sources.select(
        "name", F.when(F.col("tokens") > 0, F.pow(size, F.lit(exponent)) / total).otherwise(0.0).alias("weight"),
        F.when(F.col("tokens") > 0, F.pow(size / largest, F.lit(exponent - 1))).otherwise(1.0).alias("epochs"),
        F.col("tokens").alias("source_tokens"))
    if sources.count() <= _FEW_SOURCES:
        shares = F.broadcast(shares)
    shown = rows.join(shares, "name").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("epochs") - 1e-9).cast("int") - 1))).withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "text_key"))
    placed = total_before(shown, ["name", "epoch"], "draw", F.col("tokens"), "before")
    at = (F.col("epoch") + F.when(F.col("source_tokens") > 0, F.col("before") / F.col("source_tokens")).otherwise(
        F.pmod("draw", F.lit(1 << 20)) / float(1 << 20))) / F.col("epochs")
    block = F.least(F.floor(at * blocks), F.lit(blocks - 1)).cast("long")
    kept = placed.withColumn("at", at).where("epoch = 0 OR (at < 1 AND tokens > 0)").withColumn("block", block)
    within = Window.partitionBy("block").orderBy(F.xxhash64("draw", F.lit(seed + 1)))
    return kept.select("doc_id", "source", "text_key", "n_rows", "tokens", "weight", "epoch", "block",
                       (F.row_number().over(within) - 1).alias("position"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as ``mix_sources`` shows them: repeated by their
    number of epochs and in the order of blocks and positions. Every partition,
    and so every file written from them, holds a stretch of that order. All
    columns stay as they are."""
    order = cut_lineage(mix_sources(docs, **options).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_key").alias("_key"),
        F.col("block").alias("_block"), F.col("position").alias("_position")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("name"),
                       F.xxhash64("text").alias("key"))
    same = ((F.col("key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id"))
            & F.col("name").eqNullSafe(F.col("_source")))
    blocks = (order.agg(F.max("_block")).first()[0] or 0) + 1
    parts = min(blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    part = F.floor(F.col("_block") * parts / blocks).cast("int")
    return rows.join(order, same).repartitionById(parts, part).sortWithinPartitions("_block", "_position").select("row.*")
