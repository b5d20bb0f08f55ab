"""SimHash fingerprints, and the search for all that differ in a few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonlab.llm.text_arrays import chunks, mix, shingle_hashes, split_words, word_hashes

BITS = 128
# A pair of neighbouring words says more about a text than a single word.
_WORD_WEIGHT, _PAIR_WEIGHT = 1.0, 3.0
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1


def _vote(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Sum of the signed bits of each text's term hashes."""
    planes = np.stack([hashes, mix(hashes ^ np.uint64(0x5851F42D4C957F2D))], axis=1).view(np.uint8)
    votes = np.empty((texts, BITS))
    for k in range(BITS // 8):
        counts = np.bincount(text * 256 + planes[:, k], minlength=texts * 256)
        votes[:, 8 * k:8 * k + 8] = counts.reshape(texts, 256) @ _SIGNS
    return votes


@F.pandas_udf(T.StructType().add("high", "long").add("low", "long"))
def simhash(texts: pd.Series) -> pd.DataFrame:
    """The fingerprint of each text: bit by bit, the sign of the weighted votes
    of its words and word pairs. Null, empty and blank texts give zero bits."""
    found = []
    for _, part in chunks(texts.tolist()):
        words = split_words(part)
        single = word_hashes(words)
        pairs, text = shingle_hashes(words, single, 2)
        votes = _WORD_WEIGHT * _vote(single, words.text, len(part)) + _PAIR_WEIGHT * _vote(pairs, text, len(part))
        found.append(np.packbits(votes > 0, axis=1).view(">i8").astype(np.int64))
    return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["high", "low"])


def as_hex(fingerprint: str) -> Column:
    """A fingerprint column as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(f"{fingerprint}.{half}"), 16, "0") for half in ("high", "low")]))


def distance(a: str, b: str) -> Column:
    """The number of bits in which two fingerprint columns differ."""
    return F.expr(f"bit_count({a}.high ^ {b}.high) + bit_count({a}.low ^ {b}.low)")


def likeness(a: str, b: str) -> Column:
    """From 0 to 1, the share of bits in which two fingerprint columns agree."""
    return 1 - distance(a, b) / BITS


def _blocks(radius: int) -> list[tuple[int, int]]:
    """Splits the bits into blocks, two more than may differ: masks of both halves, as signed numbers."""
    halves = [(radius + 3) // 2, (radius + 2) // 2]
    masks = []
    for half, n in enumerate(halves):
        edges = [64 * i // n for i in range(n + 1)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            mask = ((1 << b) - (1 << a)) - ((1 << 64) if b == 64 else 0)
            masks.append((mask, 0) if half == 0 else (0, mask))
    return masks


def near_fingerprints(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``radius`` bits.

    ``fingerprints`` has a column fingerprint without repeated values. The bits
    are split into two blocks more than may differ, so any pair agrees in at
    least two of them. There is a table for every two blocks, and each finds the
    pairs that agree in both; a pair is taken from the first table that has it.
    Returns a, b and distance, each pair in both orders.
    """
    masks = _blocks(radius)
    tables = F.array(*[F.struct(
        F.lit(i).alias("i"), F.lit(j).alias("j"),
        F.expr(f"xxhash64({i}, {j}, fingerprint.high & {masks[i][0] | masks[j][0]}L, "
               f"fingerprint.low & {masks[i][1] | masks[j][1]}L)").alias("key")) for i, j in combinations(range(len(masks)), 2)])
    posted = fingerprints.select("fingerprint", F.explode(tables).alias("t")).select("fingerprint", "t.*")
    a, b = "a.fingerprint", "b.fingerprint"
    agree = [f"(({a}.high ^ {b}.high) & {high}L) = 0 AND (({a}.low ^ {b}.low) & {low}L) = 0" for high, low in masks]
    first = F.expr(f"slice(filter(array({', '.join(f'IF({x}, {n}, -1)' for n, x in enumerate(agree))}), x -> x >= 0), 1, 2)"
                   " = array(a.i, a.j)")
    return posted.alias("a").join(posted.alias("b"), "key").where(
        (F.col(a) != F.col(b)) & (distance(a, b) <= radius) & first & F.expr("a.i = b.i AND a.j = b.j")).select(
        F.col(a).alias("a"), F.col(b).alias("b"), distance(a, b).alias("distance"))


def count_near(docs: DataFrame, radius: int = 4) -> DataFrame:
    """Adds to ``docs`` (column fingerprint) a column ``n_near``: the other rows
    whose fingerprints differ in at most ``radius`` bits. Equal fingerprints are
    searched once, however many rows hold them."""
    each = docs.groupBy("fingerprint").agg(F.count("*").alias("n_equal"))
    near = near_fingerprints(each.select("fingerprint"), radius).join(
        each.select(F.col("fingerprint").alias("b"), F.col("n_equal").alias("n_b")), "b").groupBy(
        F.col("a").alias("fingerprint")).agg(F.sum("n_b").alias("n_around"))
    counts = each.join(near, "fingerprint", "left").select(
        "fingerprint", (F.col("n_equal") - 1 + F.coalesce("n_around", F.lit(0))).alias("n_near"))
    return docs.join(counts, "fingerprint")
