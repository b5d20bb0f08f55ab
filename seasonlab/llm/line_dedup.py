"""Lines that repeat across documents.

Two Bloom filters hold the hashes of lines seen at all and of those seen again.
Only lines that the second filter knows are shuffled, to be counted exactly;
the many lines that occur once never leave their partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlab.llm.exact_dedup import fold_case
from seasonlab.llm.text_arrays import mix
from seasonlab.session import cut_lineage

# A filter is kept in parts, so that parts of all partitions can be merged side
# by side. 2**28 bits are 32 MB, enough for some 100 million lines; fuller
# filters send more lines to the exact count but never change the result.
FILTER_BITS = 28
_PART_BITS = 20
_PROBES = 2
_SPACE = " \t\n\x0b\f\r"


def _key(line: Column) -> Column:
    return fold_case(F.btrim(line, F.lit(_SPACE)))


def _places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The bits that stand for each hash."""
    h = hashes.astype(np.int64).view(np.uint64)
    return [mix(h + np.uint64(k)) >> np.uint64(64 - bits) for k in range(_PROBES)]


def _fill(bits: int):
    """Filters of a partition's lines, in compressed parts; needs 8 bytes of memory for each line."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch["hash"].to_numpy() for batch in batches]
        if not found:
            return
        hashes, n = np.unique(np.concatenate(found), return_counts=True)
        once = np.sort(np.concatenate(_places(hashes, bits)))
        again = np.sort(np.concatenate(_places(hashes[n > 1], bits)))
        size = 1 << min(bits, _PART_BITS)
        for part in np.unique(once // size):
            yield pd.DataFrame({"part": [int(part)], "once": [_pack(once, part, size)], "again": [_pack(again, part, size)]})
    return run


def _pack(places: np.ndarray, part: int, size: int) -> bytes:
    bits = np.zeros(size, dtype=bool)
    a, b = np.searchsorted(places, [part * size, (part + 1) * size])
    bits[places[a:b] - part * size] = True
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=np.uint8)


def _merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A bit set in two partitions' filters, or twice in one, was seen again."""
    once = again = np.uint8(0)
    for batch in parts:
        for a, b in zip(batch["once"], batch["again"], strict=True):
            a, b = _unpack(a), _unpack(b)
            again, once = again | b | (once & a), once | a
    yield pd.DataFrame({"part": [key[0]], "again": [zlib.compress(again.tobytes(), 1)]})


def repeated_lines(lines: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Those of the rows (column hash) whose hash may occur more than once: all
    that do, and a few others."""
    parts = lines.select("hash").mapInPandas(_fill(bits), "part int, once binary, again binary").groupBy(
        "part").applyInPandas(_merge, "part int, again binary")
    size = 1 << min(bits, _PART_BITS)
    seen = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        seen[row["part"] * size // 8:(row["part"] + 1) * size // 8] = _unpack(row["again"])
    shared = lines.sparkSession.sparkContext.broadcast(seen)

    @F.pandas_udf("boolean")
    def suspect(hashes: pd.Series) -> pd.Series:
        known, out = shared.value, np.ones(len(hashes), dtype=bool)
        for place in _places(hashes.to_numpy(), bits):
            out &= known[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1 > 0
        return pd.Series(out)

    return lines.where(suspect("hash"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        bits: int = FILTER_BITS) -> DataFrame:
    """Takes out lines that occur in many documents, but for one of them.

    ``docs`` has columns doc_id and text; others are not read. A line's key is
    the line without white space at its ends, with A-Z as a-z. A key of at
    least ``min_chars`` code points that at least ``min_docs`` documents hold
    keeps its lines in the largest doc_id that holds it and loses all others.

    Returns doc_id, text (the lines left, joined by line feeds), n_lines (before)
    and n_dropped. A null or empty text is one empty line. Rows with equal
    doc_id are one document when documents are counted, and are treated alike.
    A null doc_id is smaller than any other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = F.split("text", "\n", -1)
    lines = texts.select("doc_id", F.explode(F.array_distinct(F.filter(
        F.transform(F.filter(split, lambda x: F.char_length(x) >= min_chars), _key), lambda x: F.char_length(x) >= min_chars))).alias("key"))
    suspects = cut_lineage(repeated_lines(lines.withColumn("hash", F.xxhash64("key")), bits).select("doc_id", "key"))
    owners = suspects.groupBy("key", "doc_id").agg(F.lit(1).alias("one")).groupBy("key").agg(
        F.count("*").alias("n"), F.max("doc_id").alias("owner")).where(F.col("n") >= min_docs)
    losing = suspects.join(owners, "key").where(~F.col("doc_id").eqNullSafe(F.col("owner"))).groupBy(
        F.col("doc_id").alias("loser")).agg(F.collect_set("key").alias("lost"))
    found = texts.join(losing, F.col("doc_id").eqNullSafe(F.col("loser")), "left")
    left = F.when(F.col("lost").isNull(), split).otherwise(
        F.filter(split, lambda x: ~F.array_contains("lost", _key(x))))
    return found.select("doc_id", split.alias("before"), left.alias("left")).select(
        "doc_id", F.array_join("left", "\n").alias("text"), F.size("before").cast("long").alias("n_lines"),
        (F.size("before") - F.size("left")).cast("long").alias("n_dropped"))
