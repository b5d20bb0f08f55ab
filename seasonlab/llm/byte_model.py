"""Likelihood of texts under prediction by partial matching.

The model counts which byte follows each context of up to ``ORDER`` bytes. A
byte is coded in the longest context known for its place. If it has not
followed there, an escape is coded, and the next shorter context is tried
without the bytes that the longer one has ruled out. Each byte seen in a
context gives half of one of its counts to the escape.

All of this depends on the last ``ORDER`` + 1 bytes only, so the code length of
each such gram is worked out once and then looked up. Grams whose contexts end
alike need the same counts of longer contexts and are worked out together; the
few counts of shorter contexts are known to every task. So no count is left
out, however many different grams the texts hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlab.llm.text_arrays import chunks, split_words, word_hashes
from seasonlab.session import cut_lineage

ORDER = 5
# Sizes of what every task holds: code lengths of common grams and counts of
# common words. Those of all others are joined instead of looked up.
COMMON_GRAMS = 1_500_000
COMMON_WORDS = 500_000
# Grams that are worked out at once, more only where more contexts end alike.
_AT_ONCE = 1_000_000


def _mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * n_bytes) - 1)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts, the byte and its context in one number; where each text begins.

    Texts are lower-cased words with one space between them and a line feed at
    the end. The context before a text is line feeds.
    """
    lead = b"\n" * order
    parts = [lead + b" ".join(t.lower().split()) + b"\n" for t in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint64)
    sizes = np.array([len(p) for p in parts])
    grams = data.copy()
    for back in range(1, order + 1):
        grams[back:] |= data[:-back] << np.uint64(8 * back)
    coded = np.ones(len(data), dtype=bool)
    begin = np.cumsum(sizes) - sizes
    for k in range(order):
        coded[begin + k] = False
    return grams[coded], np.cumsum(sizes - order) - (sizes - order)


@dataclass
class _Level:
    """What follows the contexts of one length."""

    grams: np.ndarray      # context and next byte, sorted
    counts: np.ndarray
    contexts: np.ndarray   # sorted
    total: np.ndarray      # bytes that followed each context
    kinds: np.ndarray      # different ones
    ruled_out: np.ndarray  # how often those followed the next shorter context


class ByteModel:
    """Log probabilities from the counts of grams of ``order`` + 1 bytes.

    With ``shorter``, the grams and counts of contexts of ``_shared(order)`` - 1
    bytes, the other grams may be a part that holds all contexts with the same
    last ``_shared(order)`` bytes. The model then serves grams of such contexts.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int = ORDER,
                 shorter: tuple[np.ndarray, np.ndarray] | None = None):
        self.order, self.levels = order, []
        # A shorter context is asked only after a longer one has failed, so it
        # counts in how many longer ones a byte has followed, not how often.
        tables = [(grams, counts)]
        for length in range(order, 0, -1):
            if shorter and length == _shared(order):
                tables.append(shorter)
                continue
            keys, where = np.unique(tables[-1][0] & _mask(length), return_inverse=True)
            tables.append((keys, np.bincount(where, minlength=len(keys))))
        for length, (keys, sums) in enumerate(reversed(tables)):
            contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
            if not len(keys):
                total = kinds = ruled_out = np.zeros(0)
            else:
                total, kinds = np.add.reduceat(sums, first), np.diff(np.r_[first, len(keys)])
                below = self.levels[-1].counts[_find(self.levels[-1].grams, keys & _mask(length))[0]] if length else sums
                ruled_out = np.add.reduceat(below, first)
            self.levels.append(_Level(keys, sums, contexts, total, kinds, ruled_out))

    def work_out(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of each gram's last byte after the others."""
        out = np.zeros(len(grams))
        left = np.arange(len(grams))
        gone, gone_kinds = np.zeros(len(grams)), np.zeros(len(grams))
        for length in range(self.order, -1, -1):
            level = self.levels[length]
            if not len(level.grams) or not len(left):
                continue
            at, seen = _find(level.contexts, grams[left] >> np.uint64(8) & _mask(length))
            gram, hit = _find(level.grams, grams[left] & _mask(length + 1))
            kinds = level.kinds[at] - gone_kinds
            room = level.total[at] - gone
            coded = np.where(hit, level.counts[gram] - 0.5, 0.5 * kinds)
            use = seen & (coded > 0)
            out[left[use]] += np.log10(coded[use] / room[use])
            gone, gone_kinds = np.where(seen, level.ruled_out[at], gone), np.where(seen, level.kinds[at], gone_kinds)
            left, gone, gone_kinds = left[~hit], gone[~hit], gone_kinds[~hit]
        out[left] -= np.log10(256 - gone_kinds)
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The log10 probability of each text."""
        grams, begin = _grams(texts, self.order)
        return np.add.reduceat(self.work_out(grams), begin)


def _shared(order: int) -> int:
    """How many last bytes the contexts have in common that are worked out
    together. Both the shorter grams, which every task knows, and the grams of
    such contexts differ in about half of the bytes, which bounds their number."""
    return (order + 1) // 2


class _CodeLengths:
    """Log probabilities of common grams."""

    def __init__(self, grams: np.ndarray, values: np.ndarray, used: np.ndarray):
        self._sorted, self._all_values = grams, values
        self._bits = max(4, int(2 * len(grams)).bit_length())
        self._keys = np.zeros(1 << self._bits, dtype=np.uint64)
        self._keys[0] = 1  # the place of gram 0, which may be unknown
        self._values = np.zeros(1 << self._bits, dtype=np.float32)
        by_use = np.argsort(used, kind="stable")  # of grams that share a place, the most frequent comes last and stays
        place = self._place(grams[by_use])
        self._keys[place], self._values[place] = grams[by_use], values[by_use]

    def _place(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each gram, 0 if unknown; where the unknown ones are."""
        place = self._place(grams)
        values = self._values[place].astype(np.float64)
        other = np.flatnonzero(self._keys[place] != grams)
        at, known = _find(self._sorted, grams[other])
        values[other] = 0
        values[other[known]] = self._all_values[at[known]]
        return values, other[~known]


def _merge(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(where, weights=np.concatenate([n for _, n in held])).astype(np.int64)


def _count(order: int, most: int = 1_000_000):
    """Counts of a partition's grams and learned words, given out whenever many have gathered."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[bool, bool], list] = {(True, False): [], (False, False): [], (False, True): []}

        def flush(kind: tuple[bool, bool]) -> pa.RecordBatch:
            keys, n = _merge(held[kind])
            held[kind] = []
            return pa.RecordBatch.from_arrays(
                [*(pa.array(np.full(len(keys), x)) for x in kind), pa.array(keys.view(np.int64)), pa.array(n)],
                ["word", "held_out", "key", "n"])

        for batch in batches:
            for held_out in (False, True):
                texts = batch["text"].filter(pc.equal(batch["held_out"], held_out))
                for _, part in chunks(texts.to_pylist()):
                    held[False, held_out].append(np.unique(_grams(part, order)[0], return_counts=True))
                    if not held_out:
                        held[True, False].append(np.unique(word_hashes(split_words(part)), return_counts=True))
                    for kind, parts in held.items():
                        if sum(len(k) for k, _ in parts) > most:
                            held[kind] = [_merge(parts)]
                            if len(held[kind][0][0]) > most // 2:
                                yield flush(kind)
        for kind, parts in held.items():
            if parts:
                yield flush(kind)
    return run


def _work_out(shorter, order: int):
    """The code lengths of grams that come sorted by the last bytes of their contexts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(key: np.ndarray, n: np.ndarray, used: np.ndarray) -> pa.RecordBatch:
            grams = key.view(np.uint64)
            learned = np.flatnonzero(n)
            learned = learned[np.argsort(grams[learned])]
            values = ByteModel(grams[learned], n[learned], order, shorter.value).work_out(grams)
            return pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(used), pa.array(values.astype(np.float32))], ["key", "used", "value"])

        held, size, most = [], 0, _AT_ONCE
        for batch in batches:
            held.append([batch[c].to_numpy() for c in ("key", "n", "used")])
            size += batch.num_rows
            if size > most:
                columns = [np.concatenate(c) for c in zip(*held, strict=True)]
                ends = columns[0].view(np.uint64) >> np.uint64(8) & _mask(_shared(order))
                last = int(np.searchsorted(ends, ends[-1]))  # more grams of this end may follow
                if last:
                    yield finish(*[c[:last] for c in columns])
                held, size = [[c[last:] for c in columns]], size - last
                most = max(_AT_ONCE, 2 * size)
        if size:
            yield finish(*[np.concatenate(c) for c in zip(*held, strict=True)])
    return run


def _code_lengths(grams: DataFrame, order: int) -> DataFrame:
    """Adds to ``grams`` (key, n and used) the log10 probability of each as ``value``, without n."""
    shared, learned, shorter = _shared(order), grams.where("n > 0"), None
    if shared:
        longer = learned.select(F.col("key").bitwiseAND(F.lit(int(_mask(shared + 1)))).alias("key")).distinct()
        shorter = _arrays(longer.groupBy(F.col("key").bitwiseAND(F.lit(int(_mask(shared)))).alias("key")).agg(
            F.count("*").alias("n")), "n")
    end = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(int(_mask(shared))))
    return grams.withColumn("end", end).repartition("end").sortWithinPartitions("end").mapInArrow(
        _work_out(grams.sparkSession.sparkContext.broadcast(shorter), order), "key long, used long, value float")


def _most_frequent(counts: DataFrame, most: int, n: str = "n") -> tuple[int, DataFrame]:
    """The rows of at least the least count ``n`` that at most ``most`` rows reach, and that count."""
    by_count = counts.groupBy(F.least(n, F.lit(1_000_000)).alias("n")).count().orderBy(F.desc("n"))
    total, least = 0, 1_000_001
    for row in by_count.toLocalIterator():
        total += row["count"]
        if total > most:
            break
        least = row["n"]
    return least, counts.where(F.col(n) >= least)


def _arrays(counts: DataFrame, *columns: str) -> tuple[np.ndarray, ...]:
    """The sorted keys, and the columns in their order."""
    found = counts.select("key", *columns).toArrow()
    keys, order = np.unique(found["key"].to_numpy().view(np.uint64), return_index=True)
    return keys, *[found[c].to_numpy()[order] for c in columns]


_BUILT: dict = {}


def _built(shared) -> _CodeLengths:
    """The code lengths of a broadcast, laid out once by each Python worker. Earlier
    ones go first, so that a worker never holds two."""
    if shared not in _BUILT:
        _BUILT.clear()
        _BUILT[shared] = _CodeLengths(*shared.value[0])
    return _BUILT[shared]


def _lists(values: np.ndarray, limits: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(values.view(np.int64)))


def _score(shared, order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, (common, common_counts) = _built(shared), shared.value[1]
        for batch in batches:
            for first, part in chunks(batch["text"].to_pylist()):
                words = split_words(part)
                hashes = word_hashes(words)
                n = np.zeros(len(hashes))
                at, known = _find(common, hashes)
                n[known], rare = common_counts[at[known]], ~known
                usual = np.bincount(words.text[~rare], minlength=len(part))
                logs = np.bincount(words.text[~rare], weights=np.log10(n[~rare] + 0.1), minlength=len(part))
                grams, begin = _grams(part, order)
                values, unknown = lengths.look_up(grams)
                rows = batch.slice(first, len(part))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["held_out"], pa.array(words.counts.astype(np.int64) + 1),
                     pa.array(usual.astype(np.int64)), pa.array(logs.astype(np.float64)),
                     pa.array(np.add.reduceat(values, begin)),
                     _lists(hashes[rare], np.searchsorted(words.text[rare], np.arange(len(part) + 1))),
                     _lists(grams[unknown], np.searchsorted(unknown, np.r_[begin, len(grams)]))],
                    ["doc_id", "held_out", "n_tokens", "n_usual", "logs", "score", "rare_words", "rare_grams"])
    return run


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER, common_grams: int = COMMON_GRAMS,
                common_words: int = COMMON_WORDS) -> DataFrame:
    """The log10 probability of every text under a model of the documents that
    are not ``held_out``, beside that of a plain word count.

    ``docs`` has columns doc_id and text; others are not read. Tokens are words
    between white space, with A-Z as a-z, and one end of each text. Both
    probabilities are those of the sequence of tokens, so that white space
    between words counts as one space.

    Returns doc_id, held_out, n_tokens, n_known (tokens that the learned texts
    hold), train_tokens, base_score (each token's smoothed share of the learned
    tokens) and score (prediction by partial matching). A null text is empty
    and has its end only. Repeated rows count, and are scored, as often as they
    appear. With nothing to learn from, all bytes are equally likely.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = cut_lineage(rows.select("text", "held_out").mapInArrow(
        _count(order), "word boolean, held_out boolean, key long, n long").groupBy("word", "key").agg(
        F.sum(F.when(F.col("held_out"), 0).otherwise(F.col("n"))).alias("n"), F.sum("n").alias("used")))
    words = counts.where("word").select("key", "n")
    ends = rows.where("NOT held_out").count()
    n_words, n_kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = n_words + ends, n_kinds + (ends > 0)
    least, common = _most_frequent(words, common_words)
    lengths = cut_lineage(_code_lengths(counts.where("NOT word").select("key", "n", "used"), order))
    shared = rows.sparkSession.sparkContext.broadcast((
        _arrays(_most_frequent(lengths, common_grams, "used")[1], "value", "used"), _arrays(common, "n")))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = cut_lineage(rows.mapInArrow(
        _score(shared, order), f"doc_id {id_type}, held_out boolean, n_tokens long, n_usual long, logs double, "
                               "score double, rare_words array<long>, rare_grams array<long>").withColumn(
        "row", F.monotonically_increasing_id()))
    of_words = scored.select("row", F.explode("rare_words").alias("key")).join(
        words.where(F.col("n") < least), "key", "left").select(
        "row", F.log10(F.coalesce("n", F.lit(0)) + 0.1).alias("logs"), F.when(F.col("n") > 0, 1).otherwise(0).alias("known"),
        F.lit(0.0).alias("score"))
    of_grams = scored.select("row", F.explode("rare_grams").alias("key")).join(lengths, "key").select(
        "row", F.lit(0.0).alias("logs"), F.lit(0).alias("known"), F.col("value").cast("double").alias("score"))
    rare = of_words.unionAll(of_grams).groupBy("row").agg(
        F.sum("logs").alias("rare_logs"), F.sum("known").alias("rare_known"), F.sum("score").alias("rare_score"))
    with_rare = lambda c, r: F.col(c) + F.coalesce(r, F.lit(0))
    base = (with_rare("logs", "rare_logs") + math.log10(ends + 0.1)
            - F.col("n_tokens") * math.log10(total + 0.1 * (kinds + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (with_rare("n_usual", "rare_known") + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        with_rare("score", "rare_score").alias("score"))
