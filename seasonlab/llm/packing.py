"""Packing tokenised documents into training sequences of one length.

A document is cut into pieces of the full length and a rest. Rests are
described by their lengths alone: a table of how many there are of each, never
larger than the sequence length, is enough to plan all sequences, whatever the
size of the corpus. Spark then gives every piece its rank among those of equal
length, and the plan turns the rank into a place.
"""

from __future__ import annotations

import re
import zlib
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlab.llm.ranks import total_before
from seasonlab.session import cut_lineage

# How the vocabulary's texts are split before merging. The last alternative but
# one matters only where white space follows white space.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_DOUBLE_SPACE = re.compile(r"\s\s")


class Vocabulary(NamedTuple):
    """A byte-level vocabulary."""

    ranks: bytes                         # on each line a token in base 64 and its id
    added: tuple[tuple[str, int], ...]   # texts that are one token wherever they appear, and their ids


@lru_cache(maxsize=2)
def _encoders(vocabulary: Vocabulary):
    from tiktoken import Encoding

    merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    return tuple(Encoding(name, pat_str=pattern, mergeable_ranks=merges, special_tokens=dict(vocabulary.added))
                 for name, pattern in (("simple", _SPLIT + r"|\s+"), ("full", _SPLIT + r"|\s+(?!\S)|\s+")))


def _pieces(vocabulary: Vocabulary, end_id: int, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        simple, full = _encoders(vocabulary)
        for batch in batches:
            found, pieces = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                encoder = full if _DOUBLE_SPACE.search(text) else simple
                ids = np.append(encoder.encode_to_numpy(text, allowed_special="all"), end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    found.append((row, start, len(piece), zlib.crc32(piece), len(ids)))
                    if with_ids:
                        pieces.append(piece.astype(np.int32))
            row, *numbers = np.array(found, dtype=np.int64).reshape(-1, 5).T
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *map(pa.array, numbers),
                 *([pa.array(pieces, pa.list_(pa.int32()))] if with_ids else [])], names)
    return run


@dataclass
class Plan:
    """Where the pieces of each length go, as runs of ranks; sorted by length and first rank."""

    length: np.ndarray
    first: np.ndarray      # first rank of the run
    each: np.ndarray       # pieces of this length in a sequence
    sequence: np.ndarray   # the first sequence that the run fills
    offset: np.ndarray     # of the first of these pieces in each sequence

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = 48
        run = np.searchsorted((self.length << width) + self.first, (length << width) + rank, side="right") - 1
        within, each = rank - self.first[run], self.each[run]
        return self.sequence[run] + within // each, self.offset[run] + within % each * length


def fill_window(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, at most as many of each as ``counts`` holds, whose sum comes closest to ``room``.

    A bit set holds the sums that can be reached. It grows by one group of
    equal lengths after another; powers of two stand for the number taken, and
    the way back over the kept sets tells which groups were used.
    """
    reached, steps, whole = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reached >> room:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << (length * take) & whole
            left, take = left - take, take * 2
    total, used = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Fills one sequence after another by minimum slack.

    The longest piece left opens a sequence and the rest is filled as closely
    as possible. The same choice is repeated while its pieces last, so the
    number of steps depends on the number of different lengths.
    """
    left, ranks, runs, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        used = fill_window({k: n for k, n in rest.items() if n}, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in used.items()), 0
        for length, n in sorted(used.items(), reverse=True):
            runs.append((length, ranks[length], n, sequence, offset))
            ranks[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    columns = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    return Plan(*columns)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Places every token of every document in sequences of ``capacity`` tokens.

    ``docs`` has columns doc_id and text; others are not read. ``end_id`` ends
    each document, so that a null or empty text gives that one token.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id and offset (in the sequence), and the ids if
    ``with_ids``. The pieces of a sequence follow each other without a gap.
    Repeated rows are packed as often as they appear, and a null doc_id stays.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = cut_lineage(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _pieces(vocabulary, end_id, capacity, with_ids), schema + (", ids array<int>" if with_ids else "")))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    drawn = pieces.withColumn("_draw", F.xxhash64("doc_id", "start", "ids_crc32"))
    ranked = total_before(drawn, ["length"], "_draw", F.lit(1), "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.*")


# Bits of a sequence id in pack_in_order below those of the partition: a run's
# number in its partition, and the sequence's in its run.
_RUN_BITS, _SEQUENCE_BITS = 21, 22
_ROW_BITS = 33  # of monotonically_increasing_id, below the partition


def pack_in_order(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 1,
                  run_rows: int = 1024) -> DataFrame:
    """Like ``pack_documents``, but documents share sequences only with others of
    the same run of about ``run_rows`` rows, in the order in which ``docs`` are read.

    So what an order of training ensures for each of its stretches, such as the
    shares of sources or the distance between copies of a document, also holds for
    the sequences. Those of a run have neighbouring ids, in random order. Ids have
    gaps; each run leaves a part of a sequence empty.
    """
    place_of_row = F.monotonically_increasing_id()
    row = place_of_row.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    run = F.shiftleft(F.shiftright(place_of_row, _ROW_BITS), _RUN_BITS) + F.floor(row / run_rows)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbers = "start long, length long, ids_crc32 long, doc_tokens long"
    pieces = docs.select(F.struct("doc_id", run.alias("run")).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _pieces(vocabulary, end_id, capacity, False), f"doc_id struct<doc_id: {id_type}, run: long>, {numbers}")

    def place(of_run: pa.Table) -> pa.Table:
        lengths, number, counts = np.unique(of_run["length"].to_numpy(), return_inverse=True, return_counts=True)
        order = np.argsort(number, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        plan = plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), capacity)
        sequence, offset = plan.place(lengths[number], rank)
        run = of_run["run"][0].as_py()
        mixed = np.random.default_rng(run).permutation(int(sequence.max()) + 1)
        return (of_run.drop(["run"]).append_column("sequence_id", pa.array((run << _SEQUENCE_BITS) + mixed[sequence]))
                .append_column("offset", pa.array(offset)))

    return pieces.select("doc_id.doc_id", "doc_id.run", "start", "length", "ids_crc32", "doc_tokens").groupBy("run").applyInArrow(
        place, f"doc_id {id_type}, {numbers}, sequence_id long, offset long")
