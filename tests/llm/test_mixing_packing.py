"""Source mixing and packing."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from seasonlab.llm.jobs import vocabulary
from seasonlab.llm.mixing import fit_exponent, mix_sources, mixed_documents
from seasonlab.llm.packing import fill_window, pack_documents, pack_in_order, plan_sequences


def test_exponent(spark):
    sizes = [1000, 100, 10]
    sources = spark.createDataFrame([(n,) for n in [*sizes, 0]], "tokens long")
    assert fit_exponent(sources, max_epochs=10.0) == pytest.approx(0.5, abs=1e-5)
    assert fit_exponent(sources, max_epochs=1000.0) == 0.0
    exponent = fit_exponent(sources, entropy=0.9)
    weights = [n ** exponent / sum(m ** exponent for m in sizes) for n in sizes]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9, abs=1e-4)
    assert fit_exponent(sources.where("tokens = 0"), max_epochs=2.0) == 1.0


def test_every_document_is_shown_and_blocks_meet_their_shares(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(5, 30), "big" if i % 4 else f"s{i % 3}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    order = mix_sources(docs, max_epochs=2.0, block_tokens=10_000).collect()
    shown = Counter(r.doc_id for r in order)
    assert set(shown) == set(range(4000)) and set(shown.values()) <= {1, 2}
    weight = {r.source: r.weight for r in order}
    assert sum(weight.values()) == pytest.approx(1)
    total = sum(r.tokens for r in order)
    tokens = defaultdict(int)
    for r in order:
        tokens[r.source] += r.tokens
        tokens[r.block, r.source] += r.tokens
    blocks = max(r.block for r in order) + 1
    for source, w in weight.items():
        assert tokens[source] / total == pytest.approx(w, abs=0.01)
        for block in range(blocks):
            assert tokens[block, source] == pytest.approx(total / blocks * w, abs=65)
    for block in range(blocks):
        assert sorted(r.position for r in order if r.block == block) == list(range(sum(r.block == block for r in order)))


def test_odd_rows_are_mixed(docs, no_docs):
    found = mixed_documents(docs, block_tokens=2000)
    assert found.schema == docs.schema
    before, after = Counter(docs.collect()), Counter(found.collect())
    assert set(before) == set(after) and all(after[r] >= n for r, n in before.items())
    assert mix_sources(no_docs).collect() == [] and mixed_documents(no_docs).collect() == []


def test_window_is_filled_as_well_as_possible():
    rng = random.Random(6)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(1, 5))}
        room = rng.randint(1, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        used = fill_window(counts, room)
        assert all(n <= counts[length] for length, n in used.items())
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= room)


def test_plan_places_every_piece_once():
    rng = random.Random(8)
    counts = {k: rng.randint(1, 50) for k in rng.sample(range(1, 65), 30)}
    length = np.repeat(list(counts), list(counts.values()))
    rank = np.concatenate([np.arange(n) for n in counts.values()])
    sequence, offset = plan_sequences(counts, 64).place(length, rank)
    ends = defaultdict(int)
    for s, o, n in sorted(zip(sequence, offset, length, strict=True)):
        assert o == ends[s]
        ends[s] += n
    assert max(ends.values()) <= 64
    first_fit: list[int] = []  # room left in each sequence when long pieces go first, each where it fits
    for n in sorted(length.tolist(), reverse=True):
        at = next((i for i, room in enumerate(first_fit) if room >= n), None)
        if at is None:
            first_fit.append(64 - n)
        else:
            first_fit[at] -= n
    assert len(ends) <= len(first_fit)


def test_packing_keeps_every_token(docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts that hold an added token.
    added = [(500, "one <|endoftext|> two<|endoftext|><|endoftext|>\n\n three  <|endoftext|>"), (501, "<|endoftext|>" * 300)]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(added, "doc_id long, text string"))
    want = Counter()
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for start in range(0, len(ids), 256):
            piece = ids[start:start + 256]
            want[r.doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), tuple(piece.tolist())] += 1
    found = pack_documents(docs, vocabulary(), capacity=256, with_ids=True).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens, tuple(r.ids)) for r in found) == want
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) == 256
    assert pack_documents(no_docs, vocabulary()).collect() == []


def test_sequences_keep_the_order_of_mixing(spark, tmp_path):
    """The copies of a repeated document belong to different rounds of its source, so
    they are seldom close, and every stretch of sequences has the shares of the
    sources."""
    rng = random.Random(9)
    rows = [(i, f"d{i} " + "w " * rng.randint(5, 40), "big" if i % 4 else f"s{i % 3}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    mixed_documents(docs, max_epochs=2.0, block_tokens=10_000).write.parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    found = pack_in_order(mixed, vocabulary(), capacity=256, run_rows=200).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in mixed.collect())
    ends, of_document, tokens = defaultdict(int), defaultdict(set), defaultdict(Counter)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        of_document[r.doc_id].add(r.sequence_id)
        tokens[r.sequence_id][rows[r.doc_id][2]] += r.length
    assert max(ends.values()) == 256 and sum(ends.values()) > 0.97 * 256 * len(ends)
    order = {sequence: i for i, sequence in enumerate(sorted(ends))}
    repeated = [s for s in of_document.values() if len(s) > 1]
    assert len(repeated) > 300
    assert sum(abs(order[a] - order[b]) < 20 for a, b in repeated) < 0.05 * len(repeated)
    whole, width = sum(tokens.values(), Counter()), len(order) // 6
    for first in range(0, len(order) - width, width):
        part = sum((tokens[s] for s in sorted(ends)[first:first + width]), Counter())
        assert all(part[k] / part.total() == pytest.approx(n / whole.total(), abs=0.05) for k, n in whole.items())


def test_odd_rows_are_packed_in_order(docs, no_docs):
    found = pack_in_order(docs, vocabulary(), capacity=256, run_rows=30).collect()
    plain = pack_documents(docs, vocabulary(), capacity=256).collect()
    key = lambda r: (r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens)
    assert Counter(map(key, found)) == Counter(map(key, plain))
    assert pack_in_order(no_docs, vocabulary()).collect() == []
