"""Fingerprints, text likelihood and personal data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasonlab.llm.byte_model import ByteModel, _grams, score_texts
from seasonlab.llm.fingerprints import as_hex, count_near, near_fingerprints, simhash
from seasonlab.llm.personal_data import find_personal_data, joined_spans, mark_personal_data


def test_fingerprints(docs):
    found = {}
    for r in docs.withColumn("f", simhash("text")).select("text", as_hex("f").alias("f")).collect():
        assert len(r.f) == 32 and found.setdefault(r.text, r.f) == r.f
    assert found[None] == found[""] == found[" \t\n "] == "0" * 32
    assert len(set(found.values())) > 100


@pytest.mark.parametrize("radius", [1, 4])
def test_near_fingerprints(spark, radius):
    rng = random.Random(radius)
    values = set()
    for _ in range(60):
        base = rng.getrandbits(128)
        values |= {base} | {base ^ sum(1 << b for b in rng.sample(range(128), k)) for k in (1, 2, 4, 5)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = [((signed(v >> 64), signed(v & (1 << 64) - 1)),) for v in values]
    frame = spark.createDataFrame(rows, "fingerprint struct<high: long, low: long>")
    want = {(a, b) for a in values for b in values if a != b and (a ^ b).bit_count() <= radius}
    found = near_fingerprints(frame, radius).select(as_hex("a"), as_hex("b")).collect()
    assert sorted((int(a, 16), int(b, 16)) for a, b in found) == sorted(want)
    twice = count_near(frame.union(frame), radius).select(as_hex("fingerprint"), "n_near").collect()
    around = Counter(a for a, _ in want)
    assert all(n == 1 + 2 * around[int(f, 16)] for f, n in twice) and len(twice) == 2 * len(values)


def test_byte_model_against_a_plain_trie():
    """The same coding rules, followed step by step with dictionaries."""
    order, learned, text = 3, [b"the then there", b"Other thin thing", b"", b"nothing"], b"then another thing, x"
    keys, counts = np.unique(_grams(learned, order)[0], return_counts=True)
    model = ByteModel(keys, counts, order)

    def stream(t: bytes) -> bytes:
        return b"\n" * order + b" ".join(t.lower().split()) + b"\n"

    top = Counter(stream(t)[i - order:i + 1] for t in learned for i in range(order, len(stream(t))))
    tables = {order: top}
    for length in range(order - 1, -1, -1):
        tables[length] = Counter(gram[1:] for gram in tables[length + 1])

    def probability(context: bytes, byte: int) -> float:
        p, out = 1.0, set()
        for length in range(order, -1, -1):
            own = context[len(context) - length:]
            after = {g[-1]: n for g, n in tables[length].items() if g[:-1] == own and g[-1] not in out}
            if not after:
                continue
            if byte in after:
                return p * (after[byte] - 0.5) / sum(after.values())
            p, out = p * 0.5 * len(after) / sum(after.values()), out | set(after)
        return p / (256 - len(out))

    data = stream(text)
    want = sum(math.log10(probability(data[i - order:i], data[i])) for i in range(order, len(data)))
    assert model.score([text, b""])[0] == pytest.approx(want, rel=1e-5)
    assert sum(probability(b"the", b) for b in range(256)) == pytest.approx(1)


def test_scores(docs, no_docs):
    held_out = F.col("doc_id") % 4 == 0
    rows, words = docs.collect(), lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))
    learned = [r for r in rows if r.doc_id is None or r.doc_id % 4]
    counts = Counter(w for r in learned for w in words(r.text))
    total, kinds = sum(counts.values()) + len(learned), len(counts) + 1
    share = lambda n: math.log10((n + 0.1) / (total + 0.1 * (kinds + 1)))
    want = sorted((str(r.doc_id), len(words(r.text)) + 1, 1 + sum(counts[w] > 0 for w in words(r.text)),
                   round(share(len(learned)) + sum(share(counts[w]) for w in words(r.text)), 4)) for r in rows)
    for common in (10**6, 20):  # with few common words most counts are joined
        found = score_texts(docs, held_out, common_words=common).collect()
        assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == want
        assert {r.train_tokens for r in found} == {total} and all(r.score < 0 for r in found)
    assert score_texts(no_docs, held_out).collect() == []
    assert score_texts(docs, F.lit(True)).where("n_known > 0 OR train_tokens > 0").count() == 0


def test_scores_use_every_learned_gram(docs):
    rows = docs.collect()
    data = lambda r: (r.text or "").encode()
    learned = [data(r) for r in rows if r.doc_id is None or r.doc_id % 4]
    for order in (5, 2):
        model = ByteModel(*np.unique(_grams(learned, order)[0], return_counts=True), order)
        want = sorted(zip([str(r.doc_id) for r in rows], model.score([data(r) for r in rows]), strict=True))
        found = score_texts(docs, F.col("doc_id") % 4 == 0, order, common_grams=100).collect()
        found = sorted((str(r.doc_id), r.score) for r in found)
        assert [i for i, _ in found] == [i for i, _ in want]
        assert [x for _, x in found] == pytest.approx([x for _, x in want], rel=1e-5)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_anchors_find_what_patterns_find():
    rng = random.Random(9)
    pieces = ["a.b", "@", "x-1", ".", "com", " ", "-", "+", "1", "4111111111111111", "(020) ", "192.168.0.1", "255", "..",
              "ü", "@@", "0000", " 12", "+44 20 7946 0958", "n@e.org"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        found = [x for x in find_personal_data(text) if x[0] in PATTERNS]
        assert found == sorted(want, key=lambda x: (x[1], list(PATTERNS).index(x[0]))), text


def test_logins_and_accounts():
    text = "see ftp://user:word@host.example and IBAN: GB82 WEST 1234 5698 7654 32, not IBAN GB83 WEST 1234 5698 7654 32"
    found = {kind: text[a:b] for kind, a, b in find_personal_data(text) if kind in ("login", "account")}
    assert found == {"login": "user:word", "account": "GB82 WEST 1234 5698 7654 32"}
    assert find_personal_data("an account of 1999 at https://example.org/a") == []


@pytest.mark.parametrize(("before", "number", "after"), [  # made-up texts; the IBANs are published examples
    ("IBAN: ", "DE89 3704 0044 0532 0130 00", " BIC COBADEFFXXX"), ("IBAN ", "GB82WEST12345698765432", " 12 EUR"),
    ("IBAN=", "NO93 8601 1117 947", " OSLO"), ("IBAN-Nr.: ", "FR14 2004 1010 0505 0001 3M02 606", ""),
    ("Kontonummer: ", "12345678", ""), ("Konto-Nr. ", "12345678", " BLZ 10000000"), ("Account Number: ", "12345678", "."),
    ("ACCOUNT NO.", "12345678", ""), ("compte n°", "12345678901", ""), ("Compte numéro : ", "12345678901", ""),
    ("cuenta número ", "12345678", ""), ("cuenta n.º ", "12345678", ""), ("account ", "12345678", "")])
def test_account_forms(before, number, after):
    found = [x[1:] for x in find_personal_data(before + number + after) if x[0] == "account"]
    assert found == [(len(before), len(before + number))]


def test_spans_of_documents(docs):
    assert all(r.s == "" for r in mark_personal_data(docs).select(joined_spans(F.col("personal")).alias("s")).collect())
    assert all(a <= b for a, b in pairwise(x[1] for x in find_personal_data("a@b.cd 10.0.0.1 e@f.gh")))
