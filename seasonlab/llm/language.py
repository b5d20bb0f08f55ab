"""Language of texts and of the spans within mixed-language texts.

The script of a word narrows down the languages it may be in; a word in a
script that no language uses is in none of them. Each candidate scores the word
by its letter trigrams, and the Viterbi algorithm labels the words of a text so
that their scores, less a penalty for each change of language, are largest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlab.llm.text_arrays import mix

BUCKETS = 1 << 16
SWITCH_PENALTY = 20.0
# A script belongs to a language if it makes up this share of its letters.
SCRIPT_SHARE = 0.005
# Score of a word for a language that isn't a candidate; no change costs as much.
_EXCLUDED = -1000.0
_CHUNK_CHARS = 500_000

# First code points of scripts and of the stretches between them.
_SCRIPTS = np.array([
    0x0000,   # Latin
    0x0370,   # Greek
    0x0400,   # Cyrillic
    0x0530,   # Armenian
    0x0590,   # Hebrew
    0x0600,   # Arabic and other scripts of the Near East
    0x0900,   # Devanagari
    0x0980,   # Bengali
    0x0A00,   # other scripts of South Asia
    0x0E00,   # Thai
    0x0E80,   # Lao, Tibetan, Myanmar
    0x10A0,   # Georgian
    0x1100,   # Hangul letters
    0x1200,   # Ethiopic and others
    0x1E00,   # Latin, additional
    0x1F00,   # Greek, extended
    0x2000,   # symbols, Latin in other forms
    0x3040,   # Japanese syllables
    0x3100,   # Bopomofo, Hangul in other forms
    0x3400,   # Chinese characters
    0xA000,   # others
    0xAC00,   # Hangul syllables
    0xD7B0,   # others, Latin and Arabic forms
    0x20000,  # Chinese characters, additional
])
_SAME_SCRIPT = {14: 0, 15: 1, 23: 19}


@lru_cache(maxsize=1)
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """By code point: its lower-case letter, 0 if it is no letter; its script."""
    every = [chr(i) for i in range(sys.maxunicode + 1)]
    lower = np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in every), np.uint32, len(every))
    script = np.searchsorted(_SCRIPTS, np.arange(len(every)), side="right") - 1
    for number, same in _SAME_SCRIPT.items():
        script[script == number] = same
    return lower, script.astype(np.uint8)


@dataclass
class _Letters:
    """Letter trigrams of a chunk of texts; a word also has one for its end."""

    bucket: np.ndarray   # of the trigram that ends at each place; places outside words stay unused
    used: np.ndarray
    starts: np.ndarray   # first place of each word
    ends: np.ndarray     # place after its last letter
    script: np.ndarray   # of each word
    text: np.ndarray     # index of the text that holds the word
    origin: np.ndarray   # first place of each text


def _letters(texts: list[str]) -> _Letters:
    lower, scripts = _alphabet()
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    origin = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    here = lower[points].astype(np.uint64)
    before = np.r_[np.zeros(1, np.uint64), here[:-1]]
    second = np.where(before > 0, np.r_[np.zeros(1, np.uint64), before[:-1]], np.uint64(0))
    inside = here > 0
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    starts, ends = edges[::2], edges[1::2]
    grams = mix((second << np.uint64(42)) ^ (before << np.uint64(21)) ^ here) >> np.uint64(64 - 16)
    return _Letters(grams.astype(np.int64), inside | (before > 0), starts, ends, scripts[points[starts]],
                    np.searchsorted(origin, starts, side="right") - 1, origin)


def _chunks(texts: list[str | None], size: int) -> Iterator[tuple[int, list[str]]]:
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        if held and total + len(text or "") > size:
            yield first, held
            first, held, total = i, [], 0
        held.append(text or "")
        total += len(text or "")
    if held:
        yield first, held


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray     # log share of each trigram bucket, by bucket and language
    scripts: np.ndarray   # whether a script is used, by script and language
    prior: np.ndarray     # log share of the rows learned from

    def word_scores(self, letters: _Letters) -> np.ndarray:
        """The score of each word by language; 0 for all if it has no candidate."""
        if not len(letters.starts):
            return np.zeros((0, len(self.languages)))
        each = self.grams[letters.bucket] * letters.used[:, None]
        # The scores of a word are taken relative to the mean of all languages.
        scores = np.add.reduceat(each, letters.starts, axis=0)
        scores -= scores.mean(axis=1, keepdims=True)
        candidates = self.scripts[letters.script]
        scores[~candidates] = _EXCLUDED
        scores[~candidates.any(axis=1)] = 0.0
        return scores


def _search(scores: np.ndarray, penalty: float, enter: np.ndarray, leave: np.ndarray) -> np.ndarray:
    """Viterbi: the best languages of a run of words, given what each costs at its ends."""
    rows, came = scores[1:].tolist(), []
    total = (scores[0] - enter).tolist()
    for row in rows:
        top = max(total)
        change, best = top - penalty, total.index(top)
        came.append([i if t >= change else best for i, t in enumerate(total)])
        total = [(t if t >= change else change) + s for t, s in zip(total, row, strict=True)]
    path = [int((np.array(total) - leave).argmax())]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def _viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word when every change of language costs ``penalty``."""
    best = int(scores.sum(axis=0).argmax())
    path = np.full(len(scores), best)
    if scores.shape[1] == 1:
        return path
    # A run of words in other languages has to gain more than one change costs,
    # and more than nothing up to each of its words, even with each word in the
    # best of the others. Only stretches where that can be are searched.
    gain = np.delete(scores, best, axis=1).max(axis=1) - scores[:, best]
    total = np.r_[0.0, penalty + np.cumsum(gain)]
    height = (total - np.minimum.accumulate(total))[1:]
    if height.max() <= penalty:
        return path
    edges = np.flatnonzero(np.diff(np.r_[False, height > 0, False]))
    away = np.full(scores.shape[1], penalty)
    away[best] = 0.0
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        if height[a:b].max() > penalty:
            path[a:b] = _search(scores[a:b], penalty, away * (a > 0), away * (b < len(scores)))
    return path


def _count(languages: list[str]):
    number = {name: i for i, name in enumerate(languages)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = BUCKETS + len(_SCRIPTS)
        total = np.zeros((len(languages), width), dtype=np.int64)
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                for _, texts in _chunks(rows["text"].tolist(), _CHUNK_CHARS):
                    found = _letters(texts)
                    total[number[name]] += np.bincount(found.bucket[found.used], minlength=width)
                    sizes = found.ends - found.starts
                    total[number[name], BUCKETS:] += np.bincount(
                        found.script, weights=sizes, minlength=len(_SCRIPTS)).astype(np.int64)
        lang, bucket = np.nonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": total[lang, bucket]})
    return run


def fit_languages(labelled: DataFrame, rows_per_language: int = 5000) -> LanguageModel:
    """Learns the languages of ``labelled`` (columns text and lang).

    About ``rows_per_language`` rows of each language are used, chosen by a hash
    of the text, or all if there are fewer. Rows without text or language
    count for nothing.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel(["und"], np.zeros((BUCKETS, 1), np.float32), np.ones((len(_SCRIPTS), 1), bool), np.zeros(1))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, rows_per_language / counts[k])])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * float(1 << 30))
    found = (chosen.select("text", "lang").mapInPandas(_count(languages), "lang int, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros((BUCKETS + len(_SCRIPTS), len(languages)))
    total[found["bucket"], found["lang"]] = found["n"]
    grams, letters = total[:BUCKETS] + 0.5, total[BUCKETS:]
    written = letters > SCRIPT_SHARE * letters.sum(axis=0)
    rows_of = np.array([counts[k] for k in languages], dtype=float)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         written, np.log(rows_of / rows_of.sum()))


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Adds to ``docs`` (column text) a column ``language`` with

    * lang: the language of most letters, ``und`` if the text is null or has no letter;
    * score: from 0 to 1, the share of those letters times the certainty of
      their language over the others;
    * known: the share of letters in scripts of the languages; where it is 0,
      ``lang`` is the commonest language, with a score of 0;
    * spans: start, end (code points, end exclusive) and lang of every run of
      words in one language.

    An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "struct<lang: string, score: double, known: double, spans: array<struct<start: int, end: int, lang: string>>>"

    @F.pandas_udf(kind)
    def label(texts: pd.Series) -> pd.DataFrame:
        known, out = shared.value, []
        for _, part in _chunks(texts.tolist(), _CHUNK_CHARS * 4 // max(4, len(known.languages))):
            letters = _letters(part)
            scores = known.word_scores(letters)
            in_script = known.scripts.any(axis=1)[letters.script]
            limits = np.searchsorted(letters.text, np.arange(len(part) + 1))
            for i, (a, b) in enumerate(zip(limits[:-1], limits[1:], strict=True)):
                if a == b:
                    out.append(("und", 0.0, 0.0, []))
                    continue
                own = scores[a:b]
                own[0] += known.prior
                path = _viterbi(own, penalty)
                sizes = letters.ends[a:b] - letters.starts[a:b]
                weight = np.bincount(path, weights=sizes * in_script[a:b], minlength=len(known.languages))
                best = int(weight.argmax()) if weight.any() else int(path[0])
                sums = own[path == best].sum(axis=0)
                certain = 1 / np.exp(np.minimum(sums - sums[best], 50)).sum()
                cuts = np.r_[0, np.flatnonzero(np.diff(path)) + 1, b - a]
                spans = [(int(letters.starts[a + x] - letters.origin[i]), int(letters.ends[a + y - 1] - letters.origin[i]),
                          known.languages[path[x]]) for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
                out.append((known.languages[best], float(certain * weight[best] / sizes.sum()),
                            float(weight.sum() / sizes.sum()), spans))
        return pd.DataFrame(out, columns=["lang", "score", "known", "spans"])

    # Not repeated where a filter and a column both use the label.
    return docs.withColumn("language", label.asNondeterministic()("text"))
