"""Words and shingles of many texts as numpy arrays.

Texts are joined into one byte buffer, so that a batch costs a few array
operations instead of Python work per word. Words are runs of bytes other than
space and the control characters 0x09-0x0D; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Bytes of text that are turned into arrays at once; the arrays take about 60
# bytes for each. A longer text is a chunk of its own.
CHUNK_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass
class Words:
    """The words of a chunk of texts, in text order."""

    buffer: np.ndarray   # lower-cased bytes of all texts, each ended by a line feed
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    text: np.ndarray     # index of the text that holds the word
    counts: np.ndarray   # words of each text


def chunks(texts: Sequence[str | None], size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Splits texts into runs of about ``size`` bytes: (index of the first, texts in UTF-8)."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if held and total + len(data) > size:
            yield first, held
            first, held, total = i, [], 0
        held.append(data)
        total += len(data) + 1
    if held:
        yield first, held


def split_words(texts: Sequence[bytes]) -> Words:
    buffer = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    inside = np.empty(len(buffer) + 1, dtype=bool)
    inside[0] = False
    np.logical_not(_SPACES[buffer], out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum(lengths), starts, side="right")
    return Words(buffer, starts, ends, text, np.bincount(text, minlength=len(texts)))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word that depends on its bytes only."""
    size = 1 << int(len(words.buffer)).bit_length()
    up, down = _powers(size)
    total = np.zeros(len(words.buffer) + 1, dtype=np.uint64)
    np.cumsum((words.buffer.astype(np.uint64) + np.uint64(1)) * up[:len(words.buffer)], out=total[1:])
    return mix((total[words.ends] - total[words.starts]) * down[words.starts])


def shingle_hashes(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the text of each, in text order.

    A text of fewer words gives its whole sequence as one shingle; one without
    words gives none.
    """
    firsts = np.cumsum(words.counts) - words.counts
    n = len(hashes) - width + 1
    whole = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if n > 0:
        rolled = np.zeros(n, dtype=np.uint64)
        for j in range(width):
            rolled = rolled * np.uint64(_BASE) + hashes[j:j + n]
        same = words.text[:n] == words.text[width - 1:]
        found, text = rolled[same], words.text[:n][same]
    else:
        found, text = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    if len(whole):
        short = np.zeros(len(whole), dtype=np.uint64)
        for j in range(width - 1):
            more = words.counts[whole] > j
            at = np.minimum(firsts[whole] + j, len(hashes) - 1)
            short = np.where(more, short * np.uint64(_BASE) + hashes[at], short)
        short ^= words.counts[whole].astype(np.uint64)
        found, text = np.concatenate([found, short]), np.concatenate([text, whole])
        order = np.argsort(text, kind="stable")
        found, text = found[order], text[order]
    return mix(found), text
