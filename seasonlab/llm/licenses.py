"""License names and notices in texts, by a join of text blocks with templates.

A text is cut into overlapping blocks of words, such that every template that
stands in the text lies within one of them. A block matches a template if it
holds a given share of the template's distinct words. Finding all such pairs is
a set-similarity join: words are ordered by the number of documents that hold
them, rare ones first, and only blocks with one of a template's rarest words
are looked at. How many words a block has, and how many are left after the first
common one, rules out most of these; the others are compared in full.

Templates are few, so they and the counts of their words go to every task; texts
are read where they lie, and nothing is shuffled but those counts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlab.llm.text_arrays import chunks, split_words, word_hashes

NOTICE_SHARE = 0.8


@dataclass(frozen=True)
class Template:
    """A text that points to a license. Those of kind ``notice`` may differ in some
    words; the words of others, ``name`` and ``term``, must follow one another."""

    kind: str
    label: str
    text: str


TEMPLATES = (
    Template("name", "gpl", "gnu general public license"),
    Template("name", "apache", "apache license"),
    Template("name", "cc-by", "cc by"),
    Template("name", "mit", "mit license"),
    Template("term", "cc-by-nc", "cc by nc"),
    Template("term", "cc-by-sa", "cc by sa"),
    Template("term", "all-rights-reserved", "all rights reserved"),
    Template("notice", "gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
             "of the GNU General Public License as published by the Free Software Foundation, either version 3 of the "
             "License, or (at your option) any later version."),
    Template("notice", "apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
             "file except in compliance with the License. You may obtain a copy of the License at"),
    Template("notice", "mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files (the \"Software\"), to deal in the Software without "
             "restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
             "sublicense, and/or sell copies of the Software"),
    Template("notice", "bsd", "Redistribution and use in source and binary forms, with or without modification, are "
             "permitted provided that the following conditions are met"),
    Template("notice", "isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
             "without fee is hereby granted, provided that the above copyright notice and this permission notice "
             "appear in all copies"),
    Template("notice", "mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
             "copy of the MPL was not distributed with this file, You can obtain one at"),
)

# A word is a run of letters, digits and characters beyond ASCII.
_SPACED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_MATCHES = "n_words long, matches array<struct<kind: string, label: string, start: long, share: double>>"


def _words(texts: Sequence[bytes]):
    words = split_words([text.translate(_SPACED) for text in texts])
    return words, word_hashes(words)


@dataclass
class _Wanted:
    """A template by the ranks of its words: ``ordered`` ascending, ``sequence`` as they stand."""

    template: Template
    ordered: np.ndarray
    sequence: np.ndarray
    needed: int


class _Index:
    """The templates by the rarest of their words; ``counts`` has the documents of each word's hash."""

    def __init__(self, templates: Sequence[Template], share: float, counts: dict[int, int]):
        hashes = [_words([t.text.encode()])[1] for t in templates]
        self.stride = max(map(len, hashes), default=1)
        every = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        order = sorted(range(len(every)), key=lambda i: (counts.get(int(every[i].view(np.int64)), 0), i))
        self.hashes, self.ranks = every, np.argsort(order)
        self.by_word: dict[int, list[_Wanted]] = defaultdict(list)
        for template, words in zip(templates, hashes):
            sequence = self.ranks[np.searchsorted(every, words)]
            ordered = np.unique(sequence)
            needed = math.ceil(share * len(ordered)) if template.kind == "notice" else len(ordered)
            for rank in ordered[:len(ordered) - needed + 1]:
                self.by_word[int(rank)].append(_Wanted(template, ordered, sequence, needed))

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the templates' words among the given ones, and their ranks."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        places = np.flatnonzero(self.hashes[at] == hashes)
        return places, self.ranks[at[places]]

    def matches(self, texts: Sequence[bytes]) -> tuple[np.ndarray, list[list[dict]]]:
        """The number of words and the matches of every text."""
        words, hashes = _words(texts)
        places, ranks = self.known(hashes)
        starts = np.cumsum(words.counts) - words.counts
        found: list[list[dict]] = [[] for _ in texts]
        for (text, block), near in sorted(self._candidates(words.text, places, ranks, starts).items()):
            first = starts[text] + block * self.stride
            end = min(first + 2 * self.stride, starts[text] + words.counts[text])
            within = slice(*np.searchsorted(places, [first, end]))
            held = np.unique(ranks[within])
            for wanted in near.values():
                share = _common(wanted, held) / len(wanted.ordered)
                at = [block * self.stride]
                if share and wanted.template.kind != "notice":
                    at = _runs(wanted.sequence, places[within], ranks[within]) - starts[text]
                    at = at[at < (block + 1) * self.stride].tolist()  # later ones belong to the next block
                if share:
                    found[text] += [{"kind": wanted.template.kind, "label": wanted.template.label, "start": int(start),
                                     "share": share} for start in at]
        return words.counts, found

    def _candidates(self, text_of: np.ndarray, places: np.ndarray, ranks: np.ndarray,
                    starts: np.ndarray) -> dict[tuple[int, int], dict[int, _Wanted]]:
        """The templates of which a block, (text, number), has one of the rarest words."""
        found: dict[tuple[int, int], dict[int, _Wanted]] = defaultdict(dict)
        for rank, templates in self.by_word.items():
            at = places[ranks == rank]
            texts = text_of[at]
            blocks = (at - starts[texts]) // self.stride
            for text, block in set(zip(texts.tolist(), blocks.tolist())):
                for b in range(max(0, block - 1), block + 1):
                    found[text, b].update((id(wanted.template), wanted) for wanted in templates)
        return found


def _common(wanted: _Wanted, held: np.ndarray) -> int:
    """How many of the template's words are held, or 0 if fewer than needed."""
    if len(held) < wanted.needed:
        return 0
    shared = np.isin(wanted.ordered, held, assume_unique=True)
    first = int(np.argmax(shared))
    left = min(len(wanted.ordered) - first, len(held) - int(np.searchsorted(held, wanted.ordered[first])))
    if left < wanted.needed:
        return 0
    return count if (count := int(shared.sum())) >= wanted.needed else 0


def _runs(sequence: np.ndarray, places: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The places where the words of the sequence stand one after the other."""
    n = len(places) - len(sequence) + 1
    same = places[len(sequence) - 1:] - places[:max(n, 0)] == len(sequence) - 1
    for i, rank in enumerate(sequence):
        same = same & (ranks[i:i + len(same)] == rank)
    return places[:max(n, 0)][same]


def mark_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, share: float = NOTICE_SHARE) -> DataFrame:
    """Adds ``licenses`` to every document: ``n_words``, and ``matches`` with kind and
    label of the template, ``start`` and the ``share`` of its words that was found.

    For names and terms, ``start`` is the place of the first word, counted from 0,
    and each place is a match; for notices, it is that of the block, and two
    overlapping blocks may match. Upper and lower case of A-Z are the same. A null
    text counts as empty and has no matches. Repeated rows are marked alike, and an
    empty table stays empty. A column named ``licenses`` is replaced.
    """
    plain = _Index(templates, share, {})

    @F.pandas_udf("array<long>")
    def template_words(texts: pd.Series) -> pd.Series:
        found: list[np.ndarray] = []
        for _, chunk in chunks(texts.tolist()):
            words, hashes = _words(chunk)
            places, _ = plain.known(hashes)
            of_text = np.searchsorted(words.text[places], np.arange(1, len(chunk)))
            found += [np.unique(part).view(np.int64) for part in np.split(hashes[places], of_text)]
        return pd.Series(found, dtype=object)

    counts = docs.select(F.explode(template_words("text")).alias("word")).groupBy("word").count()
    index = _Index(templates, share, {row.word: row["count"] for row in counts.collect()})  # one row for each template word

    @F.pandas_udf(_MATCHES)
    def matches(texts: pd.Series) -> pd.DataFrame:
        n_words, found = [], []
        for _, chunk in chunks(texts.tolist()):
            numbers, of_chunk = index.matches(chunk)
            n_words += numbers.tolist()
            found += of_chunk
        return pd.DataFrame({"n_words": pd.Series(n_words, dtype="int64"), "matches": pd.Series(found, dtype=object)})

    return docs.withColumn("licenses", matches("text"))


def labels_of(matches: Column) -> Column:
    """The labels of matches, each once, in order and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
