"""Scan texts for licence notices with a positional index of rare words.

The notices below are the templates.  Their rarest words, by document frequency
over all scanned texts, are the index: each has postings of template and
position.  Where a text has such a word, its postings propose where a template
would start; proposals that agree on the position are intersected, the rest of
the template is compared there, and the template's key phrase must stand whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import LETTERS, LOWER, add_columns, slices, text_bytes, word_hashes, words
from devpulse.session import ship_package

# Phrases that count wherever their words stand one after another, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, notice and the phrase of it that must be there word for word.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]


class _Vocabulary:
    """Numbers (from 1) for the words of templates and phrases; every other word is 0."""

    def __init__(self, texts: list[str]) -> None:
        self.words = sorted({w for t in texts for w in t.split()})
        data = np.frombuffer(" ".join(self.words).encode(), np.uint8)
        starts, ends, _ = words(data, np.array([0, len(data)]), LETTERS)
        hashes = word_hashes(data, starts, ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[hashes & np.uint64(0xFFFF)] = True

    def codes(self, text: str) -> np.ndarray:
        return np.array([self.words.index(w) + 1 for w in text.split()])

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of many texts, and the count of words before each text."""
        data = LOWER[data]
        starts, ends, first = words(data, offsets, LETTERS)
        hashes = word_hashes(data, starts, ends)
        found = np.zeros(len(hashes), np.int16)
        some = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
        same = self.hashes[place] == hashes[some]
        found[some[same]] = self.order[place[same]] + 1
        return found, first


def _places(codes: np.ndarray, first: np.ndarray, phrase: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of ``starts`` at which ``phrase`` stands whole within one text."""
    share = _share(codes, first, phrase, starts)
    return starts[share == 1.0]


def _share(codes: np.ndarray, first: np.ndarray, phrase: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each start, the share of the phrase's words that stand in their places; 0 if it leaves its text."""
    text = np.searchsorted(first, starts, side="right") - 1
    fits = (starts >= 0) & (starts + len(phrase) <= first[np.minimum(text + 1, len(first) - 1)])
    at = np.clip(starts[:, None] + np.arange(len(phrase)), 0, max(len(codes) - 1, 0))
    return np.where(fits, (codes[at] == phrase).mean(1), 0.0) if len(starts) else np.zeros(0)


def word_frequencies(docs: DataFrame, vocabulary: _Vocabulary, text: str = "text") -> list[int]:
    """In how many texts each word of the vocabulary stands, over all rows."""
    size = len(vocabulary.words) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for part in slices(batches, text):
            codes, first = vocabulary.read(*text_bytes(part[text]))
            at = np.flatnonzero(codes)
            of = np.searchsorted(first, at, side="right")
            total += np.bincount(np.unique(of * size + codes[at]) % size, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["word", "texts"])

    counted = docs.select(text).mapInArrow(run, "word long, texts long").groupBy("word").agg(F.sum("texts")).collect()
    found = [0] * size  # one row for each word of the templates
    for word, texts in counted:
        found[word] = texts
    return found


def scan(docs: DataFrame, anchors: int = 3, agreement: float = 0.75, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the licence notices found in it.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word`` for the
    places of :data:`PHRASES` (null if there are none); ``base_labels`` and
    ``labels`` (comma-joined, empty if none; the latter has the notices' too);
    and ``score``, the largest share of a notice's words found in place, or 1
    if a phrase stands whole.  ``anchors`` is the number of rarest words by
    which a notice is looked up.  A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    vocabulary = _Vocabulary([*PHRASES, *(notice for _, notice, _ in NOTICES)])
    texts_with = word_frequencies(docs, vocabulary, text)
    index = []  # word, template, position: postings of each template's rarest words
    for number, (_, notice, _) in enumerate(NOTICES):
        codes = vocabulary.codes(notice)
        rare = sorted(set(codes.tolist()), key=lambda c: (texts_with[c], c))[:anchors]
        index += [(c, number, at) for at, c in enumerate(codes.tolist()) if c in rare]

    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        codes, first = vocabulary.read(data, offsets)
        n = len(first) - 1
        places, low, high = np.zeros(n, np.int64), np.full(n, len(codes)), np.full(n, -1)
        score = np.zeros(n)
        labels: list[set[str]] = [set() for _ in range(n)]
        for phrase, label in PHRASES.items():
            wanted = vocabulary.codes(phrase)
            at = _places(codes, first, wanted, np.flatnonzero(codes == wanted[0]))
            of = np.searchsorted(first, at, side="right") - 1
            at = at - first[of]
            np.add.at(places, of, 1)
            np.maximum.at(high, of, at)
            np.minimum.at(low, of, at)
            score[of] = 1.0
            for i in np.unique(of):
                labels[i].add(label)
        base = [",".join(sorted(x)) for x in labels]
        where = {c: np.flatnonzero(codes == c) for c in {c for c, _, _ in index}}
        for number, (label, notice, key) in enumerate(NOTICES):
            wanted, needed = vocabulary.codes(notice), vocabulary.codes(key)
            starts = np.unique(np.concatenate([where[c] - at for c, t, at in index if t == number]))
            share = _share(codes, first, wanted, starts)
            behind = len(notice[:notice.index(key)].split())
            whole = (share >= agreement) & (_share(codes, first, needed, starts + behind) == 1.0)
            of = np.searchsorted(first, starts[whole], side="right") - 1
            np.maximum.at(score, of, share[whole])
            for i in np.unique(of):
                labels[i].add(label)
        none = high < 0
        return [np.diff(first), places, pa.array(low, mask=none), pa.array(high, mask=none), pa.array(base),
                pa.array([",".join(sorted(x)) for x in labels]), score]

    return add_columns(docs, compute, "n_words long, n_base long, first_word long, last_word long, "
                                      "base_labels string, labels string, score double", text, drop=(text,))
