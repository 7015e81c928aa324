"""Document quality from a conditional random field over lines.

Each line is good or bad.  A linear-chain model weighs what the line looks
like, what its neighbours look like, and how often good and bad lines follow
one another.  Forward and backward sums give each line's probability of being
good; a document's quality is their mean, weighted by the lines' length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import add_columns, word_hashes, words

FEATURES = 9

# Kinds of bytes whose shares describe a line: capitals, digits, signs that prose uses, other signs.
_KIND = np.zeros(256, np.uint8)
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[33, 35, 36, 37, 38, 42, 43, 47, 60, 61, 62, 64, 91, 92, 93, 94, 95, 96, 123, 124, 125, 126]] = 4
_KIND[[34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 3


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines, and the number of lines before each text.

    An empty text is one empty line.
    """
    breaks = np.flatnonzero(data == 10) + 1
    edges = np.sort(np.concatenate((offsets[:-1], breaks)), kind="stable")
    # a break that ends a text leaves an empty last line to it
    first = np.append(np.searchsorted(breaks, offsets[:-1], side="right") + np.arange(len(offsets) - 1), len(edges))
    bounds = np.append(edges, len(data))
    size = np.diff(bounds)
    shares = []
    kinds = _KIND[data]
    for kind in (1, 2, 3, 4):
        at = np.searchsorted(np.flatnonzero(kinds == kind), bounds)
        shares.append(np.diff(at) / np.maximum(size, 1))
    starts, ends, word = words(data, bounds)
    hashes, count = word_hashes(data, starts, ends), np.diff(word)
    repeated = np.zeros(len(hashes) + 1, np.int64)
    repeated[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0
    again = (repeated[word[1:]] - repeated[np.minimum(word[:-1] + 1, word[1:])]) / np.maximum(count, 1)
    length = np.append(0, np.cumsum(ends - starts))
    mean = (length[word[1:]] - length[word[:-1]]) / np.maximum(count, 1)
    return np.column_stack((np.ones(len(size)), *(np.sqrt(s) for s in shares), np.sqrt(again), mean / 10,
                            np.log1p(count) / 5, size == 0)).astype(np.float32), size, first


def with_neighbours(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after; zeros at a text's edge."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack((x, before, after))


def marginals(score: np.ndarray, first: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once.

    ``score`` is the weight of "good" of each line, ``step[a, b]`` that of
    state b after a.  Returns each line's probability of good, the logarithm of
    each text's partition sum and the expected number of each step.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    starts, live = first[:-1][order], -np.sort(-counts)
    node = np.column_stack((np.zeros(len(score)), score))
    ahead, back = node.copy(), np.zeros_like(node)
    longest = int(counts.max(initial=0))
    active = np.searchsorted(-live, -np.arange(longest), side="left")  # texts with more than t lines
    for t in range(1, longest):
        at = starts[:active[t]] + t
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + step[0], ahead[at - 1, 1:] + step[1])
    for t in range(longest - 1, 0, -1):
        at = starts[:active[t]] + t
        after = node[at] + back[at]
        back[at - 1] = np.logaddexp(after[:, :1] + step[:, 0], after[:, 1:] + step[:, 1])
    both = ahead + back
    total = np.logaddexp(both[:, 0], both[:, 1])
    follows = np.ones(len(score), bool)
    follows[first[:-1]] = False
    at = np.flatnonzero(follows)
    pair = ahead[at - 1][:, :, None] + step + (node[at] + back[at])[:, None, :] - total[at][:, None, None]
    return np.exp(both[:, 1] - total), total[first[:-1]], np.exp(pair).sum(0)


def train(samples: list[tuple[np.ndarray, int]], rounds: int = 150, rate: float = 0.1, keep: float = 1e-3
          ) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and steps that make the given line labels likeliest.

    ``samples`` are a text's line features and its label, which all its lines
    take.  Fits by gradient steps with momentum and scaling (Adam); texts
    count alike, whatever their length, and so do both labels.
    """
    x = [f for f, _ in samples]
    first = np.concatenate(([0], np.cumsum([len(f) for f in x])))
    label = np.array([y for _, y in samples])
    x, y = with_neighbours(np.vstack(x), first).astype(np.float64), np.repeat(label, np.diff(first))
    weight = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9)) / np.diff(first)
    per_line = np.repeat(weight, np.diff(first)) / len(samples)
    theta, step = np.zeros(x.shape[1]), np.zeros((2, 2))
    seen = np.zeros((2, 2))
    seen[0, 0], seen[1, 1] = ((np.diff(first) - 1)[label == v].sum() for v in (0, 1))
    m, v = np.zeros(len(theta) + 4), np.zeros(len(theta) + 4)
    for i in range(1, rounds + 1):
        good, _, steps = marginals(x @ theta, first, step)
        slope = np.concatenate((x.T @ (per_line * (good - y)) + keep * theta,
                                ((steps - seen) / max(seen.sum(), 1)).ravel() + 10 * keep * step.ravel()))
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        move = rate * (m / (1 - 0.9 ** i)) / (np.sqrt(v / (1 - 0.99 ** i)) + 1e-8)
        theta, step = theta - move[:-4], step - move[-4:].reshape(2, 2)
    return theta, step


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, rows: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Texts with their ``label``: up to ``rows`` labelled documents of either label.

    ``labels`` has the id and ``label``; ``usable`` says by the id which may be
    learned from.  Documents are taken in the order of a hash of their id.
    """
    known = labels.filter(F.col("label").isin(0, 1) & F.col(doc_id).isNotNull() & usable).select(doc_id, "label")
    pick = [known.filter(F.col("label") == v).orderBy(F.xxhash64(doc_id), doc_id).limit(rows) for v in (0, 1)]
    picked = pick[0].unionByName(pick[1]).select(F.col(doc_id).alias("_id"), F.col("label").cast("int").alias("label"))
    return docs.select(doc_id, text).join(F.broadcast(picked), F.col(doc_id) == F.col("_id")).select(text, "label")


def fit(sample: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Train on the texts and labels of a bounded sample; their line features come to the driver."""
    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        x, _, first = line_features(data, offsets)
        return [pa.ListArray.from_arrays(pa.array(first * FEATURES, pa.int32()), pa.array(x.ravel()))]

    found = add_columns(sample, compute, "lines array<float>", text, drop=(text,)).toArrow()
    if not len(found):
        return np.zeros(3 * FEATURES), np.zeros((2, 2))
    lines = found["lines"].combine_chunks()
    flat, ends = lines.flatten().to_numpy().reshape(-1, FEATURES), np.cumsum(pc.list_value_length(lines).to_numpy()) // FEATURES
    order = np.argsort(-np.diff(ends, prepend=0), kind="stable")
    split = np.split(flat, ends[:-1])
    labels = found["label"].to_pylist()
    return train([(split[i], labels[i]) for i in order])


def with_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text",
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``score``, the quality of its whole text from 0 to 1.

    A text without any word has quality 0, as has a null.
    """
    theta, step = model

    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        x, size, first = line_features(data, offsets)
        good, _, _ = marginals(with_neighbours(x, first) @ theta, first, step)
        weight = np.where(x[:, 7] > 0, size, 0).astype(np.float64)
        sums = np.add.reduceat(np.column_stack((good * weight, weight)), first[:-1])
        return [np.clip(sums[:, 0] / np.maximum(sums[:, 1], 1), 0, 1)]

    return add_columns(docs, compute, "score double", text, drop)
