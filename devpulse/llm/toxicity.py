"""Toxicity of whole texts by a small convolutional classifier.

Words are hashed into a table of embeddings; filters of several widths slide
over the text, the strongest response of each filter counts (max pooling), and
a logistic layer turns the responses into a score.  All labelled texts train
the network, where they lie: in each pass every partition goes on from the same
network, and the mean of what they changed starts the next pass.  The decision
threshold is then calibrated for each language, which is told from the text's
own function words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import LETTERS, LOWER, add_columns, word_hashes, words
from devpulse.session import checkpoint_root

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMS = 16
BUCKETS = 1 << 21
MIN_TO_CALIBRATE = 20  # texts of either label
MIN_TEXTS = 5  # that hold a word, for it to be learned
EPOCHS = 6
TEXTS_PER_TASK = 4000

# Frequent function words that tell the language of a text.
FUNCTION_WORDS = {
    "de": "der die das und ist nicht ein eine mit von zu für auf den dem sich",
    "en": "the and of to is that for with was are this by be it as on",
    "es": "el la los las que y en un una por con para se es del no",
    "fr": "le la les et est un une des que qui dans pour sur pas avec au",
}
LANGUAGES = ("", *sorted(FUNCTION_WORDS))
GAP = max(WIDTHS)  # so that an empty text has room for the widest filter too


def buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of each word, and the number of words before each text."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets, LETTERS)
    hashes = word_hashes(data, starts, ends)
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int32), first


def _language_table() -> np.ndarray:
    """For each bucket, a bit for each language that has a function word there."""
    table = np.zeros(BUCKETS, np.uint8)
    for i, language in enumerate(LANGUAGES[1:]):
        text = np.frombuffer(FUNCTION_WORDS[language].encode(), np.uint8)
        table[buckets(text, np.array([0, len(text)]))[0]] |= 1 << i
    return table


def languages(bucket: np.ndarray, first: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Number in :data:`LANGUAGES` of each text; 0 if it has no function word."""
    bits = table[bucket]
    votes = np.column_stack([np.diff(np.append(0, np.cumsum(bits >> i & 1))[first]) for i in range(len(LANGUAGES) - 1)])
    return np.where(votes.max(1) > 0, votes.argmax(1) + 1, 0)


@dataclass
class Model:
    """``row`` maps a bucket to a row of ``embedding`` (0: a word too rare to learn)."""

    row: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]  # for each width: width x DIMS x FILTERS
    bias: np.ndarray
    out: np.ndarray
    offset: float
    threshold: np.ndarray  # for each language

    def responses(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Response of every filter at every place of :func:`spread` texts.

        None counts in the gaps between texts, where filters reach the next
        text's words; an empty text has one place without a word.
        """
        found = []
        for filters in self.filters:
            total = 0
            for j, weights in enumerate(filters):
                known = self.embedding @ weights
                total = total + known[rows[j:len(rows) - GAP + j]]
            found.append(total)
        response, size = np.hstack(found), np.diff(first)
        place = np.arange(len(response)) - np.repeat(first[:-1], size)
        response[place >= np.repeat(np.maximum(size - GAP, 1), size)] = -np.inf
        return response

    def pooled(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each text, at least 0."""
        used, rows = np.unique(rows, return_inverse=True)
        response = replace(self, embedding=self.embedding[used]).responses(rows, first)
        return np.maximum(np.maximum.reduceat(response, first[:-1], axis=0) + self.bias, 0)


def spread(rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with room after each text, so that no filter reaches into the next."""
    count = np.diff(first)
    apart = first + GAP * np.arange(len(first))
    out = np.zeros(apart[-1] + GAP, rows.dtype)
    out[np.arange(len(rows)) + GAP * np.repeat(np.arange(len(count)), count)] = rows
    return out, apart


def _telling(hits: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How far each word's share of toxic texts differs from that of others, beyond what chance makes.

    ``hits`` has a row for either label: how many of its ``texts`` hold each word.
    """
    n = np.maximum(texts, 1)
    share = (hits[0] + hits[1] + 1) / (texts.sum() + 2)
    z = (hits[1] / n[1] - hits[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
    return np.sign(z) * np.clip(np.abs(z) - 4, 0, 4) / 2


def _untrained(seen: np.ndarray, hits: np.ndarray, texts: np.ndarray, seed: int = 7) -> Model:
    """A network for the buckets ``seen``; ``hits`` and ``texts`` as in :func:`_telling`.

    The first dimension of the embeddings starts from how telling a word is,
    the others start near zero.
    """
    rng = np.random.default_rng(seed)
    row = np.zeros(BUCKETS, np.int32)
    row[seen] = np.arange(1, len(seen) + 1)
    n = FILTERS * len(WIDTHS)
    model = Model(row, rng.normal(0, 0.01, (len(seen) + 1, DIMS)), [rng.normal(0, 0.1, (w, DIMS, FILTERS)) for w in WIDTHS],
                  np.zeros(n), rng.uniform(0.1, 0.3, n), 0.0, np.zeros(len(LANGUAGES)))
    if not texts.all():  # nothing to tell apart
        model.out[:] = 0
        model.threshold[:] = 0 if texts[1] else 1
        return model
    model.embedding[1:, 0] = _telling(hits, texts)
    for filters in model.filters:
        filters[:, 0] = np.abs(filters[:, 0]) + 0.5
    model.embedding[0] = 0
    return model


def _learn(model: Model, texts: list[np.ndarray], label: np.ndarray, seed: int, rate: float = 0.003, batch: int = 64) -> None:
    """One pass over texts given as rows of the embedding, by gradient steps with momentum and scaling (Adam).

    A step moves only the words of its own texts.
    """
    params = [model.embedding, *model.filters, model.bias, model.out, np.array([model.offset])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    order = np.random.default_rng(seed).permutation(len(texts))
    for step, some in enumerate(np.array_split(order, max(1, len(texts) // batch)), 1):
        used, rows = np.unique(np.concatenate([[0], *(texts[i] for i in some)]), return_inverse=True)
        own = np.split(rows[1:], np.cumsum([len(texts[i]) for i in some])[:-1])
        slopes = _slopes(replace(model, embedding=model.embedding[used]), params[-1][0], own, label[some])
        for p, (m, v), slope, at in zip(params, moments, slopes, [used] + [slice(None)] * len(params)):
            m[at] += 0.1 * (slope - m[at])
            v[at] += 0.01 * (slope ** 2 - v[at])
            p[at] -= rate * (m[at] / (1 - 0.9 ** step)) / (np.sqrt(v[at] / (1 - 0.99 ** step)) + 1e-8)
        model.embedding[0] = 0
    model.offset = float(params[-1][0])


def _calibrate(model: Model, value: np.ndarray, label: np.ndarray, language: np.ndarray, weight: np.ndarray, texts: np.ndarray) -> None:
    """Set the thresholds by texts that were not learned from; each value stands for so many ``texts``."""
    if not len(value):
        return
    order = np.argsort(value, kind="stable")
    middle = value[order][np.searchsorted(np.cumsum(texts[order]), texts.sum() / 2)]
    overall = _threshold(value, label, weight, texts, float(middle + value.max()) / 2)
    for i in range(len(LANGUAGES)):
        own = language == i
        model.threshold[i] = _threshold(value[own], label[own], weight[own], texts[own], overall)


def train(texts: list[np.ndarray], label: np.ndarray, language: np.ndarray, share: float) -> Model:
    """Fit the network to texts in memory, given as word buckets.

    Every fifth text is left out of the fit and calibrates the thresholds.
    ``share`` is the share of toxic texts to expect, for which the texts may
    be out of balance.  Words of fewer than :data:`MIN_TEXTS` texts are not learned.
    """
    held = np.arange(len(texts)) % 5 == 0
    count = lambda some: np.bincount(np.concatenate([np.zeros(0, int), *(np.unique(texts[i]) for i in np.flatnonzero(some))]), minlength=BUCKETS)
    seen = np.flatnonzero(count(held | ~held) >= MIN_TEXTS)
    model = _untrained(seen, np.array([count(~held & (label == v))[seen] for v in (0, 1)]), np.bincount(label[~held], minlength=2))
    if not model.out.any():
        return model
    rows = [model.row[t] for t in texts]
    for epoch in range(EPOCHS):
        _learn(model, [rows[i] for i in np.flatnonzero(~held)], label[~held], epoch)
    label, language = label[held], language[held]
    weight = np.where(label == 1, share / max(label.mean(), 1e-9), (1 - share) / max(1 - label.mean(), 1e-9))
    _calibrate(model, _values(model, [rows[i] for i in np.flatnonzero(held)]), label, language, weight, np.ones(len(label), int))
    return model


def _slopes(model: Model, offset: float, texts: list[np.ndarray], label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the log loss; a filter learns from the place of its strongest response."""
    rows, first = spread(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    response = model.responses(rows, first)
    best = np.maximum.reduceat(response, first[:-1], axis=0)
    hit, filt = np.nonzero(response == np.repeat(best, np.diff(first), axis=0))
    text = np.searchsorted(first, hit, side="right") - 1
    _, one = np.unique(text * response.shape[1] + filt, return_index=True)  # the first of equal places
    place = hit[one].reshape(best.shape)
    pooled = np.maximum(best + model.bias, 0)
    error = (1 / (1 + np.exp(-(pooled @ model.out + offset))) - label) / len(texts)
    back = error[:, None] * model.out * (pooled > 0)
    embedding, filters = np.zeros_like(model.embedding), []
    for k, weights in enumerate(model.filters):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        slope = np.zeros_like(weights)
        for j in range(len(weights)):
            words_there = rows[place[:, own] + j]
            slope[j] = np.einsum("tfd,tf->df", model.embedding[words_there], back[:, own])
            np.add.at(embedding, words_there, back[:, own, None] * weights[j].T)
        filters.append(slope)
    return [embedding, *filters, back.sum(0), pooled.T @ error, np.array([error.sum()])]


def _values(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    return np.array([(model.pooled(*spread(t, np.array([0, len(t)]))) @ model.out + model.offset)[0] for t in texts])


def _threshold(value: np.ndarray, label: np.ndarray, weight: np.ndarray, texts: np.ndarray, otherwise: float) -> float:
    """The middle of the gap between values that splits the labels with the least weight of errors."""
    if min(texts[label == 0].sum(), texts[label == 1].sum()) < MIN_TO_CALIBRATE:
        return otherwise
    order = np.argsort(value, kind="stable")
    value, label, weight = value[order], label[order], weight[order]
    wrong = np.cumsum(np.where(label == 1, weight, -weight))[:-1]
    wrong[value[1:] == value[:-1]] = np.inf
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    return float((value[best[0]] + value[best[-1] + 1]) / 2)


def _mixable(model: Model) -> np.ndarray:
    """All parameters as rows of one table: the embedding, then the rest."""
    rest = np.concatenate([*(f.ravel() for f in model.filters), model.bias, model.out, [model.offset]])
    return np.vstack((model.embedding, np.append(rest, np.zeros(-len(rest) % DIMS)).reshape(-1, DIMS)))


def _take(model: Model, table: np.ndarray) -> None:
    """Set all parameters from a table of :func:`_mixable`."""
    size = len(model.embedding)
    model.embedding, rest, at = table[:size].copy(), table[size:].ravel(), 0
    for p in (*model.filters, model.bias, model.out):
        p[...] = rest[at:at + p.size].reshape(p.shape)
        at += p.size
    model.offset = float(rest[at])


def fit(docs: DataFrame, labels: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> Model:
    """Train on all texts that have a ``label`` (0 or 1), in ``docs`` itself or by their id in ``labels``.

    A fifth of the texts is left out of the fit and calibrates the thresholds.
    What reaches the driver is the network and counts, never a text.  Texts are
    shuffled as the numbers of their words.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    known = spark.sparkContext.broadcast(_language_table())

    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        found, first = buckets(data, offsets)
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found)), languages(found, first, known.value).astype(np.int32)]

    given = [F.col("label").cast("int").alias("label")]
    ids, found = docs.select(doc_id), docs.select(doc_id, text, *([] if labels else given))
    if labels:
        labels = labels.select(doc_id, *given)
        ids = ids.join(labels, doc_id)
    tasks = ids.count() // TEXTS_PER_TASK + 1
    found = add_columns(found, compute, "words array<int>, language int", text, drop=(text,))
    if labels:  # always merged, so that neither side has to fit in the driver's memory
        found = found.join(labels.hint("merge"), doc_id)
    texts = (found.withColumn("hash", F.xxhash64("words")).withColumn("held", F.pmod("hash", F.lit(5)) == 0)
             .repartition(tasks, doc_id).sortWithinPartitions("hash", "label").drop(doc_id, "hash").checkpoint())
    learned = [F.count_if(~F.col("held") & (F.col("label") == v)).alias(f"n{v}") for v in (0, 1)]
    words_of = texts.select("held", "label", F.explode(F.array_distinct("words")).alias("word"))
    counts = words_of.groupBy("word").agg(F.count(F.lit(1)).alias("texts"), *learned).filter(F.col("texts") >= MIN_TEXTS).toArrow().sort_by("word")
    model = _untrained(counts["word"].to_numpy(), np.array([counts["n0"].to_numpy(), counts["n1"].to_numpy()]), np.array(texts.agg(*learned).first()))
    if not model.out.any():
        return model

    def rows_of(lists: pa.Array, row: np.ndarray) -> list[np.ndarray]:
        return [row[t.values.to_numpy()] for t in lists]

    columns = [f"p{i}" for i in range(DIMS)]
    for epoch in range(EPOCHS):
        shared = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            whole, own, label = shared.value, [], []
            for batch in batches:
                own += rows_of(batch["words"], whole.row)
                label.append(batch["label"].to_numpy())
            if own:
                used = np.unique(np.concatenate([[0], *own]))  # a task needs only the words of its own texts
                single = lambda p: p.astype(np.float32)
                before = single(whole.embedding[used])
                part = Model(whole.row, before.copy(), [single(f) for f in whole.filters], single(whole.bias), single(whole.out),
                             whole.offset, whole.threshold)
                _learn(part, [np.searchsorted(used, t) for t in own], np.concatenate(label), epoch)
                moved = (part.embedding != before).any(1)
                table = _mixable(replace(part, embedding=part.embedding[moved]))
                row = np.append(used[moved], len(whole.embedding) + np.arange(len(table) - moved.sum()))
                yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), *(pa.array(c) for c in table.T)], names=["row", *columns])

        passed = texts.filter("not held").select("words", "label").mapInArrow(learn, "row int, " + ", ".join(f"{c} double" for c in columns))
        mean = passed.groupBy("row").agg(*[F.avg(c).alias(c) for c in columns]).toArrow()
        table = _mixable(model)
        table[mean["row"].to_numpy()] = np.column_stack([mean[c].to_numpy() for c in columns])
        _take(model, table)
        shared.unpersist()
    shared = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = _values(shared.value, rows_of(batch["words"], shared.value.row))
            yield pa.RecordBatch.from_arrays([batch["language"], batch["label"], pa.array(value, pa.float64())], names=["language", "label", "value"])

    judged = texts.filter("held").select("words", "language", "label").mapInArrow(judge, "language int, label int, value double")
    found = judged.groupBy("language", "label", F.round("value", 3).alias("value")).agg(F.count(F.lit(1)).alias("texts")).toArrow()
    value, label, language, n = (found[c].to_numpy() for c in ("value", "label", "language", "texts"))
    _calibrate(model, value, label, language, n.astype(float), n)
    return model


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; from 0.5 on, a text is past its language's threshold.

    A null text counts as empty; an empty text scores as one without any known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, _language_table()))

    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        model, table = shared.value
        found, first = buckets(data, offsets)
        value = model.pooled(*spread(model.row[found], first)) @ model.out + model.offset
        value -= model.threshold[languages(found, first, table)]
        return [1 / (1 + np.exp(-np.clip(value, -30, 30)))]

    return add_columns(docs, compute, "score double", text, drop)
