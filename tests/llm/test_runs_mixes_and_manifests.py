"""Periodic runs, source mixes and Merkle manifests against plain versions on small made-up tables."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from devpulse.llm import jobs, merkle, mixing, periodic
from devpulse.llm.prefix_sums import with_sums_before


def plain_runs(words):
    """(start, period, length) of every run, by comparing all words one period apart."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period - start), period)
            i += i == start
    return sorted((start, period, length) for (start, length), period in found.items())


def periodic_words(rng):
    words = [rng.choice("abcdefghij"[:rng.choice([1, 2, 3, 10])]) for _ in range(rng.choice([0, 1, 5, 6, 7, 20, 60, 200]))]
    if words and rng.random() < 0.6:
        at = rng.randrange(len(words))
        period = 1 + (len(words) - at) // rng.randint(3, 10)
        words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
    return words


def test_runs_match_plain_search():
    rng = random.Random(3)
    for _ in range(150):
        texts = [periodic_words(rng) for _ in range(rng.randint(1, 6))]
        ids = np.array([ord(w) for t in texts for w in t], np.int64)
        got = [[] for _ in texts]
        for text, start, length, period in zip(*periodic.find_runs(ids, np.cumsum([0, *map(len, texts)]))):
            got[text].append((start, period, length))
        assert got == [plain_runs(t) for t in texts]


def test_long_run_over_many_grid_steps():
    words = [f"w{i % 700}" for i in range(30_000)]
    words[20_000] = "other"
    ids = np.unique(words, return_inverse=True)[1].astype(np.int64)
    found = periodic.find_runs(ids, np.array([0, len(ids)]))
    assert [x.tolist() for x in found] == [[0, 0], [0, 20_001], [20_000, 9_999], [700, 700]]


def test_periodic_text_of_odd_documents(docs):
    got = docs.select("*", F.lit("kept").alias("extra")).transform(periodic.with_runs).collect()
    assert len(got) == docs.count() and all(r.extra == "kept" for r in got)
    for r in got:
        text = (r.text or "").translate(dict.fromkeys(range(9, 14), " "))
        words = [w for w in text.split(" ") if w]
        runs = plain_runs(words) if len(words) < 2000 else [(x.start, x.period, x.length) for x in r.runs]
        assert [(x.start, x.period, x.length) for x in r.runs] == runs
        repeats = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
    assert {r.doc_id: r.n_runs for r in jobs.periodic_text(docs).collect()}[28] == 1


def test_sums_before_follow_the_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("n")).repartition(7)
    got = sorted(with_sums_before(rows, [F.desc("k")], before=F.col("n"), place=F.lit(1)).collect(), key=lambda r: -r.k)
    total = 0
    for i, r in enumerate(got):
        assert (r.before, r.place) == (total, i)
        total += r.n


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        shares = sum(weight[s] for s in names if s not in full)
        more = {s for s in names if s not in full and left * weight[s] / shares > 3 * sizes[s]}
        if not more:
            return {s: 3 * sizes[s] if s in full else left * weight[s] / shares for s in names}
        full |= more


def test_mix_reaches_targets(spark):
    rng = random.Random(5)
    sizes = {"a": 10, "b": 4000, "c": 900, "d": 300, "é": 2500, None: 40, "": 0}
    rows = []
    for source, words in sizes.items():
        while words or source == "":
            n = min(words, rng.choice([0, 1, 5, 60, 900]))
            rows.append((len(rows), source, n))
            words -= n
            if source == "":
                break
    rows += [(None, "c", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long").repartition(5)
    got = mixing.mix(docs, F.col("n"), F.lit(None)).collect()
    targets, taken = plain_targets(sizes), dict.fromkeys(sizes, 0)
    assert len(got) == len(rows)
    for r in got:
        assert abs(r.target - targets[r.source]) < 1e-6 and r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert any(targets[s] == 3 * sizes[s] > 0 for s in sizes)  # the case of a source that is full
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(2), F.col("n"), F.lit(None)).collect()))


def test_good_documents_are_drawn_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "a").otherwise("b").alias("source"))
    got = mixing.mix(docs, F.lit(10), F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0), weights=(1, 1))
    taken = {r.good: r.n for r in got.filter("source = 'a'").groupBy((F.col("doc_id") % 2 == 0).alias("good")).agg(F.sum("taken").alias("n")).collect()}
    assert taken[True] > 1.4 * taken[False]  # two thirds are drawn, at odds of four to one


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def table(spark, ids, lang):
    docs = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    return docs.select("doc_id", lang.alias("lang"), F.lit(None).cast("string").alias("source"), F.lit(2).alias("n_chars"), F.lit("é").alias("text"))


def test_manifest_root_and_proofs(spark):
    rng = random.Random(9)
    ids = [*range(-3, 2500), *(rng.randrange(-2**63, 2**63) for _ in range(300))]  # close together and far apart
    docs = table(spark, ids, F.when(F.col("doc_id") % 50 == 0, F.lit(None)).when(F.col("doc_id") == 7, "x").otherwise("en")).repartition(6)
    leaves = {}
    for r in docs.collect():
        fields = [f"{len(str(r.doc_id))}:{r.doc_id}", "-", "-" if r.lang is None else f"{len(r.lang)}:{r.lang}", "1:2", "2:é"]
        leaves.setdefault(r.lang, []).append((r.doc_id, digest(*fields)))
    subroots = {lang: plain_root([leaf for _, leaf in sorted(own)]) for lang, own in leaves.items()}
    root = plain_root([subroots[lang] for lang in (None, "en", "x")])
    proofs = merkle.manifest(docs)
    got = merkle.verify(docs.withColumn("n_chars", F.when(F.col("doc_id") % 3 == 0, 9).otherwise(2)), proofs).collect()
    assert len(got) == len(ids)
    assert {(r.lang, r.doc_id, r.leaf) for r in got} == {(lang, i, leaf) for lang, own in leaves.items() for i, leaf in own}
    for r in got:
        changed = r.doc_id % 3 == 0
        assert r.root == root and r.subroot == subroots[r.lang] and r.verified == (r.folded_root == root) == (not changed)


def test_manifest_of_repeated_and_missing_rows(spark, docs):
    checked = merkle.verify(docs, merkle.manifest(docs)).collect()
    assert len(checked) == docs.count() and len({r.root for r in checked}) == 1
    rows = [r for r in checked if r.doc_id == 7 and r.lang == "en"]
    assert len(rows) == 3 and all(r.verified for r in rows)  # copies share a leaf
    assert [r.verified for r in checked if r.doc_id is None] == [False, False]  # different rows with one id
    assert sum(not r.verified for r in checked) == 2
    unknown = merkle.verify(table(spark, [-1], F.lit("en")), merkle.manifest(docs)).first()
    assert unknown.leaf is None and unknown.proof_sha256 is None and not unknown.verified


def test_empty_tables(spark, folders):
    docs = spark.read.parquet(f"{folders['empty']}/documents.parquet")
    assert jobs.periodic_text(docs).count() == jobs.manifest_check(docs, docs).count() == jobs.mixed_sources(spark, folders["empty"]).count() == 0


def test_mixed_sources_of_odd_documents(spark, folders, docs):
    got = jobs.mixed_sources(spark, folders["odd"]).collect()
    assert len(got) == docs.count() and all(0 <= r.taken <= 3 * r.size for r in got)
