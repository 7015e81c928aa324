"""Every other text job on ordinary, odd and empty tables, against brute force or an exact round trip."""

import itertools
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from devpulse.llm import jobs, licenses, sharding, toxicity, url_filter
from tests.llm.conftest import SCHEMAS, documents, prose



def page_verdicts(spark, folder):
    outcomes = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("page_id"), F.col("toxic").alias("bad"))
    return jobs.page_verdicts(spark.read.parquet(f"{folder}/pages.parquet"), outcomes)


JOBS = [jobs.near_duplicate_documents, page_verdicts, jobs.nearest_vectors, jobs.licence_notices, jobs.document_shards,
        jobs.packed_documents, jobs.document_toxicity, jobs.benchmark_leaks, jobs.document_quality, jobs.repeated_passages,
        corpus_pipeline.run]


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_empty_results(spark, folders, job):
    assert job(spark, folders["empty"]).count() == 0


def test_url_rules_and_parts(spark, folders):
    got = {r.page_id: (r.host, r.path, r.rule) for r in page_verdicts(spark, folders["odd"]).collect()}
    assert got == {0: ("www.example.com", "/en/a", "www.example.com/en/"), 1: ("a.example.com", "/en/", "example.com/en/"),
                   2: ("", "", None), 3: ("", "", None), 4: ("shop.net", "/es/1", "net/es/"), 5: ("other.org", "", None),
                   None: ("notexample.com", "/en/", "com/")}
    assert page_verdicts(spark, folders["odd"]).count() == 8


def test_reputation_blocks_bad_hosts(spark):
    rates = {"bad.shop.org": (60, 0.95), "new.shop.org": (1, 1.0), "good.org": (60, 0.02), "fine.com": (200, 0.05), "unseen.com": (0, 0)}
    pages, outcomes = [], []
    for host, (n, rate) in rates.items():
        for i in range(max(n, 1)):
            pages.append((len(pages), f"http://{host}/{i}"))
            outcomes.append((len(outcomes), int(i < n * rate) if n else None))
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string"),
                                 spark.createDataFrame(outcomes, "page_id long, bad int"), [("fine.com/7", "block")])
    verdicts = {(r.host, r.rule): r for r in got.collect()}
    assert verdicts["bad.shop.org", None].verdict == "block" and verdicts["good.org", None].verdict == "allow"
    assert verdicts["fine.com", "fine.com/7"].verdict == "block" and verdicts["unseen.com", None].verdict == "allow"
    bound = {host: r.bad_share_bound for (host, _), r in verdicts.items()}  # one bad page proves less than many
    assert bound["bad.shop.org"] > bound["new.shop.org"] > bound["unseen.com"]


def test_nearest_vectors_match_brute_force(spark, folders):
    table = spark.read.parquet(f"{folders['odd']}/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table
               if r.vec_id is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    expected = []
    for q in (q for q in vectors if q % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in jobs.nearest_vectors(spark, folders["odd"]).collect()) == sorted(expected)


def test_licence_phrases_match_brute_force(spark, folders):
    expected = []
    for name, text, *_ in documents():
        lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        expected.append((name, len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))))
    got = jobs.licence_notices(spark, folders["odd"]).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted(expected, key=repr)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_licence_notices_are_found_with_a_changed_word(spark):
    texts = ["x y Licensed under the Apache License, Version 2.0 (the", "licensed beneath the apache license version 2 0",
             "licensed under the apache version 2 0", "the apache roof has a license"]
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["apache-2.0", "apache-2.0", "", ""] and got[0].score == 1 > got[1].score > 0


def test_curve_visits_neighbours(spark):
    for dims in (2, 3):
        cells = [F.col(f"c{d}") for d in range(dims)]
        points = spark.createDataFrame(list(itertools.product(range(8), repeat=dims)), ", ".join(f"c{d} int" for d in range(dims)))
        walk = points.withColumn("at", sharding.hilbert_index(cells, 3)).orderBy("at").collect()
        assert [r["at"] for r in walk] == list(range(8 ** dims))
        assert all(sum(abs(a[d] - b[d]) for d in range(dims)) == 1 for a, b in zip(walk, walk[1:]))


def test_shards_are_even_and_gapless(spark, folders):
    got = jobs.document_shards(spark, folders["odd"]).collect()
    expected = [(r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in documents()]
    assert sorted((tuple(r)[:3] for r in got), key=repr) == sorted(expected, key=repr)
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(40)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_packing_is_an_exact_round_trip(spark, folders):
    tokens = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = [(r[0], np.array(tokens.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4")) for r in documents()]
    got = jobs.packed_documents(spark, folders["odd"]).collect()
    assert sum(r.length for r in got) == sum(len(x) for _, x in ids)
    for name, x in ids:
        if name not in (7, None):  # ids of several rows
            pieces = sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got if r.doc_id == name)
            at = 0
            for start, length, crc, total in pieces:
                assert (start, total, crc) == (at, len(x), zlib.crc32(x[at:at + length].tobytes()))
                at += length
            assert at == len(x)
    for _, pieces in itertools.groupby(sorted(got, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        size = 0
        for r in pieces:
            assert r.offset == size
            size += r.length
        assert size & (size - 1) == 0 and size <= 2048


@pytest.mark.parametrize("job, label, least", [(jobs.document_quality, "quality", 0.97), (jobs.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", label)
    seen = job(spark, f"{data_dir}/sf0.1").filter("held_out").join(labels, "doc_id")
    assert seen.agg(F.avg(F.expr(f"int(predicted = {label})"))).first()[0] > least


@pytest.mark.parametrize("job", [jobs.document_quality, jobs.document_toxicity])
def test_every_odd_text_has_a_score(spark, folders, job):
    got = job(spark, folders["odd"]).collect()
    assert len(got) == len(documents()) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)


def test_stages_keep_columns_of_odd_documents(spark, folders, docs):
    """Extra columns, some named like those the operators compute, come through unchanged."""
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folders["odd"])
        assert kept.dtypes == docs.dtypes
        assert not kept.filter("doc_id < 7 and not (score <=> 0.5 and key <=> int(doc_id) and id <=> 'x')").count()
    assert corpus_pipeline.run(spark, folders["odd"]).columns[:3] == ["doc_id", "start", "length"]
    assert SCHEMAS["documents"].count(",") + 1 == len(docs.columns)


def test_all_labelled_texts_train_the_model(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_PER_TASK", 2000)
    # made-up words: one for each label, and one for every six texts
    texts = [(i, f"{'grolb' if i % 2 else 'lamiv'} rare{i // 6} {prose(i, 5)}", i % 2) for i in range(6000)]
    labelled = spark.createDataFrame(texts, "doc_id long, text string, label int")
    model = toxicity.fit(labelled)
    words = np.frombuffer(" ".join(f"rare{i}" for i in range(1000)).encode(), np.uint8)
    assert (model.row[toxicity.buckets(words, np.array([0, len(words)]))[0]] > 0).all()
    assert not toxicity.with_toxicity(labelled, model).filter("int(score >= 0.5) != label").count()


def test_training_shuffles_words_instead_of_texts(spark, monkeypatch):
    # made-up words, one for each label; every third text has no label
    rows = [(i, f"{'grolb' if i % 2 else 'lamiv'} {prose(i, 5)}", i % 2) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i % 3], "doc_id long, label int")
    plans, checkpoint = [], type(docs).checkpoint

    def noted(frame, *args):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return checkpoint(frame, *args)

    monkeypatch.setattr(type(docs), "checkpoint", noted)
    model, same = toxicity.fit(docs, labels), toxicity.fit(docs.join(labels, "doc_id"))
    assert (model.row == same.row).all() and np.allclose(model.embedding, same.embedding)
    assert "Exchange" not in plans[0].split("MapInArrow", 1)[1].split("Scan", 1)[0]


def test_every_frequent_word_is_learned():
    words = np.arange(40000, dtype=np.int32)
    model = toxicity.train([words] * 5, np.zeros(5, int), np.zeros(5, int), share=0.1)
    assert sorted(model.row[words]) == list(range(1, 40001)) and len(model.embedding) == 40001


def test_a_score_does_not_depend_on_neighbouring_texts():
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, 3000, n, dtype=np.int32) for n in (0, 1, 2, 3, 40, 200, 0, 5)]
    row = np.zeros(toxicity.BUCKETS, np.int32)
    row[:3000] = np.arange(3000)
    n = toxicity.FILTERS * len(toxicity.WIDTHS)
    model = toxicity.Model(row, rng.normal(size=(3000, toxicity.DIMS)), [rng.normal(size=(w, toxicity.DIMS, toxicity.FILTERS)) for w in toxicity.WIDTHS],
                           rng.normal(size=n), rng.normal(size=n), 0.0, np.zeros(5))
    model.embedding[0] = 0

    def plain(words):
        """The strongest response of each filter, word by word."""
        vectors = [model.embedding[row[w]] for w in words] or [np.zeros(toxicity.DIMS)]
        vectors += [np.zeros(toxicity.DIMS)] * toxicity.GAP
        places = range(len(vectors) - toxicity.GAP)
        best = [max(sum(vectors[p + j] @ filters[j][:, f] for j in range(len(filters))) for p in places)
                for filters in model.filters for f in range(toxicity.FILTERS)]
        return np.maximum(np.array(best) + model.bias, 0)

    for order in (range(8), [5, 0, 7, 3, 2, 6, 4, 1]):
        some = [texts[i] for i in order]
        pooled = model.pooled(*toxicity.spread(row[np.concatenate(some)], np.cumsum([0, *map(len, some)])))
        assert np.allclose(pooled, [plain(t) for t in some])
