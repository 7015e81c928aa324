"""Near duplicates, repeated passages and benchmark leaks against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from devpulse.llm import decontaminate, jobs, passages, simhash
from tests.llm.conftest import documents, prose

SPACE = re.compile(rb"[\x20\x09-\x0d]+")


def word_list(text):
    lowered = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
    return [w for w in SPACE.split(lowered) if w]


def fingerprint(text):
    words = word_list(text)
    runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, folders):
    rows = documents()
    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = min(group[i], group[j])
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted(((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group)), key=repr)
    got = jobs.near_duplicate_documents(spark, folders["odd"]).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_links_are_complete(spark, max_bits):
    rng = random.Random(max_bits)
    prints = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(300):
        x = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            x ^= 1 << bit
        prints.append(x)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    expected = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    got = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_the_index_of_variants_stays_off_the_driver(spark):
    found = simhash.links(spark.range(100).toDF("fingerprint"))
    assert found.count()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_one_document_of_each_group_stays(docs):
    kept = simhash.one_of_each(docs, shingle_words=3, max_bits=3)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert not {20, 21, 25, 26} & set(ids) and {3, 4, 24} <= set(ids) and ids.count(7) == 1 and ids.count(None) == 2


def test_leaks_match_exact_containment(spark, folders):
    shingles = lambda t: {tuple(word_list(t)[i:i + 5]) for i in range(len(word_list(t)) - 4)}
    long = prose(7, 300).split()
    docs = [(i, " ".join(long[:i * 7] + prose(50, 60).split()[:60 - 4 * i] + long[i * 7:])) for i in range(12)]
    items = [(0, prose(50, 60)), (1, prose(51, 60)), (2, prose(50, 60).upper()), (3, " ".join(long[100:105]))]
    expected = {(d, i) for d, t in docs for i, x in items if len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    got = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected and expected
    assert [(r.doc_id, r.item_id, r.containment) for r in jobs.benchmark_leaks(spark, folders["odd"]).collect()] == [(23, 0, 1.0)]


def test_item_in_two_distant_halves_is_found(spark):
    item = prose(50, 54).split()
    first, second = " ".join(item[:27]), " ".join(item[27:])
    docs = [(0, f"{first} {prose(51, 300)} {second}"), (1, f"{first} {prose(52, 300)}"), (1, f"{prose(53, 300)} {second}")]
    got = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in got] == [(0, 0, 46 / 50)]


def test_leaking_documents_go_and_others_stay(spark, folders, docs):
    items = spark.read.parquet(f"{folders['odd']}/benchmark.parquet")
    kept = decontaminate.without_items(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1 and not kept.filter("doc_id = 23").count()


def test_repeated_passages_cover_all_copies(spark):
    """Passages that several documents share, a half-like document before them, and texts that repeat themselves."""
    shared, loop = prose(60, 90).split(), prose(61, 25)
    half = " ".join(shared[:40] + prose(62, 50).split())
    texts = [half, *(f"{prose(70 + i, 60)} {' '.join(shared)} {prose(80 + i, 60)}" for i in range(6)), f"{loop} " * 9, f"{loop} " * 7]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.repeated_passages(frame).collect()
    seen: set = set()
    for name, text in enumerate(texts):
        words = [(m.start(), m.end()) for m in re.finditer(rb"\S+", text.encode())]
        runs = [tuple(text.encode()[a:b] for a, b in words[i:i + 50]) for i in range(len(words) - 49)]
        for i, run in enumerate(runs):
            if run in seen:
                stretch = words[i][0], words[i + 49][1]
                covered = {x for r in found if r.doc_id == name for x in range(r.begin, r.end)}
                assert set(range(*stretch)) - covered <= {words[j][1] for j in range(i, i + 50)}, (name, i)
        seen |= set(runs)
    for r in found:
        assert r.source_id < r.doc_id and r.words >= 50 and r.similarity >= 0.8
    assert not [r for r in found if r.doc_id == 0]


def test_passages_of_odd_rows_are_cut(docs):
    found = passages.repeated_passages(docs)
    cut = passages.cut_passages(docs, found)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts = {r.doc_id: r.text for r in cut.collect()}
    given = {r.doc_id: r.text for r in docs.collect()}
    assert texts[20].strip() == texts[21].strip() == "" and texts[24] is None and texts[25] == ""
    assert texts[3] == given[3] and len(texts[22].split()) == 80


def test_texts_stay_off_the_driver(spark, tmp_path):
    # copies of one made-up text make a file that is far smaller than they are
    spark.range(2000).selectExpr("id", "repeat('word ', 1000) AS text").coalesce(1).write.parquet(f"{tmp_path}/texts")
    texts = spark.read.parquet(f"{tmp_path}/texts")
    pairs = spark.createDataFrame([(1, 0, [0, 50])], "id long, source_id long, spans array<int>")
    found = passages._verified(pairs, texts, 46, 0.8, 1)
    cut = passages.cut_passages(texts, spark.createDataFrame([(1, 0, 250)], "id long, begin long, end long"), doc_id="id")
    for frame in (found, cut):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_short_near_copies_share_a_signature():
    def keys(texts):
        *_, h, first = passages._prepare(pa.array(texts))
        key, begin, _ = passages.signatures(h, first, 46)[:3]
        text = np.searchsorted(first, begin, side="right") - 1
        return [set(key[text == i].tolist()) for i in range(len(texts))]

    given = [prose(i, 52).split() for i in range(300)]
    changed = [" ".join([*words[:i % 52], "changed", *words[i % 52 + 1:]]) for i, words in enumerate(given)]
    lost = sum(not a & b for a, b in zip(keys([" ".join(words) for words in given]), keys(changed)))
    assert lost <= 15


def test_near_copy_that_runs_on_into_edited_text_is_found():
    for seed in range(20):
        given = prose(seed, 180).split()
        edited = ["changed" if i == 45 or i >= 90 and i % 10 == 5 else word for i, word in enumerate(given)]
        *_, h, first = passages._prepare(pa.array([" ".join(edited), " ".join(given)]))
        a, b = h[:first[1]], h[first[1]:]
        found = passages.shared_passages(a, b, [(0, len(a) - 1)], 46, 0.8)
        covered = {i for p, q, *_ in found for i in range(p, q + 1)}
        assert set(range(86)) <= covered and all(x[-1] >= 0.8 for x in found)


def test_near_copies_behind_edited_variants_are_found(spark):
    """Of each passage ten much edited variants come first, then two near copies."""
    rng = random.Random(5)
    texts = []
    for n in range(40):
        words = prose(1000 + n, 100).split()
        edits = [*([i for i in range(100) if (i + k) % 14 == 0] for k in range(10)), [], [rng.randrange(100), rng.randrange(100)]]
        texts += [" ".join([prose(5000 + 20 * n + k, 30), *(f"{w}{k}" if i in at else w for i, w in enumerate(words)),
                            prose(9000 + 20 * n + k, 30)]) for k, at in enumerate(edits)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in passages.repeated_passages(frame).collect()}
    missed = [n for n in range(40) if 12 * n + 11 not in found]
    assert len(missed) <= 1
