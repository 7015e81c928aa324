"""Ready-made jobs over a folder of tables: ``job(spark, folder)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import (
    decontaminate, licenses, merkle, mixing, packing, passages, periodic, quality, sharding, simhash, topk, toxicity, url_filter)

# Hosts and paths that are decided by hand.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_verdicts(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Allow or block every page, by rule or else by the reputation of its host.

    ``outcomes`` has ``page_id`` and ``bad`` (0 or 1) for the pages that were judged before.
    """
    return url_filter.judge_pages(pages, outcomes, URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """40 shards of equally many documents that keep language, source and length together."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        "lang", "source")
    cells = [sharding.by_name("lang", 5), sharding.by_name("source", 5), sharding.by_magnitude("size", 5)]
    return sharding.curve_shards(docs, cells, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source", "curve")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, one row for each piece of a document."""
    return packed(_table(spark, folder, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` packed with the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(docs, ranks).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the greatest inner product for every fiftieth embedding."""
    vectors = topk.integer_vectors(_table(spark, folder, "embeddings"), scale=256)
    return topk.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item of the benchmark, with the passage."""
    return decontaminate.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, exactly or nearly."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: the counted phrases, and all labels."""
    return licenses.scan(_table(spark, folder, "documents").select("doc_id", "text"))


def _label(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _table(spark, folder, "labels").select("doc_id", F.col(name).alias("label"))


def held_out(folds: int, fold: int) -> Column:
    """True for the documents whose labels no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_quality(spark: SparkSession, folder: str, sample_rows: int = 2000) -> DataFrame:
    """Quality of every document, by a model of at most ``sample_rows`` labelled documents of either label."""
    docs, unseen = _table(spark, folder, "documents"), held_out(3, 1)
    model = quality.fit(quality.labelled_sample(docs, _label(spark, folder, "quality"), ~unseen, sample_rows))
    return quality.with_quality(docs.select("doc_id", "text"), model, drop=("text",)).select(
        "doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model of all labelled documents that are not held out."""
    docs, unseen = _table(spark, folder, "documents"), held_out(5, 0)
    labels = _label(spark, folder, "toxic").filter(F.col("label").isin(0, 1) & ~unseen)
    model = toxicity.fit(docs.filter(~unseen), labels)
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model, drop=("text",)).select(
        "doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def periodic_text(docs: DataFrame) -> DataFrame:
    """Runs of periodic words in every document: their number, the longest one, and digests of all.

    ``runs_sha256`` covers a line ``start,length,period`` for each run, and
    ``collapsed_sha256`` the text without the repeats.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    found = periodic.with_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Documents that were labelled good are four times as likely to be repeated as
    those labelled bad; the others are in between.
    """
    quality = (_label(spark, folder, "quality").groupBy("doc_id").agg(F.max("label").alias("quality"))
               .withColumnRenamed("doc_id", "_id"))
    docs = _table(spark, folder, "documents").select("doc_id", "source", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("n_words"))
    docs = docs.join(quality, F.col("doc_id") == F.col("_id"), "left")
    return mixing.mix(docs, F.col("n_words"), F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)).drop("source")


def manifest_check(docs: DataFrame, later: DataFrame) -> DataFrame:
    """Every document of ``later`` checked against the Merkle manifest of ``docs``."""
    return merkle.verify(later, merkle.manifest(docs)).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
