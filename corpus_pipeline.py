"""Make a training corpus from a table of documents, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept and ``sf_dir`` the folder of the other tables, and returns a
DataFrame.  All but the last return the columns of ``docs``.  :func:`run` writes
each stage's result as Parquet under ``spark.checkpoint.dir`` and reads it again
for the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import decontaminate, jobs, passages, quality, simhash
from devpulse.session import work_dir

# Documents of less quality go.  Below the classifier's even odds, so that short clean texts stay.
LEAST_QUALITY = 0.35


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(quality.labelled_sample(docs, labels, ~jobs.held_out(3, 1), rows=2000))
    columns = docs.columns
    kept = docs.withColumnRenamed("score", "_score") if "score" in columns else docs
    kept = quality.with_quality(kept, model).filter(F.col("score") >= LEAST_QUALITY).drop("score")
    return kept.toDF(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle_words=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long passages that an earlier document has too."""
    cut = passages.cut_passages(docs, passages.repeated_passages(docs).checkpoint())
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item of the benchmark."""
    return decontaminate.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training, one row for each piece of a document."""
    return jobs.packed(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
