"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the one
before it kept, and returns a DataFrame that is written and read again. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm import jaccard, language, packing, quality, repeats
from loomstar.session import bound_batches, new_work_dir, release_shuffles

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones have; ``lang`` becomes the predicted one."""
    bound_batches(spark)
    identified = language.identify(docs, language.train(docs))
    return (identified.filter(F.col("lang_pred") != language.UNDETERMINED)
            .withColumn("lang", F.col("lang_pred")).select(*COLUMNS))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    bound_batches(spark)
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.withColumn("_score", quality.quality_score(docs, model)).filter(
        F.col("_score") >= quality.THRESHOLD).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word n-grams, keep the one with the smallest id."""
    release_shuffles(spark)
    kept = jaccard.near_duplicates(docs).filter(F.col("component_id") == F.col("doc_id")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    release_shuffles(spark)
    return (repeats.remove_repeats(docs).filter(F.length(F.trim("text")) > 0)
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    bound_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeats", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
