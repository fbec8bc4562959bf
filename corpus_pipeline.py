"""Prepare a document table for training: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes the documents that the one before has left, as a stored table, and returns a DataFrame.  All but the last
return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import byte_pairs, decontamination, quality, secret_scan, simhash
from panelkit.llm.texts import read_table
from panelkit.session import new_scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or have an unusual perplexity for their language."""
    return quality.judge(docs, "_quality").filter("_quality.kept").select(docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    found = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"), "_found")
    hit = decontamination.is_contaminated(F.col("_found.n_words"), F.col("_found.n_hit"))
    return found.filter(~hit).select(docs.columns)


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    masked = secret_scan.mask_secrets(docs, secret_scan.train_ratio(secret_scan.labelled_strings(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text, with digests of the ids and of what they decode to."""
    return byte_pairs.encoded_digests(docs, byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)))


STAGES = [
    ("quality rules", quality_rules),
    ("near-deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_masking),
    ("byte-pair encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored in the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
