"""Turns raw documents into clean, tokenized training data in five steps.

Every stage takes the documents its predecessor kept and is written as Parquet
before the next one starts, so a lost executor costs at most one stage.

Defined cases: a document without text is poor and goes with the quality stage; rows
that repeat, or share an id or have none, are near duplicates only by their texts;
texts of any length are worked on whole; an empty table gives an empty result; other
columns of the documents are carried along until the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm.byte_bpe import encoder
from tickflow.llm.decontamination import drop_contaminated
from tickflow.llm.near_duplicates import drop_near_duplicates
from tickflow.llm.quality import keep_good
from tickflow.llm.toxicity import drop_toxic
from tickflow.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules, taken together, find poor."""
    return keep_good(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes what is left."""
    encode = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", encode("text").alias("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
