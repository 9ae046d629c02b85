"""Turns a folder's ``documents`` into packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read
back as the next stage's documents. All but the last keep the columns of ``documents``; the source mix adds
one, the number of the stretch that a document is in.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallet_flows.llm import jaccard, mixing, packing, quality, secrets
from wallet_flows.storage import ensure_checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest id."""
    return jaccard.one_per_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in place of every secret."""
    return secrets.redact(docs, secrets.train(secrets.labelled_tokens(docs)))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings the documents into an order in which every stretch keeps the sources' weights, until a source is used up."""
    return mixing.mix(docs, mixing.tempered_weights(docs), stretch_slots=mixing.STRETCH_SLOTS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs similar documents into sequences, within each stretch of the mix, so that the mix stays."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(docs, ranks, first_by=[F.col(docs.columns[-1])])


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
