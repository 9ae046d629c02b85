"""Each text job over a folder of Parquet tables: (spark, folder) gives a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wallet_flows.llm import byte_pairs, chat, collocations, jaccard, mixing, neighbours, packing, passages, quality, ranked_search, secrets, token_records
from wallet_flows.llm import private_data as pii
from wallet_flows.storage import ensure_checkpoint_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, ratios and the verdict of the quality rules for every document."""
    return quality.judge_documents(_documents(spark, folder))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = _documents(spark, folder)
    model = secrets.train(secrets.labelled_tokens(docs))
    found = secrets.find_secrets(docs, model)
    base = F.filter("spans", lambda s: s["kind"] < len(secrets.PATTERNS))
    return found.select(
        "doc_id",
        *[
            secrets.count_kind(F.col("spans"), k).alias(f"n_{kind}")
            for k, (kind, *_) in enumerate(secrets.PATTERNS)
        ],
        F.sha2(secrets.describe(base), 256).alias("base_sha256"),
        secrets.describe(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents: block and slot of each, under tempered source weights.

    Documents of sources that run out early come again, so that the weights hold to the end.
    """
    docs = _documents(spark, folder).select("doc_id", "source", "text")
    weights = mixing.tempered_weights(docs)
    return mixing.schedule(docs, weights, repeat=True).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack(_documents(spark, folder), _tokenizer("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to record files and reports what is read back from them."""
    path = _new_folder(spark, "token_records")
    token_records.write_records(_documents(spark, folder), path, _tokenizer("word_bpe_49k.json"))
    records = token_records.read_records(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_records.with_corpus_start(records, spark.read.parquet(f"{path}/index")).select(
        "doc_id", "start", "n_tokens", "ids_crc32", "shard", "offset", "size"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more between their sets of three-word shingles."""
    return jaccard.similar_groups(_documents(spark, folder), words=3, min_percent=90)


def formatted_chats(rows: DataFrame) -> DataFrame:
    """Writes all conversations in the training format and digests what is read back."""
    spark = rows.sparkSession
    path = _new_folder(spark, "chats")
    chat.format_conversations(rows).write.parquet(path)
    read = chat.read_conversations(spark.read.parquet(path))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = neighbours.nearest(vectors, F.col("id") % 50 == 0, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document has too, with their place and that document."""
    return passages.repeated_passages(_documents(spark, folder))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern spans, and all spans."""
    docs = _documents(spark, folder)
    found = pii.find_private_data(docs, pii.train_on_sample(docs))
    names = F.array(*[F.lit(kind) for kind in pii.KINDS])

    def describe(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[secrets.count_kind(F.col("base"), k).alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS)],
        F.sha2(describe(F.col("base")), 256).alias("base_sha256"),
        describe(F.sort_array(F.concat("base", "added"))).alias("spans"),
    )


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-pair tokens: how many, a digest of their ids, and one of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = _documents(spark, folder).select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most with each benchmark item."""
    return ranked_search.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together more often than apart."""
    return collocations.collocations(_documents(spark, folder))
