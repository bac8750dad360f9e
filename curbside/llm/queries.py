"""One entry point per operator: each takes (spark, tables_dir) and works on whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (
    bpe,
    conversations,
    disclosure,
    jaccard_join,
    license_scan,
    mixing,
    secret_scan,
    sharding,
    spans,
    vector_search,
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shingle count and the group of near copies it belongs to."""
    return jaccard_join.similar_groups(documents(spark, tables_dir))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans."""
    docs = documents(spark, tables_dir)
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_samples(docs)))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *(spans.count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(spans.listed(known, secret_scan.KINDS, True), 256).alias("base_sha256"),
        spans.listed(F.col("secrets"), secret_scan.KINDS, True).alias("spans"),
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document and the terms that disclose it: counts and all spans."""
    found = disclosure.find_personal_data(documents(spark, tables_dir))
    entities = disclosure.KINDS[:4]
    known = F.filter("personal", lambda s: s["kind"].isin(*entities))
    return found.select(
        "doc_id", *(spans.count_kind(F.col("personal"), kind).alias(f"n_{kind}") for kind in entities),
        F.sha2(spans.listed(known, disclosure.KINDS, False), 256).alias("base_sha256"),
        spans.listed(F.col("personal"), disclosure.KINDS, False).alias("spans"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 1, 2, 3 over the sources takes."""
    taken = (F.col("size") * F.col("repeats")).alias("taken")
    return mixing.plan(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", taken)


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, its size and checksum, and its shard if there were one more."""
    placed = sharding.write_shards(documents(spark, tables_dir), [1.0] * shards)
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return placed.select(
        "doc_id", (F.length(body) + sharding.OVERHEAD).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.best_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches among all vectors for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document and digests of its ids and of the text decoded from them."""
    path = tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return bpe.round_trip(documents(spark, tables_dir), bpe.load(spark, path))


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations as training text, without snapshots of longer ones."""
    return conversations.rendered(spark.read.parquet(f"{tables_dir}/conversations.parquet"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan(documents(spark, tables_dir))
