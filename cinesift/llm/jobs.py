"""Corpus jobs of ``(spark, data_dir)`` over the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm import (
    byte_bpe,
    collocations,
    filter_audit,
    fingerprint_links,
    license_scan,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    repeated_passages,
    shard_tree,
    top_search,
    training_order,
)
from cinesift.llm.folders import new_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate class: ``doc_id, class_id``."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


#: Score from which a document counts as good.
GOOD_SCORE = 0.3


def held_out(id_col: str = "doc_id"):
    """One id in five, by its checksum, is kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, good`` of every labelled document that is not held out."""
    return read_table(spark, data_dir, "labels").where(~held_out()).select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score from 0 to 1, and whether it was held out of training."""
    described = quality_model.describe_texts(read_table(spark, data_dir, "documents")).checkpoint()
    model = quality_model.fit_quality_model(described, training_labels(spark, data_dir))
    scored = quality_model.score_texts(described, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form measures and whether the quality rules keep it."""
    judged = quality_rules.apply_rules(read_table(spark, data_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", base_failed).select("doc_id", *quality_rules.REPORTED, "base_failed", "kept")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's place in 16 shards, and its shard if one more is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    tree = shard_tree.even_tree(shards)
    placed = shard_tree.assign_shards(docs, tree, grown=shard_tree.with_new_region(tree, shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, and the licence notices among its lines."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best partners of every hundredth embedding by integer inner product."""
    rows = read_table(spark, data_dir, "embeddings").where(top_search.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    vectors = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_search.top_scores(vectors, vectors.where("id % 100 = 0"), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def training_files(spark: SparkSession, data_dir: str, key: int = 2024) -> DataFrame:
    """Write all documents' tokens in training order to a new shared folder; one row per file."""
    sequences = training_order.token_sequences(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return training_order.write_in_order(sequences, new_folder(spark, "training"), key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training windows of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and digest after repeated 50-word passages are removed."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    words = F.array_join(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), ""), " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id that links of 4 bits or fewer lead to."""
    return fingerprint_links.fingerprint_classes(read_table(spark, data_dir, "documents"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two to five words."""
    return collocations.collocations(read_table(spark, data_dir, "documents")).withColumnRenamed("part", "lang")


def filter_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, step by step, in all 120 orders."""
    counts = filter_audit.count_failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_audit.audit_orders(counts)
