"""From raw documents to packed training windows, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before kept. Between stages the documents are written as Parquet and read
again, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm import jobs, near_duplicates, packing, quality_model, quality_rules, repeated_passages
from cinesift.llm.folders import new_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model takes for poor ones."""
    model = quality_model.fit_quality_model(quality_model.describe_texts(docs), jobs.training_labels(spark, data_dir))
    return docs.where(quality_model.quality_score(F.col("text"), model) >= jobs.GOOD_SCORE)


def keep_well_formed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return docs.where(quality_rules.passes_rules(F.col("text"), quality_rules.order_rules(docs)))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Repeated rows of one document count once. A row with a null id stays, as
    nothing can refer to it.
    """
    classes = near_duplicates.near_duplicate_classes(docs)
    kept = docs.join(classes.where("doc_id <> class_id").select("doc_id").distinct(), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    cut = repeated_passages.remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training windows."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", keep_well_formed_documents),
    ("near-duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the result places each piece."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
