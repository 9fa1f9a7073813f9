"""Each stage of the corpus pipeline on the stored documents, and shards of odd tables."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from cinesift.llm import quality_rules, shard_tree, training_order
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


def test_rejecting_stages_keep_whole_rows(spark, documents, small_dir):
    """Most good documents stay, no poor one does, and what stays is unchanged."""
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    before = {r.doc_id: r for r in documents.collect()}
    kept = corpus_pipeline.keep_good_documents(spark, documents, small_dir).collect()
    assert all(before[r.doc_id] == r for r in kept)
    share = lambda quality: sum(labels.get(r.doc_id) == quality for r in kept) / list(labels.values()).count(quality)
    assert share(1) > 0.95 and share(0) < 0.1
    formed = corpus_pipeline.keep_well_formed_documents(spark, documents, small_dir).collect()
    judged = {r.doc_id for r in quality_rules.apply_rules(documents).where("kept").collect()}
    assert {r.doc_id for r in formed} == judged and all(before[r.doc_id] == r for r in formed)


def test_one_document_of_each_text_stays(spark, documents, small_dir):
    kept = corpus_pipeline.keep_one_of_each_class(spark, documents, small_dir)
    texts = [r.text for r in kept.collect()]
    assert kept.columns == documents.columns and len(set(texts)) == len(texts)
    first = {}
    for row in documents.orderBy("doc_id").collect():
        first.setdefault(row.text, row.doc_id)
    assert {r.doc_id for r in kept.collect()} <= set(first.values())


def test_cut_documents_stay_in_place(spark, documents, small_dir):
    cut = corpus_pipeline.cut_repeated_passages(spark, documents, small_dir)
    assert cut.dtypes == documents.dtypes
    before = {r.doc_id: r.text or "" for r in documents.collect()}
    rows = cut.collect()
    assert {r.doc_id for r in rows} == set(before)
    assert all(len(r.text or "") == (r.n_chars or 0) and len((r.text or "").split()) <= len(before[r.doc_id].split()) for r in rows)


def test_shards_keep_columns_of_any_name(spark):
    names = ["doc_id", "row", "block", "start", "rank", "size", "_start", "_rank", "a.b", "slot"]
    docs = spark.createDataFrame([tuple([i, *range(len(names) - 1)]) for i in range(20)], ", ".join(f"`{n}` long" for n in names))
    placed = shard_tree.assign_shards(docs, shard_tree.even_tree(3))
    assert placed.columns == [*names[:-1], "shard", "slot", "grown_shard"]
    assert_same_rows(placed.drop("shard", "slot", "grown_shard").collect(), docs.drop("slot").collect())


def test_ids_too_large_for_their_width_are_refused(spark, tmp_path):
    packed = training_order.pack_ids(np.array([1, 65_535], dtype="uint32"))
    rows = spark.createDataFrame([(0, 2, packed)], "sequence long, tokens int, packed binary")
    with pytest.raises(Exception, match="does not fit in 2 bytes"):
        training_order.write_in_order(rows, str(tmp_path), 1, length=4).collect()
