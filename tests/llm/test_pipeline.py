"""Each stage of the corpus pipeline keeps clean documents and all their columns, and acts on the others."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = [f"{a}{b}" for a in "bcdfghjklm" for b in ("ana", "eru", "ilo", "osti", "umen", "ydra")]


def prose(seed: int, n: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: 0-9 are clean, the others a copy, one with a made-up password, an empty and a null text."""
    texts = [*map(prose, range(10)), prose(3), f"{prose(20)} password: hunter2hunter2 {prose(21)}", "", None]
    return spark.createDataFrame([(k, x, "web") for k, x in enumerate(texts)], "doc_id long, text string, source string").cache()


def texts_after(spark, stage, docs):
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return {r.doc_id: r.text for r in found.collect()}


def test_quality_rules_drop_texts_without_words(spark, docs):
    assert set(texts_after(spark, corpus_pipeline.good_documents, docs)) == set(range(12))


def test_one_of_two_copies_stays(spark, docs):
    kept = set(texts_after(spark, corpus_pipeline.distinct_documents, docs))
    assert len(kept & {3, 10}) == 1 and kept >= set(range(12)) - {3, 10}


def test_secrets_are_masked_and_all_documents_stay(spark, docs):
    before, after = {r.doc_id: r.text for r in docs.collect()}, texts_after(spark, corpus_pipeline.documents_without_secrets, docs)
    assert set(after) == set(before) and "hunter2" not in after[11]
    assert all(after[k] == before[k] for k in range(11))


def test_leaked_items_go(spark, docs, tmp_path):
    item = "Which river flows past the old mill near Tarn? The river Ostra, in the north."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaked = docs.limit(0).union(spark.createDataFrame([(50, f"{prose(30)} {item} {prose(31)}", "web")], docs.schema))
    found = corpus_pipeline.unleaked_documents(spark, docs.union(leaked), str(tmp_path))
    assert found.columns == docs.columns and {r.doc_id for r in found.collect()} == set(range(14))
