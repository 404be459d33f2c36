"""The whole corpus pipeline on small tables; all texts are made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int, row_key string, turn_at int"
WORDS = "the of and to a in is that it for was with river stone garden window paper light under over bread cloud".split()


def prose(seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.choice(["", "ly", "er", "ing"])) for _ in range(80)).capitalize() + "."


def junk(seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("#$%&*<>|0123456789", k=6)) for _ in range(60))


@pytest.fixture
def folder(spark, tmp_path):
    """240 documents of good prose and 60 of junk, a copy of each tenth, and labels for a part of them."""
    rows = [(i, prose(i) if i < 240 else junk(i)) for i in range(300)] + [(1000 + i, prose(i)) for i in range(0, 240, 10)]
    full = [(i, t, "en", f"s{i % 3}", len(t), f"key {i}", i) for i, t in rows]
    spark.createDataFrame(full, DOCS).write.parquet(str(tmp_path / "documents.parquet"))

    def labelled(labels):
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)
    return labelled


def test_stages_keep_good_documents_and_all_columns(spark, folder):
    root = folder([(i, int(i < 240), 0) for i in range(0, 300, 2)])
    docs = corpus_pipeline.read_table(spark, root, "documents")
    good = corpus_pipeline.keep_good(spark, docs, root)
    assert {r.doc_id for r in good.collect()} == {*range(240), *range(1000, 1240, 10)}
    single = corpus_pipeline.keep_one_of_similar(spark, good, root)
    assert {(r.doc_id, r.row_key, r.turn_at) for r in single.collect()} == {(i, f"key {i}", i) for i in range(240)}
    mixed = corpus_pipeline.mix_sources(spark, single, root)
    assert mixed.schema == docs.schema and all(r.row_key == f"key {r.doc_id}" and r.turn_at == r.doc_id for r in mixed.collect())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in found} <= set(range(240)) and len(found) > 240
    assert all(list(r.ids) == tokenizer.encode(prose(r.doc_id), add_special_tokens=False).ids for r in found)


@pytest.mark.parametrize("labels", [[], [(i, 1, 0) for i in range(5000, 9000)], [(i, 0, 0) for i in range(300)]])
def test_without_a_good_example_no_document_goes(spark, folder, labels):
    root = folder(labels)
    docs = corpus_pipeline.read_table(spark, root, "documents")
    assert corpus_pipeline.keep_good(spark, docs, root).count() == docs.count()


def test_documents_that_all_have_labels_are_still_judged(spark, folder):
    root = folder([(i, int(i < 240 or i >= 1000), 0) for i in [*range(300), *range(1000, 1240, 10), *range(5000, 9000)]])
    kept = {r.doc_id for r in corpus_pipeline.keep_good(spark, corpus_pipeline.read_table(spark, root, "documents"), root).collect()}
    assert len(kept & set(range(240))) >= 235 and len(kept & set(range(240, 300))) <= 3
