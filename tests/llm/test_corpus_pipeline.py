"""Every stage of the corpus pipeline on small documents made up for the test: nulls, repeats, extra columns, no rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, _id string, kept string"
WORDS = [f"word{i}" for i in range(400)]
ITEM = " ".join(f"question{i}" for i in range(20))
ROWS = [
    (1, " ".join(WORDS[:100]), "en", "web", "a", "x"),
    (2, " ".join(WORDS[:100]).upper(), "en", None, "b", None),  # equal to 1 but for the case
    (3, " ".join(WORDS[:98]) + " other end", None, "web", "c", "x"),  # nearly 2
    (4, ITEM, "en", "web", "d", "x"),  # a benchmark item
    (5, " ".join(WORDS[200:300]), "en", "web", "e", "x"),
    (6, None, None, None, None, None),
    (6, None, None, None, None, None),
    (7, "", "en", "web", "g", "x"),
    (8, "you nasty awful creature " * 5, "en", "web", "h", "x"),
    (None, " ".join(WORDS[300:]), "en", "web", "i", "x"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents with ids from 100 on call a made-up insult toxic."""
    path, order = str(tmp_path_factory.mktemp("corpus")), random.Random(5)
    texts = ["you nasty awful creature " * (3 + i) if i % 4 == 0 else " ".join(order.sample(WORDS, 60)) for i in range(80)]
    labelled = [(100 + i, text, "en", "web", None, None) for i, text in enumerate(texts)]
    spark.createDataFrame(ROWS + labelled, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(100 + i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q", ITEM), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _unlabelled(docs) -> list:
    return sorted((r.doc_id for r in docs.collect() if r.doc_id is None or r.doc_id < 100), key=str)


def test_each_stage_drops_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES[:-1]}
    assert all(out.schema.simpleString() == docs.schema.simpleString() for out in left.values())
    assert {name: _unlabelled(out) for name, out in left.items()} == {
        "toxicity": [1, 2, 3, 4, 5, 6, 6, 7, None],
        "exact copies": [2, 3, 4, 5, 7, 8, None],
        "near duplicates": [1, 4, 5, 6, 6, 7, 8, None],
        "benchmark passages": [1, 2, 3, 5, 6, 6, 7, 8, None],
    }
    (kept,) = left["near duplicates"].where("doc_id = 5").collect()
    assert tuple(kept) == ROWS[4]


def test_stages_take_tables_without_rows(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()


def test_run_packs_what_all_stages_keep(spark, folder):
    assert set(_unlabelled(corpus_pipeline.run(spark, folder))) == {2, 5, 7, None}
