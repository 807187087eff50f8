"""Each stage of the corpus pipeline on small rows, odd ones included. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, source string, lang string, text string, n_chars bigint, score string, n_words string"


def row(doc_id, text):
    return doc_id, "s", None, text, len(text or ""), "clash", "clash"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(900)]
    return lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("source"))
    spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, "the nine old sailors never told anyone where their red boat sank"), (2, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_one_of_each_group_stays(spark, source, words):
    text, other = words(80), words(80)
    rows = [row(1, text), row(2, text + " end"), row(2, text + " end"), row(None, text), row(3, other), row(3, other)]
    rows += [row(4, None), row(4, None), row(5, ""), row(5, words(30))]
    kept = pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), source)
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 6
    assert sum(t in (text, text + " end") for t in texts if t) == 1
    assert texts.count(other) == 1 and texts.count(None) == 2 and texts.count("") == 1


def test_shared_passages_and_benchmark_passages_go(spark, source, words):
    shared, own = words(60), words(40)
    rows = [row(1, f"{own} {shared}"), row(2, shared), row(3, own.upper()), row(None, None), row(4, "")]
    cut = pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), source)
    assert {(r.doc_id, (r.text or "").strip()) for r in cut.collect()} == {(1, own), (3, own.upper()), (None, ""), (4, "")}

    leak = "He said: The nine old sailors NEVER told anyone where their red boat sank."
    found = pipeline.drop_benchmark_passages(spark, spark.createDataFrame([*rows, row(6, leak)], SCHEMA), source)
    assert sorted(r.doc_id or 0 for r in found.collect()) == [0, 1, 2, 3, 4]


def test_every_stage_takes_an_empty_table(spark, source):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES[:-1]:
        out = stage(spark, empty, source)
        assert out.columns == empty.columns and out.count() == 0
    assert pipeline.pack_sequences(spark, empty, source).count() == 0
