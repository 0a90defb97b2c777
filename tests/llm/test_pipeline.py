"""Stages of the corpus pipeline on documents with null and repeated ids."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, score double, n_words string, row_key int"


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays_whatever_its_id(spark, prose, stage):
    a, b, c, d = (prose(k, 30) for k in range(90, 94))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (5, d), (3, c), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in stage(spark, docs, "").collect()]
    assert len(kept) == 4 and set(kept) == {(None, a), (None, b), (3, c), (5, d)}


@pytest.fixture(scope="module")
def base(spark, prose, tmp_path_factory):
    """Made-up labels, by which shouted texts are bad, and a benchmark of one item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("item", prose(50, 20))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, 0.5, "x", 7) for k, t in rows], SCHEMA)


def test_low_quality_goes(spark, base, prose):
    texts = [(k, prose(k, 20 + k % 30) if k % 3 else prose(k, 20 + k % 30).upper().replace(" ", "!! ")) for k in range(300)]
    kept = corpus_pipeline.keep_quality(spark, documents(spark, [*texts, (None, texts[1][1]), (1, texts[1][1]), (None, None), (None, texts[0][1])]), base)
    assert kept.columns == ["doc_id", "text", "score", "n_words", "row_key"]
    rows = [(r.doc_id, r.text) for r in kept.collect() if r.text]
    assert sorted(rows, key=repr) == sorted([t for t in texts if t[0] % 3] + [(None, texts[1][1]), (1, texts[1][1])], key=repr)


def test_benchmark_text_goes_and_the_rest_is_packed(spark, base, prose):
    clean = [(1, prose(1, 400)), (1, prose(1, 400)), (None, None), (2, ""), (3, prose(50, 20)[:40])]
    docs = documents(spark, [*clean, (4, prose(2, 100) + " " + prose(50, 20)), (None, prose(50, 20).upper())])
    kept = corpus_pipeline.drop_contaminated(spark, docs, base)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(clean, key=repr)
    packed = corpus_pipeline.pack_sequences(spark, kept, base).collect()
    assert {r.doc_id for r in packed} == {1, 2, 3, None} and [r.length for r in packed].count(1) == 2


def test_every_stage_takes_an_empty_table(spark, base):
    docs = documents(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, base)
        assert result.count() == 0, name
        assert name == "best-fit packing" or result.columns == docs.columns
