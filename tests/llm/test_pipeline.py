import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    last = corpus_pipeline.run(spark, small_dir)
    assert last.columns == [*docs.columns, "piece_ids"]
    assert 0 < last.count() < docs.count()
    assert last.where("text RLIKE '[a-z]+[.][0-9]+@mail'").count() == 0
    assert last.join(docs, "doc_id", "left_anti").count() == 0


def test_stages_take_odd_rows(spark, small_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long, Pieces string, masked int, doc string"
    clean = "the made up text of this document says nothing of note and goes on for a while"
    rows = [(None, None, None, None, None, None, None, None), (1, clean, "en", "s", 3, "p", 1, "d"), (1, clean, "en", "s", 3, "p", 1, "d"),
            (2, "", "en", None, 0, None, None, None), (3, clean + " a@b.co", None, "s", 9, None, None, None), (4, "different " * 30000, "en", "s", 1, None, 2, "")]
    for some in (rows, []):
        docs = spark.createDataFrame(some, schema)
        for name, stage in corpus_pipeline.STAGES:
            made = stage(spark, docs, small_dir)
            assert made.columns[:8] == docs.columns, name
            docs = made.select(*docs.columns)
        assert (docs.count() > 0) == bool(some)
