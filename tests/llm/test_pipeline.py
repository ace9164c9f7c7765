"""The corpus pipeline on the small stored tables."""

import corpus_pipeline
from tests.helpers import data_dir, plan_text
from txmon.sources.tables import read_table


def test_stages_keep_the_columns_and_only_drop_or_clean(spark):
    d = data_dir("odd")
    docs = read_table(spark, d, "documents")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, d), "test_stage")
        assert docs.columns == columns
        assert 0.7 * rows < docs.count() <= rows
        rows = docs.count()
    encoded = corpus_pipeline.encode(spark, docs, d)
    assert encoded.count() == rows == encoded.where("lossless").count()


def test_texts_are_encoded_and_decoded_one_after_the_other(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None), (3, "")], "doc_id long, text string")
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert plan_text(encoded).count("ArrowEvalPython") == 1
    assert {r.doc_id: (r.n_tokens > 0, r.lossless) for r in encoded.collect()} == {1: (True, True), 2: (False, True), 3: (False, True)}
