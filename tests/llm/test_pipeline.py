import os

import corpus_pipeline
from urbanflow.sources.tables import read_table


def test_stages_keep_columns_and_pack_what_is_left(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, root, "documents")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.persist_result(stage(spark, docs, root), "stage")
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    pieces = corpus_pipeline.packed(spark, docs, root)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_run_returns_the_packed_pieces(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert corpus_pipeline.run(spark, root).where("length > 0").count() > 0
