"""The pipeline's stages one after the other on the odd tables."""

from __future__ import annotations

import corpus_pipeline
from seriesmart.llm.tables import read_table, stored


def test_stages_keep_the_columns_of_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir), "test-stage")
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
