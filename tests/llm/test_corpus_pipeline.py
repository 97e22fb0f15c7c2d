from __future__ import annotations

import corpus_pipeline
from batchkit.llm.token_files import read_token_blocks
from batchkit.llm.tables import written
from tests.conftest import tables


def test_stages_over_the_documents_table(spark):
    base = tables("sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, base), "stage")
        assert docs.columns == columns
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(kept) == len(set(kept)) and set(kept) <= ids
        assert len(kept) == len(ids) if name == "source mix" else 0.6 * len(ids) < len(kept) < len(ids)
        ids = set(kept)
    tokens = read_token_blocks(corpus_pipeline.STAGES[-1][1](spark, docs, base))
    order = [r.doc_id for r in tokens.orderBy("start").collect()]
    assert set(order) == ids and order != sorted(order)
    sources = {r.doc_id: r.source for r in docs.collect()}
    assert len({sources[i] for i in order[:len(order) // 2]}) >= 10


def test_an_empty_table(spark, tmp_path):
    base = tables("sf0.001")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
