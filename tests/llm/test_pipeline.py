"""The five stages in a row over a whole table."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F

from stresslab.llm.decontamination import benchmark_leaks
from stresslab.llm.toxicity import document_toxicity


def test_pipeline_keeps_clean_documents_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder).cache()
    assert set(docs.columns) <= set(out.columns) and dict(out.dtypes)["shard"] == "int"
    kept = {r["doc_id"]: r["text"] for r in out.select("doc_id", "text").distinct().collect()}
    given = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    assert all(given[doc] == text for doc, text in kept.items())
    worded = [text for text in kept.values() if text and text.split()]
    assert len(worded) == len(set(worded))
    toxic = {r[0] for r in document_toxicity(spark, folder).where("predicted = 1").select("doc_id").collect()}
    leaked = {r[0] for r in benchmark_leaks(spark, folder).select("doc_id").distinct().collect()}
    assert not kept.keys() & (toxic | leaked)
    clean = {text for doc, text in given.items() if doc not in toxic | leaked and text and text.split()}
    assert len(worded) >= 0.5 * len(clean)
    sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    assert out.groupBy("shard").agg((F.max("slot") + 1 == F.count("*")).alias("gapless")).where("NOT gapless").isEmpty()
