"""The whole chain from documents to training sequences, on given documents and planted rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from seasonscope.llm.tokens import encoder, tokenizer_path


def test_every_stage_takes_effect(spark, tables_root, tmp_path):
    given = os.path.join(tables_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(given, "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(given, "benchmark.parquet"))
    good = spark.read.parquet(os.path.join(given, "labels.parquet")).where("quality = 1 and toxic = 0")
    clean = docs.join(good.select("doc_id"), "doc_id", "left_semi").where("lang = 'en' and n_chars > 1500")
    first, second = [r.asDict() for r in clean.orderBy("doc_id").limit(2).collect()]
    item = benchmark.where("text is not null").orderBy(F.desc(F.length("text"))).first().text
    planted = [  # made up for this test: a copy, a leak, personal data, and rows without text or id
        first | {"doc_id": 900_001},
        second | {"doc_id": 900_002, "text": f"{second['text'][700:]}\n{item}\n{first['text'][:600]}"},
        first | {"doc_id": 900_003, "text": f"{first['text'][::-1][:40]} {second['text'][:300]} write to someone@example.org soon"},
        first | {"doc_id": 900_004, "text": None}, first | {"doc_id": 900_005, "text": ""}, first | {"doc_id": None},
    ]
    rows = docs.union(spark.createDataFrame(planted, docs.schema)).withColumn("ids", F.lit("clashing name"))
    folder = str(tmp_path / "tables")
    rows.write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")

    texts, tokenizer = {}, encoder(tokenizer_path()).tokenizer
    pieces = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.start))
    for r in pieces:
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert all(ids[-1] == 0 and ids.count(0) == 1 for k, ids in texts.items() if k is not None)
    texts = {k: tokenizer.decode(ids[:-1], skip_special_tokens=False) for k, ids in texts.items()}
    assert set(texts) <= {r.doc_id for r in rows.select("doc_id").collect()}
    assert not {900_001, 900_002} & set(texts) and len(texts) > 0.3 * docs.count()
    assert not any("someone@example.org" in text for text in texts.values())


def test_empty_tables(spark, tables_root, tmp_path):
    for name in ("documents", "benchmark"):
        table = spark.read.parquet(os.path.join(tables_root, "sf0.001", f"{name}.parquet"))
        table.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
