"""The corpus pipeline: what each stage drops and keeps, odd rows, and an empty table."""

import corpus_pipeline
from conftest import data_dir
from pyspark.sql import functions as F


def test_every_stage_takes_effect(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first = docs.where(F.length("text") > 600).orderBy("doc_id").first()
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.size(F.split("text", " ")) >= 10).first()
    row = first.asDict()
    # A copy, a benchmark item, a made-up password, and texts without words.
    added = [row | {"doc_id": 10 ** 9}, row | {"doc_id": 10 ** 9 + 1, "text": f"before it {item['text']} after it"},
             row | {"doc_id": 10 ** 9 + 2, "text": "we note that password: qwerty99 was changed on a quiet day by someone"},
             row | {"doc_id": 10 ** 9 + 3, "text": None}, row | {"doc_id": 10 ** 9 + 4, "text": ""}]
    now = docs.union(spark.createDataFrame([tuple(r[c] for c in docs.columns) for r in added], docs.schema))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert now.columns == docs.columns
        now = now.persist()
        kept[name] = {r[0] - 10 ** 9 for r in now.select("doc_id").collect() if r[0] >= 10 ** 9}
        if name == "secrets":
            assert "qwerty99" not in now.where(F.col("doc_id") == 10 ** 9 + 2).first()["text"]
    assert kept == {"toxicity": {0, 1, 2, 3, 4}, "near duplicates": {1, 2, 3, 4}, "decontamination": {2, 3, 4},
                    "secrets": {2, 3, 4}, "tokens": {2, 3, 4}}
    assert now.where("not decodes").count() == 0


def test_stages_take_an_empty_table(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
