"""The corpus pipeline and its stages, on small made-up documents."""

import random

import corpus_pipeline
from mealflow.llm import stages

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def _corpus(spark, folder):
    rng = random.Random(9)
    plain, marked = [f"plain{i}" for i in range(300)], [f"bad{i}word" for i in range(8)]
    texts = [" ".join(rng.choices(plain, k=60)) for _ in range(120)]
    toxic = [" ".join(rng.choices(plain, k=20) + rng.choices(marked, k=20)) for _ in range(60)]
    near = texts[0] + " end"
    odd = [texts[1].replace(" ", "  "), near, "mail a.b@c.example.com now", None, ""]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate([*texts, *toxic, *odd])]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 120)) for i in range(170)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_every_stage_acts_and_clean_documents_stay(spark, tmp_path):
    docs, folder = _corpus(spark, str(tmp_path)), str(tmp_path)
    clean = stages.without_toxic(spark, docs, folder)
    assert {r["doc_id"] for r in clean.collect()} == {*range(120), *range(180, 185)}
    apart = stages.without_near_copies(spark, clean, folder)
    assert {r["doc_id"] for r in apart.collect()} == {*range(120), 182, 183, 184}
    masked = {r["doc_id"]: r["text"] for r in stages.with_masked_data(spark, apart, folder).collect()}
    assert masked[182] == "mail <email> now" and masked[183] is None and masked[5] == docs.where("doc_id = 5").first()["text"]
    assert clean.columns == apart.columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} >= {*range(120), 182}
    assert packed.where("doc_id BETWEEN 120 AND 181").isEmpty()
