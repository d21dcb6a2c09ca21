"""The corpus pipeline on documents made up for the test: every stage's decisions take effect."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item = prose(30)
    texts = {i: prose(80) for i in range(200)}
    texts |= {200: "You stupid idiot. " + prose(40), 201: texts[5], 202: texts[6] + " more", 203: prose(200) + " " + item + " " + prose(50)}
    texts |= {204: prose(30) + " write to a.b@c.example now", 205: None, 206: "", 207: prose(6000)}
    rows = [(i, t, "en", "src0", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    gone = [{200}, {201, 202}, {203}, set()]
    left = set(texts)
    for (_, stage), out in zip(corpus_pipeline.STAGES, gone):
        columns = docs.dtypes
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        left -= out
        assert {r["doc_id"] for r in docs.collect()} == left and docs.dtypes == columns
    assert docs.where("doc_id = 204").first()["text"].endswith("write to [EMAIL] now")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == left
