"""The corpus pipeline on documents made up for the test, with one of each kind that a stage acts on."""

import random

import pyarrow as pa

import corpus_pipeline
from coursepulse.llm.piece_encoding import Encoder
from coursepulse.llm.pieces import Vocabulary

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean"


def tables(spark, root):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randrange(2, 9))) for _ in range(n)) + "."
    good = [prose(120) for _ in range(60)]
    poor = [" ".join(w + "###" for w in prose(120).split()) for _ in range(40)]
    item = prose(25)
    texts = good + poor + [good[3], good[3].replace(" a", " b", 1), prose(80) + " " + item,
                           prose(90) + " password=Made0Up0Value " + prose(9), prose(60_000)]
    rows = [(i, t, "en", f"s{i}", len(t), 0.5, None) for i, t in enumerate(texts)] + [(900, None, None, None, None, None, True)]
    docs = spark.createDataFrame([*rows, rows[5]], DOCS)
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(0, 100)] + [(5, None, 1), (None, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return docs


def test_every_stage_acts_and_keeps_the_columns(spark, tmp_path):
    docs = tables(spark, str(tmp_path))
    for name, stage in corpus_pipeline.STAGES:
        before, columns = {r.doc_id for r in docs.collect()}, docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        gone = before - {r.doc_id for r in docs.collect()} - {900}
        assert gone == {"quality": set(range(60, 100)), "near_duplicates": {100, 101}, "decontamination": {102}}.get(name, set())
        if name != "pieces":
            assert docs.columns == columns
        if name == "secrets":
            texts = {r.doc_id: r.text for r in docs.collect()}
            assert "<secret>" in texts[103] and "Made0Up0Value" not in texts[103]
    found = docs.collect()
    assert docs.columns == ["doc_id", "pieces", "lossless"] and all(r.lossless for r in found)
    encoder = Encoder(Vocabulary.load())

    spelled = encoder.decode(pa.array([r.pieces for r in found], pa.list_(pa.int32()))).to_pylist()
    assert dict(zip((r.doc_id for r in found), spelled)) == {i: t or "" for i, t in texts.items()}
    assert len(found) == len(texts)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
