"""The corpus pipeline over a small folder of tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from starmart.llm.pieces import PieceModel, decode_documents
from starmart.sources.files import new_run_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_replaced int, _id string"


def test_pipeline_keeps_clean_documents_and_acts_on_the_others(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    good = [prose(60) for _ in range(120)]
    junk = ["$$$ >>> 0x00 ### %%% @@@ " * 12 + str(i) for i in range(60)]
    item = prose(30)
    texts = good + junk + [good[0], f"{prose(40)} {item} {prose(40)}", f"{prose(50)} Write to ann.lee@mail.example.com.", None, ""]
    folder = new_run_dir(spark, "corpus")
    rows = [(i, t, "en", "made up", len(t or ""), 7, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(180) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    kept = {r["doc_id"]: r["text"] for r in decode_documents(encoded, PieceModel.load()).collect()}
    assert all(kept.get(i) == good[i] for i in range(120))
    assert not {*range(120, 180), 180, 181} & kept.keys()  # junk, the copy and the leak
    assert "ann.lee" not in kept[182] and "@mail" in kept[182]


def test_stages_return_the_columns_of_documents(spark):
    folder = new_run_dir(spark, "corpus")
    docs = spark.createDataFrame([], COLUMNS)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.isEmpty()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).isEmpty()
