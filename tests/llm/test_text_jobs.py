"""Decontamination, surrogates, tokens, URL rules and learned scores on small made-up rows."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm.decontamination import benchmark_matches, without_benchmark
from starmart.llm.language_model import score_language
from starmart.llm.learning import remainder
from starmart.llm.pieces import PieceModel, decode_documents, encode_documents
from starmart.llm.quality import fit_quality, keep_good, score_quality
from starmart.llm.surrogates import entity_surrogates, replace_personal_data
from starmart.llm.toxicity import toxicity_scores
from starmart.llm.url_rules import SiteRule, WildcardAutomaton, judge_urls
from tests.conftest import data_root

DOCUMENTS = "doc_id long, text string, lang string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCUMENTS)


def test_benchmark_items_are_found_inside_long_documents(spark):
    item = " ".join(f"i{k}" for k in range(30))
    filler = " ".join(f"f{k}" for k in range(20_000))
    edited = item.replace("i3 ", "changed ")
    half = " ".join(item.split()[:15])
    docs = documents(spark, [f"{filler} {item.upper()}! {filler}", f"{filler} {edited}", half, "", None, "tiny one", item + " " + item])
    benchmark = spark.createDataFrame([(1, item), (2, "Tiny, one"), (3, ""), (4, None), (None, item)], "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"], round(r["containment"], 2)) for r in benchmark_matches(docs, benchmark).collect())
    assert got == [(0, 1, 1.0), (1, 1, 0.85), (5, 2, 1.0), (6, 1, 1.0)]
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]


def test_surrogates_keep_kind_format_and_identity(spark):
    # Addresses, numbers and names are made up for this test.
    texts = ["Write to ann.lee@mail.example.com or +1 (212) 555-0187.", "ann.lee@mail.example.com again, card 4000 1234 5678 9010, host 10.1.2.3",
             "Frau Schmidt met Mr. John Smith", "nothing here", None, "", 'token = "0123456789abcdef0123456789abcdef01234567"']
    out = {r["doc_id"]: r for r in replace_personal_data(documents(spark, texts), "key").collect()}
    assert len(out) == len(texts) and [out[i]["n_replaced"] for i in range(7)] == [2, 3, 2, 0, 0, 0, 1]
    assert [out[i]["text"] for i in (3, 4, 5)] == texts[3:6]
    mail = out[0]["text"].split()[2]
    assert "@" in mail and out[1]["text"].startswith(mail + " again, card ") and "ann.lee" not in mail
    assert pytest.importorskip("re").fullmatch(r"Write to \S+@\S+ or \+1 \(\d{3}\) \d{3}-\d{4}\.", out[0]["text"])
    assert out[2]["text"].startswith("Frau ") and " met Mr. " in out[2]["text"] and "Smith" not in out[2]["text"] and "Schmidt" not in out[2]["text"]
    assert len(out[6]["text"]) == len(texts[6]) and "0123456789abcdef" not in out[6]["text"]


def test_many_entities_get_distinct_surrogates(spark):
    hosts = [f"11.{a}.{b}.9" for a in range(60) for b in range(120)]
    out = replace_personal_data(documents(spark, hosts), "key").select("text").distinct()
    assert out.count() == len(hosts) and out.where(F.col("text").startswith("11.")).count() == 0


def test_pieces_equal_the_reference_encoder_and_decode_to_the_text(spark):
    import sentencepiece

    reference = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(8)
    texts = ["Hello world", "  two  spaces ", "", None, "日本語 🙂\tünï\n\nnew line", "a" * 5000, *["".join(draw.choice("etaoin  shr.é\n") for _ in range(400)) for _ in range(30)]]
    model = PieceModel.load()
    encoded = encode_documents(documents(spark, texts), model)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert all(r["round_trip"] for r in rows.values())
    assert [list(rows[i]["piece_ids"]) for i in range(len(texts))] == [reference.encode(t or "") for t in texts]
    assert {r["doc_id"]: r["text"] for r in decode_documents(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_remembered_words_take_little_memory():
    model, n = PieceModel.load(), 30_000

    def encode(words):
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        return model.encode(data, np.array([0, len(data)]))[0]

    encode(["0"] * 6 * n)
    tracemalloc.start()
    try:
        ids = encode([str(i) for i in range(n)])
        held = tracemalloc.get_traced_memory()[0] - ids.nbytes
    finally:
        tracemalloc.stop()
    assert held < 80 * n


def test_url_rules(spark):
    rules = [SiteRule("allow", "com"), SiteRule("block", "example.com", "/en/"), SiteRule("allow", "www.example.com", "/en/"), SiteRule("block", "net", "/fr/")]
    cases = {"http://Sub.Example.COM/en/1?x=/": ("example.com/en/", "block"), "https://a.www.example.com/en/": ("www.example.com/en/", "allow"),
             "http://badexample.com/en/": ("com/", "allow"), "http://x.org/a.net/fr/": (None, "allow"), "http://a.net/fr/#t": ("net/fr/", "block"),
             "http://a.com": (None, "allow"), "a.com/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "http://a.com/" + "é" * 3000: ("com/", "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    globs = WildcardAutomaton(["a*c", "a**c", "*" + "b" * 100, "abc"])
    assert globs.matches(pa.array(["abc", "a/c", "b" * 130, "", None])).tolist() == [
        [True, True, False, True], [False, True, False, False], [False, False, True, False], [False] * 4, [False] * 4]


def test_learned_scores_on_held_out_rows(spark):
    root = data_root("sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    toxic = toxicity_scores(docs, labels).where("held_out").join(labels, "doc_id")
    right = toxic.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    assert min(r[1] for r in right) > 0.8 and len(right) == 2
    learn = remainder("doc_id", 5) != 0
    model = fit_quality(docs, labels.where(learn))
    judged = score_quality(docs, model).join(labels.where(~learn), "doc_id")
    right = judged.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).collect()
    assert min(r[1] for r in right) > 0.95 and len(right) == 2
    assert keep_good(docs, model).schema == docs.schema


def test_few_poor_labels_among_many_good_ones_still_teach(spark):
    # All texts are made up for this test.
    draw = random.Random(9)
    good = [" ".join(draw.choice(["river", "stone", "walks", "under", "the", "bright", "morning"]) for _ in range(40)) for _ in range(1200)]
    poor = ["$$$ 111 !!! " * draw.randrange(10, 20) for _ in range(12)]
    docs = documents(spark, good + poor)
    labels = spark.createDataFrame([(i, int(i < 1200)) for i in range(1206)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in score_quality(docs, fit_quality(docs, labels, sample=200)).where("kept").select("doc_id").collect()}
    assert kept == set(range(1200))


def test_scorers_accept_empty_and_unlabelled_tables(spark):
    docs = documents(spark, ["some text", None, ""])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for table in (docs, docs.limit(0)):
        assert toxicity_scores(table, labels).count() == score_quality(table, fit_quality(table, labels)).count() == table.count()
        assert score_language(table, remainder("doc_id", 7) == 2).count() == table.count()


def test_language_model_beats_word_frequencies_on_unseen_documents(spark):
    docs = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet")
    scores = score_language(docs, remainder("doc_id", 7) == 2, frequent=500)
    total = scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_short_benchmark_items_are_found_inside_longer_texts(spark):
    docs = documents(spark, ["before it four little words here and after it", "four little words", "Four little words, here!", "words here"])
    benchmark = spark.createDataFrame([(1, "Four little words here"), (2, "after"), (3, "words here")], "item_id long, text string")
    found = benchmark_matches(docs, benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 1), (0, 2), (0, 3), (2, 1), (2, 3), (3, 3)]


def test_more_entities_than_one_draw_has_surrogates_for(spark):
    # Made-up addresses with one letter before the @, and single family names.
    mails = [f"{'abcdefghij'[i % 10]}@host{i}.example.net" for i in range(5_000)]
    names = ["Mr " + "".join("bcdfghjklm"[int(d)] + "a" for d in f"{i:05}").capitalize() for i in range(100_000)]
    entities = spark.createDataFrame([(v,) for v in mails + names], "value string")
    drawn = entity_surrogates(entities, "key")
    assert drawn.count() == drawn.select(F.lower("surrogate")).distinct().count() == 105_000


def test_letter_case_does_not_change_a_score(spark):
    texts = ["the cat sat on the mat", "a dog ran to the cat", "wordz here"] * 20 + ["some wordz", "some WORDZ", "Some Wordz"]
    rows = {r["doc_id"]: r for r in score_language(documents(spark, texts), F.col("doc_id") >= 60).collect()}
    assert len({(rows[i]["base_score"], rows[i]["score"]) for i in (60, 61, 62)}) == 1
