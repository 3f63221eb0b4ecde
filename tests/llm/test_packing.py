"""Packed sequences against direct tokenisation; texts are made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import text as tx
from starmart.llm.packing import TokenEncoder, encoded_tails, pack_documents, packed_sequences, plan_packs, read_tokenizer


@pytest.fixture(scope="module")
def model():
    return read_tokenizer()


def made_up_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß ") for _ in range(rng.randint(1, 9)))
    texts = [" ".join(word() for _ in range(rng.randint(0, 150))) + rng.choice([".", "\n", "  ", ""]) for _ in range(150)]
    return texts + ["the same text again"] * 150 + [" ".join(word() for _ in range(30_000)), "", None]


def test_every_id_is_in_one_piece_and_little_is_padded(spark, model):
    texts, size = made_up_texts(), 64
    documents = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tail string").repartition(4)  # every doc_id twice
    pieces = pack_documents(documents, model, size)
    rows = pieces.collect()
    plain = Tokenizer.from_str(model)
    ids = [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    assert sum(r["length"] for r in rows) == sum(map(len, ids))
    # Put together again, the pieces of each doc_id give its two documents.
    for doc_id in {r["doc_id"] for r in rows}:
        own = [r for r in rows if r["doc_id"] == doc_id]
        wanted = ids[2 * doc_id:2 * doc_id + 2]
        assert sorted((r["start"], r["length"], r["doc_tokens"]) for r in own if r["start"] == 0)[0][0] == 0
        for r in own:
            assert any(len(w) == r["doc_tokens"] and w[r["start"]:r["start"] + r["length"]] == r["ids"] for w in wanted)
            assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    packs = {}
    for r in rows:
        packs.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["ids"]))
    empty = 0
    for k, pack in packs.items():
        pack.sort()
        ends = [offset + length for offset, length, _ in pack]
        assert [offset for offset, _, _ in pack] == [0, *ends[:-1]] and ends[-1] <= size
        empty += size - ends[-1]
    assert empty < size
    for r in packed_sequences(pieces, size).collect():
        joined = [i for _, _, part in packs[r["sequence_id"]] for i in part]
        assert r["ids"][:len(joined)] == joined and set(r["ids"][len(joined):]) <= {0}
        assert len(r["ids"]) == (len(joined) if len(joined).bit_count() == 1 else size)
    assert pack_documents(documents.limit(0), model, size).count() == 0


def test_ids_travel_as_bytes_and_are_counted_where_they_are_made(spark, model):
    texts = ["a few words", " ".join(["word"] * 20), None]
    rows = encoded_tails(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, 8, 0).collect()
    for r in rows:
        ids = Tokenizer.from_str(model).encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert bytes(r["ids"]) == np.array(ids, "<i4").tobytes() and (r["full"], r["tail"]) == divmod(len(ids), 8)


def test_tails_are_whole_where_packs_have_room():
    plan = plan_packs({60: 10, 40: 10, 24: 10, 4: 15, 2: 2}, 64)
    assert (plan.places[:, 3] >= 0).all() and plan.packs == 21
    half = plan_packs({40: 1000}, 64)  # two never fit together: a part of them must be cut
    assert half.packs == 625 and (half.places[:, 3] < 0).sum() == 1


def test_words_encoded_apart_give_the_ids_of_the_whole_text(model):
    rng = random.Random(1)
    parts = ["a", "b", "é", " ", " ", "\n", ".", "'s", ",", "×", " ", "　", "\x85", "\x1c", "\t", "<|endoftext|>", "1", "世", "😀", " the", "don't"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(20_000)]
    encoder, found = TokenEncoder(model), []
    for _, _, data, bounds in tx.blocks(pa.array(texts), 1 << 16):
        ids, offsets = encoder.encode(data, bounds)
        found += [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    assert found == [e.ids for e in Tokenizer.from_str(model).encode_batch(texts, add_special_tokens=False)]
