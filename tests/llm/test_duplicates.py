"""Near-duplicates, near vectors and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import near_text, text, vectors
from starmart.llm.components import connected_components
from starmart.llm.near_text import near_duplicates
from starmart.llm.repeats import repeated_passages
from starmart.llm.vectors import near_vectors

DOCUMENTS = "doc_id long, text string, lang string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(10_000)}" for _ in range(n)]


def test_token_hashes_depend_on_the_word_only():
    column = pa.array(["The cat, sat", None, "", "a CAT", "é sat"])
    (first, end, data, bounds), = text.blocks(column)
    found = text.tokens(data, bounds)
    assert (first, end, found.rows.tolist()) == (0, 5, [0, 3, 3, 3, 5, 7])
    assert found.hashes[1] == found.hashes[4] and found.hashes[2] == found.hashes[6]
    assert len(set(found.hashes.tolist())) == 5


def test_dart_signatures_estimate_weighted_jaccard():
    base = words(1, 300)
    changed = base[:40] + ["x"] + base[41:] + base[:60]
    (_, _, data, bounds), = text.blocks(pa.array([" ".join(base), " ".join(changed)]))
    units, rows = near_text.weighted_units(data, bounds)
    a, b = set(units[:rows[1]].tolist()), set(units[rows[1]:].tolist())
    agree = np.equal(*near_text.dart_signatures(units, rows, 4000)).mean()
    assert abs(agree - len(a & b) / len(a | b)) < 0.03


def test_near_duplicates_of_small_and_odd_texts(spark):
    base = words(2, 200)
    near, far = base[:100] + ["changed"] + base[101:], base[:100] + words(3, 100)
    rows = [(5, " ".join(base)), (3, " ".join(near)), (9, " ".join(far)), (7, " ".join(base)), (1, None), (2, ""), (4, ""), (6, "two words"),
            (8, "two words"), (8, "two words"), (None, " ".join(base)), (10, " ".join(words(4, 30_000)))]
    table = spark.createDataFrame([(i, t, "en") for i, t in rows], DOCUMENTS)
    got = sorted((r["doc_id"] or 0, r["group_id"] or 0, r["kept"]) for r in near_text.near_duplicates(table).collect())
    assert got == [(0, 0, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 3, False), (6, 6, True), (7, 3, False), (8, 6, False),
                   (8, 6, False), (9, 9, True), (10, 10, True)]
    kept = near_text.one_of_each_group(table)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 9, 10]
    assert near_text.near_duplicates(table.limit(0)).count() == 0


def test_many_edited_copies_without_their_original(spark):
    original, draw = words(11, 600), random.Random(12)
    copies = []
    for i in range(300):
        copy = list(original)
        for at in draw.sample(range(600), 7):
            copy[at] = f"edit{i}"
        copies.append(" ".join(copy))
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(copies)], DOCUMENTS)
    bands = {r["doc_id"]: set(r["bands"]) for r in near_text.signatures(table).collect()}
    (_, _, data, bounds), = text.blocks(pa.array(copies), 1 << 24)
    units, rows = near_text.weighted_units(data, bounds)
    sets = [set(units[a:b].tolist()) for a, b in zip(rows, rows[1:])]
    group = list(range(len(copies)))
    for a in range(len(copies)):
        for b in range(a):
            if group[a] != group[b] and bands[a] & bands[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert {r["doc_id"]: r["group_id"] for r in near_text.near_duplicates(table).collect()} == dict(enumerate(group))


def test_components_of_a_long_path_and_a_star(spark):
    path = list(range(100, 160))
    random.Random(5).shuffle(path)
    links = [*zip(path, path[1:]), *[(7, n) for n in range(20, 60)], (3, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {n: 100 for n in path} | {n: 7 for n in (7, *range(20, 60))}


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + draw.normal(size=16) * (0.05 + 0.2 * (i % 3))).tolist()) for i in range(400)]
    rows += [(400, rows[7][1]), (401, rows[7][1]), (402, None), (403, [0.0] * 16), (404, [float("nan")] * 16), (405, [None] * 16), (406, [2 * v for v in rows[7][1]])]
    valid = [(i, np.array(v)) for i, v in rows if i < 402 or i == 406]
    x = np.stack([v / np.linalg.norm(v) for _, v in valid])
    linked = x @ x.T >= 0.95
    least = np.array([i for i, _ in valid])
    for _ in rows:
        least = np.array([least[near].min() for near in linked])
    want = {i: (int(n) - 1, int(c)) for (i, _), n, c in zip(valid, linked.sum(1), least)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = near_vectors(table, block=64).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["n_links"], r["component_id"]) == want.get(r["vec_id"], (0, r["vec_id"]))
        assert r["kept"] == (r["vec_id"] == r["component_id"])


def test_few_cosines_are_computed_between_vectors_that_point_everywhere(monkeypatch):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(4000, 64))
    x[1000:1200] = x[7] + draw.normal(size=(200, 64)) * 0.12
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tree, order = vectors.CoverTree.build(x, np.sqrt(0.1) / 2)
    pairs = []
    cosines = vectors._cosines
    monkeypatch.setattr(vectors, "_cosines", lambda p, q, a, b: pairs.append(len(a)) or cosines(p, q, a, b))
    linked = np.zeros((len(x), len(x)), int)
    for ranges in vectors.dual_traversal(tree, tree, 0.95):
        for a, a_end, b, b_end in zip(*ranges):
            linked[a:a_end, b:b_end] += 1
    assert (linked == (x[order] @ x[order].T >= 0.95)).all()
    assert sum(pairs) < 20 * len(x)


@pytest.mark.parametrize("width", [1, 2, 64])
@pytest.mark.parametrize("sizes", [(1, 500), (700, 1), (700, 900)])
def test_trees_of_different_shapes_give_every_link_once(width, sizes):
    draw = np.random.default_rng(11)
    spread = draw.normal(size=(sizes[0], width))
    close = spread[draw.integers(min(sizes[0], 9), size=sizes[1])] + draw.normal(size=(sizes[1], width)) * 0.15
    (x, p), (y, q) = ((v, vectors.CoverTree.build(v, np.sqrt(0.1) / 2)) for v in (w / np.linalg.norm(w, axis=1, keepdims=True) for w in (spread, close)))
    linked = np.zeros(sizes, int)
    for ranges in vectors.dual_traversal(p[0], q[0], 0.95):
        for a, a_end, b, b_end in zip(*ranges):
            linked[a:a_end, b:b_end] += 1
    assert (linked == (x[p[1]] @ y[q[1]].T >= 0.95)).all()


def test_repeated_passages_equal_brute_force(spark):
    draw = random.Random(6)
    shared = ["".join(draw.choice("abcé \n") for _ in range(n)) for n in (49, 50, 51, 90, 400)]
    rows = [(i, "".join([draw.choice(["", "x", "yz"]) + draw.choice(shared) for _ in range(draw.randrange(4))])) for i in range(60)]
    rows += [(60, None), (61, ""), (3, shared[4]), (None, shared[4]), (62, "a" * 3000), (63, "a" * 60)]
    first: dict[bytes, int] = {}
    for i, t in rows:
        b = (t or "").encode()
        for k in range(len(b) - 49):
            if i is not None:
                first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], i))
    want = []
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if i is not None and first[b[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(b, gone) if not g)
        want.append((-1 if i is None else i, len(b), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()))
    got = repeated_passages(spark.createDataFrame([(i, t, "en") for i, t in rows], DOCUMENTS)).drop("kept_text").collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == sorted(want)


def test_repeated_passages_far_inside_a_long_text(spark):
    draw = random.Random(13)
    shared, filler = draw.randbytes(2500).hex(), draw.randbytes(5 << 20).hex()
    cut = (1 << 23) - 2000
    rows = [(1, shared, "en"), (2, filler[:cut] + shared + filler[cut:] + shared, "en")]
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in repeated_passages(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got[1][:2] == (0, 0) and got[2] == (10_000, 2, hashlib.sha256(filler.encode()).hexdigest())


def test_groups_hold_nearly_all_pairs_that_a_comparison_of_all_finds(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(30):
        origin = [rng.choice(words) for _ in range(rng.randint(40, 300))]
        texts.append(" ".join(origin))
        for _ in range(4):  # copies with some words changed, from nearly equal to unlike
            copy = list(origin)
            for i in rng.sample(range(len(copy)), rng.randint(1, max(1, len(copy) // 25))):
                copy[i] = rng.choice(words)
            texts.append(" ".join(copy))
    runs = [Counter(tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)) for t in texts]
    alike = [(a, b) for a in range(len(texts)) for b in range(a) if sum((runs[a] & runs[b]).values()) >= 0.8 * sum((runs[a] | runs[b]).values())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r["doc_id"]: r["group_id"] for r in near_duplicates(docs).collect()}
    together = sum(group[a] == group[b] for a, b in alike)
    assert len(alike) > 40 and together >= 0.95 * len(alike)
    assert all(a // 5 == group[a] // 5 for a in group)  # texts of different origin never meet


def test_sketches_pass_similar_signatures_only(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 64, (200, near_text.COORDINATES), np.uint64)
    rows = []
    for alike in (1.0, 0.8, 0.5, 0.0):
        other = np.where(rng.random(base.shape) < alike, base, rng.integers(0, 1 << 64, base.shape, np.uint64))
        rows += [(alike, x.tolist(), y.tolist()) for x, y in zip(near_text.sketches(base), near_text.sketches(other))]
    pairs = spark.createDataFrame(rows, "alike double, x array<bigint>, y array<bigint>")
    passed = {r["alike"]: r["n"] for r in pairs.groupBy("alike").agg(F.count_if(near_text.can_be_similar("x", "y", 0.8)).alias("n")).collect()}
    assert passed == {1.0: 200, 0.8: 200, 0.5: 0, 0.0: 0}
