"""Proofs of a dataset manifest against trees built by hand; all rows are made up for the test."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from starmart.llm import manifest
from starmart.llm.manifest import dataset_proofs, fold_proof, leaf_digest, missing_nodes

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """Root, and for every leaf the digests beside its path, of a tree built level by level."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            run = p - p % 3
            beside[i] += [n for k, n in enumerate(nodes[run:run + 3], run) if k != p]
            place[i] = p // 3
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0)) for s in sources}
    below = {s: tree([leaf(*r[:5]) for r in g]) for s, g in groups.items()}
    root, above = tree([below[s][0] for s in sources])
    return {r[0]: (leaf(*r[:5]), below[s][0], root, digest("".join(below[s][1][i] + above[k]))) for k, s in enumerate(sources) for i, r in enumerate(groups[s])}


def made_up_rows():
    sizes = {None: 4, "": 1, "é": 2, "a": 3, "b": 30, "B": 9, "hot": 250}
    rows = [(f"{s}{i}", s) for s, n in sizes.items() for i in range(n)]
    return [(k * 7 % 1009, None if k % 11 == 3 else f"line {t}\nnext é" * (k % 3), "en" if k % 5 else None, s, k, "a column that is not part of a leaf")
            for k, (t, s) in enumerate(rows)]


def test_proofs_equal_a_tree_built_level_by_level(spark, monkeypatch):
    monkeypatch.setattr(manifest, "_LEVELS", 2)  # so that small sources have many blocks
    monkeypatch.setattr(manifest, "_BLOCK", 9)
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    without_breaks = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = dataset_proofs(documents, leaf_digest(without_breaks), with_proof=True).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found} == expected(rows)
    texts = {r[0]: r for r in rows}
    for r in found:
        doc_id, text, lang, source, n_chars, _ = texts[r["doc_id"]]
        changed = text is not None and "\n" in text and doc_id % 2 == 0
        shown = leaf(doc_id, text.replace("\n", "") if changed else text, lang, source, n_chars)
        assert r["verified"] is not changed and r["folded_root"] == fold_proof(shown, r["proof"])
        assert fold_proof(r["leaf"], r["proof"]) == r["root"]


def test_one_document_repeated_rows_and_an_empty_table(spark):
    one = spark.createDataFrame([(None, None, None, None, None, "x")], DOCUMENTS)
    row = dataset_proofs(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("-----") and row["proof_sha256"] == digest("") and row["verified"]
    twice = dataset_proofs(one.union(one)).collect()
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0]["root"] == digest(2 * digest("-----"))
    assert dataset_proofs(one.limit(0)).count() == 0


def test_missing_nodes_are_those_that_do_not_follow():
    for n in (1, 2, 3, 10, 28, 100):
        for first in range(0, n, 4):
            for last in range(first, n, 3):
                known = {(0, i) for i in range(first, last + 1)} | (asked := set(missing_nodes(first, last, n)))
                level, width = 0, n
                while width > 1:  # every run on the way up is complete, and nothing asked for could be derived
                    parents = {i // 3 for l, i in known - asked if l == level}
                    assert all((level, i) in known for p in parents for i in range(3 * p, min(3 * p + 3, width)))
                    level, width = level + 1, -(-width // 3)
                    assert not any((level, p) in asked for p in parents)
                    known |= {(level, p) for p in parents}
