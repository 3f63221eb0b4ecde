"""A Merkle manifest of a dataset: one root digest, and proofs that documents belong to it.

Every document is a leaf.  The leaves of a source, in order of doc_id, form a
tree in which each node has three children, and the roots of all sources,
in order of source, form the tree above them.  Anyone who holds the root can
check one document with the digests beside its path.

Trees are built in blocks of neighbouring leaves, so a source of any size is
spread over many tasks.  To prove all its documents, a block asks only for the
nodes that it can't derive from its own leaves, fetches them once, and writes
the proof of every leaf from there.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import stored
from starmart.operators.relational import with_position

_CHILDREN = 3
#: Levels of the tree within a block of leaves.
_LEVELS = 7
_BLOCK = _CHILDREN ** _LEVELS
#: Number of the tree over all sources; those of the sources count from 1.
_TOP = 0

_NODES = "tree long, level int, index long, n long, digest string"


def leaf_digest(text: str | Column = "text") -> Column:
    """SHA-256 of doc_id, source, lang, n_chars and ``text``: each as its length in bytes, a colon and its value, or ``-`` for NULL."""
    def field(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, ("doc_id", "source", "lang", "n_chars", text))), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _height(n: int) -> int:
    """Levels above ``n`` leaves."""
    height = 0
    while n > 1:
        n, height = -(-n // _CHILDREN), height + 1
    return height


def _levels(nodes: Sequence[str], levels: int) -> list[list[str]]:
    """Some neighbouring nodes and ``levels`` levels above them."""
    found = [list(nodes)]
    for _ in range(levels):
        below = found[-1]
        found.append([_digest("".join(below[i:i + _CHILDREN])) for i in range(0, len(below), _CHILDREN)])
    return found


def missing_nodes(first: int, last: int, n: int) -> Iterator[tuple[int, int]]:
    """(level, index) of all nodes that the proofs of leaves ``first`` to ``last`` need and that don't follow from these leaves."""
    level = 0
    while n > 1:
        begin = first - first % _CHILDREN
        end = min(last - last % _CHILDREN + _CHILDREN, n)
        yield from ((level, i) for i in [*range(begin, first), *range(last + 1, end)])
        first, last, n, level = first // _CHILDREN, last // _CHILDREN, -(-n // _CHILDREN), level + 1


def fold_proof(leaf: str, proof: Sequence[Mapping[str, str]]) -> str:
    """The root that follows from a leaf's digest and its proof."""
    for level in proof:
        leaf = _digest(level["before"] + leaf + level["after"])
    return leaf


def _numbered_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their tree, the trees' number, their index in the tree and its size ``n``."""
    order = [F.asc_nulls_first(c) for c in ("source", "doc_id", "leaf")]
    row = F.monotonically_increasing_id()  # the task in its upper bits, the row in its lower 33
    ordered = stored(leaves.sparkSession, leaves.orderBy(*order).withColumns({"task": F.shiftright(row, 33), "nth": row.bitwiseAND((1 << 33) - 1)}), "leaves")
    runs = ordered.groupBy("source", "task").agg(F.min("nth").alias("first"), F.count("*").alias("rows"))
    source = Window.partitionBy("source")
    before = F.sum("rows").over(source.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumns({"before": F.coalesce(before, F.lit(0)), "n": F.sum("rows").over(source)})
    trees = with_position(ordered.select("source").distinct(), [F.asc_nulls_first("source")], "tree").withColumnRenamed("source", "of")
    runs = runs.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("task").alias("in"), F.col("tree").cast("long").alias("tree"), "first", "before", "n")
    return ordered.join(runs, (F.col("task") == F.col("in")) & F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "tree", (F.col("nth") - F.col("first") + F.col("before")).alias("index"), "n", "leaf", "presented")


def _block(index: str = "index") -> Column:
    return F.floor(F.col(index) / _BLOCK).alias("block")


def _upper_nodes(nodes: DataFrame, n: int) -> DataFrame:
    """``nodes`` of one level, and all above them, of trees that have at most ``n`` nodes on this level."""
    def above(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("index")
        tree, level, index, total = (int(group[c].iloc[0]) for c in ("tree", "level", "index", "n"))
        rows, width = [], -(-total // _CHILDREN ** level)
        for up, digests in enumerate(_levels(group["digest"], min(_LEVELS, _height(width)))[1:], 1):
            rows += [(tree, level + up, index // _CHILDREN ** up + i, total, d) for i, d in enumerate(digests)]
        return pd.DataFrame(rows, columns=["tree", "level", "index", "n", "digest"])

    found = nodes
    while n > 1:
        nodes = stored(nodes.sparkSession, nodes.groupBy("tree", "level", _block()).applyInPandas(above, _NODES), "nodes")
        found = found.unionByName(nodes)
        top = nodes.groupBy("tree").agg(F.max("level").alias("top")).withColumnRenamed("tree", "of")
        nodes = nodes.join(top, (F.col("tree") == F.col("of")) & (F.col("level") == F.col("top"))).drop("of", "top")
        n = -(-n // _BLOCK)
    return found


def dataset_proofs(documents: DataFrame, presented: Column | None = None, with_proof: bool = False) -> DataFrame:
    """Each document's place in the manifest, and whether it passes as it is presented.

    ``presented`` is the ``leaf_digest`` of the documents as someone shows
    them; by default they are unchanged.  One row per document: doc_id; leaf;
    subroot (of its source); root; proof_sha256 (digest of all digests beside
    its path, from below, left to right); folded_root (what its presented
    digest and the proof give); verified (that this is the root); and, if
    ``with_proof``, proof: for each level the digests before and after.

    A NULL source is a source of its own and comes first, as do NULL doc_ids.
    Rows with equal doc_ids are leaves side by side.  Columns other than the
    five in a leaf are ignored.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    leaves = stored(spark, documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), leaf_digest().alias("leaf"),
                              (leaf_digest() if presented is None else presented).alias("presented")), "digests")  # texts are read once
    leaves = stored(spark, _numbered_leaves(leaves), "numbered-leaves")
    sizes = leaves.groupBy("tree").agg(F.max("n").alias("n"))
    largest, sources = sizes.agg(F.coalesce(F.max("n"), F.lit(0)), F.count("*")).first()

    def block_root(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("index")
        tree, index, n = (int(group[c].iloc[0]) for c in ("tree", "index", "n"))
        level = min(_LEVELS, _height(n))
        return pd.DataFrame({"tree": [tree], "level": [level], "index": [index // _BLOCK], "n": [n], "digest": _levels(group["leaf"], level)[-1]})

    roots = stored(spark, leaves.select("tree", "index", "n", "leaf").groupBy("tree", _block()).applyInPandas(block_root, _NODES), "nodes")
    nodes = _upper_nodes(roots, -(-largest // _BLOCK))
    highest = nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    subroots = highest.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(0).alias("level"), (F.col("tree") - 1).alias("index"),
                              F.lit(sources).cast("long").alias("n"), "digest")
    top = _upper_nodes(stored(spark, subroots, "nodes"), sources)
    root = top.agg(F.max_by("digest", "level")).first()[0]

    def wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tree, n, block in zip(batch["tree"].tolist(), batch["n"].tolist(), batch["block"].tolist()):
                last = min((block + 1) * _BLOCK, n) - 1
                rows += [(tree, block, tree, level, i) for level, i in missing_nodes(block * _BLOCK, last, n)]
                rows += [(tree, block, _TOP, level, i) for level, i in missing_nodes(tree - 1, tree - 1, sources)]
            yield pd.DataFrame(rows, columns=["for_tree", "block", "tree", "level", "index"])

    blocks = sizes.select("tree", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / _BLOCK))).alias("block"))
    fetched = (blocks.mapInPandas(wanted, "for_tree long, block long, tree long, level int, index long")
               .join(nodes.unionByName(top).drop("n"), ["tree", "level", "index"])
               .select(F.col("for_tree"), "block", (F.col("tree") == _TOP).alias("top"), "level", "index", "digest"))

    def prove(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("index")
        tree, first, n = (int(own[c].iloc[0]) for c in ("tree", "index", "n"))
        levels = _levels(own["leaf"], min(_LEVELS, _height(n)))
        beside = []  # for each level in the block, the digests before and after every node
        for nodes_here in levels[:-1]:
            runs = [nodes_here[i:i + _CHILDREN] for i in range(0, len(nodes_here), _CHILDREN)]
            beside.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
        digests = {(t, level, i): d for t, level, i, d in zip(others["top"], others["level"], others["index"], others["digest"])}
        path, subroot = [], levels[-1][0]
        for top_tree, level, index, height in ((False, len(levels) - 1, first // _BLOCK, _height(n)), (True, 0, tree - 1, _height(sources))):
            while level < height:
                run = [digests.get((top_tree, level, index - index % _CHILDREN + i), "") for i in range(_CHILDREN)]
                place = index % _CHILDREN
                path.append(("".join(run[:place]), "".join(run[place + 1:])))
                if not top_tree:
                    subroot = _digest(path[-1][0] + subroot + path[-1][1])
                index, level = index // _CHILDREN, level + 1
        rows = []
        for i, (doc_id, leaf, shown) in enumerate(zip(own["doc_id"], own["leaf"], own["presented"])):
            proof = [level[i // _CHILDREN ** k] for k, level in enumerate(beside)] + path
            for before, after in proof:
                shown = _digest(before + shown + after)
            row = (doc_id, leaf, subroot, root, _digest("".join([x for pair in proof for x in pair])), shown, shown == root)
            rows.append(row + ([{"before": a, "after": b} for a, b in proof],) if with_proof else row)
        out = pd.DataFrame(rows, columns=names)
        return out.astype({"doc_id": "Int64"})

    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", *["proof"] * with_proof]
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return leaves.withColumn("block", _block()).groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "block")).applyInPandas(
        prove, schema + ", proof array<struct<before: string, after: string>>" * with_proof)
