"""Embeddings that nearly point the same way, found exactly with cover trees.

On the unit sphere a cosine of at least c is a distance of at most
sqrt(2 - 2c).  Vectors are dealt into blocks of bounded size; each block gets a
cover tree, whose nodes lie in balls that halve from level to level.  Two trees
are walked together: a pair of nodes is dropped if their balls are too far apart
for any link, taken whole if every point of one is near every point of the
other, and else replaced by the pairs of their children.  Where two nodes have
many children, a matrix product in single precision drops most pairs first: it
measures distances along the few directions in which the points differ most,
and no distance is longer there than between the points themselves.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, stored
from starmart.llm.text import ragged

_SLACK = 1e-7
#: Pairs of nodes looked at together.
_BATCH = 1 << 22
#: Directions along which many pairs of nodes are measured first, and the most that single precision can add to a squared distance there.
_DIRECTIONS, _ROUNDING = 21, 2e-4


@dataclass
class Level:
    """Nodes of one level: their points ``first`` to ``last``, of which the first is the centre, and the covering ``radius``.

    Node i of the level above has the nodes ``child[i]`` to ``child[i + 1]`` of this one.
    """

    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    child: np.ndarray


def _products(x: np.ndarray, y: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of the rows i of ``x`` and j of ``y`` with x[i] @ y[j] >= ``least``."""
    # Small tiles in the same memory stay in the processor's cache.
    height, width = 128, 2048
    product, enough = np.empty(height * width, np.float32), np.empty(height * width, bool)
    found, waiting = [], 0
    for j in range(0, len(y), width):
        columns = y[j:j + width].T
        for i in range(0, len(x), height):
            rows = x[i:i + height]
            n = len(rows) * columns.shape[1]
            np.matmul(rows, columns, out=product[:n].reshape(len(rows), -1))
            row, column = np.divmod(np.flatnonzero(np.greater_equal(product[:n], least, out=enough[:n])), columns.shape[1])
            found.append((row + i, column + j))
            waiting += len(row)
            if waiting >= height * width:
                yield tuple(map(np.concatenate, zip(*found)))
                found, waiting = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*found)))


def _cover(x: np.ndarray, group: np.ndarray, radius: float) -> list[np.ndarray]:
    """``group`` split into balls: a point that no earlier centre covers is a centre, others join the first that covers them."""
    least, balls = 1 - radius * radius / 2, []
    while len(group):
        ahead = group[:256]
        near = x[ahead] @ x[ahead].T >= least
        centres: list[int] = []
        for i in range(len(ahead)):
            if not near[i, centres].any():
                centres.append(i)
        owner = np.full(len(group), len(centres))
        for centre, point in _products(x[ahead[centres]], x[group], least):
            np.minimum.at(owner, point, centre)
        owner[centres] = np.arange(len(centres))
        order = np.argsort(owner, kind="stable")
        *found, group = np.split(group[order], np.searchsorted(owner[order], np.arange(1, len(centres) + 1)))
        balls += found
    return balls


@dataclass
class CoverTree:
    """``points`` in depth-first order and the levels from coarse to fine; the last level holds single points."""

    points: np.ndarray
    levels: list[Level]

    @classmethod
    def build(cls, x: np.ndarray, finest: float) -> tuple[CoverTree, np.ndarray]:
        """The tree, with balls of radius 1, 1/2, ... down to at most ``finest``, and the order of its points in ``x``."""
        groups, radius, nested, short = [np.arange(len(x))], 1.0, [], x.astype(np.float32)
        while True:
            split = [[group] if len(group) == 1 else _cover(short, group, radius) for group in groups]
            groups = [ball for balls in split for ball in balls]
            nested.append(([len(balls) for balls in split], [len(ball) for ball in groups]))
            if radius <= finest:
                break
            radius /= 2
        nested.append((nested[-1][1], [1] * len(x)))
        order = np.concatenate(groups)
        points, levels = x[order], []
        for children, sizes in nested:
            last = np.cumsum(sizes)
            first = last - sizes
            centre = np.repeat(first, sizes)  # a ball's first point stays first on every finer level
            away = np.sqrt(np.maximum(0, 2 - 2 * _cosines(points, points, np.arange(len(x)), centre)))
            away[first] = 0
            levels.append(Level(*(a.astype(np.int32) for a in (first, last)), np.maximum.reduceat(away, first), np.concatenate(([0], np.cumsum(children))).astype(np.int32)))
        return cls(points, levels), order


def _cosines(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the pairs (x[a], y[b])."""
    return np.concatenate([np.einsum("ij,ij->i", x[a[i:i + 8192]], y[b[i:i + 8192]]) for i in range(0, len(a), 8192)] or [np.zeros(0)])


def _shadows(p: CoverTree, q: CoverTree) -> tuple[np.ndarray, np.ndarray]:
    """The points of both trees along the directions in which those of ``q`` differ most."""
    some = q.points[::len(q.points) // 4096 + 1]  # any directions are right, the best only drop more
    some = some - some.mean(0)
    directions = np.linalg.eigh(some.T @ some)[1][:, -_DIRECTIONS:]
    return p.points @ directions, q.points @ directions


def _walked_levels(p: CoverTree, q: CoverTree) -> list[tuple[Level, Level]]:
    """The levels of both trees, without wide balls that spare too few comparisons: those of which the next level has less than four times the pairs."""
    levels = list(zip(p.levels, q.levels))
    for i in range(len(levels) - 3, -1, -1):
        (a, b), (c, d) = levels[i:i + 2]
        if len(c.first) * len(d.first) < 4 * len(a.first) * len(b.first):
            levels[i:i + 2] = [(replace(c, child=c.child[a.child]), replace(d, child=d.child[b.child]))]
    return levels


def _child_pairs(u: Level, v: Level, shadows: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of pairs of children of the node pairs (a, b), without most of those that are too far apart."""
    na, nb = (u.child[a + 1] - u.child[a]).astype(np.int64), (v.child[b + 1] - v.child[b]).astype(np.int64)
    many = na * nb > 1 << 16
    for i, j in zip(a[many], b[many]):
        rows, columns = slice(u.child[i], u.child[i + 1]), slice(v.child[j], v.child[j + 1])
        x, y, reach, radius = shadows[0][u.first[rows]], shadows[1][v.first[columns]], limit + u.radius[rows], v.radius[columns]
        # (reach + radius)^2 - |x - y|^2 as one product of a row and a column.
        left = np.column_stack((2 * x, reach ** 2 - (x * x).sum(1), 2 * reach, np.ones(len(x)))).astype(np.float32)
        right = np.column_stack((y, np.ones(len(y)), radius, radius ** 2 - (y * y).sum(1))).astype(np.float32)
        for row, column in _products(left, right, -_ROUNDING):
            yield row + u.child[i], column + v.child[j]
    a, b, na, nb = a[~many], b[~many], na[~many], nb[~many]
    n = na * nb
    batch = np.cumsum(n) // _BATCH
    for k in np.split(np.arange(len(a)), np.flatnonzero(np.diff(batch)) + 1):
        pair = np.repeat(k, n[k])
        at = ragged(np.zeros(len(k), np.int64), n[k])
        yield u.child[a[pair]] + at // nb[pair], v.child[b[pair]] + at % nb[pair]


def dual_traversal(p: CoverTree, q: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ranges (first a, last a, first b, last b) of points such that each a links with each b; every link is in exactly one of them."""
    limit, shadows, levels = np.sqrt(2 - 2 * cosine), _shadows(p, q), _walked_levels(p, q)

    def below(depth: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        u, v = levels[depth]
        for a, b in _child_pairs(u, v, shadows, a, b, limit):
            cosines = _cosines(p.points, q.points, u.first[a], v.first[b])
            if depth + 1 == len(levels):
                whole, some = cosines >= cosine, np.zeros(len(a), bool)
            else:
                away, reach = np.sqrt(np.maximum(0, 2 - 2 * cosines)), u.radius[a] + v.radius[b]
                whole = away + reach <= limit - _SLACK
                some = ~whole & (away <= limit + reach + _SLACK)
            yield u.first[a[whole]], u.last[a[whole]], v.first[b[whole]], v.last[b[whole]]
            if some.any():
                yield from below(depth + 1, a[some], b[some])

    yield from below(0, np.zeros(1, np.int64), np.zeros(1, np.int64))


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index connected with each of ``n`` points."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        np.minimum.at(new, label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(p: dict, q: dict, same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ids, how many vectors each links with in the other block, and an id it is connected with."""
    n, m = len(p["ids"]), len(q["ids"])
    ids, shift = (p["ids"], 0) if same else (np.concatenate((p["ids"], q["ids"])), n)
    counts, ties, waiting = [np.zeros(n + 1), np.zeros(m + 1)], [], 0
    total = [np.concatenate(([0], np.cumsum(t["copies"]))) for t in (p, q)]
    for a, a_end, b, b_end in dual_traversal(p["tree"], q["tree"], cosine):
        for k, (first, last, other, end) in enumerate(((a, a_end, b, b_end), (b, b_end, a, a_end))):
            gain = total[1 - k][end] - total[1 - k][other]
            np.add.at(counts[k], first, gain)
            np.subtract.at(counts[k], last, gain)
            # All points of a range link with the same points: each is tied to the first, once for all pairs of the range.
            wide = last - first > 1
            start, size = np.unique(np.stack((first[wide], last[wide] - first[wide])), axis=1).astype(np.int64)
            ties.append((np.repeat(start, size) + k * shift, ragged(start, size) + k * shift))
        ties.append((a, b + shift))
        waiting += len(a)
        if waiting > _BATCH:
            ties, waiting = [(np.arange(len(ids)), _spanning(len(ids), *map(np.concatenate, zip(*ties))))], 0
    label = _spanning(len(ids), *map(np.concatenate, zip(*ties)))
    counts = [np.cumsum(c)[:-1] for c in counts]
    found = counts[0] if same else np.concatenate(counts)
    some = found > 0
    return ids[some], found[some].astype(np.int64), ids[label][some]


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` as unit vectors in double precision."""
    x = x.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _plant(table: pa.Table, cosine: float) -> bytes:
    """The cover tree of a block with its ids and copies; vectors travel in single precision if that holds them exactly."""
    x = np.array(table["embedding"].combine_chunks().flatten()).reshape(table.num_rows, -1)
    tree, order = CoverTree.build(_unit(x), np.sqrt(2 - 2 * cosine) / 2)
    with np.errstate(over="ignore"):
        short = x.astype(np.float32)
    tree.points = (short if (short == x).all() else x)[order]
    return pickle.dumps({"tree": tree, "ids": np.array(table["id"])[order], "copies": np.array(table["copies"])[order]})


def _unpack(packed: pa.Scalar) -> dict:
    block = pickle.loads(packed.as_buffer())
    block["tree"].points = _unit(block["tree"].points)
    return block


def near_vectors(embeddings: DataFrame, cosine: float = 0.95, block: int = 32768) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``embeddings`` (vec_id, embedding).

    Vectors are linked if their cosine, in double precision, is at least ``cosine``.  NULL and zero vectors and those
    with a NULL or non-finite component link with nothing.  ``component_id`` is the smallest vec_id reachable by links.
    Equal vectors are compared once.  Vectors of different lengths do not link.
    Blocks hold about ``block`` vectors each, and every two blocks of equal length meet in a task: larger blocks are
    sent less often and need more memory.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    valid = rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    leaders = stored(spark, valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("width", F.size("embedding")), "vectors")
    blocks = leaders.groupBy("width").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    # One row for each length of vectors, so it is small whatever the number of vectors.
    dealt = leaders.join(F.broadcast(blocks), "width").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    def plant(table: pa.Table) -> pa.Table:
        return table.select(["width", "blocks", "block"]).slice(0, 1).append_column("packed", pa.array([_plant(table, cosine)], pa.binary()))

    trees = stored(spark, dealt.groupBy("width", "block").applyInArrow(plant, "width int, blocks int, block int, packed binary"), "trees")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sides = trees.select("width", "block", other.alias("other"), "packed").select("width", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "packed")

    def walk(table: pa.Table) -> pa.Table:
        same = table["a"][0] == table["b"][0]
        if not same and table.num_rows < 2:  # the other block is empty
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "tied": pa.array([], pa.int64())})
        x = _unpack(table["packed"][0])
        ids, counts, tied = _links(x, x if same else _unpack(table["packed"][1]), same, cosine)
        return pa.table({"id": ids, "links": counts, "tied": tied})

    found = stored(spark, sides.groupBy("width", "a", "b").applyInArrow(walk, "id long, links long, tied long"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    members = valid.join(leaders, "embedding").select("vec_id", "id")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("tied").alias("b")))
    linked = (members.join(links, "id").join(components.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
              .groupBy("vec_id").agg(F.max(F.col("links") - 1).alias("links"), F.min(F.coalesce("component", "id")).alias("component")))
    return (rows.join(linked, "vec_id", "left").select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
