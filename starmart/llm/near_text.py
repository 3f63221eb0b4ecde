"""Near-duplicate documents by DartMinHash.

A document is a weighted set: its runs of five words, each weighing as often as
it occurs.  Darts fall at random on the plane of (element, weight) by rank, one
per unit of area on average, and at the same places for every document because
a hash throws them.  A document sees the darts that hit the part of an element
below its weight, and keeps for each of its coordinates the dart of lowest rank.
Two documents agree on a coordinate with a probability equal to their weighted
Jaccard similarity.  Only as many darts are looked at as coordinates need, so a
long document costs little more than reading it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import text as tx
from starmart.llm.components import connected_components, stored

#: At a similarity of 0.8, some 995 of 1,000 pairs share a band; at 0.6, 3 of 10.
BANDS, BAND_ROWS = 60, 10
#: Coordinates of a signature; each lies in two or three bands, so that long bands don't need long signatures.
COORDINATES = 240
#: Buckets up to this size compare all their pairs at once; larger ones compare every member with the most central one first.
SMALL_BUCKET = 8
#: So many further centres a large bucket gets in the first round after that, and how their number grows with each round.
MORE_CENTRES, GROWTH = 16, 4
#: Bits that a sketch keeps of every coordinate, and coordinates in one of its words.
SKETCH_BITS, WORD = 4, 60
#: Size of the filter for documents that are in any pair.
FILTER_BITS = 1 << 23


def weighted_units(data: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """One hash for every unit of weight: the k-th occurrence of a shingle has the same hash in every document.

    Returns the hashes and the rows' offsets in them.
    """
    shingle, offsets = tx.shingles(tx.tokens(data, bounds), width)
    if not len(shingle):
        return shingle, offsets
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    own = shingle ^ tx.mix(row)  # equal only within a row
    order = np.argsort(own)
    run = np.flatnonzero(np.concatenate(([True], own[order][1:] != own[order][:-1])))
    nth = np.empty(len(own), np.uint64)
    nth[order] = np.arange(len(own)) - np.repeat(run, np.diff(np.append(run, len(own))))
    return np.where(nth > 0, tx.mix(shingle + nth), shingle), offsets


def dart_signatures(units: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """For each row and coordinate the dart (uint64) of lowest rank; rows without units stay 0."""
    rows = len(offsets) - 1
    weight = np.diff(offsets)
    darts = np.zeros((rows, coordinates), np.uint64)
    open_rows = np.flatnonzero(weight)
    wanted = coordinates * (np.log(coordinates) + 4)  # darts per row: all coordinates get one in 98 of 100 rows
    while len(open_rows):
        mine = np.zeros(rows, bool)
        mine[open_rows] = True
        limit = np.where(mine, wanted / np.maximum(weight, 1), 0.0)
        darts[open_rows] = 0
        lowest = np.full(rows * coordinates, np.inf)
        flat = darts.reshape(-1)
        # Ranks of the darts over one unit form a Poisson process: each next one lies an exponential step above.
        # The first step is below the limit only if the hash exceeds a bound, which spares most units a logarithm.
        row = np.repeat(np.arange(rows), weight)
        first = tx.mix(units ^ np.uint64(0xD6E8FEB86659FD93))
        bound = (np.exp(-limit) * 2.0 ** 64).clip(0, 2.0 ** 64 - 2048).astype(np.uint64)
        at = np.flatnonzero((first >= bound[row]) & mine[row])
        dart, row, rank = first[at], row[at], np.zeros(len(at))
        seen: list[tuple[np.ndarray, np.ndarray]] = []
        while len(dart):
            rank = rank - np.log((dart.astype(np.float64) + 1) / 2.0 ** 64)
            near = rank < limit[row]
            dart, row, rank = dart[near], row[near], rank[near]
            thrown = tx.mix(dart + np.uint64(0xA0761D6478BD642F))
            cell = row * coordinates + (thrown % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(lowest, cell, rank)
            best = rank == lowest[cell]
            flat[cell[best]] = thrown[best] | np.uint64(1)
            dart = tx.mix(thrown + np.uint64(0xE7037ED1A0B428DB))
        open_rows = np.flatnonzero((weight > 0) & (darts == 0).any(1))
        wanted *= 2
    return darts


def band_coordinates(bands: int, band_rows: int) -> np.ndarray:
    """The coordinates of every band: cut from as many shuffles of all coordinates as it takes."""
    rng = np.random.default_rng(5)
    shuffles = [rng.permutation(COORDINATES) for _ in range(-(-bands * band_rows // COORDINATES))]
    return np.concatenate(shuffles)[:bands * band_rows].reshape(bands, band_rows)


def sketches(darts: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits of every coordinate, as words of one bit each: all first bits, then all second ones, and so on."""
    place = np.uint64(1) << np.arange(WORD, dtype=np.uint64)
    words = darts.reshape(len(darts), -1, WORD)
    return np.concatenate([((words >> np.uint64(63 - k) & np.uint64(1)) * place).sum(2, dtype=np.uint64) for k in range(SKETCH_BITS)], 1).view(np.int64)


def can_be_similar(x: str, y: str, similarity: float) -> Column:
    """Whether the sketches in columns ``x`` and ``y`` agree as often as texts of ``similarity`` do, less four standard deviations.

    So some 3 of 100,000 pairs of just that similarity are passed over, and fewer of those above it.
    """
    least = similarity - 4 * (similarity * (1 - similarity) / COORDINATES) ** 0.5
    words = COORDINATES // WORD
    unlike = [reduce(Column.bitwiseOR, [F.col(x)[k].bitwiseXOR(F.col(y)[k]) for k in range(word, SKETCH_BITS * words, words)]) for word in range(words)]
    return reduce(Column.__add__, map(F.bit_count, unlike)) <= COORDINATES * (1 - least) * (1 - 0.5 ** SKETCH_BITS)


def signatures(documents: DataFrame, width: int = 5, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """doc_id, a digest of the text (NULL for empty texts), a hash for every band of coordinates and a sketch of all coordinates."""
    chosen = band_coordinates(bands, band_rows)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in tx.blocks(batch["text"], 1 << 19):
                units, offsets = weighted_units(data, bounds, width)
                darts = dart_signatures(units, offsets, COORDINATES)
                key = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(darts), 1))
                for k in range(band_rows):
                    key = tx.mix(key * np.uint64(0x9E3779B97F4A7C15) + darts[:, chosen[:, k]])
                some = np.diff(offsets) > 0
                length = np.where(some, bands, 0)
                keys = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32()), pa.array(key[some].reshape(-1).view(np.int64)))
                sketch = pa.FixedSizeListArray.from_arrays(pa.array(sketches(darts).reshape(-1)), SKETCH_BITS * COORDINATES // WORD).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:end], batch["digest"][first:end], keys, sketch], ["doc_id", "digest", "bands", "sketch"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.when(F.length("text") > 0, F.unhex(F.md5("text"))).alias("digest"))
    return rows.mapInArrow(sign, "doc_id long, digest binary, bands array<bigint>, sketch array<bigint>")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _candidates(leaders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) that share a band: all of them in small buckets, in larger ones those with the most central member.

    A document is central if the buckets it lies in are large.  What copies have
    in common with each other they have from their original, so it is the
    original that meets most of them, and the same one is chosen in every band.
    Also returns the members (bucket, doc_id, centre) of the larger buckets.
    """
    spark = leaders.sparkSession
    member = leaders.select("doc_id", F.explode("bands").alias("bucket"))
    crowded = member.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    member = stored(spark, member.join(crowded, "bucket"), "buckets")
    central = member.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    large = member.where(F.col("size") > SMALL_BUCKET)
    centre = large.join(central, "doc_id").groupBy("bucket").agg(F.max(F.struct("weight", -F.col("doc_id"), "doc_id"))["doc_id"].alias("centre"))
    large = stored(spark, large.join(centre, "bucket").select("bucket", "doc_id", "centre"), "buckets")
    star = large.select(F.col("centre").alias("a"), F.col("doc_id").alias("b"))
    small = member.where(F.col("size") <= SMALL_BUCKET).groupBy("bucket").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    pairs = small.select("ids", F.posexplode("ids").alias("at", "a")).select("a", F.explode(F.slice("ids", F.col("at") + 2, SMALL_BUCKET)).alias("b"))
    return _ordered(star.union(pairs)), large


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(FILTER_BITS))


def _marked(ids: DataFrame) -> np.ndarray:
    """A bit map of FILTER_BITS bits, whatever the number of ``ids``: it keeps most other documents' texts out of the shuffle."""
    found = ids.select(_bit("doc_id").alias("bit")).groupBy(F.shiftright("bit", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(bit % 8 AS int))")).alias("bits")).toArrow()
    marks = np.zeros(FILTER_BITS // 8, np.uint8)
    marks[np.asarray(found["byte"])] = np.asarray(found["bits"])
    return marks


def _unit_sets(documents: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """doc_id and the sorted hashes of all units of weight, for the documents in ``pairs``."""
    spark = documents.sparkSession
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    maybe = spark.sparkContext.broadcast(_marked(ids))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = np.asarray(batch["bit"])
            batch = batch.filter(pa.array(maybe.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1))
            for first, end, data, bounds in tx.blocks(batch["text"], 1 << 19):
                units, at = weighted_units(data, bounds, width)
                short = (units >> np.uint64(32)).astype(np.uint32)
                own = pa.array([np.sort(short[a:b]).tobytes() for a, b in zip(at, at[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:end], own], ["doc_id", "units"])

    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", _bit("doc_id").alias("bit"))
    units = texts.mapInArrow(sets, "doc_id long, units binary").join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("units").alias("units"))
    return stored(spark, units, "shingles")


def _linkable(ids: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """Those of ``ids`` that can be similar to another one, with the numbers of their units and of those that another one has too.

    Units are counted in FILTER_BITS cells, whatever their number.  Units that share a cell count as
    common, so no document that has a similar one is left out.
    """
    spark = units.sparkSession
    own = stored(spark, units.join(ids.distinct(), "doc_id", "left_semi"), "shingles")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(np.frombuffer(x.as_buffer(), np.uint32) % np.uint32(FILTER_BITS)) for x in batch["units"]]
            cell, n = np.unique(np.concatenate(sets), return_counts=True) if sets else [np.zeros(0, np.int64)] * 2
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64)), pa.array(n.astype(np.int64))], ["cell", "n"])

    common = own.select("units").mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    found = common.groupBy(F.shiftright("cell", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(cell % 8 AS int))")).alias("bits")).toArrow()
    marks = np.zeros(FILTER_BITS // 8, np.uint8)
    marks[np.asarray(found["byte"])] = np.asarray(found["bits"])
    shared = spark.sparkContext.broadcast(marks)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, common = [], []
            for x in batch["units"]:
                cell = np.frombuffer(x.as_buffer(), np.uint32) % np.uint32(FILTER_BITS)
                size.append(len(cell))
                common.append(np.count_nonzero(shared.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size, pa.int64()), pa.array(common, pa.int64())], ["doc_id", "units", "common"])

    return own.mapInArrow(keep, "doc_id long, units long, common long").where(F.col("common") >= similarity * F.col("units"))


def _compared(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """``pairs`` with their weighted Jaccard similarity, counted exactly."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch["x"], batch["y"]):
                both = np.concatenate((np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)))
                both.sort(kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                alike.append(common / max(1, len(both) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(alike, pa.float64())], ["a", "b", "alike"])

    joined = (pairs.join(units.select(F.col("doc_id").alias("a"), F.col("units").alias("x")), "a")
              .join(units.select(F.col("doc_id").alias("b"), F.col("units").alias("y")), "b"))
    return stored(units.sparkSession, joined.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, alike double"), "similarities")


def _links(documents: DataFrame, leaders: DataFrame, similarity: float, width: int) -> DataFrame:
    """Pairs (a, b) of at least ``similarity`` that connect whatever all such pairs with a common band connect.

    After the comparison with its most central member, a large bucket can still
    hold several components.  Then more members become centres and are compared
    with those of the other components, until all that have not been a centre
    are in one component.  One minus the similarity is a metric, so two members
    whose distances from the first centre differ too much need no comparison.
    Nor do two that consist too much of what no other member has, or whose
    signatures agree too seldom.
    """
    spark = documents.sparkSession
    pairs, large = _candidates(leaders)
    pairs = stored(spark, pairs, "candidates")
    units = _unit_sets(documents, pairs, width)
    compared = _compared(pairs, units)
    links = compared.where(F.col("alike") >= similarity).select("a", "b")
    both = compared.select(F.col("a").alias("centre"), F.col("b").alias("doc_id"), "alike").union(compared.select(F.col("b"), F.col("a"), "alike"))
    waiting = large.where("doc_id != centre").join(both, ["centre", "doc_id"]).select("bucket", "doc_id", (1 - F.col("alike")).alias("far"))
    waiting = stored(spark, waiting, "buckets")
    centres = MORE_CENTRES
    while True:
        groups = connected_components(links)
        placed = waiting.join(groups, waiting["doc_id"] == groups["id"], "left").select("bucket", "doc_id", "far", F.coalesce("component", "doc_id").alias("component"))
        placed = stored(spark, placed, "buckets")
        mixed = (placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
                 .agg(F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("main")).where("main.n < size")
                 .select("bucket", "size", F.col("main.component").alias("main"), (F.col("size") - F.col("main.n") <= centres).alias("last")))
        # The draw depends on the document only, so buckets with the same members choose the same centres.
        drawn = F.pmod(F.xxhash64("doc_id", F.lit(centres)), F.lit(1 << 30)) * F.col("size") < F.lit(centres << 30)
        placed = stored(spark, placed.join(mixed, "bucket").withColumn("chosen", F.when(F.col("last"), F.col("component") != F.col("main")).otherwise(drawn)), "buckets")
        if placed.isEmpty():
            return links
        if centres == MORE_CENTRES:
            able = _linkable(placed.select("doc_id"), units, similarity).join(leaders.select("doc_id", "sketch"), "doc_id")
            able = stored(spark, able, "linkable")
        placed = placed.join(able, "doc_id")
        centre = placed.where("chosen").select("bucket", F.col("doc_id").alias("a"), F.col("far").alias("far_a"), F.col("component").alias("component_a"),
                                                F.col("units").alias("units_a"), F.col("common").alias("common_a"), F.col("sketch").alias("sketch_a"))
        most = F.least("common", "common_a")  # units that both can have
        near = (F.abs(F.col("far") - F.col("far_a")) <= 1 - similarity + 1e-9) & (most >= similarity * (F.col("units") + F.col("units_a") - most) - 1e-6)
        near &= can_be_similar("sketch", "sketch_a", similarity)
        more = placed.join(centre, "bucket").where((F.col("component") != F.col("component_a")) & near).select("a", F.col("doc_id").alias("b"))
        compared = _compared(stored(spark, _ordered(more), "candidates"), units)
        # A component's members stay linked through its smallest one.
        links = groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(compared.where(F.col("alike") >= similarity).select("a", "b"))
        waiting = placed.where("not last and not chosen").select("bucket", "doc_id", "far")
        if waiting.isEmpty():
            return links
        centres *= GROWTH


def near_duplicates(documents: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """doc_id, group_id (the smallest doc_id of the document's group) and kept for every row of ``documents``.

    Documents are linked if their texts are equal or their runs of ``width`` words have a weighted Jaccard
    similarity of at least ``similarity``; a group holds what links connect, and its document of smallest id is kept.
    Texts shorter than ``width`` words count as one run.  NULL and empty texts are alone in their group.
    Rows that repeat a doc_id share its group.
    """
    spark = documents.sparkSession
    signed = stored(spark, signatures(documents, width), "signatures")
    copies = signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("leader"))
    copies = stored(spark, copies, "leaders")  # read again, so that the joins can split a digest that very many documents share
    leaders = signed.join(copies, "digest").where("doc_id = leader").dropDuplicates(["doc_id"]).select("doc_id", "bands", "sketch")
    links = _links(documents, leaders, similarity, width)
    same_id = signed.join(copies, "digest").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).where("a != b")
    groups = connected_components(links.union(same_id))
    return (signed.select("doc_id").join(groups, signed["doc_id"] == groups["id"], "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("group_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True))))


def one_of_each_group(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` without near-duplicates: of each group the document of smallest doc_id stays, with all its columns.

    Of rows that repeat a doc_id, the one with the smallest values stays.  Rows without a doc_id all stay.
    """
    spark = documents.sparkSession
    groups = stored(spark, near_duplicates(documents, similarity), "groups")
    gone = stored(spark, groups.where("not kept").select("doc_id").distinct(), "groups")
    rest = documents.join(gone, documents["doc_id"].cast("long") == gone["doc_id"], "left_anti")
    again = stored(spark, groups.where("doc_id is not null and kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "groups")
    if again.isEmpty():
        return rest
    same = rest["doc_id"].cast("long") == again["doc_id"]
    one = rest.join(again, same, "left_semi").groupBy(F.col("doc_id").alias("_id")).agg(F.min(F.struct("*")).alias("row")).select("row.*")
    return rest.join(again, same, "left_anti").unionByName(one)
