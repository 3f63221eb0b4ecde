"""Passages that repeat across documents, removed byte by byte with a generalised suffix array.

Every window of ``length`` bytes belongs to the smallest of the short substrings
it holds (its anchor), and windows of equal text have equal anchors.  So runs of
windows with one anchor can be dealt out by it, as short segments, and equal
windows meet in one bucket.

A bucket sorts the suffixes of its segments column by column: it starts with the
empty suffixes and in each round puts one more symbol before every segment's
last one.  The order of the longer suffixes follows from the Burrows-Wheeler
transform of the shorter ones by one stable pass, and so do the common prefixes.
Every round reads and writes its columns in sequence.  The segments come from
Spark's shuffle files, so no task holds more than its bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import text as tx
from starmart.llm.components import stored

_ANCHOR = 20
_PLACE_BITS = 23


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor hash and the anchor's place in the first window, of each run of windows with one anchor.

    A run has at most ``length - 19`` windows.  Texts with more bytes than a place has values are read in pieces
    that overlap by ``length - 1`` bytes, so each window is in one piece.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none.astype(np.uint64), none
    piece = 1 << _PLACE_BITS
    if len(data) > piece:
        parts = []
        for begin in range(0, len(data) - length + 1, piece - length + 1):
            first, *rest = anchored_runs(data[begin:begin + piece], np.clip(bounds - begin, 0, min(piece, len(data) - begin)), length)
            parts.append((first + begin, *rest))
        return tuple(np.concatenate(x) for x in zip(*parts))
    at = np.arange(len(data) - _ANCHOR + 1)
    place = np.uint64(piece - 1)
    hashes = tx.span_hashes(data, at, at + _ANCHOR) & ~place | at.astype(np.uint64)  # equal anchors: the first one counts
    least, width, wanted = hashes, 1, length - _ANCHOR + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    size = np.diff(bounds)
    starts = tx.ragged(bounds[:-1], np.maximum(size - length + 1, 0))  # windows within one row
    chosen = least[starts]
    new = np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1))) if len(starts) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    inside = (chosen[first] & place).astype(np.int64) - starts[first]
    return starts[first], np.diff(np.append(first, len(starts))), tx.mix(chosen[first] >> np.uint64(_PLACE_BITS)), inside


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, length and common prefix with the one before, of all suffixes of the segments in order."""
    m = len(starts)
    empty = np.arange(m, dtype=np.int32)
    segment, size, common = empty, np.zeros(m, np.int16), np.zeros(m, np.uint8)
    for _ in range(int((ends - starts).max(initial=0))):
        before = ends[segment] - size - 1  # the symbol before each suffix: the transform
        some = np.flatnonzero(before >= starts[segment])
        symbol = data[before[some]]
        order = np.argsort(symbol, kind="stable")
        some, symbol = some[order], symbol[order]
        # Two neighbours with one first symbol share what all suffixes between the old places share, and that symbol.
        shared = np.minimum.reduceat(np.append(common, 0), some + 1)[:-1] + 1
        shared = np.concatenate(([0], np.where(symbol[1:] == symbol[:-1], shared, 0))).astype(np.uint8)
        segment, size = np.concatenate((empty, segment[some])), np.concatenate((np.zeros(m, np.int16), size[some] + np.int16(1)))
        common = np.concatenate((np.zeros(m, np.uint8), shared))
    return segment, size, common


def _shared(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    _, group, size = np.unique(values, return_inverse=True, return_counts=True)
    return size[group] > 1


def _group_cuts(groups: np.ndarray, size: int = 2000) -> np.ndarray:
    """Where to split sorted ``groups`` into parts of about ``size`` that keep each group whole: small columns stay in the processor's cache."""
    begins = np.flatnonzero(np.diff(groups)) + 1
    part = begins // size
    return begins[np.flatnonzero(np.diff(part)) + 1]


def earliest_windows(data: np.ndarray, starts: np.ndarray, windows: np.ndarray, anchor: np.ndarray, inside: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """For each segment a bit mask of its windows whose text also starts in a document of smaller id."""
    ends = starts + windows + length - 1
    _, example, same = np.unique(tx.span_hashes(data, starts, ends) ^ anchor, return_index=True, return_inverse=True)
    least = np.full(len(example), np.iinfo(np.int64).max)
    np.minimum.at(least, same, doc)
    first = np.repeat(least[:, None], length - _ANCHOR + 1, 1)  # of each distinct segment's windows, the smallest doc_id
    # A window holds its anchor and at least half of the rest on one side of it.  Segments that share neither
    # side with another text have no window in common with one and need no sorting.
    half = (length - _ANCHOR + 1) // 2
    begin, end, at = starts[example], ends[example], starts[example] + inside[example]
    left = np.where(at - half >= begin, tx.span_hashes(data, np.maximum(at - half, begin), at), np.arange(len(at), dtype=np.uint64))
    right = np.where(at + _ANCHOR + half <= end, tx.span_hashes(data, at, np.minimum(at + _ANCHOR + half, end)), np.arange(len(at), dtype=np.uint64))
    _, group = np.unique(anchor[example], return_inverse=True)
    several = np.flatnonzero(_shared(left ^ anchor[example]) | _shared(right ^ anchor[example]))
    several = several[np.argsort(group[several], kind="stable")]
    for part in np.split(several, _group_cuts(group[several])):
        segment, size, common = sorted_suffixes(data, starts[example[part]], ends[example[part]])
        long = np.flatnonzero(size >= length)
        # A shorter suffix in between ends any common prefix of this length, so neighbours suffice.
        run = np.cumsum(common[long] < length) - 1
        distinct = part[segment[long]]
        earliest = np.full(len(long), np.iinfo(np.int64).max)
        np.minimum.at(earliest, run, least[distinct])
        first[distinct, windows[example[distinct]] + length - 1 - size[long]] = earliest[run]
    bits = np.uint64(1) << np.arange(first.shape[1]).astype(np.uint64)
    mask = np.zeros(len(starts), np.uint64)
    for k in range(first.shape[1]):
        mask |= np.where((first[same, k] < doc) & (k < windows), bits[k], np.uint64(0))
    return mask


def repeated_passages(documents: DataFrame, length: int = 50, filter_bits: int = 1 << 28) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 for every row of ``documents``, and the text that is kept.

    A byte of the UTF-8 text goes if a string of ``length`` bytes (at most 80) covers it that also starts in a document of smaller
    doc_id.  Matches never cross documents, and are judged on the input.  NULL is the empty text.  A NULL doc_id is smaller
    than none and larger than none.  What is kept can end within a character; ``kept_text`` replaces its rest by U+FFFD.
    A filter of ``filter_bits`` bits, the same size for any input, spares anchors of one document the shuffle.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.hash(F.coalesce("text", F.lit(""))).alias("digest"))  # tells rows apart that repeat a doc_id
    known = rows.where("doc_id is not null")
    volume = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 16 + volume // (4 << 20)
    slice_bits = np.uint64(-(-filter_bits // buckets) // 8 * 8 + 8)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in tx.blocks(batch["text"]):
                anchor = anchored_runs(data, bounds, length)[2]
                bucket = anchor % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1).astype(np.uint64))
                short = (anchor >> np.uint64(32)).astype(np.uint32)[order]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets), pa.int32()), pa.array([short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["bucket", "anchors"])

    def shared(table: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(table["anchors"].to_pylist()), np.uint32).copy()
        found.sort()
        twice = found[1:][found[1:] == found[:-1]]
        bits = np.zeros(int(slice_bits), bool)
        bits[twice.astype(np.uint64) % slice_bits] = True
        return pa.table({"bucket": table["bucket"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    found = known.select("text").mapInArrow(anchors, "bucket int, anchors binary").groupBy("bucket").applyInArrow(shared, "bucket int, bits binary").toArrow()
    seen = np.zeros((buckets, int(slice_bits) // 8), np.uint8)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"]):
        seen[bucket] = np.frombuffer(bits.as_buffer(), np.uint8)
    repeated = spark.sparkContext.broadcast(seen)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = np.asarray(batch["doc_id"]), np.asarray(batch["digest"])
            for row, _, data, bounds in tx.blocks(batch["text"]):
                start, windows, anchor, inside = anchored_runs(data, bounds, length)
                bucket, bit = anchor % np.uint64(buckets), (anchor >> np.uint64(32)) % slice_bits
                kept = np.flatnonzero(repeated.value[bucket, bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1)
                kept = kept[np.argsort(bucket[kept], kind="stable")]
                own = np.searchsorted(bounds, start[kept], "right") - 1
                # What an earlier text of this block holds too is settled here; only the first of equal segments is sent.
                same = tx.span_hashes(data, start[kept], start[kept] + windows[kept] + length - 1) ^ anchor[kept]
                _, group = np.unique(same, return_inverse=True)
                least = np.full(len(kept), np.iinfo(np.int64).max)
                np.minimum.at(least, group, ids[row + own])
                later = ids[row + own] > least[group]
                at, doc = kept[later], own[later]
                settled = np.stack([ids[row + doc], digests[row + doc], start[at] - bounds[doc], (1 << windows[at]) - 1])
                kept, own = kept[~later], own[~later]
                yield pa.RecordBatch.from_arrays([pa.array([int(ids[row] % buckets)], pa.int32()), *[pa.array([b""], pa.binary())] * 6, pa.array([settled.T.tobytes()], pa.binary())], _SEGMENT)
                cuts = np.searchsorted(bucket[kept], np.arange(buckets + 1).astype(np.uint64))
                packed = []
                some = np.flatnonzero(np.diff(cuts))
                for k in some:
                    at, doc = kept[cuts[k]:cuts[k + 1]], own[cuts[k]:cuts[k + 1]]
                    packed.append([part.tobytes() for part in (ids[row + doc], digests[row + doc], (start[at] - bounds[doc]).astype(np.int32), windows[at].astype(np.uint8), inside[at].astype(np.uint8),
                                                               data[tx.ragged(start[at], windows[at] + length - 1)])])
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *[pa.array([p[i] for p in packed], pa.binary()) for i in range(6)], pa.nulls(len(some), pa.binary())], _SEGMENT)

    def judge(table: pa.Table) -> pa.Table:
        kinds = (np.int64, np.int32, np.int32, np.uint8, np.uint8, np.uint8)
        doc, digest, at, windows, inside, data = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in zip(_SEGMENT[1:], kinds))
        windows = windows.astype(np.int64)
        sizes = windows + length - 1
        starts = np.cumsum(sizes) - sizes
        anchor = tx.span_hashes(data, starts + inside, starts + inside + _ANCHOR)
        mask = earliest_windows(data, starts, windows, anchor, inside.astype(np.int64), doc, length)
        settled = np.frombuffer(b"".join(x or b"" for x in table["settled"].to_pylist()), np.int64).reshape(-1, 4).T
        doc, digest, at = np.append(doc, settled[0]), np.append(digest, settled[1]), np.append(at, settled[2])
        mask = np.append(mask, settled[3].astype(np.uint64))
        hit = np.flatnonzero(mask)
        hit = hit[np.lexsort((digest[hit], doc[hit]))]
        new = np.flatnonzero(np.concatenate(([True], (doc[hit][1:] != doc[hit][:-1]) | (digest[hit][1:] != digest[hit][:-1])))) if len(hit) else hit
        pairs = np.stack([at[hit].astype(np.uint64), mask[hit]], 1)
        return pa.table({"doc_id": doc[hit][new], "digest": digest[hit][new],
                         "marks": pa.array([pairs[a:b].tobytes() for a, b in zip(new, np.append(new[1:], len(hit)))], pa.binary())})

    dealt = known.mapInArrow(segments, "bucket int, doc binary, digest binary, at binary, windows binary, inside binary, data binary, settled binary")
    marks = stored(spark, dealt.groupBy("bucket").applyInArrow(judge, "doc_id long, digest long, marks binary"), "marks")
    marks = marks.groupBy(F.col("doc_id").alias("_doc"), F.col("digest").alias("_digest")).agg(F.collect_list("marks").alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, marks in zip(batch["text"], batch["marks"]):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                if not marks.is_valid:
                    out.append((len(raw), 0, 0, hashlib.sha256(raw).hexdigest(), raw.decode()))
                    continue
                at, mask = np.frombuffer(b"".join(marks.as_py()), np.uint64).reshape(-1, 2).T
                bit = np.flatnonzero(np.unpackbits(np.ascontiguousarray(mask).view(np.uint8), bitorder="little"))
                first = at[bit // 64].astype(np.int64) + bit % 64
                change = np.bincount(first, minlength=len(raw) + 1) - np.bincount(first + length, minlength=len(raw) + 1)
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                out.append((len(raw), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
            columns = list(zip(*out)) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    joined = rows.join(marks, (F.col("doc_id") == F.col("_doc")) & (F.col("digest") == F.col("_digest")), "left")
    return joined.select("doc_id", "text", "marks").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


_SEGMENT = ["bucket", "doc", "digest", "at", "windows", "inside", "data", "settled"]
