"""Packing of documents into training sequences of one length.

Documents are encoded once and cut into full sequences and a tail.  Only the
histogram of tail lengths, at most one count per length, reaches Spark's
driver.  There tails are placed longest first, each into the shortest pack
that has room, for all packs of the same shape at once.  No more packs are
opened than the tokens fill; tails that then fit nowhere whole are cut over
the gaps that remain.  A tail finds its place by its rank among the tails of
its length, so no document is moved to pack it.
"""

from __future__ import annotations

import functools
import heapq
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import text as tx
from starmart.llm.components import stored

#: Distinct words that a worker remembers with their ids; beyond it the memory is emptied.
_REMEMBERED = 1_500_000
#: Tasks whose rank table may be broadcast (about 16 KB each).
_BROADCAST_TASKS = 4_000
_PLAIN, _LETTER, _STOP = np.zeros((3, 256), bool)
_PLAIN[33:127] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[[*b".,:;!?"]] = True


class TokenEncoder:
    """Ids by a byte-level tokenizer file, each distinct word encoded once.

    A text may be cut before a single space or line break between two visible
    characters, after such a line break, and before a full stop or the like
    that follows a letter, without changing its ids: the tokenizer never joins
    across these places.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.size = np.array([len(self.tokenizer.id_to_token(i)) for i in range(self.tokenizer.get_vocab_size())])  # a character stands for a byte
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of remembered words, ascending
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)  # their places in ids
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words one after another, and how many each has."""
        # Words that begin with a space and end visibly may stand in one text, which is faster to encode.
        joined, alone = [], []
        for i, w in enumerate(words):
            (joined if w[0] == 32 and 32 < w[-1] < 127 else alone).append(i)
        texts = [words[i].decode("utf-8", "replace") for i in alone]
        found = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        ids = [np.array([i for e in found for i in e], np.int32)]
        count = np.zeros(len(words), np.int64)
        count[alone] = [len(e) for e in found]
        for k in range(0, len(joined), 200):
            part = [words[i] for i in joined[k:k + 200]]
            found = np.array(self.tokenizer.encode(b"".join(part).decode("utf-8", "replace"), add_special_tokens=False).ids, np.int32)
            last = np.searchsorted(np.cumsum(self.size[found]), np.cumsum([len(w) for w in part])) + 1
            count[joined[k:k + 200]] = np.diff(last, prepend=0)
            ids.append(found)
        order = np.array(alone + joined)
        first = np.zeros(len(words), np.int64)
        first[order] = np.cumsum(count[order]) - count[order]
        return np.concatenate(ids)[tx.ragged(first, count)], count

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, count = self._encode_words(words)
        end = self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(max(end, len(self.ids)), np.int32)))
        self.ids[self.used:end] = ids
        first = self.used + np.cumsum(count) - count
        self.used = end
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.first, self.count = (np.insert(a, place, b) for a, b in (
            (self.hashes, hashes), (self.first, first), (self.count, count)))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some rows' UTF-8 bytes, and the rows' offsets in them."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        padded = np.concatenate(([0], data, [0, 0])).astype(np.uint8)
        letter = padded[:-1] == 0xC3  # first byte of a Latin letter with an accent
        begins_plain = _PLAIN[padded[:-1]] | letter
        ends_plain = _PLAIN[padded[:-1]]
        ends_plain[1:] |= letter[:-1]
        begins = ((data == 32) | (data == 10)) & ends_plain[:-2] & begins_plain[2:]
        begins[1:] |= (begins & (data == 10))[:-1]
        begins[1:] |= _STOP[data[1:]] & _LETTER[data[:-1]]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        word, example, inverse = np.unique(tx.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > _REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self.hashes, word), max(len(self.hashes) - 1, 0))
        new = self.hashes[at] != word if len(self.hashes) else np.ones(len(word), bool)
        if new.any():
            raw = data.tobytes()
            self._learn(word[new], [raw[starts[i]:ends[i]] for i in example[new].tolist()])
            at = np.searchsorted(self.hashes, word)
        count = self.count[at][inverse]
        ids = self.ids[tx.ragged(self.first[at][inverse], count)]
        return ids, np.concatenate(([0], np.cumsum(count)))[np.searchsorted(starts, bounds)]


@functools.lru_cache(maxsize=1)
def _encoder(model: str) -> TokenEncoder:
    """One encoder for all tasks of a worker, with the words it remembers."""
    return TokenEncoder(model)


def read_tokenizer(path: str | None = None) -> str:
    """Text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _ranks(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How often each value stands before it; ``seen`` has the counts so far and is brought up to date."""
    order = np.argsort(values, kind="stable")
    ascending = values[order]
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values)) - np.searchsorted(ascending, ascending) + seen[ascending]
    seen += np.bincount(values, minlength=len(seen))
    return rank


def encoded_tails(documents: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Ids of every document with ``end_id`` after them, the length of its tail, and its ranks in the task that read it.

    ``ids`` are little-endian 32-bit numbers in one binary value: as an array,
    Spark would hold each batch of them several times over.  They fill ``full``
    sequences; ``tail`` has the 0 to ``size - 1`` ids left.  ``nth`` counts
    earlier tails of this length and ``nth_full`` earlier full sequences of the
    task.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer), TaskContext.get().partitionId()
        seen, full_before = np.zeros(size, np.int64), 0
        for batch in batches:
            for first, end, data, bounds in tx.blocks(batch["text"]):
                ids, offsets = encoder.encode(data, bounds)
                ids = np.insert(ids, offsets[1:], end_id).astype("<i4")
                offsets = offsets + np.arange(len(offsets))
                full, tail = np.divmod(np.diff(offsets), size)
                nth_full = full_before + np.cumsum(full) - full
                full_before += int(full.sum())
                packed = pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:end], packed, pa.array(full), pa.array(tail.astype(np.int32)),
                     pa.array(np.full(end - first, task, np.int32)), pa.array(_ranks(tail, seen)), pa.array(nth_full)],
                    ["doc_id", "ids", "full", "tail", "task", "nth", "nth_full"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary, full long, tail int, task int, nth long, nth_full long")


@dataclass
class PackingPlan:
    """Where the tails of each length go.

    ``places``: rows of length, first rank, first sequence, offset; the tail
    of rank first + k goes to sequence first + k.  Offset -1 marks tails to be
    cut; their first sequence is their place on the line of all cut tails.
    ``gaps``: rows of place on that line, gap, first sequence, offset, in the
    order in which cut tails fill them.  ``packs``: sequences opened for tails.
    """

    places: np.ndarray
    gaps: np.ndarray
    packs: int


def plan_packs(counts: dict[int, int], size: int) -> PackingPlan:
    """Place ``counts[length]`` tails of each length, longest first, each into the shortest pack with room."""
    limit = -(-sum(length * n for length, n in counts.items()) // size)
    packs, cut = 0, 0
    shortest: list[tuple[int, int, int]] = []  # used, first sequence, number of packs of this shape
    places: list[tuple[int, int, int, int]] = []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if shortest and shortest[0][0] + length <= size:
                used, first, n = heapq.heappop(shortest)
                taken = min(n, left)
                if n > taken:
                    heapq.heappush(shortest, (used, first + taken, n - taken))
            elif packs < limit:
                used, first, taken = 0, packs, min(left, limit - packs)
                packs += taken
            else:
                places.append((length, rank, cut, -1))
                cut += left * length
                break
            places.append((length, rank, first, used))
            if used + length < size:
                heapq.heappush(shortest, (used + length, first, taken))
            rank, left = rank + taken, left - taken
    gaps, at = [], 0
    for used, first, n in sorted(shortest):
        gaps.append((at, size - used, first, used))
        at += n * (size - used)
    return PackingPlan(np.array(sorted(places), np.int64).reshape(-1, 4), np.array(gaps, np.int64).reshape(-1, 4), packs)


def _pieces(plan: PackingPlan, size: int, total: np.ndarray, tail: np.ndarray, rank: np.ndarray, full_rank: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start, length, sequence and offset of every piece of some documents."""
    full = total // size
    row = np.repeat(np.arange(len(total)), full)
    nth = tx.ragged(np.zeros(len(total), np.int64), full)
    found = [(row, nth * size, np.full(len(row), size), plan.packs + full_rank[row] + nth, np.zeros(len(row), np.int64))]
    row = np.flatnonzero(tail)
    if len(row):
        length, first, sequence, offset = plan.places.T
        order = np.lexsort((rank[row], tail[row]))
        # places and tails in one order: each tail belongs to the last place that begins at its rank or before
        merged = np.lexsort((np.repeat([0, 1], [len(first), len(row)]), np.concatenate((first, rank[row][order])), np.concatenate((length, tail[row][order]))))
        place = np.empty(len(row), np.int64)
        is_tail = merged >= len(first)
        place[order[merged[is_tail] - len(first)]] = (np.cumsum(~is_tail) - 1)[is_tail]
        nth = rank[row] - first[place]
        whole = offset[place] >= 0
        found.append((row[whole], (total - tail)[row[whole]], tail[row[whole]], (sequence[place] + nth)[whole], offset[place][whole]))
        row, place, nth = row[~whole], place[~whole], nth[~whole]
        left, at, start = tail[row].copy(), sequence[place] + nth * tail[row], (total - tail)[row]
        while len(row):
            begin, gap, first, used = plan.gaps[np.searchsorted(plan.gaps[:, 0], at, "right") - 1].T
            nth, inside = np.divmod(at - begin, gap)
            taken = np.minimum(left, gap - inside)
            found.append((row, start, taken, first + nth, used + inside))
            more = left > taken
            row, left, at, start = row[more], (left - taken)[more], (at + taken)[more], (start + taken)[more]
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Pieces of all ``documents`` (doc_id, text), packed into sequences of at most ``size`` ids.

    One row per piece: doc_id; start (ids of its document before it); length;
    ids_crc32 (of its ids as little-endian 32-bit numbers, to check stored
    sequences); doc_tokens (with the end id); sequence_id; offset there; and
    ids, unless ``with_ids`` is false.  Over the whole table fewer than
    ``size`` places stay empty.

    NULL and empty texts are a piece with the end id only.  Rows with the same
    doc_id are packed as documents of their own; other columns are ignored.
    An empty table gives no pieces.
    """
    spark = documents.sparkSession
    encoded = stored(spark, encoded_tails(documents, tokenizer, size, end_id), "encoded")
    # Of each task: how many tails of each length, and full sequences (counted under the length size).
    tails = encoded.where("tail > 0").groupBy("task", F.col("tail").alias("length")).agg(F.count("*").alias("n"))
    full = encoded.groupBy("task").agg(F.sum("full").alias("n")).select("task", F.lit(size).alias("length"), "n")
    counts = stored(spark, tails.unionByName(full), "lengths")
    plan = plan_packs({r["length"]: r["n"] for r in counts.where(F.col("length") < size).groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    before = before.groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before"))
    if counts.agg(F.count_distinct("task")).first()[0] <= _BROADCAST_TASKS:
        before = F.broadcast(before)
    ranked = encoded.join(before, "task").select(
        "doc_id", "ids", "tail", (F.coalesce(F.try_element_at("before", "tail"), F.lit(0)) + F.col("nth")).alias("rank"),
        (F.element_at("before", F.lit(size)) + F.col("nth_full")).alias("full_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, bounds in tx.blocks(batch["ids"], 1 << 22):
                total = np.diff(bounds) // 4
                tail, rank, full_rank = (np.asarray(batch[c][begin:end]).astype(np.int64) for c in ("tail", "rank", "full_rank"))
                row, start, length, sequence, offset = _pieces(plan, size, total, tail, rank, full_rank)
                first = bounds[row] // 4 + start
                raw = memoryview(data)
                crc = np.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())], np.int64)
                columns = [batch["doc_id"][begin:end].take(pa.array(row)), *map(pa.array, (start, length, crc, total[row], sequence, offset))]
                if with_ids:
                    ends = np.concatenate(([0], np.cumsum(length)))
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(data.view("<i4")[tx.ragged(first, length)])))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    return ranked.mapInArrow(place, ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in names))


def packed_sequences(pieces: DataFrame, size: int = 1024, pad_id: int = 0) -> DataFrame:
    """sequence_id and its ids in order, from the pieces of ``pack_documents``.

    Sequences are padded to ``size``, except those whose length is a power of two.
    """
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    rows = pieces.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda piece: piece["ids"])).alias("ids"))
    n = F.size("ids")
    padding = F.array_repeat(F.lit(pad_id), F.when(F.bit_count(n) == 1, 0).otherwise(size - n))
    return rows.select("sequence_id", F.concat("ids", padding).alias("ids"))
