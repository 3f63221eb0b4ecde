"""Language-model scores: a log-bilinear model over word classes, on counts of the whole corpus.

The most frequent words are classes of their own, the others share a few.  The
log-bilinear model predicts the class from the two classes before it: a context
adds up one vector for each of them, and a class scores by its product with that
sum.  It is trained by noise-contrastive estimation on the counts of all class
triples.  Within a class, a word has its add-one share.

Word counts are exact for every word.  A bounded number of frequent words is
sent to all tasks; the others meet their counts in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import text as tx
from starmart.llm.components import stored
from starmart.llm.learning import descend

OWN_CLASSES, SHARED_CLASSES = 72, 24
CLASSES = OWN_CLASSES + SHARED_CLASSES + 1
_END = CLASSES - 1
_END_HASH = np.uint64(0)
_PARTS = ["bucket", "doc_id", "digest", "n_tokens", "n_known", "base", "own", "rare"]


@dataclass
class Vocabulary:
    """Counts of the most frequent words by hash, and totals over all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    ends: int
    tokens: int
    distinct: int

    def lookup(self, found: tx.Tokens, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each token, and its count, or -1 for a word that isn't frequent."""
        at = np.minimum(np.searchsorted(self.hashes, found.hashes), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == found.hashes if len(self.hashes) else np.zeros(len(at), bool)
        shared = OWN_CLASSES + tx.lower(data[found.ends - 1]).astype(np.int64) % SHARED_CLASSES
        if not len(self.hashes):
            return shared, np.full(len(at), -1)
        own = np.where(known, self.classes[at], -1)
        return np.where(own >= 0, own, shared), np.where(known, self.counts[at], -1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their counts, with the shared class of each; the end of a text has hash 0."""
    for batch in batches:
        parts = []
        for first, end, data, bounds in tx.blocks(batch["text"]):
            found = tx.tokens(data, bounds, tx.RUNS)
            word, at, n = np.unique(found.hashes, return_index=True, return_counts=True)
            parts.append((np.append(word, _END_HASH), np.append(n, end - first), np.append(tx.lower(data[found.ends[at] - 1]) % SHARED_CLASSES, SHARED_CLASSES)))
        if parts:
            word, n, shared = (np.concatenate(x) for x in zip(*parts))
            word, at, inverse = np.unique(word, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.bincount(inverse, n).astype(np.int64)), pa.array(shared[at].astype(np.int32))], ["word", "n", "shared"])


def _context_rows(classes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's classes followed by an end, as cells of the (before, last, next) table, and the rows' offsets."""
    n = np.diff(rows)
    offsets = np.concatenate(([0], np.cumsum(n + 1)))
    padded = np.full(offsets[-1] + 2, _END)
    padded[2 + np.arange(len(classes)) + np.repeat(np.arange(len(n)), n)] = classes
    one, two = padded[1:-1].copy(), padded[:-2].copy()
    starts = offsets[:-1]
    two[np.minimum(starts + 1, offsets[1:] - 1)] = _END  # the token before the row's first
    one[starts], two[starts] = _END, _END
    return (two * CLASSES + one) * CLASSES + padded[2:], offsets


def fit_log_bilinear(triples: np.ndarray, size: int = 16, noise: int = 10, steps: int = 250) -> np.ndarray:
    """log10 P(next | before, last) as a table, from counts in the same order.

    Noise-contrastive estimation tells the observed next class from ``noise`` draws of the overall class shares.
    All counts and the expected noise enter every step as matrix products.
    """
    k = CLASSES
    n = triples.reshape(k * k, k) / max(1, triples.sum())
    share = (n.sum(0) + 1e-7) / (n.sum(0) + 1e-7).sum()
    false = noise * n.sum(1, keepdims=True) * share
    rng = np.random.default_rng(7)
    shapes = [(k, size), (k, size), (k, size), (k,)]
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]

    def unpack(w: np.ndarray) -> list[np.ndarray]:
        return [x.reshape(s) for x, s in zip(np.split(w, cuts), shapes)]

    def scores(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before, last, target, bias = unpack(w)
        context = (before[:, None] + last[None]).reshape(k * k, size)
        return context, context @ target.T + bias

    def gradient(w: np.ndarray) -> np.ndarray:
        context, s = scores(w)
        true = 1 / (1 + np.exp(np.clip(np.log(noise * share) - s, -50, 50)))
        g = false * true - n * (1 - true)
        to_context = (g @ unpack(w)[2]).reshape(k, k, size)
        return np.concatenate([x.ravel() for x in (to_context.sum(1), to_context.sum(0), g.T @ context, g.sum(0))])

    start = np.concatenate([rng.normal(0, 0.1, cuts[-1]), np.log(share)])
    _, s = scores(descend(gradient, start, steps, 0.05))
    s -= s.max(1, keepdims=True)
    return ((s - np.log(np.exp(s).sum(1, keepdims=True))) / np.log(10)).astype(np.float32).reshape(-1)


def score_language(documents: DataFrame, held_out: Column, frequent: int = 200_000) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score for every row of ``documents``.

    The model learns from the rows where ``held_out``, a condition on doc_id, does not hold.  Tokens are the runs between white space, with A to Z in
    lower case, and an end after each text; NULL is the empty text.  ``n_known`` counts tokens seen in training.
    ``base_score`` is the text's log10 probability by add-one word frequencies alone, ``score`` the one by the model.
    At most ``frequent`` words and their counts are sent to every task.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(~held_out, F.lit(True)).alias("train"))
    words = rows.where("train").select("text").mapInArrow(_count_words, "word long, n long, shared int")
    words = stored(spark, words.groupBy("word").agg(F.sum("n").alias("n"), F.min("shared").alias("shared")), "words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.where("word != 0").orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    hashes, counts = np.asarray(top["word"]).view(np.uint64), np.asarray(top["n"])
    order = np.argsort(hashes)
    ends = words.where("word = 0").select("n").first()
    vocabulary = Vocabulary(hashes[order], counts[order], np.where(order < OWN_CLASSES, order, -1), ends[0] if ends else 0, total[0], total[1])

    # What each shared class holds: its tokens and distinct words, without those that have a class of their own.
    shared = np.zeros((2, SHARED_CLASSES + 1))
    for r in words.groupBy("shared").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        shared[:, r["shared"]] = r["n"], r["v"]
    own = np.asarray(top["shared"])[:OWN_CLASSES]
    shared -= np.stack([np.bincount(own, counts[:OWN_CLASSES], SHARED_CLASSES + 1), np.bincount(own, minlength=SHARED_CLASSES + 1)])
    within = np.zeros(CLASSES)
    within[OWN_CLASSES:_END] = np.log10(shared.sum(0)[:-1] + 1)
    known = spark.sparkContext.broadcast(vocabulary)

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for _, _, data, bounds in tx.blocks(batch["text"]):
                found = tx.tokens(data, bounds, tx.RUNS)
                seen += np.bincount(_context_rows(known.value.lookup(found, data)[0], found.rows)[0], minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["cell", "n"])

    cells = rows.where("train").select("text").mapInArrow(count_triples, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    triples = np.zeros(CLASSES ** 3)
    triples[np.asarray(cells["cell"])] = np.asarray(cells["n"])
    model = spark.sparkContext.broadcast((fit_log_bilinear(triples), within))

    buckets = 8 + vocabulary.tokens // 5_000_000  # rare words of some millions of tokens meet in one task

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what frequent words give, and a row for each bucket with the rare words of a block of texts."""
        vocabulary, (table, within) = known.value, model.value
        for batch in batches:
            for first, end, data, bounds in tx.blocks(batch["text"], 1 << 21):
                found = tx.tokens(data, bounds, tx.RUNS)
                classes, count = vocabulary.lookup(found, data)
                cell, offsets = _context_rows(classes, found.rows)
                logs = np.where(count >= 0, np.log10(np.maximum(count, 0) + 1.0), 0.0)
                base = tx.row_sums(logs, found.rows) + np.log10(vocabulary.ends + 1)
                own = tx.row_sums(table[cell], offsets) + tx.row_sums(np.where(classes >= OWN_CLASSES, logs, 0) - within[classes], found.rows)
                seen = tx.row_sums(count > 0, found.rows) + (vocabulary.ends > 0)
                n = end - first
                ids, texts = batch["doc_id"][first:end], batch["digest"][first:end]
                none = pa.nulls(n, pa.binary())
                yield pa.RecordBatch.from_arrays([pa.nulls(n, pa.int32()), ids, texts, pa.array(np.diff(offsets)), pa.array(seen.astype(np.int64)), pa.array(base), pa.array(own), none], _PARTS)
                rare = np.flatnonzero(count < 0)
                word, row = found.hashes[rare], found.row_of[rare].astype(np.int32)
                bucket = (word >> np.uint64(20)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1).astype(np.uint64))
                index = [(k, order[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                who = np.stack([np.asarray(ids.fill_null(0)), np.asarray(texts)])
                packed = []
                for _, at in index:
                    used, again = np.unique(row[at], return_inverse=True)
                    packed.append(np.array([len(used), ids.null_count], np.int64).tobytes() + np.asarray(ids.is_null().cast(pa.int8()))[used].astype(np.int64).tobytes()
                                  + who[:, used].tobytes() + word[at].tobytes() + again.astype(np.int32).tobytes())
                m = len(index)
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in index], pa.int32()), *[pa.nulls(m, t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())], pa.array(packed, pa.binary())], _PARTS)

    keyed = rows.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
    parts = stored(spark, keyed.mapInArrow(score, "bucket int, doc_id long, digest long, n_tokens long, n_known long, base double, own double, rare binary"), "scores")

    def look_up(requests: pa.Table, words: pa.Table) -> pa.Table:
        """Sums over the rare words of each text, from the exact counts of the bucket."""
        order = np.argsort(np.asarray(words["word"]).view(np.uint64))
        hashes, counts = np.asarray(words["word"]).view(np.uint64)[order], np.asarray(words["n"])[order]
        out = []
        for packed in requests["rare"].to_pylist():
            size = int(np.frombuffer(packed, np.int64, 1)[0])
            missing, ids, digests = np.frombuffer(packed, np.int64, 3 * size, 16).reshape(3, size)
            n = (len(packed) - 16 - 24 * size) // 12
            word, row = np.frombuffer(packed, np.uint64, n, 16 + 24 * size), np.frombuffer(packed, np.int32, n, 16 + 24 * size + 8 * n)
            at = np.minimum(np.searchsorted(hashes, word), max(0, len(hashes) - 1))
            count = np.where(hashes[at] == word, counts[at], 0) if len(hashes) else np.zeros(n)
            out.append((missing, ids, digests, np.bincount(row, count > 0, size), np.bincount(row, np.log10(count + 1.0), size)))
        missing, ids, digests, seen, logs = (np.concatenate(x) for x in zip(*out)) if out else [np.zeros(0)] * 5
        return pa.table({"doc_id": pa.array(ids.astype(np.int64), mask=missing.astype(bool)), "digest": digests.astype(np.int64), "n_known": seen.astype(np.int64), "logs": logs})

    rare = words.where("word != 0").select(F.pmod(F.shiftrightunsigned("word", 20), F.lit(buckets)).cast("int").alias("bucket"), "word", "n")
    found = (parts.where("bucket is not null").select("bucket", "rare").groupBy("bucket").cogroup(rare.groupBy("bucket"))
             .applyInArrow(look_up, "doc_id long, digest long, n_known long, logs double"))
    # Rows that repeat a document add up alike, so each of them has the mean.
    local = parts.where("bucket is null").select("doc_id", "digest", F.lit(1).alias("rows"), "n_tokens", "n_known", "base", "own")
    distant = found.select("doc_id", "digest", F.lit(0), F.lit(0).cast("long"), "n_known", "logs", "logs")
    summed = local.union(distant).groupBy("doc_id", "digest").agg(*[F.sum(c).alias(c) for c in ("rows", "n_tokens", "n_known", "base", "own")])
    each = summed.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    tokens = (F.col("n_tokens") / F.col("rows")).cast("long")
    return each.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), tokens.alias("n_tokens"), (F.col("n_known") / F.col("rows")).cast("long").alias("n_known"),
                       F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                       (F.col("base") / F.col("rows") - tokens * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))).alias("base_score"),
                       (F.col("own") / F.col("rows")).alias("score"))
