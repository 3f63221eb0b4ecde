"""Document quality from two views that teach each other.

Co-training: one classifier sees only the text, the other only the metadata
(language, source and length).  In each round both judge a pool of unlabelled
documents, and what one is sure of becomes training data of the other.  The
calibrated views then score every document together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm import text as tx
from starmart.llm.learning import bounded_sample, fit_logistic, logit, sigmoid

# Character classes: lower case, upper case, digit, space, line break, non-ASCII; any other byte keeps its own class.
_CLASS = np.arange(256) % 26 + 6
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[9, 32]], _CLASS[[10, 13]], _CLASS[128:] = 0, 1, 2, 3, 4, 5
_PAIRS = 32 * 32
TEXT_FEATURES = _PAIRS + 4
METADATA_FEATURES = 64 + 64 + 32


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """First row, end row and a matrix with one row for each text.

    Features: square roots of the shares of neighbouring character classes, the share
    of words that repeat the word before, the share of repeated words, mean word length, and whether the text is empty.
    """
    for first, end, data, bounds in tx.blocks(column, 1 << 18):
        n, size = end - first, np.diff(bounds)
        kind = _CLASS[data]
        row = np.repeat(np.arange(n), size)
        pair = row[1:] * _PAIRS + kind[:-1] * 32 + kind[1:]
        x = np.zeros((n, TEXT_FEATURES), np.float32)
        counts = np.bincount(pair[row[1:] == row[:-1]], minlength=n * _PAIRS).reshape(n, _PAIRS)
        x[:, :_PAIRS] = np.sqrt(counts / np.maximum(size, 1)[:, None])
        words = tx.tokens(data, bounds)
        total, of = np.maximum(np.diff(words.rows), 1), words.row_of
        same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1]))
        x[:, -4] = np.bincount(of[1:][same], minlength=n) / total
        order = np.lexsort((words.hashes, of))
        again = np.flatnonzero((words.hashes[order][1:] == words.hashes[order][:-1]) & (of[1:] == of[:-1]))
        x[:, -3] = np.bincount(of[1:][again], minlength=n) / total
        x[:, -2] = np.bincount(of, words.ends - words.starts, n) / total / 10
        x[:, -1] = np.diff(words.rows) == 0
        yield first, end, x


def metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    """Language and source, hashed to 64 columns each, and the length's power of two."""
    x = np.zeros((batch.num_rows, METADATA_FEATURES), np.float32)
    rows = np.arange(batch.num_rows)
    x[rows, np.asarray(batch["lang_bin"])] = 1
    x[rows, 64 + np.asarray(batch["source_bin"])] = 1
    x[rows, 128 + np.minimum(np.log2(1.0 + np.maximum(np.asarray(batch["n_chars"]), 0)).astype(int), 31)] = 1
    return x


def _views(documents: DataFrame) -> list[Column]:
    """The columns both views are made of; a missing or NULL value is a value of its own."""
    def given(name: str) -> Column:
        return F.col(name).cast("string") if name in documents.columns else F.lit(None).cast("string")

    return [F.col("text").cast("string").alias("text"),
            *[F.pmod(F.xxhash64(F.coalesce(given(c), F.lit("\0missing"))), F.lit(64)).cast("int").alias(f"{c}_bin") for c in ("lang", "source")],
            F.coalesce(F.char_length("text"), F.lit(0)).cast("double").alias("n_chars")]


@dataclass
class View:
    """A linear classifier whose logits ``scale * z + shift`` are calibrated on documents it was not fitted on."""

    weights: np.ndarray
    scale: float
    shift: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.scale * (x @ self.weights[:-1].astype(np.float32) + self.weights[-1]) + self.shift


@dataclass
class QualityModel:
    """Both views and the log-odds of a good document, which both views contain and which counts once."""

    text: View
    metadata: View
    prior: float

    def score(self, text_logits: np.ndarray, metadata_logits: np.ndarray) -> np.ndarray:
        return sigmoid(text_logits + metadata_logits - self.prior)


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 4000, rounds: int = 3, sure: float = 0.98) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality: 1 good, 0 poor) and ``documents``.

    At most ``sample`` labelled and ``sample`` unlabelled documents are read for the fit, whatever the size of the
    tables.  Good and poor ones are drawn separately, so the rare kind is in the sample, and scores are corrected to
    the kinds' shares among all labels.  A fourth of the labelled ones only calibrates.  In each round a view passes on the documents that it
    gives a probability of at least ``sure``.  A document labelled twice counts as poor if any label says so.
    With labels of one kind only, every document gets that kind's prior.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    poor, good = counts.get(0, 0), counts.get(1, 0)
    # Each kind has half of the sample, and what the other one leaves free.
    labelled = bounded_sample(known.where("quality = 0"), "doc_id", max(sample // 2, sample - good)).unionByName(
        bounded_sample(known.where("quality = 1"), "doc_id", max(sample // 2, sample - poor)))
    pool = bounded_sample(documents.select("doc_id").where("doc_id is not null").join(known, "doc_id", "left_anti"), "doc_id", sample)
    chosen = F.broadcast(labelled.unionByName(pool.withColumn("quality", F.lit(-1))))  # 2 * sample rows at most

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = metadata_features(batch)
            for first, end, x in text_features(batch["text"]):
                rows = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (x.astype(np.float16), own[first:end].astype(np.float16))]
                yield pa.RecordBatch.from_arrays([batch["quality"][first:end], *rows], ["quality", "content", "metadata"])

    table = documents.select("doc_id", *_views(documents)).join(chosen, "doc_id").mapInArrow(extract, "quality int, content binary, metadata binary").toArrow()
    y = np.array(table["quality"].to_pylist(), np.int64)
    x = [np.frombuffer(b"".join(table[c].to_pylist()), np.float16).reshape(len(y), -1).astype(np.float32) if len(y) else np.zeros((0, n), np.float32)
         for c, n in (("content", TEXT_FEATURES), ("metadata", METADATA_FEATURES))]
    return _co_train(x, y, rounds, sure, float(logit((good + 0.5) / (good + poor + 1))))


def _co_train(x: list[np.ndarray], y: np.ndarray, rounds: int, sure: float, prior: float) -> QualityModel:
    """``x``: a matrix for each view; ``y``: 1, 0, or -1 for unlabelled; ``prior``: log-odds of a good document among all labels."""
    kinds = [np.flatnonzero(y == k) for k in (0, 1)]
    if not all(map(len, kinds)):
        return QualityModel(*[View(np.zeros(v.shape[1] + 1), 0.0, prior) for v in x], prior)
    drawn = float(logit((len(kinds[1]) + 0.5) / (len(kinds[0]) + len(kinds[1]) + 1)))
    aside = np.concatenate([rows[1::4] for rows in kinds])
    check = np.concatenate([rows[1::4] if len(rows) > 1 else rows for rows in kinds])  # a single example teaches and calibrates
    targets = [np.where(np.isin(np.arange(len(y)), aside), -1, y) for _ in x]
    weights: list[np.ndarray | None] = [None] * len(x)
    views: list[View] = []
    for turn in range(rounds):
        views = []
        for k, own in enumerate(x):
            rows = np.flatnonzero(targets[k] >= 0)
            weights[k] = fit_logistic(own[rows], targets[k][rows], weights[k], 300 if turn == 0 else 100)
            z = own[check] @ weights[k][:-1].astype(np.float32) + weights[k][-1]
            scale, shift = fit_logistic(z[:, None], y[check], np.array([1.0, 0.0]), penalty=1e-3)
            views.append(View(weights[k], max(0.0, float(scale)), float(shift) + prior - drawn))
        for k, own in enumerate(x):
            p = sigmoid(views[k].logits(own))
            new = np.flatnonzero((y < 0) & ((p >= sure) | (p <= 1 - sure)))
            targets[1 - k][new] = p[new] >= 0.5
    return QualityModel(*views, prior)


def _judge(model: QualityModel, text: pa.Array, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score, and the logits of the text and the metadata view."""
    by_text = np.empty(batch.num_rows)
    for first, end, x in text_features(text):
        by_text[first:end] = model.text.logits(x)
    by_metadata = model.metadata.logits(metadata_features(batch)).astype(np.float64)
    return model.score(by_text, by_metadata), by_text, by_metadata


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, the probability ``score`` that the document is good, each view's own probability, and ``kept`` (score of at least 0.5).

    One row for each row of ``documents``; NULL text counts as empty.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p, by_text, by_metadata = _judge(model, batch["text"], batch)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p), pa.array(sigmoid(by_text)), pa.array(sigmoid(by_metadata)), pa.array(p >= 0.5)],
                                             ["doc_id", "score", "text_score", "metadata_score", "kept"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), *_views(documents)).mapInArrow(
        score, "doc_id long, score double, text_score double, metadata_score double, kept boolean")


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``documents`` that the model keeps, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["document"].field("text").cast(pa.string())
            good = pa.array(_judge(model, text, batch)[0] >= 0.5)
            yield pa.RecordBatch.from_arrays([batch["document"].filter(good)], ["document"])

    whole = documents.select(F.struct("*").alias("document"), *_views(documents)[1:])  # the text is sent once
    return whole.mapInArrow(keep, StructType([whole.schema["document"]])).select("document.*")


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and score all of them."""
    return score_quality(documents, fit_quality(documents, labels))
