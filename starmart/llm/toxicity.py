"""Toxicity scores from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: no example is ever confirmed
clean.  With the share p of toxic texts known, the risk of a classifier is

    p * E_toxic[loss(+)] + max(0, E_all[loss(-)] - p * E_toxic[loss(-)])

The difference estimates the loss on clean texts; it cannot be negative, so
where it falls below zero the classifier is overfitting and only the toxic examples count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import text as tx
from starmart.llm.learning import bounded_sample, descend, logit, remainder, sigmoid

#: A word is a feature if its shares among toxic and all texts differ by so many standard deviations.
MIN_DEVIATION = 2.2


@dataclass
class ToxicityModel:
    """``weights`` of the words with hashes ``words`` (sorted), added up over the distinct words of a text."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        scores = np.empty(len(column))
        likely = np.zeros(1 << 16, bool)
        likely[self.words & np.uint64(0xFFFF)] = True
        for first, end, data, bounds in tx.blocks(column):
            found = tx.tokens(data, bounds)
            at = np.flatnonzero(likely[found.hashes & np.uint64(0xFFFF)])
            word = np.searchsorted(self.words, found.hashes[at]) if len(self.words) else at
            hit = self.words[np.minimum(word, len(self.words) - 1)] == found.hashes[at] if len(self.words) else at < 0
            row = np.searchsorted(found.rows, at[hit], "right") - 1
            once = np.unique(row * len(self.words) + word[hit])
            z = np.bincount(once // max(1, len(self.words)), self.weights[once % max(1, len(self.words))], end - first)
            scores[first:end] = sigmoid(z + self.intercept)
        return scores


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 6000, features: int = 1024) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``documents`` (doc_id, text).

    At most ``sample`` documents labelled toxic and as many documents of any
    kind are read for the fit, whatever the size of the tables.  A document
    labelled twice is toxic if any label says so; NULL labels are ignored.
    Without a toxic example every text scores 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    if prior == 0:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(logit(0.0)))
    toxic = bounded_sample(known.where("toxic = 1").select("doc_id"), "doc_id", sample).withColumn("confirmed", F.lit(True))
    anyone = bounded_sample(documents.select("doc_id").where("doc_id is not null"), "doc_id", sample).withColumn("confirmed", F.lit(False))
    chosen = F.broadcast(toxic.union(anyone))  # 2 * sample rows at most
    table = documents.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(_distinct_words, "confirmed boolean, words binary").toArrow()
    words = [np.frombuffer(x, np.uint64) for x in table["words"].to_pylist()]
    confirmed = np.array(table["confirmed"].to_pylist(), bool)
    if not confirmed.any() or confirmed.all():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(logit(prior)))

    every, flat = np.unique(np.concatenate(words), return_inverse=True)
    row = np.repeat(np.arange(len(words)), [len(x) for x in words])
    n = np.array([confirmed.sum(), (~confirmed).sum()])
    share_toxic = np.bincount(flat[confirmed[row]], minlength=len(every)) / n[0]
    share_all = np.bincount(flat[~confirmed[row]], minlength=len(every)) / n[1]
    telling = np.abs(share_toxic - share_all) / np.sqrt((share_toxic + share_all + 2 / n.min()) / n.min())
    kept = np.argsort(-telling, kind="stable")[:features]
    kept = np.sort(kept[telling[kept] >= MIN_DEVIATION])
    column = np.full(len(every), -1)
    column[kept] = np.arange(len(kept))
    x = np.zeros((len(words), len(kept)), np.float32)
    x[row[column[flat] >= 0], column[flat][column[flat] >= 0]] = 1
    w = _fit_non_negative(x[confirmed], x[~confirmed], prior, penalty=0.1 / n.min())
    return ToxicityModel(every[kept], w[:-1], float(w[-1]))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = []
        for _, _, data, bounds in tx.blocks(batch["text"]):
            found = tx.tokens(data, bounds)
            words += [np.unique(found.hashes[a:b]).tobytes() for a, b in zip(found.rows, found.rows[1:])]
        yield pa.RecordBatch.from_arrays([batch["confirmed"], pa.array(words, pa.binary())], ["confirmed", "words"])


def _fit_non_negative(toxic: np.ndarray, anyone: np.ndarray, prior: float, penalty: float, steps: int = 300) -> np.ndarray:
    """Weights (the intercept last) that minimise the non-negative risk with the logistic loss."""
    def mean_gradient(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(slope.astype(np.float32) @ x, slope.sum()) / len(x)

    def gradient(w: np.ndarray) -> np.ndarray:
        v = w[:-1].astype(np.float32)
        zt, za = toxic @ v + w[-1], anyone @ v + w[-1]
        clean_risk = np.logaddexp(0, za).mean() - prior * np.logaddexp(0, zt).mean()
        clean = mean_gradient(anyone, sigmoid(za)) - prior * mean_gradient(toxic, sigmoid(zt))
        step = prior * mean_gradient(toxic, sigmoid(zt) - 1) + (clean if clean_risk >= 0 else 0)
        step[:-1] += penalty * w[:-1]
        return step

    return descend(gradient, np.append(np.zeros(toxic.shape[1]), logit(prior)), steps, 0.1)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (probability of being toxic) and predicted (1 from a score of 0.5) for every row.

    Whole texts are scored; NULL counts as the empty text, which gets the score of a text without telling words.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.score(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def toxicity_scores(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score all documents with a model that never saw the rows of the first of ``folds`` folds.

    ``held_out`` marks those rows: their scores measure the model.
    """
    learn = remainder("doc_id", folds) != 0
    model = fit_toxicity(documents.where(learn), labels.where(learn))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", F.coalesce(remainder("doc_id", folds) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
