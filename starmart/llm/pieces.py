"""SentencePiece encoding and decoding with a given vocabulary.

Texts are split into marked words (a word with the spaces before it, written as
``▁``).  The distinct words of a block, sorted, are the leaves of a trie in
depth-first order, and the encoder walks it with a forward table: for every
prefix, the last piece of its best segmentation.  Words with a common prefix
share that part of the table.  The vocabulary ranks pieces by merge order, so a
step from piece p to piece q is allowed only if merging their joined text
gives p and q again; exactly one allowed path exists, and it is what merging
from scratch gives.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import text as tx

_MARK = "▁"
#: Words remembered by a worker, with some 50 bytes each; beyond it the memory is emptied.
_REMEMBERED = 300_000


class PieceModel:
    """Pieces and scores of a merge-based SentencePiece model with byte fallback."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], byte_ids: Sequence[int]):
        self.pieces, self.scores, self.byte_ids = list(pieces), np.asarray(scores, np.float64), list(byte_ids)
        special = {*byte_ids, *[i for i, s in enumerate(pieces) if not s]}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        if any(_MARK in p.lstrip(_MARK) or "\n" in p for p in self.ids):
            raise ValueError("pieces that go on after a space or line break are not supported")
        self.tails = {p[i:]: self.ids.get(p[i:], -1) for p in self.ids for i in range(len(p))}  # ends of pieces; -1 if that is no piece
        text = [p.replace(_MARK, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            text[i] = bytes([value])
        self.size = np.array([len(t) for t in text])
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(text), np.uint8)
        self.allowed: dict[int, bool] = {}  # by the first piece's id times the number of pieces, plus the second one's id
        self._forget()

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """From a model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
            model.ParseFromString(file.read())
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
            raise ValueError("a merge-based model with byte fallback is needed")
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == 6}
        return cls([p.piece if p.type == 1 else "" for p in model.pieces], [p.score for p in model.pieces], [ids[f"<0x{b:02X}>"] for b in range(256)])

    def __reduce__(self):
        return _shared, (tuple(self.pieces), tuple(self.scores.tolist()), tuple(self.byte_ids))

    def _forget(self) -> None:
        # Arrays, as a worker keeps them also while it does other work: sorted word hashes, and their rows of the table below.
        self.known, self.row = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.flat, self.first = array("i"), array("q", [0])
        if len(self.allowed) > 2 * _REMEMBERED:
            self.allowed.clear()

    def _merges_to(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces, best score first, ends with these two pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                piece = self.ids.get(parts[i] + parts[i + 1])
                if piece is not None and (self.scores[piece] > best or at < 0):
                    best, at = self.scores[piece], i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == [left, right]

    def encode_words(self, words: Sequence[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word, in sorted order, with its piece ids."""
        ids, allowed, tails, pieces = self.ids, self.allowed, self.tails, self.pieces
        last = [-1]  # last[i]: last piece of the first i characters; a character without a piece is below 0
        before = ""
        for word in sorted(set(words)):
            common = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                common += 1
            del last[common + 1:]
            for end in range(common + 1, len(word) + 1):
                best = ids.get(word[end - 1], ~ord(word[end - 1]))
                for begin in range(end - 1, -1, -1):
                    piece = tails.get(word[begin:end])
                    if piece is None:
                        break
                    if piece >= 0:
                        left = last[begin]
                        pair = left * len(pieces) + piece
                        fits = left < 0 or allowed.get(pair)
                        if fits is None:
                            fits = allowed[pair] = self._merges_to(pieces[left], pieces[piece])
                        if fits:
                            best = piece
                            break
                last.append(best)
            before, end, path = word, len(word), []
            while end:
                piece = last[end]
                path.append(piece)
                end -= len(pieces[piece]) if piece >= 0 else 1
            yield word, [i for p in reversed(path) for i in ((p,) if p >= 0 else [self.byte_ids[b] for b in chr(~p).encode()])]

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        place = {}
        for word, pieces in self.encode_words(words):
            place[word] = len(self.first) - 1
            self.flat.extend(pieces)
            self.first.append(len(self.flat))
        known = np.concatenate((self.known, hashes))
        order = np.argsort(known, kind="stable")
        self.known, self.row = known[order], np.concatenate((self.row, np.array([place[w] for w in words], np.int32)))[order]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of some rows' UTF-8 bytes, and the rows' offsets in them.  Every row that isn't empty starts with an added space."""
        data, bounds = _with_space(data, bounds)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        space, line = data == 32, data == 10
        begins = line.copy()
        begins[0] = True
        begins[1:] |= (space[1:] & ~space[:-1]) | line[:-1]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        word, example, inverse = np.unique(tx.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > _REMEMBERED:
            self._forget()
        new = np.flatnonzero(np.searchsorted(self.known, word) == np.searchsorted(self.known, word, "right"))
        if len(new):
            raw = data.tobytes()
            self._remember(word[new], [raw[starts[i]:ends[i]].decode("utf-8", "replace").replace(" ", _MARK) for i in example[new].tolist()])
        row = self.row[np.searchsorted(self.known, word)][inverse]
        first = np.frombuffer(self.first, np.int64).copy()
        length = first[row + 1] - first[row]
        ids = np.frombuffer(self.flat, np.int32)[tx.ragged(first[row], length)]
        offsets = np.concatenate(([0], np.cumsum(length)))[np.searchsorted(starts, bounds)]
        return ids, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows' UTF-8 bytes and their offsets: the inverse of ``encode``."""
        size = self.size[ids]
        data = self.bytes[tx.ragged(self.start[ids], size)]
        bounds = np.concatenate(([0], np.cumsum(size)))[offsets]
        full = np.diff(bounds) > 0
        keep = np.ones(len(data), bool)
        keep[bounds[:-1][full]] = False  # the added space
        return data[keep], np.concatenate(([0], np.cumsum(np.diff(bounds) - full)))


@functools.lru_cache(maxsize=1)
def _shared(pieces: tuple[str, ...], scores: tuple[float, ...], byte_ids: tuple[int, ...]) -> PieceModel:
    """One model for all tasks of a worker, with the words it remembers."""
    return PieceModel(pieces, scores, byte_ids)


def _with_space(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    full = np.diff(bounds) > 0
    moved = np.concatenate(([0], np.cumsum(full)))
    out = np.full(len(data) + moved[-1], 32, np.uint8)
    out[np.arange(len(data)) + np.repeat(moved[1:], np.diff(bounds))] = data
    return out, bounds + moved


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id, piece_ids, n_pieces and round_trip (decoding gives the text back) for every row of ``documents``.

    NULL and empty texts have no pieces.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in tx.blocks(batch["text"], 1 << 18):
                ids, offsets = model.encode(data, bounds)
                back, at = model.decode(ids, offsets)
                same = np.diff(at) == np.diff(bounds)
                if len(back) == len(data) and same.all():
                    wrong = np.searchsorted(bounds, np.flatnonzero(back != data), "right") - 1
                    same[wrong] = False
                else:
                    same &= [back[a:b].tobytes() == data[c:d].tobytes() for a, b, c, d in zip(at, at[1:], bounds, bounds[1:])]
                pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:end], pieces, pa.array(np.diff(offsets).astype(np.int32)), pa.array(same)],
                                                 ["doc_id", "piece_ids", "n_pieces", "round_trip"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, piece_ids array<int>, n_pieces int, round_trip boolean")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id and text from doc_id and piece_ids; no pieces give the empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["piece_ids"].fill_null([])
            length = np.asarray(pa.compute.list_value_length(lists)).astype(np.int64)
            data, bounds = model.decode(np.asarray(lists.flatten()).astype(np.int64), np.concatenate(([0], np.cumsum(length))))
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, "doc_id long, text string")
