"""URL rules with wildcards, matched for all URLs and all rules at once.

Every rule is a glob over the canonical URL (``*`` stands for any characters
but ``/``, ``**`` for any characters).
All globs lie side by side in one row of bits, packed into 64-bit words; bit i
says that the text read so far matches the first i characters of a glob.
Reading a character shifts the row by one and masks it with the character's
positions (Shift-And); a ``*`` is a bit that, once set, stays set.  The state
of a batch is a matrix of URLs by words, so one step advances every rule on
every URL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SiteRule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """Over the canonical form ``.host`` + path: the leading dot makes a host match itself and its subdomains only."""
        return f"*.{self.host}{self.path}**"


class WildcardAutomaton:
    """Shift-And masks of some globs; ``matches`` tells which globs match each text as a whole."""

    def __init__(self, globs: Sequence[str]):
        positions: list[tuple[int, str]] = []  # of each bit: the byte it stands for, and the star that follows it
        self.last, starts = [], []
        for glob in globs:
            starts.append(len(positions))
            positions.append((-1, ""))  # nothing read yet
            for part in re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.S):
                if part[:1] == b"*":
                    positions[-1] = (positions[-1][0], part.decode())
                else:
                    positions.append((part[0], ""))
            self.last.append(len(positions) - 1)
        self.words = max(1, -(-len(positions) // 64))

        def packed(bits: Iterator[int] | Sequence[int]) -> np.ndarray:
            words = [0] * self.words
            for bit in bits:
                words[bit // 64] |= 1 << bit % 64
            return np.array(words, np.uint64)

        self.start = packed(starts)
        self.stay = np.tile(packed([i for i, (_, star) in enumerate(positions) if star]), (256, 1))
        self.stay[ord("/")] = packed([i for i, (_, star) in enumerate(positions) if star == "**"])
        self.read = np.stack([packed([i for i, (byte, _) in enumerate(positions) if byte == c]) for c in range(256)])

    def matches(self, column: pa.Array) -> np.ndarray:
        """Boolean matrix of texts by globs."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        lengths = np.array([len(x) for x in column.to_pylist()], np.int64)
        order = np.argsort(-lengths, kind="stable")  # the texts still being read are a prefix
        data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
        begin = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(column), 1))
        live = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        for i, n in enumerate(live):
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            byte = data[begin[:n] + i]
            state[:n] = (moved & self.read[byte]) | (now & self.stay[byte])
        out = np.zeros((len(column), len(self.last)), bool)
        for k, bit in enumerate(self.last):
            out[order, k] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1) == 1
        return out


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule], default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    Of the rules that match, the longest decides; of equally long ones, the first given.
    ``rule`` is NULL and the verdict ``default`` where none matches.  NULL URLs and URLs
    without ``://`` have an empty host and match no rule.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = WildcardAutomaton([r.glob for r in ranked])
    names = pa.array([r.name for r in ranked] + [None], pa.string())
    verdicts = pa.array([r.action for r in ranked] + [default], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = automaton.matches(batch["canonical"])
            first = pa.array(np.where(found.any(1), found.argmax(1) if len(ranked) else 0, len(ranked)))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in ("page_id", "host", "path")], names.take(first), verdicts.take(first)],
                                             ["page_id", "host", "path", "rule", "verdict"])

    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return parts.withColumn("canonical", F.concat(F.lit("."), "host", "path")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string")
