"""Runs: stretches of words that repeat with a period, such as a paragraph pasted three times over.

Words are appended to a catcher, which keeps comparing what it has. Completed blocks of 8, 16, 32 ... words
that start at multiples of their length each wait for a square, two equal halves one after the other, that
starts with them and whose halves are one to two blocks long. For every appended word and block length only
two blocks can be the start of a square that ends there, and two comparisons of hashed blocks decide each.
A new square is followed to both sides into its run, unless a run with a smaller period covers it.

Every run of three or more periods starts such a square in its first period. So the work for n words is in
proportion to n log n, however repetitive they are. Hashes only point to squares: runs are followed word by
word.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BLOCK = 8
LEAST_WORDS = 24
LEAST_PERIODS = 3
RUN_TYPE = ("struct<n_runs:long,start:long,length:long,period:long,exponent_milli:long,"
            "runs_sha256:string,collapsed_sha256:string>")
MIX = np.uint64(0x9E3779B97F4A7C15)


class RunCatcher:
    """The runs of a growing sequence of numbered words."""

    def __init__(self):
        self.words = np.empty(0, dtype=np.int64)
        self.blocks: list[tuple[int, np.ndarray]] = []  # by doubling length: hashes of blocks from a first start on
        self.stretches: list[list[int]] = []  # [start, end, period]
        self.latest: dict[int, list[int]] = {}  # of each period

    def append(self, words: np.ndarray) -> None:
        """Add words and report the squares that end in them."""
        old = len(self.words)
        self.words = np.concatenate([self.words, words])
        for stretch in self.stretches:
            if stretch[1] == old:
                stretch[1] += self._equal(old, stretch[2])
        length, level = 1, 0
        while length * 2 <= max(len(self.words), LEAST_BLOCK * 2) and length <= len(self.words):
            self._hash_blocks(level, length)
            if length >= LEAST_BLOCK:
                self._catch(level, length, old)
            length, level = length * 2, level + 1
        self._forget()

    def _hash_blocks(self, level: int, length: int) -> None:
        """Hash the blocks that the new words complete, from the hashes of their halves."""
        n = len(self.words)
        if level == len(self.blocks):
            self.blocks.append((0, np.empty(0, dtype=np.uint64)))
        first, hashes = self.blocks[level]
        start = first + len(hashes)
        if length == 1:
            new = (self.words[start:].astype(np.uint64) + np.uint64(1)) * MIX
        else:
            below, halves = self.blocks[level - 1]
            new = halves[start - below:n - length + 1 - below] * MIX + halves[start + length // 2 - below:n - length // 2 + 1 - below]
            new ^= new >> np.uint64(31)
        self.blocks[level] = first, np.concatenate([hashes, new])

    def _forget(self) -> None:
        """Drop hashes that no later word is compared with."""
        for level, (first, hashes) in enumerate(self.blocks):
            spare = len(self.words) - (8 << level) - first
            if spare > 0:
                self.blocks[level] = first + spare, hashes[spare:]

    def _catch(self, level: int, length: int, old: int) -> None:
        first, hashes = self.blocks[level]
        if length == LEAST_BLOCK:  # shorter periods: the block comes again before it has ended
            ends = np.arange(old + 1, len(self.words) + 1)
            starts = (ends // length - 1) * length
            keep = (ends % length > 0) & (starts >= 0)
            starts, periods = starts[keep], (ends % length)[keep]
            same = hashes[starts - first] == hashes[starts + periods - first]
            for period in np.unique(periods[same]):
                found = same & (periods == period)
                self._follow(starts[found], periods[found], length + period)
        ends = np.arange(old + 1 + (old + 1) % 2, len(self.words) + 1, 2)
        for back in (3, 2):
            starts = (ends // length - back) * length
            keep = starts >= 0
            starts, periods = starts[keep], (ends[keep] - starts[keep]) // 2
            ahead = starts - first
            same = hashes[ahead + 2 * periods - length] == hashes[ahead + periods - length]
            same[same] = hashes[ahead[same]] == hashes[(ahead + periods)[same]]
            if same.any():
                self._follow(starts[same], periods[same], 2 * periods[same], length)

    def _follow(self, starts: np.ndarray, periods: np.ndarray, sizes, below: int | None = None) -> None:
        """Extend new squares to whole stretches; those inside one of a smaller period only repeat it."""
        smaller = sorted((s, e) for s, e, p in self.stretches if p < (below or periods[0]))
        if smaller:
            reach = np.maximum.accumulate([e for _, e in smaller])
            at = np.searchsorted([s for s, _ in smaller], starts, "right") - 1
            fresh = (at < 0) | (reach[at] < starts + sizes)
            starts, periods = starts[fresh], periods[fresh]
        for i in np.lexsort((starts, periods)):
            start, period = int(starts[i]), int(periods[i])
            last = self.latest.get(period)
            if last is None or start >= last[1] - period:
                stretch = [start - self._equal_before(start, period), start + period, period]
                stretch[1] += self._equal(start + period, period)
                self.latest[period] = stretch
                self.stretches.append(stretch)

    def _equal(self, at: int, period: int) -> int:
        """How many words from ``at`` on equal those a period before them."""
        total, step = 0, 32
        while at + total < len(self.words):
            ahead = self.words[at + total:at + total + step]
            other = self.words[at + total - period:at + total - period + len(ahead)] != ahead
            if other.any():
                return total + int(other.argmax())
            total, step = total + len(ahead), step * 2
        return total

    def _equal_before(self, at: int, period: int) -> int:
        """How many words before ``at`` equal those a period after them."""
        total, step = 0, 32
        while total < at:
            low = max(0, at - total - step)
            other = (self.words[low:at - total] != self.words[low + period:at - total + period])[::-1]
            if other.any():
                return total + int(other.argmax())
            total, step = at - low, step * 2
        return total

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of the runs with 24 words and three periods at least, in order."""
        return sorted((s, e - s, p) for s, e, p in self.stretches if e - s >= max(LEAST_WORDS, LEAST_PERIODS * p))


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """The runs of a list of words."""
    if len(words) < LEAST_WORDS:
        return []
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    catcher = RunCatcher()
    catcher.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    return catcher.runs()


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def describe(text: str | None) -> dict:
    """The values of ``RUN_TYPE`` for a text."""
    words = (text or "").encode().split()  # bytes split at ASCII white space only
    runs = find_runs(words)
    start, length, period = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
    return {"n_runs": len(runs), "start": start, "length": length, "period": period,
            "exponent_milli": 1000 * length // period if runs else None,
            "runs_sha256": hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2]))).encode()).hexdigest(),
            "collapsed_sha256": hashlib.sha256(b" ".join(collapse(words, runs))).hexdigest()}


def repeated_runs(docs: DataFrame) -> DataFrame:
    """What repeats in each text: doc_id, n_runs, the run with most periods, and digests.

    Words are separated by ASCII white space. A run is a stretch with a smallest period that no neighbouring
    word continues, of at least 24 words and three periods. start, length, period and exponent_milli (thousandths
    of periods) belong to the run with most periods, the first of equal ones; they are null without a run.
    runs_sha256 is over all runs, and collapsed_sha256 over the text with the repeated words left out. A null text
    has no words. Every row stays, repeated rows too; further columns are ignored.
    """
    kind = pa.struct([pa.field(n, pa.string() if n.endswith("sha256") else pa.int64())
                      for n in ("n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256")])

    @F.arrow_udf(RUN_TYPE)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array((describe(text.as_py()) for text in texts), kind)

    return docs.select("doc_id", found("text").alias("_found")).select("doc_id", "_found.*")
