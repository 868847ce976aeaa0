"""Word and shingle columns built from SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def word_list(text: str | Column) -> Column:
    """Lower-case runs of letters, marks and digits; an empty array for a null text."""
    parts = F.split(F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_remove(parts, "")


def _shingles(words: str, size: int, join) -> Column:
    """``join`` applied to each run of ``size`` words of the column named ``words``.

    Fewer words give one shingle of the whole sequence, and no words give none.
    """
    col = F.col(words)
    runs = F.transform(col, lambda word, i: join(word, *[F.get(col, i + k) for k in range(1, size)]))
    return F.slice(runs, 1, F.greatest(F.size(col) - (size - 1), F.least(F.size(col), F.lit(1))))


def shingle_hashes(words: str, size: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of the shingles of the array column named ``words``, in text order."""
    return _shingles(words, size, F.xxhash64)


def shingle_texts(words: str, size: int = SHINGLE_WORDS) -> Column:
    """The shingles of the array column named ``words``, space-joined, in text order."""
    return _shingles(words, size, lambda *parts: F.concat_ws(" ", *parts))
