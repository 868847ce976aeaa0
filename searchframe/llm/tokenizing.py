"""Token ids of many whole texts, working out each distinct piece of text once.

Tokenizers split a text before they merge characters, so texts can be cut where a token always ends. Most
pieces are words that come again and again; each is encoded once and then looked up. The ids are those of
the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A single space before a word. Longer runs of white space stay inside a piece.
CUT = re.compile(r"(?<! ) (?=\S)")
#: White space beside a space, or a space at either end.
WIDE_SPACE = r"\A | \z| [\t-\r\x1c-\x1f\x{85}\p{Z}]"
#: How the lower-case word tokenizer splits printable ASCII without spaces.
ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
ASCII_WORD = re.compile(r"[!-~]+")
KEPT_PIECES = 200_000
BLOCK_BYTES = 3_000_000

#: Gives the ids of each piece, as the bytes of native 32-bit numbers.
Encode = Callable[[list[str]], list[bytes]]
Split = Callable[[pa.Array], pa.ListArray]


def spaced_pieces(texts: pa.Array) -> pa.ListArray:
    """Each text cut at single spaces before a word; every piece stands for itself after one space.

    Tokenizers that keep white space put a space into the token of the word after it, never into the one
    before.
    """
    wide = pc.match_substring_regex(texts, WIDE_SPACE)
    usual = pc.split_pattern(texts.filter(pc.invert(wide)), " ")
    others = [CUT.split(" " + text) for text in texts.filter(wide).to_pylist()]
    unspaced = pa.array([[parts[0][1:], *parts[1:]] if parts[0] else parts[1:] for parts in others], pa.list_(pa.string()))
    return pa.concat_arrays([usual, unspaced]).take(pc.sort_indices(pc.sort_indices(wide)))


def words(texts: pa.Array) -> pa.ListArray:
    """Each text cut at ASCII white space, which is left out, for tokenizers that drop white space."""
    return pc.ascii_split_whitespace(texts)


def text_blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``limit`` bytes of text each; a text is never divided."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def coded_pieces(texts: pa.Array, split: Split = spaced_pieces) -> tuple[pa.ListArray, list[str]]:
    """The pieces of each text as numbers, and the distinct pieces that the numbers stand for."""
    parts = split(pc.fill_null(texts, ""))
    coded = parts.values.slice(parts.offsets[0].as_py()).dictionary_encode()
    return pa.ListArray.from_arrays(pc.subtract(parts.offsets, parts.offsets[0]), coded.indices), coded.dictionary.to_pylist()


class PieceEncoder:
    """Looks up the token ids of pieces, and encodes those that are new.

    At most ``KEPT_PIECES`` are remembered from one call to the next.
    """

    def __init__(self, encode: Encode):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def ids(self, parts: list[str]) -> pa.ListArray:
        """The ids of each piece; the pieces must differ."""
        if len(self.known) + len(parts) > KEPT_PIECES:
            self.known = {}
        new = [part for part in parts if part not in self.known]
        self.known.update(zip(new, self.encode(new)))
        found = [self.known[part] for part in parts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def text_ids(self, texts: pa.Array, split: Split = spaced_pieces) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the places where each text's ids begin and end."""
        coded, parts = coded_pieces(texts, split)
        by_piece = self.ids(parts).take(coded.values)
        return by_piece.flatten().to_numpy(), by_piece.offsets.to_numpy()[coded.offsets.to_numpy()]


@cache
def load_tokenizer(path: str, plain: bool = False):
    """The tokenizer of a JSON file, once a process. ``plain``: special tokens' names in a text are text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    return tokenizer


def json_encoder(path: str, plain: bool = False, lead: str = "") -> Encode:
    """Encodes pieces, each after ``lead``, with the tokenizer of a JSON file."""
    def encode(parts: list[str]) -> list[bytes]:
        found = load_tokenizer(path, plain).encode_batch_fast([lead + part for part in parts], add_special_tokens=False)
        return [array("i", e.ids).tobytes() for e in found]
    return encode


def word_encoder(path: str) -> Encode:
    """Encodes pieces with a lower-case word tokenizer, like ``json_encoder(path)`` but faster.

    Printable ASCII needs no normalisation, so its words go straight to the merges, each only once. Pieces with
    other characters, or with the name of a special token, take the usual way.
    """
    general, merged = json_encoder(path), {}

    def merge(word: str) -> bytes:
        merged[word] = ids = array("i", [token.id for token in load_tokenizer(path).model.tokenize(word)]).tobytes()
        return ids

    def encode(parts: list[str]) -> list[bytes]:
        if len(merged) > KEPT_PIECES:
            merged.clear()
        plain = [bool(ASCII_WORD.fullmatch(part)) and "<|" not in part for part in parts]
        others = iter(general([part for part, is_plain in zip(parts, plain) if not is_plain]))
        return [b"".join([merged.get(word) or merge(word) for word in ASCII_PARTS.findall(part.lower())]) if is_plain else next(others)
                for part, is_plain in zip(parts, plain)]
    return encode
