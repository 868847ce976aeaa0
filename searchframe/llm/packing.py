"""Packing documents into training sequences of a fixed length.

Documents are placed one after the other, as they come, by the sum-of-squares rule: of all windows with
room, and a new one, the document goes where the sum of the squared numbers of windows at each fill level
becomes smallest. That keeps many different gaps open, so a fitting one is there for most lengths. A level
array holds the numbers; nothing looks at the windows themselves.

Longer documents fill whole windows first, and only their rest is placed. Windows that are still open when
a task ends are topped up from the emptiest of them, which cuts a few documents. What is left then goes
into sequences whose lengths are powers of two, which trainers take without padding.

Every task packs the documents of its own partition, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searchframe.llm.tables import read_table, stored
from searchframe.llm.tokenizing import PieceEncoder, text_blocks, word_encoder, words

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
OPEN_WINDOWS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_COLUMNS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class Piece(NamedTuple):
    """Consecutive ids of a document, from its id number ``start`` on."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


class SequencePacker:
    """Packs documents into sequences of ``size`` ids; numbers sequences from ``first`` on."""

    def __init__(self, size: int = SEQUENCE_TOKENS, first: int = 0, open_windows: int = OPEN_WINDOWS):
        self.size, self.next, self.open_windows = size, first, open_windows
        self.levels = np.zeros(size + 1, dtype=np.int64)  # open windows at each fill; 0 and size stay 0
        self.windows: dict[int, list[list[Piece]]] = {}  # the open windows themselves, by fill
        self.done: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Place a document; it needs at least one id."""
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._close([Piece(doc_id, start, ids[start:start + self.size], len(ids))])
        if whole < len(ids):
            self._place(Piece(doc_id, whole, ids[whole:].copy(), len(ids)))
        if self.levels.sum() > self.open_windows:
            self._top_up()

    def best_level(self, length: int) -> int:
        """The fill of the window that should take ``length`` more ids; 0 for a new window."""
        last = self.size - length
        growth = 2 * (self.levels[length:] - self.levels[:last + 1]) + 2
        growth[0] -= 1  # a new window leaves no level
        growth[last] -= 1  # a full one enters none
        open_or_new = self.levels[:last + 1] > 0
        open_or_new[0] = True
        growth = np.where(open_or_new, growth, np.iinfo(np.int64).max)
        return last - int(np.argmin(growth[::-1]))  # of equal ones the fullest

    def _place(self, piece: Piece) -> None:
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        self._put([*window, piece], level + len(piece.ids))

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.windows[level].pop()

    def _put(self, window: list[Piece], level: int) -> None:
        if level == self.size:
            self._close(window)
        else:
            self.levels[level] += 1
            self.windows.setdefault(level, []).append(window)

    def _close(self, window: list[Piece]) -> None:
        offset = 0
        for p in window:
            self.done.append((p.doc_id, p.start, len(p.ids), crc32(p.ids.astype("<u4").tobytes()), p.doc_tokens, self.next, offset))
            offset += len(p.ids)
        self.next += 1

    def _top_up(self) -> None:
        """Fill the open windows, from the fullest on, with the documents of the emptiest; one may stay open."""
        waiting = [(level, w) for level in sorted(self.windows) for w in self.windows[level]]
        self.levels[:] = 0
        self.windows = {}
        spare: list[Piece] = []
        while waiting:
            level, window = waiting.pop()
            while level < self.size and (spare or waiting):
                if not spare:
                    spare = waiting.pop(0)[1]
                piece = spare.pop()
                if len(piece.ids) > self.size - level:
                    piece, rest = piece.cut(self.size - level)
                    spare.append(rest)
                window.append(piece)
                level += len(piece.ids)
            self._put(window, level)
        if spare:
            self._put(spare, sum(len(p.ids) for p in spare))

    def finish(self) -> None:
        """Close all windows; the last ids go into sequences whose lengths are powers of two."""
        self._top_up()
        rest = [piece for windows in self.windows.values() for window in windows for piece in window][::-1]
        left = sum(len(p.ids) for p in rest)
        self.levels[:] = 0
        self.windows = {}
        while left:
            length = 1 << (left.bit_length() - 1)
            left -= length
            window = []
            while length:
                piece = rest.pop()
                if len(piece.ids) > length:
                    piece, more = piece.cut(length)
                    rest.append(more)
                window.append(piece)
                length -= len(piece.ids)
            self._close(window)

    def take_done(self) -> list[tuple]:
        """Rows of the pieces in closed sequences since the last call."""
        done, self.done = self.done, []
        return done


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document, with the sequence that holds it and its place there.

    A document is the ids of its text and one more that ends it; a null text is an empty one. Returns
    doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset. Repeated rows and null ids are packed like any others; further columns are
    ignored. Executors must see ``tokenizer_file``.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(", ".join(f"{name} long" for name in PIECE_COLUMNS)).fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SequencePacker(size, TaskContext.get().partitionId() << 33)
        encoder = PieceEncoder(word_encoder(tokenizer_file))

        def rows(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*packer.take_done())) or [()] * (len(PIECE_COLUMNS) + 1)
            arrays = [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])]
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", *PIECE_COLUMNS])

        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for block in text_blocks(batch):
                ids, bounds = encoder.text_ids(block.column("text"), words)
                for i, doc_id in enumerate(block.column("doc_id").to_pylist()):
                    packer.add(doc_id, np.append(ids[bounds[i]:bounds[i + 1]], np.int32(END_OF_DOCUMENT)))
                yield rows(kind)
        if kind is not None:
            packer.finish()
            yield rows(kind)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All of ``documents`` in sequences of 2048 tokens; stored, so that a lost executor repacks nothing."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return stored(pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file), "packed-sequences")
