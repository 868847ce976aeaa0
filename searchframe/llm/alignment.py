"""Aligning two tokenizers: which tokens of one cover which tokens of the other, and how often.

Both tokenizers end a token at the same places between words, so texts are cut there, and what follows is
done once for each distinct piece in a block of documents. The tokens of both are flat Arrow lists with the
number of the piece that each belongs to. Running totals of their bytes, restarted at each piece, say where
tokens end. Joins on (piece, end) find the places where both end, which bound the groups, and an outer join
puts every token beside all tokens that it overlaps.

Pairs of ids are counted in each block, and Spark merges the counts. Each block then gets back the totals of
its own pairs, never the whole table, and sums them up for its documents.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchframe.llm.tables import read_table, stored
from searchframe.llm.tokenizing import Encode, PieceEncoder, coded_pieces, json_encoder, load_tokenizer, text_blocks

FIRST_FILE = "byte_bpe_50k.json"
SECOND_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK_COLUMNS = ("block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, parts array<int>, "
                 "a array<int>, b array<int>, n array<long>, links array<array<int>>")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def byte_level_tokens(path: str) -> pa.Array:
    """The bytes of every token of a byte-level vocabulary, by id."""
    byte_of, tokenizer = byte_letters(), load_tokenizer(path, True)
    entries = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return pa.array([bytes(byte_of[letter] for letter in entry if letter in byte_of) for entry in entries], pa.binary())


@cache
def load_pieces(path: str):
    """The sentence-piece model of a file, once a process."""
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=path)


@cache
def piece_tokens(path: str) -> pa.Array:
    """The bytes of every token of a sentence-piece vocabulary, by id."""
    model = load_pieces(path)
    return pa.array([bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
                     for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))], pa.binary())


def piece_encoder(path: str) -> Encode:
    """Encodes pieces with a sentence-piece model, which puts a space before each itself."""
    def encode(parts: list[str]) -> list[bytes]:
        return [array("i", ids).tobytes() for ids in load_pieces(path).encode(parts, num_threads=1)]
    return encode


def token_ends(ids: pa.ListArray, token_bytes: pa.Array, name: str) -> pa.Table:
    """Every token of the lists: its list (piece), the byte where it ends there, and its id under ``name``."""
    flat, piece = pc.list_flatten(ids), pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.cast(pc.binary_length(token_bytes.take(flat)), pa.int64()))
    before = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), total]), ids.offsets.slice(0, len(ids)))
    return pa.table({"piece": piece, "end": pc.subtract(total, before.take(piece)), name: flat})


def spelled(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """The joined bytes of each list of tokens."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)), b"")


def links(a: pa.Table, b: pa.Table) -> pa.Table:
    """(piece, end, a, b, both): all overlapping tokens, in text order; ``both`` marks where both end.

    Each stretch between two neighbouring ends lies in one token of either side, the next one to end.
    """
    joined = a.join(b.append_column("shared", pa.array(np.ones(len(b), dtype=bool))), ["piece", "end"], join_type="full outer")
    joined = joined.sort_by([("piece", "ascending"), ("end", "ascending")]).combine_chunks()
    both = pc.and_(pc.is_valid(joined["a"]), pc.is_valid(joined["b"]))
    return pa.table({"piece": joined["piece"], "end": joined["end"], "a": pc.fill_null_backward(joined["a"]),
                     "b": pc.fill_null_backward(joined["b"]), "both": both})


def group_texts(sides: list[tuple[pa.Table, str]], linked: pa.Table, pieces: int) -> pa.Array:
    """The groups of each piece as text: the ids of both sides between shared ends, as in ``1,2|3;4|5,6``."""
    width = (pc.max(linked["end"]).as_py() or 0) + 1

    def places(table: pa.Table) -> np.ndarray:
        return table["piece"].to_numpy().astype(np.int64) * width + table["end"].to_numpy()

    shared = linked.filter(linked["both"])
    columns = []
    for tokens, name in sides:
        ends = np.append(0, np.searchsorted(places(tokens), places(shared), "right"))
        columns.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), whole(tokens[name].cast(pa.string()))), ","))
    per_piece = np.searchsorted(shared["piece"].to_numpy(), np.arange(pieces + 1))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(per_piece, pa.int32()), pc.binary_join_element_wise(*columns, "|")), ";")


def whole(column: pa.ChunkedArray) -> pa.Array:
    """A column in one piece of memory."""
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment of ``values``."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


class BlockAligner:
    """Aligns the texts of one block after the other."""

    def __init__(self, first_file: str, second_file: str):
        self.a, self.b = PieceEncoder(json_encoder(first_file, True, " ")), PieceEncoder(piece_encoder(second_file))
        self.a_bytes, self.b_bytes = byte_level_tokens(first_file), piece_tokens(second_file)

    def align(self, texts: pa.Array) -> tuple[dict, dict]:
        """Columns for the documents, and the pairs of the block.

        ``parts`` of a document are the numbers of its pieces. Pair i of the block is (a[i], b[i]), occurs n[i]
        times, and ``links`` lists the pairs of each piece. A text that the tokens of either side don't spell has
        no pieces.
        """
        coded, parts = coded_pieces(texts)
        ids_a, ids_b = self.a.ids(parts), self.b.ids(parts)
        expected = pa.array([b" " + part.encode() for part in parts], pa.binary())
        right = pc.and_(pc.equal(spelled(ids_a, self.a_bytes), expected), pc.equal(spelled(ids_b, self.b_bytes), expected))
        ids_a, ids_b, right = ids_a.filter(right), ids_b.filter(right), right.to_numpy(False)

        offsets, codes = coded.offsets.to_numpy(), coded.values.to_numpy()
        good = segment_sums(~right[codes], offsets) == 0
        codes = (np.cumsum(right) - 1)[codes[np.repeat(good, np.diff(offsets))]]
        offsets = np.append(0, np.cumsum(np.diff(offsets) * good))
        pieces = len(ids_a)

        a, b = token_ends(ids_a, self.a_bytes, "a"), token_ends(ids_b, self.b_bytes, "b")
        linked = links(a, b)
        piece, both = linked["piece"].to_numpy(), linked["both"].to_numpy()
        times = np.bincount(codes, minlength=pieces)
        pairs = linked.append_column("n", pa.array(times[piece], pa.int64())).group_by(["a", "b"]).aggregate([("n", "sum")])
        pairs = pairs.append_column("pair", pa.array(np.arange(len(pairs)), pa.int32()))
        of_link = linked.select(["piece", "a", "b"]).join(pairs.select(["a", "b", "pair"]), ["a", "b"]).sort_by("piece")

        groups = group_texts([(a, "a"), (b, "b")], linked, pieces).to_pylist()
        per_piece = [pc.list_value_length(ids_a).to_numpy(), pc.list_value_length(ids_b).to_numpy(),
                     np.bincount(piece[both], minlength=pieces), np.bincount(piece, minlength=pieces)]
        docs = {name: segment_sums(values[codes], offsets) for name, values in zip(COUNTS, per_piece)}
        docs["groups_sha256"] = [hashlib.sha256(";".join([groups[c] for c in codes[i:j]]).encode()).hexdigest() if j > i else ""
                                 for i, j in zip(offsets[:-1], offsets[1:])]
        docs["parts"] = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(codes, pa.int32()))
        bounds = np.searchsorted(of_link["piece"].to_numpy(), np.arange(pieces + 1))
        return docs, {"a": whole(pairs["a"]), "b": whole(pairs["b"]), "n": whole(pairs["n_sum"]),
                      "links": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), whole(of_link["pair"]))}


def aligned_blocks(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """What ``BlockAligner`` finds: a row for each document, and one for each block with its pairs."""
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(BLOCK_COLUMNS).fields])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = BlockAligner(first_file, second_file), TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows in text_blocks(batch):
                found, block = aligner.align(rows.column("text"))
                ids = rows.column("doc_id")
                target = to_arrow_schema(schema)
                one = {name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for name, values in block.items()}
                for n, columns in ((len(rows), {"doc_id": ids, **found}), (1, one)):
                    columns["block"] = pa.array(np.full(n, number))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in target], schema=target)
                number += 1

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def align_tokens(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """How the tokens of two tokenizers cover each other in each text.

    ``first_file`` is a byte-level vocabulary (side a) and ``second_file`` a sentence-piece model (side b);
    executors must see both. Returns for each row doc_id, n_a and n_b (tokens), n_groups (stretches between
    places where tokens of both sides end), n_links (pairs of overlapping tokens), groups_sha256 (of the ids, as in
    ``1,2|3;4|5,6``), count_sum (over the links, how often their pair of ids is linked in all of ``docs``) and
    n_best (links whose pair is the most frequent one of its b id). A null or empty text, and one that the tokens
    don't spell, has no tokens: zeros and an empty digest. Repeated rows and null ids count like any others; further
    columns are ignored.
    """
    aligned = stored(aligned_blocks(docs, first_file, second_file), "aligned-blocks")
    pairs = aligned.where("a is not null").select("block", F.posexplode(F.arrays_zip("a", "b", "n"))).select("block", F.col("pos").alias("pair"), "col.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("b")))
    back = pairs.join(totals, ["a", "b"]).select(F.col("block").alias("of_block"), "pair", "total", "best")

    schema = aligned.select("doc_id", *COUNTS, "groups_sha256").schema.add("n_best", "long").add("count_sum", "long")

    def sum_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        by_piece = whole(rows.filter(pc.is_valid(rows["a"]))["links"])[0].values
        texts = rows.filter(pc.is_null(rows["a"]))
        found, parts = found.sort_by("pair"), whole(texts["parts"])
        for name, values in (("n_best", found["best"]), ("count_sum", found["total"])):
            per_piece = segment_sums(values.to_numpy()[by_piece.flatten().to_numpy()], by_piece.offsets.to_numpy() - by_piece.offsets[0].as_py())
            sums = segment_sums(per_piece[parts.flatten().to_numpy()], parts.offsets.to_numpy() - parts.offsets[0].as_py())
            texts = texts.append_column(name, pa.array(sums, pa.int64()))
        return texts.select(schema.names)

    result = aligned.groupBy("block").cogroup(back.groupBy("of_block")).applyInArrow(sum_up, schema)
    return result.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Alignment of all ``documents`` between the two vocabularies in ``folder`` (default: TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, FIRST_FILE), os.path.join(folder, SECOND_FILE))
