"""Packing, alignment and run detection against plain versions, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from searchframe.llm import alignment, packing, repetition
from searchframe.llm.tokenizing import PieceEncoder, json_encoder, load_tokenizer, spaced_pieces, word_encoder, words
from tests.llm.rows import empty_documents, odd_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS, BYTES, PIECES = (os.path.join(FOLDER, f) for f in (packing.TOKENIZER_FILE, alignment.FIRST_FILE, alignment.SECOND_FILE))
SIGNS = ["a", "B", "é", "é", " ", " ", "  ", "\n", "\t", " ", "　", "\x1c", "'s", "12", "中", "<|endoftext|>", "</s>",
         "<0x0A>", "\U0001f642", "-", " the", " The", "\r\n", "İ", "ß"]


def odd_texts(count: int, signs=SIGNS) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(25))) for _ in range(count)]


def clashing(docs):
    """Further columns with the names of results."""
    return docs.selectExpr("*", "7 as start", "7 as length", "7 as sequence_id", "7 as n_a", "7 as block", "7 as n_runs", "'x' as period")


@pytest.mark.parametrize("plain", [False, True])
def test_ids_by_piece_are_those_of_the_whole_text(plain):
    texts = odd_texts(4000)
    encode, split, lead = (json_encoder(BYTES, True, " "), spaced_pieces, " ") if plain else (word_encoder(WORDS), words, "")
    ids, bounds = PieceEncoder(encode).text_ids(pa.array([*texts, None]), split)
    tokenizer = load_tokenizer(BYTES if plain else WORDS, plain)
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == tokenizer.encode(lead + text, add_special_tokens=False).ids, text


def check_packing(docs, size: int) -> None:
    tokenizer = load_tokenizer(WORDS)
    expected = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT], "<u4")
        expected[doc_id, len(ids)] += len(ids)
    rows = packing.pack_documents(docs, WORDS, size).collect()
    found, sequences = Counter(), {}
    for r in rows:
        found[r.doc_id, r.doc_tokens] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == expected
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= size and total & (total - 1) == 0  # nothing is padded


def test_every_id_is_packed_once(spark):
    check_packing(clashing(odd_documents(spark)).coalesce(2), 2048)
    check_packing(odd_documents(spark).coalesce(1), 64)
    assert packing.pack_documents(empty_documents(spark), WORDS).isEmpty()


def test_pieces_hold_the_ids_that_their_checksums_name(spark):
    text = "the quick brown fox " * 40
    ids = np.array([*load_tokenizer(WORDS).encode(text, add_special_tokens=False).ids, 1], "<u4")
    docs = spark.createDataFrame([(i, text) for i in range(20)], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, WORDS, 128).collect()
    assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in rows)


def test_the_chosen_level_has_the_least_sum_of_squares():
    rng, packer = random.Random(1), packing.SequencePacker(40)
    for i in range(600):
        length = rng.choice([3, 7, 13, 20, 31])
        levels = packer.levels.tolist()

        def squares(level: int) -> int:
            after = levels.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 40
            return sum(n * n for n in after)

        choices = [level for level in range(40 - length + 1) if level == 0 or levels[level]]
        assert packer.best_level(length) == min(choices, key=lambda level: (squares(level), -level))
        packer.add(i, np.arange(length, dtype=np.int32))


def test_open_windows_are_bounded():
    packer = packing.SequencePacker(100, open_windows=5)
    for i in range(500):
        packer.add(i, np.arange(51 + i % 40, dtype=np.int32))
        assert packer.levels.sum() <= 5
    packer.finish()
    assert sum(row[2] for row in packer.take_done()) == sum(51 + i % 40 for i in range(500))


def plain_alignment(text: str | None):
    """(ids a, ids b, groups, links) from a walk over both token lists, or None."""
    a = load_tokenizer(BYTES, True).encode(" " + (text or ""), add_special_tokens=False).ids
    b = alignment.load_pieces(PIECES).encode(text or "")
    bytes_a, bytes_b = ([table[i].as_py() for i in ids] for table, ids in
                        ((alignment.byte_level_tokens(BYTES), a), (alignment.piece_tokens(PIECES), b)))
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
        return None
    links, groups, group, i, j, end_a, end_b = [], [], ([], []), 0, 0, len(bytes_a[0]), len(bytes_b[0])
    while i < len(a):
        links.append((a[i], b[j]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a:
            group[0].append(str(a[i]))
            i += 1
        if step_b:
            group[1].append(str(b[j]))
            j += 1
        if step_a and step_b:
            groups.append("|".join(map(",".join, group)))
            group = ([], [])
        end_a += len(bytes_a[i]) if step_a and i < len(a) else 0
        end_b += len(bytes_b[j]) if step_b and j < len(b) else 0
    return len(a), len(b), groups, links


def test_alignment_equals_a_walk_over_both_sides(spark, monkeypatch):
    monkeypatch.setattr(alignment.text_blocks, "__defaults__", ("text", 500))  # many blocks
    texts = [*odd_texts(300), None, "", " ", "the same text", "the same text", "a▁b and more", "word " * 3000]
    docs = clashing(spark.createDataFrame([(None if i == 5 else i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = {r.doc_id: r for r in alignment.align_tokens(docs, BYTES, PIECES).collect()}
    assert len(rows) == len(texts)
    plain = [plain_alignment(t) for t in texts]
    counts = Counter(link for found in plain if found for link in found[3])
    best: dict[int, int] = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for i, found in enumerate(plain):
        row = tuple(rows[None if i == 5 else i])[1:]
        if found is None:
            assert row == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = found
        assert row == (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                       hashlib.sha256(";".join(groups).encode()).hexdigest()), texts[i]


def test_alignment_of_odd_and_empty_tables(spark):
    assert alignment.align_tokens(odd_documents(spark), BYTES, PIECES).count() == odd_documents(spark).count()
    assert alignment.align_tokens(empty_documents(spark), BYTES, PIECES).isEmpty()


def plain_runs(seq: list) -> list[tuple[int, int, int]]:
    """All runs by comparing the sequence with itself at every distance."""
    found = []
    for period in range(1, len(seq) // 3 + 1):
        i = 0
        while i + period < len(seq):
            j = i
            while j + period < len(seq) and seq[j] == seq[j + period]:
                j += 1
            length = j + period - i
            if length >= max(24, 3 * period) and not any(s <= i and i + length <= s + n for s, n, _ in found):
                found.append((i, length, period))
            i = j + 1
    return sorted(found)


def repetitive(rng: random.Random) -> list[int]:
    letters, seq = rng.choice([1, 2, 3, 30]), []
    while len(seq) < rng.randrange(250):
        unit = [rng.randrange(letters) for _ in range(rng.randrange(1, rng.choice([4, 12, 40])))]
        seq += (unit * 7)[:rng.randrange(1, 7 * len(unit))] if rng.random() < 0.6 else unit
        if rng.random() < 0.3:
            at = rng.randrange(len(seq))
            seq += seq[at:at + rng.randrange(1, 60)] * rng.randrange(1, 4)
    return seq


def test_runs_equal_comparing_at_every_distance():
    rng, total = random.Random(11), 0
    for _ in range(800):
        seq = repetitive(rng)
        expected = plain_runs(seq)
        total += len(expected)
        assert repetition.find_runs(seq) == expected
        catcher, at = repetition.RunCatcher(), 0
        while at < len(seq):  # the same words in parts of any size
            part = rng.choice([1, 2, 9, 70])
            catcher.append(np.array(seq[at:at + part]))
            at += part
        assert catcher.runs() == expected
    assert total > 500


def test_reported_runs_and_collapsed_text(spark):
    text = "start " + "one two three four\n" * 7 + "one end"
    rows = [(1, text), (2, None), (3, ""), (4, "no run here"), (None, text), (1, text), (5, "x " * 100_000)]
    found = repetition.repeated_runs(clashing(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in ("1,29,4\n", "start one two three four end", "")]
    assert [tuple(r) for r in found if r.n_runs and r.doc_id != 5] == [(i, 1, 1, 29, 4, 7250, *digest[:2]) for i in (1, None, 1)]
    assert {tuple(r) for r in found if r.doc_id in (2, 3)} == {(i, 0, None, None, None, None, digest[2], digest[2]) for i in (2, 3)}
    assert [(r.length, r.period) for r in found if r.doc_id == 5] == [(100_000, 1)]
    assert repetition.repeated_runs(empty_documents(spark)).isEmpty()
    assert repetition.repeated_runs(odd_documents(spark)).count() == odd_documents(spark).count()
    assert re.fullmatch("[0-9a-f]{64}", found[0].runs_sha256)
