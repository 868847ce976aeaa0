"""Small document tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll ledge marsh north ocean plain quarry ridge".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly"]) for _ in range(words))


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, a very long one, repeated rows and ids."""
    rows = [(1, prose(1, 80)), (2, prose(1, 80)), (3, prose(3, 40)), (3, prose(3, 40)), (4, None), (5, ""), (6, " \n\t "),
            (7, prose(7, 30_000)), (None, prose(8, 50)), (None, None), (8, "one"), (9, "two words"), (10, "!!! ... ???")]
    return spark.createDataFrame([(i, t, None if i in (2, 4) else "en", None if i == 3 else "s0", None) for i, t in rows], SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
