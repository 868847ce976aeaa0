"""Language identification by cross-parsing entropy.

A text is parsed into phrases, each the longest match that still occurs in a reference sample of
one language. The better the sample knows the language, the longer the matches and the fewer the
phrases. The language whose sample needs the fewest phrases a character wins.

Each language's sample becomes a suffix automaton, flattened to arrays that NumPy steps through for
thousands of pieces at once. Texts are cut into pieces of ``PIECE`` characters, each parsed on its own.
Every character of every text is parsed, and every letter that a sample holds is told apart.

A sample consists of whole labelled documents: at most ``SAMPLE_DOCS`` different texts a language,
taken until they hold ``SAMPLE_CHARS`` characters. Texts of a few thousand characters come first, so a
sample is only longer where a language has nothing but long documents. The automata are broadcast; each
takes about 25 bytes a character of its sample, or 1 MB, so 200 languages take about 200 MB.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchframe.llm.tables import read_table

SAMPLE_DOCS = 40
SAMPLE_CHARS = 40_000
TYPICAL_CHARS = 2_000
PIECE = 256
BLOCK_CHARS = 2_000_000
MAX_TRIES = 5
UNDETERMINED = "und"
END, OTHER, GAP = 0, 1, 2


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class Alphabet:
    """Character classes: each letter of the samples, all other letters, and gaps."""

    def __init__(self, samples: list[str]):
        letters = sorted({c for s in samples for c in s.lower() if c.isalpha()})
        self.size = len(letters) + 3
        self.codes = np.full(sys.maxunicode + 1, GAP, np.int32)
        self.codes[[chr(point).isalpha() for point in range(sys.maxunicode + 1)]] = OTHER
        self.codes[[ord(c) for c in letters]] = np.arange(3, self.size)

    def encode(self, text: str) -> np.ndarray:
        """One class for each character; lower case, with a run of gaps as a single one."""
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        gap = codes == GAP
        gap[1:] &= codes[:-1] == GAP
        gap[:1] = False
        return codes[~gap]


def suffix_automaton(codes: np.ndarray) -> list[dict[int, int]]:
    """The automaton of all substrings of ``codes``: for each state, the next state by class."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at >= 0:
            target = step[at][c]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(step)
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and step[at].get(c) == target:
                    step[at][c] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return step


class PhraseCounter:
    """Counts the phrases that texts take when parsed against one sample.

    The edges of all states share two arrays. The edge of ``state`` by class ``c`` lies at
    ``base[state] + c``, and ``owner`` says whether that place is taken by this state or another one.
    """

    def __init__(self, sample: np.ndarray, classes: int):
        step = suffix_automaton(sample)
        self.nowhere = len(step)  # no phrase has begun, or the sample lacks the last class
        self.base = np.zeros(self.nowhere + 1, np.int32)
        taken, end = bytearray(4 * classes), classes  # every place after end + classes is free
        several = sorted((x for x in range(self.nowhere) if len(step[x]) > 1), key=lambda x: -len(step[x]))
        single = [x for x in range(self.nowhere) if len(step[x]) == 1]
        for states in (several, single):  # states with one edge fill the gaps that the others leave
            search = classes
            for state in states:
                if end + 3 * classes > len(taken):
                    taken.extend(bytes(len(taken)))
                first, *others = step[state]
                place, tries = taken.find(0, search), 0
                while any(taken[place - first + c] for c in others):
                    place, tries = taken.find(0, place + 1), tries + 1
                for c in step[state]:
                    taken[place - first + c] = 1
                self.base[state], end = place - first, max(end, place)
                search = place if tries > MAX_TRIES or states is single else search
        used = int(self.base.max()) + classes
        self.owner, self.target = np.full(used, -1, np.int32), np.zeros(used, np.int32)
        for state, edges in enumerate(step):
            at = self.base[state] + np.fromiter(edges, np.int32, len(edges))
            self.owner[at], self.target[at] = state, np.fromiter(edges.values(), np.int32, len(edges))
        self.first = np.full(classes, self.nowhere, np.int32)
        self.first[list(step[0])] = list(step[0].values())

    def count(self, pieces: np.ndarray) -> np.ndarray:
        """Phrases that each row of ``pieces`` takes; rows end with any number of ``END``."""
        state = np.full(len(pieces), self.nowhere, np.int32)
        count = np.zeros(len(pieces), np.int32)
        for column in np.ascontiguousarray(pieces.T):
            at = self.base[state] + column
            longer = self.owner[at] == state
            count += ~longer & (column != END)
            state = np.where(longer, self.target[at], self.first[column])
        return count


class CrossParser:
    """Labelled samples of several languages, ready to parse texts against."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.alphabet = Alphabet([samples[x] for x in self.languages])
        self.counters = [PhraseCounter(self.alphabet.encode(samples[x]), self.alphabet.size) for x in self.languages]

    def _phrases(self, codes: list[np.ndarray]) -> np.ndarray:
        """(texts, languages) phrases, for texts of at least one class each."""
        pieces = np.array([-(-len(c) // PIECE) for c in codes])
        grid = np.full((pieces.sum(), PIECE), END, np.int32)
        first = np.concatenate(([0], pieces.cumsum()[:-1]))
        flat = grid.ravel()
        for c, at in zip(codes, first * PIECE):
            flat[at:at + len(c)] = c
        return np.column_stack([np.add.reduceat(counter.count(grid), first) for counter in self.counters])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and its share of evidence against the runner-up (0.5 to 1).

        Ties go to the language first in order. Texts that are null or hold no letter, and all
        texts when there are no samples, are undetermined with score 0.
        """
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        block, where, held = [], [], 0
        for i, text in enumerate(texts):
            if self.languages and text and has_letter(text):
                block.append(self.alphabet.encode(text))
                where.append(i)
                held += len(block[-1])
            if block and (held >= BLOCK_CHARS or i == len(texts) - 1):
                phrases = self._phrases(block)
                best = phrases.argmin(axis=1)
                least = np.sort(phrases, axis=1)[:, :2]
                share = least[:, 1] / least.sum(axis=1) if least.shape[1] > 1 else np.ones(len(best))
                for at, b, s in zip(where, best, share):
                    names[at], scores[at] = self.languages[b], float(s)
                block, where, held = [], [], 0
        return names, scores


def language_samples(labelled: DataFrame) -> dict[str, str]:
    """Reference text for each value of ``lang``, from (text, lang) rows.

    Texts are whole and differ from each other. Those between a half and twice ``TYPICAL_CHARS`` long come
    first, then those further away. The hash decides among equals, so the choice is the same in every run.
    """
    texts = labelled.where("lang is not null and length(text) > 0").select("lang", "text", F.xxhash64("text").alias("hash"))
    away = F.floor(F.abs(F.log2(F.col("chars") / TYPICAL_CHARS)))
    order = Window.partitionBy("lang").orderBy(away, "hash")
    before = F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = (texts.groupBy("lang", "hash").agg(F.max(F.length("text")).alias("chars"))
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_DOCS))
    chosen = first.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < SAMPLE_CHARS)
    rows = texts.join(F.broadcast(chosen.select("lang", "hash", "place")), ["lang", "hash"])
    rows = rows.groupBy("lang", "place").agg(F.min("text").alias("text")).orderBy("lang", "place").collect()
    samples: dict[str, list[str]] = {}
    for r in rows:
        samples.setdefault(r.lang, []).append(r.text)
    return {lang: " ".join(parts) for lang, parts in samples.items()}


def held_out(of: int = 4, remainder: int = 2) -> Column:
    """Documents set aside for measuring: the checksum of doc_id, as text, leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder, F.lit(False))


def identify_language(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Add lang_pred and score to every row; only the column ``text`` is looked at.

    Columns of those names are replaced. Every row stays, in any number of copies.
    """
    kept = docs.drop("lang_pred", "score")
    parser = docs.sparkSession.sparkContext.broadcast(CrossParser(samples))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = parser.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    predict = predict.asNondeterministic()  # so that a filter on its result does not run it a second time
    return kept.withColumn("_found", predict("text")).select(*kept.columns, "_found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``: doc_id, held_out, lang_pred, score.

    Samples come from documents that are not held out.
    """
    docs = read_table(spark, data_dir, "documents")
    samples = language_samples(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), samples).drop("text")
