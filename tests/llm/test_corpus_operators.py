"""Decontamination, sharding, language, mixing, token counts and toxicity on small tables."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from searchframe.llm import decontaminate, language, mixing, sharding, token_counts, toxicity
from tests.llm.rows import SCHEMA, empty_documents, odd_documents, prose

ITEMS = "item_id long, text string"


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(3)
    items = {i: prose(100 + i, rng.randint(3, 60)) for i in range(40)}
    docs = {}
    for d in range(60):
        item = items[rng.randrange(40)].split()
        part = item[: max(1, round(len(item) * rng.choice([0.5, 0.8, 0.9, 1])))]
        docs[d] = " ".join([prose(1000 + d, 400), *([] if d % 3 == 0 else part), prose(2000 + d, 300)]).replace(" ", ", ", 5)
    docs[60] = items[0].upper()
    want = {(d, i) for d, t in docs.items() for i, q in items.items()
            if len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q)) - 1e-9}
    found = decontaminate.contained_items(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                          spark.createDataFrame(list(items.items()), ITEMS))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 20


def test_decontamination_of_odd_rows(spark):
    items = spark.createDataFrame([(1, prose(3, 40)), (1, prose(3, 40)), (2, None), (3, ""), (4, "one"), (None, prose(8, 50))], ITEMS)
    found = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(odd_documents(spark), items).collect()}
    assert found == {(3, 1), (8, 4), (None, None)}
    assert decontaminate.contained_items(empty_documents(spark), items).count() == 0
    assert decontaminate.contained_items(odd_documents(spark), items.limit(0)).count() == 0


def test_shards_hold_equal_bytes_and_gapless_places(spark):
    docs = spark.createDataFrame([(i, prose(i, 20 + i % 50), None, None, None) for i in range(600)], SCHEMA).unionByName(odd_documents(spark).where("doc_id <> 7"))
    rows = sharding.shard_documents(docs, shards=8).collect()
    assert len(rows) == docs.count()
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    loads = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(loads) - min(loads) < 0.01 * sum(loads)
    texts = {r.doc_id: r.text for r in docs.where("doc_id >= 100").collect()}
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) and r.size == len(texts[r.doc_id]) + 1 for r in rows if r.doc_id in texts)
    assert sharding.shard_documents(empty_documents(spark)).count() == 0


def test_rebalancing_moves_few_bytes():
    rng = random.Random(1)
    sizes = {s: rng.randint(50, 150) for s in range(1000)}
    first = sharding.rebalance(sizes, 8)
    grown = sharding.rebalance(sizes, 9, first)
    moved = sum(sizes[s] for s in sizes if first[s] != grown[s])
    assert moved < 1.2 * sum(sizes.values()) / 9
    loads = [sum(sizes[s] for s in sizes if grown[s] == shard) for shard in range(9)]
    assert max(loads) - min(loads) < 160


def slow_phrases(text, sample):
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_cross_parsing_counts_longest_matches():
    sample, text = prose(1, 60), prose(2, 30)[:250] + "zz"
    parser = language.CrossParser({"a": sample})
    assert parser._phrases([parser.alphabet.encode(text)])[0, 0] == slow_phrases(text, sample)


def test_language_of_odd_rows(spark):
    samples = {"en": "the house and the garden were quiet in the morning light " * 3,
               "de": "das haus und der garten waren still im licht des morgens " * 3}
    texts = [("the garden and the house", "en"), ("der garten und das haus", "de"), (None, "und"), ("", "und"), ("123 !?", "und"),
             ("das licht des morgens " * 5000, "de")]
    docs = spark.createDataFrame([(t, w, 0) for t, w in texts], "text string, want string, score int")
    rows = language.identify_language(docs, samples).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in rows) and len(rows) == len(texts)
    assert language.identify_language(docs, {}).where("lang_pred = 'und'").count() == len(texts)


def test_samples_are_whole_and_different_texts(spark):
    texts = [prose(i, 300) for i in range(100)]
    rows = [(t, "en") for t in texts + texts[:1] * 500] + [("kurz " * 40, "de"), ("lang " * 50_000, "de"), (None, "fr"), ("", "fr"), ("x", None)]
    samples = language.language_samples(spark.createDataFrame(rows, "text string, lang string").repartition(5))
    held = [t for t in texts if t in samples["en"]]
    assert len(samples["en"]) == sum(map(len, held)) + len(held) - 1 and 10 < len(held) <= language.SAMPLE_DOCS
    assert sum(map(len, held[:-1])) < language.SAMPLE_CHARS + max(map(len, texts))
    assert set(samples) == {"en", "de"} and samples["de"] == "kurz " * 40 + " " + "lang " * 50_000


def test_languages_with_thousands_of_letters():
    rng = random.Random(8)
    letters = {"a": [chr(0x4E00 + 2 * i) for i in range(2500)], "b": [chr(0x4E01 + 2 * i) for i in range(2500)], "c": [chr(0x20000 + i) for i in range(300)]}
    words = {x: ["".join(rng.choices(of, k=3)) for _ in range(2000)] for x, of in letters.items()}  # made-up words
    samples = {x: "".join(rng.choices(of, k=7000)) for x, of in words.items()}
    texts = [(x, "".join(rng.choices(of, k=30))) for x, of in words.items() for _ in range(20)]
    assert language.CrossParser(samples).predict([t for _, t in texts])[0] == [x for x, _ in texts]


def test_held_out_languages(spark, sf001):
    found = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_mixing_meets_targets(spark):
    good = [(prose(i, 60), "good") for i in range(300)]
    bad = [(prose(i, 60) + " spam offer", "bad") for i in range(300, 400)]
    labelled = spark.createDataFrame([*good, *bad, (None, "good"), ("x", None)], "text string, domain string")
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(good + bad)], "doc_id long, text string")
    members = mixing.fit_mix(docs, labelled, {"good": 0.95, "bad": 0.05})[1]
    row = members.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("p_good")).alias("good"), F.sum("tokens").alias("all"), F.min("rate").alias("least")).first()
    assert abs(row.good / row.all - 0.95) < 0.005 and row.least >= 0
    odd = mixing.fit_mix(odd_documents(spark), labelled, {"good": 0.5, "bad": 0.5})[1]
    assert odd.count() == 13 and odd.where("rate is null or p_good is null").isEmpty()
    assert mixing.mixed_documents(empty_documents(spark), labelled, {"good": 0.5, "bad": 0.5}).count() == 0
    with pytest.raises(ValueError):
        mixing.fit_mix(docs, labelled, {"good": 1.0})


def test_token_rollup_is_idempotent_and_signed(spark, tmp_path):
    counted = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, None, "v1", 1)], "source string, lang string, tokenizer string, tokens long")
    again = counted.withColumn("tokenizer", F.lit("v2")).withColumn("tokens", F.col("tokens") + 1)
    rollup = token_counts.TokenRollup(spark, str(tmp_path / "rollup"))
    assert rollup.totals().count() == 0
    assert rollup.commit("1", token_counts.signed(counted, 1)) and not rollup.commit("1", token_counts.signed(counted, 1))
    rollup.commit("2", token_counts.signed(counted.where("tokens = 5"), -1))
    assert {tuple(r) for r in rollup.totals().collect()} == {("a", "en", "v1", 1, 7), (None, None, "v1", 1, 1)}
    rollup.commit("3", token_counts.revised(counted.where("tokens <> 5"), again.where("tokens <> 6")))
    assert {tuple(r) for r in rollup.totals().collect()} == {("a", "en", "v2", 1, 8), (None, None, "v2", 1, 2)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_tokens_of_odd_rows(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANK_FILE)
    rows = odd_documents(spark).select("text", token_counts.token_count("text", rank_file).alias("n")).collect()
    encoding = token_counts.load_encoding(rank_file)
    assert all(r.n == len(encoding.encode_ordinary(r.text or "")) for r in rows)
    assert all(encoding.decode(encoding.encode_ordinary(r.text or "")) == (r.text or "") for r in rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_totals_over_several_batches_equal_a_full_count(spark, tmp_path, monkeypatch):
    commit, done = token_counts.TokenRollup.commit, []
    monkeypatch.setattr(token_counts.TokenRollup, "commit", lambda *a: done.append(commit(*a)))
    odd_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    totals = token_counts.document_token_totals(spark, str(tmp_path)).collect()
    counted = token_counts.counted_documents(odd_documents(spark), os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANK_FILE))
    assert sorted(map(str, totals)) == sorted(map(str, token_counts.signed(counted, 1).collect()))
    assert done == [True, True, True, True, False]


def test_toxicity_learns_words_and_scores_odd_rows(spark):
    # "grumble" and "snarl" stand in for abusive words in these made-up texts
    rows = [(i, prose(i, 50) + (" grumble snarl" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(1500)]
    model = toxicity.fit(spark.createDataFrame([*rows, (9999, "x", None)], "doc_id long, text string, label int"))
    new = spark.createDataFrame([(prose(9000 + i, 60) + (" snarl, grumble!" if i % 2 else ""), i % 2) for i in range(60)], "text string, label int")
    scored = new.withColumn("score", toxicity.toxicity("text", model, spark)).collect()
    assert all((r.score >= 0.7) == r.label for r in scored)
    assert len(model[0]) < 20_000
    assert odd_documents(spark).select(toxicity.toxicity("text", model, spark).alias("s")).where("s between 0 and 1").count() == 13


def test_mixing_works_on_small_and_empty_tables(spark, sf001):
    from searchframe.llm.tables import read_table
    labelled, docs = mixing.labelled_domains(spark, sf001), read_table(spark, sf001, "documents").select("doc_id", "text")
    learned, asked = (labelled.where(F.crc32(F.col("text").cast("binary")) % 2 == part) for part in (0, 1))
    model = mixing.fit_domains(learned, list(mixing.DOMAIN_TARGETS))
    rows = mixing.memberships(asked, model).collect()
    right = sum(max(mixing.DOMAIN_TARGETS, key=lambda d: r[f"p_{d}"]) == r.domain for r in rows)
    assert right > 0.78 * len(rows) and right > 1.05 * sum(r.domain == "clean" for r in rows)  # better than always the largest
    rated = mixing.fit_mix(docs, labelled, mixing.DOMAIN_TARGETS)[1].collect()
    total = sum(r.tokens for r in rated)
    assert all(r.on_target for r in rated)
    for domain, weight in mixing.DOMAIN_TARGETS.items():
        assert abs(sum(r.rate * r.tokens * r[f"p_{domain}"] for r in rated) / total - weight) <= 0.01
    assert mixing.fit_mix(docs.where("false"), labelled, mixing.DOMAIN_TARGETS)[1].isEmpty()
    for few in (labelled.where("false"), labelled.where("domain = 'clean'")):
        assert {(r.on_target, r.rate >= 0) for r in mixing.fit_mix(docs, few, mixing.DOMAIN_TARGETS)[1].collect()} == {(False, True)}
