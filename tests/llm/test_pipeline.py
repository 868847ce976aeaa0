"""The stages one after the other on a small data folder."""

from __future__ import annotations

import corpus_pipeline
from searchframe.llm import decontaminate
from searchframe.llm.tables import read_table
from tests.llm.rows import SCHEMA, odd_documents, prose


def test_stages_keep_their_promises(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), f"test-{name}")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.8 * sizes[0]
    assert docs.select("doc_id").distinct().count() == docs.count()
    assert decontaminate.contained_items(docs, read_table(spark, sf001, "benchmark")).isEmpty()
    mixed = corpus_pipeline.stored(corpus_pipeline.mix_domains(spark, docs, sf001), "test-mixing")
    assert mixed.columns == columns
    placed = corpus_pipeline.assign_shards(spark, mixed, sf001)
    assert placed.count() == mixed.count() and placed.select("shard").distinct().count() == 8


def test_mixing_keeps_all_of_a_mostly_clean_corpus(spark, tmp_table_dir):
    # the marker words stand in for abuse and advertising in these made-up texts
    kinds = {"clean": ("", 1, 0), "low_quality": (" bargain coupon", 0, 0), "toxic": (" grumble snarl", 1, 1)}
    kind = ["low_quality"] * 24 + ["toxic"] * 24 + ["clean"] * 1552  # 97% clean
    docs = spark.createDataFrame([(i, prose(i, 40) + kinds[k][0], None, None, None) for i, k in enumerate(kind)], SCHEMA)
    docs.write.parquet(f"{tmp_table_dir}/documents.parquet")
    (spark.createDataFrame([(i, *kinds[k][1:]) for i, k in enumerate(kind)], "doc_id long, quality int, toxic int")
     .write.parquet(f"{tmp_table_dir}/labels.parquet"))
    read = [r.doc_id for r in corpus_pipeline.mix_domains(spark, docs, tmp_table_dir).select("doc_id").collect()]
    assert {i for i, k in enumerate(kind) if k == "clean"} <= set(read)
    assert abs(sum(kind[i] == "clean" for i in read) / len(read) - 0.9) < 0.02


def test_one_row_of_each_group_of_copies_stays(spark, sf001):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_documents(spark), sf001).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept if r.text) == [
        (0, prose(8, 50)), (1, prose(1, 80)), (3, prose(3, 40)), (7, prose(7, 30_000)), (8, "one"), (9, "two words"), (10, "!!! ... ???")]
    assert [r.doc_id for r in kept if not r.text] == [4]
    # copies without an id, and an id that a copy shares with another text
    rows = [(None, prose(20, 60)), (None, prose(20, 60)), (1, prose(21, 60)), (2, prose(21, 60)), (2, prose(22, 60)), (5, prose(23, 60)), (None, prose(23, 60))]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, prose(20, 60)), (1, prose(21, 60)), (2, prose(22, 60)), (5, prose(23, 60))]


def test_only_the_contaminated_rows_go(spark, tmp_table_dir):
    spark.createDataFrame([(1, prose(30, 40))], "item_id long, text string").write.parquet(f"{tmp_table_dir}/benchmark.parquet")
    held, half, rest = prose(31, 50) + " " + prose(30, 40), *(" ".join(prose(30, 40).split()[a:a + 22]) for a in (0, 18))
    rows = [(None, held), (None, prose(32, 50)), (None, half), (None, rest), (None, None), (3, held), (3, prose(33, 50)), (4, prose(34, 50))]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_contaminated(spark, docs, tmp_table_dir).select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(str(r) for r in rows if r[1] != held)


def test_stages_keep_clashing_columns_and_accept_empty_tables(spark, sf001):
    names = ["score", "lang_pred", "tokens", "rate", "copies", "p_clean", "_row", "doc", "shard"]
    docs = read_table(spark, sf001, "documents").limit(60).selectExpr("*", *[f"{i} as {name}" for i, name in enumerate(names)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs.where("doc_id is not null"), sf001), f"test-{name}")
        assert kept.columns == docs.columns and not kept.isEmpty()
        assert {tuple(r[n] for n in names) for r in kept.collect()} == {tuple(range(len(names)))}
        assert stage(spark, docs.where("false"), sf001).isEmpty()
    assert corpus_pipeline.assign_shards(spark, docs, sf001).count() == 60
    assert corpus_pipeline.assign_shards(spark, docs.where("false"), sf001).isEmpty()
