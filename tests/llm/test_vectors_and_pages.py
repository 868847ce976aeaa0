"""Neighbour search, the web archive and page extraction."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchframe.llm import extraction, neighbours, webarchive
from searchframe.llm.labelled_pages import labelled_pages

VECTORS = "vec_id long, embedding array<double>"


def search(spark, rows, k=20):
    table = spark.createDataFrame(rows, VECTORS)
    found = neighbours.nearest(neighbours.usable_vectors(table, "vec_id", "embedding"), F.col("vec_id") % 20 == 0, k).collect()
    lists = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        lists.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return lists


def brute(vectors, query, k=20):
    scored = [(-float(np.dot(v, vectors[query])), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(scored)[:k]]


def test_recall_and_equal_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = {i: v / np.linalg.norm(v) for i, v in enumerate(rng.normal(size=(5000, 16)))}
    for i in range(1000, 2500):
        vectors[i] = vectors[1000]  # one very common vector
    found = search(spark, [(i, v.tolist()) for i, v in vectors.items()])
    assert sorted(found) == list(range(0, 5000, 20))
    recall = [len({i for i, _ in found[q]} & set(brute(vectors, q))) / 20 for q in list(found)[::10]]
    assert np.mean(recall) >= 0.9
    assert [i for i, _ in found[1020]] == [i for i in range(1000, 1021) if i != 1020]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]),
            (7, [1.0]), (None, [1.0, 1.0]), (20, [1.0, 2.0]), (20, [1.0, 2.0])]
    found = search(spark, rows)
    assert {q: [i for i, _ in hits] for q, hits in found.items()} == {0: [20, 1], 20: [0, 1]}
    assert search(spark, rows[2:4]) == {}


def test_archive_round_trip(spark, tmp_path):
    long, short = "<p>häuser</p>" * 200, "<p>kurz</p>"
    pages = [(1, "http://a/1", long), (2, "http://a/2\r\nX: y", long), (3, None, long), (4, "http://a/4", short), (5, "http://a/5", short),
             (6, "http://a/6", None), (7, "http://a/7", "\r\n\r\nWARC/1.1\r\n" * 90), (7, "http://a/7", "\r\n\r\nWARC/1.1\r\n" * 90), (None, "u", long)]
    path = str(tmp_path / "archive")
    webarchive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    records = webarchive.read_archive(spark, path)
    rows = records.withColumn("record", webarchive.record_bytes()).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = next(h for i, _, h in pages if i == r.page_id) or ""
        assert bytes(r.payload) == html.encode() and r.payload_digest == hashlib.sha1(html.encode()).hexdigest()
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0]) == len(block)
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in rows}
    assert kinds == {1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), None: ("revisit", 3),
                     **{i: ("response", None) for i in (4, 5, 6, 7)}}
    assert spark.read.parquet(f"{path}/payloads").count() == spark.read.parquet(f"{path}/headers").select("payload_key").distinct().count()
    webarchive.export_warc(records, str(tmp_path / "warc"))
    written = b"".join(p.read_bytes() for p in sorted((tmp_path / "warc").glob("part-*")))
    assert all(bytes(r.record) + b"\r\n\r\n" in written for r in rows) and gzip.compress(written)


def test_page_records_stop_at_a_damaged_payload(spark, tmp_path, monkeypatch):
    write = webarchive.write_archive

    def write_damaged(pages, path):  # one stored payload is changed on purpose, at equal length
        write(pages, str(tmp_path / "sound"))
        spark.read.parquet(str(tmp_path / "sound/headers")).write.parquet(f"{path}/headers")
        changed = F.when(F.col("payload") == F.lit("<p>two</p>").cast("binary"), F.lit("<p>tw0</p>").cast("binary")).otherwise(F.col("payload"))
        spark.read.parquet(str(tmp_path / "sound/payloads")).withColumn("payload", changed).write.parquet(f"{path}/payloads")

    pages = spark.createDataFrame([(1, "u", "<p>one</p>"), (2, "v", "<p>two</p>")], "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert webarchive.page_records(spark, str(tmp_path)).count() == 2
    monkeypatch.setattr(webarchive, "write_archive", write_damaged)
    with pytest.raises(Exception, match="damaged payload"):
        webarchive.page_records(spark, str(tmp_path)).collect()


def test_extraction_on_pages_not_trained_on():
    model = extraction.PageModel(labelled_pages())
    right = total = 0
    for page in labelled_pages(200, seed=99):
        tree = extraction.PageTree(page)
        likely = model.marginals(tree.nodes)
        right += sum((likely[at] > 0.5) == tree.nodes[at].main for at, _ in tree.texts)
        total += len(tree.texts)
    assert right / total > 0.98


def test_marginals_equal_sums_over_all_states():
    model = extraction.PageModel(labelled_pages(100))
    nodes = extraction.PageTree('<div class="post"><h1>A title</h1><p>Some words</p></div><ul class="menu"><li>x</li></ul>').nodes
    weight = np.zeros((len(nodes), 2))
    for states in range(0, 1 << len(nodes), 2):  # the root is never article text
        state = [states >> i & 1 for i in range(len(nodes))]
        p = 1.0
        for i, node in enumerate(nodes[1:], 1):
            p *= model.follows[node.tag][state[node.parent] * 2 + state[i]]
            p *= np.exp(state[i] * sum(model.shows.get(e, 0.0) for e in extraction.evidence(node)))
        weight[range(len(nodes)), state] += p
    assert np.allclose(model.marginals(nodes), weight[:, 1] / weight.sum(axis=1), atol=1e-6)


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "<p>deep text that goes on for a while</p>"
    pages = [None, "", "plain", "<article><p>A &amp; B\n  &lt;c&gt;<p>second<script>var t='</p>'</script></article><footer>f</footer>", deep,
             '<main><p>Words before a cut tag <a href="x']
    texts = [r.t for r in spark.createDataFrame([(p,) for p in pages], "h string").select(extraction.extract_text("h", spark).alias("t")).collect()]
    assert texts[:2] == ["", ""] and texts[3] == "A & B <c>\nsecond" and texts[5] == "Words before a cut tag"
