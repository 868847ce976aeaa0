"""Streaming jobs: the change-feed merge survives a restart and out-of-order files; the log
stream stores what the batch pipeline computes."""

from __future__ import annotations

from pyspark.sql import functions as F

from searchframe.operators import changes as C
from searchframe.plans import catalog_jobs as J
from searchframe.plans.logs import events
from searchframe.sources.tables import scan_table, stream_table
from searchframe.streaming import catalog_stream as S
from searchframe.streaming.log_ingest import read_log_files, run_ingest, start_ingest, stream_log_lines


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_change_stream_stops_and_restarts(spark, sf001, tmp_path):
    feed = scan_table(spark, sf001, "product_changes")
    parts = feed.withColumn("part", F.pmod(F.col("seq"), F.lit(4)))
    state_dir, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    S.init_state(scan_table(spark, sf001, "products"), state_dir)
    want = _rows(J.catalog_apply_changes(spark, sf001))

    def deliver(part):  # the last seqs come first, so rows arrive out of order
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(tmp_path / "product_changes.parquet"))

    def run(checkpoint):
        stream = stream_table(spark, str(tmp_path), "product_changes", max_files=1)
        S.start_change_stream(spark, stream, state_dir, checkpoint).awaitTermination()
        return _rows(C.materialize(S.latest_state(spark, state_dir)))

    deliver(3)
    deliver(2)
    assert run(ckpt) != want  # stopped in the middle of the feed
    deliver(1)
    deliver(0)
    assert run(ckpt) == want
    assert run(str(tmp_path / "other")) == want  # a second stream over the same feed
    S.compact_state(spark, state_dir, str(tmp_path / "compact"))
    assert _rows(C.materialize(S.latest_state(spark, str(tmp_path / "compact")))) == want


def test_log_streams_read_folder_tables(spark, sf001, tmp_path):
    scan_table(spark, sf001, "log_lines").limit(3000).repartition(3).write.parquet(str(tmp_path / "log_lines.parquet"))
    scan_table(spark, sf001, "geo_ranges").write.parquet(str(tmp_path / "geo_ranges.parquet"))
    lines = scan_table(spark, str(tmp_path), "log_lines").where(F.col("source_file").endswith(".log")).count()
    assert stream_log_lines(spark, str(tmp_path)).count() == lines == run_ingest(spark, str(tmp_path)).count()


def test_log_stream_equals_batch(spark, sf001, tmp_path):
    lines = stream_table(spark, sf001, "log_lines", max_files=1).select(
        "source_file", "line_no", "message", "ingest_time")
    ranges = scan_table(spark, sf001, "geo_ranges")
    out, ck = str(tmp_path / "events"), str(tmp_path / "ck")
    for q in start_ingest(lines, ranges, out, ck, echo=False):
        q.awaitTermination()
    # A second start on the same checkpoint finds nothing new and adds no rows.
    for q in start_ingest(lines, ranges, out, ck, echo=False):
        q.awaitTermination()
    stored = spark.read.parquet(out)
    batch = events(scan_table(spark, sf001, "log_lines").where(F.col("source_file").endswith(".log"))
                   .select("source_file", "line_no", "message", "ingest_time"), ranges)
    cols = ["source_file", "line_no", "ingest_time", "format", "clientip", "response", "bytes", "event_time", "day"]
    assert stored.count() == batch.count()
    assert _rows(stored.select(*cols)) == _rows(batch.select(*cols))


def test_every_stored_event_is_echoed_once(spark, tmp_path):
    # Made-up log lines for the test, in two deliveries.
    folder, out, ck = tmp_path / "logs", str(tmp_path / "out"), str(tmp_path / "ck")
    folder.mkdir()
    for part in (1, 2):
        (folder / f"web{part}.log").write_text(f"first line {part}\nsecond line {part}\n")
        store, echo = start_ingest(read_log_files(spark, str(folder)), None, out, ck)
        echo.awaitTermination()
        assert [sum(p.numInputRows for p in q.recentProgress) for q in (store, echo)] == [2, 2]
    assert spark.read.parquet(out).count() == 4


def test_events_are_echoed_in_batches(spark, tmp_path):
    """Passing single rows to a Python function takes longer than parsing them."""
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "web.log").write_text("a made-up line\n")
    _, echo = start_ingest(read_log_files(spark, str(folder)), None, str(tmp_path / "out"), str(tmp_path / "ck"))
    echo.awaitTermination()
    assert "foreach" not in echo.lastProgress.sink.description.lower()


def test_text_log_files_stream_reads_only_log_files(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    # Made-up log files for the test: only the *.log one is read, every line of it kept.
    (folder / "web.log").write_text('192.0.2.1 - - [01/Mar/2025:00:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "-"\n'
                                    "junk\n\n")
    (folder / "web.log.1").write_text("rotated\n")
    (folder / "notes.txt").write_text("text\n")
    stream = read_log_files(spark, str(folder))
    q = (stream.writeStream.format("memory").queryName("log_files_test")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    rows = spark.sql("SELECT source_file, message FROM log_files_test").collect()
    assert sorted(r.message for r in rows) == ["", '192.0.2.1 - - [01/Mar/2025:00:00:00 +0000] "GET / HTTP/1.1" '
                                                   '200 1 "-" "-"', "junk"]
    assert all(r.source_file.endswith("web.log") for r in rows)
    for q in start_ingest(read_log_files(spark, str(folder)), None, str(tmp_path / "out"), str(tmp_path / "ck2"), echo=False):
        q.awaitTermination()
    assert sorted(r.format for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["access", "unparsed", "unparsed"]
