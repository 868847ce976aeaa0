"""Web-server log jobs over ``log_lines`` (and ``geo_ranges`` for locations).

``events`` is the ingestion pipeline as a plain DataFrame function: JSON lifting, access-log
parsing, event time, geolocation and day routing. The streaming job applies exactly the same
function to a stream. Reports over stored events use one row per file line (the earliest
delivery), since file tailers re-read lines.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchframe.functions.text import tokens
from searchframe.operators.aggs import fill_times
from searchframe.operators.geo import locate
from searchframe.operators.logparse import (ACCESS_FIELDS, JSON_COLUMN, first_deliveries, is_log_file,
                                            parse_access, parse_json, stated_time, with_day, with_event_time)
from searchframe.operators.nested_ranges import locate_narrowest
from searchframe.operators.ranking import top_k_per_group
from searchframe.session import run_dir
from searchframe.sources.tables import scan_table, spread, write_table

LINE_COLUMNS = ["source_file", "line_no", "message", "ingest_time"]
EVENT_COLUMNS = ["source_file", "line_no", "ingest_time", "message", "format", *ACCESS_FIELDS, "fields",
                 "event_time", "geoip", "day"]


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "log_lines").select(*LINE_COLUMNS)


def events(lines: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """The full per-event pipeline; ``ranges`` None leaves ``geoip`` null."""
    out = with_event_time(parse_access(parse_json(lines)))
    if ranges is not None:
        out = locate(out, ranges)
    else:
        out = out.withColumn("geoip", F.lit(None).cast("struct<country:string,city:string,lat:double,lon:double>"))
    return with_day(out).drop(JSON_COLUMN).select(*EVENT_COLUMNS)


def stored_events(spark: SparkSession, data_dir: str, *columns: str | Column, with_geo: bool = False) -> DataFrame:
    """Events of ``*.log`` files, one per file line (earliest delivery), with the parsed ``columns``.

    Lines are parsed before repeats are removed, so only short columns are shuffled. Each event has
    source_file, line_no, ingest_time, event_time and day as well, and geoip when asked for.
    """
    parsed = parse_access(parse_json(spread(log_lines(spark, data_dir).where(is_log_file()))))
    once = first_deliveries(parsed.select("source_file", "line_no", "ingest_time", stated_time().alias("_stated"), *columns))
    out = with_day(once.withColumn("event_time", F.coalesce("_stated", "ingest_time")).drop("_stated"))
    return locate(out, scan_table(spark, data_dir, "geo_ranges")) if with_geo else out


def log_parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-object lines with their fields lifted; other lines unchanged."""
    out = parse_json(spread(scan_table(spark, data_dir, "log_lines")))
    return out.select("source_file", "line_no", "ingest_time", "message", "is_json", "fields")


def log_parse_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log columns and a json/access/unparsed tag for every delivered line."""
    out = parse_access(parse_json(spread(scan_table(spark, data_dir, "log_lines"))))
    return out.select("source_file", "line_no", "format", *ACCESS_FIELDS)


def log_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every delivered line, falling back to its ingest time."""
    out = with_event_time(parse_access(parse_json(spread(scan_table(spark, data_dir, "log_lines")))))
    return out.select("source_file", "line_no", "ingest_time", "timestamp", "event_time")


def log_geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location of every delivered line's IPv4 client address."""
    parsed = parse_access(parse_json(spread(scan_table(spark, data_dir, "log_lines"))))
    out = locate(parsed.select("source_file", "line_no", "clientip"), scan_table(spark, data_dir, "geo_ranges"))
    return out.select("source_file", "line_no", "clientip", "geoip")


def log_daily_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every delivered event partitioned by its UTC day and read the store back."""
    out = with_day(with_event_time(parse_access(parse_json(spread(scan_table(spark, data_dir, "log_lines"))))))
    stored = write_table(out.select("source_file", "line_no", "event_time", "day"),
                         os.path.join(run_dir(spark, "logs"), "events_by_day"), partition_by=["day"])
    return stored.select("source_file", "line_no", "event_time", "day")


def log_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file line with its first ingest time and number of deliveries."""
    return log_lines(spark, data_dir).groupBy("source_file", "line_no").agg(
        F.min("message").alias("message"), F.min("ingest_time").alias("first_ingest_time"), F.count(F.lit(1)).alias("deliveries"))


def log_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: distinct lines and how many parsed as JSON, as access lines, or not at all."""
    parsed = parse_access(parse_json(spread(log_lines(spark, data_dir))))
    return first_deliveries(parsed.select("source_file", "line_no", "ingest_time", "format")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("format") == "json").alias("json_lines"),
        F.count_if(F.col("format") == "access").alias("access_lines"),
        F.count_if(F.col("format") == "unparsed").alias("unparsed_lines"))


def log_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and bytes per day and response class."""
    ev = stored_events(spark, data_dir, "response", "bytes")
    status_class = F.when(F.col("response").isNull(), F.lit("none")).otherwise(
        F.concat(F.substring(F.col("response").cast("string"), 1, 1), F.lit("xx")))
    return ev.groupBy("day", status_class.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes_total"))


def log_top_clients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest client addresses per day."""
    # Events without a client form one group with a zero count, dropped after the aggregate: a
    # filter on the parsed client before it would be pushed down and re-derive the parse.
    counts = stored_events(spark, data_dir, "clientip").groupBy("day", "clientip").agg(F.count("clientip").alias("events"))
    counts = counts.where(F.col("events") > 0)
    top = top_k_per_group(counts, ["day"], [F.desc("events"), F.asc("clientip")], k)
    return top.select("day", F.col("rank").cast("int"), "clientip", "events")


def log_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct clients and bytes per client country."""
    ev = stored_events(spark, data_dir, "clientip", "bytes", with_geo=True)
    # Unlocated events are dropped after the first aggregate: a filter on the location itself
    # would be pushed into the range join and make Catalyst re-derive the whole parse there.
    per_client = ev.groupBy(F.col("geoip.country").alias("country"), "clientip").agg(
        F.count(F.lit(1)).alias("events"), F.sum("bytes").alias("bytes"),
        F.max(F.col("geoip").isNotNull()).alias("located"))
    return per_client.where("located").groupBy("country").agg(
        F.sum("events").cast("long").alias("events"), F.count("clientip").alias("distinct_clients"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes_total"))


def log_distinct_clients_approx(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per day.

    Only the earliest delivery of a line counts: a later one could fall on another day when the
    event's time is taken from its delivery.
    """
    ev = stored_events(spark, data_dir, "clientip")
    return ev.groupBy("day").agg(F.approx_count_distinct("clientip", rsd).cast("long").alias("clients_estimate"))


def log_status_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and errors per day and service, as JSON lines name them in ``service`` and ``level``."""
    ev = stored_events(spark, data_dir, F.col("fields")["service"].alias("service"),
                       F.col("fields")["level"].alias("level"))
    counts = ev.groupBy("day", "service").agg(F.count("service").alias("requests"), F.count_if(F.col("level") == "error").alias("errors"))
    return counts.where("requests > 0")


def log_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server errors (response >= 500) per UTC hour, hours without errors filled with 0."""
    ev = stored_events(spark, data_dir, "response")
    counts = ev.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count_if(F.col("response") >= 500).alias("errors")).where("errors > 0")
    return fill_times(counts, "hour", "hour")


def hourly_traffic(ev: DataFrame) -> DataFrame:
    """Events per UTC hour by format, with errors, clients, locations and bytes; empty hours hold zeros.

    Events are counted per hour and client first, so a busy client is reduced before any shuffle.
    """
    formats = {f"{f}_events": F.count_if(F.col("format") == f) for f in ("json", "access", "unparsed")}
    counts = {"events": F.count(F.lit(1)), **formats, "server_errors": F.count_if(F.col("response") >= 500)}
    sums = {"located_events": F.count("geoip"), "bytes_total": F.sum("bytes")}
    per_client = ev.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "clientip").agg(
        *[c.alias(name) for name, c in (counts | sums).items()])
    return fill_times(per_client.groupBy("hour").agg(
        *[F.sum(name).alias(name) for name in counts], F.count("clientip").alias("distinct_clients"),
        *[F.sum(name).alias(name) for name in sums]), "hour", "hour")


def client_sessions(ev: DataFrame, minutes: int = 30) -> DataFrame:
    """Visits per client: runs of events with no more than ``minutes`` between neighbours.

    Events of a client inside one slot of ``minutes`` always belong together, so they are reduced to
    one row first. What is then ordered per client is bounded by the time covered, not by its events.
    """
    slot = F.floor(F.unix_seconds("event_time") / (minutes * 60))
    slots = ev.groupBy("clientip", slot.alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.count("clientip").alias("events"), F.sum("bytes").alias("bytes")).where("events > 0")
    by_client = Window.partitionBy("clientip").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_client))
    started = slots.withColumn("starts", F.coalesce(gap > minutes * 60_000_000, F.lit(True)).cast("int"))
    numbered = started.withColumn("visit", F.sum("starts").over(by_client))
    return numbered.groupBy("clientip", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes_total")).drop("visit")


def log_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's visits, ended by half an hour without a request."""
    return client_sessions(stored_events(spark, data_dir, "clientip", "bytes"))


def log_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: events, and those read more than an hour after they happened."""
    ev = stored_events(spark, data_dir)
    late = (F.col("ingest_time") - F.col("event_time")) > F.expr("INTERVAL 1 HOUR")
    return ev.groupBy("day").agg(F.count(F.lit(1)).alias("events"),
                                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_events"))


def log_search_day_range(spark: SparkSession, data_dir: str, first_day: str = "2025.03.10",
                         last_day: str = "2025.03.12", word: str = "checkout") -> DataFrame:
    """Requests holding ``word`` among a few days of stored events.

    Events are stored partitioned by day first; the day filter then prunes the scan to the
    partitions of the requested days.
    """
    path = os.path.join(run_dir(spark, "logs"), "events_by_day")
    ev = stored_events(spark, data_dir, "clientip", "request").drop("ingest_time")
    write_table(ev, path, partition_by=["day"])
    days = spark.read.parquet(path).where(F.col("day").between(first_day, last_day))
    hits = days.where(F.array_contains(tokens("request"), F.lit(word)))
    return hits.select("source_file", "line_no", "day", "event_time", "clientip", "request")


def locate_clients(spark: SparkSession, data_dir: str, ranges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Where each file line's client is, from ``ranges`` that may nest or overlap; the narrowest one wins.

    ``ranges``: ip_from, ip_to, priority and ``columns``. Each line counts once, by its earliest delivery.
    """
    parsed = parse_access(parse_json(spread(log_lines(spark, data_dir))))
    once = first_deliveries(parsed.select("source_file", "line_no", "ingest_time", "clientip")).drop("ingest_time")
    return locate_narrowest(once, ranges, columns)
