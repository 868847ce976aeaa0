"""Log parsing, event time, geolocation and day routing on small built lines."""

from __future__ import annotations

import datetime as dt

from searchframe.operators.geo import locate
from searchframe.plans.logs import events

# Made-up log lines for the test: access lines, a JSON line, an access line inside JSON, junk.
LINES = [
    ("/l/a.log", 1, '192.0.2.10 - sam [10/Oct/2023:23:55:36 -0700] "GET /a?x=1 HTTP/1.1" 200 512 "-" "curl/8"'),
    ("/l/a.log", 2, '198.51.100.7 - - [11/Oct/2023:08:00:00 +0000] "-" 408 - "-" "-"'),
    ("/l/a.log", 3, '203.0.113.5 - - [31/Feb/2023:23:55:36 -0700] "GET / HTTP/1.1" 200 1 "-" "-"'),
    ("/l/a.log", 4, '{"level": "warn", "clientip": "192.0.2.10", "timestamp": "12/Oct/2023:01:00:00 +0000", '
                    '"cart": {"n": 7, "items": [1, 2]}, "x": null}'),
    ("/l/a.log", 5, "junk"),
    ("/l/a.log", 6, '{"message": "198.51.100.9 - - [11/Oct/2023:08:00:00 +0000] \\"GET /b\\" 500 9 \\"r\\" \\"u\\""}'),
    ("/l/a.log", 7, "[1, 2]"),
    ("/l/a.log", 8, '{"a": 1'),
    ("/l/a.log", 9, 'host.example - - [11/Oct/2023:08:00:00 +0000] "GET /c HTTP/2" 302 - "-" "-"'),
]
INGEST = dt.datetime(2023, 10, 20, 0, 0, 0)


def _events(spark, with_geo=True):
    lines = spark.createDataFrame([(f, n, m, INGEST) for f, n, m in LINES],
                                  "source_file string, line_no long, message string, ingest_time timestamp")
    # Made-up address ranges: 192.0.2.0/24 and a range spanning two /16 blocks holding 198.51.100.9.
    ranges = spark.createDataFrame([
        (3221225984, 3221226239, "Testland", "Alpha", 1.0, 2.0),
        (3325256704 - 65536, 3325256704 + 1000, "Spanland", None, 3.0, 4.0),
    ], "ip_from long, ip_to long, country string, city string, lat double, lon double")
    return {r.line_no: r for r in events(lines, ranges if with_geo else None).collect()}


def test_formats_and_fields(spark):
    ev = _events(spark)
    assert [ev[i].format for i in range(1, 10)] == ["access", "access", "access", "json", "unparsed", "json",
                                                     "unparsed", "unparsed", "access"]
    assert ev[1].verb == "GET" and ev[1].request == "/a?x=1" and ev[1].httpversion == "1.1"
    assert ev[1].response == 200 and ev[1].bytes == 512 and ev[1].auth == "sam" and ev[1].rawrequest is None
    assert ev[2].verb is None and ev[2].rawrequest == "-" and ev[2].bytes is None and ev[2].response == 408
    assert ev[4].fields["cart"] == '{"n":7,"items":[1,2]}' and ev[4].fields["x"] is None
    assert ev[4].clientip == "192.0.2.10" and ev[4].verb is None
    assert ev[6].message.startswith("198.51.100.9") and ev[6].response == 500
    assert ev[6].verb == "GET" and ev[6].request == "/b" and ev[6].httpversion is None and ev[6].rawrequest is None
    assert ev[5].fields is None and ev[5].clientip is None and ev[7].fields is None


def test_event_time_day_and_fallback(spark):
    ev = _events(spark)
    assert ev[1].event_time == dt.datetime(2023, 10, 11, 6, 55, 36) and ev[1].day == "2023.10.11"
    assert ev[3].event_time == INGEST and ev[3].day == "2023.10.20"
    assert ev[4].day == "2023.10.12"
    assert ev[5].event_time == INGEST


def test_geolocation(spark):
    ev = _events(spark)
    assert ev[1].geoip.country == "Testland" and ev[4].geoip.city == "Alpha"
    assert ev[6].geoip.country == "Spanland"
    assert ev[3].geoip is None and ev[9].geoip is None and ev[5].geoip is None


def test_locate_keeps_every_row(spark):
    df = spark.createDataFrame([("192.0.2.1",), ("192.0.2.1",), ("::1",), (None,), ("256.1.1.1",)], "clientip string")
    ranges = spark.createDataFrame([(3221225984, 3221226239, "T", "A", 1.0, 2.0)],
                                   "ip_from long, ip_to long, country string, city string, lat double, lon double")
    out = [r.geoip for r in locate(df, ranges).collect()]
    assert len(out) == 5 and sum(g is not None for g in out) == 2
