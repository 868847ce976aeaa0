"""Per-event log processing: JSON lifting, access-log parsing, event time and day routing.

Each function is ``DataFrame -> DataFrame`` built from Spark expressions only, so the same code
runs on a batch table and on a stream, and no line is ever dropped: lines that fail a step keep
null fields and are tagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchframe.functions.json import json_object
from searchframe.functions.text import strip_ws

# Combined access-log line: client, ident, auth, [time], "request", status, bytes, "referrer", "agent".
ACCESS_PATTERN = (r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(?:(\w+) (\S+)(?: HTTP/([0-9.]+))?|([^"]*))" '
                  r'(\d{3}) (\d+|-) "([^"]*)" "([^"]*)"')
ACCESS_FIELDS = ["clientip", "ident", "auth", "timestamp", "verb", "request", "httpversion", "rawrequest",
                 "response", "bytes", "referrer", "agent"]
# Event time layout of access lines, e.g. 10/Oct/2023:13:55:36 -0700.
EVENT_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
DAY_FORMAT = "yyyy.MM.dd"
JSON_COLUMN = "_json"
# Control characters that carry the regex groups through one rewrite. Lines that contain either
# of them take the slower per-group extraction instead, so a group's text is never split.
GROUP_SEP = "\u0001"
GROUP_END = "\u0002"


def _json_string(v: Column, key: str) -> Column:
    """The value of a top-level key when it is a JSON string, else null."""
    kind = F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))
    return F.when(kind == F.lit("STRING"), F.try_variant_get(v, f"$.{key}", "string"))


def parse_json(df: DataFrame, source: str = "message") -> DataFrame:
    """Lift fields out of lines that are JSON objects; other lines pass through unchanged.

    Adds ``is_json`` (the trimmed line is a JSON object), ``fields`` (top-level key to value:
    strings as their content, null as null, anything else as compact JSON) and replaces
    ``source`` by the object's ``message`` when that is a string. The parsed object stays in an
    internal column for later steps.
    """
    line = F.col(source)
    out = df.withColumn(JSON_COLUMN, json_object(line))
    j = F.col(JSON_COLUMN)
    return out.withColumns({
        "is_json": j.isNotNull(),
        "fields": F.when(j.isNotNull(), F.from_json(strip_ws(line), "map<string,string>")),
        source: F.coalesce(F.when(j.isNotNull(), _json_string(j, "message")), line),
    })


def parse_access(df: DataFrame, source: str = "message") -> DataFrame:
    """Split combined-format access lines into the twelve access columns and tag ``format``.

    ``format`` is ``json`` for JSON objects, else ``access`` when the pattern matches, else
    ``unparsed``. Groups that did not take part in the match are null, as is a ``-`` byte count.
    A JSON line whose message is no access line takes ``clientip`` and ``timestamp`` from its own
    string keys.
    """
    line = F.col(source)
    # One regex pass for the match and all twelve groups: rewrite the match as the groups joined by a separator
    # (a group outside the match becomes empty), cut at an end mark, then split. Other lines stay in one part.
    template = GROUP_SEP.join(f"${i + 1}" for i in range(len(ACCESS_FIELDS))) + GROUP_END
    rewritten = F.regexp_replace(line, F.lit(ACCESS_PATTERN), F.lit(template))
    parts = F.split(F.substring_index(rewritten, GROUP_END, 1), GROUP_SEP, len(ACCESS_FIELDS))
    per_group = F.array(*[F.regexp_extract(line, ACCESS_PATTERN, i + 1) for i in range(len(ACCESS_FIELDS))])
    marked = line.contains(GROUP_SEP) | line.contains(GROUP_END)
    out = df.withColumn("_groups", F.when(marked, F.when(line.rlike(ACCESS_PATTERN), per_group)).otherwise(parts))
    matched = F.coalesce(F.size("_groups") == len(ACCESS_FIELDS), F.lit(False))
    g = {name: F.coalesce(F.get("_groups", F.lit(i)), F.lit("")) for i, name in enumerate(ACCESS_FIELDS)}

    def when_matched(c: Column) -> Column:
        return F.when(matched, c)

    def nonempty(c: Column) -> Column:
        return F.when(matched & (c != F.lit("")), c)

    has_json = JSON_COLUMN in df.columns
    j = F.col(JSON_COLUMN) if has_json else F.lit(None)
    is_json = F.col("is_json") if "is_json" in df.columns else F.lit(False)
    cols = {
        "clientip": when_matched(g["clientip"]),
        "ident": when_matched(g["ident"]),
        "auth": when_matched(g["auth"]),
        "timestamp": when_matched(g["timestamp"]),
        "verb": nonempty(g["verb"]),
        "request": nonempty(g["request"]),
        "httpversion": nonempty(g["httpversion"]),
        "rawrequest": F.when(matched & (g["verb"] == F.lit("")), g["rawrequest"]),
        "response": when_matched(g["response"].try_cast("int")),
        "bytes": F.when(matched & (g["bytes"] != F.lit("-")), g["bytes"].try_cast("long")),
        "referrer": when_matched(g["referrer"]),
        "agent": when_matched(g["agent"]),
    }
    if has_json:
        cols["clientip"] = F.when(matched, g["clientip"]).otherwise(F.when(is_json, _json_string(j, "clientip")))
        cols["timestamp"] = F.when(matched, g["timestamp"]).otherwise(F.when(is_json, _json_string(j, "timestamp")))
    fmt = F.when(is_json, F.lit("json")).when(matched, F.lit("access")).otherwise(F.lit("unparsed"))
    return out.withColumns({**cols, "format": fmt}).drop("_groups")


def stated_time() -> Column:
    """The time that ``timestamp`` states, or null when it is missing or impossible."""
    return F.try_to_timestamp(F.col("timestamp"), F.lit(EVENT_TIME_FORMAT))


def with_event_time(df: DataFrame, ingest: str = "ingest_time") -> DataFrame:
    """``event_time`` from ``timestamp`` (dd/MMM/yyyy:HH:mm:ss Z, to UTC), else the ingest time."""
    return df.withColumn("event_time", F.coalesce(stated_time(), F.col(ingest)))


def with_day(df: DataFrame) -> DataFrame:
    """``day``: the UTC date of ``event_time`` as yyyy.MM.dd (the session zone is UTC)."""
    return df.withColumn("day", F.date_format("event_time", DAY_FORMAT))


def first_deliveries(df: DataFrame, keys=("source_file", "line_no"), time: str = "ingest_time") -> DataFrame:
    """One row per file line: the delivery with the earliest ingest time.

    Copies are reduced inside each map task before the shuffle. Select the short columns that are
    needed first, so that no message is shuffled. Deliveries of a line may differ in text.
    """
    others = [c for c in df.columns if c not in keys and c != time]
    first = df.groupBy(*keys).agg(F.min(F.struct(time, *others)).alias("_first"))
    return first.select(*keys, "_first.*").select(*df.columns)


def is_log_file(col: str = "source_file") -> Column:
    """Lines of files whose name ends with ``.log`` exactly."""
    return F.col(col).endswith(".log")
