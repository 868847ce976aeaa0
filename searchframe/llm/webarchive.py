"""Content-addressed web archive: payload bytes stored once, record headers kept exactly.

Crawls fetch the same bytes again and again. Here the payload table holds each distinct payload once,
under its SHA-256 digest, and the header table holds the exact WARC and HTTP header text of every
record with the digest of its payload. Joining the two gives the original records back, byte for byte.
Every payload is hashed again when it is read, and a mismatch stops the job.

Among records with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest id is a
response record and the others are revisit records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.llm.tables import read_table, stored
from searchframe.session import run_dir

REVISIT_BYTES = 1000
EOL = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    """A URN that follows from the page id."""
    digest = F.md5(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit(""))).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def _lines(*pairs: tuple[str, Column]) -> Column:
    """Header lines; a field with a null value has none. Line breaks in values become spaces."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "),
                                          F.lit(EOL)), F.lit("")) for name, value in pairs])


def write_archive(pages: DataFrame, path: str, fetched_at: str = "1970-01-01T00:00:00Z") -> None:
    """Store one record for every row of (page_id, url, html) below ``path``.

    A null html is an empty payload. Repeated rows give repeated records. Rows with a null page_id
    are archived too, and are the last choice for a response record. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = (pages.select("page_id", "url", html.alias("payload"))
            .withColumns({"payload_key": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")}))
    same = rows.groupBy("payload_key", "page_id").count().groupBy("payload_key")
    groups = stored(same.agg(F.max(F.struct("page_id", "count")).alias("last"), F.sum("count").alias("n")).where("n > 1")
                    .select("payload_key", F.col("last.page_id").alias("holder"), (F.col("last.count") > 1).alias("repeated")),
                    "archive-groups")
    rows = rows.join(groups, "payload_key", "left")

    revisit = (F.col("payload_bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("holder")) & F.col("repeated").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{EOL}"), _lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("payload_bytes"))), F.lit(EOL))
    block = F.octet_length("http_header") + F.when(F.col("revisit"), 0).otherwise(F.col("payload_bytes"))
    warc = F.concat(F.lit(f"WARC/1.1{EOL}"), _lines(
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.lit(fetched_at)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        ("WARC-Profile", F.when(F.col("revisit"), SAME_PAYLOAD)),
        ("WARC-Refers-To", F.when(F.col("revisit"), _record_id(F.col("holder")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", block)), F.lit(EOL))
    (rows.withColumn("revisit", revisit).withColumn("http_header", http).withColumn("warc_header", warc)
     .select("page_id", "warc_header", "http_header", "payload_key", F.when(F.col("revisit"), F.col("holder")).alias("refers_to"))
     .write.parquet(f"{path}/headers"))

    keep = F.col("repeated").isNull() | F.col("page_id").eqNullSafe(F.col("holder"))
    held = rows.where(keep).select("payload_key", "payload", "repeated")
    payloads = held.where(~F.coalesce("repeated", F.lit(False))).drop("repeated")
    if not groups.where("repeated").isEmpty():
        payloads = payloads.unionByName(held.where("repeated").drop("repeated").dropDuplicates(["payload_key"]))
    payloads.write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived record with its headers, its verified payload and the columns read from them."""
    headers = spark.read.parquet(f"{path}/headers")
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("payload_key"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_key"))).cast("binary"))
    # size and digest come from the verified payload, so that a query of these alone checks it too
    payloads = (payloads.select("payload_key", sound.alias("payload"))
                .withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")}))

    def field(name: str) -> Column:
        return F.regexp_extract("warc_header", rf"(?m)^{name}: ([^\r\n]*)", 1)

    return headers.join(payloads, "payload_key").withColumn("record_type", field("WARC-Type"))


def record_bytes() -> Column:
    """The complete WARC record of a row of ``read_archive``, without its closing blank lines."""
    body = F.when(F.col("record_type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return F.concat(F.col("warc_header").cast("binary"), F.col("http_header").cast("binary"), body)


def export_warc(records: DataFrame, path: str) -> None:
    """Write the records as plain WARC files, each record closed by two line ends."""
    records.select(record_bytes().cast("string").alias("value")).write.option("lineSep", EOL * 2).text(path)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of ``pages``, read the archive back, and describe each record."""
    path = run_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
