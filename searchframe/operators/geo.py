"""IPv4 geolocation as a range join.

Each address range is expanded to the /16 blocks it touches (a range spanning several blocks
gets one row per block), both sides are joined on the block number, and ``ip_from <= ip <=
ip_to`` is checked as a residual. That turns what would be a nested-loop ``between`` join into an
equi-join, which Spark broadcasts or shuffles by the size of the range table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchframe.functions.scalars import ipv4_to_long

GEO_TYPE = "struct<country:string,city:string,lat:double,lon:double>"


def range_blocks(ranges: DataFrame) -> DataFrame:
    """(block, ip_from, ip_to, geoip): one row per /16 block each range touches."""
    blocks = F.sequence(F.shiftright("ip_from", 16), F.shiftright("ip_to", 16))
    geo = F.struct("country", "city", "lat", "lon").cast(GEO_TYPE)
    return ranges.where(F.col("ip_from") <= F.col("ip_to")).select(
        F.explode(blocks).alias("_block"), F.col("ip_from").alias("_ip_from"), F.col("ip_to").alias("_ip_to"),
        geo.alias("_geo"))


def locate(events: DataFrame, ranges: DataFrame, ip_col: str = "clientip", out: str = "geoip") -> DataFrame:
    """Add ``out``: the location of the range holding the event's IPv4 address, else null.

    Every event row is kept (left join); host names, IPv6, malformed and unlisted addresses get
    null. Ranges are expected not to overlap.
    """
    blocks = range_blocks(ranges)
    with_ip = events.withColumn("_ip", ipv4_to_long(ip_col)).withColumn("_block_key", F.shiftright("_ip", 16))
    cond = ((with_ip["_block_key"] == blocks["_block"]) & (with_ip["_ip"] >= blocks["_ip_from"])
            & (with_ip["_ip"] <= blocks["_ip_to"]))
    joined = with_ip.join(blocks, cond, "left")
    return joined.withColumn(out, F.col("_geo")).drop("_ip", "_block_key", "_block", "_ip_from", "_ip_to", "_geo")
