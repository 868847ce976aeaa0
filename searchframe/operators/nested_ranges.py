"""Address lookups where ranges nest or overlap: the narrowest range that holds an address wins.

Ranges are first cut into parts that don't overlap, each with the one range that wins there. The cutting
sweeps over the starts and ends of the ranges in one block of 65,536 addresses at a time, so blocks are
worked on side by side. Events then meet one part at most, by an equi-join on the block.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchframe.functions.scalars import ipv4_to_long

BLOCK_BITS = 16
PART_SCHEMA = "block long, part_from long, part_to long, ip_from long, ip_to long, priority long"


def sweep(ranges: pd.DataFrame) -> pd.DataFrame:
    """The parts of one block, from (block, ip_from, ip_to, priority) of all ranges that touch it."""
    block = int(ranges["block"].iloc[0])
    first, last = block << BLOCK_BITS, ((block + 1) << BLOCK_BITS) - 1
    waiting = sorted((max(f, first), min(t, last), f, t, p) for f, t, p in
                     ranges[["ip_from", "ip_to", "priority"]].itertuples(index=False, name=None))[::-1]
    bounds = sorted({b for start, end, *_ in waiting for b in (start, end + 1)})
    open_ranges: list[tuple] = []
    parts: list[list[int]] = []
    for start, after in zip(bounds, bounds[1:]):
        while waiting and waiting[-1][0] <= start:
            _, end, ip_from, ip_to, priority = waiting.pop()
            heapq.heappush(open_ranges, (ip_to - ip_from, ip_from, priority, ip_to, end))
        while open_ranges and open_ranges[0][-1] < start:
            heapq.heappop(open_ranges)
        if not open_ranges:
            continue
        _, ip_from, priority, ip_to, _ = open_ranges[0]
        if parts and parts[-1][2:] == [ip_from, ip_to, priority] and parts[-1][1] == start - 1:
            parts[-1][1] = after - 1
        else:
            parts.append([start, after - 1, ip_from, ip_to, priority])
    return pd.DataFrame([[block, *part] for part in parts], columns=["block", "part_from", "part_to", "ip_from", "ip_to", "priority"])


def disjoint_parts(ranges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parts that don't overlap, each with ip_from, ip_to and ``columns`` of the range that wins there.

    ``ranges`` has ip_from, ip_to (both included), priority and ``columns``. The range with fewer addresses wins, then
    that with the smaller ip_from, then the smaller priority. Of ranges equal in all three, one is taken.
    """
    valid = ranges.where("ip_from <= ip_to").dropDuplicates(["ip_from", "ip_to", "priority"])
    blocks = F.sequence(F.shiftright("ip_from", BLOCK_BITS), F.shiftright("ip_to", BLOCK_BITS))
    keys = valid.select(F.explode(blocks).alias("block"), "ip_from", "ip_to", F.col("priority").cast("long").alias("priority"))
    parts = keys.groupBy("block").applyInPandas(sweep, PART_SCHEMA)
    return parts.join(valid.select("ip_from", "ip_to", "priority", *columns), ["ip_from", "ip_to", "priority"]).drop("priority")


def locate_narrowest(events: DataFrame, ranges: DataFrame, columns: Sequence[str], ip_column: str = "clientip") -> DataFrame:
    """``events`` with ip_from, ip_to and ``columns`` of the narrowest range that holds their IPv4 address.

    Every event stays once. Without a range, or without a valid address, the new columns are null.
    """
    parts = disjoint_parts(ranges, columns)
    address = events.withColumn("_ip", ipv4_to_long(ip_column))
    inside = ((F.shiftright("_ip", BLOCK_BITS) == parts["block"]) & F.col("_ip").between(parts["part_from"], parts["part_to"]))
    return address.join(parts, inside, "left").select(*events.columns, "ip_from", "ip_to", *columns)
