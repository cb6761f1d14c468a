"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many places of a ring, and a key goes to the first shard
clockwise from its own place.  No shard takes more than its capacity: keys that
find it full go on clockwise to the next shard with room.  Loads are therefore
balanced as tightly as asked, and a further shard moves few keys besides those
that it takes.

Spark counts the keys at each place.  Only these counts, of which there are at
most ``PLACES`` and a few for very common keys, meet on the driver, which deals
out each place's keys as ranges of their order there.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfolio.llm.steps import ROW, with_row_keys
from panelfolio.llm.text import read_documents, whole_text
from panelfolio.store import TableStore

PLACES = 1 << 16
POINTS = 256
# Rows at one place that are put in order by one task; a place with more is cut into parts.
ROWS_AT_ONCE = 500_000


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """Place and shard of every virtual node, clockwise."""
    def place(shard: int, point: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()) % PLACES

    return sorted((place(s, p), s) for s in range(shards) for p in range(points))


def capacities(rows: int, shards: int, spare: float) -> list[int]:
    """Rows that each shard may take: ``spare`` more than its even share, or exactly that share."""
    if spare > 0:
        return [math.ceil((1 + spare) * rows / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def deal(counts: Iterable[tuple[int, int, int]], shards: int, spare: float = 0.0, points: int = POINTS) -> pd.DataFrame:
    """Give the rows at each ``place`` and ``part`` to shards.

    A line of the result says that the rows numbered over ``low`` up to
    ``high`` there go to ``shard``, where they take the slots from ``slot`` on.
    """
    groups = sorted(counts)
    room = capacities(sum(n for _, _, n in groups), shards, spare)
    stops = ring(shards, points)
    used, further = [0] * shards, list(range(1, len(stops))) + [0]
    dealt, waiting = [], []

    def take(place: int, part: int, low: int, high: int, shard: int) -> int:
        taken = min(high - low, room[shard])
        if taken:
            dealt.append((place, part, low, low + taken, shard, used[shard]))
            room[shard] -= taken
            used[shard] += taken
        return low + taken

    stop = 0
    for place, part, n in groups:
        while stop < len(stops) and stops[stop][0] < place:
            stop += 1
        home = stop % len(stops)
        low = take(place, part, 0, n, stops[home][1])
        if low < n:
            waiting.append((place, part, low, n, home))
    for place, part, low, n, home in waiting:
        at, passed = home, []
        while low < n:
            while not room[stops[at][1]]:
                passed.append(at)
                at = further[at]
            low = take(place, part, low, n, stops[at][1])
        for full in passed:  # later keys skip the full shards in one step
            if full != at:
                further[full] = at
    return pd.DataFrame(dealt, columns=["place", "part", "low", "high", "shard", "slot"])


def assign_shards(store: TableStore, rows: DataFrame, key: str = "doc_id", shards: int = 40, spare: float = 0.0,
                  points: int = POINTS, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """``rows`` with their ``shard`` and ``slot``, their place in it counted from 0 without gaps.

    ``spare`` is the share by which a shard may exceed the even number of rows;
    at 0 these numbers differ by one at most.  Null keys count as one key.  Rows
    with equal keys stand at one place, and go on to further shards like others
    once a shard is full, so any number of them is fine.  Columns named ``shard``
    or ``slot`` are replaced, an empty table stays empty.  All columns are
    shuffled once: pass the key and what else is needed, not long texts.
    """
    spark = rows.sparkSession
    packed = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot"))).alias("row"),
                         F.xxhash64(F.col(f"`{key}`").cast("string")).alias("hash"))
    placed = with_row_keys(store, packed.withColumn("place", F.pmod("hash", F.lit(PLACES)).cast("int")))
    counts = {r.place: r["count"] for r in placed.groupBy("place").count().collect()}
    crowded = {place: math.ceil(n / rows_at_once) for place, n in counts.items() if n > rows_at_once}
    part = F.lit(0)
    groups = [(place, 0, n) for place, n in counts.items() if place not in crowded]
    if crowded:
        parts = F.create_map(*(F.lit(x) for item in crowded.items() for x in item))
        part = F.pmod(F.xxhash64(ROW), F.coalesce(F.element_at(parts, F.col("place")), F.lit(1))).cast("int")
        busy = placed.where(F.col("place").isin(*crowded)).groupBy("place", part.alias("part")).count()
        groups += [(r.place, r.part, r["count"]) for r in busy.collect()]
    if not groups:
        return placed.select("row.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    dealt = F.broadcast(spark.createDataFrame(
        deal(groups, shards, spare, points), "place int, part int, low long, high long, shard int, slot long"))
    order = Window.partitionBy("place", "part").orderBy("hash", ROW)
    numbered = placed.withColumn("part", part).withColumn("number", F.row_number().over(order))
    found = numbered.join(dealt, ["place", "part"]).where("number > low AND number <= high")
    return found.select("row.*", "shard", (F.col("slot") + F.col("number") - F.col("low") - 1).alias("slot"))


def run_document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents to 40 shards whose numbers of documents differ by one at most."""
    docs = read_documents(spark, tables).select(
        "doc_id",
        (F.octet_length(whole_text()) + 16).cast("long").alias("size"),
        F.crc32(whole_text().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(TableStore.for_run(spark, "document_shards"), docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
