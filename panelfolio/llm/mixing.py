"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equally many words.  Blocks go to whichever
source has the highest quotient ``target / (2 * blocks so far + 1)``, and a
source's blocks go to its shards in the same way, so quotas are whole numbers
that add up exactly.  A shard lays its documents end to end in a seeded order
and takes its blocks from the front, starting over when it runs out.
"""

from __future__ import annotations

import heapq
import itertools
import math
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfolio.llm.steps import ROW, packed, unpacked, with_row_keys
from panelfolio.llm.text import WORD, read_documents, word_count
from panelfolio.store import TableStore

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 16
SHARD_WORDS = 50_000
MOST_SHARDS = 4_096


def capped_targets(sizes: list[int], weights: list[float], most: int = MOST_REPEATS) -> list[float]:
    """Split the sum of ``sizes`` by weight; nobody gets over ``most`` times its size, the others share what is left."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def sainte_lague(shares: list[float], seats: int, limits: list[int]) -> list[int]:
    """Give ``seats`` one by one to the highest quotient share / (2 * seats held + 1), at most ``limits`` each.

    A divisor found by bisection gives all but the last few seats at once.
    """
    held = lambda divisor: [min(m, math.floor(s / divisor + 0.5)) for s, m in zip(shares, limits, strict=True)]
    if seats <= 0 or not any(shares):
        return [0] * len(shares)
    low, high = sum(shares) / (4.0 * seats + 4), 2.0 * max(shares) + 1
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(held(middle)) > seats else (low, middle)
    given = held(high)
    queue = [(-s / (2 * n + 1), i) for i, (s, n, m) in enumerate(zip(shares, given, limits, strict=True)) if s > 0 and n < m]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        given[i] += 1
        if given[i] < limits[i]:
            heapq.heappush(queue, (-shares[i] / (2 * given[i] + 1), i))
    return given


def plan_quotas(shards: pd.DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
                most: int = MOST_REPEATS) -> pd.DataFrame:
    """Add each shard's source size, source target and quota of words to a table of source, shard and words.

    Blocks are no larger than the smallest source, so that it too comes near its target.
    """
    sizes = shards.groupby("source", dropna=False)["words"].sum()
    names = sorted(sizes.index, key=lambda s: (pd.isna(s), "" if pd.isna(s) else s))
    totals = [int(sizes[pd.isna(sizes.index)].iloc[0] if pd.isna(s) else sizes[s]) for s in names]
    block_words = min([block_words, *(n for n in totals if n)])
    targets = capped_targets(totals, [weights[i % len(weights)] for i in range(len(names))], most)
    blocks = sainte_lague(targets, round(sum(targets) / block_words), [most * n // block_words for n in totals])
    planned = []
    for name, total, target, seats in zip(names, totals, targets, blocks, strict=True):
        own = shards[shards["source"].isna() if pd.isna(name) else shards["source"] == name].sort_values("shard")
        words = own["words"].tolist()
        quota = sainte_lague([float(w) for w in words], seats, [most * w // block_words for w in words])
        planned.append(own.assign(source_size=total, target=target, quota=[q * block_words for q in quota]))
    return pd.concat(planned)


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
                  most: int = MOST_REPEATS, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """How many words of each document the mix takes, repeats counted (column ``taken``), by its ``key``.

    Sources get ``weights`` in turn, by code point, a null source last.  Null
    texts have size 0 and are not taken.  Of the table, only one row for each
    shard, of which a source has ``MOST_SHARDS`` at most, reaches the driver.
    """
    spark = docs.sparkSession
    store = TableStore.for_run(spark, "source_mix")
    # Documents without an id are told apart by their texts.
    place = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    sized = store.write(docs.select(
        F.col(key), "source", word_count().alias("size"), place.alias("place")), "sizes")
    shares = sized.groupBy("source").agg(F.sum("size").alias("source_words"))
    n_shards = F.greatest(F.lit(1), F.least(F.lit(MOST_SHARDS), F.ceil(F.col("source_words") / SHARD_WORDS)))
    sharded = sized.join(F.broadcast(shares.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).select(
        key, "source", "size", "place", F.pmod("place", n_shards).alias("shard"))
    totals = sharded.groupBy("source", "shard").agg(F.sum("size").alias("words")).toPandas()
    if totals.empty:
        return sized.select(key, "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"),
                            F.lit(0).cast("long").alias("taken"))
    rows = plan_quotas(totals, weights, block_words, most).astype({"source": object})
    quotas = spark.createDataFrame(
        [(None if pd.isna(r.source) else r.source, int(r.shard), int(r.words), int(r.source_size), float(r.target), int(r.quota))
         for r in rows.itertuples()], "of string, part long, words long, source_size long, target double, quota long")
    order = Window.partitionBy("source", "shard").orderBy("place", key, "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = sharded.withColumn("end", F.sum("size").over(order))
    rest = F.col("quota") % F.col("words")
    part = F.greatest(F.lit(0), F.least(F.col("end"), rest) - (F.col("end") - F.col("size")))
    taken = F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words")) * F.col("size") + part).otherwise(0)
    return laid.join(F.broadcast(quotas), F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part"))).select(
        key, "size", "source_size", "target", taken.cast("long").alias("taken"))


def first_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each text after its first ``cut`` words; null leaves it whole."""
    for batch in batches:
        texts = []
        for text, cut in zip(batch["text"].to_pylist(), batch["cut"].to_pylist(), strict=True):
            ends = (m.end() for m in re.finditer(WORD, text or ""))
            texts.append(text if cut is None else text[: next(itertools.islice(ends, cut - 1, None))])
        names = batch.schema.names
        columns = [pa.array(texts, batch.schema.field("text").type) if n == "text" else batch[n] for n in names if n != "cut"]
        yield pa.RecordBatch.from_arrays(columns, [n for n in names if n != "cut"])


def draw_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mix itself: a row for each time a document is taken, cut where only its first words are.

    Rows are drawn one by one, also where their ``doc_id`` is null or repeated.
    ``n_chars``, if there, follows the text; other columns stay as they are,
    whatever their names.
    """
    slim = packed(docs, "doc_id", "text", "source")
    keyed = with_row_keys(TableStore.for_run(docs.sparkSession, "drawn_mix"), slim)
    mixed = mix_documents(keyed, weights, seed=seed, key=ROW).where("taken > 0").select(
        F.col(ROW).alias("of"), F.col("size").alias("whole"), F.col("taken").alias("words"))
    rest = (F.col("words") % F.col("whole")).cast("int")
    times = F.concat(F.array_repeat(F.lit(None).cast("int"), F.floor(F.col("words") / F.col("whole")).cast("int")),
                     F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    drawn = keyed.join(mixed, keyed[ROW] == mixed["of"]).select(*(keyed[c] for c in slim.columns), F.explode(times).alias("cut"))
    return unpacked(drawn.mapInArrow(first_words, slim.schema), docs)


def run_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    return mix_documents(read_documents(spark, tables))
