"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few random directions, shifted at random and ordered
along a Hilbert curve, which mostly keeps close points close.  Spark
range-partitions each ordering and cuts it into blocks of equally many vectors; a
query is compared with its own and both adjacent blocks, and what all curves
found is merged and ranked by exact cosine.  Curves are added until a sample of
queries, searched exhaustively too, finds enough of its true neighbours.  Tables of
any size are searched in this way; one that fits in a block is searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfolio.llm.steps import settle
from panelfolio.session import ship_package
from panelfolio.store import TableStore

DIRECTIONS, BITS = 8, 7
#: Vectors of a block.  Placing one on a curve costs about as much as comparing it with a thousand queries, so large blocks pay.
BLOCK = 8_192
#: Curves of the first round; each further one has twice as many, up to a limit that bounds what is shuffled at a time.
FIRST_CURVES, CURVES_AT_ONCE = 4, 16
QUERIES_AT_ONCE = 512
ROWS_AT_ONCE = 1_024
PAIRS_AT_ONCE = 100_000
SAMPLE_QUERIES = 100
#: Cosines that agree to so many digits count as equal, as rounding alone makes them differ.
DIGITS = 12
TIE = 10.0 ** (1 - DIGITS)
RECALL = 0.95


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point, whose coordinates have ``bits`` bits, on the Hilbert curve.

    From the highest bit down, each coordinate's bit says how the cell's inner
    axes are mirrored or swapped; the Gray code of the results gives the order.
    """
    x = points.T.astype(np.uint64)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            mirrored = (x[i] >> np.uint64(bit)) & one == one
            swapped = np.where(mirrored, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] = np.where(mirrored, x[0] ^ below, x[0] ^ swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> np.uint64(bit)) & one == one, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= flips
    keys = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << one) | ((axis >> np.uint64(bit)) & one)
    return keys.astype(np.int64)


def curve_key(unit: np.ndarray, curve: int) -> np.ndarray:
    rng = np.random.default_rng(curve)
    directions, _ = np.linalg.qr(rng.normal(size=(unit.shape[1], min(DIRECTIONS, unit.shape[1]))))
    # A random direction's share of a unit vector seldom exceeds four times its usual size.
    places = (unit @ directions * np.sqrt(unit.shape[1]) / 4 + 1) / 2 + rng.uniform(-0.1, 0.1, directions.shape[1])
    return hilbert_keys(np.clip(places * 2**BITS, 0, 2**BITS - 1), BITS)


def matrix(column: pa.Array | pd.Series) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    return np.stack(values).astype(np.float64)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_in(queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int) -> pd.DataFrame:
    """The ``most`` best of ``vectors`` for each query with their exact cosines, the smaller ids of those that tie."""
    rough = unit(queries) @ unit(vectors).T
    kept = min(most, len(ids))
    # Whatever may tie with the last one kept is compared exactly.
    last = -np.partition(-rough, kept - 1, axis=1)[:, kept - 1 : kept]
    rows, columns = np.nonzero(rough >= last - TIE)
    score = np.concatenate([cosines(queries[rows[i : i + PAIRS_AT_ONCE]], vectors[columns[i : i + PAIRS_AT_ONCE]])
                            for i in range(0, len(rows), PAIRS_AT_ONCE)])
    found = ids[columns]
    order = np.lexsort((found, -score.round(DIGITS), rows))
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    best = order[place < kept]
    return pd.DataFrame({"query": names[rows[best]], "found": found[best], "score": score[best]})


FOUND = "query long, found long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` of the vectors that have a direction: finite, not all zero, of the usual length."""
    fine = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    clean = vectors.where(fine).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    length = clean.agg(F.mode(F.size("v"), True)).first()[0]
    return clean.where(F.size("v") == (length or 0))


def lay_blocks(store: TableStore, points: DataFrame, curves: range) -> DataFrame:
    """``id``, ``curve`` and ``block``: the place of each vector along each curve."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                directions = unit(matrix(batch["v"]))
                for c in curves:
                    yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.full(len(batch), c, np.int32)), pa.array(curve_key(directions, c))], ["id", "curve", "key"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], batch["curve"], pa.array(np.full(len(batch), TaskContext.get().partitionId(), np.int32)),
                                              pa.array(np.arange(seen, seen + len(batch)))], ["id", "curve", "part", "place"])
            seen += len(batch)

    keyed = settle(store, points.select("id", "v").mapInArrow(keys, "id long, curve int, key long"), f"keys_{curves.start}")
    placed = settle(store, keyed.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id").mapInArrow(
        number, "id long, curve int, part int, place long"), f"places_{curves.start}")
    # One row for each partition and curve says where the partition's first vector stands on the curve.
    starts = placed.groupBy("curve", "part").agg(F.min("place").alias("low"), F.count("*").alias("n")).withColumn(
        "start", F.sum("n").over(Window.partitionBy("curve").orderBy("part")) - F.col("n"))
    return placed.join(F.broadcast(starts), ["curve", "part"]).select(
        "id", "curve", F.floor((F.col("start") + F.col("place") - F.col("low")) / BLOCK).alias("block"))


def search_blocks(points: DataFrame, blocks: DataFrame, most: int) -> DataFrame:
    own = points.join(blocks, "id")
    asked = own.where("asked").withColumn("block", F.explode(F.array(*(F.col("block") + i for i in (-1, 0, 1)))))

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query": [], "found": [], "score": []})
        asked, names, near, ids = matrix(queries["v"]), queries["id"].to_numpy(), matrix(vectors["v"]), vectors["id"].to_numpy()
        return pd.concat([nearest_in(asked[i : i + QUERIES_AT_ONCE], names[i : i + QUERIES_AT_ONCE], near, ids, most)
                          for i in range(0, len(asked), QUERIES_AT_ONCE)])

    return asked.select("curve", "block", "id", "v").toDF("line", "part", "id", "v").groupBy("line", "part").cogroup(
        own.select("curve", "block", "id", "v").groupBy("curve", "block")).applyInPandas(compare, FOUND)


def best(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(F.round("score", DIGITS)), "found")
    return found.dropDuplicates(["query", "found"]).withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def search_all(points: DataFrame, asked: DataFrame, most: int) -> DataFrame:
    """The true neighbours of the queries ``asked``, which must fit in memory."""
    chosen = asked.select("id", "v").toPandas()
    names, queries = chosen["id"].to_numpy(), matrix(chosen["v"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pd.DataFrame({"query": [], "found": [], "score": []}).astype({"query": "int64", "found": "int64"})
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                kept = pd.concat([kept, nearest_in(queries, names, matrix(part["v"]), part["id"].to_numpy(), most)])
                order = np.lexsort((kept["found"], -kept["score"].round(DIGITS)))
                kept = kept.iloc[order].groupby("query").head(most)
        yield pa.RecordBatch.from_pandas(kept, preserve_index=False)

    return best(points.select("id", "v").mapInArrow(compare, FOUND), most)


def search(store: TableStore, points: DataFrame, most: int, recall: float) -> DataFrame:
    """The ``most`` nearest points of each query, itself included, by as many curves as it takes."""
    sample = points.where("asked").orderBy(F.xxhash64("id")).limit(SAMPLE_QUERIES)
    found = points.sparkSession.createDataFrame([], FOUND)
    if sample.isEmpty():
        return found
    # Whatever is as near as the last true neighbour will do, as any number of vectors may tie with it.
    score = F.round("score", DIGITS)
    truth = settle(store, search_all(points, sample, most).groupBy("query").agg(F.min(score).alias("last"), F.count("*").alias("n")), "truth")
    wanted = truth.agg(F.sum("n")).first()[0]
    curves = range(FIRST_CURVES)
    while True:
        more = search_blocks(points, lay_blocks(store, points, curves), most)
        found = settle(store, best(found.union(more), most), f"found_{curves.start}")
        if found.join(F.broadcast(truth), "query").where(score >= F.col("last")).count() >= recall * wanted:
            return found
        curves = range(curves.stop, curves.stop + min(2 * len(curves), CURVES_AT_ONCE))


def nearest_neighbours(vectors: DataFrame, every: int, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest of all other vectors for those whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the cosine ``score``;
    ties go to the smaller ``vec_id``.  Equal vectors are searched as one, so that
    large groups of copies are no special case.  Null, zero and non-finite
    vectors, and those of another length than most, take no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    store = TableStore.for_run(spark, "neighbours")
    named = settle(store, usable(vectors).withColumn("same", F.xxhash64("v")), "vectors")
    copies = named.withColumn("nth", F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))).where(F.col("nth") <= k + 1)
    asked = named.where(F.col("vec_id") % every == 0).select("same").distinct().withColumn("asked", F.lit(True))
    points = settle(store, copies.where("nth = 1").join(asked, "same", "left").select(
        F.col("vec_id").alias("id"), "same", "v", F.coalesce("asked", F.lit(False)).alias("asked")), "points")
    found = search(store, points, k + 1, recall)
    groups = points.select(F.col("id").alias("found"), "same").join(copies.select("same", "vec_id"), "same").drop("same")
    answers = found.join(groups, "found").join(points.select(F.col("id").alias("query"), "same"), "query").select("same", "vec_id", "score")
    queries = named.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "same")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id"))
    return queries.join(answers, "same").where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{tables}/embeddings.parquet"), every=50)
