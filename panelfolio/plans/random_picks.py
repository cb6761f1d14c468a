"""Are a model's picks better than random picks from the same stocks?

Random portfolios are drawn for every month, each holding as many stocks as the
model did.  Draws are places in the month's pool.  A pool is cut into blocks, and
every block works out the same draws from the same seed and adds up the returns
of its own places, so that no task needs more than one block of a pool.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfolio.plans.scored import OutsideScores
from panelfolio.session import ship_package
from panelfolio.store import TableStore

MONTH = ["model", "yr", "mo"]
#: The error of a probability from so many portfolios is below 0.0023 (one standard deviation).
PORTFOLIOS = 50_000
BLOCK_ROWS = 200_000
BLOCKS_IN_TASK = 8
PLACES_AT_ONCE = 2_000_000
#: Returns this close to each other count as equal.
SAME = 1e-12


def draw_places(rng: np.random.Generator, draws: int, size: int, picks: int) -> np.ndarray:
    """For each draw, ``picks`` different places below ``size``, all choices being equally likely.

    Places drawn twice are drawn again until none is left.  This treats all places
    alike, so no choice is favoured.  It is quick while ``picks`` is at most half of ``size``.
    """
    kind = np.int32 if size <= np.iinfo(np.int32).max else np.int64  # narrow numbers sort several times faster
    places = np.sort(rng.integers(size, size=(draws, picks), dtype=kind), axis=1)
    open_ = np.arange(draws)
    while len(open_):
        again = np.zeros((len(open_), picks), bool)
        again[:, 1:] = places[open_, 1:] == places[open_, :-1]
        unfinished = again.any(axis=1)
        open_, again = open_[unfinished], again[unfinished]
        rows = places[open_]
        rows[again] = rng.integers(size, size=int(again.sum()), dtype=kind)
        places[open_] = np.sort(rows, axis=1)
    return places


def drawn_sums(returns: np.ndarray, first: int, size: int, picks: int, seed: int, portfolios: int) -> np.ndarray:
    """What the places from ``first`` on, whose returns are given, add to the sum of each random portfolio."""
    rng = np.random.default_rng(seed)
    # Of a portfolio that holds most of the pool, what it leaves out is drawn.
    left_out = 2 * picks > size
    chosen = size - picks if left_out else picks
    sums, own = np.zeros(portfolios), np.append(returns, 0.0)
    step = max(1, PLACES_AT_ONCE // max(chosen, 1))
    for start in range(0, portfolios if chosen else 0, step):
        draws = min(step, portfolios - start)
        places = draw_places(rng, draws, size, chosen) - first
        inside = (places >= 0) & (places < len(returns))
        sums[start:start + draws] = own[np.where(inside, places, len(returns))].sum(axis=1)
    return returns.sum() - sums if left_out else sums


def random_picks_test(store: TableStore, scored: DataFrame, returns: DataFrame, portfolios: int = PORTFOLIOS,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per model: its mean return, that of all its stocks, and how likely random picks do at least as well.

    ``returns`` are the model's monthly portfolio returns; months without one are
    left out.  The same rows give the same ``p_value`` again, however they are
    partitioned.
    """
    ship_package(store.spark)
    months = store.write(returns.where("port_ret IS NOT NULL").select(*MONTH, "n_returns", "port_ret"), "months")
    pool = store.write(scored.where("score IS NOT NULL AND ret IS NOT NULL").join(months, MONTH, "left_semi").select(
        *MONTH, "gvkey", "datadate", "ret"), "pool")
    sizes = pool.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("size"), F.avg("ret").alias("pool_ret"))
    models = Window.partitionBy("model")
    monthly = store.write(months.join(sizes, MONTH).withColumn("n_months", F.count(F.lit(1)).over(models)), "sizes")
    block = F.pmod(F.xxhash64("gvkey", "datadate"), F.ceil(F.col("size") / block_rows)).alias("block")
    # A block takes much longer than its few rows suggest, so the tasks are counted by blocks rather than bytes.
    n_blocks = monthly.agg(F.sum(F.ceil(F.col("size") / block_rows))).first()[0] or 1
    blocks = pool.join(monthly, MONTH).select(*MONTH, "gvkey", "datadate", "ret", "size", "n_returns", "n_months", block)
    before = Window.partitionBy(*MONTH).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = blocks.groupBy(*MONTH, "block").agg(F.count(F.lit(1)).alias("n")).select(
        *MONTH, "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["gvkey", "datadate"])
        one = rows.iloc[0]
        seed = zlib.crc32(f"{one['model']} {one['yr']} {one['mo']}".encode())
        sums = drawn_sums(rows["ret"].to_numpy(), int(one["first"]), int(one["size"]), int(one["n_returns"]), seed, portfolios)
        return pd.DataFrame({"model": one["model"], "draw": np.arange(portfolios), "part": sums / one["n_returns"] / one["n_months"]})

    spread = blocks.join(firsts, [*MONTH, "block"]).repartition(-(-n_blocks // BLOCKS_IN_TASK), *MONTH, "block")
    parts = spread.groupBy(*MONTH, "block").applyInPandas(add_up, "model string, draw int, part double")
    drawn = parts.groupBy("model", "draw").agg(F.sum("part").alias("random_ret"))
    real = monthly.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_months"), F.avg("port_ret").alias("mean_ret"), F.avg("pool_ret").alias("pool_ret"))
    as_good = F.avg((F.col("random_ret") >= F.col("mean_ret") - SAME).cast("double")).alias("p_value")
    chance = drawn.join(F.broadcast(real.select("model", "mean_ret")), "model").groupBy("model").agg(as_good)
    return store.write(real.join(chance, "model"), "random_picks")


def run_random_picks_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the outside predictions' portfolios with random ones."""
    flow = OutsideScores(spark, tables_dir)
    store = TableStore.for_run(spark, "random_picks_test")
    return random_picks_test(store, flow.scored(), flow.returns())
