"""Steps of long jobs: tables between them, freed disk, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfolio.session import free_shuffles
from panelfolio.store import TableStore

ROW = "_row_key"
OTHERS = "_other_columns"


def settle(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    """Write ``df``, read it back, and let go of the shuffle files that made it."""
    table = store.write(df, name)
    free_shuffles(df.sparkSession)
    return table


def with_row_keys(store: TableStore, df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for every row in ``ROW``, written so that it stays the same."""
    return settle(store, df.withColumn(ROW, F.monotonically_increasing_id()), "keyed")


def packed(docs: DataFrame, *own: str) -> DataFrame:
    """The columns ``own`` of ``docs``, with all others in one, so that none can clash with a name that a job adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in own]
    return docs.select(*own, F.struct(F.lit(0).alias(ROW), *others).alias(OTHERS))


def unpacked(docs: DataFrame, like: DataFrame) -> DataFrame:
    """What :func:`packed` made, as columns in the order of ``like`` again; ``n_chars``, if there, follows the text."""
    columns = {c: F.col(c) if c in docs.columns else F.col(f"{OTHERS}.`{c}`") for c in like.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(like.schema["n_chars"].dataType)
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def connected(store: TableStore, links: DataFrame, name: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any path, for links ``a``, ``b`` between longs.

    Each round takes the smallest root next door and then that root's own root,
    so long chains shorten fast.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = settle(store, both.where("a <> b").distinct(), f"{name}_edges")
    roots = settle(store, edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), f"{name}_0")
    turn = 0
    while True:
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        moved = roots.join(near, roots["node"] == near["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        upper = roots.select(F.col("node").alias("via"), F.col("root").alias("top"))
        turn += 1
        after = settle(store, moved.join(upper, "via", "left").select(
            "node", "old", F.least("via", F.coalesce("top", "via")).alias("root")), f"{name}_{turn}")
        if after.where("root <> old").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", "root")
