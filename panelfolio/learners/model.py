"""The fitted form that all learners share: regression trees that are added up.

A row's score is ``baseline`` plus the sum of its leaves' values over ``divisor``:
forests divide by their number of trees, boosting by the inverse of its learning
rate.  Splits compare the features themselves with thresholds, so scoring needs
nothing but this table, and a row's score depends on its own features alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfolio.session import ship_package
from panelfolio.store import TableStore

KEPT = ("gvkey", "datadate", "yr", "mo", "label")
NODE_COLUMNS = {
    "tree": "int32", "feature": "int32", "threshold": "float64", "missing_left": "bool", "left": "int32",
    "right": "int32", "value": "float64", "n_rows": "float64", "gain": "float64",
}


def feature_rows(column: pa.Array, width: int) -> np.ndarray:
    """An array column as a matrix; nulls become NaN."""
    return column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(column), width)


def leaves_of(x: np.ndarray, nodes: pd.DataFrame | dict, root: int) -> np.ndarray:
    """The node where each row of ``x`` ends on its way down from ``root``."""
    feature, threshold, left, right = (np.asarray(nodes[c]) for c in ("feature", "threshold", "left", "right"))
    missing_left = np.asarray(nodes["missing_left"])
    at = np.full(len(x), root, np.int64)
    rows = np.arange(len(x)) if feature[root] >= 0 else np.empty(0, np.int64)
    while len(rows):
        node = at[rows]
        value = x[rows, feature[node]]
        goes_left = np.where(np.isnan(value), missing_left[node], value <= threshold[node])
        at[rows] = np.where(goes_left, left[node], right[node])
        rows = rows[feature[at[rows]] >= 0]
    return at


@dataclass(frozen=True)
class TreeModel:
    """Trees as one table of nodes; a leaf's ``feature`` is -1, ``left`` and ``right`` are rows of the table."""

    features: list[str]
    baseline: float
    divisor: float
    nodes: pd.DataFrame

    @property
    def roots(self) -> np.ndarray:
        return np.unique(self.nodes["tree"], return_index=True)[1]

    def score(self, x: np.ndarray) -> np.ndarray:
        nodes = {c: self.nodes[c].to_numpy() for c in self.nodes}
        total = np.zeros(len(x))
        for root in self.roots:
            total += nodes["value"][leaves_of(x, nodes, root)]
        return self.baseline + total / self.divisor

    def predict(self, rows: DataFrame, keep: tuple[str, ...] = KEPT, with_leaf: bool = False) -> DataFrame:
        """``rows`` with ``score`` from their ``features``, and the first tree's ``leaf`` if asked for.

        The model travels to each executor once.
        """
        spark = rows.sparkSession
        ship_package(spark)
        kept = [c for c in keep if c in rows.columns]
        model = spark.sparkContext.broadcast(self)

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = feature_rows(batch["features"], len(model.value.features))
                columns = [batch[c] for c in kept] + [pa.array(model.value.score(x))]
                if with_leaf:
                    columns.append(pa.array(leaves_of(x, model.value.nodes, 0)))
                yield pa.RecordBatch.from_arrays(columns, names)

        added = [T.StructField("score", T.DoubleType())] + [T.StructField("leaf", T.LongType())] * with_leaf
        schema = T.StructType([rows.schema[c] for c in kept] + added)
        names = schema.names
        return rows.select(*kept, "features").mapInArrow(apply, schema)

    @property
    def base(self) -> float:
        """The score that every row would have if no tree split."""
        return float(self.baseline + self.nodes["value"].to_numpy()[self.roots].sum() / self.divisor)

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """How far each feature moves each row's score away from ``base``.

        On a row's way to its leaf, each split moves the expected value from its
        own node's to the next node's; the feature that it tests gets the credit.
        """
        feature, threshold, left, right, missing_left, value = (
            self.nodes[c].to_numpy() for c in ("feature", "threshold", "left", "right", "missing_left", "value"))
        moved = np.zeros((len(x), len(self.features)))
        for root in self.roots:
            rows, at = np.arange(len(x)), np.full(len(x), root)
            while feature[at].max(initial=-1) >= 0:
                inner = feature[at] >= 0
                rows, at = rows[inner], at[inner]
                tested = x[rows, feature[at]]
                after = np.where(np.where(np.isnan(tested), missing_left[at], tested <= threshold[at]), left[at], right[at])
                moved[rows, feature[at]] += value[after] - value[at]
                at = after
        return moved / self.divisor

    def explain(self, rows: DataFrame, keep: tuple[str, ...] = ("gvkey", "datadate")) -> DataFrame:
        """One row for each row and feature: its ``value``, its ``contribution`` to the score, and ``base``.

        ``base`` and a row's contributions add up to its score.
        """
        spark = rows.sparkSession
        ship_package(spark)
        model = spark.sparkContext.broadcast(self)

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            width = len(model.value.features)
            for batch in batches:
                moved = model.value.contributions(feature_rows(batch["features"], width))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(moved.ravel()), width).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), batch["features"], lists], names)

        schema = T.StructType([*(rows.schema[c] for c in keep), rows.schema["features"], T.StructField("moved", T.ArrayType(T.DoubleType()))])
        names = schema.names
        one = F.explode(F.arrays_zip(F.array(*map(F.lit, self.features)).alias("feature"), F.col("features").alias("value"),
                                     F.col("moved").alias("contribution")))
        return rows.select(*keep, "features").mapInArrow(apply, schema).select(*keep, one.alias("one")).select(
            *keep, "one.feature", "one.value", "one.contribution", F.lit(self.base).alias("base"))

    def save(self, store: TableStore, name: str) -> None:
        """Write the model as two tables below ``name``."""
        spark = store.spark
        nodes = self.nodes.assign(node=np.arange(len(self.nodes)))
        store.write(spark.createDataFrame(nodes), f"{name}/nodes")
        store.write(spark.createDataFrame(
            [(self.features, self.baseline, self.divisor)], "features array<string>, baseline double, divisor double"), f"{name}/settings")

    def split_gain(self, each_tree: bool) -> np.ndarray:
        """Each feature's share of the squared error that splits take away.

        With ``each_tree`` trees count equally, as befits a forest; otherwise their
        gains are added up, as boosted trees build on each other.
        """
        splits = self.nodes[self.nodes["feature"] >= 0]
        gain = splits["gain"].to_numpy()
        if each_tree:
            gain = gain / splits.groupby("tree")["gain"].transform("sum").to_numpy()
        shares = np.bincount(splits["feature"], gain, minlength=len(self.features))
        return shares / shares.sum() if shares.sum() > 0 else shares


def load_model(spark: SparkSession, folder: str) -> TreeModel:
    """The model that was saved in ``folder``."""
    settings = spark.read.parquet(f"{folder}/settings").first()
    nodes = spark.read.parquet(f"{folder}/nodes").orderBy("node").toPandas()
    return TreeModel(list(settings["features"]), settings["baseline"], settings["divisor"], nodes[list(NODE_COLUMNS)].astype(NODE_COLUMNS))


def check_complete(train: DataFrame) -> None:
    """Refuse rows that lack a feature or the label."""
    if not train.where(F.exists("features", lambda x: x.isNull() | F.isnan(x)) | F.col("label").isNull()).isEmpty():
        raise ValueError("trees are fitted on complete rows only: a feature or the label is missing")
