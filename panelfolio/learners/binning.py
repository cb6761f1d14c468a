"""Per-feature bin edges for histogram learners.

A feature with at most ``max_bins`` distinct values gets the midpoints between
consecutive values; any other feature gets approximate quantiles at
j / max_bins, j = 1 .. max_bins - 1, with a rank error far below 0.001.  Two
aggregation passes compute everything on executors: one for approximate
distinct counts and quantile sketches, one for the exact value sets of the
features whose approximate count is small, so no value set larger than a few
hundred entries is ever collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 255
QUANTILE_ACCURACY = 4_000
# Features whose approximate distinct count is below this have their exact
# value set collected; at rsd 0.05 a feature with at most MAX_BINS values is
# estimated far below the limit, and a collected set stays a few hundred long.
EXACT_SET_LIMIT = 400
DISTINCT_RSD = 0.05


def feature_edges(df: DataFrame, names, max_bins: int = MAX_BINS, features: str = "features") -> dict[str, np.ndarray]:
    """Edges per feature name from the array column ``features`` (nulls skipped)."""
    names = list(names)
    probs = [j / max_bins for j in range(1, max_bins)]
    values = df.select(F.posexplode(features).alias("i", "v")).where("v IS NOT NULL AND NOT isnan(v)")
    sketches = values.groupBy("i").agg(
        F.approx_count_distinct("v", DISTINCT_RSD).alias("distinct"), F.percentile_approx("v", probs, QUANTILE_ACCURACY).alias("quantiles"))
    sketch = {r.i: r for r in sketches.collect()}
    small = [i for i, r in sketch.items() if r.distinct <= EXACT_SET_LIMIT]
    sets = values.where(F.col("i").isin(small)).groupBy("i").agg(F.array_sort(F.collect_set("v")).alias("values"))
    exact = {r.i: np.asarray(r["values"], dtype="float64") for r in sets.collect()} if small else {}

    edges = {}
    for i, name in enumerate(names):
        values = exact.get(i)
        if values is not None and len(values) <= max_bins:
            edges[name] = (values[:-1] + values[1:]) / 2.0 if len(values) > 1 else np.empty(0)
        else:
            edges[name] = np.unique(np.asarray(sketch[i].quantiles, dtype="float64")) if i in sketch else np.empty(0)
    return edges


def edges_table(spark, edges: dict[str, np.ndarray]) -> DataFrame:
    """(feature, edge_index, edge) rows, edge_index counted from 1."""
    rows = [(name, j + 1, float(e)) for name, arr in edges.items() for j, e in enumerate(arr)]
    return spark.createDataFrame(rows, "feature string, edge_index int, edge double")
