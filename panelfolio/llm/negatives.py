"""Hard negatives: near vectors of another label, found by filtering with segment summaries.

A vector is cut into segments, of which only the mean and the deviation, the
length of what is left after taking the mean away, are stored.  The inner
product of two vectors is the sum over the segments of size * mean * mean, give
or take deviation * deviation at most.  These bounds rule out pairs first with
one segment, then with more and shorter ones; only what is left is multiplied
out, in exact integers.

Anchors are compared with all vectors in blocks: each pass over the table takes
up to ``ANCHORS_AT_ONCE`` of them along, tasks keep each anchor's best so far,
and a window merges what the tasks found.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfolio.llm.steps import settle
from panelfolio.store import TableStore

ANCHORS_AT_ONCE = 8_192
ROWS_AT_ONCE = 2_048
LEVELS = (1, 4, 16)
POSITIVES, NEGATIVES = 5, 3
# A negative's score is this share of the positive's, in percent.
LEAST_PERCENT, MOST_PERCENT = 50, 95
NOTHING = np.iinfo(np.int64).min


def integer_matrix(column: pa.Array | pd.Series) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    return np.stack(values).astype(np.int64)


def summaries(x: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Means, times the root of the segment's size, and deviations of each row's ``level`` segments."""
    parts = np.array_split(x.astype(np.float64), min(level, x.shape[1]), axis=1)
    means = np.stack([p.sum(axis=1) / np.sqrt(p.shape[1]) for p in parts], axis=1)
    rests = np.stack([np.linalg.norm(p - p.mean(axis=1, keepdims=True), axis=1) for p in parts], axis=1)
    return means, rests


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    if int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return (a.astype(object) @ b.T.astype(object)).astype(np.int64)


def promising(anchors: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray, low: np.ndarray, high: np.ndarray,
              allowed: np.ndarray) -> np.ndarray:
    """Which of the ``allowed`` pairs may score from ``low`` to ``high`` of the anchor, by bounds that get tighter."""
    for (means, rests), level in zip(anchors, LEVELS, strict=True):
        near, far = np.nonzero(allowed.any(axis=1))[0], np.nonzero(allowed.any(axis=0))[0]
        if not len(near):
            break
        other_means, other_rests = summaries(rows[far], level)
        middle, margin = means[near] @ other_means.T, rests[near] @ other_rests.T
        margin += 1 + 1e-9 * (np.abs(middle) + margin)
        allowed[np.ix_(near, far)] &= (middle + margin >= low[near, None]) & (middle - margin <= high[near, None])
    return allowed


def keep_best(best: np.ndarray, names: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge each row's best ``scores`` so far, and whose they are, with new ones; ties go to smaller ids."""
    most = best.shape[1]
    if scores.shape[1] > most:  # all that tie with the last to be kept stay in the choice
        last = -np.partition(-(scores + 1), most - 1, axis=1)[:, most - 1] - 1
        useful = (scores >= np.maximum(last, best[:, -1])[:, None]) & (scores > NOTHING)
        columns = np.nonzero(useful.any(axis=0))[0]
        scores, ids = scores[:, columns], ids[columns]
    scores = np.hstack([best, scores])
    ids = np.hstack([names, np.broadcast_to(ids, (len(names), len(ids)))])
    order = np.lexsort((ids, -(scores + 1)), axis=1)[:, :most]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def scan(targets: pd.DataFrame, most: int, same_label: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's best ``most`` rows for each target, a vector with a label and the ``low`` and ``high`` score it takes."""
    vectors, names, labels = integer_matrix(targets["v"]), targets["anchor_id"].to_numpy(), targets["label"].to_numpy()
    low, high, keys = targets["low"].to_numpy(), targets["high"].to_numpy(), targets["target"].to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [summaries(vectors, level) for level in LEVELS]
        best = np.full((len(vectors), most), NOTHING)
        found = np.full((len(vectors), most), np.iinfo(np.int64).max)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows, ids, own = integer_matrix(part["v"]), part["vec_id"].to_numpy(), part["label"].to_numpy()
                for first in range(0, len(vectors), ROWS_AT_ONCE):
                    some = slice(first, first + ROWS_AT_ONCE)
                    fits = (labels[some, None] == own) == same_label
                    fits &= names[some, None] != ids
                    least = np.maximum(low[some], best[some, -1])
                    fits = promising([(m[some], r[some]) for m, r in known], rows, least, high[some], fits)
                    near, far = np.nonzero(fits.any(axis=1))[0], np.nonzero(fits.any(axis=0))[0]
                    if not len(near):
                        continue
                    scores = products(vectors[some][near], rows[far])
                    right = fits[np.ix_(near, far)] & (scores >= low[some][near, None]) & (scores <= high[some][near, None])
                    scores = np.where(right, scores, NOTHING)
                    best[first + near], found[first + near] = keep_best(best[first + near], found[first + near], scores, ids[far])
        line, place = np.nonzero(best > NOTHING)
        yield pa.RecordBatch.from_arrays([pa.array(keys[line]), pa.array(found[line, place]), pa.array(best[line, place])], ["target", "found", "score"])

    return search


def search_all(rows: DataFrame, targets: pd.DataFrame, most: int, same_label: bool) -> DataFrame:
    """The best ``most`` of ``rows`` for each of the ``targets``: ``target``, ``place`` from 1, ``found`` and ``score``."""
    partial = rows.mapInArrow(scan(targets, most, same_label), "target long, found long, score long")
    place = F.row_number().over(Window.partitionBy("target").orderBy(F.desc("score"), "found"))
    return partial.withColumn("place", place).where(F.col("place") <= most)


def mine_hard_negatives(store: TableStore, vectors: DataFrame, is_anchor: Column, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """Hard negatives of each anchor's positives among ``vec_id``, ``label`` and ``v``, an array of longs.

    A row's score is its inner product with the anchor; of equal scores, the one
    with the smaller ``vec_id`` comes first.  An anchor's positives are its best
    5 other rows of the same label.  For each of them the result has the best 3
    rows of other labels that score 50 to 95 percent of the positive's score:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.  Other columns are ignored.

    Rows without an id or a label take no part, nor do those whose vector is null
    or empty, holds a null or has another length than most.  Ids must be unique.
    Fewer positives or negatives than asked for are returned as they are.  Scores
    must fit 64 bits, or the job fails.
    """
    fine = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull()))
    length = fine.agg(F.mode(F.size("v"), True)).first()[0]
    rows = settle(store, fine.where(F.size("v") == (length or 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "v", is_anchor.alias("asked")), "rows")
    table = rows.select("vec_id", "label", "v")
    turns = max(1, -(-rows.where("asked").count() // anchors_at_once))
    mined = []
    for turn in range(turns):
        here = rows.where(F.col("asked") & (F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn))
        anchors = here.select(F.col("vec_id").alias("anchor_id"), "label", "v").toPandas()
        if anchors.empty:
            continue
        wide = anchors.assign(low=NOTHING + 1, high=np.iinfo(np.int64).max, target=anchors["anchor_id"])
        positives = search_all(table, wide, POSITIVES, same_label=True).toPandas()
        # Scores are integers, so the band of each positive is one of integers too.
        pairs = positives.merge(anchors, left_on="target", right_on="anchor_id").rename(columns={"found": "positive_id", "score": "positive_score"})
        pairs["low"] = [-(-LEAST_PERCENT * int(s) // 100) for s in pairs["positive_score"]]
        pairs["high"] = [MOST_PERCENT * int(s) // 100 for s in pairs["positive_score"]]
        pairs = pairs[pairs["low"] <= pairs["high"]].assign(target=lambda p: np.arange(len(p)))
        if pairs.empty:
            continue
        known = F.broadcast(table.sparkSession.createDataFrame(pairs[["target", "anchor_id", "positive_id", "positive_score"]]))
        negatives = search_all(table, pairs, NEGATIVES, same_label=False).join(known, "target")
        mined.append(settle(store, negatives.select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("found").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), f"mined_{turn}"))
    if not mined:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return functools.reduce(DataFrame.union, mined)
