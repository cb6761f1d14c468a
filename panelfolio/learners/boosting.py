"""Gradient boosting for squared error on binned features, with early stopping.

The model starts from the mean label.  Each iteration fits a tree to what is
left of the labels and adds a tenth of it.  A fixed share of the rows, chosen by
a hash of their keys, is held out, and fitting stops once no iteration of the
last ``patience`` lowers its loss by more than ``tolerance``.

Every feature is cut into bins once, so a row takes a byte for each feature.
Tasks keep their rows cached in this form, with the scores so far.  A tree grows
level by level: tasks add up what their rows say about each open node, and the
driver chooses the splits from these sums, whose size does not depend on the number
of rows.  What is below a node of at most ``rows_in_task`` rows is grown by one task; only nodes
that can still be among the best splits are handed over, so at most as many as
the tree may have leaves.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfolio.learners.binning import feature_edges
from panelfolio.learners.growing import Forest, Grower, Recipe, best_first, binary_rows, prepare, pruned, with_subtrees
from panelfolio.learners.model import NODE_COLUMNS, TreeModel, feature_rows
from panelfolio.session import ship_package

# Rows of a partition while there are cores to spare, and at most; and those that a task looks at together.
LEAST_ROWS, MOST_ROWS = 20_000, 1_000_000
BLOCK_ROWS = 100_000
# Partitions whose sums the driver adds up itself; those of more are added up by tasks first.
MOST_SUMS = 64
# Squared errors are added up in these steps, so that their sum does not depend on the order.
LOSS_STEP = 2.0**-50


@dataclass(frozen=True)
class Boosting:
    max_iter: int = 150
    rate: float = 0.1
    max_leaves: int = 31
    min_leaf: int = 150
    patience: int = 10
    tolerance: float = 1e-7
    early_stopping: bool = True
    seed: int = 42
    renew_every: int = 10
    rows_in_task: int = 250_000


def held_out(seed: int, keys: tuple[str, ...] = ("gvkey", "datadate")) -> F.Column:
    """True for a fixed tenth of the rows."""
    return F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(10)) == 0


def stalled(losses: list[float], patience: int, tolerance: float) -> bool:
    return len(losses) > patience and min(losses[-patience:]) >= losses[-patience - 1] - tolerance


@dataclass(frozen=True)
class Block:
    """Some rows: ``places`` has a line of bins for each feature."""

    places: np.ndarray
    y: np.ndarray
    holdout: np.ndarray
    score: np.ndarray

    def by_node(self, nodes: pd.DataFrame | dict, grower: Grower, fitted_only: bool = False) -> dict[int, np.ndarray]:
        """The rows in each leaf of a tree whose nodes come after their parents."""
        found = {0: np.nonzero(~self.holdout)[0] if fitted_only else np.arange(len(self.y))}
        feature, threshold, missing_left, left, right = (np.asarray(nodes[c]) for c in ("feature", "threshold", "missing_left", "left", "right"))
        for node in np.nonzero(feature >= 0)[0]:
            rows, f = found.pop(node), feature[node]
            goes_left = grower.left_side(self.places[f][rows], np.searchsorted(grower.edges[f], threshold[node]), missing_left[node])
            found[left[node]], found[right[node]] = rows[goes_left], rows[~goes_left]
        return found

    def rest(self, grower: Grower) -> np.ndarray:
        """What is left of the labels, as whole numbers."""
        return np.rint((self.y - self.score) * grower.grid)

    def with_trees(self, trees: list[pd.DataFrame], rate: float, grower: Grower) -> Block:
        score = self.score.copy()
        for tree in trees:
            value = tree["value"].to_numpy()
            for node, rows in self.by_node(tree, grower).items():
                score[rows] += rate * value[node]
        return Block(self.places, self.y, self.holdout, score)


def blocks_of(rows: DataFrame, grower: Grower, baseline: float, parts: int) -> RDD:
    """``rows`` as blocks in ``parts`` partitions, each row with the score ``baseline``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = binary_rows(grower.binned(feature_rows(batch["features"], grower.width)))
            yield pa.RecordBatch.from_arrays([batch["h"], places, batch["y"], batch["holdout"]], ["h", "places", "y", "holdout"])

    def pack(lines: Iterator[tuple]) -> Iterator[Block]:
        waiting, n = [], 0
        for batch in lines:
            waiting.append(batch)
            n += len(batch[1])
            if n >= BLOCK_ROWS:
                yield block(waiting)
                waiting, n = [], 0
        if n:
            yield block(waiting)

    def block(lines: list[tuple]) -> Block:
        places, y, holdout = (np.concatenate(c) for c in zip(*lines, strict=True))
        return Block(np.ascontiguousarray(places.T), y, holdout, np.full(len(y), baseline))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = b"".join(batch["places"].to_pylist()), batch["y"].to_numpy().tobytes(), batch["holdout"].to_numpy(zero_copy_only=False).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in parts], ["places", "y", "holdout"])

    dealt = rows.mapInArrow(cut, "h long, places binary, y double, holdout boolean").repartition(parts, "h")
    width = grower.width
    arrays = dealt.mapInArrow(join, "places binary, y binary, holdout binary").rdd.map(lambda r: (
        np.frombuffer(r.places, np.uint8).reshape(-1, width), np.frombuffer(r.y), np.frombuffer(r.holdout, bool)))
    return arrays.mapPartitions(pack)


def exact_sum(whole: np.ndarray) -> int:
    """The sum of whole numbers of any size, each of them exact in floating point."""
    low = np.fmod(whole, 2.0**26)
    high = (whole - low) / 2.0**26
    return int(low.sum()) + (exact_sum(high) << 26 if high.any() else 0)


def losses(state: RDD) -> tuple[float | None, float | None]:
    """Half the mean squared error of the fitted and of the held-out rows."""
    def add_up(block: Block) -> list[int]:
        error = np.floor((block.y - block.score) ** 2 / LOSS_STEP + 0.5)
        return [v for side in (~block.holdout, block.holdout) for v in (exact_sum(error[side]), int(side.sum()))]

    found = [sum(v) for v in zip(*state.map(add_up).collect(), strict=True)]
    return tuple(total * LOSS_STEP / n / 2 if n else None for total, n in (found[:2], found[2:]))


def sums_by_node(state: RDD, grower: Grower, forest: Forest, wanted: list[int]) -> dict[int, np.ndarray]:
    """Numbers of fitted rows, and what is left of their labels, by feature and bin for each of the ``wanted`` leaves."""
    nodes, shape = forest.arrays(), (2, grower.width, grower.bins)

    def add_up(blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        totals: dict[int, np.ndarray] = {}
        for block in blocks:
            found, rest = block.by_node(nodes, grower, fitted_only=True), block.rest(grower)
            for node in wanted:
                rows, own = found[node], rest[found[node]]
                if len(rows):
                    totals[node] = totals.get(node, 0) + grower.sums(block.places, np.zeros(len(rows), np.int64), np.ones(len(rows)), own, 1, rows)[:, 0]
        yield from totals.items()

    found = state.mapPartitions(add_up)
    if state.getNumPartitions() > MOST_SUMS:
        found = found.reduceByKey(np.add, min(len(wanted), MOST_SUMS))
    totals = {node: np.zeros(shape) for node in wanted}
    for node, part in found.collect():
        totals[node] += part
    return totals


def split_level(state: RDD, grower: Grower, forest: Forest, wanted: list[int], known: dict[int, np.ndarray]) -> None:
    """Split the ``wanted`` leaves by sums over all rows; ``known`` keeps the sums.

    Only the smaller child's rows are read; the larger one has the rest of their parent's sums.
    """
    sizes, pairs = forest.nodes["n_rows"], {}
    for parent, children in enumerate(zip(forest.nodes["left"], forest.nodes["right"], strict=True)):
        pairs |= dict.fromkeys(children, (parent, *sorted(children, key=lambda c: sizes[c])))
    read = sorted({pairs[node][1] if node in pairs else node for node in wanted})
    known |= sums_by_node(state, grower, forest, read)
    for node in wanted:
        if node not in known:
            parent, smaller, _ = pairs[node]
            known[node] = known[parent] - known[smaller]
    best = grower.best_splits(*np.stack([known[node] for node in wanted], axis=1))
    for node, split in zip(wanted, best.to_dict("records"), strict=True):
        forest.take(grower, node, **split)


def finish_small(state: RDD, grower: Grower, forest: Forest, small: list[int]) -> dict[int, pd.DataFrame]:
    """Everything below each of the ``small`` nodes, grown by the task that gets its rows."""
    nodes, paths = forest.arrays(), [forest.paths[i] for i in small]

    def deal(block: Block) -> Iterator[tuple]:
        found, rest = block.by_node(nodes, grower, fitted_only=True), block.rest(grower)
        for slot, node in enumerate(small):
            if len(found[node]):
                yield slot, (np.take(block.places, found[node], axis=1), rest[found[node]])

    def grow(slot: int, parts: Iterator[tuple]) -> tuple[int, pd.DataFrame]:
        places, rest = (np.concatenate(p, axis=-1) for p in zip(*parts, strict=True))
        return slot, grower.grow(places, np.ones(len(rest)), rest, paths[slot])

    return dict(state.flatMap(deal).groupByKey(len(small), lambda slot: slot).map(lambda kv: grow(*kv)).collect())


def next_tree(state: RDD, grower: Grower, n: int) -> pd.DataFrame:
    """The tree that best fits what is left of the labels of the ``n`` fitted rows."""
    recipe = grower.recipe
    forest, small, known = Forest(recipe, range(1), n), [], {}

    def within(waiting: list[int]) -> list[int]:
        """Those that may still be split: what is not among the best splits now can't be later, when more are known."""
        known = {0} | {c for i in best_first(forest.nodes, recipe.max_leaves) for c in (forest.nodes["left"][i], forest.nodes["right"][i])}
        return [i for i in waiting if i in known and forest.nodes["n_rows"][i] >= 2 * recipe.min_leaf]

    while forest.open:
        waiting, forest.open = within(forest.open), []
        small += [i for i in waiting if forest.nodes["n_rows"][i] <= recipe.rows_in_task]
        large = [i for i in waiting if forest.nodes["n_rows"][i] > recipe.rows_in_task]
        if large:
            split_level(state, grower, forest, large, known)
    small = within(small)
    tree = pd.DataFrame(forest.arrays())
    if small:
        tree = with_subtrees(tree, small, finish_small(state, grower, forest, small))
    tree["value"] = tree["value"] / np.maximum(tree["n_rows"], 1) / grower.grid
    return pruned(tree.astype(NODE_COLUMNS), recipe.max_leaves)


def fit_boosting(train: DataFrame, features: list[str], settings: Boosting = Boosting(),
                 keys: tuple[str, ...] = ("gvkey", "datadate")) -> tuple[TreeModel, list[tuple[int, float, float]]]:
    """The model fitted to ``features`` (an array, with nulls) and ``label``, and its losses after each iteration."""
    spark, width = train.sparkSession, len(features)
    ship_package(spark)
    edges = feature_edges(train, features)
    holdout = held_out(settings.seed, keys) if settings.early_stopping else F.lit(False)
    rows = train.select(F.xxhash64(*keys).alias("h"), "features", F.col("label").alias("y"), holdout.alias("holdout"))
    recipe = Recipe(min_leaf=settings.min_leaf, takes_missing=True, max_leaves=settings.max_leaves, rows_in_task=settings.rows_in_task)
    grower, n = prepare(rows.where("NOT holdout").withColumnRenamed("y", "label"), recipe, width, [edges[f] for f in features])
    baseline, grower.middle = grower.middle, 0.0
    parts = max(min(spark.sparkContext.defaultParallelism, -(-n // LEAST_ROWS)), -(-n // MOST_ROWS))
    start = blocks_of(rows, grower, baseline, parts).persist(StorageLevel.MEMORY_AND_DISK)
    curve, trees, state = [(0, *losses(start))], [], start
    for turn in range(1, settings.max_iter + 1):
        if settings.early_stopping and stalled([c[2] for c in curve], settings.patience, settings.tolerance):
            break
        trees.append(next_tree(state, grower, n))
        # Now and then all trees are added to the first scores, so that a lost executor costs a few iterations at most.
        before, new = (start, trees[:]) if turn % settings.renew_every == 0 else (state, trees[-1:])
        scored = before.map(functools.partial(Block.with_trees, trees=new, rate=settings.rate, grower=grower)).persist(StorageLevel.MEMORY_AND_DISK)
        curve.append((turn, *losses(scored)))
        if state is not start:
            state.unpersist()
        state = scored
    state.unpersist()
    start.unpersist()
    starts = np.cumsum([0, *(len(t) for t in trees)])
    for i, tree in enumerate(trees):
        tree["tree"] = np.int32(i)
        for side in ("left", "right"):
            tree[side] = np.where(tree[side] >= 0, tree[side] + starts[i], -1).astype(np.int32)
    return TreeModel(list(features), baseline, 1 / settings.rate, pd.concat(trees, ignore_index=True)), curve
