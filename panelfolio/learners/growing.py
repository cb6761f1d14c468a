"""Growing regression trees on Spark: large nodes by sums over all rows, small ones whole in one task.

A node with more than a set number of sampled rows is split by a pass over the
table: tasks add up weights and labels on either side of each candidate
threshold, a shuffle by node adds up what the tasks found, and only the chosen
split reaches the driver.  The rows of a smaller node are shuffled to one task,
which grows everything below it.  Trees have no depth limit.

Labels are whole numbers here, small enough for their sums to be exact in
floating point, and every random draw comes from a hash of the record or of the
node's path.  A tree is therefore the same however the rows are partitioned, and
wherever a node is split.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfolio.learners.model import NODE_COLUMNS, TreeModel, check_complete, feature_rows, leaves_of
from panelfolio.session import free_shuffles, ship_package

# Sampled rows of a node that one task grows whole: of a single tree, which has to be shared out, and at most.
ROWS_IN_TASK, MOST_IN_TASK = 100_000, 1_250_000
# Copies of rows that one round of shuffles may hand to tasks, one for each tree that draws the row; rows of bins take far less room.
COPIES_AT_ONCE, BINNED_FOR_ONE = 30_000_000, 6
# Copies of rows for which a partition is worth its while.
ROWS_IN_PARTITION = 20_000
# Nodes whose sums a task holds at a time, and rows and sums that it works on together, as many as fit the processor's cache.
NODES_AT_ONCE = 64
ROWS_AT_ONCE, SUMS_AT_ONCE = 32_768, 50_000
SAMPLE_ROWS = 50_000
MOST_BINS = 256
# Splits must lower the squared error by more than rounding could.
LEAST_GAIN = 1e-26

_GOLD, _M1, _M2 = (np.uint64(v) for v in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def scramble(*parts: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of integers, element by element."""
    z = np.zeros(np.broadcast_shapes(*(np.shape(p) for p in parts)), np.uint64)
    with np.errstate(over="ignore"):
        for part in parts:
            z = z + (np.asarray(part).astype(np.uint64) + np.uint64(1)) * _GOLD
            z = (z ^ (z >> np.uint64(30))) * _M1
            z = (z ^ (z >> np.uint64(27))) * _M2
            z = z ^ (z >> np.uint64(31))
    return z


def uniform(*parts: np.ndarray | int) -> np.ndarray:
    """A number from 0 up to 1 for each element."""
    return (scramble(*parts) >> np.uint64(11)).astype(np.float64) / 2.0**53


@dataclass(frozen=True)
class Recipe:
    """What kind of trees to grow.

    ``fraction`` draws a bootstrap sample of that share of the rows for each
    tree: how often a row is in it follows Poisson's law.  Without it every tree
    sees every row once.  ``random_thresholds`` draws one threshold for each
    feature between its smallest and largest value in the node; otherwise up to
    255 quantiles are tried.  ``takes_missing`` lets splits send missing values to
    the better side.  With ``max_leaves`` only the best splits are made, each one
    being the best that is possible after those before it.  ``rows_in_task`` is
    the largest node that one task grows whole; without it, it depends on ``trees``.
    """

    trees: int = 1
    min_leaf: int = 75
    fraction: float | None = None
    random_thresholds: bool = False
    takes_missing: bool = False
    max_leaves: int | None = None
    seed: int = 7
    rows_in_task: int | None = None

    @property
    def whole_rows(self) -> int:
        """The sampled rows up to which a node is grown whole: many trees keep all tasks busy even if each has one alone."""
        return self.rows_in_task or min(MOST_IN_TASK, ROWS_IN_TASK * self.trees)


@dataclass
class Grower:
    recipe: Recipe
    width: int
    edges: list[np.ndarray]
    middle: float = 0.0  # label = middle + whole number / grid
    grid: float = 1.0
    chances: np.ndarray = field(default_factory=lambda: np.empty(0))

    @functools.cached_property
    def bins(self) -> int:
        most = max((len(e) for e in self.edges), default=0)
        return 2 if self.recipe.random_thresholds else most + 1 + self.recipe.takes_missing

    def weights(self, row_hash: np.ndarray, tree: int) -> np.ndarray:
        if self.recipe.fraction is None:
            return np.ones(len(row_hash))
        return np.searchsorted(self.chances, uniform(self.recipe.seed, tree, row_hash.view(np.uint64)), side="right").astype(np.float64)

    def shares(self, path: np.ndarray) -> np.ndarray:
        """How far each node's random thresholds lie between the smallest and the largest value of each feature."""
        return uniform(path[:, None], np.arange(self.width))

    def between(self, low: np.ndarray, high: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Thresholds from the smallest value up to but not the largest."""
        drawn = low + share * (high - low)
        return np.where(drawn < high, drawn, low)

    def binned(self, x: np.ndarray) -> np.ndarray:
        """Each value's bin; missing ones have the last bin to themselves."""
        places = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(self.edges)], axis=1)
        return np.where(np.isnan(x), self.bins - 1, places).astype(np.uint8)

    def left_side(self, places: np.ndarray, place: np.ndarray, missing_left: np.ndarray) -> np.ndarray:
        left = places <= place
        return np.where(places == self.bins - 1, missing_left, left) if self.recipe.takes_missing else left

    def sums(self, places: np.ndarray, slot: np.ndarray, w: np.ndarray, s: np.ndarray, slots: int, at: np.ndarray | None = None) -> np.ndarray:
        """Weights and labels by slot, feature and bin of all rows or those ``at``; ``places`` has a line of bins for each feature."""
        found, even = np.zeros((2, self.width, slots * self.bins)), bool((w == 1).all())
        for begin in range(0, len(slot), ROWS_AT_ONCE):
            some = slice(begin, begin + ROWS_AT_ONCE)
            low, high = slot[some].min() * self.bins, (slot[some].max() + 1) * self.bins
            first, own_w, own_s = slot[some] * self.bins - low, None if even else w[some], s[some]
            cell = np.empty_like(first)
            for f, own in enumerate(places[:, some] if at is None else np.take(places, at[some], axis=1)):
                np.add(first, own, out=cell)
                found[0, f, low:high] += np.bincount(cell, own_w, high - low)
                found[1, f, low:high] += np.bincount(cell, own_s, high - low)
        return found.reshape(2, self.width, slots, self.bins).swapaxes(1, 2)

    def draw_sides(self, x: np.ndarray, ends: np.ndarray, path: np.ndarray, w: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, ...]:
        """Random thresholds of nodes and the sums on both sides of them; each node has the rows between two ``ends``."""
        share, both = self.shares(path), np.stack([w, s], axis=1)
        drawn, found = np.empty(share.shape), np.empty((2, len(path), self.width, 2))
        for node, (a, b) in enumerate(zip(ends, ends[1:])):
            own = x[:, a:b]
            drawn[node] = self.between(own.min(axis=1), own.max(axis=1), share[node])
            # Sums of whole numbers, exact in any order.
            right = (own > drawn[node][:, None]).astype(np.float64) @ both[a:b]
            found[:, node, :, 1], found[:, node, :, 0] = right.T, (both[a:b].sum(axis=0) - right).T
        return drawn, found

    def best_splits(self, w: np.ndarray, s: np.ndarray) -> pd.DataFrame:
        """For each slot its sums and its best split, ``feature`` -1 if none will do; ties go to the first candidate."""
        some = max(1, SUMS_AT_ONCE // max(1, self.width * self.bins))
        parts = [self.best_of(w[i : i + some], s[i : i + some]) for i in range(0, len(w), some)]
        return pd.DataFrame({c: np.concatenate([p[c] for p in parts]) for c in parts[0]})

    def best_of(self, w: np.ndarray, s: np.ndarray) -> dict[str, np.ndarray]:
        all_w, all_s, rows = w[:, 0].sum(axis=1), s[:, 0].sum(axis=1), np.arange(len(w))
        left_w, left_s = np.cumsum(w, axis=2)[:, :, :-1], np.cumsum(s, axis=2)[:, :, :-1]
        steps = self.bins - 1
        if self.recipe.takes_missing:  # the last bin is on the right so far; try it on the left as well
            left_w, left_s = (np.concatenate([left, left + v[:, :, -1:]], axis=2) for left, v in ((left_w, w), (left_s, s)))
        if not left_w.size:
            nothing = {c: rows * 0.0 for c in ("gain", "left_w", "left_s")}
            return {"n_rows": all_w, "s": all_s, "feature": rows * 0 - 1, "place": rows * 0, "missing_left": rows < 0, **nothing}
        right_w, mean = all_w[:, None, None] - left_w, all_s / np.maximum(all_w, 1)
        fits = np.minimum(left_w, right_w) >= self.recipe.min_leaf
        # How far the left side's labels are from the node's mean decides how much error the split removes.
        gain = left_w * mean[:, None, None]
        np.subtract(left_s, gain, out=gain)
        gain *= gain
        gain *= all_w[:, None, None]
        right_w *= left_w
        gain /= np.maximum(right_w, 1, out=right_w)
        gain[~fits] = -np.inf
        best = gain.reshape(len(w), -1).argmax(axis=1)
        at = (rows, *np.divmod(best, left_w.shape[2]))
        good = fits[at] & (gain[at] > LEAST_GAIN * all_w * mean**2)
        # Where nothing is missing, what is missing later goes with the larger side.
        seen = w[rows, at[1], -1] > 0
        missing_left = self.recipe.takes_missing & np.where(seen, at[2] >= steps, left_w[at] >= all_w - left_w[at])
        return {
            "n_rows": all_w, "s": all_s, "feature": np.where(good, at[1], -1), "place": at[2] % steps, "missing_left": missing_left & good,
            "gain": np.where(good, gain[at] / self.grid**2, 0.0), "left_w": left_w[at], "left_s": left_s[at]}

    def grow(self, x: np.ndarray, w: np.ndarray, s: np.ndarray, path: int) -> pd.DataFrame:
        """Everything below a node, its own row first, from its rows: a line for each feature, of values for random thresholds, else of bins.

        ``x`` is put in another order on the way, so that the rows of each node lie together.
        """
        rows, slot, paths, count, levels = np.arange(len(w)), np.zeros(len(w), np.int64), np.array([path], np.uint64), 1, []
        parents = None  # sums of the nodes that the level above has split, where they are few
        while len(paths):
            level = {"n_rows": np.bincount(slot, w[rows], len(paths)), "s": np.bincount(slot, s[rows], len(paths))}
            level |= {c: np.full(len(paths), -1) for c in ("feature", "left", "right")} | {c: np.zeros(len(paths)) for c in ("gain", "threshold")}
            level["missing_left"] = np.zeros(len(paths), bool)
            # Nodes that are large enough to be split come first.
            able = level["n_rows"] >= 2 * self.recipe.min_leaf
            nodes, n_able = np.argsort(~able, kind="stable"), int(able.sum())
            if len(paths) > 1:
                number = np.argsort(nodes)[slot]
                order = np.argsort(number.astype(np.uint16) if len(paths) < 2**16 else number, kind="stable")
                slot, rows = number[order], rows[order]
                for line in x:
                    line[: len(rows)] = line[rows]
                x, w, s = x[:, : len(rows)], w[rows], s[rows]
            ends, goes_left = np.searchsorted(slot, np.arange(len(paths) + 1)), np.zeros(len(slot), bool)
            known = None if parents is None else self.sums_of_pairs(parents, nodes, ends, x, slot, w, s)
            for first in range(0, n_able, NODES_AT_ONCE):
                here = nodes[: n_able][first : first + NODES_AT_ONCE]
                some = slice(ends[first], ends[first + len(here)])
                own = slot[some] - first
                if self.recipe.random_thresholds:
                    drawn, totals = self.draw_sides(x[:, some], ends[first : first + len(here) + 1] - ends[first], paths[here], w[some], s[some])
                else:
                    totals = self.sums(x[:, some], own, w[some], s[some], len(here)) if known is None else known[:, here]
                found = self.best_splits(*totals)
                feature, place = found["feature"].to_numpy(), found["place"].to_numpy()
                missing_left = found["missing_left"].to_numpy()
                level["feature"][here], level["gain"][here], level["missing_left"][here] = feature, found["gain"], missing_left
                threshold = drawn[np.arange(len(here)), feature] if self.recipe.random_thresholds else self.edge_at(feature, place)
                level["threshold"][here] = threshold
                tested = x[feature[own], np.arange(some.start, some.stop)]
                goes_left[some] = tested <= threshold[own] if self.recipe.random_thresholds else self.left_side(tested, place[own], missing_left[own])
            split = level["feature"] >= 0
            if self.recipe.max_leaves and split.any():
                split &= self.worth_splitting(levels, level, count)
                level["feature"][~split] = -1
            pair = np.where(split, 2 * (np.cumsum(split) - 1), -1)
            level["left"], level["right"] = np.where(split, count + pair, -1), np.where(split, count + pair + 1, -1)
            count += 2 * int(split.sum())
            levels.append(pd.DataFrame(level))
            slot = nodes[slot]
            rows = np.nonzero(split[slot])[0]
            slot = (pair[slot] + ~goes_left)[rows]
            few = not self.recipe.random_thresholds and split.any() and n_able <= NODES_AT_ONCE
            parents = totals[:, split[nodes[:n_able]]] if few else None
            paths = child_paths(paths[split])
        return pd.concat(levels, ignore_index=True)

    def sums_of_pairs(self, parents: np.ndarray, nodes: np.ndarray, ends: np.ndarray, x: np.ndarray, slot: np.ndarray, w: np.ndarray,
                      s: np.ndarray) -> np.ndarray:
        """Sums of the two children of each node: only the smaller one's rows are read, the other has the rest."""
        sizes = np.empty(len(nodes), np.int64)
        sizes[nodes] = np.diff(ends)
        sizes = sizes.reshape(-1, 2)
        pairs, smaller = np.arange(len(sizes)), sizes.argmin(axis=1)
        at = np.nonzero((smaller[nodes // 2] == nodes % 2)[slot])[0]
        found = np.empty((2, *sizes.shape, self.width, self.bins))
        part = self.sums(x, nodes[slot[at]] // 2, w[at], s[at], len(sizes), at)
        found[:, pairs, smaller], found[:, pairs, 1 - smaller] = part, parents - part
        return found.reshape(2, -1, self.width, self.bins)

    def worth_splitting(self, levels: list[pd.DataFrame], level: dict, count: int) -> np.ndarray:
        """Which nodes of the deepest ``level`` are among the best splits known by now, as only their children can be later."""
        leaf = {"left": -1, "right": -1}
        known = pd.concat([*levels, pd.DataFrame(level).assign(**leaf)], ignore_index=True)
        return np.isin(np.arange(count - len(level["feature"]), count), best_first(known, self.recipe.max_leaves))

    def edge_at(self, feature: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The threshold above each bin; the last bin of a feature has none."""
        return np.array([0.0 if f < 0 else self.edges[f][b] if b < len(self.edges[f]) else np.inf for f, b in zip(feature, place, strict=True)])


def child_paths(paths: np.ndarray) -> np.ndarray:
    return scramble(paths[:, None], np.arange(2)).ravel()


def binary_rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def quantile_edges(train: DataFrame, width: int, n: int) -> list[np.ndarray]:
    """At most 255 thresholds for each feature, from a sample that only the records' keys decide.

    Features with few values get the middles between them, others quantiles.
    """
    sample = train.where(F.pmod(F.xxhash64("h"), F.lit(1 << 20)) < F.lit(math.ceil(min(1.0, SAMPLE_ROWS / max(n, 1)) * (1 << 20))))

    def edges(column: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(column["value"].to_numpy())
        distinct = np.unique(values)
        if len(distinct) > MOST_BINS:
            found = np.unique(values[(np.arange(1, MOST_BINS) * len(values)) // MOST_BINS])
            found = found[found < distinct[-1]]
        else:
            found = distinct[:-1] + (distinct[1:] - distinct[:-1]) / 2
        return pd.DataFrame({"feature": column["feature"].iloc[0], "edges": [found.tolist()]})

    found = sample.select(F.posexplode("features").alias("feature", "value")).groupBy("feature").applyInPandas(edges, "feature int, edges array<double>")
    known = {r.feature: np.array(r.edges, np.float64) for r in found.collect()}
    return [known.get(f, np.empty(0)) for f in range(width)]


def prepare(train: DataFrame, recipe: Recipe, width: int, edges: list[np.ndarray] | None = None) -> tuple[Grower, int]:
    """The grower for ``train`` and the number of rows; sums that set the labels' grid are exact."""
    sizes = train.agg(
        F.count(F.lit(1)).alias("n"), F.max("label").alias("high"), F.min("label").alias("low"),
        F.sum(F.round(F.col("label") * 2**20).cast("decimal(30,0)")).alias("total")).first()
    if not sizes["n"]:
        raise ValueError("there are no rows to fit")
    middle = float(sizes["total"]) / sizes["n"] / 2**20
    widest = max(sizes["high"] - middle, middle - sizes["low"], 1e-300)
    grid = 2.0 ** math.floor(52 - math.log2(widest * (2 * sizes["n"] + 64)))
    chances = np.empty(0)
    if recipe.fraction is not None:
        chances = np.cumsum([math.exp(-recipe.fraction) * recipe.fraction**k / math.factorial(k) for k in range(20)])
    if edges is None:
        edges = [np.empty(0)] * width if recipe.random_thresholds else quantile_edges(train, width, sizes["n"])
    return Grower(recipe, width, edges, middle, grid, chances), sizes["n"]


class Forest:
    """The trees grown so far, as columns of nodes, and which of their leaves are still to be split."""

    def __init__(self, recipe: Recipe, trees: range, n_rows: float):
        self.nodes: dict[str, list] = {c: [] for c in NODE_COLUMNS}
        self.paths: list[int] = []
        self.roots = {t: self.add(t, n_rows, 0.0, int(scramble(recipe.seed, t))) for t in trees}
        self.open = list(self.roots.values())

    def add(self, tree: int, n_rows: float, s: float, path: int) -> int:
        node = {"tree": tree, "feature": -1, "threshold": 0.0, "missing_left": False, "left": -1, "right": -1, "value": s, "n_rows": n_rows, "gain": 0.0}
        for column, value in node.items():
            self.nodes[column].append(value)
        self.paths.append(path)
        return len(self.paths) - 1

    def take(self, grower: Grower, node: int, n_rows: float, s: float, feature: int, place: int, missing_left: bool, gain: float,
             left_w: float, left_s: float, threshold: float | None = None) -> None:
        """Note the sums of ``node`` and, if ``feature`` is not -1, split it at ``threshold`` or at the edge above ``place``."""
        nodes = self.nodes
        nodes["n_rows"][node], nodes["value"][node] = n_rows, s
        if feature < 0:
            return
        paths = child_paths(np.array([self.paths[node]], np.uint64))
        tree = nodes["tree"][node]
        nodes["left"][node] = self.add(tree, left_w, left_s, int(paths[0]))
        nodes["right"][node] = self.add(tree, n_rows - left_w, s - left_s, int(paths[1]))
        nodes["feature"][node], nodes["gain"][node], nodes["missing_left"][node] = feature, gain, missing_left
        nodes["threshold"][node] = grower.edge_at([feature], [place])[0] if threshold is None else threshold
        self.open += [nodes["left"][node], nodes["right"][node]]

    def arrays(self) -> dict[str, np.ndarray]:
        return {c: np.array(v, NODE_COLUMNS[c]) for c, v in self.nodes.items()}


def walk(grower: Grower, forest: Forest, wanted: list[int]) -> Callable[[pa.RecordBatch], Iterator[tuple]]:
    """For a batch of rows: tree by tree, those in a ``wanted`` node (values for random thresholds, else bins), with its slot, weight and label."""
    nodes, roots = forest.arrays(), forest.roots
    slots = np.full(len(nodes["tree"]), -1)
    slots[wanted] = np.arange(len(wanted))
    trees = sorted({int(nodes["tree"][i]) for i in wanted})

    def place(batch: pa.RecordBatch) -> Iterator[tuple]:
        x, row_hash = feature_rows(batch["features"], grower.width), batch["h"].to_numpy()
        sides = x if grower.recipe.random_thresholds else grower.binned(x)
        whole = np.rint((batch["label"].to_numpy() - grower.middle) * grower.grid)
        for tree in trees:
            w = grower.weights(row_hash, tree)
            drawn = np.nonzero(w)[0]
            root = roots[tree]
            slot = slots[leaves_of(x[drawn], nodes, root) if nodes["feature"][root] >= 0 else np.full(len(drawn), root)]
            drawn, slot = drawn[slot >= 0], slot[slot >= 0]
            if len(drawn):
                yield sides[drawn], slot, w[drawn], w[drawn] * whole[drawn]

    return place


def draw_thresholds(train: DataFrame, grower: Grower, forest: Forest, wanted: list[int]) -> np.ndarray:
    """Random thresholds of ``wanted`` nodes from the ranges of their rows."""
    place, width = walk(grower, forest, wanted), grower.width
    paths = np.array([forest.paths[i] for i in wanted], np.uint64)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full((len(wanted), width), np.inf), np.full((len(wanted), width), -np.inf)
        for batch in batches:
            for x, slot, _, _ in place(batch):
                order = np.argsort(slot, kind="stable")
                own, starts = np.unique(slot[order], return_index=True)
                low[own] = np.minimum(low[own], np.minimum.reduceat(x[order], starts))
                high[own] = np.maximum(high[own], np.maximum.reduceat(x[order], starts))
        met = np.nonzero(low[:, 0] < np.inf)[0]
        yield pa.RecordBatch.from_arrays([pa.array(met), binary_rows(low[met]), binary_rows(high[met])], ["slot", "low", "high"])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = {}, {}
        for batch in batches:
            for slot, a, b in zip(*(batch[c].to_pylist() for c in ("slot", "low", "high")), strict=True):
                low[slot] = np.minimum(low.get(slot, np.inf), np.frombuffer(a))
                high[slot] = np.maximum(high.get(slot, -np.inf), np.frombuffer(b))
        for slot in low:
            drawn = grower.between(low[slot], high[slot], grower.shares(paths[slot : slot + 1]))
            yield pa.RecordBatch.from_arrays([pa.array([slot]), binary_rows(drawn)], ["slot", "drawn"])

    found = train.mapInArrow(ranges, "slot long, low binary, high binary").repartition("slot").mapInArrow(draw, "slot long, drawn binary")
    drawn = np.zeros((len(wanted), width))
    for r in found.collect():
        drawn[r.slot] = np.frombuffer(r.drawn)
    return drawn


def split_large(train: DataFrame, grower: Grower, forest: Forest, wanted: list[int]) -> None:
    """Split the ``wanted`` nodes by sums over the whole table."""
    place, slots = walk(grower, forest, wanted), len(wanted)
    drawn = draw_thresholds(train, grower, forest, wanted) if grower.recipe.random_thresholds else None

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, slots, grower.width, grower.bins))
        for batch in batches:
            for x, slot, w, s in place(batch):
                first, last = slot.min(), slot.max() + 1
                places = x if drawn is None else x > drawn[slot]
                totals[:, first:last] += grower.sums(np.ascontiguousarray(places.T), slot - first, w, s, last - first)
        met = np.nonzero(totals[0, :, 0].any(axis=1))[0]
        yield pa.RecordBatch.from_arrays([pa.array(met), *(binary_rows(t[met]) for t in totals)], ["slot", "w", "s"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, w, s in zip(*(batch[c].to_pylist() for c in ("slot", "w", "s")), strict=True):
                totals[slot] = totals.get(slot, 0) + np.stack([np.frombuffer(w), np.frombuffer(s)])
        for slot, both in totals.items():
            best = grower.best_splits(*both.reshape(2, 1, grower.width, grower.bins)).assign(slot=slot)
            yield pa.RecordBatch.from_pandas(best[columns], preserve_index=False)

    columns = ["slot", "n_rows", "s", "feature", "place", "missing_left", "gain", "left_w", "left_s"]
    found = train.mapInArrow(add_up, "slot long, w binary, s binary").repartition("slot").mapInArrow(
        choose, "slot long, n_rows double, s double, feature long, place long, missing_left boolean, gain double, left_w double, left_s double")
    for r in sorted(found.collect()):
        best = r.asDict()
        slot = best.pop("slot")
        forest.take(grower, wanted[slot], **best, threshold=None if drawn is None else drawn[slot, r.feature])


def finish_small(train: DataFrame, grower: Grower, forest: Forest, wanted: list[int]) -> pd.DataFrame:
    """All nodes below the ``wanted`` ones, each grown whole by the task that gets its rows."""
    place, paths = walk(grower, forest, wanted), [forest.paths[i] for i in wanted]
    columns = {"n_rows": "double", "s": "double", "feature": "long", "missing_left": "boolean", "gain": "double", "threshold": "double", "left": "long", "right": "long"}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, slot, w, s in place(batch):
                order = np.argsort(slot, kind="stable")
                own, starts = np.unique(slot[order], return_index=True)
                # Values of one feature together take less room once compressed.
                parts = [[x.T for x in np.split(x[order], starts[1:])], *(np.split(v[order], starts[1:]) for v in (w, s))]
                yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array([v.tobytes() for v in p], pa.binary()) for p in parts)], ["slot", "x", "w", "s"])

    def grow(rows: pa.Table) -> pa.Table:
        kind = np.float64 if grower.recipe.random_thresholds else np.uint8
        w, s = (np.concatenate([np.frombuffer(part.as_buffer()) for part in rows[c]]) for c in ("w", "s"))
        x = np.concatenate([np.frombuffer(part.as_buffer(), kind).reshape(grower.width, -1) for part in rows["x"]], axis=1)
        slot = rows["slot"][0].as_py()
        return pa.Table.from_pandas(grower.grow(x, w, s, paths[slot])[list(columns)].assign(slot=slot), preserve_index=False)

    # With more partitions than nodes, few tasks get several nodes while others get none.
    copies = sum(forest.nodes["n_rows"][i] for i in wanted)
    parts = max(1, min(8 * len(wanted), int(copies / ROWS_IN_PARTITION)))
    dealt = train.mapInArrow(deal, "slot long, x binary, w binary, s binary").repartition(parts, "slot")
    found = dealt.groupBy("slot").applyInArrow(grow, ", ".join(f"{c} {t}" for c, t in columns.items()) + ", slot long")
    return found.toPandas()


def with_subtrees(top: pd.DataFrame, small: list[int], below: dict[int, pd.DataFrame]) -> pd.DataFrame:
    """``top`` with what was grown from its ``small`` nodes, by their place in that list."""
    parts, start = [top], len(top)
    for slot, part in sorted(below.items()):
        # The first row is the node itself; the others follow the nodes known so far.
        shift = lambda column, start=start: np.where(part[column] > 0, part[column] + start - 1, -1)
        part = part.assign(tree=top["tree"][small[slot]], value=part["s"], left=shift("left"), right=shift("right"))[list(NODE_COLUMNS)]
        top.loc[small[slot], list(NODE_COLUMNS)] = part.iloc[0].to_list()
        parts.append(part.iloc[1:])
        start += len(part) - 1
    return pd.concat(parts, ignore_index=True)


def grow_trees(train: DataFrame, grower: Grower, n: int, trees: range) -> pd.DataFrame:
    """The nodes of ``trees``, each tree's root first."""
    forest = Forest(grower.recipe, trees, n * (grower.recipe.fraction or 1.0))
    small: list[int] = []
    at_once = NODES_AT_ONCE * max(1, MOST_BINS // grower.bins)
    while forest.open:
        waiting, forest.open = forest.open, []
        large = [i for i in waiting if forest.nodes["n_rows"][i] > grower.recipe.whole_rows]
        small += [i for i in waiting if forest.nodes["n_rows"][i] <= grower.recipe.whole_rows]
        for first in range(0, len(large), at_once):
            split_large(train, grower, forest, large[first : first + at_once])
    top = pd.DataFrame(forest.arrays())
    if small:
        below = finish_small(train, grower, forest, small)
        top = with_subtrees(top, small, {slot: part for slot, part in below.groupby("slot")})
    top["value"] = grower.middle + top["value"] / np.maximum(top["n_rows"], 1) / grower.grid
    return in_tree_order(top.astype(NODE_COLUMNS))


def best_first(nodes: dict | pd.DataFrame, max_leaves: int) -> list[int]:
    """The splits of the tree that starts at row 0, each the best that is possible after those before it."""
    feature, gain, left, right = (list(nodes[c]) for c in ("feature", "gain", "left", "right"))
    queue, taken = [(-gain[0], 0)] if feature[0] >= 0 else [], []
    while queue and len(taken) < max_leaves - 1:
        _, node = heapq.heappop(queue)
        taken.append(node)
        for child in (left[node], right[node]):
            if child >= 0 and feature[child] >= 0:
                heapq.heappush(queue, (-gain[child], child))
    return taken


def pruned(nodes: pd.DataFrame, max_leaves: int) -> pd.DataFrame:
    """One tree without the splits that are not among the best."""
    taken = best_first(nodes, max_leaves)
    kept = sorted({0} | {c for i in taken for c in (nodes["left"][i], nodes["right"][i])})
    number = pd.Series(np.arange(len(kept)), kept)
    found = nodes.loc[kept].copy()
    cut = ~found.index.isin(taken)
    for side in ("left", "right"):
        found[side] = np.where(cut, -1, number.reindex(found[side]).fillna(-1)).astype(np.int32)
    found.loc[cut, "feature"], found.loc[cut, "gain"] = -1, 0.0
    return found.reset_index(drop=True)


def in_tree_order(nodes: pd.DataFrame) -> pd.DataFrame:
    """Nodes sorted by tree, with ``left`` and ``right`` changed accordingly."""
    order = np.argsort(nodes["tree"].to_numpy(), kind="stable")
    moved = np.empty(len(nodes), np.int32)
    moved[order] = np.arange(len(nodes))
    sorted_ = nodes.iloc[order].reset_index(drop=True)
    for side in ("left", "right"):
        sorted_[side] = np.where(sorted_[side] >= 0, moved[sorted_[side]], -1).astype(np.int32)
    return sorted_


def fit_trees(train: DataFrame, features: list[str], recipe: Recipe, keys: tuple[str, ...] = ("gvkey", "datadate")) -> TreeModel:
    """Trees fitted to ``features`` (an array) and ``label`` of complete rows; the score is their mean.

    Rows with equal ``keys`` are drawn together.  Without rows there is an error.
    """
    ship_package(train.sparkSession)
    check_complete(train)
    rows = train.select(F.xxhash64(*keys).alias("h"), "features", "label")
    grower, n = prepare(rows, recipe, len(features))
    copies = COPIES_AT_ONCE * (1 if recipe.random_thresholds else BINNED_FOR_ONE)
    at_once = max(1, int(copies / (n * (recipe.fraction or 1.0))))
    parts, start = [], 0
    for first in range(0, recipe.trees, at_once):
        part = grow_trees(rows, grower, n, range(first, min(first + at_once, recipe.trees)))
        for side in ("left", "right"):
            part[side] = np.where(part[side] >= 0, part[side] + start, -1).astype(np.int32)
        parts.append(part)
        start += len(part)
        free_shuffles(train.sparkSession)  # the next trees' copies of rows take the room of these
    return TreeModel(list(features), 0.0, float(recipe.trees), pd.concat(parts, ignore_index=True))
