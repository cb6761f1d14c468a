"""Learners against brute-force single-machine versions, and invariants on real tables."""

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfolio.learners import boosting, growing
from panelfolio.learners.binning import MAX_BINS, feature_edges
from panelfolio.learners.boosting import Boosting, fit_boosting, stalled
from panelfolio.learners.catalog import LEARNERS, Learner
from panelfolio.learners.growing import Recipe, child_paths, fit_trees, prepare, scramble, uniform
from panelfolio.learners.model import load_model
from panelfolio.operators.features import feature_columns
from panelfolio.plans import backtest as B
from panelfolio.store import TableStore


def _frame(spark, n=900, p=3, seed=0, with_missing=False):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, p)), 3)
    y = np.round(0.3 * x[:, 0] - 0.2 * (x[:, 1] > 0.5) + rng.normal(scale=0.5, size=n), 4)
    if with_missing:
        x[rng.random((n, p)) < 0.05] = np.nan
    rows = [(f"{i:08d}", None, [None if np.isnan(v) else float(v) for v in x[i]], float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "gvkey string, datadate date, features array<double>, label double").repartition(3)
    return df, x, y


KINDS = {
    "tree": Recipe(min_leaf=20),
    "forest": Recipe(trees=4, min_leaf=20, fraction=0.5),
    "extra": Recipe(trees=4, min_leaf=20, fraction=0.5, random_thresholds=True),
}


def _plain_tree(x, y, w, path, candidates, min_leaf):
    """Scores of a tree grown one node after the other, trying all that ``candidates`` proposes."""
    score, waiting = np.zeros(len(x)), [(path, np.arange(len(x)))]
    while waiting:
        path, rows = waiting.pop()
        drawn = rows[w[rows] > 0]
        ww, wy = w[drawn], w[drawn] * y[drawn]
        score[rows] = wy.sum() / ww.sum()
        best = (1e-9, None, None)
        for f, threshold in candidates(x[drawn], path):
            left = x[drawn, f] <= threshold
            if min(ww[left].sum(), ww[~left].sum()) >= min_leaf:
                gain = wy[left].sum() ** 2 / ww[left].sum() + wy[~left].sum() ** 2 / ww[~left].sum() - wy.sum() ** 2 / ww.sum()
                best = max(best, (gain + 1e-9, f, threshold), key=lambda b: b[0])
        if best[1] is not None:
            left = x[rows, best[1]] <= best[2]
            below = child_paths(np.array([path], np.uint64))
            waiting += [(below[0], rows[left]), (below[1], rows[~left])]
    return score


@pytest.mark.parametrize("kind", KINDS)
def test_trees_match_plain_growth_wherever_nodes_are_split(spark, kind):
    df, x, y = _frame(spark)
    recipe, names = KINDS[kind], ["a", "b", "c"]
    rows = df.select(F.xxhash64("gvkey", "datadate").alias("h"), "features", "label")
    grower, _ = prepare(rows, recipe, 3)
    hashes = {tuple(r.features): r.h for r in rows.collect()}
    h = np.array([hashes[tuple(row)] for row in x])

    def candidates(values, path):
        if recipe.random_thresholds:
            low, high = values.min(axis=0), values.max(axis=0)
            return [(f, low[f] + uniform(path, f) * (high[f] - low[f])) for f in range(3)]
        return [(f, e) for f in range(3) for e in grower.edges[f]]

    expected = np.mean([_plain_tree(x, y, grower.weights(h, t), scramble(recipe.seed, t), candidates, 20)
                        for t in range(recipe.trees)], axis=0)
    for parts, rows_in_task in ((2, 10_000), (5, 100), (70, 100)):
        model = fit_trees(df.repartition(parts), names, replace(recipe, rows_in_task=rows_in_task))
        np.testing.assert_allclose(model.score(x), expected, rtol=0, atol=1e-9)
        leaves = model.nodes[model.nodes["feature"] < 0]
        assert leaves["n_rows"].min() >= 20 and len(leaves) > 10
        assert model.split_gain(each_tree=True).sum() == pytest.approx(1.0)


def test_scores_are_equal_to_the_last_bit_for_any_partitioning(spark):
    df, x, _ = _frame(spark, n=2000, p=4, seed=2)
    for recipe in KINDS.values():
        first, *others = [fit_trees(df.repartition(parts), list("abcd"), replace(recipe, rows_in_task=size)).score(x)
                          for parts, size in ((2, 10_000), (5, 300), (70, 10_000))]
        assert all((first == other).all() for other in others)


def test_copies_of_rows_are_let_go_before_more_trees_are_grown(spark, monkeypatch):
    df, _, _ = _frame(spark)
    freed, together = [], fit_trees(df, ["a", "b", "c"], KINDS["extra"])
    monkeypatch.setattr(growing, "COPIES_AT_ONCE", 900)
    monkeypatch.setattr(growing, "free_shuffles", freed.append)
    apart = fit_trees(df, ["a", "b", "c"], KINDS["extra"])
    assert len(freed) == 2
    assert apart.nodes.equals(together.nodes)


def test_many_trees_are_grown_by_a_task_each_and_a_single_one_is_shared_out(spark, monkeypatch):
    df, _, _ = _frame(spark)
    passes, split = [], growing.split_large
    monkeypatch.setattr(growing, "ROWS_IN_TASK", 100)
    monkeypatch.setattr(growing, "split_large", lambda *a: (passes.append(len(a[3])), split(*a)))
    fit_trees(df, ["a", "b", "c"], Recipe(trees=20, min_leaf=50, fraction=0.5))
    assert not passes
    fit_trees(df, ["a", "b", "c"], Recipe(min_leaf=50))
    assert passes


def test_one_pass_splits_all_large_nodes_of_trees_with_random_thresholds(spark, monkeypatch):
    df, _, _ = _frame(spark)
    passes, split = [], growing.split_large
    monkeypatch.setattr(growing, "split_large", lambda *a: (passes.append(len(a[3])), split(*a)))
    fit_trees(df, ["a", "b", "c"], Recipe(trees=80, min_leaf=50, fraction=0.5, random_thresholds=True, rows_in_task=100))
    assert passes[0] == 80


@pytest.mark.parametrize("rows_in_task", [1000, 10])
def test_trees_grow_past_any_depth(spark, rows_in_task):
    rows = [(str(i), None, [float(i)], 2.45**i) for i in range(45)]
    df = spark.createDataFrame(rows, "gvkey string, datadate date, features array<double>, label double")
    model = fit_trees(df, ["a"], Recipe(min_leaf=1, rows_in_task=rows_in_task))
    depth = np.zeros(len(model.nodes), int)
    for i in sorted(range(len(depth)), key=lambda i: -model.nodes["n_rows"][i]):
        if model.nodes["feature"][i] >= 0:
            depth[[model.nodes["left"][i], model.nodes["right"][i]]] = depth[i] + 1
    assert depth.max() > 30
    np.testing.assert_allclose(model.score(np.arange(45.0)[:, None]), [r[3] for r in rows], rtol=0, atol=1e-9 * rows[-1][3])


def test_samples_hold_the_requested_share(spark):
    grower, _ = prepare(_frame(spark)[0].withColumn("h", F.lit(1)), Recipe(trees=3, fraction=0.5), 3)
    w = np.stack([grower.weights(np.arange(200_000) * 7919, t) for t in range(3)])
    assert abs(w.mean() - 0.5) < 0.01 and abs((w == 0).mean() - np.exp(-0.5)) < 0.01
    assert abs(np.corrcoef(w)[0, 1]) < 0.01


def test_boosting_stump_matches_brute_force(spark):
    df, x, y = _frame(spark, with_missing=True)
    model, _ = fit_boosting(df, ["a", "b", "c"], Boosting(max_iter=1, max_leaves=2, min_leaf=50, early_stopping=False))
    edges = feature_edges(df, ["a", "b", "c"])
    best = (0, None)
    for f, name in enumerate("abc"):
        for threshold in [*edges[name], np.inf]:
            for missing_left in (False, True):
                left = np.where(np.isnan(x[:, f]), missing_left, x[:, f] <= threshold)
                if min(left.sum(), (~left).sum()) >= 50:
                    g = y - y.mean()
                    best = max(best, (g[left].sum() ** 2 / left.sum() + g[~left].sum() ** 2 / (~left).sum(), left), key=lambda b: b[0])
    left = best[1]
    expected = y.mean() + 0.1 * np.where(left, (y - y.mean())[left].mean(), (y - y.mean())[~left].mean())
    np.testing.assert_allclose(model.score(x), expected, atol=1e-8)
    assert len(np.unique(model.score(x))) == 2


@pytest.mark.parametrize("rows_in_task", [10_000, 200])
def test_boosted_trees_make_the_best_splits_first(spark, rows_in_task):
    """Every split made gains at least as much as any that could have been made instead."""
    df, x, _ = _frame(spark, n=1500, seed=9, with_missing=True)
    names, settings = ["a", "b", "c"], Boosting(max_iter=1, min_leaf=40, early_stopping=False, rows_in_task=rows_in_task)
    full = fit_boosting(df, names, replace(settings, max_leaves=1000))[0].nodes
    cut = fit_boosting(df, names, replace(settings, max_leaves=9))[0]
    assert len(np.unique(cut.score(x))) == 9
    taken, open_ = set(), {0}
    while len(taken) < 8:
        best = max((i for i in open_ if full["feature"][i] >= 0), key=lambda i: full["gain"][i])
        taken.add(best)
        open_ = open_ - {best} | {full["left"][best], full["right"][best]}
    assert sorted(full["gain"][list(taken)]) == pytest.approx(sorted(cut.nodes["gain"][cut.nodes["feature"] >= 0]))


def test_boosting_reads_the_rows_of_the_smaller_child_only(spark, monkeypatch):
    df, _, _ = _frame(spark, n=1500, seed=9, with_missing=True)
    read, plain = [], boosting.sums_by_node
    monkeypatch.setattr(boosting, "sums_by_node", lambda state, grower, forest, wanted: read.append(
        sum(forest.nodes["n_rows"][i] for i in wanted)) or plain(state, grower, forest, wanted))
    fit_boosting(df, ["a", "b", "c"], Boosting(max_iter=1, min_leaf=40, early_stopping=False, rows_in_task=200))
    assert read[0] == 1500 and len(read) > 1
    assert max(read[1:]) <= 750


def test_a_boosting_iteration_on_a_small_table_takes_two_jobs(spark):
    df, _, _ = _frame(spark, n=600, seed=3, with_missing=True)
    jobs = {}
    for turns in (2, 7):
        spark.sparkContext.setJobGroup(f"boosting {turns}", "counted")
        fit_boosting(df, ["a", "b", "c"], Boosting(max_iter=turns, min_leaf=40, early_stopping=False))
        jobs[turns] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting {turns}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[7] - jobs[2] == 2 * 5


def test_boosting_curve_follows_the_stopping_rule(spark):
    df, _, _ = _frame(spark, n=3000, seed=4)
    model, curve = fit_boosting(df, ["a", "b", "c"], Boosting(max_iter=60, min_leaf=60))
    its, train, hold = zip(*curve)
    assert its == tuple(range(len(its))) and its[-1] == model.nodes["tree"].nunique()
    stops = [j for j in its if j >= 10 and not any(h < hold[j - 10] - 1e-7 for h in hold[j - 9 : j + 1])]
    assert stops == [its[-1]] or (not stops and its[-1] == 60)
    assert all(b <= a + 1e-15 for a, b in zip(train, train[1:]))
    assert not stalled([3.0, 2.0, 2.5], 2, 0.1) and stalled([3.0, 2.95, 3.5], 2, 0.1)


def test_a_saved_model_scores_the_same_in_another_session(spark):
    df, x, _ = _frame(spark, with_missing=True)
    complete = df.where(F.forall("features", lambda v: v.isNotNull()))
    for name, learner in {"boost": Learner(Boosting(max_iter=3, min_leaf=20)), "extra": Learner(KINDS["extra"])}.items():
        rows = df if learner.takes_missing else complete
        model, store = learner.fit(rows, ["a", "b", "c"]), TableStore.for_run(spark, "test_saved")
        model.save(store, name)
        later = spark.newSession()
        loaded = load_model(later, store.path(name))
        assert loaded.features == ["a", "b", "c"]
        assert (loaded.score(x) == model.score(x)).all()
        some = later.createDataFrame(rows.limit(7).toPandas(), df.schema)
        alone = {r.gvkey: r.score for r in loaded.predict(some).collect()}
        together = {r.gvkey: r.score for r in model.predict(rows).collect()}
        assert len(alone) == 7 and all(together[k] == v for k, v in alone.items())


def test_missing_values_and_empty_tables_are_refused(spark):
    df, _, _ = _frame(spark, n=400, with_missing=True)
    for recipe in KINDS.values():
        with pytest.raises(ValueError, match="complete rows"):
            fit_trees(df, ["a", "b", "c"], recipe)
        with pytest.raises(ValueError, match="no rows"):
            fit_trees(df.limit(0), ["a", "b", "c"], recipe)


def test_learners_keep_their_kind_with_other_leaf_sizes():
    for learner in LEARNERS.values():
        other = learner.with_min_leaf(300)
        assert other.settings.min_leaf == 300 and replace(other.settings, min_leaf=learner.settings.min_leaf) == learner.settings


def test_quantile_edges_follow_the_rank_rule(spark, data_root):
    store = TableStore.for_run(spark, "test_bins")
    split = B.LearningSplit(spark, os.path.join(data_root, "sf0.01"), store)
    train = split.train_labelled()
    names = feature_columns(False)
    edges = feature_edges(train, names)
    values = np.array([np.asarray(r.features, dtype=float) for r in train.select("features").collect()])
    for f, name in enumerate(names):
        col = values[:, f]
        col = np.sort(col[~np.isnan(col)])
        distinct = np.unique(col)
        e = edges[name]
        assert (np.diff(e) > 0).all()
        if len(distinct) <= MAX_BINS:
            np.testing.assert_allclose(e, (distinct[:-1] + distinct[1:]) / 2)
            continue
        n = len(col)
        below = np.searchsorted(col, e, side="left") / n
        at_or_below = np.searchsorted(col, e, side="right") / n
        for j in range(1, MAX_BINS):
            q = j / MAX_BINS
            assert ((below <= q + 0.001) & (at_or_below >= q - 0.001)).any(), (name, j)


def test_tree_leaves_and_scores_on_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    leaves = B.run_decision_tree_leaves(spark, tables).collect()
    scores = B.run_decision_tree_scores(spark, tables)
    assert all(r.n_train >= 75 for r in leaves)
    n_scores = scores.count()
    assert sum(r.n_test for r in leaves) == n_scores
    means = {round(r.mean_label, 9) for r in leaves}
    assert {round(r.score, 9) for r in scores.select("score").distinct().collect()} <= means
