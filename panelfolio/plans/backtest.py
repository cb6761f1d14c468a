"""Backtests: fit learners on the training years, score the test years, trade the scores.

One run writes, in its own table store: the feature matrix every learner reads,
each model's fitted form and scores, the holdings and their count per date, the
monthly performance rows and the comparison table.  Writing the feature matrix
once cuts the lineage back to the raw deliveries, so the learners' many passes
never recompute the version reduction, and all learners see identical rows.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfolio import config as C
from panelfolio.learners.binning import edges_table, feature_edges
from panelfolio.learners.boosting import fit_boosting
from panelfolio.learners.catalog import LEARNERS, Learner
from panelfolio.learners.model import TreeModel, load_model
from panelfolio.operators.features import all_features_present, assemble_features, feature_columns
from panelfolio.operators.panel import split_by_year
from panelfolio.operators.portfolio import daily_risk_free, monthly_performance, monthly_risk_free, portfolio_returns
from panelfolio.operators.stats import performance_summary
from panelfolio.plans.scored import holdings, holdings_per_date
from panelfolio.plans.universe import current_panel, feature_matrix, prepared_rows
from panelfolio.sources.tables import read_index, read_panel, read_tbill
from panelfolio.store import TableStore

SCORE_COLUMNS = ("gvkey", "datadate", "yr", "mo", "score", "ret")
# Fits are many small Spark jobs, so several run side by side.
FITS_AT_ONCE = 4


def side_by_side(spark: SparkSession, job: Callable, inputs: list) -> list:
    """``job`` of each input, several at a time."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(job), inputs)


class LearningSplit:
    """The written feature matrix of one run and the row sets the learners take."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        store: TableStore,
        allow_label_feature: bool = False,
        cutoff_year: int = C.CUTOFF_YEAR,
        name: str = "feature_matrix",
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = store
        self.allow_label_feature = allow_label_feature
        prepared = prepared_rows(current_panel(read_panel(spark, tables_dir)))
        matrix = feature_matrix(prepared, cutoff_year, allow_label_feature=allow_label_feature)
        self.matrix = store.write(matrix, name, partition_by=("sample",))

    def _spread(self, df: DataFrame) -> DataFrame:
        """Spread training rows over every core when the table has fewer partitions."""
        cores = self.spark.sparkContext.defaultParallelism
        return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df

    def train_complete(self) -> DataFrame:
        """Training rows with the label and every feature present (trees and forests)."""
        return self._spread(self.matrix.where((F.col("sample") == "train") & F.col("complete")))

    def train_labelled(self) -> DataFrame:
        """Training rows with a label; features may be missing (boosting)."""
        return self._spread(self.matrix.where((F.col("sample") == "train") & F.col("label").isNotNull()))

    def test_rows(self, learner: Learner) -> DataFrame:
        """The test rows that ``learner`` can score; the label may be missing."""
        tests = self.matrix.where(F.col("sample") == "test")
        return tests if learner.takes_missing else tests.where(all_features_present())


def fit_learners(split: LearningSplit, learners: dict[str, Learner], complete_only: bool = False) -> dict[str, tuple[TreeModel, DataFrame]]:
    """Fit on the training rows, save each model as ``model_<name>`` and write its scores of the test rows.

    A learner that takes missing features trains on every labelled row, unless
    ``complete_only`` gives it the same complete rows as the others.
    """
    everything = {name: learner.takes_missing and not complete_only for name, learner in learners.items()}
    train = {every: (split.train_labelled() if every else split.train_complete()).persist() for every in set(everything.values())}

    def fit(name: str) -> tuple[TreeModel, DataFrame]:
        model = learners[name].fit(train[everything[name]], feature_columns(split.allow_label_feature))
        model.save(split.store, f"model_{name}")
        return model, write_scores(split.store, model, split.test_rows(learners[name]), f"scores_{name}")

    fitted = side_by_side(split.spark, fit, list(learners))
    for rows in train.values():
        rows.unpersist()
    return dict(zip(learners, fitted, strict=True))


def fit_learner(split: LearningSplit, name: str, learner: Learner) -> tuple[TreeModel, DataFrame]:
    """One learner's model and scores, as from :func:`fit_learners`."""
    return fit_learners(split, {name: learner})[name]


def write_scores(store: TableStore, model: TreeModel, rows: DataFrame, name: str) -> DataFrame:
    return store.write(model.predict(rows).select("gvkey", "datadate", "yr", "mo", "score", F.col("label").alias("ret")), name)


def evaluate_scores(spark: SparkSession, tables_dir: str, scores: DataFrame, store: TableStore, models: list[str],
                    k: int = C.TOP_K) -> DataFrame:
    """Trade ``scores`` (with a ``model`` column): holdings, performance rows, comparison.

    Each of ``models`` has a row in the comparison, even if it never holds anything.
    """
    held = store.write(holdings(scores, k), "holdings", partition_by=("model", "yr", "mo")).select(
        "model", "gvkey", "datadate", "yr", "mo", "score", "ret", "score_rank")
    store.write(holdings_per_date(held), "holdings_per_date")
    rates = monthly_risk_free(daily_risk_free(read_tbill(spark, tables_dir)))
    perf = store.write(
        monthly_performance(portfolio_returns(held), rates, read_index(spark, tables_dir)), "monthly_performance"
    )
    groups = spark.createDataFrame([(m,) for m in models], "model string")
    return store.write(performance_summary(perf, groups=groups), "model_comparison")


def tagged(scores: DataFrame, model: str) -> DataFrame:
    return scores.select(F.lit(model).alias("model"), *SCORE_COLUMNS)


def single_model_backtest(spark: SparkSession, tables_dir: str, name: str, job: str, model: str | None = None,
                          allow_label_feature: bool = False) -> DataFrame:
    store = TableStore.for_run(spark, job)
    split = LearningSplit(spark, tables_dir, store, allow_label_feature=allow_label_feature)
    _, scores = fit_learner(split, name, LEARNERS[name])
    return evaluate_scores(spark, tables_dir, tagged(scores, model or name), store, [model or name])


def single_model_scores(spark: SparkSession, tables_dir: str, name: str, job: str) -> DataFrame:
    return fit_learner(LearningSplit(spark, tables_dir, TableStore.for_run(spark, job)), name, LEARNERS[name])[1]


# Registered jobs.


def run_decision_tree_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_model_scores(spark, tables_dir, "tree", "decision_tree_scores")


def run_random_forest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_model_scores(spark, tables_dir, "forest", "random_forest_scores")


def run_extra_trees_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_model_scores(spark, tables_dir, "extra", "extra_trees_scores")


def run_hist_boosting_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_model_scores(spark, tables_dir, "boost", "hist_boosting_scores")


def run_decision_tree_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per leaf of the saved tree: training rows, their mean label, and the test rows that fall in it."""
    store = TableStore.for_run(spark, "decision_tree_leaves")
    split = LearningSplit(spark, tables_dir, store)
    fit_learner(split, "tree", LEARNERS["tree"])
    model = load_model(spark, store.path("model_tree"))
    tested = model.predict(split.test_rows(LEARNERS["tree"]), with_leaf=True).groupBy("leaf").agg(F.count(F.lit(1)).alias("n_test"))
    leaves = store.read("model_tree/nodes").where("feature < 0").select(F.col("node").alias("leaf"), "n_rows", "value")
    return store.write(leaves.join(tested, "leaf", "left").select(
        F.col("leaf").alias("leaf_id"), F.col("n_rows").cast("bigint").alias("n_train"), F.col("value").alias("mean_label"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test")), "tree_leaves")


def run_decision_tree_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_model_backtest(spark, tables_dir, "tree", "decision_tree_backtest")


def run_random_forest_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_model_backtest(spark, tables_dir, "forest", "random_forest_backtest")


def run_extra_trees_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_model_backtest(spark, tables_dir, "extra", "extra_trees_backtest")


def run_hist_boosting_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_model_backtest(spark, tables_dir, "boost", "hist_boosting_backtest")


def run_leaky_tree_parity_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree backtest with the realised return left among the features, by explicit choice."""
    return single_model_backtest(spark, tables_dir, "tree", "leaky_tree_parity_backtest", "tree_leaky", allow_label_feature=True)


def run_linear_baseline_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same backtest with a plain linear model, to show what trees add to a straight line."""
    store = TableStore.for_run(spark, "linear_baseline_backtest")
    split = LearningSplit(spark, tables_dir, store)
    with_vector = lambda rows: rows.withColumn("inputs", array_to_vector("features"))
    learner = LinearRegression(featuresCol="inputs", labelCol="label", predictionCol="score", solver="normal", regParam=0.0)
    model = learner.fit(with_vector(split.train_complete()))
    weights = [("constant", float(model.intercept)), *zip(feature_columns(), map(float, model.coefficients), strict=True)]
    store.write(spark.createDataFrame(weights, "term string, coefficient double"), "model_linear")
    scored = model.transform(with_vector(split.test_rows(LEARNERS["tree"])))
    scores = store.write(scored.select("gvkey", "datadate", "yr", "mo", "score", F.col("label").alias("ret")), "scores_linear")
    return evaluate_scores(spark, tables_dir, tagged(scores, "linear"), store, ["linear"])


def run_boosting_validation_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and held-out loss after each boosting iteration of the fit."""
    store = TableStore.for_run(spark, "boosting_validation_curve")
    train = LearningSplit(spark, tables_dir, store).train_labelled().persist()
    model, curve = fit_boosting(train, feature_columns(False))
    train.unpersist()
    model.save(store, "model_boost")
    return store.write(spark.createDataFrame(curve, "iteration int, train_loss double, holdout_loss double"), "validation_curve")


def run_feature_quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bin edges per feature, computed on the labelled training rows."""
    store = TableStore.for_run(spark, "feature_quantile_bins")
    split = LearningSplit(spark, tables_dir, store)
    names = feature_columns(False)
    edges = feature_edges(split.train_labelled(), names)
    return edges_table(spark, edges)


def compare_models(spark: SparkSession, tables_dir: str, store: TableStore, cutoff_year: int = C.CUTOFF_YEAR,
                   k: int = C.TOP_K) -> DataFrame:
    """Fit the four learners on one written split and compare their top-k portfolios.

    All four train on the same complete rows; the scores of all models are
    traded in one plan.
    """
    split = LearningSplit(spark, tables_dir, store, cutoff_year=cutoff_year)
    scored = [tagged(scores, name) for name, (_, scores) in fit_learners(split, LEARNERS, complete_only=True).items()]
    return evaluate_scores(spark, tables_dir, functools.reduce(DataFrame.unionByName, scored), store, list(LEARNERS), k)


def run_compare_models_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_models(spark, tables_dir, TableStore.for_run(spark, "compare_models_backtest"))


def dropped_inputs(spark: SparkSession, tables_dir: str, store: TableStore, learners: dict[str, Learner] = LEARNERS,
                   dropped: tuple[str, ...] = C.DROPPED_INPUTS, k: int = C.TOP_K) -> DataFrame:
    """Backtest ``learners`` with and without the inputs ``dropped``, on the same rows.

    Only records that have all inputs, the dropped ones included, are learned from
    and scored, so that nothing but the inputs makes the difference.  Each run
    writes its tables below ``with`` or ``without``.
    """
    every = [c for c in C.PANEL_COLUMNS if c in (*C.FEATURES, *dropped)]
    prepared = split_by_year(prepared_rows(current_panel(read_panel(spark, tables_dir))))
    matrix = store.write(assemble_features(prepared, every).where(all_features_present()), "feature_matrix", partition_by=("sample",))
    counts = matrix.agg(*(F.count_if(c).alias(n) for n, c in (
        ("n_train", (F.col("sample") == "train") & F.col("complete")), ("n_test", F.col("sample") == "test")))).first()
    compared = []
    for inputs, names in (("with", every), ("without", [c for c in every if c not in dropped])):
        run = TableStore(spark, store.path(inputs))
        chosen = F.array(*(F.get("features", F.lit(every.index(c))) for c in names))
        rows = matrix.withColumn("features", chosen)
        train = rows.where((F.col("sample") == "train") & F.col("complete")).persist()

        def fit(name: str, run=run, names=names, rows=rows, train=train) -> DataFrame:
            model = learners[name].fit(train, names)
            model.save(run, f"model_{name}")
            return tagged(write_scores(run, model, rows.where("sample = 'test'"), f"scores_{name}"), name)

        scores = side_by_side(spark, fit, list(learners))
        train.unpersist()
        summary = evaluate_scores(spark, tables_dir, functools.reduce(DataFrame.unionByName, scores), run, list(learners), k)
        compared.append(summary.select("model", F.lit(inputs).alias("inputs"), F.lit(counts.n_train).cast("bigint").alias("n_train"),
                                       F.lit(counts.n_test).cast("bigint").alias("n_test"), *summary.columns[1:]))
    return store.write(functools.reduce(DataFrame.unionByName, compared), "dropped_inputs")


def run_dropped_inputs_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four learners with and without total assets and dividends."""
    return dropped_inputs(spark, tables_dir, TableStore.for_run(spark, "dropped_inputs_backtest"))


def hindsight_gap(returns: DataFrame, honest: str = "tree", leaky: str = "tree_leaky") -> DataFrame:
    """Per month: the honest and the leaky model's portfolio return and their gap.

    A month held by only one of the two models keeps a null on the other side
    and a null gap.
    """
    pair = returns.where(F.col("model").isin(honest, leaky))
    wide = pair.groupBy("yr", "mo").agg(
        F.max(F.when(F.col("model") == honest, F.col("port_ret"))).alias("honest_ret"),
        F.max(F.when(F.col("model") == leaky, F.col("port_ret"))).alias("leaky_ret"),
    )
    return wide.withColumn("gap", F.col("leaky_ret") - F.col("honest_ret"))


def run_hindsight_gap_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the tree with and without the realised return among its inputs; compare monthly returns."""
    store = TableStore.for_run(spark, "hindsight_gap_by_month")
    honest = LearningSplit(spark, tables_dir, store)
    leaky = LearningSplit(spark, tables_dir, store, allow_label_feature=True, name="feature_matrix_leaky")
    _, honest_scores = fit_learner(honest, "tree", LEARNERS["tree"])
    _, leaky_scores = fit_learner(leaky, "tree_leaky", LEARNERS["tree"])
    scores = tagged(honest_scores, "tree").unionByName(tagged(leaky_scores, "tree_leaky"))
    held = store.write(holdings(scores), "holdings", partition_by=("model", "yr", "mo")).select(
        "model", "yr", "mo", "ret"
    )
    return store.write(hindsight_gap(portfolio_returns(held)), "hindsight_gap")


def run_split_gain_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner and feature, the feature's share of the squared-error reduction of all splits.

    The trees of a forest count equally; boosting adds up the gains of all its
    trees.  Shares sum to one per learner that split at all.
    """
    store = TableStore.for_run(spark, "split_gain_by_feature")
    split = LearningSplit(spark, tables_dir, store)
    rows = []
    for name, (model, _) in fit_learners(split, LEARNERS).items():
        rows += [(name, f, float(v)) for f, v in zip(model.features, model.split_gain(each_tree=name != "boost"), strict=True)]
    return store.write(spark.createDataFrame(rows, "model string, feature string, importance double"), "split_gain_by_feature")
