"""Small hand-built inputs with known answers, including the awkward rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from panelfolio.operators.features import LabelLeakError, assemble_features, check_features
from panelfolio.operators.panel import normalise_missing, price_screen, split_by_year, add_period
from panelfolio.operators.portfolio import daily_risk_free, join_benchmark, join_risk_free, monthly_risk_free
from panelfolio.operators.ranking import average_rank, average_rank_by_counts, average_rank_full, top_k
from panelfolio.operators.versions import reduce_versions

RANK_CASES = [
    ([9, 7, 7, 7, 1], [1, 3, 3, 3, 5], 4),
    ([9, 8, 7, 7, 1], [1, 2, 3.5, 3.5, 5], 2),
    ([5, 5, 5, 5, 5, 5], [3.5] * 6, 0),
    ([4, None, 2], [1, None, 2], 2),
]


@pytest.mark.parametrize("scores,ranks,kept", RANK_CASES)
def test_average_rank_and_top_k(spark, scores, ranks, kept):
    rows = [("m", 2020, 1, i, None if s is None else float(s)) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "model string, yr int, mo int, id int, score double")
    for ranker in (average_rank, average_rank_by_counts):
        got = {r.id: r.score_rank for r in ranker(df).collect()}
        assert [got[i] for i in range(len(scores))] == ranks
    assert top_k(df, 3).count() == kept


def test_top_k_equals_filter_on_average_rank(spark):
    import random

    rnd = random.Random(3)
    rows = [("m", 2020, mo, i, float(rnd.randint(0, 6)) if rnd.random() > 0.1 else None)
            for mo in range(1, 4) for i in range(60)]
    df = spark.createDataFrame(rows, "model string, yr int, mo int, id int, score double")
    for k in (1, 5, 10, 30):
        a = {(r.mo, r.id, r.score_rank) for r in top_k(df, k).collect()}
        b = {(r.mo, r.id, r.score_rank) for r in average_rank(df).where(F.col("score_rank") <= k).collect()}
        assert a == b


def test_rank_by_counts_equals_window_rank_with_many_buckets(spark):
    import random

    rnd = random.Random(5)
    rows = [("m", 2020, mo, i, float(rnd.randint(0, 300)) if rnd.random() > 0.05 else None)
            for mo in range(1, 3) for i in range(2000)]
    rows += [("m", 2020, 3, i, 1.0) for i in range(500)]
    df = spark.createDataFrame(rows, "model string, yr int, mo int, id int, score double")
    a = {(r.mo, r.id): r.score_rank for r in average_rank(df).collect()}
    b = {(r.mo, r.id): r.score_rank for r in average_rank_by_counts(df, buckets=16).collect()}
    c = {(r.mo, r.id): r.score_rank for r in average_rank_full(df, window_rows_limit=100).collect()}
    assert a == b == c


def test_top_k_plan_limits_each_group_before_the_shuffle(spark):
    df = spark.createDataFrame([("m", 2020, 1, i, float(i % 7)) for i in range(50)],
                               "model string, yr int, mo int, id int, score double")
    plan = top_k(df, 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _stats_frame(spark):
    rows = [("m", 2020, i + 1, r, 0.001) for i, r in enumerate([0.02, -0.01, 0.03, 0.04])]
    df = spark.createDataFrame(rows, "model string, yr int, mo int, port_ret double, rf double")
    return df.withColumn("excess_ret", F.col("port_ret") - F.col("rf"))


def test_price_screen_edges(spark):
    df = spark.createDataFrame([(1, 4.99), (2, 5.0), (3, None), (4, float("nan")), (5, 1e9)], "id int, lagPrice2 double")
    assert sorted(r.id for r in price_screen(df).collect()) == [2, 5]


def test_split_by_year_edges(spark):
    df = spark.createDataFrame([(dt.date(2015, 12, 31),), (dt.date(2016, 1, 1),), (None,)], "datadate date")
    rows = {r.datadate: r.sample for r in split_by_year(add_period(df)).collect()}
    assert rows[dt.date(2015, 12, 31)] == "train" and rows[dt.date(2016, 1, 1)] == "test"


def test_normalise_missing_keeps_infinities_and_negative_zero(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (-0.0,), (None,)], "v double")
    out = [r.v for r in normalise_missing(df).collect()]
    assert out[0] is None and out[1] == float("inf") and math.copysign(1, out[2]) == -1 and out[3] is None


def test_monthly_risk_free_counts_usable_days(spark):
    rows = [(dt.date(2016, 1, 4), 1.2), (dt.date(2016, 1, 5), None), (dt.date(2016, 1, 6), 2.4),
            (dt.date(2016, 1, 7), float("nan")), (dt.date(2016, 2, 1), -0.06)]
    df = spark.createDataFrame(rows, "Date date, DGS3MO double")
    got = {(r.yr, r.mo): (r.rf, r.n_days) for r in monthly_risk_free(daily_risk_free(df)).collect()}
    assert got[(2016, 1)][0] == pytest.approx(0.0015) and got[(2016, 1)][1] == 2
    assert got[(2016, 2)][0] == pytest.approx(-0.00005)


def test_joins_keep_months_without_rate_and_fan_out_repeated_index(spark):
    ret = spark.createDataFrame([("m", 2020, 1, 0.01), ("m", 2020, 2, 0.02)], "model string, yr int, mo int, port_ret double")
    rf = spark.createDataFrame([(2020, 1, 0.001, 20)], "yr int, mo int, rf double, n_days bigint")
    idx = spark.createDataFrame([(2020, 2, 0.01), (2020, 2, 0.011), (2020, 3, float("nan"))],
                                "Year int, Month int, sp500_ret_m double")
    a = {r.mo: r.rf for r in join_risk_free(ret, rf).collect()}
    assert a == {1: 0.001, 2: None}
    b = join_benchmark(ret, idx).collect()
    assert sorted((r.mo, r.index_ret) for r in b) == [(1, None), (2, 0.01), (2, 0.011)]


def test_version_reduction_handles_copies_conflicts_and_null_keys(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    rows = [
        ("a", 1, t1, 1.0), ("a", 1, t1, 1.0), ("a", 1, t2, 2.0), ("a", 1, t2, 2.0),  # restated, copies
        ("b", 1, t1, float("nan")), ("b", 1, t1, float("nan")),                         # NaN copies collapse
        ("c", 1, t1, 1.0), ("c", 1, t1, 3.0),                                           # conflict
        ("d", None, t1, 1.0),                                                             # no key
    ]
    df = spark.createDataFrame(rows, "k string, d int, ts timestamp, v double")
    res = reduce_versions(df, ["k", "d"], "ts")
    cur = {r.k: r.v for r in res.current.collect()}
    assert cur["a"] == 2.0 and math.isnan(cur["b"]) and "c" not in cur and len(cur) == 2
    q = sorted((r.k, r.reason) for r in res.quarantine.collect())
    assert q == [("a", "superseded"), ("a", "superseded"), ("c", "conflict"), ("c", "conflict"), ("d", "null_d")]
    status = {r.k: (r.n_rows, r.n_versions, r.conflict) for r in res.key_status.collect()}
    assert status == {"a": (4, 2, False), "b": (2, 1, False), "c": (2, 2, True)}


def test_version_reduction_ignores_input_order_and_duplicates(spark):
    t = [dt.datetime(2020, 1, d) for d in range(1, 4)]
    rows = [("x", i % 5, t[i % 3], float(i % 4)) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, d int, ts timestamp, v double")
    a = sorted(reduce_versions(df, ["k", "d"], "ts").current.collect())
    b = sorted(reduce_versions(df.union(df).orderBy(F.rand(1)), ["k", "d"], "ts").current.collect())
    assert a == b


def test_label_among_features_is_refused(spark):
    with pytest.raises(LabelLeakError):
        check_features(["sic_2", "ret"], "ret")
    assert check_features(["sic_2", "ret"], "ret", allow_label_feature=True) == ["sic_2", "ret"]
    df = spark.createDataFrame([(1.0, float("nan"), 0.5)], "sic_2 double, lagRet2 double, ret double")
    row = assemble_features(df, ["sic_2", "lagRet2"], keep=()).first()
    assert row.features == [1.0, None] and row.complete is False
    with pytest.raises(LabelLeakError):
        assemble_features(df, ["sic_2", "ret"])


def test_hindsight_gap_pairs_months(spark):
    from panelfolio.plans.backtest import hindsight_gap

    rows = [("tree", 2016, 1, 0.01), ("tree_leaky", 2016, 1, 0.05), ("tree", 2016, 2, -0.02),
            ("tree_leaky", 2016, 3, 0.04), ("forest", 2016, 1, 0.9)]
    df = spark.createDataFrame(rows, "model string, yr int, mo int, port_ret double")
    got = {(r.mo): (r.honest_ret, r.leaky_ret, r.gap) for r in hindsight_gap(df).collect()}
    assert got[1][0] == 0.01 and got[1][1] == 0.05 and got[1][2] == pytest.approx(0.04)
    assert got[2] == (-0.02, None, None) and got[3] == (None, 0.04, None)
