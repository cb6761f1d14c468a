"""Hard negatives against a plain search over small integer vectors that the tests build."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfolio.llm import negatives
from panelfolio.store import TableStore

SCHEMA = "vec_id long, label int, v array<long>, target int"


def mined(spark, rows: list, **more) -> list[tuple]:
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(3)
    found = negatives.mine_hard_negatives(TableStore.for_run(spark, "test_negatives"), table, F.col("vec_id") % 5 == 0, **more)
    return sorted(tuple(r) for r in found.collect())


def plainly_mined(rows: list[tuple]) -> list[tuple]:
    found = []
    for a, label, v in (r for r in rows if r[0] % 5 == 0):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-s, n) for s, n, other in scored if other != label and 50 * -positive <= 100 * -s <= 95 * -positive][:3]
            found += [(a, p, rank, n, -positive, s) for rank, (s, n) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [3, 200, 2**28])
def test_matches_a_plain_search(spark, spread):
    rng = np.random.default_rng(spread % 97)
    middles = rng.integers(-spread, spread + 1, (6, 18))
    rows = [(i, i * 7 % 3, (middles[i % 6] + rng.integers(-spread // 3, spread // 3 + 1, 18)).tolist()) for i in range(260)]
    expected = plainly_mined(rows)
    assert len(expected) > 20 and mined(spark, rows, anchors_at_once=20) == expected


def test_ties_go_to_smaller_ids(spark):
    rows = [(0, 1, [10, 0])] + [(i, 1, [10, 1]) for i in range(1, 40)] + [(i, 2, [6, i]) for i in range(40, 99)]
    found = mined(spark, rows)
    assert [r[1:4] for r in found if r[0] == 0] == [(p, rank, 39 + rank) for p in range(1, 6) for rank in (1, 2, 3)]
    assert found == plainly_mined(rows)


def test_odd_rows_take_no_part(spark):
    odd = [(1, None, [9, 9]), (2, 1, None), (3, 1, [9, None]), (4, 2, []), (6, 2, [9, 9, 9]), (None, 1, [9, 9])]
    fine = [(0, 1, [9, 9]), (7, 1, [9, 8]), (8, 2, [9, 0]), (9, 2, [0, 0]), (5, 3, [0, 0])]
    assert mined(spark, odd + fine) == plainly_mined(fine) != []
    assert mined(spark, odd) == mined(spark, []) == []
