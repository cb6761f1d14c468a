"""Sharding on small tables that the tests build."""

from collections import Counter

import pytest

from panelfolio.llm import shards
from panelfolio.store import TableStore


def dealt_shards(n_shards: int, keys: int, spare: float) -> dict[int, int]:
    """The shard of each of ``keys`` keys standing alone at places around the ring."""
    places = [(i * 7) % shards.PLACES for i in range(keys)]
    return {r.place: r.shard for r in shards.deal([(p, 0, 1) for p in places], n_shards, spare).itertuples()}


@pytest.mark.parametrize("spare", [0.0, 0.05])
def test_a_further_shard_moves_few_keys(spare):
    before, after = dealt_shards(20, 9000, spare), dealt_shards(21, 9000, spare)
    moved = [p for p in before if before[p] != after[p]]
    assert sum(after[p] == 20 for p in moved) >= 0.9 * 9000 / 21 * (1 - spare)
    assert len(moved) < 0.3 * 9000  # dealing by remainder would move 95 %


def test_keys_take_the_first_shard_with_room():
    """Compare with the plain walk of one key after another: first those at home, then those that found it full."""
    counts = [(p, 0, (p * 13) % 5) for p in range(0, shards.PLACES, 97)]
    found = shards.deal(counts, 6, 0.02, points=8)
    room, stops = shards.capacities(sum(n for *_, n in counts), 6, 0.02), shards.ring(6, 8)
    homes = {p: next((i for i, (at, _) in enumerate(stops) if at >= p), 0) for p, *_ in counts}
    expected, late = Counter(), []
    for p, _, n in counts:
        for _ in range(n):
            shard = stops[homes[p]][1]
            if room[shard]:
                room[shard] -= 1
                expected[p, shard] += 1
            else:
                late.append(p)
    for p in late:
        at = homes[p]
        while not room[stops[at][1]]:
            at = (at + 1) % len(stops)
        room[stops[at][1]] -= 1
        expected[p, stops[at][1]] += 1
    got = Counter()
    for r in found.itertuples():
        got[r.place, r.shard] += r.high - r.low
    assert got == expected


def test_repeated_and_null_keys_fill_shards_evenly(spark):
    rows = [(None if i % 10 == 0 else 7 if i % 3 == 0 else i, "x", 5, None) for i in range(1000)] + [(1, None, None, 1)] * 3
    table = spark.createDataFrame(rows, "id long, shard string, place int, `part.x` int").repartition(5)
    found = shards.assign_shards(TableStore.for_run(spark, "test_shards"), table, "id", 8, rows_at_once=50)
    assert found.columns == ["id", "place", "part.x", "shard", "slot"]
    got = found.collect()
    assert Counter(r.id for r in got) == Counter(r[0] for r in rows)
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(8) for i in range(sizes[s])]


def test_an_empty_table_stays_empty(spark):
    found = shards.assign_shards(TableStore.for_run(spark, "test_shards"), spark.createDataFrame([], "doc_id long"))
    assert found.columns == ["doc_id", "shard", "slot"] and found.isEmpty()
