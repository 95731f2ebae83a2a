"""Jobs over time against plain loops, with ranges and days that split the rows. All rows here are
made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.asof import latest_before
from ledgerline.plans import timeline


@pytest.fixture()
def many_partitions(spark):
    """Spark would otherwise join small ranges into one."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_latest_before_carries_rows_across_ranges(spark, many_partitions):
    pick = random.Random(2)
    # Nearly all right rows are older than most left rows, so whole ranges have none.
    right = [(pick.randrange(50), pick.randrange(3), pick.choice("abc")) for _ in range(40)] + [(900, 1, "z")]
    left = [(i, pick.randrange(-5, 1000)) for i in range(500)]
    found = latest_before(
        spark.createDataFrame(left, "id int, at int"), "at",
        spark.createDataFrame(right, "time int, number int, hash string"), ["time", "number", "hash"], "r",
    )
    got = {row.id: row.r and tuple(row.r) for row in found.collect()}
    assert got == {i: max((r for r in right if r[0] <= at), default=None) for i, at in left}


def test_latest_before_without_rows(spark):
    left = spark.createDataFrame([(1, 5)], "id int, at int")
    right = spark.createDataFrame([], "time int, hash string")
    assert latest_before(left, "at", right, ["time", "hash"], "r").collect()[0].r is None
    assert latest_before(left.limit(0), "at", right, ["time", "hash"], "r").count() == 0


def test_sessions_of_a_busy_sender_go_on_over_midnight(spark, scratch):
    pick = random.Random(4)
    day, pause = 86400, 6 * 3600
    times = {"busy": [], "exact": [0, pause, 2 * pause + 1], "once": [77]}
    now = 0
    for _ in range(3000):
        now += pick.choice([1, 60, 3600, pause, pause + 1]) if pick.random() < 0.05 else pick.randrange(600)
        times["busy"].append(now)
    assert now > 5 * day
    rows = [(s, f"{s}{i // 2}", t) for s, at in times.items() for i, t in enumerate(at)]
    spark.createDataFrame(rows + rows[:50], "from_address string, hash string, block_timestamp long").write.parquet(f"{scratch}/chain_txs.parquet")
    expected = set()
    for sender in times:
        held = []
        for _, name, at in sorted((r for r in rows if r[0] == sender), key=lambda r: r[2]):
            if held and at - held[-1][1] > pause:
                expected.add((sender, held[0][1], held[-1][1], len({n for n, _ in held})))
                held = []
            held.append((name, at))
        expected.add((sender, held[0][1], held[-1][1], len({n for n, _ in held})))
    found = timeline.sender_sessions(spark, scratch)
    seconds = [F.unix_seconds(c) for c in ("session_start", "session_end")]
    assert {tuple(r) for r in found.select("from_address", *seconds, "transactions").collect()} == expected


def test_periods_join_by_equal_slots(spark, sf001):
    plan = timeline.congestion_periods(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
