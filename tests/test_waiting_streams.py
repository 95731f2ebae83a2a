"""Streams that wait, fed day by day and restarted, against plain loops over all rows at once."""

import datetime as dt
import glob
import os
import random
import shutil
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.raw import table_path
from ledgerline.streaming.waiting import Numbers, nonce_gap_alarms_stream, transactions_confirm_stream

FIRST = dt.date(2026, 1, 1)


def deliver(df, table, landing, folder, cuts, number):
    """Write the rows of each range of dates as a file that arrives later than those before it."""
    os.makedirs(landing, exist_ok=True)
    for low, high in zip(cuts, cuts[1:], strict=False):
        part = f"{folder}/{table}-{number}-{low}"
        df.where((F.col("date") >= low) & (F.col("date") < high)).coalesce(1).write.parquet(part)
        name = f"{landing}/{table}-{low}-{number}.parquet"
        shutil.copy(glob.glob(f"{part}/*.parquet")[0], name)
        moment = (dt.date.fromisoformat(low) - dt.date(2020, 1, 1)).days
        os.utime(name, (moment, moment))  # files are taken in the order of their times


def in_range(rows):
    return [r for r in rows if r.date >= FIRST.isoformat()]


def test_transactions_wait_for_their_blocks(spark, sf001, scratch):
    txs, blocks = (spark.read.parquet(table_path(sf001, t)) for t in ("chain_txs", "chain_blocks"))
    landing, checkpoint, warehouse = f"{scratch}/landing", f"{scratch}/checkpoint", Warehouse(root=f"{scratch}/wh")
    run = lambda: transactions_confirm_stream(spark, landing, warehouse=warehouse, checkpoint=checkpoint, max_files=2)
    # Blocks run ahead at first, and the first transactions arrive twice.
    deliver(txs, "chain_txs", landing, scratch, ["2026-01-01", "2026-01-09"], 0)
    deliver(txs, "chain_txs", landing, scratch, ["2026-01-01", "2026-01-09"], 1)
    deliver(blocks, "chain_blocks", landing, scratch, ["2026-01-01", "2026-01-10", "2026-01-20"], 0)
    run()
    deliver(txs, "chain_txs", landing, scratch, ["2026-01-09", "2026-01-25", "2026-12-31"], 0)
    deliver(blocks, "chain_blocks", landing, scratch, ["2026-01-20", "2026-12-31"], 0)
    run()
    got = Counter(tuple(r) for r in run().select("hash", "block_hash", "partition_date", "block_number", F.unix_seconds("block_timestamp")).collect())

    day = dt.date.fromisoformat
    sealed = defaultdict(set)
    held = in_range(blocks.collect())
    for b in held:
        sealed[b.hash.strip(" ")].add((day(b.date), b.number, b.timestamp))
    sent = {(t.hash.strip(" "), t.block_hash and t.block_hash.strip(" "), day(t.date)) for t in in_range(txs.collect())}
    clock = min(max(day(b.date) for b in held), max(d for *_, d in sent))
    expected = set()
    for name, block, date in sent:
        fits = {(n, at) for d, n, at in sealed[block] if abs((d - date).days) <= 2}
        if not fits and (clock - date).days > 2:
            fits = {(None, None)}
        expected |= {(name, block, date, *f) for f in fits}
    assert any(r[3] is None for r in expected)
    assert got == Counter(expected)


def alarms(rows, patience):
    """(sender, first, last, opened) by looking at every day and number. ``rows``: sender, nonce, day."""
    found = set()
    days = sorted({d for *_, d in rows})
    for sender in {s for s, *_ in rows}:
        sent = defaultdict(set)
        for s, n, d in rows:
            if s == sender and n is not None and n >= 0:
                sent[d].add(n)
        numbers, opened, raised = set(), {}, {}
        for d in range(days[0], days[-1] + 1):
            # Those due by the end of yesterday are raised once a row of a later day is there.
            raised |= {n: o for n, o in opened.items() if o + patience < d and n not in numbers and n not in raised}
            numbers |= sent[d]
            for n in range(min(numbers, default=0), max(numbers, default=0)):
                if n not in numbers:
                    opened.setdefault(n, d)
        for n, o in raised.items():
            if raised.get(n - 1) != o:
                last = n
                while raised.get(last + 1) == o:
                    last += 1
                found.add((sender, n, last, o))
    return found


def test_gaps_of_one_sender_in_any_order():
    pick = random.Random(6)
    for _ in range(300):
        rows = [("s", pick.randrange(25), pick.randrange(12)) for _ in range(pick.randrange(1, 30))]
        numbers, found = Numbers(), []
        for day in sorted({d for *_, d in rows}):
            found += numbers.advance(day, 2)
            numbers.day = day
            for _, n, d in rows:
                if d == day:
                    numbers.deliver(n)
        assert {("s", *f) for f in found} == alarms(rows, 2)


def test_a_batch_of_many_days_is_taken_day_by_day():
    pick = random.Random(7)
    for _ in range(300):
        sent = {(pick.randrange(12), pick.randrange(-1, 25)) for _ in range(pick.randrange(1, 30))}
        assert {("s", *f) for f in Numbers().take(sent, 2)} == alarms([("s", n, d) for d, n in sent], 2)


def test_alarms_are_raised_once(spark, scratch):
    # Made-up senders: random gaps, one gap of billions, and rows without a number.
    pick = random.Random(8)
    rows = [(f"s{pick.randrange(12)}", pick.randrange(30), pick.randrange(20)) for _ in range(220)]
    rows += [("none", None, 3), ("none", -1, 19), ("last", 4, 1)]
    wide = [("wide", 0, 1), ("wide", 5_000_000_000, 2)]
    day = lambda n: (FIRST + dt.timedelta(days=n)).isoformat()
    df = spark.createDataFrame([(s, n, day(d)) for s, n, d in rows + wide], "from_address string, nonce long, date string")
    landing, checkpoint, warehouse = f"{scratch}/landing", f"{scratch}/checkpoint", Warehouse(root=f"{scratch}/wh")
    run = lambda: nonce_gap_alarms_stream(spark, landing, warehouse=warehouse, checkpoint=checkpoint, max_files=1)
    half = F.pmod(F.xxhash64("from_address", "nonce"), F.lit(2)) == 0
    deliver(df, "chain_txs", landing, scratch, [day(0), day(6)], 0)
    deliver(df.where(half), "chain_txs", landing, scratch, [day(6), day(7)], 0)
    run()
    deliver(df.where(~half), "chain_txs", landing, scratch, [day(6), day(7)], 1)
    deliver(df, "chain_txs", landing, scratch, [day(7), day(8), day(30)], 0)
    run()
    got = Counter((r.from_address, r.first_missing, r.last_missing, (r.opened - FIRST).days) for r in run().collect())
    assert got == Counter(alarms(rows, 2) | {("wide", 1, 4_999_999_999, 2)})
