"""Learned jobs checked on held-out rows: later contracts, later transactions, later hours."""

import datetime as dt

from ledgerline.plans import models
from ledgerline.spec import BLOCKS


def test_token_classifier_held_out_quality(spark, sf001):
    rows = models.contract_token_classifier(spark, sf001).collect()
    assert rows
    assert all(0.0 <= r.p_erc20 <= 1.0 and r.predicted == (r.p_erc20 >= 0.5) for r in rows)
    accuracy = sum(r.predicted == r.label for r in rows) / len(rows)
    positives = [r for r in rows if r.label]
    recall = sum(r.predicted for r in positives) / max(len(positives), 1)
    assert accuracy >= 0.95 and recall >= 0.9
    # Only contracts created at or after the split are scored.
    split = (
        spark.read.parquet(f"{sf001}/{BLOCKS.raw_table}.parquet")
        .where("timestamp >= 1769299200")
        .agg({"number": "min"})
        .first()[0]
    )
    raw = spark.read.parquet(f"{sf001}/chain_contracts.parquet")
    early = {r[0] for r in raw.where(f"block_number < {split}").selectExpr("trim(address)").collect()}
    assert not early & {r.address for r in rows}


def test_failure_model_scores_later_transactions(spark, sf001):
    rows = models.tx_failure_model(spark, sf001).collect()
    assert rows
    assert all(r.block_date >= dt.date(2026, 1, 25) for r in rows)
    assert all(0.0 <= r.p_fail <= 1.0 for r in rows)
    failed = [r.p_fail for r in rows if r.failed]
    ok = [r.p_fail for r in rows if not r.failed]
    # Ranking quality: a failing transaction outranks a succeeding one more often than not.
    wins = sum((f > o) + 0.5 * (f == o) for f in failed for o in ok)
    assert wins / (len(failed) * len(ok)) > 0.5


def test_base_fee_forecast_covers_later_hours_and_the_next(spark, sf001):
    rows = models.base_fee_forecast(spark, sf001).collect()
    assert rows
    assert all(r.window_start >= dt.datetime(2026, 1, 25) for r in rows)
    future = [r for r in rows if r.avg_base_fee is None]
    assert len(future) == 1 and future[0].window_start == max(r.window_start for r in rows)
    known = sorted((r for r in rows if r.avg_base_fee), key=lambda r: r.window_start)
    forecast = [abs(r.forecast_avg_base_fee - r.avg_base_fee) for r in known[1:]]
    repeated = [abs(a.avg_base_fee - b.avg_base_fee) for a, b in zip(known, known[1:])]
    assert sum(forecast) < sum(repeated)
