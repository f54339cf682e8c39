"""Stored silver, gold and the order replica: moved orders, second runs, deletes."""

import datetime as dt
import json
import uuid

from peerbook import schemas
from peerbook.plans import batch

DAY = 86_400_000
T0 = 1_767_225_600_000  # 2026-01-01 00:00 UTC


def _landing(spark, rows):
    """Made-up observations: (order, batch, status, create_time)."""
    def row(order, batch_id, status, at):
        values = {c: None for c in schemas.LANDING_COLUMNS}
        values |= {"order_number": order, "batch_id": batch_id, "order_status": status, "create_time": at,
                   "asset": "USDT", "fiat": "VND", "trade_type": "BUY", "amount": "2", "total_price": "20",
                   "unit_price": "10", "commission": "0"}
        return tuple(values[f] for f in schemas.LANDING.fieldNames())
    return spark.createDataFrame([row(*r) for r in rows], schemas.LANDING)


def test_order_that_gets_its_time_later_is_stored_once(spark, scratch):
    path = f"{scratch}/silver-{uuid.uuid4().hex}"
    loads = [[("1", "2026-01-01T00-00-00", "TRADING", None), ("2", "2026-01-01T00-00-00", "TRADING", T0)],
             [("1", "2026-01-02T00-00-00", "COMPLETED", T0 + DAY)],
             [("2", "2026-01-03T00-00-00", "COMPLETED", T0)]]
    for rows in loads:
        batch.merge_silver(spark, batch.bronze_rows(_landing(spark, rows)), path)
    stored = {(r.order_number, r.order_status, r.day) for r in spark.read.parquet(path).collect()}
    assert stored == {("1", "COMPLETED", 2), ("2", "COMPLETED", 1)}


def test_second_gold_run_keeps_keys_and_updates_the_fact(spark, scratch):
    gold = f"{scratch}/gold-{uuid.uuid4().hex}"
    for status in ("TRADING", "COMPLETED"):
        rows = [("1", "2026-01-01T00-00-00", status, T0), ("2", "2026-01-01T00-00-00", "COMPLETED", T0 + DAY)]
        silver = batch.silver_rows(batch.bronze_rows(_landing(spark, rows)))
        batch.write_gold_transaction(spark, silver, gold, T0, register=True)
    fact = spark.read.parquet(f"{gold}/fact_trades")
    assert fact.count() == 2 == spark.table("fact_trades").count()
    assert fact.select("status_key").distinct().count() == 1
    assert spark.read.parquet(f"{gold}/dim_asset").count() == 1


def test_order_fact_is_not_shuffled_by_code(spark, small_dir):
    from peerbook.plans import jobs

    plan = jobs.gold_transaction_fact(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert not [s for s in shuffles if "lower(" in s or "_lk_code" in s]


def test_a_day_that_loses_its_orders_leaves_the_daily_fact(spark, scratch):
    gold = f"{scratch}/gold-{uuid.uuid4().hex}"

    def build(rows, since=None):
        silver = batch.silver_rows(batch.bronze_rows(_landing(spark, [(o, "2026-01-01T00-00-00", "COMPLETED", at) for o, at in rows])))
        batch.write_gold_daily(spark, silver, gold, T0, since=since)
        return {(r.day, r.total_orders) for r in spark.read.parquet(f"{gold}/fact_trades_daily").collect()}

    assert build([("1", T0), ("2", T0 + DAY)]) == {(1, 1), (2, 1)}
    assert build([("1", T0 + 2 * DAY), ("2", T0 + DAY)]) == {(3, 1), (2, 1)}
    assert build([("1", T0 + 3 * DAY)], since=dt.date(2026, 1, 3)) == {(4, 1), (2, 1)}
