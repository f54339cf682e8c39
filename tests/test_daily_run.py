"""The daily run repeated, fetch reports and hourly totals, on small made-up rows."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from peerbook import schemas
from peerbook.plans import batch, daily
from peerbook.sources import versions
from peerbook.streaming import volume_stream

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


def test_running_a_day_again_changes_nothing(spark, scratch):
    base = f"{scratch}/daily-{uuid.uuid4().hex}"
    assert daily.run_day(spark, _landing(spark, []), base, T0) == {}
    first = _landing(spark, [("1", "2026-01-01T00-00-00", "TRADING", T0), ("2", "2026-01-01T00-00-00", "TRADING", T0)])
    second = _landing(spark, [("1", "2026-01-02T00-00-00", "COMPLETED", T0), ("3", "2026-01-02T00-00-00", "PAID", T0 + DAY)])
    daily.run_day(spark, first, base, T0 + DAY)
    results = []
    for as_of in (T0 + 2 * DAY, T0 + 3 * DAY):
        daily.run_day(spark, second, base, as_of)
        fact = daily.read_table(spark, base, "fact_trades")
        results.append((sorted(map(str, fact.collect())), daily.read_bronze(spark, base).count()))
    assert results[0] == results[1] and len(results[0][0]) == 3 and results[0][1] == 4
    one_day = daily.read_bronze(spark, base, "2026-01-02")
    assert [r.order_number for r in one_day.collect()] == ["3"]
    assert "PartitionFilters: [isnotnull(year" in one_day._jdf.queryExecution().toString()


def test_a_run_stopped_after_any_write_starts_again(spark, scratch, monkeypatch):
    first = _landing(spark, [("1", "2026-01-01T00-00-00", "TRADING", T0), ("2", "2026-01-01T00-00-00", "PAID", None)])
    second = _landing(spark, [("1", "2026-01-02T00-00-00", "COMPLETED", T0), ("2", "2026-01-02T00-00-00", "COMPLETED", T0 + DAY)])

    def state(base):
        return [sorted(map(str, daily.read_table(spark, base, t).drop("created_at").collect()))
                for t in ("silver", "fact_trades", "dim_date", "dim_asset", "dim_fiat", "daily_totals")] + [
                    sorted(map(str, daily.read_bronze(spark, base).collect()))]

    undisturbed = f"{scratch}/daily-{uuid.uuid4().hex}"
    daily.run_day(spark, first, undisturbed, T0 + DAY)
    before = state(undisturbed)
    daily.run_day(spark, second, undisturbed, T0 + 2 * DAY)
    after = state(undisturbed)
    assert len(after[0]) == len(after[1]) == 2 and before != after

    base = f"{scratch}/daily-{uuid.uuid4().hex}"
    daily.run_day(spark, first, base, T0 + DAY)
    named = versions.current(spark, base)
    append, overwrite, left = daily.writers.partitioned_append, daily.writers.table_overwrite, [0]

    def stopping(write):
        def run(*args, **kwargs):
            write(*args, **kwargs)
            left[0] -= 1
            if not left[0]:
                raise KeyboardInterrupt
        return run

    monkeypatch.setattr(daily.writers, "partitioned_append", stopping(append))
    monkeypatch.setattr(daily.writers, "table_overwrite", stopping(overwrite))
    for writes in range(1, 9):  # bronze, silver, four dimensions, the fact, the daily totals
        left[0] = writes
        with pytest.raises(KeyboardInterrupt):
            daily.run_day(spark, second, base, T0 + 2 * DAY)
        assert versions.current(spark, base) == named
    assert state(base) == before
    daily.run_day(spark, second, base, T0 + 2 * DAY)
    assert state(base) == after


def test_history_loaded_at_once_equals_daily_runs(spark, scratch):
    rows = [(str(n), f"2026-01-0{d}T{h:02}-00-00", s, at) for n, d, h, s, at in [
        (1, 1, 0, "TRADING", T0), (1, 2, 0, "COMPLETED", T0), (1, 3, 0, "TRADING", T0), (2, 1, 3, "PAID", None),
        (2, 3, 0, "COMPLETED", T0 + DAY), (3, 2, 0, "CANCELLED", T0), (3, 2, 6, "COMPLETED", T0 + DAY), (4, 3, 6, None, T0)]]
    landing = _landing(spark, rows).withColumn("asset", F.expr("if(order_number = '3', 'BTC', if(order_number = '4', 'AXS', asset))"))
    by_days, at_once = [f"{scratch}/daily-{uuid.uuid4().hex}" for _ in range(2)]
    daily.run_days(spark, landing, by_days)
    daily.backfill(spark, landing, at_once)
    for table in ("silver", "fact_trades", "dim_date", "dim_asset", "dim_fiat", "dim_order_status"):
        got, want = [sorted(map(str, daily.read_table(spark, b, table).collect())) for b in (at_once, by_days)]
        assert got == want, table
    once = batch.silver_rows(batch.bronze_rows(landing)).collect()
    assert sorted(map(str, once)) == sorted(map(str, daily.read_table(spark, by_days, "silver").collect()))
    with pytest.raises(ValueError):
        daily.backfill(spark, landing, at_once)


def test_late_files_of_a_batch_are_added(spark, scratch):
    base, name = f"{scratch}/daily-{uuid.uuid4().hex}", "2026-01-01T00-00-00"
    daily.run_day(spark, _landing(spark, [("1", name, "PAID", T0), ("2", name, "PAID", T0)]), base, T0, gold=False)
    daily.run_day(spark, _landing(spark, [("2", name, "TRADING", T0), ("3", name, "PAID", T0)]), base, T0, gold=False)
    assert {(r.order_number, r.order_status) for r in daily.read_bronze(spark, base).collect()} == {
        ("1", "PAID"), ("2", "TRADING"), ("3", "PAID")}


def test_batches_belong_to_local_days():
    days = daily.batch_days(["2026-01-01T17-00-00", "0", "2026-01-01T16-59-59", "2026-01-01T16-59-59x", "zzz"])
    assert days == {dt.date(2026, 1, 1): ["0", "2026-01-01T16-59-59", "2026-01-01T16-59-59x"],
                    dt.date(2026, 1, 2): ["2026-01-01T17-00-00", "zzz"]}
    assert daily.batch_days(["x"]) == {None: ["x"]}


def test_orders_count_once_across_batches_and_replays(spark, scratch):
    base = f"{scratch}/volume-{uuid.uuid4().hex}"

    def messages(*steps):
        """Made-up change messages: (offset, op, order, status, amount)."""
        return spark.createDataFrame([(n, 0, "{}", json.dumps({"op": op, "after": {
            "order_number": order, "order_status": status, "asset": "USDT", "amount": amount}}),
            dt.datetime(2026, 1, 1, 5, n)) for n, op, order, status, amount in steps], schemas.CHANGE_MESSAGE)

    one = messages((0, "r", "1", "COMPLETED", "9"), (1, "c", "2", "TRADING", "1"), (2, "u", "2", "COMPLETED", "1"))
    two = messages((3, "u", "1", "COMPLETED", "9"), (4, "u", "2", "COMPLETED", "7"), (5, "c", "3", "COMPLETED", "no"),
                   (6, "c", "4", "COMPLETED", "2.5"))
    for epoch, rows in ((0, one), (1, two), (1, two)):
        volume_stream.add_batch(rows, epoch, base)
    (total,) = volume_stream.read_totals(spark, base, 1).collect()
    assert (total.orders, str(total.amount), total.total_price) == (3, "3.50000000", None)
