"""Hand-worked cases and properties of the batch rules, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from peerbook import schemas
from peerbook.functions import timecols
from peerbook.operators import  merge, periods
from peerbook.plans import batch, jobs

B1, B2 = "2024-01-01T00-00-00", "2024-01-02T00-00-00"


def landing(spark, rows):
    full = []
    for r in rows:
        d = dict(zip(["batch_id", "order_number", "trade_type", "asset", "amount", "unit_price",
                      "total_price", "commission", "order_status", "create_time"], r))
        d.update(adv_no="ADV-1", fiat=d.get("fiat", "VND"), fiat_symbol="₫",
                 counter_part_nick_name="Trader_1", advertisement_role="BUYER")
        full.append(tuple(d.get(c) for c in schemas.LANDING_COLUMNS))
    return spark.createDataFrame(full, schemas.LANDING)


# Trades made up for the test.  Order A sits in the last millisecond of a local
# day, F and G in the first of the next; B is in lower case, F's commission is 'None'.
HAND_ROWS = [
    (B1, "A", "BUY", "USDT", "100", "25000", "2500000", "0.1", "TRADING", 1704128399999),
    (B2, "A", "BUY", "USDT", "100", "25000", "2500000", "0.1", "COMPLETED", 1704128399999),
    (B1, "B", "buy", "usdt", "300", "25200", "7560000", "0.3", "COMPLETED", 1704100000000),
    (B1, "C", "SELL", "USDT", "200", "25500", "5100000", "0.2", "COMPLETED", 1704100000000),
    (B1, "D", "SELL", "USDT", "50", "25400", "1270000", "0", "CANCELLED", 1704100000000),
    (B1, "E", "BUY", "USDT", "10", "25000", "250000", "0", "PENDING", 1704100000000),
    (B2, "E", "BUY", "USDT", "10", "25000", "250000", "0", "CANCELLED", 1704100000000),
    (B1, "F", "BUY", "USDT", "40", "25100", "1004000", "None", "COMPLETED", 1704128400000),
    (B1, "G", "SELL", "BTC", "0.01", "1000000000", "10000000", "0", "CANCELLED_BY_SYSTEM", 1704128400000),
]


def test_hand_worked_daily_fact(spark):
    silver = batch.silver_rows(batch.bronze_rows(landing(spark, HAND_ROWS)))
    status = {r.order_number: r.order_status for r in silver.collect()}
    assert status["A"] == "COMPLETED" and status["E"] == "PENDING"
    fact = batch.gold_daily(silver, 0).fact
    rows = {r.trade_date: r for r in fact.collect()}
    assert set(rows) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}  # BTC has no completed order
    d1, d2 = rows[dt.date(2024, 1, 1)], rows[dt.date(2024, 1, 2)]
    assert (d1.buy_volume, d1.sell_volume) == (Decimal("400"), Decimal("200"))
    assert (d1.buy_total_vnd, d1.sell_total_vnd) == (Decimal("10060000"), Decimal("5100000"))
    assert d1.daily_net_volume == Decimal("199.4") and d1.daily_net_vnd == Decimal("-4960000")
    assert d1.total_commission == Decimal("0.6") and d1.avg_commission == Decimal("0.2")
    assert (d1.avg_unit_buy_price, d1.avg_unit_sell_price, d1.price_spread) == (
        Decimal("25150"), Decimal("25500"), Decimal("350"))
    assert (d1.completed_orders, d1.total_orders, d1.canceled_orders) == (3, 5, 1)
    assert (d1.completed_rate, d1.cancel_rate) == (60.0, 20.0)
    assert (d2.buy_volume, d2.sell_volume, d2.sell_total_vnd) == (Decimal("40"), Decimal("0"), Decimal("0"))
    assert d2.daily_net_volume is None and d2.total_commission is None and d2.avg_commission is None
    assert d2.daily_net_vnd == Decimal("-1004000")
    assert (d2.avg_unit_buy_price, d2.avg_unit_sell_price, d2.price_spread) == (Decimal("25100"), None, None)
    assert (d2.completed_orders, d2.total_orders, d2.canceled_orders, d2.completed_rate) == (1, 1, 0, 100.0)


def test_priority_rule_and_status_rule_differ(spark):
    obs = landing(spark, HAND_ROWS)
    accepted, refused = merge.split_refused(obs)
    assert refused.count() == 2  # 'buy' is not a valid side; 'None' is not a number
    store = spark.createDataFrame([], schemas.ORDER_TABLE)
    table = {r.order_number: r for r in merge.upsert_status(store, accepted).collect()}
    assert table["E"].order_status == "CANCELLED"


def test_merge_batch_by_batch_equals_all_at_once(spark, scratch):
    obs = landing(spark, HAND_ROWS)
    at_once = batch.silver_rows(batch.bronze_rows(obs))
    path = f"{scratch}/silver-per-batch"
    for b in (B1, B2, B1):  # the repeated batch must change nothing
        batch.merge_silver(spark, batch.bronze_rows(obs.where(F.col("batch_id") == b)), path)
    stored = spark.read.schema(schemas.SILVER).parquet(path).select(*schemas.SILVER_COLUMNS)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, at_once.collect()))


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(0,), (1704128399999,), (None,), (-1,)], "ms long")
    out = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        out.append([tuple(r) for r in df.select(timecols.local_trade_time("ms"),
                                                timecols.local_trade_date("ms")).collect()])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out[0] == out[1]
    assert out[0][0] == (dt.datetime(1970, 1, 1, 7), dt.date(1970, 1, 1))
    assert out[0][1] == (dt.datetime(2024, 1, 1, 23, 59, 59), dt.date(2024, 1, 1))
    assert out[0][2] == (None, None)
    assert out[0][3] == (dt.datetime(1970, 1, 1, 6, 59, 59), dt.date(1970, 1, 1))


@pytest.mark.parametrize("mode,as_of,lo,hi", [
    ("latest", "2024-01-17 12:00:00", "2024-01-17 00:00:00", "2024-01-17 23:59:59.999"),
    ("latest_week", "2024-01-17 12:00:00", "2024-01-15 00:00:00", "2024-01-17 12:00:00"),
    ("latest_month", "2024-01-17 12:00:00", "2024-01-01 00:00:00", "2024-01-17 12:00:00"),
    ("yesterday", "2026-01-01 08:00:00", "2025-12-31 00:00:00", "2025-12-31 23:59:59.999"),
    ("prev_week", "2024-01-17 12:00:00", "2024-01-08 00:00:00", "2024-01-14 23:59:59.999"),
    ("PREV_MONTH", "2024-01-10 12:00:00", "2023-12-01 00:00:00", "2023-12-31 23:59:59.999"),
])
def test_period_bounds(mode, as_of, lo, hi):
    def ms(text):
        return timecols.local_to_epoch_ms(timecols.parse_local(text))
    assert periods.period_bounds(mode, as_of) == (ms(lo), ms(hi))


def test_custom_period_limits():
    lo, hi = periods.bounds_custom("2024-01-01", "2024-01-31")
    assert hi - lo == 31 * 86_400_000 - 1
    for bad in [("2024-01-01", "2024-02-01"), ("2024-01-05", "2024-01-04"), ("2024-1-5", "2024-01-06")]:
        with pytest.raises(ValueError):
            periods.bounds_custom(*bad)
    with pytest.raises(ValueError):
        periods.period_bounds("sometimes", "2024-01-01")


def test_key_history_equals_daily_rebuilds(spark, scratch, small_dir):
    silver = jobs.silver_of(spark, small_dir).where(F.col("trade_date") < F.lit("2025-11-20"))
    out = f"{scratch}/daily-dims"
    jobs.rebuild_dimensions_daily(spark, silver, out)
    history = {(r.dimension, r.code): r.key for r in jobs.key_history(silver).collect()}
    builds = sorted(p.name for p in __import__("pathlib").Path(f"{out}/dim_asset").iterdir()
                    if p.name.startswith("build="))
    last_asset = spark.read.parquet(f"{out}/dim_asset/{builds[-1]}")
    last_fiat = spark.read.parquet(f"{out}/dim_fiat/{builds[-1]}")
    rebuilt = {("asset", r.asset_code): r.asset_key for r in last_asset.collect()}
    rebuilt.update({("fiat", r.fiat_code): r.fiat_key for r in last_fiat.collect()})
    assert rebuilt == history
