"""Profit of sales against a loop over them, on made-up orders."""

import datetime as dt
import math
import random
from decimal import Decimal

from peerbook.plans import profit


def _one_by_one(orders):
    """Each sale's matched quantity, proceeds and cost, taking purchases from the front."""
    for group in {o[2:4] for o in orders}:
        rows = sorted((o for o in orders if o[2:4] == group), key=lambda o: (o[5] is not None, o[5] or dt.datetime.min, o[0]))
        left = [[o[7], o[6] / o[7]] for o in rows if o[4] == "BUY"]
        for o in rows:
            if o[4] == "SELL":
                need, matched, cost = o[7], Decimal(0), Decimal(0)
                while need and left:
                    take = min(need, left[0][0])
                    matched, cost, need = matched + take, cost + take * left[0][1], need - take
                    left[0][0] -= take
                    if not left[0][0]:
                        left.pop(0)
                yield o[0], (matched, float(o[6] * matched / o[7]), float(cost))


def test_sales_take_the_oldest_purchases(spark, scratch):
    r = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    orders = [(f"{i:04}", None, r.choice(["USDT", None]), r.choice(["VND", "USD"]), r.choice(["BUY", "SELL"]),
               r.choice([None, start + dt.timedelta(hours=r.randrange(99))]), Decimal(r.randrange(1, 10 ** 9)) / 100,
               Decimal(r.randrange(1, 10 ** 11)) / 10 ** 8) for i in range(300)]
    orders += [("x1", None, "BTC", "VND", "SELL", start, Decimal(5), Decimal(1)),   # nothing was bought
               ("y1", None, "AXS", "VND", "SELL", start, Decimal(9), Decimal(3)), ("y2", None, "AXS", "VND", "BUY", None, Decimal(4), Decimal(2))]
    df = spark.createDataFrame(orders, "order_number string, trade_date date, asset string, fiat string, trade_type string, "
                                       "trade_time timestamp_ntz, total_price decimal(18,2), quantity decimal(19,8)")
    df.write.parquet(f"{scratch}/trades-for-profit")
    want = dict(_one_by_one(orders))
    assert want["y1"] == (2, 6.0, 4.0)
    for part in (100_000, 13):
        got = {x.order_number: x for x in profit.first_in_first_out(spark.read.parquet(f"{scratch}/trades-for-profit"), part).collect()}
        assert got.keys() == want.keys()
        for key, (matched, proceeds, cost) in want.items():
            g = got[key]
            assert g.matched_quantity == matched and math.isclose(g.proceeds, proceeds, rel_tol=1e-12)
            assert math.isclose(g.cost, cost, rel_tol=1e-9) and math.isclose(g.profit, g.proceeds - g.cost)
    assert profit.first_in_first_out(df.limit(0)).count() == 0
