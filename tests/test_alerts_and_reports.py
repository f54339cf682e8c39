"""Alert text, change decoding, approximate monitors, exports and the sentiment model."""

import json
import math
import os

import pytest
from peerbook.plans import review_jobs

# Change messages made up for the test: full, key-only delete, op-less, empty, malformed, tombstone.
FULL_AFTER = {"order_number": "X1", "trade_type": "BUY", "asset": "USDT", "fiat_symbol": "₫",
              "amount": "1000.00000000", "unit_price": "25000", "total_price": "25000000",
              "commission": "0.00000001", "order_status": "COMPLETED", "create_time": 1704128400000,
              "counter_part_nick_name": "Trader_1", "advertisement_role": "BUYER"}
MESSAGES = [
    (0, json.dumps({"op": "c", "before": None, "after": FULL_AFTER})),
    (1, json.dumps({"op": "d", "before": {"order_number": "X2"}, "after": None})),
    (2, json.dumps({"before": None, "after": dict(FULL_AFTER, amount="abc", create_time=0,
                                                    fiat_symbol=None)})),
    (3, json.dumps({"op": "u", "before": None, "after": {}})),
    (4, '{"op": "u", "after": {"order_number": "X3"'),
    (5, None),
    (6, '"just text"'),
]


def test_sentiment_model_held_out_accuracy(spark, mid_dir):
    from peerbook.sources import tables
    _, accuracy = review_jobs.train_sentiment(tables.review_uploads(spark, mid_dir))
    assert accuracy >= 0.75
    out = review_jobs.review_sentiment_model(spark, mid_dir)
    assert {r.sentiment for r in out.collect()} <= {"POS", "NEG", "NEU"}
