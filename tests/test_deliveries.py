"""Status periods on hand-worked messages, and retries that stop once they succeed."""

import datetime as dt
import json
import uuid

from peerbook import schemas
from peerbook.plans import deliveries


def test_status_periods(spark):
    # Made-up change messages of one order: (offset, op, status).
    steps = [(0, "c", "TRADING"), (1, "u", "TRADING"), (2, "u", "PAID"), (3, "d", None), (4, None, None),
             (5, "c", "PAID"), (6, "u", "PAID")]
    rows = []
    for n, op, status in steps:
        image = {"order_number": "1", "order_status": status, "step": n}
        text = op and json.dumps({"op": op, "before": {"order_number": "1"} if op == "d" else None,
                                  "after": None if op == "d" else image})
        rows.append((n, 0, "{}", text, dt.datetime(2026, 1, 1, n)))
    rows.append((7, 0, "{}", rows[0][3], dt.datetime(2026, 1, 2)))  # published again
    got = deliveries.status_periods(spark.createDataFrame(rows, schemas.CHANGE_MESSAGE)).orderBy("period").collect()
    assert [(r.period, r.order_status, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current)
            for r in got] == [(1, "TRADING", 0, 2, False), (2, "PAID", 2, 3, False), (3, "PAID", 5, None, True)]


def test_retry_stops_after_success(spark, small_dir, scratch):
    log = f"{scratch}/retries-{uuid.uuid4().hex}"

    def sender(key, text):
        return not key.endswith("7")

    due = {(r.topic_partition, r.topic_offset) for r in
           deliveries.failed_alert_retry(spark, small_dir, sender, log).collect()}
    assert due and spark.read.parquet(log).count() == len(due)
    left = {(r.topic_partition, r.topic_offset) for r in
            deliveries.failed_alert_retry(spark, small_dir, log_dir=log).collect()}
    assert left == {d for d in due if d[1] % 10 == 7}
