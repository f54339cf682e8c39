"""Landing streams across stops, late batches and batches that arrive in parts; all rows are made up."""

import json
import pathlib

import pytest

from peerbook import schemas
from peerbook.operators import merge
from peerbook.plans import batch
from peerbook.streaming import landing_stream, order_stream


def _observed(batch_id, order, status, amount="1", side="BUY"):
    given = {"batch_id": batch_id, "order_number": order, "order_status": status, "amount": amount,
             "trade_type": side, "create_time": 1767225600000}
    return tuple(given.get(f) for f in schemas.LANDING_COLUMNS)


def _arrive(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.LANDING).coalesce(1).write.parquet(f"{folder}/{name}")


def _source(spark, folder):
    return spark.readStream.schema(schemas.LANDING).parquet(f"{folder}/*")


ARRIVALS = [
    [_observed("b2", "new", "TRADING", "5"), _observed("b2", "stored", "COMPLETED"), _observed("b2", None, "TRADING"),
     _observed("b2", "bad", "TRADING", "much"), _observed("b2", "same", "TRADING"), _observed("b2", "none", None)],
    # Batch b1 comes late: it was the first to see "new", and must not take a status back.
    [_observed("b1", "new", "PENDING", "4"), _observed("b1", "stored", "TRADING"), _observed("b1", "late", "TRADING")],
    [_observed("b3", "new", "COMPLETED", "9"), _observed("b3", "same", "TRADING"), _observed("b3", "none", "TRADING"),
     _observed("b3", "late", None, side="LEND")],
]
MESSAGES = [{("new", "c", "TRADING"), ("stored", "u", "COMPLETED"), ("none", "c", None)},
            {("late", "c", "TRADING")}, {("new", "u", "COMPLETED"), ("none", "u", "TRADING")}]


def test_bronze_takes_a_batch_that_arrives_in_parts(spark, scratch):
    base = f"{scratch}/bronze-parts"
    parts = [[_observed("b1", "1", "TRADING", "1"), _observed("b1", "2", "TRADING")],
             [_observed("b1", "1", "TRADING", "2"), _observed("b2", "1", "COMPLETED")],
             [_observed("b1", "1", "TRADING", "1"), _observed("b1", "3", "TRADING"), _observed("b3", "1", "COMPLETED")]]
    for n, rows in enumerate(parts):
        _arrive(spark, f"{base}/in", n, rows)
        for stopped in (True, False):
            landing_stream.start_bronze_ingest(_source(spark, f"{base}/in"), f"{base}/bronze", f"{base}/checkpoint").trigger(
                availableNow=True).start().awaitTermination()
            if stopped:   # without the note that it was done, the micro-batch runs again
                for note in (str(n), f".{n}.crc"):
                    (pathlib.Path(base) / "checkpoint" / "commits" / note).unlink()
        want = batch.bronze_rows(spark.createDataFrame(sum(parts[:n + 1], []), schemas.LANDING))
        got = landing_stream.read_stream_bronze(spark, f"{base}/bronze")
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_orders_are_upserted_without_python(spark):
    seen = spark.createDataFrame(sum(ARRIVALS, []), schemas.LANDING)
    rows = order_stream.log_rows(seen, merge.to_order_rows(seen).drop("batch_id"))
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()


def test_events_are_found_without_python(spark):
    events = landing_stream.observation_events(spark.createDataFrame(sum(ARRIVALS, []), schemas.LANDING))
    assert "Pandas" not in events._jdf.queryExecution().executedPlan().toString()
