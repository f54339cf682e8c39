"""What is handed to senders and topics, on made-up messages."""

import datetime as dt
import json

from peerbook import schemas
from peerbook.streaming import landing_stream


def test_two_events_of_an_order_in_one_batch_have_their_own_keys(spark, scratch):
    def observed(status):
        return tuple({"order_number": "1", "batch_id": "b", "order_status": status}.get(f) for f in schemas.LANDING.fieldNames())

    spark.createDataFrame([observed("TRADING"), observed("COMPLETED")], schemas.LANDING).coalesce(1).write.parquet(
        f"{scratch}/two-events/in")
    stream = spark.readStream.schema(schemas.LANDING).parquet(f"{scratch}/two-events/in")
    base = f"{scratch}/two-events"
    landing_stream.start_observation_alerts(stream, f"{base}/outbox", f"{base}/checkpoint", lambda key, text: True).trigger(
        availableNow=True).start().awaitTermination()
    keys = [r.delivery_key for r in spark.read.parquet(f"{base}/outbox/_status/epoch=*").collect()]
    assert sorted(keys) == ["1/b/c/TRADING", "1/b/u/COMPLETED"]
