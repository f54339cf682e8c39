"""Streams over landing batch files: bronze ingest and observation alerts.

* ``start_bronze_ingest``: each micro-batch of landing files is one bronze
  load (one row per order and batch), appended by day; consumed files can
  be retired.
* ``start_observation_alerts``: turns observations into ``c``/``u`` events,
  with what was last seen of each order kept across micro-batches, and
  renders one alert each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from peerbook import schemas
from peerbook.functions import timecols
from peerbook.operators import alerts
from peerbook.operators.merge import sequence
from peerbook.plans import batch as batch_plan
from peerbook.sources import writers
from peerbook.streaming import delivery


# ---------------------------------------------------------------------------
# Bronze ingest
# ---------------------------------------------------------------------------


def start_bronze_ingest(landing: DataFrame, bronze_path: str, checkpoint: str,
                        zone: str = timecols.BUSINESS_ZONE):
    """Append each micro-batch of landing files to bronze as one load.

    Each load writes its rows to a folder of its own, by day, and lists its batches.  If
    more files of a batch arrive later, the load that takes them stores the whole batch
    anew, and readers pass over the older copy.  A load that runs again after a stop
    replaces its own folders and reads only those of loads before it.
    """
    def load(df: DataFrame, epoch_id: int) -> None:
        spark, mine = df.sparkSession, f"{bronze_path}/batches/epoch={epoch_id}"
        df.select("batch_id").distinct().write.mode("overwrite").parquet(mine)
        begun = _last_loads(spark, bronze_path, epoch_id).join(
            spark.read.schema("batch_id string").parquet(mine), "batch_id", "left_semi")
        loads = [r.epoch for r in begun.select("epoch").distinct().collect()]   # seldom any
        if loads:
            earlier = _loaded_rows(spark, bronze_path).where(F.col("epoch").isin(loads))
            df = df.unionByName(earlier.join(begun, ["batch_id", "epoch"], "left_semi").select(*df.columns))
        (batch_plan.bronze_rows(df, zone).write.mode("overwrite").partitionBy(*writers.DAY_PARTITIONS)
         .parquet(f"{bronze_path}/rows/epoch={epoch_id}"))

    return landing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)


def _loaded_rows(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.schema(StructType([*schemas.BRONZE, StructField("epoch", LongType())])).parquet(f"{bronze_path}/rows")


def _last_loads(spark: SparkSession, bronze_path: str, before: int | None = None) -> DataFrame:
    """Per batch, the last load (``epoch``) that stored it, of all loads or of those before one."""
    listed = spark.read.schema("batch_id string, epoch long").parquet(f"{bronze_path}/batches")
    if before is not None:
        listed = listed.where(F.col("epoch") < before)
    return listed.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))


def read_stream_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze as the stream left it: each batch from the last load that stored it."""
    return (_loaded_rows(spark, bronze_path).join(_last_loads(spark, bronze_path), ["batch_id", "epoch"], "left_semi")
            .select(*schemas.BRONZE.fieldNames()))


# ---------------------------------------------------------------------------
# Observation alerts with per-order state
# ---------------------------------------------------------------------------

_LAST = "struct<batch_id:string,priority:int,status:string>"
SEEN_SCHEMA = f"order_number string, last {_LAST}, epoch long"


def _place() -> Column:
    """Where an observation stands among those of its order."""
    batch_id, priority, order_status = sequence()
    return F.struct(batch_id.alias("batch_id"), priority.alias("priority"), order_status.alias("status"))


def observation_events(observations: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """``c``/``u`` events of observations, given where each order was last seen (``order_number``, ``last``).

    Observations that aren't after that place give none.  Rows are shuffled once, by order.
    """
    rows = observations.where(F.col("order_number").isNotNull()).select(
        *schemas.LANDING_COLUMNS, F.monotonically_increasing_id().alias("_arrived")).repartition("order_number")
    if seen is None:
        rows = rows.withColumn("last", F.lit(None).cast(_LAST))
    else:
        rows = rows.join(seen, "order_number", "left").where(F.col("last").isNull() | (_place() > F.col("last")))
    by_order = Window.partitionBy("order_number").orderBy(*sequence(), "_arrived")
    first = F.row_number().over(by_order) == 1
    rows = rows.withColumns({"_new": first & F.col("last").isNull(),
                             "prev_status": F.when(first, F.col("last.status")).otherwise(F.lag("order_status").over(by_order))})
    op = F.when(F.col("_new"), F.lit("c")).when(~F.col("order_status").eqNullSafe(F.col("prev_status")), F.lit("u"))
    return rows.withColumn("op", op).where("op IS NOT NULL").drop("_new", "_arrived", "last")


def start_observation_alerts(landing: DataFrame, outbox_dir: str, checkpoint: str,
                             sender: delivery.Sender | None = None,
                             zone: str = timecols.BUSINESS_ZONE):
    """Render an alert for each event of the streamed observations and put it in the outbox.

    Each micro-batch notes beside the outbox where it last saw each of its orders.  Later ones
    look up their own orders there; files without any are passed over by their bounds.  One that
    runs again after a stop reads only the notes before its own, so it finds the same events.
    """
    notes = f"{outbox_dir}/_state/last_seen"

    def alert(df: DataFrame, epoch: int) -> None:
        spark, mine = df.sparkSession, f"{notes}/epoch={epoch}"
        (df.where(F.col("order_number").isNotNull()).groupBy("order_number").agg(F.max(_place()).alias("last"))
         .write.mode("overwrite").parquet(mine))
        low, high = spark.read.schema(SEEN_SCHEMA).parquet(mine).agg(F.min("order_number"), F.max("order_number")).first()
        earlier = spark.read.schema(SEEN_SCHEMA).parquet(notes).where(
            (F.col("epoch") < epoch) & F.col("order_number").between(low, high))
        events = observation_events(df, earlier.groupBy("order_number").agg(F.max("last").alias("last")) if epoch else None)
        parts = alerts.trade_alert_columns(alerts.observation_image(), F.col("op"), zone)
        delivery.write_outbox(events.select("order_number", "batch_id", "op", "prev_status", "order_status",
                                            parts["alert_text"].alias("alert_text")),
                              epoch, outbox_dir, OBSERVATION_ALERT_KEY, "alert_text", sender)

    return landing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(alert)


#: An order can have several events in one batch, each with its own status.
OBSERVATION_ALERT_KEY = ["order_number", "batch_id", "op", "order_status"]
OBSERVATION_ALERT_SCHEMA = ("order_number string, batch_id string, op string, prev_status string, "
                            "order_status string, alert_text string")
