"""Hourly totals of completed orders, kept up to date from the order table's change topic.

Each micro-batch writes the orders it saw completed for the first time, and the totals
after it, to folders of its own.  A batch that runs again after a stop reads only what
earlier batches left and replaces its own folders, so no order counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbook.session import path_exists, run_dir
from peerbook.streaming.sources import table_stream

COMPLETED = "COMPLETED"
GROUP = ["hour_start", "trade_type", "asset", "fiat"]
TOTALS = ("hour_start timestamp, trade_type string, asset string, fiat string, orders bigint, "
          "amount decimal(38,8), total_price decimal(38,8)")


def first_completions(messages: DataFrame) -> DataFrame:
    """Per order, its first message with the completed status, by offset; snapshot reads too."""
    top = F.from_json("msg_value", "map<string,string>")
    after = F.from_json(F.col("top")["after"], "map<string,string>")
    done = (messages.select("topic_offset", "msg_time", top.alias("top"))
            .select("topic_offset", "msg_time", F.col("top")["op"].alias("op"), after.alias("after"))
            .where(F.col("op").isin("r", "c", "u") & F.col("after")["order_number"].isNotNull()
                   & (F.col("after")["order_status"] == COMPLETED)))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("msg_time") / 3600) * 3600)
    values = F.struct("op", hour.alias("hour_start"), *[F.col("after")[c].alias(c) for c in GROUP[1:]],
                      *[F.col("after")[c].try_cast("decimal(38,8)").alias(c) for c in ("amount", "total_price")])
    return (done.groupBy(F.col("after")["order_number"].alias("order_number"))
            .agg(F.min_by(values, "topic_offset").alias("v")).select("order_number", "v.*"))


def add_batch(batch: DataFrame, epoch: int, base: str) -> None:
    """Add one micro-batch of messages to the totals under ``base``.

    A topic partition delivers in offset order, so an order known from an earlier batch
    was completed there first.  Orders that a snapshot read as completed never count.
    """
    spark = batch.sparkSession
    orders, totals = f"{base}/orders", f"{base}/totals"
    new = first_completions(batch)
    if path_exists(spark, orders):
        known = spark.read.schema("order_number string, epoch long").parquet(orders).where(F.col("epoch") < epoch)
        new = new.join(known, "order_number", "left_anti")
    new.write.mode("overwrite").parquet(f"{orders}/epoch={epoch}")
    counted = spark.read.schema(f"order_number string, op string, {TOTALS}").parquet(
        f"{orders}/epoch={epoch}").where("op != 'r'").withColumn("orders", F.lit(1).cast("long"))
    columns = [*GROUP, "orders", "amount", "total_price"]
    both = counted.select(*columns).unionByName(read_totals(spark, base, epoch - 1))
    both.groupBy(*GROUP).agg(*[F.sum(c).cast("long" if c == "orders" else "decimal(38,8)").alias(c)
                               for c in columns[4:]]).write.mode("overwrite").parquet(f"{totals}/epoch={epoch}")


def read_totals(spark: SparkSession, base: str, epoch: int) -> DataFrame:
    """The totals after a micro-batch; none before the first."""
    path = f"{base}/totals/epoch={epoch}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(path)


def run_volume_stream(messages: DataFrame, base: str) -> DataFrame:
    """Read all messages that are there, from where the last run under ``base`` stopped."""
    spark = messages.sparkSession
    query = (messages.writeStream.option("checkpointLocation", f"{base}/checkpoint")
             .foreachBatch(lambda df, epoch: add_batch(df, epoch, base)).trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, f"{base}/totals"):
        return read_totals(spark, base, -1)
    last = spark.read.schema(f"{TOTALS}, epoch long").parquet(f"{base}/totals").agg(F.max("epoch")).first()[0]
    return read_totals(spark, base, -1 if last is None else last)


def completed_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, amounts and prices per hour, side, asset and fiat, from the change topic."""
    return run_volume_stream(table_stream(spark, data_dir, "trade_changes"), run_dir(spark, "volume-stream"))
