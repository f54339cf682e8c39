"""What became of orders and their alerts: status periods, and alerts that are due again."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerbook.operators import alerts, changes
from peerbook.session import path_exists, run_dir
from peerbook.sources import tables
from peerbook.streaming.changes_stream import APPLIED_OPS
from peerbook.streaming.delivery import Sender

MESSAGE = ["topic_partition", "topic_offset"]
ATTEMPT = ("delivery_id long, topic_partition int, topic_offset long, attempted_at timestamp, "
           "outcome string, http_status int, error string")


def status_periods(messages: DataFrame) -> DataFrame:
    """One row per period that an order spent in one status, from its change messages.

    A delete ends a period, and an order that comes back starts a new one.  Messages
    published again are ignored.  An order's messages are few, so they share a window.
    """
    first = messages.where(F.col("msg_value").isNotNull()).groupBy("topic_partition", "msg_value").agg(
        F.min("topic_offset").alias("topic_offset"))
    images = changes.select_row_image(changes.decode_envelope(first)).where(
        F.col("op").isin(*APPLIED_OPS) & F.col("order_number").isNotNull())
    times = messages.select(*MESSAGE, "msg_time").distinct()
    steps = images.join(times, MESSAGE).select("order_number", *MESSAGE, "op", "msg_time",
                                               F.col("image")["order_status"].alias("order_status"))
    w = Window.partitionBy("order_number").orderBy(*MESSAGE)
    before = F.lag("op").over(w)
    starts = (F.col("op") != "d") & (before.isNull() | (before == "d")
                                     | ~F.col("order_status").eqNullSafe(F.lag("order_status").over(w)))
    marks = steps.withColumn("starts", starts).where(F.col("starts") | (F.col("op") == "d"))
    periods = marks.withColumns({"period": F.count_if("starts").over(w).cast("int"),
                                 "valid_to": F.lead("msg_time").over(w)}).where("starts")
    return periods.select("order_number", "period", "order_status", F.col("msg_time").alias("valid_from"),
                          "valid_to", F.col("valid_to").isNull().alias("is_current"))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status history of every order in the change topic."""
    return status_periods(tables.trade_changes(spark, data_dir))


def due_alerts(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Alerts whose last delivery wasn't ``sent``, with that delivery and their text."""
    last = F.max_by(F.struct("attempted_at", "http_status", "error", "outcome"),
                    F.struct("attempted_at", "delivery_id"))
    failed = attempts.groupBy(*MESSAGE).agg(F.count("*").alias("attempts"), last.alias("last")).where(
        ~F.col("last.outcome").eqNullSafe("sent"))
    images = changes.select_row_image(changes.decode_envelope(messages.dropDuplicates(MESSAGE)))
    texts = alerts.trade_alerts(images).select(*MESSAGE, "alert_text")
    return (failed.join(images.select(*MESSAGE, "order_number"), MESSAGE).join(texts, MESSAGE)
            .select(*MESSAGE, "order_number", "attempts", F.col("last.attempted_at").alias("last_attempt_at"),
                    F.col("last.http_status").alias("last_http_status"), F.col("last.error").alias("last_error"),
                    "alert_text"))


def retry_alerts(due: DataFrame, sender: Sender, log_dir: str, first_id: int) -> None:
    """Hand each due alert to ``sender`` and append the outcome to the delivery log at ``log_dir``."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            outcome, errors = [], []
            for r in rows.itertuples():
                try:
                    ok, error = bool(sender(f"{r.topic_partition}/{r.topic_offset}", r.alert_text)), None
                except Exception as e:
                    ok, error = False, str(e)
                outcome.append("sent" if ok else "failed")
                errors.append(error)
            yield pd.DataFrame({
                "delivery_id": rows["delivery_id"], "topic_partition": rows["topic_partition"],
                "topic_offset": rows["topic_offset"], "attempted_at": pd.Timestamp.now(tz="UTC"),
                "outcome": outcome, "http_status": pd.Series([None] * len(rows), dtype="Int32"), "error": errors})

    numbered = due.withColumn("delivery_id", F.monotonically_increasing_id() + F.lit(first_id))
    numbered.mapInPandas(send, ATTEMPT).write.mode("append").parquet(log_dir)


def failed_alert_retry(spark: SparkSession, data_dir: str, sender: Sender | None = None,
                       log_dir: str | None = None) -> DataFrame:
    """The alerts that were due again; with a ``sender`` they are sent, and noted in ``log_dir``.

    Retries noted there count as deliveries, so nothing is sent again once it succeeded.
    """
    attempts = spark.read.schema(ATTEMPT).parquet(tables.table_path(data_dir, "alert_deliveries"))
    if log_dir and path_exists(spark, log_dir):
        attempts = attempts.unionByName(spark.read.schema(ATTEMPT).parquet(log_dir))
    due = due_alerts(tables.trade_changes(spark, data_dir), attempts)
    if sender is None:
        return due
    # Stored first: the result shows the state before the retry.
    path = run_dir(spark, "due-alerts")
    due.write.parquet(path)
    due = spark.read.parquet(path)
    last_id = attempts.agg(F.max("delivery_id")).first()[0] or 0
    retry_alerts(due, sender, log_dir or run_dir(spark, "alert-retries"), last_id + 1)
    return due
