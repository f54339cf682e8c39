"""Order-table upserts as a stream that keeps what it saw of each order in its log.

Each micro-batch adds one folder to a log: the orders it observed, as they are then, and
the observations it refused with their reasons.  No table is rewritten.  The order table
is the stored table with the last logged row of each order laid over it.

A micro-batch looks up its own orders in the log, and files without any of them are passed
over by their bounds.  One that runs again after a stop reads only the folders before its
own, so it finds the same changes, replaces its folder and hands over the same messages.

Batches that arrive late are placed by their batch id: an older observation never takes
back a status.  If it is the first of an order that the stream inserted, the order takes
its other values from it; the log has that correction without an ``op``, and no message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerbook import schemas
from peerbook.operators import changes, merge
from peerbook.session import path_exists
from peerbook.streaming import delivery

#: Where an observation stands among those of its order.
SEEN = "struct<batch_id:string,priority:int,status:string>"
VALUES = [c for c in schemas.ORDER_COLUMNS if c != "order_status"]


def _seen(*parts: Column) -> Column:
    return F.struct(*parts).cast(SEEN)


def _first(seen: Column, order: Column | None = None) -> Column:
    """An order's first observation with its values as text, which decide between equal places."""
    return F.struct(seen.alias("seen"), *[(F.col(c) if order is None else order[c]).cast("string").alias(c) for c in VALUES])


def changed_orders(accepted: DataFrame, known: DataFrame) -> DataFrame:
    """The observed orders after an upsert (``order``), with ``op`` where one is inserted or changes its status.

    ``known`` has the same columns for orders met before, once each.  A stored order has no
    ``first``: its values never change.  Others take them from their first observation.
    """
    at = _seen(*merge.sequence())
    observed = accepted.groupBy("order_number").agg(F.min(_first(at)).alias("_first"), F.max(at).alias("_last"))
    before = known.select(F.col("order.order_number").alias("order_number"), F.struct("order", "first", "last").alias("_known"))
    rows = observed.join(before, "order_number", "left")
    old, new = F.col("_known.order"), F.col("_known").isNull()
    stored = ~new & F.col("_known.first").isNull()
    first = F.when(new, F.col("_first")).when(~stored, F.least("_first", _first(F.col("_known.first"), old)))
    rows = rows.select("_known", F.greatest("_last", "_known.last").alias("last"), first.alias("_from"))
    order = F.struct(*[
        (F.col("last.status") if f.name == "order_status" else
         F.when(stored, old[f.name]).otherwise(F.col(f"_from.{f.name}").cast(f.dataType))).alias(f.name)
        for f in schemas.ORDER_TABLE])
    op = F.when(new, F.lit("c")).when(~F.col("last.status").eqNullSafe(old["order_status"]), F.lit("u"))
    return rows.select(op.alias("op"), order.alias("order"), F.col("_from.seen").alias("first"), "last")


def _known_orders(store: DataFrame, log: DataFrame | None) -> DataFrame:
    """The last row of each order in the log, or else the stored one."""
    none = F.lit(None).cast(SEEN)
    rows = store.select(F.struct(*schemas.ORDER_COLUMNS).alias("order"), none.alias("first"), none.alias("last"),
                        F.lit(-1).cast("long").alias("epoch"))
    if log is not None:
        rows = rows.unionByName(log.where("order IS NOT NULL").select(*rows.columns))
    last = F.max_by(F.struct("order", "first", "last"), "epoch")
    return rows.groupBy("order.order_number").agg(last.alias("_last")).select("_last.*")


def log_rows(landing: DataFrame, store: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """What a micro-batch adds to the log: its orders, and the observations refused (``refused``)."""
    landing = landing.where(F.col("create_time").isNotNull())
    low, high = landing.agg(F.min("order_number"), F.max("order_number")).first()
    near = [t and t.where(F.col(c).between(low, high)) for t, c in ((store, "order_number"), (log, "order.order_number"))]
    accepted, _ = merge.split_refused(landing.where(F.col("order_number").isNotNull()).repartition("order_number"))
    _, refused = merge.split_refused(landing)
    return changed_orders(accepted, _known_orders(*near)).unionByName(
        refused.select(F.struct(*schemas.LANDING_COLUMNS, "refusals").alias("refused")), allowMissingColumns=True)


def change_messages(log: DataFrame) -> DataFrame:
    """One message (``key``, ``value``) per order inserted and per status changed."""
    orders = log.where("op IS NOT NULL").select("op", "order.*")
    return orders.select(F.col("order_number").alias("key"), changes.envelope(
        F.col("op"), F.lit(None).cast("string"), changes.store_image()).alias("value"))


def start_order_upsert(landing: DataFrame, store: DataFrame, log_dir: str, checkpoint: str,
                       topic: delivery.Topic | None = None, **trigger) -> StreamingQuery:
    """Start upserting ``landing`` into ``store``; ``trigger`` as in ``DataStreamWriter.trigger``.

    ``store`` stays as it was when the stream first started; pass the same to ``read_order_table``.
    """
    def keep(df: DataFrame, epoch: int) -> None:
        spark, path = df.sparkSession, f"{log_dir}/epoch={epoch}"
        log = read_log(spark, log_dir).where(F.col("epoch") < epoch) if path_exists(spark, log_dir) else None
        rows = log_rows(df, store, log)
        rows.write.mode("overwrite").parquet(path)
        if topic is not None:
            topic(change_messages(spark.read.schema(rows.schema).parquet(path)), epoch)

    writer = landing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All that the stream logged, with the number of the micro-batch (``epoch``)."""
    order, landing = schemas.ORDER_TABLE.simpleString(), schemas.LANDING.simpleString()
    refused = f"{landing[:-1]},refusals:array<string>>"
    return spark.read.schema(f"op string, `order` {order}, first {SEEN}, last {SEEN}, refused {refused}, epoch long").parquet(log_dir)


def read_order_table(store: DataFrame, log: DataFrame) -> DataFrame:
    """The order table: stored rows, with the last logged row of each order in their place."""
    return _known_orders(store, log).select("order.*")
