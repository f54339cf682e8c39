"""The merchant's books: daily balances, and the record of each counterparty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerbook.plans import batch_sql, jobs
from peerbook.sources import tables

BALANCE_SQL = f"""
WITH orders AS (SELECT * FROM ({batch_sql.SILVER_SQL}) WHERE order_status = 'COMPLETED' AND trade_type IN ('BUY', 'SELL')),
entries AS (
  SELECT 'asset' AS kind, asset AS code, trade_date, CAST(net_volume AS DECIMAL(38,8)) AS change FROM orders
  UNION ALL
  SELECT 'fiat', fiat, trade_date, CAST(CASE WHEN trade_type = 'BUY' THEN -total_price ELSE total_price END AS DECIMAL(38,8))
  FROM orders),
days AS (
  SELECT kind, code, trade_date, sum(greatest(change, 0)) AS received, sum(greatest(-change, 0)) AS paid
  FROM entries WHERE change IS NOT NULL GROUP BY ALL)
SELECT kind, code, trade_date, received, paid, sum(received - paid) OVER upto AS closing,
  sum(received - paid) OVER upto - (received - paid) AS opening,
  CAST(lead(trade_date) OVER (PARTITION BY kind, code ORDER BY trade_date NULLS FIRST) - 1 AS DATE) AS valid_until
FROM days WINDOW upto AS (PARTITION BY kind, code ORDER BY trade_date NULLS FIRST ROWS UNBOUNDED PRECEDING)
"""

COUNTERPARTY_SQL = f"""
WITH seen AS (
  SELECT order_number, coalesce(bool_or(order_status = 'COMPLETED'), false) AS completed,
    coalesce(bool_or(order_status IN ('CANCELLED', 'CANCELLED_BY_SYSTEM')), false) AS cancelled,
    coalesce(bool_or(order_status = 'IN_APPEAL'), false) AS disputed
  FROM trade_observations GROUP BY order_number)
SELECT trim(counter_part_nick_name, ' ') AS counterparty, fiat, count(*) AS orders,
  count(*) FILTER (WHERE completed) AS completed_orders, count(*) FILTER (WHERE cancelled AND NOT completed) AS cancelled_orders,
  count(*) FILTER (WHERE disputed) AS disputed_orders, sum(total_price) FILTER (WHERE completed) AS completed_total,
  min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ({batch_sql.SILVER_SQL}) JOIN seen USING (order_number) GROUP BY 1, 2
"""


def balances(silver: DataFrame) -> DataFrame:
    """What came in, went out and was left of every asset and currency, per day with completed orders.

    An order moves its asset by its net volume and its currency by its price.  Entries are
    summed per code and day before balances run over the days, so no task gets a code's orders.
    Undated entries come before all days; codes that are NULL count as one.
    """
    orders = silver.where((F.col("order_status") == "COMPLETED") & F.col("trade_type").isin("BUY", "SELL"))
    price = F.when(F.col("trade_type") == "BUY", -F.col("total_price")).otherwise(F.col("total_price"))
    entry = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("code"), change.cast("decimal(26,8)").alias("change"))
             for kind, change in (("asset", F.col("net_volume")), ("fiat", price))]
    entries = orders.select("trade_date", F.inline(F.array(*entry))).where("change IS NOT NULL")
    change, none = F.col("change"), F.lit(0).cast("decimal(26,8)")
    days = entries.groupBy("kind", "code", "trade_date").agg(
        F.sum(F.greatest(change, none)).alias("received"), F.sum(F.greatest(-change, none)).alias("paid"))
    # The sums have 36 digits: their differences still keep all eight decimals.
    code = Window.partitionBy("kind", "code").orderBy(F.asc_nulls_first("trade_date"))
    moved = F.col("received") - F.col("paid")
    closing = F.sum(moved).over(code.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("decimal(36,8)")
    return days.select(
        "kind", "code", "trade_date", (closing - moved).cast("decimal(38,8)").alias("opening"),
        *[F.col(c).cast("decimal(38,8)").alias(c) for c in ("received", "paid")],
        closing.cast("decimal(38,8)").alias("closing"), F.date_sub(F.lead("trade_date").over(code), 1).alias("valid_until"))


def counterparties(observations: DataFrame, silver: DataFrame) -> DataFrame:
    """Completed, cancelled and disputed orders of every counterparty, per currency.

    Any observation of a status counts, also if the order moved on; a completed order is
    not cancelled.  Both sides of the join are one row per order, dealt by order number.
    """
    def ever(*statuses: str) -> F.Column:
        return F.coalesce(F.bool_or(F.col("order_status").isin(*statuses)), F.lit(False))

    seen = observations.where("order_number IS NOT NULL").groupBy("order_number").agg(
        ever("COMPLETED").alias("completed"), ever("CANCELLED", "CANCELLED_BY_SYSTEM").alias("cancelled"),
        ever("IN_APPEAL").alias("disputed"))
    orders = silver.select("order_number", F.trim("counter_part_nick_name").alias("counterparty"), "fiat", "trade_date",
                           "total_price").join(seen, "order_number")
    return orders.groupBy("counterparty", "fiat").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("completed").alias("completed_orders"),
        F.count_if(F.col("cancelled") & ~F.col("completed")).alias("cancelled_orders"),
        F.count_if("disputed").alias("disputed_orders"),
        F.sum(F.when(F.col("completed"), F.col("total_price"))).cast("decimal(38,2)").alias("completed_total"),
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant's balances per asset, currency and day, from all observed orders."""
    return balances(jobs.silver_merge(spark, data_dir))


def counterparty_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every counterparty, from all observed orders."""
    return counterparties(tables.observations(spark, data_dir), jobs.silver_merge(spark, data_dir))
