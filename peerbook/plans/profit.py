"""Profit on completed sales, by matching what was sold with what was bought, first in first out.

Units are counted from 0 per asset and currency, on both sides.  A sale of the units from x
to y cost what the first y units bought cost in all, less what the first x did.  So each
sale needs only the purchase that x and y lie in and the running totals up to it.  Both
running totals and that look-up go over parts of bounded size, however long a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerbook.plans import jobs
from peerbook.session import run_dir

GROUP = ["asset", "fiat"]
PART = 100_000      # rows in a part, about
#: Running totals; a sum of two of them still keeps all eight decimals.
WIDE = "decimal(36,8)"
PROFIT = ["order_number", "trade_date", *GROUP, "quantity", "matched_quantity", "proceeds", "cost", "profit"]


def trades(silver: DataFrame) -> DataFrame:
    """Completed orders with a price and a volume whose sign fits their side."""
    buy = (F.col("trade_type") == "BUY") & (F.col("net_volume") > 0)
    sell = (F.col("trade_type") == "SELL") & (F.col("net_volume") < 0)
    return (silver.where((F.col("order_status") == "COMPLETED") & F.col("total_price").isNotNull() & (buy | sell))
            .select("order_number", "trade_date", *GROUP, "trade_type", "trade_time", "total_price",
                    F.abs("net_volume").cast("decimal(19,8)").alias("quantity")))


def _in_parts(df: DataFrame, order: list[str], part: int) -> DataFrame:
    """``df`` stored in parts of about ``part`` rows, cut from all rows in ``order``."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, "order-parts")
    (df.repartitionByRange(1 + df.count() // part, *order).withColumn("part", F.spark_partition_id())
     .write.parquet(path))
    return spark.read.parquet(path)


def _with_earlier(parts: DataFrame, keys: list[str], summary: dict[str, Column], carry) -> DataFrame:
    """Add what ``carry`` makes of each ``summary`` over a group's parts before a row's own."""
    ahead = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(*keys, "part").agg(*[v.alias(n) for n, v in summary.items()])
    sums = sums.select(*[F.col(k).alias(f"_{k}") for k in [*keys, "part"]], *[carry(n).over(ahead).alias(n) for n in summary])
    same = [parts[k].eqNullSafe(sums[f"_{k}"]) for k in [*keys, "part"]]
    return parts.join(sums, same).drop(*[f"_{k}" for k in [*keys, "part"]])


def unit_ranges(orders: DataFrame, part: int = PART) -> DataFrame:
    """Add the units each order covers, ``start`` to ``stop``, and ``paid``, the prices before it."""
    keys, order = [*GROUP, "trade_type"], ["trade_time", "order_number"]
    placed = _with_earlier(_in_parts(orders, [*keys, *order], part), keys,
                           {"_units": F.sum("quantity").cast(WIDE), "_paid": F.sum("total_price").cast(WIDE)}, F.sum)
    here = Window.partitionBy(*keys, "part").orderBy(*order)
    stop, paid = [(F.coalesce(F.col(before).cast(WIDE), F.lit(0)) + F.sum(c).over(here)).cast(WIDE)
                  for before, c in (("_units", "quantity"), ("_paid", "total_price"))]
    return placed.withColumns({"stop": stop, "_upto": paid}).select(
        *orders.columns, (F.col("stop") - F.col("quantity")).cast(WIDE).alias("start"), "stop",
        (F.col("_upto") - F.col("total_price")).cast(WIDE).alias("paid"))


def first_in_first_out(orders: DataFrame, part: int = PART) -> DataFrame:
    """Every sale among ``orders`` (see ``trades``) with its matched quantity, proceeds, cost and profit."""
    path = run_dir(orders.sparkSession, "unit-ranges")
    unit_ranges(orders, part).write.parquet(path)
    ranges = orders.sparkSession.read.parquet(path)

    # Purchases where they start, and both ends of every sale, in one row of units.
    buy = F.struct("start", "stop", "quantity", "total_price", "paid")
    bought = ranges.where("trade_type = 'BUY'").select(
        *GROUP, F.col("start").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("string").alias("order_number"), buy.alias("buy"))
    sales = ranges.where("trade_type = 'SELL'")
    ends = sales.select(*GROUP, F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("kind")),
                                                  F.struct(F.col("stop").alias("at"), F.lit(2).alias("kind")))).alias("e"),
                        "order_number").select(*GROUP, "e.at", "e.kind", "order_number", F.lit(None).cast(
                            bought.schema["buy"].dataType).alias("buy"))
    row = _in_parts(bought.unionByName(ends), [*GROUP, "at", "kind"], part)
    row = _with_earlier(row, GROUP, {"_earlier": F.max_by("buy", F.when(F.col("kind") == 0, F.col("at")))},
                        lambda c: F.last(c, ignorenulls=True))
    here = Window.partitionBy(*GROUP, "part").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = row.withColumn("buy", F.coalesce(F.last("buy", ignorenulls=True).over(here), "_earlier")).where("kind > 0")
    sides = found.groupBy("order_number").agg(*[F.first(F.when(F.col("kind") == k, F.col("buy")), ignorenulls=True).alias(n)
                                                for k, n in ((1, "_from"), (2, "_to"))])

    def within(side: str, at: str) -> Column:
        """Units up to ``at``, as far as there were any to buy."""
        return F.when(F.col(side).isNull(), F.lit(0)).otherwise(F.least(F.col(at), F.col(f"{side}.stop")))

    def part_paid(side: str, units: Column) -> Column:
        return (F.col(f"{side}.total_price").cast("double") * units.cast("double")
                / F.col(f"{side}.quantity").cast("double"))

    x, y = within("_from", "start"), within("_to", "stop")
    cost = F.when(F.col("_from.start") == F.col("_to.start"), part_paid("_to", y - x)).otherwise(
        (F.col("_to.paid") - F.col("_from.paid")).cast("double") + part_paid("_to", y - F.col("_to.start"))
        - part_paid("_from", x - F.col("_from.start")))
    matched = (y - x).cast("decimal(19,8)")
    proceeds = F.col("total_price").cast("double") * matched.cast("double") / F.col("quantity").cast("double")
    return (sales.join(sides, "order_number").withColumns(
        {"matched_quantity": matched, "proceeds": proceeds, "cost": F.coalesce(cost, F.lit(0.0))})
        .withColumn("profit", F.col("proceeds") - F.col("cost")).select(*PROFIT))


def realised_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and profit of every completed sale, matched with purchases first in, first out."""
    path = run_dir(spark, "completed-trades")
    trades(jobs.silver_of(spark, data_dir)).write.parquet(path)
    return first_in_first_out(spark.read.parquet(path))
