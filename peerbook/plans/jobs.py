"""Ready-to-run jobs over a data folder of raw input tables.

Each function takes ``(spark, data_dir)`` plus keyword parameters and
returns the job's result as a DataFrame; nothing is collected.  ``data_dir``
holds the raw inputs as ``<name>.parquet``.  Jobs that store tables (bronze,
silver, gold, order table) have writer counterparts in ``peerbook.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbook.functions import timecols
from peerbook.operators import dimensions, periods, quality
from peerbook.plans import batch
from peerbook.sources import tables

# Default point in time for jobs that depend on one, as local wall-clock time.
DEFAULT_AS_OF = "2026-01-15 12:00:00"


def as_of_ms(as_of: str = DEFAULT_AS_OF, zone: str = timecols.BUSINESS_ZONE) -> int:
    return timecols.local_to_epoch_ms(timecols.parse_local(as_of, zone), zone)


# ---------------------------------------------------------------------------
# Shared stages
# ---------------------------------------------------------------------------


def bronze_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze over all landing rows, each fetch batch being one load."""
    return batch.bronze_rows(tables.observations(spark, data_dir))


def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built from every landing batch, starting from no silver."""
    return batch.silver_rows(batch.bronze_of_orders(tables.observations(spark, data_dir)))


# ---------------------------------------------------------------------------
# Landing, bronze and silver
# ---------------------------------------------------------------------------


def trade_time_local(spark: SparkSession, data_dir: str,
                     zone: str = timecols.BUSINESS_ZONE) -> DataFrame:
    """Local trade time, date, partition parts and date key of every observation."""
    obs = tables.observations(spark, data_dir)
    t = timecols.local_trade_time("create_time", zone)
    return (obs.select("order_number", "batch_id", "create_time", t.alias("trade_time"))
               .withColumn("trade_date", F.to_date("trade_time"))
               .withColumns({"year": F.year("trade_date").cast("int"),
                             "month": F.month("trade_date").cast("int"),
                             "day": F.dayofmonth("trade_date").cast("int"),
                             "date_key": timecols.date_key("trade_date")}))


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows: landing plus local date and partitions, one per order per batch."""
    return bronze_of(spark, data_dir)


def day_partition_scan(spark: SparkSession, data_dir: str, day: str | None = "yesterday",
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One local day of bronze, selected through its partition columns."""
    return batch.day_filter(bronze_of(spark, data_dir), day, as_of)


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver: one best-known row per order by status priority."""
    return silver_of(spark, data_dir)


# ---------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_date(silver_of(spark, data_dir))


def dim_date_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_date_basic(silver_of(spark, data_dir))


def dim_asset(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return dimensions.dim_asset(silver_of(spark, data_dir), as_of_ms(as_of))


def dim_fiat(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_fiat(silver_of(spark, data_dir))


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_profile(silver_of(spark, data_dir))


def gold_daily_fact(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                    day: str | None = None) -> DataFrame:
    """Daily volumes, VWAPs, spread, commission and rates per local date, asset and fiat."""
    silver = silver_of(spark, data_dir)
    if day is not None:
        silver = batch.day_filter(silver, day, as_of)
    return batch.gold_daily(silver, as_of_ms(as_of)).fact


def month_to_date_daily_fact(spark: SparkSession, data_dir: str,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The daily fact from the month-to-date observations only, as a daily run sees them."""
    obs = periods.period_filter(tables.observations(spark, data_dir), "latest_month", as_of)
    silver = batch.silver_rows(batch.bronze_of_orders(obs))
    return batch.gold_daily(silver, as_of_ms(as_of)).fact


def gold_transaction_fact(spark: SparkSession, data_dir: str,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order-grain fact with date, asset, fiat and status keys and a row hash."""
    return transaction_star(spark, data_dir, as_of).fact


def transaction_star(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF):
    """The transaction star's tables; silver is built once for all of them."""
    return batch.gold_transaction(batch.stored(silver_of(spark, data_dir), "star-silver"), as_of_ms(as_of))


# ---------------------------------------------------------------------------
# Quality
# ---------------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str,
                   columns: list[str] | None = None) -> DataFrame:
    """NULL counts of the required landing columns, in list order."""
    return quality.null_counts(tables.observations(spark, data_dir),
                               columns or quality.DEFAULT_REQUIRED)


def check_unique_key(spark: SparkSession, data_dir: str,
                     keys: list[str] | None = None) -> DataFrame:
    """Order numbers repeated within one landing batch."""
    return quality.duplicate_keys(tables.observations(spark, data_dir),
                                  keys or ["batch_id", "order_number"])


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing observations the order table refuses, with every rule each breaks."""
    _, refused = quality.constraint_split(tables.observations(spark, data_dir))
    return refused


def constraint_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order-table rule: violating observations and distinct orders."""
    return quality.constraint_summary(tables.observations(spark, data_dir))


# ---------------------------------------------------------------------------
# Periods
# ---------------------------------------------------------------------------


def time_range_filter(spark: SparkSession, data_dir: str, start_ms: int | None = None,
                      end_ms: int | None = None) -> DataFrame:
    return periods.time_range_filter(tables.observations(spark, data_dir), start_ms, end_ms)


def _period(spark, data_dir, mode, as_of, **kw) -> DataFrame:
    return periods.period_filter(tables.observations(spark, data_dir), mode, as_of, **kw)


def period_today(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _period(spark, data_dir, "latest", as_of)


def period_week_to_date(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _period(spark, data_dir, "latest_week", as_of)


def period_month_to_date(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _period(spark, data_dir, "latest_month", as_of)


def period_yesterday(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _period(spark, data_dir, "yesterday", as_of)


def period_prev_week(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _period(spark, data_dir, "prev_week", as_of)


def period_prev_month(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _period(spark, data_dir, "prev_month", as_of)


def period_custom(spark: SparkSession, data_dir: str, start_date: str = "2026-01-01",
                  end_date: str = "2026-01-31", max_days: int = periods.DEFAULT_MAX_DAYS) -> DataFrame:
    return _period(spark, data_dir, "custom", None, start_date=start_date, end_date=end_date,
                   max_days=max_days)



# ---------------------------------------------------------------------------
# Surrogate-key stability
# ---------------------------------------------------------------------------


def key_history(silver: DataFrame) -> DataFrame:
    """Keys the asset and fiat dimensions hold after rebuilding them day by day.

    Rebuilding after each local day in order numbers the codes first seen
    that day after the current maximum, in code order; so a code's key is
    its rank by (first trade date, code).  One aggregation per dimension
    finds the first dates; the ranking window sees one row per code.
    """
    from pyspark.sql import Window

    frames = []
    for dimension in ("asset", "fiat"):
        firsts = (silver.where(F.col("trade_date").isNotNull() & F.col(dimension).isNotNull())
                        .groupBy(F.col(dimension).alias("code"))
                        .agg(F.min("trade_date").alias("first_date")))
        w = Window.orderBy("first_date", "code")
        frames.append(firsts.select(F.lit(dimension).alias("dimension"), "code",
                                    F.row_number().over(w).cast("int").alias("key"), "first_date"))
    return frames[0].unionByName(frames[1])


def dim_key_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset and fiat keys after day-by-day rebuilds, with each code's first date."""
    return key_history(silver_of(spark, data_dir))


def rebuild_dimensions_daily(spark: SparkSession, silver: DataFrame, out_dir: str,
                             as_of: str = DEFAULT_AS_OF) -> None:
    """Rebuild and write the asset and fiat dimensions after each local day, in order.

    Each build reads the previous one, so existing keys never move.  Days
    come from silver; every build's input is silver up to that day.
    """
    days = [r[0] for r in silver.where(F.col("trade_date").isNotNull())
            .select("trade_date").distinct().orderBy("trade_date").collect()]  # one row per day
    prev_asset = prev_fiat = None
    for i, day in enumerate(days):
        upto = silver.where(F.col("trade_date") <= F.lit(day))
        asset = dimensions.dim_asset(upto, as_of_ms(as_of), prev_asset)
        fiat = dimensions.dim_fiat(upto, prev_fiat)
        asset.write.mode("overwrite").parquet(f"{out_dir}/dim_asset/build={i:05d}")
        fiat.write.mode("overwrite").parquet(f"{out_dir}/dim_fiat/build={i:05d}")
        prev_asset = spark.read.parquet(f"{out_dir}/dim_asset/build={i:05d}")
        prev_fiat = spark.read.parquet(f"{out_dir}/dim_fiat/build={i:05d}")
