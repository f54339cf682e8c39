"""The daily batch: landing -> bronze -> silver -> gold.

Each stage is a pure DataFrame function plus a writer that stores it:

* ``bronze_rows`` / ``load_bronze``: landing rows with the local trade date,
  one row per order within each fetch batch, appended by day.
* ``silver_rows`` / ``merge_silver``: typed and normalized orders merged
  into silver by status priority, rewriting only the days that changed.
* ``gold_*``: the two star schemas built from silver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbook import schemas
from peerbook.functions import timecols
from peerbook.operators import conform, dedup, dimensions, facts, merge, quality
from peerbook.session import path_exists, run_dir
from peerbook.sources import writers

# ---------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------


def bronze_rows(landing: DataFrame, zone: str = timecols.BUSINESS_ZONE) -> DataFrame:
    """Landing rows plus ``trade_date``/``year``/``month``/``day``, one per order and batch."""
    kept = dedup.dedup_within_batch(landing.select(*schemas.LANDING_COLUMNS), schemas.LANDING_COLUMNS)
    return conform.with_trade_date(kept, zone).select(*schemas.BRONZE.fieldNames())


def bronze_of_orders(landing: DataFrame, zone: str = timecols.BUSINESS_ZONE) -> DataFrame:
    """The rows of ``bronze_rows`` that have an order number, each order's in one task.

    For building silver straight from landing: merging these rows shuffles nothing more.
    """
    kept = dedup.dedup_within_batch(landing.where("order_number IS NOT NULL").select(*schemas.LANDING_COLUMNS),
                                    schemas.LANDING_COLUMNS, by_order=True)
    return conform.with_trade_date(kept, zone).select(*schemas.BRONZE.fieldNames())


def load_bronze(landing: DataFrame, bronze_path: str, zone: str = timecols.BUSINESS_ZONE,
                fmt: str = "parquet") -> bool:
    """Append a load to bronze, partitioned by day; returns whether it had any rows."""
    return writers.partitioned_append(bronze_rows(landing, zone), bronze_path, writers.DAY_PARTITIONS, fmt) > 0


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------


def silver_rows(bronze: DataFrame, existing: DataFrame | None = None,
                zone: str = timecols.BUSINESS_ZONE,
                ranking: dict[str, int] | None = None) -> DataFrame:
    """Silver after merging bronze rows into ``existing`` (or starting empty)."""
    conformed = conform.silver_transform(bronze, zone, ranking)
    return merge.merge_by_priority(conformed, existing)


def merge_silver(spark: SparkSession, bronze: DataFrame, silver_path: str,
                 zone: str = timecols.BUSINESS_ZONE, ranking: dict[str, int] | None = None,
                 fmt: str = "parquet") -> bool:
    """Merge bronze rows into the silver table at ``silver_path``.

    Creates silver on the first load.  Afterwards the day partitions that
    receive source rows are rewritten, and so are those that hold an earlier
    row of the same orders, found by key: an order first seen without a time
    moves to its day once the time is known.  The merged days are written to
    a staging folder first, because Spark must not overwrite files it is still
    reading.  Rerunning the same input rewrites the same rows.
    """
    conformed = conform.silver_transform(bronze, zone, ranking)
    if conformed.isEmpty():
        return False
    if not path_exists(spark, silver_path):
        writers.table_overwrite(merge.merge_by_priority(conformed, None), silver_path,
                                writers.DAY_PARTITIONS, fmt)
        return True
    existing = spark.read.format(fmt).schema(schemas.SILVER).load(silver_path)
    stored = existing.join(conformed.select("order_number").distinct(), "order_number", "left_semi")
    days = (conformed.select(*writers.DAY_PARTITIONS)
            .union(stored.select(*writers.DAY_PARTITIONS)).distinct())
    touched = existing.join(days, [existing[c].eqNullSafe(days[c]) for c in writers.DAY_PARTITIONS],
                            "left_semi")
    merged = merge.merge_by_priority(conformed, touched)
    staging = run_dir(spark, "silver-staging")
    writers.table_overwrite(merged, staging, writers.DAY_PARTITIONS, fmt)
    staged = spark.read.format(fmt).schema(schemas.SILVER).load(staging)
    same_day = [staged[c].eqNullSafe(days[c]) for c in writers.DAY_PARTITIONS]
    if not days.join(staged, same_day, "left_anti").isEmpty():
        # All orders of a day moved away.  Overwriting by partition would leave their files.
        rest = existing.join(days, [existing[c].eqNullSafe(days[c]) for c in writers.DAY_PARTITIONS],
                             "left_anti")
        _overwrite_via_staging(spark, rest.select(*schemas.SILVER_COLUMNS).unionByName(
            staged.select(*schemas.SILVER_COLUMNS)), silver_path, fmt, writers.DAY_PARTITIONS)
        return True
    writers.partition_overwrite(staged.select(*schemas.SILVER_COLUMNS), silver_path,
                                writers.DAY_PARTITIONS, fmt)
    return True


def day_filter(df: DataFrame, day: str | None, as_of_local: str | None = None) -> DataFrame:
    """Rows of one local day, by its ``year``/``month``/``day`` partition columns.

    ``day`` is ``None`` (everything), ``'yesterday'`` (the local day before
    ``as_of``'s date) or ``yyyy-MM-dd``; anything else fails.  Filtering on the
    partition columns with literals lets the scan skip every other day.
    """
    if day is None:
        return df
    if day == "yesterday":
        if as_of_local is None:
            raise ValueError("day_filter 'yesterday' needs as_of")
        import datetime as _dt
        chosen = timecols.parse_local(as_of_local).date() - _dt.timedelta(days=1)
    else:
        chosen = timecols.parse_date(day)
    return df.where((F.col("year") == chosen.year) & (F.col("month") == chosen.month)
                    & (F.col("day") == chosen.day))


# ---------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------


@dataclass
class GoldTables:
    dim_date: DataFrame
    dim_asset: DataFrame
    dim_fiat: DataFrame
    dim_order_status: DataFrame
    fact: DataFrame


def gold_daily(silver: DataFrame, as_of_ms: int, prev_asset: DataFrame | None = None,
               prev_fiat: DataFrame | None = None) -> GoldTables:
    """The daily star: basic date dimension, asset and fiat dimensions, daily fact.

    Silver is aggregated once per (date, asset, fiat); every code and date
    that occurs in silver occurs among those groups, so the dimensions are
    built from the small grouped result and all four outputs share one shuffle.
    """
    spark = silver.sparkSession
    groups = facts.daily_groups(silver)
    d_asset = dimensions.dim_asset(groups, as_of_ms, prev_asset)
    d_fiat = dimensions.dim_fiat(groups, prev_fiat)
    return GoldTables(
        dim_date=dimensions.dim_date_basic(groups),
        dim_asset=d_asset, dim_fiat=d_fiat,
        dim_order_status=dimensions.dim_order_status(spark),
        fact=facts.daily_fact(silver, d_asset, d_fiat, as_of_ms, groups),
    )


def gold_transaction(silver: DataFrame, as_of_ms: int, existing_fact: DataFrame | None = None,
                     prev_asset: DataFrame | None = None,
                     prev_fiat: DataFrame | None = None) -> GoldTables:
    """The transaction star: four dimensions and the order-grain fact merged by row hash.

    The dimensions are stored before the fact is planned.  Their size is then known, so
    the order-grain rows aren't shuffled by a code that most of them share.
    """
    spark = silver.sparkSession
    members = stored(silver.select("trade_date", "asset", "fiat").distinct(), "star-members")
    d_asset = stored(dimensions.dim_asset(members, as_of_ms, prev_asset), "star-assets")
    d_fiat = stored(dimensions.dim_fiat(members, prev_fiat), "star-fiats")
    d_status = dimensions.dim_order_status(spark)
    rows = facts.transaction_rows(silver, d_asset, d_fiat, d_status, as_of_ms)
    return GoldTables(
        dim_date=dimensions.dim_date(members), dim_asset=d_asset, dim_fiat=d_fiat,
        dim_order_status=d_status,
        fact=merge.merge_by_row_hash(rows, existing_fact),
    )


def write_gold_daily(spark: SparkSession, silver: DataFrame, gold_dir: str, as_of_ms: int,
                     fmt: str = "parquet", publish_prefix: str | None = None,
                     since: dt.date | None = None) -> dict[str, str]:
    """Build and write the daily star.

    ``silver`` holds all orders from local day ``since`` on, or all there are.  Dimensions are
    rewritten, keeping existing keys.  The fact's days from ``since`` on are replaced, and go
    if all their orders moved away.  Ends without writing when silver has no dates.
    """
    profile = quality.date_profile(silver).first()
    if profile is None or not profile["dated_orders"]:
        return {}
    paths = {n: f"{gold_dir}/{n}" for n in ("dim_date", "dim_asset", "dim_fiat", "fact_trades_daily")}
    prev_asset = _read_if_exists(spark, paths["dim_asset"], fmt)
    prev_fiat = _read_if_exists(spark, paths["dim_fiat"], fmt)
    g = gold_daily(silver, as_of_ms, prev_asset, prev_fiat)
    _overwrite_via_staging(spark, g.dim_asset, paths["dim_asset"], fmt)
    _overwrite_via_staging(spark, g.dim_fiat, paths["dim_fiat"], fmt)
    _add_dates(spark, g.dim_date, paths["dim_date"], fmt)
    d_asset = spark.read.format(fmt).load(paths["dim_asset"])
    d_fiat = spark.read.format(fmt).load(paths["dim_fiat"])
    fact = facts.daily_fact(silver, d_asset, d_fiat, as_of_ms)
    old = _read_if_exists(spark, paths["fact_trades_daily"], fmt)
    replaced = False
    if old is not None:
        gone = old.select("trade_date").distinct().join(
            silver.select("trade_date").distinct(), "trade_date", "left_anti")
        earlier = F.lit(False) if since is None else F.coalesce(F.col("trade_date") < F.lit(since), F.lit(False))
        if not gone.where(~earlier).isEmpty():
            # Overwriting by partition would leave the files of a day without orders.
            fact = old.where(earlier).select(*fact.columns).unionByName(fact)
            _overwrite_via_staging(spark, fact, paths["fact_trades_daily"], fmt, writers.DAY_PARTITIONS)
            replaced = True
    if not replaced:
        writers.partition_overwrite(fact, paths["fact_trades_daily"], writers.DAY_PARTITIONS, fmt)
    writers.publish(spark, paths, publish_prefix, fmt)
    return paths


def write_gold_transaction(spark: SparkSession, silver: DataFrame, gold_dir: str, as_of_ms: int,
                           fmt: str = "parquet", publish_prefix: str | None = None,
                           register: bool = False) -> dict[str, str]:
    """Build and write the transaction star; fails before writing if an order repeats."""
    profile = quality.date_profile(silver).first()
    if profile is None or not profile["dated_orders"]:
        return {}
    paths = {n: f"{gold_dir}/{n}" for n in
             ("dim_date", "dim_asset", "dim_fiat", "dim_order_status", "fact_trades")}
    prev_asset = _read_if_exists(spark, paths["dim_asset"], fmt)
    prev_fiat = _read_if_exists(spark, paths["dim_fiat"], fmt)
    existing = _read_if_exists(spark, paths["fact_trades"], fmt)
    g = gold_transaction(silver, as_of_ms, existing, prev_asset, prev_fiat)
    quality.assert_unique_key(g.fact, ["order_number"])
    _overwrite_via_staging(spark, g.dim_asset, paths["dim_asset"], fmt)
    _overwrite_via_staging(spark, g.dim_fiat, paths["dim_fiat"], fmt)
    _add_dates(spark, g.dim_date, paths["dim_date"], fmt)
    writers.table_overwrite(g.dim_order_status, paths["dim_order_status"], fmt=fmt)
    _overwrite_via_staging(spark, g.fact, paths["fact_trades"], fmt, writers.DAY_PARTITIONS)
    if register:
        for name, path in paths.items():
            if not spark.catalog.tableExists(name):
                spark.catalog.createTable(name, path=path, source=fmt)
            if name == "fact_trades":
                spark.catalog.recoverPartitions(name)
            spark.catalog.refreshTable(name)
    writers.publish(spark, paths, publish_prefix, fmt)
    return paths


def _read_if_exists(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    return spark.read.format(fmt).load(path) if path_exists(spark, path) else None


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared one, and read from there."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _add_dates(spark: SparkSession, dates: DataFrame, path: str, fmt: str) -> None:
    """Write the date dimension, keeping stored dates that this run's silver doesn't hold."""
    stored = _read_if_exists(spark, path, fmt)
    if stored is not None:
        dates = dates.unionByName(stored.join(dates, "full_date", "left_anti").select(*dates.columns))
    _overwrite_via_staging(spark, dates, path, fmt)


def _overwrite_via_staging(spark: SparkSession, df: DataFrame, path: str, fmt: str,
                           partition_by=()) -> None:
    """Overwrite a table whose new content is computed from its old content."""
    staging = run_dir(spark, "gold-staging")
    writers.table_overwrite(df, staging, partition_by, fmt)
    writers.table_overwrite(spark.read.format(fmt).load(staging), path, partition_by, fmt)
