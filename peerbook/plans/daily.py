"""The daily run: one day's landing batches through bronze and silver to the transaction star.

A run writes new folders and makes them current in one last step (see ``sources.versions``),
so a run that stopped is simply started again, and one that is repeated changes nothing.
It rewrites only the days of silver and of the fact that hold orders of its batches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbook import schemas
from peerbook.functions import timecols
from peerbook.operators import conform, dimensions, facts, merge, quality
from peerbook.plans import batch
from peerbook.session import run_dir
from peerbook.sources import tables, versions, writers

DAYS = "run=*/year=*/month=*/day=*"
DIMENSIONS = ("dim_date", "dim_asset", "dim_fiat", "dim_order_status")


def run_day(spark: SparkSession, landing: DataFrame, base: str, as_of_ms: int,
            zone: str = timecols.BUSINESS_ZONE, publish_prefix: str | None = None, gold: bool = True) -> dict:
    """Take the batches in ``landing`` through all stages; returns the tables' current folders.

    Without rows in ``landing`` nothing is written.  Batches that bronze holds already are
    put together with what has come since, so late files of a batch aren't lost.  With
    ``gold`` off the run ends with silver.
    """
    number, now = versions.current(spark, base)
    run = f"run={number + 1:06}-{uuid.uuid4().hex[:8]}"
    batches = sorted(r[0] for r in landing.select("batch_id").distinct().collect())
    if not batches:
        return {}
    new = dict(now) | {"bronze": _add_bronze(spark, landing, base, run, batches, now.get("bronze", {}), zone)}

    todays = read_bronze(spark, base, tables_now=new).where(F.col("batch_id").isin(batches))
    source = conform.silver_transform(todays, zone)
    low, high, days = source.agg(F.min("order_number"), F.max("order_number"),
                                 F.collect_set(F.concat_ws("/", *_day_names()))).first()
    if low is None:
        versions.commit(spark, base, number, new)
        return new
    source_keys = source.select("order_number").distinct()
    touched = set(days) | _days_of(_read_days(spark, base, "silver", now), source_keys, low, high)
    merged = merge.merge_by_priority(source, _read_days(spark, base, "silver", now, touched))
    new["silver"] = _replace_days(spark, merged, base, "silver", run, touched, now)
    if gold:
        before, changed = [
            _read_days(spark, base, "silver", tables_then, touched).where(F.col("order_number").between(low, high))
            .join(source_keys, "order_number", "left_semi").select(*schemas.SILVER_COLUMNS) for tables_then in (now, new)]
        new |= _add_gold(spark, changed, base, run, as_of_ms, now, low, high)
        if "daily_totals" in now:
            totals = facts.daily_totals(changed, before, read_table(spark, base, "daily_totals", now))
        else:
            totals = facts.daily_totals(_read_days(spark, base, "silver", new))
        new["daily_totals"] = _write_totals(totals, base, run)
    else:
        new.pop("daily_totals", None)   # the next run with gold sums all of silver
    versions.commit(spark, base, number, new)
    if gold and publish_prefix:
        for name in (*DIMENSIONS, "fact_trades"):
            read_table(spark, base, name).write.mode("overwrite").parquet(f"{publish_prefix.rstrip('/')}/{name}")
    return new


def _day_names() -> list[F.Column]:
    """Folder names of a row's day partition."""
    return [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
            for c in writers.DAY_PARTITIONS]


def _add_bronze(spark: SparkSession, landing: DataFrame, base: str, run: str, batches: list[str],
                loaded: dict[str, list[str]], zone: str) -> dict[str, list[str]]:
    """Write the batches to bronze; returns each run's folder with the batches that count in it."""
    again = {r: sorted(set(b) & set(batches)) for r, b in loaded.items() if set(b) & set(batches)}
    rows = landing.select(*schemas.LANDING_COLUMNS)
    if again:
        stored = versions.read(spark, base, "bronze", list(again), _with_run(schemas.BRONZE))
        rows = rows.unionByName(stored.where(_counts_in(again)).select(*schemas.LANDING_COLUMNS))
    writers.partitioned_append(batch.bronze_rows(rows, zone), f"{base}/bronze/{run}")
    left = {r: sorted(set(b) - set(batches)) for r, b in loaded.items()}
    return {r: b for r, b in left.items() if b} | {run: batches}


def _with_run(schema):
    return type(schema)([*schema.fields]).add("run", "string")


def _counts_in(loaded: dict[str, list[str]]) -> F.Column:
    """Whether a bronze row's batch counts in the run that wrote the row."""
    runs = F.create_map(*[F.lit(x) for r, b in loaded.items() for x in (r.removeprefix("run="), b)])
    return F.coalesce(F.array_contains(runs[F.col("run")], F.col("batch_id")), F.lit(False))


def _read_days(spark: SparkSession, base: str, table: str, now: dict, days: set[str] | None = None) -> DataFrame:
    """A table's current rows, all or only those of some days; no other folder is read."""
    schema = schemas.SILVER if table == "silver" else facts.TRANSACTION
    parts = [f"{run}/{day}" for day, run in now.get(table, {}).items() if days is None or day in days]
    return versions.read(spark, base, table, parts, schema).select(*schema.fieldNames())


def _days_of(stored: DataFrame, keys: DataFrame, low: str, high: str) -> set[str]:
    """The days that hold stored rows of some orders; others are skipped by their files' bounds."""
    near = stored.where(F.col("order_number").between(low, high)).join(keys, "order_number", "left_semi")
    return {r[0] for r in near.select(F.concat_ws("/", *_day_names())).distinct().collect()}


def _replace_days(spark: SparkSession, rows: DataFrame, base: str, table: str, run: str, touched: set[str],
                  now: dict) -> dict[str, str]:
    """Write the touched days anew; days that no row is left of are no longer named."""
    writers.partitioned_append(rows, f"{base}/{table}/{run}")
    kept = {day: r for day, r in now.get(table, {}).items() if day not in touched}
    written = versions.folders(spark, f"{base}/{table}", DAYS.replace("run=*", run))
    return kept | {path.split("/", 1)[1]: run for path in written}


def _add_gold(spark: SparkSession, changed: DataFrame, base: str, run: str, as_of_ms: int, now: dict,
              low: str, high: str) -> dict:
    """Write the dimensions and merge the changed orders into the fact."""
    quality.assert_unique_key(changed, ["order_number"])
    before = {n: read_table(spark, base, n, now) if n in now else None for n in DIMENSIONS}
    members = changed.select("trade_date", "asset", "fiat").distinct()
    dates = dimensions.dim_date(members)
    if before["dim_date"] is not None:
        dates = before["dim_date"].unionByName(dates.join(before["dim_date"], "full_date", "left_anti").select(*dates.columns))
    made = {"dim_date": dates, "dim_asset": dimensions.dim_asset(members, as_of_ms, before["dim_asset"]),
            "dim_fiat": dimensions.dim_fiat(members, before["dim_fiat"]),
            "dim_order_status": dimensions.dim_order_status(spark)}
    for name, rows in made.items():
        writers.table_overwrite(rows.coalesce(1), f"{base}/{name}/{run}")
    new = dict.fromkeys(made, run)
    asset, fiat, status = [read_table(spark, base, n, new) for n in ("dim_asset", "dim_fiat", "dim_order_status")]
    rows = facts.transaction_rows(changed, asset, fiat, status, as_of_ms)
    touched = _days_of(_read_days(spark, base, "fact_trades", now), changed.select("order_number"), low, high)
    touched |= {r[0] for r in changed.select(F.concat_ws("/", *_day_names())).distinct().collect()}
    fact = merge.merge_by_row_hash(rows, _read_days(spark, base, "fact_trades", now, touched))
    return new | {"fact_trades": _replace_days(spark, fact, base, "fact_trades", run, touched, now)}


def _write_totals(totals: DataFrame, base: str, run: str) -> str:
    writers.table_overwrite(totals, f"{base}/daily_totals/{run}")
    return run


def read_bronze(spark: SparkSession, base: str, day: str | None = None, as_of_local: str | None = None,
                tables_now: dict | None = None) -> DataFrame:
    """Stored bronze, whole or one local day; only that day's partition is read."""
    loaded = (tables_now or versions.current(spark, base)[1]).get("bronze", {})
    stored = versions.read(spark, base, "bronze", list(loaded), _with_run(schemas.BRONZE))
    if loaded:
        stored = stored.where(_counts_in(loaded))
    return batch.day_filter(stored, day, as_of_local).select(*schemas.BRONZE.fieldNames())


def read_table(spark: SparkSession, base: str, name: str, tables_now: dict | None = None) -> DataFrame:
    """The current ``silver``, ``fact_trades``, ``daily_totals`` or a dimension."""
    now = tables_now or versions.current(spark, base)[1]
    if name in ("silver", "fact_trades"):
        return _read_days(spark, base, name, now)
    return spark.read.parquet(f"{base}/{name}/{now[name]}")


def read_daily_fact(spark: SparkSession, base: str, as_of_ms: int) -> DataFrame:
    """The daily fact, from totals that each run changes only by the orders it touched."""
    now = versions.current(spark, base)[1]
    asset, fiat, totals = [read_table(spark, base, n, now) for n in ("dim_asset", "dim_fiat", "daily_totals")]
    return facts.daily_fact(None, asset, fiat, as_of_ms, facts.groups_of_totals(totals))


def batch_days(batch_ids: list[str], zone_hours: int = 7) -> dict[dt.date | None, list[str]]:
    """Batches by the local day of their ids (UTC, ``yyyy-MM-ddTHH-mm-ss``), in order.

    An id that is no such time joins the day of the one before it, or the first day.
    """
    days: dict[dt.date | None, list[str]] = {}
    early, day = [], None
    for name in sorted(batch_ids):
        try:
            if len(name) != 19:
                raise ValueError(name)
            day = (dt.datetime.strptime(name, "%Y-%m-%dT%H-%M-%S") + dt.timedelta(hours=zone_hours)).date()
        except ValueError:
            if day is None:
                early.append(name)
                continue
        days.setdefault(day, []).append(name)
    if early:
        first = min(days, default=None)
        days[first] = early + days.get(first, [])
    return dict(sorted(days.items(), key=lambda d: d[0] or dt.date.min))


def _days_with_as_of(landing: DataFrame) -> list[tuple[list[str], int]]:
    """Each day's batches and the local midnight that ends the day, in order."""
    days = batch_days([r[0] for r in landing.select("batch_id").distinct().collect()])
    return [(ids, timecols.local_to_epoch_ms(dt.datetime.combine(day or dt.date(1970, 1, 1), dt.time())
                                             + dt.timedelta(days=1))) for day, ids in days.items()]


def run_days(spark: SparkSession, landing: DataFrame, base: str) -> None:
    """A run for every day of batches, as the schedule has it."""
    for ids, as_of_ms in _days_with_as_of(landing):
        run_day(spark, landing.where(F.col("batch_id").isin(ids)), base, as_of_ms)


def backfill(spark: SparkSession, landing: DataFrame, base: str, zone: str = timecols.BUSINESS_ZONE) -> dict:
    """Build all tables at once, as ``run_days`` would leave them, in one pass over ``landing``.

    For loading history into a new ``base``; later days go on from it with ``run_day``.
    """
    number, now = versions.current(spark, base)
    if now:
        raise ValueError(f"{base} holds tables already; add days with run_day")
    days = _days_with_as_of(landing)
    if not days:
        return {}
    run = f"run={number + 1:06}-{uuid.uuid4().hex[:8]}"
    new = {"bronze": _add_bronze(spark, landing, base, run, [i for ids, _ in days for i in ids], {}, zone)}

    # What silver held of each order after every day that had observations of it, and what the
    # fact has of it in the end.  All of it comes from one shuffle by order number.
    dealt = read_bronze(spark, base, tables_now=new).where("order_number IS NOT NULL").repartition("order_number")
    as_of = spark.createDataFrame([(i, ms) for ids, ms in days for i in ids], "batch_id string, as_of_ms long")
    source = conform.silver_transform(dealt, zone).join(F.broadcast(as_of), "batch_id")
    history = merge.merged_by_row_hash(merge.priority_history(source, "as_of_ms"), facts.order_hash(), "as_of_ms",
                                       [*facts.UPDATED_FROM, "as_of_ms"])
    history = batch.stored(history, "order-history")
    silver = history.where("is_last").select(*schemas.SILVER_COLUMNS)
    new["silver"] = _replace_days(spark, silver, base, "silver", run, set(), {})
    dates = dimensions.dim_date(history)
    first = {c: history.where(F.col(c).isNotNull()).groupBy(c).agg(F.min("as_of_ms").alias("as_of_ms"))
             for c in ("asset", "fiat")}
    made = {"dim_date": dates, "dim_asset": dimensions.dim_asset_by_time(first["asset"]),
            "dim_fiat": dimensions.dim_fiat_by_time(first["fiat"]), "dim_order_status": dimensions.dim_order_status(spark)}
    for name, rows in made.items():
        writers.table_overwrite(rows.coalesce(1), f"{base}/{name}/{run}")
    new |= dict.fromkeys(made, run)
    asset, fiat, status = [read_table(spark, base, n, new) for n in ("dim_asset", "dim_fiat", "dim_order_status")]
    orders = history.where("merged IS NOT NULL").select("merged.*")
    fact = facts.transaction_rows(orders, asset, fiat, status, F.col("as_of_ms"))
    new["fact_trades"] = _replace_days(spark, fact, base, "fact_trades", run, set(), {})
    new["daily_totals"] = _write_totals(facts.daily_totals(_read_days(spark, base, "silver", new)), base, run)
    versions.commit(spark, base, number, new)
    return new


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact that a daily run for every day of landing batches leaves."""
    base = run_dir(spark, "daily-batch-run")
    backfill(spark, tables.observations(spark, data_dir), base)
    return read_table(spark, base, "fact_trades")
