"""Merge and upsert rules as pure ``(target, source) -> DataFrame`` functions.

Plain Parquet has no ``MERGE INTO``; each rule instead computes the whole
table after the merge with one key-partitioned aggregation or join, and the
caller writes it.  Rules differ on purpose:

* ``merge_by_priority`` (silver): keep the observation with the highest
  status priority; ties keep the stored row, then the earliest batch.
* ``merge_by_row_hash`` (transaction fact): update a few measures when the
  row hash changes.
* ``upsert_status_on_change`` (order table): insert new orders, update only a
  status that differs; ``upsert_status_always`` updates on every conflict;
  ``insert_if_absent`` never touches stored orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerbook import schemas
from peerbook.functions import money, status
from peerbook.operators.dedup import keep_by


# ---------------------------------------------------------------------------
# Silver: status priority
# ---------------------------------------------------------------------------

def merge_by_priority(source: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Silver after merging conformed observations into the stored silver.

    ``source`` has the silver columns plus ``batch_id``.  Per order the row
    with the highest ``status_priority`` wins; ties keep the stored row, then
    the earliest ``batch_id``.  Rows without a key are left out.  One
    aggregation, so merging batches one at a time equals merging them all.
    """
    cols = schemas.SILVER_COLUMNS
    src = (source.where(F.col("order_number").isNotNull())
                 .select(*cols, F.lit(1).alias("_src"), F.col("batch_id").alias("_batch")))
    if target is not None:
        tgt = (target.where(F.col("order_number").isNotNull())
                     .select(*cols, F.lit(0).alias("_src"), F.lit(None).cast("string").alias("_batch")))
        src = tgt.unionByName(src)
    # A hash of the full row closes the ordering, so equal-rank rows resolve the
    # same way on every run; a fixed-width key keeps the ordering cheap to compare.
    order = [-F.col("status_priority"), F.col("_src"), F.col("_batch"),
             F.xxhash64(*[F.col(c) for c in cols])]
    merged = keep_by(src, ["order_number"], order, greatest=False)
    return merged.select(*cols)


def priority_history(source: DataFrame, at: str) -> DataFrame:
    """Each order's silver row after every value of ``at`` that has observations of it.

    ``source`` is as for ``merge_by_priority``, with its batches in the order of ``at``; the
    last row of an order is its row in silver (``is_last``).  Rows that come dealt by order
    number stay so.
    """
    cols = schemas.SILVER_COLUMNS
    order = [-F.col("status_priority"), F.col("batch_id"), F.xxhash64(*[F.col(c) for c in cols])]
    rows = source.where(F.col("order_number").isNotNull()).select(
        "order_number", at, F.struct(*order, F.struct(*cols[1:]).alias("row")).alias("_best"))
    daily = rows.groupBy("order_number", at).agg(F.min("_best").alias("_best"))
    by_order = Window.partitionBy("order_number").orderBy(at)
    return daily.select("order_number", at, F.min("_best").over(by_order).alias("_best"),
                        F.lead(at).over(by_order).isNull().alias("is_last")).select("order_number", "_best.row.*", at, "is_last")


# ---------------------------------------------------------------------------
# Transaction fact: row hash
# ---------------------------------------------------------------------------

HASH_UPDATED = ["status_key", "amount", "commission", "net_volume", "last_updated", "row_hash"]


def merge_by_row_hash(source: DataFrame, target: DataFrame | None, key: str = "order_number",
                      updated: Sequence[str] = HASH_UPDATED) -> DataFrame:
    """The fact after merging ``source``: insert new keys; a changed hash updates ``updated``."""
    if target is None:
        return source
    cols = target.columns
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    j = t.join(s, F.col(f"t_{key}") == F.col(f"s_{key}"), "full")
    in_t, in_s = F.col(f"t_{key}").isNotNull(), F.col(f"s_{key}").isNotNull()
    changed = in_t & in_s & ~F.col("t_row_hash").eqNullSafe(F.col("s_row_hash"))
    out = []
    for c in cols:
        if c in updated:
            val = F.when(~in_t, F.col(f"s_{c}")).when(changed, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            val = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        out.append(val.alias(c))
    return j.select(*out)


def merged_by_row_hash(history: DataFrame, row_hash: Column, at: str, updated: Sequence[str]) -> DataFrame:
    """Add what ``merge_by_row_hash`` leaves of each order after merging its rows one ``at`` after the other.

    ``merged`` is the order's first row with the ``updated`` columns of the last that changed the hash; it
    stands at that last row and is NULL at the order's others.
    """
    by_order = Window.partitionBy("order_number").orderBy(at)
    changed = F.when(~row_hash.eqNullSafe(F.lag(row_hash).over(by_order)), F.col(at))
    after = F.max("_changed").over(Window.partitionBy("order_number"))
    first = F.first(F.struct(*[c for c in history.columns if c not in updated])).over(by_order)
    marked = history.withColumns({"_changed": changed, "_first": first}).withColumn("_after", after)
    row = F.struct(*[F.col(c) if c in updated else F.col(f"_first.{c}").alias(c) for c in history.columns])
    return marked.select(*history.columns, F.when(F.col(at) == F.col("_after"), row).alias("merged"))


# ---------------------------------------------------------------------------
# Order table
# ---------------------------------------------------------------------------

STORE_TEXT_LIMIT = 16
CONSTRAINT_RULES = [
    "order_number_null", "trade_type_invalid",
    "amount_negative", "total_price_negative", "unit_price_negative", "commission_negative",
    "asset_too_long", "fiat_too_long", "fiat_symbol_too_long",
]


def constraint_checks(df: DataFrame) -> list[tuple[str, Column]]:
    """The order table's CHECK rules as (name, violated) pairs, in rule order.

    NULL passes every rule but the key rule; money text that is NULL, empty
    or not a number passes the money rules.
    """
    checks: list[tuple[str, Column]] = [
        ("order_number_null", F.col("order_number").isNull()),
        ("trade_type_invalid", F.col("trade_type").isNotNull() & ~F.col("trade_type").isin("BUY", "SELL")),
    ]
    for m in schemas.MONEY_FIELDS:
        num = F.col(m).cast("string").try_cast("decimal(38,8)")
        checks.append((f"{m}_negative", F.coalesce(num < 0, F.lit(False))))
    for c in ("asset", "fiat", "fiat_symbol"):
        checks.append((f"{c}_too_long", F.coalesce(F.char_length(c) > STORE_TEXT_LIMIT, F.lit(False))))
    return checks


def violations(df: DataFrame) -> Column:
    """Array of the broken rule names, in rule order; empty when the row passes."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in constraint_checks(df)]))


def upsert_refusals(df: DataFrame) -> Column:
    """Array of reasons the order table refuses an observation on upsert.

    The deployed table refuses a NULL key, a side other than BUY/SELL/NULL,
    codes over 16 characters and money text that is not a number; it does not
    check signs.
    """
    rules = [
        ("order_number_null", F.col("order_number").isNull()),
        ("trade_type_invalid", F.col("trade_type").isNotNull() & ~F.col("trade_type").isin("BUY", "SELL")),
    ]
    for c in ("asset", "fiat", "fiat_symbol"):
        rules.append((f"{c}_too_long", F.coalesce(F.char_length(c) > STORE_TEXT_LIMIT, F.lit(False))))
    for m in schemas.MONEY_FIELDS:
        rules.append((f"{m}_not_a_number", ~money.money_is_number(m)))
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]))


def split_refused(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows typed for the order table, refused rows with their reasons)."""
    tagged = observations.withColumn("refusals", upsert_refusals(observations))
    refused = tagged.where(F.size("refusals") > 0)
    accepted = tagged.where(F.size("refusals") == 0).drop("refusals")
    return to_order_rows(accepted), refused


def to_order_rows(df: DataFrame) -> DataFrame:
    """Observations typed as order-table rows, keeping ``batch_id`` for sequencing."""
    cols = []
    for name in schemas.ORDER_COLUMNS:
        if name in schemas.MONEY_FIELDS:
            cols.append(money.money_or_zero(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols, "batch_id")


def sequence(status_col: str = "order_status") -> list[Column]:
    """Arrival order of observations: batch, then higher priority, then status text."""
    return [F.col("batch_id"), status.status_priority(status_col), F.col(status_col)]


def _seq_struct() -> Column:
    # The full row closes the ordering so equal sequences resolve the same way on every run.
    return F.struct(*sequence(), *[F.col(c).cast("string") for c in schemas.ORDER_COLUMNS])


def reduce_source(accepted: DataFrame) -> DataFrame:
    """One row per order: its first accepted row, with the status of its last.

    Columns: the order columns (status from the last row), plus ``first_status``
    and ``n_rows``.  A single aggregation; map-side combine keeps hot keys cheap.
    """
    row = F.struct(*[F.col(c) for c in schemas.ORDER_COLUMNS])
    seq = _seq_struct()
    agg = (accepted.groupBy("order_number")
                   .agg(F.min_by(row, seq).alias("_first"),
                        F.max_by(F.col("order_status"), seq).alias("_last_status"),
                        F.count(F.lit(1)).alias("n_rows")))
    cols = [F.col("_last_status").alias(c) if c == "order_status" else F.col(f"_first.{c}").alias(c)
            for c in schemas.ORDER_COLUMNS]
    return agg.select(*cols, F.col("_first.order_status").alias("first_status"), "n_rows")


def upsert_status(target: DataFrame, accepted: DataFrame, always: bool = False) -> DataFrame:
    """Order table after an upsert, with an ``action`` per order.

    New orders are inserted with their first accepted row and the status of
    their last.  A stored order takes the last status when it differs (NULLs
    compared as values), or on every conflict when ``always``.  Actions:
    ``inserted``, ``updated``, ``unchanged`` (source rows, same status) and
    ``untouched`` (no source rows).
    """
    src = reduce_source(accepted)
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in schemas.ORDER_COLUMNS])
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in schemas.ORDER_COLUMNS])
    j = t.join(s, F.col("t_order_number") == F.col("s_order_number"), "full")
    in_t, in_s = F.col("t_order_number").isNotNull(), F.col("s_order_number").isNotNull()
    differs = ~F.col("t_order_status").eqNullSafe(F.col("s_order_status"))
    take_status = in_s & (F.lit(True) if always else differs)
    out = []
    for c in schemas.ORDER_COLUMNS:
        if c == "order_status":
            val = F.when(~in_t, F.col("s_order_status")).when(take_status, F.col("s_order_status")) \
                   .otherwise(F.col("t_order_status"))
        else:
            val = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        out.append(val.alias(c))
    action = (F.when(~in_t, F.lit("inserted"))
               .when(~in_s, F.lit("untouched"))
               .when(take_status, F.lit("updated"))
               .otherwise(F.lit("unchanged")))
    return j.select(*out, action.alias("action"))


def insert_if_absent(target: DataFrame, accepted: DataFrame) -> DataFrame:
    """Order table after inserting unseen orders; the first row of each new order wins."""
    first = keep_by(accepted, ["order_number"], [_seq_struct()], greatest=False)
    new = (first.join(target.select("order_number"), "order_number", "left_anti")
                .select(*schemas.ORDER_COLUMNS, F.lit(True).alias("inserted")))
    kept = target.select(*schemas.ORDER_COLUMNS, F.lit(False).alias("inserted"))
    return kept.unionByName(new)
