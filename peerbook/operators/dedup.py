"""De-duplication by key, written as aggregations.

``keep_by`` is a ``groupBy().agg(max_by/min_by(...))`` rather than
a ``row_number`` window: aggregation combines map-side before the shuffle, so
a hot key (NULL keys, a dominant advertisement) is reduced on every executor
first instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
            greatest: bool = True) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (or least).

    ``order`` must break every tie between distinct rows for the result to
    be deterministic.  NULL keys form one group, as in SQL ``GROUP BY``.
    """
    value_cols = [c for c in df.columns if c not in keys]
    pick = F.max_by if greatest else F.min_by
    row = F.struct(*[F.col(c) for c in value_cols])
    return (df.groupBy(*keys)
              .agg(pick(row, F.struct(*order)).alias("_kept"))
              .select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in value_cols])
              .select(*df.columns))


def dedup_within_batch(df: DataFrame, landing_columns: Sequence[str],
                       by_order: bool = False) -> DataFrame:
    """One row per (``batch_id``, ``order_number``): the greatest row as text.

    Whole-row repeats collapse; among different rows of one order in one
    batch, the one greatest comparing the landing columns in order as text
    wins, NULL lowest, so reruns always keep the same row.

    Rows are shuffled once, by batch and order, or only ``by_order``, so that grouping
    them by order afterwards shuffles nothing.
    """
    keys = ["order_number", "batch_id"]
    rest = [c for c in landing_columns if c not in keys]
    greatest = F.max(F.struct(*[F.col(c).cast("string").alias(c) for c in rest]))
    dealt = df.repartition("order_number") if by_order else df.repartition("batch_id", "order_number")
    kept = dealt.groupBy(*keys).agg(greatest.alias("_kept"))
    return kept.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}").cast(df.schema[c].dataType).alias(c)
                         for c in df.columns])
