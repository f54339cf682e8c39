"""Conforming raw observations: bronze enrichment and the silver transform.

Bronze keeps the landing columns as text and adds the local trade date and
its partition parts.  Silver types money as decimals, normalizes codes and
derives net volume, fiat total and status priority, in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbook import schemas
from peerbook.functions import money, status, timecols

# Alternative column names a landing input may carry, in order of preference.
TIME_ALIASES = ["create_time", "createTime", "create_time_ms"]
# camelCase twins that take precedence over their snake_case names.
CAMEL_ALIASES = {"total_price": "totalPrice", "unit_price": "unitPrice", "trade_type": "tradeType"}


def trade_projection(df: DataFrame) -> DataFrame:
    """The 14 canonical trade fields, in landing order."""
    return df.select(*schemas.TRADE_FIELDS)


def with_trade_date(df: DataFrame, zone: str = timecols.BUSINESS_ZONE,
                    time_col: str = "create_time") -> DataFrame:
    """Add ``trade_date`` (local date of the epoch-ms time) and ``year``/``month``/``day``."""
    d = timecols.local_trade_date(time_col, zone)
    return (df.withColumn("trade_date", d)
              .withColumns({"year": F.year("trade_date"), "month": F.month("trade_date"),
                            "day": F.dayofmonth("trade_date")}))


def resolve_aliases(df: DataFrame) -> dict[str, Column]:
    """Map canonical names to the input columns that feed them.

    Time comes from the first present of ``create_time``, ``createTime``,
    ``create_time_ms``; camelCase price and side columns override their
    snake_case twins.  Missing money columns read as 0.
    """
    cols = set(df.columns)
    out: dict[str, Column] = {}
    time_src = next((c for c in TIME_ALIASES if c in cols), None)
    out["create_time"] = F.col(time_src).cast("long") if time_src else F.lit(None).cast("long")
    for name in schemas.TRADE_FIELDS:
        if name == "create_time":
            continue
        camel = CAMEL_ALIASES.get(name)
        if camel and camel in cols:
            out[name] = F.col(camel)
        elif name in cols:
            out[name] = F.col(name)
        elif name in schemas.MONEY_FIELDS:
            out[name] = F.lit("0")
        else:
            out[name] = F.lit(None).cast("string")
    return out


def silver_transform(df: DataFrame, zone: str = timecols.BUSINESS_ZONE,
                     ranking: dict[str, int] | None = None) -> DataFrame:
    """Typed, normalized and enriched observations with the 21 silver columns.

    ``batch_id`` is carried along when present, for ordering in the merge.
    """
    src = resolve_aliases(df)
    amount = money.cast_money(src["amount"], 18, 8)
    commission = money.cast_money(src["commission"], 18, 8)
    unit_price = money.cast_money(src["unit_price"], 18, 2)
    total_price = money.cast_money(src["total_price"], 18, 2)
    trade_type = F.upper(src["trade_type"])
    trade_time = timecols.local_trade_time(src["create_time"], zone)
    trade_date = F.to_date(trade_time)
    cols = {
        "order_number": src["order_number"],
        "adv_no": src["adv_no"],
        "trade_type": trade_type,
        "asset": F.lower(src["asset"]),
        "fiat": F.lower(src["fiat"]),
        "fiat_symbol": src["fiat_symbol"],
        "amount": amount,
        "total_price": total_price,
        "unit_price": unit_price,
        "order_status": src["order_status"],
        "commission": commission,
        "counter_part_nick_name": src["counter_part_nick_name"],
        "advertisement_role": src["advertisement_role"],
        "trade_date": trade_date,
        "year": F.year(trade_date).cast("int"),
        "month": F.month(trade_date).cast("int"),
        "day": F.dayofmonth(trade_date).cast("int"),
        "trade_time": trade_time,
        "net_volume": money.net_volume(trade_type, amount, commission),
        "total_vnd": total_price,
        "status_priority": status.status_priority(src["order_status"], ranking),
    }
    projected = [cols[name].alias(name) for name in schemas.SILVER_COLUMNS]
    if "batch_id" in df.columns:
        projected.append(F.col("batch_id"))
    return df.select(*projected)
