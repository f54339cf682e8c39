"""Declared schemas of every input and output table.

Inputs are always read with these schemas: no inference, so a missing
column or a changed type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)

# The 14 fields of one trade record, in landing order.
TRADE_FIELDS = [
    "order_number", "adv_no", "trade_type", "asset", "fiat", "fiat_symbol",
    "amount", "total_price", "unit_price", "order_status", "create_time",
    "commission", "counter_part_nick_name", "advertisement_role",
]
MONEY_FIELDS = ["amount", "total_price", "unit_price", "commission"]


def _trade_struct(money_type) -> StructType:
    return StructType([
        StructField(name, LongType() if name == "create_time"
                    else money_type if name in MONEY_FIELDS else StringType(), True)
        for name in TRADE_FIELDS
    ])


TRADE_RECORD = _trade_struct(StringType())
LANDING = StructType(TRADE_RECORD.fields + [StructField("batch_id", StringType(), True)])
LANDING_COLUMNS = LANDING.fieldNames()

BRONZE = StructType(LANDING.fields + [
    StructField("trade_date", DateType(), True),
    StructField("year", IntegerType(), True),
    StructField("month", IntegerType(), True),
    StructField("day", IntegerType(), True),
])

ORDER_TABLE = _trade_struct(DecimalType(38, 8))
ORDER_COLUMNS = ORDER_TABLE.fieldNames()

SILVER = StructType([
    StructField("order_number", StringType(), True),
    StructField("adv_no", StringType(), True),
    StructField("trade_type", StringType(), True),
    StructField("asset", StringType(), True),
    StructField("fiat", StringType(), True),
    StructField("fiat_symbol", StringType(), True),
    StructField("amount", DecimalType(18, 8), True),
    StructField("total_price", DecimalType(18, 2), True),
    StructField("unit_price", DecimalType(18, 2), True),
    StructField("order_status", StringType(), True),
    StructField("commission", DecimalType(18, 8), True),
    StructField("counter_part_nick_name", StringType(), True),
    StructField("advertisement_role", StringType(), True),
    StructField("trade_date", DateType(), True),
    StructField("year", IntegerType(), True),
    StructField("month", IntegerType(), True),
    StructField("day", IntegerType(), True),
    StructField("trade_time", TimestampNTZType(), True),
    StructField("net_volume", DecimalType(19, 8), True),
    StructField("total_vnd", DecimalType(18, 2), True),
    StructField("status_priority", IntegerType(), True),
])
SILVER_COLUMNS = SILVER.fieldNames()

API_PAGE = StructType([
    StructField("page_id", LongType(), True),
    StructField("fetch_id", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("page", IntegerType(), True),
    StructField("code", StringType(), True),
    StructField("message", StringType(), True),
    StructField("total", LongType(), True),
    StructField("success", BooleanType(), True),
    StructField("data", ArrayType(TRADE_RECORD, True), True),
])

CHANGE_MESSAGE = StructType([
    StructField("topic_offset", LongType(), True),
    StructField("topic_partition", IntegerType(), True),
    StructField("msg_key", StringType(), True),
    StructField("msg_value", StringType(), True),
    StructField("msg_time", TimestampType(), True),
])

REVIEW_CHANGE_MESSAGE = StructType([
    StructField("topic_offset", LongType(), True),
    StructField("topic_partition", IntegerType(), True),
    StructField("msg_value", StringType(), True),
    StructField("msg_time", TimestampType(), True),
])

REVIEW_UPLOAD = StructType([
    StructField("line_no", LongType(), True),
    StructField("comment", StringType(), True),
    StructField("label", StringType(), True),
])

REVIEW_CSV = StructType([
    StructField("comment", StringType(), True),
    StructField("label", StringType(), True),
])

PRODUCT_REVIEW = StructType([
    StructField("review_id", StringType(), True),
    StructField("created_at", TimestampType(), True),
    StructField("updated_at", TimestampType(), True),
    StructField("product_id", StringType(), True),
    StructField("user_id", StringType(), True),
    StructField("review", StringType(), True),
    StructField("is_deleted", BooleanType(), True),
    StructField("source", StringType(), True),
    StructField("sentiment", StringType(), True),
])
