"""Readers for the raw input tables, each with its declared schema.

A data folder holds one Parquet table per input, ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerbook import schemas

INPUT_SCHEMAS: dict[str, StructType] = {
    "trade_observations": schemas.LANDING,
    "api_pages": schemas.API_PAGE,
    "trade_store": schemas.ORDER_TABLE,
    "trade_changes": schemas.CHANGE_MESSAGE,
    "review_uploads": schemas.REVIEW_UPLOAD,
    "review_changes": schemas.REVIEW_CHANGE_MESSAGE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing observations: one row per observation of an order in a fetch batch."""
    return read_table(spark, data_dir, "trade_observations")


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed order table."""
    return read_table(spark, data_dir, "trade_store")


def trade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages of the order table, in offset order per partition."""
    return read_table(spark, data_dir, "trade_changes")


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured trade-history API responses, one row per page."""
    return read_table(spark, data_dir, "api_pages")


def review_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_uploads")


def review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_changes")


def scan(spark: SparkSession, path: str, fmt: str = "parquet",
         schema: StructType | None = None) -> DataFrame:
    """Full scan of a stored table (bronze, silver, gold) in any format."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
