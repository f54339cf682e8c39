"""Sinks: landing batches, bronze appends, table and partition overwrites, exports.

Every writer runs on the executors; nothing is gathered on the driver.
Output files per partition are balanced with a ``REBALANCE`` on the
partition columns before the write, which adaptive execution splits or
merges to the advisory partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

DAY_PARTITIONS = ["year", "month", "day"]
EXPORT_FORMATS = ("csv", "json", "parquet")


def _rebalanced(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    if not cols:
        return df
    return df.hint("rebalance", *cols)


def landing_write(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Append one or more landing batches under ``batch_id=<...>``; money stays text.

    Returns whether there were any rows.
    """
    return partitioned_append(df, path, ["batch_id"], fmt) > 0


def partitioned_append(df: DataFrame, path: str, partition_by: Sequence[str] = DAY_PARTITIONS,
                       fmt: str = "parquet") -> int:
    """Append rows partitioned by day; appends are the only mode for bronze.

    Returns the number of rows, counted while they are written; without any, no data file is.
    """
    written = Observation()
    counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
    _rebalanced(counted, partition_by).write.mode("append").partitionBy(*partition_by).format(fmt).save(path)
    return written.get["rows"]


def table_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    fmt: str = "parquet") -> None:
    """Replace a whole table (dimensions, or the first build of a merge target)."""
    w = _rebalanced(df, partition_by).write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def partition_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = DAY_PARTITIONS,
                        fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (_rebalanced(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).format(fmt).save(path))


def catalog_table_write(df: DataFrame, table_name: str, path: str, mode: str = "overwrite",
                        partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Write an external table at ``path`` and register it in the catalog."""
    w = df.write.mode(mode).format(fmt).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table_name)


def export(df: DataFrame, path: str, fmt: str) -> bool:
    """Export rows as CSV (with header), JSON Lines (nulls kept) or Parquet.

    Unknown formats fail; an empty input writes no file.  Returns whether a
    file was written.
    """
    fmt = fmt.lower()
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; expected one of {EXPORT_FORMATS}")
    if df.isEmpty():
        return False
    w = df.write.mode("overwrite")
    if fmt == "csv":
        (w.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "json":
        w.option("ignoreNullFields", False).json(path)
    else:
        w.parquet(path)
    return True


def publish(spark: SparkSession, tables: dict[str, str], target_prefix: str | None,
            fmt: str = "parquet") -> list[str]:
    """Copy written tables under ``target_prefix``; skipped when no prefix is set.

    Executors read each table and write it straight to the target URI, so
    the copy scales with the cluster instead of a single uploading process.
    """
    if not target_prefix:
        return []
    written = []
    for name, path in tables.items():
        dest = f"{target_prefix.rstrip('/')}/{name}"
        spark.read.format(fmt).load(path).write.mode("overwrite").format(fmt).save(dest)
        written.append(dest)
    return written
