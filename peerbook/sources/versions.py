"""Tables that change as one, by a small file that names their current folders.

A run writes new folders only.  Its last step adds the next version file, which names the
folders of every table; readers take the newest one.  So a run that stops half-way leaves
all tables as they were, and folders that no version names are merely unused.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _files(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    where = hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where, hadoop


def folders(spark: SparkSession, base: str, pattern: str) -> list[str]:
    """Paths below ``base`` that match ``pattern``, relative to it and in order."""
    fs, _, hadoop = _files(spark, base)
    found = fs.globStatus(hadoop.fs.Path(f"{base}/{pattern}")) or []
    depth = pattern.count("/") + 1
    return sorted("/".join(f.getPath().toString().split("/")[-depth:]) for f in found)


def current(spark: SparkSession, base: str) -> tuple[int, dict]:
    """The newest version's number and content; 0 and nothing before the first."""
    names = folders(spark, base, "_versions/*.json")
    if not names:
        return 0, {}
    fs, path, hadoop = _files(spark, f"{base}/{names[-1]}")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(names[-1].split("/")[-1].removesuffix(".json")), json.loads(text)


def commit(spark: SparkSession, base: str, after: int, tables: dict) -> None:
    """Make ``tables`` the version after ``after``; fails if another run was faster.

    The file is complete before it gets its name.
    """
    fs, name, hadoop = _files(spark, f"{base}/_versions/{after + 1:010}.json")
    new = hadoop.fs.Path(f"{base}/_versions/_new-{uuid.uuid4().hex}")
    stream = fs.create(new)
    stream.write(json.dumps(tables).encode())
    stream.close()
    if fs.exists(name) or not fs.rename(new, name):
        raise RuntimeError(f"version {after + 1} of {base} is there already; run again")


def read(spark: SparkSession, base: str, table: str, parts: list[str], schema: StructType) -> DataFrame:
    """The given folders of a table as one scan; partition columns come from their names."""
    if not parts:
        return spark.createDataFrame([], schema)
    root = f"{base}/{table}"
    return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{p}" for p in parts])
