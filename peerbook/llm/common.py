"""What the corpus operators share: reading tables, cutting lineage, Arrow helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
SPACES = "[ \\t-\\r]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Corpus table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _shared(spark: SparkSession) -> str:
    """The folder the session names in ``spark.checkpoint.dir``, which all executors reach.

    Only a session that runs in one process gets a temporary folder if it names none.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        sc.setCheckpointDir(path or tempfile.mkdtemp(prefix="peerbook-checkpoint-"))
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's tables, below the shared one."""
    return f"{_shared(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and go on from there.

    Later steps then neither repeat the work before it nor depend on lost executors.
    """
    _shared(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``cut``, for large tables: a Parquet table takes about half the room.

    It stays in the shared folder for as long as the cluster keeps what is there.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def words(text: Column) -> Column:
    """Words of a text, in order; no words for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def byte_slices(column: pa.Array, most: int):
    """(first row, row ends, bytes) of consecutive slices of a text column.

    ``bytes`` are the UTF-8 bytes of the slice's rows joined without a gap, about
    ``most`` of them unless one row alone is longer; nulls are empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
        yield row, ends[row + 1:stop + 1] - ends[row], data[ends[row]:ends[stop]]
        row = stop
