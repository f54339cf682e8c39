"""Order a corpus along a Hilbert curve over its metadata and cut it into even shards.

Rows that are near in every metadata dimension get near curve positions, so each
shard covers a small box of the metadata space: a reader that filters on any of
the dimensions can skip most files by their minimum and maximum values.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from peerbook.llm.common import cut, read_table

SHARDS = 40
BITS = 4      # levels per dimension: 2 ** BITS
PARTS = 256   # parts that the rows of one curve position are numbered in


def _text_cuts(df: DataFrame, name: str, shares: list[float]) -> list[str]:
    """The values of a text column below which these shares of its rows lie.

    Different values are counted, dealt in order to many parts and numbered within each, so
    whole texts are compared and no task orders them all.
    """
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    parts = cut(counts.repartitionByRange("value")).withColumn("part", F.spark_partition_id())
    sizes = parts.groupBy("part").agg(F.sum("n").alias("m"))  # one row for each part
    before = sizes.select("part", (F.sum("m").over(W.orderBy("part")) - F.col("m")).alias("before"),
                          F.sum("m").over(W.partitionBy()).alias("total"))
    upto = F.col("before") + F.sum("n").over(W.partitionBy("part").orderBy("value"))
    ranked = parts.join(F.broadcast(before), "part").withColumn("upto", upto)
    reached = [(F.col("upto") >= s * F.col("total")) & (F.col("upto") - F.col("n") < s * F.col("total")) for s in shares]
    return [r[0] for r in ranked.where(reduce(or_, reached)).select("value").collect()]


def quantised(df: DataFrame, dims: list[str], bits: int = BITS) -> list[Column]:
    """Each dimension as a level from 0 to 2 ** bits - 1, cut at its own quantiles.

    Nulls take level 0.  The quantiles are a few values per dimension, whatever the
    number of rows.
    """
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    text = {d for d in dims if dict(df.dtypes)[d] == "string"}
    numbers = [d for d in dims if d not in text]
    found = df.agg(F.lit(0), *[F.percentile_approx(F.col(d).cast("double"), shares, 10_000) for d in numbers]).first()
    cuts = dict(zip(numbers, found[1:])) | {d: _text_cuts(df, d, shares) for d in text}

    def level(d: str) -> Column:
        value = F.col(d) if d in text else F.col(d).cast("double")
        above = [(value > F.lit(c)).cast("int") for c in sorted(set(cuts[d] or []))]
        return F.coalesce(reduce(add, above, F.lit(0)), F.lit(0)).cast("int")

    return [level(d) for d in dims]


def curve_position(levels: list[int], bits: int) -> int:
    """Position on the Hilbert curve of a point with ``bits`` bits in each dimension.

    Exclusive-ors from the highest bit down undo the rotations of each sub-cube; the
    result is Gray-decoded and its bits interleaved.
    """
    x, n = list(levels), len(levels)
    for b in range(bits - 1, -1, -1):
        low = (1 << b) - 1
        for i in range(n):
            if x[i] >> b & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = 0
    for b in range(bits - 1, 0, -1):
        if x[-1] >> b & 1:
            flips ^= (1 << b) - 1
    return int("".join(str((v ^ flips) >> b & 1) for b in range(bits - 1, -1, -1) for v in x), 2)


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Each row's position on the Hilbert curve, looked up by its cell.

    There are 2 ** (bits * dimensions) cells, 4,096 with three dimensions of four bits;
    their positions are computed once and go into the plan as one literal.
    """
    grid = product(range(2 ** bits), repeat=len(levels))
    positions = ",".join(str(curve_position(list(cell), bits)) for cell in grid)
    cell = F.lit(0)
    for level in levels:
        cell = cell * 2 ** bits + level
    return F.get(F.split(F.lit(positions), ","), cell).cast("int")


def shard_by_curve(df: DataFrame, dims: list[str], key: str, shards: int = SHARDS,
                   bits: int = BITS) -> DataFrame:
    """Add ``shard`` and ``slot``: the rows in curve order, cut into runs of equal count.

    Shards differ by one row at most and slots run from 0 without a gap.  Rows are
    numbered inside small parts (a curve position and a hash of ``key``), and each
    part starts where the counts of the earlier ones end, so no task orders all rows,
    however many share one position.  Repeated keys are separate rows; nulls in a
    dimension sort first; an empty table stays empty.  Columns named ``shard`` or ``slot``
    are replaced; they can't be dimensions or the key.
    """
    clash = {"shard", "slot"} & {key, *dims}
    if clash:
        raise ValueError(f"rename {sorted(clash)} first; the result has columns of these names")
    df = df.drop("shard", "slot")
    df = df.withColumn("_curve", hilbert_index(quantised(df, dims, bits), bits))
    df = df.withColumn("_part", F.pmod(F.xxhash64(F.col(key)), F.lit(PARTS)))
    sizes = df.groupBy("_curve", "_part").agg(F.count("*").alias("_n"))
    cells = sizes.groupBy("_curve").agg(F.sum("_n").alias("_m"))
    # One row per curve position: 2 ** (bits * dimensions) at most.
    cells = cells.select("_curve", (F.sum("_m").over(W.orderBy("_curve")) - F.col("_m")).alias("_base"),
                         F.sum("_m").over(W.partitionBy()).alias("_total"))
    before = F.sum("_n").over(W.partitionBy("_curve").orderBy("_part")) - F.col("_n")
    starts = (sizes.join(F.broadcast(cells), "_curve")
              .select("_curve", "_part", (F.col("_base") + before).alias("_start"), "_total"))
    place = (F.col("_start") + F.row_number().over(W.partitionBy("_curve", "_part").orderBy(key)) - 1)
    shard = F.expr(f"_place * {shards} div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (df.join(starts, ["_curve", "_part"]).withColumn("_place", place)
            .withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - first)
            .drop("_curve", "_part", "_start", "_total", "_place"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows that have ``shard`` and ``slot`` as one folder per shard, in slot order."""
    (df.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot along the curve over source, language and length."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shard_by_curve(docs, ["source", "lang", "size"], "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
