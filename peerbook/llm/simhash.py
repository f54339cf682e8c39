"""Near-duplicate documents by SimHash fingerprints, found through deletion variants.

Fingerprints within ``distance`` bits are cut into so few segments that one of them
differs by one bit at most.  Every fingerprint is indexed under each segment with each
single bit left out; equal entries are then joined and the full distance verified, so no
linked pair is missed and no pair is compared twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbook.llm.common import cut, read_table
from peerbook.llm.components import connected_components

SHINGLE = 4
DISTANCE = 4
SEED = 42


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without any word.

    A-Z are lower-cased and words are split at ASCII white space.  A bit is set if it is
    set in over half of the shingles' hashes.
    """
    ws = text.lower().split()
    if not ws:
        return 0
    joined, ends = b" ".join(ws), np.cumsum(np.fromiter(map(len, ws), np.int64, len(ws)) + 1)
    size = min(shingle, len(ws))
    starts = np.concatenate([[0], ends[:len(ws) - size]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())],
                      np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):
        block = np.unpackbits(hashes[i:i + 8192].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += block.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """(id, fp) for every row; ``fp`` is the fingerprint's 64 bits as a signed number."""
    def batchwise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    return df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")
                     ).mapInArrow(batchwise, "id long, fp long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def linked_pairs(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(a, b): ids of fingerprints that differ by ``distance`` bits or fewer, each pair once.

    ``distinct`` has one row (id, fp) per different fingerprint.
    """
    segments = distance // 2 + 1
    bounds = [64 * i // segments for i in range(segments + 1)]
    masks = [_signed((1 << hi) - (1 << lo)) for lo, hi in zip(bounds, bounds[1:])]
    holes = F.array(*[F.struct(F.lit(bit).cast("byte").alias("hole"), F.lit(s).cast("byte").alias("seg"),
                               F.lit(masks[s] & ~_signed(1 << bit)).alias("mask"))
                      for s in range(segments) for bit in range(bounds[s], bounds[s + 1])])
    index = distinct.select("id", "fp", F.explode(holes).alias("v")).select(
        "id", "fp", "v.hole", "v.seg", F.col("fp").bitwiseAND(F.col("v.mask")).alias("rest"))
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    # A pair meets under each segment it nearly shares, and under every hole of an equal one.
    # It counts under the first such segment, at the bit that differs or else the first bit.
    once = F.lit(False)
    for s, mask in enumerate(masks):
        here = differ.bitwiseAND(F.lit(mask))
        at = (here != 0) | (F.col("a.hole") == bounds[s])
        earlier = F.lit(True)
        for m in masks[:s]:
            earlier = earlier & (F.bit_count(differ.bitwiseAND(F.lit(m))) > 1)
        once = once | ((F.col("a.seg") == s) & at & earlier)
    return a.join(b, (F.col("a.hole") == F.col("b.hole")) & (F.col("a.rest") == F.col("b.rest"))
                  & (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(differ) <= distance) & once
                  ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """(id, fp, component): every row's fingerprint and the least id reachable by links.

    Rows with equal fingerprints are one node, so copies are never paired with each other.
    Null and empty texts have fingerprint 0 and link like others.  Rows without a key keep
    a null component.
    """
    fps = cut(fingerprints(df, key, text, shingle))
    distinct = cut(fps.groupBy("fp").agg(F.min("id").alias("id")).where("id is not null"))
    groups = connected_components(linked_pairs(distinct, distance))
    names = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        F.col("fp").alias("_fp"), F.coalesce("component", "id").alias("component"))
    return fps.join(names, fps["fp"] == names["_fp"], "left").select(
        "id", "fp", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
