"""Ranked keyword search: which documents fit each of many query texts best.

Terms are dealt to a few owners, the rarest terms to the first.  Bundles of queries pass
from owner to owner and carry the scores that their documents have so far.  Each owner adds
what its own terms are worth and lets go of documents that can no longer reach the best k.
Bundles and postings meet per slice of the documents, so no task sees a whole posting list.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from peerbook.llm.common import cut, read_table, stored

K = 20
#: An owner's terms are in at most this share of the documents; the last owner has the rest.
OWNERS = (0.002, 0.02, 0.1)
BUNDLE = 256        # queries in a bundle, about
SLICE = 8_192       # documents in a slice, about
SLOTS = 1 << 23     # bits of the table that tells which terms any query has
_SCALE = 1_000_000_000

#: Digits, letters and everything beyond ASCII make up terms; A-Z are lower-cased.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_STATE = "bundle int, slice int, item long, term string, owner int, weight long, most long, id long, score long"


def text_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order, repeats included."""
    return text.translate(_TERM_BYTES).split()


def count_terms(df: DataFrame, key: str, text: str, wanted: np.ndarray | None = None) -> DataFrame:
    """(id, n_terms, terms) for every row; ``terms`` holds each different term with its count.

    ``wanted`` is a table of bits by hash; terms whose bit isn't set are only counted in
    ``n_terms``.  A null text has no terms.
    """
    def batchwise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bool] = {}

        def is_wanted(term: bytes) -> bool:
            if len(known) > 500_000:
                known.clear()
            slot = xxhash.xxh64_intdigest(term, 42) % SLOTS
            known[term] = found = wanted is None or bool(wanted[slot >> 3] >> (slot & 7) & 1)
            return found

        for batch in batches:
            totals, ends, names, counts = [], [0], [], []
            for t in batch.column(1):
                found = text_terms(t.as_py() or b"")
                totals.append(len(found))
                for term, n in Counter(found).items():
                    if known[term] if term in known else is_wanted(term):
                        names.append(term)
                        counts.append(n)
                ends.append(len(names))
            pairs = pa.StructArray.from_arrays(
                [pa.array(names, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["term", "tf"])
            yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                                  ["id", "n_terms", "terms"])

    return df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        batchwise, "id long, n_terms long, terms array<struct<term:string,tf:long>>")


def wanted_terms(needs: DataFrame) -> np.ndarray:
    """One bit for each hash slot that a term of ``needs`` falls into; its size is fixed."""
    slot = F.expr(f"xxhash64(term) & {SLOTS - 1}")
    rows = needs.select((slot.bitwiseAND(~7) / 8).cast("int").alias("byte"),
                        F.expr("shiftleft(1, cast(xxhash64(term) & 7 as int))").alias("bit"))
    bits = np.zeros(SLOTS // 8, np.uint8)
    for part in rows.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        bits[part["byte"]] = part["bits"]
    return bits


def _add_scores(owner: int, k: int):
    """What an owner does with a bundle in one slice: add its terms' worth, drop hopeless documents."""
    def add(state: pa.Table, postings: pa.Table) -> pa.Table:
        needs = state.filter(pa.compute.is_valid(state["term"]))
        if not len(needs):
            return state  # none of the bundle's terms is left to look up
        so_far = state.filter(pa.compute.is_valid(state["id"]))
        items = np.unique(state["item"].to_numpy())
        item_at = np.searchsorted(items, needs["item"].to_numpy())
        found = postings["id"].to_numpy()
        ids = np.unique(np.concatenate([so_far["id"].to_numpy().astype(np.int64), found]))
        total = np.zeros((len(items), len(ids)), np.int64)
        total[np.searchsorted(items, so_far["item"].to_numpy()), np.searchsorted(ids, so_far["id"].to_numpy())] = \
            so_far["score"].to_numpy()
        # Each term of this owner: its documents by the queries that have it.
        owners, weight = needs["owner"].to_numpy(), needs["weight"].to_numpy()
        names = pa.compute.unique(postings["term"])
        number = np.asarray(pa.compute.index_in(postings["term"], names).to_numpy(), np.int64)
        entry = number * len(ids) + np.searchsorted(ids, found)
        by_term = np.argsort(entry, kind="stable")
        entry, first = np.unique(entry[by_term], return_index=True)
        part = postings["part"].to_numpy()[by_term]
        part = np.maximum.reduceat(part, first) if len(first) else part
        ends, place = np.searchsorted(entry, np.arange(len(names) + 1) * len(ids)), entry % max(1, len(ids))
        asked = pa.compute.fill_null(pa.compute.index_in(needs["term"], names), -1).to_numpy()
        mine = np.flatnonzero((owners == owner) & (asked >= 0))
        mine = mine[np.argsort(asked[mine], kind="stable")]
        for rows in np.split(mine, np.flatnonzero(np.diff(asked[mine])) + 1) if len(mine) else ():
            lo, hi = ends[asked[rows[0]]:asked[rows[0]] + 2]
            total[item_at[rows][:, None], place[lo:hi]] += weight[rows][:, None] * part[lo:hi]
        # A document stays while it can reach the k-th best score, given all that may still come.
        later = owners > owner
        rest = np.bincount(item_at[later], needs["most"].to_numpy()[later], len(items)).astype(np.int64)
        kth = np.partition(total, -k, 1)[:, -k] if len(ids) > k else np.zeros(len(items), np.int64)
        item, doc = np.nonzero((total > 0) & (total + rest[:, None] >= kth[:, None]))
        n = len(item)
        blank = {f.name: pa.nulls(n, f.type) for f in state.schema}
        kept = pa.table(blank | {
            "bundle": pa.array(np.full(n, state["bundle"][0].as_py()), pa.int32()),
            "slice": pa.array(np.full(n, state["slice"][0].as_py()), pa.int32()),
            "item": pa.array(items[item]), "id": pa.array(ids[doc]), "score": pa.array(total[item, doc])})
        return pa.concat_tables([needs.filter(pa.array(later)), kept.select(state.schema.names)])

    return add


def rank(queries: DataFrame, docs: DataFrame, k: int = K, query_key: str = "item_id", query_text: str = "text",
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` documents that score highest for each query.

    Only scores above 0 count, and equal ones stand in the order of ``id``.  Exact repeats of
    a query row are one query; other queries may share a key.  Null and empty texts find
    nothing and are never found, nor are rows of ``docs`` with a null key.  Where rows of
    ``docs`` share a key, each term counts in the row where it is worth most.
    """
    items = cut(count_terms(queries.select(query_key, query_text).distinct(), query_key, query_text)
                .withColumn("item", F.monotonically_increasing_id()))
    asked = items.select("item", F.explode("terms").alias("t")).select("item", "t.term", F.col("t.tf").alias("times"))
    counted = stored(count_terms(docs, key, text, wanted_terms(asked)), "term-counts")
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    length = F.expr(f"75 + (25 * n_terms * {n_docs}) div {max(1, n_terms)}")
    slices, bundles = -(-n_docs // SLICE) or 1, -(-items.count() // BUNDLE) or 1
    found = (counted.where("id is not null").select("id", length.alias("m"), F.explode("terms").alias("t"))
             .select("id", "t.term", F.expr(f"({_SCALE} * t.tf) div (1000 * t.tf + 12 * m)").alias("part")))

    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNERS)
    # Stored as a table, so that Spark knows its size and broadcasts it only if it is small.
    terms = stored(found.groupBy("term").agg(F.count("*").alias("df"), F.max("part").alias("top"))
                   .join(asked.select("term").distinct(), "term", "left_semi")
                   .select("term", owner.alias("owner"), weight.alias("weight"), "top"), "query-terms")
    postings = found.join(terms.select("term", "owner"), "term").withColumn(
        "slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")).withColumn(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))))

    needs = asked.join(terms, "term").select(
        F.pmod("item", F.lit(bundles)).cast("int").alias("bundle"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "item", "term", "owner",
        (F.col("times") * F.col("weight")).alias("weight"),
        (F.col("times") * F.col("weight") * F.col("top")).alias("most"),
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("score"))
    state = needs
    for stage in range(len(OWNERS) + 1):
        state = state.groupBy("bundle", "slice").cogroup(
            postings.where(F.col("owner") == stage).select("bundle", "slice", "term", "id", "part")
            .groupBy("bundle", "slice")).applyInArrow(_add_scores(stage, k), _STATE)
    place = F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), "id"))
    best = state.where("id is not null").select("item", "id", "score", place.alias("rank")).where(F.col("rank") <= k)
    return best.join(items.select("item", F.col("id").alias("query_id")), "item").select(
        "query_id", "rank", "id", "score")


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return rank(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents")).select(
        F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
