"""Remove every byte of a long string that occurs more than once in a corpus.

Suffixes are sorted only where a repeat can be: at anchors, which are the lowest-hashed
short strings of any window of ``LENGTH`` bytes, so equal windows have equal anchors, and
only at those whose short string occurs twice.  Tasks sort the suffixes at their anchors
into runs and front-code them: each entry holds what it doesn't share with the one before.
The runs are merged by a loser tree that knows how much each suffix shares with the last
one taken, and so never compares a known common prefix again.  The lengths shared by
neighbours in the merged order then tell which windows around an anchor are repeated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbook.llm.common import byte_slices, cut, read_table
from peerbook.llm.line_dedup import _mix

LENGTH = 200            # a string this long may occur once
GRAM = 64               # length of an anchor's own string
SPAN = LENGTH - GRAM    # how far before its anchor a window may start
ENTRY = LENGTH + SPAN + 2
PER_TASK = 40_000       # entries that a merge gets, about
_SLICE = 500_000
_RUN = 100_000
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _slide(least, values: np.ndarray, width: int) -> np.ndarray:
    """``least`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = least(values[:-done], values[done:])
        done *= 2
    return least(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the strings with the least hash in any window of a text."""
    n = len(data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_STEP, n))])
    gram = _mix((sums[GRAM:] - sums[:-GRAM]) * _powers(_BACK, n - GRAM + 1)) | np.uint64(1)
    low = _slide(np.minimum, gram, SPAN + 1)
    crosses = np.zeros(n + 1, np.int64)  # windows that would reach into the next text
    np.add.at(crosses, np.maximum(np.concatenate([[0], ends[:-1]]), ends - LENGTH + 1), 1)
    np.add.at(crosses, ends, -1)
    low[np.cumsum(crosses)[:len(low)] > 0] = 0
    edge = np.zeros(SPAN, np.uint64)
    at = np.flatnonzero(gram == _slide(np.maximum, np.concatenate([edge, low, edge]), SPAN + 1))
    return at, gram[at]


def _all_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, ends, data in byte_slices(batch.column(1), _SLICE):
            at, gram = anchors(data, ends)
            text = np.searchsorted(ends, at, "right")
            start = np.concatenate([[0], ends])[text]
            yield pa.record_batch([batch.column(0).take(pa.array(text + row)), pa.array((at - start).astype(np.int32)),
                                   pa.array(gram.view(np.int64))], ["id", "at", "gram"])


def entry(text: bytes, at: int) -> bytes:
    """The suffix at an anchor, then the bytes before it backwards, then the first and last
    number of bytes before the anchor that a window can start at without leaving the text."""
    after, before = text[at:at + LENGTH], text[max(0, at - SPAN):at]
    return b"".join((after.ljust(LENGTH, b"\0"), before[::-1].ljust(SPAN, b"\0"),
                     bytes((LENGTH - len(after), len(before)))))


def shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two entries that share ``known`` bytes at least."""
    differ = int.from_bytes(a[known:], "big") ^ int.from_bytes(b[known:], "big")
    return len(a) - (differ.bit_length() + 7) // 8


def front_coded(entries: list[bytes]) -> dict:
    """A sorted run: per different entry what it shares with the last one, and its other bytes."""
    lcp, tails, twice, last = [], [], [], b""
    for e in sorted(entries):
        if e == last:
            twice[-1] = 1
            continue
        lcp.append(shared(last, e, 0) if last else 0)
        tails.append(e[lcp[-1]:])
        twice.append(0)
        last = e
    return {"lcp": np.array(lcp, np.uint16).tobytes(), "twice": bytes(twice),
            "tails": pa.compress(b"".join(tails), "zstd", asbytes=True)}


def decoded(run: dict) -> Iterator[tuple[int, bytes, int]]:
    """(shared with the last, entry, whether it occurred twice) of a front-coded run."""
    lcp = np.frombuffer(run["lcp"], np.uint16).tolist()
    tails = pa.decompress(run["tails"], ENTRY * len(lcp) - sum(lcp), "zstd", asbytes=True)
    at, last = 0, b""
    for n, twice in zip(lcp, run["twice"]):
        last = last[:n] + tails[at:at + ENTRY - n]
        at += ENTRY - n
        yield n, last, twice


def merged(runs: list[dict]) -> Iterator[tuple[int, bytes, int]]:
    """All runs' entries in order, each with the length it shares with the one before.

    A loser tree: inner nodes keep the run that lost there, and ``known`` what its next
    entry shares with the one it lost to.  Of two entries, the one that shares more with
    the last one taken comes first; only if both share as much are further bytes compared.
    """
    sources, k = [decoded(r) for r in runs], len(runs)
    heads = [next(s, None) for s in sources]
    known = [0 if h else -1 for h in heads]
    losers = [0] * k

    def play(a: int, b: int) -> tuple[int, int]:
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0 or known[a] == ENTRY:
            return a, b
        x, y = heads[a][1], heads[b][1]
        n = shared(x, y, known[a])
        first, second = (a, b) if n == ENTRY or x[n] < y[n] else (b, a)
        known[second] = n
        return first, second

    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1] if k > 1 else 0
    while known[top] >= 0:
        yield known[top], heads[top][1], heads[top][2]
        heads[top] = next(sources[top], None)
        known[top] = heads[top][0] if heads[top] else -1
        node = (top + k) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def repeated_windows(runs: list[dict]) -> pd.DataFrame:
    """(context, least, most): for each entry with a repeated window, how many bytes before its
    anchor the last and the first such window start."""
    lcp, entries, twice = [], [], []
    for n, e, t in merged(runs):
        if n == ENTRY and entries:
            twice[-1] = 1
        else:
            lcp.append(n)
            entries.append(e)
            twice.append(t)
    table = np.frombuffer(b"".join(entries), np.uint8).reshape(-1, ENTRY)
    before, least, most = table[:, LENGTH:-2], table[:, -2].astype(int), table[:, -1].astype(int)
    twice, lcp = np.array(twice, bool), np.array(lcp)
    low, high = np.where(twice, least, SPAN + 1), np.where(twice, most, -1)
    left = np.zeros(len(entries), np.uint64)
    for back in range(SPAN + 1):
        if back:
            left = left * np.uint64(_STEP) + _BYTES[before[:, back - 1]]
        # Equal windows: the suffixes share what follows the anchor, and what is before it is equal.
        group = np.cumsum(lcp < LENGTH - back).astype(np.uint64)
        rows = np.flatnonzero((least <= back) & (back <= most))
        _, which, n = np.unique(_mix(left[rows] + _mix(group[rows])), return_inverse=True, return_counts=True)
        rows = rows[n[which] > 1]
        low[rows], high[rows] = np.minimum(low[rows], back), np.maximum(high[rows], back)
    hit = np.flatnonzero(high >= 0)
    return pd.DataFrame({"context": [xxhash.xxh3_128_digest(entries[i]) for i in hit],
                         "least": low[hit], "most": high[hit]})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(_id, spans): per text the byte ranges of repeated strings; ``docs`` has id and text."""
    found = docs.mapInArrow(_all_anchors, "id long, at int, gram long")
    again = found.groupBy("gram").count().where("count > 1").select("gram")
    places = cut(found.join(again, "gram").groupBy(F.col("id").alias("_id"))
                 .agg(F.sort_array(F.collect_list("at")).alias("places")))
    n = places.agg(F.sum(F.size("places"))).first()[0] or 0
    buckets = max(1, n // PER_TASK)
    texts = docs.join(places, docs["id"] == places["_id"], "left").select("id", "text", "places")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), ("lcp", pa.binary()), ("twice", pa.binary()), ("tails", pa.binary())])
        held: dict[int, list[bytes]] = defaultdict(list)
        size = 0

        def flush() -> pa.RecordBatch:
            rows = [{"bucket": b, **front_coded(e)} for b, e in held.items()]
            held.clear()
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for text, at in zip(batch.column(1), batch.column(2)):
                if at.is_valid:
                    data = text.as_py().encode()
                    for a in at.as_py():
                        e = entry(data, a)
                        held[xxhash.xxh64_intdigest(e[:GRAM]) % buckets].append(e)
                        size += 1
                    if size >= _RUN:
                        yield flush()
                        size = 0
        yield flush()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at, context = [], [], []
            for key, text, places in zip(*batch.columns):
                if places.is_valid:
                    data = text.as_py().encode()
                    for a in places.as_py():
                        ids.append(key.as_py())
                        at.append(a)
                        context.append(xxhash.xxh3_128_digest(entry(data, a)))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(at, pa.int32()), pa.array(context, pa.binary())],
                                  ["id", "at", "context"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return repeated_windows(group.to_dict("records"))

    windows = (texts.mapInArrow(runs, "bucket long, lcp binary, twice binary, tails binary")
               .groupBy("bucket").applyInPandas(merge, "context binary, least int, most int"))
    span = F.struct((F.col("at") - F.col("most")).alias("start"),
                    (F.col("at") - F.col("least") + LENGTH).alias("stop"))
    return (texts.mapInArrow(contexts, "id long, at int, context binary").join(windows, "context")
            .groupBy(F.col("id").alias("_id")).agg(F.collect_list(span).alias("spans")))


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) for every row; ``kept`` are the bytes that stay.

    A byte goes if a string of ``LENGTH`` bytes around it also starts elsewhere, in the same
    text or another.  All occurrences go.  Keys must differ; null texts are empty.
    """
    docs = df.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = repeated_spans(docs)

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, at, kept, n = text.as_py().encode(), 0, [], 0
                for s in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                    if s[0] > at or not n:
                        kept.append(data[at:s[0]])
                        n += 1
                    at = max(at, s[1])
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), n, kept))
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                [key, "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, docs["id"] == spans["_id"], "left").select("id", "text", "spans").mapInArrow(
        take_out, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as a digest, without strings that occur elsewhere too."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
