"""Remove lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join: a line is the set of its five-word shingles, and lines with
a Jaccard similarity of 0.8 or more match.  Shingles are ordered by how rare they are, so
two such lines must share one of their first few.  Lines are joined on those,
pairs that can't reach the similarity by their lengths and positions are left out, and
the others are verified on the whole sets.  A line of one to four words is a single shingle,
so it matches lines of the same words only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from peerbook.llm.common import byte_slices, read_table, stored

WORDS = 5
#: The similarity as a fraction, so that bounds are exact.
NUM, DEN = 4, 5
COUNTERS = 1 << 17
_SLICE = 500_000
_JUDGED = r"[^ \t-\r]"
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: The top bits of an ordered shingle tell how common it is, in steps of a quarter octave.
_RARITY_BITS = 7


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of bytes, taken in eight bytes at a time."""
    blocks = np.zeros(len(data) // 8 + 2, np.uint64)
    blocks.view(np.uint8)[:len(data)] = data
    left = stops - starts
    out = left.astype(np.uint64)
    rows, at = slice(None), starts
    while len(at):
        block, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
        eight = (blocks[block] >> shift) | (blocks[block + 1] << (np.uint64(63) - shift) << np.uint64(1))
        unused = ((8 - np.minimum(left, 8)) << 3).astype(np.uint64)
        out[rows] = _mix(out[rows] * _STEP + (eight << unused))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def _words_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash and line number of every word, and each text's first line number.

    Lines are numbered through the slice; one ends at each line feed and after each text.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[1:] != space[:-1]
    edge[ends] = True
    edges = np.flatnonzero(edge)
    word = np.flatnonzero(~space[edges[:-1]])
    starts = edges[word]
    feeds = np.flatnonzero(data == 10)
    first = np.searchsorted(feeds, np.concatenate([[0], ends[:-1]])) + np.arange(len(ends))
    line = np.searchsorted(feeds, starts) + np.searchsorted(ends, starts, "right")
    return _hashes(data, starts, edges[word + 1]), line, first


def _shingles_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line number and hash of every shingle, in text order; each text's first line number."""
    hashes, line, first = _words_of(data, ends)
    hashes = np.concatenate([hashes, np.zeros(WORDS - 1, np.uint64)])
    after = np.concatenate([line, np.full(WORDS - 1, -1)])
    n = len(line)
    whole = after[WORDS - 1:] == line
    token = np.zeros(n, np.uint64)
    for i in range(WORDS):
        token = token * _STEP + hashes[i:i + n]
    # Lines with fewer words: all that they have, as if followed by empty ones.
    short = np.flatnonzero(~whole & (np.diff(line, prepend=-1) != 0))
    token[short] = 0
    for i in range(WORDS):
        token[short] = token[short] * _STEP + np.where(after[short + i] == line[short], hashes[short + i], np.uint64(0))
    whole[short] = True
    return line[whole], _mix(token[whole]), first


def _sets_of(data: np.ndarray, ends: np.ndarray, counts: np.ndarray | None = None):
    """(line, shingle) of every different shingle, in order within each line; text starts.

    With ``counts``, shingles start with their rarity, so that the rarest come first.
    """
    line, token, first = _shingles_of(data, ends)
    if counts is not None:
        rarity = (4 * np.log2(np.maximum(counts, 1))).astype(np.uint64) << np.uint64(64 - _RARITY_BITS)
        token = rarity[token & np.uint64(COUNTERS - 1)] | (token >> np.uint64(_RARITY_BITS))
    # Lines are in order already; few of them are in a slice, which makes the second sort cheap.
    dense = np.cumsum(np.diff(line, prepend=line[:1]) != 0)
    order = np.argsort(token)
    order = order[np.argsort(dense[order].astype(np.min_scalar_type(dense.max(initial=0))), kind="stable")]
    line, token = line[order], token[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (line[1:] != line[:-1])
    return line[new], token[new], first


def shingle_counts(df: DataFrame, text: str) -> np.ndarray:
    """How often shingles occur, in a fixed number of counters that they share by hash.

    The counts only order shingles, so shared counters cost time and never a match.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, ends, data in byte_slices(batch.column(0), _SLICE):
                slots = (_shingles_of(data, ends)[1] & np.uint64(COUNTERS - 1)).astype(np.int64)
                total += np.bincount(slots, minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["slot", "n"])

    summed = df.select(text).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counts, rows = np.zeros(COUNTERS, np.uint32), summed.toPandas()
    counts[rows["slot"].to_numpy(np.int64)] = np.minimum(rows["n"], 2 ** 32 - 1)
    return counts


def _index(df: DataFrame, key: str, text: str, counts: np.ndarray) -> DataFrame:
    """(id, line, same, size, prefix) of each line: ``same`` is equal for equal shingle sets."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ends, data in byte_slices(batch.column(1), _SLICE):
                line, token, first = _sets_of(data, ends, counts)
                starts = np.flatnonzero(np.diff(line, prepend=-1))
                size = np.diff(starts, append=len(line))
                same = np.add.reduceat(_mix(token), starts) if len(starts) else token
                prefix = size - (NUM * size + DEN - 1) // DEN + 1
                place = np.arange(len(line)) - np.repeat(starts, size)
                head = token[place < np.repeat(prefix, size)].view(np.int64)
                number = line[starts]
                of = np.searchsorted(first, number, "right") - 1
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(of + row)), pa.array((number - first[of]).astype(np.int32)),
                     pa.array(same.view(np.int64)), pa.array(size.astype(np.int32)),
                     pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32),
                                              pa.array(head))], ["id", "line", "same", "size", "prefix"])

    return df.select(F.col(key).cast("long").alias("id"), text).mapInArrow(
        lines, "id long, line int, same long, size int, prefix array<long>")


def _sets(df: DataFrame) -> DataFrame:
    """(id, line, tokens): whole shingle sets of lines; ``df`` has id, text, line numbers first."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, data = [], []
            for key, text, wanted in zip(*batch.columns[:3]):
                parts = (text.as_py() or "").split("\n")
                # Rows that share a key may have fewer lines than the one that was listed.
                for n in wanted.as_py() or ():
                    if n < len(parts):
                        at.append((key.as_py(), n))
                        data.append(parts[n].encode())
            if not at:
                continue
            line, token, _ = _sets_of(np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data]))
            bounds = np.searchsorted(line, np.arange(len(data) + 1))
            yield pa.record_batch(
                [pa.array([i for i, _ in at], pa.int64()), pa.array([n for _, n in at], pa.int32()),
                 pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(token.view(np.int64)))],
                ["id", "line", "tokens"])

    return df.mapInArrow(sets, "id long, line int, tokens array<long>")


def _enough(shared: Column, sizes: Column) -> Column:
    """Whether ``shared`` shingles make two sets of ``sizes`` in all similar enough."""
    return (DEN + NUM) * shared >= NUM * sizes


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, line) of each pair's later line ``y`` whose whole set is similar to that of ``x``."""
    x, y = sets.alias("x"), sets.alias("y")
    found = (pairs.join(x, (F.col("x_id") == F.col("x.id")) & (F.col("x_line") == F.col("x.line")))
             .join(y, (F.col("y_id") == F.col("y.id")) & (F.col("y_line") == F.col("y.line"))))
    return found.where(_enough(F.size(F.array_intersect("x.tokens", "y.tokens")),
                               F.size("x.tokens") + F.size("y.tokens"))
                       ).select(F.col("y_id").alias("id"), F.col("y_line").alias("line")).distinct()


def first_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, line) of every line with a word that matches no earlier one.

    Lines are in order of key and line number.  Of equal shingle sets only the first goes
    on.  A line goes if a similar one came before it, whether that one itself stays or not.
    """
    lines = _index(df, key, text, shingle_counts(df, text)).where("id is not null")
    firsts = lines.groupBy("same").agg(F.min(F.struct("id", "line", "size", "prefix")).alias("first"))
    # Shuffled rows take less room where the token, which doesn't compress, stands next to the id.
    tokens = firsts.select("first.id", "first.line", "first.size", F.posexplode("first.prefix").alias("place", "token")
                           ).select("token", "id", "line", "size", "place")
    # Every line has a shingle in place 0; of the others, only shared ones are of use.
    counted = tokens.repartition("token").withColumn("n", F.count("*").over(W.partitionBy("token")))
    places = stored(counted.where("n > 1 or place = 0").withColumn(
        "lead", F.min(F.struct("id", "line", "place")).over(W.partitionBy("token", "size"))), "lines")
    shared = places.where("n > 1").drop("n")
    wanted = shared.groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("wanted"))
    # A left join here and in ``dedup_lines`` lets both read one shuffle of the texts.
    # So all columns take part in it, used or not.
    listed = df.join(wanted, df[key] == wanted["_id"], "left").select(
        wanted["_id"].alias("_0"), df[text].alias("_1"), wanted["wanted"].alias("_2"),
        *[df[c].alias(f"_{n}") for n, c in enumerate(df.columns, 3) if c not in (key, text)])
    sets = _sets(listed).dropDuplicates(["id", "line"])

    # Variants of one line are many, and similar to their first.  Each is compared with that
    # one alone, and only those that differ from it are paired with all earlier lines.
    led = shared.where((F.struct("id", "line") != F.struct("lead.id", "lead.line"))
                       & _enough(F.col("size") - F.greatest("place", "lead.place"), 2 * F.col("size"))).select(
        F.col("lead.id").alias("x_id"), F.col("lead.line").alias("x_line"),
        F.col("id").alias("y_id"), F.col("line").alias("y_line")).distinct()
    variants = _confirmed(led, sets)
    a, b = shared.alias("a"), shared.join(variants, ["id", "line"], "left_anti").alias("b")
    # At the first shingle they share, only what comes after can be shared too.
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    pairs = a.join(b, (F.col("a.token") == F.col("b.token"))
                   & (F.struct("a.id", "a.line") < F.struct("b.id", "b.line"))
                   & (F.struct("a.id", "a.line") != F.struct("b.lead.id", "b.lead.line"))
                   & (DEN * F.col("a.size") >= NUM * F.col("b.size"))
                   & (DEN * F.col("b.size") >= NUM * F.col("a.size"))
                   & _enough(most, F.col("a.size") + F.col("b.size"))).select(
        F.col("a.id").alias("x_id"), F.col("a.line").alias("x_line"),
        F.col("b.id").alias("y_id"), F.col("b.line").alias("y_line")).distinct()
    later = variants.union(_confirmed(pairs, sets))
    return places.where("place = 0").select("id", "line").join(later, ["id", "line"], "left_anti")


def dedup_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take repeated lines out of every text and add ``n_lines`` and ``n_removed``.

    Lines without a word stay.  A text that loses all its lines becomes empty.  Null texts stay null, with no lines, and
    texts without a key stay whole.  Rows that share a key keep a line number if one of them does.
    """
    firsts = first_lines(df, key, text).groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("_first"))
    lines = F.split(F.col(text), "\n")
    stays = F.coalesce("_first", F.array().cast("array<int>"))
    kept = F.when(F.col(key).isNull(), lines).otherwise(
        F.filter(lines, lambda line, i: F.array_contains(stays, i) | ~line.rlike(_JUDGED)))
    columns = [F.array_join("_kept", "\n").alias(c) if c == text else F.col(f"`{c}`")
               for c in df.columns if c not in ("n_lines", "n_removed")]
    return df.join(firsts, df[key] == firsts["_id"], "left").withColumn("_kept", kept).select(
        *columns, F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).alias("n_removed"))


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
