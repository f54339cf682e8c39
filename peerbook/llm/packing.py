"""Pack tokenised documents into as few fixed-length training sequences as possible.

What a packing looks like depends on piece lengths alone, and there are no more of those
than tokens in a sequence.  So the driver packs a histogram of lengths, not documents: it
finds patterns of lengths that fill a sequence and how often each is used, and tasks then
deal the pieces of each length out to the pattern places in order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from peerbook.llm.common import cut, read_table

CAPACITY = 4096
END_OF_TEXT = 1
PARTS = 64              # parts that the pieces of one length are numbered in
_CACHED_WORDS = 1_000_000


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit numbers, each word tokenised once.

    Holds for tokenizers that drop white space and treat words apart.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        if len(self) > _CACHED_WORDS:
            self.clear()
            self[""] = b""
        letters = word.rstrip("!#$%&*,.;:?")
        plain = letters.lower()
        if letters.isalpha() and plain.isalpha() and "Σ" not in letters and plain != word:
            # Letters and the signs after them are tokenised apart in any case.
            ids = self[plain] + (self[word[len(letters):]] if len(letters) < len(word) else b"")
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """Cut every row's tokens, with an end token after them, into pieces of ``capacity``.

    (key, piece, start, length, ids_crc32).  A null or empty text is its end token alone.
    """
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, end = WordTokens(tokenizer), struct.pack("<I", END_OF_TEXT)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = vocabulary.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            cols = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(cols[0])), pa.array(cols[1].astype(np.int32)),
                 *map(pa.array, cols[2:])], [key, "piece", "start", "length", "ids_crc32"])

    kind = dict(df.dtypes)[key]
    return df.select(key, text).mapInArrow(
        tokenise, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def _best_two(left: np.ndarray, room: int, least: int) -> tuple[int, int] | None:
    """The two unpacked lengths whose sum is largest within ``room`` and over ``least``."""
    first = np.flatnonzero(left[:room])
    if not len(first):
        return None
    below = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(room + 1), 0))
    second = below[room - first]
    same = (second == first) & (left[first] < 2)
    second = np.where(same, below[np.maximum(first - 1, 0)], second)
    total = np.where(second > 0, first + second, 0)
    best = int(total.argmax())
    return (int(first[best]), int(second[best])) if total[best] > least else None


def packing_patterns(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """(lengths in one sequence, number of such sequences), using every piece once.

    ``counts[n]`` is the number of pieces of length n.  A sequence is filled greedily with
    the longest piece that fits; then its smallest piece makes way for two unpacked ones
    that fill the widened gap better, for as long as there are such two.  A pattern is used
    as often as the counts allow, so the work follows the number of lengths, not of pieces.
    """
    left, patterns = counts.astype(np.int64).copy(), []
    left[0] = 0
    while (lengths := np.flatnonzero(left)).size:
        bin_, gap = [], capacity
        while gap:
            fit = lengths[:np.searchsorted(lengths, gap, "right")]
            fit = fit[left[fit] > 0]
            if not len(fit):
                break
            bin_.append(int(fit[-1]))
            left[bin_[-1]] -= 1
            gap -= bin_[-1]
        while gap and len(bin_) > 1 and (two := _best_two(left, gap + bin_[-1], bin_[-1])):
            gap += bin_[-1] - sum(two)
            left[bin_.pop()] += 1
            for n in two:
                left[n] -= 1
            bin_ = sorted([*bin_, *two], reverse=True)
        more = min(left[n] // k for n, k in Counter(bin_).items())
        for n in bin_:
            left[n] -= more
        patterns.append((bin_, int(more) + 1))
    return patterns


def _places(patterns: list[tuple[list[int], int]]) -> pd.DataFrame:
    """For each length, runs of its pieces by rank, with the first one's sequence and its offset."""
    rows, used, sequence = [], Counter(), 0
    for lengths, times in patterns:
        offset = 0
        for n in lengths:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, order: str, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` up to ``capacity``.

    Sequences are filled from offset 0 without a gap.  Repeated rows are separate pieces.
    An empty table gives an empty result.
    """
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(PARTS)))
    sizes = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    # At most one row per length, and then one per length and part.
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_n")).collect():
        histogram[length] = n
    places = _places(packing_patterns(histogram, capacity))
    # A piece's length and its rank among equal lengths make one sortable number.
    starts = (places["length"].to_numpy(np.int64) << 48) + places["rank"].to_numpy(np.int64)
    sequence, offset = places["sequence"].to_numpy(np.int64), places["offset"].to_numpy(np.int64)
    rank = places["rank"].to_numpy(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("_rank").to_numpy()
            run = np.searchsorted(starts, (batch.column("length").to_numpy() << 48) + place, "right") - 1
            out = batch.drop_columns(["_rank"])
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(sequence[run] + place - rank[run]), pa.array(offset[run])],
                [*out.schema.names, "sequence_id", "offset"])

    before = sizes.select("length", "_part", (F.sum("_n").over(
        W.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before"))
    ranked = pieces.join(F.broadcast(before), ["length", "_part"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(W.partitionBy("length", "_part").orderBy(order)) - 1)
    columns = [c for c in pieces.columns if c != "_part"]
    schema = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*columns, "_rank").mapInArrow(deal, schema)


def pack_table(docs: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Tokenise the rows of ``docs`` and pack their pieces."""
    return pack(cut(token_pieces(docs, tokenizer, key)), key)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places, with the tokenizer in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_table(read_table(spark, data_dir, "documents"), tokenizer)
