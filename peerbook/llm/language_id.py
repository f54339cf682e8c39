"""Language identification with one Bloom filter for all languages.

The filter is bit-sliced: each slot holds a mask with one bit per language, so looking an
n-gram up gives every language whose profile contains it.  A text's language is the one
with the most n-grams found, after taking off the hits that a filter this full gives by
chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from peerbook.llm.common import byte_slices, read_table

SAMPLE = 4_000      # about so many labelled texts of each language are learned from
PROFILE = 30_000    # most frequent n-grams that a language's profile may hold
SHARE = 0.25        # an n-gram is in a profile at this share of its highest rate or more
SLOT_BITS = 20
UNKNOWN = "und"
_SLICE = 2_000_000

#: Bytes as they are compared: ASCII other than letters counts as a space.
_FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def _ngrams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of lower-cased texts as numbers, and which of them count.

    None reaches into the next text, and none begins with two spaces.
    """
    b = np.concatenate([_FOLD[data], np.full(3, 32, np.uint8)]).astype(np.uint32)
    grams = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    counts = (b[1:-2] != 32)
    for back in (1, 2, 3):
        last = ends - back
        counts[last[(last >= 0) & (last < len(counts))]] = False
    return grams, counts


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each n-gram in the filter."""
    shift = np.uint32(32 - SLOT_BITS)
    first = (grams * np.uint32(2654435761)) >> shift
    return first, ((grams ^ (grams >> np.uint32(15))) * np.uint32(2246822519)) >> shift


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        for row, ends, data in byte_slices(batch.column(1), _SLICE):
            grams, counts = _ngrams(data, ends)
            text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            here = langs[row:row + len(ends)]
            for lang in set(here):
                of = counts & (here == lang)[text]
                gram, n = np.unique(grams[of], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(gram), pa.string()),
                                       pa.array(gram.astype(np.int64)), pa.array(n)],
                                      ["lang", "gram", "n"])


class LanguageFilter:
    """The learned filter: masks per slot, and the languages by bit, most common first.

    Every 64 languages have a mask of their own.
    """

    def __init__(self, profiles: dict[str, np.ndarray]) -> None:
        self.languages = list(profiles)
        self.masks, self.by_chance = [], []
        for at in range(0, len(profiles), 64):
            some = list(profiles.values())[at:at + 64]
            mask = np.zeros(1 << SLOT_BITS, np.min_scalar_type((1 << len(some)) - 1))
            for bit, grams in enumerate(some):
                for slots in _slots(grams.astype(np.uint32)):
                    mask[slots] |= mask.dtype.type(1 << bit)
            self.masks.append(mask)
            self.by_chance += [np.mean(mask >> mask.dtype.type(b) & mask.dtype.type(1)) ** 2 for b in range(len(some))]

    def scores(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per text and language, the n-grams found beyond those expected by chance."""
        grams, counts = _ngrams(data, ends)
        first, second = _slots(grams)

        def totals(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            return np.diff(sums[np.concatenate([[0], ends])])

        n, hits = totals(counts), []
        for at, mask in enumerate(self.masks):
            found, one = mask[first] & mask[second], mask.dtype.type(1)
            found[~counts] = 0
            hits += [totals(found >> mask.dtype.type(b) & one) for b in range(min(64, len(self.languages) - 64 * at))]
        return np.stack([np.maximum(0, (h - p * n) / (1 - p)) for h, p in zip(hits, self.by_chance)], 1)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang",
          sample: int = SAMPLE) -> LanguageFilter:
    """Learn a filter for all languages of the rows with a text and a non-null language.

    Learns from about ``sample`` texts of each language, picked by a hash of the text, so
    what reaches the driver is bounded by the number of languages times ``PROFILE``.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().orderBy(F.desc("count"), lang).collect()}
    if not sizes:
        return LanguageFilter({})
    rate = F.coalesce(*[F.when(F.col(lang) == k, F.lit(sample / n)) for k, n in sizes.items()], F.lit(0.0))
    picked = rows.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < rate * 1_000_000)
    counts = (picked.select(F.col(lang).alias("lang"), F.lower(F.col(text)).alias("text"))
              .mapInArrow(_count_ngrams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rates = counts.withColumn("rate", F.col("n") / F.sum("n").over(W.partitionBy("lang")))
    ranked = (rates.withColumn("top", F.max("rate").over(W.partitionBy("gram")))
              .where((F.col("rate") >= SHARE * F.col("top")) & (F.col("n") > 1))
              .withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))))
    profile = ranked.where(F.col("rank") <= PROFILE).select("lang", "gram").toPandas()
    return LanguageFilter({k: profile["gram"][profile["lang"] == k].to_numpy(np.int64) for k in sizes})


def identify(df: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the winner's part of all languages' hits) to every row.

    A text that is null or has no letter is ``und`` with score 0.  A text too short for any
    known n-gram gets the most common language, with score 0.
    """
    languages = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for _, ends, data in byte_slices(batch.column("_lower"), _SLICE):
                s = model.scores(data, ends) if model.languages else np.zeros((len(ends), 1))
                best.append(s.argmax(1))
                score.append(s.max(1) / np.maximum(s.sum(1), 1e-9))
            out = batch.drop_columns(["_lower", "_letter"])
            letter = batch.column("_letter").to_numpy(zero_copy_only=False)
            best = np.where(letter, np.concatenate([*best, np.zeros(0, int)]), len(model.languages))
            score = np.where(letter, np.concatenate([*score, np.zeros(0)]), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(languages[best.astype(int)], pa.string()), pa.array(score)],
                [*out.schema.names, "lang_pred", "score"])

    kept = df.drop("lang_pred", "score")
    schema = kept.schema.add("lang_pred", "string").add("score", "double")
    letter: Column = F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False))
    return kept.select("*", F.lower(F.col(text)).alias("_lower"), letter.alias("_letter")
                       ).mapInArrow(predict, schema)


def held_out(key: Column) -> Column:
    """One row in five, by its key: never learned from, so that accuracy can be measured."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id")))
    model = learn(docs.where("not held_out"))
    # The texts go to the tasks once, lower-cased; the rest of a row is a few bytes.
    named = identify(docs.select("doc_id", "held_out", "text"), model)
    return named.select("doc_id", "held_out", "lang_pred", "score")
