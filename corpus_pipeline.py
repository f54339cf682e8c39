"""Prepare a document corpus for training: five stages, each over all that the last one kept.

Stages take (spark, docs, data_dir), with ``docs`` in the columns of ``documents``, and return
a table of the same columns; only the last returns packed pieces.  ``run`` writes each
stage's result as Parquet and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbook.llm import language_id, line_dedup, mixing, packing, simhash
from peerbook.llm.common import read_table, shared_folder

#: A document whose n-grams are spread over the languages more evenly than this isn't kept.
LEAST_SCORE = 0.35


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a known language; those without letters or a clear language go."""
    model = language_id.learn(docs)
    named = language_id.identify(docs, model)
    return named.where((F.col("lang_pred") != language_id.UNKNOWN) & (
        (F.col("score") >= LEAST_SCORE) | (F.col("score") == 0))).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out that nearly repeat an earlier one; documents with no words left go."""
    slim = line_dedup.dedup_lines(docs)
    kept = slim.where((F.col("n_removed") == 0) | F.col("text").rlike("[^ \\t-\\r]"))
    return kept.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                           .otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group."""
    groups = simhash.near_duplicates(docs)
    first = groups.where(F.col("id") == F.col("component")).select(F.col("id").alias("_id")).distinct()
    return docs.join(first, docs["doc_id"] == first["_id"], "left_semi")


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out as many low-quality and toxic documents as the target weights ask for."""
    labelled = mixing.labelled_texts(docs, read_table(spark, data_dir, "labels"))
    mixed = mixing.mix(docs, labelled, mixing.TARGETS, most=1.0)
    chosen = mixed.where("n_copies > 0").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(chosen, docs["doc_id"] == chosen["_id"], "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_table(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = shared_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
