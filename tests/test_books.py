"""Balances and counterparties against SQL; loads and models that run once."""

import uuid

import numpy as np
from compare import assert_same, duck
from pyspark.sql import functions as F

from peerbook import schemas
from peerbook.operators import reviews
from peerbook.plans import batch, books
from peerbook.sources import tables


def test_balance_history(spark, small_dir):
    got = books.balance_history(spark, small_dir)
    assert_same(got, duck(small_dir), books.BALANCE_SQL)
    assert all(r.opening + r.received - r.paid == r.closing for r in got.collect())


def test_counterparty_record(spark, small_dir):
    assert_same(books.counterparty_record(spark, small_dir), duck(small_dir), books.COUNTERPARTY_SQL)


def test_a_load_computes_its_rows_once(spark, small_dir, scratch):
    path, runs = f"{scratch}/bronze-{uuid.uuid4().hex}", spark.sparkContext.accumulator(0)

    @F.udf("string")
    def watched(text):
        runs.add(1)
        return text

    landing = tables.observations(spark, small_dir).select(*schemas.LANDING_COLUMNS)
    assert batch.load_bronze(landing.withColumn("batch_id", watched("batch_id")), path)
    assert runs.value == landing.count()
    stored = spark.read.schema(schemas.BRONZE).parquet(path)
    rows = stored.count()
    assert rows == batch.bronze_rows(landing).count()
    for nothing in ("false", "order_number = 'nobody'"):    # known when planned, and only when run
        assert not batch.load_bronze(landing.where(nothing), path) and stored.count() == rows


def test_a_model_is_loaded_once_per_worker(spark, scratch):
    loads = spark.sparkContext.accumulator(0)

    def load():
        loads.add(1)
        return lambda texts: np.array(["NEG" if "bad" in t else None for t in texts], dtype=object)

    texts = spark.range(0, 5000, 1, 2).select(F.concat(F.when(F.col("id") % 5 == 0, "bad ").otherwise("good "), "id").alias("text"))
    scored = texts.select("text", reviews.model_scorer(load, batch_size=100)("text").alias("label"))
    assert {tuple(r) for r in scored.groupBy(F.col("text").contains("bad"), "label").count().collect()} == {
        (True, "NEG", 1000), (False, None, 4000)}
    assert 1 <= loads.value <= 2    # 50 batches in two tasks
