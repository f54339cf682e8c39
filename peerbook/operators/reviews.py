"""Product reviews: current state from the change topic, scoring, CSV import, sentiment model.

Scoring is pluggable.  A scorer is either a Column function (runs natively
in the JVM, like ``keyword_score``), a plain Python ``text -> label``
function, which ``python_scorer`` wraps in an Arrow-batched pandas UDF so
it sees each text once per row, a batch at a time, or a model that is costly
to load, which ``model_scorer`` loads once per Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from peerbook.operators import changes, dedup

NEUTRAL = "NEUTRAL"
LABELS = ("POS", "NEG", "NEU")
MAX_REVIEW_CHARS = 1000

# Phrases that mark a review as negative or positive, English and Vietnamese,
# matched case-insensitively.  A small deterministic rule, used as the default
# scorer and in tests; the learned model in ``sentiment_model`` replaces it.
NEGATIVE_PHRASES = ["never answered", "slow", "rude", "appeal", "wrong", "lost", "scam",
                    "không hoàn tiền", "huỷ đơn", "hủy đơn", "lừa", "tỷ giá báo một đằng"]
POSITIVE_PHRASES = ["fast release", "smooth", "uy tín", "quay lại", "rất nhanh", "cảm ơn",
                    "replied within", "recommend"]


def _phrase_pattern(phrases: list[str]) -> str:
    import re
    return "(?i)(" + "|".join(re.escape(p) for p in phrases) + ")"


def keyword_score(text: Column) -> Column:
    """``NEG`` if any negative phrase occurs, else ``POS`` for a positive one, else NULL."""
    return (F.when(text.rlike(_phrase_pattern(NEGATIVE_PHRASES)), F.lit("NEG"))
             .when(text.rlike(_phrase_pattern(POSITIVE_PHRASES)), F.lit("POS")))


def python_scorer(fn: Callable[[str], str | None]) -> Callable[[Column], Column]:
    """Wrap a per-text Python scorer as a vectorized pandas UDF."""
    @F.pandas_udf("string")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else fn(t))
    return lambda col: score(col)


def model_scorer(load: Callable[[], Callable[[np.ndarray], np.ndarray]],
                 batch_size: int = 256) -> Callable[[Column], Column]:
    """Score with a model that labels many texts at once.

    ``load`` runs on the executors, once per Python worker, and returns a function from an
    array of texts to an array of labels; None is no label.
    """
    return predict_batch_udf(load, return_type=StringType(), batch_size=batch_size)


def current_reviews(messages: DataFrame) -> DataFrame:
    """The current image of each review: its last valid message, unless that is a delete.

    Messages count when they are JSON objects with a non-NULL image (after,
    or before for deletes).  Per review the last message by (partition,
    offset) wins; a review whose last message is a delete is absent.
    """
    dec = changes.decode_envelope(messages)
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    rows = dec.select("topic_partition", "topic_offset", "op", img.alias("image")) \
              .where(F.col("image").isNotNull()) \
              .withColumn("review_id", F.col("image")["review_id"])
    last = dedup.keep_by(rows, ["review_id"], [F.col("topic_partition"), F.col("topic_offset")])
    return last.where(F.col("op") != "d")


def score_current(messages: DataFrame, score: Callable[[Column], Column] = keyword_score) -> DataFrame:
    """Current reviews with non-empty text and the scorer's label (``NEUTRAL`` when none)."""
    cur = current_reviews(messages)
    text = F.col("image")["review"]
    return (cur.where(F.length(text) > 0)
               .select("review_id", text.alias("review"), F.col("image")["source"].alias("source"))
               .withColumn("sentiment", F.coalesce(score(F.col("review")), F.lit(NEUTRAL))))


# ---------------------------------------------------------------------------
# CSV import
# ---------------------------------------------------------------------------


def conform_uploads(uploads: DataFrame, as_of_ms: int) -> tuple[DataFrame, DataFrame]:
    """(rows shaped for the review table, refused over-long rows).

    ``review_id`` is a content-and-position hash, so rerunning the same file
    gives the same identifiers and an insert-if-absent load stays idempotent.
    """
    pos = F.monotonically_increasing_id()
    rid = F.sha2(F.concat_ws("␟", F.input_file_name(), pos.cast("string"),
                             F.coalesce("comment", F.lit("")), F.coalesce("label", F.lit(""))), 256)
    at = F.timestamp_millis(F.lit(as_of_ms))
    shaped = uploads.select(
        F.substring(rid, 1, 32).alias("review_id"), at.alias("created_at"), at.alias("updated_at"),
        F.lit("undefined").alias("product_id"), F.lit("undefined").alias("user_id"),
        F.col("comment").alias("review"), F.lit(False).alias("is_deleted"),
        F.lit("csv_upload").alias("source"), F.col("label").alias("sentiment"))
    too_long = F.coalesce(F.char_length("review") > MAX_REVIEW_CHARS, F.lit(False))
    return shaped.where(~too_long), shaped.where(too_long)


def insert_absent_reviews(rows: DataFrame, target: DataFrame | None) -> DataFrame:
    """Rows whose ``review_id`` the target does not hold yet."""
    if target is None:
        return rows
    return rows.join(target.select("review_id"), "review_id", "left_anti")
