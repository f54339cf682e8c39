"""Review jobs: scoring current reviews, CSV bulk import, and a learned sentiment model.

The sentiment model is a Spark ML pipeline (tokenizer, word and bigram
hashing, IDF, multinomial logistic regression) trained on the labelled
upload file.  Training and scoring run distributed; the fitted model is
saved so the review stream can load it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbook import schemas
from peerbook.operators import reviews
from peerbook.plans import jobs
from peerbook.session import run_dir
from peerbook.sources import tables

HOLD_OUT_EVERY = 5


def score_reviews(spark: SparkSession, data_dir: str, score=reviews.keyword_score) -> DataFrame:
    """Every current review with non-empty text, labelled by the scorer."""
    return reviews.score_current(tables.review_changes(spark, data_dir), score)


def import_review_csv(spark: SparkSession, csv_path: str, as_of: str = jobs.DEFAULT_AS_OF,
                      target: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows to insert, refused rows) from an uploaded review CSV with a ``comment,label`` header.

    Quoted fields may hold commas, quotes and newlines; the schema is declared.  A quoted
    empty comment stays an empty text, and only a missing one is null.
    """
    uploads = (spark.read.schema(schemas.REVIEW_CSV).option("header", True)
               .option("multiLine", True).option("nullValue", "\u0000").option("escape", '"').option("encoding", "UTF-8")
               .csv(csv_path))
    rows, refused = reviews.conform_uploads(uploads, jobs.as_of_ms(as_of))
    return reviews.insert_absent_reviews(rows, target), refused


# ---------------------------------------------------------------------------
# Sentiment model
# ---------------------------------------------------------------------------


def training_rows(uploads: DataFrame) -> DataFrame:
    """Labelled uploads usable for training: non-empty comment, label POS/NEG/NEU after trim+upper."""
    label = F.upper(F.trim("label"))
    return (uploads.where((F.length(F.trim("comment")) > 0) & label.isin(*reviews.LABELS))
                   .select("line_no", F.col("comment").alias("text"), label.alias("label")))


def sentiment_pipeline(seed: int = 7) -> Pipeline:
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False,
                         toLowercase=True)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    merged = SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="features")
    index = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                            regParam=0.05, maxIter=100)
    return Pipeline(stages=[tok, bigrams, merged, tf, idf, index, lr])


def train_sentiment(uploads: DataFrame, seed: int = 7) -> tuple[PipelineModel, float]:
    """Fit on lines whose ``line_no`` is not a multiple of 5; accuracy on the others."""
    rows = training_rows(uploads)
    held = F.col("line_no") % HOLD_OUT_EVERY == 0
    model = sentiment_pipeline(seed).fit(rows.where(~held))
    scored = model.transform(rows.where(held))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label_index")).cast("double"))).first()[0]
    return model, float(acc or 0.0)


def apply_sentiment(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Label ``texts`` (``review_id``, ``text``) with the model: sentiment and confidence."""
    labels = model.stages[-2].labelsArray[0]
    to_label = IndexToString(inputCol="prediction", outputCol="sentiment", labels=labels)
    out = to_label.transform(model.transform(texts))
    return out.select("review_id", "sentiment",
                      F.array_max(vector_to_array("probability")).alias("confidence"))


def review_sentiment_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Current reviews labelled POS, NEG or NEU by a model learned from the upload file."""
    model, accuracy = train_sentiment(tables.review_uploads(spark, data_dir))
    model_dir = model_dir or run_dir(spark, "sentiment-model")
    model.write().overwrite().save(model_dir)
    spark.createDataFrame([(accuracy,)], "held_out_accuracy double") \
         .write.mode("overwrite").json(f"{model_dir}/_quality")
    cur = reviews.current_reviews(tables.review_changes(spark, data_dir))
    texts = (cur.select("review_id", F.col("image")["review"].alias("text"))
                .where(F.length("text") > 0))
    return apply_sentiment(model, texts)
