"""Mix a corpus to target weights when membership in its domains is only known softly.

A classifier learned from labelled texts gives every document a probability for each
domain.  Projected gradient descent then finds document rates (how often to use each)
whose expected tokens per domain come as near as possible to the targets.  Documents with
nearly equal probabilities share a rate, so Spark sums the corpus once, into a table of
bounded size, and every step of the descent runs over that.
"""

from __future__ import annotations

from math import comb

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbook.llm.common import cut, read_table, words

SAMPLE = 10_000     # about so many labelled texts are learned from
FEATURES = 1 << 15
ROWS = 4_096        # labelled texts in a partition, about
CELLS = 20_000      # at most so many groups of documents have rates of their own
NEAR = 1e-5         # rates are right to this part of all tokens
#: Weights of the labelled classes in a training corpus.
TARGETS = {"good": 0.96, "low_quality": 0.03, "toxic": 0.01}


class DomainModel:
    """A text classifier and the names of its classes."""

    def __init__(self, model: LogisticRegressionModel | None, domains: list[str]) -> None:
        self.model, self.domains = model, domains


def _features(df: DataFrame, text: str) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_features").transform(
        df.withColumn("_words", words(F.lower(F.col(text)))))


def learn_domains(labelled: DataFrame, text: str = "text", domain: str = "domain",
                  sample: int = SAMPLE) -> DomainModel:
    """Learn from about ``sample`` rows of ``labelled``, picked by a hash of their text."""
    rows = labelled.where(F.col(domain).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(domain).count().orderBy(domain).collect()}
    names = list(sizes)
    if len(names) < 2:
        return DomainModel(None, names)
    share = min(1.0, sample / sum(sizes.values()))
    picked = rows.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000)
    number = F.coalesce(*[F.when(F.col(domain) == name, F.lit(float(i))) for i, name in enumerate(names)])
    # A few partitions: every step of the fit reads them all.
    train = cut(_features(picked, text).select("_features", number.alias("_label"))
                .repartition(1 + min(sample, sum(sizes.values())) // ROWS))
    fit = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                             regParam=0.003, maxIter=40)
    return DomainModel(fit.fit(train), names)


def memberships(df: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (words) and ``membership``, the probability of each domain."""
    n = F.size(words(F.col(text))).cast("long")
    if model.model is None:
        return df.select("*", n.alias("n_tokens"), F.array(*[F.lit(1.0) for _ in model.domains]).alias("membership"))
    scored = model.model.transform(_features(df, text))
    return scored.select(*[F.col(f"`{c}`") for c in df.columns], F.size("_words").cast("long").alias("n_tokens"),
                         vector_to_array("probability").alias("membership"))


def grid(domains: int) -> int:
    """The finest grid on which rounded probabilities of ``domains`` have at most CELLS values.

    Rounded ones add up to within half a step for each domain, so those sums count too.
    """
    def cells(parts: int) -> int:
        return sum(comb(parts + off + domains - 1, domains - 1)
                   for off in range(-(domains // 2), domains // 2 + 1) if parts + off >= 0)

    parts = 1
    while domains > 1 and parts < 1_000 and cells(parts + 1) <= CELLS:
        parts += 1
    return parts


def descend(tokens: np.ndarray, targets: np.ndarray, most: float, near: float = NEAR) -> np.ndarray:
    """Rates from 0 to ``most`` whose token totals fit ``targets`` best, by least squares.

    ``tokens`` has a row for each group of documents and a column for each domain.  The
    descent is accelerated, starts from a rate of 1 and goes on until the projected gradient
    proves that no rates come nearer by more than ``near``, as a part of all tokens.
    """
    rates = np.full(len(tokens), min(1.0, most))
    size = np.sqrt(tokens.sum(1))
    used = size > 0
    if not used.any():
        return rates
    scale = max(tokens.sum(), targets.sum())
    a, top = tokens[used] / size[used, None] / np.sqrt(scale), most * size[used] / np.sqrt(scale)
    goal, steepest = targets / scale, np.linalg.eigvalsh(a.T @ a)[-1]
    now = at = rates[used] * size[used] / np.sqrt(scale)
    speed = 1.0
    while True:
        new = np.clip(at - a @ (at @ a - goal) / steepest, 0, top)
        gradient = steepest * np.linalg.norm(at - new)
        if gradient * np.linalg.norm(top) <= near ** 2 / 2 or not (new != at).any():
            break
        if (at - new) @ (new - now) > 0:
            speed = 1.0  # it overshot
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        now, at, speed = new, new + (speed - 1) / faster * (new - now), faster
    rates[used] = new / size[used] * np.sqrt(scale)
    return rates


def fit_rates(members: DataFrame, targets: np.ndarray, most: float = 20.0) -> tuple[DataFrame, float]:
    """``members`` with a ``rate`` from 0 to ``most``, and how far the totals are from ``targets``.

    Documents whose rounded memberships are equal share a rate.  The tokens that they give to
    each domain are summed from the exact memberships.
    """
    k = len(targets)
    parts = grid(k)
    cell = F.array_join(F.transform("membership", lambda p: F.round(p * parts).cast("int")), " ")
    cells = members.groupBy(cell.alias("_cell")).agg(
        *[F.sum(F.col("n_tokens") * F.col("membership")[i]) for i in range(k)]).orderBy("_cell").collect()
    tokens = np.array([c[1:] for c in cells], float).reshape(-1, k)
    rates = descend(tokens, targets, most)
    table = members.sparkSession.createDataFrame(
        [(c[0], float(r)) for c, r in zip(cells, rates)], "_cell string, rate double")
    off = np.abs(rates @ tokens - targets).sum() / max(1.0, targets.sum())
    return members.withColumn("_cell", cell).join(F.broadcast(table), "_cell").drop("_cell"), float(off)


def copies(rate: Column, key: Column) -> Column:
    """Whole copies of a document: the rate rounded up or down by a hash of its key."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.floor(rate + F.coalesce(chance, F.lit(0.5))).cast("int")


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(text, domain) of about ``sample`` documents that have quality and toxicity labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(
        F.col("quality") == 1, "good")
    share = min(1.0, sample / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(
        F.broadcast(picked.select("doc_id", domain.alias("domain"))), "doc_id")


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], most: float,
        key: str = "doc_id") -> DataFrame:
    """(key, n_tokens, membership, rate, n_copies, off_target) for every document.

    ``weights`` are the domains' parts of all tokens after mixing.  With ``most`` at 1
    documents are only ever left out, and the most wanted domain is kept whole; otherwise
    the corpus keeps its size.  ``off_target`` is the same for all: how far the expected
    totals stay from what was asked, as a part of all tokens.  Null and empty texts have no
    tokens.  Rows that share a key get the same number of copies if their rates are equal.
    With no labelled domain to go by, every rate is 1.
    """
    model = learn_domains(labelled)
    members = cut(memberships(docs.select(key, "text"), model).drop("text"))
    if not model.domains:
        return members.select("*", F.lit(1.0).alias("rate"), F.lit(1).alias("n_copies"), F.lit(0.0).alias("off_target"))
    have = np.array(members.agg(*[F.coalesce(F.sum(F.col("n_tokens") * F.col("membership")[i]), F.lit(0.0))
                                  for i in range(len(model.domains))]).first(), float)
    want = np.array([weights.get(d, 0.0) for d in model.domains])
    want /= max(want.sum(), 1e-12)
    if most <= 1:  # no domain can give more than it has
        top = int(want.argmax())
        targets = np.minimum(want * have[top] / max(want[top], 1e-12), have)
    else:
        targets = want * have.sum()
    rated, off = fit_rates(members, targets, most)
    return rated.select(*members.columns, "rate", copies(F.col("rate"), F.col(key)).alias("n_copies"),
                        F.lit(off).alias("off_target"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's domain memberships, rate and copies for the target weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mix(docs, labelled_texts(docs, read_table(spark, data_dir, "labels")), TARGETS, most=20.0)
