"""Quality rules whose cutoffs come with a guarantee on how many good texts they reject.

Each rule compares one measure of a text with a cutoff.  Cutoffs are chosen per
stratum on labelled texts: a cutoff is certified only if an exact binomial bound shows
that the rule rejects at most ``RISK`` of the good texts, at an error level divided by
the number of strata and rules tested (Bonferroni).  Within one rule the candidates are
tested from the most lenient on, up to the first that fails, which needs no further
correction.  Strata with too few good labels to certify anything alone are tested as one
pool; the guarantee then holds for the good texts of the pool together, in the mix that its
labels have.  A pool that is still too small has no cutoffs, nor has a stratum without any
good label: only the base checks reject texts there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from peerbook.llm.common import cut, read_table, words

RISK = 0.02         # share of good texts that one rule may reject; 286 labels can certify it in 4 strata
ERROR = 0.05        # chance that any certified cutoff breaks its promise
#: Rules by name: the measure per thousand, and its candidate cutoffs, most lenient first.
LADDER = [900, 800, 700, 600, 500, 400, 300, 250, 200, 150, 120, 100, 80, 60, 50, 40, 30, 20, 15, 10]
RULES = {
    "symbols": "1000 * n_symbols / word_chars",
    "repeated_lines": "1000 * n_dup_lines / n_lines",
    "repeated_words": "1000 * n_repeat_words / n_words",
    "capitals": "1000 * n_upper / word_chars",
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(ws: Column) -> Column:
    """Number of words inside three-word windows that a text holds twice or more.

    Windows are sorted by a 64-bit hash, so equal ones become neighbours; the places
    of repeated ones then each add the words that the one before hasn't covered.
    """
    def windows(w):
        return F.slice(F.transform(w, lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))),
            1, F.greatest(F.size(w) - 2, F.lit(0)))

    def repeated(s):
        return F.transform(
            F.filter(F.transform(s, lambda x, k: F.struct(
                x["i"].alias("i"), ((x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"]))
                .alias("twice"))), lambda x: x["twice"]), lambda x: x["i"])

    def covered(p):
        return F.aggregate(p, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
                           lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(3))).alias("n"),
                                                 i.alias("last")), lambda a: a["n"])

    return covered(F.array_sort(_let(F.sort_array(_let(ws, windows)), repeated)))


def measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use, over the whole text; a null text counts as empty."""
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: F.length(F.translate(x, " \t\n\x0b\f\r", "")) > 0)
    return df.select(
        "*", F.length(F.translate(t, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(t) - F.length(F.translate(t, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.length(t) - F.length(F.translate(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("n_upper"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (
            F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("_lines"),
        _let(words(t), lambda w: F.struct(F.size(w).cast("long").alias("n"),
                                          _repeated_words(w).alias("rep"))).alias("_words"),
    ).select("*", F.col("_lines.n").alias("n_lines"), F.col("_lines.dup").alias("n_dup_lines"),
             F.col("_words.n").alias("n_words"), F.col("_words.rep").alias("n_repeat_words")
             ).drop("_lines", "_words")


def base_failed() -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _chance_of_at_most(k: Column, n: Column, p: float) -> Column:
    """Exact P(X <= k) of a binomial X of n trials at rate p, summed in logarithms."""
    start = n * F.log1p(F.lit(-p))
    odds = F.log(F.lit(p / (1 - p)))
    step = F.struct(start.alias("log"), F.exp(start).alias("sum"))

    def add(a, j):
        log = a["log"] + F.log((n - j + 1) / j) + odds
        return F.struct(log.alias("log"), (a["sum"] + F.exp(log)).alias("sum"))

    return F.when(k > n * p, F.lit(1.0)).otherwise(F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        step, add, lambda a: a["sum"]))


def certified_cutoffs(good: DataFrame, stratum: str, risk: float = RISK,
                      error: float = ERROR) -> DataFrame:
    """(stratum, rule, cutoff, pooled): the strictest certified cutoff of each rule and stratum.

    ``good`` holds the measures of labelled good texts.  All candidates are counted in
    one aggregation; its result has a row per stratum.  Which strata are ``pooled`` depends on
    their numbers of texts alone, so it doesn't favour any cutoff.
    """
    counts = good.groupBy(F.col(stratum).alias("stratum")).agg(
        F.count("*").alias("n"),
        *[F.count_if(F.expr(m) > c).alias(f"{name}_{c}") for name, m in RULES.items() for c in LADDER])
    # Fewer texts than this can't certify a cutoff, even if none of them exceeds it.
    least = F.log(error / (len(RULES) * F.count("*").over(W.partitionBy()))) / F.log1p(F.lit(-risk))
    groups = counts.withColumn("pooled", F.col("n") < least).groupBy(
        "pooled", F.when(~F.col("pooled"), F.col("stratum")).alias("alone")).agg(
        F.collect_list("stratum").alias("strata"),
        *[F.sum(c).alias(c) for c in counts.columns if c != "stratum"])
    tested = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(-c).alias("order"),
                                F.col(f"{name}_{c}").alias("k")) for name in RULES for c in LADDER])
    level = error / (F.count("*").over(W.partitionBy("rule", "order")) * len(RULES))
    passed = _chance_of_at_most(F.col("k"), F.col("n"), risk) <= F.col("level")
    so_far = W.partitionBy("strata", "rule").orderBy("order")
    return (groups.select("strata", "pooled", "n", F.explode(tested).alias("t")).select("strata", "pooled", "n", "t.*")
            .withColumn("level", level).withColumn("passed", F.min(passed).over(so_far))
            .where("passed").groupBy("strata", "pooled", "rule").agg((-F.max("order")).alias("cutoff"))
            .select(F.explode("strata").alias("stratum"), "rule", "cutoff", "pooled"))


def apply_rules(measured: DataFrame, labels: DataFrame, key: str = "doc_id",
                stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to every row of ``measured``, a result of ``measures``.

    ``labels`` has ``key`` and ``quality`` (1: good).  A text is kept unless it fails the
    base checks or exceeds a certified cutoff of its stratum or pool.  A null stratum is one of
    its own.  Without labels only the base checks decide.
    """
    good = labels.where("quality = 1").select(F.col(key).alias("_key")).distinct()
    held = measured.join(good, measured[key] == good["_key"], "left_semi").where(~base_failed())
    cutoffs = certified_cutoffs(held.withColumn("_s", F.coalesce(F.col(stratum), F.lit(""))), "_s")
    cutoffs = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        *[F.max(F.when(F.col("rule") == name, F.col("cutoff"))).alias(f"_{name}") for name in RULES])
    broken = F.lit(False)
    for name, measure in RULES.items():
        broken = broken | F.coalesce(F.expr(measure) > F.col(f"_{name}"), F.lit(False))
    # One row per stratum; a stratum is a language or another coarse class.
    joined = measured.join(F.broadcast(cutoffs),
                           F.coalesce(F.col(stratum), F.lit("")) == F.col("_stratum"), "left")
    return (joined.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~broken)
            .drop("_stratum", *[f"_{name}" for name in RULES]))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs certified per language, or for small ones together."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    # The texts are read once; what follows works on a few numbers per document.
    measured = cut(measures(docs).drop("text"))
    return apply_rules(measured, read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
