"""Measures, cutoffs, languages, mixing, packing, sharding, page texts and vector search."""

import math
import os
import zlib
from collections import Counter

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from peerbook.llm import (
    language_id, main_text, mixing, packing, quality_rules, sharding, vector_search)


def test_measures_and_verdicts(documents, texts, nothing):
    labels = documents.select("doc_id", F.lit(1).alias("quality"))
    rows = quality_rules.apply_rules(quality_rules.measures(documents), labels).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        ws = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        seen = Counter(zip(ws, ws[1:], ws[2:]))
        twice = {i + k for i, w in enumerate(zip(ws, ws[1:], ws[2:])) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(ws), sum(map(len, ws)), len(twice))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(ws) < 50 or 2 * len(twice) > len(ws)) and r.kept == (not r.base_failed)
    assert quality_rules.apply_rules(quality_rules.measures(nothing), labels).count() == 0


def test_binomial_bound_is_exact(spark):
    cases = [(0, 10), (3, 400), (7, 1000), (1, 5000)]
    df = spark.createDataFrame(cases, "k long, n long")
    got = df.select(quality_rules._chance_of_at_most(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for (k, n), r in zip(cases, got):
        want = sum(math.comb(n, j) * 0.01 ** j * 0.99 ** (n - j) for j in range(k + 1))
        assert math.isclose(r.p, want, rel_tol=1e-9)


def test_small_strata_are_certified_together(spark):
    # Made-up measures; 5 of the 200 texts in "b" have 150 symbols per thousand characters.
    sizes = {"a": 400, "b": 200, "c": 150}
    rows = [(s, 150 if s == "b" and i < 5 else 0) for s, n in sizes.items() for i in range(n)]
    good = spark.createDataFrame(rows, "s string, n_symbols long").select(
        "*", *[F.lit(1000).alias(c) for c in ("word_chars", "n_lines", "n_words")],
        *[F.lit(0).alias(c) for c in ("n_dup_lines", "n_repeat_words", "n_upper")])

    def cutoffs(df):
        return {(r.stratum, r.pooled): r.cutoff
                for r in quality_rules.certified_cutoffs(df, "s").where("rule = 'symbols'").collect()}

    assert cutoffs(good) == {("a", False): 10, ("b", True): 150, ("c", True): 150}
    assert cutoffs(good.where("s != 'b'")) == {("a", False): 10}


def test_languages(spark, documents, nothing):
    # Made-up languages of few syllables.
    r = np.random.default_rng(1)
    rows = [(" ".join("".join(r.choice(s, 3)) for _ in range(30)), lang)
            for _ in range(60) for lang, s in (("aa", ["ka", "lo", "mi"]), ("bb", ["tre", "lo", "san"]))]
    df = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.learn(df.limit(60))
    assert all(x.lang == x.lang_pred and 0.5 < x.score <= 1 for x in language_id.identify(df, model).collect())
    odd = {x.doc_id: x.lang_pred for x in language_id.identify(documents, model).collect()}
    assert len(odd) == documents.count() and odd[max(odd)] == "und"
    assert language_id.identify(nothing, language_id.learn(nothing)).count() == 0


def test_seventy_languages(spark):
    # Made-up languages, each with syllables of its own.
    r = np.random.default_rng(9)
    letters = [c + v for c in "bcdfghjklmnpqrstvwxz" for v in "aeiou"]
    own = {f"l{i}": r.choice(letters, 4, replace=False) for i in range(70)}
    rows = [(" ".join("".join(r.choice(s, 3)) for _ in range(60)), lang) for lang, s in own.items() for _ in range(6)]
    df = spark.createDataFrame(rows, "text string, lang string")
    out = language_id.identify(df, language_id.learn(df)).collect()
    assert len({x.lang_pred for x in out}) == 70 and sum(x.lang == x.lang_pred for x in out) >= 0.95 * len(out)


def test_mixing_meets_targets(spark, nothing):
    rows = [(i, ("good plain words here " if i % 4 else "bad odd things there ") * (3 + i % 5)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labelled = docs.where("doc_id < 100").withColumn("domain", F.when(F.col("doc_id") % 4 == 0, "bad").otherwise("good"))
    out = mixing.mix(docs, labelled, {"good": 0.5, "bad": 0.5}, most=20.0)
    tokens = np.array(out.select([F.sum(F.col("n_tokens") * F.col("rate") * F.col("membership")[i])
                                  for i in range(2)]).first())
    assert out.count() == 402 and abs(tokens[0] / tokens.sum() - 0.5) < 0.01
    assert mixing.mix(nothing, nothing.withColumn("domain", F.col("lang")), {}, most=1.0).count() == 0


def test_small_memberships_count_in_the_mix(spark):
    # Made-up texts; two of the 300 good ones are labelled as bad, so all seem slightly bad.
    rows = [(i, "good plain words here" if i % 4 else "bad odd things there") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = docs.withColumn("domain", F.when(F.expr("doc_id % 4 = 0 or doc_id in (1, 2)"), "bad").otherwise("good"))
    model = mixing.learn_domains(labelled)
    exact = model.model.transform(mixing._features(docs, "text")).select(
        "doc_id", vector_to_array("probability")[model.domains.index("bad")].alias("bad"))
    assert 0.002 < exact.where("doc_id % 4 > 0").agg(F.max("bad")).first()[0] < 0.01
    out = mixing.mix(docs, labelled, {"good": 0.98, "bad": 0.02}, most=20.0).join(exact, "doc_id")
    bad, total = out.agg(F.sum(F.expr("n_tokens * rate * bad")), F.sum(F.expr("n_tokens * rate"))).first()
    assert abs(bad / total - 0.02) < 0.001


def test_packing_keeps_every_token(documents, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_table(documents, path).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for sequence in places.values():
        at = 0
        for offset, length in sorted(sequence):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    got = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    want = {}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for n, at in enumerate(range(0, len(ids), 4096)):
            want[i, n] = (at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
    assert got == want and packing.pack_table(nothing, path).count() == 0


def test_two_smaller_pieces_replace_one():
    counts = np.zeros(101, int)
    counts[[60, 30, 25, 15]] = 1
    assert packing.packing_patterns(counts, 100) == [([60, 25, 15], 1), ([30], 1)]


def test_shards_are_even_and_follow_the_curve(documents, nothing):
    n = documents.count()
    rows = sharding.shard_by_curve(documents, ["lang", "size"], "doc_id", shards=7).collect()
    counts = Counter(r.shard for r in rows)
    assert sum(counts.values()) == n and set(counts.values()) <= {n // 7, -(-n // 7)}
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, m in counts.items() for i in range(m)}
    assert sharding.shard_by_curve(nothing, ["lang", "size"], "doc_id").count() == 0
    cells = sorted((sharding.curve_position([x, y, z], 2), (x, y, z)) for x in range(4) for y in range(4) for z in range(4))
    assert [c for c, _ in cells] == list(range(64))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for (_, p), (_, q) in zip(cells, cells[1:]))


def test_texts_are_ordered_by_their_whole_value(spark):
    rows = [(i, f"https://a.long.prefix/{i % 16:02}") for i in range(160)]
    df = spark.createDataFrame([*rows, (999, None)], "doc_id long, source string")
    level = sharding.quantised(df, ["source"])[0]
    got = {(r.source, r.level) for r in df.select("source", level.alias("level")).collect()}
    assert got == {(f"https://a.long.prefix/{i:02}", i) for i in range(16)} | {(None, 0)}


def test_main_text():
    page = """<html><head><title>No</title><script>var a="<p>no</p>"</script></head><body class="has-sidebar">
      <header><a href="/">Home</a></header><nav><ul><li><a href="/a">Section</a></li></ul></nav>
      <div class="cookie-notice">We use cookies on this site.</div>
      <article><h1>A &amp; B</h1><p>First&nbsp;words of\n the text.<p>Short.
      <form><label>Your mail address</label><input></form>
      <section id="comments"><article><p>I liked this text a lot, and write so at length.</p></article></section></article>
      <aside><p>Other stories that you may want to read today.</p></aside><footer>&copy; Us"""
    assert main_text.main_text(page) == "A & B\nFirst words of the text.\nShort."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""


def test_main_text_of_careless_pages():
    text = "Words of an article that goes on for a while, so that nobody takes it for a label."
    for page in (f"<html><head><title>No</title><meta charset=utf-8><body><p>{text}</p>",
                 f"<head><title>No</title><p>{text}</p>",
                 f"<div><select><option>No<option>No</div><p>{text}</p>", f"<select><option>No<p>{text}</p>",
                 f"<div><noscript><div>No</div></div><p>{text}</p>", f"<button>No<p>{text}</p>",
                 f'<article class="post header-image"><p>{text}</p></article>',
                 f'<div class="related-work"><p>{text}</p></div>', f'<div class="commentary"><p>{text}</p></div>',
                 f'<p>{text}</p><div class="siteHeader"><p>{text}</p></div><div id="related-posts"><p>{text}</p></div>'):
        assert main_text.main_text(page) == text, page


def test_labels_are_those_of_the_least_cut():
    r = np.random.default_rng(8)
    for _ in range(60):
        n = 7
        edges = [(int(a), int(b), *r.integers(0, 9, 2).astype(float)) for a, b in r.integers(0, n, (14, 2)) if a != b]

        def cost(side, edges=edges):
            return sum(there * (side[a] and not side[b]) + back * (side[b] and not side[a]) for a, b, there, back in edges)

        least = min(cost([True, *(x >> i & 1 for i in range(n - 2)), False]) for x in range(1 << (n - 2)))
        side = main_text.source_side(n, edges, 0, n - 1)
        assert side[0] and not side[-1] and cost(side) == least


def test_vector_search(spark):
    r = np.random.default_rng(2)
    vectors = r.normal(0, 0.3, (300, 8)).tolist()
    vectors[5] = vectors[7] = vectors[9]
    odd = [None, [1.0, None], [float("nan")] * 8, [float("inf")] * 8]
    df = spark.createDataFrame([*enumerate(vectors), *enumerate(odd, 300)], "vec_id long, embedding array<float>")
    v = vector_search.integer_vectors(df, "vec_id", "embedding")
    m = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int)
    got = {(x.query_id, x["rank"]): (x.id, x.score) for x in vector_search.top_k(v.where("id % 5 = 0"), v, 10).collect()}
    for q in range(0, 300, 5):
        best = sorted((-int(m[i] @ m[q]), i) for i in range(300) if i != q)[:10]
        assert [got[q, k + 1] for k in range(10)] == [(i, -s) for s, i in best]
    assert len(got) == 600 and vector_search.top_k(v.limit(0), v).count() == 0


def test_rates_are_the_best_there_are():
    r = np.random.default_rng(6)
    tokens = r.dirichlet([5, 0.3, 0.05], 60) * r.integers(0, 1000, 60)[:, None]
    for share, most in (([0.96, 0.03, 0.01], 20.0), ([0.2, 0.2, 0.6], 2.0), ([0.9, 0.1, 0.0], 1.0)):
        targets = np.array(share) * tokens.sum()
        slow = np.ones(60)  # plain descent, for very long
        for _ in range(100_000):
            slow = np.clip(slow - tokens @ (slow @ tokens - targets) / np.square(tokens).sum(), 0, most)
        best = np.linalg.norm(slow @ tokens - targets)
        rates = mixing.descend(tokens, targets, most)
        assert rates.min() >= 0 and rates.max() <= most + 1e-9
        assert np.linalg.norm(rates @ tokens - targets) <= best + 1e-4 * tokens.sum()
