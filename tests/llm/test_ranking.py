"""Ranked search and shared beginnings of conversations against brute force."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from peerbook.llm import prefix_trie, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _ranked(queries, texts, k):
    docs = [_terms(t) for t in texts]
    sizes = [sum(d.values()) for d in docs]
    n, total, df = sum(s > 0 for s in sizes), sum(sizes), Counter(w for d in docs for w in d)
    for query, text in queries:
        scores = [(-sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                        * (10 ** 9 * d[w] // (1000 * d[w] + 12 * (75 + 25 * s * n // total)))
                        for w, q in _terms(text).items() if d[w]), i) for i, (d, s) in enumerate(zip(docs, sizes))]
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1):
            yield query, rank, i, -score


def test_best_documents_for_many_queries(spark, documents, texts, nothing, monkeypatch):
    asked = [(i, texts[i]) for i in range(0, 60, 7)] + [(90, None), (91, ""), (92, "ÉCOLE é ß alpha1 ALPHA1"), (None, "word")]
    queries = spark.createDataFrame([*asked, asked[0]], "item_id long, text string").withColumn("slice", F.lit(1))
    want = sorted(_ranked(asked, texts, 5), key=str)
    assert sorted(map(tuple, ranked_search.rank(queries, documents, 5).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "SLICE", 10)
    monkeypatch.setattr(ranked_search, "BUNDLE", 3)
    assert sorted(map(tuple, ranked_search.rank(queries, documents, 5).collect()), key=str) == want
    assert ranked_search.rank(queries, nothing).count() == 0
    assert ranked_search.rank(queries.limit(0), documents).count() == 0


def test_rows_that_share_a_key_are_found_once(spark):
    docs = spark.createDataFrame([(1, "red blue"), (1, "red"), (None, "red"), (2, "green")], "doc_id long, text string")
    query = spark.createDataFrame([(7, "red")], "item_id long, text string")
    assert [(r["rank"], r.id) for r in ranked_search.rank(query, docs).collect()] == [(1, 1)]


def _nodes(conversations):
    """Every beginning of (id, turns) with its counts, by its members."""
    members, children = defaultdict(list), Counter()
    for i, turns in conversations:
        for d in range(len(turns) + 1):
            members[turns[:d]].append((i, len(turns)))
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for path, m in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(m) - 1) * len(path[-1].split()) if path else 0
    for path, m in members.items():
        ends = ",".join(str(i) for i, n in sorted(m) if n == len(path))
        yield (min(m)[0], len(path), min(members[path[:-1]])[0] if path else None, len(m), children[path],
               leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest())


def test_shared_beginnings(spark):
    # Made-up chat turns.
    r = np.random.default_rng(4)
    turns = ["", "yes", "no thanks", "tell me more", "why is that so"]
    talks = [(i, tuple(turns[t] for t in r.integers(0, 5, n))) for i, n in enumerate(r.integers(1, 7, 150))]
    talks += [(200 + i, ("yes",) * 3) for i in range(50)] + [(300, ("yes",) * 40), (301, ("yes",) * 40 + ("no thanks",))]
    rows = [(i, n or None, None if t == "" else "user", t or None, "x") for i, talk in talks for n, t in enumerate(talk)]
    rows = [x if x[3] else (*x[:2], "", None, "x") for x in rows]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    found = prefix_trie.conversation_turns(df)
    found = found.unionByName(spark.createDataFrame([(400, [])], found.schema))
    want = sorted(_nodes([*talks, (400, ())]), key=str)
    for shard in (100_000, 9, 1):
        assert sorted(map(tuple, prefix_trie.prefix_nodes(found, shard).collect()), key=str) == want
    assert prefix_trie.prefix_nodes(found.limit(0)).count() == 0


def test_closing_parentheses():
    r = np.random.default_rng(5)
    for n in (1, 2, 40, 3000):
        parens, depth = [], 0
        for _ in range(n):
            parens.append(int(not depth or r.random() < 0.6))
            depth += 2 * parens[-1] - 1
        parens += [0] * depth
        stack, want = [], {}
        for i, p in enumerate(parens):
            if p:
                stack.append(i)
            else:
                want[stack.pop()] = i
        assert prefix_trie.closing(np.array(parens)).tolist() == [want[i] for i in sorted(want)]
