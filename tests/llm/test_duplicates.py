"""SimHash groups, line dedup and suffix dedup against brute force on made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

from peerbook.llm import line_dedup, simhash, suffix_dedup
from peerbook.llm.components import connected_components


def _fingerprint(text):
    ws = (text or "").encode().lower().split()
    hs = [xxhash.xxh64_intdigest(b" ".join(ws[i:i + 4]), 42) for i in range(max(1, len(ws) - 3))] if ws else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hs) > len(hs))


def test_simhash_groups(documents, texts, nothing):
    fps, group = [_fingerprint(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(fps) if (a ^ b).bit_count() <= 4) for a in fps]
    got = {r.id: (r.fp % 2 ** 64, r.component) for r in simhash.near_duplicates(documents).collect()}
    assert got == dict(enumerate(zip(fps, group)))
    assert simhash.near_duplicates(nothing).count() == 0


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60), (60, 61), (60, 61)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 60: 60, 61: 60}


def test_repeated_lines(documents, texts, nothing):
    earlier, by_shingle, gone = [], defaultdict(set), set()
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            ws = re.findall(r"[^\x20\x09-\x0D]+", line)
            own = set(zip(*[ws[k:] for k in range(5)])) or {tuple(ws)} - {()}
            near = {j for s in own for j in by_shingle[s]}
            if any(len(own & earlier[j]) >= 0.8 * len(own | earlier[j]) for j in near):
                gone.add((i, n))
            for s in own:
                by_shingle[s].add(len(earlier))
            earlier.append(own)
    want = {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone)
            for i, t in enumerate(texts)}
    out = line_dedup.dedup_lines(documents)
    assert {r.doc_id: r.text for r in out.collect()} == want and len(gone) > 20
    assert out.columns[:5] == documents.columns and line_dedup.dedup_lines(nothing).count() == 0


def test_repeated_short_lines(spark):
    # Made-up lines.
    rows = [(1, "Read more\nRead more now\n\nHome"), (2, "Home\n Read  more \n\nmore Read\none two three four"),
            (3, "one two three four\none two three four five\nHome"), (4, "Home")]
    out = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in out} == {
        1: (rows[0][1], 4, 0), 2: ("\nmore Read\none two three four", 5, 2), 3: ("one two three four five", 3, 2),
        4: ("", 1, 1)}


def test_repeated_strings(documents, texts, nothing):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    want = {}
    for n, d in enumerate(data):
        out = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                out[i:i + 200] = True
        runs = int((np.diff(out.astype(int), prepend=0) == 1).sum())
        want[n] = (len(d), int(out.sum()), runs, bytes(b for b, gone in zip(d, out) if not gone))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in suffix_dedup.remove_repeats(documents).collect()}
    assert got == want
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_merged_runs_are_sorted_and_know_their_prefixes():
    r = np.random.default_rng(3)
    runs = [[bytes(r.integers(0, 2, suffix_dedup.ENTRY, np.uint8)) for _ in range(n)] for n in (5, 1, 9, 0, 4)]
    got = list(suffix_dedup.merged([suffix_dedup.front_coded(x) for x in runs]))
    assert [e for _, e, _ in got] == sorted(e for x in runs for e in x)
    assert all(n == suffix_dedup.shared(a[1], e, 0) for a, (n, e, _) in zip(got, got[1:]))
