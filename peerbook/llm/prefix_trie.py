"""Shared beginnings of conversations: a trie of their turns, and what sharing it saves.

Conversations are sorted by their turns and cut into shards.  A shard's part of the trie is
a string of balanced parentheses, one pair for each node, in which a node's subtree lies
between its own two.  Closing parentheses are found through the least excess of each block;
counts within a subtree are differences of running totals.  Nodes that reach beyond a shard
(the shared beginnings of its first and last conversation) are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from peerbook.llm.common import cut, words

SHARD = 100_000     # different conversations in a shard, about
BLOCK = 64          # parentheses in a block
NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = ("depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, node binary, parent binary, parent_conv_id long")


def conversation_turns(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """(conv_id, turns): per conversation its turns in order, each as a digest and a number of words.

    A null turn number comes first; turns with equal numbers stand in the order of their
    digests.  A null role or text counts as empty.  Rows without a conversation form one.
    """
    who, what = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    digest = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(who), who, what).cast("binary"), 256)), 1, 16)
    row = F.struct(F.col(turn).alias("turn"), digest.alias("digest"), F.size(words(what)).cast("long").alias("n_words"))
    return df.select(F.col(conversation).alias("conv_id"), row.alias("row")).groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list("row")), lambda t: F.struct(t["digest"], t["n_words"])).alias("turns"))


def _join_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal ``key``: its turns, least id, size and the digest of its ids.

    A run may be of any length; only its running digest is kept.
    """
    names, types = ["path", "n_words", "first", "n", "ends"], [pa.list_(pa.binary()), pa.list_(pa.int64()),
                                                               pa.int64(), pa.int64(), pa.string()]
    last, run, digest, done = None, [], hashlib.sha256(), []

    def flush() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*done), types)]
        done.clear()
        return pa.record_batch(columns, names)

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.array(batch.column("key").to_pylist(), object)
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]).tolist()
        for lo, hi in zip(starts, starts[1:]):
            if keys[lo] != last:
                if run:
                    done.append((*run, digest.hexdigest()))
                last, digest = keys[lo], hashlib.sha256()
                run = [batch.column("path")[lo].as_py(), batch.column("n_words")[lo].as_py(), None, 0]
            ids = [str(i) for i in batch.column("conv_id").slice(lo, hi - lo).to_pylist() if i is not None]
            if ids:
                digest.update(((run[2] is not None) * "," + ",".join(ids)).encode())
                run[2] = int(ids[0]) if run[2] is None else run[2]
            run[3] += hi - lo
        if len(done) >= 10_000:
            yield flush()
    if run:
        done.append((*run, digest.hexdigest()))
        yield flush()


def closing(parens: np.ndarray) -> np.ndarray:
    """Where each opening parenthesis (1) of a balanced string closes (0), in opening order.

    The excess after a pair's end is the first one below that after its start.  It is
    looked for in the own block, then among the least excesses of whole blocks, joined in
    twos again and again, and last in the block so found.
    """
    excess = np.cumsum(2 * parens.astype(np.int64) - 1)
    opens = np.flatnonzero(parens)
    want = excess[opens] - 1
    height = max(0, int(np.ceil(np.log2(max(1, -(-len(parens) // BLOCK))))))
    padded = np.full(BLOCK << height, np.iinfo(np.int64).max)
    padded[:len(excess)] = excess
    blocks = padded.reshape(-1, BLOCK)
    least = [blocks.min(1)]
    while len(least[-1]) > 1:
        least.append(least[-1].reshape(-1, 2).min(1))

    out = np.full(len(opens), -1, np.int64)
    at = opens // BLOCK
    for lo in range(0, len(opens), 1 << 16):  # in parts, to bound the room for whole blocks
        part = slice(lo, lo + (1 << 16))
        hit = (blocks[at[part]] <= want[part, None]) & (np.arange(BLOCK) > (opens[part] % BLOCK)[:, None])
        out[part] = np.where(hit.any(1), at[part] * BLOCK + hit.argmax(1), -1)
    left = np.flatnonzero(out < 0)
    node, level = at[left], np.zeros(len(left), np.int64)
    climbing = np.ones(len(left), bool)
    for h in range(height):  # up, until a block to the right goes low enough
        up = np.flatnonzero(climbing)
        right = node[up] ^ 1
        found = (node[up] % 2 == 0) & (least[h][right] <= want[left[up]])
        node[up] = np.where(found, right, node[up] >> 1)
        level[up] = np.where(found, h, h + 1)
        climbing[up[found]] = False
    for h in range(height, 0, -1):  # and down again, to the first such block
        down = np.flatnonzero(level == h)
        child = 2 * node[down]
        node[down] = child + (least[h - 1][child] > want[left[down]])
        level[down] = h - 1
    for lo in range(0, len(left), 1 << 16):
        part = slice(lo, lo + (1 << 16))
        out[left[part]] = node[part] * BLOCK + (blocks[node[part]] <= want[left[part], None]).argmax(1)
    return out


def shard_nodes(paths: list[list[bytes]], n_words: list[list[int]], first: np.ndarray, n: np.ndarray,
                ends: list[str], before: int, after: int) -> dict[str, list]:
    """The nodes of one shard's trie.

    ``paths`` are its different conversations in order.  The first one shares ``before``
    turns with the shard ahead, the last one ``after`` turns with the next; -1 means that
    there is none.  Nodes on those turns hold this shard's part only and carry a digest of
    their path as ``node``; nodes under such a one carry it as ``parent``.
    """
    size = np.array([len(p) for p in paths])
    flat = np.array([t for p in paths for t in p] + [b""], object)
    start = np.concatenate([[0], np.cumsum(size)])
    # Turns that each conversation shares with the one before it.
    own = np.repeat(np.arange(len(paths)), size)
    depth = np.arange(start[-1]) - start[own]
    ahead = np.where((own > 0) & (depth < size[own - 1]), start[own - 1] + depth, len(flat) - 1)
    differs = np.flatnonzero(flat[:-1] != flat[ahead])
    common = np.minimum(size, np.concatenate([[0], size[:-1]]))
    row, at = np.unique(own[differs], return_index=True)
    common[row] = depth[differs[at]]
    common[0] = -1  # the first one opens the root too
    # Close what the last conversation had beyond the shared turns, open what this one adds.
    close_by = np.concatenate([[0], size[:-1] - common[1:], [size[-1] + 1]])
    open_by = np.concatenate([size - common, [0]])
    steps = np.stack([close_by, open_by], 1).ravel()
    parens = np.repeat(np.tile([0, 1], len(steps) // 2), steps).astype(np.int8)
    step = np.repeat(np.arange(len(steps)) // 2, steps)
    opens, ends_at = np.flatnonzero(parens), closing(parens)
    a, b = step[opens], step[ends_at] - 1          # the first and last conversation below each node
    level = common[a] + 1 + (np.arange(len(opens)) - np.concatenate([[0], np.cumsum(open_by)])[a])

    def running(x: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(x)])

    spent = [np.concatenate([[0], np.cumsum(w)]) for w in n_words]   # words up to each turn
    word = np.array([n_words[i][d - 1] if d else 0 for i, d in zip(a.tolist(), level.tolist())], np.int64)
    above = np.array([spent[i][max(0, d - 1)] for i, d in zip(a.tolist(), level.tolist())], np.int64)
    known = (a == 0) & (level <= before)           # the shard ahead has this node too
    members = running(n)[b + 1] - running(n)[a]
    all_words = running(n * np.array([s[-1] for s in spent]))
    till = np.searchsorted(opens, ends_at)         # nodes opened before the end of each one
    once = running(np.where(known, 0, word))
    saved = all_words[b + 1] - all_words[a] - members * above - (once[till] - once[:-1])
    leaf = parens[opens + 1] == 0
    leaf &= ~((b == len(paths) - 1) & (level == size[-1]) & (after >= size[-1]))  # it goes on in the next shard
    leaves = running(leaf)[till] - running(leaf)[:-1]
    pairs = np.stack([a, b + 1], 1).ravel()
    least = np.minimum.reduceat(np.append(first, np.iinfo(np.int64).max), pairs)[::2]

    parent = np.full(len(opens), -1)
    last: dict[int, int] = {}
    for i, d in enumerate(level.tolist()):
        last[d] = i
        if d:
            parent[i] = last[d - 1]
    children = np.bincount(parent[~known & (parent >= 0)], minlength=len(opens))
    shared = known | ((b == len(paths) - 1) & (level <= after))
    name = np.full(len(opens), None, object)
    for i in np.flatnonzero(shared).tolist():      # parents come first
        name[i] = b"" if not level[i] else hashlib.sha256(name[parent[i]] + paths[a[i]][level[i] - 1]).digest()
    inner = (parent >= 0) & ~shared[parent]
    return {"depth": level, "conv_id": least, "n_convs": members, "n_children": children, "n_leaves": leaves,
            "saved_tokens": saved, "ends_sha256": [ends[i] if size[i] == d else NO_ENDS for i, d in zip(a, level)],
            "node": name.tolist(), "parent": np.where(parent >= 0, name[parent], None).tolist(),
            "parent_conv_id": [int(least[p]) if ok else None for p, ok in zip(parent, inner)]}


def _shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    t = pa.Table.from_batches(rows)
    nodes = shard_nodes(t["path"].to_pylist(), t["n_words"].to_pylist(), t["first"].to_numpy(), t["n"].to_numpy(),
                        t["ends"].to_pylist(), t["before"][0].as_py(), t["after"][0].as_py())
    types = {"ends_sha256": pa.string(), "node": pa.binary(), "parent": pa.binary()}
    yield from pa.table({c: pa.array(v, types.get(c, pa.int64())) for c, v in nodes.items()}).to_batches(10_000)


def prefix_nodes(conversations: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row for every different beginning of ``conversations`` (conv_id, turns).

    ``depth`` counts its turns; ``conv_id`` is the least conversation that starts so, and
    ``parent_conv_id`` that of the beginning one turn shorter (null for the root).
    ``n_convs`` start so, ``n_children`` beginnings go on from it by one turn, and
    ``n_leaves`` of those below it or itself go on no further.  ``saved_tokens`` are the words
    that are stored once instead of once for each conversation, in it and all below.
    ``ends_sha256`` stands for the conversations that end there, by their ids.

    A conversation without turns ends at the root.  No conversations give no rows.  Ids are
    expected once each; one without an id counts, but isn't part of the digest.
    """
    path = F.transform("turns", lambda t: t["digest"]).alias("path")
    n_words = F.transform("turns", lambda t: t["n_words"]).alias("n_words")
    rows = conversations.select("conv_id", path, n_words).withColumn(
        "key", F.unhex(F.sha2(F.array_join(F.transform("path", lambda d: F.hex(d)), "").cast("binary"), 256)))
    different = cut(rows.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        _join_copies, "path array<binary>, n_words array<long>, first long, n long, ends string"))
    shards = -(-different.count() // shard) or 1
    dealt = cut(different.repartitionByRange(shards, "path").sortWithinPartitions("path")
                ).withColumn("shard", F.spark_partition_id())

    # Turns shared across the borders of shards: two numbers for each shard.
    order = W.orderBy("shard")
    edges = dealt.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))

    def shared(x: str, y: str) -> F.Column:
        same = F.zip_with(x, y, lambda p, q: p.eqNullSafe(q) & p.isNotNull())
        return F.when(F.col(x).isNull() | F.col(y).isNull(), -1).otherwise(
            F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)))

    borders = edges.select("shard", "low", "high", F.lag("high").over(order).alias("ahead"),
                           F.lead("low").over(order).alias("next")).select(
        "shard", shared("low", "ahead").alias("before"), shared("high", "next").alias("after"))
    nodes = cut(dealt.join(F.broadcast(borders), "shard").drop("shard").mapInArrow(_shard_batches, _NODE))

    merged = cut(nodes.where("node is not null").groupBy("node").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.nullif("ends_sha256", F.lit(NO_ENDS))), F.lit(NO_ENDS)).alias("ends_sha256"),
        F.first("parent").alias("parent"), F.lit(None).cast("long").alias("parent_conv_id")))
    whole = nodes.where("node is null").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent_conv"))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_parent_conv").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
