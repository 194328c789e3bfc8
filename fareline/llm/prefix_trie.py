"""The trie of conversation beginnings: which turns conversations share, and what sharing them saves.

A node is a distinct sequence of first turns.  Conversations become strings of turn
digests, are sorted, and are cut into runs of bounded size; copies of one
conversation may fill several runs.  In a run, neighbours' numbers of shared first
turns make a sparse table of range minima.  Every prefix of every conversation then
finds by binary search how far to the left and right its members reach, independent
of all others.  A node's values are sums over these intervals, so the runs' parts
of a node that crosses their borders simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.common import WORD, saved

#: Turns in one run, about.
RUN_TURNS = 500_000
#: Characters of a turn's digest.
DIGEST = 32

#: Stands for a missing id while numbers are compared.
_NO_ID = (1 << 63) - 1
_ROOT = hashlib.md5(b"").hexdigest()
_PART = "node string, parent string, depth long, conv_id long, n_convs long, n_leaves long, saved_tokens long"


def gather_turns(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``(conv_id, turns)`` from one row per turn; ``turns`` is an array of ``role, text``.

    Turns come in the order of ``turn_col``, null first, ties by role and text; repeated
    rows stay.  A null role or text counts as empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return rows.groupBy(F.col(id_col).alias("conv_id")).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def turn_keys(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """``(conv_id, key, words)``: the digests of a conversation's turns, joined, and the words of each turn."""

    def digest(turn):
        role = F.coalesce(turn["role"], F.lit(""))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce(turn["text"], F.lit(""))))

    turns = F.coalesce(F.col(turns_col), F.slice(F.col(turns_col), 1, 0), F.array())
    words = F.transform(turns, lambda t: F.coalesce(F.regexp_count(t["text"], F.lit(WORD)), F.lit(0)).cast("long"))
    return conversations.select(
        F.col(id_col).cast("long").alias("conv_id"), F.array_join(F.transform(turns, digest), "").alias("key"), words.alias("words")
    )


class RangeMinima:
    """Range minima over the numbers of turns that neighbours share."""

    def __init__(self, shared: np.ndarray):
        self.levels = [shared]
        while len(self.levels[-1]) > (half := 1 << len(self.levels) - 1):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def reach(self, start: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
        """The last conversation, going right (``step`` 1) or left (-1), with the same first ``depth`` turns as ``start``."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            level, width = self.levels[k], 1 << k
            first = at if step > 0 else at - width
            inside = (first >= 0) & (first < len(level))
            inside[inside] = level[first[inside]] >= depth[inside]
            at += step * width * inside
        return at


def shared_turns(digests: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the next; ``first`` are their places in ``digests``."""
    most = np.minimum(np.diff(first)[:-1], np.diff(first)[1:])
    shared, open_ = np.zeros(len(most), np.int64), np.flatnonzero(most > 0)
    while len(open_):
        depth = shared[open_]
        open_ = open_[digests[first[open_] + depth] == digests[first[open_ + 1] + depth]]
        shared[open_] += 1
        open_ = open_[shared[open_] < most[open_]]
    return shared


def nodes_of_run(ids: np.ndarray, keys: list[str], words: np.ndarray, before: int, after: int) -> pd.DataFrame:
    """This run's part of every node that its sorted conversations belong to.

    ``before`` and ``after`` say how many turns the first and last conversation share
    with their neighbours in other runs; ``after`` is -1 at the end of all.
    """
    sizes = np.array([len(k) // DIGEST for k in keys])
    first = np.concatenate([[0], np.cumsum(sizes)])
    digests = np.frombuffer("".join(keys).encode(), f"S{DIGEST}") if first[-1] else np.zeros(0, f"S{DIGEST}")
    shared = shared_turns(digests, first)
    members = RangeMinima(shared)

    conv = np.concatenate([[0], np.repeat(np.arange(len(ids)), sizes)])  # the root, then each prefix of each conversation
    depth = np.concatenate([[0], np.arange(first[-1]) - np.repeat(first[:-1], sizes) + 1])
    left, right = members.reach(conv, depth, -1), members.reach(conv, depth, 1)
    new = left == conv  # one candidate for each node
    left, right, depth = left[new], right[new], depth[new]

    spoken = np.concatenate([[0], np.cumsum(words)])  # words before each turn
    known = np.concatenate([[before], shared])  # turns of each conversation that an earlier one has, too
    own = np.concatenate([[0], np.cumsum(spoken[first[1:]] - spoken[first[:-1] + known])])
    leaf = np.concatenate([[0], np.cumsum(np.concatenate([shared, [after]]) < sizes)])
    n, above = right - left + 1, np.maximum(depth - 1, 0)
    all_words = spoken[first[right + 1]] - spoken[first[left]] - n * (spoken[first[left] + above] - spoken[first[left]])
    once = own[right + 1] - own[left + 1] + spoken[first[left + 1]] - spoken[first[left] + np.maximum(above, known[left])]

    names, parents = [_ROOT], [None]
    for at, deep in zip(left[1:].tolist(), depth[1:].tolist()):
        key = keys[at]
        if len(names) == 1 or at != last or deep != depth_before + 1:
            prefix = hashlib.md5(key[: (deep - 1) * DIGEST].encode())
        parents.append(prefix.hexdigest())
        prefix.update(key[(deep - 1) * DIGEST : deep * DIGEST].encode())
        names.append(prefix.hexdigest())
        last, depth_before = at, deep
    smallest = np.minimum.reduceat(np.append(ids, _NO_ID), np.stack([left, right + 1], 1).ravel())[::2]
    return pd.DataFrame({
        "node": names, "parent": parents, "depth": depth, "conv_id": smallest, "n_convs": n,
        "n_leaves": leaf[right + 1] - leaf[left], "saved_tokens": all_words - once,
    })


@F.pandas_udf(T.LongType())
def turns_in_common(a: pd.Series, b: pd.Series) -> pd.Series:
    """First turns that two keys share; -1 if one is missing."""

    def count(x: str | None, y: str | None) -> int:
        if x is None or y is None:
            return -1
        turns = min(len(x), len(y)) // DIGEST
        same = (x[k * DIGEST : (k + 1) * DIGEST] == y[k * DIGEST : (k + 1) * DIGEST] for k in range(turns))
        return next((k for k, equal in enumerate(same) if not equal), turns)

    return pd.Series([count(x, y) for x, y in zip(a, b)], dtype="int64")


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``conversations`` has one row each with an array of turns (``role``, ``text``), see
    :func:`gather_turns`.  Columns: ``node`` (a digest of the turns), ``depth``,
    ``conv_id`` (smallest member), ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes of the subtree) and ``saved_tokens``
    (words that need no second reading if each node of the subtree is read once).

    Null roles and texts count as empty, a null array as no turns.  Repeated rows are
    members of their own.  A conversation without an id counts, but names a node only
    if no other does.  No conversations give no nodes.  Of one conversation, a task
    holds 40 bytes a turn.
    """
    keyed = saved(turn_keys(conversations, id_col, turns_col).fillna(_NO_ID, ["conv_id"]), "turn_keys")
    turns = keyed.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    place = ["key", "conv_id"]
    runs = keyed.repartitionByRange(1 + turns // RUN_TURNS, *place).withColumn("run", F.spark_partition_id())
    runs = saved(runs, "runs")

    in_order = Window.orderBy("run")
    ends = runs.groupBy("run").agg(F.min("key").alias("low"), F.max("key").alias("high"))  # one row for each run
    ends = ends.select(
        "run", F.greatest(turns_in_common(F.lag("high").over(in_order), "low"), F.lit(0)).alias("before"),
        turns_in_common("high", F.lead("low").over(in_order)).alias("after"),
    )

    def nodes(run: pa.Table) -> pa.Table:
        run = run.sort_by([(c, "ascending") for c in place]).combine_chunks()
        ids, words = run["conv_id"].to_numpy(), run["words"].combine_chunks().flatten().to_numpy()
        before, after = run["before"][0].as_py(), run["after"][0].as_py()
        rows = nodes_of_run(ids, run["key"].to_pylist(), words, before, after)
        return pa.Table.from_pandas(rows, preserve_index=False).cast(types)

    types = pa.schema([(c.split()[0], pa.string() if "string" in c else pa.int64()) for c in _PART.split(", ")])
    parts = runs.join(F.broadcast(ends), "run").groupBy("run").applyInArrow(nodes, _PART)
    whole = saved(
        parts.groupBy("node").agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")],
        ).withColumn("conv_id", F.nullif("conv_id", F.lit(_NO_ID))),
        "trie",
    )
    children = whole.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(children, "node", "left").join(parents, "parent", "left").fillna(0, ["n_children"]).select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )


def ending_digests(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """``(node, ends_sha256)``: for each node where conversations end, the SHA-256 of their ids in order, comma-joined.

    A digest needs its ids one after the other, so those of one node pass one task; it
    holds none of them.
    """
    ends = turn_keys(conversations, id_col, turns_col).select(F.md5("key").alias("node"), "conv_id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, hashlib.sha256()
        for batch in batches:
            names, ids = batch.column(0).to_numpy(False), batch.column(1).to_pylist()
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(ids)]
            done = []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                joined = ",".join("" if i is None else str(i) for i in ids[start:stop])
                if start < stop and names[start] == node:
                    running.update(b"," + joined.encode())
                elif start < stop:
                    done.append((node, running.hexdigest()))
                    node, running = names[start], hashlib.sha256(joined.encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done if n is not None], schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": running.hexdigest()}], schema)

    schema = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])
    in_order = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    return in_order.mapInArrow(digest, "node string, ends_sha256 string")
