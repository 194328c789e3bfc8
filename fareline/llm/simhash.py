"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; two documents are linked if theirs differ in a few
bits, and linked documents form groups.

To find links without comparing everything, the 64 bits are cut into eight
blocks.  Two fingerprints that differ in at most ``radius`` bits agree in all
but ``radius`` blocks, so each fingerprint goes to one shard for every choice of
the blocks that agree.  A shard holds distinct fingerprints that differ in
8 x ``radius`` bits at most, 65,536 for a radius of 2, however many documents
share them.  Each shard's task builds a BK-tree (children keyed by their distance
to the parent) and follows only the edges that can lead within the radius.
Shards report links as stars around their smallest member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import saved, unused_name

BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    Words are split at white space with A-Z in lower case.  Every run of
    ``shingle`` words is hashed (a shorter text is one run); a bit is set if it is
    set in more than half of the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].astype("<u8").view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


class BKTree:
    """Distinct numbers, each child reached by its Hamming distance to the parent."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, new: int) -> None:
        at = self.root
        while new != at:
            below, distance = self.children[at], (new ^ at).bit_count()
            if distance not in below:
                below[distance] = new
                self.children[new] = {}
                return
            at = below[distance]

    def near(self, wanted: int, radius: int) -> list[int]:
        """All members within ``radius``; only edges within ``radius`` of the own distance are followed."""
        found, open_ = [], [self.root]
        while open_:
            at = open_.pop()
            distance = (wanted ^ at).bit_count()
            if distance <= radius:
                found.append(at)
            open_.extend(c for d, c in self.children[at].items() if abs(d - distance) <= radius)
        return found


def stars(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links of a shard as ``(member, smallest member it is linked with)``; unlinked members are left out."""
    low = (1 << 64) - 1
    tree = BKTree(members[0] & low)
    parent = {members[0] & low: members[0] & low}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for new in (m & low for m in members[1:]):
        if new in parent:
            continue
        parent[new] = new
        for other in tree.near(new, radius):
            a, b = top(new), top(other)
            parent[max(a, b)] = min(a, b)
        tree.add(new)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [(signed(x), signed(top(x))) for x in parent if top(x) != x]


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join exactly the ``fingerprint`` values within ``radius`` bits, directly or in steps."""
    masks = []
    for free in combinations(range(BLOCKS), radius):
        mask = sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * k) for k in range(BLOCKS) if k not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = prints.select("fingerprint").distinct().select(
        "fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("choice", "mask")
    )
    keyed = keyed.select("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shard"), "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 3), np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            bounds = np.concatenate([[0], edges, [len(rows)]])
            pairs = []
            for k in np.flatnonzero(np.diff(bounds) > 1).tolist():
                pairs += stars(rows[bounds[k] : bounds[k + 1], 2].tolist(), radius)
            pairs = np.array(pairs, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            rows = np.concatenate([rest, new])
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1)) if len(rows) else []
            cut = last[-1] + 1 if len(last) else 0
            rest = rows[cut:]
            if cut:
                yield found(rows[:cut])
        if len(rest):
            yield found(rest)

    in_shards = keyed.repartition("choice", "shard").sortWithinPartitions("choice", "shard")
    return in_shards.mapInArrow(search, "a long, b long").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; ``root`` is the smallest node of its component.

    Alternates large-star and small-star steps: each node's neighbours are linked
    to its smallest neighbour until only stars are left.  All steps are joins and
    aggregates, cut by written tables; the number of rounds grows with the
    logarithm of the longest chain.
    """
    edges = saved(edges.where("a != b"), "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = saved(small.union(low.toDF("a", "b")).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: its id, the columns in ``keep``, ``fingerprint`` (signed), ``root`` and ``group``.

    ``root`` names the group by its smallest fingerprint.  ``group`` is the smallest id that can be reached over links, the document's
    own included; it is null only if all ids there are null.  Texts without words
    (null, empty, blank) have fingerprint 0 and are linked like any other.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    prints = docs.select(id_col, *keep, fingerprints(F.col(text_col)).alias("fingerprint"))
    prints = saved(prints, "simhash")
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = connected(links(prints, radius)).withColumnRenamed("node", "fingerprint")
    firsts = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = saved(firsts, "simhash")
    groups = firsts.groupBy("root").agg(F.min("first").alias("group"))
    groups = saved(firsts.join(groups, "root").select("fingerprint", "root", "group"), "simhash")
    return prints.join(groups, "fingerprint").select(id_col, *keep, "fingerprint", "root", "group")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest id, nulls last.

    Of repeated rows with the same id one stays, chosen by the rows' contents.
    """
    k1, k2 = unused_name(docs, "row_key_1"), unused_name(docs, "row_key_2")
    rows = docs.withColumns({k1: F.xxhash64(*docs.columns), k2: F.xxhash64(F.lit(1), *docs.columns)})
    found = group_near_duplicates(rows, shingle, radius, id_col, text_col, keep=(k1, k2))
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col(k1).alias("k1"), F.col(k2).alias("k2"), "n")
    first = (
        found.groupBy("root", id_col, k1, k2).agg(F.count("*").alias("n"))
        .groupBy("root").agg(F.min(order).alias("first"))
        .select(F.col("first.k1").alias(k1), F.col("first.k2").alias(k2), F.col("first.n") > 1)
    )
    again = unused_name(docs, "again")
    kept = rows.join(saved(first.toDF(k1, k2, again), "simhash"), [k1, k2])
    once, repeated = kept.where(~F.col(again)), kept.where(again).dropDuplicates([k1, k2])
    return once.union(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])
