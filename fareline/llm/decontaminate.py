"""Find and remove benchmark passages in training texts.

Benchmark items are cut into windows of consecutive words.  Their words get
numbers and their windows a hash set, which go to every task.  A text becomes a
row of word numbers; a rolling hash over it picks the windows that may be in
the set, and each of these is verified word by word.

The set takes about 70 bytes for each character of benchmark text, in every Python
worker.  It is broadcast only up to ``max_chars``, 280 MB by default.  A larger
benchmark is dealt into parts that are scanned one after the other, each adding
to the hits found before.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.common import saved, unused_name, with_result

#: Bytes that are part of words stay, A-Z in lower case; the others become blanks.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words are runs of a-z, 0-9 and characters beyond ASCII, after A-Z are lower-cased."""
    return (text or "").encode().translate(WORD_BYTES).split()


def rolling_hashes(numbers: np.ndarray, width: int) -> np.ndarray:
    """A hash of each window of ``width`` numbers."""
    n = len(numbers) - width + 1
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = (total + numbers[k : k + n].astype(np.uint64)) * _MULTIPLIER
        total ^= total >> np.uint64(29)
    return total


class WindowSet:
    """The windows of benchmark items: ``(item, text)`` pairs, ``width`` words each.

    A shorter item is one window of all its words; one without words has none.
    """

    def __init__(self, items: list[tuple[str, str | None]], width: int = 13):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        hashes: dict[int, list] = defaultdict(list)
        for item, text in items:
            row = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)], np.int32)
            if size := min(width, len(row)):
                hashes[size].append(rolling_hashes(row, size))
                for k in range(len(row) - size + 1):
                    self.windows[size][row[k : k + size].tobytes()].add(item)
        self.windows = {size: dict(found) for size, found in self.windows.items()}
        self.hashes = {size: np.unique(np.concatenate(x)) for size, x in hashes.items()}

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, places of the words inside any window, and the items found."""
        words = words_of(text)
        row = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        hit, items = np.zeros(len(words), bool), set()
        unknown = np.concatenate([[0], np.cumsum(row == 0)])
        for size, known in self.hashes.items():
            if len(row) < size:
                continue
            may = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(may):
                continue
            may = may[np.isin(rolling_hashes(row, size)[may], known)]
            for k in may.tolist():
                if found := self.windows[size].get(row[k : k + size].tobytes()):
                    hit[k : k + size] = True
                    items |= found
        return len(words), np.flatnonzero(hit), items


def without_words(text: str | None, places) -> str | None:
    """``text`` without the words at the given places; neighbouring ones go with what stands between them."""
    if text is None or places is None or not len(places):
        return text
    raw = text.encode()
    inside = np.frombuffer(raw.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2]
    places = np.asarray(places)
    firsts = places[np.concatenate([[True], np.diff(places) > 1])]
    lasts = places[np.concatenate([np.diff(places) > 1, [True]])]
    kept, at = [], 0
    for a, b in zip(starts[firsts].tolist(), ends[lasts].tolist()):
        kept.append(raw[at:a])
        at = b
    return b"".join([*kept, raw[at:]]).decode()


@F.pandas_udf(T.StringType())
def cut_words(texts: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series([without_words(t, p) for t, p in zip(texts, places)], dtype=object)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    max_chars: int = 4_000_000,
    result_col: str = "passages",
) -> DataFrame:
    """``docs`` with a struct ``result_col``: ``n_words``, ``hits`` (word places), ``items`` (ids as text, sorted).

    Null and empty texts have no words and no hits.  Items that repeat an id count
    as one, a null id reads as ''.  An empty benchmark hits nothing.  An input
    column of that name gives way.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text")
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // max_chars
    found = unused_name(docs, "found")
    kind = "struct<n_words:long,hits:array<int>,items:array<string>>"
    out = docs.withColumn(found, F.lit(None).cast(kind))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet([tuple(r) for r in rows], width))

        @F.pandas_udf(kind)
        def scan(texts: pd.Series, hits: pd.Series, known: pd.Series) -> pd.DataFrame:
            rows = []
            for text, before, items_before in zip(texts, hits, known):
                n, places, items_now = windows.value.scan(text)
                if before is not None and len(before):
                    places = np.union1d(places, before)
                rows.append((n, places, sorted(items_now.union(() if items_before is None else items_before))))
            return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

        out = out.withColumn(found, scan(F.col(text_col), F.col(found)["hits"], F.col(found)["items"]))
        if part < parts - 1:
            out = saved(out, "passages")
    return with_result(out, result_col, F.col(found)).drop(found)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", one_in: int = 20, **options
) -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    ``remove="documents"`` drops every document with at least one word in
    ``one_in`` inside benchmark passages; ``remove="spans"`` cuts the passages out
    and keeps all documents.  ``options`` are those of :func:`find_passages`.
    """
    text_col = options.get("text_col", "text")
    name = unused_name(docs, "passages")
    found = find_passages(docs, benchmark, result_col=name, **options)
    if remove == "documents":
        hits = F.size(F.col(name)["hits"])
        return found.where((hits == 0) | (hits * one_in < F.col(name)["n_words"])).drop(name)
    return found.withColumn(text_col, cut_words(F.col(text_col), F.col(name)["hits"])).drop(name)
