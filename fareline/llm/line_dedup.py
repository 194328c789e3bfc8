"""Drop lines that many documents share: boilerplate, menus, licence notes.

Lines are compared by a normalised key (blanks stripped at both ends, A-Z in
lower case), hashed to 128 bits.  A first pass counts the documents of each
hash; a second finds, for every text, the positions of its frequent lines.
Counting shuffles hashes only; texts are shuffled once, to meet their positions.
These depend on the text alone, so a large group of exact copies needs one entry,
and each document is put together again from the lines that stay, in their order.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.common import BLANKS, saved, unused_name


def line_key(line: str) -> bytes:
    """A line as it is compared: stripped, A-Z in lower case, UTF-8."""
    return line.strip(BLANKS).encode().lower()


@F.pandas_udf(T.ArrayType(T.StringType()))
def line_hashes(texts: pd.Series) -> pd.Series:
    """A hash for each line of a text; empty for a line with nothing but blanks."""
    return texts.map(lambda t: [k and xxhash.xxh3_128_hexdigest(k) or "" for k in map(line_key, t.split("\n"))])


@F.pandas_udf(T.StringType())
def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts without the lines at the given positions, joined in order."""

    def rest(text: str, positions) -> str:
        if positions is None:
            return text
        gone = set(positions)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(t, d) for t, d in zip(texts, dropped)], dtype=object)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` with the shared lines taken out of ``text_col``, and ``n_lines``, ``n_dropped``.

    A line goes if its key has at least one character and occurs in
    ``min_documents`` rows or more; then all its occurrences go, in every
    document.  ``n_lines`` counts lines before dropping.  A null or empty text is
    one empty line and becomes an empty text.  Repeated rows count as documents.
    Input columns named like the new ones give way.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("n_lines", "n_dropped") and c != text_col])
    text = F.coalesce(F.col(text_col), F.lit(""))
    first, second = F.xxhash64(text), F.xxhash64(F.lit(1), text)
    lines = saved(
        docs.select(first.alias("k1"), second.alias("k2"), line_hashes(text).alias("lines")), "line_dedup"
    )
    common = (
        lines.select(F.explode(F.array_distinct("lines")).alias("line"))
        .where("line != ''")
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_documents)
        .select("line")
    )
    common = saved(common, "line_dedup")
    dropped = (
        lines.select("k1", "k2", F.posexplode("lines").alias("at", "line"))
        .where("line != ''")
        .join(common, "line", "left_semi")
        .groupBy("k1", "k2")
        .agg(F.collect_set("at").alias("at"))
    )
    k1, k2, at = (unused_name(docs, c) for c in ("k1", "k2", "dropped_lines"))
    dropped = saved(dropped, "line_dedup").toDF(k1, k2, at)
    marked = docs.withColumns({k1: first, k2: second}).join(dropped, [k1, k2], "left")
    return marked.select(
        *[
            without_lines(text, F.col(at)).alias(c) if c == text_col else F.col(f"`{c}`")
            for c in docs.columns
        ],
        (F.regexp_count(text, F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.when(F.col(at).isNull(), 0).otherwise(F.size(at)).cast("long").alias("n_dropped"),
    )
