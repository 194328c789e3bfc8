"""A quality classifier: gradient-boosted trees over statistics of a text.

Spark computes the statistics of the labelled sample; the trees are grown on
histograms of these few columns, then flattened into arrays.  Scoring walks all
rows and trees at once, one numpy step per level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.common import BLANKS, with_result


def _byte_classes() -> np.ndarray:
    groups = [
        range(65, 91), range(97, 123), range(48, 58), range(128, 256),
        b".,;:", b"!?", b"|", b"#*$%&<>=@~^_\\/{}[]", b"\n", BLANKS.encode(),
    ]
    classes = np.zeros((256, len(groups)))
    for k, group in enumerate(groups):
        classes[list(group), k] = 1
    return classes


#: For each byte, the classes it counts for: capitals, small letters, digits, other scripts, stops,
#: exclamations, bars, symbols, line ends, blanks.
BYTE_CLASSES = _byte_classes()


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text, in linear time; a null text is an empty one."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    n = max(len(words), 1)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ BYTE_CLASSES / max(len(raw), 1)
    lines = text.split("\n")
    return [
        math.log1p(len(words)),
        len(raw) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        max(map(len, words), default=0),
        len(lines) / n,
        1 - len(set(lines)) / len(lines),
        *shares.tolist(),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_column(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


@dataclass(frozen=True)
class Trees:
    """An ensemble in flat arrays.  A leaf is its own child, so every walk takes ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray  # for each node, where rows go at or below the threshold, and above it
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        at = np.tile(self.roots, (len(rows), 1))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            above = rows[row, self.feature[at]] > self.threshold[at]
            at = self.child[at, above.astype(np.int8)]
        return 1 / (1 + np.exp(-self.start - self.value[at].sum(axis=1)))


def grow(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    least_weight: float = 2.0,
    ridge: float = 1.0,
) -> Trees:
    """Boosted trees for the logistic loss, each split chosen on histograms of ``bins`` quantile bins."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = math.log(share / (1 - share))
    n, width = rows.shape if len(rows) else (0, len(text_statistics("")))
    nodes: list[list] = []
    roots = []
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(width)] if n else []
    binned = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)], axis=1) if n else None
    margin = np.full(n, start)

    def node(index: np.ndarray, left: int) -> int:
        g, h = gradient[index], weight[index]
        me = len(nodes)
        nodes.append([0, math.inf, me, me, rate * g.sum() / (h.sum() + ridge)])
        if left and h.sum() >= 2 * least_weight:
            flat = (binned[index] + np.arange(width) * bins).ravel()
            sums = [np.bincount(flat, np.repeat(x, width), width * bins).reshape(width, bins) for x in (g, h)]
            low_g, low_h = (s.cumsum(axis=1) for s in sums)
            high_g, high_h = g.sum() - low_g, h.sum() - low_h
            gain = low_g**2 / (low_h + ridge) + high_g**2 / (high_h + ridge) - g.sum() ** 2 / (h.sum() + ridge)
            gain[(low_h < least_weight) | (high_h < least_weight)] = 0
            f, b = divmod(int(gain.argmax()), bins)
            if gain[f, b] > 1e-6 and b < len(cuts[f]):
                below = binned[index, f] <= b
                nodes[me][:2] = f, cuts[f][b]
                nodes[me][2:4] = node(index[below], left - 1), node(index[~below], left - 1)
                return me
        margin[index] += nodes[me][4]
        return me

    for _ in range(trees if 0 < labels.sum() < n else 0):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - p, p * (1 - p)
        roots.append(node(np.arange(n), depth))
    table = np.array(nodes, dtype=float).reshape(-1, 5)
    leaf = table[:, 2] == np.arange(len(table))
    return Trees(
        table[:, 0].astype(np.int32), table[:, 1], table[:, 2:4].astype(np.int32),
        np.where(leaf, table[:, 4], 0.0), np.array(roots, dtype=np.int32), depth, start,
    )


def fit(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
    text_col: str = "text", sample_rows: int = 10_000,
) -> Trees:
    """Trees fitted on at most ``sample_rows`` labelled documents, chosen by a hash of the id.

    Rows of ``labels`` without an id or a label are not used.  Without labels of
    both kinds the model scores every text alike, by the share of ones.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    sample = known.select(id_col, F.col(label_col).cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64(id_col), id_col, "label").limit(sample_rows)
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col)
    rows = texts.select(statistics_column("text").alias("x"), "label").toPandas()
    return grow(np.array(rows["x"].tolist(), dtype=float), rows["label"].to_numpy(dtype=float))


def score(docs: DataFrame, model: Trees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that a text is good.

    Null texts are scored like empty ones, equal texts alike.  An input column
    named ``score_col`` gives way.
    """

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(t) for t in texts], dtype=float)
        return pd.Series(model.scores(rows)) if len(rows) else pd.Series(dtype=float)

    return with_result(docs, score_col, scores(F.col(text_col)))
