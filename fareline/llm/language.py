"""Language identification by logistic regression on character n-grams.

A text becomes counts of hashed n-grams of one to three letters, weighted by
TF-IDF.  Document frequencies are counted over all training documents; the
regression is trained on a bounded sample of each language with
follow-the-regularised-leader updates, whose elastic-net penalty keeps the
weights sparse.  A temperature, fitted on sampled documents that the training
did not see, turns its outputs into honest probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.common import with_result

FEATURES = 1 << 15
UNKNOWN = "und"

_LETTERS = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's n-grams by hash, or None for a text without letters.

    Case is ignored; what stands between letters counts as one blank.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = _LETTERS[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))
    codes = np.concatenate([[32], codes[letter | np.concatenate([[False], letter[:-1]])], [32]]).astype(np.uint32)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA77)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE3D)
    return np.bincount(np.concatenate([one, two, three]) >> np.uint32(17), minlength=FEATURES)


def weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that occur and their TF-IDF values, scaled to length one."""
    at = np.flatnonzero(counts)
    x = (1 + np.log(counts[at])) * idf[at]
    return at, x / max(float(np.sqrt(x @ x)), 1e-12)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = gram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        at, x = weighted(counts, self.idf)
        p = softmax(x @ self.weights[at] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def train(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
    alpha: float = 1.0, beta: float = 1.0, lasso: float = 0.02, ridge: float = 0.01,
) -> np.ndarray:
    """Weights by follow-the-regularised-leader with per-coordinate rates and both penalties."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - lasso, 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + ridge)

    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            at, x = rows[k]
            w = weights(at)
            p = softmax(x @ w)
            p[labels[k]] -= 1
            g = np.outer(x, p)
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
    return weights(slice(None))


def best_temperature(outputs: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes the true labels likeliest."""
    grid = np.geomspace(0.02, 5, 60)
    loss = [-np.log(softmax(outputs / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts with letters; counted by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if (counts := gram_counts(text)) is not None:
                    seen[:-1] += counts > 0
                    total += 1
        seen[-1] = total
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["feature", "n"])

    sums = texts.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(FEATURES + 1, np.int64)
    seen[sums["feature"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return seen[:-1], int(seen[-1])


@F.pandas_udf(T.StructType().add("at", T.BinaryType()).add("n", T.BinaryType()))
def packed_counts(texts: pd.Series) -> pd.DataFrame:
    """Features and counts of texts as 32-bit numbers; nulls for a text without letters."""
    rows = [gram_counts(t) for t in texts]
    at = [None if r is None else np.flatnonzero(r).astype(np.uint32).tobytes() for r in rows]
    return pd.DataFrame({"at": at, "n": [None if r is None else r[r > 0].astype(np.uint32).tobytes() for r in rows]})


def fit(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400
) -> LanguageModel:
    """A model of the languages in ``lang_col``, learnt from all rows given.

    Rows without a language are not used.  Document frequencies cover every row;
    the regression sees about ``per_language`` documents of each language at most,
    chosen by a hash of their text, of which a fifth is kept for the temperature.
    Repeated rows weigh in the frequencies and count once in the regression.  Without any labelled text the
    model knows no language and answers ``und``.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((FEATURES, 0)), 1.0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, per_language / n) * (1 << 20)))])
    mark = F.xxhash64("lang", "text")  # chooses the same texts however the rows lie, and each text once
    chosen = known.withColumn("mark", mark).where(F.pmod("mark", F.lit(1 << 20)) < share[F.col("lang")])
    sample = chosen.dropDuplicates(["lang", "mark"]).select("lang", "mark", packed_counts("text").alias("x"))
    sample = sample.select("lang", "mark", "x.*").where("at is not null")
    frequencies, total = document_frequencies(known.select("text"))
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    languages = sorted(sizes)
    rows, labels = [], []
    for lang, _, at, n in sample.toPandas().sort_values(["mark", "lang"]).itertuples(index=False):
        counts = np.zeros(FEATURES)
        counts[np.frombuffer(at, np.uint32)] = np.frombuffer(n, np.uint32)
        rows.append(weighted(counts, idf))
        labels.append(languages.index(lang))
    labels = np.array(labels, dtype=int)
    kept = np.arange(len(rows)) % 5 == 0 if len(rows) >= 10 else np.zeros(len(rows), bool)
    weights = train([r for r, k in zip(rows, kept) if not k], labels[~kept], len(languages))
    outputs = np.array([x @ weights[at] for (at, x), k in zip(rows, kept) if k])
    return LanguageModel(languages, idf, weights, best_temperature(outputs, labels[kept]) if kept.any() else 1.0)


def identify(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", result_col: str = "language"
) -> DataFrame:
    """``docs`` with a struct ``result_col``: ``lang`` and its probability ``score``.

    A null text or one without a letter gives ``und`` and 0.  Repeated rows get equal
    answers.  An input column of that name gives way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return with_result(docs, result_col, predict(F.col(text_col)))
