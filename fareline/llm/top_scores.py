"""Exact search for the highest inner products by distributed score histograms.

Every query vector is scored against every candidate.  No scores are stored or
shuffled: each task counts its scores by bins, counts are summed up per query over
all tasks, and the bin that holds the query's k-th highest score is cut into finer
bins for the next pass, until it holds one score only.  A last pass returns the
candidates above that score, and those equal to it with the smallest ids.

Queries are worked off in blocks of bounded size, which are sent to all tasks;
candidates are read in batches and never shuffled.  What a task returns for a query is
at most k bins or candidates, however many copies of a vector there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.common import saved

#: Bins of one histogram.
BINS = 256
#: Queries in one block, and numbers in their vectors, at most.
BLOCK_QUERIES, BLOCK_NUMBERS = 8192, 1 << 22
#: Scores that a task computes at a time.
SCORES = 1 << 20

FOUND = "query long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or holds a null, NaN or infinity."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))


def matrix(vectors: pa.Array, width: int, kind: str) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros to ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width), kind)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


class Block:
    """Some queries and, for each, where its k-th highest score may be: from ``low`` on, ``span`` whole numbers wide.

    ``above`` counts the candidates with higher scores, ``k`` those that the query will get.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, bound: int):
        self.ids, self.vectors = ids, vectors
        self.low, self.span = np.full(len(ids), -bound), 2 * bound + 1
        self.above, self.k = np.zeros(len(ids), np.int64), np.full(len(ids), k)

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """For a few queries at a time: their places, the candidates' ids, the scores, and which of these may count."""
        ids = batch.column(0).to_numpy()
        candidates = matrix(batch.column(1), self.vectors.shape[1], self.vectors.dtype).T
        step = max(1, SCORES // len(ids))
        for start in range(0, len(self.ids), step):
            part = slice(start, min(start + step, len(self.ids)))
            found = (self.vectors[part] @ candidates).astype(np.int64)
            yield part, ids, found, (found >= self.low[part, None]) & (self.ids[part, None] != ids)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's histogram, cut off below the bin that makes a query's k-th score certain."""
        width = -(-self.span // BINS)
        counts = np.zeros((len(self.ids), BINS), np.int64)
        for batch in filter(len, batches):
            for part, _, found, counted in self.scores(batch):
                from_low = found - self.low[part, None]
                places = from_low // width + BINS * np.arange(len(found))[:, None]
                places = places[counted & (from_low < self.span)]
                counts[part] += np.bincount(places, minlength=len(found) * BINS).reshape(-1, BINS)
        needed = (self.k - self.above)[:, None]
        higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (higher < needed))
        columns = query, place, counts[query, place], needed[query, 0]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "bin", "n", "needed"])

    def narrow(self, bins: pd.DataFrame) -> None:
        """Look only into each query's bin from now on; ``bins`` has ``query, bin, higher, all``."""
        width = -(-self.span // BINS)
        query = bins["query"].to_numpy()
        have = np.zeros(len(self.ids), np.int64)
        have[query] = bins["all"]
        self.k = np.minimum(self.k, self.above + have)  # a query may have fewer candidates than it asks for
        self.low[query] += width * bins["bin"].to_numpy()
        self.above[query] += bins["higher"].to_numpy()
        self.span = width

    def select(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Candidates above each query's k-th score, and of those equal to it the ones with the smallest ids."""
        tied = pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query", "vec_id", "score")})
        for batch in filter(len, batches):
            for part, ids, found, counted in self.scores(batch):
                query, candidate = np.nonzero(counted & (self.k[part, None] > 0))
                rows = pd.DataFrame({"query": query + part.start, "vec_id": ids[candidate], "score": found[query, candidate]})
                equal = rows["score"].to_numpy() == self.low[rows["query"]]
                yield pa.RecordBatch.from_pandas(rows[~equal], preserve_index=False)
                tied = pd.concat([tied, rows[equal]]).sort_values(["query", "vec_id"])
                tied = tied[tied.groupby("query").cumcount().to_numpy() < (self.k - self.above)[tied["query"]]]
        yield pa.RecordBatch.from_pandas(tied, preserve_index=False)


def best_of_block(block: Block, candidates: DataFrame) -> DataFrame:
    """``(query, vec_id, score)``: each query's highest scores, and perhaps more ties of the last one."""
    sc = candidates.sparkSession.sparkContext
    down = Window.partitionBy("query").orderBy(F.desc("bin"))
    exact = False
    while not exact:
        sent, exact = sc.broadcast(block), block.span <= BINS
        counts = candidates.mapInArrow(lambda batches, b=sent: b.value.count(batches), "query long, bin long, n long, needed long")
        sums = counts.groupBy("query", "bin").agg(F.sum("n").alias("n"), F.first("needed").alias("needed"))
        sums = sums.withColumn("so_far", F.sum("n").over(down))
        place = F.struct("bin", (F.col("so_far") - F.col("n")).alias("higher"))
        reached = F.max(F.when(F.col("so_far") >= F.col("needed"), place))
        bins = sums.groupBy("query").agg(F.coalesce(reached, F.min(place)).alias("place"), F.sum("n").alias("all"))
        block.narrow(bins.select("query", "place.*", "all").toPandas())  # a row for each query of the block
    sent = sc.broadcast(block)
    return candidates.mapInArrow(lambda batches: sent.value.select(batches), FOUND)


def top_scores(
    queries: DataFrame, candidates: DataFrame, k: int, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` candidates with the highest inner products.

    Components become whole numbers, ``floor(scale * x)``, so scores are exact; they
    must stay below 2**62.  Equal scores go by the smaller id.  A candidate with the
    query's own id does not count.  Rows with a null id, a null vector, or a null or
    infinite component or NaN take no part; a shorter vector counts as filled up with
    zeros.  A query row that repeats is answered once, a candidate row that repeats
    counts each time.  Other columns are not read.  Empty tables give an empty result.
    """
    spark = queries.sparkSession

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("vec_id"), whole_numbers(F.col(vector_col), scale).alias("vector"))
        return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())

    def extent(df: DataFrame) -> tuple[int, int, float]:
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        n, width, longest = df.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
        return n, width or 0, longest or 0.0

    queries, candidates = saved(prepared(queries).distinct(), "queries"), saved(prepared(candidates), "candidates")
    (n, width, longest), (_, other_width, other_longest) = extent(queries), extent(candidates)
    width, bound = max(width, other_width, 1), int((longest * other_longest) ** 0.5) + 1
    if bound >= 1 << 62:
        raise ValueError("scores would not fit into 64 bits")
    kind = "float32" if bound < 1 << 24 else "float64" if bound < 1 << 53 else "int64"
    parts = -(-n // max(1, min(BLOCK_QUERIES, BLOCK_NUMBERS // width)))
    found = [spark.createDataFrame([], f"block int, query_id long, {FOUND}")]
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)) == part).toArrow().combine_chunks()
        if not len(rows):
            continue
        ids, vectors = (rows.column(c).combine_chunks() for c in ("vec_id", "vector"))
        block = Block(ids.to_numpy(), matrix(vectors, width, kind), k, bound)
        best = saved(best_of_block(block, candidates), "top_scores")
        names = spark.createDataFrame(pd.DataFrame({"query": np.arange(len(block.ids)), "query_id": block.ids}))
        found.append(best.join(names, "query").withColumn("block", F.lit(part)))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
