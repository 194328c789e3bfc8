"""A corpus pipeline: from raw documents to token files for training.

``STAGES`` lists ``(name, function)``.  Each function takes the session, the
documents that the stage before kept, and the folder of the input tables, and
returns a DataFrame.  All but the last return documents with their columns
unchanged; the last returns what the token files hold of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import decontaminate, jobs, mixing, quality, simhash, token_store
from fareline.llm.common import saved, unused_name


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    score = unused_name(docs, "score")
    scored = quality.score(docs, jobs.quality_model(spark, docs, sf_dir), score_col=score)
    return scored.where(F.col(score) >= jobs.GOOD_SCORE).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontaminate.decontaminate(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return mixing.mixed_rows(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return what they hold."""
    return jobs.store_contents(spark, token_store.new_store(docs, jobs.tokenizer_definition(), jobs.END_ID))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing what each keeps before the next reads it."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
