"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.session import run_folder

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"

#: A word in the sense of most operators: a run of anything but white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read again.

    This cuts lineage, survives a lost executor, and tells Spark the true size,
    so that it broadcasts the table only where it is small.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (case aside)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_result(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a result column at its end; an input column of that name gives way."""
    return df.drop(*[c for c in df.columns if c.lower() == name.lower()]).withColumn(name, value)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from all training: a quarter of the ids, by checksum."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2
