"""Mix sources to target weights, repeating documents where a source runs short.

A source may be repeated up to ``max_epochs`` times.  Targets come from capped
water-filling: every source gets its weighted share, a share above its cap is
clamped, and the excess goes to the others by weight until none is above.  The
clamped sources are always those with the smallest cap per weight, so one
ordered pass over the table of sources finds the level.

A source's target is then met by whole repetitions of all its documents and one
more repetition of a seeded part of them.  Each document falls into one of many
hash bins; bins are taken in order until their words fill the rest of the
target.  Only sums per source and bin are shuffled, so a dominant source costs
no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.common import WORD, saved, unused_name, with_result

BINS = 4096


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """Targets for a table ``(source, source_words)`` with one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times all words; ``target`` never exceeds ``max_epochs`` times the
    source's words.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_per_weight", F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])
    rows = (
        sizes.withColumn("weight", F.get(weight, (F.row_number().over(ordered) - 1) % len(weights)))
        .withColumn("cap", F.col("source_words") * F.lit(float(max_epochs)))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_words").over(Window.partitionBy()) * F.lit(float(share)))
    )
    clamped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.col("total") - clamped) / open_weight)
    free = F.when(F.col("cap_per_weight") > F.col("level"), F.col("level"))
    rows = rows.withColumn("fill", F.max(free).over(Window.partitionBy()))
    return rows.select("source", "source_words", F.least("cap", F.col("fill") * F.col("weight")).alias("target"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    result_col: str = "mix",
) -> DataFrame:
    """``docs`` with a struct column ``result_col`` of ``words, source_words, target, repeats``.

    ``repeats`` says how often the mix takes the document, 0 to ``max_epochs``
    rounded up; it depends on the id, the text and ``seed`` alone, so reruns agree
    and repeated rows share one fate.  A null source is a source of its own, null
    and empty texts have no words, and an empty table gives an empty table.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.length(text_col)), F.lit(BINS)).cast("int")
    bins = (
        docs.select(F.col(source_col).alias("source"), place.alias("bin"), words.alias("words"))
        .groupBy("source", "bin")
        .agg(F.sum("words").alias("words"))
    )
    bins = saved(bins, "mix")
    sizes = bins.groupBy("source").agg(F.sum("words").alias("source_words"))
    targets = source_targets(sizes, weights, share, max_epochs)
    whole = F.when(F.col("source_words") > 0, F.floor(F.col("target") / F.col("source_words") + 1e-9)).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_words")
    )
    up_to_here = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    cuts = (
        bins.withColumn("middle", up_to_here - F.col("words") / 2)
        .alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .groupBy("t.source")
        .agg(
            F.first("t.source_words").alias("source_words"),
            F.first("t.target").alias("target"),
            F.first("t.whole").alias("whole"),
            F.coalesce(F.max(F.when(F.col("middle") < F.col("rest"), F.col("bin"))), F.lit(-1)).alias("last_bin"),
        )
    )
    source, cut = unused_name(docs, "mix_source"), unused_name(docs, "mix_cut")
    cuts = saved(cuts, "mix").select(
        F.col("source").alias(source), F.struct("source_words", "target", "whole", "last_bin").alias(cut)
    )
    joined = docs.join(cuts, docs[source_col].eqNullSafe(cuts[source]), "left")
    repeats = F.col(cut)["whole"] + F.when(place <= F.col(cut)["last_bin"], 1).otherwise(0)
    found = F.struct(
        words.alias("words"),
        F.col(cut)["source_words"].alias("source_words"),
        F.col(cut)["target"].alias("target"),
        repeats.alias("repeats"),
    )
    return with_result(joined, result_col, found).drop(source, cut)


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`mix` takes it, with the columns of ``docs``."""
    name = unused_name(docs, "mix")
    chosen = mix(docs, result_col=name, **options)
    copy, repeats = unused_name(chosen, "copy"), F.col(name)["repeats"]
    rows = chosen.where(repeats > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), repeats)))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])
