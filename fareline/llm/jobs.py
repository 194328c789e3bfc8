"""The text operators applied to the tables of a folder.

Every job takes ``(spark, tables_dir)``, works on the whole table and returns
one row per document (or conversation) with counts and digests of the result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (
    alignment, chat, decontaminate, language, line_dedup, mixing, personal_data, prefix_trie, quality, rule_cascade, simhash,
    token_store, top_scores,
)
from fareline.llm.common import is_held_out, saved
from fareline.tables import table_path

#: A text scores as good from here on.
GOOD_SCORE = 0.7

#: The id that ends each document in a token store.
END_ID = 2

TOKENIZER_FILE = "word_bpe_49k.json"

#: The two tokenizers whose tokens are lined up.
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.Trees:
    """The classifier, learnt from the labels outside the held-out quarter of ids."""
    labels = table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return quality.fit(docs, labels)


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; ``held_out`` ones were not trained on."""
    docs = table(spark, tables_dir, "documents")
    scored = quality.score(docs, quality_model(spark, docs, tables_dir))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark passages in every document: words hit, items found, and whether it counts as contaminated."""
    found = decontaminate.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    passages = F.col("passages")
    n_hit = F.size(passages["hits"]).cast("long")
    return found.select(
        "doc_id",
        passages["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(passages["items"]).cast("long").alias("n_items"),
        hex_digest(F.array_join(passages["items"], ",")).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= passages["n_words"])).alias("contaminated"),
    )


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes, and its source's target."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id",
        F.col("mix.words").alias("size"),
        F.col("mix.source_words").alias("source_size"),
        F.col("mix.target").alias("target"),
        (F.col("mix.words") * F.col("mix.repeats")).alias("taken"),
    )


def chat_formatting(conversations: DataFrame) -> DataFrame:
    """Format conversations and read turns and trained text back from the output."""
    done = chat.format_conversations(conversations)
    trained = chat.trained_text(F.col("segments"))
    turns = done.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"), "formatted", "valid")
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        hex_digest(joined).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        hex_digest(F.col("trained")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take lines out of every document that ten documents or more share."""
    kept = line_dedup.drop_common_lines(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", hex_digest(F.col("text")).alias("kept_sha256"))


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; ``held_out`` ones were not trained on."""
    docs = table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~is_held_out(F.col("doc_id"))))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenizer_definition(folder: str | None = None) -> str:
    """The JSON text of the tokenizer that token stores use."""
    return tokenizer_file(TOKENIZER_FILE, folder).decode()


def store_contents(spark: SparkSession, folder: str) -> DataFrame:
    """What a token store holds of each document: where its ids start, how many they are, and their checksum."""
    return token_store.read_store(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to a token store and read them back."""
    folder = token_store.new_store(table(spark, tables_dir, "documents"), tokenizer_definition(), END_ID)
    return store_contents(spark, folder)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document, the two base rules, and the verdict of all rules."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = rule_cascade.by_rejection_per_cost(docs)
    docs = docs.select("doc_id", *[c.alias(name) for name, c in rule_cascade.text_statistics(F.col("text")).items()])
    found = rule_cascade.cascade(docs, rules, {name: F.col(name) for name in rule_cascade.STATISTICS})
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("rejected_by").isNull()).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.group_near_duplicates(table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), F.col("group").alias("component_id"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the common kinds and all spans."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    spans = F.col("personal_data")
    common = ("email", "ip", "card", "phone")
    of_kind = lambda kind: lambda span: span["kind"] == kind
    listed = lambda rows: F.array_join(
        F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *[F.size(F.filter(spans, of_kind(k))).cast("long").alias(f"n_{k}") for k in common],
        hex_digest(listed(F.filter(spans, lambda s: s["kind"].isin(*common)))).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line up the tokens of two tokenizers in every document: groups, links, and how common the links are."""
    aligned = alignment.align(
        table(spark, tables_dir, "documents"), tokenizer_file(BYTE_LEVEL_FILE).decode(), tokenizer_file(PIECES_FILE),
        views=(alignment.sizes, alignment.group_texts, alignment.linked_ids),
    )
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(hex_digest(F.col("groups")))
    aligned = saved(
        aligned.withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups"), "alignment"
    )
    return alignment.partner_sums(aligned, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


#: A search takes every vector whose id is a multiple of this as a query.
QUERY_EVERY = 20
#: Results of each query.
RESULTS = 20


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vectors with the highest inner products for each query vector, among all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return top_scores.top_scores(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, RESULTS)


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """The trie of conversation beginnings, from one row per conversation with its ``turns``."""
    conversations = saved(conversations.select("conv_id", "turns"), "conversations")
    ends = prefix_trie.ending_digests(conversations)
    nodes = prefix_trie.prefix_trie(conversations).join(ends, "node", "left")
    return nodes.fillna({"ends_sha256": hashlib.sha256(b"").hexdigest()}).drop("node")
