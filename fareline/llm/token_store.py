"""Token ids of a corpus, entropy-coded in blocks that decode independently.

Texts are tokenised once; the ids' frequencies over the whole corpus make one
shared table.  Ids in document order are cut into blocks at document ends, and
each block is coded by a static range asymmetric numeral system with many
interleaved states, so that numpy codes one step of all states at a time.

A store is a folder with two Parquet tables.  ``frequencies`` (``token``,
``slots``) is the shared table; ``blocks`` has a row per block:

* ``shard``, ``block``: place in the order of the corpus;
* ``first``: number of ids before the block in its shard;
* ``doc_ids``, ``lengths``: the documents and their numbers of ids;
* ``checksum``: CRC-32 of the ids as little-endian unsigned 32-bit numbers;
* ``payload``: the code.  It starts with the counts of ids, states, checkpoints
  and code words, then the checkpoints (words left, then all states), then the
  words.  Checkpoint k allows decoding from step ``k * CHECKPOINT_STEPS``.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareline.llm.common import saved
from fareline.session import run_folder

STATES = 2048
BLOCK_IDS = 1 << 19
CHECKPOINT_STEPS = 128
SLOT_BITS = 20
#: Marks that a tokenizer's splitter parts from the letters before them.
MARKS = ".,;:!?%$&#*"
#: Words whose ids a Python worker remembers at most, and the bytes of the longest such word.
REMEMBERED_WORDS, REMEMBERED_BYTES = 800_000, 32
#: Texts that are tokenised at a time.
TEXTS = 500

_LOWEST = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)


class RangeCoder:
    """Codes ids by a table of slots: ``slots[i]`` of the 2**20 slots belong to ``tokens[i]``."""

    def __init__(self, tokens: np.ndarray, slots: np.ndarray):
        self.slots = np.zeros(tokens.max(initial=0) + 1, np.uint64)
        self.slots[tokens] = slots
        self.starts = np.cumsum(self.slots) - self.slots
        self.token_of_slot = np.repeat(np.arange(len(self.slots), dtype=np.uint32), self.slots.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        slots, starts = self.slots[ids], self.starts[ids]
        limits = slots << np.uint64(63 - SLOT_BITS)
        states = np.full(STATES, _LOWEST, np.uint64)
        words, written, checkpoints = [], 0, []
        for step in reversed(range(-(-len(ids) // STATES))):
            at = slice(step * STATES, min((step + 1) * STATES, len(ids)))
            x = states[: at.stop - at.start]
            full = x >= limits[at]
            words.append(x[full].astype(np.uint32))
            written += len(words[-1])
            x[full] >>= _WORD_BITS
            whole, rest = np.divmod(x, slots[at])
            x[:] = (whole << np.uint64(SLOT_BITS)) + rest + starts[at]
            if step % CHECKPOINT_STEPS == 0:
                checkpoints.append(np.uint64(written).tobytes() + states.tobytes())
        head = np.array([len(ids), STATES, len(checkpoints), written], np.uint64).tobytes()
        return b"".join([head, *reversed(checkpoints), *(w.tobytes() for w in reversed(words))])

    def decode(self, payload: bytes, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
        """The ids from a checkpoint on: all that follow, or those of so many checkpoints."""
        n, width, held, total = np.frombuffer(payload, np.uint64, 4).tolist()
        size = 8 * (width + 1)
        left, *states = np.frombuffer(payload, np.uint64, width + 1, 32 + checkpoint * size)
        states = np.array(states, np.uint64)
        words = np.frombuffer(payload, np.uint32, total, 32 + held * size)
        at = total - int(left)
        first = checkpoint * CHECKPOINT_STEPS * width
        stop = n if checkpoints is None else min(n, first + checkpoints * CHECKPOINT_STEPS * width)
        ids = np.empty(max(stop - first, 0), np.uint32)
        for k in range(0, len(ids), width):
            x = states[: min(width, len(ids) - k)]
            slot = x & np.uint64((1 << SLOT_BITS) - 1)
            found = self.token_of_slot[slot]
            ids[k : k + len(x)] = found
            x[:] = self.slots[found] * (x >> np.uint64(SLOT_BITS)) + slot - self.starts[found]
            low = np.flatnonzero(x < _LOWEST)
            x[low] = (x[low] << _WORD_BITS) | words[at : at + len(low)]
            at += len(low)
        return ids


def slot_table(counts: np.ndarray) -> np.ndarray:
    """Slots in proportion to counts, at least one each, 2**20 in all."""
    spare = (1 << SLOT_BITS) - len(counts)
    if spare < 0:
        raise ValueError(f"{len(counts)} different tokens do not fit into 2**{SLOT_BITS} slots")
    slots = 1 + (counts * (spare / max(counts.sum(), 1))).astype(np.int64)
    slots[counts.argmax()] += (1 << SLOT_BITS) - slots.sum()
    return slots


def letter_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """Latin letters as the tokenizer's model sees them, after its normaliser and splitter.

    Empty unless both treat a run of letters letter by letter and part it from the
    marks that follow.
    """
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [(text, None)]
    letters = [c for c in map(chr, range(0x250)) if c.isalpha() and len(normal(c)) == 1 and normal(c).isalpha()]
    forms = {ord(c): "".join(piece for piece, _ in split(normal(c))) for c in letters}
    run = split(normal("".join(letters) + MARKS))
    return forms if run and run[0][0] == "".join(forms.values()) else {}


class WordIds(dict):
    """The ids of words, found on first use, as packed numbers of type ``dtype``.

    The tokenizers meant here never join what white space separates, so a word can
    be encoded by itself.  One of Latin letters, with or without marks after it,
    goes to the model alone, which saves the slow normaliser and splitter.

    Memory is bounded: long words, such as paragraphs in scripts without blanks, are not
    remembered, and when half the allowed number is reached, only words used since the
    last time stay.
    """

    def __init__(self, definition: str, dtype: str):
        self.dtype = dtype
        self.whole = Tokenizer.from_str(definition)
        self.earlier: dict[bytes, bytes] = {}
        self.forms = letter_forms(self.whole)
        self.ignores_case = self.forms.get(ord("A"), "A") == self.forms.get(ord("a"))
        self.knows_ascii = set(ascii_letters.encode()) <= self.forms.keys()
        self.letters = re.compile(f"[{''.join(map(chr, self.forms)) or 'a^'}]+")
        self.added = [token.content.encode().lower() for token in self.whole.get_added_tokens_decoder().values()]

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text.

        Lower case lets words share their memory.  Added tokens are matched with their
        case, so a text with one in any case stays as it is.
        """
        if self.ignores_case:
            lower = text.lower()
            if not any(token in lower for token in self.added):
                text = lower
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        packed = self.earlier.get(word) or self.encoded(word)
        if len(word) <= REMEMBERED_BYTES:
            if 2 * len(self) >= REMEMBERED_WORDS:
                self.earlier = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def encoded(self, word: bytes) -> bytes:
        """The ids of a word not seen before; marks after letters are looked up by themselves."""
        stem = word.rstrip(MARKS.encode())
        if not (stem.isalpha() and self.knows_ascii or self.forms and self.letters.fullmatch(stem.decode())):
            ids = self.whole.encode(word.decode(), add_special_tokens=False).ids
        elif len(stem) < len(word):
            return self[stem] + self[word[len(stem) :]]
        else:
            ids = [token.id for token in self.whole.model.tokenize(stem.decode().translate(self.forms))]
        return array(self.dtype, ids).tobytes()


def id_type(vocabulary: int) -> str:
    """The type code of numbers that hold all ids of a vocabulary: 16 bits if they suffice, else 32."""
    return "H" if vocabulary <= 1 << 16 else "I"


@lru_cache(maxsize=1)
def word_ids(definition: str, dtype: str) -> WordIds:
    """One memory of words for all tasks of a Python worker."""
    return WordIds(definition, dtype)


def tokenize(docs: DataFrame, definition: str, dtype: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, ids, seen, times)``: each text's ids and ``end_id``, packed as numbers of type ``dtype``.

    After its texts, each task adds a row without ids that says how often it has seen which id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(definition, dtype)
        end = array(dtype, [end_id]).tobytes()
        counts = np.zeros(end_id + 1, np.int64)
        parts = (batch[at : at + TEXTS] for batch in batches for at in range(0, len(batch), TEXTS))
        for part in parts:
            ids = [known.of(t.as_py() or b"") + end for t in part.column(1).cast(pa.binary())]
            new = np.bincount(np.frombuffer(b"".join(ids), dtype), minlength=len(counts))
            new[: len(counts)] += counts
            counts = new
            columns = [part.column(0), pa.array(ids, pa.binary()), *(pa.nulls(len(ids), c.type) for c in schema[2:])]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(schema))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pylist([{"seen": seen, "times": counts[seen]}], pa.schema(schema))

    numbers = pa.list_(pa.int64())
    schema = [pa.field("doc_id", pa.int64()), pa.field("ids", pa.binary()), pa.field("seen", numbers), pa.field("times", numbers)]
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary, seen array<long>, times array<long>")


def token_counts(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different ids and how often each occurs, counted over all documents."""
    seen = tokens.where(F.col("ids").isNull()).select(F.inline(F.arrays_zip("seen", "times")))
    rows = seen.groupBy("seen").agg(F.sum("times").alias("times")).toPandas().sort_values("seen")
    return rows["seen"].to_numpy(np.int64), rows["times"].to_numpy(np.int64)


BLOCK_SCHEMA = (
    "shard int, block int, first long, doc_ids array<long>, lengths array<long>, checksum long, payload binary"
)


def write_store(
    docs: DataFrame, definition: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenise ``docs`` and write a store to ``folder``, which must not exist.

    ``definition`` is the JSON text of a tokenizer whose tokens never span white
    space.  Documents come in ascending order of id, nulls first, repeated ids by
    their tokens.  A null or empty text is the end id alone.  Other columns are
    not read; an empty table gives an empty store.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_str(definition)
    one, two, both = (tokenizer.encode(t, add_special_tokens=False).ids for t in ("one", "two", "one\n two"))
    if one + two != both:
        raise ValueError("the tokenizer has to drop white space and split texts there")
    dtype = id_type(max(tokenizer.get_vocab_size(), end_id + 1))
    tokens = saved(tokenize(docs, definition, dtype, end_id, id_col, text_col), "tokens")
    names, counts = token_counts(tokens)
    slots = slot_table(counts) if len(counts) else counts
    table = spark.createDataFrame(list(zip(names.tolist(), slots.tolist())), "token long, slots long")
    table.coalesce(1).write.parquet(f"{folder}/frequencies")
    coder, width = spark.sparkContext.broadcast((names, slots)), np.dtype(dtype).itemsize

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rc = TaskContext.get().partitionId(), RangeCoder(*coder.value)
        block, first, held, doc_ids = 0, 0, [], []

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), dtype)
            row = {
                "shard": shard, "block": block, "first": first, "doc_ids": doc_ids,
                "lengths": [len(x) // width for x in held], "checksum": zlib.crc32(ids.astype("<u4")),
                "payload": rc.encode(ids),
            }
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append(ids)
                doc_ids.append(doc_id)
                size += len(ids) // width
                if size >= BLOCK_IDS:
                    yield packed()
                    block, first, size, held, doc_ids = block + 1, first + size, 0, [], []
        if held:
            yield packed()

    texts = tokens.where(F.col("ids").isNotNull()).select("doc_id", "ids")
    in_order = texts.repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id", "ids")
    in_order.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids before it in the corpus), ``ids`` as 32-bit numbers.

    Every block's checksum is verified; a damaged block is an error.
    """
    rows = spark.read.parquet(f"{folder}/frequencies").toPandas().sort_values("token")
    coder = spark.sparkContext.broadcast((rows["token"].to_numpy(np.int64), rows["slots"].to_numpy(np.int64)))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rc = RangeCoder(*coder.value)
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, checksum, payload = (c[row].as_py() for c in batch.columns)
                ids = rc.decode(payload).astype("<u4").tobytes()
                if zlib.crc32(ids) != checksum:
                    raise ValueError(f"damaged block: its ids start at {start}")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + starts), pa.array(texts, pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    placed = blocks.join(shards, "shard").select(
        F.col("before") + F.col("first"), "doc_ids", "lengths", "checksum", "payload"
    )
    return placed.mapInArrow(decode, "doc_id long, start long, ids binary")


def new_store(docs: DataFrame, definition: str, end_id: int, **columns) -> str:
    """Write a store to a new folder under the shared checkpoint folder and return its path."""
    folder = run_folder(docs.sparkSession, "token_store")
    write_store(docs, definition, end_id, folder, **columns)
    return folder
