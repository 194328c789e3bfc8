"""Line up the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes at their own places.  Where both cut, a group
of tokens ends: its tokens of either side cover the same bytes.  Tokens whose
bytes overlap are linked.

Groups and links come from merging the two sorted lists of token ends.  The merge
is divided along diagonals: a binary search finds how many ends of each list
precede every ``PIECE``-th merged end, so that all pieces have equal work and
none waits for another.  They advance together, one numpy step at a time, whatever
the lengths of the texts.  A group that crosses pieces is closed by the running
count of common ends.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.common import saved

#: Merged ends in one piece.
PIECE = 256
#: Bytes of text that are aligned at a time; a longer text is taken alone.
STEP_BYTES = 1 << 20

#: How byte-level vocabularies split a text before merging bytes.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteLevelVocabulary:
    """A byte-level vocabulary from a tokenizer's JSON text; added tokens in a text are plain text.

    Its ids have to follow the order of its merges, as they do in the public ones.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        added = {token["content"] for token in parts["added_tokens"]}
        vocabulary = {t: i for t, i in parts["model"]["vocab"].items() if t not in added}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.sizes = np.array([len(token) for token in self.bytes])
        coder = tiktoken.Encoding("byte-level", pat_str=WORD_PIECES, mergeable_ranks=ranks, special_tokens={})
        self.encode = lambda text: coder.encode_ordinary(" " + text)


class PieceVocabulary:
    """A vocabulary of pieces with byte fallback, from the bytes of its model file; it puts a blank before each text."""

    def __init__(self, model: bytes):
        coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [
            bytes([int(coder.id_to_piece(i)[3:5], 16)]) if coder.is_byte(i)
            else coder.id_to_piece(i).replace("▁", " ").encode()
            for i in range(coder.get_piece_size())
        ]
        self.sizes = np.array([len(token) for token in self.bytes])
        self.encode = coder.encode


@lru_cache(maxsize=1)
def vocabularies(definition: str, model: bytes) -> tuple[ByteLevelVocabulary, PieceVocabulary]:
    """Both vocabularies, read once in each Python worker."""
    return ByteLevelVocabulary(definition), PieceVocabulary(model)


def before_diagonals(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many ends of ``a`` are among the first ``diagonals`` merged ones; ``a`` goes first where both are equal."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_.copy()
        before[open_] = a[middle[open_]] <= b[diagonals[open_] - 1 - middle[open_]]
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two rising lists of token ends that close with the same end.

    Returns, for every merged end, the tokens of ``a`` and ``b`` that cover the bytes
    before it, and whether it repeats the end before it, which closes a group.
    """
    diagonals = np.arange(0, len(a) + len(b), piece)
    at_a = before_diagonals(a, b, diagonals)
    at_b = diagonals - at_a
    after = np.full(piece + 1, np.iinfo(np.int64).max)
    a_ends, b_ends = np.concatenate([a, after]), np.concatenate([b, after])
    places = np.empty((2, len(diagonals), piece), np.int64)
    for step in range(piece):
        places[0, :, step], places[1, :, step] = at_a, at_b
        from_a = a_ends[at_a] <= b_ends[at_b]
        at_a = at_a + from_a
        at_b = at_b + ~from_a
    in_a, in_b = places.reshape(2, -1)[:, : len(a) + len(b)]
    return in_a, in_b, (in_a > 0) & (a_ends[in_a - 1] == b_ends[in_b])


@dataclass
class Aligned:
    """Some texts' tokens, one text after the other, with their links and groups.

    ``a_stops``, ``b_stops``, ``link_stops`` and ``group_stops`` count what there is up
    to the end of each text, after a leading 0.  Links are places in ``a_ids`` and
    ``b_ids``; ``group_a`` and ``group_b`` count the tokens up to each group's end.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_stops: np.ndarray
    b_stops: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    link_stops: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    group_stops: np.ndarray


def align_texts(texts: list[bytes | None], a: ByteLevelVocabulary, b: PieceVocabulary) -> Aligned:
    """Align texts; one that is null, empty or changed by a tokenizer has no tokens."""
    tokens = []
    for raw in texts:
        text = (raw or b"").decode(errors="replace")
        pair = (a.encode(text), b.encode(text)) if text else ([], [])
        whole = b" " + raw if text else b""
        same = all(b"".join(map(v.bytes.__getitem__, ids)) == whole for v, ids in zip((a, b), pair))
        tokens.append(pair if same else ([], []))

    def joined(side: int, vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        stops = np.cumsum([0, *(len(pair[side]) for pair in tokens)])
        ids = np.fromiter(chain.from_iterable(pair[side] for pair in tokens), np.int32, stops[-1])
        return ids, stops, np.cumsum(vocabulary.sizes[ids])

    (a_ids, a_stops, a_ends), (b_ids, b_stops, b_ends) = joined(0, a), joined(1, b)
    in_a, in_b, closes = merge_ends(a_ends, b_ends)
    link_a, link_b = in_a[~closes], in_b[~closes]
    group_a, group_b = in_a[closes], in_b[closes] + 1
    return Aligned(
        a_ids, b_ids, a_stops, b_stops, link_a, link_b, np.searchsorted(link_a, a_stops),
        group_a, group_b, np.searchsorted(group_a, a_stops, side="right"),
    )


def lists(values: np.ndarray, stops: np.ndarray) -> pa.Array:
    """A list for each text, from the values of all."""
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(values))


def groups(part: Aligned) -> list[pa.Array]:
    """Each text's tokens, and how many of either side there are up to the end of each group."""
    first = np.repeat(np.arange(len(part.a_stops) - 1), np.diff(part.group_stops))
    counts = [part.group_a - part.a_stops[first], part.group_b - part.b_stops[first]]
    return [
        lists(part.a_ids, part.a_stops), lists(part.b_ids, part.b_stops),
        *(lists(c.astype(np.int32), part.group_stops) for c in counts),
    ]


def sizes(part: Aligned) -> list[pa.Array]:
    """Each text's number of tokens, groups and links."""
    return [pa.array(np.diff(s)) for s in (part.a_stops, part.b_stops, part.group_stops, part.link_stops)]


def group_texts(part: Aligned) -> list[pa.Array]:
    """Each text's groups in writing: ``a1,a2|b1;a3|b2,b3`` with the ids as decimal numbers."""
    a_sizes, b_sizes = np.diff(part.group_a, prepend=0), np.diff(part.group_b, prepend=0)
    a_places = np.arange(len(part.a_ids)) + np.repeat(part.group_b - b_sizes, a_sizes)
    b_places = np.arange(len(part.b_ids)) + np.repeat(part.group_a, b_sizes)
    ids = np.empty(len(a_places) + len(b_places), np.int32)
    ids[a_places], ids[b_places] = part.a_ids, part.b_ids
    ends = np.full(len(ids), ord(","), np.uint8)
    ends[a_places[part.group_a - 1]], ends[b_places[part.group_b - 1]] = ord("|"), ord(";")
    stops = part.a_stops + part.b_stops
    # a row of bytes for each id: its digits, right-aligned, and what ends it
    digits = len(str(ids.max(initial=0)))
    powers = 10 ** np.arange(digits - 1, -1, -1)
    table = np.arange(ids.max(initial=0) + 1)[:, None] // powers
    shown = np.concatenate([(table > 0) | (powers == 1), np.ones((len(table), 1), bool)], 1)
    rows = np.concatenate([table % 10 + ord("0"), np.zeros((len(table), 1), int)], 1).astype(np.uint8)[ids]
    rows[:, -1] = ends
    written = rows[shown[ids]].tobytes()
    at = np.concatenate([[0], np.cumsum(shown.sum(1)[ids])])[stops].tolist()
    return [pa.array([written[i : max(i, j - 1)] for i, j in zip(at[:-1], at[1:])], pa.binary()).cast(pa.string())]


def linked_ids(part: Aligned) -> list[pa.Array]:
    """The different pairs of linked ids in each text, and how often each is linked there."""
    text = np.repeat(np.arange(len(part.link_stops) - 1), np.diff(part.link_stops))
    pairs = part.a_ids[part.link_a].astype(np.int64) << 32 | part.b_ids[part.link_b]
    order = np.lexsort((pairs, text))
    pairs, text = pairs[order], text[order]
    new = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    times = np.diff(np.append(new, len(pairs)))
    stops = np.searchsorted(text[new], np.arange(len(part.link_stops)))
    return [lists(c.astype(np.int32), stops) for c in (pairs[new] >> 32, pairs[new] & 0xFFFFFFFF, times)]


#: What :func:`align` can return of each text, with the columns' types.
VIEWS: dict[Callable[[Aligned], list[pa.Array]], str] = {
    groups: "a_ids array<int>, b_ids array<int>, group_a array<int>, group_b array<int>",
    sizes: "n_a long, n_b long, n_groups long, n_links long",
    group_texts: "groups string",
    linked_ids: "linked_a array<int>, linked_b array<int>, times array<int>",
}


def align(
    docs: DataFrame,
    definition: str,
    model: bytes,
    views: Sequence[Callable[[Aligned], list[pa.Array]]] = (groups,),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, ...)``: what ``views`` return of each text's alignment, see ``VIEWS``.

    Side A is the byte-level tokenizer of the JSON text ``definition``, reading each
    text behind a blank; side B the piece tokenizer of the model file's bytes.  Null
    and empty texts, and texts that a tokenizer changes, have no tokens.  Repeated
    rows and null ids give a row each; an empty table gives an empty table; other
    columns are not read.
    """
    files = docs.sparkSession.sparkContext.broadcast((definition, model))
    schema = T.StructType.fromDDL(", ".join(["doc_id long", *(VIEWS[view] for view in views)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = vocabularies(*files.value)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            step = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(False)) // STEP_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                part = align_texts(texts[start:stop].to_pylist(), a, b)
                columns = [batch.column(0)[start:stop], *(c for view in views for c in view(part))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, schema)


def partners(aligned: DataFrame) -> DataFrame:
    """``(linked_a, linked_b, docs, best)`` from the view ``linked_ids``: in how many texts two ids
    are linked, and whether the id of side A has no partner in more."""
    pairs = aligned.select(F.inline(F.arrays_zip("linked_a", "linked_b"))).groupBy("linked_a", "linked_b").agg(
        F.count("*").alias("docs")
    )
    most = F.max("docs").over(Window.partitionBy("linked_a"))  # no id has more partners than side B has ids
    return pairs.withColumn("best", F.col("docs") == most)


def partner_sums(aligned: DataFrame, row_col: str) -> DataFrame:
    """``aligned`` with ``n_best``, its links to best partners, and ``count_sum``, the texts that share each link, summed up.

    ``row_col`` numbers the rows; ``aligned`` should be a written table, as it is read
    three times.  The pairs are written first: Spark then knows their size and sends
    them to all tasks only where they are few.
    """
    pairs = saved(partners(aligned), "partners")
    links = aligned.select(row_col, F.inline(F.arrays_zip("linked_a", "linked_b", "times")))
    sums = links.join(pairs, ["linked_a", "linked_b"]).groupBy(row_col).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"),
    )
    return aligned.drop("linked_a", "linked_b", "times").join(sums, row_col, "left").fillna(0, ["n_best", "count_sum"])
