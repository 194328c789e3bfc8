"""Token alignment against a walk along both lists of tokens, text by text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareline.llm import alignment, jobs

TEXTS = [
    "The tram stops here, doesn't it?", "", None, " ", "  two  blanks \n\n", "ΣΑΣ 日本語 \U0001f600\U0001f600 naïve", "a▁b",
    "<|endoftext|> and </s><0x0A>", "x\x00y\r\n\tz", "a" * 5000, "word after word " * 3000, "The tram stops here, doesn't it?",
]


@pytest.fixture(scope="module")
def files():
    return jobs.tokenizer_file(jobs.BYTE_LEVEL_FILE).decode(), jobs.tokenizer_file(jobs.PIECES_FILE)


def walk(a, b):
    """Groups and links of two lists of ``(id, bytes)``."""
    groups, links, i, j, start, at_a, at_b = [], [], 0, 0, (0, 0), 0, 0
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        end_a, end_b = at_a + len(a[i][1]), at_b + len(b[j][1])
        if end_a <= end_b:
            i, at_a = i + 1, end_a
        if end_b <= end_a:
            j, at_b = j + 1, end_b
        if end_a == end_b:
            groups.append("|".join(",".join(str(t) for t, _ in x) for x in (a[start[0] : i], b[start[1] : j])))
            start = i, j
    return ";".join(groups), links


def test_alignment_follows_both_lists(spark, files):
    whole = Tokenizer.from_str(files[0])
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    known = alignment.vocabularies(*files)
    want, shared = {}, Counter()
    for k, text in enumerate(TEXTS):
        ids = (whole.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        tokens = [[(i, v.bytes[i]) for i in side] for side, v in zip(ids, known)]
        if text and any(b"".join(t for _, t in side) != f" {text}".encode() for side in tokens):
            tokens = [[], []]
        want[k] = (*map(len, tokens), *walk(*tokens))
        shared.update(set(want[k][3]))
    assert want[6][:2] == (0, 0) and want[5][0] > 0
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("groups", F.lit("own"))
    views = (alignment.sizes, alignment.group_texts, alignment.linked_ids)
    found = alignment.align(docs, *files, views=views).withColumn("row", F.col("doc_id"))
    rows = {r["doc_id"]: r for r in alignment.partner_sums(found, "row").collect()}
    most = Counter()
    for (a, _), n in shared.items():
        most[a] = max(most[a], n)
    for k, (n_a, n_b, groups, links) in want.items():
        r = rows[k]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_links"]) == (n_a, n_b, groups, len(links)), TEXTS[k]
        assert r["count_sum"] == sum(shared[x] for x in links)
        assert r["n_best"] == sum(shared[x] == most[x[0]] for x in links)


def test_groups_cut_the_tokens(spark, files):
    docs = spark.createDataFrame([(None, "The tram stops"), (1, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in alignment.align(docs, *files).collect()}
    assert rows[1]["a_ids"] == rows[1]["group_a"] == []
    r, (a, b) = rows[None], alignment.vocabularies(*files)
    for i, j in zip(r["group_a"], r["group_b"]):
        assert b"".join(a.bytes[t] for t in r["a_ids"][:i]) == b"".join(b.bytes[t] for t in r["b_ids"][:j])
    assert (r["group_a"][-1], r["group_b"][-1]) == (len(r["a_ids"]), len(r["b_ids"]))
    assert alignment.align(docs.limit(0), *files).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 7, 256])
def test_pieces_merge_like_one(piece):
    pick = random.Random(piece)
    for size in (1, 2, 50, 3000):
        a, b = (np.array(sorted({*pick.sample(range(1, 4 * size), size), 4 * size})) for _ in range(2))
        in_a, in_b, closes = alignment.merge_ends(a, b, piece)
        both = sorted([(e, 0) for e in a] + [(e, 1) for e in b])
        assert [(min(a[i], b[j]) if i < len(a) else b[j]) for i, j in zip(in_a, in_b)] == [e for e, _ in both]
        assert closes.sum() == len(set(a) & set(b))
