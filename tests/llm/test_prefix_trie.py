"""The trie of conversation beginnings against collecting every beginning."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from fareline.llm import jobs, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(conversations):
    members = defaultdict(list)
    for conv, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for k in range(len(turns) + 1):
            members[turns[:k]].append((conv, len(turns)))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for k in range(len(node) + 1):
            leaves[node[:k]] += not children[node]
            saved[node[:k]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    name = lambda node: min(c for c, _ in members[node])
    digest = lambda node: hashlib.sha256(",".join(str(c) for c, n in sorted(members[node]) if n == len(node)).encode()).hexdigest()
    return Counter(
        (name(n), len(n), name(n[:-1]) if n else None, len(m), children[n], leaves[n], saved[n], digest(n))
        for n, m in members.items()
    )


@pytest.mark.parametrize("turns_in_run", [10, 1000])
def test_trie_equals_collecting_all_beginnings(spark, monkeypatch, turns_in_run):
    monkeypatch.setattr(prefix_trie, "RUN_TURNS", turns_in_run)
    pick = random.Random(5)
    turns = [("user", "a b"), ("user", "a"), ("assistant", "a b"), (None, "one two three"), ("", None), ("user:", "")]
    rows = [(k, pick.choices(turns, k=pick.choice([0, 1, 2, 2, 3, 5]))) for k in range(-40, 80)]
    rows += [(k, rows[0][1] + [turns[0]] * 3) for k in range(100, 160)]  # many copies
    rows += [(3, rows[3][1]), (200, None), (201, [turns[1]] * 300)]
    df = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>")
    got = jobs.shared_beginnings(df).select(*COLUMNS).collect()
    assert Counter(tuple(r) for r in got) == brute(rows)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c", 0), (1, None, None, "a", 0), (1, 2, "user", "b", 0), (1, 2, "user", "b", 0), (None, 1, "user", None, 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns int")
    gathered = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in prefix_trie.gather_turns(df).collect()}
    assert gathered == {1: [("", "a"), ("user", "b"), ("user", "b"), ("user", "c")], None: [("user", "")]}


def test_missing_ids_and_empty_tables(spark):
    kind = "conv_id long, turns array<struct<role:string,text:string>>"
    nodes = prefix_trie.prefix_trie(spark.createDataFrame([(None, [("user", "x y")]), (None, [("user", "x y")])], kind)).collect()
    assert {(r["depth"], r["conv_id"], r["n_convs"], r["saved_tokens"]) for r in nodes} == {(0, None, 2, 2), (1, None, 2, 2)}
    assert jobs.shared_beginnings(spark.createDataFrame([], kind)).count() == 0
