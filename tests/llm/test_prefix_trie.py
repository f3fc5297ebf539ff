"""The trie of conversations against a brute-force version.  All conversations are made up for the tests."""
import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlab.llm.prefix_trie import FREE, DoubleArray, gathered_turns, prefix_trie


def sha(ids) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def trie_by_brute_force(conversations: dict) -> list:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
        ends[turns].append(c)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n],
                   saved[n], sha(ends[n])) for n in members)


def turn_rows(spark, conversations: dict):
    rows = [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv long, turn long, role string, text string").repartition(4)


def nodes(frame) -> list:
    assert frame.columns == ["conversation", "depth", "parent", "n_conversations", "n_children", "n_leaves", "saved_words", "ends"]
    return sorted(map(tuple, frame.fillna(-1, ["parent"]).collect()))


@pytest.mark.parametrize("shards", [None, 1, 5, 40])
def test_trie_equals_brute_force_however_it_is_dealt(spark, shards):
    choose = random.Random(8)
    said = [(role, text) for role in ("user", "assistant") for text in ("", "hi", "hi there\t you", "one  two")]
    conversations = {c * 7: choose.choices(said, k=choose.randint(1, 6)) for c in range(150)}
    conversations |= {5000 + c: [said[1]] * 3 for c in range(30)}  # equal ones, and ones that go on from them
    conversations |= {6000 + c: [said[1]] * (c % 12 + 1) for c in range(30)}
    trie = prefix_trie(gathered_turns(turn_rows(spark, conversations), "conv", "turn", "role", "text"), shards)
    assert nodes(trie) == trie_by_brute_force(conversations)


def test_a_conversation_that_many_repeat(spark):
    ids = range(0, 30_000, 3)
    equal = spark.createDataFrame([(i, 0, "user", "Good morning") for i in ids], "conv long, turn long, role string, text string")
    got = nodes(prefix_trie(gathered_turns(equal, "conv", "turn", "role", "text"), 3))
    assert got == [(0, 0, -1, 10_000, 1, 1, 2 * 9999, sha([])), (0, 1, 0, 10_000, 0, 1, 2 * 9999, sha(ids))]


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b c"), (2, 5, "", ""), (2, 6, "user", "b c"), (None, 0, "user", "x"),
            (3, 1, "user", "x"), (3, 1, "user", "x"), (4, 0, "user", "long " * 50_000), (5, 0, "ab", "c"), (6, 0, "a", "bc")]
    turns = spark.createDataFrame(rows, "conv long, turn long, role string, text string").withColumn("id", F.lit("other"))
    expected = {1: [("", ""), ("user", "b c")], 2: [("", ""), ("user", "b c")], 3: [("user", "x")] * 2,
                4: [("user", "long " * 50_000)], 5: [("ab", "c")], 6: [("a", "bc")]}
    gathered = gathered_turns(turns, "conv", "turn", "role", "text")
    assert nodes(prefix_trie(gathered)) == trie_by_brute_force(expected)
    # without turns a conversation ends at the root
    bare = gathered.withColumn("turns", F.when(F.col("id") == 3, F.slice("turns", 1, 0)).when(F.col("id") != 4, F.col("turns")))
    assert nodes(prefix_trie(bare)) == trie_by_brute_force(expected | {3: [], 4: []})
    assert prefix_trie(gathered.limit(0)).collect() == []


def test_double_array_leads_every_sequence_to_its_own_slot():
    draw = np.random.default_rng(3)
    sequences = sorted({tuple(draw.integers(0, 50, draw.integers(0, 7))) for _ in range(2000)})
    lengths = np.array([len(s) for s in sequences])
    trie = DoubleArray(np.array([c for s in sequences for c in s]), lengths)
    for sequence, last in zip(sequences, trie.last):
        at = 0
        for code in sequence:
            down = trie.base[at] + code
            assert trie.check[down] == at
            at = down
        assert at == last
    assert len(set(trie.last)) == len(sequences)
    assert np.flatnonzero(trie.check != FREE)[-1] < 1.5 * len({s[:k] for s in sequences for k in range(len(s) + 1)})
