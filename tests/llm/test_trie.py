"""The prefix trie against a plain dictionary of prefixes. All conversations are made up."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ledgerline.llm import trie
from ledgerline.llm.trie import SpillingQueue, prefix_trie


def expected(conversations):
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = set()
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(totals[x][0] for x in below) or 1
        totals[node] = leaves, (len(members[node]) - 1) * words + sum(totals[x][1] for x in below)
        ends = ",".join(str(k) for k in sorted(members[node]) if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(below), *totals[node], digest))
    return rows


@pytest.mark.parametrize("top", [1, 30, 10_000])
def test_equals_a_dictionary_of_prefixes(spark, monkeypatch, top):
    monkeypatch.setattr(trie, "TOP_NODES", top)
    monkeypatch.setattr(trie, "PIECE_KEYS", 3)
    pick = random.Random(3)
    made = {}
    for key in range(300):
        length = 60 if key == 7 else pick.choice([0, 1, 2, 3, 5])
        made[key] = tuple((pick.choice(["user", ""]), pick.choice(["hello there", "", "a b c\t"])) for _ in range(length))
    made |= {key: (("user", "the same"), ("assistant", "for many")) for key in range(300, 450)}
    rows = [(k, i, r or None, t or None, k) for k, turns in made.items() for i, (r, t) in enumerate(turns)]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, n int, role string, text string, node long")
    keys = spark.createDataFrame([(k,) for k in made] + [(None,), (5,)], "id long")
    found = [tuple(r) for r in prefix_trie(df, "id", "n", "role", "text", keys).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(made)


def test_odd_rows_and_empty_tables(spark):
    rows = [("b", None, "u", "x"), ("b", 1, "u", "y"), ("b", 1, "u", "y"), ("a", 0, "u", "x"), (None, 0, "u", "x")]
    df = spark.createDataFrame(rows, "id string, n int, role string, text string")
    found = {tuple(r) for r in prefix_trie(df, "id", "n", "role", "text").collect()}
    turns = [("u", "x"), ("u", "y"), ("u", "y")]
    assert found == expected({"b": tuple(turns), "a": tuple(turns[:1])})
    assert prefix_trie(df.limit(0), "id", "n", "role", "text").count() == 0


def test_queue_gives_entries_in_order_from_memory_and_files():
    pick = random.Random(1)
    queue, held = SpillingQueue(most=5), []
    for order in range(0, 1000, 10):
        for _ in range(pick.choice([0, 3, 40])):
            entry = (order + pick.randrange(200), pick.random())
            queue.push(entry)
            held.append(entry)
        due = sorted(x for x in held if x[0] <= order)
        assert list(queue.upto((order,))) == due
        held = [x for x in held if x[0] > order]
    assert list(queue.upto((9999,))) == sorted(held)
