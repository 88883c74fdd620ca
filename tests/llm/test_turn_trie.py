"""The trie of conversations against plain dictionaries. All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from reelflow.llm import turn_trie as trie
from reelflow.llm.radix_tree import Node, insert


def _expected(conversations):
    """The rows of all nodes, from a dictionary of turn sequences."""
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1] or "")) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = sum(below[c][1] for c in children[node]) + (len(members[node]) - 1) * words
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, rows))


@pytest.mark.parametrize("piece_rows, piece_bytes", [(1, 1 << 22), (7, 1 << 22), (50_000, 100), (50_000, 1 << 22)])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, piece_rows, piece_bytes):
    monkeypatch.setattr(trie, "PIECE_ROWS", piece_rows)
    monkeypatch.setattr(trie, "PIECE_BYTES", piece_bytes)
    rng = random.Random(2)
    turns = [("user", "one two  three"), ("assistant", "one two  three"), ("user", ""), ("", "a b\tc"), ("user", "long " * 400)]
    conversations = {i: tuple(rng.choices(turns, k=rng.choice([1, 2, 3, 9]))) for i in range(120)}
    conversations |= {i: tuple(turns[:2]) * 30 for i in range(200, 240)}
    conversations |= {-5: tuple(turns[:2]) * 30 + (turns[2],), 9: (turns[0],), 10: (turns[0],)}
    rows = [(c, t, role or None, text or None) for c, ts in conversations.items() for t, (role, text) in enumerate(ts)]
    rng.shuffle(rows)
    lists = trie.turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5))
    conversations |= {300: (), 301: ()}
    empty = spark.createDataFrame([(300, []), (301, None), (None, None)], "conv_id long, turns array<string>")
    got = trie.turn_trie(lists.unionByName(empty))
    assert sorted(str(tuple(r)) for r in got.collect()) == _expected(conversations)


def test_turns_without_a_number_come_first(spark):
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (1, None, "user", "a")]
    turns = trie.turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first().turns
    assert len(turns) == 3 and turns[0] == turns[1] != turns[2]


def test_no_conversations(spark):
    assert trie.turn_trie(spark.createDataFrame([], "conv_id long, turns array<string>")).count() == 0


def test_radix_tree_holds_all_keys_in_every_layout():
    rng = random.Random(4)
    keys = {bytes([a, *rng.choices(b"xyz", k=rng.randrange(6))]) for a in range(256) for _ in range(3)}
    keys |= {bytes([7, b]) for b in range(40)} | {bytes([8, b]) for b in range(14)} | {bytes([9, b, 1]) for b in (1, 2)} | {b""}
    order = sorted(keys)
    rng.shuffle(order)
    root = Node(b"")
    for key in order:
        insert(root, key, order.index(key))
    found, layouts, waiting = {}, set(), [(root, b"")]
    while waiting:
        node, start = waiting.pop()
        layouts.add(node.layout)
        if node.value is not None:
            found[start + node.prefix] = node.value
        below = list(node.children())
        assert [c.prefix[0] for c in below] == sorted({c.prefix[0] for c in below}) and len(below) == node.size
        assert node is root or node.value is not None or node.size > 1
        waiting += [(c, start + node.prefix) for c in below]
    assert found == {key: i for i, key in enumerate(order)}
    assert layouts == {4, 16, 48, 256}
