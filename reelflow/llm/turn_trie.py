"""The prefix trie of conversations: which of them start with the same turns.

A turn becomes an id of fixed width and a conversation the bytes of its ids in
a row. Sorted, these are dealt in pieces to tasks, which build an adaptive
radix tree each. Its branches may lie anywhere in an id, but only whole turns
are nodes of the trie.

A node may go on in the next piece only if it leads to the first or last
conversation of a piece. These few open nodes, about two paths per piece, are
joined in order by one more task, so that a start shared by most conversations
burdens no task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.radix_tree import Node, insert
from reelflow.llm.storage import stored

#: Bytes of a turn's id: twelve of a hash, four with its number of words.
TURN_BYTES = 16
#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Conversations and bytes of ids that one tree holds.
PIECE_ROWS, PIECE_BYTES = 50_000, 1 << 22

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_PIECES = f"piece long, place long, parent long, turn binary, ends binary, ends_sha256 string, {_NODE}"
_JOINED = f"piece long, place long, node long, parent long, ends_sha256 string, {_NODE}"
_COUNTS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn as 32 hexadecimal digits; NULL counts as empty. Equal turns have equal ids."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(content, 1, 24), F.lower(F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0")))


def turn_lists(turns: DataFrame) -> DataFrame:
    """Each conversation's turn ids in order: ``conv_id, turns``.

    Only ids are shuffled, not texts. A NULL turn number comes first; turns
    that share a number are ordered by their ids, and all are kept.
    """
    return (turns.select("conv_id", "turn", turn_id(F.col("role"), F.col("text")).alias("id"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "id")))["id"].alias("turns")))


def turn_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie over ``conversations`` (``conv_id`` and ``turns``, see ``turn_lists``).

    Every different start of a conversation is a node, the empty one included.
    Its members are the conversations that start with it. Columns: ``conv_id``,
    the smallest member; ``depth`` in turns; ``parent_conv_id``, that of the
    parent; ``n_convs``; ``n_children``; ``n_leaves``, nodes without children in
    its subtree; ``saved_tokens``, the words that need no second reading if each
    node of its subtree is read once; ``ends_sha256``, the SHA-256 of the
    comma-joined ids of members without further turns, in ascending order.

    NULL ``turns`` count as none; conversations without an id are left out.
    Without conversations there is no node.
    """
    key = F.unhex(F.array_join(F.coalesce("turns", F.array().cast("array<string>")), ""))
    keys = conversations.where("conv_id is not null").select(key.alias("key"), F.col("conv_id").cast("long").alias("conv_id"))
    pieces = stored(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
                    .mapInArrow(_piece_nodes, _PIECES), "trie-pieces")
    joined = stored(pieces.where("place is not null").drop("parent", "parent_conv_id", "ends_sha256")
                    .repartition(1).sortWithinPartitions("piece", "place").mapInArrow(_joined_nodes, _JOINED), "trie-seams")
    columns = [*_COUNTS, "ends_sha256"]
    smallest = joined.where("piece is null").select("node", F.col("conv_id").alias("parent_conv_id"))
    parents = joined.where("piece is not null").select("piece", F.col("place").alias("parent"), "node").join(smallest, "node")
    upper = joined.where("piece is null").drop("parent_conv_id").join(
        smallest.withColumnRenamed("node", "parent"), "parent", "left").select(columns)
    below = pieces.where("place is null and parent is not null").drop("parent_conv_id").join(
        parents.drop("node"), ["piece", "parent"]).select(columns)
    return pieces.where("place is null and parent is null").select(columns).unionByName(below).unionByName(upper)


def _words(turn: bytes) -> int:
    return int.from_bytes(turn[-4:], "big")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[list[int]]]]:
    """Cut sorted rows into pieces: their different keys, and the conversations of each."""
    keys, members, rows, size = [], [], 0, 0
    for key, conv_id in chain.from_iterable(zip(b.column(0).to_pylist(), b.column(1).to_pylist()) for b in batches):
        if rows and (rows >= PIECE_ROWS or size + len(key) > PIECE_BYTES):
            yield keys, members
            keys, members, rows, size = [], [], 0, 0
        if not keys or keys[-1] != key:
            keys.append(key)
            members.append([])
            size += len(key)
        members[-1].append(conv_id)
        rows += 1
    if rows:
        yield keys, members


class _Bundle:
    """What lies below a place in the tree: its members, and the finished trie nodes that have no parent yet."""

    __slots__ = ("first", "last", "conv_id", "convs", "children", "leaves", "saved", "ends")

    def __init__(self):
        self.first, self.last, self.conv_id, self.convs = None, -1, None, 0
        self.children, self.leaves, self.saved, self.ends = [], 0, 0, None

    def add(self, other: _Bundle) -> None:
        self.first = other.first if self.first is None else min(self.first, other.first)
        self.last = max(self.last, other.last)
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        self.convs += other.convs
        self.children.extend(other.children)
        self.leaves += other.leaves
        self.saved += other.saved


def _piece_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _arrow(_PIECES)
    for number, (keys, members) in enumerate(_pieces(batches)):
        piece = (TaskContext.get().partitionId() << 32) + number
        rows = _tree_nodes(piece, keys, members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _tree_nodes(piece: int, keys: list[bytes], members: list[list[int]]) -> list[list]:
    """The trie nodes of one piece, taken from its radix tree."""
    root = Node(b"")
    for i, key in enumerate(keys):
        insert(root, key, i)
    # Parents come before their children here, so the reverse order finishes children first.
    order = [(root, -1, 0, -1)]
    for at, (node, _, end, _) in enumerate(order):
        order.extend((child, end, end + len(child.prefix), at) for child in node.children())
    bundles = [_Bundle() for _ in order]
    rows = []
    for (node, start, end, above), bundle in zip(reversed(order), reversed(bundles)):
        if node.value is not None:
            own = _Bundle()
            own.first = own.last = node.value
            own.conv_id, own.convs = members[node.value][0], len(members[node.value])
            bundle.add(own)
            bundle.ends = members[node.value]
        for depth in range(end // TURN_BYTES, start // TURN_BYTES, -1):
            bundle = _trie_node(rows, piece, keys, depth, bundle)
        if above >= 0:
            bundles[above].add(bundle)
    return rows


def _trie_node(rows: list[list], piece: int, keys: list[bytes], depth: int, below: _Bundle) -> _Bundle:
    """Append the row of a trie node over ``below``, and return what its parent sees."""
    turn = keys[below.first][(depth - 1) * TURN_BYTES: depth * TURN_BYTES] if depth else b""
    ends = ",".join(map(str, below.ends or [])).encode()
    is_open = below.first == 0 or below.last == len(keys) - 1
    # Nodes on the way to the first key come before the others on the way to the last one.
    place = depth + ((below.first > 0) << 32) if is_open else None
    for child in below.children:
        rows[child][2 if is_open else 8] = place if is_open else below.conv_id
    seen = _Bundle()
    seen.first, seen.last, seen.conv_id, seen.convs = below.first, below.last, below.conv_id, below.convs
    if is_open:
        counts = [len(below.children), below.leaves, below.saved]
        rows.append([piece, place, None, turn, ends, None, below.conv_id, depth, None, below.convs, *counts])
        return seen
    seen.leaves = below.leaves or 1
    seen.saved = below.saved + (below.convs - 1) * _words(turn)
    seen.children = [len(rows)]
    rows.append([piece, None, None, None, None, hashlib.sha256(ends).hexdigest(), below.conv_id, depth, None,
                 below.convs, len(below.children), seen.leaves, seen.saved])
    return seen


def _joined_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the open nodes of all pieces, which come in the order of the trie.

    Gives the number of the joined node for each open node, and a row without
    a piece for each joined node. Only one path is held at a time.
    """
    schema, path, number = _arrow(_JOINED), [], 0

    def close() -> dict:
        node = path.pop()
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * _words(node.pop("turn"))
        node["ends_sha256"] = node.pop("ends").hexdigest()
        node.pop("ended")
        if path:
            above = path[-1]
            node["parent"] = above["node"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
        return node

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            depth, ends = row["depth"], row.pop("ends")
            if len(path) <= depth or path[depth]["turn"] != row["turn"]:
                while len(path) > depth:
                    out.append(close())
                path.append(row | {"piece": None, "place": None, "node": number, "ends": hashlib.sha256(), "ended": False})
                number += 1
            else:
                known = path[depth]
                known["conv_id"] = min(known["conv_id"], row["conv_id"])
                for count in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    known[count] += row[count]
            node = path[depth]
            if ends:
                node["ends"].update(b"," + ends if node["ended"] else ends)
                node["ended"] = True
            out.append({"piece": row["piece"], "place": row["place"], "node": node["node"]})
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    last = []
    while path:
        last.append(close())
    yield pa.RecordBatch.from_pylist(last, schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in ddl.split(", "))])
