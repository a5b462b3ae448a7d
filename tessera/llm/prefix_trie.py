"""The prefix tree of all conversations, from adaptive radix trees.

Every turn gets a fixed-width big-endian id, so a conversation is a string of bytes
and one that starts like another is a prefix of it.  A radix tree over these
strings branches on single bytes: its nodes grow from 4 to 16, 48 and 256 children,
and paths without branches are compressed into one node.  Only byte depths at
which a turn ends are nodes of the conversation tree.

No task holds the whole tree.  While more than a set number of different conversations
share a prefix, they are split by their next turn, which costs one pass for each such turn;
every smaller group becomes one radix tree.  What the trees
found is then summed up along the few split prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import sorted_groups
from tessera.llm.storage import materialize

ID_BYTES = 16  # 12 of a digest of the turn, then the size of its text, which counts when tokens are saved
SIZE_BYTES = 4
TREE_KEYS = 2000  # different conversations to one radix tree, at most
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "_end long, _above binary, _top boolean"
)


class RadixNode:
    """A node reached by byte ``start`` of ``key``, whose compressed path goes on to byte ``end``."""

    __slots__ = ("children", "end", "index", "key", "start", "value")

    def __init__(self, key: bytes, start: int, end: int, value=None):
        self.key, self.start, self.end, self.value = key, start, end, value
        self.index: bytearray | None = bytearray()  # up to 16 children: their bytes, in order of arrival
        self.children: list = []

    def find(self, byte: int) -> RadixNode | None:
        if self.index is None:
            return self.children[byte]
        if len(self.index) == 256:
            slot = self.index[byte]
            return self.children[slot - 1] if slot else None
        slot = self.index.find(byte)
        return self.children[slot] if slot >= 0 else None

    def add(self, byte: int, child: RadixNode) -> None:
        """Add a child under a new byte, in the next larger layout if this one is full."""
        if self.index is not None and len(self.index) == 16:  # to 48: a slot for every byte
            slots = bytearray(256)
            for slot, held in enumerate(self.index, 1):
                slots[held] = slot
            self.index = slots
        elif self.index is not None and len(self.index) == 256 and len(self.children) == 48:  # to 256: no index
            self.children = [self.children[slot - 1] if slot else None for slot in self.index]
            self.index = None
        if self.index is None:
            self.children[byte] = child
        elif len(self.index) == 256:
            self.children.append(child)
            self.index[byte] = len(self.children)
        else:
            self.index.append(byte)
            self.children.append(child)

    def replace(self, byte: int, child: RadixNode) -> None:
        if self.index is None:
            self.children[byte] = child
        elif len(self.index) == 256:
            self.children[self.index[byte] - 1] = child
        else:
            self.children[self.index.find(byte)] = child


def insert(root: RadixNode, key: bytes, value) -> None:
    """Add ``key``, which the tree does not hold yet; the root's path is empty."""
    node, above = root, root
    while True:
        at = node.start + 1
        if key[at : node.end] != node.key[at : node.end]:
            while at < len(key) and key[at] == node.key[at]:
                at += 1
        else:
            at = node.end
        if at < node.end:  # the path splits here
            upper = RadixNode(key, node.start, at)
            above.replace(key[node.start], upper)
            upper.add(node.key[at], node)
            node.start = at
            node = upper
        if at == len(key):
            node.value = value
            return
        below = node.find(key[at])
        if below is None:
            node.add(key[at], RadixNode(key, at, len(key), value))
            return
        above, node = node, below


def tree_nodes(keys: list[bytes], ids: list[int], copies: list[int], size: int) -> Iterator[tuple]:
    """``conv_id, depth, parent's conv_id (None at the top), n_convs, n_children, n_leaves, saved, end`` of all nodes.

    ``ids`` are the smallest of ``copies`` equal conversations, ``end`` is that of those
    that end at the node, and ``size`` belongs to the last turn before the keys.
    """
    root = RadixNode(b"", -1, 0)
    for key, *value in zip(keys, ids, copies, strict=True):
        if key:
            insert(root, key, value)
        else:
            root.value = value
    above: list[tuple[RadixNode, int]] = [(root, -1)]
    for place, (node, _) in enumerate(above):  # grows while it is read: parents before children
        above.extend((child, place) for child in node.children if child is not None)
    # Of each node's children so far: smallest id, conversations, tree nodes right below, leaves, saved tokens.
    below = [[None, 0, 0, 0, 0] for _ in above]
    rows: list[list] = [[] for _ in above]
    for place in range(len(above) - 1, -1, -1):
        node, parent = above[place]
        low, n, tops, leaves, saved = below[place]
        if node.value:
            low, n = node.value[0] if low is None else min(low, node.value[0]), n + node.value[1]
        for depth in range(node.end // ID_BYTES, node.start // ID_BYTES, -1):
            last = depth * ID_BYTES
            text = int.from_bytes(node.key[last - SIZE_BYTES : last], "big") if depth else size
            leaves, saved = leaves or 1, saved + (n - 1) * text
            ends = node.value[0] if node.value and last == node.end else None
            rows[place].append([low, depth, low, n, tops, leaves, saved, ends])
            tops = 1
        if parent >= 0:
            up = below[parent]
            up[0] = low if up[0] is None else min(up[0], low)
            for i, value in enumerate((n, tops, leaves, saved), 1):
                up[i] += value
    nearest: list[int | None] = []  # the smallest id of the last tree node on the way to each node
    for (_, parent), found in zip(above, rows, strict=True):
        up = nearest[parent] if parent >= 0 else None
        if found:
            found[-1][2] = up
        nearest.append(found[0][0] if found else up)
        yield from found


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = _NODE.replace(" long", "").replace(" binary", "").replace(" boolean", "").split(", ")
    types = [pa.int64()] * 8 + [pa.binary(), pa.bool_()]
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], fields)

    for group in sorted_groups(batches, "_group"):
        first = {name: group[name][0].as_py() for name in ("depth", "_parent", "_above", "_size")}
        keys, ids, copies = (group[name].to_pylist() for name in ("_key", "_id", "_copies"))
        for conv, depth, parent, *numbers in tree_nodes(keys, ids, copies, first["_size"]):
            top = depth == 0
            up = first["_parent"] if top else parent
            rows.append((conv, first["depth"] + depth, up, *numbers, first["_above"], top))
        if len(rows) > 10_000:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted ``_same, conv_id``: the smallest id of each run of equal ``_same``, and a hash of all its ids."""
    same, low, digest = None, None, None

    def found(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["_end", "ends"]
        )

    for batch in batches:
        ids = batch["conv_id"].to_pylist()
        keys = batch["_same"].to_pylist()
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        done = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            text = ",".join(map(str, ids[a:b])).encode()
            if keys[a] == same:
                digest.update(b"," + text)
                continue
            if digest:
                done.append((low, digest.hexdigest()))
            same, low, digest = keys[a], ids[a], hashlib.sha256(text)
        yield found(done)
    if digest:
        yield found([(low, digest.hexdigest())])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, tree_keys: int = TREE_KEYS) -> DataFrame:
    """Every different beginning of conversations as one row, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``.  Turns go by ``turn``, null first, equal ones in a
    fixed order; a null role or text counts as empty, and rows without a conv_id are left out.
    ``conversations`` may name (``conv_id``) more conversations, which have no turns.

    A node's members are the conversations that start with it.  Columns:

    * ``conv_id``, the smallest member, and ``depth`` in turns, which together name a node;
      ``parent_conv_id``, the parent's conv_id (null at the root);
    * ``n_convs`` members, ``n_children``, and ``n_leaves``: childless nodes from here down;
    * ``saved_tokens``: code points that need not be computed again if each node from here down is computed once;
    * ``ends_sha256``: a hash of the ids that end here, ascending and joined by commas.

    Without conversations there are no rows.  A conversation's ids must fit in one row, at 16 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.md5(F.concat_ws(":", F.length(role), F.concat(role, text)).cast("binary")), 1, 24)
    turn_id = F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * SIZE_BYTES, "0"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), turn_id.alias("id"))))
    keys = (
        turns.filter("conv_id is not null").groupBy("conv_id").agg(ordered.alias("_turns"))
        .select("conv_id", F.unhex(F.array_join("_turns.id", "")).alias("_key"))
    )
    if conversations is not None:
        turnless = conversations.select("conv_id").filter("conv_id is not null").distinct().join(
            keys.select("conv_id"), "conv_id", "left_anti"
        )
        keys = keys.union(turnless.select("conv_id", F.lit(b"").alias("_key")))
    keys = materialize(keys.withColumn("_same", F.unhex(F.md5("_key"))), "conversation-keys")

    members = keys.select("_same", "conv_id")
    # One task hashes the ids of one set of equal conversations, as a stream: it holds none of them.
    ends = members.repartition("_same").sortWithinPartitions("_same", "conv_id").mapInArrow(
        _end_hashes, "_end long, ends string"
    )
    copies = members.groupBy("_same").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("_copies"))
    open_rows = materialize(
        keys.drop("_same").join(copies.drop("_same"), "conv_id").select(
            F.lit(b"").alias("_group"),
            F.lit(None).cast("binary").alias("_above"),
            F.lit(None).cast("long").alias("_parent"),
            F.lit(0).cast("long").alias("depth"),
            F.lit(0).cast("long").alias("_size"),
            "_key",
            F.col("conv_id").alias("_id"),
            "_copies",
        ),
        "conversation-groups",
    )
    small, split = [], []
    while True:
        large = materialize(
            open_rows.groupBy("_group", "_above", "_parent", "depth", "_size").agg(
                F.count("*").alias("_rows"),
                F.min("_id").alias("conv_id"),
                F.sum("_copies").alias("n_convs"),
                F.min(F.when(F.length("_key") == 0, F.col("_id"))).alias("_end"),
            ).filter(F.col("_rows") > tree_keys),
            "split-prefixes",
        )
        small.append(open_rows.join(large.select("_group"), "_group", "left_anti"))
        if large.isEmpty():
            break
        split.append(large)
        inside = open_rows.filter(F.length("_key") > 0).join(large.select("_group", "conv_id"), "_group")
        turn = F.substring("_key", 1, ID_BYTES)
        open_rows = materialize(
            inside.select(
                F.unhex(F.md5(F.concat("_group", turn))).alias("_group"),
                F.col("_group").alias("_above"),
                F.col("conv_id").alias("_parent"),
                (F.col("depth") + 1).alias("depth"),
                F.conv(F.hex(F.substring(turn, ID_BYTES - SIZE_BYTES + 1, SIZE_BYTES)), 16, 10).cast("long").alias("_size"),
                F.substring("_key", F.lit(ID_BYTES + 1), F.length("_key")).alias("_key"),
                "_id",
                "_copies",
            ),
            "conversation-groups",
        )
    rest = small[0]
    for more in small[1:]:
        rest = rest.union(more)
    nodes = materialize(rest.repartition("_group").sortWithinPartitions("_group").mapInArrow(_trees, _NODE), "tree-nodes")

    below = nodes.filter("_top")
    for large in reversed(split):  # from the longest prefixes up
        sums = below.groupBy("_above").agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("_saved")
        ).withColumnRenamed("_above", "_group")
        summed = materialize(
            large.join(sums, "_group", "left").select(
                "conv_id",
                "depth",
                F.col("_parent").alias("parent_conv_id"),
                "n_convs",
                F.coalesce("n_children", F.lit(0)).alias("n_children"),
                F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                (F.coalesce("_saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("_size")).alias("saved_tokens"),
                "_end",
                "_above",
                F.lit(True).alias("_top"),
            ),
            "split-nodes",
        )
        nodes, below = nodes.union(summed), below.union(summed)
    none = hashlib.sha256().hexdigest()
    return nodes.join(ends, "_end", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends", F.lit(none)).alias("ends_sha256"),
    )
