"""The trie of all conversation beginnings, with statistics of every node.

A node stands for a distinct sequence of first turns; its members are the
conversations that start with it.

1. Each conversation becomes its path: one fingerprint for every turn.  Spark
   deals the conversations to shards by range of path and id and sorts them.
2. A node can reach over a shard's border only if the conversations on both
   sides of it start with the node.  These nodes, a few for each border, form
   the skeleton of the trie, which is broadcast.
3. Each shard is read once, in order, with a stack of open nodes.  Nodes outside
   the skeleton are complete there.  For those in it a shard gives partial sums,
   which are added up over the shards and then from the skeleton's leaves to its root.

The id belongs to the order, so a large group of equal conversations is spread
over several shards, and so are the many children of a common first turn.

Defined results: a null role or text is empty.  Turns are in order of their
number, null first; turns with the same number follow in a fixed order.  Rows
without a conversation id are left out.  Without conversations there is no node,
not even a root.  A task holds the fingerprints of one conversation at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, stored, whole_text
from panelcast.session import cut_lineage

#: Rows or ids gathered before they leave a task.
BATCH = 10_000
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
#: ``skeleton``: the node's own number there; ``above``: that of its parent; ``ends``: ids of members that end at a skeleton node.
SCANNED = f"{NODE}, skeleton bigint, above bigint, ends string"
NAMES = [field.split()[0] for field in SCANNED.split(", ")]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the fingerprint and text length of each turn in order."""
    role, text = whole_text("role"), whole_text("text")
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        F.col("turn").alias("turn"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text))).alias("print"),
        F.length(text).alias("size"),
    )
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn"))
    path = F.transform(ordered, lambda t: F.struct(t["print"].alias("print"), t["size"].alias("size")))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))


class Skeleton:
    """The nodes that reach over a border between shards; number 0 is the root."""

    def __init__(self, borders: list[list[tuple[bytes, int]]]):
        self.parents, self.sizes, self.depths = [None], [0], [0]
        self.children: list[dict[bytes, int]] = [{}]
        for path in borders:
            node = 0
            for turn, size in path:
                if turn not in self.children[node]:
                    self.children[node][turn] = len(self.parents)
                    self.parents.append(node)
                    self.sizes.append(size)
                    self.depths.append(self.depths[node] + 1)
                    self.children.append({})
                node = self.children[node][turn]


def common_start(a: list, b: list) -> int:
    length = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        length += 1
    return length


def find_skeleton(shards: DataFrame) -> Skeleton | None:
    """The skeleton of sorted shards, from the first and last path of each; none if there is one shard only."""
    key = F.struct("path", "conv_id")
    ends = shards.groupBy(F.spark_partition_id().alias("shard")).agg(F.min(key).alias("first"), F.max(key).alias("last")).orderBy("shard").collect()
    plain = lambda row: [(bytes(turn["print"]), turn["size"]) for turn in row.path]
    pairs = [(plain(before.last), plain(after.first)) for before, after in zip(ends, ends[1:], strict=False)]
    return Skeleton([a[: common_start(a, b)] for a, b in pairs]) if pairs else None


class Node:
    """An open node of the stack, with sums over its closed children."""

    __slots__ = ("children", "convs", "ends", "least", "leaves", "saved", "size", "skeleton", "waiting")

    def __init__(self, size: int, skeleton: int | None):
        self.size, self.skeleton = size, skeleton
        self.convs = self.children = self.leaves = self.saved = 0
        self.least = None
        # Ids that end here: those of a skeleton node are sent on, others go into a digest.
        self.ends = [] if skeleton is not None else hashlib.sha256()
        #: Rows of closed children, which wait for this node's smallest member.
        self.waiting: list[list] = []

    def add(self, convs: int, least: int) -> None:
        self.convs += convs
        self.least = least if self.least is None else min(self.least, least)


def scan_shard(skeleton: Skeleton | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All nodes of a sorted shard, or their partial sums if they are in the skeleton."""

    def run(batches):
        rows: list[list] = []
        stack = [Node(0, None if skeleton is None else 0)]

        def send_ends(node: Node) -> None:
            if node.ends:
                rows.append([node.ends[0], *[None] * 7, node.skeleton, None, ",".join(map(str, node.ends))])
                node.ends = []

        def close() -> None:
            node, depth = stack.pop(), len(stack)
            if node.skeleton is not None:
                send_ends(node)
                rows.append([node.least, depth, None, node.convs, node.children, node.leaves, node.saved, None, node.skeleton, None, None])
                return
            for row in node.waiting:
                row[2] = node.least
            rows.extend(node.waiting)
            leaves, saved = max(node.leaves, 1), node.saved + (node.convs - 1) * node.size
            row = [node.least, depth, None, node.convs, node.children, leaves, saved, node.ends.hexdigest(), None, None, None]
            if not stack:
                rows.append(row)
                return
            parent = stack[-1]
            parent.add(node.convs, node.least)
            parent.children += 1
            parent.leaves += leaves
            parent.saved += saved
            if parent.skeleton is None:
                parent.waiting.append(row)
            else:
                row[9] = parent.skeleton
                rows.append(row)

        before: list[bytes] = []
        for batch in batches:
            paths = batch.column("path")
            turns, sizes = (paths.values.field(name).to_pylist() for name in ("print", "size"))
            offsets = paths.offsets.to_pylist()
            for conv, start, end in zip(batch.column("conv_id").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                path = turns[start:end]
                shared = common_start(before, path)
                while len(stack) > shared + 1:
                    close()
                for turn, size in zip(path[shared:], sizes[start + shared : end], strict=True):
                    above = stack[-1].skeleton
                    stack.append(Node(size, None if above is None else skeleton.children[above].get(turn)))
                top = stack[-1]
                if top.skeleton is None:
                    top.ends.update(f",{conv}".encode() if top.convs else str(conv).encode())
                else:
                    top.ends.append(conv)
                    if len(top.ends) >= BATCH:
                        send_ends(top)
                top.add(1, conv)
                before = path
                if len(rows) >= BATCH:
                    yield scanned(rows)
                    rows.clear()
        if stack[0].least is not None or len(stack) > 1:
            while stack:
                close()
            yield scanned(rows)

    return run


def scanned(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.string() if name in ("ends", "ends_sha256") else pa.int64() for name in NAMES]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=NAMES)


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each skeleton node's ids, which come in order."""
    node, digest = None, hashlib.sha256()
    out: list[tuple[int, str]] = []
    for batch in batches:
        for skeleton, ends in zip(batch.column("skeleton").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if skeleton == node:
                digest.update(b",")
            else:
                if node is not None:
                    out.append((node, digest.hexdigest()))
                node, digest = skeleton, hashlib.sha256()
            digest.update(ends.encode())
    if node is not None:
        out.append((node, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["skeleton", "digest"])


def skeleton_nodes(skeleton: Skeleton, scan: DataFrame) -> list[tuple]:
    """The skeleton's nodes as ``(number, *NODE)``: sums over the shards, then over the skeleton from its leaves up."""
    parts = int(scan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    partial = scan.where("skeleton IS NOT NULL AND ends IS NULL").groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), *sums).collect()
    ends = scan.where("ends IS NOT NULL").select("skeleton", "conv_id", "ends").repartition(parts, "skeleton").sortWithinPartitions("skeleton", "conv_id")
    digests = dict(map(tuple, map_batches(ends, digest_ends, "skeleton bigint, digest string").collect()))
    nodes = {row.skeleton: row.asDict() for row in partial}
    # Numbers of parents are smaller than those of their children.
    for number in range(len(skeleton.parents) - 1, -1, -1):
        node = nodes[number]
        node["saved_tokens"] += (node["n_convs"] - 1) * skeleton.sizes[number]
        node["n_leaves"] = max(node["n_leaves"], 1)
        if number:
            above = nodes[skeleton.parents[number]]
            above["conv_id"] = node["conv_id"] if above["conv_id"] is None else min(above["conv_id"], node["conv_id"])
            above["n_children"] += 1
            for sum_ in ("n_convs", "n_leaves", "saved_tokens"):
                above[sum_] += node[sum_]
    return [
        (
            number,
            node["conv_id"],
            skeleton.depths[number],
            nodes[skeleton.parents[number]]["conv_id"] if number else None,
            *[node[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            digests.get(number, hashlib.sha256().hexdigest()),
        )
        for number, node in sorted(nodes.items())
    ]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every node of the trie of ``conv_id, turn, role, text``.

    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the parent
    (root: null); ``n_leaves`` counts childless nodes of the subtree;
    ``saved_tokens`` sums, over the subtree, the characters of each node's last
    turn that need no second reading; ``ends_sha256`` is a digest of the members
    that end at the node.  ``conversations`` names further ids, which may have no turn.
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Spark reads the paths twice to find ranges of equal size.
    paths = cut_lineage(conversation_paths(turns, conversations))
    # The checkpoint fixes the shards, whose borders are looked up before they are scanned.
    shards = cut_lineage(paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id"))
    skeleton = find_skeleton(shards)
    shared = spark.sparkContext.broadcast(skeleton)
    scan = stored(map_batches(shards, lambda batches: scan_shard(shared.value)(batches), SCANNED))
    columns = NAMES[:8]
    if skeleton is None:
        return scan.select(columns)
    top = spark.createDataFrame(skeleton_nodes(skeleton, scan), f"number bigint, {NODE}")
    parents = F.broadcast(top.select(F.col("number").alias("above"), F.col("conv_id").alias("least")))
    rest = scan.where("skeleton IS NULL").join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "least"))
    return rest.select(columns).union(top.select(columns))
