"""The tree of conversation beginnings, for serving and training on shared prefixes once.

A node is a distinct sequence of first turns; below it lie all conversations that start
with it. Each task puts its conversations into a compact trie, in which a chain of nodes
without a branch is one edge. Every edge can be found by the signature of one prefix, that
whose depth within the edge is divisible by the highest power of two. So the edge where a
conversation leaves the trie is found in steps that grow with the logarithm of its turns.
Edges are then expanded into nodes, and nodes of several tasks are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iophase.session import run_folder

#: Bytes per prefix in a path: the digest of all its turns, then its last text's length.
DIGEST_BYTES = 16
STEP = DIGEST_BYTES + 8
#: A task hands a trie on when its conversations take so many bytes, and begins another.
TRIE_BYTES = 1 << 24
#: Ids are listed in blocks of so many consecutive numbers.
IDS_PER_BLOCK = 1 << 16


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Edge:
    """The prefixes of ``path`` deeper than ``top`` and up to ``end`` turns."""

    __slots__ = ("path", "top", "end", "parent", "least", "sums")

    def __init__(self, path: bytes, top: int, end: int, parent: Edge | None, width: int):
        self.path, self.top, self.end, self.parent = path, top, end, parent
        self.least: int | None = None
        self.sums = [0] * width


class PrefixTrie:
    """A compact trie of paths; ``width`` numbers are added up over the paths below a node."""

    def __init__(self, width: int):
        self.width = width
        self.root = Edge(b"", -1, 0, None, width)
        self.edges = [self.root]
        self.handles: dict[bytes, Edge] = {}
        self.names: dict[bytes, Edge] = {}
        self.size = 0

    def _register(self, edge: Edge) -> None:
        self.names[at(edge.path, edge.top + 1)] = edge
        self.handles[at(edge.path, fattest(edge.top, edge.end))] = edge

    def locate(self, path: bytes) -> Edge:
        """The edge in which ``path`` ends or leaves the trie, by fat binary search."""
        low, high, edge = 0, len(path) // STEP, self.root
        while low < high:
            middle = fattest(low, high)
            hit = self.handles.get(at(path, middle))
            if hit is None:
                high = middle - 1
            elif hit.end <= len(path) // STEP and at(path, hit.end) == at(hit.path, hit.end):
                low, edge = hit.end, hit
            else:
                return hit
        return self.names.get(at(path, low + 1), edge)

    def insert(self, paths: list[tuple[bytes, int, list[int]]]) -> None:
        """Add a batch of paths, each with its conversation's id and numbers.

        All are located in the trie as it is; what the batch itself adds is met on the way.
        """
        exits = [self.locate(path) for path, _, _ in paths]
        for (path, conv, numbers), edge in zip(paths, exits, strict=True):
            edge = self._ending(path, edge)
            edge.least = conv if edge.least is None else min(conv, edge.least)
            edge.sums = [a + b for a, b in zip(edge.sums, numbers, strict=True)]
            self.size += len(path) + STEP

    def _ending(self, path: bytes, edge: Edge) -> Edge:
        """The edge that ends where ``path`` does; edges are split and added as needed."""
        turns = len(path) // STEP
        while edge.parent and at(path, edge.top + 1) != at(edge.path, edge.top + 1):
            edge = edge.parent
        while True:
            common, beyond = max(edge.top, 0), min(edge.end, turns)
            while common < beyond:
                middle = (common + beyond + 1) // 2
                if at(path, middle) == at(edge.path, middle):
                    common = middle
                else:
                    beyond = middle - 1
            if common < edge.end:
                upper = Edge(edge.path, edge.top, common, edge.parent, self.width)
                edge.top, edge.parent = common, upper
                self._register(edge)
                self._register(upper)
                self.edges.append(upper)
                edge = upper
            if common == turns:
                return edge
            below = self.names.get(at(path, common + 1))
            if below is None:
                below = Edge(path, common, turns, edge, self.width)
                self._register(below)
                self.edges.append(below)
                return below
            edge = below

    def nodes(self) -> Iterator[tuple]:
        """``node, parent, depth, chars, conv_id`` and the sums of every node."""
        for edge in sorted(self.edges, key=lambda e: -e.end):
            if edge.parent:
                up = edge.parent
                up.least = edge.least if up.least is None else min(up.least, edge.least)
                up.sums = [a + b for a, b in zip(up.sums, edge.sums, strict=True)]
            for depth in range(edge.top + 1, edge.end + 1):
                node = at(edge.path, depth)
                yield (node, at(edge.path, depth - 1) if depth else None, depth,
                       int.from_bytes(node[DIGEST_BYTES:], "big"), edge.least, *edge.sums)


def at(path: bytes, depth: int) -> bytes:
    """What ``path`` holds for its first ``depth`` turns; empty for none or too many."""
    return path[(depth - 1) * STEP: depth * STEP] if depth else b""


def _tries(width: int, schema: pa.Schema) -> Callable:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(width)

        def rows() -> Iterator[pa.RecordBatch]:
            held = []
            for node in trie.nodes():
                held.append(node)
                if len(held) == 50_000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held, strict=True))),
                                                     schema=schema)
                    held = []
            columns = zip(*held, strict=True) if held else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                paths, convs, *numbers = batch.slice(start, 1000).to_pydict().values()
                trie.insert(list(zip(paths, convs, map(list, zip(*numbers, strict=True)),
                                     strict=True)))
                if trie.size > TRIE_BYTES:
                    yield from rows()
                    trie = PrefixTrie(width)
        if trie.size:
            yield from rows()

    return build


def _added_up(paths: DataFrame, *numbers: str) -> DataFrame:
    """Nodes above all ``paths``: the least ``conv_id`` below each, and sums of ``numbers``.

    Paths are dealt in order, so that tasks share few nodes; equal ones are dealt by id.
    """
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()),
                        ("chars", pa.int64()), ("conv_id", pa.int64()),
                        *((n, pa.int64()) for n in numbers)])
    kinds = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'bigint'}" for f in schema)
    parts = (paths.select("path", "conv_id", *numbers).repartitionByRange("path", "conv_id")
             .mapInArrow(_tries(len(numbers), schema), kinds))
    return parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        *(F.sum(n).alias(n) for n in numbers))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``: what stands for each beginning, of ``STEP`` bytes each."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    said = F.struct("turn", F.unhex(F.sha2(whole, 256)).alias("digest"),
                    F.char_length(text).cast("bigint").alias("chars"))
    each = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), said.alias("said"))
    every = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"),
                                 F.lit(None).cast(each.schema["said"].dataType).alias("said"))
    lists = (each.unionByName(every).where("conv_id is not null")
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")))

    @F.arrow_udf("binary")
    def path(digests: pa.Array, chars: pa.Array) -> pa.Array:
        paths = []
        for own, sizes in zip(digests.to_pylist(), chars.to_pylist(), strict=True):
            so_far, steps = hashlib.sha256(), []
            for digest, size in zip(own, sizes, strict=True):
                so_far.update(digest)
                steps += [so_far.digest()[:DIGEST_BYTES], size.to_bytes(8, "big")]
            paths.append(b"".join(steps))
        return pa.array(paths, pa.binary())

    return lists.select("conv_id", path("said.digest", "said.chars").alias("path"))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ids of a node, joined by commas; rows come by node, in order of ids."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(*batch.select(["node", "ids"]).to_pydict().values(), strict=True):
            if key != node:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                          pa.array([d[1] for d in done], pa.string())],
                                         names=["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])],
                                         names=["node", "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` where conversations end. A long list is never in memory."""
    end = F.expr(f"substring(path, greatest(octet_length(path) - {STEP - 1}, 1), {STEP})")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    return (paths.groupBy(end.alias("node"), F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block"))
            .agg(F.array_join(ids, ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "block")
            .mapInArrow(_listed, "node binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken in order of
    ``turn``, missing numbers first, and turns that share a number in a fixed order of their
    content. Two turns are equal if role and text are; a missing one counts as empty.
    ``conversations`` may name more ``conv_id``, of conversations without turns. Rows without
    ``conv_id`` belong to no conversation. Without conversations there are no nodes.

    - ``conv_id``, ``depth``: the least conversation that starts so, and the number of turns;
      together they name a node. ``parent_conv_id`` is that of the node one turn shorter.
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations that start so, nodes one turn
      longer, and nodes from here on that no turn follows.
    - ``saved_chars``: characters of all texts from here on that need not be repeated, if
      every node's last text is kept once.
    - ``ends_sha256``: SHA-256 of the ids of conversations that end here, in order.

    A conversation's digests (48 bytes a turn) must fit in a task's memory; its texts need
    not. No node, however many conversations it has, is gathered in one task.
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "prefix-tree")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    paths = stored(_paths(turns, turns.where("false") if conversations is None else conversations), "paths")
    nodes = stored(_added_up(paths.withColumn("n_convs", F.lit(1).cast("bigint")), "n_convs"), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    # Nodes with one least conversation are the last ones on its path: none of them lies
    # below another conversation's node that it does not share.
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(
        Window.unboundedPreceding, -1)
    kept = (F.col("n_convs") - 1) * F.col("chars")
    nodes = stored(nodes.join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", kept.alias("saved"),
        F.coalesce("n_children", F.lit(0).cast("bigint")).alias("n_children"),
        F.coalesce(F.sum(kept).over(before), F.lit(0)).alias("saved_above")), "counted")
    own = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("saved"),
        F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"))
    below = _added_up(paths.join(own, "conv_id"), "saved", "n_leaves").select(
        "node", F.col("saved").alias("saved_below"), "n_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, "node").join(_ends(paths), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("saved_below") - F.col("saved_above")).alias("saved_chars"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
