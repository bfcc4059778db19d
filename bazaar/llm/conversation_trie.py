"""The prefix trie of conversations: which openings they share, how often, and what sharing saves.

Each task inserts its conversations into z-fast tries. Such a trie is compacted: a node stands for a
whole run of turns between two branchings, and is filed under the digest of one prefix only,
that whose length is the "two-fattest" number of the run (the one divisible by the greatest power of
two). A search therefore halves the lengths left with each lookup instead of walking down turn by turn.
The nodes are then expanded to one row per turn, and Spark merges the tries of all tasks.

Of all conversations through a node, the one with the smallest id owns it. What a conversation
owns is the end of its path, so sums over subtrees need one row per owner and depth.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import ship_by_value, work_dir

ship_by_value(__name__)

ROOT = b"\0" * 16
TURNS_HELD = 500_000
"""Turns a task holds in one trie before it passes the rows on and begins another."""


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the greatest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(eq=False)
class Node:
    """A run of turns at depths low + 1 to high. `path` is that of any conversation through it."""

    low: int
    high: int
    path: list[bytes]
    parent: Node | None
    least: int | None = None
    ended: int = 0
    children: dict[bytes, Node] = field(default_factory=dict)


class ZFastTrie:
    """Prefixes are given by digests: path[d] stands for the first d turns, path[0] for none."""

    def __init__(self) -> None:
        self.root = Node(-1, 0, [ROOT], None)
        self.handles: dict[bytes, Node] = {ROOT: self.root}
        self.nodes = [self.root]
        self.turns = 0

    def _file(self, node: Node) -> None:
        self.handles[node.path[fattest(node.low, node.high)]] = node

    def exit_node(self, path: list[bytes]) -> Node:
        """The node on whose run the path ends or leaves the trie, found by fat binary search."""
        low, high, node = 0, len(path) - 1, self.root
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.high >= len(path) or found.path[found.high] != path[found.high]:
                return found
            else:
                low, node = found.high, found
        return node.children.get(path[low + 1], node) if low + 1 < len(path) else node

    def insert(self, path: list[bytes], least: int, times: int) -> None:
        """Add `times` conversations with the same turns, the smallest id among them being `least`."""
        node, last = self.exit_node(path), len(path) - 1
        same, differs = max(node.low, 0), min(node.high, last) + 1
        while same + 1 < differs:
            middle = (same + differs) // 2
            same, differs = (middle, differs) if node.path[middle] == path[middle] else (same, middle)
        if same < node.high:
            node = self._split(node, same)
        if last > same:
            leaf = Node(same, last, path, node)
            node.children[path[same + 1]] = leaf
            self._add(leaf)
            node = leaf
        node.ended += times
        node.least = least if node.least is None else min(node.least, least)

    def _split(self, node: Node, at: int) -> Node:
        """Cut a node's run after depth `at`; returns the new upper part."""
        upper = Node(node.low, at, node.path, node.parent, children={node.path[at + 1]: node})
        node.parent.children[node.path[node.low + 1]] = upper
        del self.handles[node.path[fattest(node.low, node.high)]]
        node.low, node.parent = at, upper
        self._file(node)
        self._add(upper)
        return upper

    def _add(self, node: Node) -> None:
        self._file(node)
        self.nodes.append(node)
        self.turns += node.high - node.low

    def expanded(self):
        """(depth, key, conv_id, n_convs, longer) for every prefix; longer: a conversation goes on from there."""
        through = {id(node): node.ended for node in self.nodes}
        for node in sorted(self.nodes, key=lambda node: -node.high):
            if node.parent is not None:
                through[id(node.parent)] += through[id(node)]
                node.parent.least = node.least if node.parent.least is None else min(node.parent.least, node.least)
            for depth in range(node.low + 1, node.high + 1):
                yield depth, node.path[depth], node.least, through[id(node)], depth < node.high or bool(node.children)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def prefix_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, words) of conversations(conv_id, turns: array of (digest, words)): one digest per prefix."""
    def chain(batches):
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
                path = [ROOT]
                for turn in turns or []:
                    path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=16).digest())
                rows.append((conv_id, path, [0, *(turn["words"] for turn in turns or [])]))
            yield _batch(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("path", pa.list_(pa.binary())), ("words", pa.list_(pa.int64()))])
    return conversations.select("conv_id", "turns").mapInArrow(chain, "conv_id long, path array<binary>, words array<long>")


def insert_all(paths: DataFrame) -> DataFrame:
    """(depth, key, conv_id, n_convs, longer): the prefixes that each task's conversations have in common."""
    def build(batches):
        trie = ZFastTrie()
        for batch in batches:
            times, least = Counter(), {}
            for conv_id, path in sorted(zip(batch["conv_id"].to_pylist(), batch["path"].to_pylist())):
                times[path[-1]] += 1
                least.setdefault(path[-1], (conv_id, path))
            for end, (conv_id, path) in least.items():
                trie.insert(path, conv_id, times[end])
            if trie.turns > TURNS_HELD:
                yield _batch(list(trie.expanded()), schema)
                trie = ZFastTrie()
        if trie.root.ended or trie.root.children:
            yield _batch(list(trie.expanded()), schema)

    schema = pa.schema([("depth", pa.int64()), ("key", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("longer", pa.bool_())])
    return paths.select("conv_id", "path").mapInArrow(build, "depth long, key binary, conv_id long, n_convs long, longer boolean")


def subtree_sums(owners: DataFrame) -> DataFrame:
    """What each owner adds to every prefix of its path: (key, depth, n_children, n_leaves, saved_tokens).

    owners(conv_id, path, words, owned): owned holds (depth, n_convs, longer) of the nodes it owns, by depth.
    """
    def add(batches):
        for batch in batches:
            rows = []
            for path, words, owned in zip(*(batch[c].to_pylist() for c in ("path", "words", "owned"))):
                top, saved, leaf = owned[0]["depth"], 0, int(not owned[-1]["longer"])
                for depth in range(len(path) - 1, -1, -1):
                    if depth >= top:
                        saved += (owned[depth - top]["n_convs"] - 1) * words[depth]
                    rows.append((path[depth], depth, int(top <= depth + 1 < len(path)), leaf, saved))
            yield _batch(rows, schema)

    schema = pa.schema([("key", pa.binary())] + [(c, pa.int64()) for c in ("depth", "n_children", "n_leaves", "saved_tokens")])
    return owners.mapInArrow(add, "key binary, depth long, n_children long, n_leaves long, saved_tokens long")


def ends(paths: DataFrame) -> DataFrame:
    """(key, ends_sha256) for prefixes that are whole conversations: the hash of their ids in ascending order.

    The ids run through the hash in sorted order, so a task never holds those of one prefix together.
    """
    def digest(batches):
        key, hasher = None, None
        for batch in batches:
            done = []
            for at, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
                if at != key:
                    done += [(key, hasher.hexdigest())] if hasher else []
                    key, hasher = at, hashlib.sha256(str(conv_id).encode())
                else:
                    hasher.update(b",%d" % conv_id)
            yield _batch(done, schema)
        if hasher:
            yield _batch([(key, hasher.hexdigest())], schema)

    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    last = paths.select(F.element_at("path", -1).alias("key"), "conv_id")
    return last.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest, "key binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of conversations(conv_id, turns: array of (digest binary, words long)).

    Each conv_id stands in one row; a null or empty array is a conversation without turns, which is a member of the
    root only. One row per node: conv_id, its smallest member; depth; parent_conv_id, null for the root; n_convs,
    n_children, n_leaves; saved_tokens, the words of repeated turns at and below it; ends_sha256.
    No conversations, no nodes. A conversation's digests, some 50 bytes a turn, are held together by a task.
    """
    spark, folder = conversations.sparkSession, work_dir(conversations.sparkSession, "conversation_trie")
    prefix_digests(conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    (insert_all(paths).groupBy("depth", "key").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("longer").alias("longer"))
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    owned = nodes.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "n_convs", "longer"))).alias("owned"))
    owners = owned.join(paths, "conv_id")
    tops = owners.select("conv_id", (F.col("owned")[0]["depth"]).alias("depth"), "path").where("depth > 0")
    tops = tops.select("conv_id", "depth", F.col("path")[(F.col("depth") - 1).cast("int")].alias("key"))
    parents = tops.join(nodes.select("key", F.col("conv_id").alias("above")), "key").drop("key")

    facts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = [nodes.select("key", "depth", "conv_id", "n_convs"), subtree_sums(owners), ends(paths)]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    merged = rows.groupBy("key").agg(F.max("depth").alias("depth"), F.max("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in facts),
                                     F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    own = F.when(F.col("depth") > 0, F.coalesce("above", "conv_id"))
    return merged.join(parents, ["conv_id", "depth"], "left").select("conv_id", "depth", own.alias("parent_conv_id"), *facts, "ends_sha256")


def turn_lists(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) of the table `conversations`: digest and words of each turn, by turn, nulls first.

    A null role or text counts as empty. Turns with the same number come by role, then by digest. Rows without a
    conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turns = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), digest.alias("digest"), words.alias("words"))))
    return (conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns")))


def with_shared_openings(conversations: DataFrame, every: int = 20, most: int = 4) -> DataFrame:
    """Give each conversation the opening of the one whose id is the multiple of `every` below its own.

    The first h turns are replaced, h being the id's CRC-32 modulo `most`; there are fewer when the other conversation
    is shorter, and none when it is missing.
    """
    base = F.col("conv_id") - F.col("conv_id") % every
    h: Column = (F.crc32(F.col("conv_id").cast("string")) % most).cast("int")
    heads = conversations.where(F.col("conv_id") % every == 0).select(F.col("conv_id").alias("base"), F.slice("turns", 1, most - 1).alias("head"))
    rest = F.slice("turns", h + 1, F.greatest(F.size("turns"), F.lit(1)))
    opening = F.slice(F.coalesce("head", F.slice("turns", 1, 0)), F.lit(1), h)
    return conversations.join(heads, base == heads["base"], "left").select("conv_id", F.concat(opening, rest).alias("turns"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of all conversations, after each has taken over the opening of its neighbourhood."""
    return prefix_trie(with_shared_openings(turn_lists(spark.read.parquet(f"{root}/conversations.parquet"))))
