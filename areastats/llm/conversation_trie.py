"""The prefix trie of conversations: which of them start with the same turns.

Every sequence of first turns is one node. A node is known by a 128-bit digest of
its turns, so that tasks can build tries apart and merge them by key. Each task
inserts its conversations in batches into a z-fast trie: nodes without a branch
are one edge, each edge is hashed at the depth in its range that the largest
power of two divides, and a binary search over such depths finds the edge at
which a conversation leaves the trie. Each batch's edges are then expanded into
nodes, and Spark adds up what the batches counted.

Of all conversations through a node, the one with the smallest id owns it. A
conversation's own nodes are the lower end of its path, so what a node's subtree
sums up to is the sum of what its members own, less the owner's nodes above it.
No step walks the trie level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.llm.scans import running_total
from areastats.sources.sinks import stage

WORD = r"[^\x20\x09-\x0D]+"
SEGMENT = 4_096  # turns of one conversation that a row holds
BATCH_TURNS = 200_000  # turns that one trie in memory holds
IDS_PER_CHUNK = 50_000
HOT_SHARE = 1_000  # a parent with more than one in so many of all nodes as children is joined by broadcast

KEY = ["depth", "a", "b"]
NODE = "depth long, a long, b long, parent_a long, parent_b long, n_convs long, owner long, words long, saved long, leaves long"


def digest_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, a, b, words`` of each turn: two digests of role and text (null: empty), and the text's words.

    Turns without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    return turns.where("conv_id is not null").select("conv_id", "turn", *digests, F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))


def place_turns(turns: DataFrame) -> DataFrame:
    """Digested turns with their ``place`` (from 0) in the conversation: by turn, null first, then by digest."""
    return running_total(turns.withColumn("one", F.lit(1)), "one", F.col("conv_id"), ["turn", "a", "b"], "place").drop("one")


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Edge:
    """A compacted node: the depths above ``low`` up to ``high`` of its first conversation's path."""

    __slots__ = ("path", "low", "high", "above", "n", "owner", "saved", "leaves")

    def __init__(self, path: _Path, low: int, high: int, above: _Edge | None):
        self.path, self.low, self.high, self.above = path, low, high, above
        self.n, self.owner, self.saved, self.leaves = 0, None, 0, 0

    def add(self, n: int, owner: int, saved: int, leaves: int) -> None:
        self.n, self.saved, self.leaves = self.n + n, self.saved + saved, self.leaves + leaves
        self.owner = owner if self.owner is None else min(self.owner, owner)


class _Path:
    """The digests of a conversation's prefixes: 16 bytes for each depth from ``start`` on."""

    __slots__ = ("start", "digests", "words", "before")

    def __init__(self, start: int, a: np.ndarray, b: np.ndarray, words: np.ndarray, before: tuple[int, int]):
        # Turns are salted by depth, so the digests of a prefix are the running XOR of its turns'.
        digests = np.bitwise_xor.accumulate(np.vstack([np.array([before], np.int64), np.column_stack([a, b])]))
        self.start, self.words, self.before, self.digests = start, words, before, digests[1:].tobytes()

    def __len__(self) -> int:
        return len(self.words)

    def at(self, depth: int) -> bytes:
        return self.digests[16 * depth - 16 : 16 * depth]


class ZFastTrie:
    """A trie of paths whose edges are found by hashing."""

    def __init__(self) -> None:
        self.root = _Edge(None, 0, 0, None)
        self.by_handle: dict[bytes, _Edge] = {}
        self.by_top: dict[bytes, _Edge] = {}

    def _place(self, edge: _Edge) -> None:
        self.by_handle[edge.path.at(two_fattest(edge.low, edge.high))] = edge
        self.by_top[edge.path.at(edge.low + 1)] = edge

    def _exit(self, path: _Path) -> tuple[_Edge, _Edge | None]:
        """The deepest edge that ``path`` passes whole, and the one below it that it leaves part-way, if any."""
        whole, low, high = self.root, 0, len(path)
        while low < high:
            depth = two_fattest(low, high)
            edge = self.by_handle.get(path.at(depth))
            if edge is None:
                high = depth - 1
            elif edge.high <= len(path) and edge.path.at(edge.high) == path.at(edge.high):
                whole, low = edge, edge.high
            else:
                return edge.above, edge
        return whole, self.by_top.get(path.at(whole.high + 1)) if whole.high < len(path) else None

    def insert(self, path: _Path) -> _Edge:
        """The edge whose end is the end of ``path``, made if there is none."""
        whole, part = self._exit(path)
        if part is not None:
            low, high = part.low + 1, min(part.high, len(path))  # the first depth is shared
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if part.path.at(middle) == path.at(middle) else (low, middle - 1)
            del self.by_handle[part.path.at(two_fattest(part.low, part.high))]
            whole = _Edge(part.path, part.low, low, part.above)
            part.low, part.above = low, whole
            self._place(whole)
            self._place(part)
        if whole.high == len(path):
            return whole
        leaf = _Edge(path, whole.high, len(path), whole)
        self._place(leaf)
        return leaf

    def nodes(self) -> pd.DataFrame:
        """Every edge expanded into its nodes, with the counts of all paths through them."""
        edges = sorted(set(self.by_top.values()), key=lambda e: -e.high)
        columns = []
        for e in edges:
            if e.above is not self.root:
                e.above.add(e.n, e.owner, e.saved, e.leaves)
        for e in edges:
            own = np.frombuffer(e.path.digests, np.int64).reshape(-1, 2)[max(e.low - 1, 0) : e.high]
            parents, own = (own[:-1], own[1:]) if e.low else (np.vstack([np.array([e.path.before], np.int64), own[:-1]]), own)
            size = e.high - e.low
            depth = e.path.start + np.arange(e.low, e.high)
            same = [np.full(size, v, np.int64) for v in (e.n, e.owner, e.saved, e.leaves)]
            columns.append(np.column_stack([depth, own, parents, *same[:2], e.path.words[e.low : e.high], *same[2:]]))
        names = [c.split()[0] for c in NODE.split(", ")]
        return pd.DataFrame(np.concatenate(columns) if columns else np.zeros((0, len(names)), np.int64), columns=names)


def _nodes_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    trie, turns = ZFastTrie(), 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            a, b, words = (np.asarray(c, np.int64) for c in (row.turn_a, row.turn_b, row.turn_words))
            trie.insert(_Path(row.start, a, b, words, (row.before_a, row.before_b))).add(1, row.conv_id, row.saved, row.leaves)
            turns += len(words)
            if turns >= BATCH_TURNS:
                yield trie.nodes()
                trie, turns = ZFastTrie(), 0
    yield trie.nodes()


def _merged_nodes(segments: DataFrame) -> DataFrame:
    """Nodes of all batches' tries, merged by key."""
    counted = segments.select("conv_id", "start", "turn_a", "turn_b", "turn_words", "before_a", "before_b", "saved", "leaves")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "saved", "leaves")]
    same = [F.max(c).alias(c) for c in ("parent_a", "parent_b", "words")]
    return counted.mapInPandas(_nodes_of_batches, NODE).groupBy(*KEY).agg(*sums, *same, F.min("owner").alias("owner"))


def _segments(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows of up to ``SEGMENT`` turns of one conversation, led by a turn without text at depth 0."""
    salted = place_turns(turns).withColumn("depth", F.col("place") + 1).select(
        "conv_id", "depth", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "a", "depth").alias("b"), "words"
    )
    roots = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id is not null").distinct()
    zeros = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "words")]
    steps = salted.select("conv_id", *KEY, "words").union(roots.select("conv_id", *zeros))
    lists = steps.groupBy("conv_id", F.floor(F.col("depth") / SEGMENT).alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct(*KEY, "words"))).alias("steps"), F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b")
    )
    lists = stage(lists.select("conv_id", "segment", "all_a", "all_b", *[F.col(f"steps.{c}").alias(f"turn_{c}") for c in ("depth", "a", "b", "words")]), "trie-segments")
    # What comes before the later segments of long conversations; one row per segment.
    long = lists.where("segment > 0").select("conv_id").distinct()
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = lists.join(long, "conv_id", "left_semi").select(
        "conv_id", "segment", F.bit_xor("all_a").over(earlier).alias("before_a"), F.bit_xor("all_b").over(earlier).alias("before_b")
    )
    none = F.lit(0).cast("long")
    return lists.join(before, ["conv_id", "segment"], "left").select(
        "*", F.element_at("turn_depth", 1).alias("start")
    ).withColumns({"before_a": F.coalesce("before_a", none), "before_b": F.coalesce("before_b", none)})


def _ends(segments: DataFrame) -> DataFrame:
    """``depth, a, b, ends_sha256`` of the nodes at which conversations end: the hash of their ids in order.

    A third of all conversations may end at one node. Tasks join runs of ids first,
    and the hash then reads a node's few runs as a stream.
    """
    last = segments.groupBy("conv_id").agg(
        F.max(F.element_at("turn_depth", -1)).alias("depth"), F.bit_xor("all_a").alias("a"), F.bit_xor("all_b").alias("b")
    )

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), IDS_PER_CHUNK):
                chunk = batch.iloc[at : at + IDS_PER_CHUNK]
                yield chunk.groupby(KEY, sort=False)["conv_id"].agg(first="min", ids=lambda c: ",".join(map(str, c))).reset_index()

    def hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, sha256()
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if (row.depth, row.a, row.b) != key:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = (row.depth, row.a, row.b), sha256(row.ids.encode())
                else:
                    digest.update(b"," + row.ids.encode())
            if done:
                yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=[*KEY, "ends_sha256"])

    runs = last.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").mapInPandas(join_ids, "depth long, a long, b long, first long, ids string")
    return runs.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInPandas(hash_ids, "depth long, a long, b long, ends_sha256 string")


def _with_parent(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``, the owner of the node above; null for the root.

    Parents of very many nodes are few by definition and are broadcast; all others meet their children in a shuffle.
    """
    hot = max(nodes.count() // HOT_SHARE, 1_000)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("owner").alias("parent_conv_id"), "n_children")
    key = ["depth", "parent_a", "parent_b"]
    few = F.broadcast(parents.where(F.col("n_children") > hot).drop("n_children"))
    rest = parents.where(F.col("n_children") <= hot).drop("n_children")
    return nodes.join(few, key).unionByName(nodes.join(few, key, "left_anti").join(rest, key, "left"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of the digested ``turns`` (see ``digest_turns``).

    ``depth``: number of turns; ``conv_id``: smallest conversation that starts with
    them; ``parent_conv_id``: that of the sequence one turn shorter; ``n_convs``,
    ``n_children``; ``n_leaves``: childless nodes in the subtree, itself included;
    ``saved_tokens``: words of last texts that the subtree holds once instead of once per conversation;
    ``ends_sha256``: hash of the ids, in ascending order and joined by commas, of the conversations that end here.
    ``conversations`` names conversations that may have no turns. Repeated turns count each time.
    Without any conversation there is no row.
    """
    segments = stage(_segments(turns, conversations), "trie-segments")
    nothing = {c: F.lit(0).cast("long") for c in ("saved", "leaves")}
    nodes = stage(_merged_nodes(segments.withColumns(nothing)).drop("saved", "leaves"), "trie-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stage(running_total(nodes.withColumn("own", (F.col("n_convs") - 1) * F.col("words")), "own", F.col("owner"), ["depth"], "above"), "trie-nodes")
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.sum("own").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _merged_nodes(segments.join(owned, "conv_id")).select(*KEY, "saved", F.col("leaves").alias("n_leaves"))
    return (
        _with_parent(nodes)
        .join(below, KEY)
        .join(_ends(segments), KEY, "left")
        .select(
            F.col("owner").alias("conv_id"),
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("saved") - F.col("above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
