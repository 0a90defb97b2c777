"""Prefix tree of conversations: which beginnings they share, and what sharing saves.

A node of the tree is a distinct sequence of first turns. Turns are reduced to
digests, and a prefix to the digest of its turns. Each task keeps the conversations
that it meets in a z-fast trie: nodes without a branching are joined to one edge, and
a table holds every joined node by the prefix at its two-fattest depth. A fat binary
search in that table finds where a conversation leaves the trie in as many look-ups
as its length has binary digits. The tries' edges are then expanded to single nodes,
whose counts add up over all tasks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codegraph import session

#: The prefix without turns.
ROOT = bytes(16)
#: Turns of a conversation that are handled at once; longer ones continue from their last prefix.
SEGMENT = 4096


def two_fattest(low: int, high: int) -> int:
    """The number in ``(low, high]`` with the most trailing zero bits."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """An edge of joined nodes at the depths ``(start, end]``, with what ends or branches off below."""

    __slots__ = ("start", "end", "prefixes", "words", "parent", "least", "sums")

    def __init__(self, start: int, end: int, prefixes: list[bytes], words: list[int], parent: Node | None):
        self.start, self.end = start, end
        self.prefixes, self.words, self.parent = prefixes, words, parent
        self.least, self.sums = None, (0, 0)

    def add(self, least, sums) -> None:
        if least is not None:
            self.least = least if self.least is None else min(self.least, least)
        self.sums = (self.sums[0] + sums[0], self.sums[1] + sums[1])


class ZFastTrie:
    """Sequences by their prefixes' digests. Each sequence starts at a depth below a known prefix."""

    def __init__(self):
        self.tops: dict[bytes, Node] = {}  # where sequences start
        self.handles: dict[bytes, Node] = {}  # every edge by its prefix at the two-fattest depth
        self.branches: dict[bytes, Node] = {}  # every edge by its first prefix
        self.size = 0

    def locate(self, top: Node, prefixes: list[bytes]) -> tuple[Node, int]:
        """The last edge that the sequence enters, and the depth to which both agree."""
        node, low, high = top, top.end, top.end + len(prefixes)
        at = lambda depth: prefixes[depth - top.end - 1]
        while low < high:
            fattest = two_fattest(low, high)
            found = self.handles.get(at(fattest))
            if found is None:
                high = fattest - 1
            elif found.end <= top.end + len(prefixes) and found.prefixes[-1] == at(found.end):
                node, low = found, found.end  # the sequence passes the whole edge
            else:
                return found, self._agree(found, top, prefixes)
        # The search can end one edge early, if the last edge's handle lies beyond the sequence's exit.
        if node.end < top.end + len(prefixes):
            below = self.branches.get(at(node.end + 1))
            if below is not None:
                return below, self._agree(below, top, prefixes)
        return node, node.end

    @staticmethod
    def _agree(node: Node, top: Node, prefixes: list[bytes]) -> int:
        """The depth to which a sequence that enters ``node`` follows it."""
        first = node.start - top.end
        longest = min(len(node.prefixes), len(prefixes) - first)
        return node.start + bisect_left(range(longest), True, key=lambda k: node.prefixes[k] != prefixes[first + k])

    def _enter(self, node: Node) -> Node:
        self.branches[node.prefixes[0]] = node
        self.handles[node.prefixes[two_fattest(node.start, node.end) - node.start - 1]] = node
        return node

    def _split(self, node: Node, depth: int) -> Node:
        """Cut an edge in two at ``depth`` and return the upper part."""
        del self.handles[node.prefixes[two_fattest(node.start, node.end) - node.start - 1]]
        cut = depth - node.start
        upper = self._enter(Node(node.start, depth, node.prefixes[:cut], node.words[:cut], node.parent))
        node.start, node.prefixes, node.words, node.parent = depth, node.prefixes[cut:], node.words[cut:], upper
        self._enter(node)
        return upper

    def insert(self, start: int, base: bytes, prefixes: list[bytes], words: list[int], least, sums) -> None:
        """Add a sequence that goes on from the prefix ``base`` of ``start`` turns."""
        if (top := self.tops.get(base)) is None:
            top = self.tops[base] = Node(start, start, [base], [0], None)
        node, depth = self.locate(top, prefixes)
        if depth < node.end:
            node = self._split(node, depth)
        end = start + len(prefixes)
        if depth < end:
            node = self._enter(Node(depth, end, prefixes[depth - start :], words[depth - start :], node))
            self.size += end - depth
        node.add(least, sums)

    def expand(self) -> Iterator[tuple]:
        """Every single node: ``prefix, parent, depth, words, least`` and both sums, over all that ends there or below."""
        for node in sorted(self.branches.values(), key=lambda n: -n.end):
            node.parent.add(node.least, node.sums)
            above = [node.parent.prefixes[-1], *node.prefixes]
            for k, (prefix, words) in enumerate(zip(node.prefixes, node.words)):
                yield prefix, above[k], node.start + k + 1, words, node.least, *node.sums
        if (root := self.tops.get(ROOT)) is not None:
            yield ROOT, None, 0, 0, root.least, *root.sums


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, conversation by conversation, to the digests of all prefixes."""
    rows, size = [], 0
    current = None  # conversation, start, base, prefixes, words

    def close(last: bool) -> None:
        conversation, start, base, prefixes, words = current
        rows.append((conversation, start, base, prefixes, words, prefixes[-1] if prefixes else base, last))

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary(), pa.bool_()]
        names = ["conv_id", "start", "base", "prefixes", "words", "end", "last"]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*done), types)], names)

    for batch in batches:
        id_type = batch.column("conv_id").type
        for conversation, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words"))):
            if current is None or conversation != current[0]:
                if current is not None:
                    close(last=True)
                current = (conversation, 0, ROOT, [], [])
            if turn is None:  # it only tells that there is such a conversation
                continue
            if len(current[3]) == SEGMENT:
                close(last=False)
                current = (conversation, current[1] + SEGMENT, current[3][-1], [], [])
            before = current[3][-1] if current[3] else current[2]
            current[3].append(hashlib.blake2b(before + turn, digest_size=len(ROOT)).digest())
            current[4].append(words)
            size += 1
            if size > 50_000 and rows:
                yield batch_of(rows)
                rows, size = [], 0
    if current is not None:
        close(last=True)
        yield batch_of(rows)


def _grow(most: int = 300_000):
    """Insert sequences into a trie batch by batch, and pass its nodes on when there are more than ``most``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, schema = ZFastTrie(), None

        def nodes() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*trie.expand()), schema)], schema=schema)

        for batch in batches:
            schema = pa.schema([
                ("prefix", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()),
                ("conv_id", batch.column("conv_id").type), ("a", pa.int64()), ("b", pa.int64()),
            ])
            together: dict[tuple, list] = {}  # equal sequences of a batch are inserted once
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "start", "base", "prefixes", "words", "a", "b"))
            for conversation, start, base, prefixes, words, a, b in zip(*columns):
                same = together.setdefault((start, prefixes[-1] if prefixes else base), [start, base, prefixes, words, conversation, 0, 0])
                same[4:] = min(same[4], conversation), same[5] + a, same[6] + b
            for start, base, prefixes, words, least, a, b in together.values():
                trie.insert(start, base, prefixes, words, least, (a, b))
            if trie.size > most:
                yield nodes()
                trie = ZFastTrie()
        if trie.tops:
            yield nodes()

    return run


def _sum_over_prefixes(sequences: DataFrame, a, b) -> DataFrame:
    """Per prefix: its place, its smallest conversation, and the sums of ``a`` and ``b`` over all conversations that start so."""
    id_type = sequences.schema["conv_id"].dataType.simpleString()
    parts = sequences.select("conv_id", "start", "base", "prefixes", "words", a.cast("long").alias("a"), b.cast("long").alias("b")).mapInArrow(
        _grow(), f"prefix binary, parent binary, depth long, words long, conv_id {id_type}, a long, b long"
    )
    same = [F.max(c).alias(c) for c in ("parent", "depth", "words")]
    return parts.groupBy("prefix").agg(*same, F.min("conv_id").alias("conv_id"), F.sum("a").alias("a"), F.sum("b").alias("b"))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in order, prefix by prefix, to one hash each. Only the running hash is kept, however many ids there are."""
    prefix = running = None
    n, done = 0, []

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(zip(*done), (pa.binary(), pa.int64(), pa.string()))], ["prefix", "n_ends", "ends_sha256"]
        )

    for batch in batches:
        for here, name in zip(batch.column("end").to_pylist(), batch.column("name").to_pylist()):
            if here != prefix:
                if running is not None:
                    done.append((prefix, n, running.hexdigest()))
                prefix, running, n = here, hashlib.sha256(name.encode()), 1
            else:
                running.update(b"," + name.encode())
                n += 1
        if done:
            yield rows()
            done = []
    if running is not None:
        done.append((prefix, n, running.hexdigest()))
        yield rows()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root, which has none.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` lists the ids of
    conversations that may have no turn. Turns are ordered by ``turn``, null first, and
    those with the same number by their content. A null role or text is empty; turns
    without ``conv_id`` belong to no conversation and are left out; a repeated row is a
    turn of its own; other columns are ignored. An empty table gives no rows.

    ``prefix`` identifies the node and ``parent`` the one above it. ``conv_id`` is the
    smallest conversation that starts so, ``n_convs`` their number, ``depth`` the number
    of turns. ``n_children`` counts nodes directly below, ``n_leaves`` those without
    children from here down. ``saved_tokens`` sums over the same nodes how many words of
    their last turn needn't be read again if conversations share it. ``ends_sha256`` is
    the hash of the ids, in order, of the conversations that end here.

    Every distinct node is counted once below all of its ancestors without climbing the
    tree: it is booked on its smallest conversation, and each conversation then adds what
    is booked on it to all of its prefixes. The nodes booked on a conversation are the
    last ones of its path, so only what is booked further up has to be taken off again.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(
        "conv_id", "turn", F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    sequences = session.materialize(
        rows.filter("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(
            _segments,
            f"conv_id {id_type}, start long, base binary, prefixes array<binary>, words array<long>, end binary, last boolean",
        ),
        "conversation-prefixes",
    )
    ends = (
        sequences.filter("last").select("end", "conv_id", F.col("conv_id").cast("string").alias("name"))
        .repartition("end").sortWithinPartitions("end", "conv_id").select("end", "name")
        .mapInArrow(_hash_ends, "prefix binary, n_ends long, ends_sha256 string")
    )
    path = Window.partitionBy("conv_id").orderBy("depth")
    nodes = session.materialize(
        _sum_over_prefixes(sequences, F.lit(1), F.lit(0)).withColumnRenamed("a", "n_convs").drop("b").join(ends, "prefix", "left")
        .withColumn("booked", (F.col("n_convs") - 1) * F.col("words"))
        .withColumn("above", F.coalesce(F.sum("booked").over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))),
        "conversation-nodes",
    )
    booked = nodes.groupBy("conv_id").agg(
        F.sum("booked").alias("booked"), F.max(F.coalesce(F.col("n_ends") == F.col("n_convs"), F.lit(False)).cast("long")).alias("leaves")
    )
    below = _sum_over_prefixes(sequences.join(booked, "conv_id"), F.col("leaves"), F.col("booked")).select(
        "prefix", F.col("a").alias("n_leaves"), F.col("b").alias("all_booked")
    )
    children = nodes.groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(below, "prefix").join(children, "prefix", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("all_booked") - F.col("above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        "prefix", "parent",
    )
