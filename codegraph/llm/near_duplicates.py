"""Join of near-duplicate texts: Jaccard similarity of their word n-grams.

Texts with the same n-grams are one node. MinHash bands put nodes into buckets.
A bucket's members are compared with its leader, so a bucket of any size costs
as many pairs as it has members. Connected links form classes. Pairs within a
class could not change it, so only members outside the class of their leader
are compared with the rest of the bucket, in blocks of bounded size.

Until then a pair is compared MinHash by MinHash. After each few values the
posterior probability that its similarity reaches the threshold decides whether
it is dropped, and the n-grams of what remains are compared exactly.

All texts similar to a text are in its class. To count them, the n-grams of all
pairs of a class are compared, again in blocks, which return one sum per text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegraph import session
from codegraph.llm.decontamination import WORD

WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 values miss a pair at the threshold with probability 5e-5, at 0.9 with 2e-10.
BANDS, BAND_VALUES = 25, 5
_random = np.random.default_rng(20)
_odd = lambda n: _random.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES, _MIX, _IN_BAND = _odd(WORDS), _odd(1)[0], _odd(BAND_VALUES)
_SLOPES, _SHIFTS = ((_odd(BANDS * BAND_VALUES) >> np.uint64(32)).astype(np.uint32) | np.uint32(1) for _ in range(2))
#: A random number for each byte, and whether the byte belongs to a word.
_BYTES, _IN_WORD = _odd(256), np.array([WORD.fullmatch(bytes([b])) is not None for b in range(256)])
_BASE = int(_odd(1)[0])


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, b, np.uint64))) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mixed(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(29))) * _MIX


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words in order: polynomials of their bytes, as differences of one running sum."""
    raw = np.frombuffer((text or "").encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[raw], prepend=False, append=False))
    up, down = _powers(1 << max(16, len(raw).bit_length()))
    total = np.append(np.uint64(0), np.cumsum(_BYTES[raw] * up[: len(raw)]))
    first, end = edges[::2], edges[1::2]
    return _mixed((total[end] - total[first]) * down[first])


def ngrams(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams. A shorter text is one n-gram, none without words."""
    values = word_hashes(text)
    n = max(len(values) - WORDS + 1, min(len(values), 1))
    total = np.zeros(n, np.uint64)
    for place, factor in zip(range(len(values)), _PLACES):
        total += values[place : place + n] * factor
    total = np.sort(_mixed(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])[:n]]


def node_key(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def minhashes(grams: np.ndarray) -> np.ndarray:
    grams = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_SLOPES), np.iinfo(np.uint32).max, np.uint32)
    for low in range(0, len(grams), 1024):
        values = np.multiply.outer(_SLOPES, grams[low : low + 1024])
        values += _SHIFTS[:, None]
        least = np.minimum(least, values.min(1))
    return least.astype(np.uint64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, bands, sketches = [], [], []
        for text in batch.column("text"):
            grams = ngrams(text.as_py())
            least = minhashes(grams)
            keys.append(node_key(grams))
            in_band = least.reshape(BANDS, BAND_VALUES) @ _IN_BAND + np.arange(BANDS, dtype=np.uint64)
            bands.append((in_band * _MIX).view(np.int64) if len(grams) else [])
            sketches.append(((least * _MIX) >> np.uint64(56)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
             pa.array(sketches, pa.binary())],
            ["id", "text_key", "node", "bands", "sketch"],
        )


def least_matches(similarity: float, tolerance: float) -> list[tuple[int, int]]:
    """After how many values a pair needs how many matches to go on.

    With fewer, the posterior probability of reaching ``similarity`` is below
    ``tolerance``, from a uniform prior. Values are compared by one byte, so
    different ones match once in 256.
    """
    s = np.linspace(0, 1, 2001)
    match = np.clip(s + (1 - s) / 256, 1e-12, 1 - 1e-12)
    steps = []
    for n in range(BAND_VALUES * 5, BANDS * BAND_VALUES + 1, BAND_VALUES * 5):
        for m in range(n + 1):
            weight = np.exp(m * np.log(match) + (n - m) * np.log1p(-match))
            if weight[s >= similarity].sum() >= tolerance * weight.sum():
                steps.append((n, m))
                break
    return steps


def likely(a: np.ndarray, b: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
    """Indexes of the rows of sketches ``a`` and ``b`` that pass every step."""
    alive, matches, done = np.arange(len(b)), np.zeros(len(b), np.int64), 0
    a = np.broadcast_to(a, b.shape)
    for n, least in steps:
        matches[alive] += (a[alive, done:n] == b[alive, done:n]).sum(1)
        alive, done = alive[matches[alive] >= least], n
    return alive


def _as_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(len(sketches), -1)


def similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= similarity * (len(a) + len(b) - common)


def _prune(similarity: float, tolerance: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = least_matches(similarity, tolerance)
        for batch in batches:
            alive = likely(_as_matrix(batch.column("sketch_a")), _as_matrix(batch.column("sketch_b")), steps)
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return run


def _verify(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, grams_a = None, None
        for batch in batches:
            keep = []
            columns = (batch.column(c) for c in ("a", "b", "text_a", "text_b"))
            for k, (a, b, text_a, text_b) in enumerate(zip(*columns)):
                if a != last:
                    last, grams_a = a, ngrams(text_a.as_py())
                if similar(grams_a, ngrams(text_b.as_py()), similarity):
                    keep.append(k)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    return run


def _compare_block(similarity: float, tolerance: float):
    """Link strays of a bucket to other members, once for each two classes that meet."""
    steps = least_matches(similarity, tolerance)

    def run(block: pa.Table) -> pa.Table:
        stray = block.column("stray").to_numpy()
        nodes, roots = block.column("node").to_pylist(), block.column("root").to_pylist()
        others, joined, links = np.flatnonzero(~stray), {}, []
        sketches, grams = _as_matrix(block.column("sketch").combine_chunks()), {}

        def class_of(k: int) -> bytes:
            root = roots[k]
            while root in joined:
                root = joined[root]
            return root

        def grams_of(k: int) -> np.ndarray:
            if k not in grams:
                grams[k] = ngrams(block.column("text")[k].as_py())
            return grams[k]

        for a in np.flatnonzero(stray).tolist():
            for b in others[likely(sketches[a], sketches[others], steps)].tolist():
                if class_of(a) != class_of(b) and similar(grams_of(a), grams_of(b), similarity):
                    links.append((nodes[a], nodes[b]))
                    joined[class_of(a)] = class_of(b)
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    return run


def _count_links(similarity: float):
    """For each text of two blocks of a class, the number of similar texts in the other block, or in its own if both are one."""

    def run(block: pa.Table) -> pa.Table:
        own, i, j = (block.column(c).to_numpy() for c in ("own", "i", "j"))
        n_links = np.zeros(len(own), np.int64)
        here, there = np.flatnonzero(own == i), np.flatnonzero(own == j)
        if len(here) and len(there):
            grams = [ngrams(text.as_py()) for text in block.column("text")]
            sizes = np.array([len(g) for g in grams])
            values, places = np.unique(np.concatenate(grams), return_inverse=True)
            places = np.split(places, np.cumsum(sizes)[:-1])
            others, in_a = np.concatenate([places[b] for b in there]), np.zeros(len(values), np.int64)
            starts = np.cumsum(sizes[there]) - sizes[there]
            for a in here:
                in_a[places[a]] = 1
                common = np.add.reduceat(in_a[others], starts)
                in_a[places[a]] = 0
                alike = (common >= similarity * (sizes[a] + sizes[there] - common)) & (there != a)
                n_links[a] += alike.sum()
                if i[0] != j[0]:
                    n_links[there] += alike
        return pa.table({"node": block.column("node"), "n_links": n_links})

    return run


def count_links(roots: DataFrame, held: DataFrame, similarity: float, block_rows: int) -> DataFrame:
    """``node, n_links`` for the classes ``roots (node, root)``, whose texts are in ``held (node, text)``."""
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("n"))
    members = roots.unionByName(sizes.select(F.col("root").alias("node"), "root")).join(sizes, "root")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    own, other = F.col("own"), F.col("other")
    # Each block meets every block, itself included, once.
    cut = (
        members.filter("n > 2").join(held, "node")
        .select("root", "node", "text", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("root", "node", "text", "own", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))
    )
    counted = cut.groupBy("root", "i", "j").applyInArrow(_count_links(similarity), "node binary, n_links long")
    # Two texts are a class only by their link.
    pairs = members.filter("n = 2").select("node", F.lit(1).cast("long").alias("n_links"))
    return pairs.unionByName(counted.groupBy("node").agg(F.sum("n_links").alias("n_links")))


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links (a, b)`` but the roots, the least node of each component.

    Alternates two steps until every node has one link, to a root: larger neighbours
    move to a node's least neighbour, then smaller ones do. Both keep components intact
    and take a number of turns that grows with the logarithm of their size.
    """
    edges = session.materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "edges")
    while True:
        ends = edges.select("node", F.lit(1).alias("up")).unionByName(edges.select(F.col("root").alias("node"), F.lit(0).alias("up")))
        links_up = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
        if not links_up.filter("up > 1 or up = 1 and least = 0").count():
            return edges
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = (
            both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        )
        larger = session.materialize(larger, "edges")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
        )).alias("e")).select("e.*").filter("node != root").distinct()
        edges = session.materialize(smaller, "edges")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, tolerance: float = 1e-5,
    block_rows: int = 500,
) -> DataFrame:
    """One row per document: ``id_col, class_id, copy_of, n_links``.

    Documents are linked when the Jaccard similarity of their sets of five
    consecutive words (runs of letters and digits, A to Z in lower case) reaches
    ``similarity``. Linked documents, directly or through others, share a class,
    named by its smallest id. Documents with equal sets are copies of the one with
    the smallest id, ``copy_of``; ``n_links`` counts all different texts that are
    linked to that text. Texts without words, null ones included, are copies of each other.
    A text of which no row has an id is linked to nothing, and its class has none;
    repeated rows are copies; other columns are ignored; an empty table gives an empty result.
    """
    # Rows that repeat an id can differ in text; the key tells them apart.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("text_key"))
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = session.materialize(
        texts.mapInArrow(_sketches, f"id {id_type}, text_key long, node binary, bands array<long>, sketch binary"), "sketches"
    )
    nodes = session.materialize(
        rows.groupBy("node").agg(
            F.min("id").alias("id"), F.min_by("text_key", "id").alias("text_key"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
        ),
        "nodes",
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n")
    members = session.materialize(members.join(leaders, "band"), "buckets")
    # All later comparisons are among these, so the texts are shuffled once.
    shared = members.select("node").distinct().join(nodes.select("node", "id", "text_key"), "node")
    held = session.materialize(
        texts.join(shared, ["id", "text_key"]).select("node", "text").dropDuplicates(["node"]), "bucket-texts"
    )
    sketches = nodes.select("node", "sketch")

    side = lambda df, name, value: df.select(F.col("node").alias(name), F.col(value).alias(f"{value}_{name}"))
    pairs = members.filter("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    pairs = session.materialize(
        pairs.join(side(sketches, "b", "sketch"), "b").join(side(sketches, "a", "sketch"), "a")
        .select("a", "b", "sketch_a", "sketch_b").mapInArrow(_prune(similarity, tolerance), "a binary, b binary"),
        "likely-pairs",
    )
    links = session.materialize(
        pairs.join(side(held, "b", "text"), "b").join(side(held, "a", "text"), "a")
        .select("a", "b", "text_a", "text_b").mapInArrow(_verify(similarity), "a binary, b binary"),
        "links",
    )

    roots = connected(links)
    root_of = lambda name, root: roots.select(F.col("node").alias(name), F.col("root").alias(root))
    classed = session.materialize(
        members.join(root_of("node", "root"), "node", "left").join(root_of("leader", "leader_root"), "leader", "left")
        .select("band", "node", F.coalesce("root", "node").alias("root"), (F.col("node") == F.col("leader")).alias("leads"),
                (F.coalesce("root", "node") != F.coalesce("leader_root", "leader")).alias("stray"))
        .filter("not leads"),  # every member has met the leader
        "classed-buckets",
    )
    blocks = lambda n: F.ceil(n / block_rows).cast("int")
    sizes = classed.groupBy("band").agg(blocks(F.count("*")).alias("blocks"), blocks(F.count_if("stray")).alias("stray_blocks"), F.count("*").alias("n"))
    cut = classed.join(sizes.filter("stray_blocks > 0 and n > 1"), "band")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    # Each block of strays meets each block of members.
    strays = cut.filter("stray").select("band", "node", "root", "stray", own("stray_blocks").alias("i"), every("blocks").alias("j"))
    others = cut.select("band", "node", "root", F.lit(False).alias("stray"), every("stray_blocks").alias("i"), own("blocks").alias("j"))
    found = (
        strays.unionByName(others).join(sketches, "node").join(held.select("node", "text"), "node")
        .groupBy("band", "i", "j").applyInArrow(_compare_block(similarity, tolerance), "a binary, b binary")
    )
    links = session.materialize(
        links.unionByName(found).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "all-links"
    )
    roots = connected(links)

    degree = count_links(roots, held.select("node", "text"), similarity, block_rows)
    named = (
        nodes.select("node", F.col("id").alias("copy_of")).join(roots, "node", "left").join(degree, "node", "left")
        .withColumns({"root": F.coalesce("root", "node"), "n_links": F.coalesce("n_links", F.lit(0).cast("long"))})
    )
    named = session.materialize(named, "named-nodes")
    classes = named.groupBy("root").agg(F.min("copy_of").alias("class_id"))
    named = session.materialize(named.join(classes, "root").drop("root"), "classes")
    return rows.select("id", "node").join(named, "node").select(F.col("id").alias(id_col), "class_id", "copy_of", "n_links")
