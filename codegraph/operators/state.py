"""Keyed stores built from the event log, and their generation sweeps.

Every store is a pure function of decoded message rows: the last message per
key (highest ``seq``) sets all attributes. That is an associative aggregate
(``max_by`` on ``seq``), so the same code folds a micro-batch into a stored
table, rebuilds it from the whole log, and gives the same answer whatever the
batch sizes or arrival order. Aggregates combine map-side, so a key or file
holding a large share of the log does not land whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE_FIELDS = ["type", "label", "code", "start_line", "end_line", "scope_id", "file_id", "rel_path", "file_hash"]
EDGE_FIELDS = ["type", "src_id", "dst_id", "field", "kind", "var", "callee", "file_id", "file_hash"]
METADATA_FIELDS = [
    "rel_path",
    "file_hash",
    "loc",
    "num_ast_nodes",
    "num_edges",
    "edge_counts",
    "num_functions",
    "num_classes",
    "imports",
]


def _latest(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    agg = rows.groupBy(key).agg(
        F.max_by(F.struct(*fields), "seq").alias("_v"),
        F.max("seq").alias("last_seq"),
    )
    return agg.select(key, *[F.col(f"_v.{f}").alias(f) for f in fields], "last_seq")


def node_state(node_rows: DataFrame) -> DataFrame:
    """One row per node id from its highest-seq valid message, with ``last_seq``."""
    return _latest(node_rows, "id", NODE_FIELDS).select("id", *NODE_FIELDS, "last_seq")


def edge_state(edge_rows: DataFrame) -> DataFrame:
    """One row per edge id from its highest-seq valid message."""
    return _latest(edge_rows, "id", EDGE_FIELDS).select("id", *EDGE_FIELDS, "last_seq")


def edge_state_with_ends(edge_rows: DataFrame) -> DataFrame:
    """Edge state plus ``ends``: every endpoint id any message of the edge named.

    One aggregation serves both the edge table and the placeholder endpoints,
    so the edge messages are read once. The set is per edge id, so it holds
    the two ends (more only if messages disagree).
    """
    agg = edge_rows.groupBy("id").agg(
        F.max_by(F.struct(*EDGE_FIELDS), "seq").alias("_v"),
        F.max("seq").alias("last_seq"),
        F.array_distinct(F.flatten(F.collect_set(F.array("src_id", "dst_id")))).alias("ends"),
    )
    return agg.select("id", *[F.col(f"_v.{f}").alias(f) for f in EDGE_FIELDS], "last_seq", "ends")


def metadata_state(meta_rows: DataFrame) -> DataFrame:
    """One document per file id: latest fields, ``created_seq`` (first seen), ``updated_seq``."""
    agg = meta_rows.groupBy("file_id").agg(
        F.max_by(F.struct(*METADATA_FIELDS), "seq").alias("_v"),
        F.min("seq").alias("created_seq"),
        F.max("seq").alias("updated_seq"),
    )
    return agg.select("file_id", *[F.col(f"_v.{f}").alias(f) for f in METADATA_FIELDS], "created_seq", "updated_seq")


def endpoints(edges: DataFrame) -> DataFrame:
    """``id, edge_id`` for both ends of each edge (a self-loop once)."""
    return edges.select(F.explode(F.array_distinct(F.array("src_id", "dst_id"))).alias("id"), F.col("id").alias("edge_id"))


def nodes_with_placeholders(nodes: DataFrame, endpoint_ids: DataFrame) -> DataFrame:
    """Node table plus id-only placeholders for endpoint ids with no node."""
    ph = endpoint_ids.select("id").distinct().join(nodes.select("id"), "id", "left_anti")
    real = nodes.select("id", *[c for c in NODE_FIELDS], F.lit(False).alias("placeholder"))
    fake = ph.select("id", *[F.lit(None).cast(nodes.schema[c].dataType).alias(c) for c in NODE_FIELDS], F.lit(True).alias("placeholder"))
    return real.unionByName(fake)


def placeholders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Endpoint ids without a node, with how many edges touch each."""
    ends = endpoints(edges)
    missing = ends.join(nodes.select("id"), "id", "left_anti")
    return missing.groupBy("id").agg(F.count(F.lit(1)).cast("long").alias("n_edges"))


def current_hashes(meta: DataFrame) -> DataFrame:
    return meta.select("file_id", F.col("file_hash").alias("current_hash"))


def mark_stale(elements: DataFrame, current: DataFrame) -> DataFrame:
    """Adds ``stale``: the element's non-null hash differs from its file's current hash.

    A file without a current hash, or an element without a hash, is never stale
    (a plain ``!=``, not null-safe).
    """
    j = elements.join(current, "file_id", "left")
    stale = F.coalesce(F.col("file_hash") != F.col("current_hash"), F.lit(False))
    return j.withColumn("stale", stale)


def mark_detached(edges: DataFrame, gone_nodes: DataFrame) -> DataFrame:
    """``edges``, marked by ``mark_stale``, with ``gone``: the edge is stale or touches one of ``gone_nodes``."""
    gone = gone_nodes.select("id")
    touches = (
        edges.join(gone.withColumnRenamed("id", "src_id").withColumn("_s", F.lit(True)), "src_id", "left")
        .join(gone.withColumnRenamed("id", "dst_id").withColumn("_d", F.lit(True)), "dst_id", "left")
    )
    return touches.withColumn("gone", F.col("stale") | F.col("_s").isNotNull() | F.col("_d").isNotNull()).drop("stale", "current_hash", "_s", "_d")


def sweep(nodes: DataFrame, edges: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Remove stale nodes, stale edges and every edge touching a removed node.

    Returns ``(kept_nodes, kept_edges, removed_nodes, removed_edges)``; the
    removed frames carry ``file_id``. Placeholder rows (null ``file_id``) are
    never stale. Jobs that use several of the four write the marked rows first.
    """
    n = mark_stale(nodes, current)
    e = mark_detached(mark_stale(edges, current), n.filter("stale"))
    kept_nodes = n.filter("NOT stale").drop("stale", "current_hash")
    return kept_nodes, e.filter("NOT gone").drop("gone"), n.filter("stale").select("id", "file_id"), e.filter("gone").select("id", "file_id")


# --- folding micro-batches into stored tables ------------------------------------
# Rows go to the task of their key before they are aggregated, not after: in the order of
# the log, rows of a file follow each other and share its path and hash, so they take half
# the bytes that the sorted results of partial aggregates do. In return, all messages that
# a batch holds for one key meet in one task, which sorts them and spills if it must.
# Ids and hashes are hex digits, which the shuffle's fast compression can't shrink, so they
# travel as bytes.

DIGESTS = {"id", "scope_id", "src_id", "dst_id", "file_id", "file_hash"}


def _packed(name: str) -> Column:
    """A text as bytes, two hex digits in one; other texts as they are. The first byte tells which."""
    text = F.col(name)
    digits = F.concat(F.lit(b"\x01"), F.unhex(text))
    return F.when(text.rlike(r"\A(?:[0-9a-f]{2})+\z"), digits).otherwise(F.concat(F.lit(b"\x00"), text.cast("binary"))).alias(name)


def _unpacked(name: str, packed: Column) -> Column:
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string")).alias(name)


def fold_latest(rows: DataFrame, key: str, fields: list[str], order: str = "last_seq") -> DataFrame:
    """Latest row per key by ``order`` (rows with a null order only keep the key)."""
    packed = rows.select(*[_packed(c) if c in DIGESTS else c for c in [key, *fields]], order)
    agg = packed.repartition(key).groupBy(key).agg(F.max_by(F.struct(*fields), order).alias("_v"), F.max(order).alias(order))
    value = lambda name, column: _unpacked(name, column) if name in DIGESTS else column.alias(name)
    return agg.select(value(key, F.col(key)), *[value(f, F.col(f"_v.{f}")) for f in fields], order)


def fold_metadata(docs: DataFrame) -> DataFrame:
    """Merge document rows (``created_seq``, ``updated_seq``) per file id."""
    agg = docs.repartition("file_id").groupBy("file_id").agg(
        F.max_by(F.struct(*METADATA_FIELDS), "updated_seq").alias("_v"),
        F.min("created_seq").alias("created_seq"),
        F.max("updated_seq").alias("updated_seq"),
    )
    return agg.select("file_id", *[F.col(f"_v.{f}").alias(f) for f in METADATA_FIELDS], "created_seq", "updated_seq")


def node_fold_rows(node_rows: DataFrame, edge_rows: DataFrame) -> DataFrame:
    """Node messages and edge endpoints as rows of the placeholder-aware node fold."""
    real = node_rows.select("id", *NODE_FIELDS, F.col("seq").alias("last_seq"))
    ends = endpoints(edge_rows.select("id", "src_id", "dst_id")).select("id").distinct()
    fake = ends.select("id", *[F.lit(None).cast(real.schema[c].dataType).alias(c) for c in NODE_FIELDS], F.lit(None).cast("long").alias("last_seq"))
    return real.unionByName(fake)


def fold_nodes(rows: DataFrame) -> DataFrame:
    """Node table with placeholders: ids without any node message keep null fields."""
    folded = fold_latest(rows, "id", NODE_FIELDS)
    return folded.withColumn("placeholder", F.col("last_seq").isNull())
