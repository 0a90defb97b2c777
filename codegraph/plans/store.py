"""Jobs over the stores rebuilt from the event log: store queries, sweeps,
completeness and replay audits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codegraph import session
from codegraph.operators import discovery, state
from codegraph.operators import events as ev
from codegraph.plans.log import VALID_EVENTS_SQL
from codegraph.plans.scan import DETECT_FILE_CHANGES_SQL
from codegraph.sources import tables


class Stores:
    """Node, edge and metadata stores folded from valid messages with ``seq <= upto``.

    With ``materialize`` the three stores are written once, for jobs
    that read them several times (sweeps, reports written in several parts).
    """

    def __init__(self, spark: SparkSession, base: str, upto: int | None = None, materialize: bool = False):
        log = tables.cpg_events(spark, base, upto)
        self.node_rows = ev.node_rows(ev.valid_of(log, tables.TOPIC_NODES))
        self.edge_rows = ev.edge_rows(ev.valid_of(log, tables.TOPIC_EDGES))
        self.meta_rows = ev.metadata_rows(ev.valid_of(log, tables.TOPIC_METADATA))
        nodes = state.node_state(self.node_rows)
        edges = state.edge_state_with_ends(self.edge_rows)
        docs = state.metadata_state(self.meta_rows)
        if materialize:
            nodes, edges, docs = session.materialize(nodes), session.materialize(edges), session.materialize(docs)
        self.nodes = nodes
        self._edges_with_ends = edges
        self.edges = edges.drop("ends")
        self.docs = docs

    def all_nodes(self) -> DataFrame:
        """Nodes plus id-only placeholders for endpoints of valid edge messages."""
        ends = self._edges_with_ends.select(F.explode("ends").alias("id"))
        return state.nodes_with_placeholders(self.nodes, ends)

    def current(self) -> DataFrame:
        return state.current_hashes(self.docs)


def _write(df: DataFrame, spark: SparkSession, name: str, out_dir: str | None, fmt: str = "parquet") -> DataFrame:
    out = out_dir or session.work_dir(spark, name)
    df.write.mode("overwrite").format(fmt).save(out)
    return spark.read.schema(df.schema).format(fmt).load(out)


# --- store contents ------------------------------------------------------------


def node_state(spark: SparkSession, base: str, upto: int | None = None) -> DataFrame:
    return Stores(spark, base, upto).nodes


def edge_state(spark: SparkSession, base: str, upto: int | None = None) -> DataFrame:
    return Stores(spark, base, upto).edges.drop("last_seq")


def metadata_documents(spark: SparkSession, base: str, upto: int | None = None) -> DataFrame:
    return Stores(spark, base, upto).docs


def nodes_with_placeholders(spark: SparkSession, base: str, upto: int | None = None) -> DataFrame:
    return Stores(spark, base, upto).all_nodes()


def placeholder_nodes(spark: SparkSession, base: str, upto: int | None = None) -> DataFrame:
    s = Stores(spark, base, upto)
    return state.placeholders(s.nodes, s.edges)


def store_totals(spark: SparkSession, base: str) -> DataFrame:
    """Nodes (placeholders included), edges, documents and placeholders, in one aggregation."""
    s = Stores(spark, base)
    rows = (
        s.all_nodes().select(F.lit("node").alias("k"), F.col("placeholder").alias("p"))
        .unionByName(s.edges.select(F.lit("edge").alias("k"), F.lit(False).alias("p")))
        .unionByName(s.docs.select(F.lit("document").alias("k"), F.lit(False).alias("p")))
    )
    return rows.agg(
        F.count_if(F.col("k") == "node").cast("long").alias("nodes"),
        F.count_if(F.col("k") == "edge").cast("long").alias("edges"),
        F.count_if(F.col("k") == "document").cast("long").alias("documents"),
        F.count_if("p").cast("long").alias("placeholders"),
    )


def edge_type_breakdown(spark: SparkSession, base: str) -> DataFrame:
    counts = Stores(spark, base).edges.groupBy("type").agg(F.count(F.lit(1)).cast("long").alias("n"))
    # At most four rows (valid edge types), so the unpartitioned window is tiny.
    w = Window.orderBy(F.desc("n"), F.asc("type"))
    return counts.select("type", "n", F.row_number().over(w).cast("int").alias("rank"))


def per_file_counts(spark: SparkSession, base: str) -> DataFrame:
    s = Stores(spark, base)
    n = s.nodes.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("long").alias("nodes"), F.max_by("rel_path", "last_seq").alias("rel_path")
    )
    e = s.edges.groupBy("file_id").agg(F.count(F.lit(1)).cast("long").alias("edges"))
    j = n.join(e, "file_id", "full_outer")
    return j.select(
        "file_id", "rel_path", F.coalesce("nodes", F.lit(0)).alias("nodes"), F.coalesce("edges", F.lit(0)).alias("edges")
    )


def triplets(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The first ``n`` edges in id order with both end nodes.

    Every endpoint of a stored edge has a row in the node table (a placeholder
    at least), so the top ``n`` is taken first and only those ``n`` edges
    are joined to the nodes.
    """
    s = Stores(spark, base)
    nodes = s.all_nodes().select("id", "type", "label")
    top = s.edges.select(F.col("id").alias("edge_id"), F.col("type").alias("edge_type"), "src_id", "dst_id").orderBy("edge_id").limit(int(n))
    src = nodes.select(F.col("id").alias("src_id"), F.col("type").alias("src_type"), F.col("label").alias("src_label"))
    dst = nodes.select(F.col("id").alias("dst_id"), F.col("type").alias("dst_type"), F.col("label").alias("dst_label"))
    j = src.join(top, "src_id", "inner").join(dst, "dst_id", "inner")
    return j.select("edge_id", "edge_type", "src_id", "src_type", "src_label", "dst_id", "dst_type", "dst_label")


# Attribute each edge type carries.
EDGE_ATTRIBUTE = {"AST": "field", "CFG": "kind", "DFG": "var", "CALL": "callee"}


def edges_of_kind(spark: SparkSession, base: str, edge_type: str = "CALL") -> DataFrame:
    if edge_type not in EDGE_ATTRIBUTE:
        raise ValueError(f"edge type must be one of {sorted(EDGE_ATTRIBUTE)}")
    e = Stores(spark, base).edges.filter(F.col("type") == edge_type)
    return e.select("id", "file_id", "src_id", "dst_id", F.col(EDGE_ATTRIBUTE[edge_type]).alias("attr"))


def metadata_lookup(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Documents whose rel_path equals ``path`` with the match count (every path when None)."""
    docs = Stores(spark, base).docs
    if path is not None:
        docs = docs.filter(F.col("rel_path") == F.lit(path))
    counts = docs.groupBy("rel_path").agg(F.count(F.lit(1)).cast("long").alias("matches"))
    return docs.join(counts, "rel_path", "inner").select(
        "file_id", "rel_path", "file_hash", "num_ast_nodes", "num_edges", "matches"
    )


def corpus_rollup(spark: SparkSession, base: str) -> DataFrame:
    docs = Stores(spark, base).docs
    sums = docs.agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        *[
            F.coalesce(F.sum(c).cast("long"), F.lit(0).cast("long")).alias(c)
            for c in ("loc", "num_ast_nodes", "num_edges", "num_functions", "num_classes")
        ],
    )
    hist = (
        docs.select(F.explode("edge_counts").alias("k", "v"))
        .groupBy("k")
        .agg(F.sum("v").cast("long").alias("v"))
        .agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("edge_counts"))
    )
    return sums.crossJoin(hist).select(
        "files",
        "loc",
        "num_ast_nodes",
        "num_edges",
        "num_functions",
        "num_classes",
        F.coalesce("edge_counts", F.create_map().cast("map<string,bigint>")).alias("edge_counts"),
    )


# --- generations and sweeps -----------------------------------------------------


def _per_generation(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``file_id, file_hash, n_nodes, n_edges``: few rows per file, however many elements it has."""
    both = nodes.select("file_id", "file_hash", F.lit(1).alias("n"), F.lit(0).alias("e")).unionByName(
        edges.select("file_id", "file_hash", F.lit(0).alias("n"), F.lit(1).alias("e"))
    )
    return both.groupBy("file_id", "file_hash").agg(F.sum("n").alias("n_nodes"), F.sum("e").alias("n_edges"))


def _file_counts(generations: DataFrame, current: DataFrame) -> DataFrame:
    """Per file of ``current``: all elements, and those of a generation other than the current one."""
    stale = F.col("file_hash") != F.col("current_hash")  # null when either hash is
    total = lambda n, only=F.lit(True): F.coalesce(F.sum(F.when(only, F.col(n))), F.lit(0)).cast("long")
    return current.join(generations, "file_id", "left").groupBy("file_id", "current_hash").agg(
        total("n_nodes").alias("nodes"), total("n_edges").alias("edges"),
        total("n_nodes", stale).alias("stale_nodes"), total("n_edges", stale).alias("stale_edges"),
    )


def stale_elements(spark: SparkSession, base: str) -> DataFrame:
    s = Stores(spark, base)
    counts = _file_counts(_per_generation(s.nodes, s.edges), s.current())
    return counts.select("file_id", "current_hash", "stale_nodes", "stale_edges")


def edge_sweep(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    s = Stores(spark, base)
    kept = state.mark_stale(s.edges, s.current()).filter(~F.col("stale"))
    return _write(kept.select("id", "file_id", "file_hash", "src_id", "dst_id"), spark, "edge_sweep", out_dir)


def generation_sweep(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Sweep stale generations; writes swept nodes, swept edges and a per-file removal report."""
    s = Stores(spark, base, materialize=True)
    # Marked once, since the tables and the report all read the marks.
    nodes = session.materialize(state.mark_stale(s.all_nodes(), s.current()), "marked-nodes")
    edges = session.materialize(state.mark_detached(state.mark_stale(s.edges, s.current()), nodes.filter("stale")), "marked-edges")
    out = out_dir or session.work_dir(spark, "generation_sweep")
    nodes.filter("NOT stale").drop("stale", "current_hash").write.mode("overwrite").parquet(os.path.join(out, "nodes"))
    edges.filter("NOT gone").drop("gone").write.mode("overwrite").parquet(os.path.join(out, "edges"))
    rn = nodes.filter("stale").groupBy("file_id").agg(F.count(F.lit(1)).cast("long").alias("nodes_removed"))
    re_ = edges.filter("gone").groupBy("file_id").agg(F.count(F.lit(1)).cast("long").alias("edges_removed"))
    rn.join(re_, "file_id", "full_outer").na.fill(0).write.mode("overwrite").parquet(os.path.join(out, "removals"))
    n = spark.read.parquet(os.path.join(out, "nodes")).select(F.lit("node").alias("element"), "id", "file_id", "file_hash")
    e = spark.read.parquet(os.path.join(out, "edges")).select(F.lit("edge").alias("element"), "id", "file_id", "file_hash")
    return n.unionByName(e)


def sweep_report(spark: SparkSession, base: str, dry_run: bool = False, out_dir: str | None = None) -> DataFrame:
    """Per file with a document: counts before, removed and after a sweep, and cleanliness.

    With ``dry_run`` nothing is swept, so the state after equals the one before.
    """
    s = Stores(spark, base, materialize=True)
    before = _file_counts(_per_generation(s.nodes, s.edges), s.current())
    kept_n, kept_e = (s.nodes, s.edges) if dry_run else state.sweep(s.nodes, s.edges, s.current())[:2]
    after = before if dry_run else _file_counts(_per_generation(kept_n, kept_e), s.current())
    after = after.select(
        "file_id", F.col("nodes").alias("nodes_after"), F.col("edges").alias("edges_after"),
        ((F.col("stale_nodes") == 0) & (F.col("stale_edges") == 0)).alias("clean"),
    )
    out = before.join(after, "file_id").select(
        "file_id",
        "current_hash",
        F.col("nodes").alias("nodes_before"),
        F.col("edges").alias("edges_before"),
        (F.col("nodes") - F.col("nodes_after")).alias("nodes_removed"),
        (F.col("edges") - F.col("edges_after")).alias("edges_removed"),
        "nodes_after",
        "edges_after",
        "stale_nodes",
        "stale_edges",
        "clean",
    )
    return _write(out, spark, "sweep_report", out_dir, fmt="json")


def generation_completeness(spark: SparkSession, base: str) -> DataFrame:
    s = Stores(spark, base)
    expected = s.meta_rows.groupBy("file_id", "file_hash").agg(
        F.max_by(F.struct("num_ast_nodes", "num_edges"), "seq").alias("m")
    )
    arrived_n = s.node_rows.select("file_id", "file_hash", "id").distinct().groupBy("file_id", "file_hash").agg(
        F.count(F.lit(1)).cast("long").alias("arrived_nodes")
    )
    arrived_e = s.edge_rows.select("file_id", "file_hash", "id").distinct().groupBy("file_id", "file_hash").agg(
        F.count(F.lit(1)).cast("long").alias("arrived_edges")
    )
    j = expected.join(arrived_n, ["file_id", "file_hash"], "left").join(arrived_e, ["file_id", "file_hash"], "left")
    an = F.coalesce("arrived_nodes", F.lit(0)).cast("long")
    ae = F.coalesce("arrived_edges", F.lit(0)).cast("long")
    complete = F.coalesce((an >= F.col("m.num_ast_nodes")) & (ae >= F.col("m.num_edges")), F.lit(False))
    return j.select(
        "file_id",
        "file_hash",
        F.col("m.num_ast_nodes").alias("expected_nodes"),
        F.col("m.num_edges").alias("expected_edges"),
        an.alias("arrived_nodes"),
        ae.alias("arrived_edges"),
        complete.alias("complete"),
    )


def files_failing_latest(spark: SparkSession, base: str) -> DataFrame:
    """Files whose latest metadata-or-error message is an error, with the last good hash."""
    log = tables.cpg_events(spark, base)
    meta = ev.metadata_rows(ev.valid_of(log, tables.TOPIC_METADATA)).select(
        "seq", "file_id", "file_hash", F.lit(None).cast("string").alias("error_type"), F.lit(None).cast("string").alias("message"), F.lit(False).alias("is_error")
    )
    errs = ev.error_rows(ev.valid_of(log, tables.TOPIC_ERRORS)).select(
        "seq", "file_id", F.lit(None).cast("string").alias("file_hash"), "error_type", "message", F.lit(True).alias("is_error")
    )
    both = meta.unionByName(errs)
    agg = both.groupBy("file_id").agg(
        F.max_by(F.struct("is_error", "error_type", "message", "seq"), "seq").alias("last"),
        F.max_by(F.col("file_hash"), F.when(~F.col("is_error"), F.col("seq"))).alias("good_hash"),
    )
    return agg.filter(F.col("last.is_error")).select(
        "file_id", F.col("last.error_type").alias("error_type"), F.col("last.message").alias("message"), F.col("last.seq").alias("error_seq"), "good_hash"
    )


def generation_history(spark: SparkSession, base: str) -> DataFrame:
    """The successive contents of every file, with their growth and whether an edit was reverted.

    Consecutive metadata messages with one hash form a stay. Changes compare a
    stay's last message with that of the stay before; ``reverted`` marks a stay
    whose content the file had in an earlier one.
    """
    rows = Stores(spark, base).meta_rows.select("seq", "file_id", "file_hash", "num_ast_nodes", "num_edges").dropDuplicates(["seq"])
    by_seq, by_stay = (Window.partitionBy("file_id").orderBy(c) for c in ("seq", "stay"))
    same = (F.row_number().over(by_seq) > 1) & F.col("file_hash").eqNullSafe(F.lag("file_hash").over(by_seq))
    stays = (
        rows.withColumn("starts", (~same).cast("int")).withColumn("stay", F.sum("starts").over(by_seq).cast("int"))
        .groupBy("file_id", "stay", "file_hash").agg(
            F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count("*").alias("messages"),
            F.max_by(F.struct("num_ast_nodes", "num_edges"), "seq").alias("last"),
        )
    )
    change = lambda name: (F.col(f"last.{name}") - F.lag(f"last.{name}").over(by_stay)).cast("long")
    seen = F.row_number().over(Window.partitionBy("file_id", "file_hash").orderBy("stay"))
    return stays.select(
        "file_id", "stay", "file_hash", "first_seq", "last_seq", "messages",
        change("num_ast_nodes").alias("nodes_change"), change("num_edges").alias("edges_change"), (seen > 1).alias("reverted"),
    )


# --- replay audits -------------------------------------------------------------


def _moves(rows: Stores, cut: int) -> DataFrame:
    """How many elements were in one generation at ``cut`` and are in another now.

    ``element, before, after, n``, where ``before`` and ``after`` are structs of
    file_id and file_hash, null for elements not yet known. The log is read once
    for both states, and the result has few rows per file.
    """
    columns = [F.col("id"), F.struct("file_id", "file_hash").alias("generation"), F.col("seq")]
    elements = rows.node_rows.select(F.lit("node").alias("element"), *columns).unionByName(
        rows.edge_rows.select(F.lit("edge").alias("element"), *columns)
    )
    return (
        elements.groupBy("element", "id").agg(
            F.max_by("generation", F.when(F.col("seq") <= cut, F.col("seq"))).alias("before"),
            F.max_by("generation", "seq").alias("after"),
        )
        .groupBy("element", "before", "after").agg(F.count("*").alias("n"))
    )


def _documents(rows: Stores, cut: int) -> DataFrame:
    """Each file's document at ``cut`` and now: hashes, and the seq that created it."""
    early = F.when(F.col("seq") <= cut, F.col("seq"))
    return rows.meta_rows.groupBy("file_id").agg(
        F.max_by("file_hash", early).alias("hash_before"), F.max_by("file_hash", "seq").alias("hash_after"),
        F.min(early).alias("created_before"), F.min("seq").alias("created_after"), F.max("seq").alias("updated_seq"),
    )


def _default_cut(spark: SparkSession, base: str):
    """Midpoint of the log's seq range, as a one-row frame with ``cut``."""
    log = tables.cpg_events(spark, base)
    return log.agg(((F.min("seq") + F.max("seq")) / 2).cast("long").alias("cut"))


def _resolve_cut(spark: SparkSession, base: str, cut):
    if cut is not None:
        return int(cut)
    return _default_cut(spark, base).first()["cut"]


def graph_diff(spark: SparkSession, base: str, cut: int | None = None) -> DataFrame:
    """Per file and element kind: ids of the current generation that survived, came or went since ``cut``.

    All elements of a file without a document count as current.
    """
    cut = _resolve_cut(spark, base, cut)
    log = Stores(spark, base)
    moves, docs = session.materialize(_moves(log, cut), "moves"), session.materialize(_documents(log, cut), "documents")
    current = lambda side: docs.select(F.col("file_id").alias(f"{side}_file"), F.col(f"hash_{side}"))
    member = lambda side: F.col(f"{side}_file").isNotNull() & (
        F.col(f"hash_{side}").isNull() | (F.col(f"{side}.file_hash") == F.col(f"hash_{side}"))
    )
    sides = (
        moves.withColumns({"before_file": F.col("before.file_id"), "after_file": F.col("after.file_id")})
        .join(current("before"), "before_file", "left").join(current("after"), "after_file", "left")
        .select("element", "n", F.when(member("before"), F.col("before_file")).alias("b"), F.when(member("after"), F.col("after_file")).alias("a"))
    )
    stayed = F.coalesce(F.col("a") == F.col("b"), F.lit(False))
    # An element that changed its file left one and came to the other.
    files = F.array_distinct(F.array_compact(F.array("a", "b")))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).cast("long")
    return (
        sides.select("element", "n", "a", "b", stayed.alias("stayed"), F.explode(files).alias("file_id"))
        .groupBy("file_id", "element").agg(
            total(F.col("stayed")).alias("survived"),
            total(~F.col("stayed") & (F.col("file_id") == F.col("a"))).alias("added"),
            total(~F.col("stayed") & (F.col("file_id") == F.col("b"))).alias("removed"),
        )
        .withColumn("changed", F.col("added") + F.col("removed"))
    )


def replay_verdict(spark: SparkSession, base: str, cut: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Per file updated after ``cut``: did hash and graph change, did the document keep
    its identity, and is nothing stale left."""
    cut = _resolve_cut(spark, base, cut)
    log = Stores(spark, base)
    moves, docs = session.materialize(_moves(log, cut), "moves"), _documents(log, cut)
    side = lambda name: moves.filter(F.col(name).isNotNull()).select(f"{name}.*", "element", "n", F.lit(name).alias("side"))
    total = lambda side, element, when=F.lit(True): F.coalesce(
        F.sum(F.when((F.col("side") == side) & (F.col("element") == element) & when, F.col("n"))), F.lit(0)
    ).cast("long")
    stale = F.col("file_hash") != F.col("hash_after")
    counts = (
        docs.filter(F.col("updated_seq") > cut).join(side("before").unionByName(side("after")), "file_id", "left")
        .groupBy("file_id", "hash_before", "hash_after", "created_before", "created_after").agg(
            *[total(s, e).alias(f"{e}s_{s}") for s in ("before", "after") for e in ("node", "edge")],
            total("after", "node", stale).alias("stale_nodes"), total("after", "edge", stale).alias("stale_edges"),
        )
    )
    had = F.col("hash_before").isNotNull()
    hash_changed = had & (F.col("hash_before") != F.col("hash_after"))
    graph_changed = had & ((F.col("nodes_before") != F.col("nodes_after")) | (F.col("edges_before") != F.col("edges_after")))
    identity = had & (F.col("created_before") == F.col("created_after"))
    out = counts.select(
        "file_id",
        F.coalesce(hash_changed, F.lit(False)).alias("hash_changed"),
        F.coalesce(graph_changed, F.lit(False)).alias("graph_changed"),
        F.coalesce(identity, F.lit(False)).alias("identity_stable"),
        "stale_nodes",
        "stale_edges",
    ).withColumn(
        "passed", F.col("hash_changed") & F.col("graph_changed") & F.col("identity_stable") & (F.col("stale_nodes") == 0) & (F.col("stale_edges") == 0)
    )
    return _write(out, spark, "replay_verdict", out_dir)


def state_snapshot(spark: SparkSession, base: str, upto: int | None = None, snapshot: int = 2, out_dir: str | None = None) -> DataFrame:
    """Per included file of a snapshot: own counts, store totals, stale counts
    against the hash on disk, and the stored document."""
    s = Stores(spark, base, upto, materialize=True)
    files = discovery.decoded_text(tables.source_files(spark, base, snapshot)).select("file_id", "rel_path", F.col("file_hash").alias("hash_on_disk"))
    disk = files.select("file_id", F.col("hash_on_disk").alias("current_hash"))
    counts = _file_counts(_per_generation(s.nodes, s.edges), disk).drop("current_hash")
    totals = (
        s.all_nodes().agg(F.count(F.lit(1)).cast("long").alias("nodes_total"))
        .crossJoin(s.edges.agg(F.count(F.lit(1)).cast("long").alias("edges_total")))
        .crossJoin(s.docs.agg(F.count(F.lit(1)).cast("long").alias("documents_total")))
    )
    docs = s.docs.select("file_id", F.col("file_hash").alias("doc_hash"), F.col("created_seq").alias("doc_created_seq"))
    j = files.join(counts, "file_id").join(docs, "file_id", "left")
    # ``totals`` is a single row.
    j = j.crossJoin(F.broadcast(totals))
    out = j.select(
        "file_id",
        "rel_path",
        "hash_on_disk",
        F.col("nodes").alias("nodes_file"),
        F.col("edges").alias("edges_file"),
        "nodes_total",
        "edges_total",
        "stale_nodes",
        "stale_edges",
        F.when(F.col("doc_hash").isNotNull() | F.col("doc_created_seq").isNotNull(), 1).otherwise(0).cast("long").alias("documents_for_file"),
        "documents_total",
        "doc_hash",
        "doc_created_seq",
    )
    return _write(out, spark, "state_snapshot", out_dir)


def removed_file_cleanup(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Remove nodes, edges and documents of files deleted between snapshots."""
    s = Stores(spark, base, materialize=True)
    removed = discovery.detect_changes(tables.source_files(spark, base, 1), tables.source_files(spark, base, 2)).filter(
        F.col("status") == "removed"
    ).select("file_id")
    gone_nodes = s.nodes.join(removed, "file_id", "left_semi").select("id", "file_id")
    own = s.edges.join(removed, "file_id", "left_semi").select(F.col("id").alias("edge_id"), "file_id")
    by_src = s.edges.select(F.col("id").alias("edge_id"), F.col("src_id").alias("id")).join(gone_nodes, "id").select("edge_id", "file_id")
    by_dst = s.edges.select(F.col("id").alias("edge_id"), F.col("dst_id").alias("id")).join(gone_nodes, "id").select("edge_id", "file_id")
    gone_edges = own.unionByName(by_src).unionByName(by_dst).distinct()
    out = out_dir or session.work_dir(spark, "removed_file_cleanup")
    s.nodes.join(removed, "file_id", "left_anti").write.mode("overwrite").parquet(os.path.join(out, "nodes"))
    s.edges.join(gone_edges.select(F.col("edge_id").alias("id")), "id", "left_anti").write.mode("overwrite").parquet(os.path.join(out, "edges"))
    s.docs.join(removed, "file_id", "left_anti").write.mode("overwrite").parquet(os.path.join(out, "file_metadata"))
    nr = s.nodes.groupBy("file_id").agg(F.count(F.lit(1)).cast("long").alias("nodes_removed"))
    er = gone_edges.groupBy("file_id").agg(F.count(F.lit(1)).cast("long").alias("edges_removed"))
    had_doc = s.docs.select("file_id", F.lit(True).alias("_doc"))
    rep = removed.join(nr, "file_id", "left").join(er, "file_id", "left").join(had_doc, "file_id", "left")
    return rep.select(
        "file_id",
        F.coalesce("nodes_removed", F.lit(0)).alias("nodes_removed"),
        F.coalesce("edges_removed", F.lit(0)).alias("edges_removed"),
        F.col("_doc").isNotNull().alias("document_removed"),
    )


# --- reference SQL (DuckDB, over views cpg_events and source_files) ---------------
# Stores are rebuilt with window functions (latest row per key by seq) instead
# of the max_by fold, over valid records from the log's own reference SQL.


def _stores_cte(s: str = "", bound: str | None = None) -> str:
    """CTEs v{s}, nmsg{s}, nodes{s}, emsg{s}, edges{s}, mmsg{s}, docs{s}, allnodes{s}."""
    where = f" WHERE seq <= ({bound})" if bound else ""
    return f"""
v{s} AS (SELECT * FROM ({VALID_EVENTS_SQL}){where}),
nmsg{s} AS (
    SELECT seq, json_extract_string(value, '$.node.id') AS id, json_extract_string(value, '$.node.type') AS type,
           json_extract_string(value, '$.node.label') AS label, json_extract_string(value, '$.node.code') AS code,
           TRY_CAST(json_extract_string(value, '$.node.start_line') AS INTEGER) AS start_line,
           TRY_CAST(json_extract_string(value, '$.node.end_line') AS INTEGER) AS end_line,
           json_extract_string(value, '$.node.scope_id') AS scope_id, json_extract_string(value, '$.file_id') AS file_id,
           json_extract_string(value, '$.rel_path') AS rel_path, json_extract_string(value, '$.file_hash') AS file_hash
    FROM v{s} WHERE topic = 'cpg.nodes'),
nodes{s} AS (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS r FROM nmsg{s}) WHERE r = 1),
emsg{s} AS (
    SELECT seq, json_extract_string(value, '$.edge.id') AS id, json_extract_string(value, '$.edge.type') AS type,
           json_extract_string(value, '$.edge.src_id') AS src_id, json_extract_string(value, '$.edge.dst_id') AS dst_id,
           json_extract_string(value, '$.edge.field') AS field, json_extract_string(value, '$.edge.kind') AS kind,
           json_extract_string(value, '$.edge.var') AS var, json_extract_string(value, '$.edge.callee') AS callee,
           json_extract_string(value, '$.file_id') AS file_id, json_extract_string(value, '$.file_hash') AS file_hash
    FROM v{s} WHERE topic = 'cpg.edges'),
edges{s} AS (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS r FROM emsg{s}) WHERE r = 1),
mmsg{s} AS (
    SELECT seq, json_extract_string(value, '$.file_id') AS file_id, json_extract_string(value, '$.rel_path') AS rel_path,
           json_extract_string(value, '$.file_hash') AS file_hash,
           TRY_CAST(json_extract_string(value, '$.num_ast_nodes') AS INTEGER) AS num_ast_nodes,
           TRY_CAST(json_extract_string(value, '$.num_edges') AS INTEGER) AS num_edges
    FROM v{s} WHERE topic = 'cpg.metadata'),
docs{s} AS (
    SELECT * EXCLUDE (r, first_seq), first_seq AS created_seq, seq AS updated_seq FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY seq DESC) AS r,
               min(seq) OVER (PARTITION BY file_id) AS first_seq
        FROM mmsg{s}) WHERE r = 1),
allnodes{s} AS (
    SELECT id, type, label, file_id, file_hash, false AS placeholder FROM nodes{s}
    UNION ALL
    SELECT DISTINCT e.id, NULL, NULL, NULL, NULL, true FROM (
        SELECT src_id AS id FROM emsg{s} UNION SELECT dst_id FROM emsg{s}) e
    WHERE e.id NOT IN (SELECT id FROM nodes{s}))
"""


NODE_STATE_SQL = "WITH " + _stores_cte() + """
SELECT id, type, label, code, start_line, end_line, scope_id, file_id, rel_path, file_hash, seq AS last_seq FROM nodes
"""

INGEST_EDGE_STREAM_SQL = "WITH " + _stores_cte() + """
SELECT id, type, src_id, dst_id, field, kind, var, callee, file_id, file_hash FROM edges
"""

INGEST_NODE_STREAM_SQL = "WITH " + _stores_cte() + """
SELECT id, type, label, code, start_line, end_line, scope_id, file_id, rel_path, file_hash, false AS placeholder FROM nodes
UNION ALL
SELECT id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true FROM allnodes WHERE placeholder
"""

PLACEHOLDER_NODES_SQL = "WITH " + _stores_cte() + """
SELECT id, CAST(count(DISTINCT edge_id) AS BIGINT) AS n_edges FROM (
    SELECT src_id AS id, id AS edge_id FROM edges UNION ALL SELECT dst_id, id FROM edges)
WHERE id NOT IN (SELECT id FROM nodes) GROUP BY id
"""

STORE_TOTALS_SQL = "WITH " + _stores_cte() + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM allnodes) AS nodes, (SELECT CAST(count(*) AS BIGINT) FROM edges) AS edges,
       (SELECT CAST(count(*) AS BIGINT) FROM docs) AS documents,
       (SELECT CAST(count(*) AS BIGINT) FROM allnodes WHERE placeholder) AS placeholders
"""

EDGE_TYPE_BREAKDOWN_SQL = "WITH " + _stores_cte() + """
SELECT type, n, CAST(row_number() OVER (ORDER BY n DESC, type) AS INTEGER) AS rank
FROM (SELECT type, CAST(count(*) AS BIGINT) AS n FROM edges GROUP BY type)
"""

PER_FILE_COUNTS_SQL = "WITH " + _stores_cte() + """,
n AS (SELECT file_id, CAST(count(*) AS BIGINT) AS nodes, arg_max(rel_path, seq) AS rel_path FROM nodes GROUP BY file_id),
e AS (SELECT file_id, CAST(count(*) AS BIGINT) AS edges FROM edges GROUP BY file_id)
SELECT coalesce(n.file_id, e.file_id) AS file_id, n.rel_path, coalesce(n.nodes, 0) AS nodes, coalesce(e.edges, 0) AS edges
FROM n FULL OUTER JOIN e ON n.file_id = e.file_id
"""

TRIPLETS_SQL = "WITH " + _stores_cte() + """
SELECT e.id AS edge_id, e.type AS edge_type, s.id AS src_id, s.type AS src_type, s.label AS src_label,
       d.id AS dst_id, d.type AS dst_type, d.label AS dst_label
FROM edges e JOIN allnodes s ON s.id = e.src_id JOIN allnodes d ON d.id = e.dst_id
ORDER BY e.id LIMIT 100
"""

EDGES_OF_KIND_SQL = "WITH " + _stores_cte() + """
SELECT id, file_id, src_id, dst_id, callee AS attr FROM edges WHERE type = 'CALL'
"""

METADATA_LOOKUP_SQL = "WITH " + _stores_cte() + """
SELECT file_id, rel_path, file_hash, num_ast_nodes, num_edges,
       CAST(count(*) OVER (PARTITION BY rel_path) AS BIGINT) AS matches
FROM docs WHERE rel_path IS NOT NULL
"""

_STALE_SQL = """
sn{s} AS (SELECT n.file_id, count(*) AS c FROM nodes{s} n JOIN docs{s} d ON d.file_id = n.file_id
          WHERE n.file_hash <> d.file_hash GROUP BY n.file_id),
se{s} AS (SELECT e.file_id, count(*) AS c FROM edges{s} e JOIN docs{s} d ON d.file_id = e.file_id
          WHERE e.file_hash <> d.file_hash GROUP BY e.file_id)
"""

STALE_ELEMENTS_SQL = "WITH " + _stores_cte() + "," + _STALE_SQL.format(s="") + """
SELECT d.file_id, d.file_hash AS current_hash, CAST(coalesce(sn.c, 0) AS BIGINT) AS stale_nodes,
       CAST(coalesce(se.c, 0) AS BIGINT) AS stale_edges
FROM docs d LEFT JOIN sn ON sn.file_id = d.file_id LEFT JOIN se ON se.file_id = d.file_id
"""

EDGE_SWEEP_SQL = "WITH " + _stores_cte() + """
SELECT e.id, e.file_id, e.file_hash, e.src_id, e.dst_id FROM edges e LEFT JOIN docs d ON d.file_id = e.file_id
WHERE NOT coalesce(e.file_hash <> d.file_hash, false)
"""

_SWEEP_SQL = """,
gone AS (SELECT n.id, n.file_id FROM nodes n JOIN docs d ON d.file_id = n.file_id WHERE n.file_hash <> d.file_hash),
gone_e AS (SELECT e.id, e.file_id FROM edges e LEFT JOIN docs d ON d.file_id = e.file_id
           WHERE coalesce(e.file_hash <> d.file_hash, false)
              OR e.src_id IN (SELECT id FROM gone) OR e.dst_id IN (SELECT id FROM gone))
"""

GENERATION_SWEEP_SQL = "WITH " + _stores_cte() + _SWEEP_SQL + """
SELECT 'node' AS element, id, file_id, file_hash FROM allnodes WHERE id NOT IN (SELECT id FROM gone)
UNION ALL
SELECT 'edge', id, file_id, file_hash FROM edges WHERE id NOT IN (SELECT id FROM gone_e)
"""

SWEEP_REPORT_SQL = "WITH " + _stores_cte() + "," + _STALE_SQL.format(s="") + _SWEEP_SQL + """,
nb AS (SELECT file_id, count(*) AS c FROM nodes GROUP BY file_id),
eb AS (SELECT file_id, count(*) AS c FROM edges GROUP BY file_id),
nr AS (SELECT file_id, count(*) AS c FROM gone GROUP BY file_id),
er AS (SELECT file_id, count(*) AS c FROM gone_e GROUP BY file_id)
SELECT d.file_id, d.file_hash AS current_hash,
       CAST(coalesce(nb.c, 0) AS BIGINT) AS nodes_before, CAST(coalesce(eb.c, 0) AS BIGINT) AS edges_before,
       CAST(coalesce(nr.c, 0) AS BIGINT) AS nodes_removed, CAST(coalesce(er.c, 0) AS BIGINT) AS edges_removed,
       CAST(coalesce(nb.c, 0) - coalesce(nr.c, 0) AS BIGINT) AS nodes_after,
       CAST(coalesce(eb.c, 0) - coalesce(er.c, 0) AS BIGINT) AS edges_after,
       CAST(coalesce(sn.c, 0) AS BIGINT) AS stale_nodes, CAST(coalesce(se.c, 0) AS BIGINT) AS stale_edges,
       true AS clean
FROM docs d LEFT JOIN nb ON nb.file_id = d.file_id LEFT JOIN eb ON eb.file_id = d.file_id
LEFT JOIN nr ON nr.file_id = d.file_id LEFT JOIN er ON er.file_id = d.file_id
LEFT JOIN sn ON sn.file_id = d.file_id LEFT JOIN se ON se.file_id = d.file_id
"""

GENERATION_COMPLETENESS_SQL = "WITH " + _stores_cte() + """,
m AS (SELECT file_id, file_hash, arg_max(num_ast_nodes, seq) AS expected_nodes, arg_max(num_edges, seq) AS expected_edges
      FROM mmsg GROUP BY file_id, file_hash),
an AS (SELECT file_id, file_hash, count(DISTINCT id) AS c FROM nmsg GROUP BY file_id, file_hash),
ae AS (SELECT file_id, file_hash, count(DISTINCT id) AS c FROM emsg GROUP BY file_id, file_hash)
SELECT m.file_id, m.file_hash, m.expected_nodes, m.expected_edges,
       CAST(coalesce(an.c, 0) AS BIGINT) AS arrived_nodes, CAST(coalesce(ae.c, 0) AS BIGINT) AS arrived_edges,
       coalesce(coalesce(an.c, 0) >= m.expected_nodes AND coalesce(ae.c, 0) >= m.expected_edges, false) AS complete
FROM m LEFT JOIN an ON an.file_id = m.file_id AND an.file_hash = m.file_hash
LEFT JOIN ae ON ae.file_id = m.file_id AND ae.file_hash = m.file_hash
"""

GENERATION_HISTORY_SQL = "WITH " + _stores_cte() + """,
m AS (SELECT DISTINCT seq, file_id, file_hash, num_ast_nodes AS n, num_edges AS e FROM mmsg),
s AS (SELECT *, row_number() OVER f - row_number() OVER h AS run FROM m
      WINDOW f AS (PARTITION BY file_id ORDER BY seq), h AS (PARTITION BY file_id, file_hash ORDER BY seq)),
g AS (SELECT file_id, file_hash, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS messages,
             max_by(struct_pack(n := n, e := e), seq) AS final
      FROM s GROUP BY file_id, file_hash, run)
SELECT file_id, CAST(row_number() OVER f AS INTEGER) AS stay, file_hash, first_seq, last_seq, messages,
       CAST(final.n - lag(final.n) OVER f AS BIGINT) AS nodes_change, CAST(final.e - lag(final.e) OVER f AS BIGINT) AS edges_change,
       EXISTS (SELECT 1 FROM g o WHERE o.file_id = g.file_id AND o.file_hash = g.file_hash AND o.first_seq < g.first_seq) AS reverted
FROM g WINDOW f AS (PARTITION BY file_id ORDER BY first_seq)
"""

FILES_FAILING_LATEST_SQL = f"""
WITH v AS ({VALID_EVENTS_SQL}),
r AS (SELECT seq, topic, json_extract_string(value, '$.file_id') AS file_id,
             json_extract_string(value, '$.file_hash') AS file_hash,
             json_extract_string(value, '$.error_type') AS error_type, json_extract_string(value, '$.message') AS message
      FROM v WHERE topic IN ('cpg.metadata', 'cpg.errors')),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY seq DESC) AS k FROM r) WHERE k = 1),
good AS (SELECT file_id, arg_max(file_hash, seq) AS good_hash FROM r WHERE topic = 'cpg.metadata' GROUP BY file_id)
SELECT last.file_id, last.error_type, last.message, last.seq AS error_seq, good.good_hash
FROM last LEFT JOIN good ON good.file_id = last.file_id WHERE last.topic = 'cpg.errors'
"""

_CUT_SQL = "SELECT (min(seq) + max(seq)) // 2 FROM cpg_events"

_CURRENT_IDS_SQL = """
cur{s} AS (
    SELECT x.file_id, x.element, x.id FROM (
        SELECT file_id, file_hash, id, 'node' AS element FROM nodes{s}
        UNION ALL SELECT file_id, file_hash, id, 'edge' FROM edges{s}) x
    LEFT JOIN docs{s} d ON d.file_id = x.file_id
    WHERE d.file_hash IS NULL OR x.file_hash = d.file_hash)
"""

GRAPH_DIFF_SQL = (
    "WITH " + _stores_cte("_b", _CUT_SQL) + "," + _stores_cte() + "," + _CURRENT_IDS_SQL.format(s="_b") + "," + _CURRENT_IDS_SQL.format(s="")
    + """
SELECT coalesce(b.file_id, a.file_id) AS file_id, coalesce(b.element, a.element) AS element,
       CAST(count(*) FILTER (WHERE b.id IS NOT NULL AND a.id IS NOT NULL) AS BIGINT) AS survived,
       CAST(count(*) FILTER (WHERE b.id IS NULL) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE a.id IS NULL) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE b.id IS NULL OR a.id IS NULL) AS BIGINT) AS changed
FROM cur_b b FULL OUTER JOIN cur a ON a.file_id = b.file_id AND a.element = b.element AND a.id = b.id
GROUP BY 1, 2
"""
)

REPLAY_VERDICT_SQL = (
    "WITH " + _stores_cte("_b", _CUT_SQL) + "," + _stores_cte() + "," + _STALE_SQL.format(s="")
    + """,
cb AS (SELECT file_id, (SELECT count(*) FROM nodes_b n WHERE n.file_id = d.file_id) AS n,
              (SELECT count(*) FROM edges_b e WHERE e.file_id = d.file_id) AS e FROM docs_b d),
ca AS (SELECT file_id, (SELECT count(*) FROM nodes n WHERE n.file_id = d.file_id) AS n,
              (SELECT count(*) FROM edges e WHERE e.file_id = d.file_id) AS e FROM docs d),
j AS (
    SELECT a.file_id,
           coalesce(b.file_hash <> a.file_hash, false) AS hash_changed,
           coalesce(b.file_id IS NOT NULL AND (cb.n <> ca.n OR cb.e <> ca.e), false) AS graph_changed,
           coalesce(b.created_seq = a.created_seq, false) AS identity_stable,
           CAST(coalesce(sn.c, 0) AS BIGINT) AS stale_nodes, CAST(coalesce(se.c, 0) AS BIGINT) AS stale_edges
    FROM docs a LEFT JOIN docs_b b ON b.file_id = a.file_id
    LEFT JOIN cb ON cb.file_id = a.file_id LEFT JOIN ca ON ca.file_id = a.file_id
    LEFT JOIN sn ON sn.file_id = a.file_id LEFT JOIN se ON se.file_id = a.file_id
    WHERE a.updated_seq > (""" + _CUT_SQL + """))
SELECT *, hash_changed AND graph_changed AND identity_stable AND stale_nodes = 0 AND stale_edges = 0 AS passed FROM j
"""
)

REMOVED_FILE_CLEANUP_SQL = "WITH " + _stores_cte() + """,
removed AS (SELECT file_id FROM (""" + DETECT_FILE_CHANGES_SQL + """) WHERE status = 'removed'),
gn AS (SELECT id, file_id FROM nodes WHERE file_id IN (SELECT file_id FROM removed)),
ge AS (SELECT DISTINCT edge_id, file_id FROM (
    SELECT id AS edge_id, file_id FROM edges WHERE file_id IN (SELECT file_id FROM removed)
    UNION ALL SELECT e.id, gn.file_id FROM edges e JOIN gn ON gn.id = e.src_id
    UNION ALL SELECT e.id, gn.file_id FROM edges e JOIN gn ON gn.id = e.dst_id))
SELECT r.file_id,
       CAST((SELECT count(*) FROM gn WHERE gn.file_id = r.file_id) AS BIGINT) AS nodes_removed,
       CAST((SELECT count(*) FROM ge WHERE ge.file_id = r.file_id) AS BIGINT) AS edges_removed,
       r.file_id IN (SELECT file_id FROM docs) AS document_removed
FROM removed r
"""
