"""Verdicts on replays that were asked for: the state of the stores at many times from one pass over the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codegraph import session
from codegraph.functions import ids
from codegraph.operators import discovery
from codegraph.operators import events as ev
from codegraph.sources import tables

ELEMENT = "struct<file_id: string, file_hash: string, node: struct<id: string>, edge: struct<id: string>>"


def element_versions(log: DataFrame) -> DataFrame:
    """``element, file_id, file_hash, seq, ts, until, latest`` for every valid message of a node, edge or document.

    A store that holds the records up to a time t has this version if ``ts <= t`` and no
    later one of its element was there by then, that is until ``until``. Records are
    captured late at times, so a later version can have an earlier time; such a version
    is never seen. ``latest`` marks what the whole log leaves.
    """
    valid = ev.validate(log.filter(F.col("topic") != tables.TOPIC_ERRORS)).filter("valid")
    message = F.from_json("value", ELEMENT)
    rows = valid.select("topic", "seq", "ts", message.alias("m")).dropDuplicates(["seq"]).select(
        F.when(F.col("topic") == tables.TOPIC_NODES, "node").when(F.col("topic") == tables.TOPIC_EDGES, "edge").otherwise("document").alias("element"),
        F.coalesce("m.node.id", "m.edge.id", "m.file_id").alias("id"), "m.file_id", "m.file_hash", "seq", "ts",
    )
    later = Window.partitionBy("element", "id").orderBy(F.desc("seq"))
    until = F.min("ts").over(later.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumns({"until": until, "latest": F.row_number().over(later) == 1}).drop("id")


def state_at_requests(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (``request_id, file_id, at``) with the state of their file then: ``nodes, edges, file_hash, created_seq``.

    Every version adds one element when it appears and takes one off when it ends. In
    the order of time, requests find the running totals of their file, so the work is
    that of one sort however many requests there are.
    """
    elements = versions.filter("element != 'document' AND (until IS NULL OR ts < until)")
    steps = elements.select("file_id", "element", F.inline(F.array(
        F.struct(F.col("ts").alias("at"), F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n"))
    ))).filter("at IS NOT NULL").groupBy("file_id", "at").agg(
        *[F.sum(F.when(F.col("element") == e, F.col("n")).otherwise(0)).alias(f"{e}s") for e in ("node", "edge")]
    )
    documents = versions.filter("element = 'document'").select("file_id", F.col("ts").alias("at"), "seq", "file_hash")
    moments = steps.unionByName(documents, allowMissingColumns=True).join(requests.select("file_id").distinct(), "file_id", "left_semi")
    by_then = Window.partitionBy("file_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return moments.unionByName(requests, allowMissingColumns=True).select(
        "request_id", "file_id", "at", F.coalesce(F.sum("nodes").over(by_then), F.lit(0)).alias("nodes"),
        F.coalesce(F.sum("edges").over(by_then), F.lit(0)).alias("edges"),
        F.max_by("file_hash", "seq").over(by_then).alias("file_hash"), F.min("seq").over(by_then).alias("created_seq"),
    ).filter("request_id IS NOT NULL")


def judge_requests(log: DataFrame, requests: DataFrame) -> DataFrame:
    """One verdict per row of ``request_id, file_id, at``; see ``replay_verdict_for_requests``."""
    versions = session.materialize(element_versions(log), "element-versions")
    documents = versions.filter("element = 'document'").groupBy("file_id").agg(
        F.max_by("file_hash", "seq").alias("hash_now"), F.min("seq").alias("created_now"), F.max_by("ts", "seq").alias("updated_at")
    )
    generations = versions.filter("latest AND element != 'document'").groupBy("file_id", "file_hash").agg(
        *[F.count_if(F.col("element") == e).alias(f"{e}s") for e in ("node", "edge")]
    )
    old = F.coalesce(F.col("file_hash") != F.col("hash_now"), F.lit(False))
    now = generations.join(documents, "file_id", "full_outer").groupBy("file_id", "hash_now", "created_now", "updated_at").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_now") for c in ("nodes", "edges")],
        *[F.coalesce(F.sum(F.when(old, F.col(c))), F.lit(0)).alias(f"stale_{c}") for c in ("nodes", "edges")],
    )
    j = state_at_requests(versions, requests).join(now, "file_id", "left")
    both = F.col("file_hash").isNotNull() & F.col("hash_now").isNotNull()
    checks = {
        "replayed": F.col("updated_at") > F.col("at"),
        "hash_changed": both & (F.col("file_hash") != F.col("hash_now")),
        "graph_changed": both & ((F.col("nodes") != F.col("nodes_now")) | (F.col("edges") != F.col("edges_now"))),
        "identity_stable": both & (F.col("created_seq") == F.col("created_now")),
    }
    stale = {c: F.coalesce(c, F.lit(0)) for c in ("stale_nodes", "stale_edges")}
    verdict = j.select("request_id", "file_id", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()], *[c.alias(n) for n, c in stale.items()])
    return verdict.withColumn("passed", F.expr(" AND ".join(checks) + " AND stale_nodes = 0 AND stale_edges = 0"))


def replay_verdict_for_requests(spark: SparkSession, base: str, snapshot: int = 2) -> DataFrame:
    """Judge for every re-parse request of an included file whether the file was replayed since, and cleanly.

    The state before is what the records up to the request's time give, and the state
    after comes from the whole log. ``replayed`` tells whether the file's document was
    updated after the request. The other checks compare both states as
    ``replay_verdict`` does.
    """
    files = discovery.included(tables.source_files(spark, base, snapshot)).select("rel_path").distinct()
    requests = tables.reparse_requests(spark, base).join(files, "rel_path").select(
        "request_id", ids.file_id("rel_path").alias("file_id"), F.col("requested_at").alias("at")
    )
    return judge_requests(tables.cpg_events(spark, base), requests)
