"""Publishing graphs as keyed messages: encoders over stored tables and the
publish job that writes one JSON-lines folder per topic."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codegraph import session
from codegraph.operators import events as ev
from codegraph.plans import build
from codegraph.plans.store import Stores
from codegraph.sources import connectors, jsonl
from codegraph.sources.tables import KIND_TOPICS


def run_time_of(run_time) -> Column:
    """One timestamp for the whole run: the given one, or the query's start time."""
    return F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")


def encode_node_events(spark: SparkSession, base: str, run_time=None) -> DataFrame:
    return ev.encode_nodes(Stores(spark, base).nodes, run_time_of(run_time))


def encode_edge_events(spark: SparkSession, base: str, run_time=None) -> DataFrame:
    return ev.encode_edges(Stores(spark, base).edges, run_time_of(run_time))


def encode_metadata_events(spark: SparkSession, base: str, run_time=None) -> DataFrame:
    return ev.encode_metadata(Stores(spark, base).docs, run_time_of(run_time))


def encode_error_events(spark: SparkSession, base: str, run_time=None, snapshot: int = 1) -> DataFrame:
    errors = build.parse_snapshot(spark, base, snapshot, reuse=False).errors
    return ev.encode_errors(errors, run_time_of(run_time))


def element_messages(nodes: DataFrame, edges: DataFrame, metadata: DataFrame, run_time: Column) -> DataFrame:
    return ev.encode_nodes(nodes, run_time).unionByName(ev.encode_edges(edges, run_time)).unionByName(ev.encode_metadata(metadata, run_time))


def graph_messages(parsed: build.ParsedSnapshot, run_time: Column) -> DataFrame:
    """All messages of a built graph: nodes, edges, metadata and errors."""
    return element_messages(parsed.nodes(), parsed.edges(), parsed.metadata(), run_time).unionByName(ev.encode_errors(parsed.errors, run_time))


def send(messages: DataFrame, out: str, bootstrap: str | None = None) -> None:
    """Write ``topic, key, value`` to one JSON-lines folder per topic and the number of messages per kind to ``_counts``.

    The previous run's folders are replaced. With the broker address ``bootstrap`` the
    messages also go to its topics, by key.
    """
    spark = messages.sparkSession
    jsonl.write_events(messages, os.path.join(out, "topics"))
    if bootstrap is not None:
        connectors.kafka_writer(messages, bootstrap).save()
    counts = messages.groupBy("topic").agg(F.count(F.lit(1)).cast("long").alias("messages"))
    kinds = spark.createDataFrame(KIND_TOPICS, "kind string, topic string")
    # A four-row table of kinds.
    F.broadcast(kinds).join(counts, "topic", "left").na.fill(0, ["messages"]).write.mode("overwrite").parquet(os.path.join(out, "_counts"))


def publish_graph_events(spark: SparkSession, base: str, snapshot: int = 1, run_time=None, out_dir: str | None = None, bootstrap: str | None = None) -> DataFrame:
    """Build a snapshot's graph and publish it to per-topic JSON-lines folders, and to a broker if one is given."""
    parsed = build.parse_snapshot(spark, base, snapshot)
    # Written once: the folders, the counts and the returned rows read it.
    msgs = session.materialize(graph_messages(parsed, run_time_of(run_time)))
    send(msgs, out_dir or session.work_dir(spark, "published"), bootstrap)
    return msgs
