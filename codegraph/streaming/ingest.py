"""Streaming ingest of graph messages into keyed stores.

The log is read with ``readStream`` and a fixed schema. Each micro-batch is
handled in ``foreachBatch``: it is validated, invalid records go to a
dead-letter table with their reason, the batch's record count goes to a
ledger, and the parsed messages are upserted to the stored tables. Progress is
kept in the query's checkpoint, so a restarted query resumes after the last
committed batch.

An upsert writes its batch once, in the order of the log and for all tables, without
reading what others wrote (``batches``). Tables fold it by key as they are read. The fold
is associative and ordered by ``seq``, so batch sizes, arrival order and a batch that
runs again don't change a table. ``Ingest.compact`` merges the batches of earlier runs,
so that reading a table costs one base and what is new.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from codegraph import session
from codegraph.operators import events as ev
from codegraph.operators import state
from codegraph.sources import connectors, tables
from codegraph.streaming.batches import Batches, BatchTable

EVENT_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("topic", StringType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("ts", TimestampType()),
    ]
)


def stream_path(source: str) -> str:
    """``source`` as a one-name glob (``dir/{name}``).

    The file stream source takes a glob for either a single Parquet file or a
    folder of part files, while a plain path must be a folder.
    """
    if any(ch in source for ch in "*?[{"):
        return source
    head, name = os.path.split(source.rstrip("/"))
    return os.path.join(head, "{" + name + "}")


def event_stream(spark: SparkSession, source: str, topics: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of log records of ``topics`` from Parquet data at ``source``."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(source)).filter(F.col("topic").isin(*topics))


def _append(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={int(batch_id)}"))


def _document_rows(valid: DataFrame) -> DataFrame:
    meta = ev.metadata_rows(valid.filter(F.col("topic") == tables.TOPIC_METADATA))
    return meta.select("file_id", *state.METADATA_FIELDS, F.col("seq").alias("created_seq"), F.col("seq").alias("updated_seq"))


def _edge_rows(valid: DataFrame) -> DataFrame:
    edges = ev.edge_rows(valid.filter(F.col("topic") == tables.TOPIC_EDGES))
    return edges.select("id", *state.EDGE_FIELDS, F.col("seq").alias("last_seq"))


def _node_rows(valid: DataFrame) -> DataFrame:
    nodes = ev.node_rows(valid.filter(F.col("topic") == tables.TOPIC_NODES))
    return state.node_fold_rows(nodes, ev.edge_rows(valid.filter(F.col("topic") == tables.TOPIC_EDGES)))


def _progress_rows(valid: DataFrame) -> DataFrame:
    return ev.envelope(valid).select("topic", "key", "partition", "offset", "file_id", "file_hash")


def _latest_offset(rows: DataFrame) -> DataFrame:
    """The message with the highest offset of every key; all messages of a key lie in one partition."""
    last = rows.repartition("topic", "key").groupBy("topic", "key").agg(F.max_by(F.struct("partition", "offset", "file_id", "file_hash"), "offset").alias("last"))
    return last.select("topic", "key", "last.*")


def _messages(records: DataFrame, kept: list[str]) -> DataFrame:
    """Validated records with their parsed messages. Valid ones keep only the ``kept`` columns besides, as the message says the rest."""
    v = ev.parse(ev.validate(records))
    return v.withColumns({c: F.when(~F.col("valid"), F.col(c)) for c in ["key", "value", "ts"] if c not in kept})


#: Stored tables: the rows that valid messages give, and the fold that keeps one per key.
STORED = {
    "file_metadata": (_document_rows, state.fold_metadata),
    "edges": (_edge_rows, lambda rows: state.fold_latest(rows, "id", state.EDGE_FIELDS)),
    "nodes": (_node_rows, lambda rows: state.fold_latest(rows, "id", state.NODE_FIELDS)),
    "progress": (_progress_rows, _latest_offset),
}

#: The column with a row's place in the log, where it isn't ``last_seq``.
ORDER = {"file_metadata": "updated_seq", "progress": "offset"}


class Ingest:
    """Upserts the valid messages of each micro-batch into stored tables below ``out_dir``.

    Invalid messages go to ``dead_letters`` and the batch's size to ``ledger``. The
    stream's checkpoint lies there too, so a later run goes on after the last
    committed batch.
    """

    def __init__(self, spark: SparkSession, out_dir: str, names: list[str], records: StructType = EVENT_SCHEMA):
        self.out_dir = out_dir
        self.checkpoint = os.path.join(out_dir, "_checkpoint")
        self.kept = ["key"] if "progress" in names else []
        self.batches = Batches(os.path.join(out_dir, "batches"), _messages(spark.createDataFrame([], records), self.kept))
        self.stored = {name: BatchTable(os.path.join(out_dir, name), self.batches, *STORED[name], ORDER.get(name, "last_seq")) for name in names}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.batches.write(_messages(batch, self.kept), batch_id)
        v = self.batches.read(batch.sparkSession, [batch_id])
        ledger = v.agg(
            F.count(F.lit(1)).cast("long").alias("records"),
            F.count_if("valid").cast("long").alias("valid"),
        ).select(F.lit(int(batch_id)).cast("long").alias("batch"), "records", "valid")
        _append(ledger, os.path.join(self.out_dir, "ledger"), batch_id)
        bad = v.filter(F.col("value").isNotNull() & ~F.col("valid")).select(*batch.columns, "reason")
        _append(bad, os.path.join(self.out_dir, "dead_letters"), batch_id)

    def run(self, stream: DataFrame) -> None:
        """Consume what the stream holds now."""
        q = stream.writeStream.foreachBatch(self).option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A stored table after all batches so far; empty when no message was valid."""
        table = self.stored[name].read(spark)
        # An id without any node message is a placeholder.
        return table.withColumn("placeholder", F.col("last_seq").isNull()) if name == "nodes" else table

    def compact(self, spark: SparkSession) -> None:
        """Merge the batches that the stream has committed into one base per table."""
        committed = [int(n) for n in session.list_names(spark, os.path.join(self.checkpoint, "commits")) if n.isdigit()]
        for table in self.stored.values():
            table.compact(spark, max(committed, default=-1))


def _run(
    spark: SparkSession, name: str, source: str | DataFrame, topics: list[str], out_dir: str, max_files_per_trigger: int | None
) -> DataFrame:
    """``source`` is a path to log records as Parquet, or a stream of them, such as ``connectors.kafka_stream``."""
    if isinstance(source, DataFrame):
        stream = source.filter(F.col("topic").isin(*topics))
    else:
        stream = event_stream(spark, source, topics, max_files_per_trigger)
    ingest = Ingest(spark, out_dir, [name])
    ingest.run(stream.select(*EVENT_SCHEMA.names))
    ingest.compact(spark)
    return ingest.read(spark, name)


def ingest_metadata(spark: SparkSession, source: str | DataFrame, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the metadata stream until the input is consumed; returns file_metadata."""
    return _run(spark, "file_metadata", source, [tables.TOPIC_METADATA], out_dir, max_files_per_trigger)


def ingest_edges(spark: SparkSession, source: str | DataFrame, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, "edges", source, [tables.TOPIC_EDGES], out_dir, max_files_per_trigger)


def ingest_nodes(spark: SparkSession, source: str | DataFrame, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Nodes and edges read as one stream; edge endpoints without a node become placeholders."""
    return _run(spark, "nodes", source, [tables.TOPIC_NODES, tables.TOPIC_EDGES], out_dir, max_files_per_trigger)


def ingest_topics(spark: SparkSession, records: DataFrame, out_dir: str) -> Ingest:
    """Consume the graph topics of a partitioned broker and upsert nodes, edges and documents in every micro-batch.

    ``records`` is a stream of ``topic, partition, offset, key, value, timestamp``, as
    ``connectors.broker_stream`` reads it. Offsets repeat across partitions, but all
    messages of a key lie in one, so the highest offset of a key is its last message,
    whatever order partitions are read in. ``read(spark, name)`` of the result gives
    ``nodes``, ``edges``, ``file_metadata``, and per topic and key the ``progress``:
    place and generation of the last valid message. Dead letters carry topic,
    partition and offset.
    """
    topics = [tables.TOPIC_NODES, tables.TOPIC_EDGES, tables.TOPIC_METADATA]
    stream = connectors.log_records(records.filter(F.col("topic").isin(*topics)), topics)
    ingest = Ingest(spark, out_dir, list(STORED), stream.schema)
    ingest.run(stream)
    ingest.compact(spark)
    return ingest


def ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "ledger")).select(
        F.col("batch_id").cast("long").alias("batch_id"), "records", "valid"
    )


def dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "dead_letters"))


# --- jobs over a table folder ------------------------------------------------------


def ingest_metadata_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or session.work_dir(spark, "metadata_stream")
    df = ingest_metadata(spark, tables.table_path(base, "cpg_events"), out)
    return df.select("file_id", *state.METADATA_FIELDS, "created_seq", "updated_seq")


def ingest_edge_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or session.work_dir(spark, "edge_stream")
    return ingest_edges(spark, tables.table_path(base, "cpg_events"), out).select("id", *state.EDGE_FIELDS)


def ingest_node_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or session.work_dir(spark, "node_stream")
    df = ingest_nodes(spark, tables.table_path(base, "cpg_events"), out)
    return df.select("id", *[c for c in state.NODE_FIELDS], "placeholder")


def stream_dead_letter_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Dead letters per stream, micro-batch, topic and reason: ``stream, batch_id, topic, reason, dead_letters``.

    Runs the metadata and graph streams below ``out_dir`` until the log is
    consumed, then counts in the dead-letter tables that they wrote. A record
    captured twice in a batch is one dead letter.
    """
    out, log = out_dir or session.work_dir(spark, "streams"), tables.table_path(base, "cpg_events")
    counts = None
    for name, run in (("metadata", ingest_metadata), ("graph", ingest_nodes)):
        run(spark, log, os.path.join(out, name))
        found = dead_letters(spark, os.path.join(out, name)).groupBy(
            F.lit(name).alias("stream"), F.col("batch_id").cast("long").alias("batch_id"), "topic", "reason"
        ).agg(F.count_distinct("seq").alias("dead_letters"))
        counts = found if counts is None else counts.unionByName(found)
    return counts


def batch_ledger(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per micro-batch of the metadata stream: records before de-duplication, and valid ones."""
    out = out_dir or session.work_dir(spark, "metadata_stream")
    ingest_metadata(spark, tables.table_path(base, "cpg_events"), out)
    return ledger(spark, out)
