"""Writers for external stores: a message broker, a document database and a
property-graph database.

Each function hands a DataFrame to the corresponding Spark connector with
the options an upsert needs. The connector packages are not bundled; when a
connector is missing, Spark raises an error naming the data source, and the
Parquet stores in ``codegraph.plans.sinks`` serve instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_records(messages: DataFrame) -> DataFrame:
    """``topic, key, value`` rows as the Kafka sink expects them."""
    return messages.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")


def kafka_writer(messages: DataFrame, bootstrap: str):
    """Keyed records to their topics, waiting for all replicas to acknowledge."""
    return (
        kafka_records(messages)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("kafka.acks", "all")
    )


def log_records(raw: DataFrame, topics: list[str]) -> DataFrame:
    """Broker records of ``topics`` as log records ``seq, topic, key, value, ts``, with ``partition`` and ``offset``.

    Offsets repeat across partitions and topics, so ``seq`` joins the three
    numbers. It is unique for up to 4,096 partitions of 16 topics, and orders the
    records of a key, which all lie in one partition.
    """
    topic = F.array_position(F.array(*map(F.lit, topics)), F.col("topic")) - 1
    seq = (F.col("offset") * 4096 + F.col("partition")) * 16 + topic
    text = lambda name: F.col(name).cast("string").alias(name)
    return raw.select(seq.cast("long").alias("seq"), "topic", text("key"), text("value"), F.col("timestamp").alias("ts"), "partition", "offset")


def broker_stream(spark, bootstrap: str, topics: list[str]):
    """Records of ``topics`` as the broker stores them, as a stream from the earliest offsets.

    A query resumes from the offsets in its checkpoint.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
    )


def kafka_stream(spark, bootstrap: str, topics: list[str]):
    """Topics as a stream of log records from the earliest offset."""
    return log_records(broker_stream(spark, bootstrap, topics), topics)


def document_writer(docs: DataFrame, uri: str, database: str, collection: str):
    """Upsert documents keyed by ``file_id``."""
    return (
        docs.write.format("mongodb")
        .mode("append")
        .option("connection.uri", uri)
        .option("database", database)
        .option("collection", collection)
        .option("operationType", "update")
        .option("idFieldList", "file_id")
        .option("upsertDocument", "true")
    )


NODE_KEYS = "id"


def graph_node_writer(nodes: DataFrame, url: str, label: str = "CpgNode"):
    """Merge nodes by ``id`` (all properties set by the last write)."""
    return (
        nodes.write.format("org.neo4j.spark.DataSource")
        .mode("overwrite")
        .option("url", url)
        .option("labels", f":{label}")
        .option("node.keys", NODE_KEYS)
    )


def graph_edge_writer(edges: DataFrame, url: str, label: str = "CpgNode", rel_type: str = "CPG_EDGE"):
    """Merge relationships by id between endpoints merged by id (placeholders when absent)."""
    return (
        edges.write.format("org.neo4j.spark.DataSource")
        .mode("overwrite")
        .option("url", url)
        .option("relationship", rel_type)
        .option("relationship.save.strategy", "keys")
        .option("relationship.source.labels", f":{label}")
        .option("relationship.source.save.mode", "Overwrite")
        .option("relationship.source.node.keys", "src_id:id")
        .option("relationship.target.labels", f":{label}")
        .option("relationship.target.save.mode", "Overwrite")
        .option("relationship.target.node.keys", "dst_id:id")
        .option("relationship.keys", "id")  # two nodes can have several edges
        .option("relationship.properties", "id,type,field,kind,var,callee,file_id,file_hash")
    )
