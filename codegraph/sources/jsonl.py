"""Event messages as JSON lines, one folder per topic.

Each line is ``{"key": ..., "value": {...}}`` with the message embedded as a
JSON object. Writing replaces the previous run's folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_line(key, value) -> F.Column:
    """``{"key": <key>, "value": <message object>}`` from a key and message text; a null message stays null."""
    head = F.to_json(F.struct(key.alias("key")))
    return F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"value":'), F.coalesce(value, F.lit("null")), F.lit("}"))


def write_events(messages: DataFrame, path: str) -> None:
    """Write ``topic, key, value`` rows as JSON lines partitioned by topic."""
    lines = messages.select("topic", to_line(F.col("key"), F.col("value")).alias("line"))
    lines.write.mode("overwrite").partitionBy("topic").text(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines topic folders back into ``topic, key, value``.

    ``value`` is the embedded message re-serialised as JSON text.
    """
    raw = spark.read.text(path)
    j = F.try_parse_json(F.col("value"))
    return raw.select(
        F.col("topic"),
        F.variant_get(j, "$.key", "string").alias("key"),
        F.to_json(F.variant_get(j, "$.value", "variant")).alias("value"),
    )


def read_event_stream(spark: SparkSession, path: str) -> DataFrame:
    """The same folders as a stream (a broker-free stream source)."""
    raw = spark.readStream.schema("value string, topic string").text(path)
    j = F.try_parse_json(F.col("value"))
    return raw.select(
        F.col("topic"),
        F.variant_get(j, "$.key", "string").alias("key"),
        F.to_json(F.variant_get(j, "$.value", "variant")).alias("value"),
    )
