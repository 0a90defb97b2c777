"""Readers for the three raw inputs, each stored as ``{base}/{name}.parquet``.

- ``source_files``: one row per file per snapshot with its raw bytes.
- ``cpg_events``: the captured message log of the graph topics.
- ``reparse_requests``: requests to re-process named files.

Readers select columns explicitly so that Parquet scans read only what a job
needs, and apply snapshot filters before anything else so they are pushed into
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegraph import session

TOPIC_NODES = "cpg.nodes"
TOPIC_EDGES = "cpg.edges"
TOPIC_METADATA = "cpg.metadata"
TOPIC_ERRORS = "cpg.errors"

# Topic of each message kind, and the event_type constant its messages carry.
KIND_TOPICS = [
    ("node", TOPIC_NODES),
    ("edge", TOPIC_EDGES),
    ("metadata", TOPIC_METADATA),
    ("error", TOPIC_ERRORS),
]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    session.share_package(spark)
    return spark.read.parquet(table_path(base, name))


def source_files(spark: SparkSession, base: str, snapshot: int | None = None) -> DataFrame:
    """``rel_path, snapshot, content, mtime``; one snapshot when given."""
    df = read_table(spark, base, "source_files")
    if snapshot is not None:
        df = df.filter(F.col("snapshot") == F.lit(int(snapshot)))
    return df


def cpg_events(spark: SparkSession, base: str, upto: int | None = None) -> DataFrame:
    """``seq, topic, key, value, ts``; records with ``seq <= upto`` when given.

    A record captured twice keeps the same seq and identical columns.
    """
    df = read_table(spark, base, "cpg_events").select("seq", "topic", "key", "value", "ts")
    if upto is not None:
        df = df.filter(F.col("seq") <= F.lit(int(upto)))
    return df


def reparse_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reparse_requests")
