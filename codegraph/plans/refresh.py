"""Incremental refresh: bring graph tables from snapshot 1 to snapshot 2 by
re-parsing only added or modified files.

The refresh is an upsert followed by a generation sweep, done file-wise as
set operations: a re-parsed or removed file's old rows are dropped with an
anti join on ``file_id`` and the new generation is unioned in. A modified
file that no longer parses keeps its last good generation and its error is
reported. The result equals a full build of snapshot 2 except for those files.

The stored tables are partitioned by the start of ``file_id``, and only
partitions with a changed file are read and written again, so the cost follows
the edit. A refresh that stopped half way can be run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegraph import session
from codegraph.functions import ids
from codegraph.operators import discovery
from codegraph.plans import build
from codegraph.sources import tables

TABLES = ("nodes", "edges", "file_metadata")


def _with_part(df: DataFrame) -> DataFrame:
    """``df`` with its partition, one of 256. The letter in front keeps it from being read as a number."""
    return df.withColumn("part", F.concat(F.lit("f"), F.substring("file_id", 1, 2)))


def _write_parts(rows: DataFrame, table: str) -> None:
    """Replace those partitions of ``table`` that ``rows`` has."""
    rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)


def _read_run(spark: SparkSession, parsed: build.ParsedSnapshot, folder: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in build.write_graph(parsed, folder).items()}


def store_graph(spark: SparkSession, files: DataFrame, store: str) -> None:
    """Build the graph of ``files`` as the partitioned tables that ``refresh`` keeps current below ``store``."""
    parsed = build.parse_files(files)
    for name, rows in zip(TABLES, (parsed.nodes(), parsed.edges(), parsed.metadata())):
        _write_parts(_with_part(rows), os.path.join(store, name))
    parsed.errors.write.mode("overwrite").parquet(os.path.join(store, "parse_errors"))


def refresh(spark: SparkSession, old_files: DataFrame, new_files: DataFrame, store: str) -> DataFrame:
    """Bring the tables below ``store`` from the old files to the new ones.

    ``parse_errors`` there holds the errors of this run. Returns one row per file:
    ``file_id, status, action, nodes, edges``.
    """
    changes = discovery.detect_changes(old_files, new_files)
    dirty = changes.filter(F.col("status").isin("added", "modified")).select("file_id")
    to_parse = discovery.included(new_files).withColumn("file_id", ids.file_id("rel_path")).join(dirty, "file_id", "left_semi").drop("file_id")
    new = _read_run(spark, build.parse_files(to_parse), session.work_dir(spark, "refresh-run"))
    stored = lambda name: spark.read.schema(_with_part(new[name]).schema).parquet(os.path.join(store, name))

    ok = new["file_metadata"].select("file_id", F.lit(True).alias("_ok"))
    had = stored("file_metadata").select("file_id", F.lit(True).alias("_had"))
    st = F.col("status")
    action = (
        F.when(st == "unchanged", "untouched")
        .when(st == "removed", "removed")
        .when(F.col("_ok").isNotNull(), "reparsed")
        .when((st == "modified") & F.col("_had").isNotNull(), "kept_last_good")
        .otherwise("failed")
    )
    actions = session.materialize(
        changes.join(ok, "file_id", "left").join(had, "file_id", "left").select("file_id", "status", action.alias("action")), "actions"
    )

    replaced = actions.filter(F.col("action").isin("reparsed", "removed")).select("file_id")
    parts = {r["part"] for r in _with_part(replaced).select("part").distinct().collect()}
    for name in TABLES:
        kept = stored(name).filter(F.col("part").isin(*parts)).join(replaced, "file_id", "left_anti")
        rows = session.materialize(kept.unionByName(_with_part(new[name])), "refreshed-parts")
        _write_parts(rows, os.path.join(store, name))
        # A partition whose files are all gone has no rows that would replace it.
        for part in parts - {r["part"] for r in rows.select("part").distinct().collect()}:
            rows.limit(0).drop("part").write.mode("overwrite").parquet(os.path.join(store, name, f"part={part}"))
    new["parse_errors"].write.mode("overwrite").parquet(os.path.join(store, "parse_errors"))

    counts = stored("file_metadata").select("file_id", F.col("num_ast_nodes").alias("nodes"), F.col("num_edges").alias("edges"))
    return actions.join(counts, "file_id", "left").select(
        "file_id", "status", "action", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("nodes", "edges")]
    )


def incremental_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build snapshot 1, then refresh it to snapshot 2."""
    store = out_dir or session.work_dir(spark, "refresh")
    old_files, new_files = (tables.source_files(spark, base, snapshot) for snapshot in (1, 2))
    store_graph(spark, old_files, store)
    return refresh(spark, old_files, new_files, store)
