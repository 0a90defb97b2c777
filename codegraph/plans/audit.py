"""Audits that compare the graphs of two snapshots: id stability and edit
isolation. Both parse each snapshot once and compare per file with joins and
aggregates, never per file in a loop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegraph.operators import discovery
from codegraph.operators.fingerprint import set_fingerprints
from codegraph.plans import build
from codegraph.sources import tables


def _both(spark: SparkSession, base: str):
    return build.parse_snapshot(spark, base, 1), build.parse_snapshot(spark, base, 2)


def _parsable_in_both(a: build.ParsedSnapshot, b: build.ParsedSnapshot) -> DataFrame:
    fa = a.syn.filter(F.col("parent_id").isNull()).select("file_id", F.col("file_hash").alias("hash_1"))
    fb = b.syn.filter(F.col("parent_id").isNull()).select("file_id", F.col("file_hash").alias("hash_2"))
    return fa.join(fb, "file_id", "inner")


def _set_compare(a: DataFrame, b: DataFrame, name: str) -> DataFrame:
    """Per file: ids only in ``a``, only in ``b``, and in both."""
    j = a.select("file_id", "id", F.lit(True).alias("_a")).join(
        b.select("file_id", "id", F.lit(True).alias("_b")), ["file_id", "id"], "full_outer"
    )
    return j.groupBy("file_id").agg(
        F.count_if(F.col("_b").isNull()).alias(f"{name}_only_1"),
        F.count_if(F.col("_a").isNull()).alias(f"{name}_only_2"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).cast("long").alias(f"{name}_shared"),
    )


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def id_stability_audit(spark: SparkSession, base: str) -> DataFrame:
    a, b = _both(spark, base)
    files = _parsable_in_both(a, b)
    n = _set_compare(a.nodes(), b.nodes(), "n")
    e = _set_compare(a.edges(), b.edges(), "e")
    j = files.join(n, "file_id", "left").join(e, "file_id", "left")
    return j.select(
        "file_id",
        (F.col("hash_1") == F.col("hash_2")).alias("hash_equal"),
        ((_z("n_only_1") == 0) & (_z("n_only_2") == 0)).alias("node_ids_equal"),
        ((_z("e_only_1") == 0) & (_z("e_only_2") == 0)).alias("edge_ids_equal"),
        _z("n_shared").cast("long").alias("shared_nodes"),
    )


def _equal_rows(a: DataFrame, b: DataFrame, name: str) -> DataFrame:
    """``file_id, name``: whether a file has the same rows in both tables; files without rows in either are missing."""
    j = set_fingerprints(a, "file_id").join(set_fingerprints(b, "file_id").withColumnRenamed("print", "other"), "file_id", "full_outer")
    return j.select("file_id", F.col("print").eqNullSafe(F.col("other")).alias(name))


def edit_isolation_audit(spark: SparkSession, base: str) -> DataFrame:
    a, b = _both(spark, base)
    files = _parsable_in_both(a, b)
    raw = files.select("file_id")
    for snapshot in (1, 2):
        hashes = discovery.manifest(tables.source_files(spark, base, snapshot))
        raw = raw.join(hashes.select("file_id", F.col("content_hash").alias(f"raw_{snapshot}")), "file_id")
    nodes, edges = _equal_rows(a.nodes(), b.nodes(), "same_nodes"), _equal_rows(a.edges(), b.edges(), "same_edges")
    j = files.join(raw, "file_id", "left").join(nodes, "file_id", "left").join(edges, "file_id", "left")
    edited = F.col("raw_1") != F.col("raw_2")
    hash_changed = F.col("hash_1") != F.col("hash_2")
    identical = F.coalesce("same_nodes", F.lit(True)) & F.coalesce("same_edges", F.lit(True))
    out = j.select("file_id", edited.alias("edited"), hash_changed.alias("hash_changed"), identical.alias("identical"))
    return out.withColumn("passed", F.when(F.col("edited"), F.col("hash_changed")).otherwise(F.col("identical")))

