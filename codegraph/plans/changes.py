"""Jobs that compare two states of the graph: a feed of changes, and the repair of stores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegraph import session
from codegraph.functions import ids
from codegraph.operators import discovery, state
from codegraph.operators.fingerprint import row_hashes
from codegraph.plans import build, publish
from codegraph.plans.store import Stores
from codegraph.sources import tables


def change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """``topic, key, action, value`` that turn the messages ``before`` into those ``after``; equal ones are left out.

    A message that only ``after`` has, or has with another value, is an ``upsert``. One
    that only ``before`` has is a ``delete`` with a null value, which removes the key
    from a compacted topic.
    """
    old = before.select("topic", "key", F.sha2("value", 256).alias("old"))
    both = old.join(after.select("topic", "key", "value"), ["topic", "key"], "full_outer")
    action = F.when(F.col("value").isNull(), "delete").when(F.col("old").isNull() | (F.col("old") != F.sha2("value", 256)), "upsert")
    return both.select("topic", "key", action.alias("action"), "value").filter("action IS NOT NULL")


def publish_graph_changes(
    spark: SparkSession, base: str, run_time=None, out_dir: str | None = None, bootstrap: str | None = None
) -> DataFrame:
    """Publish what changed in the graph between snapshots 1 and 2, as ``publish_graph_events`` publishes whole graphs.

    Only files that were added, modified or removed are parsed, since no element depends
    on another file. A file that no longer parses keeps its last good graph, so it
    gets an error (``action`` 'error') and no deletes.
    """
    old_files, new_files = (discovery.included(tables.source_files(spark, base, snapshot)) for snapshot in (1, 2))
    changes = session.materialize(discovery.detect_changes(old_files, new_files).filter("status != 'unchanged'"), "changed-files")
    changed = changes.select("rel_path")
    before, after = (build.parse_files(files.join(changed, "rel_path", "left_semi")) for files in (old_files, new_files))
    # Both sides carry one time, so messages differ only where elements do.
    time = F.lit(spark.range(1).select(publish.run_time_of(run_time)).first()[0])
    keys = {"cpg.nodes": before.nodes(), "cpg.edges": before.edges(), "cpg.metadata": before.metadata()}
    failed = after.errors.select("file_id")
    old = publish.element_messages(*(rows.join(failed, "file_id", "left_anti") for rows in keys.values()), time)
    new = publish.element_messages(after.nodes(), after.edges(), after.metadata(), time)
    errors = publish.ev.encode_errors(after.errors, time).withColumn("action", F.lit("error"))
    feed = session.materialize(change_feed(old, new).unionByName(errors), "change-feed")
    publish.send(feed, out_dir or session.work_dir(spark, "published-changes"), bootstrap)
    return feed


TABLES = {"nodes": ("id", state.NODE_FIELDS), "edges": ("id", state.EDGE_FIELDS), "file_metadata": ("file_id", state.METADATA_FIELDS)}


def compare_stores(target: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """``file_id, missing, differing, surplus``: how the elements stored differ from those of ``target``.

    Elements are matched by id. What is missing or differs counts for the target's file,
    surplus elements for the file that they are stored with.
    """
    sides = None
    for name, (key, fields) in TABLES.items():
        columns = [c for c in fields if c != key]
        for side, tables_ in (("target", target), ("stored", stored)):
            rows = tables_[name]
            here = rows.select(
                F.lit(name).alias("table"), F.col(key).alias("id"),
                F.struct("file_id", F.array(*row_hashes(rows, columns)).alias("row")).alias(side),
            )
            here = here.withColumn("stored" if side == "target" else "target", F.lit(None).cast(here.schema[side].dataType))
            sides = here if sides is None else sides.unionByName(here)
    matched = sides.groupBy("table", "id").agg(F.max("target").alias("target"), F.max("stored").alias("stored"))
    found = F.when(F.col("stored").isNull(), "missing").when(F.col("target").isNull(), "surplus").when(
        F.col("target.row") != F.col("stored.row"), "differing"
    )
    counts = matched.select(F.coalesce("target.file_id", "stored.file_id").alias("file_id"), found.alias("found")).groupBy("file_id")
    return counts.agg(*[F.count_if(F.coalesce(F.col("found") == name, F.lit(False))).alias(name) for name in ("missing", "differing", "surplus")])


def reconcile(spark: SparkSession, files: DataFrame, stored: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write ``nodes``, ``edges`` and ``file_metadata`` that agree with ``files``, and report what was wrong per file.

    An included file that doesn't parse keeps what is stored of it.
    """
    parsed = build.parse_files(files)
    target = {name: session.materialize(rows, f"target-{name}") for name, rows in
              (("nodes", parsed.nodes()), ("edges", parsed.edges()), ("file_metadata", parsed.metadata()))}
    kept = parsed.errors.select("file_id")
    for name, (key, fields) in TABLES.items():
        columns = list(dict.fromkeys([key, "file_id", *fields]))
        last_good = stored[name].join(kept, "file_id", "left_semi")
        target[name].select(columns).unionByName(last_good.select(columns)).write.mode("overwrite").parquet(os.path.join(out_dir, name))
    counts = compare_stores(target, stored)
    included = discovery.included(files).select(ids.file_id("rel_path").alias("file_id"), F.lit(True).alias("included"))
    report = included.join(counts, "file_id", "full_outer").join(kept.withColumn("kept", F.lit(True)), "file_id", "left")
    numbers = {n: F.when(F.col("kept"), 0).otherwise(F.coalesce(n, F.lit(0))).cast("long") for n in ("missing", "differing", "surplus")}
    status = (
        F.when(F.col("kept"), "kept").when(F.col("included").isNull(), "removed")
        .when(F.col("missing") + F.col("differing") + F.col("surplus") == 0, "level").otherwise("repaired")
    )
    return report.withColumns(numbers).select("file_id", status.alias("status"), *numbers)


def reconcile_stores(spark: SparkSession, base: str, snapshot: int = 2, out_dir: str | None = None) -> DataFrame:
    """Bring the tables that the log built back in line with a snapshot of the sources."""
    s = Stores(spark, base, materialize=True)
    stored = {"nodes": s.nodes, "edges": s.edges, "file_metadata": s.docs}
    return reconcile(spark, tables.source_files(spark, base, snapshot), stored, out_dir or session.work_dir(spark, "reconciled"))
