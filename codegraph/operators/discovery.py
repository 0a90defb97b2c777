"""Scanning a source tree: exclusions, fingerprints, manifests, change
detection, and the text the parser sees.

All functions take a ``source_files``-shaped DataFrame
(``rel_path, snapshot, content``) and return DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codegraph import session
from codegraph.functions import ids, paths, text


def exclusion_flags(files: DataFrame, exclude: bool = True) -> DataFrame:
    """``rel_path, excluded`` for every file row."""
    flag = paths.is_excluded(F.col("rel_path")) if exclude else F.lit(False)
    return files.select("rel_path", flag.alias("excluded"))


def included(files: DataFrame, exclude: bool = True) -> DataFrame:
    """Rows of ``files`` that survive the exclusion rules."""
    if not exclude:
        return files
    return files.filter(~paths.is_excluded(F.col("rel_path")))


def fingerprints(files: DataFrame) -> DataFrame:
    """``snapshot, rel_path, file_id, size_bytes, content_hash`` per file row."""
    return files.select(
        "snapshot",
        "rel_path",
        ids.file_id("rel_path").alias("file_id"),
        F.octet_length("content").cast("long").alias("size_bytes"),
        text.content_hash(F.col("content")).alias("content_hash"),
    )


def manifest(files: DataFrame) -> DataFrame:
    """Manifest entries of included files: ``file_id, rel_path, size_bytes, content_hash``."""
    return fingerprints(included(files)).select("file_id", "rel_path", "size_bytes", "content_hash")


def first_n(files: DataFrame, n: int) -> DataFrame:
    """The first ``n`` included files in component-wise path order, ranked 1..n.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best
    ``n`` rows, so nothing but ``n`` rows per task reaches the final merge.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    top = (
        included(files)
        .select("rel_path", paths.sort_key(F.col("rel_path")).alias("_key"))
        .orderBy("_key")
        .limit(int(n))
    )
    w = Window.orderBy("_key")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "rel_path",
        ids.file_id("rel_path").alias("file_id"),
    )


def discovery_totals(files: DataFrame, limit: int | None = None, exclude: bool = True) -> DataFrame:
    """One row: ``total_found, excluded_count, included_count`` (the last capped at ``limit``)."""
    excluded = paths.is_excluded(F.col("rel_path")) if exclude else F.lit(False)
    agg = files.agg(
        F.count(F.lit(1)).alias("total_found"),
        F.count_if(excluded).alias("excluded_count"),
    )
    inc = F.col("total_found") - F.col("excluded_count")
    if limit is not None:
        inc = F.least(inc, F.lit(int(limit)).cast("long"))
    return agg.select(
        F.col("total_found").cast("long").alias("total_found"),
        F.col("excluded_count").cast("long").alias("excluded_count"),
        inc.cast("long").alias("included_count"),
    )


def files_per_top_dir(files: DataFrame) -> DataFrame:
    """``top, n, rank`` over included files, largest first, ties by name."""
    counts = included(files).groupBy(paths.top_dir(F.col("rel_path")).alias("top")).agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    # Files at the root are a row each, so ranks come from sorted parts and the numbers of rows before them.
    order = [F.desc("n"), F.asc("top")]
    parts = session.materialize(counts.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "top-directories")
    before = parts.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).select(
        "part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn("place", place).join(before, "part").select("top", "n", (F.col("before") + F.col("place")).cast("int").alias("rank"))


def selected_for_reparse(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Included files named exactly by a request, with request counts."""
    per_path = requests.filter(F.col("rel_path").isNotNull()).groupBy("rel_path").agg(
        F.count(F.lit(1)).cast("long").alias("n_requests"),
        F.max("requested_at").alias("last_requested_at"),
    )
    inc = included(files).select("rel_path")
    return inc.join(per_path, "rel_path", "inner").select(
        ids.file_id("rel_path").alias("file_id"), "rel_path", "n_requests", "last_requested_at"
    )


def unknown_reparse_requests(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose path is null or names no included file."""
    inc = included(files).select("rel_path")
    # Requests without a path match nothing, and would all meet in one task of the join.
    wrong = requests.filter("rel_path IS NOT NULL").join(inc, "rel_path", "left_anti").unionByName(requests.filter("rel_path IS NULL"))
    return wrong.select("request_id", "rel_path", "requested_at")


def detect_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``file_id, rel_path, status`` between two snapshots of included files.

    A full outer join on the path id; status is added, removed, modified
    (raw content hash differs) or unchanged.
    """
    a = manifest(old).select("file_id", F.col("rel_path").alias("old_path"), F.col("content_hash").alias("old_hash"))
    b = manifest(new).select("file_id", F.col("rel_path").alias("new_path"), F.col("content_hash").alias("new_hash"))
    j = a.join(b, "file_id", "full_outer")
    status = (
        F.when(F.col("old_path").isNull(), "added")
        .when(F.col("new_path").isNull(), "removed")
        .when(F.col("old_hash") != F.col("new_hash"), "modified")
        .otherwise("unchanged")
    )
    return j.select("file_id", F.coalesce("new_path", "old_path").alias("rel_path"), status.alias("status"))


def decoded_text(files: DataFrame) -> DataFrame:
    """``file_id, rel_path, text, file_hash`` for included files."""
    t = text.decode_text(F.col("content"))
    return included(files).select(
        ids.file_id("rel_path").alias("file_id"),
        "rel_path",
        t.alias("text"),
    ).withColumn("file_hash", text.text_hash(F.col("text")))


def raw_hash_mismatch(files: DataFrame) -> DataFrame:
    """Included files whose raw-byte hash differs from their text hash."""
    df = included(files).select(
        ids.file_id("rel_path").alias("file_id"),
        "rel_path",
        text.content_hash(F.col("content")).alias("content_hash"),
        text.text_hash(text.decode_text(F.col("content"))).alias("file_hash"),
    )
    return df.filter(F.col("content_hash") != F.col("file_hash"))


def file_loc(files: DataFrame) -> DataFrame:
    """``file_id, loc`` for included files, counting lines like ``str.splitlines``."""
    return included(files).select(
        ids.file_id("rel_path").alias("file_id"),
        text.line_count(text.decode_text(F.col("content"))).alias("loc"),
    )


def file_loc_of(texts: DataFrame) -> DataFrame:
    """``file_id, loc`` from decoded texts."""
    return texts.select("file_id", text.line_count(F.col("text")).alias("loc"))
