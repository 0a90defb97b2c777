"""Jobs over one or two snapshots of the source tree (no parsing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from codegraph import session
from codegraph.functions import paths
from codegraph.operators import discovery
from codegraph.sources import tables


def scan_and_fingerprint(spark: SparkSession, base: str, snapshot: int = 1, out_dir: str | None = None) -> DataFrame:
    """Manifest of the included files of a snapshot, written as Parquet."""
    m = discovery.manifest(tables.source_files(spark, base, snapshot))
    out = out_dir or session.work_dir(spark, "manifest")
    m.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def exclusion_flags(spark: SparkSession, base: str, snapshot: int = 1, exclude: bool = True) -> DataFrame:
    return discovery.exclusion_flags(tables.source_files(spark, base, snapshot), exclude)


def file_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    return discovery.fingerprints(spark.read.parquet(tables.table_path(base, "source_files")))


def first_n_files(spark: SparkSession, base: str, n: int = 10, snapshot: int = 1) -> DataFrame:
    return discovery.first_n(tables.source_files(spark, base, snapshot), n)


def discovery_totals(spark: SparkSession, base: str, snapshot: int = 1, limit: int | None = None) -> DataFrame:
    return discovery.discovery_totals(tables.source_files(spark, base, snapshot), limit)


def files_per_top_dir(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return discovery.files_per_top_dir(tables.source_files(spark, base, snapshot))


def select_reparse_paths(spark: SparkSession, base: str, snapshot: int = 2) -> DataFrame:
    return discovery.selected_for_reparse(
        tables.source_files(spark, base, snapshot), tables.reparse_requests(spark, base)
    )


def unknown_reparse_paths(spark: SparkSession, base: str, snapshot: int = 2) -> DataFrame:
    return discovery.unknown_reparse_requests(
        tables.source_files(spark, base, snapshot), tables.reparse_requests(spark, base)
    )


def detect_file_changes(spark: SparkSession, base: str) -> DataFrame:
    return discovery.detect_changes(tables.source_files(spark, base, 1), tables.source_files(spark, base, 2))


def decode_source_text(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return discovery.decoded_text(tables.source_files(spark, base, snapshot))


def raw_hash_mismatch(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return discovery.raw_hash_mismatch(tables.source_files(spark, base, snapshot))


def file_loc(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return discovery.file_loc(tables.source_files(spark, base, snapshot))


MANIFEST_ENTRY = StructType(
    [
        StructField("file_id", StringType()),
        StructField("rel_path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("content_hash", StringType()),
    ]
)

MANIFEST_SCHEMA = StructType(
    [
        StructField("repo_root", StringType()),
        StructField("total_py_found", LongType()),
        StructField("excluded_count", LongType()),
        StructField("included_count", LongType()),
        StructField("by_top_level_dir", MapType(StringType(), LongType())),
        StructField("files", ArrayType(MANIFEST_ENTRY)),
    ]
)


def manifest_document(
    spark: SparkSession,
    base: str,
    repo_root: str = ".",
    snapshot: int = 1,
    limit: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The single manifest document of a scan, written as JSON and read back
    with a fixed schema.

    The document holds the whole (limited) file list in one row, as its
    format requires; the scalable form of the same data is
    ``scan_and_fingerprint``.
    """
    files = tables.source_files(spark, base, snapshot)
    totals = discovery.discovery_totals(files, limit)
    inc = discovery.included(files)
    if limit is not None:
        chosen = discovery.first_n(files, limit).select("rel_path")
        inc = inc.join(chosen, "rel_path", "left_semi")
    entries = discovery.fingerprints(inc).select(
        paths.sort_key(F.col("rel_path")).alias("k"),
        F.struct("file_id", "rel_path", "size_bytes", "content_hash").alias("e"),
        paths.top_dir(F.col("rel_path")).alias("top"),
    )
    by_top = entries.groupBy("top").agg(F.count(F.lit(1)).cast("long").alias("n")).agg(
        F.map_from_entries(F.collect_list(F.struct("top", "n"))).alias("by_top_level_dir")
    )
    listed = entries.agg(F.collect_list(F.struct("k", "e")).alias("l")).select(
        F.transform(F.array_sort("l"), lambda x: x["e"]).alias("files")
    )
    doc = totals.crossJoin(by_top).crossJoin(listed).select(
        F.lit(repo_root).alias("repo_root"),
        F.col("total_found").alias("total_py_found"),
        "excluded_count",
        "included_count",
        F.coalesce("by_top_level_dir", F.create_map().cast("map<string,bigint>")).alias("by_top_level_dir"),
        F.coalesce("files", F.array().cast(ArrayType(MANIFEST_ENTRY))).alias("files"),
    )
    out = out_dir or session.work_dir(spark, "manifest_document")
    doc.coalesce(1).write.mode("overwrite").json(out)
    return spark.read.schema(MANIFEST_SCHEMA).json(out)


def read_manifest_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest document, single-line or pretty-printed, with the fixed schema."""
    return spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(path)


def manifest_entries(doc: DataFrame) -> DataFrame:
    """Flatten a manifest document into one row per listed file."""
    return doc.select(F.inline("files"))



# --- reference SQL (DuckDB, over views source_files and reparse_requests) ---------
# Each statement restates what its job returns with default parameters; the
# tests compare the job's rows with it.

# Included files of a snapshot: no excluded directory part, no excluded base-name glob.
INCLUDED_FILES_SQL = """
SELECT *
FROM source_files
WHERE NOT (
    list_has_any(list_slice(string_split(rel_path, '/'), 1, len(string_split(rel_path, '/')) - 1),
                 ['tests', 'test', '.git', '__pycache__', 'build', 'dist'])
    OR string_split(rel_path, '/')[-1] GLOB 'test_*.py'
    OR string_split(rel_path, '/')[-1] GLOB '*_test.py'
    OR string_split(rel_path, '/')[-1] IN ('conftest.py', 'setup.py', '_version.py')
    OR string_split(rel_path, '/')[-1] GLOB '*_pb2.py'
    OR string_split(rel_path, '/')[-1] GLOB '*_pb2_grpc.py'
)
"""

EXCLUSION_FLAGS_SQL = """
SELECT rel_path,
       rel_path NOT IN (SELECT rel_path FROM (""" + INCLUDED_FILES_SQL + """) WHERE snapshot = 1) AS excluded
FROM source_files
WHERE snapshot = 1
"""

FILE_FINGERPRINTS_SQL = """
SELECT snapshot, rel_path, substr(sha1(rel_path), 1, 16) AS file_id,
       CAST(octet_length(content) AS BIGINT) AS size_bytes, sha256(content) AS content_hash
FROM source_files
"""

MANIFEST_SQL = """
SELECT substr(sha1(rel_path), 1, 16) AS file_id, rel_path,
       CAST(octet_length(content) AS BIGINT) AS size_bytes, sha256(content) AS content_hash
FROM (""" + INCLUDED_FILES_SQL + """)
WHERE snapshot = 1
"""

FIRST_N_FILES_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, rel_path, file_id FROM (
    SELECT row_number() OVER (ORDER BY string_split(rel_path, '/')) AS rank, rel_path,
           substr(sha1(rel_path), 1, 16) AS file_id
    FROM (""" + INCLUDED_FILES_SQL + """)
    WHERE snapshot = 1
)
WHERE rank <= 10
"""

DISCOVERY_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_found,
       CAST(count(*) - (SELECT count(*) FROM (""" + INCLUDED_FILES_SQL + """) WHERE snapshot = 1) AS BIGINT) AS excluded_count,
       CAST((SELECT count(*) FROM (""" + INCLUDED_FILES_SQL + """) WHERE snapshot = 1) AS BIGINT) AS included_count
FROM source_files
WHERE snapshot = 1
"""

FILES_PER_TOP_DIR_SQL = """
SELECT top, n, CAST(row_number() OVER (ORDER BY n DESC, top) AS INTEGER) AS rank
FROM (
    SELECT split_part(rel_path, '/', 1) AS top, CAST(count(*) AS BIGINT) AS n
    FROM (""" + INCLUDED_FILES_SQL + """)
    WHERE snapshot = 1
    GROUP BY 1
)
"""

SELECT_REPARSE_PATHS_SQL = """
SELECT substr(sha1(f.rel_path), 1, 16) AS file_id, f.rel_path,
       CAST(count(*) AS BIGINT) AS n_requests, max(r.requested_at) AS last_requested_at
FROM (""" + INCLUDED_FILES_SQL + """) f
JOIN reparse_requests r ON r.rel_path = f.rel_path
WHERE f.snapshot = 2
GROUP BY f.rel_path
"""

UNKNOWN_REPARSE_PATHS_SQL = """
SELECT request_id, rel_path, requested_at
FROM reparse_requests r
WHERE r.rel_path IS NULL
   OR r.rel_path NOT IN (SELECT rel_path FROM (""" + INCLUDED_FILES_SQL + """) WHERE snapshot = 2)
"""

DETECT_FILE_CHANGES_SQL = """
WITH a AS (SELECT substr(sha1(rel_path), 1, 16) AS file_id, rel_path, sha256(content) AS h
           FROM (""" + INCLUDED_FILES_SQL + """) WHERE snapshot = 1),
     b AS (SELECT substr(sha1(rel_path), 1, 16) AS file_id, rel_path, sha256(content) AS h
           FROM (""" + INCLUDED_FILES_SQL + """) WHERE snapshot = 2)
SELECT coalesce(a.file_id, b.file_id) AS file_id,
       coalesce(b.rel_path, a.rel_path) AS rel_path,
       CASE WHEN a.file_id IS NULL THEN 'added'
            WHEN b.file_id IS NULL THEN 'removed'
            WHEN a.h <> b.h THEN 'modified'
            ELSE 'unchanged' END AS status
FROM a FULL OUTER JOIN b ON a.file_id = b.file_id
"""
