"""Jobs over the captured event log: validation, decoding, compaction,
retention and record counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegraph import session
from codegraph.operators import events as ev
from codegraph.sources import tables
from codegraph.sources.tables import KIND_TOPICS

# Retention of the error topic: seven days, in seconds.
ERROR_RETENTION_SECONDS = 604_800
COMPACTED_TOPICS = [tables.TOPIC_NODES, tables.TOPIC_EDGES, tables.TOPIC_METADATA]


def _log(spark: SparkSession, base: str, upto: int | None = None) -> DataFrame:
    return tables.cpg_events(spark, base, upto)


def validate_events(spark: SparkSession, base: str) -> DataFrame:
    return ev.validate_events(_log(spark, base))


def dead_letters(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or session.work_dir(spark, "dead_letters")
    ev.dead_letters(_log(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def decode_node_events(spark: SparkSession, base: str) -> DataFrame:
    return ev.decoded_nodes(_log(spark, base)).dropDuplicates(["seq"])


def decode_edge_events(spark: SparkSession, base: str) -> DataFrame:
    return ev.decoded_edges(_log(spark, base)).dropDuplicates(["seq"])


def decode_metadata_events(spark: SparkSession, base: str) -> DataFrame:
    return ev.decoded_metadata(_log(spark, base)).dropDuplicates(["seq"])


def decode_error_events(spark: SparkSession, base: str) -> DataFrame:
    return ev.decoded_errors(_log(spark, base)).dropDuplicates(["seq"])


def _latest(log: DataFrame, *key: str) -> DataFrame:
    """The record with the highest ``seq`` of every ``key``, once if it was captured twice.

    The latest records are chosen by numbers alone: their ``seq``, and their place in the
    log's files, which tells copies apart. The values are only streamed past that choice,
    so no task sorts or holds them, and a key with many records is spread over all tasks.
    """
    placed = log.withColumn("_place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    last = placed.groupBy(*key).agg(F.max("seq").alias("_seq"), F.max_by("_place", "seq").alias("_last"))
    # Joined by seq only, so that copies meet in one task, whichever of them was chosen.
    chosen = (F.col("seq") == F.col("_seq")) & F.col("_place").between(F.col("_last"), F.col("_last"))
    return placed.join(last.select("_seq", "_last").hint("shuffle_hash"), chosen).select(*log.columns)


def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Latest record per (topic, key); a null latest value (tombstone) removes the key."""
    return _latest(_log(spark, base), "topic", "key").select("topic", "key", "value", "seq", "ts").filter(F.col("value").isNotNull())


def _as_of(log: DataFrame, as_of) -> DataFrame:
    """One-row frame with ``as_of``: the given time, or the log's latest ``ts``."""
    if as_of is None:
        return log.agg(F.max("ts").alias("as_of"))
    return log.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of"))


def _retained_errors(log: DataFrame, as_of) -> DataFrame:
    errs = _latest(log.filter(F.col("topic") == tables.TOPIC_ERRORS), "seq")
    cutoff = _as_of(log, as_of).select((F.col("as_of") - F.expr(f"INTERVAL {ERROR_RETENTION_SECONDS} SECONDS")).alias("cutoff"))
    # One-row frame: a broadcast of fixed size.
    return errs.join(F.broadcast(cutoff), F.col("ts") >= F.col("cutoff"), "inner").drop("cutoff")


def error_retention(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Error records younger than seven days at ``as_of`` (default: latest ``ts``)."""
    log = _log(spark, base)
    return _retained_errors(log, as_of).select("seq", "key", "value", "ts")


def compacted_log(log: DataFrame, as_of=None) -> DataFrame:
    """What the broker keeps of a log that was read from files."""
    compacted = _latest(log.filter(F.col("topic").isin(*COMPACTED_TOPICS)), "topic", "key").filter(F.col("value").isNotNull())
    return compacted.unionByName(_retained_errors(log, as_of))


def compact_and_retain_log(spark: SparkSession, base: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Latest record per key on the compacted topics plus retained errors, written once."""
    out = out_dir or session.work_dir(spark, "compacted_log")
    compacted_log(_log(spark, base), as_of).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _kinds(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(KIND_TOPICS, "kind string, topic string")


def event_counts_by_kind(spark: SparkSession, base: str) -> DataFrame:
    """Records and valid records per kind, always four rows."""
    v = ev.validate(_log(spark, base)).select("seq", "topic", "valid").dropDuplicates(["seq"])
    counts = v.groupBy("topic").agg(
        F.count(F.lit(1)).cast("long").alias("records"), F.count_if("valid").cast("long").alias("valid")
    )
    # The four-row kind table is a fixed-size broadcast.
    return F.broadcast(_kinds(spark)).join(counts, "topic", "left").select(
        "kind", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("valid", F.lit(0)).alias("valid")
    )


def event_counts_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Valid messages of each kind per file, and its distinct generations."""
    v = ev.envelope(ev.validate(_log(spark, base)).filter("valid"))
    rows = v.select(
        "seq",
        "topic",
        "file_id",
        F.when(F.col("topic") != tables.TOPIC_ERRORS, F.col("file_hash")).alias("file_hash"),
    ).dropDuplicates(["seq"])
    t = F.col("topic")
    return rows.groupBy("file_id").agg(
        F.count_if(t == tables.TOPIC_NODES).cast("long").alias("nodes"),
        F.count_if(t == tables.TOPIC_EDGES).cast("long").alias("edges"),
        F.count_if(t == tables.TOPIC_METADATA).cast("long").alias("metadata"),
        F.count_if(t == tables.TOPIC_ERRORS).cast("long").alias("errors"),
        F.count_distinct("file_hash").cast("long").alias("generations"),
    )


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """(topic, key) pairs with more than one distinct record, and whether all values agree."""
    log = _log(spark, base).select("seq", "topic", "key", "value").dropDuplicates(["seq"])
    # min/max combine map-side, unlike a distinct count, so a hot key is cheap.
    agg = log.groupBy("topic", "key").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_if(F.col("value").isNull()).alias("_nulls"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
    )
    same = ((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi"))) | (F.col("_nulls") == F.col("records"))
    return agg.filter(F.col("records") > 1).select("topic", "key", "records", same.alias("same_value"))


def duplicate_key_count(spark: SparkSession, base: str) -> DataFrame:
    d = duplicate_keys(spark, base)
    per_topic = d.groupBy("topic").agg(
        F.count(F.lit(1)).cast("long").alias("duplicated_keys"),
        F.sum(F.col("records") - 1).cast("long").alias("surplus_records"),
    )
    return F.broadcast(_kinds(spark)).join(per_topic, "topic", "left").select(
        "topic",
        F.coalesce("duplicated_keys", F.lit(0)).alias("duplicated_keys"),
        F.coalesce("surplus_records", F.lit(0)).alias("surplus_records"),
    )


# --- reference SQL (DuckDB, over the view cpg_events) ------------------------------
# The validity rules restated with DuckDB's JSON functions; reasons use the
# same wording and order as the Spark validator so whole rows compare.


def _req(path: str) -> str:
    name = path[2:]
    return (
        f"CASE WHEN json_type(value, '{path}') IS NULL THEN '{name} missing' "
        f"WHEN json_type(value, '{path}') <> 'VARCHAR' THEN '{name} is not a string' END"
    )


def _opt(path: str) -> str:
    return f"CASE WHEN json_type(value, '{path}') IS NOT NULL AND json_type(value, '{path}') <> 'VARCHAR' THEN '{path[2:]} is not a string' END"


def _int(path: str, nullable: bool = False) -> str:
    t = f"json_type(value, '{path}')"
    ok = f"({t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'DOUBLE' AND floor(TRY_CAST(json_extract(value, '{path}') AS DOUBLE)) = TRY_CAST(json_extract(value, '{path}') AS DOUBLE))"
    if nullable:
        ok += f" OR {t} = 'NULL'"
    ok += ")"
    return f"CASE WHEN {t} IS NOT NULL AND NOT {ok} THEN '{path[2:]} is not an integer' END"


def _envelope_sql(kind: str) -> list[str]:
    return [
        _req("$.schema_version"),
        _req("$.event_time"),
        _req("$.file_id"),
        "CASE WHEN json_type(value, '$.event_type') IS NULL THEN 'event_type missing' END",
        f"CASE WHEN json_type(value, '$.event_type') IS NOT NULL AND (json_type(value, '$.event_type') <> 'VARCHAR' "
        f"OR json_extract_string(value, '$.event_type') <> '{kind}') THEN 'event_type is not ''{kind}''' END",
    ]


_CHECKS_SQL = {
    "node": _envelope_sql("node")
    + [_req("$.file_hash"), _opt("$.rel_path"), _req("$.node.id"), _req("$.node.type"),
       _int("$.node.start_line", True), _int("$.node.end_line", True),
       _opt("$.node.label"), _opt("$.node.code"), _opt("$.node.scope_id")],
    "edge": _envelope_sql("edge")
    + [_req("$.file_hash"), _req("$.edge.id"), _req("$.edge.src_id"), _req("$.edge.dst_id"),
       "CASE WHEN json_type(value, '$.edge.type') IS NULL THEN 'edge.type missing' END",
       "CASE WHEN json_type(value, '$.edge.type') IS NOT NULL AND (json_type(value, '$.edge.type') <> 'VARCHAR' "
       "OR json_extract_string(value, '$.edge.type') NOT IN ('AST', 'CFG', 'DFG', 'CALL')) "
       "THEN 'edge.type not in AST, CFG, DFG, CALL' END",
       _opt("$.edge.field"), _opt("$.edge.kind"), _opt("$.edge.var"), _opt("$.edge.callee")],
    "metadata": _envelope_sql("metadata")
    + [_req("$.rel_path"), _req("$.file_hash"), _int("$.loc"), _int("$.num_ast_nodes"), _int("$.num_edges"),
       _int("$.num_functions"), _int("$.num_classes"),
       "CASE WHEN json_type(value, '$.edge_counts') IS NOT NULL AND json_type(value, '$.edge_counts') <> 'OBJECT' "
       "THEN 'edge_counts is not an object' END",
       "CASE WHEN json_type(value, '$.imports') IS NOT NULL AND (json_type(value, '$.imports') <> 'ARRAY' "
       "OR len(list_filter(json_extract(value, '$.imports[*]'), lambda x: json_type(x) = 'VARCHAR')) "
       "<> json_array_length(value, '$.imports')) THEN 'imports is not an array of strings' END"],
    "error": _envelope_sql("error") + [_req("$.rel_path"), _req("$.error_type"), _req("$.message")],
}

# Every record with ``valid`` and ``reason`` (copies of a record kept).
VALIDATED_EVENTS_SQL = (
    "SELECT seq, topic, key, value, ts, reason IS NULL AS valid, reason FROM (SELECT *, CASE "
    "WHEN value IS NULL THEN 'null value' "
    "WHEN NOT json_valid(value) THEN 'value is not JSON' "
    "WHEN json_type(value) <> 'OBJECT' THEN 'value is not a JSON object' "
    + "".join(
        f"WHEN topic = '{topic}' THEN nullif(concat_ws('; ', {', '.join(_CHECKS_SQL[kind])}), '') "
        for kind, topic in KIND_TOPICS
    )
    + "ELSE 'unknown topic' END AS reason FROM cpg_events)"
)

VALIDATE_EVENTS_SQL = f"SELECT DISTINCT seq, topic, key, valid, reason FROM ({VALIDATED_EVENTS_SQL})"

DEAD_LETTERS_SQL = f"SELECT DISTINCT seq, topic, key, value, ts, reason FROM ({VALIDATED_EVENTS_SQL}) WHERE value IS NOT NULL AND NOT valid"

# Distinct valid records.
VALID_EVENTS_SQL = f"SELECT DISTINCT seq, topic, key, value, ts FROM ({VALIDATED_EVENTS_SQL}) WHERE valid"

DECODE_NODE_EVENTS_SQL = f"""
SELECT seq, key,
       json_extract_string(value, '$.file_id') AS file_id, json_extract_string(value, '$.rel_path') AS rel_path,
       json_extract_string(value, '$.file_hash') AS file_hash, json_extract_string(value, '$.event_time') AS event_time,
       json_extract_string(value, '$.node.id') AS id, json_extract_string(value, '$.node.type') AS type,
       json_extract_string(value, '$.node.label') AS label, json_extract_string(value, '$.node.code') AS code,
       TRY_CAST(json_extract_string(value, '$.node.start_line') AS INTEGER) AS start_line,
       TRY_CAST(json_extract_string(value, '$.node.end_line') AS INTEGER) AS end_line,
       json_extract_string(value, '$.node.scope_id') AS scope_id
FROM ({VALID_EVENTS_SQL}) WHERE topic = 'cpg.nodes'
"""

DECODE_EDGE_EVENTS_SQL = f"""
SELECT seq, key,
       json_extract_string(value, '$.file_id') AS file_id, json_extract_string(value, '$.file_hash') AS file_hash,
       json_extract_string(value, '$.event_time') AS event_time,
       json_extract_string(value, '$.edge.id') AS id, json_extract_string(value, '$.edge.type') AS type,
       json_extract_string(value, '$.edge.src_id') AS src_id, json_extract_string(value, '$.edge.dst_id') AS dst_id,
       json_extract_string(value, '$.edge.field') AS field, json_extract_string(value, '$.edge.kind') AS kind,
       json_extract_string(value, '$.edge.var') AS var, json_extract_string(value, '$.edge.callee') AS callee
FROM ({VALID_EVENTS_SQL}) WHERE topic = 'cpg.edges'
"""

DECODE_ERROR_EVENTS_SQL = f"""
SELECT seq, json_extract_string(value, '$.file_id') AS file_id, json_extract_string(value, '$.rel_path') AS rel_path,
       json_extract_string(value, '$.error_type') AS error_type, json_extract_string(value, '$.message') AS message,
       json_extract_string(value, '$.event_time') AS event_time, ts
FROM ({VALID_EVENTS_SQL}) WHERE topic = 'cpg.errors'
"""

LATEST_PER_KEY_SQL = """
SELECT topic, key, value, seq, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY seq DESC) AS r FROM cpg_events
) WHERE r = 1 AND value IS NOT NULL
"""

ERROR_RETENTION_SQL = """
SELECT DISTINCT seq, key, value, ts FROM cpg_events
WHERE topic = 'cpg.errors' AND ts >= (SELECT max(ts) FROM cpg_events) - INTERVAL 604800 SECOND
"""

COMPACT_AND_RETAIN_LOG_SQL = """
SELECT seq, topic, key, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY seq DESC) AS r FROM cpg_events
    WHERE topic IN ('cpg.nodes', 'cpg.edges', 'cpg.metadata')
) WHERE r = 1 AND value IS NOT NULL
UNION ALL
SELECT DISTINCT seq, topic, key, value, ts FROM cpg_events
WHERE topic = 'cpg.errors' AND ts >= (SELECT max(ts) FROM cpg_events) - INTERVAL 604800 SECOND
"""

EVENT_COUNTS_BY_KIND_SQL = f"""
WITH k(kind, topic) AS (VALUES ('node', 'cpg.nodes'), ('edge', 'cpg.edges'), ('metadata', 'cpg.metadata'), ('error', 'cpg.errors')),
     v AS (SELECT DISTINCT seq, topic, valid FROM ({VALIDATED_EVENTS_SQL}))
SELECT k.kind, CAST(count(v.seq) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE v.valid) AS BIGINT) AS valid
FROM k LEFT JOIN v ON v.topic = k.topic GROUP BY k.kind
"""

EVENT_COUNTS_PER_FILE_SQL = f"""
SELECT json_extract_string(value, '$.file_id') AS file_id,
       CAST(count(*) FILTER (WHERE topic = 'cpg.nodes') AS BIGINT) AS nodes,
       CAST(count(*) FILTER (WHERE topic = 'cpg.edges') AS BIGINT) AS edges,
       CAST(count(*) FILTER (WHERE topic = 'cpg.metadata') AS BIGINT) AS metadata,
       CAST(count(*) FILTER (WHERE topic = 'cpg.errors') AS BIGINT) AS errors,
       CAST(count(DISTINCT json_extract_string(value, '$.file_hash')) FILTER (WHERE topic <> 'cpg.errors') AS BIGINT) AS generations
FROM ({VALID_EVENTS_SQL}) GROUP BY 1
"""

DUPLICATE_KEYS_SQL = """
SELECT topic, key, CAST(count(*) AS BIGINT) AS records,
       (count(DISTINCT value) = 1 AND count(value) = count(*)) OR count(value) = 0 AS same_value
FROM (SELECT DISTINCT seq, topic, key, value FROM cpg_events)
GROUP BY topic, key HAVING count(*) > 1
"""

DUPLICATE_KEY_COUNT_SQL = """
WITH t(topic) AS (VALUES ('cpg.nodes'), ('cpg.edges'), ('cpg.metadata'), ('cpg.errors')),
     d AS (SELECT topic, key, count(*) AS records FROM (SELECT DISTINCT seq, topic, key FROM cpg_events)
           GROUP BY topic, key HAVING count(*) > 1)
SELECT t.topic, CAST(count(d.key) AS BIGINT) AS duplicated_keys, CAST(coalesce(sum(d.records - 1), 0) AS BIGINT) AS surplus_records
FROM t LEFT JOIN d ON d.topic = t.topic GROUP BY t.topic
"""
