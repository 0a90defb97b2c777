"""Streaming ingest: the stored tables equal the batch fold over the whole log,
whatever the batch sizes, restarts, or arrival order of nodes and edges."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from codegraph.operators import events as ev
from codegraph.operators import state
from codegraph.sources import tables
from codegraph.streaming import ingest


def _split_log(spark, base, folder, parts, order_desc=False):
    """Write the log as ``parts`` files, by seq range (reversed when asked)."""
    log = tables.cpg_events(spark, base)
    bucket = F.ntile(parts).over(Window.orderBy("seq"))
    log = log.withColumn("_b", bucket)
    for i in range(1, parts + 1):
        name = parts + 1 - i if order_desc else i
        log.filter(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{name:03d}"))
    return [os.path.join(folder, f"part{i:03d}") for i in range(1, parts + 1)]


def _files_into(src_dirs, dst):
    import shutil

    os.makedirs(dst, exist_ok=True)
    for d in src_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(d, f), os.path.join(dst, os.path.basename(d) + "-" + f))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_metadata_stream_resumes_and_equals_batch(spark, sf001, scratch):
    parts = _split_log(spark, sf001, os.path.join(scratch, "parts"), 4)
    src = os.path.join(scratch, "log")
    out = os.path.join(scratch, "meta")
    _files_into(parts[:2], src)
    ingest.ingest_metadata(spark, src, out, max_files_per_trigger=1)
    _files_into(parts[2:], src)
    got = ingest.ingest_metadata(spark, src, out, max_files_per_trigger=1)
    want = state.metadata_state(ev.decoded_metadata(tables.cpg_events(spark, sf001)))
    cols = ["file_id", "rel_path", "file_hash", "num_ast_nodes", "num_edges", "created_seq", "updated_seq"]
    assert _rows(got, cols) == _rows(want, cols)
    ledger = ingest.ledger(spark, out).collect()
    assert sorted(r.batch_id for r in ledger) == [0, 1, 2, 3]
    n_meta = tables.cpg_events(spark, sf001).filter(F.col("topic") == tables.TOPIC_METADATA).count()
    assert sum(r.records for r in ledger) == n_meta
    # A third run with no new input changes nothing.
    again = ingest.ingest_metadata(spark, src, out, max_files_per_trigger=1)
    assert _rows(again, cols) == _rows(want, cols)


def test_node_stream_with_edges_first_equals_batch(spark, sf001, scratch):
    parts = _split_log(spark, sf001, os.path.join(scratch, "parts"), 3, order_desc=True)
    src = os.path.join(scratch, "log")
    _files_into(parts, src)
    got = ingest.ingest_nodes(spark, src, os.path.join(scratch, "nodes"), max_files_per_trigger=1)
    log = tables.cpg_events(spark, sf001)
    nodes = state.node_state(ev.decoded_nodes(log))
    want = state.nodes_with_placeholders(nodes, state.endpoints(ev.decoded_edges(log).select("id", "src_id", "dst_id")))
    cols = ["id", "type", "label", "file_id", "file_hash", "placeholder"]
    assert _rows(got, cols) == _rows(want, cols)
    edges = ingest.ingest_edges(spark, src, os.path.join(scratch, "edges"), max_files_per_trigger=2)
    want_e = state.edge_state(ev.decoded_edges(log))
    ecols = ["id", "type", "src_id", "dst_id", "field", "kind", "var", "callee", "file_id", "file_hash"]
    assert _rows(edges, ecols) == _rows(want_e, ecols)


def test_invalid_stream_records_reach_dead_letters(spark, sf001, scratch):
    out = os.path.join(scratch, "meta")
    ingest.ingest_metadata(spark, tables.table_path(sf001, "cpg_events"), out)
    dead = {r.seq for r in ingest.dead_letters(spark, out).collect()}
    want = {
        r.seq
        for r in ev.dead_letters(tables.cpg_events(spark, sf001)).filter(F.col("topic") == tables.TOPIC_METADATA).collect()
    }
    assert dead == want


def test_stream_without_valid_messages_gives_empty_tables(spark, scratch):
    source = os.path.join(scratch, "log.parquet")
    # A made-up record that is no JSON.
    spark.createDataFrame([(1, tables.TOPIC_METADATA, "k", "no json", None)], ingest.EVENT_SCHEMA).write.parquet(source)
    for run in (ingest.ingest_metadata, ingest.ingest_nodes, ingest.ingest_edges):
        got = run(spark, source, os.path.join(scratch, run.__name__))
        assert got.count() == 0 and "last_seq" in got.columns or "updated_seq" in got.columns


def _broker(log, n):
    """The log as records of ``n`` partitions per topic, whose offsets start at 0 in each."""
    key = Window.partitionBy("topic", "partition").orderBy("seq")
    return log.dropDuplicates(["seq"]).withColumn("partition", (F.crc32("key") % n).cast("int")).select(
        "topic", "partition", (F.row_number().over(key) - 1).cast("long").alias("offset"), "key", "value", F.col("ts").alias("timestamp"), "seq"
    )


def test_broker_topics_give_the_same_stores_in_any_order(spark, odd, scratch):
    log = tables.cpg_events(spark, odd)
    records = _broker(log, 3)
    path = os.path.join(scratch, "broker")
    # Partition by partition, the last first, over two runs; the second goes on from the first one's offsets.
    for run, parts in enumerate([[2], [1, 0]]):
        for p in parts:
            records.filter(F.col("partition") == p).drop("seq").coalesce(1).write.mode("append").parquet(path)
        stream = spark.readStream.schema(records.drop("seq").schema).option("maxFilesPerTrigger", 1).parquet(path)
        stores = ingest.ingest_topics(spark, stream, os.path.join(scratch, "out"))
    assert sorted(r.batch_id for r in ingest.ledger(spark, stores.out_dir).collect()) == [0, 1, 2]
    want = {}
    valid = ev.envelope(ev.validate(log.filter(F.col("topic") != tables.TOPIC_ERRORS)).filter("valid"))
    for r in valid.join(records.select("seq", "partition", "offset"), "seq").orderBy("seq").collect():
        want[r.topic, r.key] = (r.partition, r.offset, r.file_id, r.file_hash)
    assert {(r.topic, r.key): tuple(r)[2:] for r in stores.read(spark, "progress").collect()} == want
    cols = ["id", "type", "src_id", "dst_id", "file_hash"]
    assert _rows(stores.read(spark, "edges"), cols) == _rows(state.edge_state(ev.decoded_edges(log)), cols)
    cols = ["file_id", "file_hash", "num_edges"]
    assert _rows(stores.read(spark, "file_metadata"), cols) == _rows(state.metadata_state(ev.decoded_metadata(log)), cols)
    dead = ingest.dead_letters(spark, stores.out_dir).select("topic", "partition", "offset").distinct().count()
    assert dead == ev.dead_letters(log).filter(F.col("topic") != tables.TOPIC_ERRORS).count()


def test_compaction_keeps_tables_and_survives_a_break(spark, sf0001, scratch):
    parts = _split_log(spark, sf0001, os.path.join(scratch, "parts"), 4)
    src, out = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    one = ingest.Ingest(spark, out, ["file_metadata"])
    table = one.stored["file_metadata"]
    for k in range(2):
        _files_into(parts[2 * k : 2 * k + 2], src)
        one.run(ingest.event_stream(spark, src, [tables.TOPIC_METADATA], 1))
        before = sorted(one.read(spark, "file_metadata").collect(), key=repr)
        # A compaction that ended before its marker: half a base, which no reader takes up.
        table.read(spark).limit(1).write.parquet(os.path.join(table.folder, "bases", str(2 * k + 1)))
        assert sorted(one.read(spark, "file_metadata").collect(), key=repr) == before
        one.compact(spark)
        assert table.parts(spark) == (2 * k + 1, [])
        assert sorted(one.read(spark, "file_metadata").collect(), key=repr) == before
    want = state.metadata_state(ev.decoded_metadata(tables.cpg_events(spark, sf0001)))
    cols = ["file_id", "file_hash", "created_seq", "updated_seq"]
    assert _rows(one.read(spark, "file_metadata"), cols) == _rows(want, cols)


def test_batches_keep_messages_once_and_merge_without_raw_values(spark, sf0001, scratch):
    topics = [tables.TOPIC_NODES, tables.TOPIC_EDGES, tables.TOPIC_METADATA]
    stores = ingest.Ingest(spark, scratch, ["nodes", "edges", "file_metadata"])
    stores.run(ingest.event_stream(spark, tables.table_path(sf0001, "cpg_events"), topics))
    kept = stores.batches.read(spark, [0]).filter("valid")
    assert kept.count() > 0 and kept.filter("value IS NOT NULL OR key IS NOT NULL").count() == 0
    # Until a compaction, the batch is all that was written for the tables.
    assert not any(os.path.exists(table.folder) for table in stores.stored.values())
    before = {name: sorted(stores.read(spark, name).collect(), key=repr) for name in stores.stored}
    stores.compact(spark)
    assert {name: sorted(stores.read(spark, name).collect(), key=repr) for name in stores.stored} == before


def test_fold_gives_back_ids_of_any_form(spark):
    # Made-up ids: digests, and texts that only look like them.
    ids = ["00ff", "ab" * 32, "", "abc", "AB12", "00ff\n", "\x0100", "é", "0", "x y"]
    rows = spark.createDataFrame([(i, other, n) for n, (i, other) in enumerate(zip(ids, ids[1:] + [None]))], "id string, file_id string, last_seq long")
    folded = state.fold_latest(rows.union(rows.withColumn("last_seq", F.lit(-1).cast("long"))), "id", ["file_id"])
    assert sorted(folded.collect(), key=repr) == sorted(rows.collect(), key=repr)
    plan = folded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RepartitionByExpression") < plan.index("unhex(")


def test_folds_send_rows_to_their_key_in_the_order_of_the_log(spark):
    """Partial aggregates before the shuffle would sort the rows, so that those of one file no longer lie together."""
    none = ev.validate(spark.createDataFrame([], "seq long, topic string, key string, value string, ts timestamp, partition int, offset long"))
    for rows, fold in ingest.STORED.values():
        plan = fold(rows(none))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Aggregate") < plan.index("RepartitionByExpression")
