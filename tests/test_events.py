"""Message validation, typed decode and the encode/decode round trip."""

import datetime as dt
import json

from pyspark.sql import functions as F

from codegraph.operators import events as ev
from codegraph.operators import state
from codegraph.plans import build, log
from codegraph.sources import tables

H = "a" * 64


def _log(spark, records):
    rows = [(i + 1, t, k, v, dt.datetime(2026, 11, 1, 12, 0, i)) for i, (t, k, v) in enumerate(records)]
    return spark.createDataFrame(rows, "seq long, topic string, key string, value string, ts timestamp")


def _node(**over):
    m = {"schema_version": "1.0.0", "event_type": "node", "event_time": "2026-11-01T00:00:00+00:00",
         "file_id": "f" * 16, "rel_path": "p.py", "file_hash": H,
         "node": {"id": "n" * 24, "type": "Name", "label": "x", "code": "x", "start_line": 1, "end_line": 1, "scope_id": "s" * 24}}
    m.update(over)
    return json.dumps(m)


def _edge(**over):
    m = {"schema_version": "1.0.0", "event_type": "edge", "event_time": "2026-11-01T00:00:00+00:00",
         "file_id": "f" * 16, "file_hash": H, "edge": {"id": "e" * 24, "type": "AST", "src_id": "n" * 24, "dst_id": "m" * 24, "field": "body"}}
    m.update(over)
    return json.dumps(m)


def _meta(**over):
    m = {"schema_version": "1.0.0", "event_type": "metadata", "event_time": "2026-11-01T00:00:00+00:00",
         "file_id": "f" * 16, "rel_path": "p.py", "file_hash": H, "loc": 3, "num_ast_nodes": 5, "num_edges": 4,
         "edge_counts": {"AST": 4}, "num_functions": 0, "num_classes": 0, "imports": ["os"]}
    m.update(over)
    return json.dumps(m)


def test_bad_messages_are_rejected_with_a_reason(spark):
    # Made-up messages, one per schema violation, plus two valid edge cases.
    bad_meta = json.loads(_meta())
    del bad_meta["file_id"]
    records = [
        ("cpg.nodes", "k1", "not json"),
        ("cpg.metadata", "k2", json.dumps(bad_meta)),
        ("cpg.nodes", "k3", _node(file_id=5)),
        ("cpg.nodes", "k4", _node(event_type="edge")),
        ("cpg.edges", "k5", _edge(edge={"id": "e" * 24, "type": "XYZ", "src_id": "a", "dst_id": "b"})),
        ("cpg.metadata", "k6", _meta(loc="3")),
        ("cpg.nodes", "k7", _node(node={"id": "n" * 24, "type": "Module", "start_line": None, "end_line": None})),
        ("cpg.edges", "k8", _edge(extra_field={"anything": 1}, schema_version="1.1.0")),
        ("cpg.edges", "k9", None),
        ("cpg.metadata", "k10", _meta(imports=["os", 3])),
        ("cpg.errors", "k11", json.dumps({"schema_version": "1.0.0", "event_type": "error", "event_time": "t",
                                          "file_id": "f" * 16, "rel_path": "p.py", "error_type": "SyntaxError"})),
    ]
    out = {r.key: r for r in ev.validate_events(_log(spark, records)).collect()}
    assert {k for k, r in out.items() if r.valid} == {"k7", "k8"}
    assert all(r.reason for r in out.values() if not r.valid)
    assert out["k3"].reason == "file_id is not a string"
    assert out["k6"].reason == "loc is not an integer"
    dead = {r.key for r in ev.dead_letters(_log(spark, records)).collect()}
    assert dead == {"k1", "k2", "k3", "k4", "k5", "k6", "k10", "k11"}


def test_decode_unescapes_and_keeps_nulls(spark):
    # Made-up node message with escaped non-ASCII text and null line numbers.
    v = _node(node={"id": "n" * 24, "type": "Constant", "label": "'été'", "code": "x = 'été'",
                    "start_line": None, "end_line": None, "scope_id": "s" * 24})
    assert "\\u00e9" in v
    r = ev.decoded_nodes(_log(spark, [("cpg.nodes", "n" * 24, v)])).collect()[0]
    assert r.label == "'été'" and r.start_line is None and r.end_line is None


def test_encode_then_decode_is_lossless(spark, sf001):
    p = build.parse_snapshot(spark, sf001, 2)
    run = dt.datetime(2026, 12, 1, 8, 30, 0, 123456)
    nodes, edges, meta = p.nodes(), p.edges(), p.metadata()
    msgs = (
        ev.encode_nodes(nodes, F.lit(run))
        .unionByName(ev.encode_edges(edges, F.lit(run)))
        .unionByName(ev.encode_metadata(meta, F.lit(run)))
        .unionByName(ev.encode_errors(p.errors, F.lit(run)))
    )
    log = msgs.withColumn("seq", F.monotonically_increasing_id()).withColumn("ts", F.lit(run))
    assert ev.validate(log).filter(~F.col("valid")).count() == 0
    dn = ev.decoded_nodes(log).select(*nodes.columns)
    assert sorted(dn.collect()) == sorted(nodes.collect())
    de = ev.decoded_edges(log).select(*edges.columns)
    assert sorted(de.collect()) == sorted(edges.collect())
    dm = ev.decoded_metadata(log).select(*meta.columns).collect()
    assert sorted(map(str, dm)) == sorted(map(str, meta.collect()))
    times = {r.t for r in ev.decoded_nodes(log).select(F.col("event_time").alias("t")).distinct().collect()}
    assert times == {"2026-12-01T08:30:00.123456+00:00"}
    edge_json = json.loads(ev.encode_edges(edges.filter("type = 'CALL'"), F.lit(run)).first().value)
    assert set(edge_json["edge"]) == {"id", "type", "src_id", "dst_id", "callee"} and "rel_path" not in edge_json


def test_early_edge_creates_one_placeholder_in_either_order(spark):
    # One node, and one edge from it to an id with no node message yet.
    node = ("cpg.nodes", "n" * 24, _node())
    edge = ("cpg.edges", "e" * 24, _edge())
    for order in ([node, edge], [edge, node], [edge, node, edge, node]):
        log = _log(spark, order)
        nodes = state.node_state(ev.decoded_nodes(log))
        edges_rows = ev.decoded_edges(log)
        allnodes = state.nodes_with_placeholders(nodes, state.endpoints(edges_rows.select("id", "src_id", "dst_id")))
        got = {(r.id, r.placeholder) for r in allnodes.collect()}
        assert got == {("n" * 24, False), ("m" * 24, True)}
        assert state.edge_state(edges_rows).count() == 1


def test_latest_message_wins_regardless_of_arrival(spark):
    a = _node(node={"id": "n" * 24, "type": "Name", "label": "old"})
    b = _node(node={"id": "n" * 24, "type": "Name", "label": "new"})
    log = _log(spark, [("cpg.nodes", "n" * 24, a), ("cpg.nodes", "n" * 24, b)])
    flipped = log.withColumn("seq", F.when(F.col("seq") == 1, 2).otherwise(1))
    assert state.node_state(ev.decoded_nodes(log)).first().label == "new"
    assert state.node_state(ev.decoded_nodes(flipped)).first().label == "old"


def test_topics_and_kinds():
    assert [t for _, t in tables.KIND_TOPICS] == ["cpg.nodes", "cpg.edges", "cpg.metadata", "cpg.errors"]


def test_publish_writes_topic_folders_that_read_back(spark, sf001, scratch):
    import os

    from codegraph.plans import publish
    from codegraph.sources import jsonl

    run = dt.datetime(2026, 12, 24, 0, 0, 0)
    out = publish.publish_graph_events(spark, sf001, snapshot=2, run_time=run, out_dir=scratch)
    topics = sorted(d for d in os.listdir(os.path.join(scratch, "topics")) if d.startswith("topic="))
    assert topics == ["topic=cpg.edges", "topic=cpg.errors", "topic=cpg.metadata", "topic=cpg.nodes"]
    back = jsonl.read_events(spark, os.path.join(scratch, "topics"))
    assert back.count() == out.count()
    log = back.withColumn("seq", F.monotonically_increasing_id()).withColumn("ts", F.lit(run))
    assert ev.validate(log).filter(~F.col("valid")).count() == 0
    p = build.parse_snapshot(spark, sf001, 2)
    nodes = p.nodes()
    assert sorted(ev.decoded_nodes(log).select(*nodes.columns).collect()) == sorted(nodes.collect())
    assert {r.file_id for r in ev.decoded_errors(log).collect()} == {r.file_id for r in p.errors.collect()}
    counts = {r.kind: r.messages for r in spark.read.parquet(os.path.join(scratch, "_counts")).collect()}
    assert counts["node"] == nodes.count() and set(counts) == {"node", "edge", "metadata", "error"}


def test_valid_messages_survive_decode_encode_decode(spark):
    import datetime as dt
    import json

    # Made-up messages: optional fields absent, whole numbers written as 3.0.
    common = {"schema_version": "1.0.0", "event_time": "2026-10-05T00:00:00+00:00", "file_id": "f"}
    node = {**common, "event_type": "node", "file_hash": "h", "node": {"id": "n", "type": "Name", "start_line": 3.0}}
    meta = {**common, "event_type": "metadata", "rel_path": "a.py", "file_hash": "h", "loc": 3.0, "num_ast_nodes": 3000000000}
    log = spark.createDataFrame(
        [(1, "cpg.nodes", "n", json.dumps(node), None), (2, "cpg.metadata", "f", json.dumps(meta), None)],
        "seq long, topic string, key string, value string, ts timestamp",
    )
    assert {r.valid for r in ev.validate_events(log).collect()} == {True}
    first = ev.decoded_nodes(log)
    assert (first.first().start_line, first.first().end_line, first.first().label) == (3, None, None)
    again = ev.encode_nodes(first, dt.datetime(2026, 10, 5)).withColumns({"seq": F.lit(1).cast("long"), "ts": F.lit(None).cast("timestamp")})
    assert json.loads(again.first().value)["node"]["end_line"] is None
    assert ev.decoded_nodes(again).drop("event_time").collect() == first.drop("event_time").collect()
    decoded = ev.decoded_metadata(log).first()
    assert (decoded.loc, decoded.num_ast_nodes) == (3, None)


def _captured(spark, folder):
    """A made-up log of two files: all records of the first come again in the second, which goes on from there."""
    records = [("cpg.nodes", "a", "old"), ("cpg.nodes", "b", "gone"), ("cpg.edges", "a", "edge"), ("cpg.errors", "f", "first")]
    later = [("cpg.nodes", "a", "new"), ("cpg.nodes", "b", None), ("cpg.errors", "f", "second")]
    for rows in (records, records + later):
        _log(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/cpg_events.parquet")
    return folder


def _sorts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Sort")


def test_compaction_keeps_latest_records_and_errors_without_sorting_values(spark, scratch):
    base = _captured(spark, scratch)
    got = log.compact_and_retain_log(spark, base)
    assert sorted((r.seq, r.value) for r in got.collect()) == [(3, "edge"), (4, "first"), (5, "new"), (7, "second")]
    assert sorted(r.seq for r in log.error_retention(spark, base).collect()) == [4, 7]
    assert _sorts(log.compacted_log(tables.cpg_events(spark, base))) == 0


def test_latest_per_key_takes_each_record_once_without_sorting_values(spark, scratch):
    got = log.latest_per_key(spark, _captured(spark, scratch))
    assert sorted((r.topic, r.key, r.value, r.seq) for r in got.collect()) == [
        ("cpg.edges", "a", "edge", 3), ("cpg.errors", "f", "second", 7), ("cpg.nodes", "a", "new", 5)]
    assert _sorts(got) == 0
