"""Property test: the Spark validator and the DuckDB statement of the same rules
agree on every generated message, valid or not."""

import datetime as dt
import json

import duckdb
import pyarrow as pa
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from codegraph.operators import events as ev
from codegraph.plans import log

# JSON values a field may take when perturbed.
ANY_JSON = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-5, max_value=5),
    st.sampled_from([1.0, 2.5, -3.0]),
    st.sampled_from(["x", "", "AST", "CALL", "node", "edge", "metadata", "error", "é"]),
    st.lists(st.sampled_from(["a", 1, None]), max_size=3),
    st.dictionaries(st.sampled_from(["id", "type", "k"]), st.sampled_from(["v", 1]), max_size=2),
)
MISSING = object()

BASE = {
    "cpg.nodes": {"schema_version": "1.0.0", "event_type": "node", "event_time": "t", "file_id": "f", "rel_path": "p",
                  "file_hash": "h", "node": {"id": "n", "type": "Name", "label": "x", "start_line": 1, "end_line": None}},
    "cpg.edges": {"schema_version": "1.0.0", "event_type": "edge", "event_time": "t", "file_id": "f", "file_hash": "h",
                  "edge": {"id": "e", "type": "DFG", "src_id": "a", "dst_id": "b", "var": "x"}},
    "cpg.metadata": {"schema_version": "1.0.0", "event_type": "metadata", "event_time": "t", "file_id": "f",
                     "rel_path": "p", "file_hash": "h", "loc": 3, "edge_counts": {"AST": 1}, "imports": ["os"]},
    "cpg.errors": {"schema_version": "1.0.0", "event_type": "error", "event_time": "t", "file_id": "f",
                   "rel_path": "p", "error_type": "SyntaxError", "message": "m"},
}
FIELDS = {
    "cpg.nodes": ["schema_version", "event_type", "file_id", "file_hash", "rel_path", "node.id", "node.type",
                  "node.start_line", "node.end_line", "node.label", "node"],
    "cpg.edges": ["event_time", "event_type", "file_id", "file_hash", "edge.id", "edge.type", "edge.src_id", "edge.var"],
    "cpg.metadata": ["file_id", "rel_path", "file_hash", "loc", "num_edges", "edge_counts", "imports"],
    "cpg.errors": ["event_type", "file_id", "rel_path", "error_type", "message"],
}


@st.composite
def message(draw):
    topic = draw(st.sampled_from(sorted(BASE)))
    m = json.loads(json.dumps(BASE[topic]))
    for field in draw(st.lists(st.sampled_from(FIELDS[topic]), max_size=3, unique=True)):
        value = draw(st.one_of(st.just(MISSING), ANY_JSON))
        parts = field.split(".")
        target = m
        for p in parts[:-1]:
            if not isinstance(target.get(p), dict):
                target = None
                break
            target = target[p]
        if target is None:
            continue
        if value is MISSING:
            target.pop(parts[-1], None)
        else:
            target[parts[-1]] = value
    text = json.dumps(m)
    if draw(st.integers(0, 9)) == 0:
        text = text[: len(text) // 2]
    return topic, text


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(message(), min_size=1, max_size=25))
def test_spark_and_sql_validators_agree(spark, msgs):
    rows = [(i, t, "k", v, dt.datetime(2026, 11, 1)) for i, (t, v) in enumerate(msgs)]
    df = spark.createDataFrame(rows, "seq long, topic string, key string, value string, ts timestamp")
    got = sorted((r.seq, r.valid, r.reason) for r in ev.validate_events(df).collect())
    con = duckdb.connect()
    table = pa.table({"seq": [r[0] for r in rows], "topic": [r[1] for r in rows], "key": [r[2] for r in rows],
                      "value": [r[3] for r in rows], "ts": [r[4] for r in rows]})
    con.register("cpg_events", table)
    want = sorted((r[0], r[3], r[4]) for r in con.sql(log.VALIDATE_EVENTS_SQL).fetchall())
    assert got == want
