"""Reports per file and over the stores, on made-up files and messages with rows written by hand."""

import datetime as dt
import hashlib
import json

import pytest

from codegraph.plans import build, scan, sinks, store
from codegraph.sources import connectors
from codegraph.streaming import ingest

A, B, EMPTY = "pkg/a.py", "pkg/b.py", "pkg/e.py"
SOURCE = {
    A: b"""import os.path as p
from . import d
@deco
def f():
    def f(): pass
    return g(f())
class K:
    async def h(self): pass
f(); o.f(); f()()
""",
    B: b'V = "1"\r\n',
    EMPTY: b"",
}
OLD, NOW = "0" * 64, hashlib.sha256(b'V = "1"\n').hexdigest()


def file_id(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()[:16]


def message(kind: str, path: str, file_hash: str, **payload) -> str:
    head = {"schema_version": "1.0.0", "event_type": kind, "event_time": "t", "file_id": file_id(path), "file_hash": file_hash}
    return json.dumps(head | payload)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """A folder with three source files, and a log that published ``b.py`` twice and another file once."""
    folder = str(tmp_path_factory.mktemp("reports"))
    at = dt.datetime(2026, 11, 1)
    files = [(path, 1, content, at) for path, content in SOURCE.items()]
    spark.createDataFrame(files, "rel_path string, snapshot int, content binary, mtime timestamp").write.parquet(f"{folder}/source_files.parquet")
    edge = lambda name, end: {"id": name, "type": "AST", "src_id": "n1", "dst_id": end}
    values = [
        ("cpg.nodes", message("node", B, OLD, node={"id": "n1", "type": "Module"})),
        ("cpg.nodes", message("node", B, OLD, node={"id": "n2", "type": "Expr"})),
        ("cpg.edges", message("edge", B, OLD, edge=edge("e1", "n2"))),
        ("cpg.metadata", message("metadata", B, OLD, rel_path=B, loc=3, num_ast_nodes=2, num_edges=1, edge_counts={"AST": 1})),
        ("cpg.nodes", message("node", B, NOW, node={"id": "n1", "type": "Module"})),
        ("cpg.edges", message("edge", B, NOW, edge=edge("e2", "unseen"))),
        ("cpg.metadata", message("metadata", B, NOW, rel_path=B, loc=1, num_ast_nodes=1, num_edges=1, edge_counts={"AST": 1, "CFG": 2})),
        ("cpg.metadata", message("metadata", "gone.py", OLD, rel_path="gone.py", loc=10, edge_counts={"AST": 4})),
        ("cpg.nodes", "not JSON"),
    ]
    log = [(k, topic, f"key {k}", value, at) for k, (topic, value) in enumerate(values, 1)]
    spark.createDataFrame(log, "seq long, topic string, key string, value string, ts timestamp").write.parquet(f"{folder}/cpg_events.parquet")
    return folder


def rows(df, *columns) -> set:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*columns).collect()}


def test_functions_and_calls(spark, base):
    a = file_id(A)
    assert rows(build.function_table(spark, base), "file_id", "name", "def_line", "n_defs") == {(a, "f", 4, 2), (a, "h", 8, 1)}
    calls = build.call_sites_by_callee(spark, base)
    assert rows(calls, "file_id", "callee", "n_calls", "resolved", "target_line") == {
        (a, "f", 4, True, 4), (a, "g", 1, False, None), (a, "<dynamic>", 1, False, None),
    }


def test_counts_and_imports_per_file(spark, base):
    a, b, e = map(file_id, (A, B, EMPTY))
    assert rows(build.definition_counts(spark, base), "file_id", "num_functions", "num_classes") == {(a, 3, 1), (b, 0, 0), (e, 0, 0)}
    assert rows(build.file_imports(spark, base), "file_id", "imports") == {(a, (".d", "os.path")), (b, ()), (e, ())}
    counts = rows(build.syntax_node_counts(spark, base), "file_id", "syntax_nodes", "ast_edges")
    assert {(b, 5, 4), (e, 1, 0)} < counts and len(counts) == 3


def write_sources(spark, folder: str, sources: dict[str, str]) -> str:
    files = [(path, 1, text.encode(), dt.datetime(2026, 11, 1)) for path, text in sources.items()]
    spark.createDataFrame(files, "rel_path string, snapshot int, content binary, mtime timestamp").write.parquet(f"{folder}/source_files.parquet")
    return folder


def test_packages_that_a_corpus_imports(spark, scratch):
    folder = write_sources(spark, scratch, {
        "a.py": "import os.path as p, json\nfrom os import sep, name\nfrom . import os2\nfrom .near import x\n",
        "b.py": "def f():\n    import os.path, os.path\n    from Json.x.y import *\n",
        "c.py": "import (",
    })
    assert rows(build.package_usage(spark, folder), "package", "files", "modules") == {("os", 2, 2), ("json", 1, 1), ("Json", 1, 1)}


def test_symbols_link_to_the_only_file_that_defines_them(spark, scratch):
    folder = write_sources(spark, scratch, {
        "a.py": "one(); one(); two(); none(); One(); own(); g()()\ndef own(): pass\n",
        "b.py": "class K:\n    def one(self): pass\ndef one(): pass\ndef two(): pass\n",
        "c.py": "async def two(): pass\n",
    })
    got = build.link_external_symbols(spark, folder)
    target = hashlib.sha1(f"{file_id('b.py')}|Module/body[0]:ClassDef/body[0]:FunctionDef".encode()).hexdigest()[:24]
    assert rows(got, "file_id", "label", "candidates", "status", "target_id") == {
        (file_id("a.py"), *r) for r in [
            ("one", 1, "linked", target), ("two", 2, "ambiguous", None), ("none", 0, "unknown", None),
            ("One", 0, "unknown", None), ("g", 0, "unknown", None), ("<dynamic>", 0, "unknown", None),
        ]
    }
    assert rows(got, "id") == rows(build.external_symbols(spark, folder), "id")


def test_dead_letters_per_batch(spark, base, scratch):
    counts = ingest.stream_dead_letter_counts(spark, base, out_dir=scratch).collect()
    assert [(r.stream, r.batch_id, r.topic, r.dead_letters) for r in counts] == [("graph", 0, "cpg.nodes", 1)] and counts[0].reason


def test_generations_of_a_file(spark, scratch):
    hashes = [OLD, OLD, NOW, OLD]  # published by one file, the third with more nodes
    log = [
        (k, "cpg.metadata", "k", message("metadata", B, h, rel_path=B, num_ast_nodes=k, num_edges=2 * k), dt.datetime(2026, 11, 1))
        for k, h in enumerate(hashes, 1)
    ]
    spark.createDataFrame(log + log[:1], ingest.EVENT_SCHEMA).write.parquet(f"{scratch}/cpg_events.parquet")
    got = store.generation_history(spark, scratch)
    assert rows(got.drop("file_id"), *got.columns[1:]) == {
        (1, OLD, 1, 2, 2, None, None, False), (2, NOW, 3, 3, 1, 1, 2, False), (3, OLD, 4, 4, 1, 1, 2, True),
    }


def test_carriage_returns_change_the_text_hash(spark, base):
    found = rows(scan.raw_hash_mismatch(spark, base), "file_id", "rel_path", "content_hash", "file_hash")
    assert found == {(file_id(B), B, hashlib.sha256(SOURCE[B]).hexdigest(), NOW)}


def test_state_snapshot(spark, base, scratch):
    got = {r.rel_path: r.asDict() for r in store.state_snapshot(spark, base, snapshot=1, out_dir=scratch).collect()}
    whole = {"nodes_total": 3, "edges_total": 2, "documents_total": 2}
    assert got[B] == whole | {
        "file_id": file_id(B), "rel_path": B, "hash_on_disk": NOW, "nodes_file": 2, "edges_file": 2, "stale_nodes": 1,
        "stale_edges": 1, "documents_for_file": 1, "doc_hash": NOW, "doc_created_seq": 4,
    }
    assert got[A] == whole | {
        "file_id": file_id(A), "rel_path": A, "hash_on_disk": hashlib.sha256(SOURCE[A]).hexdigest(), "nodes_file": 0, "edges_file": 0,
        "stale_nodes": 0, "stale_edges": 0, "documents_for_file": 0, "doc_hash": None, "doc_created_seq": None,
    }
    assert len(got) == 3


def test_corpus_rollup(spark, base):
    (total,) = store.corpus_rollup(spark, base).collect()
    assert total.asDict() == {
        "files": 2, "loc": 11, "num_ast_nodes": 1, "num_edges": 1, "num_functions": 0, "num_classes": 0, "edge_counts": {"AST": 5, "CFG": 2},
    }


@pytest.mark.parametrize("dry_run, removed, clean", [(True, 0, False), (False, 1, True)])
def test_sweep_report(spark, base, scratch, dry_run, removed, clean):
    got = {r.file_id: r.asDict() for r in store.sweep_report(spark, base, dry_run=dry_run, out_dir=scratch).collect()}
    assert got[file_id(B)] == {
        "file_id": file_id(B), "current_hash": NOW, "nodes_before": 2, "edges_before": 2, "nodes_removed": removed, "edges_removed": removed,
        "nodes_after": 2 - removed, "edges_after": 2 - removed, "stale_nodes": 1, "stale_edges": 1, "clean": clean,
    }
    assert len(got) == 2 and got[file_id("gone.py")]["clean"]


def test_store_writers(spark, base, scratch):
    written = sinks.graph_store_write(spark, base, out_dir=f"{scratch}/graph")
    assert rows(written, "table", "rows") == {("nodes", 3), ("edges", 2), ("dead_letters", 1)}
    docs = sinks.document_store_write(spark, base, out_dir=f"{scratch}/documents")
    assert rows(docs, "file_id", "file_hash", "created_seq", "updated_seq") == {(file_id(B), NOW, 4, 7), (file_id("gone.py"), OLD, 8, 8)}


def test_broker_records_become_log_records(spark):
    topics = ["cpg.nodes", "cpg.edges"]
    at = dt.datetime(2026, 11, 1)
    raw = [(bytearray(b"k"), bytearray(b"{}"), t, p, o, at) for t in topics for p in range(3) for o in range(4)]
    records = connectors.log_records(
        spark.createDataFrame(raw, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"), topics
    )
    assert records.columns == [*ingest.EVENT_SCHEMA.names, "partition", "offset"]
    got = records.collect()
    assert len({r.seq for r in got}) == len(raw) and {(r.key, r.value) for r in got} == {("k", "{}")}
    one = [r.seq for r in got if r.topic == "cpg.edges"][:4]  # the offsets of one partition
    assert one == sorted(one)


def test_ingest_takes_a_stream(spark, base, scratch):
    stream = spark.readStream.schema(ingest.EVENT_SCHEMA).parquet(f"{base}/cpg_events.parquet")
    docs = ingest.ingest_metadata(spark, stream, scratch)
    assert rows(docs, "file_id", "created_seq") == {(file_id(B), 4), (file_id("gone.py"), 8)}
