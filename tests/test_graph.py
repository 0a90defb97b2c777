"""Graph build: small hand-made files with known rows and counts, parse failures,
and laws that hold for every file of the test corpus."""

import hashlib

import pytest
from pyspark.sql import functions as F

from codegraph.plans import build

# (source, nodes, AST, CFG, DFG, CALL) per small case.
SMALL = {
    "empty.py": ("", 1, 0, 0, 0, 0),
    "version.py": ('V = "1"\n', 5, 4, 0, 0, 0),
    "version_edited.py": ('# c\nV = "1"\ndef m(v):\n    t = v + 1\n    return t\n', 19, 18, 3, 2, 0),
    "two_functions.py": ("def add(a, b):\n    total = a + b\n    return total\ndef main():\n    x = add(1, 2)\n    print(x)\n",
                         34, 32, 5, 4, 2),
    "use_before_def.py": ("y = x\nx = 1\nx = 2\n", 14, 13, 2, 2, 0),
    "outer_read.py": ("x = 1\ndef f():\n    return x\n", 10, 9, 2, 0, 0),
    "augmented.py": ("n = 0\nn += 1\n", 10, 9, 1, 0, 0),
    "branch.py": ("if a:\n    b\n    c\nelse:\n    d\n    e\n", 16, 15, 3, 0, 0),
    "async_with.py": ("async def f():\n    async with a:\n        b\n        c\n", 13, 12, 2, 0, 0),
    "method.py": ("class K:\n    def m(self):\n        pass\nK().m()\n", 14, 12, 2, 0, 2),
    "dynamic.py": ("f()()\n", 8, 5, 0, 0, 2),
    "imports.py": ("import a.b as c\nfrom . import d\nfrom ..e import *\n", 7, 6, 2, 0, 0),
}


def _files(spark, named: dict[str, bytes], snapshot: int = 1):
    rows = [(p, snapshot, c) for p, c in named.items()]
    return spark.createDataFrame(rows, "rel_path string, snapshot int, content binary")


@pytest.fixture(scope="module")
def small(spark):
    files = _files(spark, {k: v[0].encode() for k, v in SMALL.items()})
    return build.parse_files(files)


def test_small_case_counts(small):
    nodes = {r.rel_path: r["count"] for r in small.nodes().groupBy("rel_path").count().collect()}
    edges = {(r.file_id, r.type): r["count"] for r in small.edges().groupBy("file_id", "type").count().collect()}
    for path, (_, n, ast_n, cfg, dfg, call) in SMALL.items():
        fid = hashlib.sha1(path.encode()).hexdigest()[:16]
        assert nodes[path] == n, path
        got = tuple(edges.get((fid, t), 0) for t in ("AST", "CFG", "DFG", "CALL"))
        assert got == (ast_n, cfg, dfg, call), path


def test_small_case_metadata(small):
    meta = {r.rel_path: r for r in small.metadata().collect()}
    assert meta["empty.py"].loc == 0 and meta["empty.py"].edge_counts == {} and meta["empty.py"].imports == []
    assert meta["imports.py"].imports == [".d", "a.b", "e.*"]
    assert meta["method.py"].num_classes == 1 and meta["method.py"].num_functions == 1
    assert meta["two_functions.py"].edge_counts == {"AST": 32, "CFG": 5, "DFG": 4, "CALL": 2}


def test_prepended_comment_keeps_node_ids(spark):
    a = build.parse_files(_files(spark, {"v.py": b'V = "1"\n'})).nodes()
    b = build.parse_files(_files(spark, {"v.py": b'# c\nV = "1"\n'})).nodes()
    ia = {r.id for r in a.collect()}
    ib = {r.id for r in b.collect()}
    assert ia == ib


def _id(path: str, file: str) -> str:
    file_id = hashlib.sha1(file.encode()).hexdigest()[:16]
    return hashlib.sha1(f"{file_id}|{path}".encode()).hexdigest()[:24]


# Nodes of two_functions.py by path: type, label, code, first and last line, path of the scope.
ADD, MAIN = "Module/body[0]:FunctionDef", "Module/body[1]:FunctionDef"
KNOWN_NODES = {
    "Module": ("Module", "", "", None, None, "Module"),
    ADD: ("FunctionDef", "add", "def add(a, b):", 1, 3, "Module"),
    f"{ADD}/args[0]:arguments": ("arguments", "", "", None, None, ADD),
    f"{ADD}/args[0]:arguments/args[1]:arg": ("arg", "b", "def add(a, b):", 1, 1, ADD),
    f"{ADD}/body[0]:Assign": ("Assign", "", "total = a + b", 2, 2, ADD),
    f"{ADD}/body[0]:Assign/targets[0]:Name": ("Name", "total", "total = a + b", 2, 2, ADD),
    f"{ADD}/body[0]:Assign/targets[0]:Name/ctx[0]:Store": ("Store", "", "", None, None, ADD),
    f"{ADD}/body[0]:Assign/value[0]:BinOp/op[0]:Add": ("Add", "", "", None, None, ADD),
    f"{MAIN}/body[0]:Assign/value[0]:Call/args[1]:Constant": ("Constant", "2", "x = add(1, 2)", 5, 5, MAIN),
    "__external__/print": ("ExternalSymbol", "print", "", None, None, None),
}
# Its edges: type, source, target and what tells the edge.
CALL_ADD, CALL_PRINT = f"{MAIN}/body[0]:Assign/value[0]:Call", f"{MAIN}/body[1]:Expr/value[0]:Call"
KNOWN_EDGES = [
    ("AST", "Module", ADD, "body"),
    ("AST", CALL_ADD, f"{CALL_ADD}/func[0]:Name", "func"),
    ("CFG", ADD, MAIN, ""),
    ("CFG", f"{ADD}/body[0]:Assign", f"{ADD}/body[1]:Return", ""),
    ("CFG", MAIN, f"{MAIN}/body[0]:Assign", "enter"),
    ("DFG", f"{ADD}/args[0]:arguments/args[0]:arg", f"{ADD}/body[0]:Assign/value[0]:BinOp/left[0]:Name", "a"),
    ("DFG", f"{MAIN}/body[0]:Assign/targets[0]:Name", f"{CALL_PRINT}/args[0]:Name", "x"),
    ("CALL", CALL_ADD, ADD, "add"),
    ("CALL", CALL_PRINT, "__external__/print", "print"),
]


def test_known_nodes_and_edges(small):
    file = "two_functions.py"
    nodes = {r.id: r for r in small.nodes().filter(F.col("rel_path") == file).collect()}
    for path, (kind, label, code, first, last, scope) in KNOWN_NODES.items():
        r = nodes[_id(path, file)]
        scope_id = _id(scope, file) if scope else r.file_id
        assert (r.type, r.label, r.code, r.start_line, r.end_line, r.scope_id) == (kind, label, code, first, last, scope_id), path
    edges = {r.id: r for r in small.edges().collect()}
    for kind, source, target, tell in KNOWN_EDGES:
        a, b = _id(source, file), _id(target, file)
        r = edges[hashlib.sha1(f"{kind}|{a}|{b}|{tell}".encode()).hexdigest()[:24]]
        assert (r.type, r.src_id, r.dst_id) == (kind, a, b)
        assert {r.field, r.kind, r.var, r.callee} == {None, tell or "sequential"}


def test_deep_sum_and_long_number_build_with_others(spark):
    named = {
        "deep.py": ("x = " + " + ".join(["1"] * 8000) + "\n").encode(),
        "long.py": b"x = 0x" + b"f" * 5000 + b"\n",
        "good.py": b"x = 1\n",
    }
    parsed = build.parse_files(_files(spark, named))
    assert parsed.errors.count() == 0
    counts = {r.rel_path: r["count"] for r in parsed.nodes().groupBy("rel_path").count().collect()}
    # Module, Assign, Name and Store; 8,000 constants, 7,999 sums, each with its operator.
    assert counts == {"deep.py": 4 + 8000 + 2 * 7999, "long.py": 5, "good.py": 5}
    label = parsed.nodes().filter("rel_path = 'long.py' and type = 'Constant'").first().label
    assert len(label) == 40 and label.isdigit()


def test_parse_failures_are_quarantined(spark):
    # Made-up broken sources: a bad def, a leading byte-order mark, a NUL byte,
    # a 20,000-term sum, and one good file that must still be processed.
    named = {
        "bad.py": b"def (:\n",
        "bom.py": b"\xef\xbb\xbfx = 1\n",
        "nul.py": b"x = 1\x00\n",
        "deep.py": ("x = " + " + ".join(["1"] * 20000) + "\n").encode(),
        "good.py": b"x = 1\n",
    }
    p = build.parse_files(_files(spark, named))
    errs = {r.rel_path: r for r in p.errors.collect()}
    assert {k: v.error_type for k, v in errs.items()} == {
        "bad.py": "SyntaxError", "bom.py": "SyntaxError", "nul.py": "SyntaxError", "deep.py": "RecursionError"}
    assert all(len(v.message) <= 500 for v in errs.values())
    assert {r.rel_path for r in p.nodes().select("rel_path").distinct().collect()} == {"good.py"}


def test_crlf_and_invalid_bytes_decode_like_python(spark):
    # Made-up text with CRLF, a lone CR and an invalid byte in a comment.
    raw = b"x = 1\r\ny = 2\rz = 3 # \xff\n"
    p = build.parse_files(_files(spark, {"enc.py": raw}))
    row = p.texts.collect()[0]
    text = "x = 1\ny = 2\nz = 3 # \ufffd\n"
    assert row.text == text
    assert row.file_hash == hashlib.sha256(text.encode()).hexdigest()
    assert p.metadata().collect()[0].loc == 3


@pytest.mark.parametrize("snapshot", [1, 2])
def test_laws_of_the_corpus(spark, sf001, snapshot):
    """Syntax nodes form one tree per file, and edges join nodes of their own file."""
    p = build.parse_snapshot(spark, sf001, snapshot)
    nodes = {r.id: r for r in p.nodes().collect()}
    edges = p.edges().collect()
    assert len(nodes) == p.nodes().count()
    assert all(nodes[e.src_id].file_id == nodes[e.dst_id].file_id == e.file_id for e in edges)
    children = [e.dst_id for e in edges if e.type == "AST"]
    roots = {i for i, n in nodes.items() if n.type == "Module"}
    assert len(children) == len(set(children))
    assert set(children) | roots == {i for i, n in nodes.items() if n.type != "ExternalSymbol"} and not roots & set(children)
    assert all(nodes[n.scope_id].type in ("Module", "FunctionDef", "AsyncFunctionDef") for n in nodes.values() if n.type != "ExternalSymbol")


def test_edge_ids_unique_and_counts_match_metadata(spark, sf001):
    p = build.parse_snapshot(spark, sf001, 1)
    e = p.edges()
    assert e.count() == e.select("id").distinct().count()
    per = {(r.file_id, r.type): r["count"] for r in e.groupBy("file_id", "type").count().collect()}
    for m in p.metadata().collect():
        for t, c in m.edge_counts.items():
            assert per[(m.file_id, t)] == c
        assert sum(m.edge_counts.values()) == m.num_edges


def test_syntax_rows_do_not_depend_on_partitioning(spark, sf001):
    from codegraph.sources import tables

    files = tables.source_files(spark, sf001, 1)
    one = build.parse_files(files.coalesce(1), reuse=False).nodes().select("id", "type").collect()
    many = build.parse_files(files.repartition(7), reuse=False).nodes().select("id", "type").collect()
    assert sorted(one) == sorted(many)


def test_build_code_graph_writes_tables(spark, sf001, scratch):
    out = build.build_code_graph(spark, sf001, 2, out_dir=scratch)
    rows = {r.file_id: r for r in out.collect()}
    errs = spark.read.parquet(f"{scratch}/parse_errors").collect()
    assert {r.file_id for r in errs} == {k for k, r in rows.items() if r.status == "error"}
    assert all(r.nodes is None for r in rows.values() if r.status == "error")
    n = spark.read.parquet(f"{scratch}/nodes").groupBy("file_id").count().collect()
    assert {r.file_id: r["count"] for r in n} == {k: r.nodes for k, r in rows.items() if r.status == "parsed"}
    assert spark.read.parquet(f"{scratch}/file_metadata").filter(F.col("num_ast_nodes") <= 0).count() == 0


# Made-up source exercising many statement and expression forms.
WIDE_SOURCE = '''\
import os.path as p, sys
from .. import (a as b, c)
from ..pkg.mod import *

@decorator(1, k=2)
class Box[T](Base, metaclass=Meta):
    """Doc."""
    size: int = 0

    def __init__(self, *args, key=None, **kw):
        super().__init__(*args, **kw)
        self.items = {**kw, "k": [x for x in args if x]}
        total = 0
        for i, v in enumerate(args):
            total += v
        else:
            total = -1
        while total > 0:
            total -= 1
            if total == 3:
                break
            continue
        return None

    async def run(self, q):
        async for item in q:
            await item
        async with q as r, q:
            pass
        return [i async for i in q]

def outer(n: int = 1, /, m=2, *, o) -> int:
    global G
    def inner():
        nonlocal n
        n = n + 1
        return lambda z=n: z + n
    try:
        value = inner()()
    except (ValueError, KeyError) as exc:
        raise RuntimeError("bad") from exc
    finally:
        del value
    try:
        pass
    except* OSError:
        pass
    with open(p.join("a", "b")) as fh, open("c"):
        data = fh.read()
    match data:
        case {"k": [1, *rest]} if rest:
            y = rest
        case Point(x=0) | None:
            y = 0
        case _:
            y = f"{data!r:>10}"
    assert y, "msg"
    if (w := len(data)) > 1:
        w += 1
    elif w:
        w -= 1
    else:
        w = {i: j for i, j in zip(data, data)}
    return sorted({*data}, key=lambda s: -ord(s))[0:1:2]

type Alias[K] = dict[K, int]
print(outer(1, o=2), Box().run(None), sys.argv[::-1], not True, -1 ** 2, 3 if G else 4)
'''


def test_many_syntax_forms(spark):
    p = build.parse_files(_files(spark, {"wide.py": WIDE_SOURCE.encode()}))
    assert p.errors.count() == 0
    meta = p.metadata().first()
    assert (meta.loc, meta.num_functions, meta.num_classes) == (WIDE_SOURCE.count("\n"), 4, 1)
    assert meta.imports == [".a", ".c", "os.path", "pkg.mod.*", "sys"]
    assert p.nodes().count() == meta.num_ast_nodes and p.edges().count() == meta.num_edges
    labels = {(r.type, r.label) for r in p.nodes().collect()}
    assert {("TypeAlias", ""), ("TypeVar", "T"), ("MatchStar", "rest"), ("ExceptHandler", "exc")} <= labels


def test_reparse_requested_files_parses_only_named_files(spark, sf001, scratch):
    from codegraph.operators import discovery
    from codegraph.sources import tables

    out = {r.rel_path: r for r in build.reparse_requested_files(spark, sf001, out_dir=scratch).collect()}
    named = {r.rel_path for r in discovery.selected_for_reparse(
        tables.source_files(spark, sf001, 2), tables.reparse_requests(spark, sf001)).collect()}
    assert set(out) == named
    written = {r.file_id for r in spark.read.parquet(f"{scratch}/nodes").select("file_id").distinct().collect()}
    assert written == {r.file_id for r in out.values() if r.status == "parsed"}
