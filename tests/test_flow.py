"""Parameter flow and function impact against plain searches over the same graph."""

from collections import defaultdict
from random import Random

import pytest

from codegraph.operators import reach
from codegraph.plans import build, flow

SOURCES = {
    "a.py": """
import os
def run(cmd, log, n=0):
    line = cmd
    line = line.strip()
    for part in (line, log):
        part2 = part
        with open(part2) as f:
            f.write(x := part2)
            os.system(x)
    log(n)
    return helper(cmd, [lambda cmd: outer(cmd)])
def helper(a, b):
    a = b; b = a
    def inner(a):
        return inner(a) + run(a)
    return inner(b)
top(run)
""",
    "b.py": "def outer(v):\n    v += shared(k=v)\n    return only_c(v)\ndef shared(k): pass\n",
    "c.py": "def only_c(z):\n    return outer(z)(z)\ndef shared(k):\n    return only_c\ndef alone(): pass\n",
    "d.py": "def long(p):\n" + "".join(f"    v{k} = {'p' if k == 0 else f'v{k - 1}'}\n" for k in range(70)) + "    sink(v69)\n",
    "bad.py": "def (:",
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("flow")
    rows = [(path, 1, bytearray(text.encode()), None) for path, text in SOURCES.items()]
    spark.createDataFrame(rows, "rel_path string, snapshot int, content binary, mtime timestamp").write.parquet(f"{folder}/source_files.parquet")
    return str(folder)


def search(edges: dict, start) -> dict:
    """Steps to everything that can be reached from ``start``, breadth first."""
    steps, now = {}, [start]
    for n in range(1, 1000):
        now = [b for a in now for b in edges[a] if b not in steps]
        steps.update(dict.fromkeys(now, n))
    return steps


def test_parameter_flow(spark, base):
    """The rule itself, from the node and edge tables: definitions pass to definitions, uses enter calls."""
    nodes = {r.id: r for r in build.graph_nodes(spark, base).collect()}
    edges = build.graph_edges(spark, base).collect()
    up = {e.dst_id: (e.src_id, e.field) for e in edges if e.type == "AST"}

    def held(node, fields):
        found = set()
        while node in up:
            node, field = up[node]
            found |= {node} if field in fields else set()
        return found

    uses, passes, enters = defaultdict(set), defaultdict(set), defaultdict(set)
    for e in edges:
        if e.type == "DFG":
            uses[e.src_id].add(e.dst_id)
    definitions = [n for n in uses]
    callee = {e.src_id: e.callee for e in edges if e.type == "CALL"}
    everything = {n.id for n in nodes.values() if n.type in ("Name", "arg")}
    targets = {n: held(n, {"targets", "target", "optional_vars"}) for n in everything}
    stores = {n for n in everything if n in uses or targets[n]}
    loads = set().union(*uses.values())
    for d in definitions:
        for u in uses[d]:
            by = held(u, {"value", "iter", "context_expr"})
            passes[d] |= {e for e in stores - loads if targets[e] & by}
            enters[d] |= {c for c in held(u, {"args", "keywords"}) if c in callee}
    want = {}
    for p in (n for n in nodes.values() if n.type == "arg"):
        for d, steps in {p.id: 0, **{d: s for d, s in search(passes, p.id).items() if d != p.id}}.items():
            for call in enters[d]:
                sites, least = want.get((p.id, callee[call]), (set(), 10**9))
                want[p.id, callee[call]] = (sites | {call}, min(least, steps))
    got = {(r.param_id, r.callee): (r.n_calls, r.steps) for r in flow.parameter_flow(spark, base).collect()}
    assert got == {k: (len(sites), steps) for k, (sites, steps) in want.items()}
    assert {r[1] for r in got.values()} >= {0, 1, 2, 70}


def test_function_impact(spark, base):
    got = {(r.file_id, r.name): (r.callers, r.dependents, r.recursive) for r in flow.function_impact(spark, base).collect()}
    ids = {r.rel_path: r.file_id for r in build.graph_nodes(spark, base).select("rel_path", "file_id").distinct().collect()}
    calls = {  # by hand: file and function, and what each one calls
        "a.run": ["a.helper", "b.outer"], "a.helper": ["a.inner"], "a.inner": ["a.inner", "a.run"], "b.outer": ["b.shared", "c.only_c"],
        "c.only_c": ["b.outer"], "b.shared": [], "c.shared": [], "c.alone": [], "d.long": [],
    }
    reached = {f: set(search(calls, f)) for f in calls}
    name = lambda f: (ids[f[0] + ".py"], f[2:])
    assert got == {name(f): (sum(f in c for c in calls.values()), sum(f in r for r in reached.values()), f in reached[f]) for f in calls}


def test_reachable_ends_on_cycles_and_covers_long_chains(spark):
    chain = [(k, k + 1) for k in range(40)] + [(40, 35), (7, 7), (None, 3), (3, None), (0, 1)]
    edges = defaultdict(list)
    for a, b in chain:
        edges[a] += [b] if a is not None and b is not None else []
    got = {(r.src, r.dst): r.steps for r in reach.reachable(spark.createDataFrame(chain, "src int, dst int")).collect()}
    assert got == {(a, b): n for a in range(41) for b, n in search(edges, a).items()}
    assert reach.reachable(spark.createDataFrame([], "src int, dst int")).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_cycles_are_the_nodes_that_reach_each_other(spark, seed):
    random = Random(seed)
    pairs = [(random.randrange(60), random.randrange(60)) for _ in range(75)] + [(k, k + 1) for k in range(100, 140)] + [(120, 110), (5, 5), (None, 3), (3, None)]
    edges = defaultdict(list)
    for a, b in pairs:
        edges[a] += [b] if a is not None and b is not None else []
    nodes = {n for pair in pairs for n in pair if n is not None}
    ahead = {n: set(search(edges, n)) for n in nodes}
    want = {n: min([n] + [m for m in ahead[n] if n in ahead[m]]) for n in nodes}
    got = {r.node: r.cycle for r in reach.cycles(spark.createDataFrame(pairs, "src int, dst int")).collect()}
    assert {n: got.get(n, n) for n in nodes} == want and len({n for n in want if want[n] != n}) >= 10


def test_no_cycles_without_edges(spark):
    assert reach.cycles(spark.createDataFrame([], "src int, dst int")).count() == 0
