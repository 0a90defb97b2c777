"""Scan rules: exclusions, path order, manifest document and reparse requests."""

import datetime as dt
import os

import pytest

from codegraph.operators import discovery
from codegraph.plans import scan


def _files(spark, paths, snapshot=1):
    return spark.createDataFrame([(p, snapshot, b"x = 1\n") for p in paths], "rel_path string, snapshot int, content binary")


KEPT = ["pkg/__init__.py", "pkg/_priv/b.py", ".hid/c.py", "empty.py", "pkg/tests.py", "Tests/a.py", "a/testing/x.py",
        "with space/é.py"]
DROPPED = ["tests/a.py", "a/build/b.py", "setup.py", "x_pb2.py", "_version.py", "a/test_b.py", "b_test.py",
           "d/dist/e.py", "x/__pycache__/y.py", "y_pb2_grpc.py", "k/conftest.py", ".git/h.py", "test_.py"]


def test_exclusion_rules(spark):
    out = {r.rel_path: r.excluded for r in discovery.exclusion_flags(_files(spark, KEPT + DROPPED)).collect()}
    assert {p for p, e in out.items() if e} == set(DROPPED)
    off = discovery.exclusion_flags(_files(spark, DROPPED), exclude=False).collect()
    assert not any(r.excluded for r in off)


def test_path_order_is_component_wise(spark):
    paths = ["a.py", "a/b.py", "b.py", "a/a/z.py", "Z.py", "é.py", "a b.py"]
    got = [r.rel_path for r in discovery.first_n(_files(spark, paths), 100).orderBy("rank").collect()]
    assert got == sorted(paths, key=lambda p: p.split("/"))
    assert got.index("a/b.py") < got.index("a.py")
    assert [r.rel_path for r in discovery.first_n(_files(spark, paths), 2).orderBy("rank").collect()] == got[:2]


def test_totals_and_limit(spark):
    f = _files(spark, KEPT + DROPPED)
    r = discovery.discovery_totals(f, limit=3).first()
    assert (r.total_found, r.excluded_count, r.included_count) == (len(KEPT) + len(DROPPED), len(DROPPED), 3)


def test_directory_ranks_go_on_from_part_to_part(spark):
    paths = [f"{top}/{k}.py" for top, n in (("b", 3), ("a", 3), ("c", 5)) for k in range(n)] + [f"m{k}.py" for k in range(40)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else so few rows end up in one part
    try:
        got = [tuple(r) for r in discovery.files_per_top_dir(_files(spark, paths)).orderBy("rank").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    tops = [("c", 5), ("a", 3), ("b", 3), *((name, 1) for name in sorted(f"m{k}.py" for k in range(40)))]
    assert got == [(top, n, rank) for rank, (top, n) in enumerate(tops, 1)]


def test_manifest_document_round_trip(spark, sf001, scratch):
    doc = scan.manifest_document(spark, sf001, repo_root="/repo", limit=5, out_dir=scratch).first()
    assert doc.included_count == 5 and len(doc.files) == 5
    assert sum(doc.by_top_level_dir.values()) == 5
    first = [r.rel_path for r in scan.first_n_files(spark, sf001, 5).orderBy("rank").collect()]
    assert [f.rel_path for f in doc.files] == first
    again = scan.read_manifest_document(spark, scratch).first()
    assert again == doc
    entries = scan.manifest_entries(scan.read_manifest_document(spark, scratch)).collect()
    assert [e.rel_path for e in entries] == first


def test_reparse_requests_match_exactly(spark):
    files = _files(spark, ["a/b.py", "c.py"], snapshot=2)
    t = dt.datetime(2026, 12, 1)
    # Made-up requests: a repeat, a leading './', a trailing space, upper case and a null.
    req = spark.createDataFrame(
        [(1, "a/b.py", t), (2, "a/b.py", t + dt.timedelta(minutes=1)), (3, "./c.py", t), (4, "c.py ", t), (5, "A/B.py", t), (6, None, t)],
        "request_id long, rel_path string, requested_at timestamp",
    )
    sel = discovery.selected_for_reparse(files, req).collect()
    assert [(r.rel_path, r.n_requests, r.last_requested_at) for r in sel] == [("a/b.py", 2, t + dt.timedelta(minutes=1))]
    unknown = sorted(r.request_id for r in discovery.unknown_reparse_requests(files, req).collect())
    assert unknown == [3, 4, 5, 6]


def test_change_detection(spark):
    old = spark.createDataFrame([("a.py", 1, b"x"), ("b.py", 1, b"y"), ("c.py", 1, b"z"), ("d.py", 1, b"w\r\n")],
                                "rel_path string, snapshot int, content binary")
    new = spark.createDataFrame([("a.py", 2, b"x"), ("b.py", 2, b"y2"), ("e.py", 2, b"z"), ("d.py", 2, b"w\n")],
                                "rel_path string, snapshot int, content binary")
    got = {r.rel_path: r.status for r in discovery.detect_changes(old, new).collect()}
    assert got == {"a.py": "unchanged", "b.py": "modified", "c.py": "removed", "e.py": "added", "d.py": "modified"}


def test_line_counts_follow_splitlines(spark):
    texts = ["", "a", "a\n", "a\n\nb", "a\x0cb\n", "a b", "a\r\nb\r", "\n"]
    df = spark.createDataFrame([(f"f{i}.py", 1, t.encode()) for i, t in enumerate(texts)], "rel_path string, snapshot int, content binary")
    got = {r.file_id: r.loc for r in discovery.file_loc(df).collect()}
    ids = {r.rel_path: r.file_id for r in discovery.fingerprints(df).collect()}
    for i, t in enumerate(texts):
        norm = t.replace("\r\n", "\n").replace("\r", "\n")
        assert got[ids[f"f{i}.py"]] == len(norm.splitlines()), repr(t)


def test_source_tree_reads_every_python_file(spark, scratch):
    from codegraph.sources import tree

    # A made-up tree with the names Spark's binary file reader would skip.
    files = {
        "pkg/__init__.py": b"",
        "pkg/_priv/b.py": b"x = 1\n",
        ".hid/c.py": b"y = 2\n",
        "empty.py": b"",
        "top.py": b"z = 3\r\n",
        "notes.txt": b"not python",
        "pkg/data.json": b"{}",
    }
    root = os.path.join(scratch, "tree")
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    df = tree.read_tree(spark, root, snapshot=2)
    got = {r.rel_path: (r.snapshot, bytes(r.content)) for r in df.collect()}
    assert got == {k: (2, v) for k, v in files.items() if k.endswith(".py")}
    spread = tree.read_tree(spark, root, snapshot=2, files_per_task=2)
    assert spread.rdd.getNumPartitions() == 3 and sorted(spread.collect()) == sorted(df.collect())
    inc = {r.rel_path for r in discovery.manifest(df).collect()}
    assert inc == {"pkg/__init__.py", "pkg/_priv/b.py", ".hid/c.py", "empty.py", "top.py"}


def test_source_tree_missing_root_is_an_error(spark, scratch):
    from codegraph.sources import tree

    with pytest.raises(Exception, match="source tree not found"):
        tree.read_tree(spark, os.path.join(scratch, "absent")).collect()


def test_a_large_folder_is_read_by_many_tasks(spark, scratch):
    from codegraph.sources import tree

    # A made-up folder whose files far outnumber the folders, with a link that leads back up.
    root = os.path.join(scratch, "large tree%20")
    os.makedirs(os.path.join(root, "many", "deep", "er"))
    for k in range(1500):
        with open(os.path.join(root, "many", f"m{k} é.py"), "w") as f:
            f.write("x" * k)
    open(os.path.join(root, "many", "deep", "er", "last.py"), "w").close()
    os.symlink(root, os.path.join(root, "many", "back"))
    for path in (root, "file://" + root.replace("%", "%25").replace(" ", "%20")):
        files = tree.read_tree(spark, path, files_per_task=100)
        got = {r.rel_path: len(r.content) for r in files.collect()}
        assert got == {f"many/m{k} é.py": k for k in range(1500)} | {"many/deep/er/last.py": 0}
        assert files.rdd.getNumPartitions() == 16
