"""The filter audit against a direct count of what every order removes."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from codegraph.llm import filter_audit, queries

FORMS = ["short", "repetitive", "shouting", "symbols"]


def failures(docs: list[dict]) -> list[set]:
    """Of each document the filters that it fails, by the plain rules."""
    found = []
    for d in docs:
        text = d["text"] or ""
        words = text.encode().split()
        capitals = sum("A" <= c <= "Z" for c in text)
        earlier = any(o["doc_id"] is not None and d["doc_id"] is not None and o["doc_id"] < d["doc_id"] and (o["text"] or "") == text for o in docs)
        rules = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), bool(set(text) & set("#$%&*|")), earlier]
        found.append({name for name, fails in zip("ABCDE", rules) if fails})
    return found


def audit(docs: list[dict], labels: dict) -> set[tuple]:
    fails, rows = failures(docs), set()
    for part in {d["lang"] or "" for d in docs}:
        mine = [(f, labels.get(d["doc_id"], (0, 0))) for d, f in zip(docs, fails) if (d["lang"] or "") == part]
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[0]], [x for x in left if name not in x[0]]
                total[name] += len(gone)
                steps.append((order, step, name, len(left), len(gone), sum(x[1][0] == 1 for x in gone), sum(x[1][1] == 1 for x in gone)))
        for order, step, name, kept, removed, good, toxic in steps:
            redundant = sum(name in f for f, _ in mine) - removed
            alone = sum(f == {name} for f, _ in mine)
            rows.add((part, "".join(order), step, kept, removed, redundant, alone, good, toxic, total[name]))
    return rows


@pytest.fixture()
def docs(prose):
    long, other = prose(1, 120), prose(2, 150)
    texts = [None, "", "", long, long, long, long + " #", long.upper(), "same word " * 70, other, "\x1c".join(other.split()), other, "A" * 50_000]
    rows = [(k, t, [None, "", "en", "de"][k % 4]) for k, t in enumerate(texts)]
    rows += [(None, long, "en"), (None, long, None), (3, long, "de"), (9, other, "en")]  # rows without id, and repeated ids
    return [dict(zip(("doc_id", "text", "lang"), r)) for r in rows]


def test_every_order_matches_a_direct_count(spark, scratch, docs):
    labels = {3: (1, 0), 4: (1, 1), 8: (0, 1), 0: (1, 0), 12: (1, 1)}
    table = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    table("documents", [(d["doc_id"], d["text"], d["lang"], 0) for d in docs], "doc_id long, text string, lang string, part int")
    # A label given twice is one label.
    table("labels", [(k, *v) for k, v in labels.items()] + [(3, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = queries.audit_text_filters(spark, scratch)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) == 3 * 600 and set(rows) == audit(docs, labels)


def test_a_table_without_rows_has_no_audit(spark):
    empty = filter_audit.text_failures(spark.createDataFrame([], "id long, part string, text string"))
    counts = filter_audit.count_copies(empty, ["part", *FORMS]).withColumns({"good": F.lit(0), "toxic": F.lit(0)})
    assert filter_audit.audit_filters(counts, dict(zip("ABCDE", [*FORMS, "copy"]))).count() == 0


def test_neighbour_swaps_reach_every_order_once():
    for n in range(1, 7):
        order = list(range(n))
        seen = {tuple(order)}
        for level in filter_audit.neighbour_swaps(n):
            order[level], order[level + 1] = order[level + 1], order[level]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n)))
        assert sum(1 for _ in filter_audit.neighbour_swaps(n)) == len(seen) - 1
