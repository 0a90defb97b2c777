"""Audit of how text filters interact: what each one removes in every possible order.

Rows are counted by part and by the set of filters that they fail. A part's counts
form a decision diagram with one level for each filter: a node leads to the rows that
pass its filter and to those that fail it, and knows how many there are. Along the
path on which every filter passes, the diagram shows what each step of its order
removes. Swapping two neighbouring levels gives the diagram of another order, and all
orders follow from one another by such swaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Counts kept for rows: all of them, those of good quality, and toxic ones.
COUNTS = ["n", "good", "toxic"]
STEP = pa.schema(
    [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32())]
    + [(c, pa.int64()) for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")]
)


class Diagram:
    """Counts of failure masks. A node is ``(total, passing, failing)``; below the last level it is a total alone.

    Equal nodes are one object, and a swap builds only the nodes of its two levels.
    """

    def __init__(self, order: str, counts: dict[int, np.ndarray]):
        """Bit k of a mask tells that a row fails filter k of ``order``."""
        self.order = order
        self._nodes: dict[tuple, tuple] = {}
        nothing = np.zeros(len(COUNTS), np.int64)
        level = [self._leaf(counts.get(mask, nothing)) for mask in range(1 << len(order))]
        while len(level) > 1:  # from the last filter, which has the highest bit, up to the first
            half = len(level) // 2
            level = [self._node(low, high) for low, high in zip(level[:half], level[half:])]
        self.root = level[0]

    def _leaf(self, counts: np.ndarray) -> tuple:
        key = tuple(int(c) for c in counts)
        return self._nodes.setdefault((key,), (key,))

    def _node(self, passing: tuple, failing: tuple) -> tuple:
        key = (id(passing), id(failing))
        if key not in self._nodes:
            total = tuple(a + b for a, b in zip(passing[0], failing[0]))
            self._nodes[key] = (total, passing, failing)
        return self._nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and the one below it."""

        def rebuilt(node: tuple, depth: int) -> tuple:
            _, low, high = node
            if depth < level:
                return self._node(rebuilt(low, depth + 1), rebuilt(high, depth + 1))
            return self._node(self._node(low[1], high[1]), self._node(low[2], high[2]))

        self.root = rebuilt(self.root, 0)
        names = list(self.order)
        names[level], names[level + 1] = names[level + 1], names[level]
        self.order = "".join(names)

    def steps(self) -> Iterator[tuple[str, tuple, tuple]]:
        """Along the all-pass path: each filter with the counts that it keeps and removes."""
        node = self.root
        for name in self.order:
            _, passing, failing = node
            yield name, passing[0], failing[0]
            node = passing


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap one after the other, so that ``n`` filters take every order once.

    The last filter wanders from one end to the other; each time it arrives, the
    others take their next order.
    """
    if n < 2:
        return
    others, down = neighbour_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + 1 if down else step  # the wanderer stands in front of the others, or behind them
        down = not down


def part_steps(part: str, names: str, counts: dict[int, np.ndarray]) -> list[dict]:
    """All steps of all orders of one part, in the columns of ``STEP``."""
    diagram, rows = Diagram(names, counts), []
    swaps = neighbour_swaps(len(names))
    while True:
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            rows.append({
                "part": part, "filter_order": diagram.order, "step": step, "filter": name,
                "kept": kept[0], "removed": removed[0], "good_lost": removed[1], "toxic_lost": removed[2],
            })
        level = next(swaps, None)
        if level is None:
            break
        diagram.swap(level)
    # In front a filter removes all that fail it, and at the end only those that nothing else removes.
    failing = {r["filter"]: r["removed"] for r in rows if r["step"] == 1}
    alone = {r["filter"]: r["removed"] for r in rows if r["step"] == len(names)}
    total = dict.fromkeys(names, 0)
    for r in rows:
        total[r["filter"]] += r["removed"]
    for r in rows:
        name = r["filter"]
        r.update(redundant=failing[name] - r["removed"], unique_fails=alone[name], shapley=total[name])
    return rows


def _audit(names: str):
    def run(table: pa.Table) -> pa.Table:
        counts = np.stack([table.column(c).to_numpy() for c in COUNTS], axis=1)
        by_mask = dict(zip(table.column("mask").to_pylist(), counts))
        return pa.Table.from_pylist(part_steps(table.column("part")[0].as_py(), names, by_mask), STEP)

    return run


def audit_filters(rows: DataFrame, filters: dict[str, str]) -> DataFrame:
    """What every filter removes at every step of every order, per ``part``.

    ``rows`` stand for ``n`` rows each, of which ``good`` and ``toxic`` are marked so.
    ``filters`` maps one-letter names to boolean columns that tell whether the filter
    fails; null counts as passing. A null part is the part with the empty name.
    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley``, as many rows per part as there are orders and
    steps, so it is meant for a handful of filters. An empty table gives no rows.

    Only one row per part and set of failed filters reaches a diagram.
    """
    mask = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << k) for k, c in enumerate(filters.values())), F.lit(0))
    counts = rows.groupBy(F.coalesce("part", F.lit("")).alias("part"), mask.alias("mask")).agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTS]
    )
    columns = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in STEP.names[3:])
    return counts.groupBy("part").applyInArrow(_audit("".join(filters)), columns)


def text_failures(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``text_key`` and by what limits on form it breaks.

    A text can be too ``short``, ``repetitive``, ``shouting`` in capitals, or hold
    ``symbols`` of markup and code. Equal texts share a key. Null texts are empty.
    """
    text, space = F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"
    # An empty text counts as one word here, which decides both limits on words as none would.
    df = docs.withColumns({"text": text, "words": F.split(F.btrim(text, F.lit(" \t\n\v\f\r")), space)})
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return df.withColumns({
        "text_key": F.sha2("text", 256),
        "short": F.size("words") < 100,
        "repetitive": 100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        "shouting": 100 * capitals > 10 * F.length("text"),
        "symbols": F.col("text").rlike("[#$%&*|]"),
    }).drop("text", "words")


def count_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows ``text_key, id`` and ``keys`` as counts ``n`` with ``copy``: whether a smaller id has the same text.

    All rows of a text share the keys that follow from it. A row without id is no copy,
    and rows with the smallest id of their text aren't either, however many there are.

    Counting comes first, so a text that fills a third of the table is a few counts when
    its rows meet.
    """
    per_id = rows.groupBy("text_key", "id", *keys).agg(F.count("*").alias("n"))
    groups = per_id.groupBy("text_key", *keys).agg(
        F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("n_first"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("n_unnamed"),
    )
    leads = F.col("first") == F.min("first").over(Window.partitionBy("text_key"))
    originals = F.col("n_unnamed") + F.when(leads, F.col("n_first")).otherwise(0)
    both = F.array(
        F.struct(F.lit(False).alias("copy"), F.col("originals").alias("n")),
        F.struct(F.lit(True).alias("copy"), (F.col("n") - F.col("originals")).alias("n")),
    )
    return groups.withColumn("originals", originals).select(*keys, F.inline(both)).filter("n > 0")
