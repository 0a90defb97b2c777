"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring of ``CELLS`` cells. A row belongs to the
first point at or after the cell its key hashes to. Shards have room for an
equal share of the rows; what a full shard can't take goes on clockwise to the
next shard with room. Shard sizes therefore differ by one row at most, and a
change of the shard count leaves most rows where they are.

Only counts per cell leave the cluster: the driver turns them into at most
``CELLS`` plus a few intervals of ranks, and each row looks up its interval.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the ring. Each holds so small a share of the keys that one task sorts it easily.
CELLS = 1 << 16
INTERVALS = "array<struct<cell: int, low: long, high: long, shard: int, first_slot: long>>"


def ring_points(spark, n_shards: int, points: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, in ring order. A shard's nodes don't depend on the other shards."""
    nodes = spark.range(n_shards * points).select(
        F.floor(F.col("id") / points).cast("int").alias("shard"),
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(CELLS)).cast("int").alias("cell"),
    )
    return sorted((r["cell"], r["shard"]) for r in nodes.collect())


def fill_shards(counts: dict[int, int], ring: list[tuple[int, int]], n_shards: int) -> Iterator[dict]:
    """Intervals of ranks per cell, with the shard that takes them and its first slot there.

    First choices are served before overflow, both in ring order. The room of
    all shards together equals the number of rows, so every row finds a place.
    """
    total = sum(counts.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used = [0] * n_shards

    def take(cell: int, low: int, high: int, shard: int) -> tuple[int, dict]:
        n = min(high - low, room[shard] - used[shard])
        got = {"cell": cell, "low": low, "high": low + n, "shard": shard, "first_slot": used[shard]}
        used[shard] += n
        return low + n, got

    overflow, node = [], 0
    for cell in sorted(counts):
        while node < len(ring) and ring[node][0] < cell:
            node += 1
        low, got = take(cell, 0, counts[cell], ring[node % len(ring)][1])
        if got["high"] > got["low"]:
            yield got
        if low < counts[cell]:
            overflow.append((cell, low, node))
    for cell, low, at in overflow:
        while low < counts[cell]:
            at += 1
            shard = ring[at % len(ring)][1]
            if used[shard] < room[shard]:
                low, got = take(cell, low, counts[cell], shard)
                yield got


def shard_rows(df: DataFrame, key: Column, n_shards: int, points: int = 64, ties: list[str] | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0).

    ``key`` decides a row's cell; rows of one cell are ranked by the key's hash
    and then by the columns ``ties``. Null keys hash like any value. Rows that
    are equal in key and ties may swap slots. Columns of ``df`` named ``shard``
    or ``slot`` are replaced, all others stay; an empty table gives an empty result.
    """
    spark = df.sparkSession
    ring = ring_points(spark, n_shards, points)
    hashed = F.xxhash64(F.lit("key"), key)
    cell = F.pmod(hashed, F.lit(CELLS)).cast("int")
    counts = {r["cell"]: r["count"] for r in df.groupBy(cell.alias("cell")).count().collect()}
    plan = json.dumps(list(fill_shards(counts, ring, n_shards)))
    intervals = spark.range(1).select(F.inline(F.from_json(F.lit(plan), INTERVALS)))

    # Working columns have names that the table lacks.
    taken = {name.lower() for name in df.columns}
    place, rank, interval = (next(n for n in (name + "_" * k for k in count(1)) if n not in taken) for name in ("place", "rank", "interval"))
    order = Window.partitionBy(F.col(f"{place}.cell")).orderBy(F.col(f"{place}.hash"), *(ties or []))
    ranked = df.withColumn(place, F.struct(cell.alias("cell"), hashed.alias("hash"))).withColumn(rank, F.row_number().over(order) - 1)
    # At most one interval per cell and one more per time a shard fills up, whatever the input.
    placed = ranked.join(
        F.broadcast(intervals.select(F.struct("*").alias(interval))),
        (F.col(f"{place}.cell") == F.col(f"{interval}.cell"))
        & (F.col(rank) >= F.col(f"{interval}.low")) & (F.col(rank) < F.col(f"{interval}.high")),
    )
    slot = F.col(f"{interval}.first_slot") + F.col(rank) - F.col(f"{interval}.low")
    kept = [F.col(f"`{name}`") for name in df.columns if name.lower() not in ("shard", "slot")]
    return placed.select(*kept, F.col(f"{interval}.shard").alias("shard"), slot.alias("slot"))
