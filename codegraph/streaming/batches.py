"""Keyed tables that micro-batches upsert to, as a merged base and the batches since.

A batch is written once, for all tables, as it came. Reading a table folds its rows of
the later batches into the base, so every batch shows at once and the order of batches
doesn't matter. A batch that runs again replaces its folder. ``compact`` merges what
has piled up into a new base. The base counts only once a marker file stands beside
it, and nothing is taken away, so a compaction that breaks off changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from codegraph import session

DONE = ".done"


class Batches:
    """The batches of a stream, in a folder each. ``none`` is an empty one."""

    def __init__(self, folder: str, none: DataFrame):
        self.folder, self.none = folder, none

    def _path(self, batch_id: int) -> str:
        return os.path.join(self.folder, str(int(batch_id)))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._path(batch_id), compression="zstd")

    def read(self, spark: SparkSession, batch_ids: list[int]) -> DataFrame:
        return spark.read.schema(self.none.schema).parquet(*map(self._path, batch_ids))

    def ids(self, spark: SparkSession) -> list[int]:
        return sorted(map(int, filter(str.isdigit, session.list_names(spark, self.folder))))


class BatchTable:
    """A keyed table over ``batches``.

    ``rows`` takes the table's rows from the valid records of a batch. ``fold`` keeps one per key, and
    its result can be folded again. ``order`` names the column that holds a row's place in the log.
    """

    def __init__(
        self, folder: str, batches: Batches, rows: Callable[[DataFrame], DataFrame], fold: Callable[[DataFrame], DataFrame], order: str
    ):
        self.folder, self.batches, self.rows, self.fold, self.order = folder, batches, rows, fold, order
        self.schema = fold(rows(batches.none)).schema

    def _base(self, upto: int) -> str:
        return os.path.join(self.folder, "bases", str(upto))

    def parts(self, spark: SparkSession, upto: int | None = None) -> tuple[int, list[int]]:
        """The last batch that the newest base holds (-1 without one), and the later batches up to ``upto``."""
        marks = [name for name in session.list_names(spark, os.path.join(self.folder, "bases")) if name.endswith(DONE)]
        held = max((int(name.removesuffix(DONE)) for name in marks), default=-1)
        return held, [b for b in self.batches.ids(spark) if b > held and (upto is None or b <= upto)]

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """One row per key, after all batches so far."""
        held, batches = self.parts(spark, upto)
        base = spark.read.schema(self.schema).parquet(self._base(held)) if held >= 0 else spark.createDataFrame([], self.schema)
        if not batches:
            return base
        rows = self.rows(self.batches.read(spark, batches).filter("valid"))
        return self.fold(base.unionByName(rows) if held >= 0 else rows)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Merge the base and the batches up to ``upto``, all of which must be finished, into a new base.

        The merged folders stay for readers that have opened them. They can be deleted
        once no such reader is left.
        """
        _, batches = self.parts(spark, upto)
        if batches:
            # In the order of the log, rows of a file lie together, which makes the base and its next merge smaller.
            merged = self.read(spark, upto).sortWithinPartitions(self.order)
            merged.write.mode("overwrite").parquet(self._base(upto), compression="zstd")
            session.create_file(spark, self._base(upto) + DONE)
