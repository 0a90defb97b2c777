"""Fingerprints of rows and of whole sets of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def row_hashes(df: DataFrame, columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row's values. Null differs from any value; a map's order doesn't matter."""
    value = lambda c: F.array_sort(F.map_entries(c)) if isinstance(df.schema[c].dataType, MapType) else F.col(c)
    # The hash functions skip nulls, so each column also tells whether it has a value.
    parts = [part for c in columns for part in (F.col(c).isNull(), value(c))]
    return [F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)]


def set_fingerprints(rows: DataFrame, key: str) -> DataFrame:
    """``key, print``: equal for two tables if ``key`` has the same rows in both, each as often, in any order.

    The number of rows and the sums of both hashes; sums combine before the shuffle, so
    no key gathers its rows in one task.
    """
    sums = [F.sum(h.cast("decimal(20,0)")) for h in row_hashes(rows, rows.columns)]
    return rows.groupBy(key).agg(F.struct(F.count("*"), *sums).alias("print"))
