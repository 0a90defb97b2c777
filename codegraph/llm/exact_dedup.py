"""Exact de-duplication by sorting content.

Sampled splitters range-partition the normalised texts, Spark's external sort
puts equal texts next to each other, and one pass over each sorted partition
compares every text with its neighbour in full.

Splitters hold the first bytes of a text, its digest and the row's id, never whole
texts, so sampling stays small on the driver and a text that fills a third of
the table is cut between ids into many partitions. A run of equal texts that
touches the edge of a partition may go on in the next one; only those runs, two
per partition, are put together by their digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegraph import session


def normalised(text: Column) -> Column:
    """White space of ASCII as one space; null as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by text, then id: give each run of equal texts its first id and size."""
    ids: list[pa.Array] = []  # of the run that is still open
    text, digest, first_run = None, None, True

    def close(last: bool) -> pa.RecordBatch:
        nonlocal ids, first_run
        run = pa.concat_arrays(ids)
        n = len(run)
        out = pa.RecordBatch.from_arrays(
            [run, pa.repeat(run[0], n), pa.repeat(pa.scalar(n, pa.int64()), n),
             pa.repeat(digest, n), pa.repeat(pa.scalar(first_run or last), n)],
            ["row_id", "keep_id", "group_size", "text_sha256", "at_edge"],
        )
        ids, first_run = [], False
        return out

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        texts, rows = batch.column("norm"), batch.column("row_id")
        change = np.flatnonzero(pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        bounds = [0, *change.tolist(), len(texts)]
        for low, high in zip(bounds, bounds[1:]):
            here = texts[low].as_py()
            if ids and here != text:
                waiting.append(close(last=False))
            text, digest = here, batch.column("digest")[low]
            ids.append(rows[low:high])
        if len(waiting) >= 1000:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting = []
    if ids:
        waiting.append(close(last=True))
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; null counts as empty. Of equal texts the row with the
    smallest id stays. Null ids come last: such a row stays only if no row of its
    group has an id. Rows that repeat an id are each listed; all rows that carry
    the smallest id are marked as kept. An empty table gives an empty result, and
    other columns of ``docs`` are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    norm = docs.select(F.col(id_col).alias("row_id"), normalised(F.col(text_col)).alias("norm"))
    keyed = norm.select(F.substring("norm", 1, 12).alias("head"), F.sha2("norm", 256).alias("digest"), "row_id", "norm")
    by_id = F.col("row_id").asc_nulls_last()
    runs = session.materialize(
        keyed.repartitionByRange("head", "digest", by_id)
        .sortWithinPartitions("head", "digest", "norm", by_id)
        .select("row_id", "digest", "norm")
        .mapInArrow(
            _mark_runs,
            f"row_id {id_type}, keep_id {id_type}, group_size long, text_sha256 string, at_edge boolean",
        ),
        "content-runs",
    )
    # Two runs per partition at most, so this stays as small as the list of partitions.
    edges = (
        runs.filter("at_edge").groupBy("text_sha256")
        .agg(F.min("row_id").alias("edge_id"), F.count("*").alias("edge_size"))
    )
    joined = runs.join(F.broadcast(edges), "text_sha256", "left")
    # A run inside a partition can share its text with no other run.
    keep_id = F.when(F.col("at_edge"), F.col("edge_id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("row_id").alias(id_col),
        keep_id.alias("keep_id"),
        F.when(F.col("at_edge"), F.col("edge_size")).otherwise(F.col("group_size")).alias("group_size"),
        F.col("row_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
