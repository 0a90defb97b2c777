"""Packing of tokenised documents into training sequences of fixed length.

Best-fit decreasing packs groups of documents in parallel, and a lower bound from
dual-feasible functions certifies the number of sequences of each. Groups with a gap
to their bound exchange the documents of their unfilled sequences and pack them
again; at last those of all groups meet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegraph import session
from codegraph.llm.tokens import ID, encoder

def _pieces(spec: str, capacity: int, end_id: int, texts_at_once: int = 64):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, row, end = encoder(spec), TaskContext.get().partitionId() << 33, np.array([end_id], ID).tobytes()
        for batch in batches:
            at, piece, start, length, crc = [], [], [], [], []
            for low in range(0, batch.num_rows, texts_at_once):
                texts = [t or "" for t in batch.column("text")[low : low + texts_at_once].to_pylist()]
                for k, ids in enumerate(encode(texts), low):
                    ids += end
                    n = len(ids) // ID.itemsize
                    # A long document's first piece takes what whole pieces leave over.
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        at.append(k), piece.append(i), start.append(a), length.append(b - a)
                        crc.append(zlib.crc32(ids[a * ID.itemsize : b * ID.itemsize]))
            rows = pa.array(range(row, row + len(at)), pa.int64())
            row += len(at)
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column("id").take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["row", "id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: the sequence and offset of each length, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms: some sequence has room for exactly r tokens
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, n = capacity, n, n + 1
        sequence[k], offset[k] = at, capacity - room
        if left := room - size:
            with_room[left].append(at)
            rooms |= 1 << left
    return sequence, offset, n


def least_sequences(of: np.ndarray, capacity: int) -> int:
    """No packing of ``of[n]`` documents of each length n uses fewer sequences.

    The best bound of two families of dual-feasible functions. With x a length's
    share of the capacity, the first family counts x above 1 - t as 1 and below t
    as 0, for every t up to a half. The second rounds (k + 1) x down and divides by
    k, unless (k + 1) x is whole.
    """
    number, tokens = np.cumsum(of), np.cumsum(of * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, tokens[t - 1], 0)
    best = int(np.max((number[-1] - number[capacity - t]) + -(-(tokens[capacity - t] - below) // capacity)))
    size = np.arange(capacity + 1)
    for k in range(1, 21):
        scaled = (k + 1) * size
        whole = scaled % capacity == 0
        total = int((of * np.where(whole, size * k, scaled // capacity * capacity)).sum())
        best = max(best, -(-total // (k * capacity)))
    return best


def _pack_group(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset, n = best_fit(lengths, capacity)
        full = np.bincount(sequence, lengths, n)[sequence] == capacity
        # A group is certified if no packing of it could do with fewer sequences.
        certified = np.full(len(lengths), n <= least_sequences(np.bincount(lengths, minlength=capacity + 1), capacity))
        group = table.column("group")[0].as_py()
        new = {"sequence_id": (group << 24) + sequence, "offset": offset, "open": ~full, "certified": certified}
        table = table.drop_columns(["group", *new])
        for name, values in new.items():
            table = table.append_column(name, pa.array(values))
        return table

    return run


def _n_sequences(packed: DataFrame) -> int:
    return packed.select("sequence_id").distinct().count()


def _is_certified(packed: DataFrame, capacity: int) -> bool:
    """Whether no packing of these rows uses fewer sequences than they take now."""
    of = np.zeros(capacity + 1, np.int64)
    for length, number in packed.groupBy("length").count().collect():  # at most one row per length
        of[length] = number
    return _n_sequences(packed) <= least_sequences(of, capacity)


def pack(pieces: DataFrame, capacity: int, group_rows: int = 50_000) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``certified`` to rows with a unique ``row`` and a ``length`` up to ``capacity``.

    About ``group_rows`` rows are packed in one task. A lower bound certifies the
    number of sequences of each group (``certified``). Groups with a gap to their bound
    exchange the documents of their unfilled sequences for as long as that saves some;
    then those of all groups take part, until a bound certifies them together or an
    exchange saves nothing.
    """
    new = {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "open": F.lit(True), "certified": F.lit(False)}
    waiting, placed, rest = pieces.withColumns(new), [], []
    used, first_group, all_meet = None, 0, True
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in waiting.schema)
    for turn in count():
        groups = max(1, -(-waiting.count() // group_rows))
        group = F.pmod(F.xxhash64(F.lit(turn), "row"), F.lit(groups)) + first_group
        packed = session.materialize(
            waiting.withColumn("group", group).groupBy("group").applyInArrow(_pack_group(capacity), schema), "packed"
        )
        first_group += groups
        saved = used is None or _n_sequences(packed) < used
        if saved:
            placed.append(packed.filter("not open"))
            rest.append(packed.filter("open and certified"))
            waiting = packed.filter("open and not certified")
            used = _n_sequences(waiting)
            if used and groups > 1:
                all_meet = False
                continue
        if all_meet and (groups == 1 or not saved):
            break
        waiting, rest, all_meet = reduce(DataFrame.unionByName, rest, waiting), [], True
        if _is_certified(waiting, capacity):
            break
        used = _n_sequences(waiting)
    return reduce(DataFrame.unionByName, [*placed, *rest], waiting).drop("open")


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``id_col, piece, start, length, ids_crc32, sequence_id, offset``.

    ``tokenizer`` is the text of the tokenizer's JSON file. A document is its
    token ids followed by ``end_id``; null texts are empty, so they hold that id
    alone. Documents above ``capacity`` are cut into pieces of that length, of
    which the first may be shorter. ``start`` counts the document's ids before the
    piece, ``ids_crc32`` is the checksum of its ids as little-endian unsigned
    32-bit numbers. Repeated rows and null ids are packed like others, other
    columns of ``docs`` are ignored, and an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = session.materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _pieces(tokenizer, capacity, end_id),
            f"row long, id {id_type}, piece int, start long, length long, ids_crc32 long",
        ),
        "token-pieces",
    )
    # A whole piece fills its sequence; negative numbers keep those apart from the packed ones.
    whole = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")}
    )
    packed = pack(pieces.filter(F.col("length") < capacity), capacity)
    return whole.unionByName(packed.drop("certified")).drop("row").withColumnRenamed("id", id_col)
