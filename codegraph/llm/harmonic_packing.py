"""Harmonic packing: training sequences without padding, filled by every task on its own.

Pieces of documents are sorted into classes by the share of a sequence that they
take: a whole one, a half, a quarter and so on. A sequence of a class holds a fixed
number of pieces and is then full, so filling it needs no search and no knowledge of
other tasks. Documents are cut by the binary digits of their length, which gives
pieces that fit their class exactly. What a task has left over at its end makes
shorter sequences whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegraph.llm.tokens import ID, encoder


def piece_lengths(n: int, capacity: int) -> list[int]:
    """Cut ``n`` tokens into whole sequences and then into the binary digits of the rest, the largest first."""
    rest = n % capacity
    return [capacity] * (n // capacity) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


class Sequences:
    """Deals pieces to sequences. Pieces wait until their class has enough of them to fill one."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: pa.Table | None = None

    def add(self, pieces: pa.Table, last: bool = False) -> pa.Table:
        """The pieces that found a place, with ``sequence_id`` and ``offset``; ``last`` places all of them."""
        if self.waiting is not None:
            pieces = pa.concat_tables([self.waiting, pieces])
        length = pieces.column("length").to_numpy()
        sequence, offset = np.full(len(length), -1, np.int64), np.zeros(len(length), np.int64)
        for size in np.unique(length).tolist():
            at, low, count = np.flatnonzero(length == size), 0, self.capacity // size
            while count:
                n = (len(at) - low) // count  # sequences of ``count`` pieces
                of_class = np.arange(n * count)
                sequence[at[low : low + n * count]] = self.next_id + of_class // count
                offset[at[low : low + n * count]] = of_class % count * size
                self.next_id, low = self.next_id + n, low + n * count
                # What is left at the end fills halves, quarters and so on.
                count = count // 2 if last else 0
        placed = sequence >= 0
        self.waiting = pieces.filter(pa.array(~placed)).combine_chunks()
        done = pieces.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        return done.filter(pa.array(placed))


def _pack(spec: str, capacity: int, end_id: int, texts_at_once: int = 256):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(spec), np.array([end_id], ID).tobytes()
        sequences = Sequences(capacity, TaskContext.get().partitionId() << 33)
        pieces = None
        for batch in batches:
            for low in range(0, batch.num_rows, texts_at_once):
                part = batch.slice(low, texts_at_once)
                at, start, length, crc, total = [], [], [], [], []
                for k, ids in enumerate(encode([t or "" for t in part.column("text").to_pylist()])):
                    ids += end
                    first, n = 0, len(ids) // ID.itemsize
                    for size in piece_lengths(n, capacity):
                        at.append(k), start.append(first), length.append(size), total.append(n)
                        crc.append(zlib.crc32(ids[first * ID.itemsize : (first + size) * ID.itemsize]))
                        first += size
                numbers = [pa.array(values, pa.int64()) for values in (start, length, crc, total)]
                pieces = pa.table(
                    [part.column("id").take(pa.array(at, pa.int64())), *numbers], ["id", "start", "length", "ids_crc32", "doc_tokens"]
                )
                yield from sequences.add(pieces).to_batches()
        if pieces is not None:
            yield from sequences.add(pieces.slice(0, 0), last=True).to_batches()

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is the text of the tokenizer's JSON file and ``capacity`` a power of
    two. A document is its token ids followed by ``end_id``, ``doc_tokens`` in all;
    ``start`` counts those before the piece, and ``ids_crc32`` is the checksum of the
    piece's ids as little-endian unsigned 32-bit numbers. Every sequence is full, but
    for up to one of each smaller power of two per class and task.

    Null texts are empty, so they hold ``end_id`` alone. Repeated rows and null ids are
    packed like others, other columns are ignored, and an empty table gives an empty
    result. A task holds the ids of some hundred texts and fewer than two pieces for
    each token of one sequence.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("the capacity must be a power of two")
    id_type = docs.schema[id_col].dataType.simpleString()
    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _pack(tokenizer, capacity, end_id),
        f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
    return packed.withColumnRenamed("id", id_col)
