"""Benchmark decontamination with an FM-index for each shard of the training texts.

A shard's words become one sequence, whose Burrows-Wheeler transform sits in a
wavelet tree. Backward search through the tree's ranks narrows every benchmark
window to the suffixes that start with it, all windows at once; sampled suffix
positions tell where those lie. The occurrences of a document are merged into
spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word, once A to Z are lower case. In UTF-8 every byte beyond ASCII belongs to a word.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 13


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in their order, by doubling the length that is compared.

    The last element must be smaller than any other.
    """
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    n, reach = len(sequence), 1
    while True:
        tail = np.zeros(n, np.int64)
        tail[: max(n - reach, 0)] = rank[reach:] + 1
        key = rank * (n + 1) + tail
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = new
        if new[-1] == n - 1:
            return order
        reach *= 2


class WaveletTree:
    """Ranks of any symbol in a sequence, from one bit a symbol and level."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = max(1, int(symbols - 1).bit_length())
        self.ones, self.zeros = [], []
        for level in range(self.levels):
            bit = (sequence >> (self.levels - 1 - level)) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(len(sequence) - int(self.ones[-1][-1]))
            sequence = np.concatenate([sequence[bit == 0], sequence[bit == 1]])

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``upto``."""
        low = np.zeros_like(upto)
        for level in range(self.levels):
            ones = self.ones[level]
            right = (symbol >> (self.levels - 1 - level)) & 1 == 1
            low = np.where(right, self.zeros[level] + ones[low], low - ones[low])
            upto = np.where(right, self.zeros[level] + ones[upto], upto - ones[upto])
        return upto - low


class FMIndex:
    """Finds phrases in a sequence of symbols from 1 up; 0 closes the sequence."""

    def __init__(self, sequence: np.ndarray, symbols: int, sample: int = 8):
        text = np.append(sequence, 0)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last, symbols)
        self.before = np.searchsorted(np.sort(text), np.arange(symbols + 1))
        self.sampled = order % sample == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.positions = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each phrase, a row of symbols padded in front with -1."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for column in phrases.T[::-1]:
            at = np.flatnonzero((column >= 0) & (low < high))
            symbol = column[at]
            low[at] = self.before[symbol] + self.tree.rank(symbol, low[at])
            high[at] = self.before[symbol] + self.tree.rank(symbol, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Start positions of suffixes, each found by stepping back to a sampled one."""
        found, steps, waiting = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(waiting):
            here = rows[waiting]
            hit = self.sampled[here]
            found[waiting[hit]] = self.positions[self.sample_rank[here[hit]]] + steps
            waiting, here = waiting[~hit], here[~hit]
            symbol = self.last[here]
            rows[waiting] = self.before[symbol] + self.tree.rank(symbol, here)
            steps += 1
        return found


@dataclass(frozen=True)
class Phrases:
    """Benchmark windows as rows of word numbers, each with its items."""

    words: dict[bytes, int]  # from 2; 1 stands for every other word
    windows: np.ndarray  # padded in front with -1
    lengths: np.ndarray
    items: list[set[str]]  # of each window, the items that hold it


def phrases_of(items: list[tuple], window: int = WINDOW) -> Phrases:
    """All runs of ``window`` words of the items ``(id, words)``; a shorter item is one run."""
    words: dict[bytes, int] = {}
    runs: dict[tuple[int, ...], set[str]] = {}
    for name, found in items:
        item = [words.setdefault(w, len(words) + 2) for w in found]
        for low in range(max(1, len(item) - window + 1) if item else 0):
            runs.setdefault(tuple(item[low : low + window]), set()).update([] if name is None else [str(name)])
    padded = np.full((len(runs), window), -1, np.int64)
    for row, run in zip(padded, runs):
        row[window - len(run) :] = run
    return Phrases(words, padded, np.array([len(r) for r in runs], np.int64), list(runs.values()))


def occurrences(texts: list[np.ndarray], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows occur in texts of word numbers: text, first word and window of each occurrence.

    Only stretches without words foreign to the benchmark, and at least as long as
    the shortest window, can hold an occurrence, so only those are indexed.
    """
    none = np.zeros(0, np.int64)
    if not len(phrases.lengths) or not texts:
        return none, none, none
    symbols = np.concatenate([np.append(t, 1) for t in texts])
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    word = np.concatenate([np.arange(len(t) + 1) for t in texts])
    stops = np.flatnonzero(symbols == 1)
    sizes = np.diff(stops, prepend=-1)  # each stretch with the stop behind it
    keep = np.repeat(sizes > phrases.lengths.min(), sizes)
    symbols, text, word = symbols[keep], text[keep], word[keep]
    if not len(symbols):
        return none, none, none
    index = FMIndex(symbols, len(phrases.words) + 2)
    low, high = index.search(phrases.windows)
    found = high - low
    window = np.repeat(np.arange(len(found)), found)
    rows = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
    at = index.locate(rows)
    return text[at], word[at], window


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, joined where they overlap or touch."""
    merged: list[tuple[int, int]] = []
    for first, end in sorted(set(spans)):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def _find(phrases: Phrases, names: list[str], text_col: str, shard_words: int):
    """Gather documents into shards of about ``shard_words`` words and add what each shard's index finds."""
    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])

    def shard(batches: list[pa.RecordBatch], texts: list[np.ndarray]) -> pa.RecordBatch:
        text, first, window = occurrences(texts, phrases)
        order = np.argsort(text, kind="stable")
        text, first, window = text[order], first[order], window[order]
        end, bounds = first + phrases.lengths[window], np.searchsorted(text, np.arange(len(texts) + 1))
        docs = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        spans, items = docs.column("spans").to_pylist(), docs.column("items").to_pylist()
        for k in np.unique(text).tolist():
            at = slice(bounds[k], bounds[k + 1])
            before = [(s["first"], s["end"]) for s in spans[k]]
            spans[k] = [{"first": a, "end": b} for a, b in merge([*before, *zip(first[at].tolist(), end[at].tolist())])]
            items[k] = sorted(set(items[k]).union(*(phrases.items[w] for w in set(window[at].tolist()))))
        new = {
            "n_words": pa.array(map(len, texts), pa.int64()),
            "spans": pa.array(spans, pa.list_(span)),
            "items": pa.array(items, pa.list_(pa.string())),
        }
        return pa.RecordBatch.from_arrays([new.get(n, docs.column(k)) for k, n in enumerate(names)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, size = [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            for text in batch.column(names.index(text_col)):
                words = words_of(text.as_py())
                texts.append(np.fromiter(map(phrases.words.get, words, repeat(1)), np.int64, len(words)))
                size += len(words)
            if size > shard_words:
                yield shard(held, texts)
                held, texts, size = [], [], 0
        if held:
            yield shard(held, texts)

    return run


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, most_words: int) -> Iterator[list[tuple]]:
    """The items' words in blocks with up to about ``most_words`` windows, so a benchmark of any size passes through.

    A longer item is cut into parts that overlap, so that they have the same windows.
    """
    block, size = [], 0
    for name, text in benchmark.select(id_col, text_col).toLocalIterator():
        words = words_of(text)
        for low in range(0, max(1, len(words) - window + 1), most_words):
            block.append((name, words[low : low + most_words + window - 1]))
            size += len(block[-1][1])
            if size >= most_words:
                yield block
                block, size = [], 0
    if block:
        yield block


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
    window: int = WINDOW, shard_words: int = 2_000_000, block_words: int = 200_000,
) -> DataFrame:
    """``docs`` with ``n_words, n_hit, spans, items``.

    Words are compared with A to Z in lower case. A word is hit if it lies in an
    occurrence of ``window`` consecutive words of an item, or of all words of a
    shorter item. ``spans`` are the stretches of hit words (``first``, ``end``
    exclusive, in words), ``n_hit`` is their total, and ``items`` lists the items
    that occur, as sorted strings. Texts without words, null ones included, have
    no hits, and items without words don't occur; the hits of an item without id
    count, but it isn't listed. Columns of ``docs`` with the names of new ones are
    replaced. Repeated rows are each searched, and an empty table gives an empty result.

    Benchmarks of more than ``block_words`` words are searched block by block, which
    bounds what a worker holds of them, about 100 MB for a block.
    """
    docs = docs.drop("n_words", "n_hit", "spans", "items").withColumns({
        "n_words": F.lit(0).cast("long"),
        "spans": F.array().cast("array<struct<first: long, end: long>>"),
        "items": F.array().cast("array<string>"),
    })
    # Without items, one pass over the documents still counts their words.
    for items in item_blocks(benchmark, item_col, "text", window, block_words) if benchmark.head(1) else [[]]:
        docs = docs.mapInArrow(_find(phrases_of(items, window), docs.columns, text_col, shard_words), docs.schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return docs.withColumn("n_hit", hit)


def contaminated(n_words: Column, n_hit: Column) -> Column:
    """A text is contaminated if at least a twentieth of its words are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
