"""Byte-level BPE token counts from distinct pre-tokens.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then splits
each of them into pieces, independent of its neighbours. A corpus repeats its
pre-tokens, so pieces are counted once per distinct pre-token and a document's
tokens are the sum over its pre-token frequencies; token ids never exist.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegraph import session

#: How byte-level BPE vocabularies of this family cut a text into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A token id in encoded texts: little-endian, unsigned.
ID = np.dtype("<u4")

#: Longer pre-tokens are joined however frequent they are, so the shared table has a bounded size.
COMMON_BYTES = 100


def read_tokenizer(path: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer's JSON file. A relative path starts from ``$TOKENIZER_DIR``."""
    if not os.path.isabs(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load_tokenizer(spec: str):
    """The tokenizer of a JSON text, once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(spec)


@lru_cache(maxsize=2)
def splitter(spec: str) -> Callable[[str], list[str]]:
    """A function that cuts a text into pre-tokens; added tokens stay whole."""
    config = json.loads(spec)
    pre = config["pre_tokenizer"] or {}
    if pre.get("type") != "ByteLevel" or pre["add_prefix_space"] or not pre["use_regex"] or config["normalizer"]:
        raise ValueError("only plain byte-level BPE tokenizers can be counted by pre-token")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"]):
        raise ValueError("added tokens that take in their surroundings aren't supported")
    pieces = regex.compile(SPLIT).findall
    added = sorted((t["content"] for t in config["added_tokens"]), key=len, reverse=True)
    if not added:
        return pieces
    whole = regex.compile("(" + "|".join(map(regex.escape, added)) + ")")

    def split(text: str) -> list[str]:
        if not whole.search(text):
            return pieces(text)
        parts = whole.split(text)
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else pieces(part))]

    return split


def _splits_at_space(tokenizer) -> bool:
    """Whether white space only separates words, so that a word's ids don't depend on what surrounds it."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return ids("a, b\n  c") == ids("a,") + ids("b") + ids("c")


@lru_cache(maxsize=2)
def encoder(spec: str, most: int = 1_000_000) -> Callable[[list[str]], Iterator[bytes]]:
    """A function from texts to their ids as little-endian unsigned 32-bit numbers.

    There is one per Python worker. It keeps the ids of up to ``most`` distinct pieces
    of text from one task to the next, and starts again when there are more.
    """
    tokenizer, known = load_tokenizer(spec), {}
    # Bytes split at ASCII white space alone; other separators stay within a word and are left to the tokenizer.
    split = (lambda text: text.encode().split()) if _splits_at_space(tokenizer) else splitter(spec)

    def encode(texts: list[str]) -> Iterator[bytes]:
        cut = [split(t) for t in texts]
        new = list(set().union(*cut).difference(known))
        if len(known) + len(new) > most:
            known.clear()
            new = list(set().union(*cut))
        words = [w if isinstance(w, str) else w.decode() for w in new]
        for word, found in zip(new, tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            known[word] = np.array(found.ids, ID).tobytes()
        for pieces in cut:
            yield b"".join(map(known.__getitem__, pieces))

    return encode


def _frequencies(spec: str, most: int = 300_000):
    """Map texts to pre-tokens with their number, summed up to ``most`` entries at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = splitter(spec), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"pretoken": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())}
            )

        for batch in batches:
            for text in batch.column(0):
                seen.update(split(text.as_py() or ""))
                if len(seen) > most:
                    yield rows()
                    seen.clear()
        yield rows()

    return run


def _count_pieces(spec: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(spec)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column("pretoken").to_pylist(), add_special_tokens=False)
            yield batch.append_column("n_pieces", pa.array(map(len, found), pa.int64()))

    return run


def _per_document(spec: str, common: dict[str, int]):
    """One row per document: tokens of its common pre-tokens, and the frequencies of the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, row = splitter(spec), TaskContext.get().partitionId() << 33
        for batch in batches:
            n_bytes, n_common, rest = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                pretokens = split(text)
                counts = list(map(common.get, pretokens))
                n_bytes.append(len(text.encode()))
                n_common.append(sum(filter(None, counts)))
                rest.append(list(Counter(p for p, n in zip(pretokens, counts) if n is None).items()))
            rows = pa.array(range(row, row + len(rest)), pa.int64())
            row += len(rest)
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column("id"), pa.array(n_bytes, pa.int64()), pa.array(n_common, pa.int64()),
                 pa.array(rest, pa.map_(pa.string(), pa.int64()))],
                ["row", "id", "n_bytes", "n_common", "rest"],
            )

    return run


def token_counts(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", n_common: int = 200_000
) -> DataFrame:
    """One row per document: ``id_col, n_bytes, n_tokens``.

    ``tokenizer`` is the text of the tokenizer's JSON file. Null texts are empty
    and have no tokens; repeated rows are each counted, null ids stay null, and
    other columns of ``docs`` are ignored.

    The ``n_common`` most frequent pre-tokens of up to ``COMMON_BYTES`` bytes, which
    make up nearly all text, travel to the tasks as a table of that bounded size;
    the others are joined. The parameter changes the work, not the result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = session.materialize(
        docs.select(text_col).mapInArrow(_frequencies(tokenizer), "pretoken string, n long")
        .groupBy("pretoken").agg(F.sum("n").alias("n"))
        .mapInArrow(_count_pieces(tokenizer), "pretoken string, n long, n_pieces long"),
        "pretoken-pieces",
    )
    short = pieces.filter(F.octet_length("pretoken") <= COMMON_BYTES)
    top = short.orderBy(F.desc("n"), "pretoken").limit(n_common).select("pretoken", "n_pieces")
    common = dict(map(tuple, top.collect()))
    rows = session.materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _per_document(tokenizer, common),
            f"row long, id {id_type}, n_bytes long, n_common long, rest map<string, long>",
        ),
        "document-pretokens",
    )
    rest = (
        rows.select("row", F.explode("rest").alias("pretoken", "n"))
        .join(pieces.select("pretoken", "n_pieces"), "pretoken")
        .select("row", F.lit(None).cast(id_type).alias("id"), F.lit(None).cast("long").alias("n_bytes"),
                (F.col("n") * F.col("n_pieces")).alias("n_tokens"))
    )
    return (
        rows.select("row", "id", "n_bytes", F.col("n_common").alias("n_tokens"))
        .unionByName(rest)
        .groupBy("row")
        .agg(F.max("id").alias(id_col), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
        .drop("row")
    )
