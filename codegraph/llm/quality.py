"""Quality classifier: gradient-boosted trees over statistics of a document's text.

Training bins every statistic into a histogram and grows small complete trees on
a bounded sample of labelled rows. A model is a few arrays, so a task scores a
whole batch of documents with array operations, one step per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Classes of bytes whose shares describe a text.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\v\f",
    "line": b"\n",
    "stop": b".,;:",
    "loud": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "quote": b"\"'()-",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = [
    *CLASSES, "log_bytes", "word_bytes", "distinct_words", "repeated_next", "short_words", "marked_words",
    "distinct_lines", "line_words", "longest_word", "common_pair",
]
_MEMBER = np.zeros((256, len(CLASSES)))
for _k, _members in enumerate(CLASSES.values()):
    _MEMBER[list(_members), _k] = 1


def text_statistics(text: str | None) -> np.ndarray:
    """The statistics of a whole text, in the order of ``STATISTICS``; null counts as empty."""
    raw = (text or "").encode()
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _MEMBER / max(len(raw), 1)
    words, lines = raw.split(), raw.split(b"\n")
    n = max(len(words), 1)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    marks = CLASSES["symbol"] + CLASSES["loud"]
    return np.array([
        *shares,
        np.log1p(len(raw)),
        sizes.mean() if words else 0,
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        (sizes < 3).sum() / n,
        sum(w[-1] in marks for w in words) / n,
        len(set(lines)) / len(lines),
        n / len(lines),
        min(sizes.max(), 1000) if words else 0,
        1 - len(set(zip(words, words[1:]))) / n,
    ])


@dataclass(frozen=True)
class Forest:
    """Complete trees of one depth, flattened: inner nodes in level order, then leaves."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; above it, a row goes right
    leaf: np.ndarray  # trees x leaves
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.bias), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(
    x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64, ridge: float = 5.0
) -> Forest:
    """Boost trees on the logistic loss. Without rows, or with one label, every score is that share of label 1."""
    inner = 2**depth - 1
    mean = float(np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6))
    bias = float(np.log(mean / (1 - mean)))
    if len(np.unique(y)) < 2:
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), bias)
    n, width = x.shape
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(width)], 1)
    total = np.full(n, bias)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = y - p, p * (1 - p)
        node, feature, threshold = np.zeros(n, int), np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            base = (node - first) * bins
            best = np.zeros(nodes)
            for f in range(width):
                at = base + binned[:, f]
                g, h = (np.bincount(at, v, nodes * bins).reshape(nodes, bins).cumsum(1) for v in (gradient, hessian))
                left, right = g[:, :-1] ** 2 / (h[:, :-1] + ridge), (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + ridge)
                gain = left + right - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                cut = gain.argmax(1)
                better = gain[np.arange(nodes), cut] > best + 1e-9
                best[better] = gain[better, cut[better]]
                feature[first : first + nodes][better] = f
                threshold[first : first + nodes][better] = edges[cut[better], f]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, hessian))
        leaf = rate * g / (h + ridge)
        total += leaf[node - inner]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return Forest(np.array(features), np.array(thresholds), np.array(leaves), bias)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> Forest:
    """Fit on at most ``most_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``id_col`` and ``label`` (0 or 1). Rows without id or label
    don't count. Only the sample's statistics reach the driver.
    """
    sample = (
        labels.filter(F.col(id_col).isNotNull() & F.col("label").isNotNull()).select(id_col, "label")
        .orderBy(F.xxhash64(id_col), "label").limit(most_rows)
    )

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t.as_py()).tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "statistics"]
            )

    joined = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col)
    rows = sorted(
        joined.select(F.col("label").cast("double").alias("label"), "text")
        .mapInArrow(statistics, "label double, statistics array<double>").collect()
    )
    return fit_forest(
        np.array([r["statistics"] for r in rows]).reshape(len(rows), len(STATISTICS)), np.array([r["label"] for r in rows])
    )


def score(docs: DataFrame, forest: Forest, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, from the whole text alone.

    Null and empty texts have a score too. A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    names, at = docs.columns, docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([text_statistics(t.as_py()) for t in batch.column(at)]).reshape(batch.num_rows, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(x))], [*names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def held_out(id_col: Column) -> Column:
    """Whether a row is kept from training, to measure the classifier on: a quarter of all ids."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 4 == 2, F.lit(False))
