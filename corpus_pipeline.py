"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept and returns a table of documents; the
last one returns the sequences. Every result is written as Parquet and read back,
so a stage that fails can run again from its input. Null texts count as empty ones, extra
columns stay, and an empty table passes through every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegraph import session
from codegraph.llm import decontamination, exact_dedup, near_duplicates, packing, quality, queries, tokens
from codegraph.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Every row is judged by its text alone, repeated ones and those without an id too.
    Without any label all scores are even, which is too low to stay.
    """
    model = queries.quality_model(docs, read_table(spark, base, "labels"))
    return quality.score(docs, model).filter(F.col("score") >= queries.ACCEPTED_QUALITY).select(docs.columns)


def keep_one(docs: DataFrame, find: Callable[..., DataFrame], group: str) -> DataFrame:
    """Of each ``group`` that ``find`` gives to rows, the row with the smallest id.

    Rows are told apart by a key of their own, so of rows that repeat an id only one
    stays. A row without an id stays if no row of its group has one.
    """
    # Written once, so that every later read sees the same keys.
    rows = session.materialize(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    groups = find(rows, id_col="row_key").select("row_key", F.col(group).alias("group"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("group").agg(F.min_by("row_key", order).alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts; see ``keep_one``."""
    return keep_one(docs, exact_dedup.exact_duplicates, "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each class of near duplicates; see ``keep_one``."""
    return keep_one(docs, near_duplicates.near_duplicates, "class_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that don't repeat the benchmark. Texts without words repeat nothing, and rows that repeat are each judged."""
    found = decontamination.find_contamination(docs, read_table(spark, base, "benchmark"))
    return found.filter(~decontamination.contaminated(F.col("n_words"), F.col("n_hit"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences of the remaining documents. An empty text is its end marker alone."""
    return packing.pack_documents(docs, tokens.read_tokenizer(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in ``base`` and return the last one's result."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = session.materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
