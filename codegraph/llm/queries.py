"""The operators applied to a corpus folder with the tables ``{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegraph import session
from codegraph.llm import decontamination, exact_dedup, filter_audit, harmonic_packing, line_dedup, near_duplicates, packing, quality, secret_scan, sharding, tokens, warc
from codegraph.sources.tables import read_table

SHARDS = 24
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 512
ACCEPTED_QUALITY = 0.7


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Deal all documents to 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = sharding.shard_rows(docs, F.col("doc_id"), SHARDS, ties=["doc_id", "text_crc32"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def deduplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Tell for every document which row of its exact copies stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base, "documents"))


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"), tokens.read_tokenizer(), SEQUENCE_TOKENS)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Forest:
    """The quality classifier, trained without the held-out quarter of the labels."""
    known = labels.filter(~quality.held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality.train(docs, known)


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score every document for quality and predict its label."""
    docs = read_table(spark, base, "documents")
    scored = quality.score(docs.select("doc_id", "text"), quality_model(docs, read_table(spark, base, "labels")))
    return scored.select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED_QUALITY).cast("int").alias("predicted"),
    )


def join_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Give every document the class of its near duplicates and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def clean_pages(spark: SparkSession, base: str) -> DataFrame:
    """The text of every page without the lines that its host repeats."""
    pages = read_table(spark, base, "pages").select(
        F.col("page_id").alias("id"), line_dedup.host_of(F.col("url")).alias("host"), line_dedup.text_lines(F.col("html")).alias("lines")
    )
    return line_dedup.drop_repeated_lines(pages).withColumnRenamed("id", "page_id")


def find_benchmark_text(spark: SparkSession, base: str) -> DataFrame:
    """Tell for every document how many of its words repeat benchmark items."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def scan_secrets(spark: SparkSession, base: str) -> DataFrame:
    """List the secrets of every document: those of known form, and random tokens."""
    found = secret_scan.find_secrets(read_table(spark, base, "documents"))
    names = F.array(*map(F.lit, secret_scan.KINDS))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as WARC archives and report every record as read back."""
    pages = read_table(spark, base, "pages")
    folder = session.work_dir(spark, "warc")
    records = warc.read_archives(warc.write_archives(pages, folder), folder, payloads=False)
    page = lambda uri: F.regexp_extract(uri, "^<urn:x-page:(.*)>$", 1).try_cast(pages.schema["page_id"].dataType)
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "intact",
    )


def count_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Count the tokens of every document and mark those above 512."""
    counts = tokens.token_counts(read_table(spark, base, "documents"), tokens.read_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def audit_text_filters(spark: SparkSession, base: str) -> DataFrame:
    """Per language, what five filters on form and copies remove in every order, and which good texts that costs."""
    docs = read_table(spark, base, "documents").select(F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    docs = session.materialize(filter_audit.text_failures(docs), "text-failures")
    labels = read_table(spark, base, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    # Rows without id have no label, and would all meet in one task of the join.
    rows = docs.filter("id IS NOT NULL").join(labels, "id", "left").unionByName(docs.filter("id IS NULL"), allowMissingColumns=True)
    marks = {name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")}
    forms = ["short", "repetitive", "shouting", "symbols"]
    counts = filter_audit.count_copies(rows.withColumns(marks), ["part", *forms, *marks])
    counts = counts.withColumns({name: F.when(F.col(name), F.col("n")).otherwise(0) for name in marks})
    return filter_audit.audit_filters(counts, dict(zip("ABCDE", [*forms, "copy"])))


def pack_sequences_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens without padding, each task on its own."""
    return harmonic_packing.pack_documents(read_table(spark, base, "documents"), tokens.read_tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS)
