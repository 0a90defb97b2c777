"""Graph build jobs: parse a snapshot once and derive nodes, edges, metadata
and the parse-error quarantine from its syntax rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegraph import session
from codegraph.operators import discovery, graph, syntax
from codegraph.sources import tables


class ParsedSnapshot:
    """Texts, syntax rows and parse errors of the included files of one snapshot.

    The parsed rows (syntax rows and parse errors together) are written once when
    several outputs need them, so a job parses the corpus a single time.
    """

    def __init__(self, files: DataFrame, reuse: bool):
        self.texts = discovery.decoded_text(files)
        rows = syntax.extract_syntax(self.texts.repartition("file_id"))  # parsing outweighs the shuffle
        if reuse:
            rows = session.materialize(rows)
        self.rows = rows
        self.syn = syntax.nodes_only(rows)
        self.errors = syntax.errors_only(rows)

    def loc(self) -> DataFrame:
        return discovery.file_loc_of(self.texts)

    def nodes(self) -> DataFrame:
        return graph.graph_nodes(self.syn)

    def edges(self) -> DataFrame:
        return graph.graph_edges(self.syn)

    def metadata(self) -> DataFrame:
        return graph.file_metadata(self.syn, self.loc())


def parse_snapshot(spark: SparkSession, base: str, snapshot: int = 1, reuse: bool = True) -> ParsedSnapshot:
    return ParsedSnapshot(tables.source_files(spark, base, snapshot), reuse)


def parse_files(files: DataFrame, reuse: bool = True) -> ParsedSnapshot:
    return ParsedSnapshot(files, reuse)


def _prepared(spark: SparkSession, base: str, snapshot: int) -> DataFrame:
    return parse_snapshot(spark, base, snapshot, reuse=False).syn


def syntax_node_counts(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.syntax_node_counts(_prepared(spark, base, snapshot))


def parse_errors(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return parse_snapshot(spark, base, snapshot, reuse=False).errors


def graph_nodes(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return parse_snapshot(spark, base, snapshot).nodes()


def graph_edges(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return parse_snapshot(spark, base, snapshot).edges()


def ast_edges(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.ast_edges(_prepared(spark, base, snapshot))


def cfg_edges(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.cfg_edges(parse_snapshot(spark, base, snapshot).syn)


def dfg_edges(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.dfg_edges(parse_snapshot(spark, base, snapshot).syn)


def call_edges(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.call_edges(graph.resolved_calls(parse_snapshot(spark, base, snapshot).syn))


def external_symbols(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.external_symbols(graph.resolved_calls(parse_snapshot(spark, base, snapshot).syn))


def link_external_symbols(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    """Resolve what each file leaves open to functions defined elsewhere in the corpus."""
    return graph.link_external_symbols(parse_snapshot(spark, base, snapshot).syn)


def function_table(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.function_table(_prepared(spark, base, snapshot))


def call_sites_by_callee(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.call_sites_by_callee(parse_snapshot(spark, base, snapshot).syn)


def definition_counts(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.definition_counts(_prepared(spark, base, snapshot))


def file_imports(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.file_imports(_prepared(spark, base, snapshot))


def package_usage(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    """Take stock of the packages that the corpus imports."""
    return graph.package_usage(_prepared(spark, base, snapshot))


def cfg_edge_counts(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.cfg_edge_counts(parse_snapshot(spark, base, snapshot).syn)


def dataflow_pair_counts(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    return graph.dataflow_pair_counts(parse_snapshot(spark, base, snapshot).syn)


def file_metadata_from_source(spark: SparkSession, base: str, snapshot: int = 1, out_dir: str | None = None) -> DataFrame:
    meta = parse_snapshot(spark, base, snapshot).metadata()
    out = out_dir or session.work_dir(spark, "file_metadata")
    meta.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def write_graph(parsed: ParsedSnapshot, out_dir: str) -> dict[str, str]:
    """Write nodes, edges, file_metadata and parse_errors below ``out_dir``."""
    outs = {name: os.path.join(out_dir, name) for name in ("nodes", "edges", "file_metadata", "parse_errors")}
    parsed.nodes().write.mode("overwrite").parquet(outs["nodes"])
    parsed.edges().write.mode("overwrite").parquet(outs["edges"])
    parsed.metadata().write.mode("overwrite").parquet(outs["file_metadata"])
    parsed.errors.write.mode("overwrite").parquet(outs["parse_errors"])
    return outs


def build_summary(spark: SparkSession, files: DataFrame, outs: dict[str, str]) -> DataFrame:
    """Per included file: status and its node and edge counts in the written tables."""
    inc = discovery.manifest(files).select("file_id", "rel_path")
    errs = spark.read.parquet(outs["parse_errors"]).select("file_id", F.lit(True).alias("_err"))
    n = spark.read.parquet(outs["nodes"]).groupBy("file_id").agg(F.count(F.lit(1)).cast("long").alias("nodes"))
    e = spark.read.parquet(outs["edges"]).groupBy("file_id").agg(F.count(F.lit(1)).cast("long").alias("edges"))
    j = inc.join(errs, "file_id", "left").join(n, "file_id", "left").join(e, "file_id", "left")
    err = F.col("_err").isNotNull()
    return j.select(
        "file_id",
        "rel_path",
        F.when(err, "error").otherwise("parsed").alias("status"),
        F.when(err, F.lit(None)).otherwise(F.coalesce("nodes", F.lit(0))).cast("long").alias("nodes"),
        F.when(err, F.lit(None)).otherwise(F.coalesce("edges", F.lit(0))).cast("long").alias("edges"),
    )


def build_code_graph(spark: SparkSession, base: str, snapshot: int = 1, out_dir: str | None = None) -> DataFrame:
    """Parse every included file of a snapshot and write the four graph tables.

    Returns one row per included file with its status and element counts.
    """
    files = tables.source_files(spark, base, snapshot)
    parsed = parse_files(files)
    outs = write_graph(parsed, out_dir or session.work_dir(spark, "graph"))
    return build_summary(spark, files, outs)


def reparse_requested_files(spark: SparkSession, base: str, snapshot: int = 2, out_dir: str | None = None) -> DataFrame:
    """Parse again only the included files named exactly by re-parse requests.

    Writes the four graph tables for those files and returns their status
    and element counts; other files are not read past the scan's filter.
    """
    files = tables.source_files(spark, base, snapshot)
    chosen = discovery.selected_for_reparse(files, tables.reparse_requests(spark, base)).select("rel_path")
    subset = files.join(chosen, "rel_path", "left_semi")
    outs = write_graph(parse_files(subset), out_dir or session.work_dir(spark, "reparse"))
    return build_summary(spark, subset, outs)
