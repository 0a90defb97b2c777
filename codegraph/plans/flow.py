"""Jobs that follow values and calls through the graph of a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codegraph import session
from codegraph.operators import discovery, flow
from codegraph.plans import build
from codegraph.sources import tables


def parameter_flow(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    """Trace which calls each function parameter can reach, as in a search for unsafe inputs."""
    texts = discovery.decoded_text(tables.source_files(spark, base, snapshot)).repartition("file_id")
    return flow.parameter_flow(session.materialize(flow.names_in_context(texts), "names"))


def function_impact(spark: SparkSession, base: str, snapshot: int = 1) -> DataFrame:
    """Tell how many functions depend on each one, before someone changes it."""
    return flow.function_impact(build.parse_snapshot(spark, base, snapshot).syn)
