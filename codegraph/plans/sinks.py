"""Writing the stores: a property-graph store and a document store.

With a connection URL the Spark connector of the target database is used
(``codegraph.sources.connectors``). Without one the same upserts go to
keyed Parquet stores, which is also how the jobs run where no database is
reachable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegraph import session
from codegraph.operators import events as ev
from codegraph.plans.store import Stores
from codegraph.sources import connectors, tables
from codegraph.streaming import ingest


def graph_store_write(spark: SparkSession, base: str, url: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Upsert nodes, then relationships, by id; rejected records go to dead letters.

    Returns one row per written table with its row count.
    """
    s = Stores(spark, base)
    nodes = s.all_nodes()
    edges = s.edges.drop("last_seq")
    log = tables.cpg_events(spark, base).filter(F.col("topic").isin(tables.TOPIC_NODES, tables.TOPIC_EDGES))
    dead = ev.dead_letters(log)
    out = out_dir or session.work_dir(spark, "graph_store")
    if url is not None:
        connectors.graph_node_writer(nodes.filter(~F.col("placeholder")).drop("placeholder", "last_seq"), url).save()
        connectors.graph_edge_writer(edges, url).save()
    else:
        nodes.write.mode("overwrite").parquet(os.path.join(out, "nodes"))
        edges.write.mode("overwrite").parquet(os.path.join(out, "edges"))
    dead.write.mode("overwrite").parquet(os.path.join(out, "dead_letters"))
    parts = []
    for name in ("nodes", "edges", "dead_letters"):
        p = os.path.join(out, name)
        if url is not None and name != "dead_letters":
            continue
        parts.append(spark.read.parquet(p).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table"), "rows"))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def document_store_write(spark: SparkSession, base: str, uri: str | None = None, database: str = "cpg", collection: str = "file_metadata", out_dir: str | None = None) -> DataFrame:
    """Upsert metadata documents keyed by file_id, keeping each document's identity.

    Without a URI the metadata stream is ingested into the Parquet document
    store (``created_seq`` is the stable identity) and the store is returned.
    """
    out = out_dir or session.work_dir(spark, "document_store")
    docs = ingest.ingest_metadata(spark, tables.table_path(base, "cpg_events"), out)
    if uri is not None:
        connectors.document_writer(docs, uri, database, collection).save()
    return docs
