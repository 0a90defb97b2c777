"""What can be reached in a graph that no single task holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegraph import session


def reachable(edges: DataFrame) -> DataFrame:
    """``src, dst, steps``: every pair joined by a path, and the fewest edges of one.

    A node reaches itself only if it lies on a cycle. Rows with a null end are left out.

    Each round appends known paths to those that the last round found, which doubles
    the length that is covered: a chain of a thousand edges takes ten rounds. A pair is
    found in the first round that covers its shortest path, so it never changes, and
    cycles end because they lead to known pairs only.
    """
    new = session.materialize(
        edges.select("src", "dst", F.lit(1).alias("steps")).filter("src IS NOT NULL AND dst IS NOT NULL").distinct(), "paths"
    )
    found = [new]
    while not new.isEmpty():
        known = reduce(DataFrame.unionByName, found)
        further = known.select(F.col("src").alias("dst"), F.col("dst").alias("end"), F.col("steps").alias("more"))
        longer = new.join(further, "dst").groupBy("src", F.col("end").alias("dst")).agg(F.min(F.col("steps") + F.col("more")).alias("steps"))
        new = session.materialize(longer.join(known.select("src", "dst"), ["src", "dst"], "left_anti"), "paths")
        found.append(new)
    return reduce(DataFrame.unionByName, found)


def _least_linked(edges: DataFrame) -> DataFrame:
    """``node, before, after``: the least node that leads to each node, and the least that it leads to, itself included.

    Each turn also takes what is known of the least node so far, so long paths need few turns.
    """
    links = edges.select(F.lit("before").alias("way"), "src", "dst").unionByName(
        edges.select(F.lit("after").alias("way"), F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    nodes = links.select("way", F.explode(F.array("src", "dst")).alias("node")).distinct()
    known, moved = nodes.withColumn("least", F.col("node")), True
    while moved:
        over_links = links.join(known.withColumnRenamed("node", "src"), ["way", "src"]).select("way", F.col("dst").alias("node"), "least")
        of_least = known.select("way", F.col("node").alias("at"), F.col("least").alias("further")).filter("further < at")
        over_least = known.withColumnRenamed("least", "at").join(of_least, ["way", "at"]).select("way", "node", F.col("further").alias("least"))
        seen = known.select("way", "node", "least", F.col("least").alias("last")).unionByName(
            over_links.unionByName(over_least), allowMissingColumns=True
        )
        turn = session.materialize(seen.groupBy("way", "node").agg(F.min("least").alias("least"), F.max("last").alias("last")), "least-linked")
        known, moved = turn.drop("last"), not turn.filter("least < last").isEmpty()
    side = lambda way: F.min(F.when(F.col("way") == way, F.col("least"))).alias(way)
    return known.groupBy("node").agg(side("before"), side("after"))


def cycles(edges: DataFrame) -> DataFrame:
    """``node, cycle``: the strongly connected components of ``edges (src, dst)``, each named by its least node.

    Nodes on no cycle are left out or alone in theirs. Rows with a null end are ignored.

    Nodes whose least linked node is the same in both directions are a component. All
    others keep only edges between nodes that agree in both, as no cycle has another. Each
    round so splits the rest; with ids in random order, such as digests, few rounds do.
    """
    left = session.materialize(edges.select("src", "dst").filter("src != dst").distinct(), "edges")
    found = [left.select(F.col("src").alias("node"), F.col("src").alias("cycle")).limit(0)]
    while not left.isEmpty():
        # An edge from where nothing leads, or to where nothing goes on, is on no cycle.
        inner = left.join(left.select(F.col("dst").alias("src")), "src", "left_semi").join(left.select(F.col("src").alias("dst")), "dst", "left_semi")
        inner = session.materialize(inner.select("src", "dst"), "edges")
        ends = session.materialize(_least_linked(inner), "ends")
        found.append(ends.filter("before = after").select("node", F.col("before").alias("cycle")))
        rest = ends.filter("before != after")
        left = session.materialize(
            inner.join(rest.withColumnRenamed("node", "src"), "src").join(rest.withColumnRenamed("node", "dst"), ["dst", "before", "after"])
            .select("src", "dst"),
            "edges",
        )
    return reduce(DataFrame.unionByName, found)
