"""Flow through the code graph: what parameters can reach, and which functions depend on which."""

from __future__ import annotations

import ast
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegraph import session
from codegraph.operators import graph, reach
from codegraph.operators.syntax import COLUMNS, syntax_rows

#: Fields in which an assigning node holds the names that it sets, and the values that they get.
TARGETS, VALUES = {"targets", "target", "optional_vars"}, {"value", "iter", "context_expr"}
ASSIGNING = {name for name in dir(ast) if TARGETS.intersection(getattr(getattr(ast, name), "_fields", None) or ())}
NAMES = pa.schema([
    ("file_id", pa.string()), ("id", pa.string()), ("type", pa.string()), ("variable", pa.string()), ("name", pa.string()),
    ("defines", pa.bool_()), ("set_by", pa.list_(pa.string())), ("gives_to", pa.list_(pa.string())), ("passed_to", pa.list_(pa.string())),
])


def name_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The variables of a file's syntax rows, with the assignments and calls that hold each; and its calls.

    A variable is a name in a scope. Parents come before their children, so what holds
    a node is what holds its parent, and perhaps the parent.
    """
    holders: dict[str, tuple] = {}
    for row in rows:
        node = dict(zip(COLUMNS, row))
        if node["error_type"]:
            continue
        kind, field, parent, held = node["parent_type"], node["field"], node["parent_id"], holders.get(node["parent_id"], ())
        if kind in ASSIGNING and field in TARGETS:
            held = (*held, (0, parent))
        elif kind in ASSIGNING and field in VALUES:
            held = (*held, (1, parent))
        elif kind == "Call" and field in ("args", "keywords"):
            held = (*held, (2, parent))
        holders[node["id"]] = held
        by_role = [[h for r, h in held if r == role] for role in range(3)]
        variable = f"{node['scope_id']}|{node['label']}"
        if node["type"] == "arg" or (node["type"] == "Name" and node["ctx"] in ("Store", "Load")):
            yield node["file_id"], node["id"], node["type"], variable, node["label"], node["ctx"] != "Load", *by_role
        if kind == "Call" and field == "func":
            callee = node["label"] if node["type"] in ("Name", "Attribute") else graph.DYNAMIC_CALLEE
            yield node["file_id"], parent, "Call", None, callee, False, [], [], []


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in zip(*(column.to_pylist() for column in batch.columns)):
            rows = list(name_rows(syntax_rows(*file)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), NAMES)], schema=NAMES)


def names_in_context(texts: DataFrame) -> DataFrame:
    """Variables and calls of ``file_id, rel_path, file_hash, text``; files that don't parse have none."""
    types = {pa.string(): "string", pa.bool_(): "boolean", pa.list_(pa.string()): "array<string>"}
    return texts.select("file_id", "rel_path", "file_hash", "text").mapInArrow(_names, ", ".join(f"{f.name} {types[f.type]}" for f in NAMES))


def parameter_flow(names: DataFrame) -> DataFrame:
    """``param_id, callee, file_id, name, n_calls, steps``: the calls that each parameter can enter.

    It enters a call directly, or through variables that are set to a value with it in.
    The order of statements doesn't matter. All definitions of a variable reach the same
    uses, so the search goes from variable to variable.
    """
    gives = names.filter("NOT defines").select(F.col("variable").alias("src"), F.explode("gives_to").alias("by"))
    sets = names.filter("defines").select(F.col("variable").alias("dst"), F.explode("set_by").alias("by"))
    params = names.filter("type = 'arg'").select(F.col("id").alias("param_id"), "file_id", "name", F.col("variable").alias("src"))
    itself = params.select("src", F.col("src").alias("dst"), F.lit(0).alias("steps")).distinct()
    calls = names.filter("type = 'Call'").select(F.col("id").alias("call_id"), F.col("name").alias("callee"))
    enters = names.filter("NOT defines").select(F.col("variable").alias("dst"), F.explode("passed_to").alias("call_id")).distinct()
    reached = reach.reachable(gives.join(sets, "by").select("src", "dst")).unionByName(itself)
    return params.join(reached, "src").join(enters.join(calls, "call_id"), "dst").groupBy("param_id", "callee", "file_id", "name").agg(
        F.count_distinct("call_id").alias("n_calls"), F.min("steps").cast("int").alias("steps")
    )


def function_calls(syn: DataFrame) -> DataFrame:
    """``src, dst``: which function calls which, as ids of first definitions, across files where a name has one definition.

    A call belongs to the nearest function around it; calls outside any function don't count.
    """
    functions = graph.function_defs(syn).select("file_id", "name", "fn_id")
    around = syn.filter(F.col("type").isin(*graph.FUNCTION_TYPES)).select(F.col("id").alias("scope_id"), F.col("label").alias("name"))
    sites = syn.filter((F.col("field") == "func") & (F.col("parent_type") == "Call") & F.col("type").isin("Name", "Attribute"))
    calls = (
        sites.select("file_id", "scope_id", F.col("label").alias("callee")).distinct().join(around, "scope_id")
        .join(functions.withColumnRenamed("fn_id", "src"), ["file_id", "name"]).select("file_id", "callee", "src").distinct()
    )
    here = functions.select("file_id", F.col("name").alias("callee"), F.col("fn_id").alias("here"))
    anywhere = functions.groupBy(F.col("name").alias("callee")).agg(F.min("fn_id").alias("elsewhere"), F.count("*").alias("n")).filter("n = 1")
    resolved = calls.join(here, ["file_id", "callee"], "left").join(anywhere, "callee", "left")
    return resolved.select("src", F.coalesce("here", "elsewhere").alias("dst")).filter("dst IS NOT NULL").distinct()


def function_impact(syn: DataFrame) -> DataFrame:
    """``file_id, name, callers, dependents, recursive``: how many functions a change of each one can touch.

    Functions that call each other in a cycle have the same dependents, so each cycle is
    one node of the search, which then costs no pairs within it.
    """
    calls = session.materialize(function_calls(syn), "calls")
    cycles = session.materialize(reach.cycles(calls), "cycles")
    sizes = cycles.groupBy("cycle").agg(F.count("*").alias("size"))
    in_cycle = lambda end: cycles.select(F.col("node").alias(end), F.col("cycle").alias(f"{end}_cycle"))
    between = calls.join(in_cycle("src"), "src", "left").join(in_cycle("dst"), "dst", "left").select(
        F.coalesce("src_cycle", "src").alias("src"), F.coalesce("dst_cycle", "dst").alias("dst")
    ).filter("src != dst")
    before = reach.reachable(between).join(sizes.withColumnRenamed("cycle", "src"), "src", "left").groupBy(F.col("dst").alias("cycle")).agg(
        F.sum(F.coalesce("size", F.lit(1))).alias("before")
    )
    direct = calls.groupBy(F.col("dst").alias("fn_id")).agg(F.count("*").alias("callers"), F.max(F.col("src") == F.col("dst")).alias("calls_itself"))
    functions = (
        graph.function_defs(syn).join(cycles.withColumnRenamed("node", "fn_id"), "fn_id", "left")
        .withColumn("cycle", F.coalesce("cycle", "fn_id")).join(sizes, "cycle", "left").join(before, "cycle", "left").join(direct, "fn_id", "left")
        .withColumn("recursive", F.coalesce(F.col("size") > 1, F.lit(False)) | F.coalesce("calls_itself", F.lit(False)))
    )
    return functions.select(
        "file_id", "name", F.coalesce("callers", F.lit(0)).alias("callers"),
        (F.coalesce("before", F.lit(0)) + F.when(F.col("recursive"), F.coalesce("size", F.lit(1))).otherwise(0)).alias("dependents"), "recursive",
    )
