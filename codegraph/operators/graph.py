"""Relational graph construction from syntax rows.

Everything is a projection, filter, join or aggregate keyed by ``file_id`` (or by
ids that embed it), because no edge crosses files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegraph.functions import ids

# Statement-list fields whose neighbours are linked by sequential control flow.
BLOCK_FIELDS = ["body", "orelse", "finalbody"]
# Statements whose header links to the first statement of their body.
ENTRY_TYPES = ["If", "For", "While", "With", "Try", "FunctionDef", "AsyncFunctionDef"]
# Node types that define a function (and open a scope); classes do not.
FUNCTION_TYPES = ["FunctionDef", "AsyncFunctionDef"]
DYNAMIC_CALLEE = "<dynamic>"

NODE_COLUMNS = ["id", "type", "label", "code", "start_line", "end_line", "scope_id", "file_id", "rel_path", "file_hash"]
EDGE_COLUMNS = ["id", "type", "src_id", "dst_id", "field", "kind", "var", "callee", "file_id", "file_hash"]

# --- nodes -----------------------------------------------------------------


def syntax_nodes(syn: DataFrame) -> DataFrame:
    return syn.select(*NODE_COLUMNS)


def syntax_node_counts(syn: DataFrame) -> DataFrame:
    return syn.groupBy("file_id").agg(F.count(F.lit(1)).cast("long").alias("syntax_nodes")).select(
        "file_id", "syntax_nodes", (F.col("syntax_nodes") - 1).alias("ast_edges")
    )


# --- functions and calls -----------------------------------------------------


def function_defs(syn: DataFrame) -> DataFrame:
    """``file_id, name, fn_id, def_line, n_defs``: first definition per name wins."""
    fns = syn.filter(F.col("type").isin(*FUNCTION_TYPES))
    return fns.groupBy("file_id", F.col("label").alias("name")).agg(
        F.min_by(F.struct("id", "start_line"), "preorder").alias("_first"),
        F.count(F.lit(1)).cast("long").alias("n_defs"),
    ).select("file_id", "name", F.col("_first.id").alias("fn_id"), F.col("_first.start_line").alias("def_line"), "n_defs")


def function_table(syn: DataFrame) -> DataFrame:
    return function_defs(syn).select("file_id", "name", "def_line", "n_defs")


def call_sites(syn: DataFrame) -> DataFrame:
    """``file_id, file_hash, call_id, callee`` from the called-expression child of each Call."""
    callee = F.when(F.col("type").isin("Name", "Attribute"), F.col("label")).otherwise(F.lit(DYNAMIC_CALLEE))
    return syn.filter((F.col("field") == "func") & (F.col("parent_type") == "Call")).select(
        "file_id", "file_hash", F.col("parent_id").alias("call_id"), callee.alias("callee")
    )


def resolved_calls(syn: DataFrame) -> DataFrame:
    """Call sites with ``fn_id`` (null when unresolved) and ``def_line``."""
    fns = function_defs(syn).select("file_id", F.col("name").alias("callee"), "fn_id", "def_line")
    return call_sites(syn).join(fns, ["file_id", "callee"], "left")


def call_sites_by_callee(syn: DataFrame) -> DataFrame:
    calls = call_sites(syn).groupBy("file_id", "callee").agg(F.count(F.lit(1)).cast("long").alias("n_calls"))
    fns = function_defs(syn).select("file_id", F.col("name").alias("callee"), "def_line")
    return calls.join(fns, ["file_id", "callee"], "left").select(
        "file_id",
        "callee",
        "n_calls",
        F.col("def_line").isNotNull().alias("resolved"),
        F.col("def_line").cast("int").alias("target_line"),
    )


def external_symbols(resolved: DataFrame) -> DataFrame:
    """One synthetic node per unresolved callee per file."""
    unresolved = resolved.filter(F.col("fn_id").isNull()).select("file_id", "callee").distinct()
    return unresolved.select(
        ids.external_symbol_id("file_id", "callee").alias("id"),
        "file_id",
        F.lit("ExternalSymbol").alias("type"),
        F.col("callee").alias("label"),
        F.lit("").alias("code"),
        F.lit(None).cast("int").alias("start_line"),
        F.lit(None).cast("int").alias("end_line"),
        F.col("file_id").alias("scope_id"),
    )


def link_external_symbols(syn: DataFrame) -> DataFrame:
    """``id, file_id, label, candidates, status, target_id`` per external symbol.

    ``candidates`` counts the files that define a function of the symbol's name. A
    symbol with one candidate is linked to the definition that calls resolve to there.
    """
    functions = function_defs(syn).groupBy(F.col("name").alias("label")).agg(F.count("*").alias("n"), F.min("fn_id").alias("fn_id"))
    found = external_symbols(resolved_calls(syn)).join(functions, "label", "left")
    status = F.when(F.col("n") == 1, "linked").when(F.col("n") > 1, "ambiguous").otherwise("unknown")
    return found.select(
        "id", "file_id", "label", F.coalesce("n", F.lit(0)).cast("long").alias("candidates"), status.alias("status"),
        F.when(F.col("n") == 1, F.col("fn_id")).alias("target_id"),
    )


def call_edges(resolved: DataFrame) -> DataFrame:
    dst = F.coalesce(F.col("fn_id"), ids.external_symbol_id("file_id", "callee"))
    df = resolved.select("file_id", "file_hash", "callee", F.col("call_id").alias("src_id"), dst.alias("dst_id"))
    return df.select(
        ids.edge_id("CALL", "src_id", "dst_id", F.col("callee")).alias("id"),
        F.lit("CALL").alias("type"),
        "src_id",
        "dst_id",
        "callee",
        "file_id",
        "file_hash",
    )


# --- syntax and control-flow edges -------------------------------------------


def ast_edges(syn: DataFrame) -> DataFrame:
    df = syn.filter(F.col("parent_id").isNotNull())
    return df.select(
        ids.edge_id("AST", "parent_id", "id", F.col("field")).alias("id"),
        F.lit("AST").alias("type"),
        F.col("parent_id").alias("src_id"),
        F.col("id").alias("dst_id"),
        "field",
        "file_id",
        "file_hash",
    )


def cfg_edges(syn: DataFrame) -> DataFrame:
    """Sequential edges between neighbours of a block, and header-entry edges.

    Statement lists hold only statements, so their indexes are contiguous and
    a statement's successor is the one at the next index of the same list.
    That is an equi-join on ``(parent_id, field, idx)``: the index is part of
    the key, so even one very long list spreads over many tasks, where a
    window per list would hold the whole list in one.
    """
    blocks = syn.filter(F.col("field").isin(*BLOCK_FIELDS)).select(
        "file_id", "file_hash", "parent_id", "parent_type", "field", "idx", "id"
    )
    cur = blocks.select("file_id", "file_hash", "parent_id", "field", (F.col("idx") + 1).alias("idx"), F.col("id").alias("src_id"))
    nxt = blocks.select("parent_id", "field", "idx", F.col("id").alias("dst_id"))
    seq = cur.join(nxt, ["parent_id", "field", "idx"], "inner").select(
        ids.edge_id("CFG", "src_id", "dst_id", F.lit("")).alias("id"),
        "src_id",
        "dst_id",
        F.lit("sequential").alias("kind"),
        "file_id",
        "file_hash",
    )
    entry = blocks.filter(
        (F.col("field") == "body") & (F.col("idx") == 0) & F.col("parent_type").isin(*ENTRY_TYPES)
    ).select(
        ids.edge_id("CFG", "parent_id", "id", F.lit("enter")).alias("id"),
        F.col("parent_id").alias("src_id"),
        F.col("id").alias("dst_id"),
        F.lit("enter").alias("kind"),
        "file_id",
        "file_hash",
    )
    return seq.unionByName(entry).select("id", F.lit("CFG").alias("type"), "src_id", "dst_id", "kind", "file_id", "file_hash")


def cfg_edge_counts(syn: DataFrame) -> DataFrame:
    """``file_id, sequential, entry`` without building the edges."""
    blocks = syn.filter(F.col("field").isin(*BLOCK_FIELDS))
    per_list = blocks.groupBy("file_id", "parent_id", "field").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("field") == "body") & (F.col("idx") == 0) & F.col("parent_type").isin(*ENTRY_TYPES)).alias("e"),
    )
    counted = per_list.groupBy("file_id").agg(
        F.sum(F.col("n") - 1).cast("long").alias("sequential"), F.sum("e").cast("long").alias("entry")
    )
    files = syn.select("file_id").distinct()
    return files.join(counted, "file_id", "left").select(
        "file_id", F.coalesce("sequential", F.lit(0)).alias("sequential"), F.coalesce("entry", F.lit(0)).alias("entry")
    )


# --- data flow -------------------------------------------------------------


def _is_def() -> Column:
    return ((F.col("type") == "Name") & (F.col("ctx") == "Store")) | (F.col("type") == "arg")


def _is_use() -> Column:
    return (F.col("type") == "Name") & (F.col("ctx") == "Load")


def dfg_edges(syn: DataFrame) -> DataFrame:
    """Every definition to every use of the same name in the same scope."""
    defs = syn.filter(_is_def()).select("file_id", "file_hash", "scope_id", F.col("label").alias("var"), F.col("id").alias("src_id"))
    uses = syn.filter(_is_use()).select("scope_id", F.col("label").alias("var"), F.col("id").alias("dst_id"))
    pairs = defs.join(uses, ["scope_id", "var"], "inner")
    return pairs.select(
        ids.edge_id("DFG", "src_id", "dst_id", F.col("var")).alias("id"),
        F.lit("DFG").alias("type"),
        "src_id",
        "dst_id",
        "var",
        "file_id",
        "file_hash",
    )


def dataflow_pair_counts(syn: DataFrame) -> DataFrame:
    """``file_id, defs, uses, dfg_edges`` from per-(scope, name) counts; no pairs built."""
    per_name = (
        syn.filter(_is_def() | _is_use())
        .groupBy("file_id", "scope_id", "label")
        .agg(F.count_if(_is_def()).alias("d"), F.count_if(_is_use()).alias("u"))
    )
    counted = per_name.groupBy("file_id").agg(
        F.sum("d").cast("long").alias("defs"),
        F.sum("u").cast("long").alias("uses"),
        F.sum(F.col("d").cast("long") * F.col("u")).cast("long").alias("dfg_edges"),
    )
    files = syn.select("file_id").distinct()
    return files.join(counted, "file_id", "left").select(
        "file_id",
        F.coalesce("defs", F.lit(0)).cast("long").alias("defs"),
        F.coalesce("uses", F.lit(0)).cast("long").alias("uses"),
        F.coalesce("dfg_edges", F.lit(0)).cast("long").alias("dfg_edges"),
    )


# --- assembly and metadata ---------------------------------------------------


def _edge_shape(df: DataFrame) -> DataFrame:
    for c in EDGE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(*EDGE_COLUMNS)


def graph_edges(syn: DataFrame) -> DataFrame:
    resolved = resolved_calls(syn)
    return (
        _edge_shape(ast_edges(syn))
        .unionByName(_edge_shape(cfg_edges(syn)))
        .unionByName(_edge_shape(dfg_edges(syn)))
        .unionByName(_edge_shape(call_edges(resolved)))
    )


def graph_nodes(syn: DataFrame) -> DataFrame:
    files = syn.filter(F.col("parent_id").isNull()).select("file_id", "rel_path", "file_hash")
    ext = external_symbols(resolved_calls(syn)).join(files, "file_id", "inner")
    return syntax_nodes(syn).unionByName(ext.select(*NODE_COLUMNS))


def definition_counts(syn: DataFrame) -> DataFrame:
    return syn.groupBy("file_id").agg(
        F.count_if(F.col("type").isin(*FUNCTION_TYPES)).cast("int").alias("num_functions"),
        F.count_if(F.col("type") == "ClassDef").cast("int").alias("num_classes"),
    )


# Longest import list kept per file.
IMPORT_LIMIT = 100


def file_imports(syn: DataFrame) -> DataFrame:
    """Distinct import names per file, sorted by code point, first 100.

    The set is bounded by one file's text, which a single task already held.
    """
    return syn.groupBy("file_id").agg(
        F.slice(F.array_sort(F.collect_set("import_name")), 1, IMPORT_LIMIT).alias("imports")
    )


def package_usage(syn: DataFrame) -> DataFrame:
    """``package, files, modules``: how many files import a package, and how many of its modules are imported.

    A module's package is its name up to the first dot. Relative imports stay
    within the corpus and don't count.
    """
    imports = syn.filter(F.col("import_module").isNotNull()).select("file_id", "import_module").distinct()
    return imports.groupBy(F.substring_index("import_module", ".", 1).alias("package")).agg(
        F.count_distinct("file_id").alias("files"), F.count_distinct("import_module").alias("modules")
    )


def file_metadata(syn: DataFrame, loc: DataFrame) -> DataFrame:
    """Per-file metadata from counts; ``loc`` is ``file_id, loc``.

    Edge counts come from the same definitions as the edge builders (nodes
    minus one, block neighbours plus entries, definitions times uses, call
    sites), so the edge tables need not be built to count them.
    """
    per_file = syn.groupBy("file_id").agg(
        F.first("rel_path").alias("rel_path"),
        F.first("file_hash").alias("file_hash"),
        F.count(F.lit(1)).cast("long").alias("syntax_nodes"),
        F.count_if(F.col("type").isin(*FUNCTION_TYPES)).cast("int").alias("num_functions"),
        F.count_if(F.col("type") == "ClassDef").cast("int").alias("num_classes"),
        F.slice(F.array_sort(F.collect_set("import_name")), 1, IMPORT_LIMIT).alias("imports"),
    )
    cfg = cfg_edge_counts(syn)
    dfg = dataflow_pair_counts(syn).select("file_id", "dfg_edges")
    calls = resolved_calls(syn).groupBy("file_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_calls"),
        F.count_distinct(F.when(F.col("fn_id").isNull(), F.col("callee"))).cast("long").alias("n_ext"),
    )
    j = per_file.join(cfg, "file_id", "left").join(dfg, "file_id", "left").join(calls, "file_id", "left").join(loc, "file_id", "left")
    n_ast = F.col("syntax_nodes") - 1
    n_cfg = F.coalesce(F.col("sequential"), F.lit(0)) + F.coalesce(F.col("entry"), F.lit(0))
    n_dfg = F.coalesce(F.col("dfg_edges"), F.lit(0))
    n_call = F.coalesce(F.col("n_calls"), F.lit(0))
    pairs = [("AST", n_ast), ("CFG", n_cfg), ("DFG", n_dfg), ("CALL", n_call)]
    entries = F.filter(
        F.array(*[F.struct(F.lit(k).alias("k"), v.cast("int").alias("v")) for k, v in pairs]),
        lambda e: e["v"] > 0,
    )
    return j.select(
        "file_id",
        "rel_path",
        "file_hash",
        F.col("loc").cast("int").alias("loc"),
        (F.col("syntax_nodes") + F.coalesce(F.col("n_ext"), F.lit(0))).cast("int").alias("num_ast_nodes"),
        (n_ast + n_cfg + n_dfg + n_call).cast("int").alias("num_edges"),
        F.map_from_entries(entries).alias("edge_counts"),
        "num_functions",
        "num_classes",
        "imports",
    )
