"""Graph event messages: schema validation, typed decode and encode.

Messages are JSON text in ``value``. Validation reads the checked fields as
variants and checks their JSON types with ``schema_of_variant``, which, unlike
a typed ``from_json``, tells a number from a string and a null from a missing
field. Every check is a JVM-side expression; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegraph.sources.tables import KIND_TOPICS

SCHEMA_VERSION = "1.0.0"
# Edge types a valid edge message may carry.
EDGE_TYPES = ["AST", "CFG", "DFG", "CALL"]

_INT_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"

# JSON paths each kind of message is checked at, in check order, and how:
# 'req' a required string, 'opt' a string when present, 'int' / 'int?' an
# integer when present (the second also allows null), plus the special
# checks of the event type, the edge type, edge_counts and imports.
_ENVELOPE = [("$.schema_version", "req"), ("$.event_time", "req"), ("$.file_id", "req"), ("$.event_type", "event_type")]
KIND_CHECKS = {
    "node": _ENVELOPE + [
        ("$.file_hash", "req"), ("$.rel_path", "opt"), ("$.node.id", "req"), ("$.node.type", "req"),
        ("$.node.start_line", "int?"), ("$.node.end_line", "int?"),
        ("$.node.label", "opt"), ("$.node.code", "opt"), ("$.node.scope_id", "opt"),
    ],
    "edge": _ENVELOPE + [
        ("$.file_hash", "req"), ("$.edge.id", "req"), ("$.edge.src_id", "req"), ("$.edge.dst_id", "req"),
        ("$.edge.type", "edge_type"),
        ("$.edge.field", "opt"), ("$.edge.kind", "opt"), ("$.edge.var", "opt"), ("$.edge.callee", "opt"),
    ],
    "metadata": _ENVELOPE + [
        ("$.rel_path", "req"), ("$.file_hash", "req"), ("$.loc", "int"), ("$.num_ast_nodes", "int"),
        ("$.num_edges", "int"), ("$.num_functions", "int"), ("$.num_classes", "int"),
        ("$.edge_counts", "object"), ("$.imports", "strings"),
    ],
    "error": _ENVELOPE + [("$.rel_path", "req"), ("$.error_type", "req"), ("$.message", "req")],
}


def _variant_schema(paths: list[str]) -> str:
    """from_json schema with every field of ``paths`` as a variant (nested one level)."""
    top: dict[str, list[str]] = {}
    for path in paths:
        name, _, kid = path[2:].partition(".")
        top.setdefault(name, []).extend([kid] if kid else [])
    nested = lambda kids: "struct<" + ", ".join(f"`{k}`: variant" for k in kids) + ">"
    return "struct<" + ", ".join(f"`{name}`: {nested(kids) if kids else 'variant'}" for name, kids in top.items()) + ">"


def _field(m: Column, path: str) -> Column:
    """The variant at ``path`` inside the parsed struct ``m``."""
    out = m
    for part in path[2:].split("."):
        out = out[part]
    return out


def _violations(kind: str, m: Column, t: Column, cols: dict[str, str]) -> list[tuple[Column, str]]:
    """(violated, message) pairs; ``m`` is the parsed struct, ``t`` the struct of type names."""
    out: list[tuple[Column, str]] = []
    for path, how in KIND_CHECKS[kind]:
        ty = t[cols[path]]
        name = path[2:]
        if how == "req":
            out += [(ty.isNull(), f"{name} missing"), (ty.isNotNull() & (ty != "STRING"), f"{name} is not a string")]
        elif how == "opt":
            out.append((ty.isNotNull() & (ty != "STRING"), f"{name} is not a string"))
        elif how in ("int", "int?"):
            d = F.try_variant_get(_field(m, path), "$", "double")
            ok = ty.rlike(_INT_SCHEMA) | ((ty == "DOUBLE") & (F.floor(d) == d))
            if how == "int?":
                ok = ok | (ty == "VOID")
            out.append((ty.isNotNull() & ~ok, f"{name} is not an integer"))
        elif how == "event_type":
            v = F.try_variant_get(_field(m, path), "$", "string")
            out += [(ty.isNull(), "event_type missing"),
                    (ty.isNotNull() & ((ty != "STRING") | (v != F.lit(kind))), f"event_type is not '{kind}'")]
        elif how == "edge_type":
            v = F.try_variant_get(_field(m, path), "$", "string")
            out += [(ty.isNull(), "edge.type missing"),
                    (ty.isNotNull() & ((ty != "STRING") | ~v.isin(*EDGE_TYPES)), "edge.type not in AST, CFG, DFG, CALL")]
        elif how == "object":
            out.append((ty.isNotNull() & ~ty.startswith("OBJECT"), f"{name} is not an object"))
        elif how == "strings":
            items = F.try_variant_get(_field(m, path), "$", "array<variant>")
            all_strings = F.forall(items, lambda x: F.schema_of_variant(x) == "STRING")
            out.append((ty.isNotNull() & (~ty.startswith("ARRAY") | ~all_strings), f"{name} is not an array of strings"))
    return out


def reason_column(kind_topics: list[tuple[str, str]]) -> Column:
    """Violation text of a record (null when valid); its topic chooses the checks.

    The checked fields of all kinds are read in one ``from_json`` pass as
    variants, whose JSON type names (``schema_of_variant``) tell a string from a
    number and a null from an absent field. The parsed struct and its type names
    are bound to lambda variables, so each is computed once per record however
    many checks read it.
    """
    paths = list(dict.fromkeys(p for kind, _ in kind_topics for p, _ in KIND_CHECKS[kind]))
    cols = {p: f"t{i}" for i, p in enumerate(paths)}
    parsed = F.array(F.from_json(F.col("value"), _variant_schema(paths)))
    typed = F.transform(
        parsed,
        lambda m: F.struct(m.alias("m"), F.struct(*[F.schema_of_variant(_field(m, p)).alias(c) for p, c in cols.items()]).alias("t")),
    )

    def _found(x: Column) -> Column:
        found = F.array().cast("array<string>")
        for kind, topic in kind_topics:
            checks = [F.when(violated, F.lit(msg)) for violated, msg in _violations(kind, x["m"], x["t"], cols)]
            found = F.when(F.col("topic") == topic, F.array_compact(F.array(*checks))).otherwise(found)
        return found

    joined = F.transform(F.transform(typed, _found), lambda a: F.when(F.size(a) > 0, F.array_join(a, "; ")))
    known = F.coalesce(F.col("topic").isin(*[topic for _, topic in kind_topics]), F.lit(False))
    return (
        F.when(~known, F.lit("unknown topic"))
        .when(F.col("value").isNull(), F.lit("null value"))
        .when(F.try_parse_json(F.col("value")).isNull(), F.lit("value is not JSON"))
        .when(~F.col("value").rlike(r"^[ \t\n\r]*\{"), F.lit("value is not a JSON object"))
        .otherwise(F.element_at(joined, 1))
    )


def validate(events: DataFrame, kind_topics: list[tuple[str, str]] = KIND_TOPICS) -> DataFrame:
    """All records plus ``valid`` and ``reason``, in one pass over them.

    Records of a topic that isn't listed are invalid. The reason comes from a
    one-element ``explode``, so a later filter on ``valid`` stays above it
    instead of being pushed down and repeating the parse inside the filter.
    """
    out = events.select("*", F.explode(F.array(reason_column(kind_topics))).alias("reason"))
    return out.withColumn("valid", F.col("reason").isNull())


def validate_events(events: DataFrame) -> DataFrame:
    """``seq, topic, key, valid, reason``, one row per distinct seq."""
    return validate(events).select("seq", "topic", "key", "valid", "reason").dropDuplicates(["seq"])


def dead_letters(events: DataFrame) -> DataFrame:
    """Invalid non-null records with their raw value and reason, one per seq."""
    v = validate(events).filter(F.col("value").isNotNull() & ~F.col("valid"))
    return v.select("seq", "topic", "key", "value", "ts", "reason").dropDuplicates(["seq"])


def valid_of(events: DataFrame, topic: str) -> DataFrame:
    """Valid records of one topic (copies not removed)."""
    return validate(events.filter(F.col("topic") == topic), [kt for kt in KIND_TOPICS if kt[1] == topic]).filter("valid")


# Typed message schemas used to decode valid messages (types are known to hold).
NODE_MESSAGE = (
    "struct<file_id: string, rel_path: string, file_hash: string, event_time: string, node: struct<id: string, "
    "type: string, label: string, code: string, start_line: double, end_line: double, scope_id: string>>"
)
EDGE_MESSAGE = (
    "struct<file_id: string, file_hash: string, event_time: string, edge: struct<id: string, type: string, "
    "src_id: string, dst_id: string, field: string, kind: string, var: string, callee: string>>"
)
METADATA_MESSAGE = (
    "struct<file_id: string, rel_path: string, file_hash: string, event_time: string, loc: double, num_ast_nodes: double, "
    "num_edges: double, edge_counts: map<string, double>, num_functions: double, num_classes: double, imports: array<string>>"
)
ERROR_MESSAGE = "struct<file_id: string, rel_path: string, error_type: string, message: string, event_time: string>"
ENVELOPE_MESSAGE = "struct<file_id: string, file_hash: string>"
# Columns that ``parse`` adds for the graph topics: the message of a record of that kind.
PARSED = {"node": NODE_MESSAGE, "edge": EDGE_MESSAGE, "metadata": METADATA_MESSAGE}


def _whole(field: str) -> Column:
    """A whole number as an int, however JSON wrote it (3 or 3.0); null beyond an int's range."""
    return F.col(field).try_cast("int").alias(field.rpartition(".")[2])


def parse(validated: DataFrame) -> DataFrame:
    """Validated records of the graph topics plus their message in the column of its kind; null when invalid."""
    topics = dict(KIND_TOPICS)
    return validated.withColumns(
        {kind: F.when(F.col("valid") & (F.col("topic") == topics[kind]), F.from_json("value", schema)) for kind, schema in PARSED.items()}
    )


def _decode(valid: DataFrame, kind: str, schema: str) -> DataFrame:
    """Valid records of one kind with their message as ``_d``, parsed here unless ``parse`` did it."""
    return valid.withColumn("_d", F.col(kind) if kind in valid.columns else F.from_json("value", schema))


def envelope(valid: DataFrame) -> DataFrame:
    """Valid records with their ``file_id`` and ``file_hash``."""
    parsed = set(PARSED) <= set(valid.columns)
    field = lambda name: F.coalesce(*[F.col(f"{kind}.{name}") for kind in PARSED]) if parsed else F.col(f"_d.{name}")
    d = valid if parsed else valid.withColumn("_d", F.from_json("value", ENVELOPE_MESSAGE))
    return d.select(*valid.columns, field("file_id").alias("file_id"), field("file_hash").alias("file_hash"))


def node_rows(valid_nodes: DataFrame) -> DataFrame:
    d = _decode(valid_nodes, "node", NODE_MESSAGE)
    return d.select(
        "seq", "key", "_d.file_id", "_d.rel_path", "_d.file_hash", "_d.event_time",
        "_d.node.id", "_d.node.type", "_d.node.label", "_d.node.code", _whole("_d.node.start_line"), _whole("_d.node.end_line"),
        "_d.node.scope_id",
    )


def edge_rows(valid_edges: DataFrame) -> DataFrame:
    d = _decode(valid_edges, "edge", EDGE_MESSAGE)
    return d.select(
        "seq", "key", "_d.file_id", "_d.file_hash", "_d.event_time",
        "_d.edge.id", "_d.edge.type", "_d.edge.src_id", "_d.edge.dst_id", "_d.edge.field", "_d.edge.kind",
        "_d.edge.var", "_d.edge.callee",
    )


def metadata_rows(valid_meta: DataFrame) -> DataFrame:
    d = _decode(valid_meta, "metadata", METADATA_MESSAGE)
    return d.select(
        "seq", "_d.file_id", "_d.rel_path", "_d.file_hash", "_d.event_time", _whole("_d.loc"),
        _whole("_d.num_ast_nodes"), _whole("_d.num_edges"),
        F.transform_values("_d.edge_counts", lambda k, n: n.try_cast("int")).alias("edge_counts"),
        _whole("_d.num_functions"), _whole("_d.num_classes"), "_d.imports",
    )


def error_rows(valid_errors: DataFrame) -> DataFrame:
    d = _decode(valid_errors, "error", ERROR_MESSAGE)
    return d.select("seq", "_d.file_id", "_d.rel_path", "_d.error_type", "_d.message", "_d.event_time", "ts")


def decoded_nodes(events: DataFrame) -> DataFrame:
    return node_rows(valid_of(events, "cpg.nodes"))


def decoded_edges(events: DataFrame) -> DataFrame:
    return edge_rows(valid_of(events, "cpg.edges"))


def decoded_metadata(events: DataFrame) -> DataFrame:
    return metadata_rows(valid_of(events, "cpg.metadata"))


def decoded_errors(events: DataFrame) -> DataFrame:
    return error_rows(valid_of(events, "cpg.errors"))


# --- encode ---------------------------------------------------------------


def iso_utc(run_time) -> Column:
    """ISO-8601 UTC text of a timestamp (microseconds, '+00:00' offset)."""
    ts = F.lit(run_time).cast("timestamp") if not isinstance(run_time, Column) else run_time
    return F.concat(F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def _envelope_struct(kind: str, run_time) -> list[Column]:
    return [
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(kind).alias("event_type"),
        iso_utc(run_time).alias("event_time"),
    ]


def encode_nodes(nodes: DataFrame, run_time) -> DataFrame:
    """Node messages. Unknown line numbers are written as JSON null, other null fields are left out."""
    line = lambda name: F.parse_json(F.coalesce(F.col(name).cast("string"), F.lit("null"))).alias(name)
    node = F.struct("id", "type", "label", "code", line("start_line"), line("end_line"), "scope_id").alias("node")
    payload = F.struct(*_envelope_struct("node", run_time), "file_id", "rel_path", "file_hash", node)
    return nodes.select(
        F.lit("cpg.nodes").alias("topic"),
        F.col("id").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "true"}).alias("value"),
    )


def encode_edges(edges: DataFrame, run_time) -> DataFrame:
    """Edge messages carrying only the edge's own attribute (null ones left out)."""
    edge = F.struct("id", "type", "src_id", "dst_id", "field", "kind", "var", "callee").alias("edge")
    payload = F.struct(*_envelope_struct("edge", run_time), "file_id", "file_hash", edge)
    return edges.select(
        F.lit("cpg.edges").alias("topic"),
        F.col("id").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "true"}).alias("value"),
    )


def encode_metadata(meta: DataFrame, run_time) -> DataFrame:
    payload = F.struct(
        *_envelope_struct("metadata", run_time),
        "file_id",
        "rel_path",
        "file_hash",
        "loc",
        "num_ast_nodes",
        "num_edges",
        "edge_counts",
        "num_functions",
        "num_classes",
        "imports",
    )
    return meta.select(
        F.lit("cpg.metadata").alias("topic"),
        F.col("file_id").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "true"}).alias("value"),
    )


def encode_errors(errors: DataFrame, run_time) -> DataFrame:
    """Error messages, without a file hash; message cut to 500 characters."""
    payload = F.struct(
        *_envelope_struct("error", run_time),
        "file_id",
        "rel_path",
        "error_type",
        F.substring("message", 1, 500).alias("message"),
    )
    return errors.select(
        F.lit("cpg.errors").alias("topic"),
        F.col("file_id").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"),
    )
