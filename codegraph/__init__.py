"""codegraph: a Spark-native code property graph for Python source trees.

The library turns snapshots of a source tree into node, edge and per-file
metadata tables (syntax, control flow, data flow and calls), publishes and
validates them as keyed events, keeps keyed stores current with upserts and
generation sweeps, and audits that a refresh left nothing stale or duplicated.

Sub-packages:

- ``functions``: column expressions (ids, path rules, text decoding).
- ``sources``: table readers and writers (Parquet, JSON lines, connectors).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: the end-to-end jobs, one function per job.
- ``streaming``: Structured Streaming ingest of the event log.
"""

__version__ = "0.1.0"
