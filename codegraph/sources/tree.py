"""A source tree on local or shared storage as a ``source_files``-shaped DataFrame.

Spark's ``binaryFile`` reader skips files named ``__init__.py`` (names starting with
``_``), folders starting with ``.`` or ``_``, and empty files, all of which are part of
a Python source tree. Here tasks list the folders, one level of the tree after the
other, and tasks read the files. The list of files is a table, so a tree or a single
folder may hold any number of them. Every executor must reach the root.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegraph import session
from codegraph.sources import storage

SUFFIX = ".py"
#: A folder's entries, and the rows of files that are read.
ENTRY = pa.schema([("path", pa.string()), ("is_folder", pa.bool_()), ("size", pa.int64())])
FILE = pa.schema([("rel_path", pa.string()), ("content", pa.binary()), ("mtime", pa.timestamp("us", "UTC"))])


def _list(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = storage.open_filesystem(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                rows = []
                for entry in files.get_file_info(fs.FileSelector(f"{top}/{folder}".rstrip("/"))):
                    is_folder = entry.type == fs.FileType.Directory
                    # A link to a folder could lead back up the tree.
                    linked = is_folder and isinstance(files, fs.LocalFileSystem) and os.path.islink(entry.path)
                    if (is_folder and not linked) or (entry.is_file and entry.base_name.endswith(SUFFIX)):
                        rows.append((f"{folder}/{entry.base_name}".lstrip("/"), is_folder, entry.size or 0))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), ENTRY)], schema=ENTRY)

    return run


def _read(root: str, most_bytes: int = 32 << 20):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = storage.open_filesystem(root)
        rows, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                info = files.get_file_info(f"{top}/{path}")
                if not info.is_file:  # deleted since it was listed
                    continue
                with files.open_input_stream(info.path, compression=None) as stream:
                    rows.append({"rel_path": path, "content": stream.read(), "mtime": info.mtime})
                size += len(rows[-1]["content"])
                if size > most_bytes:
                    yield pa.RecordBatch.from_pylist(rows, FILE)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, FILE)

    return run


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """``path, size`` of every Python file below ``root``, at any depth; ``path`` starts from the root."""
    from pyspark import cloudpickle

    # These modules need the standard library and pyarrow alone, so workers get them with the plan.
    for module in (sys.modules[__name__], storage):
        cloudpickle.register_pickle_by_value(module)
    files, top = storage.open_filesystem(root)
    if files.get_file_info(top).type != fs.FileType.Directory:
        raise FileNotFoundError(f"source tree not found: {root}")
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not folders.isEmpty():
        entries = folders.mapInArrow(_list(root), "path string, is_folder boolean, size long")
        levels.append(session.materialize(entries, "tree-level"))
        folders = levels[-1].filter("is_folder").select("path").repartition("path")
    return reduce(DataFrame.unionByName, levels).filter("NOT is_folder").select("path", "size")


def read_tree(spark: SparkSession, root: str, snapshot: int = 1, files_per_task: int = 500, bytes_per_task: int = 64 << 20) -> DataFrame:
    """``rel_path, snapshot, content, mtime`` of every Python file below ``root``, a folder's path or URI.

    Names are compared case-sensitively and kept as they are. A missing root is an error.
    """
    files = list_tree(spark, root)
    count, size = files.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    tasks = 1 + count // files_per_task + size // bytes_per_task
    rows = files.select("path").repartition(int(tasks)).mapInArrow(_read(root), "rel_path string, content binary, mtime timestamp")
    return rows.select("rel_path", F.lit(int(snapshot)).alias("snapshot"), "content", "mtime")
