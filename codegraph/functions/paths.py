"""Path rules of a source-tree scan: exclusions, ordering and top directory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory names whose files are not treated as source (tests, VCS, build output).
EXCLUDED_DIR_PARTS = ["tests", "test", ".git", "__pycache__", "build", "dist"]

# Base-name globs of test, packaging and generated files; '*' matches any characters.
EXCLUDED_FILE_GLOBS = [
    "test_*.py",
    "*_test.py",
    "conftest.py",
    "setup.py",
    "_version.py",
    "*_pb2.py",
    "*_pb2_grpc.py",
]


def _glob_to_regex(glob: str) -> str:
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "".join(out)


EXCLUDED_NAME_REGEX = "(?s)^(?:" + "|".join(_glob_to_regex(g) for g in EXCLUDED_FILE_GLOBS) + ")$"


def parts(rel_path: Column) -> Column:
    return F.split(rel_path, "/", -1)


def is_excluded(rel_path: Column) -> Column:
    """True when a directory part or the base name matches an exclusion rule."""
    ps = parts(rel_path)
    dirs = F.slice(ps, 1, F.greatest(F.size(ps) - 1, F.lit(0)))
    dir_hit = F.exists(dirs, lambda d: d.isin(*EXCLUDED_DIR_PARTS))
    name_hit = F.element_at(ps, -1).rlike(EXCLUDED_NAME_REGEX)
    return dir_hit | name_hit


def sort_key(rel_path: Column) -> Column:
    """Component-wise path order.

    Arrays compare element by element with a shorter prefix first, and Spark
    compares strings by their UTF-8 bytes, which is code-point order; so
    ``a/b.py`` sorts before ``a.py``.
    """
    return parts(rel_path)


def top_dir(rel_path: Column) -> Column:
    return F.substring_index(rel_path, "/", 1)
