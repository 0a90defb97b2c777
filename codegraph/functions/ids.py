"""Stable identifiers.

Ids are truncated lower-case hex SHA-1 digests of UTF-8 text, so they do not
depend on line numbers:

- file id: first 16 characters of sha1(rel_path)
- node id: first 24 characters of sha1(file_id + '|' + structural path)
- edge id: first 24 characters of sha1(type + '|' + src + '|' + dst + '|' + extra)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_ID_LEN = 16
ELEMENT_ID_LEN = 24


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_id(rel_path) -> Column:
    return F.substring(F.sha1(F.encode(_col(rel_path), "UTF-8")), 1, FILE_ID_LEN)


def edge_id(edge_type: str, src, dst, extra: Column) -> Column:
    """``extra`` is a Column: the field, kind marker, variable or callee."""
    text = F.concat(F.lit(edge_type + "|"), _col(src), F.lit("|"), _col(dst), F.lit("|"), extra)
    return F.substring(F.sha1(F.encode(text, "UTF-8")), 1, ELEMENT_ID_LEN)


def external_symbol_id(file_id_col, callee) -> Column:
    """Id of the synthetic node standing for an unresolved callee."""
    text = F.concat(_col(file_id_col), F.lit("|__external__/"), _col(callee))
    return F.substring(F.sha1(F.encode(text, "UTF-8")), 1, ELEMENT_ID_LEN)
