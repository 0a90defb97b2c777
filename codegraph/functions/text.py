"""Source text as the parser sees it, and its line count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which str.splitlines() ends a line once CRs are gone:
# LF, VT, FF, FS, GS, RS, NEL, LINE SEPARATOR, PARAGRAPH SEPARATOR.
LINE_BREAKS = "\n\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029"
_BREAK_CLASS = "[" + "".join("\\x{%04X}" % ord(c) for c in LINE_BREAKS) + "]"


def decode_text(content: Column) -> Column:
    """UTF-8 decode with one U+FFFD per maximal invalid subsequence, then
    CR LF and lone CR become LF. A byte-order mark and NUL are kept."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(text, "\r\n?", "\n")


def text_hash(text: Column) -> Column:
    """Generation hash: lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def content_hash(content: Column) -> Column:
    return F.sha2(content, 256)


def line_count(text: Column) -> Column:
    """Number of lines as ``len(text.splitlines())`` counts them (no CRs left)."""
    breaks = F.regexp_count(text, F.lit(_BREAK_CLASS))
    ends_open = (F.length(text) > 0) & ~F.substring(text, -1, 1).rlike("^" + _BREAK_CLASS + "$")
    return (breaks + F.when(ends_open, 1).otherwise(0)).cast("int")
