"""Removal of lines that a site repeats on its pages.

A line's frequency is relative to its site: other pages of the host that contain it,
divided by all other pages of the host. Menus, notices and footers exceed a ratio that
an article's own lines don't reach, on large sites and small ones alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegraph import session

#: Markup that stays within a line; any other tag ends it.
INLINE = "a|abbr|b|cite|code|em|i|mark|q|s|small|span|strong|sub|sup|u"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def text_lines(html: Column) -> Column:
    """The visible lines of a page, without those that are empty; null gives none."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{INLINE})(?:\s[^>]*)?>", "")
    text = F.regexp_replace(text, r"<[^>]*>", "\n")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.coalesce(F.filter(lines, lambda line: line != ""), F.array().cast("array<string>"))


def drop_repeated_lines(pages: DataFrame, ratio: float = 0.3) -> DataFrame:
    """One row per page ``id, host, lines``: ``id, host, n_lines, n_dropped, text``.

    A line goes from every page of a host if, seen from one of them, more than
    ``ratio`` of the host's other pages contain it too. So a host's only page keeps
    all of its lines. ``text`` joins what stays. A null host is a host of its own, null lines
    are none, repeated rows count as pages of their own, other columns are
    ignored, and an empty table gives an empty result.
    """
    rows = session.materialize(
        pages.select(
            F.monotonically_increasing_id().alias("row"), "id", F.coalesce("host", F.lit("")).alias("host"),
            F.coalesce("lines", F.array().cast("array<string>")).alias("lines"),
        ),
        "page-lines",
    )
    # Two independent hashes stand for a line, so counting doesn't move texts.
    key = [F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2")]
    on_pages = (
        rows.select("host", F.explode(F.array_distinct("lines")).alias("line")).select("host", *key)
        .groupBy("host", "key", "key2").agg(F.count("*").alias("n")).filter("n > 1")
    )
    totals = rows.groupBy("host").agg(F.count("*").alias("n_pages"))
    repeated = session.materialize(
        on_pages.join(totals, "host").filter(F.col("n") - 1 > ratio * (F.col("n_pages") - 1)).select("host", "key", "key2"), "repeated-lines"
    )
    dropped = (
        rows.select("row", "host", F.posexplode("lines").alias("at", "line")).select("row", "host", "at", *key)
        .join(repeated, ["host", "key", "key2"]).groupBy("row").agg(F.collect_set("at").alias("dropped"))
    )
    joined = rows.join(dropped, "row", "left").withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    kept = F.filter("lines", lambda line, at: ~F.array_contains(F.col("dropped"), at))
    return joined.select(
        "id", "host", F.size("lines").alias("n_lines"), F.size("dropped").alias("n_dropped"), F.array_join(kept, "\n").alias("text")
    )
