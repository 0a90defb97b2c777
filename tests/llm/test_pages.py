"""Operators on web pages: archives as a round trip, and lines that sites repeat."""

import io

import pytest
from pyspark.sql import functions as F

from codegraph.llm import line_dedup, warc


def test_archives_give_back_every_page(spark, scratch):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x" * 300_000, "\r\n\r\nWARC/1.1\r\n\r\n"]
    rows = [(k, f"http://a.example/{k} \n" if k else None, h) for k, h in enumerate(html)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch, most_bytes=500)
    got = {r.record_id: r for r in warc.read_archives(archives, scratch).collect()}
    assert archives.count() > 1 and len(got) == len(html) and all(r.intact for r in got.values())
    of = lambda k: got[f"<urn:x-page:{k}>"]
    for k, text in enumerate(html):
        payload, revisit = (text or "").encode(), {0: 3, 1: 2}.get(k)
        assert (of(k).payload_bytes, of(k).payload_digest) == (len(payload), warc.digest(payload))
        assert of(k).refers_to == (None if revisit is None else f"<urn:x-page:{revisit}>")
        assert revisit is not None or bytes(of(k).payload) == payload
    assert of(0).url is None and of(2).url == "http://a.example/2%20%0A"


def test_damaged_archives_are_noticed():
    record = warc.record_bytes(1, "http://a.example/", b"body", None, "2026-01-01T00:00:00Z")
    assert [r["payload"] for r in warc.read_records(io.BytesIO(record * 3), chunk=7)] == [b"body"] * 3
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(record + record[:40]), chunk=16))


def test_lines_go_by_their_share_of_the_site(spark):
    pages = [(k, "big", ["menu", f"own {k}", "rare" if k < 2 else "x"]) for k in range(10)]
    pages += [(20, "small", ["menu", "menu"]), (21, None, None), (22, "small", [])]
    df = spark.createDataFrame(pages, "id long, host string, lines array<string>")
    got = {r.id: r for r in line_dedup.drop_repeated_lines(df).collect()}
    assert [got[k].text for k in (0, 1, 5)] == ["own 0\nrare", "own 1\nrare", "own 5"]
    assert (got[20].text, got[20].n_dropped, got[21].text, got[21].host, got[22].n_lines) == ("menu\nmenu", 0, "", "", 0)


def test_a_line_on_most_other_pages_goes_from_small_sites_too(spark):
    pages = [(1, "one", ["menu", "text"]), (2, "two", ["menu", "a"]), (3, "two", ["menu", "b"]), (4, "three", ["x"]), (5, "three", ["y"]), (6, "three", ["x"])]
    df = spark.createDataFrame(pages, "id long, host string, lines array<string>")
    got = {r.id: r.text for r in line_dedup.drop_repeated_lines(df).collect()}
    assert got == {1: "menu\ntext", 2: "a", 3: "b", 4: "", 5: "y", 6: ""}
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_every_archive_has_a_task_of_its_own(spark, scratch):
    rows = [(k, None, "x" * 2000 + str(k)) for k in range(12)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), scratch, most_bytes=50)
    records = warc.read_archives(archives, scratch).groupBy(F.spark_partition_id()).count().collect()
    assert [r[1] for r in records] == [1] * 12
    assert warc.read_archives(warc.write_archives(archives.sparkSession.createDataFrame([], "page_id long, url string, html string"), scratch), scratch).count() == 0


def test_hosts_and_visible_lines(spark):
    html = "<style>p{}</style><p>A <b>bold</b>  word<br>next &amp; last</p><!-- <p>no</p> --><script>var t='</p>'</script>"
    row = spark.range(1).select(
        line_dedup.text_lines(F.lit(html)).alias("lines"), line_dedup.text_lines(F.lit(None).cast("string")).alias("none"),
        line_dedup.host_of(F.lit("HTTPS://me@WWW.Example.org:80/x")).alias("host"), line_dedup.host_of(F.lit("nothing")).alias("no_host"),
    ).first()
    assert row.lines[0].replace(" ", "").split() == ["A", "bold", "word"] and row.lines[1] == "next & last"
    assert (row.none, row.host, row.no_host) == ([], "www.example.org", "")
