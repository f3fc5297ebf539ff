"""Benchmark leaks, web archives and page texts."""
import io
import json
import random
import time
import zlib

import pytest
from pyspark.sql import functions as F

from flowlab.llm import jobs, web_archives
from flowlab.llm.benchmark_leaks import LeakFinder, closest_end, leaks
from flowlab.llm.page_text import page_text, text_of_page

ITEM = "Which of the seven made-up rivers flows through the old town before it reaches the northern sea at dawn?"


def distance_by_table(pattern: str, text: str) -> int:
    """The least edit distance between a pattern and any part of a text."""
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        diagonal, row[0] = row[0], 0
        for i, p in enumerate(pattern, 1):
            diagonal, row[i] = row[i], min(diagonal + (p != c), row[i] + 1, row[i - 1] + 1)
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance_equals_the_full_table():
    choose = random.Random(4)
    for _ in range(300):
        pattern, text = ("".join(choose.choices("abc", k=choose.randint(1, n))) for n in (70, 90))
        found = closest_end(pattern, text, len(pattern))
        assert (found[0] if found else len(pattern)) == distance_by_table(pattern, text)


def test_finds_items_with_few_edits_and_leaves_other_texts_alone():
    finder = LeakFinder([(1, ITEM), (2, "too short to tell"), (3, None)])
    assert finder.find(f"Before. {ITEM} After.")[0]["distance"] == 0
    assert finder.find(ITEM.upper().replace(" ", "\n"))[0]["item"] == 1
    changed = ITEM.replace("seven", "sevan").replace("old town", "odl town").replace("dawn", "down")
    assert [x["distance"] for x in finder.find("x y z " * 50 + changed)] == [4]
    assert finder.find(ITEM[:60]) == finder.find("too short to tell") == finder.find(None) == []
    assert finder.find(ITEM.replace("river", "mountain").replace("old", "new")) == []


def test_short_items_are_reported_where_they_occur_word_for_word(spark, tmp_path):
    texts = ["Who wrote it?", "So: who WROTE it, then", "who wrote items", "awho wrote it", "who wrot it", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    items = [(7, "Who wrote it?"), (8, "?"), (9, ITEM)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = jobs.document_benchmark_leaks(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(0, 7, 0, "who wrote it"), (1, 7, 0, "who wrote it")]


def test_leaks_take_odd_rows_and_empty_benchmarks(spark, odd_documents):
    items = spark.createDataFrame([(1, "word " * 20), (1, "word " * 20), (2, None), (None, ITEM)], "item_id long, text string")
    rows = odd_documents.select("doc_id", leaks(F.col("text"), items, "item_id", "text").alias("found")).collect()
    assert {r.doc_id: len(r.found) for r in rows if r.found} == {10: 1}
    none = odd_documents.select(leaks(F.col("text"), items.limit(0), "item_id", "text").alias("found")).collect()
    assert all(r.found == [] for r in none)


def test_one_stream_becomes_a_member_and_an_index_entry_for_each_record():
    payloads = [b"<p>one</p>", b"", b"\r\n\r\nWARC/1.1\r\n" * 3, "ü".encode() * 700_000]
    whole = b"".join(web_archives.format_record(i, "http://x.example/\r\nA: b", p, None) for i, p in enumerate(payloads))
    archive, index = io.BytesIO(), io.BytesIO()
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    assert web_archives.normalise(io.BytesIO(pack.compress(whole) + pack.flush()), archive, index) == len(payloads)
    data = archive.getvalue()
    assert zlib.decompress(data, 31) == web_archives.format_record(0, "http://x.example/\r\nA: b", payloads[0], None)
    for entry, payload in zip(map(json.loads, index.getvalue().splitlines()), payloads, strict=True):
        record = zlib.decompress(data[entry["offset"]:entry["offset"] + entry["length"]], 31)
        assert record.endswith(b"\r\n\r\n" + payload + b"\r\n\r\n")
    # several members in a row, as in an archive that is normalised already
    again = io.BytesIO()
    web_archives.normalise(io.BytesIO(data), again, io.BytesIO())
    assert again.getvalue() == data
    with pytest.raises(ValueError):
        web_archives.normalise(io.BytesIO(data[:-9]), io.BytesIO(), io.BytesIO())


def test_archives_give_every_page_back(spark):
    pages = [(3, "http://a.example/", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "u", None), (5, "u", ""), (4, "u", "é\r\n\r\nx")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    rows = {int(r.id): r for r in web_archives.read_archives(
        web_archives.write_archives(frame, "page_id", "url", "html")).collect()}
    assert {k: (r.type, r.refers_to) for k, r in rows.items()} == {
        1: ("response", None), 3: ("revisit", "1"), 2: ("response", None), 5: ("revisit", "2"), 4: ("response", None)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = rows[page_id]
        assert (row.payload_length, row.digest) == (len(payload), web_archives.payload_digest(payload))
        assert row.type == "revisit" or bytes(row.payload) == payload
    assert web_archives.read_archives(web_archives.write_archives(frame.limit(0), "page_id", "url", "html")).collect() == []


def test_archives_keep_repeated_page_ids_apart(spark):
    pages = [(1, "same"), (7, "same"), (7, "same"), (7, "changed since"), (None, "same"), (1, "same")]
    frame = spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("u"))
    rows = web_archives.read_archives(web_archives.write_archives(frame, "page_id", "url", "html")).collect()
    assert sorted((r.id or "", r.type, r.refers_to or "", r.payload_length) for r in rows) == [
        ("", "response", "", 4), ("1", "response", "", 4), ("1", "response", "", 4), ("7", "response", "", 13),
        ("7", "revisit", "1", 4), ("7", "revisit", "1", 4)]


@pytest.mark.parametrize(("page", "text"), [
    ("<p>One<p>Two <b>bold</b>\n text", "One\n\nTwo bold text"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>e", "- a\n- b\n  1. c\n  2. d\n\ne"),
    ("<table><tr><th>Name<th>No<tr><td>longer name<td>3</table>", "Name         No\nlonger name  3"),
    ("a<script>if (a<b) '</p>'</script>b<style>p{}</style><!-- <p> -->c", "abc"),
    ("<head><title>t</title></head><body>x<div style='display: none'>y<p>z</p></div><p hidden>q</p>", "x"),
    ("<html><head><title>t</title><p>Hello", "Hello"),
    ("<head>\n<meta charset=utf-8><style>p{}</style>\n<template><p>t</template> Hello <b>you</b>", "Hello you"),
    ("a <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>tex</annotation></math> b", "a x= 1 2 b"),
    ("<svg>no svg<title>t</title><style/><text>north</text><g><text>south</text></g></svg>", "north\nsouth"),
    ("<p>a<svg/>b<math/>c<svg><title/><path d='M0'/></svg>d", "abcd"),
    ("<svg><path d='M0'><p>left open", "left open"),
    ("<p><svg><foreignObject><div>box</div></foreignObject><style/><text><![CDATA[1 < 2]]></text></svg>", "box\n1 < 2"),
    ("Size <select><option>S<option selected>M<option>L</select> each", "Size M each"),
    ("<p><select><option disabled>Pick<option>S</select><select multiple><option>a<option>b</select>", "S\na\nb"),
    ("Note<textarea>\none\n  <b> &amp; two</textarea>end", "Note one\n  <b> & two end"),
    ("<pre>a\n  b</pre>c<br>d &amp; e &lt; 3 < 4", "a\n  b\n\nc\nd & e < 3 < 4"),
    ("text <a href='x", "text"), ("<!-- open", ""), ("", ""), (None, ""),
    ('<a title="1 > 0">link</a>', "link"),
])
def test_page_text(page, text):
    assert text_of_page(page) == text


def test_page_text_stays_fast_on_broken_pages(spark, odd_documents):
    for page in ("<a '" * 50_000, "<div>" * 50_000 + "x", "<!--" * 50_000, "</b>" * 50_000, "<a b='" * 50_000,
                 "<svg>" * 50_000, "<select><option>" * 50_000, "<svg><![CDATA[" * 50_000):
        text_of_page(page)
    assert len(odd_documents.select(page_text(F.col("text"))).collect()) == odd_documents.count()


@pytest.mark.parametrize("page,text", [
    ('<p aria-hidden="true">seen by eye</p>', "seen by eye"),
    ('<form><input type=submit value="Send now"><input type=hidden value=no></form>', "Send now"),
    ("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>", "5. a\n6. b\n9. c\n10. d"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab     c\n1   2  3"),
    ("<table><tr><td rowspan=2>x<td>y<tr><td>z<tr><td>u<td>v</table>", "x  y\n   z\nu  v"),
    ("<ol start=x><li>a</ol><table><tr><td colspan=-3 rowspan=0>b</table>", "1. a\n\nb"),
])
def test_forms_lists_and_spanning_cells(page, text):
    assert text_of_page(page) == text


def test_deeply_nested_tags_take_time_in_proportion():
    start = time.process_time()
    assert text_of_page("<p><button>" + "<div>" * 200_000 + "deep") == "deep"
    assert time.process_time() - start < 60  # seconds; it took hours when every open element was looked at for each tag
