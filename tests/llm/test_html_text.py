import time

from vitrina.llm import html_text as ht


def test_blocks_lists_and_implied_tags():
    page = "<title>no</title><p>One  two<p>three<br>four<ul><li>a<li>b<ol><li>x<li>y</ol></ul>end<script>no()</script>"
    assert ht.visible_text(page) == "One two\n\nthree\nfour\n\n- a\n- b\n\n  1. x\n  2. y\n\nend"


def test_tables_are_aligned():
    page = "<table><tr><th>name<th>n<tr><td>apple<td>1<tr><td>fig<td>200</table>"
    assert ht.visible_text(page) == "name  | n\napple | 1\nfig   | 200"


def test_hidden_and_broken_markup():
    page = "a<div style='display: none'>b<p>c</div>d<span hidden>e</span></b></i> &amp; f<pre>x\n  y</pre><b>g"
    assert ht.visible_text(page) == "ad & f\n\nx\n  y\n\ng"
    assert ht.visible_text("<p>cut <b") == "cut <b"
    assert ht.visible_text("<table><tr><td>a</i></b></table></table>z") == "a\n\nz"


def test_head_without_end_tag():
    assert ht.visible_text("<head><title>T</title><p>text") == "text"
    assert ht.visible_text("<html><head><meta charset=utf-8>\n<title>T</title>\n<style>p {}</style>\nplain <b>text</b>") == "plain text"
    assert ht.visible_text("<head><title>T</title><img alt=picture>") == "picture"


def test_text_between_cells_stands_before_the_table():
    assert ht.visible_text("<table><tr><td>a</td>loose<td>b</td></tr><tr><td>c<td>d</table>") == "loose\na | b\nc | d"


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (None, "<p>x"), (1, "<p>" * 3000 + "deep")], "page_id long, html string")
    got = sorted((str(r.page_id), r.text) for r in ht.extract_text(pages).collect())
    assert got == [("1", ""), ("1", "deep"), ("2", ""), ("None", "x")]


def test_time_follows_the_length_of_unclosed_markup():
    """Pages made up of tags that are never closed, and end tags of elements that were never opened."""

    def seconds(n):
        pages = ["<div>" * n + "x", "<b>" * n + "<p>x</i>" * n, "<table><tr><td>" * (n // 8) + "</ul>" * n]
        start = time.process_time()
        for page in pages:
            ht.visible_text(page)
        return time.process_time() - start

    seconds(1000)
    assert seconds(32_000) < 3 * seconds(16_000) + 0.5


def test_empty_table(spark):
    assert ht.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
