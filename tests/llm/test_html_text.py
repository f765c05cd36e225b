from martlet.llm.html_text import extract_text, render


def test_layout():
    # made-up markup with end tags left out
    assert render("<p>One<p>Two <b>bold</b>  words<br>next<div>block</div>tail") == "One\n\nTwo bold words\nnext\n\nblock\ntail"
    assert render("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>end") == "- a\n- b\n  1. c\n  2. d\n\nend"
    assert render("<table><tr><th>Name<th>Age<tr><td>Al<td>7<tr><td>Barbara<td>41</table>") == "Name     Age\nAl       7\nBarbara  41"
    assert render("<pre>a  b\n  c</pre>") == "a  b\n  c"
    assert render("x &lt;tag&gt; &amp; &eacute;") == "x <tag> & é"


def test_only_visible_text():
    page = "<head><title>T</title><style>p{}</style></head><body>a<script>var x='</p>';</script><p hidden>b<p style='display: none'>c<p>d<!-- e -->"
    assert render(page) == "a\n\nd"


def test_head_without_end_tag():
    # made-up pages that leave out </head> and <body>
    assert render("<head><title>T</title><p>Hello") == "Hello"
    assert render("<html><head>\n<meta charset=utf-8><title>T</title>\n<style>p{}</style>\nHello <b>you</b>") == "Hello you"
    assert render("<head><script>var x</script><noscript><p>off</p></noscript><link rel=a><h1>A</h1>b") == "A\n\nb"


def test_broken_and_odd_pages_do_not_fail(spark):
    assert render("</p></td><td>x</table><li>y<<b") .startswith("x")
    assert render("<div>" * 30_000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (2, "<p>x", "c"), (2, "<p>x", "c")], "page_id long, html string, text string")
    assert sorted(tuple(r) for r in extract_text(pages).collect()) == [(1, ""), (1, ""), (2, "x"), (2, "x")]
    assert extract_text(pages.limit(0)).count() == 0


def test_tables_for_layout_do_not_blow_up():
    # made-up pages: one long cell above many short ones, and a page laid out by a table
    page = "<table><tr><td>" + "long " * 4000 + "<tr><td>a<td>b" * 4000 + "</table>"
    text = render(page)
    assert len(text) < len(page) and text.count("a\nb") == 4000
    assert render("<table><tr><td>Menu<td><p>" + "word " * 20 + "<p>Next</table>end") == "Menu\n" + "word " * 19 + "word\nNext\n\nend"
