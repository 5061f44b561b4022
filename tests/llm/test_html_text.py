import time

from churnwise.llm.html_text import main_text, with_main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>The   title</h1><p>First &amp; foremost, <b>bold</b> words<br>go on.<p>Second paragraph.</p><aside>Aside</aside>
<form>Mail <input name=q></form><ul><li>one<li>two</ul></article>
<section id="comments"><p>A reader writes at great length about something else altogether.</p></section><footer>&copy; us</footer></body></html>"""


def test_the_article_is_found():
    assert main_text(PAGE) == "The title\n\nFirst & foremost, bold words go on.\n\nSecond paragraph.\n\none\n\ntwo"


def test_without_an_article_element_density_decides():
    page = PAGE.replace("<article>", "<div id=story>").replace("</article>", "</div>")
    assert main_text(page) == main_text(PAGE)


def test_all_dense_parts_are_kept_in_page_order():
    texts = [f"Paragraph {i} tells " + "a little more of the story " * 10 + "to its readers." for i in range(9)]
    first, second = ("".join(f"<p>{t}</p>" for t in part) for part in (texts[:5], texts[5:]))
    menu = "<div><h3>More</h3><ul>" + "<li><a href=x>Another page</a></li>" * 9 + "</ul></div>"
    for one, two in ((first, second), (second, first)):
        page = f"<body>{menu}<div><h1>The title</h1><section>{one}</section><section>{two}</section></div>{menu}</body>"
        assert main_text(page).split("\n\n") == ["The title", *(texts if one is first else texts[5:] + texts[:5])]


def test_broken_markup_takes_no_longer_than_its_length():
    begin = time.process_time()
    for page in ("<div>" * 60_000 + "x", '<a "' * 30_000, "<b><p>x" * 20_000, "<!--" * 50_000, "<" * 100_000):
        main_text(page)
    assert time.process_time() - begin < 20


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "plain text"), (None, "<p>a<p>b")], "page_id long, html string")
    assert [r.text for r in with_main_text(pages.coalesce(1)).collect()] == ["", "", "", "plain text", "a\n\nb"]
    assert with_main_text(pages.limit(0)).count() == 0
