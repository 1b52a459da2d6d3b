import pytest

from corpusmill.functions.html import html_to_markdown, parse_article_page, table_pairs


def words(s):
    return [w.strip("*_`#>[]()!|-") for w in s.split() if w.strip("*_`#>[]()!|-")]


def test_markdown_closes_unclosed_bold_and_drops_scripts():
    html = ('<script>var s = "</p>";</script><style>p{}</style><!-- c -->'
            '<p><b>bold start</b> plain <b>never closed</p><p>next &amp; more&nbsp;x</p>')
    md = html_to_markdown(html)
    assert "var s" not in md and "p{}" not in md and " c " not in md
    assert md.split("\n\n") == ["**bold start** plain **never closed**", "next & more x"]


def test_markdown_structures():
    html = ("<h2>Title</h2><ul><li>one</li><li>two</li></ul><ol><li>a</li><li>b</li></ol>"
            "<blockquote><p>q</p></blockquote><p>x<br>y <a href='/u'>link</a> <img src='i.png' alt='pic'></p>"
            "<pre>code  kept</pre>")
    md = html_to_markdown(html)
    assert "## Title" in md
    assert "- one\n\n- two" in md and "1. a\n\n2. b" in md
    assert "> q" in md
    assert "x\ny [link](/u) ![pic](i.png)" in md
    assert "```\ncode  kept\n```" in md


def test_markdown_keeps_words_in_order():
    html = "<div><p>alpha <i>beta</i></p>gamma<table><tr><td>delta</td><td>eps</td></tr></table></div>"
    assert words(html_to_markdown(html)) == ["alpha", "beta", "gamma", "delta", "eps"]


PAGE = ('<html><head><title>t</title><script>var s = "</p>";</script></head><body>'
        '<div class="menu"><a href="/">home</a></div>'
        '<div class="l"><div itemprop="datePublished">\n  5-1-2024 3:04\n</div></div>'
        '<div class="title big">Head &amp; line </div>'
        '<div id="nw_txt"><p><b>first</p><div>inner</div><p>last</p></div>'
        '<div class="footer">&copy; 2024</div></body></html>')


def test_article_page_parts():
    has_body, body, title, date = parse_article_page(PAGE)
    assert has_body
    assert words(body) == ["first", "inner", "last"]
    assert "2024" not in body and "home" not in body
    assert title == "Head & line "
    assert date.strip() == "5-1-2024 3:04"


def test_article_page_missing_parts():
    assert parse_article_page("<div class='title'>x</div>") == (False, None, "x", None)
    has_body, _, title, date = parse_article_page("<div id='nw_txt'>b</div>")
    assert has_body and title is None and date is None
    # A date element outside the first div.l is not the publish time.
    _, _, _, date = parse_article_page("<div class='l'></div><div itemprop='datePublished'>1-1-2024 1:1</div>")
    assert date is None


def test_translation_table():
    html = ("<table class='other'><tr><td>no</td><td>no</td></tr></table>"
            "<table class='translation-table'><tr><th>English</th><th>Georgian</th></tr>"
            "<tr><td> a&nbsp;b \n c </td><td>x</td></tr><tr><td>only one</td></tr>"
            "<tr><td>p</td><td></td></tr><tr><td>1</td><td>2</td><td>3</td></tr></table>"
            "<table class='translation-table'><tr><td>later</td><td>table</td></tr></table>")
    assert table_pairs(html) == [("a b c", "x"), ("p", "")]


@pytest.mark.parametrize("page, text", [
    ("<head><title>t</title><p>text", "text"),
    ("<head><title>t</title><meta name=a><h1>Top</h1><div>text</div>", "# Top\n\ntext"),
    ("<head><title>t</title>\n text<br>more", "text\nmore"),
    ("<head><noscript><img src=a></noscript><title>t</title></head><p>text", "text"),
    ("<head><div>a</div><title>t</title></head><body>text", "a\n\ntext"),
    ("<head><style>p {}</style><link href=a /><body>text", "text"),
])
def test_head_ends_where_the_text_begins(page, text):
    assert html_to_markdown(page) == text
