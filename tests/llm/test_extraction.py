import pytest

from folio.llm.extraction import best_container, blocks, extract_text, text_in

# Pages made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header><a href="/">Site</a></header><nav><ul><li>Home<li>News</ul></nav>
<div class="cookie-notice">We use cookies</div>
<div class="{main}"><h1>Cats &amp; dogs</h1><p>First <b>bold</b>
 line<br>goes on.<p class=x>Second &lt;p&gt; &#233;t&eacute; text, 1 < 2.</p><script>if (a<b) "</p>"</script>
<form><input><button>Send</button></form><ul><li>One<li>Two</ul></div>
<aside>More</aside><div id="comments"><p>I disagree with all of this, at great length, as every reader does.</p></div>
<footer>&copy; 2020</footer></body></html>"""
TEXT = "Cats & dogs\nFirst bold line goes on.\nSecond <p> été text, 1 < 2.\nOne\nTwo"


def main_text(page):
    found = blocks(page)
    return text_in(found, best_container(found))


def test_main_text_without_the_rest():
    assert main_text(PAGE.format(main="post-17 entry")) == TEXT
    assert main_text("<p>Unclosed <i>and <b>open") == "Unclosed and open"
    assert [main_text(p) for p in (None, "", "<nav>x</nav>", "<!-- open")] == [""] * 4
    assert main_text("plain") == "plain"


def test_names_do_not_cost_the_article():
    article = "<article><h1>Pills</h1><p>They help.</p>{}</article>"
    for around in ('<div class="content has-sidebar">{}</div>', '<div class="sidebar">{}</div>', "<form>{}</form>"):
        assert main_text(around.format(article.format(""))) == "Pills\nThey help."
    for part in ('<section id="side-effects"><p>Sleep.</p></section>', '<section id="related"><p>Sleep.</p></section>',
                 '<h2 id="social-impact">Sleep.</h2>', '<h2 id="comments">Sleep.</h2>'):
        assert main_text(article.format(part + "<p>And more.")).split("\n")[-2:] == ["Sleep.", "And more."]
    assert main_text("<form><p>All of the page is in a form.</p></form><nav>Home</nav>") == "All of the page is in a form."
    assert main_text(article.format('<div class="share-buttons">Send</div><aside>See also</aside>')) == "Pills\nThey help."


def test_nested_parts_do_not_win_over_the_article():
    lead, rest = "Lead. " * 20, "Much longer rest. " * 40
    for part in ("<ul><li>{}</ul>", "<blockquote><p>{}</p></blockquote>", "<table><tr><td>{}</table>",
                 "<section class=a><p>{}</p></section><section class=b><p>End.</p></section>", "<div class=more>{}</div>"):
        for around in ("article", "div"):
            page = f"<body><{around}><h1>Title</h1><p>{lead}</p>{part.format(rest)}</{around}><div class=x>Other</div></body>"
            lines = main_text(page).split("\n")
            assert lines[:3] == ["Title", lead.strip(), rest.strip()] and "Other" not in lines


def test_pages_follow_their_host(spark):
    lead = "<body><div class='text'><p>{}</p></div><div class='extra'><p>{}</p></div></body>"
    long, short = "A long text that makes the container win.", "Short."
    rows = [(i, "https://a.example.com/x", lead.format(f"{long} {i}", short)) for i in range(3)]
    rows += [(8, "http://A.example.com:80/y", lead.format(short, long)), (9, None, lead.format(short, long)),
             (10, "nonsense", None), (11, "//b.example.com", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'old' as text")
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert got == {0: f"{long} 0", 1: f"{long} 1", 2: f"{long} 2", 8: short, 9: long, 10: "", 11: ""}
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("mark", ['<svg width="1"/>', "<svg><path d='M0'/></svg>", "<select-box>", '<math display="block" />'])
def test_marks_inside_an_article_end_where_they_end(mark):
    page = f"<body><article><p>First words of it.</p>{mark}<p>More words after it.</p></article></body>"
    assert main_text(page) == "First words of it.\nMore words after it."


def test_an_article_in_parts_of_other_names():
    page = ('<body><div class="layout"><div class="lead">The shorter first part of the article.</div>'
            '<div class="rest">The longer second part of the article, which goes on for some more words.</div></div></body>')
    assert main_text(page).startswith("The shorter") and main_text(page).count("\n") == 1
