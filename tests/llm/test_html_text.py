import pytest

from wherewise.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body>
<nav><ul><li><a href="/a">menu</a></li></ul></nav><!-- <p>hidden</p> --><div class="ad">buy</div>
<div class="post-{n} entry"><h1>Title {n}</h1><p>One &amp; two,<br>three&nbsp;four <b>bo</b>ld <a href="x>y">link</a>.
<p>Second   para &lt;tag&gt; 1 < 2.</p><div class="comments"><p>reader says</p></div></div>
<div class="teaser">{teaser}</div><aside>side</aside><form><p>form</p></form><footer>foot</footer></body>"""
TEXT = "Title {n} One & two, three four bold link. Second para <tag> 1 < 2."


@pytest.fixture
def pages(spark):
    def make(rows):
        return spark.createDataFrame([(i, u, h, "x", 1) for i, u, h in rows],
                                     "page_id long, url string, html string, path string, host int")
    return make


def test_host_consensus_and_odd_pages(pages):
    rows = [(n, f"https://Host.example/{n}", PAGE.format(n=n, teaser="More stories")) for n in range(9)]
    # A long teaser outweighs the post on one page; the host's other pages decide.
    rows.append((9, "http://host.example:80/9", PAGE.format(n=9, teaser="teaser words " * 40)))
    rows += [(20, None, None), (21, "", ""), (22, "nonsense", "just text"), (23, "https://other.example", "<p>a<p>b</div>c"),
             (9, "http://host.example/9", PAGE.format(n=9, teaser=""))]
    got = [(r.page_id, r.text, r.n_chars) for r in html_text.main_texts(pages(rows)).collect()]
    expected = [(n, TEXT.format(n=n)) for n in [*range(10), 9]] + [(20, ""), (21, ""), (22, "just text"), (23, "a b c")]
    assert sorted(got) == sorted((i, t, len(t)) for i, t in expected)


def test_hosts_beyond_the_broadcast_bound(pages, monkeypatch):
    monkeypatch.setattr(html_text, "BROADCAST_HOSTS", 0)
    rows = [(n, f"https://h{n % 3}.example/", PAGE.format(n=n, teaser="")) for n in range(12)]
    assert sorted(r.text for r in html_text.main_texts(pages(rows)).collect()) == sorted(TEXT.format(n=n) for n in range(12))


BODY = "<p>" + "A sentence of the body. " * 20 + "</p>"


@pytest.mark.parametrize("article", [
    f"<h1>Heading</h1><p>The lead.</p><div class=body>{BODY}</div>",
    f"<div class=top><h1>Heading</h1><p>The lead.</p></div><div class=body>{BODY}</div>",
    f"<div class=top><h1>Heading</h1>The lead.<br></div><div class=body>{BODY}</div>",
])
def test_nested_and_split_articles_stay_whole(pages, article):
    html = f"<body><div class=tags><a href=/x>A linked tag.</a></div><article>{article}</article><div>Copyright Example.</div>"
    flat = f"<body><article><div class=body>{BODY}</div></article>"
    rows = [(n, "https://host.example/", html if n < 2 else flat) for n in range(6)]
    body = ("A sentence of the body. " * 20).strip()
    got = {r.page_id: r.text for r in html_text.main_texts(pages(rows)).collect()}
    assert got == {n: f"Heading The lead. {body}" if n < 2 else body for n in range(6)}


@pytest.mark.parametrize("names", ["class='content has-sidebar'", "class=no-sidebar", "class='post share-enabled'",
                                   "id=widget_0", "class=comments-open"])
@pytest.mark.parametrize("tag", ["div", "span", "form"])
def test_names_that_tell_of_layout(tag, names):
    html = f"<{tag} {names}>{BODY}<div class=sidebar-left>side</div><p class=ad>buy</p></{tag}><div class=share>share</div>"
    assert [b.text for b in html_text.blocks(html)] == [("A sentence of the body. " * 20).strip()]


@pytest.mark.parametrize("name", """site-header main-menu site-footer left-sidebar site-notice google-ad post-comments top-nav
    cookie-banner page_footer header reader-comments social-links newsletter-box widget-area related-posts footer-widgets""".split())
@pytest.mark.parametrize("article", ["<div class=post>{}</div>", "<article>{}</article>"])
def test_names_of_parts_that_are_left_out(name, article):
    html = f"<body><div class='x {name}'><p>Two short ones. Both left out.</p></div>{article.format(BODY)}</body>"
    assert [b.text for b in html_text.blocks(html)] == [("A sentence of the body. " * 20).strip()]
    assert [b.text for b in html_text.blocks(html.replace("class='x ", "id='"))] == [("A sentence of the body. " * 20).strip()]


def test_the_host_overrules_stray_sentences(pages):
    page = "<body><div class=box>{}</div><div class=post><h1>Title</h1>" + BODY + "</div></body>"
    rows = [(n, "https://host.example/", page.format("")) for n in range(9)]
    rows += [(9, "https://host.example/", page.format("<p>Something else. Read it too.</p>")),
             (10, "https://host.example/", page.format("<p>Most of the page is here. </p>" * 60))]
    got = {r.page_id: r.text for r in html_text.main_texts(pages(rows)).collect()}
    text = "Title " + ("A sentence of the body. " * 20).strip()
    assert [got[n] for n in range(10)] == [text] * 10
    assert got[10] == "Most of the page is here. " * 60 + text


def test_a_short_lead_stays_with_its_article():
    page = html_text.blocks(f"<article><div class=lead>Short lead</div><div class=body>{BODY}</div></article>")
    assert html_text.main_text(page, None).startswith("Short lead A sentence")


def test_long_advert_beside_a_short_article():
    html = f"<div class=ad>{BODY}</div><article><h1>Short.</h1></article>"
    assert [b.text for b in html_text.blocks(html)] == ["Short."]


def test_long_reader_comments_are_left_out():
    html = f"<p>Short.</p><div id=comments class=comments-area>{BODY}</div>"
    assert [b.text for b in html_text.blocks(html)] == ["Short."]


def test_unclosed_and_long_markup():
    assert [b.text for b in html_text.blocks("<p>a<!-- open comment <p>b")] == ["a"]
    assert [b.text for b in html_text.blocks('<div class="x>ok</div><p>b</p>')][-1:] == ["b"]
    assert len(html_text.blocks("<div>" * 3000 + "x" * 200_000)[0].text) == 200_000


def test_empty_table(pages):
    assert html_text.main_texts(pages([])).count() == 0
