"""Main-text extraction on made-up pages of several layouts."""

from growthlens.llm.pages import main_texts

LONG = "Words of the article go on &amp; on, one after another, until there are enough of them. " * 3
CLEAN = " ".join(LONG.replace("&amp;", "&").split())
MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"


def texts(spark, pages):
    df = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, host string")
    return [r.text for r in main_texts(df.repartition(2)).orderBy("page_id").collect()]


def test_layouts(spark):
    article = (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{MENU}"
               f"<!-- x --><div class='ad'>Buy this.</div><article><h1>Title</h1><p><b>{LONG}<br><p>Short&nbsp;one.</p>"
               f"<form>Mail</form></article><footer>&copy; me</footer>")
    divs = (f"<html><body><div id=header role=banner>Site</div><div class='wrap-12'><div class='post'><h1>Title</h1><p>{LONG}</p><p>En<i>d</i>.</p>"
            f"<div class='share-bar'>Share</div></div><div class='sidebar'>{LONG}{LONG}</div><div class='comments'><p>{LONG}</p></div></div></body></html>")
    expected = f"Title {CLEAN} Short one.", f"Title {CLEAN} End."
    got = texts(spark, [("http://a.example/1", article), ("http://b.example/1", divs), (None, None), ("x", ""), ("http://c.example", "plain <b>te</b>xt")])
    assert got == [*expected, "", "", "plain text"]


def test_the_host_outvotes_a_misleading_page(spark):
    page = lambda body, side: f"<body><div class=box><h1>T</h1><p>{body}</p></div><div class=links>{side}</div></body>"
    pages = [("http://a.example/%d" % i, page(LONG, "few words")) for i in range(5)] + [("http://a.example/9", page("Brief.", LONG))]
    assert texts(spark, pages) == [f"T {CLEAN}"] * 5 + ["T Brief."]


def test_wrappers_named_like_furniture_hold_their_article(spark):
    aside = f"<div class='sidebar'>{LONG}</div><div id='comments'>{LONG}</div>"
    article = f"<h1>Title</h1><p>{LONG}</p>"
    widget = "<div class='elementor-widget elementor-widget-%s'><div class='elementor-widget-container'>%s</div></div>"
    pages = [f"<div class='layout has-sidebar'><div class=post>{article}</div>{aside}</div>",
             f"<div class='content-sidebar-wrap'><main class=content>{article}</main>{aside}</div>",
             f"<form id=aspnetForm><div class=menu>Home</div><div class=post>{article}</div>{aside}</form>",
             f"<form><p>{LONG}</p></form>",
             "<div class=page>" + widget % ("title", "<h1>Title</h1>") + widget % ("text-editor", f"<p>{LONG}</p>") + widget % ("nav-menu", "Home") + "</div>",
             f"<div class=post><h1>Title</h1><p>Brief.</p></div>{aside}"]
    got = texts(spark, [(f"http://{i}.example/", f"<body>{p}</body>") for i, p in enumerate(pages)])
    assert got == [f"Title {CLEAN}"] * 3 + [CLEAN, f"Title {CLEAN}", "Title Brief."]


def test_title_and_lead_outside_the_densest_container_stay(spark):
    inner = f"<h2>Title</h2><p>Lead.</p><div class=body><p>{LONG}</p></div>"
    links = "<div class=more><a href='/1'>Another page</a> <a href='/2'>And one more</a></div>"
    pages = [f"<article>{inner}</article>", f"<header><h1>Site</h1></header><div class=post>{inner}</div>{links}", inner,
             f"<div class=page><div class=post>{inner}</div>{links}</div><div class=other>Few words</div>",
             f"<article><div class=top><h2><a href='/'>Title</a></h2></div><div class=lead>Lead.</div><div class=body>{LONG}</div></article>"]
    assert texts(spark, [(f"http://{i}.example/", f"<body>{MENU}{p}</body>") for i, p in enumerate(pages)]) == [f"Title Lead. {CLEAN}"] * 5


def test_identifiers_made_from_headings_are_no_furniture(spark):
    """Made-up pages as documentation tools write them."""
    section = "<section id='%s'><h2 id='%s'>%s</h2><p>Some words.</p></section>"
    page = (f"<article><h1>Title</h1><p>{LONG}</p><h2 id=comments>Comments</h2><p>In code.</p><h2 id=search>Search</h2>"
            + section % ("related-work", "x", "Related work") + section % ("ad-hoc_networks", "y", "Ad-hoc <i>networks</i>")
            + f"<div id=comments><h3>Comments</h3>{LONG}</div><div id='share-bar'><h3>Spread it</h3></div></article>")
    assert texts(spark, [("http://a.example/", f"<body>{page}</body>")]) == [
        f"Title {CLEAN} Comments In code. Search Related work Some words. Ad-hoc networks Some words."]


def test_a_page_unlike_its_host_keeps_its_article(spark):
    usual = f"<body><div class=box><h1>T</h1><p>{LONG}</p></div></body>"
    other = f"<body><div class=box>Teaser.</div><div class=story><h1>Title</h1><p>{LONG}</p></div></body>"
    assert texts(spark, [*[("http://a.example/%d" % i, usual) for i in range(4)], ("http://a.example/x", other)]) == [f"T {CLEAN}"] * 4 + [f"Title {CLEAN}"]


def test_deep_pages_are_read_in_time():
    """Made-up pages with 100,000 tags that never end, or that end nothing."""
    import time

    from growthlens.llm.pages import Page
    start = time.process_time()
    for tags in ("<div>" * 100_000, "<b>" * 50_000 + "<p>" * 50_000, "<span>" + "<div>" * 50_000 + "</span>" * 50_000, "<div class=menu>" * 100_000):
        page = Page(tags + "Text")
        page.best()
    assert time.process_time() - start < 40


def test_no_rows(spark):
    assert texts(spark, []) == []
