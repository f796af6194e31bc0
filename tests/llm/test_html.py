import time

from pyspark.sql import functions as F

from txnlake.llm.html_text import Page, main_text, page_texts_job

LONG = "Several words of a paragraph that is long enough to be prose, as articles have."


def text(body):
    return Page(f"<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body>{body}</body></html>").main_text()


def test_article_among_noise():
    page = f"""<header><h1>Site</h1></header><nav><ul><li><a href="/a">menu</a></li></ul></nav><!-- <p>no</p> -->
    <div class="ad">Buy this thing now, it is very good and cheap and long enough to look like prose.</div>
    <div class='cookie-notice'>We use cookies.</div><script>var t="</p><p>";</script>
    <article><header><h1>A &amp; B</h1></header><p>{LONG}<p>x &lt; y&nbsp;&#233;\n  z<br>end</p><ul><li>one<li>two <b>bold</b>er</ul>
    <form><input value=">"><p>field</p></form><aside>beside</aside><p title="a > b">Short.</p>
    <section id="comments"><p>{LONG} {LONG}</p></section></article>
    <aside class="sidebar"><p>{LONG}</p></aside><footer>&copy; me</footer>"""
    assert text(page) == f"A & B\n{LONG}\nx < y é z end\none\ntwo bolder\nShort."


def test_sections_without_an_article_element():
    page = f'<ul class="menu"><li><a href="/">x</a></li></ul><div id="main"><h2>Title</h2><div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div></div>'
    links = "".join(f'<span><a href="/{i}">go {i}</a></span>' for i in range(30))
    assert text(page + f"<div>{links}</div>") == "\n".join(["Title", LONG, LONG, LONG])


def test_unequal_sections_without_links():
    parts = [[f"Heading number {k} of it", *[f"{LONG} {LONG} {LONG}"] * n] for k, n in enumerate((6, 3, 2))]
    page = "".join(f"<section><h2>{h}</h2>{''.join(f'<p>{p}</p>' for p in ps)}</section>" for h, *ps in parts)
    want = "\n".join(line for part in parts for line in part)
    assert text(page) == text(page.replace("section", "div")) == text(f"<article>{page}</article>") == want


def test_a_linked_word_between_sections_stays():
    page = f'Read all of <a href="/x">this page</a> as well.<div><p>{LONG}</p><p>{LONG}</p></div><div><a href="/">Home</a> <a href="/b">Back</a></div>'
    assert text(page) == f"Read all of this page as well.\n{LONG}\n{LONG}"


def test_wrappers_that_look_like_noise():
    body = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
    rest = f"""<div class="ad">Buy this thing.</div><form>Search <input></form><div id="comments"><p>{LONG} {LONG} {LONG}</p></div>"""
    related = '<div class="related"><article><p>Another story.</p></article></div>'
    want = f"Title\n{LONG}\n{LONG}"
    for wrapper in ('form action="/"', 'div class="has-sidebar"', 'div class="no-sidebar"', 'div class="sidebar-layout"', 'div class="elementor-widget"', 'div class="hidden"'):
        end = wrapper.split()[0]
        assert text(f"<{wrapper}>{body}</{end}>") == want
        assert text(f"<{wrapper}><article>{body}</article></{end}>{rest}{related}") == want
        assert text(f"<{wrapper}><div>{body}</div>{rest}</{end}>") == want
        assert text(f"<{wrapper}><main>{body}</main>{rest}{related}</{end}>") == want
    parts = "".join(f'<div class="elementor-widget elementor-widget-text-editor">{part}</div>' for part in (f"<h1>Title</h1><p>{LONG}</p>", f"<p>{LONG}</p>"))
    assert text(parts + rest) == want


def test_density_tells_unnamed_adverts_and_notices():
    notice = '<div>We use cookies on this site. <a href="/c">More</a></div>'
    advert = "<div>Buy this thing now, it is good and cheap.</div>"
    parts = "".join(f"<div>{f'<p>{LONG} {LONG}</p>' * n}</div>" for n in (6, 3, 2))
    want = "\n".join([f"{LONG} {LONG}"] * 11)
    for tag in ("div", "article", "main"):
        assert text(f"{notice}<{tag}>{parts}</{tag}>{advert}") == want
    short = "<div><h2>Last</h2><p>Short end.</p></div>"
    assert text(f"{notice}<div>{parts}{short}</div>{advert}") == f"{want}\nLast\nShort end."


def test_long_broken_pages_take_time_in_proportion():
    page = "<p>word" + "<font>a</i>" * 100_000
    start = time.process_time()
    assert text(page) == "word" + "a" * 100_000
    assert time.process_time() - start < 5


def test_odd_pages(spark):
    pages = {None: "", "": "", "<nav>a</nav>": "", "just text": "just text", "<p>a": "a", "<p class=": "", "</div><p>b</p></p>": "b", "a < b": "a < b", "<script>x": ""}
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    pages |= {deep: "deep", f"<p>{'word ' * 50_000}</p>": ("word " * 50_000).strip()}
    df = spark.createDataFrame([(p, "clash") for p in pages], "html string, text string")
    assert [r.t for r in df.select(main_text("html").alias("t")).collect()] == list(pages.values())
    assert df.limit(0).select(main_text("html")).count() == 0


def test_given_pages_keep_their_articles(spark, sf001):
    rows = page_texts_job(spark, sf001).join(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html"), "page_id")
    inner = F.regexp_extract("html", r"(?s)<article>(.*)</article>", 1)
    blocks = F.filter(F.split(F.regexp_replace(inner, r"</?b>|<br>", ""), "<[^>]*>"), lambda b: F.trim(b) != "")
    for r in rows.select("text", "n_chars", blocks.alias("blocks")).collect():
        want = [" ".join(b.replace("&lt;", "<").replace("&gt;", ">").replace("&quot;", '"').replace("&#x27;", "'").replace("&amp;", "&").split()) for b in r.blocks]
        assert r.text == "\n".join(want) and r.n_chars == len(r.text)
