"""Main text against the marked article, on pages the trees have not seen, and on made-up pages."""

import html
import re

from cardseg.llm.main_text import Page, extract_main_text, fit_main_text, page_texts


def article(source):
    """The blocks of the article element, read off the markup."""
    inner = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    blocks = re.split(r"</?(?:p|h1|h2|h3|ul|li|div|blockquote|pre|table|tr|td)\b[^>]*>", inner)
    texts = (html.unescape(re.sub("<[a-z/][^>]*>", "", re.sub("<br/?>", " ", b))) for b in blocks)
    return " ".join(filter(None, (" ".join(t.split()) for t in texts)))


def test_all_pages(spark, sf001):
    sources = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = page_texts(spark, sf001).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: article(s) for i, s in sources.items()}
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_unseen_pages_and_odd_rows(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    trees = fit_main_text(pages.where("page_id % 2 = 0"))
    unseen = pages.where("page_id % 2 = 1")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(unseen, trees).collect()}
    assert texts == {r["page_id"]: article(r["html"]) for r in unseen.collect()}
    para = "A sentence of the story, with some length to it, goes on and on. " * 5
    made_up = f"""<body><header>Site</header><nav><a href=/>Home</a></nav><main><h1>A &amp; B</h1><p>{para}<p>Two
      <b>bo</b>ld&nbsp;words<form>Name <input></form><div class="comments"><p>First!</div></main>
      <aside>More</aside><footer>Imprint</footer>"""
    rows = [(1, made_up, "x"), (1, made_up, "x"), (2, None, "x"), (3, "", None), (4, "<p", None), (5, "<script>x", None), (None, "<article>" + "<p>long words</p>" * 20_000, None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id LONG, html STRING, text STRING"), trees).collect()
    story = f"A & B {para}Two bold words"
    assert [r["text"] for r in got][:6] == [story, story, "", "", "", ""]
    assert got[6]["text"] == " ".join(["long words"] * 20_000)
    none = pages.limit(0)
    assert extract_main_text(none, fit_main_text(none)).count() == 0


def test_wrappers_named_after_surroundings(spark, sf001):
    trees = fit_main_text(spark.read.parquet(f"{sf001}/pages.parquet"))
    para = "A sentence of the story, with some length to it, goes on and on. " * 5
    story = f"<h1>Title</h1><p>{para}</p><p>{para}</p>"
    aside = "<div class='sidebar'><ul><li><a href=/a>More</a></li><li><a href=/b>News</a></li></ul></div>"
    pages = [
        f"<body><div class='page {name}'><{tag}>{story}</{tag}>{aside}</div><footer>Imprint</footer></body>"
        for name in ("has-sidebar", "no-sidebar", "header-fixed", "plain")
        for tag in ("article", "main")
    ]
    named = f"<div class='post'>{story}</div>"
    pages.append(f"<body><div class='layout has-sidebar'>{named}{aside}</div><footer>Imprint</footer></body>")
    pages.append(f"<body><form action='/'><div class='page'>{named}{aside}</div><footer>Imprint</footer></form></body>")
    pages.append(f"<body><div class='page'><article class='post allow-comments'>{story}</article>{aside}</div></body>")
    pages.append(f"<body><main><div class='with-sidebar'><article>{story}</article>{aside}</div></main></body>")
    got = extract_main_text(spark.createDataFrame([(p,) for p in pages], "html STRING"), trees).collect()
    assert [r["text"] for r in got] == [f"Title {para}{para}".strip()] * len(pages)


def test_self_closed_and_custom_elements_hide_no_text():
    source = """<p>one <svg class="icon"/> two</p><svg viewBox='0 > 1' /><button-group><p>three</p></button-group>
      <svg><path d="M0"/><text>drawn</text></svg><button>press</button><p>four</p>"""
    page = Page(source)
    assert page.text([True] * len(page.tag)) == "one two three four"


def test_images_and_other_inline_elements_split_no_word():
    page = Page("<p>un<img src=a.png>broken<picture><source src=b><img src=b></picture> words<hr>next</p>")
    assert page.text([True] * len(page.tag)) == "unbroken words next"
