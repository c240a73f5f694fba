"""Main text of made-up pages: what counts as text, and what the votes of a host change."""

from __future__ import annotations

import pytest

from made_up import odd_documents, odd_rows, sentence
from ridgeline.llm.main_text import extract_main_text, pages_read

STORY = "It was a fine day, and nothing in this invented story happened twice. " * 3


def text_of(html: str) -> str:
    page = pages_read(html)
    return page.text(page.paths[page.best()])


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>One<b> t</b>wo&amp;<br>three <!-- no --> four</p><p>five\n\n six", "One two& three four five six"),
        ("just text, 1 < 2 & 3 > 2", "just text, 1 < 2 & 3 > 2"),
        ("<div>a<script>var t = '</p><p>'</script>b<style>p{}</style>c", "a b c"),
        ("<div title='a > b' class=x>shown</div>", "shown"),
        ("<script>never closed <p>text", ""),
        ("<!-- never closed <p>text", ""),
        ("&nbsp;&eacute;&#233;&#x1F600;&nbsp;", "éé😀"),
        ("<a href=/x>only</a> <a href=/y>links</a>", "only links"),
        ("", ""),
    ],
)
def test_text_and_markup(html, text):
    assert text_of(html) == text


@pytest.mark.parametrize(
    "aside",
    [
        "<nav><ul><li><a href=/>Home</a></ul></nav>",
        "<header><h2>Site name</h2></header>",
        "<div class='cookie-notice'><p>We use <div>cookies</div> here</p></div>",
        "<p class=ad>Buy this",
        "<ul class='menu main'><li>One<ul><li>Two</ul><li>Three</ul>",
        "<form><label>Name</label><input name=x><button>Send</button></form>",
        "<section id=comments><article class=comment><p>First!</p></article></section>",
        "<aside><div><p>See also</div></aside>",
        "<footer>&copy; nobody</footer>",
    ],
)
@pytest.mark.parametrize("tag", ["article", "main", "div class='entry-content'"])
def test_asides_are_left_out_before_in_and_after_the_story(aside, tag):
    inside = aside if "header" not in aside else ""
    html = f"<body>{aside}<{tag}><h1>Title</h1>{inside}<p>{STORY}</{tag.split()[0]}>{aside}</body>"
    assert text_of(html) == f"Title {STORY}".strip()


def test_names_alone_never_empty_a_page():
    assert text_of(f"<body><div class='widget'><p>{STORY}</p></div>") == STORY.strip()


def test_deep_and_unclosed_markup():
    assert text_of("<div><b>" * 30_000 + "deep" + "</i></div>" * 30_000) == "deep"


def test_pages_follow_the_template_of_their_host(spark):
    def page(n, remarks):
        # made-up remarks of readers under a name that no list knows
        return f"<body><div class='c-{n} text'><p>{sentence(n, 40)}</p></div><div class=zzz>{remarks}</div>"

    rows = [(n, f"http://a.org/{n}", page(n, "Nice.")) for n in range(30)]
    rows += [(30, "http://A.org/x?", page(30, sentence(99, 400))), (31, "http://b.org/", page(31, sentence(98, 400)))]
    out = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[n].text == sentence(n, 40) and out[n].text_path == "body/div.c-*.text" for n in range(31))
    assert out[31].text == sentence(98, 400)


@pytest.mark.parametrize("empty", [False, True])
def test_odd_pages_keep_their_columns(spark, empty):
    pages = odd_documents(spark, empty).withColumnRenamed("text", "html")
    out = extract_main_text(pages, url="lang").collect()
    assert len(out) == (0 if empty else len(odd_rows()))
    assert all(r["row"] == r.key == "extra" and r.text is not None for r in out)
