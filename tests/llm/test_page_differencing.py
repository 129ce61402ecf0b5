import html
import re

import pytest

from tablegate.llm.kernels.html_lines import parse_page
from tablegate.llm.page_differencing import extract_main_text
from tablegate.llm.queries import page_texts
from tablegate.sources.datasets import read_table
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(template: str, title: str, *paragraphs: str) -> str:
    """Build an HTML page with no semantic markup to identify the article."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<title>{title}</title><div>Welcome to {template}</div><div>{body}</div><div>{template} is ours</div>"


def extract_page_texts(spark, *pages: tuple[str | None, str | None]) -> list[str]:
    pages_df = make_df(
        spark, PAGES_SCHEMA, *((page_id, *page) for page_id, page in enumerate(pages))
    ).repartition(3)
    return [
        body
        for _, body in collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a &amp;amp;\n b&#33;&nbsp; <b>c</b>d<br>e<p>1 < 2",
            ["a &amp; b! cd", "e", "1 < 2"],
        ),
        ('<script>"</p>"</script><!-- <p>x --><p title="a>b">y<style>z', ["y"]),
        (
            "<nav>a</nav><p class='cookieNotice'>b<p>c<aside>d</aside><form>e</form><p hidden>f<p>g",
            ["c", "g"],
        ),
        (
            "x<article><header><h1>T</h1>by me</header><p>a<div id=comments><p>b</div></article>y",
            ["T", "a"],
        ),
        (
            "<form><div class=with-sidebar><main><p>a</main><div class=sidebar>b</div></div></form>",
            ["a"],
        ),
        (
            "<div><h1>T</h1><p>the long story</div><div>teaser</div>",
            ["T", "the long story"],
        ),
        (
            "<article><p><a>link</a><ul><li><a>menu</a><li>item</ul><button>Go</button></article>",
            ["link", "item"],
        ),
        (
            "<main><article><h1>T</h1>a</article><article>a longer comment</article></main>",
            ["T", "a"],
        ),
        ("<a " * 50_000, []),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(11),
)
def test_parse_page_separates_content_from_boilerplate(markup, expected):
    assert [
        line.text for line in parse_page(markup).lines if not line.is_furniture
    ] == expected


def test_pages_are_diffed_against_nearest_url_on_same_host(any_size):
    pages = [
        (
            f"https://site.org/{section}/{n}",
            make_non_semantic_page(
                section, f"{section} {n}", text(n + len(section) * 100, 8)
            ),
        )
        for section in ("news", "recipes")
        for n in range(30)
    ]
    other_host_page = (
        "https://other.org/news/1",
        make_non_semantic_page("news", "alone", "story"),
    )
    actual = extract_page_texts(any_size, *pages, other_host_page)
    assert actual[:-1] == [
        text(n + section_length * 100, 8)
        for section_length in (4, 7)
        for n in range(30)
    ]
    assert actual[-1] == "Welcome to news\nstory\nnews is ours"


def test_duplicate_articles_and_shared_paragraphs_are_not_treated_as_template(spark):
    story = ["a long story", "a common saying"]
    other = ["something else", "a common saying"]
    duplicate = make_non_semantic_page("x", "story", *story)
    actual = extract_page_texts(
        spark,
        ("http://x/a", make_non_semantic_page("x", "a", *other)),
        ("http://x/b", duplicate),
        ("http://X/b?c=1", duplicate),
    )
    assert actual[:2] == ["\n".join(other), "\n".join(story)]
    assert "\n".join(story) in actual[2]


def test_extracts_article_text_from_sample_pages(spark, regular_data):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_sorted_rows(read_table(spark, regular_data, "pages"))
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert (
        collect_sorted_rows(
            page_texts(spark, regular_data), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


def test_handles_null_and_duplicate_ids_long_pages_and_conflicting_columns(spark):
    lines = [text(seed, 3) for seed in range(20_000)]
    rows = [
        (None, "http://x/0", make_non_semantic_page("x", "0", *lines[:10_000])),
        (1, "http://x/1", make_non_semantic_page("x", "1", *lines[10_000:])),
        *[(2, "http://x/2", make_non_semantic_page("x", "2", "twice"))] * 2,
        (3, None, "<p>no address"),
        (4, "http://y", None),
        (5, "::", ""),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, *rows))
    actual = [
        body
        for _, body in collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text"
        )
    ]
    assert actual == [
        "\n".join(lines[:10_000]),
        "\n".join(lines[10_000:]),
        "twice",
        "twice",
        "no address",
        "",
        "",
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
