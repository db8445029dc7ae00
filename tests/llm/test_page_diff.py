"""Tests for main text extraction. All sites and pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import queries
from tallyloom.llm.html_lines import FURNITURE, extract_lines
from tallyloom.llm.page_diff import longest_common_subsequence, extract_main_text
from tests.llm.corpus import create_table_df, read_rows, generate_text
from tests.support import assert_same_rows

LINE_COUNTS = ("n_shared_lines", "n_restored_lines", "n_marked_lines")


def extract_article_text(page_html: str | None) -> str:
    """Extract the text from a page whose content is in a single <article> element without attributes."""
    article_html = "".join(re.findall("(?s)<article>(.*)</article>", page_html or ""))
    return " ".join(
        html.unescape(re.sub("<[^>]*>", " ", article_html.replace("<b>", ""))).split()
    )


def make_non_semantic_page(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    return "".join(
        f"<div>{line}</div>"
        for line in (f"Welcome to {site}", *paragraphs, f"All about {site}")
    )


def extract_texts_by_id(spark, pages: list[tuple]) -> dict[int, str]:
    return dict(
        extract_main_text(create_table_df(spark, "pages", pages))
        .select("page_id", "text")
        .collect()
    )


def test_extracts_article_text_from_semantic_markup(spark, corpus_dir):
    pages = [
        (page, extract_article_text(page["html"]))
        for page in read_rows(corpus_dir, "pages")
    ]
    expected = [
        {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
        for page, text in pages
    ]
    assert_same_rows(queries.page_texts(spark, corpus_dir).drop(*LINE_COUNTS), expected)


def test_diffing_alone_removes_boilerplate_per_site_section(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sites = ["one.example/news", "one.example/shop", "two.example/news"]
    pages = [
        (
            n,
            f"https://{sites[n % 3]}/{n}",
            make_non_semantic_page(sites[n % 3], generate_text(n, 30)),
        )
        for n in range(90)
    ]
    assert extract_texts_by_id(spark, pages) == {
        n: generate_text(n, 30) for n in range(90)
    }


def test_preserves_text_of_duplicate_pages_single_page_sites_and_shared_paragraphs(
    spark,
):
    story = generate_text("story", 40)
    other_story = generate_text("other", 40)
    render_page = "<article><p>{}</p><p>Both say this.</p><div>Print this page</div></article>".format
    pages = [
        (1, "http://copies.example/a", make_non_semantic_page("copies", other_story)),
        (
            2,
            "https://WWW.Copies.example/b#top",
            make_non_semantic_page("copies", story),
        ),
        (3, "http://copies.example/b", make_non_semantic_page("copies", story)),
        (
            4,
            "http://copies.example:80/b?from=feed",
            make_non_semantic_page("copies", story),
        ),
        (5, "http://copies.example/c", make_non_semantic_page("copies", "Short.")),
        (6, "http://lone.example/a", make_non_semantic_page("copies", story)),
        (7, "http://prose.example/a", render_page(story)),
        (8, "http://prose.example/b", render_page(other_story)),
    ]
    assert extract_texts_by_id(spark, pages) == {
        1: other_story,
        2: story,
        3: story,
        4: story,
        5: "Short.",
        6: f"Welcome to copies {story} All about copies",
        7: f"{story} Both say this.",
        8: f"{other_story} Both say this.",
    }


def test_removes_boilerplate_when_adjacent_pages_are_duplicates(spark):
    story = generate_text("story", 40)
    other_story = generate_text("other", 40)
    pages = [
        (
            n,
            f"http://a.example/b?from={n}",
            f"{make_non_semantic_page('a', story)}<!-- {n} -->",
        )
        for n in range(50)
    ]
    pages += [(50, "http://a.example/c", make_non_semantic_page("a", other_story))]
    pages += [
        (n, f"http://mirror.example/{n}", make_non_semantic_page("a", story))
        for n in (51, 52, 53)
    ]
    mirror_texts = dict.fromkeys((51, 52, 53), f"Welcome to a {story} All about a")
    assert (
        extract_texts_by_id(spark, pages)
        == dict.fromkeys(range(50), story) | {50: other_story} | mirror_texts
    )


@pytest.mark.parametrize(
    "use_markup, expected",
    [
        (True, ("Story number 1. Both say this.", 2, 1, 1)),
        (False, ("Story number 1. Buy 1", 2, 0, 0)),
    ],
)
def test_reports_line_counts_for_each_step(spark, use_markup, expected):
    render_page = "<nav>Home</nav><article><p>Story number {0}.<p>Both say this.</article><div class=ad>Buy {0}</div>".format
    pages_df = create_table_df(
        spark, "pages", [(n, f"http://a.example/{n}", render_page(n)) for n in (1, 2)]
    )
    extracted_df = extract_main_text(pages_df, use_markup=use_markup).where(
        "page_id = 1"
    )
    assert extracted_df.select("text", *LINE_COUNTS).collect() == [expected]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<title>T</title><style>p{}</style><script>a='</p>'</script><!-- <p>x --><p>a<b>b</b>c<br>d",
            "abc d",
        ),
        (
            "<p>1 < 2 &amp;&lt;b&gt; &#233;&#x41;&nbsp;\n z</p><p title='a>b'>y",
            "1 < 2 &<b> éA z y",
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f",
            "x",
        ),
        (
            "<body class='menu-open'><div class='has-sidebar'><p class=ad>a<p>x</div><div id=comments>c</div>",
            "x",
        ),
        (
            "<div>out</div><article><header><h1>t</h1></header>x <span class='ad-label'>a</span></article>",
            "t x",
        ),
        (
            "<main><p>x</p><section class='comments'><article><p>c</p></article></section></main>",
            "x",
        ),
        (
            "<form><main><p>x</p></main></form><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>",
            "x",
        ),
        ("<P HIDDEN>h</P><p style='display: none'>h</p></div>x<script>cut off", "x"),
        ("<div>" * 50_000 + "deep &#" + "9" * 5000 + ";" + "<a b='" * 50_000, "deep �"),
    ],
    ids=[
        "hidden content",
        "references",
        "tags",
        "names",
        "article",
        "comments",
        "main",
        "broken",
        "hostile",
    ],
)
def test_markup_rules(page, text):
    assert (
        " ".join(line.text for line in extract_lines(page) if line.role != FURNITURE)
        == text
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_longest_common_subsequence_is_valid_and_optimal(left, right):
    lengths = [0] * (len(right) + 1)
    for left_value in left:
        prev_lengths = lengths.copy()
        for i, right_value in enumerate(right):
            lengths[i + 1] = (
                prev_lengths[i] + 1
                if left_value == right_value
                else max(prev_lengths[i + 1], lengths[i])
            )
    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(positions) == lengths[-1] and positions == sorted(set(positions))
    assert all(left[i] in right_iter for i in positions)
