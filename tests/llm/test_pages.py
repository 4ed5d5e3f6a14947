"""Tests for article extraction from synthetic HTML pages."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.pages.density import composite_density, extract_main_blocks
from halfstar.llm.pages.dom import parse_blocks
from halfstar.llm.pages.extraction import extract_articles
from halfstar.llm.queries import page_articles
from tests.compare import assert_rows_equal
from tests.llm.corpus import SCHEMAS, documents, generate_text, read_table

ONE = generate_text(1, 60)
TWO = generate_text(2, 90)
OTHER = generate_text(3, 300)
NAV_LINKS_HTML = (
    "<div><ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12))
    + "</ul></div>"
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>No.</p><p>{TWO}</p>"
BLOCKS = ["Title", ONE, "No.", TWO]
PAGES = {
    "no hints at all": f"{NAV_LINKS_HTML}<div><div>{BODY}</div><div>Buy <a href=x>now</a></div></div><div>© Us</div>",
    "text directly in the body": f"{NAV_LINKS_HTML}{BODY}{NAV_LINKS_HTML}",
    "declared furniture": (
        f"<header>Site</header><div id='cookieBar'>{OTHER}</div><article>{BODY}</article><aside>{OTHER}</aside>"
        f"<div role=contentinfo>{OTHER}</div><form><p>{OTHER}</p></form><footer>{OTHER}</footer>"
    ),
    "longer comments": f"<div class=post>{BODY}</div><section id=comments><article><p>{OTHER}<p>{OTHER}</section>",
    "furniture inside the article": (
        f"<article><header><h1>Title</h1></header><p>{ONE}</p><div class='ad slot'>{OTHER}</div><p>No.<span hidden>x"
        f"</span></p>{NAV_LINKS_HTML}<p>{TWO}<button>Share</button></p><footer>Tags</footer></article>"
    ),
    "two regions": f"{NAV_LINKS_HTML}<div><h1>Title</h1><p>{ONE}</p></div>{NAV_LINKS_HTML}<div><p>No.</p><p>{TWO}</p></div>",
    "headline outside the richest node": f"{NAV_LINKS_HTML}<div><h1>Title</h1><div><p>{ONE}<p>No.<p>{TWO}</div></div>",
    "wrapper with a misleading name": f"<div class=has-sidebar><main>{BODY}</main><aside>{OTHER}</aside></div>",
    "form around the page": f"<form>{NAV_LINKS_HTML}<div>{BODY}</div></form>",
    "scripts and comments": f'<title>T</title><style>p{{}}</style><script>a="</p>{OTHER}"</script><!-- x -->{BODY}',
    "unclosed and stray tags": f"<article><h1>Title</h1></span><p><b>{ONE}<br><p>No.</b></p></p><p>{TWO}",
    "deep nesting": "<div>" * 5000 + BODY,
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_without_boilerplate(name):
    assert extract_main_blocks(parse_blocks(PAGES[name])) == BLOCKS


def test_preserves_article_lists_tables_quotes_and_links():
    page = f"<article><p>{ONE} <a href=x>See</a>.</p><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><blockquote>e"
    assert extract_main_blocks(parse_blocks(page)) == [f"{ONE} See.", *"abcde"]


def test_composite_density_matches_formula():
    log_base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.3) == pytest.approx(
        100 / 4 * math.log(100 / 20 * 4 / 2, log_base)
    )
    assert (
        composite_density(100, 4, 100, 4, 0.3) == composite_density(0, 0, 0, 0, 0) == 0
    )


_FRAGMENTS = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "a b p li ul td nav svg div article script".split()
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *_FRAGMENTS,
                "word ",
                "<",
                "<![x",
                "<!--",
                "&#x110000;",
                "<i hidden>",
                "<div/>",
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        block and block == block.strip()
        for block in extract_main_blocks(parse_blocks("".join(fragments)))
    )


def test_extract_articles_handles_edge_cases(spark):
    paragraphs = [generate_text(n, 20) for n in range(5000)]
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (3, "u", "<nav>Only a menu</nav>", ""),
        (
            None,
            "u",
            "Plain &amp; simple&nbsp;\n te<i>x</i>t<br>&#233;",
            "Plain & simple text é",
        ),
        *[(4, "u", "<p>a<p>b", "a\n\nb")] * 2,
        (5, "u", "<p>".join(["", *paragraphs]), "\n\n".join(paragraphs)),
    ]
    pages_df = documents(spark, [case[:3] for case in cases], SCHEMAS["pages"])
    assert_rows_equal(
        extract_articles(pages_df),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )
    assert_rows_equal(extract_articles(pages_df.limit(0)), [])


def test_extracted_text_matches_article_element_on_sample_pages(spark, medium_dir):
    expected = []
    for page in read_table(medium_dir, "pages").to_pylist():
        blocks = re.split(
            r"<[^>]*>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_articles(spark, medium_dir), expected)
