"""All HTML pages in these tests, including the malformed ones, are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from epitide.llm import queries
from epitide.llm.html_extraction import (
    find_cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
    text_to_tag_ratios,
)
from epitide.llm.html_lines import parse_html_lines
from tests.llm.corpus import sorted_rows, generate_text, read_table, table

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
SECTIONS = "".join(f"<section><p>{block}</section>" for block in BLOCKS[1:])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
TEASER = f"<div><span>{generate_text(4, 12)}</span> <b>now</b></div>"
BOILERPLATE = f"<p>{generate_text(5, 300)}</p>"

LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE}</header><article>{TITLE}{BODY}</article><aside>{BOILERPLATE}</aside>",
    "no hints at all": f"<div>{MENU}{TEASER}<div>{TITLE}{BODY}</div>{MENU}{TEASER}</div>",
    "teasers right beside it": f"{TEASER}<div>{TITLE}{BODY}</div>{TEASER}",
    "flat": f"<body>{MENU}{TITLE}{BODY}{MENU}<p>All rights reserved</p></body>",
    "table": f"<table><tr><td>{MENU}<p>{generate_text(6, 9)}<td>{TITLE}{BODY}<tr><td>Imprint</table>",
    "title apart": f"{TEASER}<div>{TITLE}<div class=text>{BODY}</div></div>{TEASER}",
    "title area": f"<article><header>{TITLE}<p>By a writer</p></header>{BODY}</article>",
    "sections": f"{MENU}<main>{TITLE}{SECTIONS}",
    "paragraphs as divs": f"{MENU}<div>{TITLE}{BODY.replace('p>', 'div>')}</div>{TEASER}",
    "comments": f"<div>{TITLE}{BODY}</div><div id=userComments><article>{BOILERPLATE}</article></div>",
    "furniture inside": f"""<article class="post has-comments tag-social">{TITLE}
        <div class="ad-slot">{BOILERPLATE}</div><form>{BOILERPLATE}</form><div hidden>{BOILERPLATE}</div>{BODY}{MENU}
        <script>let end = "</p></article>"</script><!-- {BOILERPLATE} --></article>""",
    "a longer unnamed notice": f"<div>{BOILERPLATE}</div><article>{TITLE}{BODY}</article>",
    "wrapped in a form": f"<form>{MENU}<main>{TITLE}{BODY}</main></form>",
    "one form for the page": f"<form>{MENU}<div>{TITLE}{BODY}</div><footer>{BOILERPLATE}</footer></form>",
    "a wrapper named for its sidebar": f"""<nav>{BOILERPLATE}</nav><div class="content-sidebar-wrap">
        <article>{TITLE}{BODY}</article><aside>{BOILERPLATE}</aside></div><footer>{BOILERPLATE}</footer>""",
    "main by role": f"{TEASER}<div class=menu-open><div role=main>{TITLE}{BODY}</div>{BOILERPLATE}</div>",
    "named headline": f'<div><h1 class="page-header" id="cookies">{BLOCKS[0]}</h1>{BODY}</div>',
    "missing and stray end tags": f"</div><article>{TITLE}{BODY.replace('</p>', '<b><br></i>')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(f"<title>Site</title>{LAYOUTS[layout]}").split("\n") == BLOCKS
    )


@pytest.mark.parametrize(
    "frame", ["{}", "<body>{}</body>", "<div>{}</div>", "<main>{}</main>"]
)
@pytest.mark.parametrize(
    "wrappers",
    [
        [
            "<div class=lead>{}</div>",
            "<div class=body>{}</div>",
            "<section>{}</section>",
        ],
        ["<div class=row><div class=text>{}</div></div>"] * 3,
        ["<div>{}</div>"] * 3,
        ["{}", "<div class=body><div>{}</div></div>", "{}"],
    ],
    ids=["differently named", "nested", "bare", "partly unwrapped"],
)
def test_extracts_full_article_split_across_wrappers(frame, wrappers):
    parts = [
        [generate_text(7, 120)],
        [generate_text(n, 90) for n in range(10, 20)],
        [generate_text(8, 120), "The end."],
    ]
    paragraphs = ("".join(f"<p>{block}</p>" for block in part) for part in parts)
    lead, body, rest = map(str.format, wrappers, paragraphs)
    page = frame.format(f"{TITLE}{lead}{body}{rest}<aside>{BOILERPLATE}</aside>")
    assert extract_page_text(f"{MENU}{page}{MENU}{TEASER}").split("\n") == sum(
        parts, [BLOCKS[0]]
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=header>{TITLE}{BOILERPLATE}</div><article></article><footer>{BOILERPLATE}</footer>",
        f"<aside><article>{TITLE}{BOILERPLATE}</article></aside>",
        f"<form>{BOILERPLATE}</form>",
    ],
    ids=["site name", "teaser", "form"],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_page_text(page) == ""


def test_preserves_comments_in_code_blocks():
    code_block = (
        '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>'
    )
    text = extract_page_text(f"<article>{TITLE}{BODY}{code_block}</article>")
    assert text.split("\n") == [*BLOCKS, "x = 1 # one"]


def test_extracts_articles_from_sample_pages(spark, larger_dir):
    expected = []
    for page in read_table(larger_dir, "pages").to_pylist():
        blocks = re.search("(?s)<article>(.*)</article>", page["html"])[1].split("<p>")
        block_texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, block_texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(queries.page_texts(spark, larger_dir).collect()) == sorted_rows(
        expected
    )


def test_text_density_finds_articles_without_semantic_markup(larger_dir):
    pages = read_table(larger_dir, "pages")["html"].to_pylist()
    stripped_pages = [
        re.sub(r"<(/?)(article|div|footer|nav)\b[^>]*", r"<\1div", page)
        for page in pages
    ]
    assert (
        np.mean(
            [
                extract_page_text(a) == extract_page_text(b)
                for a, b in zip(pages, stripped_pages)
            ]
        )
        > 0.9
    )


def test_tag_ratios_smoothing_and_cluster_threshold():
    lines = parse_html_lines(
        '<p>twelve chars</p><li><a href="/">a link</a> too<nav>a long menu</nav>'
    )
    assert text_to_tag_ratios(lines).tolist() == [12, 1, 0]
    assert gaussian_smooth(np.array([0, 1, 0]), 1) == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert find_cluster_threshold(np.array([1, 80, 3, 100, 60, 20])) == 60


HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<!",
    "<![",
    "<!--",
    "&",
    "&#",
    '"',
    "=",
    " ",
    "text",
    "9" * 5000,
]
HTML_FRAGMENTS += [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div td tr li a article nav br".split()
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_yields_whitespace_normalized_blocks(markup):
    text = extract_page_text(markup)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    cases = [
        (0, None, None, ""),
        (1, "a", "", ""),
        (2, "b", MENU, ""),
        (
            None,
            "c",
            "<p> x&amp;lt; <i>caf</i>&eacute;\n&#128512;&nbsp;</p>",
            "x&lt; café 😀",
        ),
        (5, "f", f"<![x]>a&#{'9' * 5000};", "a\ufffd"),
        (3, "d", "just text", "just text"),
        (3, "d", "just text", "just text"),
        (
            4,
            "e",
            "<div>" * 20_000 + "<p>deep</p>" * 20_000,
            "\n".join(["deep"] * 20_000),
        ),
    ]
    pages_df = table(spark, "page_id long, url string, html string", cases).withColumn(
        "text", lit(1)
    )
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert sorted_rows(extract_main_text(pages_df).collect()) == sorted_rows(expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
