import html
import random
import re
import time
from difflib import ndiff
from functools import cache
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import queries
from carelake.llm.main_text import longest_common_subsequence, extract_main_text
from carelake.llm.page_lines import Page
from carelake.sources.tables import read_table
from tests.llm.corpus import LONG_TEXT, documents, generate_text
from tests.support import assert_rows, data_folder

SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = (
    "This site keeps small files on your computer, and by reading on you agree to that. "
    * 3
)

# Placeholders: {0} is the headline, {1} the paragraphs, and {2} filler text that differs on each page.
LAYOUTS = [
    f"<p>Our site</p><p>{COOKIE_NOTICE}</p><h1>{{0}}</h1>{{1}}<p>All rights reserved</p>",
    f"<div><div>{COOKIE_NOTICE}</div><div>{COOKIE_NOTICE}!</div></div><div><h1>{{0}}</h1>{{1}}</div><div><p>{{2}}</p></div>",
    f"<table><tr><td><a href=/a>{{2}}</a><br><a href=/b>b</a><td><h1>{{0}}</h1>{{1}}<tr><td>{COOKIE_NOTICE}</table>",
    "<header><h1>Site</h1></header><article><header><h1>{0}</h1></header>{1}<p>Subscribe today</p><aside>{2}</aside>"
    "<section id=comments><article><p>{2} {2} {2}</article></section></article><footer>{2}</footer>",
    "<form><div class='page has-sidebar'><h1>{0}</h1><div class=postBody>{1}<div class=ad-slot>{2}</div></div>"
    "<div class=sidebar>{2}</div></div></form>",
    "<main><h1>{0}</h1>{1}<ul><li><a href=/x>{2}</a></ul><form><label>{2}</label></form><p hidden>{2}</p></main>",
]


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=14).map(tuple)] * 2)
def test_longest_common_subsequence_matches_reference(left, right):
    @cache
    def lcs_length(a: tuple, b: tuple) -> int:
        if not a or not b:
            return 0
        skip_length = max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        return max(skip_length, (a[0] == b[0]) + lcs_length(a[1:], b[1:]))

    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(left, right)
    assert all(left[index] in remaining for index in indices)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<P>a <b>b</b>c<br>d\n e<p>f &amp;lt; &#233;&nbsp;g",
            ["a bc d e", "f &lt; é g"],
        ),
        (
            "<p>a <a title='</p><!--'>b</a></p><!-- <p>c --><script>'</p>'</SCRIPT >d",
            ["a b", "d"],
        ),
        (
            "<div>a<br> <br>b<ul><li>c<li>d</ul>1 < 2</div>",
            ["a", "b", "c", "d", "1 < 2"],
        ),
        (
            "<title>t</title><svg/>a<button>b</button><span style='display: none'>c</span><p>d<i x='",
            ["a", "d"],
        ),
        (f"&#{'9' * 5000};", ["�"]),
    ],
)
def test_page_parses_visible_blocks_into_lines(markup, lines):
    assert [line.text for line in Page(markup).lines] == lines


@pytest.mark.parametrize(
    "unit", ["x<y ", "<p ", "<div>x", "<b></i>", "<!--", "<script>", "<a b='"]
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    Page(unit * 100_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("run_pages", [2, 1024])
def test_removes_boilerplate_and_keeps_article_in_every_layout(spark, run_pages):
    rng, rows, expected = random.Random(0), [], []
    for host, layout in enumerate(LAYOUTS):
        for page_no in range(9):
            title, *body = generate_text(rng, 5), *(
                generate_text(rng, 25) for _ in range(2 + page_no % 3)
            )
            body += ["A line that three neighbouring articles quote"] * (page_no < 3)
            page = layout.format(
                title,
                "".join(f"<p>{text}</p>" for text in body),
                generate_text(rng, 20),
            )
            rows.append(
                (
                    len(rows),
                    f"http{'s' * (page_no % 2)}://Site{host}.example/news/{page_no}?a=b#c",
                    page,
                )
            )
            expected.append((len(expected), "\n\n".join([title, *body])))
    assert_rows(
        extract_main_text(documents(spark, rows, SCHEMA), run_pages=run_pages),
        "page_id text",
        *expected,
    )


def test_pairs_pages_within_same_host_and_folder(spark):
    rows = [
        (
            page_no,
            f"http://a.example/{folder}/{page_no}",
            f"<div>About {folder}</div><p>{folder} {page_no}</p>",
        )
        for folder in ("arts", "sport")
        for page_no in range(3)
    ]
    rows.append((9, "http://b.example/sport/1", "<div>About sport</div><p>alone</p>"))
    expected = [
        (f"{folder} {page_no}", 1)
        for folder in ("arts", "sport")
        for page_no in range(3)
    ]
    result_df = extract_main_text(documents(spark, rows, SCHEMA))
    assert_rows(
        result_df, "text n_shared_lines", *expected, ("About sport\n\nalone", 0)
    )


def test_keeps_article_text_when_class_or_id_contains_boilerplate_keyword(spark):
    first = "The first paragraph of the story is here."
    second = "The second one follows it."
    story = f"<p>{first}</p><p>{second}</p>"
    pages = [
        f"<article class='post comments-open'><h1>Title</h1>{story}</article>",
        f"<article class='story social-care sponsored'><h2>Title</h2>{story}</article><p>Home</p>",
        f"<div><h1>Title</h1><p>{first}</p><section id=side-effects><p>{second}</p></section></div>",
        f"<article><h1>Title</h1><h2 id=related-work>{first}</h2><section id=binary-search>{second}</section></article>",
        f"<h1>Title</h1><div class='layout sidebar-right'><article>{story}</article></div>",
        f"<article><h1>Title</h1><ul><li><a href=/x>{first}</a></ul><p>{second}<div class=social-links>Like</div></article>",
        f"<div><h1>Title</h1>{story}</div><div class=kommentare>{f'<p>{COOKIE_NOTICE}</p>' * 5}</div>",
        f"<div><h1>Title</h1>{story}</div><div class=sidebar><article><p>A teaser</p></article></div>",
    ]
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    rows.append(
        (
            20,
            None,
            "<article><p>Text<section id=discussion><h2>Discussion</h2><p>Of results</section>",
        )
    )
    rows.append(
        (
            21,
            None,
            "<div><p>tie a</p><p>tie b</p></div><nav>x</nav><table><td><div><p>tie c<p>tie d</div>",
        )
    )
    expected = [
        (page_id, f"Title\n\n{first}\n\n{second}") for page_id in range(len(pages))
    ]
    expected += [(20, "Text\n\nDiscussion\n\nOf results"), (21, "tie a\n\ntie b")]
    assert_rows(
        extract_main_text(documents(spark, rows, SCHEMA)), "page_id text", *expected
    )


def test_query_detects_templates_from_page_diffs_alone(spark, tmp_path):
    rng, pages = random.Random(5), {}
    for folder in ("a.example/news", "a.example/sport", "b.example/news"):
        top, middle, bottom = (generate_text(rng, 30) for _ in range(3))
        for page_no in range(8):
            pages[f"http://{folder}/{page_no}"] = [
                top,
                generate_text(rng, 20),
                middle,
                generate_text(rng, 20),
                bottom,
            ]
    rows = [
        (0, url, "".join(f"<p>{line}</p>" for line in lines))
        for url, lines in pages.items()
    ]
    documents(spark, rows, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))

    def get_unique_text(url: str) -> str:
        nearest_url = max(
            set(pages) - {url},
            key=lambda other_url: len(commonprefix([url, other_url])),
        )
        return "\n\n".join(
            line[2:]
            for line in ndiff(pages[url], pages[nearest_url])
            if line.startswith("- ")
        )

    assert_rows(
        queries.page_main_texts(spark, str(tmp_path)),
        "url text",
        *((url, get_unique_text(url)) for url in pages),
    )


def test_preserves_text_of_duplicate_pages_and_edge_case_rows(spark):
    template = "<title>One story</title><p>{}</p><div class=ad>{}</div>"
    rows = [
        (1, f"http://a.example/{page_no}", template.format(LONG_TEXT, page_no))
        for page_no in (1, 1, 2, 3)
    ]
    rows += [
        (None, None, "plain"),
        (3, "::", None),
        (4, "http://b.example", ""),
        (5, "http://b.example", "<nav>x"),
    ]
    expected = [(1, LONG_TEXT)] * 4 + [(None, "plain"), (3, ""), (4, ""), (5, "")]
    result_df = extract_main_text(documents(spark, rows, SCHEMA))
    assert_rows(
        result_df, "page_id text shared", *((*row, "extra") for row in expected)
    )
    assert extract_main_text(documents(spark, [], SCHEMA)).collect() == []


def test_query_extracts_article_from_every_sample_page(spark):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table(spark, data_folder("sf0.01"), "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert_rows(
        queries.page_main_texts(spark, data_folder("sf0.01")),
        "page_id url text n_chars",
        *expected,
    )
