"""Test main text extraction on HTML pages with known article content."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardtally.llm import jobs
from cardtally.llm.html_extraction import extract_main_text
from cardtally.llm.html_tree import Page
from cardtally.llm.main_content import extract_article_text
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_multiset, frame

BODY = generate_text(1, 60)


def collect_extracted_texts(spark, rows) -> Counter:
    pages_df = with_conflicting_columns(
        frame(spark, "page_id long, url string, html string", rows).repartition(3)
    )
    extracted = extract_main_text(pages_df).collect()
    assert Counter((row.page_id, row.url) for row in extracted) == Counter(
        row[:2] for row in rows
    )
    assert all(row.n_chars == len(row.text) for row in extracted)
    return Counter((row.page_id, row.text) for row in extracted)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<p>a &amp; b&nbsp;&#233;&#x1F600; &lt;p&gt;</p>", "a & b é😀 <p>"),
        (
            "<P>one\n\t two<p>th<b>re</b>e <i>x</i><br>four</br>five",
            "one two\nthree x\nfour\nfive",
        ),
        (
            "<title>t</title><script>a = '</p><p>no'</script><style>p{}</style><!-- <p>no --><p>yes",
            "yes",
        ),
        ('<p title="a>b">1 < 2</p><script>never closed', "1 < 2"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        ("<p hidden>no</p><p style='display: none'>no<p>yes</div></span>", "yes"),
        (
            "<header><h1>Site</h1></header><nav>m</nav><main><p>yes</main><aside>s</aside><footer>f</footer>",
            "yes",
        ),
        (
            "<article><header><h1>Title</h1>by me</header><p>text<form>mail</form></article>after",
            "Title\ntext",
        ),
        (
            "<article><p>a<div class='inline-ad'>buy</div><p class=lead>b<div id=comments>no</div></article>",
            "a\nb",
        ),
        (
            f"<article><p>short</article><section class=comments><article>{BODY}</article></section>",
            "short",
        ),
        (
            f"<form><div class='has-sidebar'><h1>Title</h1><p>{BODY}</div></form>",
            f"Title\n{BODY}",
        ),
        (
            f"<div><a href=/>Home</a> | <a href=a>Us</a></div><div><h1>T</h1><p>{BODY}</div><div>x</div>",
            f"T\n{BODY}",
        ),
        (
            "<main><article>one</article><article>two</article><article>six</article></main>",
            "one\ntwo\nsix",
        ),
        (
            f"<div><div><h1>T</h1></div><p>{BODY}</div><div><div><p>{BODY}</div><p>{BODY}</div>",
            f"T\n{BODY}",
        ),
        ("<main><p>yes<div class='commentList'>no</div></main>", "yes"),
        (
            f"<article><h1>T</h1><p>short</article><article><p>{BODY}</article>",
            "T\nshort",
        ),
        (
            f"<main><div><h1>T</h1>{BODY}<br>end</div><div><article>a reply</article></div></main>",
            f"T\n{BODY}\nend",
        ),
        (
            f"<p>hello<div><h2>T</h2></div><div class=a><p>{BODY}</div><div class=b><p>a reply</div>",
            f"T\n{BODY}",
        ),
        (
            f"<h1>T</h1><section><p>{BODY}</section><section><p>end</section><div><p>a reply</div>",
            f"T\n{BODY}\nend",
        ),
        (
            "<article><p>a<div><b>Sponsored</b><p>no</div><p>b<div><h3>2 Comments</h3><p>no</div></article>",
            "a\nb",
        ),
        ("<div><div><i>Advertisement</i><p>no</div><p>yes</div>", "yes"),
        (
            f"<div><ul><li><a href=/>{BODY}</a></ul><article><p>short</article></div>",
            "short",
        ),
        (
            f"<div><ul><li><a href=/>{BODY}</a></ul><div class=post-header><h1>T</h1></div><p>short</div>",
            "T\nshort",
        ),
        ("plain text", "plain text"),
    ],
)
def test_extracts_article_text_from_single_page(source, expected):
    assert extract_article_text(Page(source), set(), set()) == expected


TAGS = "a href=x|article|b|body|br|div|div class=ad|form|h1|h2|header|html|li|main|p|script|section|td|ul".split(
    "|"
)
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<",
    "<!--",
    "-->",
    "&#0;",
    " ",
    "Comments",
    BODY,
]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30), st.integers(1, 4))
def test_malformed_html_yields_trimmed_nonempty_lines(fragments, stride):
    page = Page("".join(fragments))
    template_digests = {element.digest for element in page.elements[1::stride]}
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_article_text(
            page, template_digests, template_digests
        ).splitlines()
    )


def test_removes_unmarked_boilerplate_only_when_repeated_within_host(cluster_like):
    blurb = generate_text(900, 80)
    offer = generate_text(901, 15)

    def build_page(seed: int) -> str:
        article = f"<h2>{generate_text(seed, 4)}</h2><p>{generate_text(seed, 40)}<div data-visit={seed}>{offer}</div><p>End {seed}"
        return f"<div>{blurb}</div><div>{article}<p>Thanks for reading</div>"

    rows = [
        (seed, f"http{'s' * (seed % 2)}://BIG.example.org:80/{seed}", build_page(seed))
        for seed in range(30)
    ]
    rows += [
        (30, "https://small.example.org/", build_page(30)),
        (31, None, build_page(31)),
        (32, "no host", build_page(32)),
    ]
    expected = [
        (seed, f"{generate_text(seed, 4)}\n{generate_text(seed, 40)}\nEnd {seed}")
        for seed in range(30)
    ]
    expected += [
        (
            seed,
            f"{blurb}\n{generate_text(seed, 4)}\n{generate_text(seed, 40)}\n{offer}\nEnd {seed}\nThanks for reading",
        )
        for seed in (30, 31, 32)
    ]
    assert collect_extracted_texts(cluster_like, rows) == Counter(expected)


def test_removes_boilerplate_from_each_layout_of_large_host(cluster_like):
    def build_page(seed: int) -> str:
        tag = ("article", "main", "div")[seed % 3]
        notice = generate_text(900 + seed % 3, 15)
        return f"<{tag}><h1>Title {seed}</h1><p>{generate_text(seed, 40)}<div><p>{notice}</div><p>Edition {seed % 3}</{tag}>"

    rows = [
        (seed, f"https://big.example/{seed}", build_page(seed)) for seed in range(300)
    ]
    expected = [
        (seed, f"Title {seed}\n{generate_text(seed, 40)}\nEdition {seed % 3}")
        for seed in range(300)
    ]
    assert collect_extracted_texts(cluster_like, rows) == Counter(expected)


def test_preserves_duplicate_content_and_series_titles_on_large_host(spark):
    def build_page(title: str, div_text: str, body_text: str) -> tuple[str, str]:
        return (
            f"<main><div><h1>{title}</h1></div><div><p>{div_text}</div><p>{body_text}</main>",
            f"{title}\n{div_text}\n{body_text}",
        )

    pages = [
        build_page("Copied", "A caption", generate_text(seed % 2, 40))
        for seed in range(220)
    ]
    pages += [
        build_page("Reprinted", BODY, generate_text(seed, 35)) for seed in range(150)
    ]
    pages += [
        build_page("Daily notes", f"Day {seed}", generate_text(seed, 40))
        for seed in range(150)
    ]
    rows = [
        (page_id, "https://big.example/", source)
        for page_id, (source, _) in enumerate(pages)
    ]
    assert collect_extracted_texts(spark, rows) == Counter(
        enumerate(text for _, text in pages)
    )


def test_preserves_duplicate_articles_and_quoted_passages(spark):
    def build_row(page_id: int, host: str, *paragraphs: str) -> tuple:
        return (
            page_id,
            f"https://{host}/",
            f"<div>Menu</div><article><p>{'<p>'.join(paragraphs)}</article>",
        )

    rows = [build_row(seed, "copies.example", BODY) for seed in range(10)]
    rows += [build_row(seed, "near.example", BODY, str(seed)) for seed in range(10, 20)]
    rows += [
        build_row(
            seed, "quotes.example", generate_text(seed, 90), *[BODY] * (seed < 27)
        )
        for seed in range(20, 30)
    ]
    expected = [
        (page_id, source[27:-10].replace("<p>", "\n")) for page_id, _, source in rows
    ]
    assert collect_extracted_texts(spark, rows) == Counter(expected)


def test_preserves_duplicate_and_empty_articles_without_semantic_tags(spark):
    def build_row(page_id: int, host: str, text: str) -> tuple:
        ad_html = f"<div class=ad>{page_id}</div>" if host == "mixed" else ""
        return (
            page_id,
            f"https://{host}.example/",
            f"{ad_html}<nav>Menu</nav><div><p>{text}</div>",
        )

    texts = [BODY] * 12 + [generate_text(seed, 30) for seed in range(12, 19)] + [""]
    rows = [
        build_row(page_id, "mixed", f"{text}</div><div>About us")
        for page_id, text in enumerate(texts)
    ]
    rows += [build_row(page_id, "mirror", BODY) for page_id in range(20, 30)]
    assert collect_extracted_texts(spark, rows) == Counter(
        enumerate(texts + [BODY] * 10)
    )


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<pre><button>Copy</button><code>f() <span class='token comment'># one</span></code></pre>",
            ["f() # one"],
        ),
        ("<p><code>x</code> <span class=share>Share</span>", ["x"]),
        (
            "<h2 id=related-work>Related <em>work</em></h2><p>Some",
            ["Related work", "Some"],
        ),
        (
            "<h2 id=related-posts>Related posts</h2><h2 id=reply-title>Your say</h2><h2 id=share>Share</h2>",
            [],
        ),
        ("<h2 id=social-life hidden>Social life</h2>", []),
        (
            "<section><header><h2>Part</h2><h3>By us</h3><p>Today</header><p>Some</section>",
            ["Part", "Some"],
        ),
        (
            "<header hidden><h2>Part</h2></header><aside><header><h2>Elsewhere</h2></header></aside>",
            [],
        ),
    ],
)
def test_distinguishes_article_code_and_headings_from_boilerplate(markup, lines):
    page = Page(
        f"<header><h2>Site</h2></header><article><h1>Title</h1><p>{BODY}</p>{markup}</article>"
    )
    assert extract_article_text(page, set(), set()).split("\n") == [
        "Title",
        BODY,
        *lines,
    ]


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(seed, 30) for seed in range(4000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "//a", "<nav>x</nav>"),
        (None, "//b", "<p>x"),
        (4, "//c", "<p>y"),
    ]
    rows += [
        rows[-1],
        (5, "//d", "<div>" * 20_000 + "deep"),
        (6, "//e", "<p>".join(paragraphs)),
    ]
    rows += [(7, "//f", "<a x='" * 20_000)]
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, "x"),
        (4, "y"),
        (4, "y"),
        (5, "deep"),
        (6, "\n".join(paragraphs)),
        (7, ""),
    ]
    assert collect_extracted_texts(spark, rows) == Counter(expected)
    assert not collect_extracted_texts(spark, [])


@pytest.mark.parametrize(
    ("digits", "character"),
    [("9" * 5000, "\ufffd"), ("0" * 5000 + "233", "é"), ("0" * 5000, "\ufffd")],
    ids=["too large", "padded", "zero"],
)
def test_decodes_numeric_character_references_of_any_length(digits, character):
    assert (
        extract_article_text(Page(f"<p>a&#{digits};b"), set(), set())
        == f"a{character}b"
    )


def test_handles_thousands_of_ads_or_nested_ad_wrappers():
    source = (
        "<h1>Title</h1>"
        + "<div><p>Advertisement</p><p>Buy now</p></div><p>Text</p>" * 10_000
    )
    assert (
        extract_article_text(Page(source), set(), set()) == "Title" + "\nText" * 10_000
    )
    assert (
        extract_article_text(
            Page("<div class=ad>" * 20_000 + "<main>Text</main>"), set(), set()
        )
        == "Text"
    )


def test_job_extracts_full_article_from_every_page(spark, data_dir):
    def extract_expected_text(source: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page.page_id, extract_expected_text(page.html))
        for page in jobs.read_table(spark, data_dir, "pages").collect()
    ]
    assert collect_multiset(
        jobs.page_texts(spark, data_dir), "page_id", "text"
    ) == Counter(expected)
