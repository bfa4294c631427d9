"""Test that inferred wrappers match all their training pages and extract only the article text."""

import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.article_slots import build_fallback_guide, extract_article
from paysieve.llm.html_tokens import Tokenizer
from paysieve.llm.main_text import extract_main_text, infer_wrappers
from paysieve.llm.wrappers import Term
from tests.llm.corpora import make_paragraph
from tests.support import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
# The sites, notices and reader comments are synthetic test data.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>
        {body}<div class="share-bar">Share this</div><section id="comments">{comments}</section></article></main>
        <aside>{teaser}</aside><form><label>Mail</label></form><footer>{notice}</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="topMenu">{menu}</div>
        <div class="cookie-note">{notice}</div>
        <div class="post-{number}"><h1>{title}</h1><div class="entry">{body}<div class="ad">{advert}</div></div></div>
        <div class="sidebar">{teaser}</div><div class="comment-list">{comments}</div></div></form>""",
    "obscure": """<div class="qa">{menu}</div><div class="qb"><p>{notice}</p></div><div class="qc"><div class="qd">
        <h1>{title}</h1>{body}<div class="qe">{advert}</div><p class="qf">{notice}</p><ul>{menu}</ul></div>
        <div class="qg">{comments}</div></div><div class="qh">{teaser}</div>""",
    "bare": """<div>{menu}</div><div>{notice}</div><div><h2>{title}</h2>{body}</div><div>{advert}</div>""",
    "tables": """<table><tr><td>{menu}<td><h3>{title}</h3>{body}<td>{advert}<tr><td>{notice}</table>""",
    "thread": """<div class="qa">{menu}</div><div class="qb"><h1>{title}</h1>{body}
        <div class="qc"><h3>Have your say</h3>{comments}</div></div>""",
    "nested": """<main><article><h1>{title}</h1>{body}<section>{letters}</section></article>{letters}</main>""",
    "titled": """<div class="header"><h1>Site</h1></div><div class="post"><div class="post-header"><h1>{title}</h1>
        </div><div class="post-body">{body}</div></div><div class="qa">{notice}</div>""",
    "branded": """<h1>Site</h1><ul>{menu}</ul><div class="qa"><h2>{title}</h2><div class="qb">{body}</div></div>""",
    "framed": """<div class="content-sidebar-wrap"><div class="content"><h2>{title}</h2>{body}</div>
        <div class="sidebar">{teaser}</div></div>""",
    "open": """<article class="post comments-open"><h1>{title}</h1>{body}</article><footer>{notice}</footer>""",
}


def make_page(layout, seed):
    """Return the HTML of a synthetic page and its expected article text."""
    title = make_paragraph(f"t{seed}", 6)
    paragraphs = [make_paragraph(f"{seed}-{i}", 40) for i in range(1 + seed % 5)]
    html = LAYOUTS[layout].format(
        number=seed,
        title=title,
        body="".join(
            f"<p>{paragraph}</p>" if i != 2 else f"<ol><li>{paragraph}</ol>"
            for i, paragraph in enumerate(paragraphs)
        ),
        menu="".join(
            f'<li><a href="/{i}">{make_paragraph(seed + i, 3)}</a></li>'
            for i in range(3 + seed % 3)
        ),
        notice=make_paragraph("notice", 300),
        advert=make_paragraph(f"advert{seed % 3}", 30),
        teaser=make_paragraph(f"teaser{seed}", 15),
        letters="".join(
            f"<article><p>{make_paragraph(f'l{seed}{i}', 60)}</article>"
            for i in range(seed % 4)
        ),
        comments="".join(
            f'<div class="qr"><p>{make_paragraph(f"c{seed}{i}", 30)}</p></div>'
            for i in range(seed % 7)
        ),
    )
    return (
        f"<!DOCTYPE html><html><head><title>x</title></head><body>{html}</body></html>",
        " ".join([title, *paragraphs]),
    )


def build_wrapper(*pages):
    wrapper = Term()
    for page_id, html in enumerate(pages):
        wrapper.learn(Tokenizer().parse(html), page_id)
    return wrapper


@pytest.fixture(scope="module")
def crawl():
    cases = [(layout, seed) for layout in LAYOUTS for seed in [*range(24), *[3] * 12]]
    return [
        (page_id, f"https://{layout}.example/{page_id}", *make_page(layout, seed))
        for page_id, (layout, seed) in enumerate(cases)
    ]


@pytest.mark.parametrize(("partitions", "max_broadcast_bytes"), [(1, 1 << 20), (7, 0)])
def test_extracts_exact_article_text_for_every_layout(
    spark, crawl, partitions, max_broadcast_bytes
):
    pages_df = make_df([row[:3] for row in crawl], PAGES_SCHEMA).repartition(partitions)
    actual = (
        extract_main_text(pages_df, max_broadcast_bytes=max_broadcast_bytes)
        .orderBy("page_id")
        .collect()
    )
    assert [
        row.url
        for row, (*_, article) in zip(actual, crawl, strict=True)
        if row.text != article
    ] == []


def test_mismatches_become_optional_terms_and_repeated_groups():
    wrapper = build_wrapper(
        "<h1>a</h1><dl><dt>b<dd>c</dl>",
        "<h1>d</h1><h2>e</h2><dl><dt>f<dd>g<dt>h<dd>i</dl>",
    )
    assert (
        wrapper.expression()
        == "<h1>#text</>(<h2>#text</>)?<dl>(<dt>#text</><dd>#text</>)+</>"
    )


def test_term_after_partial_repetition_is_excluded_from_group():
    assert (
        build_wrapper("<x></x><y></y><x></x><z></z>").expression()
        == "(<x></>(<y></>)?)+<z></>"
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.text("wxyz", max_size=6), min_size=1, max_size=3),
        min_size=1,
        max_size=3,
    )
)
def test_merged_wrapper_matches_pages_from_all_partitions(partitions):
    merged = Term()
    for tag_sequences in partitions:
        partial_wrapper = build_wrapper(
            *("".join(f"<{tag}></{tag}>" for tag in tags) for tags in tag_sequences)
        )
        merged.merge(Term.from_data(partial_wrapper.to_data()))
    pattern = re.sub(r"<(\w)></>", r"\1", merged.expression())
    assert all(
        re.fullmatch(pattern, tags)
        for tag_sequences in partitions
        for tags in tag_sequences
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<article><p>A &amp;amp; b&#233;&#x41;&nbsp;\n c<b>d</b>e<br>f<p>1 < 2</article>",
            "A &amp; béA cde f 1 < 2",
        ),
        (
            '<script>a="</p><p>no"</script><!-- <p>no --><p title="a>b">yes</P><style>p{}</style>',
            "yes",
        ),
        (
            '<article><p>a<span class="ad">no<span>no</span>no</span>b</p><p hidden>no</p></article>',
            "a b",
        ),
        (
            "<article><p><b>open<br><p>next</p></div><svg><path/>no</svg>end",
            "open next end",
        ),
        ("<nav>menu</nav><article></article><footer>a long footer</footer>", ""),
        (
            '<article class="post tag-ads"><h3 class="section-header">a</h3>b</article>',
            "a b",
        ),
        (
            "<article><h1>a</h1><p>b<div><h3>2 Comments</h3><p>no<p>no</div></article>",
            "a b",
        ),
        (
            "<article><h1>a</h1><p>b<p>c<div><div class=x><p>d</div><div class=x><p>e</div></div></article>",
            "a b c d e",
        ),
        ("no markup", "no markup"),
        ("<p>cut off<a href='x", "cut off"),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(12),
)
def test_single_page_fallback_follows_browser_parsing_rules(html, text):
    tokens = Tokenizer().parse(html)
    assert extract_article(tokens, build_fallback_guide(tokens)) == text


def test_preserves_text_of_edge_case_rows_and_duplicate_articles(spark):
    html, article = make_page("semantic", 4)
    paragraphs = [make_paragraph(seed, 50) for seed in range(5000)]
    rows = [
        (1, None, html, article),
        (None, "no host", html, article),
        (2, "//empty.example", None, ""),
    ]
    rows += [
        (3, "http://empty.example", "", ""),
        (4, "HTTP://long.example:80", "<p>".join(paragraphs), " ".join(paragraphs)),
    ]
    rows += [(5, "http://copies.example", html, article)] * 5 + [
        (6, "http://deep.example", "<div>" * 999 + "x", "x")
    ]
    actual_df = extract_main_text(
        make_df(
            [(*row[:3], "own", "own") for row in rows],
            f"{PAGES_SCHEMA}, text string, host string",
        )
    )
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(
        [(*row[:2], row[3]) for row in rows], key=str
    )
    assert extract_main_text(make_df([], PAGES_SCHEMA)).collect() == []


def test_wrappers_retain_all_terms_when_class_names_are_unique_per_page(spark):
    class_names = [make_paragraph(seed, 3).replace(" ", "") for seed in range(100)]
    rows = [
        (page_id, "//a.example", f'<nav>x</nav><div class="{name}"><p>{name}</div>')
        for page_id, name in enumerate(class_names)
    ]
    wrappers_df = infer_wrappers(make_df(rows, PAGES_SCHEMA))
    assert [row.seen for row in wrappers_df.filter("path = ''").collect()] == [100]
    assert wrappers_df.count() == len(
        list(build_wrapper(*(row[2] for row in rows)).walk())
    )
    assert [
        row.text
        for row in extract_main_text(make_df(rows, PAGES_SCHEMA), wrappers_df)
        .orderBy("page_id")
        .collect()
    ] == class_names


@pytest.mark.parametrize(
    ("partitions", "max_broadcast_bytes"), [(1, 1 << 20), (7, 1 << 20), (7, 0)]
)
def test_extracts_exact_article_text_for_host_with_thousands_of_recurring_terms(
    spark, partitions, max_broadcast_bytes
):
    class_names = ["".join(letters) for letters in product("jkqvwxz", repeat=3)]
    rows, articles = [], []
    for page_id, class_name in enumerate(class_names * 12):
        html, article = make_page("bare", page_id)
        rows.append(
            (
                page_id,
                f"https://big.example/{page_id}",
                f'<div class="{class_name}">{html}</div>',
            )
        )
        articles.append(article)
    assert (
        sum(term.seen > 1 for term in build_wrapper(*(row[2] for row in rows)).walk())
        > 4000
    )
    actual = extract_main_text(
        make_df(rows, PAGES_SCHEMA).repartition(partitions),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = actual.orderBy("page_id").collect()
    assert (
        sum(row.text != article for row, article in zip(actual, articles, strict=True))
        == 0
    )
