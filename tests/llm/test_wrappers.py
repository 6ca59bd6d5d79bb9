"""Tests for main text extraction. All sites, notices and user comments are synthetic."""

import re
from collections import Counter
from html import unescape
from random import Random

from chainloom.llm.dom import Page, align
from chainloom.llm.queries import page_texts, read_table
from chainloom.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns
from tests.made_up import make_df

BOILERPLATE_NOTICE = "This site belongs to nobody and nothing on it is true. " * 12

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav><a href=/>{noise}</a></nav></header><main><article>
        <header><h1>{title}</h1></header>{first}<div class="ad-slot">{noise}</div>{rest}
        <ul><li><a href=/a>{noise}</a><li><a href=/b>more</a></ul><footer>{noise}</footer></article>
        <section id=comments><article><p>{talk}</article></section></main><aside>{talk}</aside>""",
    "nameless": """<div class=a><a href=/>{noise}</a></div><div class=b><p>{notice}</div>
        <div class=c><h1>{title}</h1>{first}<p>Follow us everywhere!</p>{rest}</div>
        <div class=d><div class=e><p>{talk}</div><div class=e><p>{noise}</div></div><div>{noise}""",
    "table": """<table><tr><td><a href=/>{noise}</a><td class=x><h1>{title}</h1>{first}{rest}
        <tr><td colspan=2>{notice}</table>""",
    "wrapped": """<form><div class="page has-sidebar"><h1>{title}</h1><div class=body>{first}{rest}
        </div><div class=sidebar>{talk}</div><div class=cookie-bar>{noise}</div></div></form>""",
    "parted": """<div class=a>{noise}</div><div class="post comments-open"><div class=post-header>
        <h1>{title}</h1></div><div class=b>{first}</div><div class=promo>{noise}</div>
        <div class=b>{rest}</div></div><div class=c>{notice}</div>""",
    "led": """<div class=sidebar-layout><main><h1>{title}</h1>{first}<div class=a>{noise}</div>
        <article>{rest}<article><p>{noise}</article></article></main><div class=b>{talk}</div>""",
}


def assert_extracted(spark, cases):
    """Check the extracted text for each ``(page_id, url, html, expected_text)`` case."""
    rows = [case[:3] for case in cases]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id BIGINT, url STRING, html STRING", rows)
    )
    expected = Counter((page_id, url, text) for page_id, url, _, text in cases)
    actual = to_multiset(extract_main_text(pages_df, induce_wrappers(pages_df)))
    assert not actual - expected and not expected - actual


def test_templates_are_learned_for_each_host(cluster_like, monkeypatch):
    monkeypatch.setattr("chainloom.operators.placement.is_small", lambda *args: False)
    rng, cases = Random(11), []
    for host, layout in LAYOUTS.items():
        for n in range(12):
            # The first article is much shorter than its comments.
            blocks = [
                generate_text(rng, 40 if n else 3) for _ in range(rng.randrange(3, 8))
            ]
            html = layout.format(
                title=blocks[0],
                first=f"<p>{blocks[1]}</p>",
                rest="".join(f"<p>{block}</p>" for block in blocks[2:]),
                noise=generate_text(rng, 5),
                talk=generate_text(rng, 60),
                notice=BOILERPLATE_NOTICE,
            )
            cases.append((n, f"https://{host}.example:80/{n}", html, "\n".join(blocks)))
    layout_fields = dict(
        title="",
        first="",
        rest="",
        noise="buy this",
        talk="first!",
        notice=BOILERPLATE_NOTICE,
    )
    cases.append(
        (99, "//user@NAMELESS.example", LAYOUTS["nameless"].format(**layout_fields), "")
    )
    assert_extracted(cluster_like, cases)


def test_extracts_text_from_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "1 < 2 &amp;&#x20;&eacute;&#128578; <b>bo</b>ld<br>\n\tend": "1 < 2 & é🙂 bold end",
        "<title>t</title><script>'</p><p>'</script><!-- <p>c --><P a='>'>x<STYLE>y</STYLE>z": "xz",
        "<p>a<span hidden>b</span>c<p style='display: none'>d<p>&nbsp;<p>e</div><a href=": "ac\ne",
        "<article><p>see<p><a href=/>a link</a><ul><li>one<li>two</ul>": "see\na link\none\ntwo",
        "<div><h1><a href=/>T</a></h1></div><article><header><h2>a</h2></header>b": "T\na\nb",
        "&#" + "9" * 5000 + ";": "\ufffd",
        "<div>" * 5000 + "deep": "deep",
        "<p>same" * 30_000: "\n".join(["same"] * 30_000),
    }
    cases = [
        (n, f"http://host{n}.example/", *case)
        for n, case in enumerate(expected_by_html.items())
    ]
    cases += [
        (None, None, "<p>no address", "no address"),
        (1, "not a url", "<p>text", "text"),
    ] * 2
    duplicate_article_html = (
        "<div class=ad>{}</div><article><h1>Title</h1><p>One story."
    )
    cases += [
        (
            n,
            "http://copy.example/",
            duplicate_article_html.format(n),
            "Title\nOne story.",
        )
        for n in range(4)
    ]
    for n, unclosed_tags in enumerate(["<ul><li>", "<pre>"]):
        html = (
            f"<article>{f'<h2>part {n}</h2><p>text {n}</p>' * 20_000}{unclosed_tags}end"
        )
        cases.append(
            (n, "http://long.example/", html, f"part {n}\ntext {n}\n" * 20_000 + "end")
        )
    assert_extracted(spark, cases)


def test_empty_input_returns_no_rows(spark):
    assert_extracted(spark, [])


def test_tree_alignment_preserves_order_and_ancestry_and_prefers_matching_css_classes():
    template = Page(
        "<div class=a><p></div><div class=b><h1></h1><p></div><footer>"
    ).root.shape
    page = Page(
        "<section><p></section><div class=b><p><p><p><h1></h1><p></div><footer>"
    ).root.shape
    assert align(page, template) == [0, -1, -1, 3, -1, 4, 5, 6]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = Counter()
    for page in read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", page.html.split("<article>")[1].split("</article>")[0]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page.page_id, page.url, text, len(text)] += 1
    assert to_multiset(page_texts(spark, sample_dir)) == expected
