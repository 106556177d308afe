"""Main text extraction tests. All pages are synthetic, and some are intentionally malformed."""

from math import e, log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlens.llm.main_text import composite_density, main_text, with_main_text
from tellerlens.runtime import create_local_df
from tests.llm.corpus import generate_text, with_extra_columns
from tests.llm.pages import Page
from tests.support import assert_same_rows

TEXT_BLOCKS = [
    "The title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
]
HTML_FRAGMENTS = {
    "title": f"<h1>{TEXT_BLOCKS[0]}</h1>",
    "first": f"<p>{TEXT_BLOCKS[1]}</p><p>{TEXT_BLOCKS[2]}</p>",
    "second": f"<p>{TEXT_BLOCKS[3]}</p><p>{TEXT_BLOCKS[4]}</p>",
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(12))
    + "</ul>",
    "line": generate_text(4, 12),
    "talk": "".join(
        f"<article><p>{generate_text(n, 120)}</p></article>" for n in range(20, 26)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><main><article><header>{title}
        </header>{first}<aside>{line}</aside>{second}<footer>{line}</footer></article>
        <section id="comments">{talk}</section></main><footer>{line}</footer>""",
    "class names": """<div class="cookie-notice">{line}</div><div class="page has-sidebar">
        <div class="post">{title}{first}<div class="ad_slot">{line}</div>{second}</div>
        <div id="rightSidebar"><p>{line}<p>{line}</div></div>
        <div class="comment-list">{talk}</div>""",
    "no hints": """<div>{links}</div><div>{line}</div><div><div>{title}{first}{second}</div>
        <div>{links}</div></div><div>{line} <a href="/">home</a></div>""",
    "title apart": "<div>{links}</div><div>{title}<div>{first}{second}</div></div><p>{line}",
    "two sections": """<div>{links}</div><div><div>{title}{first}</div><div>{links}</div>
        <div>{second}</div></div><div>{line}</div>""",
    "table": """<table><tr><td colspan=2>{links}<tr><td>{links}<td>{title}{first}{second}
        <tr><td colspan=2>{line}</table>""",
    "links within": "<article>{title}{first}{links}{second}</article><div>{line}</div>",
    "wrapped in a form": """<form><div class="sidebar-layout"><div>{links}</div><div>{title}{first}
        {second}<form><label>Mail</label><p>{line}<button>Go</button></form></div></div></form>""",
    "site name as title": f"""<div><h1>The name of a site</h1><p>{generate_text(5, 12)}</p></div>
        <div>{{links}}</div><div><h2>{TEXT_BLOCKS[0]}</h2>{{first}}{{second}}</div>""",
    "bare": "{title}{first}{second}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>var a = '<p>x</p>';</script></head>"
    html = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout].format(**HTML_FRAGMENTS)}</body></html>"
    assert main_text(html).split("\n\n") == TEXT_BLOCKS


@pytest.mark.parametrize(
    ("style", "share"), [("semantic", 1), ("named", 1), ("anonymous", 0.85)]
)
def test_generated_layouts_meet_exact_match_rate(style, share):
    pages = [Page(seed, style) for seed in range(1_000, 1_300)]
    exact_matches = [
        main_text(page.html).split("\n\n") == page.blocks for page in pages
    ]
    assert sum(exact_matches) >= share * len(pages)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;\n\t<b>b</b>c &#233;&lt;p&gt; </p>", "a & bc é<p>"),
        ("<article><p><b>one<br><p>two<br>three</article>", "one\n\ntwo three"),
        ("<div>a<br> <br>b<hr>c<p>d</p>e</div>", "a\n\nb\n\nc\n\nd\n\ne"),
        ('<p>see <a href="/x">this</a> now<span hidden>no</span></p>', "see this now"),
        ("<p>kept</p><!-- <p>lost</p> --><![odd[ x ]]><p class='cut", "kept"),
        ("<nav>menu</nav><article></article><footer>legal words</footer>", ""),
        (
            "<div class=ad>a long advert for things</div><article><p>Hi.</article>",
            "Hi.",
        ),
        ("plain text & more", "plain text & more"),
        ("<p>&#" + "1" * 5_000 + ";</p>", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <b> </b> <a\thref=x> </a> <nav> </nav> <article>"
            " <main> <h1> <br> <script> </script> <svg> <!-- --> <![ <? < > & &# word".split(
                " "
            )
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_links_reduce_composite_density():
    base = log(200 / 150 * 50 + 0.25 * 200 + e)
    assert composite_density(200, 4, 50, 2, 0.25) == pytest.approx(
        50 * log(4 * 2, base)
    )
    assert composite_density(200, 4, 0, 0, 0.25) > composite_density(
        200, 4, 50, 2, 0.25
    )
    assert composite_density(200, 4, 200, 4, 0.25) == 0


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(1, 300_000)
    rows = [(1, None, ""), (2, "", ""), (None, "<p>🙂</p>", "🙂")]
    rows.append((4, f"<p>{long_text}", long_text))
    pages_df = create_local_df(
        spark, [row[:2] for row in rows * 2], "page_id long, html string"
    )
    result_df = with_main_text(with_extra_columns(pages_df, "text", "n_chars"))
    assert_same_rows(result_df, [(*row, len(row[2])) for row in rows * 2])
