"""Test main text extraction on synthetic sites, including template-based boilerplate removal."""

import html
import re

import pytest

from tallycart.llm import tables
from tallycart.llm.html_templates import extract_main_text, extract_page_text
from tallycart.llm.markup import ParsedPage
from tallycart.llm.queries import run_main_text
from tests.llm.corpora import (
    LONG_TEXT,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
)
from tests.support import large_table_paths


def line(seed, num_words):
    return " ".join(prose(seed, num_words).split())


LEGAL_TEXT = line("legal", 300)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}
        </h1></header>{body}<div class="adSlot">{ad}</div></article><section id=comments>{comments}
        </section></main><aside>{teaser}</aside><footer>{legal}</footer>""",
    "nameless": """<div>{menu}</div><div><p>{legal}</p></div><div><h1>{title}</h1><div>{body}
        <p>Tell a friend about this page</p></div></div><div>{teaser}</div><div>{comments}</div>""",
    "obfuscated": """<form><div class=q1>{menu}</div><div class="zk has-sidebar">
        <h1>{title}</h1>{body}<div class=xw>{ad}</div><h3>Read on</h3>{menu}</div>
        <div class=pv>{comments}</div></form>""",
    "table": """<table><tr><td colspan=3>{legal}<tr><td>{menu}<td><h2>{title}</h2>{body}<td>{teaser}
        </table>""",
}


def generate_site_pages(layout, num_pages):
    for page_no in range(num_pages):
        title, *paragraphs = [line(f"{layout}{page_no}", 5)] + [
            line(f"{layout}{page_no} {k}", 40) for k in range(2 + page_no % 4)
        ]
        source = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            menu="<ul>" + f"<li><a href=/x>{line(page_no, 4)}</a>" * 6 + "</ul>",
            ad=line(f"ad{page_no % 2}", 12),
            teaser=line(f"teaser{page_no}", 15),
            comments="".join(
                f"<div><p>{line((page_no, k), 45)}</div>" for k in range(page_no % 5)
            ),
            legal=LEGAL_TEXT,
        )
        yield f"https://{layout}.test/{page_no}", source, "\n".join(
            [title, *paragraphs]
        )


def assert_extracts(spark, cases):
    """Assert that each ``(page_id, url, html, expected_text)`` case yields its expected text."""
    pages = spark.createDataFrame(
        [c[:3] for c in cases], "page_id long, url string, html string"
    )
    actual = extract_main_text(with_conflicting_columns(pages.coalesce(3))).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (i, url, text, len(text)) for i, url, _, text in cases
    )


def test_templates_remove_boilerplate_from_all_layouts_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    cases = [page for layout in LAYOUTS for page in generate_site_pages(layout, 12)]
    urls_needing_template = {
        url
        for url, source, text in cases
        if extract_page_text(ParsedPage(source), set(), {}) != text
    }
    assert {
        "https://nameless.test/0",
        "https://obfuscated.test/0",
        "https://table.test/0",
    } <= urls_needing_template
    with large_table_paths(spark):
        assert_extracts(spark, [(page_id, *case) for page_id, case in enumerate(cases)])


def test_preserves_text_of_edge_cases_duplicates_and_shared_paragraphs(spark):
    duplicate_html = "<h1>Same</h1><p>The same article again"
    shared_paragraph_cases = [
        (
            20 + n,
            "http://shared.test/",
            "".join(f"<p>{p}" for p in parts),
            "\n".join(parts),
        )
        for n in range(8)
        for parts in [[line(n, 30), *["A line that most articles quote"] * (n > 1)]]
    ]
    # These two lines are on every page but in varying order, so their equivalence class is invalid.
    reordered_cases = [
        (
            30 + n,
            "http://moving.test/",
            "".join(f"<p>{p}" for p in parts),
            "\n".join(parts),
        )
        for n in range(6)
        for parts in [["Heads", line(n, 30), "Tails"][:: 1 if n % 2 else -1]]
    ]
    edge_cases = [
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "", ""),
        (3, None, "<p>No address", "No address"),
        (None, "no host", "Just text 😀", "Just text 😀"),
        (4, "http://a.test/", f"<p>{LONG_TEXT}", " ".join(LONG_TEXT.split())),
        (5, "http://a.test/", "<div>" * 20_000 + "Deep", "Deep"),
        *[(6, "http://copies.test/", duplicate_html, "Same\nThe same article again")]
        * 5,
    ]
    assert_extracts(spark, [*edge_cases, *shared_paragraph_cases, *reordered_cases])


def test_empty_input_returns_no_rows(spark):
    assert_extracts(spark, [])


@pytest.mark.parametrize(
    "source, text",
    [
        ("<P>a &amp; b&#33; &lt;p&gt;&nbsp;\n\t c<BR/>d</P>", "a & b! <p> c\nd"),
        ("<p>un<b>bro</b>ken, 1 < 2 <img alt='a > b'> end", "unbroken, 1 < 2 end"),
        (
            "<title>t</title><script>'</p><p>'</script><style>p{}</style><!-- <p>x -->kept",
            "kept",
        ),
        (
            "<article><p>one</span></div><ul><li>two<li>three</ul>four",
            "one\ntwo\nthree\nfour",
        ),
        (
            "<article><p>See <a href=x>this</a><p><a href=y>and this</a>",
            "See this\nand this",
        ),
        ("<article><p>shown text<p hidden>x<div style='display: none'>y", "shown text"),
        (
            "<div class=s><p>part one</div><div class=s><p>part two</div>",
            "part one\npart two",
        ),
        (
            "<article><p>data here<table><tr><td>a<td>b</table></article>",
            "data here\na\nb",
        ),
        ("<div><h1>Brief</h1><p>news</div><div class=z>a longer remark", "Brief\nnews"),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>big &#" + "9" * 5000 + ";", "big \ufffd"),
    ],
)
def test_extracts_single_page_without_template(source, text):
    assert extract_page_text(ParsedPage(source), set(), {}) == text


def test_sample_output_matches_article_element_text(spark, sample_dir):
    expected = []
    for page in tables.read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected.append((page.page_id, "\n".join(filter(None, blocks))))
    actual_df = run_main_text(spark, sample_dir).select("page_id", "text")
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)
