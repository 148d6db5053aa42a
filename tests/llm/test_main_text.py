"""Main text extraction keeps the full article and removes boilerplate. All pages here are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from billwright.llm.main_text import (
    TITLE_WEIGHT,
    extract_main_text,
    build_page_layout,
    main_text,
)
from tests.support import generate_random_texts

FIRST_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs to the old stone wall and the eastern pier."
SECOND_PARAGRAPH = "Boats had waited in the bay since March, and their crews lined the quay to watch the first one come in."
ARTICLE_HTML = f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED_TEXT = "\n\n".join(
    ["Harbour", FIRST_PARAGRAPH, "Yes.", "Later", SECOND_PARAGRAPH, "End."]
)
NAV_LINKS_HTML = "<ul>" + '<li><a href="/">Section of the site</a>' * 8 + "</ul>"
COOKIE_NOTICE_HTML = "<p>We use small files to remember your visit, and by going on you agree to that.</p>"

LAYOUTS = [
    f"<title>T</title><nav>{NAV_LINKS_HTML}</nav><div>{COOKIE_NOTICE_HTML}</div><article>{ARTICLE_HTML}</article><div>{COOKIE_NOTICE_HTML * 9}</div>",
    f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}<section id=comments>{COOKIE_NOTICE_HTML * 20}</section></main><footer>{COOKIE_NOTICE_HTML}",
    f'<div class="cookieBanner">{COOKIE_NOTICE_HTML}</div><div class="has-sidebar"><div>{ARTICLE_HTML}</div><div id=sidebar>{COOKIE_NOTICE_HTML * 5}',
    f"<div>{COOKIE_NOTICE_HTML}</div><div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div><div>{COOKIE_NOTICE_HTML}</div></div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}</table><div>© 2020</div>",
    f'<body class="sidebar"><form><input name=q><div id=content>{ARTICLE_HTML}</div>{COOKIE_NOTICE_HTML}</form>',
    f'<article>{ARTICLE_HTML}<form>{COOKIE_NOTICE_HTML}</form><article class="comment">{COOKIE_NOTICE_HTML}</article><footer>{COOKIE_NOTICE_HTML}</footer></article>',
    "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f"<div class=ad-slot><div>{COOKIE_NOTICE_HTML}</div></div><aside>x</aside>{NAV_LINKS_HTML}<h2>",
    ),
    "<div>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f"<div>{NAV_LINKS_HTML}</div><script>a='</p><p>{FIRST_PARAGRAPH}'</script><!-- <p>x --><h2>",
    ),
    "<article><header>"
    + ARTICLE_HTML.replace("<p>Yes.", "<p class=share>Share</p></header><p>Yes.")
    + "<p hidden>x",
    f'<nav>{NAV_LINKS_HTML}</nav><article class="post comments-open">{ARTICLE_HTML}</article><div class=comments>{COOKIE_NOTICE_HTML * 9}</div>',
    f'<div class="layout sidebar-right"><article>{ARTICLE_HTML}</article><div class=sidebar-right>{COOKIE_NOTICE_HTML * 9}</div></div>',
    f'<div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div><div class=sidebar>{COOKIE_NOTICE_HTML * 9}</div></div>',
    "<article>" + ARTICLE_HTML.replace("<h2>", "<section id=related-work><h2>"),
    "<article>"
    + ARTICLE_HTML.replace("<p>End", "<section id=social-impact><div><p>End"),
    "<article>"
    + ARTICLE_HTML.replace(
        "Yes.", "<span class=hljs-comment>Yes</span><span class=comment>.</span>"
    ),
    ARTICLE_HTML.replace("</p>", ""),
    f"<div class=a>{COOKIE_NOTICE_HTML}</div><div class=b>{ARTICLE_HTML}</div>"
    + f"<div class=c>{COOKIE_NOTICE_HTML}</div>" * 6,
    "".join(
        f"<div><div class=story-block>{block}</div></div>"
        for block in EXPECTED_TEXT.split("\n\n")
    )
    + f"<div>{COOKIE_NOTICE_HTML}",
    f"<div>{COOKIE_NOTICE_HTML}</div><div class=a>"
    + ARTICLE_HTML.replace("</h1>", "</h1></div><div class=b>"),
]


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(page):
    assert main_text(page) == EXPECTED_TEXT


@pytest.mark.parametrize("landmark", ["<main>{}</main>", "<div id=content>{}</div>"])
@pytest.mark.parametrize(
    ("lead", "n_paragraphs"), [(FIRST_PARAGRAPH, 1), (FIRST_PARAGRAPH, 9), ("Yes.", 9)]
)
def test_all_sections_of_a_landmark_are_kept(landmark, lead, n_paragraphs):
    sections = f"<div class=intro><h1>Harbour</h1><p>{lead}</div><div class=body>{f'<p>{SECOND_PARAGRAPH}' * n_paragraphs}</div>"
    page = f"<div>{COOKIE_NOTICE_HTML}</div>{landmark.format(sections)}<div>{COOKIE_NOTICE_HTML}</div>"
    assert main_text(page) == "\n\n".join(
        ["Harbour", lead, *[SECOND_PARAGRAPH] * n_paragraphs]
    )


@pytest.mark.parametrize(
    "wrapper",
    ["<div class=content-sidebar-wrap>", '<div class="layout sidebar-right"><article>'],
)
def test_boilerplate_class_name_only_downweights_text(wrapper):
    assert (
        main_text(
            f"<nav>{NAV_LINKS_HTML}</nav>{wrapper}<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
        )
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )
    assert (
        main_text(
            f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>{COOKIE_NOTICE_HTML}</div><article></article><footer>{COOKIE_NOTICE_HTML * 3}"
        )
        == ""
    )


def test_text_density_changes_set_content_boundaries():
    page = f"<main><div class=a>{ARTICLE_HTML}</div><div class=b><p>Short note</p></div></main><div>Far below</div>"
    assert main_text(page) == EXPECTED_TEXT
    assert main_text(page, surge=50) == f"{EXPECTED_TEXT}\n\nShort note"
    assert main_text(page, window=9) == f"{EXPECTED_TEXT}\n\nShort note\n\nFar below"


def reference_line_blocks(page, window):
    """Split the page where the sliding-window text length is zero and return the highest-weighted segment's text."""
    rows_by_position = {row.place: row for row in build_page_layout(page)}
    segments = [[]]
    for position in range(max(rows_by_position) + 1):
        if not sum(
            len(rows_by_position[i].line.text)
            for i in range(position, position + window)
            if i in rows_by_position
        ):
            segments.append([])
        elif position in rows_by_position:
            segments[-1].append(rows_by_position[position])

    def score_segment(segment):
        has_title = any(row.line.element.tag == "h1" for row in segment)
        return sum(row.weight for row in segment) * TITLE_WEIGHT**has_title

    return "\n\n".join(row.line.text for row in max(segments, key=score_segment))


def test_text_density_alone_extracts_articles_from_sample_pages(data_dir):
    pages = pq.read_table(data_dir / "sf0.01/pages.parquet")["html"].to_pylist()
    stripped_pages = [
        re.sub(
            r"<(/?)(?:article|aside|div|footer|header|main|nav)\b[^>]*>",
            r"<\1div>",
            page,
        )
        for page in pages
    ]
    for window in (2, 4, 9):
        assert [main_text(page, window) for page in stripped_pages] == [
            reference_line_blocks(page, window) for page in stripped_pages
        ]
    assert sum(
        main_text(original) == main_text(stripped)
        for original, stripped in zip(pages, stripped_pages, strict=True)
    ) >= 0.97 * len(pages)


def test_decodes_entities_and_normalizes_whitespace_in_blocks():
    page = "<p> a&amp;b &lt;i&gt;\n\t<b>bo</b>ld&nbsp;&#x1F4E6;<br>next <a href=x>link</a><br><br>c<ul><li>d<li>e</ul>"
    assert main_text(page) == "a&b <i> bold 📦 next link\n\nc\n\nd\n\ne"


def test_malformed_html_does_not_raise():
    fragments = [
        *"< > <p> </p> <div> </div> <article> <td> <br> <!-- <![ &#".split(),
        "<a href>",
        "text ",
    ]
    pages = [
        *generate_random_texts(fragments, 3000, 25),
        "<div>" * 50_000 + "deep",
        "<b>x</i>" * 30_000,
        "&#" + "9" * 5000 + ";",
    ]
    assert all(main_text(page) == main_text(page).strip() for page in pages)


def test_table_with_edge_case_rows(spark):
    pages = [
        None,
        "",
        "<p>",
        "bare",
        LAYOUTS[0],
        LAYOUTS[0],
        f"<p>{FIRST_PARAGRAPH}" * 5000,
    ]
    rows = [(None, page, "replaced") for page in pages]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    expected = [
        "",
        "",
        "",
        "bare",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "\n\n".join([FIRST_PARAGRAPH] * 5000),
    ]
    assert [row.text for row in extract_main_text(pages_df).collect()] == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()
