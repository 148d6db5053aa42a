"""Main text extraction from web pages using line-block text density.

Stripping the markup turns a page into a sequence of lines, one per text block, with more blank lines between
blocks that are separated by more markup. Text lengths are summed over a sliding window of lines. This density
rises where a body of text begins and drops to zero where it ends, splitting the page into segments. The main text
is the highest-weighted segment, extended to the first and last dense segment in the same landmark, such as <main>.

Markup only shapes the density: it determines the number of blank lines and the weight of each character.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from billwright.llm.corpus import text_or_empty
from billwright.llm.markup import ARTICLE_RANK, Line, Role, strip_markup

# Character weight by landmark rank: no landmark, a container with a content-like name, <main>, <article>.
_RANK_WEIGHTS = (1, 3, 6, 24)
# Weight multiplier by role, penalising boilerplate that is suspected, identified by name, or identified by tag.
_ROLE_WEIGHTS = {
    Role.TEXT: 1,
    Role.SUSPECT: 1 / 4,
    Role.NAMED_FURNITURE: 1 / 32,
    Role.FURNITURE: 0,
}
# Weight multiplier for a segment that contains an <h1>.
TITLE_WEIGHT = 4


class LayoutRow(NamedTuple):
    """A text line with its position in the layout, counting blank lines, and its weighted length."""

    line: Line
    place: int
    weight: float


def _is_link(line: Line) -> bool:
    return 3 * line.link_chars > 2 * len(line.text)


def _remove_menus(lines: list[Line]) -> Iterator[Line]:
    """Replace menus (two or more consecutive link lines) with blank lines."""
    blanks = 0
    for are_links, run in groupby(lines, _is_link):
        first, *rest = run
        if are_links and rest:
            blanks = first.crossed + 1
        else:
            yield from (first._replace(crossed=first.crossed + blanks), *rest)
            blanks = 0


def _count_blank_lines(prev_line: Line, curr_line: Line) -> int:
    """Count blank lines between blocks: one for the block end, one per container crossed, more if the context changes.

    The gap is reduced between containers of the same class or inside an article, where containers repeat a pattern,
    and after a title, which belongs with the text that follows it.
    """
    prev, curr = prev_line.element, curr_line.element
    same_container_type = (prev.box.tag, prev.box.classes) == (
        curr.box.tag,
        curr.box.classes,
    )
    if (
        prev.landmark is not curr.landmark
        and ARTICLE_RANK in (prev.rank, curr.rank)
        or prev.rank != curr.rank
    ):
        return (
            1
            if prev.tag == "h1" and prev.rank < curr.rank and curr_line.crossed <= 1
            else 3 + curr_line.crossed
        )
    if (
        prev.box is curr.box
        or same_container_type
        and prev.box.classes
        or prev.tag == "h1"
        and curr_line.crossed <= 2
    ):
        return 1
    if prev.rank == ARTICLE_RANK:
        return 2
    return (
        1
        + curr_line.crossed
        + (not same_container_type or (prev is prev.box) != (curr is curr.box))
    )


def build_page_layout(html: str) -> list[LayoutRow]:
    """Return the page's text lines with their positions and weights. Link text has zero weight."""
    lines = list(_remove_menus(strip_markup(html)))
    positions = np.cumsum(
        [0, *(1 + _count_blank_lines(*pair) for pair in pairwise(lines))]
    ).tolist()

    def compute_weight(line: Line) -> float:
        non_link_chars = 0 if _is_link(line) else len(line.text) - line.link_chars
        return (
            non_link_chars
            * _RANK_WEIGHTS[line.element.rank]
            * _ROLE_WEIGHTS[line.element.role]
        )

    return [
        LayoutRow(line, position, compute_weight(line))
        for line, position in zip(lines, positions)
    ]


def main_text(html: str, window: int = 4, surge: int = 80) -> str:
    """Extract the main text of a single page; see `extract_main_text`."""
    rows = build_page_layout(html)
    if not any(row.weight for row in rows):
        return ""
    elements = [row.line.element for row in rows]
    positions = np.array([row.place for row in rows])
    weights = np.array([row.weight for row in rows])
    density = np.convolve(
        np.bincount(positions, weights, positions[-1] + window),
        np.ones(window),
        "valid",
    )
    # Only blank lines end a segment; a zero-weight line, such as a single link, does not.
    line_counts = np.convolve(
        np.bincount(positions, minlength=positions[-1] + window),
        np.ones(window),
        "valid",
    )
    segment_ids = np.cumsum(line_counts == 0)[positions]

    is_title = np.array([element.tag == "h1" for element in elements]) & (weights > 0)
    has_title = np.bincount(segment_ids, is_title) > 0
    in_best_segment = (
        segment_ids
        == (np.bincount(segment_ids, weights) * TITLE_WEIGHT**has_title).argmax()
    )
    best_element = elements[(weights * in_best_segment).argmax()]
    # An embedded container can split the main text, so include segments that continue in the same container.
    in_container = np.array(
        [
            element.box is best_element.box and best_element.box.tag != "body"
            for element in elements
        ]
    )
    in_landmark = np.array(
        [
            element.landmark is best_element.landmark and best_element.rank > 0
            for element in elements
        ]
    )
    selected_ids = segment_ids[
        in_best_segment
        | in_container
        | in_landmark & ((density[positions] >= surge) | is_title)
    ]

    max_role = max(best_element.role, Role.SUSPECT)
    selected_lines = (
        row.line
        for row, segment_id in zip(rows, segment_ids)
        if selected_ids[0] <= segment_id <= selected_ids[-1]
    )
    text = "\n\n".join(
        line.text for line in selected_lines if line.element.role <= max_role
    )
    return (
        ""
        if best_element.role == Role.NAMED_FURNITURE and len(text) < 2 * surge
        else text
    )


def extract_main_text(pages: DataFrame, window: int = 4, surge: int = 80) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from each page's full ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    A boilerplate class or id only lowers a text's weight: it is kept if it still scores highest and has at least
    ``2 * surge`` characters. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined by an empty line. Density is summed over ``window`` lines: an all-blank window ends a segment, and
    ``surge`` is the weighted character count at which a window counts as dense.

    Malformed HTML is parsed on a best-effort basis. Null pages and pages without main text produce an empty string.
    Ties between segments go to the first. Rows are processed independently without a shuffle, and empty input
    produces empty output.
    """

    @arrow_udf("string")
    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), window, surge) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return pages.withColumn("text", extract_batch(text_or_empty("html")))
