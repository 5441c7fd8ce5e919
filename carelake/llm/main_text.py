"""Extract the main text of web pages by diffing each page against its nearest neighbours on the same host.

Pages are sorted by host and URL path, and each page's lines are aligned with those of its nearest neighbours by longest
common subsequence (LCS). Shared lines are treated as the site template and removed. Only line hashes, not the HTML, are
shuffled for the sort. Diffing cannot detect boilerplate that varies between pages, such as ads and user comments, so
from the remaining lines the container with the most prose is kept, excluding anything marked up as boilerplate.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from carelake.llm.frames import (
    apply_per_group,
    stored,
    sanitize_text,
    temp_column_name,
    map_text_blocks,
)
from carelake.llm.page_lines import HEADING_TAGS, Block, Line, Page, get_text_container
from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.operators.ordering import add_global_row_number

_URL_PATTERN = r"^\s*+(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:]*+)[^/?#]*+([^?#]*+)"
# A line is template if the `_NEAREST_PARTNERS` nearest neighbours contain it. Articles can quote or copy each other, so
# text styled like the page's own prose must be in all neighbours, and article markup in at least `_ARTICLE_PARTNERS`.
_NEAREST_PARTNERS, _ARTICLE_PARTNERS = 2, 4
_PAGE_KEY = ["url_hash", "html_hash"]
_LINE_NUMBERS_TYPE = pa.list_(pa.int32())
_SHARED_LINES_TYPE = pa.struct(
    {
        "nearest": _LINE_NUMBERS_TYPE,
        "everywhere": _LINE_NUMBERS_TYPE,
        "partners": pa.int32(),
        "same_title": pa.bool_(),
    }
)
_SHARED_LINES_SCHEMA = pa.schema(
    {"url_hash": pa.int64(), "html_hash": pa.int64(), "shared": _SHARED_LINES_TYPE}
)


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    right, lengths = np.array(right), np.zeros(len(right) + 1, np.int32)
    for line in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line)), out=lengths[1:]
        )
    return lengths


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    common = set(left).intersection(right)
    indices = [i for i, line in enumerate(left) if line in common]
    left, right = [left[i] for i in indices], [line for line in right if line in common]
    if len(left) <= 1 or left == right:
        return indices
    left_split = right_split = len(commonprefix([left, right]))
    if left_split == min(len(left), len(right)):
        return indices[:left_split]
    if left_split < len(left) // 2:
        left_split = len(left) // 2
        right_split = np.argmax(
            _lcs_lengths(left[:left_split], right)
            + _lcs_lengths(left[left_split:][::-1], right[::-1])[::-1]
        )
    prefix_lcs = longest_common_subsequence(left[:left_split], right[:right_split])
    suffix_lcs = longest_common_subsequence(left[left_split:], right[right_split:])
    return [indices[i] for i in prefix_lcs] + [
        indices[left_split + i] for i in suffix_lcs
    ]


def _hash_lines(htmls: pa.Array) -> list[list]:
    def hash_text(text: str) -> int:
        return xxh3_64_intdigest(text.encode()) >> 1

    title_hashes, line_hashes = [], []
    for page in map(Page, htmls.to_pylist()):
        title = "\n".join(
            [page.title, *(line.text for line in page.lines if line.block.tag == "h1")]
        )
        title_hashes.append(hash_text(title) if title else None)
        line_hashes.append([hash_text(line.text) for line in page.lines])
    return [title_hashes, line_hashes]


def _diff_adjacent_pages(partners: int, run: pa.Table) -> pa.Table:
    """Find the lines each page in a URL-sorted run shares with its neighbours. Margin rows are used only as neighbours."""
    run = run.sort_by("position")
    pages = run.drop_columns("lines").to_pylist()
    line_hashes = run["lines"].to_numpy()
    path_segments = [page["path"].strip("/").split("/") for page in pages]
    results = []
    for i, page in enumerate(pages):
        if page["is_margin"]:
            continue
        window = range(max(i - partners, 0), min(i + partners + 1, len(pages)))
        # Rank pages in the same directory first. A page with an identical path is likely a duplicate, so it ranks last.
        candidates = sorted(
            (
                path_segments[j] == path_segments[i],
                -len(commonprefix([path_segments[j], path_segments[i]])),
                abs(j - i),
                j,
            )
            for j in window
            if j != i and pages[j]["host"] == page["host"]
        )
        neighbours, page_hashes = [j for *_, j in candidates[:partners]], line_hashes[
            i
        ].tolist()
        shared_with_nearest = set()
        shared_with_all = set(range(len(page_hashes)))
        for rank, j in enumerate(neighbours):
            shared_with_all = shared_with_all and shared_with_all.intersection(
                longest_common_subsequence(page_hashes, line_hashes[j].tolist())
            )
            shared_with_nearest = (
                shared_with_all if rank < _NEAREST_PARTNERS else shared_with_nearest
            )
        if shared_with_nearest:
            neighbour_titles = {
                pages[j]["title"] for j in neighbours[:_NEAREST_PARTNERS]
            }
            same_title = page["title"] is not None and neighbour_titles == {
                page["title"]
            }
            results.append(
                page
                | {
                    "shared": (
                        sorted(shared_with_nearest),
                        sorted(shared_with_all),
                        len(neighbours),
                        same_title,
                    )
                }
            )
    return pa.Table.from_pylist(results, _SHARED_LINES_SCHEMA)


def _find_shared_lines(pages_df: DataFrame, partners: int, run_pages: int) -> DataFrame:
    """Return the indices of the lines each distinct page shares with its neighbours. Pages that share none are omitted."""
    host = F.lower(F.regexp_extract("url", _URL_PATTERN, 1))
    path = F.regexp_extract("url", _URL_PATTERN, 2)
    with_host_df = pages_df.withColumns({"host": host, "path": path}).where(
        F.col("host") != ""
    )
    hashed_df = map_text_blocks(
        with_host_df, "html", _hash_lines, "title long, lines array<long>"
    )
    distinct_df = stored(
        hashed_df.select(*_PAGE_KEY, "host", "path", "title", "lines").distinct(),
        "line-hashes",
    )

    # Fixed-size runs spread a hot host over many tasks to avoid skew. Runs overlap so that no page loses a neighbour.
    position = F.col("position")
    run_ids = F.sequence(
        F.floor((position - partners) / run_pages),
        F.floor((position + partners) / run_pages),
    )
    runs_df = add_global_row_number(
        distinct_df, ["host", "path", *_PAGE_KEY], "position"
    ).withColumn("run", F.explode(run_ids))
    runs_df = runs_df.withColumn(
        "is_margin", F.col("run") != F.floor(position / run_pages)
    )
    return apply_per_group(
        runs_df,
        ["run"],
        partial(_diff_adjacent_pages, partners),
        from_arrow_schema(_SHARED_LINES_SCHEMA),
    )


def _is_menu_entry(line: Line) -> bool:
    """Return whether a line has high link density and is neither a headline nor article prose."""
    block = line.block
    is_prose = (
        block.article
        or block.tag in {"p", *HEADING_TAGS}
        and block.parent.marks_content
    )
    if not line.link_characters or block.tag == "h1" or is_prose:
        return False
    return line.link_characters >= 0.8 * sum(map(str.isalnum, line.text))


def _remove_boilerplate(page: Page, shared_lines: dict | None) -> list[Line]:
    """Return the page's lines, excluding marked-up boilerplate and template lines shared with its neighbours."""
    lines = [
        line
        for line in page.lines
        if not line.block.is_furniture and not _is_menu_entry(line)
    ]
    if not shared_lines:
        return lines
    shared_with_nearest, shared_with_all = (
        {page.lines[i] for i in shared_lines[name]}
        for name in ("nearest", "everywhere")
    )
    unique_lines = [line for line in lines if line not in shared_with_nearest]
    unique_chars, total_chars = (
        sum(len(line.text) for line in subset) for subset in (unique_lines, lines)
    )
    if (
        not unique_lines
        or shared_lines["same_title"]
        and 5 * unique_chars < total_chars
    ):
        return lines

    def get_style_key(block: Block) -> tuple:
        return block.parent, block.tag, block.names

    content_styles = {get_style_key(line.block) for line in unique_lines}

    def is_template(line: Line) -> bool:
        block = line.block
        if (
            not block.names
            and block.tag != "div"
            and (block.article or get_text_container(block).marks_content)
        ):
            return (
                line in shared_with_all
                and shared_lines["partners"] >= _ARTICLE_PARTNERS
            )
        return line in shared_with_all or get_style_key(block) not in content_styles

    return [
        line
        for line in lines
        if line not in shared_with_nearest or not is_template(line)
    ]


def _find_main_container(lines: Sequence[Line]) -> Block:
    """Return the container that directly holds the most prose, or its enclosing article if it has one.

    Containers that are marked up as content or have a headline score higher. Ties go to the first container.
    """
    scores = Counter()
    with_headline = set()
    with_paragraphs = set()
    for line in lines:
        container = get_text_container(line.block)
        weight = (
            1
            if line.block.tag in HEADING_TAGS
            else max(len(line.text) - line.link_characters, 1)
        )
        scores[container] += weight
        if container.box:
            scores[container.box] += weight / 2
        if line.block.tag == "h1":
            with_headline.update((container, container.article or container))
        elif line.block.tag == "p" and line.block.parent is container:
            with_paragraphs.add(container)

    def get_boosted_score(block: Block) -> float:
        return (
            scores[block]
            * (4 if block.in_content else 1)
            * (4 if (block.article or block) in with_headline else 1)
        )

    best = max(scores, key=get_boosted_score)
    sibling_counts = Counter(
        (block.box, block.tag, block.names)
        for block in scores
        if block.names or block.tag == "section"
    )
    while best.box and not best.article:
        is_fragment = (
            sibling_counts[best.box, best.tag, best.names] > 1
            or best.box.marks_content
            and best.box in with_paragraphs
        )
        if not is_fragment:
            break
        best = best.box
    return best.article or best


def _extract_page_text(html: str, shared_lines: dict | None) -> str:
    page = Page(html)
    lines = _remove_boilerplate(page, shared_lines)
    if not lines:
        return ""
    container = _find_main_container(lines)
    content_lines = set(lines)
    body = [
        line
        for line in page.lines[container.first : container.end]
        if line in content_lines
    ]
    headlines = [
        line
        for line in page.lines[: container.first]
        if line.block.tag == "h1" and line in content_lines
    ]
    if not any(line.block.tag == "h1" for line in body):
        body = headlines[-1:] + body
    return "\n\n".join(line.text for line in body)


def extract_main_text(
    pages_df: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    partners: int = 6,
    run_pages: int = 1024,
) -> DataFrame:
    """Add `text`, each page's main content, and `n_shared_lines`, the number of lines shared with its nearest neighbours.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated by
    a blank line. Null HTML and boilerplate-only pages produce an empty string. Each page is compared with up to
    `partners` neighbours on the same host. Extraction relies on markup alone if the page has no URL, is the only page
    on its host, or duplicates its neighbours (it has no unique lines, or has the same title and under 20% unique text).
    Duplicate rows count as one page. If two containers score equally, the first is used.
    """
    url = sanitize_text(url_column)
    html = sanitize_text(html_column)
    join_keys = [F.xxhash64(url).alias("url_hash"), F.xxhash64(html).alias("html_hash")]
    shared_lines_df = _find_shared_lines(
        pages_df.select(url.alias("url"), html.alias("html"), *join_keys),
        partners,
        run_pages,
    )

    @F.arrow_udf("string")
    def extract_text_udf(htmls: pa.Array, shared_lines: pa.Array) -> pa.Array:
        texts = (
            _extract_page_text(page.as_py(), lines.as_py())
            for page, lines in zip(htmls, shared_lines)
        )
        return pa.array(texts, pa.string())

    shared_column = temp_column_name()
    joined_df = lookup_join(
        pages_df.select(F.struct("*").alias("page"), *join_keys),
        broadcast_if_small(shared_lines_df),
        _PAGE_KEY,
    )
    output_columns = {
        "text": extract_text_udf(html, shared_column),
        "n_shared_lines": F.zeroifnull(F.array_size(F.col(shared_column)["nearest"])),
    }
    return (
        joined_df.select("page.*", F.col("shared").alias(shared_column))
        .withColumns(output_columns)
        .drop(shared_column)
    )
