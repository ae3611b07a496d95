"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Articles have many characters per tag, while menus have few. Per-line ratios are smoothed with a
Gaussian kernel, then clustered to find a threshold for text-dense lines. Each dense region is
expanded to its enclosing element, so an article keeps its headings and short paragraphs even when
it is split across several wrapper elements.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epitide.llm.batches import iter_text_slices
from epitide.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Container,
    Line,
    parse_html_lines,
)


def text_to_tag_ratios(lines: list[Line]) -> np.ndarray:
    """Compute characters per tag for each line, excluding link text and boilerplate.

    If the page's headline is inside an article, all text outside articles is also excluded.
    """
    ratios = np.array([line.plain_chars / max(line.tags, 1) for line in lines])
    if any(
        line.block == "h1" and line.in_article and line.plain_chars for line in lines
    ):
        ratios *= [line.in_article for line in lines]
    return ratios


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def find_cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the optimal 2-means split with one centroid at zero."""
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(
        1, len(descending) + 1
    )
    return descending[explained_sum_squares.argmax()]


def extract_page_text(html: str | None, sigma: float = 1.0) -> str:
    """Extract a page's main content, with one text block per line."""
    lines = parse_html_lines(html or "")
    ratios = text_to_tag_ratios(lines)
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = find_cluster_threshold(smoothed[ratios > 0])
    is_dense = (ratios > 0) & (smoothed >= threshold)
    region = _select_content_lines(
        lines, np.flatnonzero(is_dense).tolist(), ratios >= threshold
    )
    return "\n".join(line.text for line in region if _is_content(line))


def _is_content(line: Line) -> bool:
    is_menu = line.block not in HEADING_TAGS | {"p"} and 2 * line.link_chars > len(
        line.text
    )
    return not (line.is_furniture or is_menu)


def _select_content_lines(
    lines: list[Line], dense_indices: list[int], is_dense_unsmoothed: np.ndarray
) -> list[Line]:
    """Return the lines of all dense regions under the content root, in document order.

    The root is the ``article`` enclosing the container with the most dense text, falling back to
    ``main`` and then the whole page. An ``article`` is returned in full.
    """
    char_counts = Counter()
    for index in dense_indices:
        char_counts[lines[index].container] += lines[index].plain_chars
    best_container = max(char_counts, key=char_counts.get)
    path_to_root = list(_iter_self_and_ancestors(best_container))
    if article := next((node for node in path_to_root if node.tag == "article"), None):
        return lines[article.first : article.end]

    content_root = next(
        (node for node in path_to_root if node.tag == "main"), path_to_root[-1]
    )
    content_range = range(content_root.first, content_root.end or len(lines))
    # Skip non-prose snippets outside the best container that are dense only due to smoothing.
    seeds = [
        i
        for i in dense_indices
        if i in content_range
        and (
            is_dense_unsmoothed[i]
            or lines[i].block in PROSE_TAGS
            or lines[i].container is best_container
        )
    ]
    # Outer wrappers also contain the rest of the page, so don't include them in full.
    wrappers = {
        *path_to_root[1:],
        *(node for node in char_counts if node.tag in ("body", "html")),
    }
    is_selected = np.zeros(len(lines), bool)
    for first, end in _iter_dense_sections(
        lines, {lines[index].container for index in seeds} - wrappers
    ):
        is_selected[first:end] = True
    is_selected[seeds] = True
    best_seeds = [index for index in seeds if lines[index].container is best_container]
    is_selected[best_seeds[0] : best_seeds[-1]] = True

    first, last = np.flatnonzero(is_selected)[[0, -1]]
    first_container = lines[first].container
    last_container = lines[last].container
    while first and (
        lines[first - 1].block in HEADING_TAGS
        or _is_content_continuation(lines[first - 1], first_container)
    ):
        first -= 1
    while last + 1 < len(lines) and _is_content_continuation(
        lines[last + 1], last_container
    ):
        last += 1
    is_selected[first : last + 1] |= [
        line.block in PROSE_TAGS for line in lines[first : last + 1]
    ]
    return list(compress(lines, is_selected))


def _iter_dense_sections(
    lines: list[Line], dense_containers: set[Container]
) -> Iterator[tuple[int, int]]:
    """Yield line ranges of dense containers and those with the same tag/class path, merging siblings."""
    path_ids, interned_paths = {None: -1}, {}
    for line in lines:
        unvisited = list(
            takewhile(
                lambda node: node not in path_ids,
                _iter_self_and_ancestors(line.container),
            )
        )
        for node in reversed(unvisited):
            path_ids[node] = interned_paths.setdefault(
                (path_ids[node.parent], node.tag, node.style), len(interned_paths)
            )

    # Generic elements without a class are indistinguishable, so they must be dense themselves.
    dense_path_ids = {
        path_ids[node]
        for node in dense_containers
        if node.style or node.tag == "section"
    }
    siblings = defaultdict(list)
    for node in {line.container for line in lines}:
        if node in dense_containers or path_ids[node] in dense_path_ids:
            siblings[node.parent, path_ids[node]].append(node)
    for group in siblings.values():
        yield min(node.first for node in group), max(
            node.end or len(lines) for node in group
        )


def _is_content_continuation(line: Line, container: Container) -> bool:
    return (
        line.container is container and line.block in PROSE_TAGS and _is_content(line)
    )


def _iter_self_and_ancestors(container: Container | None) -> Iterator[Container]:
    while container:
        yield container
        container = container.parent


def extract_main_text(
    pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), sigma: float = 1.0
) -> DataFrame:
    """Return the ``keep`` columns and the main ``text`` of each row's full ``html``, without a shuffle.

    The text is empty for null or empty HTML and for pages with only boilerplate and links.
    Malformed markup is parsed on a best-effort basis. Ties between equally dense articles go to the
    first. Nulls in ``keep`` columns pass through, and other columns are ignored. Every input row
    yields one output row, including duplicates; empty input yields empty output.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            texts = [
                extract_page_text(html, sigma) for html in batch["text"].to_pylist()
            ]
            yield batch.set_column(len(keep), "text", pa.array(texts, pa.string()))

    projected = pages.select(*keep, col("html").alias("text"))
    return projected.mapInArrow(extract_partition, projected.schema.toNullable())
