"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (2011). Each node is assigned a density
(characters per tag, penalized for links) and a density sum over its children. The node with the largest sum is treated
as content, and the minimum density on its path to the body is the threshold for traversing the rest of the page.

Density alone cannot distinguish a long comment or cookie notice from an article, so elements marked as boilerplate and
plain link lists are removed first. Inline formatting such as `<b>` is part of its block and does not count as a tag.
If the page has a `<main>` or an article containing the page title, the search for the largest sum is limited to it.
Other containers in the article must meet the threshold, and those outside it must also have a larger density sum.
"""

import math
from collections.abc import Callable, Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfmark.llm.html_tree import HEADING_TAGS, Node, parse_blocks
from shelfmark.llm.rows import to_utf8_bytes

# A block with at least this many links and little other text is treated as a menu, even if not marked as one.
MENU_MIN_LINKS = 3
MENU_LINK_DENSITY = 0.8

# Blocks that hold a fragment of a text and are never treated as its container.
_PROSE_TAGS = HEADING_TAGS | {
    None,
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dd",
    "dt",
    "figure",
    "figcaption",
}
_CONTENT_TAGS = _PROSE_TAGS | {"article", "main"}
# Article elements that naturally have low density and are exempt from the threshold.
_STANDALONE_TAGS = {"h1", "header", "table", "pre", "figure", "blockquote"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with the page's main `text`, with blocks in document order and whitespace collapsed.

    Pages are processed in full, in a single pass with no shuffle. Null or empty HTML and boilerplate-only pages produce
    an empty string. Density ties go to the first node. Duplicate rows are processed independently. Other columns are
    preserved, including nulls, but an existing `text` column is overwritten. Empty input produces an empty result.
    """

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(html.as_py().decode(errors="replace"))
                for html in htmls
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf(to_utf8_bytes("html"))).drop(
        "html"
    )


def extract_page_text(html: str) -> str:
    """Extract the main text from a single page."""
    nodes = _remove_boilerplate(parse_blocks(html.removeprefix("\N{BYTE ORDER MARK}")))
    _compute_subtree_counts(nodes)
    nodes = _remove_menus(nodes)
    _compute_subtree_counts(nodes)
    for node in nodes:
        node.density = composite_density(node, nodes[0])
        if node.parent:
            node.parent.density_sum += node.density
    content_nodes = set(_find_content_roots(nodes))
    for node in nodes:
        if node.parent in content_nodes:
            content_nodes.add(node)
    return " ".join(
        " ".join("".join(node.parts) for node in nodes if node in content_nodes).split()
    )


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, penalized for link text and link tags. Divisor counts are clamped to at least 1."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_tags = max(node.link_tags, 1)
    link_weight = node.chars / max(node.chars - node.link_chars, 1) * link_chars
    base = math.log(link_weight + body.link_chars / body.chars * node.chars + math.e)
    return (
        node.chars / tags * math.log(node.chars / link_chars * tags / link_tags, base)
    )


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Remove hidden and boilerplate nodes, except boilerplate (such as a `form`) that wraps the main content."""
    non_link_chars = {node: node.chars - node.link_chars for node in nodes}
    contains_main, contains_title = (
        {node for node in nodes if node.tag == tag} for tag in ("main", "h1")
    )
    for node in reversed(nodes[1:]):
        if not node.unseen:
            non_link_chars[node.parent] += non_link_chars[node]
            for containers in (contains_main, contains_title):
                if node in containers:
                    containers.add(node.parent)

    def is_boilerplate(node: Node) -> bool:
        is_wrapper = node in contains_main or (
            node in contains_title
            and 2 * non_link_chars[node] > non_link_chars[nodes[0]]
        )
        return node.unseen or (node.furniture and not is_wrapper)

    return _prune_nodes(nodes, is_boilerplate)


def _remove_menus(nodes: list[Node]) -> list[Node]:
    """Remove link-heavy blocks unless they also contain prose."""
    contains_prose = set()
    for node in reversed(nodes[1:]):
        is_prose = (
            node.tag is None
            and node.chars > 2 * node.link_chars + 1
            and node.parent.tag not in HEADING_TAGS
        )
        if is_prose or node in contains_prose:
            contains_prose.add(node.parent)

    def is_menu(node: Node) -> bool:
        mostly_links = (
            node.link_tags >= MENU_MIN_LINKS
            and node.link_chars > MENU_LINK_DENSITY * node.chars
        )
        return mostly_links and node not in contains_prose and node.tag != "article"

    return _prune_nodes(nodes, is_menu)


def _prune_nodes(nodes: list[Node], should_prune: Callable[[Node], bool]) -> list[Node]:
    retained = {nodes[0]}
    for node in nodes[1:]:
        if node.parent in retained and not should_prune(node):
            retained.add(node)
    for node in retained:
        node.children = [child for child in node.children if child in retained]
    return [node for node in nodes if node in retained]


def _compute_subtree_counts(nodes: list[Node]) -> None:
    """Aggregate character, tag and link counts over each element's subtree."""
    for node in reversed(nodes):
        if node.tag:
            node.chars = node.link_chars = 0
            node.tags = node.link_tags = node.own_links
            for child in node.children:
                node.chars += child.chars
                node.link_chars += child.link_chars
                node.tags += child.tags + (child.tag is not None)
                node.link_tags += child.link_tags


def _find_content_roots(nodes: list[Node]) -> Iterator[Node]:
    """Yield content roots by largest density sum, overall and in each subtree reachable at or above the threshold."""
    body, densest = nodes[0], {}
    for node in reversed(nodes):
        child_candidates = (densest[child] for child in node.children)
        densest[node] = max(
            [*child_candidates, node], key=lambda candidate: candidate.density_sum
        )
    containers = _map_nodes_to_containers(nodes)
    scope = next((node for node in nodes if node.tag == "main" and node.chars), body)
    titled_articles = [
        containers[node]
        for node in nodes
        if node.tag == "h1" and containers[node].tag == "article"
    ]
    best = max(
        (densest[root] for root in titled_articles or [scope]),
        key=lambda candidate: candidate.density_sum,
    )
    path, node = {best}, best
    while node := node.parent:
        path.add(node)
    threshold = min(node.density for node in path)

    main = containers[best]
    if main is body:
        # The body also includes non-content elements, so filter its containers by density.
        min_density = min(
            threshold, max((child.density for child in body.children), default=0)
        )
        yield from (
            child
            for child in body.children
            if child.tag in _CONTENT_TAGS or child.density >= min_density
        )
    elif main.tag == "article":
        yield from _select_article_nodes(main, best, threshold)
    else:
        has_title = any(child.tag == "h1" for child in main.children)
        preceding_siblings = (
            []
            if has_title
            else main.parent.children[: main.parent.children.index(main)]
        )
        yield from (
            main,
            *takewhile(
                lambda sibling: sibling.tag in HEADING_TAGS,
                reversed(preceding_siblings),
            ),
        )
    is_teaser = (
        sum(
            node.tag is None and node.parent.tag not in HEADING_TAGS
            for node in _iter_subtree(main)
        )
        <= 1
    )
    stack = list(scope.children)
    while stack:
        node = stack.pop()
        if node.density < threshold or (
            main.tag == "article" and containers[node] is main
        ):
            continue
        candidate = densest[node]
        if main.tag != "article" or (
            containers[candidate].tag == "article" and containers[candidate] is not main
        ):
            yield candidate
        elif (
            candidate.density_sum > best.density_sum
            and containers[candidate] is not main
        ):
            # Unless the article is only a teaser, a heading outside it starts unrelated content.
            if not is_teaser and node not in path and _starts_with_heading(node):
                continue
            if candidate is node and node not in path:
                yield candidate
            elif candidate is node:
                yield from (
                    child
                    for child in node.children
                    if child.tag in _PROSE_TAGS and child not in path
                )
        stack += node.children


def _select_article_nodes(
    article: Node, best: Node, threshold: float
) -> Iterator[Node]:
    """Yield an article's densest node, its prose, and containers with any node that meets the threshold."""
    subtree, qualifying = list(_iter_subtree(article)), set()
    for node in reversed(subtree):
        is_titled_section = (
            node.tag == "section"
            and node.children
            and node.children[0].tag in HEADING_TAGS
        )
        if (
            node in qualifying
            or node.density >= threshold
            or node.tag in _STANDALONE_TAGS
            or is_titled_section
        ):
            qualifying |= {node, node.parent}
    # When paragraphs are marked up as containers, keep them all regardless of length.
    mostly_prose = (
        2 * sum(child.chars for child in best.children if child.tag in _PROSE_TAGS)
        > best.chars
    )
    if best is not article or not mostly_prose:
        yield best
    ancestors, node = {article}, best
    while node is not article:
        ancestors.add(node := node.parent)
    candidates = (
        child for node in ancestors for child in node.children if child not in ancestors
    )
    yield from (
        child for child in candidates if child.tag in _PROSE_TAGS or child in qualifying
    )


def _iter_subtree(root: Node) -> Iterator[Node]:
    """Yield a node and its descendants in document order."""
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack += reversed(node.children)


def _starts_with_heading(container: Node) -> bool:
    return next(
        (
            node.parent.tag in HEADING_TAGS
            for node in _iter_subtree(container)
            if node.tag is None
        ),
        False,
    )


def _map_nodes_to_containers(nodes: list[Node]) -> dict[Node, Node]:
    """Map each node to its outermost article, falling back to its nearest container."""
    containers = {nodes[0]: nodes[0]}
    for node in nodes[1:]:
        parent_container = containers[node.parent]
        containers[node] = (
            parent_container
            if parent_container.tag == "article" or node.tag in _PROSE_TAGS
            else node
        )
    return containers
