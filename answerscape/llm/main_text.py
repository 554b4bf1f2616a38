"""Extract the main text of web pages by composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links; boilerplate has the opposite profile. Each node's
density is computed from those counts, and the node with the highest sum of child densities is the
core content node. The minimum density on its path to the body is the threshold that other parts of
the page must reach. If semantic markup identifies the content, the search is limited to it.
"""

from __future__ import annotations

import math
from itertools import islice

from pyspark.sql import DataFrame

from answerscape.llm.page_outline import SHORT_LINE_CHARS, Outline
from answerscape.llm.page_tree import CONTAINERS, HEADINGS, TEXT, Node, parse_page
from answerscape.llm.tasks import Columns, apply_text_udf, with_struct_fields
from answerscape.llm.texts import Texts

_LIST_TAGS = frozenset("div dl ol section table ul".split())

# Secondary content must reach this fraction of the core node's density and of its density sum.
_MIN_SHARE_OF_DENSEST_NODE = 0.4
_MAX_BYLINES = 2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` (the article extracted from ``html``) and ``n_chars`` (its code point count).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A null or boilerplate-only page yields an empty string. Density
    ties go to the earlier node. Rows are processed independently, so other columns may contain
    nulls or duplicates and no shuffle is needed.
    """
    return with_struct_fields(
        pages,
        apply_text_udf(lambda: _extract_batch, "text string, n_chars long", "html"),
    )


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted to favour nodes with few link characters and tags."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_penalty = (
        node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
        + body.link_chars / max(body.chars, 1) * node.chars
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    )
    # The base of the logarithm is at least e, which keeps it defined on a page without links.
    return (
        node.chars
        / tags
        * math.log(inverse_link_ratio, math.log(link_penalty + math.exp(math.e)))
    )


def _extract_batch(pages: Texts) -> Columns:
    texts = [
        _extract_article(parse_page(html.decode()))
        for html in pages.to_arrow().to_pylist()
    ]
    return {"text": texts, "n_chars": [len(text) for text in texts]}


def _extract_article(nodes: list[Node]) -> str:
    outline = Outline(nodes)
    is_boilerplate = outline.furniture
    candidates = outline.declared_content()
    for index in range(len(nodes) - 1, 0, -1):
        if not is_boilerplate[index]:
            node, parent = nodes[index], nodes[nodes[index].parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + (node.tag != TEXT)
            parent.link_tags += node.link_tags

    density = [
        0 if skip else composite_density(n, nodes[0])
        for n, skip in zip(nodes, is_boilerplate)
    ]
    roots, threshold = _find_content_roots(nodes, density, candidates)
    is_content = [0 in roots] + [False] * (len(nodes) - 1)
    for index, node in enumerate(nodes[1:], start=1):
        is_link_list = density[index] < threshold and _is_link_list(node)
        is_content[index] = not is_boilerplate[index] and (
            index in roots or (is_content[node.parent] and not is_link_list)
        )
    text_indices = [
        index for index, node in enumerate(nodes) if is_content[index] and node.text
    ]
    title = (
        _find_detached_title(nodes, is_boilerplate, text_indices[0])
        if text_indices
        else []
    )
    return "\n".join(title + [nodes[index].text for index in text_indices])


def _find_content_roots(
    nodes: list[Node], density: list[float], candidates: list[int]
) -> tuple[set[int], float]:
    """Return the root indices of the content subtrees and the density threshold used."""
    density_sums = [0.0] * len(nodes)
    for index, node in enumerate(nodes[1:], start=1):
        density_sums[node.parent] += density[index]
    subtree_max = density_sums.copy()
    for index in range(len(nodes) - 1, 0, -1):
        subtree_max[nodes[index].parent] = max(
            subtree_max[nodes[index].parent], subtree_max[index]
        )

    scope = max(candidates, key=subtree_max.__getitem__)
    path = [density_sums.index(subtree_max[scope], scope)]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    threshold = min(density[index] for index in path)
    main_root = _find_article_container(nodes, path)
    ancestors = {index for index in path if scope <= index < main_root}

    def is_secondary_content(index: int) -> bool:
        return (
            nodes[main_root].tag != "article"
            and nodes[index].tags - nodes[index].link_tags > 1
            and density[index]
            >= max(threshold, _MIN_SHARE_OF_DENSEST_NODE * density[path[0]])
            and subtree_max[index] >= _MIN_SHARE_OF_DENSEST_NODE * subtree_max[scope]
        )

    return {main_root} | {
        index
        for index, node in enumerate(nodes)
        if node.parent in ancestors
        and index not in ancestors
        and not _is_link_list(node)
        if is_secondary_content(index)
        or _is_continuation(nodes[main_root], node, index < main_root)
    }, threshold


def _find_article_container(nodes: list[Node], path: list[int]) -> int:
    """Return the container enclosing the densest node, including wrappers that add no text.

    A paragraph, list or table is only a fragment, while an article element is a complete text.
    """
    containers = [index for index in path if nodes[index].tag in CONTAINERS]
    articles = [index for index in containers if nodes[index].tag == "article"]
    wrappers = [
        index
        for index in containers
        if nodes[index].chars == nodes[containers[0]].chars
    ]
    return articles[0] if articles else wrappers[-1]


def _is_continuation(main_root: Node, node: Node, precedes_root: bool) -> bool:
    """Check whether a node off the ancestor path is the article's title or a continuation of it."""
    if node.parent != main_root.parent:
        return (
            node.tag == "h1"
            and node.parent > 0
            and precedes_root
            and not node.link_tags
        )
    if node.tag in HEADINGS:
        return precedes_root
    if node.tag == "p":
        return node.parent > 0 and main_root.tag != "article" and not node.link_tags
    same_markup = (node.tag, node.names) == (main_root.tag, main_root.names)
    return same_markup and (main_root.tag == "section" or bool(main_root.names))


def _is_link_list(node: Node) -> bool:
    """Check for a list or container of mostly links, or a paragraph of links and separators."""
    if node.tag == "p":
        return node.link_tags > 2 and node.chars - node.link_chars <= 3 * node.link_tags
    return (
        node.tag in _LIST_TAGS
        and node.link_tags > 1
        and 2 * node.link_chars > node.chars
    )


def _find_detached_title(
    nodes: list[Node], is_boilerplate: list[bool], start: int
) -> list[str]:
    """If the text has no leading heading, return any heading separated from it only by bylines."""
    if nodes[nodes[start].parent].tag in HEADINGS:
        return []
    preceding = (
        nodes[i]
        for i in range(start - 1, 0, -1)
        if nodes[i].text and not is_boilerplate[i]
    )
    for line in islice(preceding, _MAX_BYLINES + 1):
        if nodes[line.parent].tag in ("h1", "h2") and not line.link_chars:
            return [line.text]
        if line.chars > SHORT_LINE_CHARS or line.link_chars == line.chars:
            break
    return []
