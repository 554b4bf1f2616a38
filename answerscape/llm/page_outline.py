"""Classify the parts of a page as content or boilerplate based on markup.

Text density separates prose from menus, but not an article from equally long comments or notices.
Tags, names, headings and comment thread structure resolve these before densities are compared.
"""

from __future__ import annotations

import re

from answerscape.llm.page_names import (
    BOILERPLATE_WORDS,
    furniture_words,
    names_story,
    split_identifier,
)
from answerscape.llm.page_tree import HEADINGS, TEXT, Node

# Maximum length of a byline or date line.
SHORT_LINE_CHARS = 80

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Patterns for boilerplate section headings and for the first line of a user comment.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|replies)(?: \(\d+\))?:?|leave a (?:comment|reply)"
    r"|related (?:articles|links|posts|stories)|share this.*|advertisement",
    re.IGNORECASE,
)
_BYLINE = re.compile(r"\d{4}|\d:\d\d|\b(?:ago|said|says|wrote)\b")

_MIN_COMMENTS = 3
_MIN_ARTICLE_CHARS = 200


class Outline:
    """Subtree statistics and a boilerplate flag (``furniture``) for each node of a page.

    Node counts must not be aggregated yet: pass the nodes as returned by ``parse_page``.
    """

    def __init__(self, nodes: list[Node]) -> None:
        self._nodes = nodes
        self._prose = [node.chars - node.link_chars for node in nodes]
        self._has_headline = [node.tag == "h1" or _is_main(node) for node in nodes]
        self._has_heading = [node.tag in HEADINGS for node in nodes]
        self._has_paragraphs = [False] * len(nodes)
        self._opening = [node if node.text else None for node in nodes]
        self._remarks = [0] * len(nodes)
        self._remark_prose = [0] * len(nodes)
        for index in range(len(nodes) - 1, 0, -1):
            self._add_to_parent(index)
        self.furniture = self._find_furniture()

    def declared_content(self) -> list[int]:
        """Return the indices of the candidate content elements identified by semantic markup.

        Prefers articles with a headline, then a sole article, then the main element, then the body.
        """
        content_nodes = [
            (i, node) for i, node in enumerate(self._nodes) if not self.furniture[i]
        ]
        articles = [
            i for i, node in content_nodes if node.tag == "article" and self._prose[i]
        ]
        if articles_with_headline := [i for i in articles if self._has_headline[i]]:
            return articles_with_headline
        if len(articles) == 1 and self._title(articles[0]):
            if all(node.tag != "h1" for _, node in content_nodes):
                return articles
        return [
            i for i, node in content_nodes if _is_main(node) and self._prose[i]
        ] or [0]

    def _add_to_parent(self, index: int) -> None:
        node = self._nodes[index]
        self._prose[node.parent] += self._prose[index] * (node.tag not in HEADINGS)
        self._has_headline[node.parent] |= self._has_headline[index]
        self._has_heading[node.parent] |= self._has_heading[index]
        self._has_paragraphs[node.parent] |= node.tag == "p"
        self._opening[node.parent] = self._opening[index] or self._opening[node.parent]
        if node.tag in ("article", "div", "li") and self._is_remark(index):
            self._remarks[node.parent] += 1
            self._remark_prose[node.parent] += self._prose[index]

    def _find_furniture(self) -> list[bool]:
        """Flag boilerplate nodes. Within an article's header, only headings count as content."""
        is_boilerplate, in_article, in_header = (
            [False] * len(self._nodes) for _ in range(3)
        )
        prose_chars_seen = 0
        for index, node in enumerate(self._nodes[1:], start=1):
            if is_boilerplate[node.parent] or node.tag == TEXT:
                is_boilerplate[index] = (
                    is_boilerplate[node.parent] or in_header[node.parent]
                )
                prose_chars_seen += 0 if is_boilerplate[index] else self._prose[index]
                continue
            in_article[index] = in_article[node.parent] or _is_article_root(node)
            categories = self._kinds(index, in_article[node.parent])
            parent_is_article = self._nodes[node.parent].tag == "article"
            if (
                in_header[node.parent]
                or (categories == {"header"} and in_article[index])
                or (categories and parent_is_article and self._has_headline[index])
            ):
                is_boilerplate[index] = not self._has_heading[index]
                # Treat a header that contains most of the text as an unclosed tag.
                in_header[index] = node.tag not in HEADINGS and not self._holds(
                    index, 1 / 2
                )
            elif categories:
                is_boilerplate[index] = not self._is_wrapper(index)
            elif prose_chars_seen and not self._has_headline[index]:
                follows_article = prose_chars_seen >= _MIN_ARTICLE_CHARS
                is_thread = follows_article and self._is_thread(index)
                is_boilerplate[index] = is_thread or self._has_caption(index)
        return is_boilerplate

    def _kinds(self, index: int, in_article: bool) -> frozenset[str]:
        """Return the boilerplate categories indicated by an element's tag and names.

        An id that is just a slug of the element's heading, such as "social-history", is ignored.
        """
        node = self._nodes[index]
        categories = furniture_words(node.names)
        if (
            categories
            and in_article
            and (node.tag == "section" or node.tag in HEADINGS)
        ):
            words = split_identifier(node.names)
            if (
                words[1:]
                and words == split_identifier(self._title(index))
                and {*words} - BOILERPLATE_WORDS
            ):
                return frozenset()
        return categories | {node.tag} if node.tag in _BOILERPLATE_TAGS else categories

    def _is_wrapper(self, index: int) -> bool:
        """Check whether an element wraps the headline and much of the text, despite its name."""
        tag = self._nodes[index].tag
        if tag == "form" and self._has_heading[index] and self._holds(index, 0.9):
            return self._has_headline[index] or self._prose[index] >= _MIN_ARTICLE_CHARS
        is_generic = tag in ("div", "form", "section") or "-" in tag
        wraps_article = tag in ("article", "main") or (
            is_generic and self._has_headline[index]
        )
        return wraps_article and self._holds(index, 1 / 3)

    def _has_caption(self, index: int) -> bool:
        """Check whether an element starts with a boilerplate heading such as "3 comments"."""
        is_container = self._nodes[index].tag in ("div", "section")
        return is_container and bool(_BOILERPLATE_HEADING.fullmatch(self._title(index)))

    def _is_remark(self, index: int) -> bool:
        """Check whether an element looks like a user comment: a byline followed by longer text."""
        line = self._opening[index]
        if line is None or self._nodes[line.parent].tag in HEADINGS:
            return False
        is_short = len(line.text) <= min(SHORT_LINE_CHARS, self._prose[index] // 2)
        return is_short and bool(line.link_tags or _BYLINE.search(line.text))

    def _is_thread(self, index: int) -> bool:
        """Check whether an element is mostly user comments and has no sibling paragraphs."""
        return (
            self._remarks[index] >= _MIN_COMMENTS
            and self._remark_prose[index] >= 0.8 * self._prose[index]
            and not self._has_paragraphs[self._nodes[index].parent]
        )

    def _holds(self, index: int, fraction: float) -> bool:
        return self._prose[index] > fraction * self._prose[0]

    def _title(self, index: int) -> str:
        """Return an element's leading heading, or an empty string if it is missing or a link."""
        line = self._opening[index]
        is_title = (
            line and self._nodes[line.parent].tag in HEADINGS and not line.link_chars
        )
        return line.text if is_title else ""


def _is_main(node: Node) -> bool:
    return "main" in (node.tag, node.role)


def _is_article_root(node: Node) -> bool:
    return node.tag == "article" or _is_main(node) or names_story(node.names)
