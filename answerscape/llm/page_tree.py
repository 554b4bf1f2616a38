"""Parse possibly malformed HTML into a flattened tree of block elements and text nodes."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from answerscape.llm.page_names import (
    ADVERT_WORDS,
    furniture_words,
    is_boilerplate_label,
)

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Standard HTML elements: block-level elements, void elements, and elements whose content is
# never rendered as body text.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Blocks that contain other blocks rather than inline text.
CONTAINERS = frozenset("article body center div form main section td".split())
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      |[!?][^>]*(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element or text node. ``names`` holds its class, id, role and any boilerplate label.

    Counts initially exclude descendants. Links and line breaks are the only inline tags counted.
    """

    tag: str
    parent: int
    names: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    role: str = ""


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with parents before children. Node 0 is the body."""
    parser, position = _PageParser(), 0
    html = html.removeprefix("\ufeff")
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_run()
    return parser.nodes


class _PageParser:
    """Tracks open blocks and buffered text. Parsing is iterative, so nesting depth is unlimited."""

    def __init__(self) -> None:
        self.nodes = [Node("body", -1)]
        self._path, self._open = [0], Counter()
        self._run: list[str] = []
        self._in_link = False
        self._links = 0
        self._link_chars = 0
        self._skipped_tag, self._skipped = "", Counter()

    def add_text(self, raw: str) -> None:
        if not self._skipped_tag:
            self._run.append(
                text := (
                    unescape(_truncate_numeric_references(raw)) if "&" in raw else raw
                )
            )
            self._link_chars += len(text.strip()) if self._in_link else 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            if tag in ("br", "hr") and not self._skipped_tag:
                self.end_run(breaks=1)
            return
        if self._skipped_tag:
            if self._skipped.total() > 1 or not _implies_end_tag(
                tag, self._skipped_tag
            ):
                self._skipped[tag] += 1
                return
            self._skipped_tag = ""
        if tag in ("html", "body"):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        names = _element_names(tag, attributes)
        is_block = tag in _BLOCK_TAGS or ("-" in tag and bool(furniture_words(names)))
        if _is_hidden(tag, attributes) or (not is_block and self._interrupts(names)):
            self._skipped_tag, self._skipped = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes
            self._links += self._in_link
        elif is_block:
            self.end_run()
            while _implies_end_tag(tag, self.nodes[self._path[-1]].tag):
                self._pop()
            self.nodes.append(
                Node(tag, self._path[-1], names, role=attributes.get("role", ""))
            )
            self._path.append(len(self.nodes) - 1)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if self._skipped_tag and self._skipped[tag]:
            self._skipped[tag] -= 1
            if not self._skipped[self._skipped_tag]:
                self._skipped_tag = ""
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self.end_run()
            self._skipped_tag, self._in_link = "", False
            while self._pop() != tag:
                pass

    def end_run(self, breaks: int = 0) -> None:
        text = " ".join("".join(self._run).split())
        if text or self._links:
            link_chars = min(self._link_chars, len(text))
            counts = (len(text), link_chars, self._links + breaks, self._links)
            self.nodes.append(Node(TEXT, self._path[-1], "", text, *counts))
        self._run, self._links, self._link_chars = [], 0, 0

    def _interrupts(self, names: str) -> bool:
        """Check whether an inline element is an advert, or other boilerplate outside body text."""
        if not (categories := furniture_words(names)):
            return False
        between_blocks = self.nodes[self._path[-1]].tag in CONTAINERS
        after_text = bool(self._run) and (
            len(self._run) > 1 or not self._run[0].isspace()
        )
        return bool(categories & ADVERT_WORDS) or (between_blocks and not after_text)

    def _pop(self) -> str:
        tag = self.nodes[self._path.pop()].tag
        self._open[tag] -= 1
        return tag


def _implies_end_tag(tag: str, innermost: str) -> bool:
    """Check whether a start tag implicitly closes the innermost open element."""
    return (
        innermost == "p" and tag in _BLOCK_TAGS
    ) or innermost in _IMPLIED_END_TAGS.get(tag, ())


def _element_names(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's identifiers, including the tag of a custom element like <cookie-banner>."""
    names = [tag if "-" in tag else None, *map(attributes.get, ("class", "id", "role"))]
    if (label := attributes.get("aria-label")) and is_boilerplate_label(label):
        names.append(label)
    return " ".join(filter(None, names))


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Check whether an element is hidden or has no readable text.

    ``aria-hidden`` only counts on inline elements, where it marks icons. On a block it may mark
    all the content behind a dialog.
    """
    return (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or (tag in ("a", "i", "span") and attributes.get("aria-hidden") == "true")
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _truncate_numeric_references(raw: str) -> str:
    """Truncate decimal character references to eight significant digits.

    Python rejects integer strings with thousands of digits, and eight digits already exceed the
    largest code point.
    """
    return re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw) if "&#" in raw else raw
