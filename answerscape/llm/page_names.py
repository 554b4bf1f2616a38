"""Classify HTML elements by their class, id, role and label."""

from __future__ import annotations

import re
from functools import lru_cache

# Keywords that identify adverts, other boilerplate, and article content.
ADVERT_WORDS = frozenset(
    "ad adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb comment complementary consent contentinfo cookie copyright dialog "
    "discussion disqus footer gdpr header masthead menu modal nav navigation newsletter notice "
    "pagination popup related replies reply share sidebar signup social submenu subnav subscribe "
    "toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Words are often concatenated, as in "topnav" and "commentlist".
_BOILERPLATE_WORD = re.compile(
    r"(?:left|main|page|right|side|site|top|user)?"
    rf"({'|'.join(sorted(BOILERPLATE_WORDS))})s?"
    r"(?:area|bar|box|links|list|slot|unit)?"
)
# A name such as "has-sidebar" or "tag-social" describes the layout or the topic, not the element.
_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without)[-_].*"
    r"|^(?:category|tag)[-_](?!menu|nav).*|^content[-_]sidebar.*|^.*[-_](?:disabled|enabled)$"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAME_CACHE_SIZE = 1024


def split_identifier(text: str) -> list[str]:
    """Split a delimited or camelCase identifier into lowercase words."""
    return [word.lower() for word in _WORD.findall(text)]


@lru_cache(_NAME_CACHE_SIZE)
def furniture_words(names: str) -> frozenset[str]:
    """Return the boilerplate keywords found in an element's names."""
    matches = map(_BOILERPLATE_WORD.fullmatch, _extract_name_words(names))
    return frozenset(match[1] for match in matches if match)


@lru_cache(_NAME_CACHE_SIZE)
def names_story(names: str) -> bool:
    """Check whether an element's names identify it as an article or part of one."""
    return not _ARTICLE_WORDS.isdisjoint(_extract_name_words(names))


def is_boilerplate_label(label: str) -> bool:
    """Check whether a label has only boilerplate keywords, unlike a title like "Social history"."""
    words = split_identifier(label)
    return bool(words) and all(map(_BOILERPLATE_WORD.fullmatch, words))


def _extract_name_words(names: str) -> list[str]:
    return [
        word
        for name in names.split()
        for word in split_identifier(_MODIFIER_PATTERN.sub("", name))
    ]
