"""Tokenize HTML, including malformed markup, into the tags and text runs scored by content extraction."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from functools import lru_cache
from html import unescape
from typing import NamedTuple

WORDS = "words"
LINK_WORDS = "link words"
FURNITURE_WORDS = "furniture words"

# Tags grouped by their role in a page. Any other tag is treated as a container, such as `div`.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "video".split()
)
_SELF_CLOSING_TAGS = frozenset("audio canvas iframe object svg video".split())
_ENDED_BY_SIBLING = frozenset("a dd dt li option p td th tr".split())
_PAGE_TAGS = frozenset("html body main".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Boilerplate kinds that sites also use to wrap the whole page, as in `content-sidebar-wrap`.
_WRAPPER_KINDS = frozenset("form sidebar widget".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <[!?][^>]*+>?
    | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LAYOUT_STATE = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\b[a-z]+[-_](?:open|closed|enabled|disabled)\b"
)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{3})(?=[A-Z][a-z]{2})")


class Token(NamedTuple):
    """A tag or a text run, weighted by `amount`. A `text` of None ends the current block."""

    feature: str
    amount: int
    text: str | None
    article: int


class _Element(NamedTuple):
    tag: str
    number: int
    feature: str
    furniture: str
    article: int
    in_main: bool


@lru_cache(maxsize=1024)
def _classify_attributes(attributes: str) -> str:
    """Classify an element by its attributes, returning `main`, a boilerplate kind or an empty string."""
    kinds: set[str] = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        normalized = value.strip("\"'").lower()
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in normalized.replace(" ", "")
        ):
            return "hidden"
        if (name, normalized) in (("role", "main"), ("itemprop", "articlebody")):
            kinds.add("main")
        elif name in ("class", "id", "role"):
            variants = f"{normalized} {_CAMEL_CASE_BOUNDARY.sub('-', value).lower()}"
            kinds |= _BOILERPLATE_NAMES.intersection(
                re.findall("[a-z]+", _LAYOUT_STATE.sub("", variants))
            )
    return "main" if "main" in kinds else min(kinds, default="")


class _OpenElements:
    """Stack of open elements that handles HTML's optional end tags.

    Elements are numbered in opening order. Those in `wrapper_ids` are treated as containers regardless
    of tag or attributes. `around_story` holds the ids of candidate wrappers around the first headline or article.
    """

    def __init__(self, wrapper_ids: Container[int] = ()):
        self.stack = [_Element("", 0, "", "", 0, False)]
        self.counts: Counter[str] = Counter()
        self.around_story: set[int] | None = None
        self._frames = wrapper_ids
        self._opened = 0
        self._articles = 0

    def close(self, tag: str) -> _Element | None:
        """Close the innermost element with this tag, along with its open descendants."""
        while self.counts.get(tag):
            element = self.stack.pop()
            self.counts[element.tag] -= 1
            if element.tag == tag:
                return element
        return None

    def open(self, tag: str, attributes: str) -> _Element:
        """Open an element, first closing any that cannot contain it."""
        if tag not in INLINE_TAGS and tag not in ("br", "button", "svg"):
            self.close("p")
        if tag in _ENDED_BY_SIBLING and self.stack[-1].tag == tag:
            self.close(tag)
        self._opened += 1
        element = self._classify(tag, attributes and _classify_attributes(attributes))
        if (
            self.around_story is None
            and tag in ("h1", "article")
            and element.furniture in ("", *_WRAPPER_KINDS)
        ):
            self.around_story = {
                ancestor.number for ancestor in self.stack if ancestor.furniture
            }
        if tag not in _VOID_TAGS and not (
            tag in _SELF_CLOSING_TAGS and attributes.endswith("/")
        ):
            self.stack.append(element)
            self.counts[tag] += 1
        return element

    def _classify(self, tag: str, attribute_kind: str) -> _Element:
        """Classify an element. Boilerplate is scored as a whole, so elements nested in it get no feature."""
        *_, parent_kind, article, in_main = self.stack[-1]
        kind = tag if tag in _BOILERPLATE_TAGS else attribute_kind
        in_main = in_main or "main" in (tag, kind)
        if (
            tag in _PAGE_TAGS
            or kind == "main"
            or tag == "article"
            and parent_kind in ("form", "header", "nav")
        ):
            parent_kind = kind = ""
        if self._opened in self._frames or kind == "header" and (article or in_main):
            kind = ""
        if tag == "article" and not (parent_kind or kind or article):
            article = self._articles = self._articles + 1
        feature = "" if parent_kind else f"{kind} furniture" if kind else tag
        boilerplate_kind = (
            kind or parent_kind
            if parent_kind in _WRAPPER_KINDS
            else parent_kind or kind
        )
        return _Element(tag, self._opened, feature, boilerplate_kind, article, in_main)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric references.

    Python rejects very long integer strings, and eight significant digits already exceed the Unicode range.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _build_tokens(parts: list[str | None], elements: _OpenElements) -> list[Token]:
    tokens = []
    for text, _, closing, tag, attributes in zip(*[iter(parts)] * 5):
        parent = elements.stack[-1]
        if text:
            text = _decode_entities(text)
            kind = (
                FURNITURE_WORDS
                if parent.furniture
                else LINK_WORDS if elements.counts.get("a") else WORDS
            )
            tokens.append(
                Token(
                    kind,
                    len(text.split()),
                    "" if parent.furniture else text,
                    parent.article,
                )
            )
        if tag:
            tag = tag.lower()
            element = elements.close(tag) if closing else elements.open(tag, attributes)
            feature = element.feature if element else "" if parent.furniture else tag
            if feature:
                article = min(parent.article, elements.stack[-1].article)
                tokens.append(
                    Token(
                        f"<{feature}>", 1, "" if tag in INLINE_TAGS else None, article
                    )
                )
    return tokens


def _count_plain_words(tokens: list[Token]) -> int:
    return sum(token.amount for token in tokens if token.feature == WORDS)


def tokenize(html: str) -> list[Token]:
    """Return the page's tokens in order. `article` is the 1-based index of the outermost enclosing `<article>`.

    Scripts, styles and comments produce no tokens, and boilerplate words carry no text. A form or sidebar
    containing the first headline and most of the words is treated as a page wrapper, not as boilerplate.
    """
    parts = _MARKUP.split(html) + [None] * 4
    elements = _OpenElements()
    tokens = _build_tokens(parts, elements)
    if not elements.around_story:
        return tokens
    unwrapped_tokens = _build_tokens(parts, _OpenElements(elements.around_story))
    return (
        unwrapped_tokens
        if _count_plain_words(unwrapped_tokens) > 2 * _count_plain_words(tokens)
        else tokens
    )
