"""Tokenize HTML into the tags and text spans scored by content extraction."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from itertools import groupby
from typing import NamedTuple

# HTML elements grouped by layout role. All others are inline.
_SKIPPED_TAGS = "script style title noscript template textarea iframe".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_SUBHEADING_TAGS = _HEADING_TAGS - {"h1"}
_PARAGRAPH_TAGS = set(
    "p li dt dd td th pre blockquote caption figcaption summary address".split()
)
_PAGE_LAYOUT_TAGS = set("nav header footer aside menu dialog".split())
_CONTAINER_TAGS = _PAGE_LAYOUT_TAGS | set(
    """html head body main article section div center hgroup details figure hr form fieldset
    ul ol dl table thead tbody tfoot tr""".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _PARAGRAPH_TAGS | _CONTAINER_TAGS
# Elements whose end tag may be omitted before a sibling.
_IMPLIED_END_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "a": {"a"}}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = _PAGE_LAYOUT_TAGS | set(
    "form button select svg object video audio canvas".split()
)
_BOILERPLATE_WORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager topbar toolbar
    header masthead banner footer contentinfo copyright sidebar aside complementary widget related
    recommended share sharing social notice alert cookie cookies consent gdpr popup modal dialog
    ad ads advert adverts advertisement advertising sponsor sponsored promo newsletter subscribe
    disclaimer signup login search comment comments reply replies respond disqus""".split()
)
# Neutral words allowed alongside boilerplate keywords. A name with any other word, such as
# ``related-work`` or ``has-sidebar``, may refer to content.
_LAYOUT_WORDS = set(
    """site page top bottom left right side bar box list item items area block container wrapper
    section panel slot unit link links button buttons form posts primary secondary user""".split()
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"([0-9]+ )?(reader |user )?(comments?|kommentare?|commentaires?|comentarios?)( \([0-9]+\))?:?"
    r"|[0-9]+ (responses?|reply|replies)|leave a (comment|reply)",
    re.IGNORECASE,
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |({"|".join(_SKIPPED_TAGS)})(?=[\s>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
        |[!?][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|none|itemprop", re.IGNORECASE)
# Allow a numeric suffix on a word, but ignore letters between the digits of a generated name.
_NAME_PART = re.compile("((?:[A-Z]|(?<![A-Za-z0-9]))[a-z]++|[A-Z]++)[0-9]*+(?![a-z])")
# Eight significant digits are enough to detect an out-of-range code point.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# An article must contain the page's only h1 or this fraction of its words. This excludes teasers.
_ARTICLE_SHARE = 0.2
_LONG_BLOCK_WORDS = 20
_MENU_BLOCKS = 3
_SCORING_ZONE_ALIASES = {"article header": "furniture", "article candidate": "unmarked"}


class Token(NamedTuple):
    """A tag, or the text between two tags.

    ``feature`` is a (kind, zone, block kind) tuple. The kind is ``word``, ``inline``, ``paragraph``
    or ``container``. The zone is ``furniture`` (boilerplate), ``article``, ``beside`` (outside the
    article) or ``unmarked`` (inconclusive markup). The block kind is ``heading``, ``prose``,
    ``links`` (mostly link text), ``menu`` (one of several consecutive link blocks), or ``bare`` or
    ``long`` for text directly in a container. ``place`` holds the CSS class words of the nearest
    block element that has any.
    """

    feature: tuple[str, str, str]
    place: str
    count: int
    block: int
    text: str


class _Element:
    __slots__ = (
        "name parent mark place kind in_link words has_title has_main zone".split()
    )

    def __init__(
        self, name: str, parent: _Element | None, mark: str | None, place: str
    ):
        self.name = name
        self.parent = parent
        self.mark = mark
        self.place = place
        if name in _BLOCK_TAGS:
            text_kind = "prose" if name in _PARAGRAPH_TAGS else "bare"
            self.kind = "heading" if name in _HEADING_TAGS else text_kind
        else:
            self.kind = parent.kind
        self.in_link = name == "a" or (name not in _BLOCK_TAGS and parent.in_link)
        self.words = 0
        self.has_title = name == "h1"
        self.has_main = mark == "main"


def _classify_element(name: str, attributes: str) -> str | None:
    """Classify an element as ``hidden``, ``furniture``, ``header``, ``article``, ``main`` or None."""
    attrs, hints = {}, set()
    if _RELEVANT_ATTRIBUTE.search(attributes) and name not in ("html", "body"):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        # Ignore heading ids, which are usually derived from the heading text.
        keys = ("class", "role") if name in _HEADING_TAGS else ("class", "role", "id")
        for identifier in " ".join(attrs.get(key, "") for key in keys).split():
            words = set(map(str.lower, _NAME_PART.findall(identifier))) - _LAYOUT_WORDS
            if words <= _BOILERPLATE_WORDS:
                hints |= words
        if "hidden" in attrs or re.search(r"display:\s*none", attrs.get("style", "")):
            return "hidden"
    if name in _BOILERPLATE_TAGS:
        hints.add(name)
    if name == "main" or attrs.get("role") == "main":
        return "main"
    if hints:
        return "header" if hints == {"header"} else "furniture"
    if "article" in (name, attrs.get("role")) or attrs.get("itemprop") == "articleBody":
        return "article"
    return None


@lru_cache(maxsize=1024)
def _class_words(attributes: str) -> str:
    """Return the distinct words in an element's class attribute, sorted alphabetically."""
    classes = (
        value for key, value in _ATTRIBUTE.findall(attributes) if key.lower() == "class"
    )
    return " ".join(
        sorted(
            {word.lower() for value in classes for word in _NAME_PART.findall(value)}
        )
    )


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # References with thousands of digits exceed Python's integer string conversion limit.
        return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))


def _parse(html: str) -> tuple[list[_Element], list[tuple[str, _Element, int, str]]]:
    """Parse HTML into elements (parents first) and raw (kind, element, block id, text) tokens."""
    elements = [_Element("html", None, None, "")]
    stack = elements[:]
    open_counts = Counter()
    raw_tokens = []
    block_id = 0
    position = 0

    def close_element() -> _Element:
        open_counts[stack[-1].name] -= 1
        return stack.pop()

    for match in _MARKUP.finditer(html):
        if match.start() > position:
            raw_tokens.append(
                (
                    "word",
                    stack[-1],
                    block_id,
                    _decode_entities(html[position : match.start()]),
                )
            )
        position = match.end()
        _, closing, name, attributes = match.groups()
        if not name:
            continue
        name, element = name.lower(), stack[-1]
        if closing:
            open_count = open_counts[name]
            while open_count and open_counts[name] == open_count:
                element = close_element()
        else:
            while (
                name in _BLOCK_TAGS
                and open_counts["p"]
                or stack[-1].name in _IMPLIED_END_TAGS.get(name, ())
            ):
                close_element()
            if name not in _VOID_TAGS and (
                name in _BLOCK_TAGS or name == "a" or attributes[-1:] != "/"
            ):
                class_words = (
                    name in _BLOCK_TAGS and _class_words(attributes)
                ) or stack[-1].place
                element = _Element(
                    name, stack[-1], _classify_element(name, attributes), class_words
                )
                elements.append(element)
                stack.append(element)
                open_counts[name] += 1
        prev_block_id = block_id
        block_id = block_id + (name in _BLOCK_TAGS)
        kind = (
            "container"
            if name in _CONTAINER_TAGS
            else "paragraph" if name in _BLOCK_TAGS else "inline"
        )
        # A paragraph's end tag belongs to the block it closes, whether a menu entry or prose.
        token_block_id = prev_block_id if closing and kind == "paragraph" else block_id
        raw_tokens.append((kind, element, token_block_id, " " if name == "br" else ""))
    raw_tokens.append(("word", stack[-1], block_id, _decode_entities(html[position:])))
    return elements, raw_tokens


def _mark_comment_sections(elements: list[_Element], headings: set[_Element]) -> None:
    """Mark the given headings and the containers directly after them as boilerplate.

    A heading followed by body text starts a section of the article and is left unchanged.
    """
    previous_by_parent = {}
    for element in elements:
        previous = previous_by_parent.pop(element.parent, None)
        if element in headings:
            previous_by_parent[element.parent] = element
        elif previous and element.name in _CONTAINER_TAGS and element.mark != "main":
            previous.mark = element.mark = "furniture"
            previous_by_parent[element.parent] = element


def _find_article_zones(
    elements: list[_Element], content_elements: list[_Element]
) -> dict[_Element, str]:
    """Return zones for the largest article and the candidates that may hold more of its content.

    Candidates are the other ``content_elements``, sibling articles (except teasers, whose headings
    are links), and anything before them in a main element. They are scored as ``unmarked``.
    """
    article = max(
        content_elements, key=lambda node: (node.mark == "article", node.words)
    )
    teasers = set()
    for element in reversed(elements):
        if element in teasers or element.name in _HEADING_TAGS and not element.words:
            teasers.add(element.parent)
    siblings = (
        node
        for node in elements
        if node.mark == "article" and node.parent is article.parent
    )
    candidates = {
        *content_elements,
        *(node for node in siblings if node not in teasers),
    }
    zones = dict.fromkeys(candidates, "article candidate") | {article: "article"}
    last_index = max(
        index for index, element in enumerate(elements) if element in candidates
    )
    subtree = {elements[last_index]}
    for element in elements[last_index + 1 :]:
        if element.parent in subtree:
            subtree.add(element)
        else:
            zones[element] = "beside"
    return zones


def _assign_zones(elements: list[_Element]) -> None:
    """Set each element's zone. On entry, ``words`` must count only the element's direct text."""
    root, *descendants = elements
    total_words = sum(element.words for element in elements)
    for element in reversed(descendants):
        # A form or a layout class may wrap the whole page.
        wraps_page = element.has_main or (
            element.has_title and 2 * element.words > total_words
        )
        if (
            wraps_page
            and element.mark == "furniture"
            and element.name not in _PAGE_LAYOUT_TAGS
        ):
            element.mark = None
        element.parent.has_title |= element.has_title
        element.parent.has_main |= element.has_main
        if element.mark not in ("furniture", "header", "hidden"):
            element.parent.words += element.words

    def propagate_zones(root_zone: str, overrides: dict[_Element, str]) -> None:
        root.zone = root_zone
        for element in descendants:
            zone = element.parent.zone
            if element.mark in ("furniture", "hidden"):
                zone = "furniture"
            elif element.mark == "header":
                in_article = overrides.get(element, zone).startswith("article")
                zone = "article header" if in_article else "furniture"
            elif zone not in ("article", "furniture"):
                zone = overrides.get(element, zone)
            # Within an article header, only the headings count as content.
            is_headline = zone == "article header" and element.name in _HEADING_TAGS
            element.zone = "article" if is_headline else zone

    propagate_zones("unmarked", {})
    titles = [
        node for node in descendants if node.name == "h1" and node.zone != "furniture"
    ]
    is_title_unique = len(titles) <= 1 and all(title.words for title in titles)
    content_elements = [
        element
        for element in descendants
        if element.mark in ("article", "main")
        and element.zone != "furniture"
        and (
            element.has_title
            and is_title_unique
            or element.words >= _ARTICLE_SHARE * root.words
        )
    ]
    if content_elements:
        propagate_zones("beside", _find_article_zones(descendants, content_elements))


def tokenize_html(html: str) -> list[Token]:
    """Tokenize a page in order, skipping scripts, styles and comments. Accepts malformed HTML."""
    elements, raw_tokens = _parse(html)
    counts = [
        len(text.split()) if kind == "word" else 1 for kind, _, _, text in raw_tokens
    ]
    net_link_words = Counter()
    comment_headings = set()
    for (kind, element, block_id, text), count in zip(raw_tokens, counts):
        if kind == "word" and count:
            net_link_words[block_id] += count if element.in_link else -count
            element.words += 0 if element.in_link else count
            if element.name in _SUBHEADING_TAGS and _COMMENTS_HEADING.fullmatch(
                text.strip()
            ):
                comment_headings.add(element)
    if comment_headings:
        _mark_comment_sections(elements, comment_headings)
    _assign_zones(elements)
    runs = (
        list(run)
        for _, run in groupby(
            net_link_words, lambda block_id: net_link_words[block_id] > 0
        )
    )
    menu_candidates = {
        block_id for run in runs if len(run) >= _MENU_BLOCKS for block_id in run
    }
    tokens = []
    for (kind, element, block_id, text), count in zip(raw_tokens, counts):
        zone = _SCORING_ZONE_ALIASES.get(element.zone, element.zone)
        block_kind = element.kind
        net_link_count = net_link_words.get(block_id, 0)
        if net_link_count > 0 and block_kind != "heading":
            block_kind = "menu" if block_id in menu_candidates else "links"
        elif -net_link_count >= _LONG_BLOCK_WORDS and block_kind == "bare":
            block_kind = "long"
        tokens.append(
            Token((kind, zone, block_kind), element.place, count, block_id, text)
        )
    return tokens
