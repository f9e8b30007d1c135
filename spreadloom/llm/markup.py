"""Parse HTML into a tree of block elements and their text blocks, which is all that wrapper induction needs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
# Void elements and document-level containers.
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Elements that never contain body text.
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Start tag -> (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, set())),
}
# Tags, ARIA roles and class name keywords that mark boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
_BOILERPLATE_ROLES = {
    "alert",
    "alertdialog",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "navigation",
    "search",
}
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Headings that introduce comments or related articles.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\d\W]*((reader )?(comments?|replies|responses)|related( articles| posts| stories)?)[\d\W]*"
)
# Class names with these prefixes describe an element's features or topic, not its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Deeper elements are merged into their ancestor; their text is kept.
_MAX_DEPTH = 120

PLAIN, SUSPECT, FURNITURE = range(3)


@dataclass
class Page:
    """A parsed page. Elements are indexed in document order (body is 0). Blocks are (element, text, link length)."""

    parents: list[int]
    labels: list[str]
    hints: list[int]
    blocks: list[tuple[int, str, int]]

    def tag(self, element: int) -> str:
        return self.labels[element].partition(" ")[0]

    def lineage(self, element: int) -> list[int]:
        """Return the element and its ancestors, innermost first."""
        path = [element]
        while element:
            path.append(element := self.parents[element])
        return path

    def furniture(self) -> list[bool]:
        """Return whether each element is in a subtree marked as boilerplate, such as a menu or an advert.

        Form, class name and heading hints are ignored on article wrappers, such as ``<div class="sidebar-left">``.
        """
        char_counts = [0] * len(self.parents)
        for element, text, _ in self.blocks:
            char_counts[element] += len(text)
        contains_main = [
            self.tag(element) in ("h1", "main") for element in range(len(char_counts))
        ]
        for element in range(len(char_counts) - 1, 0, -1):
            char_counts[self.parents[element]] += char_counts[element]
            contains_main[self.parents[element]] |= contains_main[element]
        is_boilerplate = [False] * len(char_counts)
        flagged_by_heading = self._announced_boxes()
        for element, (parent, hint) in enumerate(zip(self.parents, self.hints)):
            wraps_article = (
                contains_main[element] and 2 * char_counts[element] > char_counts[0]
            )
            is_suspect = hint == SUSPECT or element in flagged_by_heading
            is_boilerplate[element] = (
                is_boilerplate[parent]
                or hint == FURNITURE
                or (is_suspect and not wraps_article)
            )
        return is_boilerplate

    def _announced_boxes(self) -> set[int]:
        """Find containers that start with a heading like "3 comments", excluding sections with their own paragraphs."""
        containers = {
            element - 1
            for element, text, _ in self.blocks
            if self.parents[element] == element - 1 > 0
            and self.tag(element) in HEADINGS - {"h1"}
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(text.lower())
        }
        return containers and containers - {
            self.parents[element]
            for element, _, _ in self.blocks
            if self.tag(element) == "p"
        }


def parse_page(html: str) -> Page:
    """Parse HTML leniently, as a browser would, closing unclosed tags and decoding character references."""
    builder = _PageBuilder()
    # Python rejects integers with thousands of digits. Such a reference decodes to the replacement character.
    builder.feed(re.sub(r"&#\d{100,};?", "\ufffd", html.removeprefix("\ufeff")))
    # An unterminated tag or comment consumes the rest of the page, which close() would rescan at every "<".
    if not re.match("<[a-zA-Z!/?]", builder.rawdata):
        builder.close()
    builder.end_block()
    return builder.page


class _OpenElement(NamedTuple):
    tag: str
    element: int
    hidden: bool
    in_link: bool


class _PageBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page([0], ["body"], [PLAIN], [])
        self._open = [_OpenElement("body", 0, False, False)]
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in ("br", "hr") or tag in _IGNORED_TAGS:
            return
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if is_block:
            self._close({"p"}, _NON_TEXT_TAGS)
            if tag in _IMPLIED_END_TAGS:
                tags_to_close, scope = _IMPLIED_END_TAGS[tag]
                self._close(tags_to_close, scope | _NON_TEXT_TAGS)
            self.end_block()
        if len(self._open) > _MAX_DEPTH and (
            tag not in _NON_TEXT_TAGS or self._open[-1].hidden
        ):
            return

        attributes = {name: value or "" for name, value in attrs}
        label, hint = _get_label_and_hint(tag, attributes)
        _, element, hidden, in_link = self._open[-1]
        hidden = (
            hidden
            or tag in _NON_TEXT_TAGS
            or _is_hidden(attributes)
            or (hint != PLAIN and not is_block)
        )
        if is_block and not hidden:
            self.page.parents.append(element)
            self.page.labels.append(label)
            self.page.hints.append(hint)
            element = len(self.page.parents) - 1
        self._open.append(
            _OpenElement(tag, element, hidden, in_link or "href" in attributes)
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            # An inline end tag is scoped to its enclosing block.
            block = next(
                entry for entry in reversed(self._open) if entry.tag not in _INLINE_TAGS
            )
            self._close({tag}, set() if tag == "a" or block.hidden else {block.tag})
        else:
            self._close(HEADINGS if tag in HEADINGS else {tag}, set())

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].in_link

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        # Some Python versions raise on an unrecognized "<![" section.
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        if self._pieces and not self._open[-1].hidden:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    (self._open[-1].element, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _close(self, tags: set[str], scope: set[str]) -> None:
        """Close the innermost open element in ``tags``, unless an element in ``scope`` was opened after it."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    if self._open[-1].element != self._open[-2].element:
                        self.end_block()
                    self._open.pop()
                return
            if self._open[depth].tag in scope:
                return


def _get_label_and_hint(tag: str, attributes: dict[str, str]) -> tuple[str, int]:
    """Return the element's label (its tag plus any class names and id without digits) and its boilerplate hint."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    label = " ".join(
        [tag, *sorted(name for name in names if not re.search(r"\d", name))]
    )
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return label, FURNITURE
    # Ignore heading ids, which are usually generated from the heading text.
    hint_names = attributes.get("class", "").split() if tag in HEADINGS else names
    hint_names = [
        name for name in hint_names if not name.startswith(_MODIFIER_PREFIXES)
    ]
    words = (
        word.lower()
        for name in hint_names
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
    )
    return label, (
        SUSPECT
        if tag == "form" or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        else PLAIN
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )
