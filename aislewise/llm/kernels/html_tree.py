"""Parse HTML into an element tree as browsers do, inferring omitted tags and tracking each element's visibility."""

from __future__ import annotations

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

from aislewise.llm.kernels.html_style import StyleSheet


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard's parsing rules and default style sheet.
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HIDDEN_TAGS = _name_set(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video"
)
PREFORMATTED_TAGS = _name_set("listing pre textarea xmp")
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _name_set("dir menu ol ul")
CELL_TAGS = _name_set("td th")
ROW_GROUP_TAGS = _name_set("tbody tfoot thead")
SPACED_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _name_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCK_TAGS = SPACED_BLOCK_TAGS | _name_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav search section summary"
)
_LINE_BREAKING_TAGS = BLOCK_TAGS | _name_set("caption option textarea")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _name_set("caption tr")
_FOREIGN_TAGS = _name_set("math svg")
_STRUCTURAL_TAGS = _name_set("body colgroup head html")
# Input types that don't display their value as text.
_NON_TEXT_INPUT_TYPES = _name_set(
    "checkbox color file hidden image password radio range"
)

# Scope boundaries: the search for an open element to close stops at these tags.
_SCOPE = CELL_TAGS | _name_set("button caption object table template")
_TABLE_SCOPE = _name_set("table template")
_ITEM_SCOPE = _SCOPE | LIST_TAGS | _name_set("dl")
# Maps a start tag to the open elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "a": (_name_set("a"), _SCOPE | BLOCK_TAGS),
    "dd": (_name_set("dd dt"), _ITEM_SCOPE),
    "dt": (_name_set("dd dt"), _ITEM_SCOPE),
    "li": (_name_set("li"), _ITEM_SCOPE),
    "option": (_name_set("option"), _SCOPE),
    "rp": (_name_set("rp rt"), _SCOPE),
    "rt": (_name_set("rp rt"), _SCOPE),
}

MAX_DEPTH = 128

_MARKUP_PATTERN = re.compile(
    r"""<(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass(eq=False)
class Element:
    """An HTML element with its displayed text and child elements."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    is_displayed: bool = True
    """False if the element and its descendants are excluded from layout."""
    is_visible: bool = True
    """False if the element's own text is hidden. Descendants can override this."""
    is_block: bool = False
    white_space: str = "normal"
    is_right_aligned: bool = False

    @property
    def keeps_spaces(self) -> bool:
        return self.white_space in ("pre", "pre-wrap", "break-spaces")

    def add_text(self, text: str) -> None:
        if text and self.is_visible and not self._is_folded():
            self.children.append(text)

    def add_element(
        self, tag: str, attributes: dict[str, str], style: dict[str, str]
    ) -> Element:
        """Create a child and append it if displayed. Its tag, attributes and parent supply defaults for ``style``."""
        is_hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        )
        in_closed_details = self._is_folded() and tag != "summary"
        display = style.get(
            "display", "block" if tag in _LINE_BREAKING_TAGS else "inline"
        )
        visibility = _resolve_inherited(
            style.get("visibility"), "visible" if self.is_visible else "hidden"
        )
        white_space = _resolve_inherited(
            style.get("white-space", "pre" if tag in PREFORMATTED_TAGS else None),
            self.white_space,
        )
        child = Element(
            tag,
            attributes,
            is_displayed=self.is_displayed
            and display != "none"
            and not is_hidden
            and not in_closed_details,
            is_visible=visibility not in ("hidden", "collapse"),
            is_block=not display.startswith(("inline", "contents")),
            white_space=white_space,
            is_right_aligned=style.get("text-align", attributes.get("align"))
            == "right",
        )
        if child.is_displayed:
            self.children.append(child)
        return child

    def _is_folded(self) -> bool:
        return self.tag == "details" and "open" not in self.attributes


def parse(html: str) -> Element:
    """Parse HTML into a tree of displayed elements. Accepts any string and runs in linear time."""
    html = html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}").replace("\0", "")
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.open[-1].add_text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _STRUCTURAL_TAGS:
            continue
        if markup["closing"]:
            builder.end(tag)
            continue
        builder.start(tag, markup["rest"])
        if tag in RAW_TEXT_TAGS and builder.open[-1].tag == tag:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
                .search(html, position)
                .start()
            )
            builder.open[-1].add_text(
                _decode_entities(html[position:end])
                if tag == "textarea"
                else html[position:end]
            )
            if tag == "style":
                builder.add_rules(html[position:end])
            position = end
    builder.open[-1].add_text(_decode_entities(html[position:]))
    return builder.open[0]


def _resolve_inherited(value: str | None, parent_value: str) -> str:
    return parent_value if value in (None, "inherit", "unset") else value


def _get_input_text(attributes: dict[str, str]) -> str:
    """Return the text an ``input`` displays, padded with spaces to separate it from adjacent words."""
    text = attributes.get("value") or attributes.get("placeholder")
    return (
        f" {_decode_entities(text)} "
        if text and attributes.get("type", "").lower() not in _NON_TEXT_INPUT_TYPES
        else ""
    )


def _decode_entities(text: str) -> str:
    """Decode HTML character references. Numeric references too long for ``int`` become U+FFFD."""
    return (
        unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    """Maintains the stack of open elements as start and end tags are processed."""

    def __init__(self) -> None:
        self.open = [Element("body")]
        self._sheet = StyleSheet()

    def add_rules(self, css: str) -> None:
        """Apply the content of the current ``style`` element to all later elements."""
        if not self._find(("template",), ()):
            self._sheet.add(
                css,
                self.open[-1].attributes.get("media", "").lower()
                not in ("", "all", "screen"),
            )

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _TABLE_PART_TAGS and not self._enter_table(tag):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self.open.pop()
        self._push(
            tag,
            {
                name.lower(): "".join(value)
                for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
            },
        )
        if tag == "input":
            self.open[-1].add_text(_get_input_text(self.open[-1].attributes))
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and self._find(_FOREIGN_TAGS, ())
        ):
            self.open.pop()

    def end(self, tag: str) -> None:
        if tag == "template":
            self._close((tag,), ())
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close((tag,), _TABLE_SCOPE)
        elif tag == "br" or (tag == "p" and not self._find(("p",), _SCOPE)):
            self.open[-1].add_element(tag, {}, {})
        elif tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                _ITEM_SCOPE if tag == "li" else _SCOPE,
            )
        elif depth := self._find((tag,), _SCOPE):
            # A misnested inline end tag leaves the block elements inside it open.
            self.open[depth:] = [
                element for element in self.open[depth:] if element.tag in BLOCK_TAGS
            ]

    def _enter_table(self, tag: str) -> bool:
        """Make the required parent of a table part the current element. Return False if no table is in scope."""
        depth = self._find(("table",), _TABLE_SCOPE)
        if not depth:
            return False
        parents = [(ROW_GROUP_TAGS, "tbody"), (("tr",), "tr")][
            : 2 if tag in CELL_TAGS else int(tag == "tr")
        ]
        for allowed_tags, implied_tag in parents:
            depth += 1
            if depth >= len(self.open) or self.open[depth].tag not in allowed_tags:
                del self.open[depth:]
                self._push(implied_tag, {})
        del self.open[depth + 1 :]
        return True

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        """Open an element. At ``MAX_DEPTH`` it becomes a sibling of its intended parent and inherits its hidden state."""
        if len(self.open) >= MAX_DEPTH and not self.open.pop().is_displayed:
            attributes = {"hidden": ""}
        self.open.append(
            self.open[-1].add_element(
                tag, attributes, self._sheet.style_of(tag, attributes)
            )
        )

    def _find(self, tags: Container[str], scope: Container[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope:
                break
        return 0

    def _close(self, tags: Container[str], scope: Container[str]) -> None:
        if depth := self._find(tags, scope):
            del self.open[depth:]
