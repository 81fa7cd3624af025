"""Minimal CSS support for text visibility and layout: inline styles and simple rules in embedded style sheets."""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR_PATTERN = re.compile(r"(?=.)([\w-]*+)((?:[.#][\w-]++)?)")
_HIDDEN_VALUES = ("none", "hidden", "collapse")
_INLINE_SPECIFICITY = (2,)


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the declaration that sorts last takes precedence."""

    is_important: bool
    rank: tuple[int, ...]
    name: str
    value: str


class StyleSheet:
    """Resolves tag, class, ID, ``tag.class`` and ``tag#id`` rules by importance, specificity and source order.

    Other selectors and conditional rules such as ``@media`` aren't evaluated. They never hide anything, and the
    sheet doesn't hide an element that one of them might show, so text is kept when in doubt.
    """

    def __init__(self) -> None:
        self._rules: dict[str, dict[tuple[str, bool], _Declaration]] = defaultdict(dict)
        self._perhaps_shown: set[str] = set()
        self._rule_count = 0

    def add(self, css: str, is_conditional: bool = False) -> None:
        if not _DECLARATION_PATTERN.search(css.lower()):
            return
        tokens = re.split(r"([{}])", _COMMENT_PATTERN.sub("", css))
        open_blocks = []
        for text, brace in zip(tokens[::2], tokens[1::2]):
            if brace == "{":
                open_blocks.append(text.rpartition(";")[2])
            elif open_blocks:
                declarations = {
                    (name, bool(important)): value
                    for name, value, important in _DECLARATION_PATTERN.findall(
                        text.lower()
                    )
                }
                for selector in open_blocks.pop().split(","):
                    self._add_rule(
                        selector.strip(),
                        declarations,
                        is_conditional or bool(open_blocks),
                    )

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return the cascaded value of each property set on an element by the sheet or its ``style`` attribute."""
        if not self._rules and "style" not in attributes:
            return {}
        suffixes = [
            "#" + attributes.get("id", ""),
            *("." + name for name in attributes.get("class", "").split()),
        ]
        selectors = [tag, *suffixes, *(tag + suffix for suffix in suffixes)]
        declarations = [
            decl
            for selector in selectors
            for decl in self._rules.get(selector, {}).values()
        ]
        if not self._perhaps_shown.isdisjoint(selectors):
            declarations = [
                decl for decl in declarations if decl.value not in _HIDDEN_VALUES
            ]
        for name, value, important in _DECLARATION_PATTERN.findall(
            attributes.get("style", "").lower()
        ):
            declarations.append(
                _Declaration(bool(important), _INLINE_SPECIFICITY, name, value)
            )
        return {decl.name: decl.value for decl in sorted(declarations)}

    def _add_rule(
        self,
        selector: str,
        declarations: dict[tuple[str, bool], str],
        is_conditional: bool,
    ) -> None:
        self._rule_count += 1
        if not is_conditional and (
            match := _SIMPLE_SELECTOR_PATTERN.fullmatch(selector)
        ):
            tag, suffix = match[1].lower(), match[2]
            rank = (
                suffix.startswith("#"),
                suffix.startswith("."),
                bool(tag),
                self._rule_count,
            )
            for (name, is_important), value in declarations.items():
                self._rules[tag + suffix][name, is_important] = _Declaration(
                    is_important, rank, name, value
                )
        elif any(
            name in ("display", "visibility") and value not in _HIDDEN_VALUES
            for (name, _), value in declarations.items()
        ):
            subject = re.split(r"[:\[]", re.split(r"[\s>+~]", selector)[-1])[0]
            self._perhaps_shown.update(
                re.findall(r"[.#][\w-]+", subject)[-1:] or [subject.lower()]
            )
