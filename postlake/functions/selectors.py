"""CSS selectors matched while an HTML page is read, without building its tree.

A selector is a chain of steps, such as ``div.quote > span``.  For every open element a bit
mask tells which steps have been reached there, so a new element is judged from the masks of
its parent alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from html.parser import HTMLParser

from postlake.functions.html import VOID_TAGS

_NAME = r"(?:[\w-]|[^\x00-\x7f])+"
_PART = re.compile(rf"""([.#]?)({_NAME}|\*)|\[\s*({_NAME})\s*(?:([~^$*|]?)=\s*(?:"([^"]*)"|'([^']*)'|({_NAME}))\s*)?\]""")
_STEP = re.compile(rf"\s*([>,]?)\s*((?:[.#]?(?:{_NAME}|\*)|\[[^\]]*\])+)")

#: Start tags that end an open element although its end tag is missing, and the elements that shield it.
_BLOCKS = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_ENDED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_SHIELDS = {"button", "table", "ul", "ol", "dl", "select", "template", "object"}

Attributes = Mapping[str, str]
_COMPARE: dict[str, Callable[[str, str], bool]] = {
    "": lambda have, want: have == want,
    "~": lambda have, want: want in have.split(),
    "^": lambda have, want: want != "" and have.startswith(want),
    "$": lambda have, want: want != "" and have.endswith(want),
    "*": lambda have, want: want != "" and want in have,
    "|": lambda have, want: have == want or have.startswith(want + "-"),
}


def _compound(text: str) -> Callable[[str, Attributes], bool]:
    """A test of one element for a step like ``a.tag[href]``."""
    tests: list[Callable[[str, Attributes], bool]] = []
    at = 0
    while at < len(text):
        part = _PART.match(text, at)
        if not part:
            raise ValueError(f"cannot read selector {text!r}")
        kind, name, attribute, operator, *values = part.groups()
        at = part.end()
        if attribute:
            want = next((v for v in values if v is not None), None)
            if want is None:
                tests.append(lambda tag, attrs, a=attribute.lower(): a in attrs)
            else:
                tests.append(lambda tag, attrs, a=attribute.lower(), w=want, same=_COMPARE[operator]: a in attrs and same(attrs[a], w))
        elif kind == ".":
            tests.append(lambda tag, attrs, w=name: w in attrs.get("class", "").split())
        elif kind == "#":
            tests.append(lambda tag, attrs, w=name: attrs.get("id") == w)
        elif name != "*":
            tests.append(lambda tag, attrs, w=name.lower(): tag == w)
    return lambda tag, attrs: all(test(tag, attrs) for test in tests)


@dataclass
class Selector:
    """Steps with the bits that must be set in the parent (``>``) or any ancestor before each of them."""

    steps: list[tuple[Callable[[str, Attributes], bool], int, int]]
    final: int

    @classmethod
    def parse(cls, text: str) -> Selector:
        steps, final, at, bit = [], 0, 0, 1
        while text[at:].strip():
            step = _STEP.match(text, at)
            if not step or (step[1] and not steps):
                raise ValueError(f"cannot read selector {text!r}")
            before = 0 if not steps or step[1] == "," else bit >> 1
            if step[1] == ",":
                final |= bit >> 1
            steps.append((_compound(step[2]), before if step[1] == ">" else 0, before if step[1] != ">" else 0))
            at, bit = step.end(), bit << 1
        if not steps:
            raise ValueError("empty selector")
        return cls(steps, final | bit >> 1)

    def reached(self, tag: str, attrs: Attributes, parent: int, ancestors: int) -> int:
        """Mask of the steps that the element fulfils; ``ancestors`` includes the parent's mask."""
        mask = 0
        for k, (test, in_parent, in_any) in enumerate(self.steps):
            if (not in_parent or parent & in_parent) and (not in_any or ancestors & in_any) and test(tag, attrs):
                mask |= 1 << k
        return mask


@dataclass
class _Scope:
    """An open container, or the page as a whole, and how far its selectors are at an open element."""

    record: int
    masks: list[tuple[int, int]]


@dataclass
class _Open:
    tag: str
    scopes: list[_Scope]
    texts: list[list[str]] = field(default_factory=list)


class RecordReader(HTMLParser):
    """Collects ``(record, field, number of the match, value)`` for each element that a field matches in a container."""

    def __init__(self, container: Selector, fields: Mapping[str, tuple[Selector, str | None]]):
        super().__init__(convert_charrefs=True)
        self.container, self.fields = container, list(fields.items())
        self.records = 0
        self.found: list[tuple[int, str, int, list[str] | str | None]] = []
        self.counts: dict[tuple[int, str], int] = {}
        self.open = [_Open("", [_Scope(-1, [(0, 0)])])]
        self.capturing: list[list[str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if tag in _ENDED_BY.get(self.open[k].tag, ()):
                self._close(k)
                break
            if self.open[k].tag in _SHIELDS:
                break
        have = {name: value or "" for name, value in reversed(attrs)}  # of a repeated attribute the first counts
        element = _Open(tag, [])
        for scope in self.open[-1].scopes:
            selectors = [self.container] if scope.record < 0 else [selector for _, (selector, _) in self.fields]
            masks = []
            for number, (selector, (parent, ancestors)) in enumerate(zip(selectors, scope.masks)):
                mask = selector.reached(tag, have, parent, ancestors)
                masks.append((mask, ancestors | mask))
                if mask & selector.final:
                    if scope.record < 0:
                        element.scopes.append(_Scope(self.records, [(0, 0)] * len(self.fields)))
                        self.records += 1
                    else:
                        self._take(scope.record, number, have, element)
            element.scopes.append(_Scope(scope.record, masks))
        if tag in VOID_TAGS:
            return
        self.open.append(element)
        self.capturing += element.texts

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML the slash of ``<b/>`` has no meaning

    def _take(self, record: int, number: int, have: Attributes, element: _Open) -> None:
        name, (_, attribute) = self.fields[number]
        place = self.counts.get((record, name), 0)
        self.counts[record, name] = place + 1
        value: list[str] | str | None = have.get(attribute.lower()) if attribute else []
        if isinstance(value, list):
            element.texts.append(value)
        self.found.append((record, name, place, value))

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                self._close(k)
                break

    def _close(self, k: int) -> None:
        for element in self.open[k:]:
            for text in element.texts:
                self.capturing = [t for t in self.capturing if t is not text]
        del self.open[k:]

    def handle_data(self, data: str) -> None:
        for text in self.capturing:
            text.append(data)


def read_records(html: str, container: Selector, fields: Mapping[str, tuple[Selector, str | None]]) -> list[tuple[int, str, int, str | None]]:
    """Values of all containers of one page, in document order."""
    reader = RecordReader(container, fields)
    reader.feed(html)
    reader.close()
    return [(record, name, place, "".join(value) if isinstance(value, list) else value) for record, name, place, value in reader.found]
