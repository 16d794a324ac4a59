"""A small, forgiving HTML reader for quote pages, run inside Spark tasks.

Only what the quote crawl needs: tags, class words, child and descendant
steps, first text node and attributes.  ``html.parser`` treats script and
style content as text; end tags close the nearest open element with that
name, so unclosed tags never hide later content.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]

    def first_text(self) -> str | None:
        for c in self.children:
            if isinstance(c, str):
                return c
        return None

    def descendants(self):
        stack = list(reversed(self.elements()))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed(n.elements()))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        kids = self.cur.children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)


def parse(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def quotes(root: Node) -> list[tuple[str | None, str | None]]:
    """``(text, author)`` of every ``div`` whose class words include ``quote``, in document order.

    text: first text node of the first descendant ``span`` with class word
    ``text``; author: first text node of the first ``small`` child of a
    ``span`` child of the block.
    """
    out = []
    for div in root.descendants():
        if div.tag != "div" or "quote" not in div.classes():
            continue
        text = None
        for d in div.descendants():
            if d.tag == "span" and "text" in d.classes():
                text = d.first_text()
                break
        author = None
        for span in div.elements():
            if span.tag != "span":
                continue
            for small in span.elements():
                if small.tag == "small":
                    author = small.first_text()
                    if author is not None:
                        break
            if author is not None:
                break
        out.append((text, author))
    return out


def next_link(root: Node, base_url: str) -> str | None:
    """The first ``href`` of an ``a`` inside an ``li`` with class word ``next``, made absolute."""
    for li in root.descendants():
        if li.tag != "li" or "next" not in li.classes():
            continue
        for a in li.descendants():
            if a.tag == "a" and "href" in a.attrs:
                return urljoin(base_url, a.attrs["href"])
    return None
