"""A small element tree over the standard library's HTML tokenizer.

Used inside page-extraction tasks only: each stored page is tokenized with
``html.parser`` (entities decoded, void elements such as ``<br>`` never
left open, unmatched end tags ignored) into a light tree that supports the
few look-ups the extractors need: first / all descendants matching a
predicate, class tokens and text content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not page text.
NON_TEXT_ELEMENTS = frozenset(("script", "style", "template"))


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def descendants(self) -> Iterator[Element]:
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed([c for c in el.children if isinstance(c, Element)]))

    def find(self, pred: Callable[[Element], bool]) -> Element | None:
        return next((el for el in self.descendants() if pred(el)), None)

    def find_all(self, pred: Callable[[Element], bool]) -> list[Element]:
        return [el for el in self.descendants() if pred(el)]

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node is self or node.tag not in NON_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _add(self, tag: str, attrs) -> Element:
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._add(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(text: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(text or "")
    builder.close()
    return builder.root


def tag_with_class(tag: str, token: str) -> Callable[[Element], bool]:
    return lambda el: el.tag == tag and token in el.classes()


def tag_with_id(tag: str | None, ident: str) -> Callable[[Element], bool]:
    return lambda el: (tag is None or el.tag == tag) and el.attrs.get("id") == ident


def tag_with_attr(tag: str, attr: str, value: str) -> Callable[[Element], bool]:
    return lambda el: el.tag == tag and el.attrs.get(attr) == value
