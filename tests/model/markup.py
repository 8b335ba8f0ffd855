"""A minimal HTML tree built with the standard library's parser."""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def attribute(self, name):
        return self.attributes.get(name) or ""

    def matches(self, selector):
        tag, *classes = selector.split(".")
        return tag in ("", self.tag) and set(classes) <= set(
            self.attribute("class").split()
        )

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def matches_path(self, selector):
        *ancestors, target = selector.split()
        node = self.parent
        while node and ancestors:
            if node.matches(ancestors[-1]):
                ancestors.pop()
            node = node.parent
        return not ancestors and self.matches(target)

    def all(self, *selectors):
        return [
            node
            for node in self.descendants()
            if any(map(node.matches_path, selectors))
        ]

    def first(self, selector):
        """Return the first matching descendant, or an empty node if none matches."""
        return next(iter(self.all(selector)), Node("", {}, None))

    def pieces(self):
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.tag not in ("script", "style"):
                yield from child.pieces()

    def text(self, separator=""):
        return separator.join(
            fragment.strip() for fragment in self.pieces() if fragment.strip()
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Node("#root", {}, None)
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        node = Node(tag, dict(attrs), self.open)
        self.open.children.append(node)
        if tag not in VOID_TAGS:
            self.open = node

    def handle_endtag(self, tag):
        self.in_text = False
        node = self.open
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.open = node.parent

    def handle_data(self, data):
        self.open.children.append(
            (self.open.children.pop() if self.in_text else "") + data
        )
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_pi = handle_comment


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
