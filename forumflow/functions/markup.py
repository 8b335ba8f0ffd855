"""HTML parsing helpers that run inside the Arrow UDFs to select elements and extract their text.

Spark has no HTML parser, and its XML functions reject typical web pages. Parsing is lenient: an
end tag closes the most recent open element with the same name, unmatched end tags are ignored, and
truncated pages are parsed up to the point of truncation.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable
from html import unescape as _decode_entities
from html.entities import html5

# These patterns behave identically in ``re`` and Spark, and run in time linear in the page size.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_SCRIPT_OR_STYLE = "|".join(
    rf"{name}(?=[\s/>]){ATTRIBUTES}>.*?(?:</{name}(?=[\s/>])[^>]*+>?|$)"
    for name in ("script", "style")
)
MARKUP = rf"(?is)(<(?:{_SCRIPT_OR_STYLE}|/?[a-z]{ATTRIBUTES}>?|!--(?:-?>|.*?(?:--!?>|$))|[!?/][^>]*+>?))"

_SPLITTER = re.compile(MARKUP, re.ASCII)
_TAG = re.compile(rf"<(/?)([A-Za-z][^\s/>]*+)({ATTRIBUTES})|", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""(?s)([^\s/=]++)(?:\s*+=\s*+(?:(["'])(.*?)(?:\2|\Z)|(\S*+)))?""", re.ASCII
)
_ENTITY_IN_ATTRIBUTE = re.compile(r"&(#\w+;?|\w+;|\w++(?!=))", re.ASCII)
# Eight significant digits already exceed the Unicode range, and thousands would raise an error.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Elements treated as having no text or children: HTML void elements, plus script and style.
_LEAF_TAGS = {
    *"area base br col embed hr img input link meta source track wbr script style".split()
}

# Sentinel element index for the document root.
ROOT = -1


def text_of(html: str) -> str:
    """Join the decoded, trimmed, non-empty text nodes, skipping comments, scripts and styles."""
    return _join_text(_SPLITTER.split(html)[::2], "\n")


def unescape(text: str) -> str:
    return (
        _decode_entities(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _join_text(text_nodes: list[str], separator: str) -> str:
    return separator.join(
        filter(None, [unescape(node).strip() for node in text_nodes if node])
    )


def _decode_entity(match: re.Match) -> str:
    """Decode an entity in an attribute. Names must match in full, preserving '&section=2' in URLs."""
    return unescape(match[0]) if match[1][0] == "#" or match[1] in html5 else match[0]


class _Tag:
    """A parsed markup token. ``labels`` holds its tag name and dot-prefixed CSS classes."""

    __slots__ = ("name", "is_end", "is_childless", "attributes", "labels")

    def __init__(self, markup: str):
        slash, name, raw_attrs = _TAG.match(markup).groups("")
        self.name = name = name.lower()
        self.is_end = bool(slash)
        self.is_childless = name in _LEAF_TAGS or raw_attrs[-2:] in (
            "/",
            " /",
            '"/',
            "'/",
        )
        self.attributes = {
            key.lower(): quoted or unquoted
            for key, _, quoted, unquoted in _ATTRIBUTE.findall(raw_attrs)
        }
        self.labels = {
            name,
            *["." + css for css in self.attributes.get("class", "").split()],
        }


def _labels(step: str) -> list[str]:
    """Split one selector step into the tag name and classes that an element must have."""
    return re.findall(r"\.?[^.]+", step)


class _BoundedCache(dict):
    """A bounded memoization cache for short strings. Unlike ``lru_cache``, it pickles by value."""

    def __init__(self, function: Callable[[str], object]):
        self.function = function

    def __missing__(self, text: str):
        if len(self) >= 4096:
            self.clear()
        value = self.function(text)
        return self.setdefault(text, value) if len(text) <= 1024 else value


# Pages from the same site repeat the same few tags, so cache them to avoid reparsing.
_TAGS = _BoundedCache(_Tag)
_LABELS = _BoundedCache(_labels)


class Page:
    """A parsed HTML document. Elements are represented by their start tag index, None if missing."""

    def __init__(self, html: str):
        self._parts = _SPLITTER.split(html)
        self._tags = tags = [_TAGS[markup] for markup in self._parts[1::2]]
        # End index of each element; the extra entry is for ROOT.
        self._ends = ends = [len(tags)] * (len(tags) + 1)
        self._labelled = elements_by_label = defaultdict(list)
        open_stack, open_by_name = [], defaultdict(list)
        for position, tag in enumerate(tags):
            if tag.is_end:
                if same_name_stack := open_by_name[tag.name]:
                    start = same_name_stack.pop()
                    ends[start] = position
                    while (descendant := open_stack.pop()) != start:
                        ends[descendant] = position
                        open_by_name[tags[descendant].name].pop()
                continue
            for label in tag.labels:
                elements_by_label[label].append(position)
            if tag.name and not tag.is_childless:
                open_stack.append(position)
                open_by_name[tag.name].append(position)
            else:
                ends[position] = position
        self._matches = {}

    def all(self, path: str, scope: int | None = ROOT) -> list[int]:
        """Return descendants of ``scope`` matching a selector like 'div.side a', in document order."""
        if scope is None:
            return []
        if " " not in path:
            matches = self._matches.get(path) or self._matching(path)
            return matches[
                bisect_right(matches, scope) : bisect_left(matches, self._ends[scope])
            ]
        found = [scope]
        for step in path.split():
            matches = self._matching(step)
            scopes = found
            found = []
            stop = 0
            for ancestor in scopes:
                start = bisect_right(matches, ancestor, stop)
                stop = bisect_left(matches, self._ends[ancestor], start)
                found += matches[start:stop]
            if not found:
                break
        return found

    def first(self, path: str, scope: int | None = ROOT) -> int | None:
        if (
            scope is not None
            and (matches := self._matches.get(path))
            and matches[-1] > scope
        ):
            next_match = matches[bisect_right(matches, scope)]
            return next_match if next_match < self._ends[scope] else None
        found = self.all(path, scope)
        return found[0] if found else None

    def attribute(self, element: int | None, name: str) -> str:
        raw_value = (
            "" if element is None else self._tags[element].attributes.get(name, "")
        )
        if "&" not in raw_value:
            return raw_value
        if raw_value.count("&") == raw_value.count("&amp;"):
            return raw_value.replace("&amp;", "&")
        return _ENTITY_IN_ATTRIBUTE.sub(_decode_entity, raw_value)

    def text(self, element: int | None, separator: str = "") -> str:
        if element is None:
            return ""
        if self._ends[element] == element + 1:
            return unescape(self._parts[2 * element + 2]).strip()
        return _join_text(self._inside(element)[::2], separator)

    def leading_text(self, element: int) -> str:
        """Return an element's first text node, decoded but not trimmed."""
        return unescape(next(filter(None, self._inside(element)[::2]), ""))

    def html(self, element: int) -> str:
        """Return an element's outer HTML, with an end tag even if the source omits it."""
        start_tag = self._parts[2 * element + 1]
        name = self._tags[element].name
        return "".join([start_tag, *self._inside(element), f"</{name}>"])

    def without(self, elements: list[int]) -> Page:
        """Return the page with elements replaced by empty comments, keeping text nodes separate."""
        output_parts, position = [], 0
        for element in sorted(elements):
            if 2 * element >= position:
                output_parts += [*self._parts[position : 2 * element + 1], "<!---->"]
                end = self._ends[element]
                name = self._tags[element].name
                has_end_tag = end < len(self._tags) and self._tags[end].name == name
                position = 2 * end + 1 + has_end_tag
        return (
            Page("".join(output_parts + self._parts[position:]))
            if output_parts
            else self
        )

    def _matching(self, step: str) -> list[int]:
        """Return all elements in the page that match one selector step. Results are cached."""
        if (matches := self._matches.get(step)) is None:
            *other_labels, last_label = _LABELS[step]
            matches = self._labelled[last_label]
            for label in other_labels:
                matches = [
                    element
                    for element in matches
                    if label in self._tags[element].labels
                ]
            self._matches[step] = matches
        return matches

    def _inside(self, element: int) -> list[str]:
        """Return the alternating text and markup tokens between an element's start and end tags."""
        return self._parts[2 * element + 2 : 2 * self._ends[element] + 1]
