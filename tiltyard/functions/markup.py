"""Lightweight HTML parser for finding elements in a page. Runs inside tasks; results are interpreted in Spark.

Each page is tokenized once into tags and text, and an element is identified by the index of its start tag. No tree is
built and attributes are parsed lazily, which is several times faster than ``html.parser``.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import islice

ROOT = 0

# HTML elements that have no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP_PATTERN = re.compile(
    r"""(<(?:
        !--.*?(?:-->|\Z)                                        # comment
      | (?i:script[\s>].*?(?:</script\s*>|\Z))                  # script, with its content
      | (?i:style[\s>].*?(?:</style\s*>|\Z))                    # style, with its content
      | (/?[A-Za-z][^\s/>]*+)                                   # start or end tag: its name,
        (?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+>           # then its attributes
      | /?[A-Za-z].*+                                           # tag cut off by the end of the page
      | [!?/][^>]*+>?                                           # doctype and the like
    ))""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_TRAILING_UNQUOTED_VALUE_PATTERN = re.compile(r"""=\s*[^\s"']*>\Z""")
# Match a URL's scheme, host, path, query and fragment (with delimiters), and the whitespace that browsers ignore.
_URL_PARTS_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)
_URL_PADDING_PATTERN = re.compile(r"\A[\0- ]+|[\t\n\r]")


def _parse_attributes(tag: str) -> dict[str, str]:
    matches = _ATTRIBUTE_PATTERN.findall(tag)[1:]
    return {
        name.lower(): unescape(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def resolve_link(base_url: str, href: str | None) -> str | None:
    """Resolve a link to an absolute URL per RFC 3986, section 5.2. Return None if it is missing or invalid.

    Unlike ``urljoin``, this preserves empty path segments, an empty query and an empty fragment.
    """
    if href is None:
        return None
    scheme, host, path, query, fragment = _URL_PARTS_PATTERN.fullmatch(
        _URL_PADDING_PATTERN.sub("", href)
    ).groups("")
    base_scheme, base_host, base_path, base_query, _ = _URL_PARTS_PATTERN.fullmatch(
        base_url
    ).groups("")
    if ("[" in host) != ("]" in host):
        return None
    if not (scheme or host):
        if not path:
            return (
                base_scheme + base_host + base_path + (query or base_query) + fragment
            )
        if not path.startswith("/"):
            path = (
                base_path[: base_path.rfind("/") + 1] or "/" * bool(base_host)
            ) + path
        host = base_host
    return (
        (scheme or base_scheme) + host + _remove_dot_segments(path) + query + fragment
    )


def _remove_dot_segments(path: str) -> str:
    segments = path.removeprefix("/").split("/")
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments[-1] in (".", ".."):
        resolved_segments.append("")
    return "/" * path.startswith("/") + "/".join(resolved_segments)


class HtmlPage:
    """A parsed HTML page. Unclosed elements are closed by an ancestor's end tag or by the end of the page."""

    def __init__(self, url: str, html: str | None):
        tokens = ["", None, *_MARKUP_PATTERN.split(html or "")]
        self.url = url
        self._tags = tokens[0::3]
        self._names = [name and name.lower() for name in tokens[1::3]]
        self._texts = tokens[2::3]
        self._ends = [len(self._tags)] * len(self._tags)
        self._by_name: dict[str, list[int]] = defaultdict(list)
        self._by_class: dict[tuple[str, str], list[int]] = {}
        self._attributes: dict[str, dict[str, str]] = {}
        self._pair_tags()

    def find_all(
        self, parent: int | None, name: str, css_class: str | None = None
    ) -> list[int]:
        """Return all matching descendants of ``parent``, in document order."""
        if parent is None:
            return []
        nodes = self._matching(name, css_class) if css_class else self._by_name[name]
        return nodes[
            bisect_right(nodes, parent) : bisect_left(nodes, self._ends[parent])
        ]

    def find(
        self, parent: int | None, name: str, css_class: str | None = None
    ) -> int | None:
        """Return the first matching descendant. Like the methods below, this propagates a missing element as None."""
        nodes = self.find_all(parent, name, css_class)
        return nodes[0] if nodes else None

    def enclosing(
        self, node: int | None, name: str, css_class: str | None = None
    ) -> int | None:
        """Return the closest matching ancestor of ``node``."""
        candidates = [] if node is None else self.find_all(ROOT, name, css_class)
        return max(
            (
                ancestor
                for ancestor in candidates
                if ancestor < node < self._ends[ancestor]
            ),
            default=None,
        )

    def attribute(self, node: int | None, name: str) -> str | None:
        """Return an attribute's value with HTML entities decoded."""
        if node is None:
            return None
        if (tag := self._tags[node]) not in self._attributes:
            self._attributes[tag] = _parse_attributes(tag)
        return self._attributes[tag].get(name)

    def has_class(self, node: int, css_class: str) -> bool:
        """Check whether the element's class attribute contains ``css_class`` as a whole token."""
        return css_class in (self.attribute(node, "class") or "").split()

    def text(self, node: int | None) -> str | None:
        """Return the inner text with leading and trailing whitespace removed."""
        return None if node is None else "".join(self._pieces(node)).strip()

    def compact_text(self, node: int | None) -> str | None:
        """Strip each descendant text node and concatenate them without a separator."""
        return None if node is None else "".join(map(str.strip, self._pieces(node)))

    def sole_text(self, node: int) -> str:
        """Return the untrimmed content if it is one text node, possibly nested in single-child elements; else ``""``."""
        while (
            len(children := list(islice(self._children(node), 2))) == 1
            and children[0] is not None
        ):
            if isinstance(node := children[0], str):
                return unescape(node)
        return ""

    def _children(self, node: int) -> Iterator[str | int | None]:
        """Yield the direct child text nodes and elements, and None for each comment, script or declaration."""
        position = node
        while position < self._ends[node]:
            name = self._names[position]
            if position > node and not (name and name[0] == "/"):
                yield name and position
                position = self._ends[position] if name else position
            if position < self._ends[node] and self._texts[position]:
                yield self._texts[position]
            position += 1

    def _pieces(self, node: int) -> Iterator[str]:
        return map(unescape, self._texts[node : self._ends[node]])

    def _matching(self, name: str, css_class: str) -> list[int]:
        if (name, css_class) not in self._by_class:
            nodes, tags = self._by_name[name], self._tags
            distinct_tags = {tags[node]: node for node in nodes}
            matching_tags = {
                tag
                for tag, node in distinct_tags.items()
                if self.has_class(node, css_class)
            }
            self._by_class[name, css_class] = [
                node for node in nodes if tags[node] in matching_tags
            ]
        return self._by_class[name, css_class]

    def _pair_tags(self) -> None:
        names = self._names
        ends = self._ends
        by_name = self._by_name
        open_nodes = []
        open_counts = defaultdict(int)
        for node, (name, tag) in enumerate(zip(names, self._tags)):
            if name is None:
                continue
            if name[0] != "/":
                by_name[name].append(node)
                if name in VOID_ELEMENTS or (
                    tag[-2] == "/" and not _TRAILING_UNQUOTED_VALUE_PATTERN.search(tag)
                ):
                    ends[node] = node
                else:
                    open_nodes.append(node)
                    open_counts[name] += 1
            elif open_count := open_counts[closing_name := name[1:]]:
                while open_counts[closing_name] == open_count:
                    ends[closed_node := open_nodes.pop()] = node
                    open_counts[names[closed_node]] -= 1
