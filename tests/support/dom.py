"""A minimal DOM built on the standard library's HTML parser, used as a slow but simple reference for page parsing."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_ELEMENTS = {"br", "hr", "img", "input", "link", "meta", "wbr"}
COMMENT = object()


@dataclass(eq=False)
class Element:
    name: str = ""
    attributes: dict = field(default_factory=dict)
    parent: "Element | None" = None
    children: list = field(default_factory=list)

    def is_a(self, name: str, css_class: str | None = None) -> bool:
        return self.name == name and (
            css_class is None or css_class in self.attributes.get("class", "").split()
        )

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def all(self, *selector: str) -> list["Element"]:
        return [
            node
            for node in self.walk()
            if isinstance(node, Element) and node.is_a(*selector)
        ]

    def first(self, *selector: str) -> "Element | None":
        return next(iter(self.all(*selector)), None)

    def above(self, *selector: str) -> "Element | None":
        return (
            self.parent
            if self.parent is None or self.parent.is_a(*selector)
            else self.parent.above(*selector)
        )

    @property
    def pieces(self) -> list[str]:
        return [node for node in self.walk() if isinstance(node, str)]

    @property
    def text(self) -> str:
        return "".join(self.pieces).strip()

    @property
    def sole_text(self) -> str:
        match [child for child in self.children if child is not None]:
            case [str(text)]:
                return text
            case [Element() as only_child]:
                return only_child.sole_text
        return ""

    @property
    def compact_text(self) -> str:
        return "".join(text_node.strip() for text_node in self.pieces)


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element()

    def handle_starttag(self, tag, attrs):
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self.current
        )
        self.current.children.append(element)
        if tag not in VOID_ELEMENTS:
            self.current = element

    def handle_endtag(self, tag):
        self.current.children.append(None)
        if closed_element := (
            self.current if self.current.is_a(tag) else self.current.above(tag)
        ):
            self.current = closed_element.parent

    def handle_comment(self, data):
        self.current.children.append(COMMENT)

    handle_decl = handle_comment

    def handle_data(self, data):
        children = self.current.children
        if self.current.name not in ("script", "style"):
            children.append(
                children.pop() + data
                if children and isinstance(children[-1], str)
                else data
            )


def parse(html: str | None) -> Element:
    builder = _DomBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
