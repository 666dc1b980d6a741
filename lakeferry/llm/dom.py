"""A lenient, non-recursive HTML parser that runs in linear time on any input."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Standard HTML elements, grouped by parsing and layout behaviour.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TEXT_TAGS = set("script style title textarea noscript noframes iframe".split())
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = set(
    "body main article section div center td aside nav header footer form dialog menu".split()
)
BLOCK_TAGS = {
    *CONTAINER_TAGS,
    *HEADING_TAGS,
    *"p pre blockquote address hr ul ol li dl dt dd figure figcaption details summary".split(),
    *"hgroup fieldset legend table caption thead tbody tfoot tr th".split(),
}
# Start tag -> (open tags it implicitly closes, scope tags that prevent this if nested deeper).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
      | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element, or a text node if ``tag`` is empty. Text nodes are grouped by ``block`` ID."""

    parent: int
    tag: str = ""
    source: str = ""
    block: int = 0

    @property
    def text(self) -> str:
        """The text node's content, with character references decoded."""
        return html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", self.source))

    @property
    def attributes(self) -> dict[str, str]:
        """The element's attributes, keyed by lowercase name."""
        return {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(self.source)
        }


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(0, "body")]
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._block = 0
        self._after_break = False

    def _nearest(self, tags) -> int:
        return max(self._depths[tag][-1] for tag in tags)

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag = self.nodes[self._open.pop()].tag
            self._depths[tag].pop()
            self._block += tag in BLOCK_TAGS

    def text(self, source: str) -> None:
        if source:
            self.nodes.append(Node(self._open[-1], source=source, block=self._block))
            self._after_break &= source.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close_from(self._nearest(["p"]))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._nearest, _IMPLIED_END_TAGS[tag])
            self._close_from(close_depth if close_depth > scope_depth else 0)
        # A single <br> is whitespace; two in a row start a new paragraph.
        self._block += tag in BLOCK_TAGS or (tag == "br" and self._after_break)
        self.nodes.append(Node(self._open[-1], tag, attributes))
        if tag == "br":
            self.text(" ")
            self._after_break = True
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._depths[tag].append(len(self._open))
            self._open.append(len(self.nodes) - 1)

    def end(self, tag: str) -> None:
        self._block += tag == "p"
        self._close_from(self._nearest(HEADING_TAGS if tag in HEADING_TAGS else [tag]))


def parse_html(page: str) -> list[Node]:
    """Parse a page into its visible nodes in document order (parents first); node 0 is the body."""
    builder = _TreeBuilder()
    position = int(page.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP_PATTERN.search(page, position):
        builder.text(page[position : markup.start()])
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if tag in ("", "html", "head", "body"):
            continue
        if markup["end"]:
            builder.end(tag)
        elif tag not in _HIDDEN_TEXT_TAGS:
            builder.start(tag, markup["attributes"])
        elif not markup["attributes"].endswith("/"):
            closing_tag = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                page, position
            )
            position = closing_tag.start() if closing_tag else len(page)
    builder.text(page[position:])
    return builder.nodes
