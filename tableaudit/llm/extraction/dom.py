"""HTML parsing into a tree of block-level elements, with text blocks as leaves.

Inline markup is merged into the surrounding text, so links and emphasis can never be dropped from a sentence.
Only an inline element with a boilerplate name also gets its own node, an *inset*, as a child of its text block.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape
from itertools import groupby

from tableaudit.llm.extraction.names import token_bits

ROOT, TEXT, INSET = "#root", "#text", "#inset"

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes. Any block element also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
}
NAMING_ATTRIBUTES = ("id", "class", "role", "itemprop")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# No pattern backtracks, and unterminated markup matches to the end of the page, so parsing always takes linear time.
MARKUP_PATTERN = re.compile(
    r"""< (?: (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
            | !-- (?:-?>|.*?(?:-->|\Z))
            | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# End patterns for raw text elements, whose content is not parsed as markup.
RAW_TEXT_END = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
# Character references with thousands of digits would exceed Python's integer string conversion limit.
OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element or text block. ``parent`` is an index into the page's node list; the root is its own parent."""

    tag: str
    parent: int
    #: Naming attribute values of this node and of an inline or custom element that fully encloses it.
    names: str = ""
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0
    #: The id attribute, also included in ``names``.
    anchor: str = ""
    #: Unnormalized segments of a text block with insets. Odd-indexed segments belong to the insets.
    stretches: tuple[str, ...] = ()


def get_block_text(block: Node, keep_mask: Sequence[bool]) -> str:
    """Return a block's text without its dropped insets. ``keep_mask`` flags the insets to keep, in order."""
    segments = (
        segment
        for i, segment in enumerate(block.stretches)
        if i % 2 == 0 or keep_mask[i // 2]
    )
    return " ".join("".join(segments).split()) if block.stretches else block.text


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, so parents precede their children. Accepts any string."""
    builder = _TreeBuilder()
    position = int(html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"))
    while markup := MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag, attributes = (markup["tag"] or "").lower(), markup["attributes"]
        if markup["slash"]:
            builder.end(tag)
        elif tag in RAW_TEXT_END:
            position = RAW_TEXT_END[tag].search(html, position).start()
        elif tag:
            builder.start(
                tag,
                {
                    name.lower(): value
                    for name, value in ATTRIBUTE_PATTERN.findall(attributes)
                },
            )
            if tag in NON_PROSE_TAGS and attributes.endswith("/"):
                builder.end(tag)
    builder.add_text(html[position:])
    builder.end_text()
    return builder.nodes


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack, with the state inherited by the text inside it."""

    tag: str
    block: int
    is_hidden: bool = False
    is_link: bool = False
    inline_names: str = ""
    inset_names: str = ""


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(ROOT, 0)]
        self._open = [_OpenElement(ROOT, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _OpenElement]] = []

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        """Open an element, first closing any elements that cannot contain it."""
        if tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.end(tag)
        elif tag in BLOCK_TAGS:
            self._end_implied(IMPLIED_END_TAGS.get(tag, ()))
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        names = (
            " ".join(
                attributes[name] for name in NAMING_ATTRIBUTES if name in attributes
            )
            if attributes
            else ""
        )
        is_hidden = (
            parent.is_hidden
            or tag in NON_PROSE_TAGS
            or (tag not in ("html", "body") and _has_hidden_attribute(attributes))
        )
        if tag in BLOCK_TAGS and not parent.is_hidden:
            self.nodes.append(
                Node(tag, parent.block, f"{parent.inline_names} {names}".strip())
            )
            self.nodes[-1].anchor = attributes.get("id", "")
            self._open.append(
                _OpenElement(tag, len(self.nodes) - 1, is_hidden, parent.is_link)
            )
        else:
            is_link = parent.is_link or (tag == "a" and "href" in attributes)
            inline_names = (
                "" if tag in ("html", "body") else parent.inline_names or names
            )
            inset_names = parent.inset_names or (
                names if inline_names and token_bits(names) > 1 else ""
            )
            self._open.append(
                _OpenElement(
                    tag, parent.block, is_hidden, is_link, inline_names, inset_names
                )
            )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost ``tag`` element and its open descendants. Unmatched end tags are ignored."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.block != self._open[-1].block:
                self.end_text()

    def add_text(self, text: str) -> None:
        """Buffer a text fragment, decoding its character references."""
        if text and not self._open[-1].is_hidden:
            self._pieces.append(
                (
                    unescape(OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)),
                    self._open[-1],
                )
            )

    def end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a node, unless it is blank."""
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            names = {
                elem.inline_names
                for fragment, elem in fragments
                if not fragment.isspace()
            }
            link_chars = min(
                len(text),
                sum(
                    len(fragment.strip())
                    for fragment, elem in fragments
                    if elem.is_link
                ),
            )
            shared_names = "" if "" in names else " ".join(sorted(names))
            self.nodes.append(
                Node(
                    TEXT,
                    fragments[0][1].block,
                    shared_names,
                    text,
                    link_chars,
                    len(fragments) - 1,
                )
            )
            if not shared_names and any(elem.inset_names for _, elem in fragments):
                self._add_insets(fragments)

    def _add_insets(self, fragments: list[tuple[str, _OpenElement]]) -> None:
        block_idx, segments = len(self.nodes) - 1, [""]
        for names, run in groupby(fragments, lambda fragment: fragment[1].inset_names):
            raw_text = "".join(fragment for fragment, _ in run)
            if names and not raw_text.isspace():
                self.nodes.append(
                    Node(INSET, block_idx, names, " ".join(raw_text.split()))
                )
                segments += [raw_text, ""]
            else:
                segments[-1] += raw_text
        self.nodes[block_idx].stretches = tuple(segments)

    def _end_implied(self, tags: set[str] | tuple) -> None:
        innermost = self._open[-1]
        if innermost.is_hidden and innermost.tag != self.nodes[innermost.block].tag:
            return
        self.end_text()
        while (tag := self.nodes[self._open[-1].block].tag) == "p" or tag in tags:
            self.end(tag)


def _has_hidden_attribute(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
