"""Parse possibly malformed HTML into a tree of block elements with visible text runs as leaves."""

import html
import re
import zlib
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

Role = IntEnum("Role", "RUN PARAGRAPH TITLE HEADING ITEM BOX PAGE", start=0)
# The semantic category of an element, inferred from its tag and attributes.
Mark = IntEnum("Mark", "NONE MAIN ARTICLE HEADER CHROME", start=0)

# Tag groups: block elements by role, semantic elements by mark, then invisible and ignored tags.
BLOCK_TAGS = {
    Role.PARAGRAPH: "p pre blockquote",
    Role.TITLE: "h1",
    Role.HEADING: "h2 h3 h4 h5 h6",
    Role.ITEM: "li dt dd td th caption figcaption summary",
    Role.BOX: """address article aside center details dialog div dl fieldset figure footer form
        header hgroup main menu nav ol section table tbody tfoot thead tr ul""",
}
MARKED_TAGS = {
    Mark.MAIN: "main",
    Mark.ARTICLE: "article",
    Mark.HEADER: "header",
    Mark.CHROME: "aside dialog footer form menu nav",
}
INVISIBLE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
NODELESS_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# The open elements that a start tag implicitly closes. Any block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or ARIA role that mark an element. The first match takes precedence.
MARK_KEYWORDS = {
    Mark.CHROME: frozenset(
        """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
        complementary consent contentinfo cookie cookies disqus footer gdpr login masthead menu
        modal nav navbar navigation newsletter notice pagination popup promo related replies reply
        share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
    ),
    Mark.HEADER: frozenset({"header"}),
    Mark.ARTICLE: frozenset({"article", "entry", "post", "story"}),
    Mark.MAIN: frozenset({"content", "main"}),
}

_ROLE_BY_TAG = {tag: role for role, tags in BLOCK_TAGS.items() for tag in tags.split()}
_MARK_BY_TAG = {tag: mark for mark, tags in MARKED_TAGS.items() for tag in tags.split()}
# Unclosed markup extends to the end of the page, as in a browser, so matching takes linear time.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>iframe|noscript|script|style|textarea|title)(?:\s[^>]*+)?(?<!/)(?:>|\Z)
        .*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python cannot parse integers with thousands of digits, and eight already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """A DOM node. Nodes are listed in preorder; node 0 is the page root and its own parent.

    ``style`` is a hash of the class of the nearest element that has one.
    """

    parent: int
    depth: int
    role: int
    style: int = 0
    mark: int = Mark.NONE
    link_chars: int = 0
    text: str = ""


def parse_page(source: str) -> list[Node]:
    """Parse a page into nodes, decoding character references and collapsing whitespace in text."""
    builder, pos = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(source):
        builder.add_text(source[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in ("br", "hr"):
            builder.add_text(" ")
        elif markup["closes"]:
            builder.close(tag)
        elif tag and tag not in NODELESS_TAGS:
            builder.open(tag, markup["attributes"])
    builder.add_text(source[pos:])
    builder.end_run()
    return builder.nodes


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_hidden: bool


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(0, 0, Role.PAGE)]
        self._node_tags = [""]
        self._stack = [_OpenElement("", 0, False)]
        self._open_tags = Counter()
        self._run, self._link_chars = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag in _ROLE_BY_TAG:
            while (current_tag := self._node_tags[self._stack[-1].node]) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(current_tag)
        elif tag == "a":
            self.close(tag)
        elif raw_attributes.endswith("/"):
            return
        _, node_idx, is_hidden = self._stack[-1]
        if tag in _ROLE_BY_TAG:
            self.end_run()
            style = zlib.crc32(attributes.get("class", "").strip("\"'").encode())
            node_idx = self._add(
                tag, _ROLE_BY_TAG[tag], style, mark=_infer_mark(tag, attributes)
            )
        self._stack.append(
            _OpenElement(
                tag,
                node_idx,
                is_hidden or tag in INVISIBLE_TAGS or _is_hidden(attributes),
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        while self._open_tags[tag]:
            if self._stack[-1].tag in _ROLE_BY_TAG:
                self.end_run()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_hidden:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            self._run.append(text)
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self._add(
                "", Role.RUN, link_chars=min(self._link_chars, len(text)), text=text
            )
        self._run, self._link_chars = [], 0

    def _add(self, tag: str, role: int, style: int = 0, **fields: int | str) -> int:
        parent_idx = self._stack[-1].node
        parent = self.nodes[parent_idx]
        self.nodes.append(
            Node(parent_idx, parent.depth + 1, role, style or parent.style, **fields)
        )
        self._node_tags.append(tag)
        return len(self.nodes) - 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _infer_mark(tag: str, attributes: dict[str, str]) -> int:
    tag_mark = _MARK_BY_TAG.get(tag, Mark.NONE)
    if not attributes:
        return tag_mark
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    )
    words = {word.lower() for word in _NAME_WORD.findall(attribute_text)}
    return max(
        tag_mark,
        next(
            (mark for mark, keywords in MARK_KEYWORDS.items() if keywords & words),
            tag_mark,
        ),
    )
