"""A lenient HTML parser that builds a tree of a page's block elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
CONTENT_HINT = "content"
BOILERPLATE_HINT = "boilerplate"

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements and tags that carry no structural information.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id and role keywords that commonly mark content or boilerplate.
_CONTENT_TAGS = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_CONTENT_WORDS = frozenset("article content entry main post prose story".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion foot footer gdpr header legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "responses search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)

# Comments, declarations and non-text elements match as a whole; other tags capture their closing
# slash, name and attributes. Unterminated markup extends to the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|template|iframe|svg|select|audio|video|canvas)
          (?=[\s>])[^>]*+(?<!/).*?(?:</\1\s*+>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes such as "has-comments" describe an element's context, not its role.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element, or a text block tagged `TEXT_TAG`. Character counts cover the whole subtree."""

    parent: int
    tag: str
    attributes: str = ""
    hint: str = ""
    text: str = ""
    n_chars: int = 0
    n_link_chars: int = 0


@dataclass(slots=True)
class _OpenElement:
    number: int
    tag: str
    pieces: list[str] = field(default_factory=list)
    n_link_chars: int = 0
    n_namesakes: int = 0


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, parents first; node 0 is the root.

    Inline markup is merged into its enclosing block unless classified as boilerplate. Within a
    block, character references are decoded and whitespace, including `<br>`, is collapsed.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(html.removeprefix("﻿"))
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        *(parts[start::5] for start in range(2, 6))
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, "body")]
        self.stack = [_OpenElement(0, "body")]
        self.n_open = Counter()
        self.in_link = False

    def add_text(self, raw: str) -> None:
        # `unescape` fails on references with thousands of digits; eight are already out of range.
        text = unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self.stack[-1].pieces.append(text)
        self.stack[-1].n_link_chars += len(text.strip()) if self.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        self.in_link = "href" in attributes.lower() if tag == "a" else self.in_link
        if tag in _BLOCK_TAGS or tag == "hr":
            while self.stack[-1].tag == "p" or self.stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._end_block()
            if tag != "hr":
                self._open(tag, attributes, _classify_element(tag, attributes))
        elif tag == "br":
            self.stack[-1].pieces.append(" ")
        elif tag == self.stack[-1].tag:
            self.stack[-1].n_namesakes += 1
        elif tag not in _IGNORED_TAGS and not attributes.endswith("/"):
            if _classify_element(tag, attributes) == BOILERPLATE_HINT:
                self._open(tag, attributes, BOILERPLATE_HINT)

    def end(self, tag: str) -> None:
        self.in_link = self.in_link and tag not in ("a", "li", "nav", "p", "td")
        if tag == self.stack[-1].tag and self.stack[-1].n_namesakes:
            self.stack[-1].n_namesakes -= 1
        elif self.n_open[tag]:
            while self._close() != tag:
                pass

    def finish(self) -> list[Node]:
        while self.stack:
            self._close()
        for node in reversed(self.nodes[1:]):
            self.nodes[node.parent].n_chars += node.n_chars
            self.nodes[node.parent].n_link_chars += node.n_link_chars
        return self.nodes

    def _open(self, tag: str, attributes: str, hint: str) -> None:
        self.nodes.append(Node(self.stack[-1].number, tag, attributes, hint))
        self.stack.append(_OpenElement(len(self.nodes) - 1, tag))
        self.n_open[tag] += 1

    def _close(self) -> str:
        self._end_block()
        tag = self.stack.pop().tag
        self.n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        element = self.stack[-1]
        if element.pieces and (text := " ".join("".join(element.pieces).split())):
            n_link_chars = min(element.n_link_chars, len(text))
            self.nodes.append(
                Node(element.number, TEXT_TAG, "", "", text, len(text), n_link_chars)
            )
        element.pieces, element.n_link_chars = [], 0


def _classify_element(tag: str, attributes: str) -> str:
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if tag in _BOILERPLATE_TAGS or "hidden" in values:
        return BOILERPLATE_HINT
    words = set()
    if values:
        names = " ".join(
            values.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words = {word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))}
        if words & _BOILERPLATE_WORDS or "display:none" in values.get(
            "style", ""
        ).replace(" ", ""):
            return BOILERPLATE_HINT
    return CONTENT_HINT if tag in _CONTENT_TAGS or words & _CONTENT_WORDS else ""
