"""A page as a tree of blocks with their text and link counts. Unclosed and stray tags are repaired on the way."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements grouped by layout role.
PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# A start tag implicitly closes an open element in the same group, unless one of the group's containers was opened since.
_IMPLICIT_CLOSE_RULES = (
    (("li",), ("menu", "ol", "ul")),
    (("dd", "dt"), ("dl",)),
    (("td", "th"), ("table",)),
    (("tr",), ("table",)),
    (("a",), ()),
)

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element, or a run of inline content if `text` is set. Counts exclude child nodes."""

    tag: str
    parent: int
    is_furniture: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    links: int = 0


def parse_blocks(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with parents before their children. The first node is the body."""
    builder = _TreeBuilder()
    # HTMLParser fails on malformed marked sections, which browsers treat as comments.
    builder.feed(html.replace("<![", "<!("))
    builder.close()
    builder.end_run()
    return builder.nodes


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: int
    is_block: bool
    is_unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1)]
        self._open = [_OpenElement("body", 0, True, False)]
        self._depths: dict[str, list[int]] = {}
        self._run: list[str] = []
        self._link_counts = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "hr":
                self.end_run()
            elif tag == "br":
                self.handle_data(" ")
            return
        is_block = tag in PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        self._close_implied(tag, is_block)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = self._is_furniture(tag, attributes)
        is_ignored = (
            parent.is_unseen
            or tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and not is_block)
        )
        is_block &= not is_ignored
        if is_block:
            self.end_run()
            self.nodes.append(Node(tag, parent.node, is_boilerplate))
        self._link_counts["links"] += tag == "a" and not is_ignored
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                len(self.nodes) - 1 if is_block else parent.node,
                is_block,
                is_ignored,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if depth := self._depth(tag):
            self._close_to(depth)
        elif tag == "p" and not self._open[-1].is_unseen:
            self.end_run()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._run.append(data)
            if self._depth("a"):
                self._link_counts["link_chars"] += len(" ".join(data.split()))

    def end_run(self) -> None:
        """Flush the inline content buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._run).split()):
            self.nodes.append(
                Node(
                    "",
                    self._open[-1].node,
                    text=text,
                    chars=len(text),
                    **self._link_counts,
                )
            )
        self._run.clear()
        self._link_counts.clear()

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_implied(self, tag: str, is_block: bool) -> None:
        if (
            is_block
            and (depth := self._depth("p"))
            and self._open[depth].is_unseen == self._open[-1].is_unseen
        ):
            self._close_to(depth)
        for tag_group, containers in _IMPLICIT_CLOSE_RULES:
            depth = max(map(self._depth, tag_group)) if tag in tag_group else 0
            if depth and all(
                self._depth(container) < depth for container in containers
            ):
                self._close_to(depth)

    def _close_to(self, depth: int) -> None:
        element = self._open[depth]
        if not element.is_block and element.node != self._open[-1].node:
            # Closing an inline element does not close the blocks opened inside it.
            self._depths[element.tag].pop()
            element.tag = ""
            return
        if element.is_block:
            self.end_run()
        while len(self._open) > depth:
            if tag := self._open.pop().tag:
                self._depths[tag].pop()

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        markers = {tag} & _BOILERPLATE_TAGS
        if attributes and tag not in ("article", "main") and not self._depth("pre"):
            words = _NAME_WORD.findall(
                f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            markers |= _BOILERPLATE_WORDS.intersection(
                map(str.lower, words)
            ) | _BOILERPLATE_ROLES & {attributes.get("role")}
        # A header inside an article contains the headline, so it is not boilerplate.
        return bool(markers - {"header"} if self._depth("article") else markers)


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(_HIDING_STYLE.search(attributes["style"]))
