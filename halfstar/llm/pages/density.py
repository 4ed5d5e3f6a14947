"""Main content extraction using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its proportion of links. Content consists of many dense
siblings, so it lies under the node with the largest sum of child densities. The minimum density on the path from that
node to the body is the threshold that any other content region must meet.
"""

import math

from halfstar.llm.pages.dom import PARAGRAPH_TAGS, Node

_LANDMARKS = ("article", "main")


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute a subtree's density from its counts and the fraction of the page's characters that are in links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    text_to_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
    return (
        chars
        / tags
        * math.log(text_to_link_ratio)
        / math.log(math.log(max(link_penalty, 1) + math.e))
    )


def extract_main_blocks(nodes: list[Node]) -> list[str]:
    """Return the text blocks of the main content in document order."""
    page = _PageDensities(_remove_boilerplate(nodes))
    is_content = [False] * len(page.nodes)
    roots = page.content_roots()
    for index, node in enumerate(page.nodes):
        is_content[index] = index in roots or (
            is_content[node.parent] and not page.is_link_list(index)
        )
    return [
        node.text
        for node, is_selected in zip(page.nodes, is_content, strict=True)
        if is_selected and node.text
    ]


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Drop subtrees marked as boilerplate, since density cannot distinguish comments and notices from articles.

    Wrappers around the main element, an article with a headline or the whole page are kept even if marked.
    """
    chars = [node.chars for node in nodes]
    wraps_content = [node.tag == "main" for node in nodes]
    has_headline = [node.tag == "h1" for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index].parent
        chars[parent] += chars[index]
        has_headline[parent] |= has_headline[index]
        wraps_content[parent] |= wraps_content[index] or (
            nodes[index].tag == "article" and has_headline[index]
        )

    filtered_nodes, index_map = [], {-1: -1}
    for index, node in enumerate(nodes):
        wraps_page = (
            has_headline[index]
            and chars[index] == chars[0]
            and node.tag in ("div", "form")
        )
        if node.parent in index_map and (
            not node.is_furniture or wraps_content[index] or wraps_page
        ):
            index_map[index], node.parent = len(filtered_nodes), index_map[node.parent]
            filtered_nodes.append(node)
    return filtered_nodes


class _PageDensities:
    """Per-node densities for a page, along with the container that has the largest density sum in each subtree."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        self.totals = [
            [node.chars, node.links, node.link_chars, node.links] for node in nodes
        ]
        self.density = [0.0] * len(nodes)
        self.density_sum = [0.0] * len(nodes)
        self.richest: dict[int, int] = {}
        link_ratio = sum(node.link_chars for node in nodes) / max(
            sum(node.chars for node in nodes), 1
        )
        for index in reversed(range(len(nodes))):
            self.density[index] = composite_density(*self.totals[index], link_ratio)
            if self._is_container(index):
                self._offer(index, index)
            if index:
                self._add_to_parent(index)
        self.path = [self.richest[0]]
        while self.path[-1]:
            self.path.append(nodes[self.path[-1]].parent)
        self.threshold = min(self.density[index] for index in self.path)

    def content_roots(self) -> set[int]:
        """Return the root indices of the content subtrees.

        If the container with the largest density sum is in an article or main element, that element is the only root.
        """
        for index in self.path:
            if self.nodes[index].tag in _LANDMARKS:
                return {index}
        roots, visited = {self.path[0]}, {0}
        for index, node in enumerate(self.nodes):
            if node.parent in visited and self.density[index] >= self.threshold:
                visited.add(index)
                roots.add(self.richest.get(index, index))
        # Headings and short paragraphs have low density, so include them when they are siblings of a content root.
        parents = {
            self.nodes[root].parent
            for root in roots
            if self.nodes[root].parent or not self._is_container(root)
        }
        siblings = (
            index
            for index, node in enumerate(self.nodes)
            if node.parent in parents and node.tag in PARAGRAPH_TAGS
        )
        return roots.union(
            index for index in siblings if not self._is_mostly_links(index)
        )

    def is_link_list(self, index: int) -> bool:
        """Return whether the node is a low-density container of links, which is excluded even inside an article."""
        return (
            self._is_container(index)
            and self._is_mostly_links(index)
            and self.density[index] <= self.threshold
        )

    def _is_container(self, index: int) -> bool:
        return (
            not self.nodes[index].text and self.nodes[index].tag not in PARAGRAPH_TAGS
        )

    def _is_mostly_links(self, index: int) -> bool:
        chars, _, link_chars, _ = self.totals[index]
        return 2 * link_chars > chars

    def _add_to_parent(self, index: int) -> None:
        node = self.nodes[index]
        self.totals[node.parent] = [
            a + b
            for a, b in zip(self.totals[node.parent], self.totals[index], strict=True)
        ]
        self.totals[node.parent][1] += not node.text
        self.density_sum[node.parent] += self.density[index]
        if index in self.richest:
            self._offer(node.parent, self.richest[index])

    def _offer(self, index: int, candidate: int) -> None:
        """Update the node's best container by density sum. Ties go to the outer container, then the earlier sibling."""
        if (
            self.density_sum[candidate]
            >= self.density_sum[self.richest.get(index, candidate)]
        ):
            self.richest[index] = candidate
