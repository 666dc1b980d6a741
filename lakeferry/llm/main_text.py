"""Extract a page's article by composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, scaled down by its proportion of links. The container
with the highest sum of child densities is the core of the article. The minimum density on the path
from the body to the core is the threshold for including other containers. Density can't
distinguish a long comment from article text, so elements whose markup identifies them as
boilerplate are excluded first, and the search for the core is scoped around the headline.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeferry.functions.sql import alias_exprs
from lakeferry.llm.batches import slice_batches
from lakeferry.llm.dom import CONTAINER_TAGS, HEADING_TAGS, Node, parse_html
from lakeferry.llm.steps import limit_arrow_batch_size

# Tags, ARIA roles and common class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "nav menu header footer aside form dialog button select svg template".split()
)
_BOILERPLATE_NAMES = {
    *"navigation banner contentinfo complementary search dialog alert alertdialog".split(),
    *"nav navbar menu breadcrumb breadcrumbs header masthead footer sidebar widget".split(),
    *"ad ads advert adverts advertisement sponsor sponsored promo related share social".split(),
    *"cookie cookies consent notice popup modal newsletter subscribe".split(),
    *"comment comments reply replies discussion".split(),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_TAGS = {"div", "section", "ul", "ol", "dl", "table"}
# Containers below this fraction of the maximum density sum are treated as teasers or notes.
_MIN_SHARE = 0.25


def _sum_subtrees(nodes: list[Node], values: list) -> list:
    sums = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        sums[nodes[index].parent] += sums[index]
    return sums


def _mark_descendants(nodes: list[Node], marked: list[bool]) -> list[bool]:
    """Return a mask of the marked nodes and their descendants."""
    mask = list(marked)
    for index, node in enumerate(nodes):
        mask[index] = mask[index] or mask[node.parent]
    return mask


def _get_boilerplate_roles(node: Node) -> set[str]:
    """Return the boilerplate roles indicated by an element's tag and attributes."""
    roles = {node.tag} & _BOILERPLATE_TAGS
    if node.tag and node.source:
        attributes = node.attributes
        for name in " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split():
            parts = {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
            if not parts & {"has", "with", "no"}:
                roles |= parts & _BOILERPLATE_NAMES
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            roles.add("hidden")
    return roles


def _flag_boilerplate(
    nodes: list[Node], non_link_chars: list[int], in_article: list[bool]
) -> list[bool]:
    """Return a mask of the nodes that the markup identifies as boilerplate.

    An article's own header is exempt. So is a wrapper, regardless of its class or id, that contains
    most of the page's non-link text along with a headline and a paragraph.
    """
    headline_counts = _sum_subtrees(
        nodes, [node.tag in ("h1", "main") for node in nodes]
    )
    paragraph_counts = _sum_subtrees(nodes, [node.tag == "p" for node in nodes])
    is_boilerplate = []
    for index, node in enumerate(nodes):
        roles = _get_boilerplate_roles(node)
        is_article_header = roles == {"header"} and in_article[index]
        is_wrapper = (
            headline_counts[index]
            and paragraph_counts[index]
            and 2 * non_link_chars[index] > non_link_chars[0]
        )
        is_boilerplate.append(
            bool(roles)
            and not is_article_header
            and not (is_wrapper and node.tag != "header")
        )
    return _mark_descendants(nodes, is_boilerplate)


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, scaled by a log factor that approaches 0 for link-heavy nodes.

    Returns 0 for a node without text. Other zero counts are treated as 1.
    """
    if not chars:
        return 0.0
    non_link_chars = max(chars - link_chars, 1)
    link_chars = max(link_chars, 1)
    tags = max(tags, 1)
    link_tags = max(link_tags, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


class _PageDensities:
    """Text density statistics for a page, stored as lists indexed by node."""

    def __init__(self, html: str):
        self.nodes = nodes = parse_html(html)
        self.texts = ["" if node.tag else node.text for node in nodes]
        lengths = [len(text.strip()) for text in self.texts]
        in_link = _mark_descendants(
            nodes, [node.tag == "a" and "href" in node.attributes for node in nodes]
        )
        non_link_chars = _sum_subtrees(
            nodes, [0 if is_link else n for n, is_link in zip(lengths, in_link)]
        )
        self.in_article = _mark_descendants(
            nodes, [node.tag in ("article", "main") for node in nodes]
        )
        self.left_out = _flag_boilerplate(nodes, non_link_chars, self.in_article)

        def sum_non_boilerplate(values) -> list[int]:
            return _sum_subtrees(
                nodes,
                [0 if excluded else v for v, excluded in zip(values, self.left_out)],
            )

        self.chars = sum_non_boilerplate(lengths)
        self.link_chars = sum_non_boilerplate(
            n if is_link else 0 for n, is_link in zip(lengths, in_link)
        )
        in_paragraph = _mark_descendants(nodes, [node.tag == "p" for node in nodes])
        self.bare_links = sum_non_boilerplate(
            node.tag == "a" and not p for node, p in zip(nodes, in_paragraph)
        )
        tags = sum_non_boilerplate(bool(node.tag) for node in nodes)
        link_tags = sum_non_boilerplate(node.tag == "a" for node in nodes)
        link_ratio = self.link_chars[0] / max(self.chars[0], 1)
        counts = zip(self.chars, self.link_chars, tags, link_tags)
        self.density = [
            composite_density(*node_counts, link_ratio) for node_counts in counts
        ]
        self.containers = [
            index for index, node in enumerate(nodes) if node.tag in CONTAINER_TAGS
        ]
        self.density_sum = [0.0] * len(nodes)
        for node, density in zip(nodes[1:], self.density[1:]):
            self.density_sum[node.parent] += density

    def _path_to_body(self, index: int) -> list[int]:
        path = [index]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def _under(self, roots) -> list[bool]:
        return _mark_descendants(
            self.nodes, [index in roots for index in range(len(self.nodes))]
        )

    def _scope(self, headline: int) -> list[bool]:
        """Return a mask of the nodes to search for the core.

        This is either the smallest subtree around the headline that has substantial body text, or
        the page's ``article`` and ``main`` elements.
        """
        non_heading_density = [0.0] * len(self.nodes)
        for node, density in zip(self.nodes[1:], self.density[1:]):
            non_heading_density[node.parent] += density * (node.tag not in HEADING_TAGS)
        min_density_sum = _MIN_SHARE * max(
            self.density_sum[index] for index in self.containers
        )
        candidates = {
            i
            for i in self.containers
            if self.density_sum[i] >= min_density_sum and non_heading_density[i] > 0
        }
        if not self.in_article[headline] and any(
            self.in_article[i] for i in candidates
        ):
            return self.in_article
        candidate_counts = _sum_subtrees(
            self.nodes, [i in candidates for i in range(len(self.nodes))]
        )
        path = self._path_to_body(headline)
        return self._under(
            {next((index for index in path if candidate_counts[index]), 0)}
        )

    def _parts(self, core: int, in_scope: list[bool]) -> set[int]:
        """Return the core, or its enclosing article, and the similar containers that continue it."""
        nodes, path = self.nodes, self._path_to_body(core)
        article_root = next(
            (index for index in path if nodes[index].tag == "article"), core
        )
        threshold = min(self.density[index] for index in path)
        below_threshold = _mark_descendants(
            nodes, [density < threshold for density in self.density]
        )
        core_signature = nodes[core].tag, nodes[core].attributes.get("class")

        def is_continuation(index: int) -> bool:
            node = nodes[index]
            matches_core = (
                node.tag != "article"
                and (node.tag, node.attributes.get("class")) == core_signature
            )
            matches_core &= self.in_article[index] == self.in_article[core]
            if (
                matches_core
                and node.parent == nodes[core].parent
                and not self.bare_links[index]
            ):
                if core_signature[1] or (in_scope[index] and not in_scope[0]):
                    return True
            is_substantial = (
                self.density_sum[index] >= _MIN_SHARE * self.density_sum[core]
            )
            is_dense = self.density[index] >= self.density[core] / 2
            return (
                matches_core
                and is_substantial
                and is_dense
                and not below_threshold[index]
            )

        return {
            article_root,
            *filter(is_continuation, set(self.containers) - set(path)),
        }

    def _opening(self, headline: int, core: int) -> set[int]:
        """Return the headline, if it precedes the core, and the lead text between the two."""
        if not 0 < headline < core:
            return set()
        parent = self.nodes[headline].parent
        path = set(self._path_to_body(core))
        between = range(headline, core) if parent in path else ()
        siblings = (
            i for i in between if self.nodes[i].parent == parent and i not in path
        )
        return {headline, *(index for index in siblings if not self.bare_links[index])}

    def _fringe(self, core: int) -> list[int]:
        """Return the leading and trailing children to trim when the core holds paragraphs directly."""
        children = [i for i, node in enumerate(self.nodes) if i and node.parent == core]
        text_children = [
            i
            for i in children
            if self.nodes[i].tag not in CONTAINER_TAGS and self.chars[i]
        ]
        direct_density = sum(
            self.density[i]
            for i in text_children
            if self.nodes[i].tag not in HEADING_TAGS
        )
        if self.in_article[core] or 2 * direct_density <= self.density_sum[core]:
            return []
        return [
            index
            for index in children
            if not text_children[0] <= index <= text_children[-1]
        ]

    def content(self) -> list[bool]:
        """Return a mask of the nodes that belong to the article."""
        nodes = self.nodes
        h1_indices = (i for i, node in enumerate(nodes) if node.tag == "h1")
        headline = max(
            (i for i in h1_indices if self.chars[i] > self.link_chars[i]), default=0
        )
        in_scope = self._scope(headline)
        core = max(
            (i for i in self.containers if in_scope[i]),
            key=self.density_sum.__getitem__,
        )
        parts = self._parts(core, in_scope)
        selected = self._under(parts | self._opening(headline, core))

        layout_indices = (
            i for i, node in enumerate(nodes) if node.tag in _LAYOUT_TAGS or i in parts
        )
        link_lists = {
            i
            for i in layout_indices
            if selected[i] and 2 * self.link_chars[i] > self.chars[i]
        }
        excluded = map(
            max, self._under({*link_lists, *self._fringe(core)}), self.left_out
        )
        return [
            is_selected and not is_excluded
            for is_selected, is_excluded in zip(selected, excluded)
        ]


def main_text(html: str) -> str:
    """Return the article's text blocks in page order, one per line, with whitespace collapsed."""
    page = _PageDensities(html)
    blocks = defaultdict(list)
    for node, text, is_content in zip(page.nodes, page.texts, page.content()):
        if text and is_content:
            blocks[node.block].append(text)
    return "\n".join(
        filter(
            None,
            (" ".join("".join(fragments).split()) for fragments in blocks.values()),
        )
    )


def _extract_text_batches(batches: Iterator) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        texts = pa.array(map(main_text, batch["html"].to_pylist()), pa.string())
        yield batch.drop_columns("html").append_column("text", texts)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each input row, in a single scan.

    The text is empty for null or empty ``html`` and for pages without an article. Malformed markup
    is parsed much as a browser would. If two containers are equally dense, the first is the core.
    IDs and URLs pass through, including nulls and duplicates. Other columns are dropped.
    """
    limit_arrow_batch_size(pages_df.sparkSession)
    html_expr = "make_valid_utf8(coalesce(string(html), ''))"
    pages_df = pages_df.select(
        *alias_exprs(page_id="bigint(page_id)", url="string(url)", html=html_expr)
    )
    return pages_df.mapInArrow(
        _extract_text_batches, "page_id bigint, url string, text string"
    )
