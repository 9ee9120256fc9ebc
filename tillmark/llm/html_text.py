"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011). Each node
is scored by its text density (characters per tag, penalised for links) and by the sum of its
children's densities. The subtree with the largest sum is the article. The minimum density on the
path from the body to that subtree is the threshold for including further parts of the article.

Density alone cannot distinguish an article from a long notice or comment, so elements whose markup
identifies them as boilerplate are included in the statistics but never selected.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length


def _to_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag categories.
_VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _to_name_set(
    "script style title template noscript svg canvas iframe object audio video"
)
_FORM_CONTROL_TAGS = _to_name_set("button select textarea")
_BOILERPLATE_TAGS = _to_name_set("nav aside footer menu dialog") | _FORM_CONTROL_TAGS
_HEADING_TAGS = _to_name_set("h1 h2 h3 h4 h5 h6")
_CONTAINER_TAGS = _to_name_set("body div article main td center form")
_BLOCK_TAGS = (
    _HEADING_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS - _FORM_CONTROL_TAGS
) | _to_name_set(
    "p pre blockquote address section header hgroup ul ol li dl dt dd table caption thead tbody "
    "tfoot tr th figure figcaption details summary fieldset hr"
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_to_name_set("li"), _to_name_set("ul ol menu")),
    "dt": (_to_name_set("dt dd"), _to_name_set("dl")),
    "dd": (_to_name_set("dt dd"), _to_name_set("dl")),
    "tr": (_to_name_set("tr"), _to_name_set("table")),
    "td": (_to_name_set("td th"), _to_name_set("table")),
    "th": (_to_name_set("td th"), _to_name_set("table")),
    "a": (_to_name_set("a"), _to_name_set("table")),
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = _to_name_set(
    "navigation banner contentinfo complementary search menu menubar dialog alertdialog alert form"
)
_BOILERPLATE_KEYWORDS = _to_name_set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager sidebar side aside widget related "
    "footer foot copyright cookie cookies consent gdpr notice popup modal newsletter subscribe "
    "signup login share sharing social comment comments reply replies discussion"
)
# These indicate boilerplate only outside an article; inside one they mark its headline.
_HEADER_KEYWORDS = _to_name_set("header masthead topbar")

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes like "has-comments" or "tag-ads" describe an element's contents, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the article's ``text`` and its length, ``n_chars``.

    Character references are decoded and whitespace within a block is collapsed to one space. Blocks
    and ``<br>``-terminated lines are joined with a single newline, in document order.

    - Null, empty and boilerplate-only pages produce empty text.
    - There is no limit on page length or nesting depth; unclosed and unmatched tags are tolerated.
    - Ties on density sum go to the first subtree. Rows are processed independently and are not
      deduplicated.
    - Other columns pass through, including nulls; existing ``text`` and ``n_chars`` columns are
      overwritten.
    """
    extract_udf = arrow_udf(
        lambda htmls: pa.array(
            [extract_article_text(html or "") for html in htmls.to_pylist()],
            pa.string(),
        ),
        "string",
    )
    extracted = pages.withColumn("text", extract_udf(col("html").cast("string"))).drop(
        "html"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    _compute_node_stats(parser.nodes)
    _mark_article_nodes(parser.nodes)
    text_nodes = (node for node in parser.nodes if node.chosen and node.text)
    blocks = (
        "".join(node.text for node in group)
        for _, group in groupby(text_nodes, lambda n: n.block)
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


@dataclass(eq=False)
class _Node:
    """A DOM element or text node, with statistics aggregated over its subtree."""

    tag: str
    parent: "_Node | None" = None
    article: "_Node | None" = None
    classes: str = ""
    text: str = ""
    block: int = 0
    unseen: bool = False
    furniture: bool = False
    suspect: bool = False
    has_headline: bool = False
    has_main: bool = False
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    chosen: bool = False

    def path(self) -> Iterator["_Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


class _PageParser(HTMLParser):
    """Builds a page's nodes in document order, so that a parent precedes its children."""

    def __init__(self) -> None:
        HTMLParser.__init__(self)
        self.nodes = [_Node("body")]
        self._open = self.nodes[:]
        self._open_tags = Counter()
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._close({"p"})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        parent = self._open[-1]
        node = _Node(
            tag, parent, parent.article, unseen=parent.unseen or tag in _NON_TEXT_TAGS
        )
        _classify_node(node, {name: value or "" for name, value in attrs})
        self._block += (tag in _BLOCK_TAGS or tag == "br") and not node.unseen
        self.nodes.append(node)
        if tag not in _VOID_TAGS:
            self._open.append(node)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(_HEADING_TAGS if tag in _HEADING_TAGS else {tag})

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.unseen:
            node = _Node("", parent, parent.article, text=data, block=self._block)
            node.chars = len(data.strip())
            self.nodes.append(node)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _close(
        self, tags: frozenset[str], boundary_tags: frozenset[str] = frozenset()
    ) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        if not any(self._open_tags[tag] for tag in tags):
            return
        depth = len(self._open) - 1
        while self._open[depth].tag not in tags:
            if self._open[depth].tag in boundary_tags:
                return
            depth -= 1
        for node in self._open[depth:]:
            self._open_tags[node.tag] -= 1
            self._block += node.tag in _BLOCK_TAGS and not node.unseen
        del self._open[depth:]


def _classify_node(node: _Node, attrs: dict[str, str]) -> None:
    """Set an element's boilerplate and content flags from its tag and attributes."""
    tag = node.tag
    role = attrs.get("role", "").lower()
    node.classes = attrs.get("class", "")
    names = _MODIFIER_CLASS_PATTERN.sub("", f"{node.classes} {attrs.get('id', '')}")
    words = {word.lower() for word in _WORD_PATTERN.findall(names)}
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden = is_hidden or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    is_page_header = not node.article and (
        tag == "header" or bool(words & _HEADER_KEYWORDS)
    )
    node.furniture = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden
    is_comment = tag == "article" and node.article is not None
    node.suspect = (
        tag == "form"
        or is_page_header
        or is_comment
        or bool(words & _BOILERPLATE_KEYWORDS)
    )
    node.has_headline, node.has_main = tag == "h1", "main" in (tag, role)
    if tag == "article":
        node.article = node


def _compute_node_stats(nodes: list[_Node]) -> None:
    """Aggregate subtree counts, resolve boilerplate flags, and compute densities and their sums."""
    body, *descendants = nodes
    for node in reversed(descendants):
        if node.tag == "a" or node.tag in _FORM_CONTROL_TAGS:
            node.link_chars, node.links = node.chars, node.links + 1
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.links += node.links
        parent.tags += node.tags + bool(node.tag and not node.unseen)
        parent.has_headline |= node.has_headline
        parent.has_main |= node.has_main

    body.density = _composite_density(body, body)
    for node in descendants:
        # A form or a class like "sidebar-layout" may wrap the whole page.
        text_ratio = node.chars / max(body.chars, 1)
        is_wrapper = node.has_main or node.has_headline and text_ratio > 0.5
        is_wrapper = is_wrapper or node.tag == "form" and text_ratio > 0.9
        node.furniture |= node.parent.furniture or node.suspect and not is_wrapper
        node.density = _composite_density(node, body)
        if not node.furniture:
            node.parent.density_sum += node.density


def _composite_density(node: _Node, body: _Node) -> float:
    """Return characters per tag, weighted to favour nodes with lower link density than the page."""
    if not node.chars:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    node_link_penalty = chars / max(chars - node.link_chars, 1) * node.link_chars
    expected_link_chars = max(body.link_chars, 1) / body.chars * chars
    inverse_link_density = chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    return (
        chars
        / tags
        * log(
            max(inverse_link_density, 1),
            log(node_link_penalty + expected_link_chars + e),
        )
    )


def _mark_article_nodes(nodes: list[_Node]) -> None:
    """Set ``chosen`` on the nodes that belong to the article."""
    body = nodes[0]
    candidates = [node for node in nodes if not node.furniture]
    densest = max(candidates, key=lambda node: node.density_sum)
    threshold = min(node.density for node in densest.path())
    # A paragraph, list or section is only part of an article, so use its enclosing container.
    main = densest.article or next(
        node
        for node in densest.path()
        if node.tag in _CONTAINER_TAGS or node.tag == "section" and node.parent is body
    )
    main.chosen = densest.density_sum > 0

    reachable, before_main = {body}, main is not body
    for node in candidates[1:]:
        before_main &= node is not main
        if node.parent in reachable and node.density >= threshold:
            reachable.add(node)
        if node.parent.chosen:
            node.chosen = not _is_link_list(node, threshold)
        elif node in reachable and _is_article_continuation(node, main):
            node.chosen = True
        elif node.tag == "h1" and node.parent is main.parent and before_main:
            node.chosen = not main.has_headline and not node.links


def _is_article_continuation(node: _Node, main: _Node) -> bool:
    """Return whether a node that meets the density threshold continues the article."""
    if (node.tag, node.classes) != (main.tag, main.classes):
        return False
    is_dense_sibling = (
        node.parent is main.parent and node.density_sum >= main.density_sum / 2
    )
    return is_dense_sibling or bool(main.classes) and node.density >= main.density / 2


def _is_link_list(node: _Node, threshold: float) -> bool:
    """Return whether a node in the selected subtree is a menu without navigation markup."""
    mostly_links = node.links > 1 and node.link_chars > 0.7 * node.chars
    return (
        not node.article
        and node.tag in _BLOCK_TAGS
        and mostly_links
        and node.density < threshold
    )
