"""Extract a web page's main content using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized for links. The node whose children have the
highest density sum is the core of the article. The minimum density on the path from the body to the
core is the threshold for including other nodes.

Density cannot distinguish user comments or notices from an article. Nodes marked as boilerplate
(see `parse_outline`) or structured like a comment thread therefore contribute to their ancestors'
densities but are never selected.
"""

import re
from dataclasses import dataclass
from math import e, log

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tellerlens.llm.common import apply_text_udf
from tellerlens.llm.outline import HEADING_TAGS, Node, parse_outline

LANDMARKS = ("article", "main")

# A subtree is substantial if it reaches this fraction of the densest node's density sum.
MIN_SUBSTANTIAL_RATIO = 0.2

# A user comment is a container of a few blocks that starts with a short label, such as a name.
LABEL_CHARS = 60
POST_BLOCKS = range(2, 6)

_COMMENT_MARKS = frozenset({"comment", "comments", "reply", "replies", "responses"})
_THREAD_HEADING = re.compile(
    r"(?i)[\d ]*(reader )?(comments?|responses|replies)[\d ():]*"
)


@dataclass(slots=True)
class _NodeStats:
    """Aggregate statistics for a node's subtree.

    `opening` is its first text node and `peak` its maximum density sum. `direct_chars` counts the
    characters in single-block children; `posts` counts the children that look like user comments.
    """

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    blocks: int = 0
    direct_chars: int = 0
    posts: int = 0
    post_chars: int = 0
    opening: Node | None = None
    has_title: bool = False
    has_landmark: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    peak: float = 0.0

    def link_share(self) -> float:
        return self.link_chars / max(self.chars, 1)


StatsByNode = dict[Node, _NodeStats]

# Maps each selectable node, in document order, to its nearest enclosing landmark.
Candidates = dict[Node, Node | None]


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add the main `text` extracted from `html`, and `n_chars`, its length in code points.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and user
    comments are removed. Character references are decoded, whitespace within a block is collapsed
    to one space, and blocks are joined in document order with a blank line between them.

    The HTML may be malformed and of any length or depth. If it is null, empty or has no article,
    the text is empty. Rows are processed independently, so duplicates are preserved and an empty
    input gives an empty result. Existing `text` and `n_chars` columns are overwritten; other
    columns are preserved.
    """
    extracted_df = pages.withColumn(
        "text", apply_text_udf(main_text, "string", col("html"))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    nodes = parse_outline(html)
    texts = {
        node: " ".join("".join(node.pieces).split()) for node in nodes if node.pieces
    }
    stats_by_node = _compute_node_stats(nodes, texts)
    candidates = _remove_boilerplate(nodes, stats_by_node, texts)
    for node in reversed(candidates):
        stats = stats_by_node[node]
        stats.peak = max(stats.peak, stats.density_sum)
        if node.parent:
            parent_stats = stats_by_node[node.parent]
            parent_stats.density_sum += stats.density
            parent_stats.peak = max(parent_stats.peak, stats.peak)
    return "\n\n".join(
        filter(None, map(texts.get, _select_content_nodes(candidates, stats_by_node)))
    )


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_density: float
) -> float:
    """Return characters per tag, scaled by a log factor that falls to 0 as link density rises.

    Zero counts are treated as one when used as divisors.
    """
    if not chars:
        return 0.0
    linked_chars = max(link_chars, 1)
    unlinked_chars = max(chars - link_chars, 1)
    base = log(chars / unlinked_chars * linked_chars + page_link_density * chars + e)
    return (
        chars / tags * max(log(chars / linked_chars * tags / max(links, 1), base), 0.0)
    )


def _compute_node_stats(nodes: list[Node], texts: dict[Node, str]) -> StatsByNode:
    """Compute subtree statistics for each node.

    Only text blocks, empty blocks and links count as tags, so emphasis does not reduce density.
    """
    stats_by_node = {node: _NodeStats() for node in nodes}
    for node in reversed(nodes):
        stats = stats_by_node[node]
        if node.pieces:
            stats.chars, stats.tags, stats.links = (
                len(texts[node]),
                1 + node.links,
                node.links,
            )
            stats.link_chars, stats.blocks, stats.opening = (
                min(node.link_chars, stats.chars),
                1,
                node,
            )
        stats.tags = stats.tags or 1
        stats.has_title |= node.tag == "h1"
        stats.has_landmark |= node.tag in LANDMARKS
        if node.parent:
            parent_stats = stats_by_node[node.parent]
            parent_stats.chars += stats.chars
            parent_stats.tags += stats.tags
            parent_stats.link_chars += stats.link_chars
            parent_stats.links += stats.links
            parent_stats.blocks += stats.blocks
            parent_stats.opening = stats.opening or parent_stats.opening
            parent_stats.has_title |= stats.has_title
            parent_stats.has_landmark |= stats.has_landmark
            if stats.blocks == 1:
                parent_stats.direct_chars += stats.chars
            elif stats.blocks in POST_BLOCKS and _starts_with_label(
                node, stats.opening, texts
            ):
                parent_stats.posts += 1
                parent_stats.post_chars += stats.chars
    page_link_density = stats_by_node[nodes[0]].link_share()
    for stats in stats_by_node.values():
        stats.density = composite_density(
            stats.chars, stats.tags, stats.link_chars, stats.links, page_link_density
        )
    return stats_by_node


def _starts_with_label(
    node: Node, first_text_node: Node, texts: dict[Node, str]
) -> bool:
    container_tags = ("article", "div")
    return (
        node.tag in container_tags
        and first_text_node.parent.tag in container_tags
        and len(texts[first_text_node]) < LABEL_CHARS
    )


def _remove_boilerplate(
    nodes: list[Node], stats_by_node: StatsByNode, texts: dict[Node, str]
) -> Candidates:
    """Filter out subtrees marked as boilerplate and comment threads that follow a paragraph.

    Markers are ignored in two cases: a landmark's `header`, and a page wrapper such as
    `<div class="sidebar-layout">` that contains the title or a landmark and most of the text.
    """
    body, *descendants = nodes
    candidates, seen_paragraph = {body: None}, False
    for node in descendants:
        if node.parent not in candidates:
            continue
        stats = stats_by_node[node]
        landmark = candidates[node.parent]
        in_article = landmark is not None and landmark.tag == "article"
        if node.marks:
            is_landmark_header = (
                node.marks == {"header"}
                and landmark
                and (in_article or stats.has_title)
            )
            if not (
                is_landmark_header or _is_page_wrapper(node, stats, stats_by_node[body])
            ):
                continue
        elif seen_paragraph and stats.blocks > 1 and not stats.has_title:
            has_only_posts = (
                stats.posts > 1 and stats.chars - stats.post_chars < LABEL_CHARS
            )
            if (has_only_posts and not in_article) or _THREAD_HEADING.fullmatch(
                texts[stats.opening]
            ):
                continue
        seen_paragraph |= node.tag == "p"
        candidates[node] = node if node.tag in LANDMARKS else landmark
    return candidates


def _is_page_wrapper(node: Node, stats: _NodeStats, body_stats: _NodeStats) -> bool:
    if node.tag in ("aside", "footer", "header", "nav") or node.marks & _COMMENT_MARKS:
        return False
    wraps_content = (
        stats.has_title
        or stats.has_landmark
        or (stats.links and stats.chars == body_stats.chars)
    )
    return (
        bool(wraps_content)
        and 2 * (stats.chars - stats.link_chars)
        > body_stats.chars - body_stats.link_chars
    )


def _select_content_nodes(
    candidates: Candidates, stats_by_node: StatsByNode
) -> list[Node]:
    """Select the article's subtree, excluding link lists, plus dense subtrees that continue it."""
    path = [core := _find_core_node(candidates, stats_by_node)]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(stats_by_node[node].density for node in path)
    root, *ancestors = _trim_path_to_article(path, candidates[core], stats_by_node)
    ancestors = set(ancestors)

    selected = {}
    for node in candidates:
        stats = stats_by_node[node]
        if node.parent in selected:
            is_link_list = stats.link_share() > 0.5 and (
                stats.links > 1 or node.tag == "div"
            )
            is_content = stats.density >= threshold or not is_link_list
        elif node.parent in ancestors and node not in ancestors and node is not root:
            is_section = not node.tag or (
                stats.blocks > 1 and 2 * stats.direct_chars >= stats.chars
            )
            is_substantial = (
                max(stats.peak, stats.density)
                >= MIN_SUBSTANTIAL_RATIO * stats_by_node[core].density_sum
            )
            is_continuation = (
                is_section and is_substantial and stats.density >= threshold
            )
            is_title = root not in selected and node.tag in HEADING_TAGS
            is_paragraph = node.tag == "p" and node.parent is not path[-1]
            is_content_sibling = node.parent is root.parent and (
                is_title or is_paragraph
            )
            is_content = (
                is_continuation or is_content_sibling
            ) and stats.link_share() < 0.25
        else:
            is_content = node is root
        if is_content:
            selected[node] = None
    return list(selected)


def _find_core_node(candidates: Candidates, stats_by_node: StatsByNode) -> Node:
    """Return the outermost node with the highest density sum.

    The best node within a landmark takes precedence if its density sum is substantial.
    """

    def get_density_sum(node: Node) -> float:
        return stats_by_node[node].density_sum

    best = max(candidates, key=get_density_sum)
    best_in_landmark = max(
        filter(candidates.get, candidates), key=get_density_sum, default=best
    )
    return (
        best_in_landmark
        if get_density_sum(best_in_landmark)
        >= MIN_SUBSTANTIAL_RATIO * get_density_sum(best)
        else best
    )


def _trim_path_to_article(
    path: list[Node], landmark: Node | None, stats_by_node: StatsByNode
) -> list[Node]:
    """Trim the core-to-body path so that it runs from the article root to its landmark.

    The core may be just one section. The article root is the enclosing `<article>`, or else the
    nearest node that includes the title without adding more than half of the page's other links.
    """
    core_stats = stats_by_node[path[0]]
    body_stats = stats_by_node[path[-1]]
    if landmark:
        path = path[: path.index(landmark) + 1]
    if path[-1].tag == "article":
        return path[-1:]
    for i, node in enumerate(path):
        added_links = stats_by_node[node].links - core_stats.links
        if (
            stats_by_node[node].has_title
            and node.parent
            and 2 * added_links <= body_stats.links - core_stats.links
        ):
            return path[i:]
    return path
