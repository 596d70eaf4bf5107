"""Parse a web page into a tree of branches and their text blocks.

A branch is a container such as a ``div``, or any block element with a class or ID. Plain paragraphs
and headings belong to the enclosing branch. Branches at the same DOM position get the same ``node``
ID across a site, which allows its pages to be merged into one tree.

Comparing pages cannot detect all boilerplate: a site may have only one page, and comments vary
between pages just as articles do. Each branch therefore also gets a ``role`` based on its markup.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# OUTLYING marks branches that page structure, rather than explicit markup, puts outside the article.
ARTICLE = "article"
FURNITURE = "furniture"
OUTLYING = "outlying"
UNDECIDED = "undecided"

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = set("dl ol table td ul".split())
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article center div form header main section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _LIST_TAGS
_BLOCK_TAGS |= set(
    "address blockquote caption dd details dt fieldset figcaption figure hgroup legend li p pre"
    " summary tbody tfoot th thead tr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog disqus footer masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup promo related replies"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_KEYWORDS = set("article entry post story".split())
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_COMMENT = re.compile(r"<!--(?:-?>|.*?--(?:!|\s*)>)", re.DOTALL)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def outline(site: str, html: str) -> dict:
    """Return the page's ``branches`` (node, style, role, chars) and ``blocks`` (branch, text).

    ``style`` is a hash of the branch's child sequence, ``chars`` is the total length of its own
    blocks, and ``branch`` is an index into ``branches``. Accepts arbitrarily malformed HTML.
    """
    parser = _OutlineParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    branches = parser.branches
    _assign_node_ids(site, branches)
    _assign_roles(branches)
    return {
        "branches": [(b.node, _hash(b.children), b.role, b.chars) for b in branches],
        "blocks": parser.blocks,
    }


@dataclass(eq=False, repr=False)
class _OutlineNode:
    index: int
    parent: _OutlineNode | None
    tag: str
    names: tuple[str, ...] = ()
    place: int = 0
    is_marked: bool = False
    in_article: bool = False
    children: list[str] = field(default_factory=list)
    subbranches: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False
    node: int = 0
    role: str = UNDECIDED


class _OpenElement(NamedTuple):
    """An open element. ``block`` is the stack depth of the nearest block, including itself."""

    tag: str
    branch: _OutlineNode
    block: int
    is_unseen: bool
    in_link: bool


class _OutlineParser(HTMLParser):
    """HTML parser that closes unclosed tags like a browser, in constant time per tag at any depth."""

    def __init__(self) -> None:
        super().__init__()
        self.branches = [_OutlineNode(0, None, "body")]
        self.blocks: list[tuple[int, str]] = []
        self._open = [_OpenElement("body", self.branches[0], 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while tag in _BLOCK_TAGS and self._is_ended_by(tag):
            self._close_to(self._open[-1].block)

        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_ignored = parent.is_unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        branch, block_depth = parent.branch, parent.block
        if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS:
            block_depth = len(self._open)
        if tag in _BLOCK_TAGS and not is_ignored:
            branch = self._enter(branch, tag, attributes)
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                branch,
                block_depth,
                is_ignored,
                parent.in_link or "href" in attributes,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS or depth > self._open[-1].block:
            self._close_to(depth)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.is_unseen:
            self._pending.append(data)
            if current.in_link:
                current.branch.link_chars += len(data.strip())

    def parse_comment(self, start: int, report: int = 1) -> int:
        """End ``<!-->``, ``<!--->`` and ``<!-- --!>`` like a browser; the base class may overrun."""
        comment = _COMMENT.match(self.rawdata, start)
        return comment.end() if comment else -1

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, like a browser; the base class may raise instead."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing. As in a browser, an unterminated tag or comment consumes the remainder.

        The base class would emit it as text, and take quadratic time to do so.
        """
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._close_to(1)
        self._end_block()

    def _is_ended_by(self, tag: str) -> bool:
        open_block = self._open[self._open[-1].block].tag
        return open_block == "p" or open_block in _IMPLIED_END_TAGS.get(tag, ())

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        current = self._open[-1]
        if self._pending and not current.is_unseen:
            if text := " ".join("".join(self._pending).split()):
                current.branch.chars += len(text)
                self.blocks.append((current.branch.index, text))
            self._pending.clear()

    def _enter(
        self, parent: _OutlineNode, tag: str, attributes: dict[str, str]
    ) -> _OutlineNode:
        """Return the branch that holds this block's text: either a new branch or ``parent``."""
        attr_text = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        names = tuple(word.lower() for word in _NAME_WORD.findall(attr_text))
        label = ".".join([tag, *names])
        parent.children.append(label)
        parent.has_headline |= tag == "h1"
        is_container = tag in _CONTAINER_TAGS or (
            tag in _LIST_TAGS and not parent.in_article
        )
        if tag in _HEADING_TAGS or not (is_container or names):
            return parent

        markers = {tag, attributes.get("role"), attributes.get("itemprop")}
        is_marked = bool(markers & {"article", "main", "articleBody"})
        in_article = (
            is_marked or parent.in_article or not _ARTICLE_KEYWORDS.isdisjoint(names)
        )
        sibling_idx = len(parent.subbranches)
        parent.subbranches.append(label)
        branch = _OutlineNode(
            len(self.branches), parent, tag, names, sibling_idx, is_marked, in_article
        )
        self.branches.append(branch)
        return branch


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _hash(*parts: object) -> int:
    digest = hashlib.blake2b(repr(parts).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _assign_node_ids(site: str, branches: list[_OutlineNode]) -> None:
    """Identify each branch by its names or, if unnamed, by its position in its parent's layout."""
    layouts = [
        _hash(branch.subbranches) if branch.subbranches else 0 for branch in branches
    ]
    branches[0].node = _hash(site)
    for branch in branches[1:]:
        identity = branch.names or (layouts[branch.parent.index], branch.place)
        branch.node = _hash(branch.parent.node, branch.tag, identity)


def _assign_roles(branches: list[_OutlineNode]) -> None:
    text_chars, h1_counts = _compute_subtree_totals(branches)
    for branch in branches[1:]:
        # The whole page may be wrapped in a form, or in a class such as "with-sidebar".
        wraps_article = (
            h1_counts[branch.index] and 2 * text_chars[branch.index] > text_chars[0]
        )
        likely_boilerplate = _looks_like_boilerplate(branch) and not wraps_article
        if (
            likely_boilerplate
            or branch.tag in _BOILERPLATE_TAGS
            or branch.parent.role == FURNITURE
        ):
            branch.role = FURNITURE

    main = _find_main_content_node(branches)
    content_branches = set()
    for branch in branches:
        is_main = (branch.parent, branch.tag, branch.names) == (
            main.parent,
            main.tag,
            main.names,
        )
        if is_main or branch.parent in content_branches:
            content_branches.add(branch)
        is_link_dense = 2 * branch.link_chars > branch.chars and not branch.has_headline
        if branch.role == FURNITURE:
            continue
        if is_main and branch.is_marked:
            branch.role = ARTICLE
        elif is_link_dense or (main.is_marked and branch not in content_branches):
            branch.role = FURNITURE
        elif branch not in content_branches:
            branch.role = OUTLYING


def _looks_like_boilerplate(branch: _OutlineNode) -> bool:
    is_page_header = "header" in (branch.tag, *branch.names) and not branch.in_article
    return (
        branch.tag == "form"
        or is_page_header
        or not _BOILERPLATE_KEYWORDS.isdisjoint(branch.names)
    )


def _find_main_content_node(branches: list[_OutlineNode]) -> _OutlineNode:
    """Return the innermost branch likely to contain the whole article, falling back to the root."""
    text_chars, h1_counts = _compute_subtree_totals(branches)
    marked = [
        branch for branch in branches if branch.is_marked and text_chars[branch.index]
    ]
    for candidates in (
        [b for b in marked if h1_counts[b.index]],
        [
            b
            for b in marked
            if b.tag != "article" or 4 * text_chars[b.index] > text_chars[0]
        ],
    ):
        max_chars = max((text_chars[b.index] for b in candidates), default=0)
        if large_candidates := [
            b for b in candidates if 2 * text_chars[b.index] > max_chars
        ]:
            return large_candidates[-1]

    # Without semantic markup, find the branch enclosing a headline and the most paragraph text.
    own_text_chars = [0] * len(branches)
    for b in branches:
        if b.role != FURNITURE:
            is_paragraph = b.parent and b.tag not in _CONTAINER_TAGS | _LIST_TAGS
            own_text_chars[(b.parent if is_paragraph else b).index] += (
                b.chars - b.link_chars
            )
    main = max(branches, key=lambda b: own_text_chars[b.index])
    while main.parent and not (
        h1_counts[main.index] and 4 * text_chars[main.index] > text_chars[0]
    ):
        main = main.parent
    return main


def _compute_subtree_totals(
    branches: list[_OutlineNode],
) -> tuple[list[int], list[int]]:
    """Return non-link character counts and headline counts per subtree, excluding boilerplate."""
    text_chars = [0] * len(branches)
    h1_counts = [0] * len(branches)
    for branch in reversed(branches):
        if branch.role != FURNITURE:
            text_chars[branch.index] += max(branch.chars - branch.link_chars, 0)
            h1_counts[branch.index] += branch.has_headline
            if branch.parent:
                text_chars[branch.parent.index] += text_chars[branch.index]
                h1_counts[branch.parent.index] += h1_counts[branch.index]
    return text_chars, h1_counts
